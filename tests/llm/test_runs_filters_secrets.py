"""Periodic runs, the filter audit and secret scans, each against a brute-force version.

All texts, credentials included, are made up for these tests.
"""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pytest

from tickflow.llm import filter_audit, periodic_runs, secret_scan

DOCS = "doc_id long, text string, runs string, secrets string, collapsed string"
BLANK = "[^\x20\x09-\x0d]+"


def docs(spark, texts: list):
    return spark.createDataFrame([(i, t, "x", "x", "x") for i, t in texts], DOCS)


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Compare every word with those a period later, for all periods."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, equal in enumerate(same):
            if equal:
                continue
            end = at + period
            smallest = not any(words[start : end - d] == words[start + d : end] for d in range(1, period))
            if at > start and end - start >= max(6, 4 * period) and smallest:
                found.append((start, end - start, period))
            start = at + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_comparing_all_words():
    rng, found = random.Random(5), 0
    for _ in range(3000):
        words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = words[at : at + rng.randint(1, 5)] * rng.randint(1, 6)
        runs = periodic_runs.runs_of(np.array([-1, *words, -2]))
        expected = plain_runs(words)
        assert [(s - 1, n, p) for s, n, p in zip(*(x.tolist() for x in runs))] == expected
        found += len(expected)
    assert found > 1000


def test_runs_of_odd_texts_and_what_is_left_of_them(spark):
    text = "\v one\ttwo two two two two two  é é\x1cé é 字\n"
    long = "a b c " * 60_000 + "end"
    rows = [(1, text), (1, text), (2, None), (3, ""), (4, " \n "), (5, long), (None, "x " * 6), (6, "x " * 5)]
    found = periodic_runs.find_runs(docs(spark, rows))
    assert sorted(found.columns) == sorted(["doc_id", "text", "secrets", "runs", "collapsed"])
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found.collect()]
    assert sorted(got, key=str) == sorted(
        [
            *[(1, [(1, 6, 1)], "one two é é\x1cé é 字")] * 2,
            *[(i, [], "") for i in (2, 3, 4)],
            (5, [(0, 180_000, 3)], "a b c end"),
            (None, [(0, 6, 1)], "x"),
            (6, [], "x x x x x"),
        ],
        key=str,
    )
    summary = periodic_runs.summarise_runs(docs(spark, [(7, "a " * 8 + "b c " * 4), (8, None)])).collect()
    assert [tuple(r)[:6] for r in summary] == [(7, 2, 0, 8, 1, 8000), (8, 0, None, None, None, None)]
    assert periodic_runs.find_runs(docs(spark, [])).count() == 0


def plain_audit(documents: list, filters: str) -> set:
    """Play every document through every order, one after another."""
    counts: dict = {}
    removed_by: dict = {}
    for part, failed, good, toxic in documents:
        for order in map("".join, permutations(filters)):
            gone = False
            for step, letter in enumerate(order, 1):
                count = counts.setdefault((part, order, step), [0] * 6)
                fails = letter in failed
                goes = fails and not gone
                removed_by[part, letter] = removed_by.get((part, letter), 0) + goes
                gone |= fails
                now = (not gone, goes, fails and not goes, failed == letter, goes and good, goes and toxic)
                count[:] = [a + bool(b) for a, b in zip(count, now)]
    return {(*key, *count, removed_by[key[0], key[1][key[2] - 1]]) for key, count in counts.items()}


def test_filter_audit_equals_playing_every_document_through_every_order(spark):
    rng = random.Random(2)
    failures = ["", "A", "B", "AC", "CA", "ABC"]
    rows = [(rng.choice(["", "web", "x"]), rng.choice(failures), rng.choice([True, False, None]), rng.random() < 0.3) for _ in range(200)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "part string, failed string, good boolean, toxic boolean, step int")
    found = filter_audit.audit_filters(table, "ABC").collect()
    assert len(found) == 3 * 6 * 3
    assert {tuple(r) for r in found} == plain_audit(rows, "ABC")
    assert filter_audit.audit_filters(table.limit(0), "ABC").count() == 0


def test_text_filters_and_copies(spark):
    texts = {
        1: None,
        2: "",
        3: " ".join(f"w{i}" for i in range(50)),
        4: " ".join(f"w{i % 32}" for i in range(50)),
        5: "AB" + "é" * 38,
        6: "ABC" + "é" * 37,
        7: "a|b",
        8: "a|b",
        None: "a|b",
    }
    table = spark.createDataFrame([(i, t, t or "") for i, t in texts.items()] + [(7, "a|b", "a|b")], "doc_id long, text string, digest string")
    failed = table.withColumn("failed", filter_audit.failed_text_filters(table["text"])).drop("text")
    got = sorted((r["doc_id"] or 0, r["failed"]) for r in filter_audit.with_copies_marked(spark, failed).collect())
    assert got == [(0, "AD"), (1, "A"), (2, "AE"), (3, ""), (4, "B"), (5, "A"), (6, "AC"), (7, "AD"), (7, "AD"), (8, "ADE")]


STATED = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
        ),
        lambda m: len(m[2]) >= 8,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
}


def plain_secrets(text: str) -> list[tuple[str, int, int]]:
    """Run the stated expressions one after another."""
    found = [
        (m.start(), k, kind, m.end())
        for k, (kind, (pattern, long_enough)) in enumerate(STATED.items())
        for m in pattern.finditer(text)
        if long_enough(m)
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_one_pass_finds_what_each_expression_finds():
    pieces = """password PassWd secret token api_key apiKEY pass AKIA AKI abc123 deadbeef Z9 ABCDEFGH1234 - _ : = ' " . é 漢 ſ K""".split()
    pieces += [" ", "  ", "\n", "0123456789abcdef" * 2, ":", "=", "= '"]
    scanner, rng, found = secret_scan.Scanner(), random.Random(4), 0
    rows = scanner.linked()
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        expected = plain_secrets(text)
        assert [span for span in scanner.scan(text, rows) if span[0] in STATED] == expected, text
        found += len(expected)
    assert found > 3000


def test_secrets_in_odd_texts(spark):
    key = "-----BEGIN RSA PRIVATE KEY-----"
    long = "é" * 200_000 + " token = abcdefgh " + "f" * 100_000
    rows = [(1, f"字 {key} ghp_{'a1' * 13}"), (2, None), (3, ""), (4, long), (None, "AKIA0123456789AB"), (4, "no secrets")]
    found = secret_scan.find_secrets(docs(spark, rows)).collect()
    assert [[tuple(s) for s in r["secrets"]] for r in found] == [
        [("private_key", 2, 33), ("host_token", 34, 64)],
        [],
        [],
        [("assign", 200_001, 200_017), ("hex", 200_018, 300_018)],
        [("access", 0, 16)],
        [],
    ]
    assert secret_scan.find_secrets(docs(spark, [])).count() == 0


@pytest.mark.parametrize("pattern", ["a*", "a(bc)*", "a{", "^a", "(a"])
def test_rules_that_cannot_be_scanned_in_one_pass_are_refused(pattern):
    with pytest.raises(ValueError):
        secret_scan.Scanner([secret_scan.Rule("x", pattern)])
