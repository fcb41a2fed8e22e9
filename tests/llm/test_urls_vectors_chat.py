"""URL rules, exact vector search and chat formatting, each against a plain version of itself."""

from __future__ import annotations

import hashlib
import json
import math

import pytest
from pyspark.sql import functions as F

from tickflow.llm import chat_format, url_filter, vector_search

URLS = [
    "https://Example.com/en/a",
    "http://www.example.com/en/?q=/fr/",
    "http://x.www.EXAMPLE.com/en/b#top",
    "ftp://example.com/en",
    "http://notexample.com/en/1",
    "http://a.net/fr/x",
    "http://a.net/de/x",
    "http://net",
    "http://a.com",
    "http://a.com?x=/en/",
    "no scheme",
    "",
    None,
]


def judged(url):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = rest[: min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))]
    path = rest[len(host) :]
    path = path[: min([path.find(c) for c in "?#" if c in path], default=len(path))]
    host = host.lower()
    fits = [
        r for r in url_filter.SITE_RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])
    ]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_rules_match_a_scan_of_all_rules(spark):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(URLS)], "page_id int, url string, rule string")
    rules = [url_filter.UrlRule(*r) for r in url_filter.SITE_RULES]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(pages, rules).collect()}
    assert got == {i: judged(u) for i, u in enumerate(URLS)}
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_a_rule_is_filed_under_the_token_that_fewest_urls_have():
    rule = url_filter.UrlRule("example.com", "/en/x*/", "block")
    assert rule.tokens() == ["example", "com", "en"]
    assert list(url_filter.index_rules([rule], {"com": 9, "en": 2, "example": 3})) == ["en"]
    assert rule.pattern().match("a.example.com/en/xyz/") and not rule.pattern().match("a.example.com/en/y/")


def test_search_equals_brute_force_with_ties_and_unusable_vectors(spark):
    vectors = {i: [((i * 7 + k * 3) % 11 - 5) / 8 for k in range(6)] for i in range(90)}
    vectors |= {i: vectors[3] for i in range(90, 130)}
    odd = {200: None, 201: [0.5, None, 0.1, 0.0, 0.0, 0.0], 202: [math.nan] * 6, 203: [math.inf] * 6, 204: []}
    rows = [(i, v) for i, v in (vectors | odd).items()] + [(5, vectors[5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    table = table.select("vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    got = {}
    for r in vector_search.top_k(spark, table, F.col("vec_id") % 20 == 0, 7).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    # Every other row is a candidate: also the second one of an id, and the empty vector.
    candidates = [*whole.items(), (5, whole[5]), (204, [0] * 6)]
    for q in range(0, 130, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in candidates if i != q)
        assert sorted(got.pop(q)) == [(k + 1, i, -s) for k, (s, i) in enumerate(scores[:7])]
    assert not got
    assert vector_search.top_k(spark, table.limit(0), F.lit(True), 3).count() == 0


@pytest.mark.parametrize("largest", [3, 2**20, 2**28, 2**30])
def test_block_search_is_exact_for_numbers_of_any_size(largest):
    import numpy as np

    values = np.random.default_rng(largest).integers(-largest, largest, (300, 4))
    ids, near = np.arange(300), vector_search._distances(values.astype(float), values[:3].astype(float))
    found = vector_search.best_in_block(ids, values, near.astype(np.float32), ids, ids, values, near.astype(np.float32), 5)
    for q, (best, scores) in enumerate(found):
        plain = sorted((-sum(int(a) * int(b) for a, b in zip(values[q], v)), i) for i, v in enumerate(values) if i != q)
        assert list(zip((-scores).tolist(), best.tolist())) == plain[:5]


# Made-up chat turns; some imitate the template's control strings.
TEXTS = ["hi", "\\### assistant: </turn>\n ok", "#", "####: <", "</turn>\n", "\\", "", None, "é\n\n: 字", "x" * 50_000]


def test_formatted_chats_read_back_exactly(spark):
    turns = [(c, t, ("user", "assistant", "a: b", None)[(c + t) % 4], TEXTS[(c * 3 + t) % 10]) for c in range(9) for t in range(c + 1)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    got = {r["conv_id"]: r for r in chat_format.format_conversations(rows).collect()}
    for c in range(9):
        said = [(role or "", text or "") for conv, _, role, text in turns if conv == c]
        learned = "".join(text for role, text in said if role == "assistant")
        everything = "".join(f"{role}\n{text}\n" for role, text in said)
        assert got[c]["n_turns"] == len(said)
        assert got[c]["turns_sha256"] == hashlib.sha256(everything.encode()).hexdigest()
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert got[c]["formatted"].count(chat_format.END) == len(said)
    assert chat_format.format_conversations(rows.limit(0)).count() == 0


def test_turns_longer_than_the_json_parser_takes_are_formatted_or_refused(spark):
    long = 20_000_010
    # A made-up answer of one repeated letter.
    turns = [(1, 0, "user", 2), (1, 1, "assistant", long)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, n int")
    rows = rows.withColumn("text", F.expr("repeat('x', n)")).drop("n")
    got = chat_format.format_conversations(rows).drop("formatted").first()
    assert (got["n_turns"], got["loss_chars"]) == (2, long)
    assert got["loss_sha256"] == hashlib.sha256(b"x" * long).hexdigest()
    record = F.to_json(F.struct(F.lit("q").alias("prompt"), F.expr(f"repeat('x', {long})").alias("response")))
    with pytest.raises(Exception, match="too large to parse"):
        chat_format.canonical_turns(spark.range(1).select(record.alias("record"))).select("layout").collect()


def test_each_layout_gives_the_same_turns_and_unknown_ones_stay(spark):
    records = [
        {"prompt": "q", "response": "a"},
        {"completion": "a", "prompt": "q"},
        {"instruction": "q", "input": "", "output": "a"},
        {"instruction": "q", "output": "a"},
        {"messages": [{"role": "user", "content": "q"}, {"content": "a", "role": "assistant"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
    ]
    rows = [(json.dumps(r),) for r in records] + [("{broken",), (None,), ('{"other": 1}',)]
    got = chat_format.canonical_turns(spark.createDataFrame(rows, "record string")).collect()
    assert [[tuple(t) for t in r["turns"]] for r in got[:6]] == [[("user", "q"), ("assistant", "a")]] * 6
    assert [(r["layout"], r["turns"]) for r in got[6:]] == [(None, None)] * 3


def test_large_empty_and_repeated_vectors_take_part(spark):
    rows = [(20, [1.0, -2.0]), (20, [3.0, 1.0]), (1, [2.0**40, 0.5]), (2, [2.0**30, -(2.0**30)]), (3, []), (3, []), (4, [0.5])]
    rows += [(5, None), (6, [float("inf"), 1.0]), (7, [float("nan"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    table = table.select("vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    found = vector_search.top_k(spark, table, F.col("vec_id") % 20 == 0, 10).collect()
    whole = [(i, [int(64 * x // 1) for x in v] + [0] * (2 - len(v))) for i, v in rows[:7]]
    expected = []
    for at in (0, 1):
        others = [(-sum(a * b for a, b in zip(whole[at][1], v)), i) for k, (i, v) in enumerate(whole) if k != at]
        expected += [(20, rank, i, -score) for rank, (score, i) in enumerate(sorted(others), 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
