"""Find credentials in texts with one automaton for all rules.

The patterns of all rules are compiled together: subset construction turns them into one
deterministic automaton over bytes, which is then minimised and kept as an array of
transitions. A text is read once, whatever the number of rules. A transition also says of
which rules a match has just ended, and a match's start is found by reading its own bytes
backwards.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.sources.tables import read_table

SPANS = "array<struct<kind string, start long, end long>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an ASCII ``pattern`` and the least length of one of its groups.

    Patterns may hold characters, ``\\xHH``, sets such as ``[^a-z_]``, groups of alternatives
    and the signs ``?``, ``*``, ``+``, ``{n}`` and ``{n,}``. Once a pattern is matched, whatever
    extends the match has to match as well, so that its end shows as soon as it is reached.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    any_case: bool = False


STATED_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
        any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    # The longest run counts, so its least length can be part of the pattern.
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Forms that tell a secret by themselves: private keys and the tokens of source code hosts.
RULES = (
    *STATED_RULES,
    Rule("private_key", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
    Rule("host_token", r"(gh[opsur]_|glpat-)[A-Za-z0-9_-]+", least=26),
)


class Places:
    """A pattern as a graph of places: the bytes that each takes and the places that may come next.

    Place 0 stands before the first byte; ``last`` are the places where a match is complete.
    """

    def __init__(self, rule: Rule):
        self.pattern, self.at, self.any_case = rule.pattern, 0, rule.any_case
        self.takes: list[frozenset[int]] = [frozenset()]
        self.next: dict[int, set[int]] = defaultdict(set)
        optional, first, self.last = self._choice()
        if optional or self.at < len(self.pattern):
            raise ValueError(f"rule {rule.kind!r}: pattern can be empty or cannot be read at {self.at}")
        self.next[0] |= first
        closed = all(self.next[place] <= self.last for place in self.last)
        if not closed:
            raise ValueError(f"rule {rule.kind!r}: a complete match can go on without being complete")
        self.before: dict[int, set[int]] = defaultdict(set)
        for place, following in list(self.next.items()):
            for other in following:
                self.before[other].add(place)

    # Each part of a pattern is given as: can it be empty, its first places, its last places.
    def _choice(self) -> tuple[bool, set[int], set[int]]:
        optional, first, last = self._sequence()
        while self.pattern[self.at : self.at + 1] == "|":
            self.at += 1
            also, more_first, more_last = self._sequence()
            optional, first, last = optional or also, first | more_first, last | more_last
        return optional, first, last

    def _join(self, left: tuple, right: tuple) -> tuple[bool, set[int], set[int]]:
        for place in left[2]:
            self.next[place] |= right[1]
        first = left[1] | right[1] if left[0] else left[1]
        last = left[2] | right[2] if right[0] else right[2]
        return left[0] and right[0], first, last

    def _sequence(self) -> tuple[bool, set[int], set[int]]:
        joined = (True, set(), set())
        while self.pattern[self.at : self.at + 1] not in ("", "|", ")"):
            joined = self._join(joined, self._repeated())
        return joined

    def _repeated(self) -> tuple[bool, set[int], set[int]]:
        begin = self.at
        optional, first, last = self._one()
        sign = re.compile(r"[?*+]|\{(\d+)(,?)\}").match(self.pattern, self.at)
        if not sign:
            return optional, first, last
        part = (optional, first, last)
        for _ in range(int(sign[1] or 1) - 1):
            self.at = begin
            again = self._one()
            part, (optional, first, last) = self._join(part, again), again
        self.at = sign.end()
        if sign[0] in "*+" or sign[2]:
            for place in last:
                self.next[place] |= first
        return part[0] or sign[0] in "?*", part[1], part[2]

    def _one(self) -> tuple[bool, set[int], set[int]]:
        if self.pattern[self.at] == "(":
            self.at += 1
            inner = self._choice()
            if self.pattern[self.at : self.at + 1] != ")":
                raise ValueError(f"{self.pattern!r} has a group without an end")
            self.at += 1
            return inner
        character = re.compile(r"\[\^?\]?[^]]*\]|\\x[0-9A-Fa-f]{2}|\\[^A-Za-z0-9]|[^\\\[(){}?*+.^$|]")
        found = character.match(self.pattern, self.at)
        if not found:
            raise ValueError(f"cannot read {self.pattern!r} at {self.at}")
        self.at = found.end()
        taken = re.compile(found[0].encode(), re.IGNORECASE if self.any_case else 0)
        self.takes.append(frozenset(b for b in range(256) if taken.fullmatch(bytes([b]))))
        return False, {len(self.takes) - 1}, {len(self.takes) - 1}

    def step(self, places: frozenset[int], byte: int) -> frozenset[int]:
        return frozenset(p for place in places for p in self.next[place] if byte in self.takes[p])

    def start_of(self, data: bytes, end: int, least: int) -> int:
        """Where the longest match that ends at ``end`` and starts at ``least`` or later begins."""
        places, start = self.last, end
        for at in range(end - 1, least - 1, -1):
            here = {place for place in places if data[at] in self.takes[place]}
            places = {before for place in here for before in self.before[place]}
            if 0 in places:
                start = at
            if not places:
                break
        return start


class Scanner:
    """One minimal automaton for many rules.

    ``columns`` maps a byte to its column, shared by all bytes that no rule tells apart.
    ``moves[state, column]`` is the next state and ``ended[state, column]`` tells by bits of
    which rules a match ends before that byte. The last column stands for the end of the text.
    """

    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = tuple(rules)
        self.places = [Places(rule) for rule in rules]
        self.moves, self.ended = self._minimal(*self._determined())

    def _advance(self, place: Places, alive: frozenset[int], byte: int) -> tuple[frozenset[int], bool]:
        """A rule's places after one more byte, and whether a match ended before it."""
        begin = frozenset([0])
        open_match = bool(alive & place.last)
        after = place.step(alive if open_match else alive | begin, byte)
        ended = open_match and not after
        if ended:
            after = place.step(begin, byte)
        # Once a match is complete, later starts inside it no longer count.
        return (after & place.last or after), ended

    def _determined(self) -> tuple[np.ndarray, np.ndarray]:
        """Subset construction: every set of places that some text can reach becomes a state."""
        marks = [tuple(byte in taken for place in self.places for taken in place.takes) for byte in range(256)]
        column = {mark: k for k, mark in enumerate(dict.fromkeys(marks))}
        sample = [marks.index(mark) for mark in column]
        self.columns = bytes(column[mark] for mark in marks)
        start = tuple(frozenset() for _ in self.places)
        number, waiting = {start: 0}, [start]
        moves, ended = [], []
        steps: dict[tuple, tuple] = {}
        for state in waiting:
            row, ends = [], []
            for byte in sample:
                after, bits = [], 0
                for k, alive in enumerate(state):
                    key = (k, alive, byte)
                    if key not in steps:
                        steps[key] = self._advance(self.places[k], alive, byte)
                    after.append(steps[key][0])
                    bits |= steps[key][1] << k
                after = tuple(after)
                if after not in number:
                    number[after] = len(number)
                    waiting.append(after)
                row.append(number[after])
                ends.append(bits)
            still_open = sum(bool(alive & place.last) << k for k, (alive, place) in enumerate(zip(state, self.places)))
            moves.append([*row, 0])
            ended.append([*ends, still_open])
        return np.array(moves), np.array(ended)

    @staticmethod
    def _minimal(moves: np.ndarray, ended: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge states that no text can tell apart, by refining classes until none splits."""
        classes, count = np.unique(ended, axis=0, return_inverse=True)[1].reshape(-1), 0
        while classes.max() + 1 > count:
            count = classes.max() + 1
            classes = np.unique(np.column_stack([classes, classes[moves]]), axis=0, return_inverse=True)[1].reshape(-1)
        # The first state stays the first.
        order = np.argsort(np.unique(classes, return_index=True)[1])
        renamed = np.empty_like(order)
        renamed[order] = np.arange(len(order))
        classes = renamed[classes]
        one_of = np.unique(classes, return_index=True)[1]
        return classes[moves[one_of]], ended[one_of]

    def linked(self) -> list:
        """The automaton for reading: each state is a list of the states that follow it.

        Where a match ends the entry is None instead, so that reading stops only there."""
        rows: list[list] = [[] for _ in self.moves]
        for row, after, ended in zip(rows, self.moves.tolist(), self.ended.tolist()):
            row.extend(None if ends else rows[state] for state, ends in zip(after, ended))
            row.append((after, ended))
        return rows

    def ends(self, data: bytes, rows: list) -> Iterator[tuple[int, int]]:
        """(position, rules as bits) wherever matches end, in one pass."""
        row = rows[0]
        for at, column in enumerate(data.translate(self.columns)):
            following = row[column]
            if following is None:
                after, ended = row[-1]
                yield at, ended[column]
                following = rows[after[column]]
            row = following
        if row[-2] is None:
            yield len(data), row[-1][1][-1]

    def scan(self, text: str, rows: list) -> list[tuple[str, int, int]]:
        """Kind, start and end in code points of every secret, by start and then by rule."""
        data = text.encode("utf-8", "replace")
        free = [0] * len(self.rules)
        found = []
        for end, bits in self.ends(data, rows):
            for k, rule in enumerate(self.rules):
                if not bits >> k & 1:
                    continue
                start = self.places[k].start_of(data, end, free[k])
                free[k] = end
                length = end - start
                if rule.group:
                    match = re.compile(rule.pattern.encode(), re.IGNORECASE if rule.any_case else 0).fullmatch(
                        data, start, end
                    )
                    length = len(match[rule.group])
                if length >= rule.least:
                    found.append((start, k, end))
        found.sort()
        if len(data) > len(text):
            # Bytes that continue a character do not count.
            edges = sorted({0, *(x[0] for x in found), *(x[2] for x in found)})
            sizes = [len(data[a:b].decode("utf-8")) for a, b in pairwise(edges)]
            place = dict(zip(edges, np.cumsum([0, *sizes]).tolist()))
            found = [(place[start], k, place[end]) for start, k, end in found]
        return [(self.rules[k].kind, start, end) for start, k, end in found]


def find_secrets(documents: DataFrame, text_column: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``secrets`` to every row: kind, start and end (exclusive) of each, in code points.

    Matches of one rule do not overlap; those of different rules may. They are ordered by
    start, then in the order of the rules. Null and empty texts have none. A column
    ``secrets`` of the input is replaced.
    """
    scanner = Scanner(rules)

    @F.arrow_udf(SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rows = scanner.linked()
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for texts in batches:
            found = (scanner.scan(text.as_py() or "", rows) for text in texts)
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in some] for some in found]
            yield pa.array(spans, pa.list_(kind))

    return documents.withColumn("secrets", scan(F.col(text_column)))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of the stated kinds each document holds, a digest of where, and all that were found."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = [rule.kind for rule in STATED_RULES]
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    stated = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(written(stated), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
