"""Find stretches of text that repeat the same few words over and over.

A run is a stretch of words with a small period: words that lie a period apart are equal,
and no word on either side goes on like that. It holds two equal word sequences, one period
apart, that can be extended neither to the left nor to the right: a maximal pair. All such
pairs are read off the tree of common prefixes (LCP intervals) of the text's suffixes, from
the longest shared sequences to the shortest. Each interval lists where its sequence occurs
and which word stands to the left; where intervals merge, occurrences that were apart until
then and have different words to their left form maximal pairs. A pair close enough for its
length is a whole run, so nothing has to be extended.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start long, length long, period long>>"
# A run has so many words at least, and repeats its period so many times.
MIN_WORDS = 6
MIN_REPEATS = 4
# The two sequences of a pair are a period shorter than their run. The shortest runs of any
# period have pairs of at least this many words.
SHORTEST_PAIR = min(max(MIN_WORDS, MIN_REPEATS * period) - period for period in range(1, MIN_WORDS + 1))
# Bytes of text whose suffixes are sorted together.
STEP_BYTES = 4_000_000


def repeated_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in sorted order of the suffixes whose first words occur more than once, and for each
    whether it begins like the one before it: where not, they share fewer than ``SHORTEST_PAIR`` words.

    Sorts by the first word, then by twice as many each time, and only what is not yet told apart."""
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    begins = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    rank = np.empty(len(words), np.int64)
    rank[order] = np.maximum.accumulate(np.where(begins, np.arange(len(words)), 0))
    known, shared = 1, None
    while True:
        alone = begins & np.append(begins[1:], True)
        order, begins = order[~alone], begins[~alone]
        if shared is None and 2 * known > SHORTEST_PAIR:
            # From here on, suffixes that differ in these words never meet in an interval of use.
            shared = (order.copy(), rank[order])
        if not len(order):
            break
        groups = rank[order]
        # The last word is unique, so a suffix that is not yet alone has all the words looked at here.
        following = rank[order + known]
        sorting = np.lexsort((following, groups))
        order, groups, following = order[sorting], groups[sorting], following[sorting]
        new_group = np.concatenate([[True], groups[1:] != groups[:-1]])
        begins = new_group | np.concatenate([[True], following[1:] != following[:-1]])
        at = np.arange(len(order))
        rank[order] = groups + np.maximum.accumulate(np.where(begins, at, 0)) - np.maximum.accumulate(
            np.where(new_group, at, 0)
        )
        known *= 2
    if shared is None:
        return np.empty(0, np.int64), np.empty(0, bool)
    places, groups = shared
    sorting = np.argsort(rank[places])
    groups = groups[sorting]
    return places[sorting], np.concatenate([[False], groups[1:] == groups[:-1]])


def common_prefixes(words: list[int], places: list[int], shares: list[bool]) -> list[int]:
    """How many words each suffix shares with the one before it in sorted order; 0 where few are.

    In order of the text, each count is at most one less than the one before, so every word is
    compared about once."""
    before = {place: (k, places[k - 1]) for k, place in enumerate(places) if shares[k]}
    counts, common, last = [0] * len(places), 0, -2
    for place in sorted(before):
        k, other = before[place]
        common = max(common - (place - last), 0)
        while words[place + common] == words[other + common]:
            common += 1
        counts[k], last = common, place
    return counts


def maximal_pairs(words: list[int], places: list[int], counts: list[int]) -> Iterator[tuple[int, int, int]]:
    """(start, end, distance) of the maximal pairs that are close enough to make a run."""
    # Intervals still open, each with its occurrences in order and the count shared with the next one.
    waiting: list[tuple[list[int], int]] = []
    for k, place in enumerate(places):
        occurrences, shared = [place], counts[k + 1] if k + 1 < len(places) else 0
        if waiting and counts[k] < SHORTEST_PAIR:
            waiting = []
        while waiting and waiting[-1][1] >= shared:
            earlier, common = waiting.pop()
            few, many = sorted((occurrences, earlier), key=len)
            reach = common // (MIN_REPEATS - 1)
            for here in few:
                at = bisect_left(many, here)
                # Within a run its sequence occurs once a period, so the nearest occurrence decides.
                for other in many[max(at - 1, 0) : at + 1]:
                    distance = abs(here - other)
                    if distance <= reach and common + distance >= MIN_WORDS and words[here - 1] != words[other - 1]:
                        start = min(here, other)
                        yield start, start + distance + common, distance
            for here in few:
                insort(many, here)
            occurrences = many
        waiting.append((occurrences, shared))


def runs_of(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in a sequence of word numbers, ordered by start and period.

    Numbers below zero are borders: each occurs once, and one stands at either end."""
    places, shares = repeated_suffixes(words)
    listed, places = words.tolist(), places.tolist()
    periods: dict[tuple[int, int], int] = {}
    for start, end, distance in maximal_pairs(listed, places, common_prefixes(listed, places, shares.tolist())):
        # Multiples of the period make pairs with the same ends.
        periods[start, end] = min(distance, periods.get((start, end), distance))
    found = np.array([(start, end - start, period) for (start, end), period in periods.items()], np.int64).reshape(-1, 3)
    return tuple(found[np.lexsort((found[:, 2], found[:, 0]))].T)


def runs_of_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text and its words without their repetitions, for texts that have no nulls."""
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    filled = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[coded.indices.to_numpy()]
    row = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))[filled]
    # A border before each text, and one at the very end; words of different texts never count as equal.
    words = np.full(len(row) + len(texts) + 1, 0, np.int64)
    counts = np.bincount(row, minlength=len(texts))
    borders = np.append(0, np.cumsum(counts + 1))
    is_word = np.ones(len(words), bool)
    is_word[borders] = False
    words[borders] = -1 - np.arange(len(borders))
    words[is_word] = row * len(coded.dictionary) + coded.indices.to_numpy()[filled]

    start, length, period = runs_of(words)
    owner = np.searchsorted(borders, start) - 1
    found = pa.StructArray.from_arrays(
        [pa.array(start - borders[owner] - 1), pa.array(length), pa.array(period)], names=["start", "length", "period"]
    )
    runs = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32), found)

    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    stays = (np.cumsum(change[:-1]) == 0)[is_word]
    filled[filled] = stays
    ends = np.append(0, np.cumsum(np.bincount(row[stays], minlength=len(texts)))).astype(np.int32)
    kept = pa.ListArray.from_arrays(ends, split.flatten().filter(pa.array(filled)))
    return runs, pc.binary_join(kept, " ")


def find_runs(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add to every row its ``runs`` and the text with each run ``collapsed`` to one period.

    A run is a longest stretch of at least ``MIN_WORDS`` words that repeats its period, the
    smallest there is, at least ``MIN_REPEATS`` times. Runs are ordered by ``start`` (a word number
    from 0), then by period, and may overlap. Words are what white space of ASCII separates;
    ``collapsed`` joins those left by single spaces. Null and empty texts have no runs and
    collapse to an empty text. Columns of these two names in the input are replaced.
    """

    @F.arrow_udf(f"struct<runs: {RUNS}, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        rows = max(1, int(STEP_BYTES * len(texts) / (texts.nbytes + 1)))
        parts = [runs_of_texts(texts.slice(at, rows)) for at in range(0, len(texts) or 1, rows)]
        runs, collapsed = (pa.concat_arrays(column) for column in zip(*parts))
        return pa.StructArray.from_arrays([runs, collapsed], names=["runs", "collapsed"])

    found = documents.withColumn("_found", search(F.col(text_column)))
    return found.withColumns({"runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed")}).drop("_found")


def summarise_runs(documents: DataFrame) -> DataFrame:
    """For each document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of runs equally long the first counts, then the one with the smaller period. ``exponent_milli``
    is how often it repeats its period, in thousandths.
    """
    found = find_runs(documents.select("doc_id", "text"))
    order = lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))
    longest = F.array_max(F.transform("runs", order))
    line = lambda r: F.concat(F.concat_ws(",", *(r[x].cast("string") for x in ("start", "length", "period"))), F.lit("\n"))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
