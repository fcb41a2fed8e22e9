"""What each text filter removes, in every order in which the filters could be applied.

A document is described by the filters that it fails. Documents of one part of the corpus
that fail the same filters are counted once as a cell, and each cell is then played through
all orders: a fold over an order's steps tells what happens to the cell at each step. The
results of a part's cells have one struct for each order and step, and are added up element
by element. All of it is Spark SQL expressions, and only counts leave the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.config import new_work_dir
from tickflow.sources.tables import read_table

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
STEP = "struct<" + ", ".join(["filter_order: string", "step: int", *(f"{name}: bigint" for name in COUNTS)]) + ">"

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5


def _steps_of(cell: Column, order: Column) -> Column:
    """What happens to a cell at each step of one order."""

    def play(before: Column, letter: Column) -> Column:
        gone, fails = before["gone"], F.contains(cell["failed"], letter)
        count = lambda which, of="documents": F.when(which, cell[of]).otherwise(0)
        step = F.struct(
            order,
            F.size(before["steps"]) + 1,
            count(~gone & ~fails),
            count(~gone & fails),
            count(gone & fails),
            count(cell["failed"] == letter),
            count(~gone & fails, "good"),
            count(~gone & fails, "toxic"),
        ).cast(STEP)
        return F.struct((gone | fails).alias("gone"), F.concat(before["steps"], F.array(step)).alias("steps"))

    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<{STEP}>").alias("steps"))
    return F.aggregate(F.split(order, ""), start, play, lambda end: end["steps"])


def audit_filters(documents: DataFrame, filters: Sequence[str]) -> DataFrame:
    """One row per part, order of the ``filters`` (single letters) and step, with document counts.

    ``documents`` has ``part``, ``failed`` (the letters of the filters that the document
    fails, each once and in any order), ``good`` and ``toxic`` (booleans; null is false).
    ``kept`` are left after the step and ``removed`` go at it; ``redundant`` fail the
    step's filter but went before, and ``unique_fails`` fail no other filter. ``good_lost`` and
    ``toxic_lost`` are the removed ones of that kind. ``shapley`` is what the step's filter removes
    in all orders together: divided by their number, its fair share of the removals.
    Without documents there are no parts and no rows. The rows grow with the factorial of the
    number of filters, so this is meant for up to six.
    """
    orders = F.split(F.lit(" ".join(map("".join, permutations(filters)))), " ")
    failed = F.array_join(F.sort_array(F.split("failed", "")), "")
    cells = documents.groupBy("part", failed.alias("failed")).agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    # A part has at most as many cells as there are sets of filters.
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("cells"))
    played = F.transform("cells", lambda cell: F.flatten(F.transform(orders, lambda order: _steps_of(cell, order))))
    add = lambda a, b: F.struct(
        a["filter_order"].alias("filter_order"), a["step"].alias("step"), *[(a[x] + b[x]).alias(x) for x in COUNTS]
    )
    merged = F.aggregate(
        F.slice("played", F.lit(2), F.size("played")), F.get("played", F.lit(0)), lambda a, b: F.zip_with(a, b, add)
    )
    # The outer form spares a filter that would add everything up a second time.
    steps = parts.select("part", played.alias("played")).select("part", F.inline_outer(merged))
    own_filter = F.substring("filter_order", F.col("step"), F.lit(1))
    shapley = F.sum("removed").over(Window.partitionBy("part", own_filter))
    return steps.select("part", "filter_order", "step", *COUNTS, shapley.alias("shapley"))


def failed_text_filters(text: Column) -> Column:
    """Letters of the filters that look at a text alone: A too short, B repetitive, C too many
    capitals, D special characters. A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    failures = {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals > MAX_CAPITAL_PERCENT * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }
    return F.concat(*[F.when(fails, letter).otherwise("") for letter, fails in failures.items()])


def with_copies_marked(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Add the letter E to ``failed`` where a document with a smaller id has the same ``digest``.

    Rows that share both id and digest count alike; a row without an id has no smaller ones."""
    firsts = documents.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    marked = F.concat("failed", F.when(copy, "E").otherwise(""))
    # By digest and id together, the copies of a very common text spread over all tasks.
    return documents.join(firsts, ["digest", "doc_id"], "left").withColumn("failed", marked).drop("first")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit five text filters in all 120 orders, for each source of documents."""
    documents = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "filter-failures")
    documents.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        failed_text_filters(F.col("text")).alias("failed"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"),
    ).write.parquet(folder)
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    failures = with_copies_marked(spark, spark.read.parquet(folder)).join(labels, "doc_id", "left")
    return audit_filters(failures, "ABCDE")
