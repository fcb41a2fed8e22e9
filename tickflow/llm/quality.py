"""Text quality by a sparse ensemble of rules over simple statistics of a text.

A small forest is grown on labelled documents, and every path from a root becomes a rule: a
conjunction of thresholds such as ``symbols <= 0.02 AND shouting > 0.3``. Logistic regression
with a lasso penalty weighs the rules and drops most of them. The few that remain are compiled
into one Spark column over the statistics.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.config import new_work_dir
from tickflow.llm.splits import held_out
from tickflow.sources.tables import read_table

# At most so many labelled documents are learned from, by hash of their id.
TRAINING_ROWS = 20_000
TREES = 20
DEPTH = 3
LASSO = 0.002
GOOD_FROM = 0.5

Rule = tuple[tuple[str, str, float], ...]

_PATH = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)")


# Classes of a text's bytes. Bytes beyond ASCII count as letters, once per character.
_INSIDE, _BLANK, _LETTER, _CAPITAL, _DIGIT, _STOP, _MARK, _SYMBOL = range(8)
STATISTICS = (
    "words",
    "word_length",
    "letters",
    "capitals",
    "shouting",
    "digits",
    "symbols",
    "symbol_runs",
    "lone_symbols",
    "sentence_ends",
    "repeated_words",
    "distinct_lines",
)


def byte_classes() -> np.ndarray:
    classes = np.full(256, _SYMBOL, np.uint8)
    for members, number in (
        (string.whitespace, _BLANK),
        (string.ascii_lowercase, _LETTER),
        (string.ascii_uppercase, _CAPITAL),
        (string.digits, _DIGIT),
        (".?!", _STOP),
        (",;:'\"()-", _MARK),
    ):
        classes[list(members.encode())] = number
    classes[0x80:0xC0], classes[0xC0:] = _INSIDE, _LETTER
    return classes


def statistics(text: str | None, classes: np.ndarray) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for a whole text; all are 0 for a null or empty one."""
    words = (text or "").split()
    if not words:
        return (0.0,) * len(STATISTICS)
    kinds = classes[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    counts = np.bincount(kinds, minlength=8).tolist()
    chars = sum(counts[_BLANK:])
    letters = counts[_LETTER] + counts[_CAPITAL]
    kinds = np.concatenate([[_BLANK], kinds, [_BLANK]]).astype(np.uint8)
    blank, capital, mark = kinds == _BLANK, kinds == _CAPITAL, kinds >= _STOP
    lone = blank[:-2] & mark[1:-1] & blank[2:]
    lines = text.split("\n")
    return (
        float(len(words)),
        letters / len(words),
        letters / chars,
        counts[_CAPITAL] / max(letters, 1),
        np.count_nonzero(capital[1:] & capital[:-1]) / len(words),
        counts[_DIGIT] / chars,
        counts[_SYMBOL] / len(words),
        np.count_nonzero(mark[1:] & mark[:-1]) / len(words),
        np.count_nonzero(lone) / len(words),
        np.count_nonzero((kinds[:-1] == _STOP) & blank[1:]) / len(words),
        sum(map(eq, words, islice(words, 1, None))) / len(words),
        len(set(lines)) / len(lines),
    )


def with_statistics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the struct ``_statistics`` to every row."""
    classes = byte_classes()

    @F.arrow_udf(f"struct<{', '.join(f'{name} double' for name in STATISTICS)}>")
    def measure(texts: pa.Array) -> pa.Array:
        rows = np.array([statistics(text.as_py(), classes) for text in texts]).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], names=list(STATISTICS))

    return documents.withColumn("_statistics", measure(F.col(text_column)))


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; each is a list of conditions (statistic, ``<=`` or ``>``, threshold) that all must hold."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, prefix: str = "") -> Column:
        """The score as a column over the statistics, whose names may need a ``prefix``."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total += F.when(holds(rule, prefix), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule, prefix: str = "") -> Column:
    checks = [F.col(prefix + name) <= limit if sign == "<=" else F.col(prefix + name) > limit for name, sign, limit in rule]
    return reduce(Column.__and__, checks)


def rules_of(forest_text: str, names: Sequence[str]) -> list[Rule]:
    """Every path of a forest's printed trees as a rule."""
    rules, path = {}, []
    for line in forest_text.splitlines():
        found = _PATH.match(line)
        if not found:
            continue
        indent, feature, sign, threshold = found.groups()
        path = [step for step in path if step[0] < len(indent)]
        path.append((len(indent), (names[int(feature)], sign, float(threshold))))
        rules[tuple(sorted({condition for _, condition in path}))] = None
    return list(rules)


def learn(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Learn from ``text`` of documents whose ``doc_id`` has a ``label`` of 0 or 1.

    Without both labels there is nothing to tell apart: every text then scores the share
    of ones, or 0.5 if nothing is labelled.
    """
    sample = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "label")
    folder = new_work_dir(spark, "quality")
    labelled = documents.join(F.broadcast(sample.limit(TRAINING_ROWS)), "doc_id")
    measured = with_statistics(labelled).select(F.col("label").cast("double").alias("label"), "_statistics.*")
    measured.write.parquet(f"{folder}/statistics")
    table = spark.read.parquet(f"{folder}/statistics")
    good = table.agg(F.avg("label")).first()[0]
    if good in (None, 0.0, 1.0):
        return RuleEnsemble({None: 0.0, 0.0: -20.0, 1.0: 20.0}[good], {})

    names = list(STATISTICS)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1)
    inputs = VectorAssembler(inputCols=names, outputCol="features").transform(table)
    rules = rules_of(forest.fit(inputs).toDebugString, names)
    table.select("label", *[holds(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)]).write.parquet(
        f"{folder}/rules"
    )
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(
        spark.read.parquet(f"{folder}/rules")
    )
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=50).fit(held.select("label", "features"))
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients.toArray()) if w}
    return RuleEnsemble(float(fitted.intercept), weights)


def score_quality(documents: DataFrame, model: RuleEnsemble, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``GOOD_FROM`` on) to every row.

    Null and empty texts are scored like any other. Columns of those two names are replaced.
    """
    kept = [c for c in documents.columns if c not in ("score", "predicted") or c == text_column]
    measured = with_statistics(documents.select(kept), text_column)
    return (
        measured.withColumn("score", model.score("_statistics."))
        .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
        .drop("_statistics")
    )


def learn_from_tables(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """The quality model of the corpus, from its labelled rows that are not held out."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return learn(spark, documents, labels.where(~held_out()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", held_out().alias("held_out"), "text")
    scored = score_quality(documents, learn_from_tables(spark, data_dir))
    return scored.select("doc_id", "held_out", "score", "predicted")
