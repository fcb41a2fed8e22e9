"""As-of joins: put beside each event the state that was in force when it happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.time import bucket_start

CHUNK_MINUTES = 30


def join_as_of(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time: str = "time",
    state: str = "state",
    chunk_minutes: int = CHUNK_MINUTES,
) -> DataFrame:
    """Add to every event the latest ``state`` of the same ``keys`` that began no later than its ``time``.

    ``state`` is a struct column of ``states`` whose first field is the instant at which it
    begins; the greatest struct wins, so its other fields break ties. Events without a state,
    or with a null key or time, keep their row with a null state.

    Events and states pass by once, in order, with the last state carried along. That pass is cut
    into chunks of time, so a busy key is spread over many tasks; what was in force at the
    start of each chunk comes from a table with one row per key and chunk.
    """
    began = F.col(state)[states.schema[state].dataType.fieldNames()[0]]
    listed = states.where(began.isNotNull()).select(*keys, began.alias("__at"), F.lit(None).alias("__event"), state)
    told = events.select(*keys, F.col(time).alias("__at"), F.struct("*").alias("__event"), F.lit(None).alias(state))
    both = told.unionByName(listed).withColumn("__chunk", bucket_start("__at", chunk_minutes))

    # A state sorts before the events of the same instant.
    passing = Window.partitionBy(*keys, "__chunk").orderBy("__at", F.col("__event").isNotNull(), state)
    passing = passing.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = both.withColumn(state, F.last(state, ignorenulls=True).over(passing)).where("__event IS NOT NULL")

    earlier = Window.partitionBy(*keys).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = both.groupBy(*keys, "__chunk").agg(F.max(state).alias("__latest"))
    chunks = chunks.withColumn("__before", F.last("__latest", ignorenulls=True).over(earlier)).drop("__latest")
    joined = carried.join(chunks.where("__before IS NOT NULL"), [*keys, "__chunk"], "left")
    return joined.select("__event.*", F.coalesce(state, "__before").alias(state))
