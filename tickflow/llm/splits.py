"""The fixed split between rows that models learn from and rows kept for testing them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 3
HELD_OUT_FOLD = 1


def held_out(id_column: str = "doc_id") -> Column:
    """True for the third of ids that no model may learn from (by checksum of the id's text)."""
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(FOLDS)) == HELD_OUT_FOLD
