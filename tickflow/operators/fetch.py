"""Per-symbol fan-out of a caller's fetch function, run on executors.

Symbols are spread over ``partitions`` tasks (the partition count bounds the
load put on the vendor); each task calls the fetch function per symbol. A
failing symbol yields one row carrying its error, and the other symbols still
load. Functions here run in Python workers and are shipped by value.
"""

from __future__ import annotations

import sys
import traceback
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def paged(
    read_page: Callable[[str, int, int], pd.DataFrame], page_size: int
) -> Callable[[str], Iterator[pd.DataFrame]]:
    """A fetch function that requests pages of ``page_size`` until a short page ends the data.

    Each page is handed on as it arrives, so a task holds one page at a time.
    """

    def fetch(symbol: str) -> Iterator[pd.DataFrame]:
        page = 0
        while True:
            rows = read_page(symbol, page, page_size)
            yield rows
            if len(rows) < page_size:
                return
            page += 1

    return fetch


def _fan_out(fetch: Callable[[str], pd.DataFrame | Iterator[pd.DataFrame]], schema: StructType, symbol_col: str):
    names = schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for symbol in pdf[symbol_col]:
                try:
                    fetched = fetch(symbol)
                    for rows in [fetched] if isinstance(fetched, pd.DataFrame) else fetched:
                        yield rows.assign(**{symbol_col: symbol, "error": None}).reindex(columns=names)
                except Exception:
                    rows = pd.DataFrame({n: pd.Series([None], dtype="object") for n in names})
                    rows[symbol_col] = symbol
                    rows["error"] = traceback.format_exc(limit=3)
                    yield rows

    return run


def fetch_per_symbol(
    symbols: DataFrame,
    fetch: Callable[[str], pd.DataFrame | Iterator[pd.DataFrame]],
    row_schema: StructType,
    partitions: int = 16,
    symbol_col: str = "symbol",
) -> DataFrame:
    """Rows fetched for every symbol, plus ``symbol`` and an ``error`` column (null on success).

    ``fetch`` returns a symbol's rows at once or page by page. If a later page fails, the
    pages before it are kept and an error row follows."""
    fields = [f for f in row_schema.fields if f.name not in (symbol_col, "error")]
    out = StructType([StructField(symbol_col, StringType())] + fields + [StructField("error", StringType())])
    spread = symbols.select(symbol_col).distinct().repartition(partitions)
    return spread.mapInPandas(_fan_out(fetch, out, symbol_col), out)
