"""Multi-level columns: flatten nested structs to one level and conform to a target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Column levels that print as this label are placeholders and are skipped.
SKIPPED_LEVEL_LABELS = ("nan",)


def flat_names(schema: StructType, sep: str = "_") -> list[tuple[str, list[str]]]:
    """(flat name, path) for every leaf, in source order."""
    out: list[tuple[str, list[str]]] = []

    def walk(path: list[str], dtype) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(path + [f.name], f.dataType)
        else:
            name = sep.join(p for p in path if p not in SKIPPED_LEVEL_LABELS)
            out.append((name, path))

    for f in schema.fields:
        walk([f.name], f.dataType)
    return out


def flatten_columns(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace struct columns by their leaves named ``<level>_<level>...``.

    A null struct gives nulls in all its leaves. Two paths yielding the same
    name raise ``ValueError`` instead of silently shadowing one another.
    """
    pairs = flat_names(df.schema, sep)
    seen: dict[str, list[str]] = {}
    for name, path in pairs:
        if name in seen:
            raise ValueError(f"flattened name {name!r} produced by {seen[name]} and {path}")
        seen[name] = path
    cols: list[Column] = []
    for name, path in pairs:
        c = F.col(path[0])
        for p in path[1:]:
            c = c.getField(p)
        cols.append(c.alias(name))
    return df.select(*cols)


def conform_to_target(df: DataFrame, target_columns: Sequence[str]) -> DataFrame:
    """Keep the columns the target table also has (case-sensitive), in source order.

    Target columns the source lacks are left to the table's defaults.
    """
    wanted = set(target_columns)
    return df.select(*[c for c in df.columns if c in wanted])
