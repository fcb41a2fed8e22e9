"""Numeric coercions for prices and volumes arriving as JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.schemas import PRICE

NUMERIC_PATTERN = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_scaled_base64(col: Column | str, scale: int = 2) -> Column:
    """Base64 of a big-endian two's-complement unscaled integer -> decimal(18, scale).

    This is how change capture encodes DECIMAL columns without a decimal mode:
    'CeI=' is 0x09E2 = 2530, i.e. 25.30 at scale 2. Leading bytes that only repeat
    the sign are dropped; a number of more than eight bytes or invalid input gives null.
    """
    raw = F.try_to_binary(_c(col), F.lit("base64"))
    hx = F.regexp_replace(F.hex(raw), "^((00)+(?=[0-7])|(FF)+(?=[89A-F]))", "")
    n = F.length(hx)
    negative = F.substring(hx, 1, 1).isin("8", "9", "A", "B", "C", "D", "E", "F")
    # Sign-extend to 64 bits, then read as a signed long.
    extended = F.when(negative, F.lpad(hx, 16, "F")).otherwise(F.lpad(hx, 16, "0"))
    unscaled = F.conv(extended, 16, -10).try_cast("decimal(20,0)")
    value = unscaled / F.lit(10**scale)
    return F.when((n > 0) & (n <= 16), value.try_cast(f"decimal(18,{scale})"))


def coerce_price(col: Column | str) -> Column:
    """JSON price text -> decimal(18,2): a number or numeric string, else scale-2 base64."""
    c = _c(col)
    return F.when(c.rlike(NUMERIC_PATTERN), F.trim(c).try_cast(PRICE)).otherwise(
        decode_scaled_base64(c)
    )


def coerce_long(col: Column | str) -> Column:
    """JSON integer text -> bigint, exact (no float round trip)."""
    c = _c(col)
    return F.coalesce(c.try_cast("bigint"), c.try_cast("decimal(38,10)").try_cast("bigint"))


def price_half_up(col: Column | str) -> Column:
    """Double price -> decimal(18,2), rounded half up on its shortest decimal form."""
    return _c(col).try_cast(PRICE)


def numeric_id(col: Column | str) -> Column:
    """Trade id digits read as a number, for ordering ties ('9' before '10')."""
    return _c(col).try_cast("decimal(38,0)")
