"""Hashed surrogate keys and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_SENTINEL = "_null_"


def hash_id(*cols, sentinel: str = NULL_SENTINEL) -> Column:
    """Lower-case hex MD5 of the values as text joined by '-', a NULL written
    as ``sentinel`` (``concat_ws`` would silently skip it).  Foreign keys are
    recomputed with the same function instead of looked up, which saves a
    join per dimension."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(sentinel))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))


#: Columns that ``hash_id`` fills, and which never hold anything else.
HASHED = ("sales_id", "inventory_id", "store_id", "product_id", "retailer_id")


def packed_ids(df: DataFrame) -> DataFrame:
    """``df`` with hashed ids as 16 bytes instead of 32 characters, for joins and
    other steps that move rows.  ``text_ids`` turns them back."""
    return df.withColumns({c: F.unhex(c) for c in HASHED if c in df.columns})


def text_ids(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.lower(F.hex(c)) for c in HASHED if c in df.columns})


def dec(c: Column, precision: int = 18, scale: int = 4) -> Column:
    return c.cast(f"decimal({precision},{scale})")


def ratio4(num, den) -> Column:
    """num / den rounded half up to 4 places as decimal(18,4); NULL on a zero
    or NULL divisor."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return dec(F.round(F.try_divide(n, d), 4))


def safe_ratio(num, den) -> Column:
    """Double ratio, NULL on a zero or NULL divisor."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def plus0(a: Column, b: Column) -> Column:
    """a + b where one NULL operand counts as 0 (NULL only when both are)."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def minus0(a: Column, b: Column) -> Column:
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0)))


def month_start(c) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def finite(c) -> Column:
    """The value, with NaN turned into NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)
