"""Text and key cleaning expressions, all built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType

SUB = "\u001a"  # ASCII SUB (char 26), seen inside keys of raw feeds
BLANKS = " \t"  # what key spellings are padded with
WHITESPACE = " \t\n\r\f\u000b"  # white space trimmed from attribute text


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(c) -> Column:
    """Business key spelling: char 26 to a space, leading and trailing blanks
    and tabs removed, upper case, blank to NULL.  Lost leading zeros are not
    restored, as the feed may legitimately carry shorter keys."""
    trimmed = F.btrim(F.translate(_col(c), SUB, " "), F.lit(BLANKS))
    return F.upper(F.nullif(trimmed, F.lit("")))


def clean_text(c) -> Column:
    """Attribute text: char 26 to a space, white space trimmed, blank to NULL,
    upper case."""
    trimmed = F.btrim(F.translate(_col(c), SUB, " "), F.lit(WHITESPACE))
    return F.upper(F.nullif(trimmed, F.lit("")))


def trim_text(c) -> Column:
    """Like ``clean_text`` but keeps the case."""
    trimmed = F.btrim(F.translate(_col(c), SUB, " "), F.lit(WHITESPACE))
    return F.nullif(trimmed, F.lit(""))


_NUMERIC = (DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType)


def clean_by_type(df: DataFrame, overrides: dict | None = None, keep: tuple = ("account_id",)) -> DataFrame:
    """Clean every column by its type, first rule wins: columns in ``keep``
    unchanged; ``connector_id`` as text; an override expression; text cleaned
    and upper-cased; numeric NULL to 0; everything else unchanged."""
    overrides = overrides or {}
    cols = []
    for field in df.schema.fields:
        name = field.name
        if name in keep:
            expr = F.col(name)
        elif name == "connector_id":
            expr = F.col(name).cast("string")
        elif name in overrides:
            expr = overrides[name](F.col(name))
        elif isinstance(field.dataType, StringType):
            expr = clean_text(name)
        elif isinstance(field.dataType, _NUMERIC):
            expr = F.coalesce(F.col(name), F.lit(0).cast(field.dataType))
        else:
            expr = F.col(name)
        cols.append(expr.alias(name))
    return df.select(*cols)


def standardize_sales(df: DataFrame, date_key: str, measures: list[str]) -> DataFrame:
    """Parse a ``yyyyMMdd`` text key into ``sales_date`` and drop rows whose
    date does not parse or whose measures are NULL or negative."""
    parsed = df.withColumn("sales_date", F.to_date(F.try_to_timestamp(F.col(date_key).cast("string"),
                                                                      F.lit("yyyyMMdd"))))
    keep = F.col("sales_date").isNotNull()
    for m in measures:
        keep = keep & F.col(m).isNotNull() & (F.col(m) >= 0)
    return parsed.where(keep)
