"""Joins of many rows with a table of a few keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def join_small(rows: DataFrame, small: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join ``rows`` with ``small``, one narrow row per key.

    Counted first: up to ``MAX_BROADCAST_ROWS`` rows are broadcast, so that hot
    keys and wide rows stay where they are; a larger table is joined by shuffle.
    """
    few = small.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    return rows.join(F.broadcast(small) if few else small, keys, how)
