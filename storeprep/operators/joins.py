"""Joins whose small side is broadcast only after its size has been measured.

A broadcast join ships the small side to every executor, so it is safe only while that side
is bounded. ``join_small`` measures the rows and an upper estimate of the bytes of the small
side first and broadcasts it only under both limits; otherwise it asks for a sort-merge join,
which adaptive execution can still split when one key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Limits under which the small side of a join is broadcast.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_size(df: DataFrame) -> tuple[int, int]:
    """Rows and an upper estimate of bytes of ``df`` (string and binary by length, others 8)."""
    widths = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            widths.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + F.lit(16))
        else:
            widths.append(F.lit(16))
    row_bytes = widths[0] if widths else F.lit(0)
    for w in widths[1:]:
        row_bytes = row_bytes + w
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes.cast("long")).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def fits_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> bool:
    rows, size = estimated_size(df)
    return rows <= max_rows and size <= max_bytes


def join_small(
    large: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """``large.join(small, on, how)``, broadcasting ``small`` only when it is measured small.

    The small side is kept in executor storage between the measurement and the join, so it is
    computed once; a lost block is recomputed from its lineage.
    """
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    if fits_broadcast(small, max_rows, max_bytes):
        small = F.broadcast(small)
    else:
        # Over the limits: keep the planner's own estimates from choosing a broadcast.
        small = small.hint("merge")
    return large.join(small, on, how)
