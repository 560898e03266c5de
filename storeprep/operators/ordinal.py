"""Position of each row within its group, by a sort order, without sending a group to one task.

``Window.partitionBy(group).orderBy(...)`` with ``row_number`` sorts each group in a single
task, so one camera folder holding a third of all frames would run as one task. Here the rows
are instead range-partitioned on (group, order), so a large group is spread over many
contiguous ranges that are sorted in parallel:

1. ``repartitionByRange`` on the group and order columns, then a sort within each partition;
2. each row is tagged with its partition and its position in that partition, and the tagged
   rows are checkpointed so every later read sees the same tags, even after a lost executor;
3. a small table gives, per partition and group, the row count and first position; a running
   sum over partitions turns the counts into each group's starting offset per partition. It
   has at most (partitions + groups) rows, so it is joined back with a size-checked broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .joins import join_small


def with_ordinal(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    name: str = "ordinal",
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``name``, the 0-based position of each row in its ``group`` by ``order``.

    Rows tied on ``order`` take distinct, consecutive positions; remaining columns break the
    tie, so equal positions always go to equal rows. Keep ``df`` narrow: all its columns are
    sorted and checkpointed.
    """
    order = list(order)
    rest = [c for c in df.columns if c != group and c not in order]
    sortable = [c for c in rest if df.schema[c].dataType.typeName() not in ("binary", "map")]
    keys = [F.col(c).asc_nulls_first() for c in [group, *order, *sortable]]
    checkpoint_root(df.sparkSession)
    ranges = keys[: 1 + len(order)]
    # Without a fixed count, adaptive execution may merge small ranges; the tags below are
    # taken after that and checkpointed, so they stay consistent.
    spread = df.repartitionByRange(num_partitions, *ranges) if num_partitions else df.repartitionByRange(*ranges)
    tagged = (
        spread
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    spans = tagged.groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(
        "_part",
        group,
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"),
    )
    joined = join_small(tagged, offsets, ["_part", group])
    return joined.select(
        *df.columns, (F.col("_base") + F.col("_pos") - F.col("_first")).cast("long").alias(name)
    )
