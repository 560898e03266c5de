"""Split a corpus into shards of nearly equal bytes without parting rows of equal text.

Groups of equal texts are indivisible. Karmarkar-Karp differencing balances them: every item starts
as its own partial partition (its size on one shard, nothing on the others), and the two partial
partitions with the largest spread are combined again and again, the fullest shard of one with the
emptiest of the other, until one partition is left.

The differencing must not see every text, so it works on a fixed number of items. Groups that are
large against a shard are items of their own, and there are at most ``shards * parcels`` of them. All
others are dealt by the hash of their text to ``shards * parcels`` parcels, one item each. Sizes and
large groups come from one aggregation by text hash, whose partial sums absorb groups of any size.
Documents are never shuffled; they look up their parcel or large group in the broadcast result.

A NULL text counts as an empty one. Each row weighs its UTF-8 bytes plus ``ROW_BYTES``.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_BYTES = 8
PARCELS = 200
SLOT_BUCKETS = 2048


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, by Karmarkar-Karp differencing."""
    if not sizes:
        return []
    # A partial partition: sums by shard in ascending order, and the items on each.
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(shards, np.int64)
        sums[-1] = size
        heap.append((-size, i, sums, [[] for _ in range(shards - 1)] + [[i]]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a, on_a = heapq.heappop(heap)
        _, _, b, on_b = heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(sums, kind="stable")
        items = [x + y if len(x) > len(y) else y + x for x, y in zip(on_a, reversed(on_b))]
        sums = sums[order]
        sums -= sums[0]  # only differences matter
        heapq.heappush(heap, (-int(sums[-1]), i, sums, [items[k] for k in order]))
    found = [0] * len(sizes)
    for shard, items in enumerate(heap[0][3]):
        for i in items:
            found[i] = shard
    return found


def assign_shards(docs: DataFrame, shards: int, text: str = "text", parcels: int = PARCELS) -> DataFrame:
    """``docs`` plus ``size`` (bytes) and ``shard``; equal texts share a shard."""
    spark = docs.sparkSession
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    sized = docs.withColumn("size", F.octet_length(body).cast("long") + ROW_BYTES)
    # Two independent hashes name a text; equal texts always agree on both.
    first, second = F.xxhash64(body), F.xxhash64(F.lit(1), body)
    parcel = F.pmod(first, F.lit(shards * parcels))
    groups = (
        sized.select(first.alias("_a"), second.alias("_b"), parcel.alias("_parcel"), "size")
        .groupBy("_a", "_b", "_parcel")
        .agg(F.sum("size").alias("_size"))
        .checkpoint()
    )
    total = groups.agg(F.sum("_size")).first()[0] or 0
    large = F.col("_size") * (shards * parcels) > total
    big = [tuple(r) for r in groups.where(large).select("_a", "_b", "_size").orderBy("_a", "_b").collect()]
    rest = [tuple(r) for r in groups.where(~large).groupBy("_parcel").agg(F.sum("_size")).orderBy("_parcel").collect()]
    found = difference([r[-1] for r in big + rest], shards)
    big_shards = spark.createDataFrame(
        [(a, b, s) for (a, b, _), s in zip(big, found)], "_a long, _b long, _big_shard int"
    )
    parcel_shards = spark.createDataFrame(
        [(p, s) for (p, _), s in zip(rest, found[len(big) :])], "_parcel long, _parcel_shard int"
    )
    return (
        sized.withColumns({"_a": first, "_b": second, "_parcel": parcel})
        .join(F.broadcast(big_shards), ["_a", "_b"], "left")
        .join(F.broadcast(parcel_shards), "_parcel", "left")
        .withColumn("shard", F.coalesce("_big_shard", "_parcel_shard"))
        .select(*sized.columns, "shard")
    )


def number_slots(rows: DataFrame, order: list[str], shard: str = "shard", buckets: int = SLOT_BUCKETS) -> DataFrame:
    """``rows`` plus ``slot``, their place in their shard: 0, 1, 2 and so on without a gap.

    A shard's rows are numbered in many buckets at once, by the hash of ``order``, each bucket after
    those before it. Keep ``rows`` narrow: all columns are shuffled.
    """
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        bucketed.groupBy(shard, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(shard, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(shard, "_bucket").orderBy(*order)
    return (
        bucketed.withColumn("_place", F.row_number().over(inside))
        .join(starts.hint("shuffle_hash"), [shard, "_bucket"])
        .select(*rows.columns, (F.col("_start") + F.col("_place") - 1).cast("long").alias("slot"))
    )
