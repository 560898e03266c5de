"""Announce each store and item when it first appears in the streamed sales feed.

The announcements are the state: a micro-batch is compared with those of earlier batches only, so replaying it gives
the same ones, and none is made twice. Their number per kind is the exact distinct count that a running monitoring
record needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.cleaning import complete_and_non_negative
from ..operators.upsert import children
from .ingest import BATCH_COLUMN, _replace_batch, _start, read_batches

KINDS = ("store", "item")


def announce_new(feed: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append ``(kind, id, first_loaded, source_file)`` for each store and item not seen before.

    The feed arrives in the order of ``loaded_at``. Of several files in an id's first load, the first by name counts.
    """
    kept = feed.where(complete_and_non_negative())

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ids = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("id")) for k in KINDS])
        # One row for each file and load first: few, and summed up before the shuffle.
        loads = batch.groupBy("store", "item", "source_file").agg(F.min("loaded_at").alias("first_loaded"))
        first = F.min(F.struct("first_loaded", "source_file")).alias("first")
        found = loads.select(F.inline(ids), "first_loaded", "source_file").groupBy("kind", "id").agg(first).select("kind", "id", "first.*")
        earlier = [n for n in children(spark, output) if n.startswith(f"{BATCH_COLUMN}=") and int(n.split("=")[1]) < batch_id]
        if earlier:
            known = spark.read.parquet(*[f"{output}/{n}" for n in earlier]).select("kind", "id")
            found = found.join(known, ["kind", "id"], "left_anti")
        _replace_batch(found, output, batch_id)

    return _start(kept, checkpoint, handle, available_now, "sales_first_seen")


def running_record(spark: SparkSession, stats: str, announced: str) -> DataFrame:
    """The one row of ``running_sales_stats`` with the exact number of stores and items seen so far."""
    counts = read_batches(spark, announced).agg(*[F.count_if(F.col("kind") == k).alias(f"{k}_count") for k in KINDS])
    one = F.lit(1).alias("_one")
    return spark.read.parquet(stats).select("*", one).join(F.broadcast(counts.select("*", one)), "_one").drop("_one")
