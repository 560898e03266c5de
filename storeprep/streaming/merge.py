"""Merge the small files that a stream leaves, while it runs on and others read.

An ingest writes one folder for each micro-batch. A merge takes the batches that came since the last one, adds them to
the months of the table they belong to, and writes those months anew, a file or a few to each. Nothing is deleted: the
merged months are versions (``sinks.runs``), and each merge notes the last batch it holds. Readers take the merged
months and only the batches after that, so they find every row once before, during and after a merge. A merge that
stops half way, or that is made again, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.upsert import MONTH, children
from ..sinks import runs
from .ingest import BATCH_COLUMN


def _batches(spark: SparkSession, ingested: str, after: int) -> dict[int, str]:
    """The complete micro-batch folders beyond number ``after``."""
    names = [n for n in children(spark, ingested) if n.startswith(f"{BATCH_COLUMN}=")]
    later = {int(n.split("=")[1]): f"{ingested}/{n}" for n in names if int(n.split("=")[1]) > after}
    return {n: path for n, path in sorted(later.items()) if "_SUCCESS" in children(spark, path)}


def _last_merged(spark: SparkSession, merged: str) -> int:
    done = runs.complete_runs(spark, merged)
    last = runs.covered_groups(spark, merged).agg(F.max("last_batch")).first()[0] if done else None
    return -1 if last is None else last


def _by_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH, F.date_format("date", "yyyy-MM"))


def merge_batches(spark: SparkSession, ingested: str, merged: str) -> int:
    """Merge all new batches of ``ingested`` into ``merged``, by month of ``date``; return how many there were."""
    batches = _batches(spark, ingested, _last_merged(spark, merged))
    if batches:
        new = _by_month(spark.read.parquet(*batches.values()))
        touched = new.select(MONTH).distinct().withColumn("last_batch", F.lit(max(batches)))
        before = runs.read_current(spark, merged, new.schema, MONTH).join(F.broadcast(touched.select(MONTH)), MONTH, "left_semi")
        # Rebalanced by month: a month gets files of the advisory size, split when it is large.
        runs.save_run(before.unionByName(new).hint("rebalance", MONTH), touched, merged, MONTH)
    return len(batches)


def read_merged(spark: SparkSession, ingested: str, merged: str, schema: T.StructType) -> DataFrame:
    """All rows that were ingested, each once, whether merged yet or not."""
    batches = _batches(spark, ingested, _last_merged(spark, merged))
    with_month = T.StructType([*schema.fields, T.StructField(MONTH, T.StringType())])
    rows = runs.read_current(spark, merged, with_month, MONTH).select(*schema.names)
    return rows.unionByName(spark.read.schema(schema).parquet(*batches.values())) if batches else rows


def month_files(spark: SparkSession, merged: str, schema: T.StructType, measure: str = "sales") -> DataFrame:
    """Rows, summed ``measure`` and data files of each merged month."""
    done = runs.complete_runs(spark, merged)
    last = runs.covered_groups(spark, merged).groupBy(MONTH).agg(F.max("run").alias("run"))
    with_month = T.StructType([*schema.fields, T.StructField(MONTH, T.StringType())])
    rows = runs.read_runs(spark, merged, with_month, done).select("run", MONTH, measure, F.col("_metadata.file_path").alias("file"))
    # By file first, so that the count of files needs no distinct count over rows.
    files = rows.groupBy("run", MONTH, "file").agg(F.count(F.lit(1)).alias("n"), F.sum(measure).alias("total"))
    months = files.join(F.broadcast(last), ["run", MONTH]).groupBy(MONTH)
    return months.agg(F.sum("n").alias("row_count"), F.sum("total").alias(f"total_{measure}"), F.count(F.lit(1)).alias("files")).select(
        F.substring(MONTH, 1, 4).cast("int").alias("year"), F.substring(MONTH, 6, 2).cast("int").alias("month"),
        "row_count", f"total_{measure}", "files",
    )
