"""The daily preparation run: the sales production batch and the gated frame batch together.

Both jobs write their own tables; the run returns how many rows each wrote, counted from the
tables as written, so a scheduler can alert on an empty or short day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from . import frames, sales_csv


def daily_prep_run(
    lines: DataFrame,
    files: DataFrame,
    labels: DataFrame,
    sales_path: str,
    frames_path: str,
    work_dir: str,
    sales_files: int | str | None = "auto",
) -> DataFrame:
    """Run the sales batch and the frame batch; one row per output with its written row count."""
    sales = sales_csv.sales_batch(lines, sales_path, num_files=sales_files)
    written = frames.frames_batch(files, labels, frames_path, work_dir)
    spark = lines.sparkSession
    counts = [("sales", sales.count()), ("frames", written.count())]
    return spark.createDataFrame(counts, "output string, row_count bigint").select(
        "output", F.col("row_count").cast("long")
    )


def daily_prep_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, "daily_prep_run")
    return daily_prep_run(
        sales_csv.read_lines(spark, tables_dir),
        frames.read_files(spark, tables_dir),
        frames.read_labels(spark, tables_dir),
        f"{out}/sales",
        f"{out}/frames",
        f"{out}/work",
    )
