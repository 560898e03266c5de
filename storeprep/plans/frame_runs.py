"""The history of the daily frame batch: what each run saved, and which earlier frames it renumbered.

A frame is paired with the label at its position, so a file that lands late shifts the labels of all frames after
it. The history shows how often that happens.

What changes from run to run is a frame's position, never its pixels. The frame batch therefore decodes and saves each
frame once, and a run saves the positions of its frames as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import join_small
from ..operators.ordinal import with_ordinal
from ..session import work_path
from ..sinks import runs
from ..sources import frames as src
from .frames import FRAME_COLUMNS, FRAME_SIZE, frames_batch, read_files, read_labels, ready_folders, saved_frames

POSITIONS = T.StructType(
    [T.StructField("folder", T.StringType()), T.StructField("file_name", T.StringType()), T.StructField("frame_idx", T.LongType())]
)


def run_daily(files: DataFrame, labels: DataFrame, save_path: str, work_dir: str, size: tuple[int, int] = FRAME_SIZE) -> None:
    """Make the run of each UTC day on which files landed in a ready folder, in order.

    A run covers the folders that got files that day and gives each all its frames landed until then. Under
    ``save_path`` are the frames of all runs (``frames``) and each run's positions (``positions``).
    """
    spark = files.sparkSession
    day = F.expr("date_add(DATE'1970-01-01', CAST(floor(unix_seconds(modified_at) / 86400) AS INT))")
    landed = files.select(src.folder_of(F.col("path")).alias("folder"), day.alias("run_date")).where("run_date IS NOT NULL")
    landings = landed.join(ready_folders(labels), "folder", "left_semi").groupBy("folder", "run_date").agg(F.count(F.lit(1)).alias("landed"))
    landings.write.parquet(f"{work_dir}/landings")
    landings = spark.read.parquet(f"{work_dir}/landings")

    frames = frames_batch(files, labels, f"{save_path}/frames", work_dir, size).select("folder", "file_name")
    listed = src.keep_suffixes(src.listing(files.withColumn("day", day), keep=("day",))).select("folder", "file_name", "day")
    until = join_small(listed, landings.select("folder", "run_date"), "folder").where("day <= run_date")
    # A folder is numbered anew in each of its runs; undecodable files take a position, but are not saved.
    version = F.concat_ws("/", F.col("run_date").cast("string"), "folder")
    placed = with_ordinal(until.select(version.alias("version"), "folder", "run_date", "file_name"), "version", ["file_name"], "frame_idx")
    saved = placed.join(frames, ["folder", "file_name"], "left_semi").select("run_date", *POSITIONS.names)
    runs.save_runs(saved, landings, "run_date", f"{save_path}/positions")


def run_frames(spark: SparkSession, save_path: str, run: int) -> DataFrame:
    """The frames as one run of ``run_daily`` saved them, with their positions in that run."""
    placed = runs.read_runs(spark, f"{save_path}/positions", POSITIONS, [run]).drop("run")
    return join_small(saved_frames(spark, f"{save_path}/frames").drop("frame_idx"), placed, ["folder", "file_name"]).select(*FRAME_COLUMNS)


def run_history(spark: SparkSession, save_path: str) -> DataFrame:
    """For each run of ``run_daily`` and folder it covered: files landed, frames saved, and earlier frames moved."""
    before = F.lag("run").over(Window.partitionBy("folder").orderBy("run"))  # one row for each run of a folder
    covered = runs.covered_groups(spark, f"{save_path}/positions").withColumn("_before", before)
    frames = runs.read_runs(spark, f"{save_path}/positions", POSITIONS)
    saved = frames.groupBy("folder", "run").agg(F.count(F.lit(1)).alias("saved"))
    earlier = frames.select(F.col("run").alias("_before"), "folder", "file_name", F.col("frame_idx").alias("_idx"))
    again = frames.join(covered.select("run", "folder", "_before"), ["run", "folder"]).join(earlier, ["_before", "folder", "file_name"])
    moved = again.where("frame_idx <> _idx").groupBy("folder", "run").agg(F.count(F.lit(1)).alias("moved"))
    counts = covered.join(saved, ["folder", "run"], "left").join(moved, ["folder", "run"], "left")
    return counts.select(
        "folder", "run_date", "landed", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("saved", "moved")]
    )


def frame_run_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, "frame_run_history")
    run_daily(read_files(spark, tables_dir), read_labels(spark, tables_dir), f"{out}/frames", f"{out}/work")
    return run_history(spark, f"{out}/frames")
