"""Camera folders and label files as tables.

``frame_files`` has one row per file (path, modified_at, length, content), the shape Spark's
``binaryFile`` source produces, so a folder tree on any Spark file system can be read into it
with ``read_frame_folder``. A camera folder is the first three '/'-separated segments of a
path (frames/store_<id>/cam_<n>); the frame jobs look only at files directly inside it.

``frame_labels`` has one row per label CSV data line (label_path, folder, row_no, frame_name,
count); row_no keeps each file's order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordinal import with_ordinal

# Name endings the frame jobs accept, compared case-sensitively.
FRAME_SUFFIXES = (".jpg", ".png")
# Number of leading path segments that name a camera folder.
FOLDER_DEPTH = 3


def folder_of(path: Column) -> Column:
    """The camera folder of a path: its first three '/'-separated segments."""
    return F.array_join(F.slice(F.split(path, "/"), 1, FOLDER_DEPTH), "/")


def name_in_folder(path: Column) -> Column:
    """What follows the folder and its '/', or NULL when the path has nothing after the folder."""
    rest = F.substring(path, F.length(folder_of(path)) + 2, 1 << 30)
    return F.when(F.size(F.split(path, "/")) > FOLDER_DEPTH, rest)


def with_folder(files: DataFrame) -> DataFrame:
    return files.withColumn("folder", folder_of(F.col("path"))).withColumn(
        "_rest", name_in_folder(F.col("path"))
    )


def is_direct() -> Column:
    """The file sits directly inside its camera folder (no further '/' in its name)."""
    return F.col("_rest").isNotNull() & (F.col("_rest") != "") & ~F.col("_rest").contains("/")


def has_frame_suffix(name: Column, suffixes=FRAME_SUFFIXES) -> Column:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | name.endswith(s)
    return cond


def listing(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Files directly inside each camera folder: folder, file_name, length and ``keep`` columns."""
    return (
        with_folder(files.select("path", "length", *keep))
        .where(is_direct())
        .select("folder", F.col("_rest").alias("file_name"), "length", *keep)
    )


def keep_suffixes(listed: DataFrame, suffixes=FRAME_SUFFIXES) -> DataFrame:
    """Listed files whose name ends exactly in one of ``suffixes``; the bytes are not looked at."""
    return listed.where(has_frame_suffix(F.col("file_name"), suffixes))


def skipped(files: DataFrame, suffixes=FRAME_SUFFIXES) -> DataFrame:
    """Every file the frame jobs never look at: path and reason ('subfolder' or 'suffix')."""
    tagged = with_folder(files.select("path"))
    subfolder = F.col("_rest").isNotNull() & F.col("_rest").contains("/")
    return tagged.where(~(is_direct() & has_frame_suffix(F.col("_rest"), suffixes))).select(
        "path", F.when(subfolder, "subfolder").otherwise("suffix").alias("reason")
    )


def camera_folders(files: DataFrame) -> DataFrame:
    """Distinct camera folders with at least one file, anywhere below them."""
    return files.select(folder_of(F.col("path")).alias("folder")).distinct()


# Glob pattern of the names that the frame jobs accept.
FRAME_NAMES = "*{" + ",".join(FRAME_SUFFIXES) + "}"


def _below(path: Column, root: str) -> Column:
    """What follows ``root`` in a path, or the whole path if it is not below it."""
    base = root.rstrip("/").split("://")[-1].removeprefix("file:") + "/"
    return F.when(path.contains(base), F.substring_index(path, base, -1)).otherwise(path)


def _all_names(files: DataFrame) -> DataFrame:
    """The path of every file that ``files`` was read from; reading itself leaves out empty files.

    These are the names in the file index that Spark keeps in the driver for any read of a folder.
    """
    listed = files.sparkSession.createDataFrame([(name,) for name in files.inputFiles()], "name string")
    return listed.select(_decoded(F.col("name")).alias("path"))


def _decoded(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def read_images(spark: SparkSession, root: str, names: str = FRAME_NAMES) -> tuple[DataFrame, DataFrame]:
    """The image files below ``root``: a narrow listing (path, length, whole) and the decoded pixels (path, image).

    Spark's image source decodes on the executors. It also accepts files that were cut short; ``whole`` tells
    whether a file has its format's end mark. Files whose names do not match ``names`` are never opened.
    """
    options = {"recursiveFileLookup": "true", "pathGlobFilter": names}
    end = F.substring(F.col("content"), -12, 12)
    # The end of a JPEG is a marker, that of a PNG an empty chunk named IEND with its checksum.
    whole = F.hex(end).endswith("FFD9") | (F.hex(end) == "0000000049454E44AE426082")
    files = spark.read.format("binaryFile").options(**options).load(root)
    found = files.select(_below(F.col("path"), root).alias("path"), "length", whole.alias("whole"))
    names_only = _all_names(files).select(_below(F.col("path"), root).alias("path"))
    listing = names_only.join(found, "path", "left").na.fill({"length": 0, "whole": False})
    images = spark.read.format("image").options(**options, dropInvalid="true").load(root)
    return listing, images.select(_below(_decoded(F.col("image.origin")), root).alias("path"), "image")


def read_frame_folder(
    spark: SparkSession, root: str, names: str = "*", modified_after: str | None = None
) -> DataFrame:
    """All files below ``root`` as ``frame_files`` rows, paths relative to ``root``.

    Files whose names do not match the glob pattern ``names``, or that are not newer than ``modified_after``
    (YYYY-MM-DDTHH:mm:ss), are left out when the folder is listed and never opened.

    Spark's file listing leaves out names starting with '_' or '.', and zero-byte files may
    be absent on some file systems; use a table of files when those must be seen.
    """
    reader = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter=names)
    raw = (reader.option("modifiedAfter", modified_after) if modified_after else reader).load(root)
    return raw.select(
        _below(F.col("path"), root).alias("path"), F.col("modificationTime").alias("modified_at"), "length", "content"
    )


# Frame names that carry their capture time (UTC): YYYYMMDD_HHMMSS_<n> and
# cam<n>-YYYY-MM-DDTHH-MM-SS, each followed by the file suffix.
STAMPED_NAME = r"^([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})_[0-9]+[.]"
CAMERA_NAME = r"^cam[0-9]+-([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2})-([0-9]{2})-([0-9]{2})[.]"


def capture_time(name: Column) -> Column:
    """The UTC capture time written in a frame's name, or NULL for names without one."""

    def parts(pattern: str) -> Column:
        fields = [F.regexp_extract(name, pattern, i).cast("int") for i in range(1, 7)]
        return F.when(
            name.rlike(pattern),
            F.try_make_timestamp(*fields, timezone=F.lit("UTC")),
        )

    return F.coalesce(parts(STAMPED_NAME), parts(CAMERA_NAME))


def input_ready(spark: SparkSession, label_path: str) -> bool:
    """Whether the label file at ``label_path`` exists, on whatever file system it names.

    This is the gate of the production frame job for a single camera folder: without a label
    file the folder is skipped and its earlier output left alone.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(label_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path)) and not fs.getFileStatus(path).isDirectory()


# Label files are named labels/store_<id>_cam_<n>.csv for the folder frames/store_<id>/cam_<n>.
LABEL_FILE_NAME = r"^.*/store_([^/_]+)_cam_([^/_]+)[.]csv$"
LABEL_FOLDER = "frames/store_$1/cam_$2"


def read_label_files(spark: SparkSession, path: str) -> DataFrame:
    """Label CSV files (a ``count`` column, maybe ``frame_name``) as ``frame_labels`` rows.

    A file may be split over several tasks, so its order is rebuilt from where each split
    starts in the file and an id taken at the scan, which rises through a split in file order;
    ``row_no`` numbers the rows of each file from 1 in that order. The camera folder comes from
    the file name (store_<id>_cam_<n>.csv).
    """
    lines = spark.read.option("header", "true").csv(path)
    frame_name = F.col("frame_name") if "frame_name" in lines.columns else F.lit(None).cast("string").alias("frame_name")
    raw = (
        lines.select(
            F.col("_metadata.file_path").alias("label_path"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_seen"),
            frame_name,
            F.col("count").try_cast("double").alias("count"),
        )
    )
    numbered = with_ordinal(raw, "label_path", ["_split", "_seen"], "_idx")
    return numbered.select(
        "label_path",
        F.regexp_replace("label_path", LABEL_FILE_NAME, LABEL_FOLDER).alias("folder"),
        (F.col("_idx") + 1).alias("row_no"),
        "frame_name",
        "count",
    )
