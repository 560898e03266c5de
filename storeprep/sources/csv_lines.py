"""Sales CSV uploads held as a table of text lines: one row per line of each uploaded file.

Each ``source_file`` is one CSV file; line 1 is its header. Two readings are offered:

* typed: fields bind by position to ``date, store, item, sales`` whatever the header says,
  dates must be ``YYYY-MM-DD`` and numbers whole and within 32 bits (the production batch);
* by header: each file's header names its fields, compared case-insensitively after trimming
  (the monitored load). The header table has one row per file; it is joined back to the data
  lines with a size-checked broadcast, so a very large file never meets a shuffle.

Everything is a native Spark expression; no line goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import (
    decimal,
    field,
    header_names,
    int32,
    split_fields,
    strict_date,
    strip_line_end,
)
from ..operators.joins import join_small
from ..operators.ordinal import with_ordinal

# The header a sales upload is expected to carry, byte for byte.
EXPECTED_HEADER = "date,store,item,sales"
EXPECTED_NAMES = ("date", "store", "item", "sales")


def read_upload_folder(spark: SparkSession, folder: str, names: str = "*") -> DataFrame:
    """All CSV files below ``folder`` as lines: source_file (the path below it), line_no and line.

    Files whose names do not match the glob pattern ``names`` are never opened.

    A file may be split over several tasks. Its order is rebuilt from where each split starts and an id
    taken at the scan, which rises through a split, so a file of any size can be read.
    """
    base = folder.rstrip("/").split("://")[-1].removeprefix("file:")
    reader = spark.read.options(lineSep="\n", recursiveFileLookup="true", pathGlobFilter=names)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    raw = reader.text(folder).select(
        F.substring_index(path, base + "/", -1).alias("source_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seen"),
        F.col("value").alias("line"),
    )
    numbered = with_ordinal(raw, "source_file", ["_split", "_seen"], "_at")
    return numbered.select("source_file", (F.col("_at") + 1).alias("line_no"), "line")


def is_data_line() -> Column:
    """A line after the header that is not empty once its carriage return is removed."""
    return (F.col("line_no") > 1) & (strip_line_end(F.col("line")) != "")


def data_lines(lines: DataFrame) -> DataFrame:
    return lines.where(is_data_line())


def typed_values(fields: Column) -> dict[str, Column]:
    """The four sales values bound by position; a field that does not parse is NULL."""
    return {
        "date": strict_date(field(fields, 1)),
        "store": int32(field(fields, 2)),
        "item": int32(field(fields, 3)),
        "sales": int32(field(fields, 4)),
    }


def typed_rows(lines: DataFrame) -> DataFrame:
    """One row per non-empty data line: source_file, line_no and the four typed values."""
    fields = split_fields(F.col("line"))
    vals = typed_values(fields)
    return data_lines(lines).select(
        "source_file", "line_no", *[v.alias(k) for k, v in vals.items()]
    )


def batch_outcome() -> Column:
    """Over typed rows: NULL for a kept row, else 'incomplete' (a value missing) or 'negative'."""
    complete = F.lit(True)
    for n in EXPECTED_NAMES:
        complete = complete & F.col(n).isNotNull()
    return F.when(~complete, "incomplete").when(F.col("sales") < 0, "negative")


def classified_rows(lines: DataFrame) -> DataFrame:
    """Typed rows plus the raw ``line`` and ``reason``, the production batch's decision on it."""
    fields = split_fields(F.col("line"))
    vals = typed_values(fields)
    return (
        data_lines(lines)
        .select("source_file", "line_no", "line", *[v.alias(k) for k, v in vals.items()])
        .withColumn("reason", batch_outcome())
    )


def header_status(header: Column) -> Column:
    """'exact', 'loose' (blanks or case differ), 'reordered' (same four names) or 'other'."""
    names = header_names(header)
    expected = F.array(*[F.lit(n) for n in EXPECTED_NAMES])
    return (
        F.when(strip_line_end(header) == EXPECTED_HEADER, "exact")
        .when(names == expected, "loose")
        .when(
            (F.size(names) == len(EXPECTED_NAMES))
            & (F.array_sort(names) == F.array_sort(expected))
            & (F.size(F.array_distinct(names)) == len(EXPECTED_NAMES)),
            "reordered",
        )
        .otherwise("other")
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``source_file`` and its ``header`` line without carriage return."""
    return (
        lines.where(F.col("line_no") == 1)
        .groupBy("source_file")
        .agg(F.any_value(strip_line_end(F.col("line"))).alias("header"))
    )


def header_layout(headers: DataFrame) -> DataFrame:
    """Per file: the 1-based position of each known column in its header (0 when absent)."""
    names = header_names(F.col("header"))
    return headers.select(
        "source_file",
        F.size(names).alias("n_names"),
        *[
            F.array_position(names, n).cast("int").alias(f"pos_{n}")
            for n in (*EXPECTED_NAMES, "promo")
        ],
    )


def named_rows(lines: DataFrame) -> DataFrame:
    """One row per non-empty data line, fields bound by the names in its file's header.

    Columns: source_file, line_no, date (text), store and item (INT), sales (DOUBLE), promo
    (text) and ``complete``, true when every field the header names is present and non-empty.
    A file with no header line binds nothing.
    """
    layout = header_layout(file_headers(lines))
    body = data_lines(lines).select("source_file", "line_no", split_fields(F.col("line")).alias("f"))
    joined = join_small(body, layout, "source_file", "left")
    f = F.col("f")
    n = F.coalesce(F.col("n_names"), F.lit(0))
    present = (n > 0) & (F.size(f) >= n) & F.forall(
        F.slice(f, 1, F.greatest(n, F.lit(1))), lambda x: field(F.array(x), 1).isNotNull()
    )
    pos = {k: F.coalesce(F.col(f"pos_{k}"), F.lit(0)) for k in (*EXPECTED_NAMES, "promo")}
    return joined.select(
        "source_file",
        "line_no",
        field(f, pos["date"]).alias("date"),
        int32(field(f, pos["store"])).alias("store"),
        int32(field(f, pos["item"])).alias("item"),
        decimal(field(f, pos["sales"])).alias("sales"),
        field(f, pos["promo"]).alias("promo"),
        present.alias("complete"),
    )
