"""Writers: Parquet tables and indented JSON monitoring records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def write_table(
    df: DataFrame,
    path: str,
    num_files: int | str | None = None,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back from the files.

    ``num_files`` is None to keep the input's partitioning, an int for that many files (one
    shuffle, so parsing stays parallel), or ``"auto"`` for balanced files sized by adaptive
    execution. ``options`` go to the Parquet writer (for example row-group limits).
    """
    out = df
    if num_files == "auto":
        out = df.hint("rebalance")
    elif num_files is not None:
        out = df.repartition(int(num_files))
    writer = out.write.mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# Parquet options for tables of wide rows such as frame pixels: a reader batch never spans a
# row group, so capping the rows per group keeps each batch a few MB instead of 4096 rows.
# Zstandard at its first level takes as long as the default for pixels and a fifth less disk.
WIDE_ROW_OPTIONS = {
    "parquet.block.row.count.limit": "64",
    "parquet.block.size": str(16 << 20),
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


# Monitoring records in one JSON file.
RECORDS_PER_FILE = 10_000


def save_record(record: DataFrame, path: str | None) -> DataFrame:
    """Save a monitoring record as indented JSON and return the rows that were saved.

    The record is computed once, so what is saved and what is returned agree to the timestamp. A single row becomes
    a JSON object. Several (one per camera folder) become lists of up to about ``RECORDS_PER_FILE`` objects, one
    list to a file. NULL fields are kept; read the folder with the JSON reader and ``multiLine``. Without a path
    nothing is saved.
    """
    checkpoint_root(record.sparkSession)
    record = record.checkpoint()
    if path:
        options = {"pretty": "true", "ignoreNullFields": "false"}
        row, n = F.struct(*record.columns), record.count()
        if n <= 1:
            text = record.coalesce(1).select(F.to_json(row, options).alias("value"))
        else:
            files = -(-n // RECORDS_PER_FILE)
            dealt = record.groupBy(F.pmod(F.xxhash64(*record.columns), F.lit(files)).alias("_file"))
            lists = dealt.agg(F.sort_array(F.collect_list(row)).alias("rows"))
            text = lists.repartition(files, "_file").select(F.to_json("rows", options).alias("value"))
        text.write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)
    return record
