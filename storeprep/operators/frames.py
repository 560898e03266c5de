"""Decoding and resizing camera frames inside Arrow-batched Spark tasks.

Frames are independent, so decoding needs no shuffle: ``mapInArrow`` hands each task batches
of (file bytes, keys) and the task returns pixel rows. Decoding and resizing share one pass,
so full-size pixels never reach a Spark column when only the resized frame is wanted. Files
that do not decode come out with a ``reason`` instead of failing the job; callers split the
result into frames and a quarantine table.

The Arrow batch size (``spark.sql.execution.arrow.maxRecordsPerBatch``) bounds how many input
files a task holds at once; output is cut into batches of at most ``OUTPUT_BATCH_BYTES``.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import jpeg, png, resample

# Upper size of one output Arrow batch in pixel bytes. A task holds it a few times over while it is built and sent.
OUTPUT_BATCH_BYTES = 4 * 1024 * 1024
# Why a listed file gives no frame.
EMPTY = "empty"
UNDECODABLE = "undecodable"

# Files handed to a Python task per Arrow batch.
FRAME_BATCH_ROWS = 256

KEY_COLUMNS = ("folder", "frame_idx", "file_name")


@contextlib.contextmanager
def frame_batches(spark: SparkSession, rows: int = FRAME_BATCH_ROWS):
    """Run the enclosed actions with at most ``rows`` files per Arrow batch."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def _decode_one(content: bytes | None, size: tuple[int, int] | None):
    """(mode, width, height, pixels or None, reason) for one file's bytes."""
    if not content:
        return None, None, None, None, EMPTY
    try:
        mode, samples = (jpeg if content.startswith(jpeg.START) else png).decode(content)
    except (png.DecodeError, ValueError):
        return None, None, None, None, UNDECODABLE
    if size is None:
        pixels = png.to_rgb(samples)
    else:
        pixels = resample.resize_frame(samples, size[0], size[1])
    return mode, pixels.shape[1], pixels.shape[0], pixels, None


def _output_schema(keys: list[tuple[str, pa.DataType]], output: str) -> pa.Schema:
    fields = [pa.field(k, t) for k, t in keys]
    fields += [pa.field("mode", pa.string()), pa.field("width", pa.int32()), pa.field("height", pa.int32())]
    if output == "rgb":
        fields.append(pa.field("rgb", pa.binary()))
    elif output == "mean":
        fields += [pa.field(f"mean_{c}", pa.float64()) for c in "rgb"]
    fields.append(pa.field("reason", pa.string()))
    return pa.schema(fields)


def _spark_schema(df: DataFrame, keys: list[str], output: str) -> str:
    parts = [f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys]
    parts += ["mode string", "width int", "height int"]
    if output == "rgb":
        parts.append("rgb binary")
    elif output == "mean":
        parts += ["mean_r double", "mean_g double", "mean_b double"]
    parts.append("reason string")
    return ", ".join(parts)


def decode_frames(
    files: DataFrame,
    size: tuple[int, int] | None = None,
    output: str = "rgb",
    content_col: str = "content",
) -> DataFrame:
    """Decode every row's ``content``; optionally stretch to ``size`` = (width, height).

    Returns the other columns of ``files`` plus ``mode``, ``width``, ``height``, the pixels and
    ``reason`` (NULL for a decoded frame, else 'empty' or 'undecodable'; pixel columns are then
    NULL). ``output`` selects the pixels: 'rgb' (row-major R, G, B bytes), 'mean' (mean of each
    channel) or 'none' (size and mode only).
    """
    keys = [c for c in files.columns if c != content_col]
    arrow_types = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}
    for k in keys:
        if files.schema[k].dataType.typeName() not in arrow_types:
            raise TypeError(f"key column {k} must be a string, bigint or double")
    arrow_keys = [(k, arrow_types[files.schema[k].dataType.typeName()]) for k in keys]
    schema = _output_schema(arrow_keys, output)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column(content_col)
            key_values = {k: batch.column(k) for k in keys}
            start = 0
            cols: dict[str, list] = {f.name: [] for f in schema if f.name not in keys}
            held = 0
            for i, content in enumerate(contents):
                mode, width, height, pixels, reason = _decode_one(content.as_py(), size)
                cols["mode"].append(mode)
                cols["width"].append(width)
                cols["height"].append(height)
                if output == "rgb":
                    cols["rgb"].append(None if pixels is None else pixels.tobytes())
                    held += 0 if pixels is None else pixels.nbytes
                elif output == "mean":
                    means = [None] * 3 if pixels is None else pixels.reshape(-1, 3).mean(axis=0, dtype=np.float64)
                    for c, m in zip("rgb", means):
                        cols[f"mean_{c}"].append(None if m is None else float(m))
                cols["reason"].append(reason)
                if held >= OUTPUT_BATCH_BYTES or i == len(contents) - 1:
                    arrays = [key_values[k].slice(start, i + 1 - start) for k in keys]
                    arrays += [pa.array(cols[f.name], f.type) for f in schema if f.name not in keys]
                    yield pa.RecordBatch.from_arrays(arrays, schema=schema)
                    start, held = i + 1, 0
                    cols = {f.name: [] for f in schema if f.name not in keys}

    return files.select(*keys, content_col).mapInArrow(run, _spark_schema(files, keys, output))


def stretch_images(images: DataFrame, size: tuple[int, int], image: str = "image") -> DataFrame:
    """Replace each row's ``image``, as Spark's image source gives it, by ``width``, ``height`` and ``rgb`` at ``size``."""
    width, height = size

    @F.arrow_udf("binary")
    def stretch(shapes: pa.Array, samples: pa.Array) -> pa.Array:
        found = []
        for shape, data in zip(shapes.to_pylist(), samples):
            pixels = np.frombuffer(data.as_buffer(), np.uint8).reshape(shape)
            # The source stores blue first, and transparency last.
            pixels = pixels[..., [2, 1, 0, 3][: shape[2]]] if shape[2] > 1 else pixels
            found.append(resample.resize_frame(pixels, width, height).tobytes())
        return pa.array(found, pa.binary())

    shape = F.array(*[F.col(f"{image}.{n}") for n in ("height", "width", "nChannels")])
    columns = {"width": F.lit(width), "height": F.lit(height), "rgb": stretch(shape, F.col(f"{image}.data"))}
    return images.withColumns(columns).drop(image)


def decoded(result: DataFrame) -> DataFrame:
    """Rows of ``decode_frames`` that hold a frame, without ``reason``."""
    return result.where(F.col("reason").isNull()).drop("reason")


def rejected(result: DataFrame) -> DataFrame:
    """Rows of ``decode_frames`` that failed: key columns and ``reason``."""
    keep = [c for c in result.columns if c not in ("mode", "width", "height", "rgb", "mean_r", "mean_g", "mean_b")]
    return result.where(F.col("reason").isNotNull()).select(*keep)
