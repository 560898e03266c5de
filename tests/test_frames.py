"""Frame jobs: DuckDB statements for listing, ordering and alignment; brute-force checks for pixels."""

from __future__ import annotations

import datetime as dt
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest

from storeprep.functions import png, resample
from storeprep.operators import frames as frame_ops


# A small PNG writer used only to build test inputs with known pixels.


def _filter_row(kind: int, row: bytes, prev: bytes, bpp: int) -> bytes:
    out = bytearray(len(row))
    for x in range(len(row)):
        a = row[x - bpp] if x >= bpp else 0
        b = prev[x]
        c = prev[x - bpp] if x >= bpp else 0
        if kind == 0:
            pred = 0
        elif kind == 1:
            pred = a
        elif kind == 2:
            pred = b
        elif kind == 3:
            pred = (a + b) >> 1
        else:
            p = a + b - c
            pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
            pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
        out[x] = (row[x] - pred) & 0xFF
    return bytes(out)


def _encode_rows(samples: np.ndarray, depth: int, first_filter: int) -> bytes:
    h, w, c = samples.shape
    if depth == 16:
        raw = samples.astype(">u2").tobytes()
        stride, bpp = w * c * 2, c * 2
    elif depth == 8:
        raw = samples.astype(np.uint8).tobytes()
        stride, bpp = w * c, c
    else:
        bits = ((samples[..., 0][..., None] >> np.arange(depth - 1, -1, -1)) & 1).reshape(h, -1)
        packed = np.packbits(bits.astype(np.uint8), axis=1)
        raw = packed.tobytes()
        stride, bpp = packed.shape[1], 1
    out = bytearray()
    prev = bytes(stride)
    for y in range(h):
        row = raw[y * stride : (y + 1) * stride]
        kind = (first_filter + y) % 5
        out += bytes([kind]) + _filter_row(kind, row, prev, bpp)
        prev = row
    return bytes(out)


def make_png(samples, color_type, depth=8, palette=None, interlace=False, first_filter=0) -> bytes:
    """Encode (h, w, c) integer samples as PNG, cycling through all five row filters."""
    samples = np.asarray(samples)
    h, w, _ = samples.shape
    if interlace:
        body = b""
        for x0, y0, dx, dy in png.ADAM7:
            part = samples[y0::dy, x0::dx]
            if part.size:
                body += _encode_rows(part, depth, first_filter)
    else:
        body = _encode_rows(samples, depth, first_filter)

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    out = png.SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, depth, color_type, 0, 0, int(interlace)))
    if palette is not None:
        out += chunk(b"PLTE", np.asarray(palette, np.uint8).tobytes())
    return out + chunk(b"IDAT", zlib.compress(body)) + chunk(b"IEND", b"")


RNG = np.random.default_rng(7)


@pytest.mark.parametrize("interlace", [False, True])
@pytest.mark.parametrize("first_filter", [0, 3])
def test_png_round_trip_every_mode(interlace, first_filter):
    h, w = 11, 9
    rgb = RNG.integers(0, 256, (h, w, 3))
    got_mode, got = png.decode(make_png(rgb, 2, interlace=interlace, first_filter=first_filter))
    assert got_mode == "rgb" and np.array_equal(got, rgb)

    rgba = RNG.integers(0, 256, (h, w, 4))
    mode, got = png.decode(make_png(rgba, 6, interlace=interlace, first_filter=first_filter))
    assert mode == "rgba" and np.array_equal(got, rgba)
    assert np.array_equal(png.to_rgb(got), rgba[..., :3])

    gray = RNG.integers(0, 256, (h, w, 1))
    mode, got = png.decode(make_png(gray, 0, interlace=interlace, first_filter=first_filter))
    assert mode == "gray" and np.array_equal(png.to_rgb(got), np.repeat(gray, 3, axis=2))

    ga = RNG.integers(0, 256, (h, w, 2))
    mode, got = png.decode(make_png(ga, 4, interlace=interlace, first_filter=first_filter))
    assert mode == "gray_alpha" and np.array_equal(got[..., 0], ga[..., 0])

    g16 = RNG.integers(0, 65536, (h, w, 1))
    mode, got = png.decode(make_png(g16, 0, depth=16, interlace=interlace, first_filter=first_filter))
    assert mode == "gray16" and np.array_equal(got[..., 0], g16[..., 0] & 0xFF)

    pal = RNG.integers(0, 256, (16, 3))
    idx = RNG.integers(0, 16, (h, w, 1))
    mode, got = png.decode(make_png(idx, 3, palette=pal, interlace=interlace, first_filter=first_filter))
    assert mode == "palette" and np.array_equal(got, pal[idx[..., 0]])

    idx4 = RNG.integers(0, 16, (h, w, 1))
    mode, got = png.decode(make_png(idx4, 3, depth=4, palette=pal, interlace=interlace))
    assert np.array_equal(got, pal[idx4[..., 0]])

    g1 = RNG.integers(0, 2, (h, w, 1))
    mode, got = png.decode(make_png(g1, 0, depth=1, interlace=interlace))
    assert np.array_equal(got[..., 0], g1[..., 0] * 255)


@pytest.mark.parametrize("data", [b"", b"junk bytes, made up for the test", png.SIGNATURE + b"\x00" * 20])
def test_png_rejects_bad_bytes(data):
    with pytest.raises(png.DecodeError):
        png.decode(data)


def _brute_resize_axis(line: np.ndarray, n_out: int) -> np.ndarray:
    """One axis of the resize written out per output sample, straight from its definition."""
    n_in = line.shape[0]
    s = n_in / n_out
    out = np.zeros((n_out,) + line.shape[1:], np.int64)
    for i in range(n_out):
        ws = []
        for j in range(n_in):
            x = abs(j + 0.5 - (i + 0.5) * s) / max(s, 1.0)
            if x < 1:
                w = 1.5 * x**3 - 2.5 * x**2 + 1
            elif x < 2:
                w = -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2
            else:
                w = 0.0
            ws.append(w)
        total = sum(ws)
        acc = np.full(line.shape[1:], 1 << 21, np.int64)
        for j, w in enumerate(ws):
            k = w / total * (1 << 22)
            k = int(k + 0.5) if k >= 0 else -int(-k + 0.5)
            acc = acc + k * line[j].astype(np.int64)
        out[i] = np.clip(acc >> 22, 0, 255)
    return out.astype(np.uint8)


@pytest.mark.parametrize("shape,size", [((5, 7), (4, 9)), ((13, 17), (32, 24)), ((24, 32), (5, 3)), ((6, 6), (6, 6))])
def test_resize_matches_definition(shape, size):
    img = RNG.integers(0, 256, shape + (3,)).astype(np.uint8)
    w, h = size
    horizontal = np.stack([_brute_resize_axis(img[y], w) for y in range(img.shape[0])])
    want = np.stack([_brute_resize_axis(horizontal[:, x], h) for x in range(w)], axis=1)
    got = resample.resize_frame(img, w, h)
    assert got.shape == (h, w, 3) and np.array_equal(got, want)
    if shape == (size[1], size[0]):
        assert np.array_equal(got, img)


def test_resize_gray_copies_and_rgba_premultiplies():
    gray = RNG.integers(0, 256, (7, 5, 1)).astype(np.uint8)
    out = resample.resize_frame(gray, 10, 4)
    assert np.array_equal(out[..., 0], out[..., 2]) and out.shape == (4, 10, 3)
    rgba = np.zeros((4, 4, 4), np.uint8)
    rgba[..., 0] = 200
    rgba[..., 3] = 255
    rgba[0, 0] = (0, 0, 255, 0)  # a fully clear pixel must not bleed its colour
    out = resample.resize_frame(rgba, 8, 8)
    assert int(out[..., 2].max()) <= 2


# Frame jobs on a made-up camera tree with odd names, subfolders and bad files.


def _files(spark):
    t0 = dt.datetime(2025, 1, 1)
    red = make_png(np.full((3, 4, 3), (255, 0, 0)), 2)
    gray = make_png(np.full((2, 2, 1), 10), 0)
    rows = [
        ("frames/store_1/cam_1/f2.png", t0, red),
        ("frames/store_1/cam_1/f10.png", t0 + dt.timedelta(seconds=1), gray),
        ("frames/store_1/cam_1/Z.png", t0 + dt.timedelta(seconds=2), b""),
        ("frames/store_1/cam_1/f1.jpg", t0 + dt.timedelta(seconds=3), b"not an image (made up)"),
        ("frames/store_1/cam_1/f3.PNG", t0, red),
        ("frames/store_1/cam_1/thumbs/f1.png", t0, red),
        ("frames/store_1/cam_1/_hidden frame+1.png", t0 - dt.timedelta(days=1), red),
        ("frames/store_2/cam_1/a.png", t0, gray),
    ]
    return spark.createDataFrame(
        [(p, m, len(c), c) for p, m, c in rows], "path string, modified_at timestamp, length bigint, content binary"
    )


def _labels(spark):
    rows = [
        ("labels/store_1_cam_1.csv", "frames/store_1/cam_1", 1, "Z.png", 1.0),
        ("labels/store_1_cam_1.csv", "frames/store_1/cam_1", 2, "f1.jpg", None),
        ("labels/store_1_cam_1.csv", "frames/store_1/cam_1", 3, "wrong.png", 2.5),
        ("labels/store_1_cam_1.csv", "frames/store_1/cam_1", 4, None, 3.0),
        ("labels/store_1_cam_1.csv", "frames/store_1/cam_1", 5, None, 4.0),
        ("labels/store_1_cam_1.csv", "frames/store_1/cam_1", 6, None, 9.0),
        ("labels/store_9_cam_1.csv", "frames/store_9/cam_1", 1, "x.png", 7.0),
    ]
    return spark.createDataFrame(rows, "label_path string, folder string, row_no bigint, frame_name string, count double")


def test_capture_time_from_names(spark):
    from storeprep.sources.frames import capture_time

    names = ["20250512_083342_00004.png", "cam1-2023-08-11T09-10-25.png", "frame_3.png", "20251399_000000_1.png"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.t for r in df.select(capture_time(df["name"]).alias("t")).collect()]
    assert got[0] == dt.datetime(2025, 5, 12, 8, 33, 42) and got[1] == dt.datetime(2023, 8, 11, 9, 10, 25)
    assert got[2] is None and got[3] is None  # no time, and an impossible month


def test_very_wide_png_decodes():
    samples = np.arange(20_000 * 2 * 3, dtype=np.uint32).astype(np.uint8).reshape(2, 20_000, 3)
    _, got = png.decode(make_png(samples, 2, first_filter=4))
    assert (got == samples).all()


def test_same_size_rgba_resize_keeps_samples():
    rgba = np.random.default_rng(1).integers(0, 256, (6, 5, 4), dtype=np.uint8)
    assert (resample.resize_frame(rgba, 5, 6) == rgba[..., :3]).all()


def test_pixels_leave_a_task_in_small_batches(spark, monkeypatch):
    files = spark.createDataFrame([], "file_name string, content binary")
    monkeypatch.setattr(type(files), "mapInArrow", lambda self, run, schema: run)
    image = make_png(np.full((400, 500, 3), 7), 2)  # 600 KB of pixels
    batch = pa.RecordBatch.from_pydict({"file_name": [f"{i}.png" for i in range(20)], "content": [image] * 20})
    out = list(frame_ops.decode_frames(files)(iter([batch])))
    assert sum(b.num_rows for b in out) == 20 and max(b.nbytes for b in out) < 5 << 20


def _pixel_rows(spark, path):
    """Rows with pixels in all Parquet files below a folder."""
    return spark.read.option("recursiveFileLookup", "true").schema("rgb binary").parquet(path).where("rgb IS NOT NULL").count()
