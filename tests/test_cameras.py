"""Camera jobs over JPEG frames: the decoder against a plain cosine sum, reports against DuckDB and by hand."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from storeprep.functions import jpeg


# A small JPEG writer used only to build test images from chosen coefficients.


def _segment(kind: int, body: bytes) -> bytes:
    return bytes([0xFF, kind]) + (len(body) + 2).to_bytes(2, "big") + body


def _write(width: int, height: int, sampling: list[int], units: list[list[dict[int, int]]], restart: int = 0) -> bytes:
    """A JPEG whose ``units`` list their blocks as {coded position: coefficient}; all steps are 1."""
    firsts = bytes([0] * 3 + [12] + [0] * 12) + bytes(range(12))  # codes of four bits
    symbols = [0, 0xF0] + [run << 4 | size for run in range(16) for size in range(1, 11)]
    others = bytes([0] * 8 + [len(symbols)] + [0] * 7) + bytes(symbols)  # codes of nine bits

    def number(value: int) -> str:
        size = abs(value).bit_length()
        return format(value if value > 0 else value + (1 << size) - 1, f"0{size}b") if size else ""

    parts, bits, before = [], "", {}
    which = [i for i, s in enumerate(sampling) for _ in range((s >> 4) * (s & 15))]
    for n, unit in enumerate(units):
        if restart and n and n % restart == 0:
            parts, bits, before = [*parts, bits], "", {}
        for plane, block in zip(which, unit):
            step = block.get(0, 0) - before.get(plane, 0)
            before[plane] = block.get(0, 0)
            bits += format(abs(step).bit_length(), "04b") + number(step)
            last = 0
            for at in sorted(set(block) - {0}):
                while at - last > 16:
                    bits, last = bits + format(symbols.index(0xF0), "09b"), last + 16
                code = at - last - 1 << 4 | abs(block[at]).bit_length()
                bits, last = bits + format(symbols.index(code), "09b") + number(block[at]), at
            bits += format(0, "09b") if last < 63 else ""
    coded = b""
    for i, part in enumerate([*parts, bits]):
        part += "1" * (-len(part) % 8)
        coded += bytes([0xFF, 0xD0 + (i - 1) % 8]) if i else b""
        coded += int(part, 2).to_bytes(len(part) // 8, "big").replace(b"\xff", b"\xff\x00")
    planes = b"".join(bytes([i + 1, s, 0]) for i, s in enumerate(sampling))
    size = height.to_bytes(2, "big") + width.to_bytes(2, "big")
    scan = bytes([len(sampling)]) + b"".join(bytes([i + 1, 0]) for i in range(len(sampling))) + bytes([0, 63, 0])
    return (
        b"\xff\xd8" + _segment(0xDB, bytes([0] + [1] * 64)) + _segment(0xC4, b"\x00" + firsts + b"\x10" + others)
        + _segment(0xDD, restart.to_bytes(2, "big")) + _segment(0xC0, b"\x08" + size + bytes([len(sampling)]) + planes)
        + _segment(0xDA, scan) + coded + b"\xff\xd9"
    )


def test_gray_is_the_sum_of_its_cosines():
    # Coded positions 0 to 5 and 63 are these frequencies (down, across).
    places = {0: (0, 0), 1: (0, 1), 2: (1, 0), 3: (2, 0), 4: (1, 1), 5: (0, 2), 63: (7, 7)}
    blocks = [{0: 100, 1: -90, 3: 40}, {0: -200, 2: 77, 63: 30}, {0: 5, 4: -61}, {5: 120}]
    mode, got = jpeg.decode(_write(13, 11, [0x11], [[b] for b in blocks], restart=3))
    want = np.zeros((16, 16))
    for n, block in enumerate(blocks):
        for y in range(8):
            for x in range(8):
                total = 0.0
                for at, value in block.items():
                    v, u = places[at]
                    scale = (math.sqrt(0.5) if v == 0 else 1) * (math.sqrt(0.5) if u == 0 else 1) / 4
                    total += scale * value * math.cos((2 * y + 1) * v * math.pi / 16) * math.cos((2 * x + 1) * u * math.pi / 16)
                want[n // 2 * 8 + y, n % 2 * 8 + x] = min(255, max(0, total + 128))
    assert mode == "gray" and got.shape == (11, 13, 1)
    assert np.abs(got[..., 0] - want[:11, :13]).max() <= 1


def test_colour_at_half_size():
    # Flat planes: light 128 + 160 / 8, blue difference -20, red difference 50.
    flat = [{0: 160}] * 4 + [{0: -160}, {0: 400}]
    mode, got = jpeg.decode(_write(20, 16, [0x22, 0x11, 0x11], [flat, flat]))
    assert mode == "rgb" and got.shape == (16, 20, 3)
    assert np.abs(got.astype(int) - [218, 119, 113]).max() <= 1


def test_broken_images_are_refused():
    whole = _write(8, 8, [0x11], [[{0: 9, 5: 3}]])
    jpeg.decode(whole)
    for n in range(len(whole)):
        with pytest.raises(jpeg.DecodeError):
            jpeg.decode(whole[:n])
    rng = np.random.default_rng(5)
    for _ in range(300):  # corrupt bytes either decode to something or are refused
        bad = bytearray(whole)
        bad[int(rng.integers(2, len(bad)))] = int(rng.integers(256))
        try:
            jpeg.decode(bytes(bad))
        except jpeg.DecodeError:
            pass


FRAME = _write(8, 8, [0x11], [[{0: 80}]])
AT = dt.datetime(2025, 1, 1)


def _camera_tables(spark):
    # Made-up cameras: one with quoted notes, one without a label file, one whose file has no counts.
    names = {"a": ["20250107_1.jpg", "20250106_1.jpg", "20250113_1.jpg", "test.jpg", "x.JPG"], "b": ["1.jpg"], "c": ["1.jpg"]}
    files = [(f"cameras/store_4/{c}/frames/{n}", AT, FRAME) for c, ns in names.items() for n in ns]
    files.append(("cameras/store_4/a/frames/20250108_1.jpg", AT, b"junk"))
    files.append(("cameras/store_4/a/frames/old/1.jpg", AT, FRAME))
    lines = ["", 'note,count\r', '"two, maybe", " 2 "\r', "", ",4", "x,6.5", "x,NA"]
    labels = [("cameras/store_4/a/labels.csv", i + 1, line) for i, line in enumerate(lines)]
    labels.append(("cameras/store_4/c/labels.csv", 1, "counts"))
    frames = spark.createDataFrame([(p, t, len(c), c) for p, t, c in files], "path string, modified_at timestamp, length long, content binary")
    return frames, spark.createDataFrame(labels, "label_path string, line_no long, line string")
