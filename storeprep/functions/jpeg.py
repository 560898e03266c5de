"""JPEG decoding to 8-bit samples with NumPy, for use inside Spark tasks.

Cameras send small baseline JPEG images. This reads 8-bit images with Huffman coding, gray or in colour,
with colour at full or reduced size. Progressive, lossless and four-colour images are not read. Only the
bit stream is walked in Python; the cosine transform and colours are computed for all blocks at once.
"""

from __future__ import annotations

import re

import numpy as np

from .png import DecodeError

START = b"\xff\xd8"
RESTART = re.compile(rb"\xff[\xd0-\xd7]")
# A marker that ends coded data: neither a stuffed 0xFF nor a restart nor a fill byte.
SCAN_END = re.compile(rb"\xff[^\x00\xd0-\xd7\xff]")


def _zigzag() -> list[int]:
    """Where each coded coefficient belongs in its 8x8 block: along the diagonals, in turns."""
    cells = [(y, x) for y in range(8) for x in range(8)]
    cells.sort(key=lambda c: (sum(c), c[0] if sum(c) % 2 else c[1]))
    return [8 * y + x for y, x in cells]


ZIGZAG = _zigzag()
# Row u holds the cosine of frequency u at the eight samples of a block.
COSINES = np.cos(np.outer(np.arange(8), 2 * np.arange(8) + 1) * np.pi / 16) / 2
COSINES[0] /= np.sqrt(2)


# Code tables met by this process; a plain dictionary, so that tasks carry it and need no installed package.
_TABLES: dict[bytes, list[int]] = {}
KEPT_TABLES = 64


def _symbols_ahead(table: bytes) -> list[int]:
    """For each value of the next 16 bits: 256 x the length of the code they start with, plus its symbol."""
    if table in _TABLES:
        return _TABLES[table]
    ahead, symbols = [], iter(table[16:])
    for length, count in enumerate(table[:16], 1):
        for _ in range(count):
            ahead += [length << 8 | next(symbols)] * (1 << 16 - length)
    if len(ahead) > 1 << 16:
        raise DecodeError("bad code table")
    if len(_TABLES) >= KEPT_TABLES:
        _TABLES.clear()
    _TABLES[table] = ahead + [0] * ((1 << 16) - len(ahead))
    return _TABLES[table]


class _Bits:
    """Coded data between two restarts, read from its first bit on."""

    def __init__(self, coded: bytes):
        plain = np.frombuffer(coded.replace(b"\xff\x00", b"\xff") + b"\xff" * 4, np.uint8).astype(np.int32)
        self.words = (plain[:-2] << 16 | plain[1:-1] << 8 | plain[2:]).tolist()
        self.at, self.end = 0, 8 * (len(plain) - 4)

    def symbol(self, ahead: list[int]) -> int:
        found = ahead[self.words[self.at >> 3] >> 8 - (self.at & 7) & 0xFFFF]
        if not found or self.at >= self.end:
            raise DecodeError("corrupt or missing image data")
        self.at += found >> 8
        return found & 0xFF

    def number(self, size: int) -> int:
        """A signed number of ``size`` bits; a leading 0 marks a negative one."""
        if not size:
            return 0
        value = (self.words[self.at >> 3] >> 8 - (self.at & 7) & 0xFFFF) >> 16 - size
        self.at += size
        return value if value >> size - 1 else value - (1 << size) + 1


class _Plane:
    """One colour component: its sampling factors, table number and coefficients."""

    def __init__(self, h: int, v: int, table: int):
        self.h, self.v, self.table = h, v, table
        self.places: list[int] = []
        self.values: list[int] = []

    def read_block(self, bits: _Bits, block: int, before: int, dc: list[int], ac: list[int]) -> int:
        """Read one block's coefficients; returns its first, which the next block builds on."""
        first = before + bits.number(bits.symbol(dc) & 15)
        self.places.append(64 * block)
        self.values.append(first)
        k = 1
        while k < 64:
            code = bits.symbol(ac)
            if not code & 15 and code != 0xF0:
                break
            k += code >> 4
            if code & 15:
                self.places.append(64 * block + ZIGZAG[k])
                self.values.append(bits.number(code & 15))
            k += 1
        return first

    def samples(self, rows: int, cols: int, steps: np.ndarray) -> np.ndarray:
        """The plane's samples, ``rows`` x ``cols`` blocks."""
        coded = np.zeros(rows * cols * 64, np.float64)
        coded[self.places] = self.values
        blocks = COSINES.T @ (coded.reshape(-1, 64) * steps).reshape(-1, 8, 8) @ COSINES
        flat = blocks.reshape(rows, cols, 8, 8).swapaxes(1, 2).reshape(8 * rows, 8 * cols)
        return np.clip(np.rint(flat + 128), 0, 255)


def _read_scan(planes: list[tuple], coded: bytes, restart: int, units: tuple[int, int], size: tuple, most: tuple) -> None:
    """Read the blocks of all ``planes`` (plane, dc codes, ac codes) of one scan."""
    rows, cols = units
    alone = len(planes) == 1
    if alone:  # blocks in plain order, without those that only fill up a unit
        plane = planes[0][0]
        rows, cols = (-(-size[i] * f // (8 * most[i])) for i, f in enumerate((plane.v, plane.h)))
    parts = iter(RESTART.split(coded))
    for unit in range(rows * cols):
        if unit == 0 or restart and unit % restart == 0:
            bits, before = _Bits(next(parts, b"")), [0] * len(planes)
        row, col = divmod(unit, cols)
        for i, (plane, dc, ac) in enumerate(planes):
            v, h = (1, 1) if alone else (plane.v, plane.h)
            for y in range(row * v, row * v + v):
                for x in range(col * h, col * h + h):
                    before[i] = plane.read_block(bits, y * units[1] * plane.h + x, before[i], dc, ac)
    if bits.at > bits.end:
        raise DecodeError("image data too short")


def _decode(data: bytes) -> tuple[str, np.ndarray]:
    steps, codes, planes = {}, {}, {}
    restart, plain_rgb, at = 0, False, 2
    while True:
        while data[at + 1] == 0xFF:
            at += 1
        kind = data[at + 1]
        if data[at] != 0xFF:
            raise DecodeError("marker expected")
        if kind == 0xD9:
            break
        length = int.from_bytes(data[at + 2 : at + 4], "big")
        body, at = data[at + 4 : at + 2 + length], at + 2 + length
        if kind == 0xDB:  # quantization steps, one or two bytes each
            while body:
                wide = 1 + (body[0] >> 4)
                table = np.zeros(64)
                table[ZIGZAG] = np.frombuffer(body[1 : 1 + 64 * wide], ">u2" if wide == 2 else np.uint8)
                steps[body[0] & 15], body = table, body[1 + 64 * wide :]
        elif kind == 0xC4:  # code tables
            while body:
                end = 17 + sum(body[1:17])
                codes[body[0]], body = _symbols_ahead(body[1:end]), body[end:]
        elif kind == 0xDD:
            restart = int.from_bytes(body[:2], "big")
        elif kind == 0xEE and body[:5] == b"Adobe":
            plain_rgb = body[11] == 0
        elif kind in (0xC0, 0xC1):
            size = int.from_bytes(body[1:3], "big"), int.from_bytes(body[3:5], "big")
            if body[0] != 8 or body[5] not in (1, 3) or 0 in size:
                raise DecodeError("unsupported depth, colours or size")
            for i in range(6, 6 + 3 * body[5], 3):
                # The sampling of a single plane has no effect.
                h, v = (body[i + 1] >> 4, body[i + 1] & 15) if body[5] == 3 else (1, 1)
                planes[body[i]] = _Plane(h, v, body[i + 2])
            most = max(p.v for p in planes.values()), max(p.h for p in planes.values())
            units = -(-size[0] // (8 * most[0])), -(-size[1] // (8 * most[1]))
            if 4 * len(data) < units[0] * units[1]:  # a block takes two bits at least
                raise DecodeError("image data too short")
        elif 0xC2 <= kind <= 0xCF:
            raise DecodeError("not a baseline image")
        elif kind == 0xDA:
            end = SCAN_END.search(data, at)
            if end is None:
                raise DecodeError("image data cut short")
            chosen = [(planes[body[i]], codes[body[i + 1] >> 4], codes[16 | body[i + 1] & 15]) for i in range(1, 1 + 2 * body[0], 2)]
            _read_scan(chosen, data[at : end.start()], restart, units, size, most)
            at = end.start()
    if not planes or any(not p.places for p in planes.values()):
        raise DecodeError("missing image data")
    full = []
    for p in planes.values():
        samples = p.samples(units[0] * p.v, units[1] * p.h, steps[p.table])
        full.append(samples[np.ix_(np.arange(size[0]) * p.v // most[0], np.arange(size[1]) * p.h // most[1])])
    if len(full) == 1:
        return "gray", full[0].astype(np.uint8)[..., None]
    if not plain_rgb:
        light, blue, red = full[0], full[1] - 128, full[2] - 128
        full = [light + 1.402 * red, light - 0.344136 * blue - 0.714136 * red, light + 1.772 * blue]
    return "rgb", np.clip(np.rint(np.stack(full, axis=2)), 0, 255).astype(np.uint8)


def decode(data: bytes) -> tuple[str, np.ndarray]:
    """Decode JPEG bytes to ('gray' or 'rgb', samples of shape (height, width, 1 or 3)).

    Raises ``DecodeError`` for anything that is not a whole baseline JPEG.
    """
    if data[:2] != START:
        raise DecodeError("not a JPEG")
    try:
        return _decode(data)
    except (LookupError, ValueError, ArithmeticError, UnboundLocalError, StopIteration) as err:
        raise DecodeError(str(err) or "corrupt image") from err
