"""PNG decoding to 8-bit samples with NumPy, for use inside Spark tasks.

Camera frames arrive as PNG bytes in a table column. Each frame is small, so it is decoded
inside an Arrow-batched task (see ``storeprep.operators.frames``); this module holds only the
per-frame step. Every colour type, bit depth, filter and Adam7 interlacing of the format is
read. Samples are reduced to 8 bits the way the frame jobs define it: 16-bit samples keep
their low byte, gray at 1, 2 or 4 bits is scaled to 0..255 and palette indices take their
palette colour. Alpha is returned, not applied; callers decide what to do with it.
"""

from __future__ import annotations

import zlib

import numpy as np

# The eight bytes every PNG file starts with.
SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel of each PNG colour type: gray, RGB, palette, gray with alpha, RGBA.
SAMPLES_PER_PIXEL = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Bit depths the format allows per colour type.
ALLOWED_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# Adam7 passes as (first column, first row, column step, row step).
ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


class DecodeError(ValueError):
    """The bytes are not an image that can be read."""


def is_png(data: bytes) -> bool:
    return data[:8] == SIGNATURE


def mode_name(color_type: int, depth: int) -> str:
    if color_type == 0:
        return "gray16" if depth == 16 else "gray"
    return {2: "rgb", 3: "palette", 4: "gray_alpha", 6: "rgba"}[color_type]


def _chunks(data: bytes):
    pos = 8
    while pos + 8 <= len(data):
        size = int.from_bytes(data[pos : pos + 4], "big")
        kind = data[pos + 4 : pos + 8]
        body = data[pos + 8 : pos + 8 + size]
        if len(body) != size:
            raise DecodeError("truncated chunk")
        yield kind, body
        pos += 12 + size
        if kind == b"IEND":
            return


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    """Undo the per-row PNG filters of one (sub)image; returns (height, stride) uint8."""
    need = height * (stride + 1)
    if raw.size < need:
        raise DecodeError("image data too short")
    rows = raw[:need].reshape(height, stride + 1)
    kinds = rows[:, 0]
    data = rows[:, 1:]
    if (kinds > 4).any():
        raise DecodeError("unknown filter type")
    if not kinds.any():
        return data
    if (kinds > 2).any():
        return _unfilter_diagonally(data, kinds, bpp)
    out = np.empty((height, stride), np.uint8)
    prev = np.zeros(stride, np.uint8)
    pad = (-stride) % bpp
    for y in range(height):
        line = data[y]
        if kinds[y] == 1:
            cols = np.concatenate([line, np.zeros(pad, np.uint8)]).reshape(-1, bpp)
            line = np.cumsum(cols, axis=0, dtype=np.uint8).reshape(-1)[:stride]
        elif kinds[y] == 2:
            line = line + prev
        out[y] = line
        prev = out[y]
    return out


def _unfilter_diagonally(data: np.ndarray, kinds: np.ndarray, bpp: int) -> np.ndarray:
    """Undo any mix of filters, all pixels of an anti-diagonal at once.

    A pixel depends on those to its left, above it, and above to the left, which all lie on the two
    diagonals before its own.
    """
    height, stride = data.shape
    width = -(-stride // bpp)
    pixels = np.zeros((height, width * bpp), np.int16)
    pixels[:, :stride] = data
    row, col = np.arange(height)[:, None], np.arange(width)[None, :]
    coded = np.zeros((height + width - 1, height, bpp), np.int16)
    coded[row + col, row] = pixels.reshape(height, width, bpp)
    # Two empty diagonals in front and one empty row above stand for what lies outside the image.
    found = np.zeros((height + width + 1, height + 1, bpp), np.int16)
    kind = kinds[:, None]
    use_left, use_up, use_mean, use_nearest = kind == 1, kind == 2, kind == 3, kind == 4
    for t in range(height + width - 1):
        top, end = max(0, t - width + 1), min(height, t + 1)
        part = slice(top, end)
        left, up, corner = found[t + 1, top + 1 : end + 1], found[t + 1, part], found[t, part]
        from_left, from_up = np.abs(up - corner), np.abs(left - corner)
        from_corner = np.abs(left + up - 2 * corner)
        nearest = np.where(
            (from_left <= from_up) & (from_left <= from_corner), left, np.where(from_up <= from_corner, up, corner)
        )
        guess = left * use_left[part] + up * use_up[part] + ((left + up) >> 1) * use_mean[part] + nearest * use_nearest[part]
        found[t + 2, top + 1 : end + 1] = (coded[t, part] + guess) & 0xFF
    return found[row + col + 2, row + 1].reshape(height, -1)[:, :stride].astype(np.uint8)


def _samples(rows: np.ndarray, width: int, channels: int, depth: int, color_type: int) -> np.ndarray:
    """Unpacked rows (h, stride) to 8-bit samples (h, width, channels)."""
    h = rows.shape[0]
    if depth == 8:
        return rows[:, : width * channels].reshape(h, width, channels)
    if depth == 16:
        return rows[:, : width * channels * 2].reshape(h, width, channels, 2)[..., 1]
    bits = np.unpackbits(rows, axis=1)
    per = bits[:, : (bits.shape[1] // depth) * depth].reshape(h, -1, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
    values = (per * weights).sum(axis=2, dtype=np.uint16)[:, :width]
    if color_type == 0:
        values = values * (255 // ((1 << depth) - 1))
    return values.astype(np.uint8).reshape(h, width, 1)


def decode(data: bytes) -> tuple[str, np.ndarray]:
    """Decode PNG bytes to (mode, samples) with samples of shape (height, width, channels).

    Channels: 1 for gray modes (alpha of gray-with-alpha dropped), 3 for rgb and palette, 4 for
    rgba. Raises ``DecodeError`` for anything that is not a readable PNG.
    """
    if not is_png(data):
        raise DecodeError("not a PNG")
    header = None
    palette = None
    idat = []
    try:
        for kind, body in _chunks(data):
            if kind == b"IHDR":
                if len(body) != 13:
                    raise DecodeError("bad header")
                header = (
                    int.from_bytes(body[0:4], "big"),
                    int.from_bytes(body[4:8], "big"),
                    body[8],
                    body[9],
                    body[12],
                )
            elif kind == b"PLTE":
                palette = np.frombuffer(body[: len(body) // 3 * 3], np.uint8).reshape(-1, 3)
            elif kind == b"IDAT":
                idat.append(body)
    except IndexError as err:
        raise DecodeError("bad chunk") from err
    if header is None or not idat:
        raise DecodeError("missing header or image data")
    width, height, depth, color_type, interlace = header
    if color_type not in SAMPLES_PER_PIXEL or depth not in ALLOWED_DEPTHS[color_type]:
        raise DecodeError("unsupported colour type or depth")
    if not width or not height or interlace > 1:
        raise DecodeError("bad size or interlace method")
    if color_type == 3 and palette is None:
        raise DecodeError("palette image without palette")
    try:
        raw = np.frombuffer(zlib.decompress(b"".join(idat)), np.uint8)
    except zlib.error as err:
        raise DecodeError("corrupt image data") from err

    spp = SAMPLES_PER_PIXEL[color_type]
    bpp = max(1, spp * depth // 8)
    if 8 * raw.size < width * height * spp * depth:  # before any buffer of the size the header asks for
        raise DecodeError("image data too short")
    if interlace == 0:
        stride = (width * spp * depth + 7) // 8
        samples = _samples(_unfilter(raw, height, stride, bpp), width, spp, depth, color_type)
    else:
        samples = np.zeros((height, width, spp), np.uint8)
        pos = 0
        for x0, y0, dx, dy in ADAM7:
            w = (width - x0 + dx - 1) // dx if width > x0 else 0
            h = (height - y0 + dy - 1) // dy if height > y0 else 0
            if w == 0 or h == 0:
                continue
            stride = (w * spp * depth + 7) // 8
            part = _unfilter(raw[pos:], h, stride, bpp)
            pos += h * (stride + 1)
            samples[y0::dy, x0::dx] = _samples(part, w, spp, depth, color_type)

    mode = mode_name(color_type, depth)
    if color_type == 3:
        index = samples[..., 0]
        full = np.zeros((256, 3), np.uint8)
        full[: len(palette)] = palette[:256]
        return mode, full[index]
    if color_type == 4:
        return mode, samples[..., :1]
    return mode, samples


def to_rgb(samples: np.ndarray) -> np.ndarray:
    """Three channels: gray copied to R, G and B; alpha dropped without blending."""
    c = samples.shape[2]
    if c == 1:
        return np.repeat(samples, 3, axis=2)
    return samples[..., :3]
