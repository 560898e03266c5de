"""Bicubic stretching of 8-bit frames to a fixed size, in fixed-point integer arithmetic.

The resize is separable: a horizontal pass, rounding to 8 bits, then a vertical pass. Each
output sample is a weighted sum of a few neighbouring input samples (a cubic convolution
kernel with a = -0.5, widened by the scale factor when shrinking so every input sample
contributes). Weights are normalised per output sample and kept as integers scaled by 2^22,
so results are exact and reproducible on any executor.
"""

from __future__ import annotations

import numpy as np

# Fixed-point precision of the weights: 32 bits minus 8 for the sample minus 2 for headroom.
PRECISION_BITS = 22
# Half-width of the cubic kernel at scale 1.
SUPPORT = 2.0


def cubic(x: np.ndarray) -> np.ndarray:
    """The cubic convolution kernel with a = -0.5, on |x|."""
    x = np.abs(x)
    return np.where(
        x < 1.0,
        (1.5 * x - 2.5) * x * x + 1.0,
        np.where(x < 2.0, ((-0.5 * x + 2.5) * x - 4.0) * x + 2.0, 0.0),
    )


def taps(n_in: int, n_out: int) -> tuple[np.ndarray, np.ndarray]:
    """Input indices (n_out, k) and integer weights (n_out, k) for one axis, cached per sizes.

    Indices beyond a window's end point at sample 0 with weight 0, so every row has k taps.
    """
    key = (n_in, n_out)
    if key not in _TAPS:
        _TAPS[key] = _compute_taps(n_in, n_out)
    return _TAPS[key]


# Weights per (input size, output size), filled as frames of new sizes come by.
_TAPS: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}


def _compute_taps(n_in: int, n_out: int) -> tuple[np.ndarray, np.ndarray]:
    scale = n_in / n_out
    widen = max(scale, 1.0)
    support = SUPPORT * widen
    centers = (np.arange(n_out) + 0.5) * scale
    lo = np.maximum((centers - support + 0.5).astype(np.int64), 0)
    hi = np.minimum((centers + support + 0.5).astype(np.int64), n_in)
    k = int((hi - lo).max())
    idx = lo[:, None] + np.arange(k)[None, :]
    valid = idx < hi[:, None]
    w = cubic((idx + 0.5 - centers[:, None]) / widen) * valid
    total = w.sum(axis=1, keepdims=True)
    w = np.divide(w, total, out=np.zeros_like(w), where=total != 0)
    scaled = w * (1 << PRECISION_BITS)
    fixed = np.where(scaled >= 0, np.floor(scaled + 0.5), np.ceil(scaled - 0.5)).astype(np.int64)
    return np.where(valid, idx, 0), np.where(valid, fixed, 0)


def _pass(samples: np.ndarray, n_out: int, axis: int) -> np.ndarray:
    n_in = samples.shape[axis]
    if n_in == n_out:
        return samples
    idx, w = taps(n_in, n_out)
    # A weighted sum stays below 2^31 (see PRECISION_BITS), so 32 bits hold it exactly, in half the memory and time.
    data, w = samples.astype(np.int32), w.astype(np.int32)
    acc = np.full(
        samples.shape[:axis] + (n_out,) + samples.shape[axis + 1 :], 1 << (PRECISION_BITS - 1), np.int32
    )
    shape = [1] * samples.ndim
    shape[axis] = n_out
    for t in range(idx.shape[1]):
        acc += np.take(data, idx[:, t], axis=axis) * w[:, t].reshape(shape)
    return np.clip(acc >> PRECISION_BITS, 0, 255).astype(np.uint8)


def resize(samples: np.ndarray, width: int, height: int) -> np.ndarray:
    """Stretch (h, w, c) uint8 samples to (height, width, c): horizontal pass first."""
    return _pass(_pass(samples, width, axis=1), height, axis=0)


def premultiply(rgba: np.ndarray) -> np.ndarray:
    """Colour scaled by alpha / 255, rounded; alpha unchanged."""
    a = rgba[..., 3:4].astype(np.int32)
    t = rgba[..., :3].astype(np.int32) * a + 128
    colour = ((t >> 8) + t) >> 8
    return np.concatenate([colour.astype(np.uint8), rgba[..., 3:4]], axis=2)


def unpremultiply(rgba: np.ndarray) -> np.ndarray:
    """Colour divided by alpha / 255; fully opaque and fully clear pixels stay as they are."""
    a = rgba[..., 3:4].astype(np.int32)
    colour = rgba[..., :3].astype(np.int32)
    scaled = np.clip((255 * colour) // np.maximum(a, 1), 0, 255)
    keep = (a == 0) | (a == 255)
    return np.concatenate([np.where(keep, colour, scaled).astype(np.uint8), rgba[..., 3:4]], axis=2)


def resize_frame(samples: np.ndarray, width: int, height: int) -> np.ndarray:
    """Resize decoded samples and return (height, width, 3) RGB.

    One channel resizes as gray and is then copied to R, G and B. Four channels (RGBA) resize
    premultiplied by alpha, are divided back, and lose alpha afterwards. A frame that has the size
    already keeps its samples.
    """
    c = samples.shape[2]
    if samples.shape[:2] == (height, width):
        out = samples[..., :3]
    elif c == 4:
        out = unpremultiply(resize(premultiply(samples), width, height))[..., :3]
    else:
        out = resize(samples, width, height)
    if c == 1:
        out = np.repeat(out, 3, axis=2)
    return out
