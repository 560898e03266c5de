"""A small text classifier: averaged embeddings of hashed subwords under a linear softmax.

A text is its words, lower-cased runs of letters (a longer run counts as several words). A word is
the bag of its subwords, all runs of 3 to 6 bytes of the word with a blank on either side, each
hashed to one row of an embedding table. A word's vector is the mean of its subwords' rows, a text's
vector is the mean of its words' vectors, and a linear softmax turns that into class probabilities.
Spelling variants share most of their subwords and so most of their vector.

Embeddings and softmax are trained together, with AdaGrad steps in NumPy, on a bounded sample that
the caller chooses. After training the two linear maps are multiplied into one ``rows x classes``
table, so a word has fixed class scores; a worker remembers those of the words it has met.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

WORD = re.compile(r"[^\W\d_]{1,40}")
# What a worker remembers of the blank-separated tokens it has met.
KEPT_TOKENS = 400_000
KEPT_CHARS = 16_000_000
TOKENS_AT_A_TIME = 100_000


def subword_rows(words: Sequence[str], orders: Sequence[int], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the words' subwords, and the position in ``words`` of the word each is from."""
    data = np.frombuffer((" " + " ".join(words) + " ").encode("utf-8", "replace"), np.uint8)
    blanks = np.cumsum(data == 32, dtype=np.int32)
    rolling, found, owners = data.astype(np.uint32), [], []
    for n in range(2, max(orders) + 1):
        rolling = rolling[:-1] * np.uint32(0x01000193) + data[n - 1 :]
        if n in orders and len(data) >= n:
            # No blank but at either end: the subword lies in one word.
            inside = np.flatnonzero(blanks[n - 2 : len(data) - 1] == blanks[: len(data) - n + 1])
            mixed = rolling[inside] * np.uint32(0x9E3779B1)
            found.append(mixed >> np.uint32(32 - (rows - 1).bit_length()))
            owners.append(blanks[inside] - 1)
    return np.concatenate(found), np.concatenate(owners)


def word_scores(table: np.ndarray, words: Sequence[str], orders: Sequence[int]) -> np.ndarray:
    """One row per word: the mean of its subwords' rows of ``table``."""
    ids, owner = subword_rows(words, orders, len(table))
    count = np.maximum(np.bincount(owner, minlength=len(words)), 1)
    columns = [np.bincount(owner, table[ids, c], minlength=len(words)) / count for c in range(table.shape[1])]
    return np.stack(columns, axis=1).astype(np.float32)


@dataclass
class SubwordModel:
    """A trained classifier; ``table`` (2^k rows) has one column of scores for each class."""

    classes: tuple
    table: np.ndarray
    bias: np.ndarray
    orders: tuple[int, ...]
    _place: dict = field(default_factory=dict, repr=False)
    _scores: list = field(default_factory=list, repr=False)
    _chars: int = 0

    def logits(self, texts: Sequence[str]) -> np.ndarray:
        """Class scores of each text, one row per text. A text without letters gets the bias."""
        sums = np.zeros((len(texts), len(self.classes) + 1))
        tokens, owners, sizes = [], [], []

        def add_up():
            if tokens:
                self._learn(tokens)
                places = np.fromiter(map(self._place.__getitem__, tokens), np.int64, len(tokens))
                starts = np.cumsum([0, *sizes[:-1]])
                found = np.add.reduceat(self._scores[0][places], starts, axis=0, dtype=np.float64)
                np.add.at(sums, owners, found)
            tokens.clear(), owners.clear(), sizes.clear()

        for i, text in enumerate(texts):
            mine = text.split()
            for at in range(0, len(mine), TOKENS_AT_A_TIME):
                part = mine[at : at + TOKENS_AT_A_TIME]
                tokens.extend(part)
                owners.append(i)
                sizes.append(len(part))
                if len(tokens) >= TOKENS_AT_A_TIME:
                    add_up()
        add_up()
        return sums[:, :-1] / np.maximum(sums[:, -1:], 1) + self.bias

    def _learn(self, tokens: list[str]) -> None:
        """Remember the summed word scores and the number of words of each new token."""
        new = list(set(tokens).difference(self._place))
        chars = sum(map(len, new))
        if not self._scores or len(self._place) + len(new) > KEPT_TOKENS or self._chars + chars > KEPT_CHARS:
            self._place.clear()
            self._chars, new = 0, list(set(tokens))
            self._scores[:] = [np.zeros((KEPT_TOKENS, len(self.classes) + 1), np.float32)]
        if not new:
            return
        found = [WORD.findall(t.lower()) for t in new]
        owner = np.repeat(np.arange(len(new)), [len(f) for f in found])
        first = len(self._place)
        if len(owner):
            scores = word_scores(self.table, [w for f in found for w in f], self.orders)
            for c in range(len(self.classes)):
                self._scores[0][first : first + len(new), c] = np.bincount(owner, scores[:, c], len(new))
        self._scores[0][first : first + len(new), -1] = np.bincount(owner, minlength=len(new))
        self._place.update(zip(new, range(first, first + len(new))))
        self._chars += chars


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def features(text: str, orders: Sequence[int], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The table rows a text touches and the weight of each in the text's mean."""
    words = WORD.findall(text.lower())
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    times: dict[str, int] = {}
    for w in words:
        times[w] = times.get(w, 0) + 1
    ids, owner = subword_rows(list(times), orders, rows)
    share = np.fromiter(times.values(), np.float64, len(times)) / len(words)
    share /= np.maximum(np.bincount(owner, minlength=len(times)), 1)
    unique, place = np.unique(ids, return_inverse=True)
    return unique.astype(np.int32), np.bincount(place, share[owner]).astype(np.float32)


def train(
    texts: Sequence[str],
    labels: Sequence,
    classes: Sequence,
    orders: Sequence[int] = (3, 4, 5, 6),
    rows: int = 1 << 18,
    dimensions: int = 4,
    steps: int = 400,
    rate: float = 3.0,
    batch: int = 128,
    balance: bool = False,
    seed: int = 7,
) -> SubwordModel:
    """Fit embeddings and softmax together on ``texts`` in ``steps`` random batches.

    ``balance`` weighs texts of rarer classes higher, by the root of their rarity.
    """
    rng = np.random.default_rng(seed)
    bags = [features(t, orders, rows) for t in texts]
    kept = [i for i, (ids, _) in enumerate(bags) if len(ids)]
    index = {c: i for i, c in enumerate(classes)}
    target = np.eye(len(classes), dtype=np.float32)[[index[labels[i]] for i in kept]] if kept else None
    weigh = np.ones(len(classes), np.float32)
    if balance and kept:
        weigh = np.sqrt(len(kept) / len(classes) / np.maximum(target.sum(axis=0), 1))
    emb = rng.normal(0, 0.1, (dimensions, rows)).astype(np.float32)
    out = rng.normal(0, 0.5, (dimensions, len(classes))).astype(np.float32)
    bias = np.zeros(len(classes), np.float32)
    past_emb, past_out, past_bias = np.full_like(emb, 1e-10), np.full_like(out, 1e-3), np.full_like(bias, 1e-3)
    order = np.zeros(0, np.int64)
    for done in range(steps if kept else 0):
        step = rate * (1 - done / steps)
        if len(order) < min(batch, len(kept)):
            order = np.concatenate([order, rng.permutation(len(kept))])
        chosen, order = order[:batch], order[batch:]
        ids = np.concatenate([bags[kept[i]][0] for i in chosen])
        weight = np.concatenate([bags[kept[i]][1] for i in chosen])
        sizes = [len(bags[kept[i]][0]) for i in chosen]
        starts = np.cumsum([0, *sizes[:-1]])
        mean = np.add.reduceat(emb[:, ids] * weight, starts, axis=1).T
        error = (softmax(mean @ out + bias) - target[chosen]) * (target[chosen] @ weigh)[:, None] / len(chosen)
        back = np.repeat(error @ out.T, sizes, axis=0) * weight[:, None]
        for d in range(dimensions):
            grad = np.bincount(ids, back[:, d], minlength=rows).astype(np.float32)
            past_emb[d] += grad**2
            emb[d] -= step * grad / np.sqrt(past_emb[d])
        grad = mean.T @ error
        past_out += grad**2
        out -= step * grad / np.sqrt(past_out)
        past_bias += error.sum(axis=0) ** 2
        bias -= step * error.sum(axis=0) / np.sqrt(past_bias)
    return SubwordModel(tuple(classes), (emb.T @ out).astype(np.float32), bias, tuple(orders))
