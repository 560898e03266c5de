"""Cut and pack tokenized documents into training sequences with as little padding as possible.

Each document becomes its token ids plus one end id. Full-length pieces are cut off first and are
sequences of their own. What remains of the documents is packed window by window by minimum bin
slack: a window starts with the longest remaining piece, a bitset subset-sum over the multiset of
remaining lengths shows which fills can be reached, the fill closest to capacity is taken, and the
counts of the lengths that make it are traced back. When no more pieces can arrive, the last
sequences are filled by cutting pieces, down to lengths that are powers of two, which need no
padding.

Every task packs its own documents as they stream through, holding at most ``POOL`` pieces, so
nothing is shuffled or gathered. A task that is run again packs the same rows the same way.

NULL and empty texts have the end id alone. Rows that repeat are packed again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CAPACITY = 2048
END_ID = 1
POOL = 2048
KEPT_WORDS = 350_000
# Latin letters that Unicode normalization leaves alone, then ASCII marks other than the apostrophe.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]{0,60})([!-&(-/:-@\[-`{-~]{0,20})")


class WordTokenizer(dict):
    """Token ids of texts, with those of blank-separated words remembered.

    For tokenizers that drop white space and never join words across it: the ids of a text are then
    the ids of its words in order. Maps the UTF-8 bytes of a word to its ids as little-endian 32-bit
    numbers. A text that spells out a special token is encoded as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # The model's alphabet: printable bytes stand for themselves, the others follow from 256.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        self.parts: dict[str, bytes] = {}
        self.letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if match := PLAIN.fullmatch(text):
            letters, marks = match.groups()
            found = self._part(letters.lower()) + self._part(marks)
        else:
            found = self._encoded(text)
        if len(self) < KEPT_WORDS and len(word) <= 60:
            self[word] = found
        return found

    def _part(self, part: str) -> bytes:
        """Ids of a run of lower-case letters or of marks, which the tokenizer's rules leave whole."""
        found = self.parts.get(part)
        if found is None:
            spelled = part if part.isascii() else "".join(map(self.letters.__getitem__, part.encode()))
            found = array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes() if part else b""
            if len(self.parts) < KEPT_WORDS:
                self.parts[part] = found
        return found

    def ids(self, text: str | None) -> bytes:
        if text and any(t in text for t in self.special):
            return self._encoded(text)
        return b"".join(map(self.__getitem__, (text or "").encode("utf-8", "replace").split()))

    def _encoded(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths whose sum is largest without exceeding ``room``."""
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((n for n in counts if counts[n] and n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:  # counts as sums of powers of two, so each length takes few steps
            take = min(times, left)
            steps.append((length, take, reached))
            reached |= (reached << (length * take)) & mask
            left, times = left - take, times * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return dict(chosen)


class Packer:
    """Packs pieces ``(document, start, length)`` as they come into sequences of a fixed capacity."""

    def __init__(self, capacity: int = CAPACITY, pool: int = POOL):
        self.capacity, self.pool = capacity, pool
        self.waiting: dict[int, list] = defaultdict(list)
        self.held = 0

    def add(self, doc, start: int, length: int) -> Iterator[list[tuple]]:
        """Take in a piece shorter than a sequence."""
        self._keep((doc, start, length))
        while self.held > self.pool:
            yield self._fill()

    def finish(self) -> Iterator[list[tuple]]:
        """Pack all that waits, cutting pieces where no whole one fits."""
        while self.held:
            waits = sum(n * len(p) for n, p in self.waiting.items())
            target = self.capacity if waits >= self.capacity else 1 << (waits.bit_length() - 1)
            sequence, filled = [], 0
            if waits >= self.capacity:
                sequence = self._fill()
                filled = sum(p[2] for p in sequence)
            while filled < target:
                doc, start, length = self._take(max(n for n, p in self.waiting.items() if p))
                taken = min(length, target - filled)
                sequence.append((doc, start, taken))
                filled += taken
                if taken < length:
                    self._keep((doc, start + taken, length - taken))
            yield sequence

    def _keep(self, piece: tuple) -> None:
        self.waiting[piece[2]].append(piece)
        self.held += 1

    def _take(self, length: int) -> tuple:
        self.held -= 1
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
        return piece

    def _fill(self) -> list[tuple]:
        sequence = [self._take(max(self.waiting))]
        chosen = best_fill({n: len(p) for n, p in self.waiting.items()}, self.capacity - sequence[0][2])
        return sequence + [self._take(n) for n, times in chosen.items() for _ in range(times)]


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """One row for each piece of each document: where it lies in its document and its sequence.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers. ``tokenizer`` is the path of
    a tokenizer file that every executor can read (default: ``word_bpe_49k.json`` in the folder that
    ``TOKENIZER_DIR`` names there).
    """
    kind = docs.schema[key].dataType
    schema = T.StructType(
        [T.StructField(key, kind)]
        + [T.StructField(n, T.LongType()) for n in ("start", "length", "doc_tokens", "sequence_id", "offset")]
        + [T.StructField("ids", T.BinaryType())]
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        packer, end = Packer(capacity), np.array([end_id], "<u4").tobytes()
        sequence_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def place(sequences):
            nonlocal sequence_id
            for pieces in sequences:
                offset = 0
                for (doc, ids, first, size), start, length in pieces:  # ids from the document's id ``first`` on
                    cut = ids[4 * (start - first) : 4 * (start - first + length)]
                    rows.append((doc, start, length, size, sequence_id, offset, cut))
                    offset += length
                sequence_id += 1

        def flush():
            columns = list(zip(*rows)) or [()] * 7
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kinds.type) for c, kinds in zip(columns, arrow)], names=schema.names
            )

        for batch in batches:
            arrow = [batch.schema.field(0), *[pa.field("", pa.int64())] * 5, pa.field("", pa.binary())]
            for doc, body in zip(batch.column(0), batch.column(1)):
                doc, ids = doc.as_py(), words.ids(body.as_py()) + end
                size = len(ids) // 4
                whole = size - size % capacity
                place([((doc, ids, 0, size), start, capacity)] for start in range(0, whole, capacity))
                if size > whole:  # only the tail's ids wait with it
                    place(packer.add((doc, ids[4 * whole :], whole, size), whole, size - whole))
                if len(rows) >= 4096:
                    yield flush()
        place(packer.finish())
        if rows:
            yield flush()

    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(pack, schema)
