"""Byte-level BPE: texts to token ids and back, without loss.

A vocabulary is a file of ranks: each line has a token's bytes in base64 and its rank, which is its id. Encoding
splits a text by ``PATTERN`` and, in each match, joins the two neighbours that make the token of lowest rank,
until none are left. The work is done by the ``tokenizers`` library, whose models are made of characters, so each
byte stands for one printable character. Its merges are all ways to make each token from two others.

The library spends most of its time on splitting, and most parts of a text have been seen before. No match goes on
from a letter to something else, or from other characters to white space, so texts are cut there, and a worker
remembers the ids of the parts that it has met. A part that is one word is one match and needs no splitting.

Decoding turns the characters of tokens back into bytes and joins them before anything reads them as text, since a
character of several bytes can be split over tokens.

* NULL and empty texts have no ids. No ids decode to no bytes.
* Names of special tokens in a text are ordinary text.
* A NULL among ids decodes to nothing; an id that the vocabulary lacks is an error.
"""

from __future__ import annotations

import re
from array import array
from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The characters that Unicode calls white space.
BLANKS = "\t-\r " + "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# A word with the blank before it, if what follows is no letter; else all up to the next white space.
WORD = re.compile(f" ?[{LETTERS}]++")
PART = re.compile(rf"{WORD.pattern}(?=[\x00-@\[-`{{-\x7f]|\Z)|[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+")
PART_END = re.compile(f"[^{BLANKS}](?=[{BLANKS}])")
BLOCK_CHARS = 1 << 20
# What a worker remembers: so many parts of at most so many characters.
KEPT_PARTS, KEPT_CHARS = 250_000, 60


def byte_letters() -> list[str]:
    """The character that stands for each byte: itself if printable, the others follow from 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def read_vocabulary(path: str) -> dict[str, int]:
    """The tokens of a rank file, spelled with one character for each byte, and their ids."""
    letters = byte_letters()
    with open(path, "rb") as lines:
        return {"".join(letters[b] for b in b64decode(token)): int(rank) for token, rank in map(bytes.split, lines)}


def build_tokenizer(vocabulary: dict[str, int]) -> Tokenizer:
    """A tokenizer that gives the same ids as merging by rank."""
    merges = []
    for token in sorted(vocabulary, key=vocabulary.get):
        halves = ((token[:i], token[i:]) for i in range(1, len(token)))
        known = [h for h in halves if h[0] in vocabulary and h[1] in vocabulary]
        merges += sorted(known, key=lambda h: (vocabulary[h[0]], vocabulary[h[1]]))
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    split = pre_tokenizers.Split(Regex(PATTERN), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([split, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


def token_bytes(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each token by id."""
    byte = {letter: b for b, letter in enumerate(byte_letters())}
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        found[i] = bytes(map(byte.__getitem__, token))
    return found


class Encoder(dict):
    """Token ids of texts as little-endian 32-bit numbers. Maps the parts met so far to their ids."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.letters = dict(enumerate(byte_letters()))

    def __missing__(self, part: str) -> bytes:
        if WORD.fullmatch(part):
            spelled = part.encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in self.tokenizer.model.tokenize(spelled)]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        found = array("i", ids).tobytes()
        if len(self) < KEPT_PARTS and len(part) <= KEPT_CHARS:
            self[part] = found
        return found

    def ids(self, text: str) -> bytes:
        found, start = [], 0
        while start < len(text):
            cut = PART_END.search(text, start + BLOCK_CHARS)
            end = cut.end() if cut else len(text)
            found += map(self.__getitem__, PART.findall(text, start, end))
            start = end
        return b"".join(found)


def char_starts(text: str, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each token, the position in ``text`` of the character that holds its first byte."""
    body = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((body & 0xC0) != 0x80, dtype=np.int32) - 1
    return character[np.cumsum(sizes[ids]) - sizes[ids]]


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text", name: str = "tokens") -> DataFrame:
    """``docs`` plus a struct ``name`` with the ``ids`` of each whole text and the character where each ``starts``.

    A column ``name`` that is there already is replaced. The rank file is read once, by the caller's process.
    """
    vocabulary = read_vocabulary(ranks_path)
    # As text, so that a worker frees the tokenizer with the task that built it.
    tokenizer, sizes = build_tokenizer(vocabulary).to_str(), np.array(list(map(len, token_bytes(vocabulary))))

    @F.arrow_udf("struct<ids: array<int>, starts: array<int>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Tokenizer.from_str(tokenizer))
        for batch in batches:
            ids, starts = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
            for value in batch:
                body = value.as_py() or ""
                ids.append(np.frombuffer(encoder.ids(body), "<i4"))
                starts.append(char_starts(body, ids[-1], sizes))
            ends = pa.array(np.cumsum(list(map(len, ids))), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c))) for c in (ids, starts)]
            yield pa.StructArray.from_arrays(lists, ["ids", "starts"])

    return docs.withColumn(name, encode(F.col(text).cast("string")))


def decode_ids(docs: DataFrame, ranks_path: str, ids: str = "tokens.ids", name: str = "decoded") -> DataFrame:
    """``docs`` plus ``name``, the bytes that each row's ``ids`` stand for; cast them to a string for the text."""
    table = pa.array(token_bytes(read_vocabulary(ranks_path)), pa.large_binary())

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            # The tokens of all rows lie in one buffer; a row's bytes reach from its first token to the next row's.
            taken = table.take(batch.flatten())
            edges = np.frombuffer(taken.buffers()[1], np.int64, len(taken) + 1, taken.offset * 8)
            counts = np.asarray(batch.value_lengths().fill_null(0))
            places = edges[np.concatenate([[0], np.cumsum(counts)])]
            buffers = [None, pa.py_buffer(places.tobytes()), taken.buffers()[2]]
            yield pa.Array.from_buffers(pa.large_binary(), len(batch), buffers).cast(pa.binary())

    return docs.withColumn(name, decode(F.col(ids)))
