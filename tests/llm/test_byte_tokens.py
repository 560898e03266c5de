"""Byte-level BPE against another implementation of it, and the way back to the text."""

from __future__ import annotations

import os
import random
from base64 import b64decode

import numpy as np
import pytest
import tiktoken

from storeprep.llm import byte_tokens


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks_path):
    with open(ranks_path, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=byte_tokens.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_of_random_texts(reference, ranks_path, monkeypatch):
    monkeypatch.setattr(byte_tokens, "BLOCK_CHARS", 50)  # so that texts are cut in blocks, too
    encoder = byte_tokens.Encoder(byte_tokens.build_tokenizer(byte_tokens.read_vocabulary(ranks_path)))
    rng = random.Random(4)
    alphabets = ["ab ", "a\x1c b", "  \n\t a", ".,! \x85", "ñé \xa0", "日本 　", "🙂a ", " 's't re", "\r\n a\x1f!", "0123 ", "aA-="]
    for _ in range(3000):
        text = "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(0, 150)))
        assert np.frombuffer(encoder.ids(text), "<i4").tolist() == reference.encode_ordinary(text), text


def test_round_trip_and_places(spark, reference, ranks_path):
    texts = [None, "", " ", "héllo 日本語 🙂🙂 x", "<|endoftext|> it's", "a" * 30_000, "word " * 30_000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")
    encoded = byte_tokens.encode_texts(docs, ranks_path)
    rows = byte_tokens.decode_ids(encoded, ranks_path).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        assert row.tokens.ids == reference.encode_ordinary(text or "")
        assert row.decoded.decode() == (text or "")
        _, starts = reference.decode_with_offsets(row.tokens.ids)
        assert row.tokens.starts == starts
    assert byte_tokens.encode_texts(docs.where("doc_id < 0"), ranks_path).count() == 0


def test_missing_ids_decode_to_nothing(spark, reference, ranks_path):
    ids = reference.encode_ordinary("so it is")
    rows = spark.createDataFrame([(1, [ids[0], None, *ids[1:]]), (2, None), (3, [])], "k int, ids array<int>")
    found = byte_tokens.decode_ids(rows, ranks_path, "ids").orderBy("k").collect()
    assert [bytes(r.decoded) for r in found] == [b"so it is", b"", b""]
