"""How likely is a text under an n-gram model of the whole corpus?

Stupid backoff on word pairs: a word after another scores the share of the first word's occurrences that
the pair makes up, if the corpus has the pair; otherwise ``BACKOFF`` times the word's own share of the
corpus. A text's score is the sum of the logarithms. A text that is part of the corpus does not vouch for
itself: its own occurrences of a pair are taken off the pair's count first.

Every distinct word and every pair has its own count, however large the corpus. Each document becomes one row for
each of its different pairs. These rows are shuffled once, by pair: there each pair's count is added up and joined to
the rows, which are then summed by document. Two bounded tables keep the shuffle small and free of hot keys:

* The ``FREQUENT`` most frequent words have short numbers and are sent to every task with their counts. Other words
  have a 64-bit hash below zero as code, and their counts are joined by it.
* Pairs of the ``COMMON`` most frequent words, a fixed number of possible pairs, are counted first and sent to every
  task, which scores them on the spot. Any other pair holds a word outside these, so it can make up no more than one in
  ``COMMON`` of all pairs.

Words are lower-cased runs of letters. Texts without words (NULL, empty) have no score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_path

FREQUENT = (1 << 17) - 1
ID_BITS = 17
START = 0
SIGN, MOST = -(1 << 63), (1 << 63) - 1
BACKOFF = 0.4
COMMON = 1023
WORDS_AT_A_TIME = 200_000


def plain_words(text: Column) -> Column:
    """The words of a text, lower-cased, with one blank between them."""
    return F.trim(F.regexp_replace(F.lower(text), "[^\\p{L}]+", " "))


def word_counts(docs: DataFrame, text: str = "text", frequent: int = FREQUENT) -> tuple[DataFrame, DataFrame]:
    """``(code, word, n)`` of at most ``frequent`` most frequent words, and ``(code, n)`` of all others.

    Words as frequent as the first one left out of the first table are in the second. The start of a text
    has code 0.
    """
    words = docs.select(F.explode(F.split(plain_words(F.col(text)), " ")).alias("word")).where("word <> ''")
    path = work_path(docs.sparkSession, "word_counts")
    words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    by_count = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words"))
    more = F.sum("words").over(Window.orderBy(F.desc("n")))  # one row for each distinct count
    least = by_count.withColumn("more", more).where(F.col("more") <= frequent).agg(F.min("n")).first()[0]
    known = F.col("n") >= F.lit(least if least is not None else MOST)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), "word"))  # at most ``frequent`` rows
    ranked = counts.where(known).select(rank.cast("long").alias("code"), "word", "n")
    start = docs.sparkSession.createDataFrame([(START, None, docs.count())], "code long, word string, n long")
    return ranked.union(start), counts.where(~known).select(F.xxhash64("word").bitwiseOR(F.lit(SIGN)).alias("code"), "n")


class WordCodes(dict):
    """Codes of the most frequent words; any other word's code is a hash below zero."""

    def __missing__(self, word: str) -> int:
        return (xxhash.xxh64_intdigest(word, 42) | 1 << 63) - (1 << 64)


def _pairs_of(texts: Iterable[str | None], codes: WordCodes) -> Iterator[tuple[np.ndarray, ...]]:
    """``(sizes, text, first, second, times)`` of some texts at a time.

    ``sizes`` has the number of words of each text, the others one entry for each different pair of each text.
    """
    sizes, found, held = [], [], 0

    def pairs():
        second = np.concatenate([*found, np.zeros(0, np.int64)])
        first, text = np.roll(second, 1), np.repeat(np.arange(len(sizes)), sizes)
        first[np.flatnonzero(np.diff(text, prepend=-1))] = START
        order = np.lexsort((second, first, text))
        text, first, second = text[order], first[order], second[order]
        new = (np.diff(text, prepend=-1) != 0) | (np.diff(first, prepend=0) != 0) | (np.diff(second, prepend=0) != 0)
        at = np.flatnonzero(new)
        return np.array(sizes, np.int64), text[at], first[at], second[at], np.diff(at, append=len(text))

    for text in texts:
        words = (text or "").split()
        found.append(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)))
        sizes.append(len(words))
        held += len(words)
        if held >= WORDS_AT_A_TIME:
            yield pairs()
            sizes, found, held = [], [], 0
    if sizes:
        yield pairs()


def common_pairs(corpus: DataFrame, codes: WordCodes, text: str = "text") -> np.ndarray:
    """How often each pair of the ``COMMON`` most frequent words occurs, by the codes of both."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, first, second, times in _pairs_of(batch.column(0).to_pylist(), codes):
                both = (first >= 0) & (first <= COMMON) & (second >= 0) & (second <= COMMON)
                pair, place = np.unique(first[both] * (COMMON + 1) + second[both], return_inverse=True)
                n = np.bincount(place, times[both], len(pair)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])

    counted = corpus.select(plain_words(F.col(text))).mapInArrow(count, "pair long, n long")
    table = counted.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()  # at most (COMMON + 1)^2 rows
    found = np.zeros((COMMON + 1) ** 2)
    found[table["pair"].to_numpy()] = table["n"].to_numpy()
    return found.reshape(COMMON + 1, COMMON + 1)


def document_pairs(
    docs: DataFrame, codes: WordCodes, counts: np.ndarray, common: np.ndarray, unseen: float, own: bool, text: str, key: str
) -> DataFrame:
    """One row for each row of ``docs`` and one for each of its different pairs that ``common`` does not cover.

    The first kind has ``words`` and ``value``, the summed logarithms of the covered pairs, and a running number as
    ``pair``, by which these rows are dealt out evenly. The second has ``pair``, which stands for both words, and
    ``times``. The codes of the words are in ``first`` and ``second`` only if
    ``pair`` is a hash (below zero); otherwise it is made of them.
    """
    types = {"pair": T.LongType(), "times": T.LongType(), "first": T.LongType(), "second": T.LongType(), "words": T.LongType(), "value": T.DoubleType()}
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *[T.StructField(n, t) for n, t in types.items()]])

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.log(np.maximum(counts, 1))
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            done = 0
            for sizes, text_no, first, second, times in _pairs_of(batch.column(1).to_pylist(), codes):
                both = (first >= 0) & (first <= COMMON) & (second >= 0) & (second <= COMMON)
                a, b, n = first[both], second[both], times[both]
                others = common[a, b] - (n if own else 0)
                score = np.where(others > 0, np.log(np.maximum(others, 1)) - logs[a], unseen + logs[b])
                value = np.bincount(text_no[both], n * score, len(sizes)).astype(float)  # whole numbers if empty
                text_no, first, second, times = (x[~both] for x in (text_no, first, second, times))
                short = (first >= 0) & (second >= 0)
                hashed = first * np.int64(-7046029254386353131) + second | np.int64(SIGN)
                pair = np.where(short, first << ID_BITS | second, hashed)
                none = pa.nulls(len(sizes), pa.int64())
                columns = [(pa.array(np.arange(number, number + len(sizes))), pa.array(pair)), (none, pa.array(times))]
                columns += [(none, pa.array(x, mask=short)) for x in (first, second)]
                columns += [(pa.array(x), pa.nulls(len(pair), pa.array(x).type)) for x in (sizes, value)]
                keys = batch.column(0).take(pa.array(np.concatenate([np.arange(len(sizes)), text_no]) + done))
                yield pa.RecordBatch.from_arrays([keys, *[pa.concat_arrays(c) for c in columns]], names=schema.names)
                done, number = done + len(sizes), number + len(sizes)

    return docs.select(key, plain_words(F.col(text))).mapInArrow(split, schema)


def score_documents(
    docs: DataFrame, corpus: DataFrame | None = None, text: str = "text", key: str = "doc_id", frequent: int = FREQUENT
) -> DataFrame:
    """``(key, n_words, log_score, word_score)`` for each key of ``docs`` under the model of ``corpus``.

    Without ``corpus``, the documents are the corpus, and each is scored by what the others say of its pairs.
    ``log_score`` is the natural logarithm of the text's score and ``word_score`` the mean over its words.
    Rows with equal keys are scored each and added up. A word that the corpus lacks counts as if it had it once.
    ``frequent`` (at most ``FREQUENT``) changes how words are looked up, not the scores.
    """
    own, known = corpus is None, docs if corpus is None else corpus
    ranked, others = word_counts(known, text, frequent)
    ranked = ranked.checkpoint()
    table = ranked.orderBy("code").toArrow()  # at most ``frequent`` + 1 rows, with codes from 0
    codes = WordCodes(zip(table["word"].to_pylist()[1:], range(1, len(table))))
    counts = table["n"].to_numpy()
    total = int(counts[1:].sum()) + (others.agg(F.sum("n")).first()[0] or 0)
    unseen = math.log(BACKOFF / max(1, total))
    common = common_pairs(known, codes, text)
    rows = document_pairs(docs, codes, counts[: COMMON + 1], common, unseen, own, text, key)
    by_pair = Window.partitionBy("pair")
    elsewhere = F.sum("times").over(by_pair) - F.col("times")
    if not own:
        told = document_pairs(known.select(F.lit(0).alias(key), text), codes, counts[: COMMON + 1], common, unseen, own, text, key)
        told = told.where("times IS NOT NULL").groupBy("pair").agg(F.sum("times").alias("_told"))
        rows = rows.unionByName(told, allowMissingColumns=True)
        elsewhere = F.sum("_told").over(by_pair)
    # A pair in the corpus is divided by its first word's count; otherwise the second word's count is a factor.
    seen = F.col("_else") > 0
    first = F.coalesce("first", F.shiftright("pair", ID_BITS))
    second = F.coalesce("second", F.col("pair").bitwiseAND((1 << ID_BITS) - 1))
    looked_up = (
        rows.withColumn("_else", elsewhere)
        .where("times IS NOT NULL OR words IS NOT NULL")
        .select(
            key,
            "words",
            F.when(seen, first).otherwise(second).alias("_word"),
            F.when(seen, -F.col("times")).otherwise(F.col("times")).alias("_times"),
            F.coalesce("value", F.col("times") * F.when(seen, F.log("_else")).otherwise(F.lit(unseen)).cast("float")).alias("_part"),
        )
        .join(F.broadcast(ranked.select(F.col("code").alias("_word"), F.log("n").alias("_log"))), "_word", "left")
    )
    # What needs no other word's count is one row for each key, dealt out evenly by a number that no word has. Few
    # digits, here and in the logarithms, make for small shuffle files.
    dealt = F.xxhash64(key).bitwiseAND(F.lit(0xFFFF))
    rare = F.col("_word") < 0
    value = F.col("_part") + F.coalesce(F.col("_times") * F.col("_log").cast("float"), F.lit(0.0))
    sums = looked_up.groupBy(key, F.when(rare, F.col("_word")).otherwise(dealt).alias("code")).agg(
        F.sum("words").alias("_words"), F.sum(value).alias("_value"), F.sum(F.when(rare, F.col("_times"))).alias("_times")
    )
    whole = F.col("_value") + F.coalesce(F.col("_times") * F.log("n"), F.lit(0.0))
    # The mean comes from the sum and the count, so that the shuffle by key carries no third aggregate.
    return (
        sums.join(others.hint("merge"), "code", "left")
        .groupBy(key)
        .agg(F.sum("_words").alias("n_words"), F.sum(whole).alias("log_score"))
        .withColumn("log_score", F.when(F.col("n_words") > 0, F.col("log_score")))
        .withColumn("word_score", F.try_divide("log_score", "n_words"))
    )
