"""The corpus operators applied to whole tables of a folder.

Each ``*_job(spark, tables_dir)`` reads the tables it needs and returns one narrow row per document
(or per piece of one): its key, the operator's decision, and digests that let a reader check the
result without the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, work_path
from ..sources.tables import read_table
from .byte_tokens import decode_ids, encode_texts
from .fingerprints import as_text, likeness, winnow, with_next
from .chat import format_conversations
from .language_id import fit_languages, identify_languages
from .language_model import score_documents
from .mixing import add_chances, drawn, token_estimate, topic_of
from .packing import pack_documents
from .quality import judge, language_references, measure
from .samples import draw_labels
from .sharding import assign_shards, number_slots
from .simhash import add_fingerprints, near_copies
from .toxicity import SAMPLE_ROWS, THRESHOLD, fit_toxicity, score_toxicity
from .vector_codes import add_group_total, codebooks_digest, compress_vectors


def fold(key: str, folds: int) -> Column:
    """A fixed fold of a row, 0 to ``folds`` - 1, from the CRC-32 of its key as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def language_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fifth of the documents is never learned from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.accepted").alias("accepted"),
    )


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a third of the documents is never learned from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    chosen = draw_labels(labels.where(~held_out & F.col("toxic").isin(0, 1)), "toxic", "doc_id", SAMPLE_ROWS)
    scored = score_toxicity(docs, fit_toxicity(docs.join(F.broadcast(chosen), "doc_id")))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut and packed into sequences of at most 2048 tokens, one row per piece."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def sharding_job(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard, of nearly equal bytes, and its place there; equal texts stay together."""
    checkpoint_root(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    placed = assign_shards(docs, shards).select("doc_id", "size", F.crc32(text).alias("text_crc32"), "shard")
    return number_slots(placed, ["doc_id", "size", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id among its near copies."""
    checkpoint_root(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    narrow = add_fingerprints(docs).select("doc_id", "fingerprint").checkpoint()
    return near_copies(narrow).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figures of every document and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    figures = work_path(spark, "text_figures")
    measure(docs).drop("text").write.parquet(figures)
    measured = spark.read.parquet(figures)
    return judge(measured, language_references(measured)).select(
        "doc_id",
        "word_figures.n_words",
        "word_figures.word_chars",
        "n_symbols",
        "n_dup_lines",
        "word_figures.n_repeat_words",
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
    )


def fingerprint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, and how it holds up when the text's second half is replaced.

    The replacement is the beginning of the next document by descending doc_id, so likeness to the
    edited text should be well above likeness to that next document.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(docs.withColumn("picks", winnow(F.col("text"))), "doc_id", ["text", "picks"])
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - length(text) div 2)"), F.substring(F.col("next.text"), F.lit(1), half))
    changed = paired.withColumn("edited", edited).withColumn("both", F.struct("picks", winnow(F.col("edited")).alias("edited")))
    return changed.select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("picks")).alias("fingerprint"),
        as_text(F.col("both.edited")).alias("edited_fingerprint"),
        likeness(F.col("picks"), F.col("both.edited")).alias("near_edited"),
        likeness(F.col("picks"), F.col("next.picks")).alias("near_next"),
    )


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance to be in the mix by source, language and topic, and whether it is."""
    checkpoint_root(spark)
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", topic_of(F.col("text")).alias("topic"), token_estimate(F.col("text")).alias("tokens")
    )
    return add_chances(docs, ["source", "lang", "topic"]).withColumn("kept", drawn("doc_id"))


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score of every document under a word-pair model of all other documents."""
    checkpoint_root(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_documents(docs)


def chat_format_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every turn of every conversation with its repaired role and its rendered fragment."""
    return format_conversations(read_table(spark, tables_dir, "conversations"))


def byte_tokens_job(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document's byte-level token ids and the bytes that they decode to, as digests.

    ``ranks_path`` is a rank file; by default a vocabulary for many languages in the folder that ``TOKENIZER_DIR`` names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    # Written between the two steps, so that an executor never has workers for both.
    encoded = work_path(spark, "byte_tokens")
    encode_texts(docs, path).select("doc_id", "tokens.ids").write.parquet(encoded)
    return decode_ids(spark.read.parquet(encoded), path, "ids").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def vector_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, what it loses, and what is lost over all embeddings with its label."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = compress_vectors(vectors, carried=("label",))
    path = work_path(spark, "vector_codes")
    coded.write.parquet(path)
    return add_group_total(spark.read.parquet(path), "label", "error", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
