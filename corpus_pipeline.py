"""From raw documents to packed training sequences, in stages that each write their result.

``STAGES`` names the stages in order. A stage takes the session, the documents that the stage before it
kept and the folder of tables, and returns the documents it keeps with all their columns; the last returns
where each piece of each document lies in the training sequences. ``run`` writes each stage's result as Parquet
in the session's shared checkpoint folder and reads it again for the next, so a stage that fails never
repeats those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeprep.llm.language_id import drop_unknown_languages, fit_languages
from storeprep.llm.mixing import mix_documents
from storeprep.llm.packing import pack_documents
from storeprep.llm.quality import drop_poor_texts
from storeprep.llm.simhash import drop_near_copies
from storeprep.session import checkpoint_root, work_path
from storeprep.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return drop_poor_texts(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach."""
    return drop_unknown_languages(docs, fit_languages(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    checkpoint_root(spark)
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares."""
    checkpoint_root(spark)
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize, cut and pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
