"""How toxic is a text?

Each word is a bag of hashed subword embeddings, a text is the average of its words, and a linear
softmax over two classes gives the score (``subwords``). Embeddings and softmax are trained together
on a bounded sample of labelled documents, so a misspelt insult that no training text held still
scores by the subwords it shares with known ones.

* NULL and empty texts are scored like a text without words, by the model's prior: not toxic.
* No labelled rows of both classes to learn from: every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import labelled_texts
from .subwords import SubwordModel, softmax, train

SAMPLE_ROWS = 5000
THRESHOLD = 0.7


def fit_toxicity(
    docs: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", sample_rows: int = SAMPLE_ROWS
) -> SubwordModel | None:
    """Learn from about ``sample_rows`` rows of ``docs`` with ``label`` 0 or 1, half of each."""
    texts, labels, counts = labelled_texts(docs.where(F.col(label).isin(0, 1)), text, label, key, sample_rows)
    return train(texts, labels, (0, 1), balance=True) if len(counts) == 2 else None


def score_toxicity(docs: DataFrame, model: SubwordModel | None, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` plus ``name``, the probability (0 to 1) that the whole text is toxic."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            yield pa.array(softmax(model.logits(texts))[:, 1] if model else np.zeros(len(texts)), pa.float64())

    return docs.withColumn(name, score(F.col(text)))
