"""Which language is a text in, and is it any language that the model knows?

The classifier is an average of hashed subword embeddings under a linear softmax (``subwords``),
fitted on a bounded sample of labelled documents. A quarter of the sample is held back to calibrate
it: one temperature makes the probabilities honest, and the probability below which a text is
rejected is set so that about ``alpha`` of texts like the labelled ones fall below it.

* NULL text, or text without a letter: language ``und``, score 0, rejected.
* No labelled rows to learn from: every text with a letter is ``und`` with score 0, none rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import labelled_texts
from .subwords import SubwordModel, softmax, train

SAMPLE_ROWS = 4000
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    model: SubwordModel | None
    temperature: float = 1.0
    floor: float = 0.0

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, probability and acceptance of each text."""
        lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], bool)
        names, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if self.model is None:
            return list(names), score, lettered
        where = np.flatnonzero(lettered)
        if len(where):
            p = softmax(self.model.logits([texts[i] for i in where]) / self.temperature)
            names[where] = np.array(self.model.classes, object)[p.argmax(axis=1)]
            score[where] = p.max(axis=1)
        return list(names), score, lettered & (score >= self.floor)


def fit_languages(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    sample_rows: int = SAMPLE_ROWS,
    alpha: float = 0.001,
) -> LanguageModel:
    """Learn the languages named in ``lang`` from about ``sample_rows`` of the labelled rows."""
    texts, labels, _ = labelled_texts(docs, text, lang, key, sample_rows)
    if not texts:
        return LanguageModel(None)
    held = np.random.default_rng(3).random(len(texts)) < 0.25
    fit = [i for i in range(len(texts)) if not held[i]] or list(range(len(texts)))
    classes = sorted(set(labels))
    model = train([texts[i] for i in fit], [labels[i] for i in fit], classes, orders=(2, 3, 4), rows=1 << 16, steps=150)
    check = np.flatnonzero(held)
    if not len(check):
        return LanguageModel(model)
    logits = model.logits([texts[i] for i in check])
    truth = np.array([classes.index(labels[i]) for i in check])
    rows = np.arange(len(check))
    loss = {t: -np.log(softmax(logits / t)[rows, truth] + 1e-12).mean() for t in np.geomspace(0.25, 16, 25)}
    temperature = float(min(loss, key=loss.get))
    # The k-th lowest of n scores, k = alpha (n + 1): a new text falls below it with chance alpha.
    scores, k = np.sort(softmax(logits / temperature).max(axis=1)), int(alpha * (len(check) + 1))
    return LanguageModel(model, temperature, float(scores[k - 1]) if k else 0.9 * float(scores[0]))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", name: str = "language") -> DataFrame:
    """``docs`` plus a struct ``name`` of (lang, score, accepted) predicted from the whole text."""

    @F.arrow_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lang, score, accepted = model.predict(batch.to_pylist())
            yield pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score), pa.array(accepted)], ["lang", "score", "accepted"]
            )

    return docs.withColumn(name, predict(F.col(text)))


def drop_unknown_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in a language that the model knows."""
    return identify_languages(docs, model, text, "_language").where("_language.accepted").drop("_language")
