"""Bounded samples of labelled texts, for models that are fitted in one process."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_TEXT = 200_000


def _shares(rows_by_label: dict, label: str, rows: int) -> Column:
    """The share of each label's rows to take, so that all labels get an equal part of ``rows``."""
    share = F.lit(0.0)
    for value, n in rows_by_label.items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, rows / len(rows_by_label) / n)).otherwise(share)
    return share


def _draw(*columns: str) -> Column:
    """A fixed number from 0 to 1 for each row."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / F.lit(float(1 << 40))


def draw_labels(labels: DataFrame, label: str, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of a table of labels, an equal part for each label, chosen by a hash of the key.

    This is small enough to be broadcast, so that only the texts it names are read, and none is shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(key, label)
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    return known.where(_draw(key) < _shares(counts, label, rows))


def labelled_texts(
    docs: DataFrame, text: str, label: str, key: str, rows: int, longest: int = LONGEST_TEXT
) -> tuple[list[str], list, dict]:
    """About ``rows`` texts with their labels, and the number of usable rows by label.

    Every label gets an equal share of ``rows``, or all its rows where it has fewer. Which rows are
    taken depends on a hash of key and text alone. Rows with a NULL text or label and texts of over
    ``longest`` characters are never taken, so what reaches the driver is bounded.
    """
    usable = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull() & (F.length(text) <= longest))
    counts = {r[0]: r[1] for r in usable.groupBy(label).count().collect()}
    if not counts:
        return [], [], {}
    taken = usable.where(_draw(key, text) < _shares(counts, label, rows))
    taken = taken.select(F.col(text).alias("text"), F.col(label).alias("label"))
    found = sorted((r["text"], r["label"]) for r in taken.collect())
    return [t for t, _ in found], [y for _, y in found], counts
