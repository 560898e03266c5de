"""Sample a corpus so that its sources, languages and topics get the shares of tokens they should.

Tokens are first added up by cell, each combination of the dimensions. Iterative proportional fitting
then rakes the cells' weights: for one dimension after another, all cells of a value are scaled until
they add up to the value's target, again and again until all targets hold at once. A cell's weight per
token, times one factor for all cells, gives the chance with which each of its documents is kept, at most 1.
The factor is the one with which the mix holds ``share`` of the corpus's tokens. So a cell too small for its
target is kept whole and takes nothing from the others, which fill the mix in proportion to their weights.
Whether a document stays depends on a hash of its key, so a run that is repeated keeps the same ones.

Targets are the shares of today raised to a power below 1 (``flatness``), which gives small sources more
room without setting each by hand. Everything is built-in column functions.

* A NULL source, language or topic is a value of its own. NULL and empty texts have one token.
* Rows that repeat, key and all, stay or go together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import fits_broadcast

FLATNESS = 0.8
SHARE = 0.5  # the larger the mix, the more cells are kept whole and fall short of their targets
TOLERANCE = 0.001
MAX_ROUNDS = 40
ROUNDS_AT_ONCE = 4


def token_estimate(text: Column) -> Column:
    """Tokens of a text, at four bytes each, at least one."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4), F.lit(1)).cast("long")


def topic_of(text: Column) -> Column:
    """A coarse topic by what a text carries: license lines, tables, addresses, or plain prose."""
    return (
        F.when(text.isNull(), "none")
        .when(text.rlike("(?i)all rights reserved|licen[sc]ed? under|copyright"), "legal")
        .when(text.contains(" | "), "table")
        .when(text.contains("@"), "contact")
        .otherwise("prose")
    )


def rake(cells: DataFrame, dimensions: Sequence[str], flatness: float = FLATNESS) -> DataFrame:
    """``cells`` (one row per combination, with ``tokens``) plus the fitted ``weight`` of each."""
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for d in dimensions:
        shares = cells.groupBy(d).agg(F.pow(F.sum("tokens").cast("double"), F.lit(flatness)).alias("_part"))
        total = shares.agg(F.sum("_part")).first()[0] or 1.0
        shares = shares.select(F.col(d).alias("_value"), (F.col("_part") / total).alias(f"_target_{d}"))
        fitted = fitted.join(shares, fitted[d].eqNullSafe(shares["_value"])).drop("_value")
    fitted, error, rounds = fitted.checkpoint(), 1.0, 0
    while error > TOLERANCE and rounds < MAX_ROUNDS:
        for _ in range(ROUNDS_AT_ONCE):
            fitted = fitted.withColumn("_miss", F.lit(0.0))
            for d in dimensions:
                scale = F.col(f"_target_{d}") / F.sum("weight").over(Window.partitionBy(d))
                fitted = fitted.withColumn("_scale", scale).withColumns(
                    {"weight": F.col("weight") * F.col("_scale"), "_miss": F.greatest("_miss", F.abs(F.col("_scale") - 1))}
                )
        fitted, rounds = fitted.checkpoint(), rounds + ROUNDS_AT_ONCE
        error = fitted.agg(F.max("_miss")).first()[0] or 0.0
    return fitted.select(*cells.columns, "weight")


def fill_factor(fitted: DataFrame, share: float = SHARE) -> float:
    """The factor c for which the cells' ``least(tokens, c * weight)`` add up to ``share`` of all tokens.

    Cells that the factor fills are set aside and the others share what is left, until no more fill up.
    """
    total = fitted.agg(F.sum("tokens")).first()[0] or 0
    factor, whole = 0.0, -1
    while True:
        full = F.lit(factor) * F.col("weight") >= F.col("tokens")
        r = fitted.agg(
            F.coalesce(F.sum(F.when(full, F.col("tokens"))), F.lit(0)).alias("whole"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        if r["whole"] <= whole or not r["open"]:
            return factor
        factor, whole = max(factor, (share * total - r["whole"]) / r["open"]), r["whole"]


def add_chances(
    docs: DataFrame, dimensions: Sequence[str], tokens: str = "tokens", flatness: float = FLATNESS, share: float = SHARE
) -> DataFrame:
    """``docs`` plus ``chance``, the probability with which each row belongs in the mix."""
    cells = docs.groupBy(*dimensions).agg(F.sum(tokens).alias("tokens")).checkpoint()
    fitted = rake(cells, dimensions, flatness)
    chance = F.least(F.lit(fill_factor(fitted, share)) * F.col("weight") / F.col("tokens"), F.lit(1.0))
    chances = fitted.select(*[F.col(d).alias(f"_{d}") for d in dimensions], chance.alias("chance")).checkpoint()
    match = F.lit(True)
    for d in dimensions:
        match = match & docs[d].eqNullSafe(chances[f"_{d}"])
    small = F.broadcast(chances) if fits_broadcast(chances) else chances.hint("merge")
    return docs.join(small, match).select(*docs.columns, "chance")


def drawn(key: str, chance: str = "chance") -> Column:
    """Whether a row is in the sample: its hash, spread evenly over 0 to 1, is below its chance."""
    return F.pmod(F.xxhash64(F.col(key), F.lit("mix")), F.lit(1 << 40)) / F.lit(float(1 << 40)) < F.col(chance)


def mix_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that the mix by source, language and topic keeps."""
    packed = docs.select(
        F.struct(*docs.columns).alias("doc"),
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        F.col(lang).alias("lang"),
        topic_of(F.col(text)).alias("topic"),
        token_estimate(F.col(text)).alias("tokens"),
    )
    return add_chances(packed, ["source", "lang", "topic"]).where(drawn("key")).select("doc.*")
