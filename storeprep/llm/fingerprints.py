"""Fingerprints of documents by winnowing, and how alike two fingerprints are.

Every run of ``GRAM`` words is hashed. In each window of ``WINDOW`` consecutive hashes the smallest is
picked, the rightmost of equal ones, and picks are kept with their positions. Any run of
``GRAM + WINDOW - 1`` words that two texts share therefore yields a pick that both have.

A pick is one long: 33 bits of hash above 30 bits of position counted from the end, so that the
smallest long of a window is the pick, ties included. 30 bits hold any position a string can have.

A word is what lies between blanks, if it has at most 20 characters. In scripts written without blanks, and in longer
runs, each character is a word of its own, so that a passage gives the same words wherever it begins. Texts of fewer than ``GRAM`` words have one hash, of all their words. NULL, empty
and blank texts have no picks. Everything is built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 3
WINDOW = 8
POSITION_BITS = 30
# A character of a script that puts blanks between words.
SPACED = "[^ \\t-\\r\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}\\p{IsLao}\\p{IsKhmer}\\p{IsMyanmar}]"
WORDS = f"(?<!{SPACED}){SPACED}{{1,20}}+(?!{SPACED})|[^ \\t-\\r]"
ROWS_PER_RANGE = 500
MAX_RANGES = 10_000


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The picks of a text in order of position, as an array of longs."""
    last = (1 << POSITION_BITS) - 1

    def hashes(words):
        def one(i):
            h = F.xxhash64(*[F.get(words, i + k) for k in range(gram)])
            return F.shiftleft(h.bitwiseAND((1 << 33) - 1), POSITION_BITS).bitwiseOR((F.lit(last) - i).cast("long"))

        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - gram, F.lit(0))), one)

    def picks(found):
        starts = F.sequence(F.lit(1), F.greatest(F.size(found) - window + 1, F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice(found, i, window))))

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORDS), F.lit(0))
    nothing = F.array().cast("array<bigint>")
    return _let(words, lambda w: F.when(F.size(w) == 0, nothing).otherwise(_let(hashes(w), picks)))


def as_text(picks: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each pick."""
    return F.lower(F.array_join(F.transform(picks, lambda p: F.lpad(F.hex(p), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """The share of distinct picked hashes that two fingerprints have in common, wherever they lie."""
    plain = lambda x: F.transform(x, lambda p: F.shiftright(p, POSITION_BITS))
    pair = F.struct(plain(a).alias("a"), plain(b).alias("b"))
    union = lambda p: F.size(F.array_union(p["a"], p["b"]))
    return _let(
        pair, lambda p: F.when(union(p) == 0, 1.0).otherwise(F.size(F.array_intersect(p["a"], p["b"])) / union(p))
    )


def with_next(docs: DataFrame, key: str, carried: list[str], name: str = "next") -> DataFrame:
    """``docs`` plus a struct ``name`` with the ``carried`` columns of the next row by descending ``key``.

    The row after the last is the first. ``key`` is a whole number; NULL keys come last, and rows with equal
    keys follow each other in a fixed order. Rows are dealt to ranges of keys, each sorted on its own. The
    first row of each range is also sent to the range before, where it follows the last row.
    """
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    keyed = docs.withColumns({"_key": order, "_at": order.cast("double"), "_tie": F.xxhash64(*carried)})
    n = keyed.count()
    ranges = min(MAX_RANGES, math.ceil(n / ROWS_PER_RANGE))
    inner = [i / ranges for i in range(1, ranges)]
    splits = keyed.select("_at").approxQuantile("_at", inner, 0.25 / ranges) if inner else []
    edges = [-math.inf, *sorted(set(splits) - {-math.inf, math.inf}), math.inf]
    ranged = Bucketizer(splits=edges, inputCol="_at", outputCol="_range").transform(keyed) if len(edges) > 2 else keyed.withColumn("_range", F.lit(0.0))
    heads = [tuple(r) for r in ranged.groupBy("_range").agg(F.max("_key")).orderBy(F.desc("_range")).collect()]
    before = [(first, heads[i - 1][0]) for i, (_, first) in enumerate(heads)]  # at most MAX_RANGES rows
    sent = docs.sparkSession.createDataFrame(before, "_key long, _to double")
    places = F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("extra")), F.struct(F.col("_to").alias("r"), F.lit(True).alias("extra")))
    dealt = ranged.join(F.broadcast(sent), "_key", "left").withColumn("_place", F.explode(places)).where("_place.r IS NOT NULL")
    follow = Window.partitionBy("_place.r").orderBy("_place.extra", F.desc("_key"), "_tie")
    return dealt.withColumn(name, F.lead(F.struct(*carried)).over(follow)).where("NOT _place.extra").select(*docs.columns, name)
