"""Documents that are near copies of each other, by SimHash fingerprints.

A text's fingerprint has 64 bits. Bit b is set if it is set in over half of the XXH64 hashes of the
text's word shingles. Two fingerprints are linked if they differ in at most ``distance`` (2) bits.

Comparing all fingerprints is out of the question, so each is first mapped to a point: its 64 bits
are cut into 32 segments, and the bits set in each segment are counted. Two fingerprints cannot
differ in fewer bits than their points lie apart (Manhattan distance). Points are whole numbers, so
two points at most 2 apart are both within 1 of some common grid cell. Every distinct fingerprint is
entered in its own cell and all cells next to it, and each cell that holds several fingerprints
compares them exactly. A cell reports a spanning forest of its links, not all pairs, so its output
grows with its members; connected components then join the forests.

* Copies with equal fingerprints are grouped first, so a text that repeats millions of times is one
  point. Distinct fingerprints that share a cell are nearly equal in all segments, so cells are small.
* Texts without words (NULL, empty, blank) have fingerprint 0 and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components

SHINGLE_WORDS = 3
HASH_SEED = 42
LOW_BITS = 0x5555555555555555
BLOCK = 1 << 15


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number."""
    found = (text or "").encode("utf-8", "replace").lower().split()  # A-Z and ASCII blanks only
    if not found:
        return 0
    count = max(1, len(found) - words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK):
        shifted = [found[at + i : min(at + BLOCK, count) + i] for i in range(words)]
        shingles = map(b" ".join, zip(*shifted)) if len(found) >= words else [b" ".join(found)]
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > count, bitorder="little")
    return int(bits.view("<i8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint", words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` plus ``name``, the fingerprint of each whole text as a long."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(t.as_py(), words) for t in batch], pa.int64())

    return docs.withColumn(name, simhash(F.col(text).cast("string")))


def _cells(fp):
    """The grid cells that a fingerprint is entered in, as 32 two-bit counts each."""
    a, b = fp.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(fp, 1).bitwiseAND(F.lit(LOW_BITS))
    point = F.shiftleft(a.bitwiseAND(b), 1).bitwiseOR(a.bitwiseXOR(b))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    # A count of 0 or 1 rises by one, and a count of 1 or 2 falls by one, if these bits are flipped.
    up = [(signed(1 << 2 * s), signed(2 << 2 * s)) for s in range(32)]
    down = [(signed(3 << 2 * s), signed(3 << 2 * s)) for s in range(32)]
    return point, up, down


def near_links(fingerprints: DataFrame, distance: int = 2, name: str = "fingerprint") -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``distance`` (1 or 2) bits apart."""
    if distance not in (1, 2):
        raise ValueError("the grid links fingerprints that differ in 1 or 2 bits")
    distinct = fingerprints.select(F.col(name).alias("fp")).distinct()
    point, up, down = _cells(F.col("fp"))
    # For "up" the high bit of the count must be clear, for "down" the count must not be zero.
    moves = F.array(
        F.struct(F.lit(0).cast("long").alias("flip"), F.lit(0).cast("long").alias("bits"), F.lit(True).alias("clear")),
        *[F.struct(F.lit(f).cast("long").alias("flip"), F.lit(b).cast("long").alias("bits"), F.lit(c).alias("clear")) for c, ms in ((True, up), (False, down)) for f, b in ms],
    )
    entered = (
        distinct.select("fp", point.alias("point"), F.explode(moves).alias("m"))
        .where((F.col("point").bitwiseAND(F.col("m.bits")) == 0) == F.col("m.clear"))
        .select("fp", F.col("point").bitwiseXOR(F.col("m.flip")).alias("cell"))
    )
    shared = entered.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("cell"))).where("n > 1")

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def forest(cells: pa.Array) -> pa.Array:
        return pa.array([_forest(np.array(c.as_py(), np.int64), distance) for c in cells], pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    members = shared.groupBy("cell").agg(F.sort_array(F.collect_list("fp")).alias("fps"))
    return members.select(F.explode(forest("fps")).alias("link")).select("link.a", "link.b").distinct()


def _forest(fps: np.ndarray, distance: int) -> list[dict]:
    """Links that connect ``fps`` as all pairs within ``distance`` would, found breadth first."""
    left, links = fps, []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(np.bitwise_xor(left, at).view(np.uint64)) <= distance
            links += [{"a": int(at), "b": int(x)} for x in left[near]]
            reached += list(left[near])
            left = left[~near]
    return links


def near_copies(docs: DataFrame, key: str = "doc_id", distance: int = 2, name: str = "fingerprint") -> DataFrame:
    """``docs`` plus ``group``, which near copies share, and ``component``, the smallest key in it.

    ``component`` is NULL only where all keys of a group are.
    """
    ids = docs.groupBy(name).agg(F.min(key).alias("_least"))
    nodes = connected_components(near_links(docs, distance, name))
    roots = ids.join(nodes.withColumnRenamed("node", name), name, "left").withColumn("_root", F.coalesce("root", name))
    least = roots.groupBy("_root").agg(F.min("_least").alias("component"))
    named = roots.join(least, "_root").select(name, F.col("_root").alias("group"), "component")
    return docs.join(named, name).select(*docs.columns, "group", "component")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", distance: int = 2) -> DataFrame:
    """One row of each group of near copies, that with the smallest key; rows that repeat count once."""
    hashed = add_fingerprints(docs, text, "_fp").withColumn("_row", F.xxhash64(F.col(text)))
    narrow = hashed.select(F.col(key), "_fp", "_row").checkpoint()
    found = near_copies(narrow, key, distance, "_fp")
    best = found.groupBy("group").agg(F.min(F.struct(F.col(key).isNull(), F.col(key), F.col("_row"))).alias("w"))
    chosen = best.select(F.col(f"w.{key}").alias("_key"), F.col("w._row").alias("_row"))
    rows = docs.withColumn("_row", F.xxhash64(F.col(text)))
    match = rows[key].eqNullSafe(chosen["_key"]) & (rows["_row"] == chosen["_row"])
    return rows.join(chosen, match, "left_semi").dropDuplicates([key, "_row"]).select(*docs.columns)
