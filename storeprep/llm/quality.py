"""Is a text ordinary prose? Rules on its words and on how far its make-up is from its language's.

Two rules look at the text alone: it needs enough words, and not too many of them may lie in three-word
runs that come back. Two more compare distributions: the shares of character classes and of common
words are held against those of each language in the corpus, by Jensen-Shannon distance (0 to 1). A
text is kept if it is close enough to some language in both. Short texts spread widely by chance, so
each comparison needs a minimum length and passes below it.

The language references are pooled counts over all documents of a language. Every text is held against the
languages with at least one document in a thousand. The references of smaller languages are joined: a text
of such a language is also held against its own, and a text without a named language against all of them.
So rare languages cost the other texts nothing. Everything is built-in column functions.

* NULL, empty and blank texts have no words and are not kept.
* Without any reference (no language is named) only the rules on the text alone apply.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_CHARS_COMPARED = 200
MIN_WORDS_COMPARED = 100
MAX_CHAR_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.4
MAX_SENT = 10_000  # references of smaller languages that are sent to every task, at some 2 KB each
BLANK = "[ \\t-\\r]+"

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is was for that with by it as at from this be on are an or a had not "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an "
    "de la le et les des en un une du que est pour qui dans par sur au plus il ne se pas "
    "el los las del por con una su para es al lo como más y o no"
).split()

# Character classes, each as a pattern of one character; what fits none is "other".
CHAR_CLASSES = {"lower": "\\p{Ll}", "upper": "\\p{Lu}", "digit": "\\p{Nd}", "blank": "\\s", "mark": "[.,;:!?'\"()-]"}


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word runs that occur twice or more in ``words``."""

    def covered(hashes):
        runs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(runs):
            again = F.transform(
                runs,
                lambda r, i: F.when((r["h"] == F.get(runs, i - 1)["h"]) | (r["h"] == F.get(runs, i + 1)["h"]), r["i"]),
            )
            at = F.filter(again, lambda p: p.isNotNull())
            return F.size(F.array_distinct(F.flatten(F.transform(at, lambda p: F.array(p, p + 1, p + 2)))))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(runs, places))

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(_let(hashes, covered))


def _word_counts(text: Column) -> Column:
    """Counts of the common words of a text, and of its other words under the name ''."""
    words = F.array_remove(F.split(F.lower(text), "[^\\p{L}]+"), "")

    def counted(words):
        common = F.filter(words, lambda w: w.isin(*dict.fromkeys(COMMON_WORDS)))

        def by_word(common):
            own = F.transform(
                F.array_distinct(common),
                lambda w: F.struct(w.alias("name"), (F.size(common) - F.size(F.array_remove(common, w))).alias("n")),
            )
            rest = F.struct(F.lit("").alias("name"), (F.size(words) - F.size(common)).alias("n"))
            return F.array_append(own, rest)

        return _let(common, by_word)

    return _let(words, counted)


def _char_counts(text: Column) -> Column:
    """Counts of a text's characters by class. Each class is taken out before the next one is sought."""
    entry = lambda name, n: F.struct(F.lit(name).alias("name"), n.alias("n"))

    def counted(left, classes, found):
        if not classes:
            return F.array(*found, entry("other", F.length(left)))
        (name, pattern), *others = classes
        without = F.regexp_replace(left, f"{pattern}+", "")
        return _let(without, lambda w: counted(w, others, [*found, entry(name, F.length(left) - F.length(w))]))

    return _let(text, lambda t: counted(t, list(CHAR_CLASSES.items()), []))


def measure(docs: DataFrame, text: str = "text", only: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` plus the figures that the rules look at, or those named in ``only``."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.array_remove(F.split(body, BLANK), "")
    lines = F.filter(F.split(body, "\\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    figures = _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    measures = {
        "word_figures": figures,
        "n_symbols": F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "char_counts": _char_counts(body),
        "word_counts": _word_counts(body),
    }
    one = F.struct(*[m.alias(n) for n, m in measures.items() if not only or n in only])
    # From a generator, so that the optimizer cannot copy the figures into each place that uses them.
    return docs.select("*", F.explode(F.array(one)).alias("_measures")).select(*docs.columns, "_measures.*")


class References(NamedTuple):
    """Shares of character classes and common words by language."""

    large: list[dict[str, dict[str, float]]]
    #: ``(_lang, _small)``: what texts of a smaller language, or of none (NULL), are held against as well.
    small: DataFrame | None


def _small_references(pooled: DataFrame, large: list[str], kinds: tuple[str, ...]) -> DataFrame:
    """The references of all languages but the ``large`` ones, by language, and all of them under NULL."""
    shares = pooled.where(~F.col("lang").isin(large) & F.col("kind").isin(*kinds)).groupBy("lang")
    entries = lambda kind: F.collect_list(F.when(F.col("kind") == kind, F.struct("name", "n")))
    part = lambda kind: F.aggregate(kind, F.lit(0).cast("long"), lambda a, c: a + c["n"])
    share = lambda kind: F.map_from_entries(
        F.transform(kind, lambda c: F.struct(c["name"], c["n"] / F.greatest(part(kind), F.lit(1))))
    )
    own = shares.agg(*[entries(kind).alias(kind) for kind in kinds]).select(
        F.col("lang").alias("_lang"), F.struct(*[share(kind).alias(kind) for kind in kinds]).alias("_own")
    )
    every = own.agg(F.collect_list("_own").alias("_small")).select(F.lit(None).cast("string").alias("_lang"), "_small")
    return own.select("_lang", F.array("_own").alias("_small")).union(every).checkpoint()


def language_references(measured: DataFrame, lang: str = "lang") -> References:
    """For each language of the corpus, the shares of its character classes and common words."""
    checkpoint_root(measured.sparkSession)
    kinds = ("char_counts", "word_counts")
    count = lambda kind, name, n: F.struct(F.lit(kind).alias("kind"), name.alias("name"), n.cast("long").alias("n"))
    counts = [F.transform(kind, lambda c: count(kind, c["name"], c["n"])) for kind in kinds]
    counts.append(F.array(count("texts", F.lit(""), F.lit(1))))
    # One pass over the texts gives the counts and the sizes of the languages.
    pooled = (
        measured.where(F.col(lang).isNotNull())
        .select(F.col(lang).alias("lang"), F.explode(F.concat(*counts)).alias("c"))
        .groupBy("lang", "c.kind", "c.name")
        .agg(F.sum("c.n").alias("n"))
        .checkpoint()
    )
    sizes = pooled.where("kind = 'texts'")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    kept = [r["lang"] for r in sizes.where(1000 * F.col("n") >= total).collect()]  # at most 1000
    found: dict = defaultdict(lambda: {kind: {} for kind in kinds})
    for r in pooled.where(F.col("lang").isin(kept) & F.col("kind").isin(*kinds)).collect() if kept else []:
        found[r["lang"]][r["kind"]][r["name"]] = r["n"]
    large = [
        {kind: {name: n / max(1, sum(c.values())) for name, n in sorted(c.items())} for kind, c in found[k].items()}
        for k in sorted(found)
    ]
    return References(large, _small_references(pooled, kept, kinds) if sizes.count() > len(kept) else None)


def distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance between counts by name and a reference ``map(name, share)`` of sum 1."""
    total = F.greatest(F.aggregate(counts, F.lit(0), lambda a, c: a + c["n"]), F.lit(1))

    def term(c):
        def both(pq):
            p, q = pq["p"], pq["q"]
            part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
            return part(p) + part(q) - q

        share = F.coalesce(F.element_at(reference, c["name"]), F.lit(0.0))
        return _let(F.struct((c["n"] / total).alias("p"), share.alias("q")), both)

    # Names that only the reference has add their share; the sum starts as if all were such.
    twice = F.aggregate(F.transform(counts, term), F.lit(1.0), lambda a, t: a + t)
    return F.sqrt(F.greatest(twice / 2, F.lit(0.0)))


def _nearest(kind: str, references: References) -> Column:
    counts = F.col(kind)
    maps = [F.create_map(*[F.lit(x) for pair in r[kind].items() for x in pair]) for r in references.large]
    found = [distance(counts, m) for m in maps]
    if references.small is not None:
        found.append(F.array_min(F.transform("_small", lambda r: distance(counts, r[kind]))))  # NULL if there are none
    return F.least(*found, F.lit(1.0))


def judge(measured: DataFrame, references: References, lang: str = "lang") -> DataFrame:
    """``measured`` plus the verdict: ``base_failed``, the two distances to the nearest language, ``kept``."""
    columns = measured.columns
    if references.small is not None:
        small = F.broadcast(references.small) if references.small.count() <= MAX_SENT else references.small.hint("merge")
        measured = measured.join(small, measured[lang].eqNullSafe(small["_lang"]), "left")
    n_words, repeats = F.col("word_figures.n_words"), F.col("word_figures.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
    far = F.lit(False)
    distances = {}
    if references.large or references.small is not None:
        distances = {"char_distance": _nearest("char_counts", references), "word_distance": _nearest("word_counts", references)}
        long_enough = F.aggregate("char_counts", F.lit(0), lambda a, c: a + c["n"]) >= MIN_CHARS_COMPARED
        far = (long_enough & (F.col("char_distance") > MAX_CHAR_DISTANCE)) | (
            (n_words >= MIN_WORDS_COMPARED) & (F.col("word_distance") > MAX_WORD_DISTANCE)
        )
    else:
        distances = {n: F.lit(None).cast("double") for n in ("char_distance", "word_distance")}
    judged = measured.withColumns({**distances, "base_failed": failed}).withColumn("kept", ~failed & ~far)
    return judged.select(*columns, *distances, "base_failed", "kept")


def drop_poor_texts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that the rules keep, held against references from all of ``docs``."""
    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    references = language_references(measure(packed, only=("char_counts", "word_counts")))
    return judge(measure(packed), references).where("kept").select("doc.*")
