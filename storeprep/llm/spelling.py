"""Group the spelling variants of a corpus's words: which words differ by one letter from a more frequent one?

Two words are near if one letter put in, taken out or replaced turns one into the other. The ``form`` of a
word is its most frequent near word, if that is at least ``RATIO`` times as frequent, and its ``root`` is where
forms of forms lead.

Comparing all words, or all that share some short gram, grows with the square of the vocabulary. The index used
here has grams of variable length:

* The gram dictionary holds the beginnings and endings of words, from ``SHORTEST`` letters on, that at most
  ``LIST`` words have. Frequent ones are pruned, so every list of words with a gram is short.
* A word is decomposed from both ends into the shortest gram of the dictionary that it begins with and the
  shortest that it ends with.
* One edit affects only the grams that it touches. For each place where a word can be edited, that tells which
  list must hold the other word: that of the first gram where the edit leaves it whole, else that of the last
  one. Where the edit touches both, what is left of it and what is right of it are both too frequent to be
  looked up alone. Their lists are merged into one key, and no more words share it than there are letters.
* Words on a common list are then compared exactly.

Near words agree on everything outside the edit, so both choose the same list. Counting, lists and comparisons are
joins and aggregations whose groups have a fixed greatest size, whatever the corpus.

* NULL and empty texts have no words. Repeated rows count each time.
* Of equally frequent near words, the first in code-point order is the form.
* A word that is near no other has no form, 0 near words, and is its own root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import join_small
from ..session import checkpoint_root, work_path

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 6
LEAST_COUNT = 5
RATIO = 5
SHORTEST = 3
LIST = 32


def letter_runs(text: Column, letters: str = LETTERS) -> Column:
    """All longest runs of letters of a text, with only A to Z lower-cased."""
    upper = "".join(map(chr, range(65, 91)))
    return F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(letters), F.lit(0))


def count_words(
    docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, letters: str = LETTERS
) -> DataFrame:
    """``(word, n)`` of the words of all texts that are long and frequent enough."""
    words = docs.select(F.explode(letter_runs(F.col(text), letters)).alias("word"))
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= least_count)


def decompose(words: DataFrame, longest_list: int = LIST) -> DataFrame:
    """``words`` plus the lengths ``first`` and ``last`` of the grams they begin and end with.

    A length is NULL where even the whole word begins (or ends) more than ``longest_list`` words.
    """
    sizes = F.sequence(F.lit(SHORTEST), F.greatest(F.length("word"), F.lit(SHORTEST)))
    sized = words.select("word", F.explode(sizes).alias("size"))
    ends = F.array(
        F.struct(F.lit(True).alias("first"), F.xxhash64(F.lit(0), F.expr("left(word, size)")).alias("gram")),
        F.struct(F.lit(False).alias("first"), F.xxhash64(F.lit(1), F.expr("right(word, size)")).alias("gram")),
    )
    grams = sized.select("word", "size", F.inline(ends))
    dictionary = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") <= longest_list).select("gram")
    found = grams.join(dictionary.hint("merge"), "gram").groupBy("word")
    shortest = found.agg(F.min(F.when(F.col("first"), F.col("size"))).alias("first"), F.min(F.when(~F.col("first"), F.col("size"))).alias("last"))
    return words.join(shortest.hint("merge"), "word", "left")


def list_keys() -> Column:
    """The keys of all lists that can hold a word near ``word``, given its ``first`` and ``last`` gram."""

    def key(start: Column, rest: Column) -> Column:
        """The list for words that share the ``start`` letters before an edit and all from ``rest`` (from 1) on."""
        right = F.greatest(F.length("word") - rest + 1, F.lit(0))
        return (
            F.when(F.col("first") <= start, F.xxhash64(F.lit(0), F.expr("left(word, first)")))
            .when(F.col("last") <= right, F.xxhash64(F.lit(1), F.expr("right(word, last)")))
            .otherwise(F.xxhash64(F.lit(2), F.substring("word", F.lit(1), start), F.substring(F.col("word"), rest, right)))
        )

    letters = F.length("word")
    changed = F.transform(F.sequence(F.lit(0), letters - 1), lambda i: key(i, i + 2))
    put_in = F.transform(F.sequence(F.lit(0), letters), lambda i: key(i, i + 1))
    return F.array_distinct(F.concat(changed, put_in))


def near_words(words: DataFrame, longest_list: int = LIST) -> DataFrame:
    """``(word, near, near_n)`` for each word of ``words (word, n)`` and each other one near to it."""
    listed = decompose(words, longest_list).select("word", "n", F.explode(list_keys()).alias("key"))
    others = listed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    together = listed.select("key", "word").join(others.hint("merge"), "key")
    near = (F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    return together.where(near).groupBy("word", "near").agg(F.max("near_n").alias("near_n"))


def follow(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for each row of ``forms (word, form)``: where the forms of forms end.

    Every round doubles the steps that a root stands for. A form is ``RATIO`` times as frequent as its word,
    so chains are short and there are no circles.
    """
    found = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = join_small(found, onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), "_next").checkpoint()
        found = moved.select("word", "root")
        if moved.where("_next IS NOT NULL").isEmpty():
            return found


def group_spellings(counts: DataFrame, ratio: int = RATIO, longest_list: int = LIST) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word of ``counts (word, n)``, all words distinct."""
    spark = counts.sparkSession
    checkpoint_root(spark)
    path = work_path(spark, "spellings")
    counts.select("word", "n").write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    # The least struct belongs to the most frequent near word, the first of them in code-point order.
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words, longest_list).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    words.join(near.hint("merge"), "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    ).write.parquet(f"{path}/forms")
    grouped = spark.read.parquet(f"{path}/forms")
    roots = follow(grouped.where("form IS NOT NULL"))
    return join_small(grouped, roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
