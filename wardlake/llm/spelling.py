"""Spelling variants: words of a corpus that differ from a more frequent one by a single letter.

Near words are found with pivotal grams. All pairs of neighbouring letters (bigrams) are ordered from
rare to frequent. A word's first three in that order are its prefix, and two of them that do not overlap,
the rarest such choice by dynamic programming, are its pivots. One edit destroys at most one pivot, so of
two near words one has a pivot that the other holds in its prefix.

An edit lies either behind such a pivot or before it. So the pivot is equally far from both words'
starts, or from both ends, and all text on that side agrees. Pivots and prefixes meet in a join on this
position and text; where the agreeing side is short, the other side is cut at ``CUTS`` and must agree
outside the one piece that holds the edit. What meets is verified with the edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.store import keep_table

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LETTERS = 7
MIN_COUNT = 2
#: How many times more frequent a word must be to count as the form of a near one.
TIMES = 10
CUTS = (4, 6, 9)
#: Of one document's words, one in so many loses a letter.
ONE_IN = 31


def lower_ascii(text: Column) -> Column:
    """``text`` with only the letters A-Z in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def letter_runs(documents: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``doc_id, word`` for every run of at least ``min_letters`` letters, A-Z in lower case; null texts have none."""
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"({LETTERS}{{{min_letters},}})"))
    return documents.select("doc_id", F.explode(runs).alias("word")).select("doc_id", lower_ascii(F.col("word")).alias("word"))


def drop_letters(words: DataFrame) -> DataFrame:
    """``doc_id, word`` with typing errors put in: by a checksum of both, one word in ``ONE_IN`` loses a letter."""
    h = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.col("word")).cast("binary"))
    at = (h % F.length("word")).cast("int")
    shorter = F.concat(F.col("word").substr(F.lit(1), at), F.col("word").substr(at + 2, F.length("word")))
    return words.select("doc_id", F.when(h % ONE_IN == 0, shorter).otherwise(F.col("word")).alias("word"))


def choose_pivots(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """Positions of the two disjoint grams with the least sum of ranks; ``grams`` are (position, rank) by position.

    ``one`` is the best single gram that ends before the current one, ``two`` the best pair so far.
    """
    one = two = None
    for k, (at, rank) in enumerate(grams):
        for before in grams[:k]:
            if before[0] + 1 < at and (one is None or before[1] < one[1]):
                one = before
        if one is not None and (two is None or one[1] + rank < two[0]):
            two = (one[1] + rank, one[0], at)
    return two[1], two[2]


def _grams(words: DataFrame) -> DataFrame:
    """``words`` with the positions of their ``pivots`` and of the grams in their ``prefix``."""
    at = F.sequence(F.lit(1), F.length("word") - 1)
    # At most one gram for every two letters of the alphabet, so their order fits every task.
    counts = words.select(F.explode(F.transform(at, lambda i: F.substring("word", i, 2))).alias("gram")).groupBy("gram").count().collect()
    order = {gram: k for k, (gram, _) in enumerate(sorted(counts, key=lambda r: (r["count"], r["gram"])))}
    shared = words.sparkSession.sparkContext.broadcast(order)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = shared.value
        for batch in batches:
            pivots, prefixes = [], []
            for word in batch.column(0).to_pylist():
                ranks = [order[a + b] for a, b in pairwise(word)]
                last = sorted(ranks)[2]
                prefix = [(k, rank) for k, rank in enumerate(ranks) if rank <= last]  # with all repeats of the last gram
                pivots.append(choose_pivots(prefix))
                prefixes.append([k for k, _ in prefix])
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivots, kind), pa.array(prefixes, kind)], ["word", "n", "pivots", "prefix"])

    return words.select("word", "n").mapInArrow(choose, "word string, n long, pivots array<int>, prefix array<int>")


def _meeting_points(words: DataFrame, grams: str) -> DataFrame:
    """``word, n, key``: a key for each side of every gram, and each piece of the other side, where an edit can be."""
    sides = F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("t"), F.col("at").alias("from")),
                    F.struct(F.lit(1).alias("side"), F.reverse("word").alias("t"), (F.length("word") - 2 - F.col("at")).alias("from")))
    rows = words.select("word", "n", F.explode(grams).alias("at")).select("word", "n", F.inline(sides))
    known, ends = F.col("from") + 2, [0, *CUTS]
    keys = [F.substring("t", 1, F.greatest(known, F.lit(CUTS[-1])))]
    for a, b in pairwise(ends):
        left = F.concat(F.substring("t", 1, F.greatest(known, F.lit(a))), F.lit("|"))
        keys += [F.when(known < b, F.concat(left, F.substring("t", b + skipped, 1 << 20))) for skipped in (1, 2)]
    rows = rows.select("word", "n", "side", "from", F.explode(F.array_distinct(F.array_compact(F.array(*keys)))).alias("key"))
    return rows.select("word", "n", F.xxhash64("side", "from", "key").alias("key"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every ordered pair of words one inserted, deleted or replaced letter apart.

    ``words`` holds different words of four letters or more in ``word`` with their counts ``n``.
    """
    grams = keep_table(_grams(words), "word_grams")
    index = _meeting_points(grams, "prefix").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    apart = (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    found = _meeting_points(grams, "pivots").join(index, "key").where(apart)
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.select(F.inline(both)).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` of rows ``word, form``: the last word that is reached from form to form.

    Every round doubles the steps taken. Forms must not go in circles.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        on = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = keep_table(reached.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if reached.where("moved").isEmpty():
            return reached.drop("moved")
        reached = reached.drop("moved")


def group_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``word, n``.

    The form of a word is its most frequent near word (ties: the first in code-point order) if that is
    ``TIMES`` times as frequent or more, else null. The root is where the forms of forms end, or the word itself.
    """
    words = keep_table(words, "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(near, "word", "left")
    better = -F.col("best.less") >= TIMES * F.col("n")
    found = keep_table(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(better, F.col("best.near")).alias("form"),
                                    F.when(better, -F.col("best.less")).alias("form_n")), "word_forms")
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def count_words(words: DataFrame) -> DataFrame:
    """``word, n`` of the words with ``MIN_LETTERS`` letters and ``MIN_COUNT`` occurrences or more."""
    return words.where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)
