"""Line-first quality rules: judge every line, drop the bad ones, reject documents that lose too much.

Words are runs of characters other than space and ``\\t\\n\\v\\f\\r``; lines end at ``\\n``. A line with words
fails if any of these holds:

* symbols: more than one of ``#*$%&|<>`` for every ten words (markup, tables, menus, mangled text);
* shouting: at least five words, and more than half of its letters, of any script, are capitals or more
  than half of its words are followed by an exclamation mark;
* repetition: at least ten words, of which fewer than a third are different;
* navigation: at most eight words without closing punctuation, that hold a menu phrase;
* boilerplate: at most thirty words with a notice about cookies, rights, scripts or subscriptions.

A document is rejected if the lines that failed hold more than half of its words, or by the base rules:
fewer than ten words, or more than a fifth of its words inside five-word windows that occur twice or
more. Only DataFrame functions are used, and every rule is one pass over a document's own text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.store import free_name

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_LOST_PERCENT = 50

MENU = (r"(?i)\b(home|log ?in|sign (in|up)|register|search|menu|next|previous|share|tweet|contact us|about us|"
        r"read more|click here|skip to content|back to top)\b")
NOTICE = (r"(?i)\b(we use cookies|cookie policy|privacy policy|terms of (use|service)|all rights reserved|"
          r"enable javascript|subscribe to our newsletter|accept all cookies)\b")
CLOSED = r"[.!?:;\"'»”’…)\]。！？][\x20\x09-\x0D]*$"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Words of a text that lie in a five-word window which the text has twice or more."""

    def windows(codes: Column) -> Column:
        return F.transform(F.slice(codes, 1, F.size(codes) - (WINDOW - 1)),
                           lambda _, i: F.xxhash64(*[F.get(codes, i + k) for k in range(WINDOW)]))

    def covered(places: Column) -> Column:
        gap = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gap, F.lit(0), lambda total, g: total + g)

    def positions(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _with(ordered, lambda o: F.sort_array(F.transform(
            F.filter(F.transform(o, lambda e, i: F.struct(
                e["i"].alias("i"),
                (F.get(o, i - 1)["h"].eqNullSafe(e["h"]) | F.get(o, i + 1)["h"].eqNullSafe(e["h"])).alias("twice"))),
                lambda e: e["twice"]), lambda e: e["i"])))

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(_with(positions(found), covered))

    return F.when(F.size(words) < WINDOW + 1, 0).otherwise(
        _with(F.transform(words, lambda w: F.xxhash64(w)), lambda codes: _with(windows(codes), count)))


def _line_fails(line: Column, words: Column) -> Column:
    """Whether a line with these words fails a line rule."""
    n = F.size(words)
    capitals, letters = F.regexp_count(line, F.lit(r"\p{Lu}")), F.regexp_count(line, F.lit(r"\p{L}"))
    return ((10 * F.regexp_count(line, F.lit(SYMBOLS)) > n)
            | ((n >= 5) & ((2 * capitals > letters) | (2 * F.regexp_count(line, F.lit("![\\x20\\x09-\\x0D]|!$")) > n)))
            | ((n >= 10) & (3 * F.size(F.array_distinct(words)) < n))
            | ((n <= 8) & line.rlike(MENU) & ~line.rlike(CLOSED))
            | ((n <= 30) & line.rlike(NOTICE)))


def _lines(text: Column) -> Column:
    """Lines with a word: ``line, n`` (its words) and ``bad``."""
    judged = F.transform(F.split(text, "\n"), lambda line: _with(_words(line), lambda w: F.struct(
        line.alias("line"), F.size(w).alias("n"), F.when(F.size(w) > 0, _line_fails(line, w)).otherwise(False).alias("bad"))))
    return F.filter(judged, lambda line: line["n"] > 0)


def judge_lines(documents: DataFrame, into: str = "quality") -> DataFrame:
    """Adds one column ``into`` with the counts and the verdict of every document.

    Its fields: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, lost_words`` (words of
    failed lines), ``base_failed``, ``kept`` and ``clean_text`` (the text without failed lines). A null or
    blank text has no words and fails.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def measure(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(F.transform(lines, lambda x: x["line"])))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.aggregate(lines, F.lit(0), lambda total, x: total + F.when(x["bad"], x["n"]).otherwise(0)).cast("long").alias("lost_words"),
            F.array_join(F.transform(F.filter(lines, lambda x: ~x["bad"]), lambda x: x["line"]), "\n").alias("clean_text"))

    def verdict(m: Column) -> Column:
        base = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
        return F.struct(*[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_words")],
                        base.alias("base_failed"),
                        (~base & (100 * m["lost_words"] <= MAX_LOST_PERCENT * m["n_words"])).alias("kept"),
                        m["clean_text"].alias("clean_text"))

    counts = _with(_words(text), lambda words: _with(_lines(text), lambda lines: measure(words, lines)))
    return documents.withColumn(into, _with(counts, verdict))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass, as they were."""
    verdict = free_name(documents, "verdict")
    return judge_lines(documents, verdict).where(F.col(verdict)["kept"]).drop(verdict)
