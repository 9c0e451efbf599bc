"""Document fingerprints that stay close when texts stay close, and a search by Hamming distance.

Every different word of a text votes on ``BITS`` signed bits with its hash: for 1 where the hash has a
one, against it elsewhere, with its length (at most ``HEAVIEST``) as its weight. The majority sets the
fingerprint. Long words carry the topic, so texts that only share function words end up about half the
bits apart.

Only DataFrame functions are used. Votes are added in 16-bit lanes, four to a number, in parts of
``PART`` words that cannot overflow a lane, so a text of any length is counted whole.
"""

from __future__ import annotations

import json
import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.store import keep_table

BITS = 128
HEAVIEST = 15
PART = 65_535 // HEAVIEST
SPACE = r"[\x20\x09-\x0D]+"
#: Text bytes that one window partition of neighbouring documents holds, unless that made too many of them.
RUN_BYTES = 8 << 20
MOST_RUNS = 1 << 16

_LANES = BITS // 4
_LANE_ONES = 0x0001000100010001


def _votes(texts: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """``keys``, ``side`` (place in the array column ``text``) and the ``votes`` for every bit of its text."""
    words = (texts.select(*keys, F.posexplode(text).alias("side", "text"))
             .select(*keys, "side", F.posexplode(F.array_distinct(F.split("text", SPACE))).alias("at", "word"))
             .select(*keys, "side", F.floor(F.col("at") / PART).alias("part"), F.least(F.length("word"), F.lit(HEAVIEST)).alias("weight"),
                     F.xxhash64("word").alias("h0"), F.xxhash64("word", F.lit(1)).alias("h1")))
    lanes = [F.sum(F.shiftrightunsigned(f"h{k // 16}", k % 16).bitwiseAND(F.lit(_LANE_ONES)) * F.col("weight")) for k in range(_LANES)]
    parts = words.groupBy(*keys, "side", "part").agg(F.sum("weight").alias("all"), *[c.alias(f"c{k}") for k, c in enumerate(lanes)])
    parts = parts.select(*keys, "side", F.struct("all", F.array(*[f"c{k}" for k in range(_LANES)]).alias("lanes")).alias("part"))
    return parts.groupBy(*keys).agg(*[F.collect_list(F.when(F.col("side") == s, F.col("part"))).alias(f"parts{s}") for s in (0, 1)])


def _majority(parts: str) -> Column:
    """The fingerprint as lower-case hexadecimal text."""
    def half(h: int) -> str:
        votes = f"aggregate({parts}, 0L, (n, p) -> n + 2 * (shiftrightunsigned(p.lanes[{16 * h} + b % 16], 16 * (b div 16)) & 65535) - p.all)"
        return f"lpad(hex(aggregate(sequence(0, 63), 0L, (f, b) -> f | if({votes} > 0, shiftleft(1L, b), 0L))), 16, '0')"
    return F.expr(f"lower(concat({half(0)}, {half(1)}))")


def fingerprint_texts(texts: DataFrame, keys: list[str], first: str, second: str) -> DataFrame:
    """``keys`` with ``fingerprint0`` and ``fingerprint1`` of the text columns ``first`` and ``second``.

    ``keys`` must tell the rows apart. Null and empty texts have a fingerprint of zeros.
    """
    both = F.array(*[F.coalesce(F.col(c), F.lit("")) for c in (first, second)])
    return _votes(texts.select(*keys, both.alias("texts")), "texts", keys).select(
        *keys, *[_majority(f"parts{s}").alias(f"fingerprint{s}") for s in (0, 1)])


def distance(a: Column | str, b: Column | str) -> Column:
    """Number of differing bits of two fingerprints."""
    def half(value: Column | str, at: int) -> Column:
        digits = [F.conv(F.substring(value, at + k, 8), 16, 10).cast("long") for k in (0, 8)]
        return F.shiftleft(digits[0], 32).bitwiseOR(digits[1])
    return F.bit_count(half(a, 1).bitwiseXOR(half(b, 1))) + F.bit_count(half(a, 17).bitwiseXOR(half(b, 17)))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal bits of two fingerprints: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def with_next(rows: DataFrame, order: list[str], columns: list[str], runs: int) -> DataFrame:
    """``rows`` with ``next_<column>`` of the row after it, the first row following the last.

    ``order`` starts with a whole number; further columns settle ties. Rows are dealt to about ``runs``
    runs of neighbouring numbers. The rows that open a run are also sent to the run before it, so no
    task needs more than its own run. ``run`` and ``place`` number the rows in order.
    """
    rows = rows.withColumn("_at", F.coalesce(F.col(order[0]).cast("long"), F.lit(-(1 << 63))))
    starts = rows.agg(F.percentile_approx("_at", [k / runs for k in range(runs)], 10 * runs), F.min("_at")).first()
    starts = sorted({*(starts[0] or []), *([] if starts[1] is None else [starts[1]])})
    width = 1 + math.isqrt(len(starts))  # a row looks through the groups' first numbers, then through its group
    groups = [starts[k : k + width] for k in range(0, len(starts), width)] or [[0]]
    nested = F.from_json(F.lit(json.dumps(groups)), "array<array<bigint>>")
    heads = F.from_json(F.lit(json.dumps([g[0] for g in groups])), "array<bigint>")
    rows = rows.withColumn("_group", F.size(F.filter(heads, lambda s: s <= F.col("_at"))))
    own = F.element_at(nested, F.col("_group"))
    run = (F.col("_group") - 1) * width + F.size(F.filter(own, lambda s: s <= F.col("_at"))) - 1
    opens = F.array_contains(own, F.col("_at"))
    dealt = F.when(opens, F.array(F.struct(run.alias("run"), F.lit(False).alias("copy")),
                                  F.struct(((run + len(starts) - 1) % max(1, len(starts))).alias("run"), F.lit(True).alias("copy")))
                   ).otherwise(F.array(F.struct(run.alias("run"), F.lit(False).alias("copy"))))
    ordered = Window.partitionBy("run").orderBy("copy", "_at", *order[1:])
    return (rows.select("*", F.inline(dealt)).select(
        "*", F.row_number().over(ordered).alias("place"), *[F.lead(c).over(ordered).alias(f"next_{c}") for c in columns])
        .where("not copy").drop("copy", "_at", "_group"))


def near_fingerprints(queries: DataFrame, index: DataFrame, radius: int = 3, spare: int = 0) -> DataFrame:
    """Every pair ``fingerprint, near`` of a query and an indexed fingerprint at most ``radius`` bits apart.

    Both frames hold different fingerprints in a column of that name. The bits are cut into
    ``radius + 1 + spare`` blocks; fingerprints that close agree in ``1 + spare`` of them at least, so
    a table for every such choice of blocks finds all. More ``spare`` blocks make longer keys and
    more tables. A pair counts in the first table that holds it, so none comes twice.
    """
    digits, blocks = BITS // 4, radius + 1 + spare
    edges = [round(k * digits / blocks) for k in range(blocks + 1)]
    tables = list(combinations(range(blocks), 1 + spare))

    def keyed(frame: DataFrame, name: str) -> DataFrame:
        part = lambda b: F.substring("fingerprint", edges[b] + 1, edges[b + 1] - edges[b])
        keys = F.array(*[F.concat(*map(part, chosen)) for chosen in tables])
        return frame.select(F.col("fingerprint").alias(name), F.posexplode(keys).alias("table", "key"))

    def agree(chosen: tuple[int, ...]) -> Column:
        same = [F.substring("fingerprint", edges[b] + 1, edges[b + 1] - edges[b]) == F.substring("near", edges[b] + 1, edges[b + 1] - edges[b])
                for b in chosen]
        return F.lit(True) if not same else same[0] if len(same) == 1 else same[0] & agree(chosen[1:])

    first = F.coalesce(*[F.when(agree(chosen), F.lit(k)) for k, chosen in enumerate(tables)])
    return (keyed(queries, "fingerprint").join(keyed(index, "near"), ["table", "key"])
            .where((distance("fingerprint", "near") <= radius) & (first == F.col("table"))).select("fingerprint", "near"))


def count_near(documents: DataFrame, chosen: Column, radius: int = 3) -> DataFrame:
    """``fingerprint, n_near``: documents within ``radius`` bits of the ``chosen`` ones, for their fingerprints.

    Equal fingerprints are searched once and counted with their number of documents.
    """
    index = documents.groupBy("fingerprint").agg(F.count("*").alias("copies"), F.max(chosen).alias("chosen"))
    found = near_fingerprints(index.where("chosen"), index, radius)
    return (found.join(index.select(F.col("fingerprint").alias("near"), "copies"), "near")
            .groupBy("fingerprint").agg(F.sum("copies").alias("n_near")))


def compare_with_edited(documents: DataFrame) -> DataFrame:
    """How fingerprints follow an edit: every document against itself with its last quarter replaced.

    The last quarter of a text gives way to as much of the start of the next document (by ``doc_id``,
    rows without one first; the first follows the last). Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next`` and ``n_near``: for documents whose id
    is divisible by 100, how many others have a fingerprint within three bits. Null texts count as
    empty, rows that share an id are ordered by their text, and other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.xxhash64("text"))
    runs = min(MOST_RUNS, 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RUN_BYTES)
    tail = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 4) as int))"), F.left("next_text", tail))
    texts = (with_next(texts, ["doc_id", "digest"], ["text"], runs)
             .select("run", "place", "doc_id", "digest", "text", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"))
             .withColumn("edited_sha256", F.sha2("edited", 256)))
    keys = ["run", "place", "doc_id", "digest", "n_chars", "edited_sha256"]
    found = keep_table(fingerprint_texts(texts, keys, "text", "edited").drop("run", "place"), "fingerprints")
    found = found.withColumnsRenamed({"fingerprint0": "fingerprint", "fingerprint1": "edited_fingerprint"})
    searched = F.coalesce(F.col("doc_id") % 100 == 0, F.lit(False))
    near = count_near(found, searched)
    return (with_next(found, ["doc_id", "digest"], ["fingerprint"], runs).join(near, "fingerprint", "left")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                    likeness("fingerprint", "next_fingerprint").alias("near_next"),
                    F.when(searched, F.col("n_near") - 1).alias("n_near")))
