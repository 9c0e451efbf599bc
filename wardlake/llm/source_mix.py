"""Mix sources to target weights: how often each document is taken, so that sources meet their shares.

A source's documents all start with the same fractional number of copies, target / size. The whole part
is given; the fractions are settled by pivotal rounding. Two documents are paired and words are moved
from one to the other, in a random direction that leaves both expectations alone, until one of them
holds a whole copy or none. Moving words instead of probabilities keeps the source's total as it is, so
only the very last fraction of a source, which goes to the nearer side, moves it away from its target.

The pairing runs as a reduction tree: blocks of some hundred documents fold into one open fraction each,
and the open fractions of all blocks are dealt into new blocks until one is left per source. All
randomness comes from hashes of ids, so reruns agree. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.store import free_name, keep_table

#: Documents that one block folds, on average half as many.
BLOCK = 256
WEIGHTS = (3.0, 1.0, 2.0)
WORD = r"[^\x20\x09-\x0D]+"

ITEM = "struct<nd:double,doc_id:bigint,size:bigint,rows:bigint,p:double>"
DONE = "array<struct<doc_id:bigint,size:bigint,rows:bigint,up:int>>"


def word_count() -> Column:
    """Words of ``text``; none for null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, target`` from rows ``source, size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share ``share`` times all
    words. No target exceeds ``most`` times its source's size; what is cut off goes to the others by
    weight. The windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(order) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    per_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                  .withColumn("weight", weight).withColumn("full", most * F.col("source_size")))
    everyone = Window.partitionBy()
    filling = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = ((share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
             / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    return (per_source.withColumn("level", level)
            .withColumn("target", F.least("full", F.max("level").over(everyone) * F.col("weight")))
            .select("source", "source_size", "target"))


def _chance(*values: Column) -> Column:
    """A number in [0, 1) that depends on the values alone."""
    return F.pmod(F.xxhash64(*values), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _settle_pair(state: Column, item: Column) -> Column:
    """Move words between the open document and the next one until one of them is settled."""
    held = state["open"]
    mass, room = held["p"] * held["size"], (1 - held["p"]) * held["size"]
    new_mass, new_room = item["p"] * item["size"], (1 - item["p"]) * item["size"]
    gain, loss = F.least(room, new_mass), F.least(mass, new_room)
    gains = _chance(held["doc_id"], item["doc_id"], held["size"], item["size"], F.lit(11)) * (gain + loss) < loss

    def outcome(settled: Column, up: int, left: Column, p: Column) -> Column:
        done = F.struct(settled["doc_id"].alias("doc_id"), settled["size"].alias("size"), settled["rows"].alias("rows"),
                        F.lit(up).alias("up"))
        still = F.struct(left["nd"].alias("nd"), left["doc_id"].alias("doc_id"), left["size"].alias("size"),
                         left["rows"].alias("rows"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), p)).alias("p"))
        return F.struct(still.alias("open"), F.concat(state["done"], F.array(done)).alias("done"))

    return (F.when(held.isNull(), F.struct(item.alias("open"), state["done"].alias("done")))
            .when(gains & (room <= new_mass), outcome(held, 1, item, (new_mass - room) / item["size"]))
            .when(gains, outcome(item, 0, held, (mass + new_mass) / held["size"]))
            .when(mass <= new_room, outcome(held, 0, item, (new_mass + mass) / item["size"]))
            .otherwise(outcome(item, 1, held, (mass - new_room) / held["size"])))


def _fold(items: DataFrame, blocks: DataFrame, level: int) -> DataFrame:
    """One row per block: its ``open`` document and the ``done`` ones."""
    block = F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), F.col("blocks"))
    start = F.struct(F.lit(None).cast(ITEM).alias("open"), F.lit(None).cast(DONE).alias("done"))
    start = F.struct(start["open"].alias("open"), F.coalesce(start["done"], F.array().cast(DONE)).alias("done"))
    item = F.struct((-F.col("size")).cast("double").alias("nd"), "doc_id", "size", "rows", "p")
    return (items.join(blocks, items["source"].eqNullSafe(blocks["block_source"]))
            .groupBy("source", block.alias("block"))
            .agg(F.sort_array(F.collect_list(item)).alias("items"))
            .select("source", F.aggregate("items", start, _settle_pair).alias("folded"))
            .select("source", "folded.open", "folded.done"))


def round_copies(items: DataFrame) -> DataFrame:
    """Settle fractions of copies: rows ``source, doc_id, size, rows, p`` become ``..., up`` (0 or 1).

    ``size`` is the row's weight and must be positive. The sum of size * up stays within one document's
    size of the sum of size * p in every source.
    """
    settled, level = [], 0
    while True:
        counts = items.groupBy(F.col("source").alias("block_source")).agg(F.count("*").alias("n"))
        blocks = keep_table(counts.select("block_source", F.ceil(F.col("n") / (1 if level > 60 else BLOCK // 2)).alias("blocks"), "n")
                            .withColumn("blocks", F.when(F.col("n") <= BLOCK, 1).otherwise(F.col("blocks"))), "mix_blocks")
        last = blocks.where("blocks > 1").isEmpty()
        folded = keep_table(_fold(items, blocks.drop("n"), level), "mix_level")
        settled.append(folded.select("source", F.explode("done").alias("d")).select("source", "d.*"))
        items = folded.select("source", "open.*").drop("nd")
        if last:
            up = (F.col("p") >= 0.5).cast("int")
            settled.append(items.select("source", "doc_id", "size", "rows", up.alias("up")))
            return reduce(DataFrame.unionByName, settled)
        level += 1


def mix_sources(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, size, source_size, target, taken, source, copies`` per row of ``documents``: its
    words, its source's words and target, the words taken with repeats, and the number of copies. Rows
    that repeat id, source and size are settled together. Documents without words are never taken.
    """
    sizes = keep_table(documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count().alias("size")), "mix_sizes")
    targets = keep_table(source_targets(sizes, weights, share, most), "mix_targets").withColumnRenamed("source", "target_source")
    same = sizes.groupBy("source", "doc_id", "size").agg(F.count("*").alias("rows"))
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = keep_table(same.join(targets, same["source"].eqNullSafe(targets["target_source"])).withColumn("rate", rate)
                       .drop("target_source"), "mix_rates")
    open_items = rated.where("size > 0 and rate > floor(rate)").select(
        "source", "doc_id", (F.col("size") * F.col("rows")).alias("size"), "rows", (F.col("rate") - F.floor("rate")).alias("p"))
    up = round_copies(open_items).select(F.col("source").alias("s"), F.col("doc_id").alias("d"),
                                         (F.col("size") / F.col("rows")).cast("long").alias("z"), "up")
    copies = (F.floor("rate") + F.coalesce("up", F.lit(0))).cast("int")
    return (rated.join(up, rated["source"].eqNullSafe(up["s"]) & rated["doc_id"].eqNullSafe(up["d"]) & (rated["size"] == up["z"]), "left")
            .withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies",
                    F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))).alias("row")).drop("row"))


def take_mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed table: every document as many times as the mix takes it, all columns as they were."""
    copies = (mix_sources(documents, weights, share, most).where("copies > 0")
              .select(F.col("source").alias("mix_source"), F.col("doc_id").alias("mix_id"), F.col("size").alias("mix_size"), "copies").distinct())
    words, copy = free_name(documents, "mix_words"), free_name(documents, "mix_copy")
    own = documents.withColumn(words, word_count())
    joined = own.join(copies, own["source"].eqNullSafe(copies["mix_source"]) & own["doc_id"].eqNullSafe(copies["mix_id"])
                      & (own[words] == copies["mix_size"]))
    repeated = joined.withColumn(copy, F.explode(F.sequence(F.lit(1), copies["copies"])))
    return repeated.select(*[documents[c] for c in documents.columns])
