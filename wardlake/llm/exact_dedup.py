"""Exact de-duplication of texts against immutable snapshots, screened by static filters.

Texts are equal when they are identical without white space (space and ``\\t\\n\\v\\f\\r``); a null text
counts as empty. The documents arrive as deliveries. The first one becomes a snapshot: one row per
different text with its full SHA-256 digest, and for every shard of digests a static binary fuse
filter (three slots of one byte per key, about 9 bits each). A later delivery first groups its own
copies, then asks the filters. Digests that a filter rules out are new for certain and never touch the
snapshot; the others are looked up in the snapshot's exact buckets, where all 32 bytes must agree.

Of equal texts, the one with the most code points in the original text stays, then the one with the
smallest ``doc_id``. Rows that repeat an id with an equal text are copies of each other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.store import free_name, keep_table
from wardlake.llm.words import SPACE, mix

#: Digests to a filter shard, which one task builds.
SHARD_KEYS = 1 << 15

DIGESTS = "doc_id long, n_points long, digest binary"
CLASSES = ["digest", "best", "group_size"]


def text_digests(documents: DataFrame) -> DataFrame:
    """``doc_id``, code points of the original text, SHA-256 of the text without white space."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(1)
            found = [hashlib.sha256((t.as_py() or b"").translate(None, SPACE)).digest() for t in text.cast(pa.binary())]
            points = pc.fill_null(pc.utf8_length(text), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), points, pa.array(found, pa.binary())],
                                             ["doc_id", "n_points", "digest"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(digest, DIGESTS)


def group_copies(digests: DataFrame) -> DataFrame:
    """One row per different text: ``digest``, ``best`` (the document that stays) and ``group_size``."""
    rank = F.struct((-F.col("n_points")).alias("fewer"), F.col("doc_id").isNull().alias("nameless"), "doc_id")
    return digests.groupBy("digest").agg(F.min(rank).alias("best"), F.count("*").alias("group_size"))


def fuse_filter(keys: np.ndarray) -> bytes:
    """Static binary fuse filter over distinct 64-bit keys: 8-byte seed, then one byte per slot."""
    size = len(keys)
    segment = 1 << max(2, min(18, int(math.log(max(size, 2)) / math.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(size, 2)))
    segments = max(1, math.ceil(size * factor / segment) - 2) + 2
    for seed in range(1, 1000):
        slots = _slots(keys, seed, segment, segments)
        order = _peel(slots, segment * segments)
        if order is not None:
            table = np.zeros(segment * segments, dtype=np.uint8)
            prints = _prints(keys, seed)
            for found, place in reversed(order):
                rows = slots[found]
                table[place] = 0
                table[place] = prints[found] ^ table[rows[:, 0]] ^ table[rows[:, 1]] ^ table[rows[:, 2]]
            return np.array([seed, segment], dtype="<u4").tobytes() + table.tobytes()
    raise ValueError("filter keys must be distinct")


def may_contain(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """False only for keys that the filter was certainly not built from."""
    seed, segment = np.frombuffer(filter_bytes[:8], dtype="<u4").tolist()
    table = np.frombuffer(filter_bytes, dtype=np.uint8, offset=8)
    slots = _slots(keys, seed, segment, len(table) // segment)
    return table[slots[:, 0]] ^ table[slots[:, 1]] ^ table[slots[:, 2]] == _prints(keys, seed)


def _prints(keys: np.ndarray, seed: int) -> np.ndarray:
    return (mix(keys ^ np.uint64(seed)) & np.uint64(255)).astype(np.uint8)


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> np.ndarray:
    """Each key's slots, one in each of three neighbouring segments."""
    spread = mix(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
    first = (spread >> np.uint64(40)) % np.uint64(segments - 2)
    mask = np.uint64(segment - 1)
    inside = np.stack([spread & mask, (spread >> np.uint64(18)) & mask, mix(spread) & mask], axis=1)
    return ((first[:, None] + np.arange(3, dtype=np.uint64)) * np.uint64(segment) + inside).astype(np.int64)


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, own slot) that can be set last; None if some keys depend on each other."""
    count = np.bincount(slots.ravel(), minlength=size)
    holders = np.zeros(size, dtype=np.int64)
    for k in range(3):
        np.bitwise_xor.at(holders, slots[:, k], np.arange(len(slots)))
    order, left, single = [], len(slots), np.flatnonzero(count == 1)
    while len(single):
        found, at = np.unique(holders[single], return_index=True)
        order.append((found, single[at]))
        left -= len(found)
        touched = slots[found].ravel()
        np.subtract.at(count, touched, 1)
        np.bitwise_xor.at(holders, touched, np.repeat(found, 3))
        touched = np.unique(touched)
        single = touched[count[touched] == 1]
    return order if left == 0 else None


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bytes(d[:8]) for d in digests), dtype="<u8")


def _shard(shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")


def build_filters(snapshot: DataFrame, shards: int) -> DataFrame:
    """One static filter per shard of the snapshot's digests: ``shard``, ``filter``."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "filter": [fuse_filter(np.unique(_keys(rows["digest"])))]})

    return (snapshot.select(_shard(shards).alias("shard"), "digest").groupBy("shard")
            .applyInPandas(build, "shard int, filter binary"))


def screen(incoming: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The incoming digests with ``maybe_known``: false if the snapshot certainly lacks the text."""

    def ask(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        known = may_contain(own["filter"].iloc[0], _keys(rows["digest"])) if len(own) and len(rows) else False
        return pd.DataFrame({"digest": rows["digest"], "maybe_known": known})

    return (incoming.select(_shard(shards).alias("shard"), "digest").groupBy("shard")
            .cogroup(filters.groupBy("shard")).applyInPandas(ask, "digest binary, maybe_known boolean"))


def absorb(snapshot: DataFrame, delivery: DataFrame) -> DataFrame:
    """The classes of a snapshot and a new delivery together; both are tables of ``group_copies``."""
    shards = max(1, math.ceil(max(snapshot.count(), delivery.count()) / SHARD_KEYS))
    asked = delivery.join(screen(delivery, build_filters(snapshot, shards), shards), "digest")
    asked = keep_table(asked, "screened_digests")
    fresh = asked.where(~F.col("maybe_known")).select(*CLASSES)
    known = asked.where("maybe_known").select("digest", F.col("best").alias("new_best"), F.col("group_size").alias("more"))
    merged = snapshot.join(known, "digest", "full_outer").select(
        "digest", F.least("best", "new_best").alias("best"),
        (F.coalesce("group_size", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("group_size"))
    return merged.unionByName(fresh)


def exact_duplicates(documents: DataFrame, deliveries: int = 2) -> DataFrame:
    """Every document with the one that stays of all equal texts.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, a row per row of ``documents``. The
    table is taken in as ``deliveries`` parts, dealt by a hash of the id. An empty table gives no rows;
    documents without an id take part, but one with an id stays before them at equal length.
    """
    digests = keep_table(text_digests(documents), "text_digests")
    part = F.pmod(F.xxhash64("doc_id"), F.lit(deliveries))
    classes = keep_table(group_copies(digests.where(part == 0)), "text_classes")
    for k in range(1, deliveries):
        classes = keep_table(absorb(classes, keep_table(group_copies(digests.where(part == k)), "text_classes")), "text_classes")
    best = F.col("best.doc_id")
    return digests.join(classes, "digest").select(
        "doc_id", best.alias("keep_id"), "group_size",
        (F.col("doc_id").eqNullSafe(best)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents without those whose text another one holds; all columns stay.

    Rows that repeat both id and text leave one row.
    """
    verdict = exact_duplicates(documents)
    dropped = verdict.where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    unclear = keep_table(verdict.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"), "unclear_ids")
    if unclear.isEmpty():
        return documents.join(dropped, "doc_id", "left_anti")
    return _drop_by_text(documents, verdict, unclear)


def _drop_by_text(documents: DataFrame, verdict: DataFrame, unclear: DataFrame) -> DataFrame:
    """For tables in which ids are missing or name several rows: those rows are told apart by their text."""
    digest = F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]", ""), 256)
    plain = documents.join(unclear, documents["doc_id"].eqNullSafe(unclear["doc_id"]), "left_anti")
    dropped = verdict.where(~F.col("kept")).select("doc_id").distinct()
    own = free_name(documents, "own_sha256")
    kept = (verdict.where("kept").join(unclear.withColumnRenamed("doc_id", "rid"), F.col("doc_id").eqNullSafe(F.col("rid")), "left_semi")
            .select(F.col("doc_id").alias("rid"), F.col("text_sha256").alias("digest")).distinct())
    named = documents.withColumn(own, digest).alias("d")
    several = (named.join(kept.alias("k"), F.col("d.doc_id").eqNullSafe(F.col("k.rid")) & (F.col(f"d.{own}") == F.col("k.digest")), "left_semi")
               .dropDuplicates(["doc_id", own]).drop(own))
    return plain.join(dropped, "doc_id", "left_anti").unionByName(several.select(*documents.columns))
