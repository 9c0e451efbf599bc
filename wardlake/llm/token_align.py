"""How two tokenizers cut the same texts: groups between shared token ends, and corpus counts of linked ids.

The first pass aligns all documents and sends every task's different id pairs with their document counts,
packed by bucket. A bucket holds all pairs of some A ids, so its size is bounded by the vocabularies. The
different pairs of a bucket get a minimal perfect hash; with it, counts become dense vectors, which are
added up in a tree: first over ``FAN_IN`` tasks each, then over these sums. The second pass aligns the
documents again and looks up the counts. The table of counts goes to the tasks whole as long as it has at
most ``SHARE_BYTES``; beyond that, in several passes over parts of it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.pair_table import PairTable, build_hash
from wardlake.llm.store import keep_table
from wardlake.llm.token_pairs import Aligned, TokenPair, token_pair
from wardlake.llm.words import mix

BUCKETS = 256
FAN_IN = 64
SLICE_BYTES = 8 << 20
#: Different pairs that a task gathers before it sends them.
GATHER = 4_000_000
SHARE_BYTES = 192 << 20

PARTIAL = "bucket int, branch int, keys binary, docs binary"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _slices(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) of about ``SLICE_BYTES``; one long text makes a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield first, column.slice(first, last - first)
        first = last


def _bucket(keys: np.ndarray, b_size: int) -> np.ndarray:
    return (mix((keys // b_size).astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)


def _pair_keys(aligned: Aligned, pair: TokenPair) -> tuple[np.ndarray, np.ndarray]:
    """The id pair of every link as one number, and the links' offsets by row."""
    a, b, rows = aligned.links()
    return aligned.a[a].astype(np.int64) * pair.b_size + aligned.b[b], rows


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def linked_pairs(texts: DataFrame, folder: str) -> DataFrame:
    """``PARTIAL`` rows: the id pairs that a task's documents link, and how many of these documents do."""

    def send(keys: np.ndarray, docs: np.ndarray) -> Iterator[pa.RecordBatch]:
        bucket = _bucket(keys, token_pair(folder).b_size)
        order = np.argsort(bucket, kind="stable")
        keys, docs, bucket = keys[order].astype(np.uint32), docs[order].astype(np.uint32), bucket[order]
        cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(keys)).tolist()
        spans = [slice(x, y) for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
        branch = TaskContext.get().partitionId() // FAN_IN
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket[cuts[:-1]], pa.int32()), pa.array([branch] * len(spans), pa.int32()),
             pa.array([keys[s].tobytes() for s in spans], pa.binary()), pa.array([docs[s].tobytes() for s in spans], pa.binary())],
            ["bucket", "branch", "keys", "docs"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, held, size = token_pair(folder), [], 0
        for batch in batches:
            for _, part in _slices(batch.column(0)):
                keys, rows = _pair_keys(pair.align(part), pair)
                row = np.repeat(np.arange(len(part)), np.diff(rows))
                once = np.unique((row << 32) | keys) & 0xFFFFFFFF
                held.append(np.unique(once, return_counts=True))
                size += len(held[-1][0])
                if size > GATHER:
                    held = [_sum_by_key(*map(np.concatenate, zip(*held, strict=True)))]
                    size = len(held[0][0])
                    if size > GATHER // 2:
                        yield from send(*held[0])
                        held, size = [], 0
        if size:
            yield from send(*_sum_by_key(*map(np.concatenate, zip(*held, strict=True))))

    return texts.select(F.col("text").cast("string")).mapInArrow(work, PARTIAL)


def _values(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _distinct(rows: pa.Table) -> pa.Table:
    keys = np.unique(_values(rows["keys"], "<u4"))
    return pa.table({"bucket": rows["bucket"][:1], "keys": pa.array([keys.tobytes()], pa.binary())})


def _hashed(rows: pa.Table) -> pa.Table:
    """One row for a bucket: its hash, and its keys in index order."""
    keys = np.unique(_values(rows["keys"], "<u4"))
    sizes, bits = build_hash(keys)
    at = PairTable({0: (sizes, bits)}, 1).index(keys, np.zeros(len(keys), dtype=np.int64))
    ordered = np.empty_like(keys)
    ordered[at] = keys
    return pa.table({"bucket": rows["bucket"][:1], "sizes": pa.array([sizes.tobytes()], pa.binary()),
                     "bits": pa.array([bits.tobytes()], pa.binary()), "keys": pa.array([ordered.tobytes()], pa.binary())})


def _dense(rows: pa.Table, hashes: pa.Table) -> pa.Table:
    """The counts of some tasks as one vector in the order of the bucket's hash."""
    table = PairTable({0: (_values(hashes["sizes"], "<i8"), _values(hashes["bits"], "<u8"))}, 1)
    counts = np.zeros(hashes["n"][0].as_py(), dtype=np.int64)
    for keys, docs in zip(rows["keys"].to_pylist(), rows["docs"].to_pylist(), strict=True):
        keys = np.frombuffer(keys, dtype="<u4")
        counts[table.index(keys, np.zeros(len(keys), dtype=np.int64))] += np.frombuffer(docs, dtype="<u4")
    return pa.table({"bucket": rows["bucket"][:1], "counts": pa.array([counts.tobytes()], pa.binary())})


def _added(rows: pa.Table) -> pa.Table:
    counts = np.zeros(len(rows["counts"][0].as_py()) // 8, dtype=np.int64)
    for part in rows["counts"].to_pylist():
        counts += np.frombuffer(part, dtype="<i8")
    return pa.table({"bucket": rows["bucket"][:1], "counts": pa.array([counts.tobytes()], pa.binary())})


def count_pairs(texts: DataFrame, folder: str) -> DataFrame:
    """``bucket, sizes, bits, keys, counts`` for every bucket: its hash, and keys and document counts in its order."""
    partial = keep_table(linked_pairs(texts, folder), "linked_pairs")
    keys = partial.groupBy("bucket", "branch").applyInArrow(_distinct, "bucket int, keys binary")
    hashes = keep_table(keys.groupBy("bucket").applyInArrow(_hashed, "bucket int, sizes binary, bits binary, keys binary"), "pair_hashes")
    wanted = (partial.select("bucket", "branch").distinct()
              .join(hashes.select("bucket", "sizes", "bits", F.expr("octet_length(keys) div 4").alias("n")), "bucket")
              .toDF("of_bucket", "of_branch", "sizes", "bits", "n"))
    vectors = (partial.groupBy("bucket", "branch").cogroup(wanted.groupBy("of_bucket", "of_branch"))
               .applyInArrow(_dense, "bucket int, counts binary"))
    return hashes.join(vectors.groupBy("bucket").applyInArrow(_added, "bucket int, counts binary"), "bucket")


def _table(rows: pa.Table, b_size: int) -> PairTable:
    """A lookup table whose values are the counts, doubled, plus one where no pair of the same A id has more."""
    hashes = {k: (np.frombuffer(s, "<i8"), np.frombuffer(b, "<u8"))
              for k, s, b in zip(rows["bucket"].to_pylist(), rows["sizes"].to_pylist(), rows["bits"].to_pylist(), strict=True)}
    keys, counts = _values(rows["keys"], "<u4"), _values(rows["counts"], "<i8")
    most = np.zeros(1 + (int(keys.max()) // b_size if len(keys) else 0), dtype=np.int64)
    np.maximum.at(most, keys // b_size, counts)
    return PairTable(hashes, BUCKETS, keys, 2 * counts + (counts == most[keys // b_size]))


def _look_up(texts: DataFrame, table: PairTable, folder: str) -> DataFrame:
    """``RESULT`` rows; ``n_best`` and ``count_sum`` cover the pairs in ``table``."""
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(folder)
        for batch in batches:
            for first, part in _slices(batch.column(1)):
                aligned = pair.align(part, groups=True)
                keys, rows = _pair_keys(aligned, pair)
                different, which = np.unique(keys, return_inverse=True)
                values = shared.value.look_up(different, _bucket(different, pair.b_size))[which]
                sums = [np.diff(np.concatenate([[0], np.cumsum(v)])[rows]) for v in (values & 1, values >> 1)]
                digests = [hashlib.sha256(g[:-1]).hexdigest() if g else "" for g in aligned.groups.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), *[pa.array(x, pa.int64()) for x in (
                        np.diff(aligned.a_rows), np.diff(aligned.b_rows), aligned.n_groups(), np.diff(rows), *sums)], pa.array(digests)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return texts.mapInArrow(work, RESULT)


def align_tokenizers(documents: DataFrame, folder: str | None = None, share_bytes: int = SHARE_BYTES) -> DataFrame:
    """Tokens, groups and links of every document under both tokenizers of ``folder``.

    A link is a pair of overlapping tokens; its count is the number of documents that link its two ids.
    ``n_best`` counts a document's links whose count no other pair of their A id exceeds, ``count_sum``
    adds up the counts of all its links. ``groups_sha256`` is a digest of the ids of all groups. Null and
    empty texts, and those that a tokenizer does not give back byte by byte, have no tokens: zeros and an
    empty digest. Other columns are ignored; repeated rows count as documents of their own.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    b_size = token_pair(folder).b_size
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counted = keep_table(count_pairs(texts, folder), "pair_counts")
    parts, size = [[]], 0
    weight = F.octet_length("bits") + F.octet_length("keys") + F.octet_length("counts")
    for bucket, own in counted.select("bucket", weight).orderBy("bucket").collect():  # a number for each of BUCKETS
        if parts[-1] and size + own > share_bytes:
            parts.append([])
            size = 0
        parts[-1].append(bucket)
        size += own
    passes = [_look_up(texts, _table(counted.where(F.col("bucket").isin(part)).toArrow(), b_size), folder) for part in parts]
    if len(passes) == 1:
        return passes[0]
    keys = [c.split()[0] for c in RESULT.split(", ") if c.split()[0] not in ("n_best", "count_sum")]
    found = passes[0].withColumn("part", F.lit(0))
    for k, more in enumerate(passes[1:], 1):
        found = found.unionAll(more.withColumn("part", F.lit(k)))
    # Equal rows have equal sums in every part, so one of them stands for all until the end.
    once = found.groupBy(*keys, "part").agg(F.count("*").alias("rows"), F.first("n_best").alias("n_best"), F.first("count_sum").alias("count_sum"))
    total = once.groupBy(*keys).agg(F.max("rows").alias("rows"), F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return (total.withColumn("_", F.explode(F.expr("array_repeat(0, cast(rows as int))")))
            .select(*[c.split()[0] for c in RESULT.split(", ")]))
