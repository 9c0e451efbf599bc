"""Token ids as ORC files that tasks read stripe by stripe.

Documents are range-partitioned and sorted by ``doc_id``, encoded, and written one row per document:
``doc_id, shard, shard_start, n_tokens, ids``. ORC stores the ids run-length encoded, keeps min/max
row indexes on every column and a Bloom filter on ``doc_id``, so a lookup by id reads single row groups
and a plain read is split at stripes. ``shard`` numbers the files in id order; a document's place in
the whole corpus is the size of the shards before its own plus ``shard_start``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.llm.tokens import default_tokenizer, encoded_slices

FILE_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.row.index.stride": "10000",
               "orc.stripe.size": str(64 << 20), "compression": "zstd"}


def write_token_files(documents: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Encode every whole text, close it with the end id and write it to ``path`` in ``doc_id`` order.

    A null text is encoded as an empty one. Rows without an id come first; rows that share an id are
    ordered by a hash of their text. Other columns are not written.
    """
    tokenizer = tokenizer or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, ids, offsets in encoded_slices(batch.column(1), tokenizer):
                n = len(offsets) - 1
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(np.full(n, shard, dtype=np.int32)),
                     pa.array(start + offsets[:-1]), pa.array(np.diff(offsets)), lists],
                    ["doc_id", "shard", "shard_start", "n_tokens", "ids"])
                start += int(offsets[-1])

    order = [F.col("doc_id"), F.xxhash64("text")]
    (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows with ``start``: the ids of all documents before this one."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("shard_offset"))
    return (rows.join(F.broadcast(offsets), "shard")  # a row per file
            .select("doc_id", (F.col("shard_offset") + F.col("shard_start")).alias("start"), "n_tokens", "ids"))


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` (unsigned, over little-endian 32-bit ids) of rows with ``ids``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            offsets = lists.offsets.to_numpy()
            ids = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), dtype="<i4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
