"""Pack documents into training sequences with bounded-space best-fit.

A document's ids, closed by the end id, are cut only if they exceed a whole sequence. Pieces are dealt to
packing tasks by hash and placed one by one, each into the open sequence with the least free space that
still holds it. A bitset has one bit per amount of free space, so the search is a shift and a lowest-bit
test. At most ``MOST_OPEN`` sequences stay open in a task; beyond that the fullest one closes.

Only piece lengths travel between tasks, not ids. What the tasks leave half empty is packed once more,
as whole sequences, by fewer tasks.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.store import keep_table
from wardlake.llm.tokens import default_tokenizer, encoded_slices

LENGTH = 4096
MOST_OPEN = 2048
#: Pieces that one packing task places.
TASK_PIECES = 1 << 16

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(documents: DataFrame, length: int = LENGTH, tokenizer: str | None = None) -> DataFrame:
    """The pieces of every whole text: ``doc_id, piece, start, length, ids_crc32``.

    A null or empty text gives one piece with the end id alone.
    """
    tokenizer = tokenizer or default_tokenizer()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, offsets in encoded_slices(batch.column(1), tokenizer):
                sizes = np.diff(offsets)
                counts = -(-sizes // length)
                row = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                start = piece * length
                held = np.minimum(length, sizes[row] - start)
                begin = offsets[:-1][row] + start
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + held).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(held), pa.array(sums, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


class OpenBins:
    """Open sequences keyed by free space."""

    def __init__(self, length: int, most_open: int):
        self.length, self.most_open = length, most_open
        self.free = 0  # bit f is set if a sequence with f free places is open
        self.by_free: dict[int, list[int]] = {}
        self.open = self.made = 0

    def place(self, size: int) -> tuple[int, int]:
        """(sequence, offset in it) for a piece of ``size``."""
        fitting = self.free >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.length, self.made
            self.made += 1
        left = space - size
        if left:
            self.by_free.setdefault(left, []).append(number)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
        return number, self.length - space

    def _take(self, space: int) -> int:
        held = self.by_free[space]
        number = held.pop()
        if not held:
            self.free ^= 1 << space
        self.open -= 1
        return number


def _pack(items: DataFrame, size: str, key: list[str], tasks: int, length: int, most_open: int) -> DataFrame:
    """Add ``bin`` and ``place`` to rows with a size; ``key`` orders them alike in every run."""
    names = items.columns
    at = names.index(size)
    schema = ", ".join(f"{n} {t}" for n, t in items.dtypes) + ", bin long, place long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, task = OpenBins(length, most_open), TaskContext.get().partitionId()
        for batch in batches:
            placed = [bins.place(s) for s in batch.column(at).to_pylist()]
            number = np.array([n for n, _ in placed], dtype=np.int64) + (task << 40)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number), pa.array([o for _, o in placed], pa.int64())],
                                             [*names, "bin", "place"])

    mixed = F.xxhash64(*key)
    return items.repartition(tasks, mixed).sortWithinPartitions(mixed, *key).mapInArrow(pack, schema)


def pack_pieces(pieces: DataFrame, length: int = LENGTH, most_open: int = MOST_OPEN) -> DataFrame:
    """Place every piece: adds ``sequence_id`` and ``offset``."""
    pieces = keep_table(pieces, "pieces")
    tasks = max(1, math.ceil(pieces.count() / TASK_PIECES))
    key = ["doc_id", "piece", "length", "ids_crc32"]
    placed = keep_table(_pack(pieces, "length", key, tasks, length, most_open), "placed_pieces")
    if tasks == 1:
        return placed.withColumnsRenamed({"bin": "sequence_id", "place": "offset"})
    loose = placed.groupBy(F.col("bin").alias("part")).agg(F.sum("length").alias("filled")).where(F.col("filled") <= length - length // 8)
    again = _pack(loose, "filled", ["part"], math.ceil(tasks / 256), length, most_open).toDF("bin", "filled", "joined", "shift")
    again = keep_table(again, "joined_sequences")
    return (placed.join(again, "bin", "left")
            .withColumn("sequence_id", F.coalesce(-1 - F.col("joined"), "bin"))
            .withColumn("offset", F.col("place") + F.coalesce("shift", F.lit(0)))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(documents: DataFrame, length: int = LENGTH, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Repeated rows are packed as
    often as they come; an empty table gives no rows.
    """
    return pack_pieces(cut_documents(documents, length, tokenizer), length)
