"""Language-model scores: how much better a target model predicts a text than a background model.

Two bigram models share one vocabulary, the background's words that occur ``MIN_COUNT`` times or more;
all others are the unknown word. Bigram probabilities back off to the model's own word frequencies. A
document's score is the mean over its words of the target loss minus the background loss, in nats: the
lower, the more it reads like the target texts.

Every bigram is counted by itself. Texts are worked through in blocks, each of which sends its different
bigrams once, packed by bucket, to the tasks that add them up, and gets their totals back; so a bigram
that all texts share costs no task more than one number a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.words import mix, text_slices, word_hashes

#: Background occurrences from which a word has a place of its own in the vocabulary.
MIN_COUNT = 5
#: Words of a block of texts, and of the corpus for every bucket of bigrams.
BLOCK_WORDS = 1 << 20
BUCKET_WORDS = 1 << 18
BACKOFF = 5.0

#: Bigram keys with their target and background counts (``bucket`` from 0), or a block's own texts (below 0).
PACKED = "bucket long, block long, keys binary, target binary, background binary, doc_ids array<bigint>, sizes binary"
NAMES = [field.split()[0] for field in PACKED.split(", ")]


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the known words, ascending, and each model's word counts, the unknown word's first."""

    words: np.ndarray
    target: np.ndarray
    background: np.ndarray

    def ids(self, words: np.ndarray) -> np.ndarray:
        """Numbers of words given by their hashes, from 1 (0: unknown)."""
        if not len(self.words):
            return np.zeros(len(words), dtype=np.int32)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at + 1, 0).astype(np.int32)


def _word_counts(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [word_hashes(data, offsets)[0].view(np.int64) for _, data, offsets in text_slices(batch.column(0))]
            words, n = np.unique(np.concatenate([*parts, np.empty(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n, pa.int64())], ["word", "n"])

    return texts.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long")


def count_words(target: DataFrame, background: DataFrame) -> Vocabulary:
    """The vocabulary of the background texts with the word counts of both models."""
    none = F.lit(0).cast("long")
    both = (_word_counts(target).select("word", F.col("n").alias("target"), none.alias("background"))
            .unionAll(_word_counts(background).select("word", none.alias("target"), F.col("n").alias("background"))))
    sums = [F.sum("target").alias("target"), F.sum("background").alias("background")]
    found = (both.groupBy("word").agg(*sums).groupBy(F.when(F.col("background") >= MIN_COUNT, F.col("word")).alias("word"))
             .agg(*sums).toArrow().sort_by("word"))
    known = found.filter(found["word"].is_valid())
    unknown = found.filter(found["word"].is_null())
    counts = [np.concatenate([[sum(unknown[c].to_pylist())], known[c].to_numpy()]).astype(np.int64) for c in ("target", "background")]
    return Vocabulary(known["word"].to_numpy(), *counts)


def _bigrams(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that have one before them in their text, and the keys of these bigrams."""
    later = np.ones(len(ids) + 1, dtype=bool)
    later[starts] = False
    at = np.flatnonzero(later[:-1])
    return at, (ids[at - 1].astype(np.int64) << 32) | ids[at]


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different keys in order of their buckets, these buckets, each key's count, and every input's place among them."""
    keys, inverse, n = np.unique(keys, return_inverse=True, return_counts=True)
    bucket = (mix(keys.astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    return keys[order], bucket[order], n[order].astype(np.int32), place[inverse]


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Runs of an array as binary values, all first bytes of a run before its second ones.

    Counts and sorted keys mostly differ in one or two bytes; apart from those, the others compress to little.
    """
    each = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)
    bounds = bounds.tolist()
    return pa.array([each[a:b].T.tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())


def _unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The values of ``_pack`` end to end."""
    size = np.dtype(kind).itemsize
    runs = [np.frombuffer(run, dtype=np.uint8).reshape(size, -1).T for run in column.to_pylist()]
    return np.concatenate([np.empty((0, size), dtype=np.uint8), *runs]).view(kind).ravel()


def _blocks(texts: DataFrame, shared, buckets: int, model: str | None, scored: bool) -> DataFrame:
    """``PACKED`` rows of texts that count for a ``model`` and, if ``scored``, get their bigrams' totals back."""

    def pack(doc_ids: list[pa.Array], ids: np.ndarray, sizes: np.ndarray, block: int) -> Iterator[pa.RecordBatch]:
        keys, bucket, n, _ = _by_bucket(_bigrams(ids, np.cumsum(sizes) - sizes)[1], buckets)
        bounds = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
        rows = len(bounds) - 1
        none = pa.nulls(rows, pa.binary())
        packed = _pack(n, bounds)
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket[bounds[:-1]]), pa.array(np.full(rows, block), mask=np.full(rows, not scored)), _pack(keys, bounds),
             packed if model == "target" else none, packed if model == "background" else none,
             pa.nulls(rows, pa.list_(pa.int64())), none], NAMES)
        if scored:
            docs = pa.concat_arrays(doc_ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1 - block]), pa.array([block]), _pack(ids, np.array([0, len(ids)])), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()),
                 pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs), _pack(sizes, np.array([0, len(sizes)]))], NAMES)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, words = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                hashes, rows = word_hashes(data, offsets)
                held.append((batch.column(0).slice(first, len(rows) - 1), shared.value.ids(hashes.view(np.int64)), np.diff(rows)))
                words += len(hashes)
                if words >= BLOCK_WORDS:
                    docs, ids, sizes = zip(*held, strict=True)
                    yield from pack(docs, np.concatenate(ids), np.concatenate(sizes), block)
                    block, held, words = block + 1, [], 0
        if held:
            docs, ids, sizes = zip(*held, strict=True)
            yield from pack(docs, np.concatenate(ids), np.concatenate(sizes), block)

    doc_id = F.col("doc_id").cast("long") if scored else F.lit(None).cast("long")
    return texts.select(doc_id.alias("doc_id"), F.col("text").cast("string")).mapInArrow(work, PACKED)


def _add_up(rows: pa.Table) -> pa.Table:
    """A bucket's rows that want totals, with those of their keys; a block's own texts pass as they are."""
    if rows["bucket"][0].as_py() < 0:
        return rows
    keys = _unpack(rows["keys"], np.int64)
    sizes = np.array([len(k) // 8 for k in rows["keys"].to_pylist()])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    different, inverse = np.unique(keys, return_inverse=True)
    totals = []
    for model in ("target", "background"):
        n = np.zeros(len(keys), dtype=np.int64)
        n[np.repeat(rows[model].is_valid().to_numpy(), sizes)] = _unpack(rows[model].drop_null(), np.int32)
        totals.append(_pack(np.bincount(inverse, n, len(different)).astype(np.int64)[inverse], bounds))
    none = pa.nulls(len(rows), pa.binary())
    found = pa.Table.from_arrays([rows["bucket"], rows["block"], none, *totals, rows["doc_ids"], none], NAMES)
    return found.filter(found["block"].is_valid())


def score_texts(documents: DataFrame, target: DataFrame, background: DataFrame | None, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, score``, losses as means over the text's words.

    A text without words has null losses and score. Without ``background`` the documents are it.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    buckets = 1 + int(vocabulary.background.sum()) // BUCKET_WORDS

    def score(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("bucket")
        own, rows = rows.slice(0, 1), rows.slice(1)
        ids = _unpack(own["keys"], np.int32)
        sizes = _unpack(own["sizes"], np.int64)
        ends = np.cumsum(sizes)
        at, keys = _bigrams(ids, ends - sizes)
        place = _by_bucket(keys, buckets)[3]
        means = []
        for model in ("target", "background"):
            words = getattr(shared.value, model)
            single = (words[ids] + 1.0) / (words.sum() + len(words))
            loss = -np.log(single)
            loss[at] = -np.log((_unpack(rows[model], np.int64)[place] + BACKOFF * single[at]) / (words[ids[at - 1]] + BACKOFF))
            total = np.concatenate([[0.0], np.cumsum(loss)])
            means.append((total[ends] - total[ends - sizes]) / np.maximum(sizes, 1))
        return pa.Table.from_arrays(
            [own["doc_ids"].combine_chunks().flatten(), pa.array(sizes), *[pa.array(x, mask=sizes == 0) for x in (*means, means[0] - means[1])]],
            ["doc_id", "n_words", "target_loss", "background_loss", "score"])

    packed = _blocks(documents, shared, buckets, None if background is not None else "background", True).unionAll(
        _blocks(target, shared, buckets, "target", False))
    if background is not None:
        packed = packed.unionAll(_blocks(background, shared, buckets, "background", False))
    return packed.groupBy("bucket").applyInArrow(_add_up, PACKED).groupBy("block").applyInArrow(
        score, "doc_id long, n_words long, target_loss double, background_loss double, score double")


def cross_entropy_difference(documents: DataFrame, target: DataFrame, background: DataFrame | None = None) -> DataFrame:
    """Score ``documents`` by models of the ``target`` and ``background`` texts (by default the documents).

    Null texts count as empty. Without target texts, the target model knows word numbers only.
    """
    return score_texts(documents, target, background, count_words(target, documents if background is None else background))
