"""Quality classifier: naive Bayes support vectors over character n-grams.

A text's features are the indicators of its character trigrams (UTF-8 bytes, case kept) and of the
patterns that two neighbouring words form, hashed into ``BUCKETS`` slots. Every indicator is scaled by the
log ratio of its counts in good and bad texts, and a linear hinge-loss model is fitted to the scaled
features by dual coordinate descent. A logistic curve turns its margin into a score between 0 and 1.

The model is fitted on at most ``MAX_ROWS`` labelled texts, chosen by a hash of their id; scoring is one
pass over whole texts with a table of weights of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.words import mix, text_slices, word_hashes

BUCKETS = 1 << 16
MAX_ROWS = 6000
THRESHOLD = 0.3
SMOOTHING = 1.0
COST = 1.0
EPOCHS = 20

_TRIGRAM = (mix(np.arange(3, dtype=np.uint64) + np.uint64(77)) | np.uint64(1)).astype(np.uint32)


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct feature slots of every text, ascending; an empty text has the first slot alone."""
    seen = np.zeros(BUCKETS, dtype=bool)
    for _, data, offsets in text_slices(column):
        wide = data.astype(np.uint32)
        grams = np.zeros(len(data), dtype=np.uint32)
        if len(data) > 2:
            grams[:-2] = wide[:-2] * _TRIGRAM[0] + wide[1:-1] * _TRIGRAM[1] + wide[2:] * _TRIGRAM[2]
        grams = (grams >> np.uint32(16)).astype(np.uint16)
        words, rows = word_hashes(data, offsets)
        same = np.zeros(len(words), dtype=bool)
        same[1:] = words[1:] == words[:-1]
        ends = offsets.tolist()
        for k, (begin, end) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
            seen[:] = False
            seen[0] = True
            seen[grams[begin : max(begin, end - 2)]] = True
            first, last = int(rows[k]), int(rows[k + 1])
            repeats = int(np.count_nonzero(same[first + 1 : last]))
            seen[1] = 10 * repeats > last - first > 0
            yield np.flatnonzero(seen)


@dataclass(frozen=True)
class QualityModel:
    """Weight of every feature slot, and the logistic curve over the margin."""

    weights: np.ndarray
    slope: float
    shift: float

    def score(self, features: np.ndarray) -> float:
        margin = self.weights[features].sum() / np.sqrt(len(features))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30))))


def fit_model(features: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fit on feature slots and labels 0 or 1; without both labels, every score is the share of ones."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    if labels.min(initial=1) == labels.max(initial=0) or not len(labels):
        return QualityModel(np.zeros(BUCKETS), 0.0, float(np.log(share / (1 - share))))
    fold = np.arange(len(labels)) % 5 == 0
    counts = np.full((2, BUCKETS), SMOOTHING)
    for slots, label in zip(features, labels.tolist(), strict=True):
        counts[label, slots] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    rows = [k for k in range(len(labels)) if not fold[k]]
    weights = _descend(features, np.where(labels == 1, 1.0, -1.0), ratio, rows)
    margins = np.array([weights[f].sum() / np.sqrt(len(f)) for f in features])
    return QualityModel(weights, *_logistic(margins[fold], labels[fold].astype(float)))


def _descend(features: list[np.ndarray], signs: np.ndarray, ratio: np.ndarray, rows: list[int]) -> np.ndarray:
    """Dual coordinate descent for the hinge loss; returns weights for plain indicators.

    Texts are scaled by the root of their feature count; both labels weigh the same in total.
    """
    scaled = [ratio[f] / np.sqrt(len(f)) for f in features]
    norm = np.array([max(1e-12, float(s @ s)) for s in scaled])
    positive = np.mean(signs[rows] > 0)
    bound = np.where(signs > 0, COST * 0.5 / positive, COST * 0.5 / (1 - positive))
    dual, weights = np.zeros(len(signs)), np.zeros(BUCKETS)
    shuffle = np.random.default_rng(1)
    for _ in range(EPOCHS):
        moved = 0.0
        for k in shuffle.permutation(rows).tolist():
            slots = features[k]
            gradient = signs[k] * float(weights[slots] @ scaled[k]) - 1
            new = min(max(dual[k] - gradient / norm[k], 0.0), bound[k])
            if new != dual[k]:
                weights[slots] += (new - dual[k]) * signs[k] * scaled[k]
                moved = max(moved, abs(new - dual[k]))
                dual[k] = new
        if moved < 1e-4:
            break
    return weights * ratio


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through (margin, label), by damped Newton steps."""
    positive = labels.sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
    scale = float(np.abs(margins).mean()) or 1.0
    x = np.stack([margins / scale, np.ones(len(margins))], axis=1)
    curve = np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * curve)
        curve -= np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-8:
            break
    return max(0.0, float(curve[0])) / scale, float(curve[1])


def train(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> QualityModel:
    """Fit on the texts of ``labels`` (``doc_id, quality``); rows with a null or other label are left out."""
    order = F.xxhash64("label_id", F.lit(5))
    chosen = (labels.where("quality in (0, 1) and doc_id is not null")
              .groupBy(F.col("doc_id").alias("label_id")).agg(F.max("quality").alias("label")).orderBy(order, "label_id").limit(max_rows))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [f.astype(np.uint16).tobytes() for f in text_features(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(slots, pa.binary())], ["doc_id", "label", "slots"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = (texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("label_id"))  # at most max_rows rows
            .select("doc_id", F.col("label").cast("int"), "text").mapInArrow(extract, "doc_id long, label int, slots binary").toPandas())
    rows = rows.sort_values(["doc_id", "slots"])
    return fit_model([np.frombuffer(s, dtype=np.uint16).astype(np.int64) for s in rows["slots"]], rows["label"].to_numpy(dtype=np.int64))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score, predicted`` for every whole text; a null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([shared.value.score(f) for f in text_features(batch.column(1))], dtype=np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double, predicted int")
