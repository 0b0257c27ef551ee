"""Text quality from the labels of the most similar labelled texts.

Texts become counts of character-class pairs and of word habits, then latent
vectors by a singular value decomposition of the labelled sample. Each text is
compared with every labelled vector, block by block, and the labels of the
nearest ones are averaged with their similarities as weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscore.llm.textblocks import NOT_SPACE, hashed_words, slices, text_bytes

#: Labelled texts that are learned from and compared with, at most; half of each label where there are enough.
LABELLED_TEXTS = 4000
DIMENSIONS, NEIGHBOURS = 48, 25
#: A text is taken for good from this score on.
GOOD = 0.7

# Letters and common signs by themselves; capitals, digits and bytes of other characters as one class each.
_CLASS = np.full(256, 63, np.int64)
_CLASS[0x61:0x7B] = np.arange(26)
_CLASS[0x41:0x5B], _CLASS[0x30:0x3A], _CLASS[0x80:] = 26, 27, 28
_CLASS[[ord(c) for c in " \n.,;:!?'\"-#*$%&|<>()[]{}=/\\_@+"]] = np.arange(29, 60)
_HABITS = 3
FEATURES = 64 * 64 + _HABITS


def features(texts: pa.Array) -> np.ndarray:
    """A row per text: log counts of successive character classes, and the shares of words that repeat."""
    data, offsets = text_bytes(texts)
    pairs = _CLASS[data]
    pairs[:-1] = pairs[:-1] * 64 + pairs[1:]
    bounds, words = hashed_words(texts, NOT_SPACE)
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, (low, high) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        own = words[bounds[row] : bounds[row + 1]]
        if not len(own):
            continue
        out[row, :-_HABITS] = np.bincount(pairs[low : max(low, high - 1)], minlength=64 * 64)
        out[row, -_HABITS:] = (own[1:] == own[:-1]).sum(), len(own) - len(np.unique(own)), len(own)
        out[row] *= 1000 / (high - low)
    return np.log1p(out, out=out)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class Neighbours:
    """Latent vectors and labels of the sample, and the way to place other texts among them."""

    def __init__(self, texts: pa.Array, labels: np.ndarray) -> None:
        rows = features(texts)
        self.mean, self.spread = rows.mean(axis=0), rows.std(axis=0) + 0.1
        rows -= self.mean
        rows /= self.spread
        axes = np.random.default_rng(20).normal(size=(FEATURES, DIMENSIONS)).astype(np.float32)
        for _ in range(12):  # subspace iteration: the leading singular vectors, without a full decomposition
            axes, _ = np.linalg.qr(rows.T @ (rows @ axes))
        self.axes = axes
        self.vectors, self.labels = _unit(rows @ axes), labels.astype(np.float32)

    def place(self, rows: np.ndarray) -> np.ndarray:
        return _unit(((rows - self.mean) / self.spread) @ self.axes)

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows = features(texts)
        cosines = self.place(rows) @ self.vectors.T
        nearest = np.argpartition(-cosines, min(NEIGHBOURS, cosines.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6).astype(np.float64) ** 4
        scores = (weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1)
        return np.where(rows.any(axis=1), np.clip(scores, 0, 1), 0.0)


def held_out(doc_id: Column) -> Column:
    """A quarter of the ids, which learning never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def _sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """Texts and labels of a sample that depends on the ids alone."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = [known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_TEXTS // 2) for label in (0, 1)]
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id").select("text", "quality").collect()
    return [row[0] for row in rows], np.array([row[1] for row in rows])


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of docs (doc_id, text).

    score is between 0 and 1, higher where label 1 is likelier; texts without
    words score 0, and so does everything if there are no labels to learn from.
    """
    texts, known = _sample(docs, labels)
    model = docs.sparkSession.sparkContext.broadcast(Neighbours(pa.array(texts, pa.string()), known) if texts else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2):
            for at in range(0, batch.num_rows, 1024):
                block = batch.slice(at, 1024)
                scores = model.value.scores(block.column(2)) if model.value else np.zeros(block.num_rows)
                yield pa.RecordBatch.from_arrays([block.column(0), block.column(1), pa.array(scores, pa.float64()), pa.array((scores >= GOOD).astype(np.int32))], ["doc_id", "held_out", "score", "predicted"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(run, f"doc_id {doc_id}, held_out boolean, score double, predicted int")
