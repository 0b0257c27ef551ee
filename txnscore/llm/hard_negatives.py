"""Hard negatives for contrastive training: rows of another label that are nearly as close to an anchor as its positives.

The search is exact and runs in blocks of anchors. Anchors of a block are grouped
into clusters by direction. For each cluster, a task sorts its candidates once by
the most that their inner product with any member can be, given the cluster's width.
Every member then walks that shared list and stops as soon as no later
candidate can enter its results. A block is limited in size, and each pass
goes over all candidates in place, so only the results are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscore.sources.workspace import shared_path

#: Most vector components of all anchors of a block, and of all candidates that a task has to take on.
BLOCK_VALUES, TASK_VALUES = 1 << 22, 1 << 25
#: Anchors per cluster, on average, and rounds of moving the cluster centres.
CLUSTER_SIZE, ROUNDS = 32, 5
#: Candidates of a shared list that are scored at once.
STEP = 512
#: Added to upper bounds of cosines, as these are rounded.
SLACK = 1e-7
NOBODY = np.iinfo(np.int64).max


@dataclass
class Searches:
    """Searches with a common length of results; those of a cluster are neighbours."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray  # scores below or above these are no results
    high: np.ndarray
    cluster: np.ndarray
    centres: np.ndarray
    widths: np.ndarray  # greatest angle between a centre and a member


def _rows(table: pa.RecordBatch | pa.Table, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, labels, vectors) of the rows (vec_id, label, embedding) that are whole; components become floor(scale * x)."""
    ids, labels, lists = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in table.columns)
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # nulls become NaN
    vectors = np.zeros((len(lengths), max(lengths, default=0)))
    row = np.repeat(np.arange(len(lengths)), lengths)
    vectors[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    whole = np.isfinite(vectors).all(axis=1)
    for column in (ids, labels, lists):
        whole &= column.is_valid().to_numpy(zero_copy_only=False)
    return ids.fill_null(0).to_numpy()[whole].astype(np.int64), labels.fill_null(0).to_numpy()[whole], np.floor(vectors[whole] * scale)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return norms, vectors / np.maximum(norms, 1e-300)[:, None]


def _clustered(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Searches:
    """One search per id, without limits; of rows that share an id the first by label and components stays."""
    order = np.lexsort((*vectors.T[::-1], labels, ids))
    order = order[np.unique(ids[order], return_index=True)[1]]
    ids, labels, vectors = ids[order], labels[order], vectors[order]
    _, directions = _directions(vectors)
    centres = directions[::CLUSTER_SIZE].copy() if len(ids) else np.zeros((1, vectors.shape[1]))
    for _ in range(ROUNDS):
        nearest = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        centres = np.where(np.any(sums, axis=1)[:, None], _directions(sums)[1], centres)
    cosines = directions @ centres.T
    nearest = cosines.argmax(axis=1)
    widths = np.zeros(len(centres))
    np.maximum.at(widths, nearest, np.arccos(np.clip(cosines[np.arange(len(ids)), nearest], -1, 1)))
    order = np.argsort(nearest, kind="stable")
    limits = np.full(len(ids), np.inf)
    return Searches(ids[order], labels[order], vectors[order], -limits, limits, nearest[order], centres, widths)


def _keep(best: np.ndarray, who: np.ndarray, search: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    """Enter candidates into the results best (scores) and who (ids); equal ones count once."""
    size, touched = best.shape[1], np.unique(search)
    search = np.concatenate((np.repeat(touched, size), search))
    scores, ids = np.concatenate((best[touched].ravel(), scores)), np.concatenate((who[touched].ravel(), ids))
    order = np.lexsort((ids, -scores, search))
    search, scores, ids = search[order], scores[order], ids[order]
    new = np.ones(len(search), bool)
    new[1:] = (search[1:] != search[:-1]) | (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1])
    search, scores, ids = search[new], scores[new], ids[new]
    rank = np.arange(len(search)) - np.searchsorted(search, search)
    kept = rank < size
    best[touched], who[touched] = -np.inf, NOBODY
    best[search[kept], rank[kept]], who[search[kept], rank[kept]] = scores[kept], ids[kept]


def _walk(of: Searches, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool, best: np.ndarray, who: np.ndarray) -> None:
    """Enter the best of the given candidates into the results of every search."""
    width = max(vectors.shape[1], of.vectors.shape[1])  # shorter vectors end in zeros
    vectors, wanted, centres = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (vectors, of.vectors, of.centres))
    norms, directions = _directions(vectors)
    wanted_norms = np.linalg.norm(wanted, axis=1)
    edges = np.searchsorted(of.cluster, np.arange(len(centres) + 1))
    for cluster in np.unique(of.cluster):
        angles = np.arccos(np.clip(directions @ centres[cluster], -1, 1))
        bounds = norms * (np.cos(np.maximum(angles - of.widths[cluster], 0)) + SLACK)
        shared = np.argsort(-bounds)
        walking = np.arange(edges[cluster], edges[cluster + 1])
        for at in range(0, len(shared), STEP):
            least = np.maximum(best[walking, -1], of.low[walking])
            certain = wanted_norms[walking] * bounds[shared[at]] < least
            walking, least = walking[~certain], least[~certain]
            if not len(walking):
                break
            part = shared[at : at + STEP]
            scores = wanted[walking] @ vectors[part].T
            fits = (scores >= least[:, None]) & (scores <= of.high[walking, None]) & (ids[part] != of.ids[walking, None])
            fits &= (labels[part] == of.labels[walking, None]) == same_label
            search, candidate = np.nonzero(fits)
            if len(search):
                _keep(best, who, walking[search], scores[search, candidate], ids[part[candidate]])


def _best(rows: DataFrame, of: Searches, size: int, same_label: bool, scale: float) -> DataFrame:
    """(search, id, score, rank): the first `size` results of each search among all rows."""
    sent = rows.sparkSession.sparkContext.broadcast(of)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(sent.value.ids), size), -np.inf)
        who = np.full(best.shape, NOBODY)
        for batch in batches:
            _walk(sent.value, *_rows(batch, scale), same_label, best, who)
        search, rank = np.nonzero(best > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(search), pa.array(who[search, rank]), pa.array(best[search, rank].astype(np.int64))], ["search", "id", "score"])

    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(run, "search long, id long, score long").distinct()
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: float = 256.0) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor among rows (vec_id, label, embedding).

    A score is the inner product with the anchor after each component x became floor(scale * x),
    exact below 2**53. Higher scores come first, ties by smaller id. An anchor's positives are its first other
    rows of the same label. The negatives of each are the first rows of another label with low to
    high percent of the positive's score.

    Rows without an id, label or vector, or with a null or non-finite component, take
    no part. Equal rows count once, shorter vectors end in zeros, and of anchors that share an
    id one takes part. Without anchors or partners there are no results.
    """
    spark = rows.sparkSession
    rows = rows.select("vec_id", "label", "embedding", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    n_anchors, n_rows, width = rows.agg(F.count_if("is_anchor"), F.count("*"), F.max(F.size("embedding"))).first()
    width = max(width or 1, 1)
    blocks = max(1, -(-n_anchors * width // BLOCK_VALUES))
    candidates = rows.drop("is_anchor").coalesce(max(spark.sparkContext.defaultParallelism, n_rows * width // TASK_VALUES))
    folder = shared_path(spark, "hard_negatives", uuid.uuid4().hex)
    for block in range(blocks):
        chosen = rows.where("is_anchor").drop("is_anchor").where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        anchors = _clustered(*_rows(chosen.toArrow(), scale))
        pairs = np.array(_best(candidates, anchors, positives, True, scale).select("search", "id", "score").collect(), np.int64).reshape(-1, 3)
        search, positive, score = pairs[np.lexsort((pairs[:, 1], -pairs[:, 2], pairs[:, 0]))].T
        limits = {"low": np.ceil(score * low / 100), "high": np.floor(score * high / 100)}
        found = _best(candidates, replace(anchors, ids=anchors.ids[search], labels=anchors.labels[search], vectors=anchors.vectors[search], cluster=anchors.cluster[search], **limits), negatives, False, scale)
        named = spark.createDataFrame(pa.table({"search": np.arange(len(search)), "anchor_id": anchors.ids[search], "positive_id": positive, "positive_score": score}))
        result = found.join(F.broadcast(named), "search")
        result.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{folder}/block={block}")
    return spark.read.parquet(folder).drop("block")
