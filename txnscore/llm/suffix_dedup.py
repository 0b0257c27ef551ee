"""Byte passages that repeat across documents, found by sorting suffixes over the cluster.

Every passage of 50 bytes has a smallest inner gram, the same one wherever the
passage occurs. Successive passages with the same gram form a stretch, about
14 of them on average. Stretches are sorted first: one that also stands in a
smaller document repeats as a whole. What is left are the ends of repeated text and
grams that stand in different surroundings. Only there every single suffix is
dealt to ranges of its leading bytes, between splitters that Spark samples, and
sorted there key by key. Equal ones then follow each other, at most across the
border to the next range.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.textblocks import PIECE_BYTES, rolling_hashes, span_hashes, text_bytes
from txnscore.sources.workspace import shared_path

#: Bytes of a passage, and of the grams that divide a text into stretches.
PASSAGE, GRAM = 50, 24
#: A stretch has fewer passages than 1 << SIZE_BITS, as it lies in one piece of a text.
SIZE_BITS = 24


def _pieces(text: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of bounded size that hold every passage of the text once, with their positions."""
    for at in range(0, len(text) - PASSAGE + 1, PIECE_BYTES):
        yield at, text[at : at + PIECE_BYTES + PASSAGE - 1]


def _smallest_grams(text: np.ndarray) -> np.ndarray:
    """For each passage of the text the smallest hash of a gram inside it."""
    least, width, target = rolling_hashes(text, GRAM), 1, PASSAGE - GRAM + 1
    while width < target:
        step = min(width, target - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = text_bytes(column)
    for low, high in zip(offsets[:-1], offsets[1:], strict=True):
        yield data[low:high]


def _tag(text: np.ndarray) -> int:
    """Added to the positions in a text, to tell apart several texts of one id."""
    return zlib.crc32(text) << 31


def _gathered(parts: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of many small parts in batches of a useful size."""
    held: list[tuple[np.ndarray, ...]] = []
    for part in parts:
        held.append(part)
        if len(held) == 1000 or len(part[0]) > 50_000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held, strict=True)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held, strict=True)], names)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (gram, bytes, doc, pos): where the first passage starts, and hashes of the common gram and of all bytes.

    The low bits of gram have the number of passages. That leaves 40 bits to the hash: grams that
    share them are compared by their bytes like one gram in different surroundings.
    """

    def parts() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), _texts(batch.column(1)), strict=True):
                tag = _tag(text)
                for at, piece in _pieces(text):
                    least = _smallest_grams(piece)
                    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
                    size = np.diff(first, append=len(least))
                    gram = (least[first].view(np.int64) >> SIZE_BITS << SIZE_BITS) + size
                    yield gram, span_hashes(piece, first, first + size + PASSAGE - 1).view(np.int64), np.full(len(first), doc, np.int64), first + at + tag

    return _gathered(parts(), ["gram", "bytes", "doc", "pos"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, pos, size, whole) of sorted stretches that repeat as a whole, or that may do so in part.

    Each batch is judged by itself. The first document of a stretch in a batch
    may be a later one in the table, so where a gram goes on beyond the batch,
    its first stretches always stay for the comparison of single suffixes.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        gram, content, doc = (batch.column(i).to_numpy() for i in range(3))
        gram, size = gram >> SIZE_BITS, gram & ((1 << SIZE_BITS) - 1)
        new_gram = np.concatenate(([True], gram[1:] != gram[:-1]))
        new = new_gram | np.concatenate(([True], content[1:] != content[:-1]))
        whole = doc[np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))] < doc
        group = np.cumsum(new_gram) - 1
        partly = (np.bincount(group, new) > 1)[group] | (group == 0) | (group == group[-1])
        rows = batch.select(["doc", "pos"]).append_column("size", pa.array(size)).append_column("whole", pa.array(whole))
        yield rows.filter(pa.array(whole | partly))


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lead, rest, doc, pos) for the passages of the chosen stretches: the first eight bytes, in text order, and a hash of the passage."""

    def parts() -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc, text, chosen in zip(batch.column(0).to_pylist(), _texts(batch.column(1)), batch.column(2), strict=True):
                tag = _tag(text)
                marks = _covered(len(text), chosen, tag, 0)
                for at, piece in _pieces(text):
                    pos = np.flatnonzero(marks[at : at + len(piece) - PASSAGE + 1])
                    lead = np.zeros(len(pos), np.uint64)
                    for step in range(8):
                        lead = (lead << np.uint64(8)) | piece[pos + step]
                    yield (lead ^ np.uint64(1 << 63)).view(np.int64), span_hashes(piece, pos, pos + PASSAGE).view(np.int64), np.full(len(pos), doc, np.int64), pos + at + tag

    return _gathered(parts(), ["lead", "rest", "doc", "pos"])


def _covered(length: int, stretches: pa.ListScalar, tag: int, more: int) -> np.ndarray:
    """Which positions of a text lie in its stretches (pos, size), each longer by `more`."""
    change = np.zeros(length + 1, np.int32)
    if stretches.is_valid:
        pos, size = (stretches.values.field(i).to_numpy() for i in range(2))
        own = (pos >= tag) & (pos < tag + (1 << 31))
        np.add.at(change, pos[own] - tag, 1)
        np.add.at(change, pos[own] - tag + size[own] + more, -1)
    return np.cumsum(change)[:-1] > 0


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, pos, border) of the suffixes in a range that follow an equal one of a smaller document.

    The range is sorted by key, document and position. A run of equal suffixes may have begun in an
    earlier range, so those of the first run's smallest document come too, with the range's number in
    border. A last row without a document has in border that number, the keys of the
    first and last run, and the smallest document of the last.
    """
    part, opening, last = TaskContext.get().partitionId(), None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        lead, rest, doc = (batch.column(i).to_numpy() for i in range(3))
        new = np.ones(len(lead), bool)
        new[1:] = (lead[1:] != lead[:-1]) | (rest[1:] != rest[:-1])
        first = doc[np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))]
        if last and last[:2] == (lead[0], rest[0]):
            first = np.where(np.cumsum(new) == 1, last[2], first)
        opening = opening or (int(lead[0]), int(rest[0]))
        last = int(lead[-1]), int(rest[-1]), int(first[-1])
        undecided = (lead == opening[0]) & (rest == opening[1]) & (first == doc)
        for chosen, border in ((first < doc, None), (undecided, [part])):
            rows = batch.select(["doc", "pos"]).filter(pa.array(chosen))
            yield rows.append_column("border", pa.array([border] * rows.num_rows, pa.list_(pa.int64())))
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([None], pa.int64()), pa.array([[part, *opening, *last]], pa.list_(pa.int64()))], ["doc", "pos", "border"])


def _across_borders(found: DataFrame) -> DataFrame:
    """(doc, pos) of the repeated suffixes, from what `_repeated` tells of each range."""
    before, carried = [], None  # a run over several ranges keeps the document of its first
    for (border,) in sorted(found.where("doc is null").select("border").collect()):  # one row per range
        part, opening, last, doc = border[0], border[1:3], border[3:5], border[5]
        if carried and carried[0] == opening:
            before.append((part, carried[1]))
            doc = carried[1] if last == opening else doc
        carried = last, doc
    begun = found.sparkSession.createDataFrame(before, "part long, earlier long")
    late = found.where("doc is not null and border is not null").withColumn("part", F.col("border")[0])
    late = late.join(F.broadcast(begun), "part").where("earlier < doc")
    return found.where("border is null").select("doc", "pos").unionAll(late.select("doc", "pos"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, found in zip(_texts(batch.column(1)), batch.column(2), strict=True):
            gone = _covered(len(text), found, _tag(text), PASSAGE - 1)
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((len(text), int(gone.sum()), spans, hashlib.sha256(text[~gone].tobytes()).hexdigest(), text[~gone].tobytes()))
        columns = [pa.array(values, kind) for values, kind in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()), strict=True)] if out else [pa.array([], k) for k in (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder: as compressed columns they take a fraction of a checkpoint's space."""
    path = shared_path(rows.sparkSession, "passages", uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _by_text(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct("pos", "size")).alias(name))


def _repeated_stretches(texts: DataFrame) -> DataFrame:
    """(doc, pos, size, whole) of the stretches that repeat as a whole or may do so in part."""
    order = ["gram", "bytes", "doc", "pos"]
    stretches = texts.mapInArrow(_stretches, "gram long, bytes long, doc long, pos long").repartitionByRange(*order).sortWithinPartitions(*order)
    return _stored(stretches.mapInArrow(_compared, "doc long, pos long, size long, whole boolean"))


def _repeated_suffixes(texts: DataFrame, stretches: DataFrame) -> DataFrame:
    """(doc, pos) of the repeated passages in the stretches, each compared by itself."""
    order = ["lead", "rest", "doc", "pos"]
    chosen = texts.join(_by_text(stretches, "chosen"), "doc_id").select("doc_id", "text", "chosen")
    ranges = chosen.mapInArrow(_suffixes, "lead long, rest long, doc long, pos long").repartitionByRange(*order).sortWithinPartitions(*order)
    return _across_borders(_stored(ranges.mapInArrow(_repeated, "doc long, pos long, border array<long>")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) for every row of docs (doc_id, text).

    A byte goes if it lies in a passage of 50 bytes that also stands in a
    document with a smaller id. Passages are judged on the texts as they come.
    kept has the other bytes, which may begin or end inside a character. Null texts
    are empty. Rows that share an id do not remove each other's passages; rows
    without an id are left whole.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = docs.where("doc_id is not null")
    # Each step keeps only what it stored, so that Spark can drop its shuffle files before the next has made its own.
    compared = _repeated_stretches(texts)
    single = _repeated_suffixes(texts, compared.where("not whole"))
    found = _by_text(compared.where("whole").select("doc", "pos", "size").unionAll(single.withColumn("size", F.lit(1).cast("long"))), "found")
    return docs.join(found, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
