"""Documents whose word n-gram sets overlap by a given Jaccard similarity, as connected groups.

The join is a search for T occurrences. A document of n n-grams and a similar
one share at least T = ceil(n * similarity) of them, so the inverted lists of
its T - 1 most frequent n-grams can be skipped: a partner must turn up in one
of the remaining, short lists. Those are merged by a shuffle on the n-gram;
the skipped long lists are then only probed, by looking the n-grams of each
candidate up in the sorted n-grams of its partner. Before their texts are
fetched for that, counts of n-grams by leading hash bits rule out most pairs that
have too little in common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.components import connected_components
from txnscore.llm.textblocks import NOT_SPACE, hashed_words, mix, slices, windows
from txnscore.operators.joins import join_small
from txnscore.sources.workspace import ensure_checkpoint_dir

#: N-grams are counted together by the leading bits of their hash. The counts only
#: order the lists by length, so sharing a counter costs time but no result.
COUNTER_BITS = 19
_PARTS = 64


def ngram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word n-grams (A-Z lower-cased); see `windows` for short texts."""
    bounds, hashes = windows(*hashed_words(texts, NOT_SPACE, lower=True), size)
    return [np.unique(hashes[low:high]) for low, high in zip(bounds[:-1], bounds[1:], strict=True)]


def _counters(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _list_lengths(docs: DataFrame, size: int) -> np.ndarray:
    """How many n-grams of all texts fall to each counter: a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in slices(batches, 0):
            _, hashes = windows(*hashed_words(batch.column(0), NOT_SPACE, lower=True), size)
            total += np.bincount(_counters(hashes), minlength=len(total))
        parts = np.minimum(total, np.iinfo(np.int32).max).astype(np.int32).reshape(_PARTS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array([p.tobytes() for p in parts])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    summed = docs.select("text").mapInArrow(count, schema).repartition(_PARTS, "part").mapInArrow(add, schema)
    parts = dict(tuple(row) for row in summed.collect())
    if not parts:  # a table without partitions
        return np.zeros(1 << COUNTER_BITS, np.int64)
    return np.concatenate([np.frombuffer(parts[part], np.int64) for part in sorted(parts)])


def _sketch(grams: np.ndarray) -> bytes:
    """How many n-grams share each value of their leading hash bits; 255 stands for any larger count.

    There are about as many values as n-grams, but at most 1024, as one long text may be part of very many pairs.
    """
    bits = min(10, max(3, (len(grams) - 1).bit_length() - 1))
    return np.minimum(np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8).tobytes()


def _most_shared(a: bytes, b: bytes) -> int:
    """At least the number of n-grams that two sets have in common, from their sketches."""
    few, many = sorted((np.frombuffer(s, np.uint8).astype(np.int64) for s in (a, b)), key=len)
    few[few == 255] = many[many == 255] = 1 << 40
    return int(np.minimum(few, many.reshape(len(few), -1).sum(axis=1)).sum())


def _similar_enough(shared: int, size_a: int, size_b: int, similarity: Fraction) -> bool:
    return shared > 0 and shared * similarity.denominator >= similarity.numerator * (size_a + size_b - shared)


def _index(docs: DataFrame, size: int, similarity: Fraction) -> DataFrame:
    """Per document: its number of n-grams and those of its short lists, rarest first.

    A document with the same n-grams as an earlier one of its task names that
    one in copy_of and has no lists, so copies in great numbers stay few here.
    """
    lengths = docs.sparkSession.sparkContext.broadcast(_list_lengths(docs, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, int, int], int] = {}
        for batch in slices(batches, 1):
            copies, short, sketches = [], [], []
            ids, sets = batch.column(0).to_pylist(), ngram_sets(batch.column(1), size)
            for doc, grams in zip(ids, sets, strict=True):
                first = seen.setdefault((len(grams), int(grams.sum()), int(mix(grams).sum())), doc) if len(grams) and doc is not None else doc
                own = first == doc and len(grams) and doc is not None
                order = np.argsort(lengths.value[_counters(grams)], kind="stable") if own else []
                keep = len(grams) + 1 + (-len(grams) * similarity.numerator // similarity.denominator)
                copies.append(None if first == doc else first)
                short.append(grams[order[:keep]].view(np.int64) if own else None)
                sketches.append(_sketch(grams) if own else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(copies, pa.int64()), pa.array(short, pa.list_(pa.int64())), pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "copy_of", "short", "sketch"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, copy_of long, short array<long>, sketch binary")


def _possible_pairs(similarity: Fraction) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the pairs (a, b) whose sketches and sizes allow the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(i).to_pylist() for i in range(2, 6)), strict=True)
            keep = [_similar_enough(_most_shared(sketch_a, sketch_b), n_a, n_b, similarity) for n_a, sketch_a, n_b, sketch_b in rows]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _probe(size: int, similarity: Fraction) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(slices(iter([whole]), 2), 3):
                linked = []
                for a, b in zip(ngram_sets(batch.column(2), size), ngram_sets(batch.column(3), size), strict=True):
                    few, many = (a, b) if len(a) < len(b) else (b, a)
                    both = int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum()) if len(few) else 0
                    linked.append(_similar_enough(both, len(a), len(b), similarity))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def similar_groups(docs: DataFrame, size: int = 5, similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of docs (doc_id, text).

    Two documents link when their sets of distinct n-grams of `size` words have
    at least the Jaccard similarity. component_id is the smallest id reachable
    over links. Texts of fewer words have one n-gram, the whole text; null and
    wordless texts have none and link with nothing. Rows that share an id are one
    node; rows without an id link with nothing and have no component.

    Links are looked for in three steps, so that a group of k similar documents
    costs no k * k pairs. Two documents of each list are tested against all
    others in it. Then only documents that are still apart are tested with each
    other, and only if enough n-grams follow the shared one in both for the
    similarity to be possible at all.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    share = similarity / (1 + similarity)  # of both sizes together, which a pair must have in common
    index = _index(docs, size, similarity).checkpoint()
    entries = index.where("short is not null").select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), F.posexplode("short").alias("pos", "gram"))
    # left: n-grams from the shared one on. A pair's smaller member has its first shared n-gram so early that it can lead the list.
    # One shuffle serves both the lists' lengths and the lists; count("doc") keeps the columns of both uses alike.
    entries = entries.select("gram", "doc", "n", (F.col("n") - F.col("pos")).alias("left")).repartition("gram")
    leads = F.col("left") * share.denominator >= 2 * share.numerator * F.col("n")
    shared = entries.groupBy("gram").agg(F.count("doc").alias("length"), F.max(leads).alias("led")).where("length > 1 and led").select("gram")
    members = entries.join(shared, "gram").checkpoint()
    members = members.select("gram", F.struct("doc", "n", "left").alias("e"), leads.alias("leads"))
    ends = members.where("leads").groupBy("gram").agg(F.min("e").alias("low"), F.max("e").alias("high"))

    def possible(a: str, b: str) -> F.Column:
        both = share.numerator * (F.col(f"{a}.n") + F.col(f"{b}.n"))
        return (F.col(f"{a}.doc") != F.col(f"{b}.doc")) & (F.least(f"{a}.left", f"{b}.left") * share.denominator >= both)

    def pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
        return rows.where(possible(a, b)).select(F.least(f"{a}.doc", f"{b}.doc").alias("a"), F.greatest(f"{a}.doc", f"{b}.doc").alias("b"))

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    sketches = index.where("short is not null").select("doc_id", "n_shingles", "sketch")

    def links(candidates: DataFrame) -> DataFrame:
        sketched = candidates.distinct().join(sketches.toDF("a", "n_a", "sketch_a"), "a").join(sketches.toDF("b", "n_b", "sketch_b"), "b")
        candidates = sketched.select("a", "b", "n_a", "sketch_a", "n_b", "sketch_b").mapInArrow(_possible_pairs(similarity), "a long, b long").distinct().checkpoint()
        asked = candidates.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        own = join_small(texts, asked, ["doc_id"], "left_semi").repartition("doc_id")  # only these texts are shuffled, once for both ends
        with_texts = candidates.join(own.toDF("a", "text_a"), "a").join(own.toDF("b", "text_b"), "b")
        return with_texts.select("a", "b", "text_a", "text_b").mapInArrow(_probe(size, similarity), "a long, b long").checkpoint()

    tested = members.join(ends, "gram")
    copies = index.where("copy_of is not null").select(F.col("doc_id").alias("a"), F.col("copy_of").alias("b"))
    found = copies.unionAll(links(pairs(tested, "e", "low").unionAll(pairs(tested, "e", "high"))))
    groups = connected_components(found)
    placed = members.withColumn("node", F.col("e.doc")).join(groups, "node", "left").select("gram", "e", "leads", F.coalesce("component", "node").alias("component"))
    split = placed.groupBy("gram").agg(F.min("component").alias("c1"), F.max("component").alias("c2")).where("c1 < c2").select("gram")
    placed = placed.join(split, "gram")
    apart = placed.where("leads").select("gram", F.col("e").alias("f"), F.col("component").alias("other")).join(placed, "gram").where("component != other")
    # The groups so far are stars already, so that they join to larger ones in few rounds.
    groups = connected_components(groups.unionAll(links(pairs(apart, "e", "f")))).withColumnRenamed("node", "doc_id")
    return index.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of every group of similar ones, with its columns; rows without an id all stay."""
    first = similar_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.where("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionAll(docs.where("doc_id is null"))
