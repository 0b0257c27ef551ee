"""Benchmark passages in training texts, found with suffix arrays of the training side.

Every task sorts the suffixes of its share of the documents and looks up each
suffix of the benchmark by binary search. Only suffixes that begin with words
of the benchmark can match, so only they enter the arrays. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from txnscore.llm.textblocks import ALPHANUMERIC, free_name, hashed_words, slices

#: Successive equal words that count as a leak.
WINDOW = 10
#: Benchmark words searched in one pass; a larger benchmark takes several passes.
BLOCK_WORDS = 1_000_000


class TestSuffixes:
    """The suffixes of benchmark items, cut to their first `window` words, as sortable keys.

    A key holds the rank of each word as four big-endian bytes, so keys sort
    word by word. An item shorter than the window has one key, the whole item.
    """

    def __init__(self, items: list[str], texts: pa.Array, window: int) -> None:
        bounds, words = hashed_words(texts, ALPHANUMERIC, lower=True)
        self.window, self.items = window, np.array(items, object)
        self.vocabulary = np.unique(words)
        ranks = np.searchsorted(self.vocabulary, words)
        lengths = np.diff(bounds)
        counts = np.where(lengths >= window, lengths - window + 1, np.minimum(lengths, 1))
        item = np.repeat(np.arange(len(lengths)), counts)
        start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        size = np.minimum(lengths[item], window)
        keys = suffix_keys(ranks, bounds[item] + start, size, window)
        self.keys, group = np.unique(keys, return_inverse=True)
        self.sizes = np.zeros(len(self.keys), np.int64)
        self.sizes[group] = size
        order = np.argsort(group, kind="stable")  # the (item, start) pairs of each key, one after the other
        self.item, self.start = item[order], start[order]
        self.first = np.searchsorted(group[order], np.arange(len(self.keys) + 1))
        self.shortest = int(size.min()) if len(size) else window
        self.ends = np.array([key.ljust(4 * n, b"\0") + b"\xff" * 4 * (window - n) for key, n in zip(self.keys, self.sizes, strict=True)], f"S{4 * window}")

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(word bounds of the rows, word positions, indices of the keys that occur there, their lengths)."""
        bounds, words = hashed_words(texts, ALPHANUMERIC, lower=True)
        none = np.zeros(0, np.int64)
        if not len(self.keys) or not len(words):
            return bounds, none, none, none
        ranks = np.searchsorted(self.vocabulary, words)
        known = self.vocabulary[np.minimum(ranks, len(self.vocabulary) - 1)] == words
        stops = np.union1d(np.flatnonzero(~known), bounds[1:])  # where a run of known words has to end
        at = np.flatnonzero(known)
        run = stops[np.searchsorted(stops, at, "right")] - at if len(at) else none
        at, run = at[run >= self.shortest], np.minimum(run[run >= self.shortest], self.window)
        suffixes = suffix_keys(ranks, at, run, self.window)
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        low, high = np.searchsorted(suffixes, self.keys, "left"), np.searchsorted(suffixes, self.ends, "right")
        found = np.repeat(np.arange(len(self.keys)), high - low)
        rank = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[found]
        return bounds, at[order[rank]], found, self.sizes[found]


def suffix_keys(ranks: np.ndarray, at: np.ndarray, sizes: np.ndarray, window: int) -> np.ndarray:
    """Keys of the word sequences that start at the given positions and have the given lengths."""
    table = np.zeros((len(at), window), ">u4")
    for step in range(window):
        on = sizes > step
        table[on, step] = ranks[at[on] + step] + 1
    return np.ascontiguousarray(table).view(f"S{4 * window}").ravel()


def _longest(rows: np.ndarray, at: np.ndarray, item: np.ndarray, start: np.ndarray, sizes: np.ndarray, n_rows: int) -> np.ndarray:
    """Words of each row's longest verbatim match: overlapping windows of one item in step join up."""
    order = np.lexsort((at, at - start, item, rows))
    rows, at, shift, item, sizes = rows[order], at[order], (at - start)[order], item[order], sizes[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(rows) != 0) | (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(at) != 1)
    begin = np.flatnonzero(new)
    longest = np.zeros(n_rows, np.int64)
    if len(begin):
        end = np.append(begin[1:], len(at)) - 1
        np.maximum.at(longest, rows[begin], at[end] - at[begin] + sizes[end])
    return longest


def _search(tests, column: int, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes: TestSuffixes = tests.value
        for batch in slices(batches, column):
            bounds, at, key, sizes = suffixes.occurrences(batch.column(column))
            rows = np.searchsorted(bounds, at, "right") - 1
            counts = suffixes.first[key + 1] - suffixes.first[key]
            which = np.repeat(np.arange(len(at)), counts)
            pair = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + suffixes.first[key[which]]
            longest = _longest(rows[which], at[which], suffixes.item[pair], suffixes.start[pair], sizes[which], batch.num_rows)
            hits: list[np.ndarray] = [np.zeros(0, np.int64)] * batch.num_rows
            items: list[list[str]] = [[]] * batch.num_rows
            order, pairs = np.argsort(rows, kind="stable"), np.unique(np.stack((rows[which], suffixes.item[pair])), axis=1)
            for row in np.unique(rows):
                own = order[np.searchsorted(rows[order], row) : np.searchsorted(rows[order], row, "right")]
                words = np.repeat(at[own] - bounds[row], sizes[own])
                offset = np.arange(len(words)) - np.repeat(np.cumsum(sizes[own]) - sizes[own], sizes[own])
                hits[row] = np.unique(words + offset)
                items[row] = list(dict.fromkeys(suffixes.items[pairs[1][pairs[0] == row]]))  # an id may stand in several rows
            found = [pa.array(np.diff(bounds), pa.int64()), pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string())), pa.array(longest)]
            yield pa.RecordBatch.from_arrays([*(c.cast(f.type) for c, f in zip(batch.columns, schema, strict=False)), *found], schema=schema)

    return run


def _blocks(benchmark: DataFrame, most_words: int) -> Iterator[tuple[list[str], list[str]]]:
    """Items (id, text) in groups of bounded size, read one partition at a time."""
    ids, texts, words = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null").toLocalIterator():
        if ids and words + len(row[1]) // 2 + 1 > most_words:
            yield ids, texts
            ids, texts, words = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        words += len(row[1]) // 2 + 1  # a text has at most so many words
    yield ids, texts


def leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, dict[str, str]]:
    """The documents with four more columns, and the names these columns got.

    n_words: words of the text (letters, digits and non-ASCII characters,
    A-Z lower-cased). hits: positions of words inside an occurrence of `window`
    successive words of a benchmark item, or of a whole shorter item. items:
    ids of those items, as strings. longest: words of the longest verbatim match.
    Null or empty texts have no words; null or empty items match nothing; rows
    stay as they are, repeated ones too, and so do all other columns.
    """
    names = {name: free_name(docs, name) for name in ("n_words", "hits", "items", "longest")}
    out, spark = None, docs.sparkSession
    for ids, texts in _blocks(benchmark, block_words):
        tests = spark.sparkContext.broadcast(TestSuffixes(ids, pa.array(texts, pa.string()), window))
        found = T.StructType([T.StructField(n, t) for n, t in zip(names.values(), (T.LongType(), T.ArrayType(T.LongType()), T.ArrayType(T.StringType()), T.LongType()), strict=True)])
        before = docs if out is None else out.withColumnsRenamed({n: f"{n} before" for n in names.values()})
        schema = T.StructType([*before.schema.fields, *found.fields])
        passed = before.mapInArrow(_search(tests, before.columns.index("text"), to_arrow_schema(schema)), schema)
        if out is not None:  # earlier passes are cut off, so that one task holds one block
            _, hits, items, longest = names.values()
            merged = {hits: F.array_union(f"`{hits} before`", f"`{hits}`"), items: F.array_union(f"`{items} before`", f"`{items}`"), longest: F.greatest(f"`{longest} before`", f"`{longest}`")}
            passed = passed.withColumns(merged).select(*[f"`{c}`" for c in docs.columns], *[f"`{c}`" for c in names.values()])
            passed = passed.checkpoint()
        out = passed
    return out, names


def leak_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words that a benchmark passage covers, the items found and the longest match."""
    found, name = leaks(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        F.col(name["n_words"]).alias("n_words"),
        F.size(name["hits"]).cast("long").alias("n_hit"),
        F.size(name["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(name["items"])), 256).alias("items_sha256"),
        (F.size(name["hits"]) > 0).alias("contaminated"),
        F.col(name["longest"]).alias("longest_match"),
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns."""
    found, name = leaks(docs, benchmark)
    return found.where(F.size(f"`{name['hits']}`") == 0).drop(*name.values())
