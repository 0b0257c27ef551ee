"""How the tokens of two tokenizers line up in a corpus, for moving a model from one vocabulary to the other.

In every text the byte offsets at which tokens of both end cut it into groups. The last
tokens of a group are linked. How often the corpus links two ids is counted
with a minimal perfect hash of all distinct pairs: each task adds its links to a dense
vector of counts, the vectors are summed as a tree, and a second pass over the
texts aligns them again and looks the counts up.

Linked tokens end together, so one's bytes end with the other's. A vocabulary thus
has few pairs, however large the corpus: at most twice the bytes of both
vocabularies (about a million for common ones). That bounds the hash, the vectors and what is broadcast.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.textblocks import mix, slices
from txnscore.llm.token_counts import PRE_TOKENS
from txnscore.sources.workspace import shared_path

#: Bytes of text aligned at once, and rows of pair counts that a task holds before it adds them up.
BLOCK_BYTES, HELD_COUNTS = 1 << 20, 1 << 22
#: Vectors of counts that one task of the tree adds up.
FAN_IN = 16
SPACE = "▁"  # how pieces write a space
NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


def _byte_level() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves, the others follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + at): byte for at, byte in enumerate(others)}


class PairCounts:
    """Counts of pairs of ids by a minimal perfect hash.

    On each level, pairs that are alone in their slot take it, and the others go to the
    next. A pair's place is the number of taken slots before its own. The pair
    stored there tells whether the one looked up is known at all.
    """

    def __init__(self, pairs: np.ndarray):
        self.levels, left = [], pairs
        while len(left):
            slots = self._slots(left, len(self.levels), 2 * len(left))
            taken = np.bincount(slots, minlength=2 * len(left)) == 1
            self.levels.append(taken)
            left = left[~taken[slots]]
        self.before = [np.cumsum(taken, dtype=np.int32) - taken for taken in self.levels]
        self.starts = np.cumsum([0, *(taken.sum() for taken in self.levels)])
        self.pairs = np.zeros(len(pairs), np.int64)
        self.pairs[self._places(pairs)] = pairs
        self.counts = np.zeros(len(pairs), np.int64)

    @staticmethod
    def _slots(pairs: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(pairs.astype(np.uint64) + np.uint64((level + 1) << 40)) % np.uint64(size)).astype(np.int64)

    def _places(self, pairs: np.ndarray) -> np.ndarray:
        places, left = np.zeros(len(pairs), np.int64), np.arange(len(pairs))
        for level, taken in enumerate(self.levels):
            slots = self._slots(pairs[left], level, len(taken))
            here = taken[slots]
            places[left[here]] = self.starts[level] + self.before[level][slots[here]]
            left = left[~here]
        return places

    def places(self, pairs: np.ndarray) -> np.ndarray:
        """Where the counts of the pairs stand; raises KeyError for a pair that was not hashed."""
        places = self._places(pairs)
        if len(pairs) and (not len(self.pairs) or (self.pairs[places] != pairs).any()):
            raise KeyError("a pair that the first pass did not see")
        return places


@dataclass
class Aligned:
    """Tokens of several texts in a row; a_bounds[i]:a_bounds[i + 1] are those of text i, and so on."""

    a: np.ndarray
    b: np.ndarray
    a_last: np.ndarray  # where the last tokens of the groups stand
    b_last: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    bounds: np.ndarray  # of the texts' groups


class Aligner:
    """Both tokenizers and the bytes of their tokens.

    The byte-level one runs as ranked byte pairs, which needs ids in the order of the merges
    and the usual rule for pre-tokens. Other definitions raise ValueError.
    """

    def __init__(self, a_definition: str, b_model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        definition = json.loads(a_definition)
        vocabulary, rule = definition["model"]["vocab"], definition["pre_tokenizer"] or {}
        merged = [vocabulary["".join(merge.split(" ") if isinstance(merge, str) else merge)] for merge in definition["model"]["merges"]]
        if merged != sorted(merged) or definition["normalizer"] or (rule.get("type"), rule.get("add_prefix_space"), rule.get("use_regex", True)) != ("ByteLevel", False, True):
            raise ValueError("not a byte-level BPE tokenizer with ids in merge order")
        byte = _byte_level()
        ranks = {bytes(byte[c] for c in token): at for token, at in vocabulary.items()}
        self.a = tiktoken.Encoding("a", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        self.b = SentencePieceProcessor(model_proto=b_model)
        pieces = enumerate(self.b.id_to_piece(list(range(self.b.get_piece_size()))))
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(at) else piece.replace(SPACE, " ").encode() for at, piece in pieces]
        self.b_sizes = np.array(list(map(len, self.b_bytes)))

    def align(self, texts: list[str | None]) -> Aligned:
        """Texts that the pieces don't spell byte for byte have no tokens."""
        b_all = self.b.encode([text or "" for text in texts], num_threads=1)
        b_all = [b if b and b"".join(map(self.b_bytes.__getitem__, b)) == (" " + text).encode() else [] for text, b in zip(texts, b_all, strict=True)]
        a_all = [self.a.encode_ordinary(" " + text) if b else [] for text, b in zip(texts, b_all, strict=True)]
        a, b = (np.fromiter(chain.from_iterable(tokens), np.int64) for tokens in (a_all, b_all))
        a_bounds, b_bounds = (np.cumsum([0, *map(len, tokens)]) for tokens in (a_all, b_all))
        ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        _, a_last, b_last = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        return Aligned(a, b, a_last, b_last, a_bounds, b_bounds, np.searchsorted(a_last, a_bounds))

    def links(self, of: Aligned) -> np.ndarray:
        """A number for each link's pair of ids."""
        return of.a[of.a_last] * len(self.b_bytes) + of.b[of.b_last]

    def written(self) -> list[str]:
        """How each token is written inside and at the end of its part of a group, for `_spelled`."""
        return [f"{at}{end}" for count, ends in ((len(self.a_sizes), ",|"), (len(self.b_bytes), ",;")) for at in range(count) for end in ends]


def _spelled(of: Aligned, a_count: int, written: list[str]) -> list[str]:
    """The groups of each text as `a1,a2|b1;a3|b2,b3`."""
    a_code, b_code = 2 * of.a, 2 * (of.b + a_count)
    a_code[of.a_last] += 1
    b_code[of.b_last] += 1
    a_sizes, b_sizes = np.diff(of.a_last, prepend=-1), np.diff(of.b_last, prepend=-1)
    codes = np.empty(len(of.a) + len(of.b), np.int64)
    codes[np.arange(len(of.a)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)] = a_code
    codes[np.arange(len(of.b)) + np.repeat(np.cumsum(a_sizes), b_sizes)] = b_code
    bounds = of.a_bounds + of.b_bounds
    return ["".join(map(written.__getitem__, codes[first:end].tolist()))[:-1] for first, end in zip(bounds[:-1], bounds[1:], strict=True)]


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, with the sum of its counts."""
    pairs, counts = map(np.concatenate, zip(*parts, strict=True))
    sums = pd.Series(counts).groupby(pairs).sum()
    return sums.index.to_numpy(np.int64), sums.to_numpy(np.int64)


def _tree_sum(vectors: DataFrame, parts: int) -> np.ndarray | int:
    """The sum of the vectors (part, counts), added in groups of FAN_IN until one is left; 0 without any."""
    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(counts, np.int64) for counts in group["counts"])
        return pd.DataFrame({"part": group["part"][:1] // FAN_IN, "counts": [total.tobytes()]})

    while parts > 1:
        vectors = vectors.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(add, "part long, counts binary")
        parts = -(-parts // FAN_IN)
    return sum(np.frombuffer(row.counts, np.int64) for row in vectors.collect())


def alignments(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for every row of docs (doc_id, text).

    a_file is a byte-level BPE definition and b_file a sentencepiece model, both on the
    driver. Tokens are those of a space and the text, without special ones, whose strings in a text are
    ordinary text. groups reads `a1,a2|b1;a3|b2,b3`. A link's count is how often the
    corpus links its two ids: count_sum adds them up, and n_best is how many links have the highest count of their b id.

    Null and empty texts, and those that the tokens of either don't spell byte for byte, have
    no tokens: zeros and empty groups. Repeated rows count each.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((Path(a_file).read_text(encoding="utf-8"), Path(b_file).read_bytes()))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, held = Aligner(*files.value), []
        for batch in slices(batches, 1, BLOCK_BYTES):
            held.append(np.unique(aligner.links(aligner.align(batch.column(1).to_pylist())), return_counts=True))
            if sum(len(pairs) for pairs, _ in held) > HELD_COUNTS:
                held = [_summed(held)]
        if held:
            yield pa.RecordBatch.from_arrays([*map(pa.array, _summed(held))], ["pair", "n"])

    folder = shared_path(spark, "token_alignment", uuid.uuid4().hex)
    docs.mapInArrow(count, "pair long, n long").write.parquet(folder)
    seen = spark.read.parquet(folder)
    table = PairCounts(seen.select("pair").distinct().toArrow()["pair"].to_numpy())
    hashed = spark.sparkContext.broadcast(table)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(hashed.value.pairs), np.int64)
        for batch in batches:
            np.add.at(counts, hashed.value.places(batch.column(0).to_numpy()), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([counts.tobytes()])], ["part", "counts"])

    table.counts += _tree_sum(seen.mapInArrow(dense, "part long, counts binary"), seen.rdd.getNumPartitions())
    counted = spark.sparkContext.broadcast(table)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, table = Aligner(*files.value), counted.value
        written, size_b = aligner.written(), len(aligner.b_bytes)
        highest = np.zeros(size_b, np.int64)
        np.maximum.at(highest, table.pairs % size_b, table.counts)
        for batch in slices(batches, 1, BLOCK_BYTES):
            found = aligner.align(batch.column(1).to_pylist())
            links = aligner.links(found)
            counts = table.counts[table.places(links)]
            sums = [np.diff(np.concatenate(([0], np.cumsum(each, dtype=np.int64)))[found.bounds]) for each in (counts == highest[links % size_b], counts)]
            n_links = np.diff(found.bounds)
            numbers = np.diff(found.a_bounds), np.diff(found.b_bounds), n_links, n_links, *sums
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, numbers), pa.array(_spelled(found, len(aligner.a_sizes), written), pa.string())], NAMES)

    return docs.mapInArrow(look_up, f"doc_id {doc_id}, {', '.join(f'{name} long' for name in NAMES[1:-1])}, groups string")



def alignment_report(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """The alignments with a digest in place of the groups, empty where a text has no tokens."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignments(docs, a_file, b_file).withColumn("groups_sha256", digest).drop("groups")
