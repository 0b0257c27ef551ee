"""Token alignment against a plain one of whole texts, and the perfect hash."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from txnscore.llm import token_alignment as T

#: Texts made up for the test, with strings of special tokens, odd spaces and scripts without them.
TEXTS = ["The river runs  past\nthe old  stone bridge. ", "", None, " ", "  ", "x", "\n\n x\n y \t z", "a <|endoftext|> b </s><unk> <0x41> c", "naïve café – déjà vu… 😀 👩‍👩‍👧", "木の家で会いましょう" * 30, "it's John's, they'll;\r\n go",
         "tabs\tand spaces 　 here  ", "﻿mark", "ab\x00c \x85  d", "a ▁b", "é ́x", "9" * 400 + " 12 345", "end\n", "same same same same"]


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(texts, a_file, b_file):
    """Encodes each text whole and compares all ends."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    byte = T._byte_level()
    assert decoders.ByteLevel().decode([k for k, v in byte.items() if v < 0x80]) == "".join(chr(v) for v in byte.values() if v < 0x80)
    aligned, counts = [], Counter()
    for text in texts:
        x, y = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        x_bytes = [bytes(byte[c] for c in a.id_to_token(i)) for i in x]
        y_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in y]
        if not text or b"".join(x_bytes) != (" " + text).encode() or b"".join(y_bytes) != (" " + text).encode():
            aligned.append(([], [], []))
            continue
        x_ends, y_ends = np.cumsum([*map(len, x_bytes)]), np.cumsum([*map(len, y_bytes)])
        groups, start = [], 0
        for end in sorted(set(x_ends) & set(y_ends)):
            own = [[i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((x, x_ends), (y, y_ends))]
            groups.append(own)
            counts[own[0][-1], own[1][-1]] += 1
            start = end
        aligned.append((x, y, groups))
    best = {b_id: max(n for (_, other), n in counts.items() if other == b_id) for _, b_id in counts}
    for x, y, groups in aligned:
        linked = [(i[-1], j[-1]) for i, j in groups]
        yield (len(x), len(y), len(groups), len(groups), sum(counts[p] == best[p[1]] for p in linked), sum(counts[p] for p in linked),
               ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups))


def test_alignments_equal_plain_ones(spark, files):
    draw = random.Random(3)
    texts = TEXTS + ["".join(draw.choice([" ", "  ", "\n", "a", "the", "Ünï", "ing", ".", "'s", "7", " ", "中", "\t "]) for _ in range(60)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, pair int").repartition(20)
    got = {row.doc_id: tuple(row)[1:] for row in T.alignments(docs, *files).collect()}
    assert got == dict(enumerate(plain(texts, *files)))
    assert got[14] == (0, 0, 0, 0, 0, 0, "") and got[0][0] > 8


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert T.alignment_report(docs, *files).count() == 0
    row = T.alignment_report(spark.createDataFrame([(1, None)], "doc_id int, text string"), *files).first()
    assert row.groups_sha256 == "" and row.n_links == 0


def test_perfect_hash_is_minimal_and_knows_its_pairs():
    pairs = np.unique(np.random.default_rng(2).integers(0, 1 << 31, 50_000))
    table = T.PairCounts(pairs)
    assert sorted(table.places(pairs)) == list(range(len(pairs)))
    with pytest.raises(KeyError):
        table.places(np.array([1 << 32]))
    with pytest.raises(KeyError):
        T.PairCounts(pairs[:0]).places(pairs[:1])
