"""Token counts of texts for a byte-pair tokenizer, without producing token ids.

Merges never cross the borders of pre-tokens, so a text has as many tokens as
its pre-tokens have pieces. Every block of documents is cut into pre-tokens,
the pieces of each distinct one are counted once, and the counts are looked up
for every document's pre-tokens and summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.llm.textblocks import slices

#: How byte-level BPE tokenizers of this family cut text into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text whose distinct pre-tokens are counted together.
BLOCK_BYTES = 1 << 22
#: Distinct pre-tokens encoded at once; their encodings take far more memory than the counts.
ENCODED_AT_ONCE = 20_000


def _cutter(tokenizer):
    """A function from text to its pre-tokens; strings of added tokens are split off first and stay whole."""
    find = regex.compile(PRE_TOKENS).findall
    added = sorted((token.content for token in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    if not added:
        return find
    split = regex.compile(f"({'|'.join(map(regex.escape, added))})").split

    def cut(text: str) -> list[str]:
        if not any(token in text for token in added):
            return find(text)
        parts = split(text)
        return list(chain.from_iterable([part] if at % 2 else find(part) for at, part in enumerate(parts)))

    return cut


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of docs (doc_id, text).

    Counts are those of the tokenizer in tokenizer_file, a JSON file on the
    driver, without tokens for begin and end. Special tokens in a text count as one token,
    as the tokenizer treats them. Null texts are empty and have none.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition.value)
        cut = _cutter(tokenizer)
        for batch in slices(batches, 2, BLOCK_BYTES):
            found = [cut(text) if text else [] for text in batch.column(2).to_pylist()]
            codes, distinct = pd.factorize(np.fromiter(chain.from_iterable(found), object))
            ends = np.cumsum([len(own) for own in found])
            del found
            parts = (list(distinct[at : at + ENCODED_AT_ONCE]) for at in range(0, len(distinct), ENCODED_AT_ONCE))
            pieces = np.fromiter((len(e) for part in parts for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)), np.int64)
            sums = np.concatenate(([0], np.cumsum(pieces[codes]) if len(codes) else []))
            totals = np.diff(sums[np.concatenate(([0], ends))]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(totals), pa.array(totals > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), "text").mapInArrow(run, f"doc_id {doc_id}, n_bytes long, n_tokens long, over_limit boolean")
