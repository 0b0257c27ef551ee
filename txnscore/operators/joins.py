"""Joins against small tables, broadcast only behind a measured size bound."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.sources.workspace import ensure_checkpoint_dir

# Largest small side, in bytes of its rows as JSON text, that is broadcast to every task.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
               max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join ``big`` with a table expected to be small.

    The small side is computed once, checkpointed and measured; it is broadcast only
    when its rows take at most ``max_bytes``. Otherwise Spark shuffles both
    sides and splits skewed partitions, so a small table that grew with the
    data never floods executor memory.
    """
    ensure_checkpoint_dir(small.sparkSession)
    small = small.checkpoint()  # not persist(): a kept plan would hide later changes of the files it reads
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    side = F.broadcast(small) if size <= max_bytes else small.hint("merge")
    return big.join(side, list(on), how)
