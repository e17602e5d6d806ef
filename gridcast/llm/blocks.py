"""Corpus-wide look-ups for texts, without one row per word or byte.

Texts are dealt out in blocks of a few megabytes. A block sends the distinct keys
it needs, packed by key range, to the shard of that range; a shard sees the keys
of all blocks and sends one answer per key back. However common a key is, each
block asks for it once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 12 << 20


def in_blocks(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, int]:
    """``docs`` with the columns __block and __place in front, and the number of
    blocks. Both depend on a row's content alone; sorted by place, a block has the
    same rows in the same order whenever it is read."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    count = 1 + size // BLOCK_BYTES
    place = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(F.pmod(place, F.lit(count)).cast("int").alias("__block"), place.alias("__place"), "*"), count


def pack(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as steps, byte by byte, so that leading zeros lie together
    and compress."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8")[:, 0]
    return np.cumsum(steps, dtype=np.uint64)


def ranges(keys: np.ndarray, count: int) -> np.ndarray:
    """Where each of ``count`` equal ranges of the key space begins in sorted keys."""
    edges = np.array([(k << 64) // count for k in range(1, count)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]]).astype(int)
