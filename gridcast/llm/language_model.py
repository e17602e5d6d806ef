"""Language-model scores of texts by a weighted backoff automaton.

Each known word sequence of up to ``order - 1`` words is a state. Reading a word
follows the arc of the longest sequence known to continue that way; where there is
none, a failure arc leads to the state of the sequence less its first word, at a
price. Arc weights are smoothed relative frequencies:

    p(w | h) = (1 - b(h)) * count(h w) / count(h) + b(h) * p(w | h less its first word)

b(h), the price of failure, is the share of words never seen after h before. It
falls with the count of h as the number of different followers grows: by a power
below one (``GROWTH``), less a ``DISCOUNT``. The root gives each word its frequency
plus one, and one more part for all unknown words.

The counts of a whole corpus fit on no machine, so each block of texts gets the
arcs that its own texts can take, and all its texts are read at once, left to right.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.blocks import in_blocks, pack, ranges, unpack
from gridcast.llm.text import LOWER, VISIBLE, follow, per_text, pieces, span_hashes

GROWTH, DISCOUNT = 0.85, 0.9

#: The key of the mark that ends every text, and the lowest bit, set for single words.
_END, _SINGLE = np.uint64(0x5851F42D4C957F2D), np.uint64(1)


def squeeze(data: bytes) -> bytes:
    """``data`` with rare bytes in more bits than common ones; fast, as only runs of
    one byte are looked for."""
    coder = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return coder.compress(data) + coder.flush()


def pack_counts(counts: np.ndarray) -> bytes:
    return squeeze(counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack_counts(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0]


def sequences(texts: pa.ChunkedArray, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the 1, 2 ... ``order`` tokens ending at each token (zero where the text
    has fewer before it), and where each text begins. The last token is an end mark."""
    tokens, sizes = [], []
    for piece in pieces(texts):
        starts, ends, first = piece.words(VISIBLE)
        tokens.append(np.insert(span_hashes(piece.prefix_hashes(LOWER), starts, ends), first[1:], _END))
        sizes.append(np.diff(first) + 1)
    words = np.concatenate(tokens) if tokens else np.zeros(0, np.uint64)
    first = np.concatenate([[0], *map(np.cumsum, [np.concatenate(sizes)] if sizes else [])]).astype(int)
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    keys = [words | _SINGLE]
    for n in range(1, order):
        longer = np.zeros_like(words)
        longer[1:] = follow(keys[-1][:-1], words[1:]) & ~_SINGLE
        longer[place < n] = 0
        keys.append(longer)
    return keys, first


def score(docs: DataFrame, learned_from: Column, order: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, learned (whether the model's counts include
    it), n_tokens, n_known (tokens that occur in the training texts), train_tokens,
    base_score (log10 probability by single words) and score (by the automaton).

    Null and empty texts consist of the end mark only. Rows for which ``learned_from``
    is null are not learned from. Repeated rows count as often as they occur. With no
    training texts, every token is unknown. Other columns are ignored."""
    named, count = in_blocks(docs.select(
        F.col(id_col).alias("doc"), F.coalesce(learned_from, F.lit(False)).alias("learned"), F.col(text_col).alias("text")))

    def ask(table: pa.Table) -> pa.Table:
        """Each distinct sequence of a block with its count in training texts."""
        keys, first = sequences(table["text"], order)
        learned = np.repeat(table["learned"].to_numpy(), np.diff(first))
        found, where = np.unique(np.concatenate(keys), return_inverse=True)
        times = np.bincount(where, np.tile(learned, order), len(found)).astype("<u4")
        cuts = ranges(found, count)
        parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        return pa.table({
            "shard": pa.array([k for k, _, _ in parts], pa.int32()),
            "block": pa.array([table["__block"][0].as_py()] * len(parts), pa.int32()),
            "keys": pa.array([squeeze(pack(found[a:b])) for _, a, b in parts], pa.binary()),
            "times": pa.array([pack_counts(times[a:b]) for _, a, b in parts], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        """The count of each sequence over all blocks; on the first row also how many
        training tokens, and different ones, this shard has."""
        keys = [unpack(zlib.decompress(x)) for x in table["keys"].to_pylist()]
        found, where = np.unique(np.concatenate(keys), return_inverse=True)
        times = np.concatenate([unpack_counts(x) for x in table["times"].to_pylist()])
        total = np.bincount(where, times, len(found)).astype("<u4")
        words = total[(found & _SINGLE) == 1]
        replies = np.split(total[where], np.cumsum([len(k) for k in keys])[:-1])
        rest = [0] * (len(keys) - 1)
        return pa.table({"block": table["block"], "shard": table["shard"],
                         "times": pa.array([pack_counts(r) for r in replies], pa.binary()),
                         "tokens": pa.array([int(words.sum()), *rest], pa.int64()),
                         "distinct": pa.array([int((words > 0).sum()), *rest], pa.int64())})

    def read(texts: pa.Table, replies: pa.Table) -> pa.Table:
        """Read all texts of a block with the arcs it was sent."""
        keys, first = sequences(texts["text"], order)
        tokens, distinct = replies["all_tokens"][0].as_py(), replies["all_distinct"][0].as_py()
        arcs = np.concatenate([unpack_counts(x) for x in replies.sort_by("shard")["times"].to_pylist()])
        times = arcs[np.unique(np.concatenate(keys), return_inverse=True)[1]].reshape(order, -1).astype(float)
        root = chance = (times[0] + 1) / (tokens + distinct + 1)
        for n in range(1, order):
            state = np.where(keys[n] != 0, np.roll(times[n - 1], 1), 0)  # how often the words before were seen
            seen = np.maximum(state, 1)
            failure = np.where(state > 0, DISCOUNT * seen ** (GROWTH - 1), 1.0)
            chance = (1 - failure) * np.where(state > 0, times[n], 0) / seen + failure * chance
        return pa.table({
            "doc": texts["doc"], "learned": texts["learned"], "n_tokens": pa.array(np.diff(first), pa.int64()),
            "n_known": pa.array(per_text(times[0] > 0, first), pa.int64()), "train_tokens": pa.array([tokens] * len(texts), pa.int64()),
            "base_score": per_text(np.log10(root), first), "score": per_text(np.log10(chance), first)})

    asked = named.groupBy("__block").applyInArrow(ask, "shard int, block int, keys binary, times binary")
    answers = asked.groupBy("shard").applyInArrow(answer, "block int, shard int, times binary, tokens long, distinct long")
    totals = answers.agg(F.sum("tokens").alias("all_tokens"), F.sum("distinct").alias("all_distinct"))
    replies = answers.select("block", "shard", "times").crossJoin(F.broadcast(totals))  # one row
    id_type = docs.schema[id_col].dataType.simpleString()
    return named.groupBy("__block").cogroup(replies.groupBy("block")).applyInArrow(
        read, f"doc {id_type}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    ).withColumnRenamed("doc", id_col)
