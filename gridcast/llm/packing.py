"""Packing of documents into training sequences of a fixed number of tokens.

Which sequences to build depends only on how many documents there are of each
length, at most one number per token of a sequence. Patterns of two or three
lengths that fill a sequence exactly are fitted to that histogram by non-negative
least squares, which says how often to repeat each. What rounding leaves over is
packed by best fit, again by length and count. The resulting plan is small whatever
the size of the corpus; documents find their place in it by their rank among those
of equal length.
"""

from __future__ import annotations

import bisect
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.windows import library_encoding, safe_cuts, windows
from gridcast.session import materialize

#: One entry of a plan: the lengths in a sequence, longest first, and how many
#: sequences are filled like that.
Pattern = tuple[tuple[int, ...], int]

#: Rounds of the least-squares fit. What it leaves unfitted goes to best fit.
FIT_ROUNDS = 100
#: Rows of three numbers that are sent to every executor.
BROADCAST_ROWS = 1_000_000
#: Shares of the fitted repeats that a plan may keep.
SHARES = (1.0, 0.95, 0.9, 0.8, 0.5, 0.0)


@cache
def exact_patterns(size: int) -> tuple[np.ndarray, np.ndarray]:
    """All ways to fill ``size`` with two or three lengths, one row each (a row of
    two holds a 0), and the sum of squares of each as a column of counts."""
    a, b = np.triu_indices(size)
    c = size - a - b
    keep = (c >= b) & (b > 0)
    rows = np.stack([a[keep], b[keep], c[keep]], axis=1)
    same = [(rows[:, i] == rows[:, j]).astype(int) for i, j in ((0, 1), (0, 2), (1, 2))]
    return rows, (rows > 0).sum(axis=1) + 2 * sum(same)


def fit_repeats(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeats of each exact pattern, none negative, with the least squared distance
    between the documents they hold and ``counts`` (by length, up to a whole
    sequence). Each round moves the best patterns that share no length."""
    rows, squares = exact_patterns(len(counts) - 1)
    repeats, left = np.zeros(len(rows)), counts.astype(float)
    left[0] = left[-1] = 0
    for _ in range(FIT_ROUNDS):
        step = np.maximum(left[rows].sum(axis=1) / squares, -repeats)
        gain = np.abs(step) * np.sqrt(squares)
        best = np.argpartition(gain, -min(4000, len(gain)))[-4000:]
        best = best[np.argsort(-gain[best], kind="stable")]
        taken, moved = np.zeros(len(counts), dtype=bool), False
        for k in best[np.abs(step[best]) >= 0.5].tolist():
            lengths = [x for x in rows[k].tolist() if x]
            if not taken[lengths].any():
                taken[lengths] = moved = True
                repeats[k] += step[k]
                np.subtract.at(left, lengths, step[k])
        if not moved:
            break
    return rows, repeats


def best_fit(left: np.ndarray) -> Iterator[Pattern]:
    """Sequences for all that is ``left`` (documents by length): each begins with the
    longest and takes the longest that still fits, as often as the counts allow."""
    size, left = len(left) - 1, left.tolist()
    lengths = [i for i, n in enumerate(left) if n]
    while lengths:
        used: dict[int, int] = {}
        space, at = size, len(lengths)
        while at := min(at, bisect.bisect_right(lengths, space)):
            length = lengths[at - 1]
            fits = min(space // length, left[length])
            used[length] = fits
            space -= fits * length
            at -= 1
        times = min(left[length] // n for length, n in used.items())
        yield tuple(length for length, n in used.items() for _ in range(n)), times
        for length, n in used.items():
            left[length] -= n * times
            if not left[length]:
                del lengths[bisect.bisect_left(lengths, length)]


def plan(counts: np.ndarray) -> list[Pattern]:
    """Sequences that hold ``counts[i]`` documents of length i for every i; the last
    entry counts those that fill a sequence alone. Exact patterns can use up the
    short documents that long ones left by rounding need, so smaller shares of the
    fitted repeats are tried as well and the plan of fewest sequences is taken."""
    size = len(counts) - 1
    alone = [((size,), int(counts[size]))] if counts[size] else []
    counts = np.append(counts[:size], 0).astype(np.int64)
    rows, repeats = fit_repeats(counts)
    chosen = np.argsort(-repeats, kind="stable")[: int((repeats >= 1).sum())].tolist()
    best, fewest, ideal = [], None, -(-int(counts @ np.arange(size + 1)) // size)
    for share in SHARES:
        left, found = counts.copy(), []
        for k in chosen:
            lengths, each = np.unique(rows[k][rows[k] > 0], return_counts=True)
            times = min(int(repeats[k] * share), int((left[lengths] // each).min()))
            if times:
                left[lengths] -= each * times
                found.append((tuple(sorted((x for x in rows[k].tolist() if x), reverse=True)), times))
        found += best_fit(left)
        sequences = sum(times for _, times in found)
        if fewest is None or sequences < fewest:
            best, fewest = found, sequences
        if fewest == ideal:
            break
    return alone + best


def places(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int]]:
    """The plan by length: documents of ``length`` ranked from ``first`` up to
    before ``stop`` go to sequences from ``sequence`` on, at ``offset``."""
    found, ranks, sequence = [], {}, 0
    for lengths, times in patterns:
        offset = 0
        for length in lengths:
            first = ranks.get(length, 0)
            ranks[length] = first + times
            found.append((length, first, first + times, sequence, offset))
            offset += length
        sequence += times
    return found


def token_pieces(docs: DataFrame, ranks_file: str, size: int, end_id: int, special: dict[str, int],
                 id_col: str, text_col: str) -> DataFrame:
    """The token ids of every text and ``end_id``, in pieces of at most ``size``. Each
    piece also tells the task that made it and its number among that task's
    pieces of equal length."""
    docs.sparkSession.sparkContext.addFile(ranks_file)
    name = os.path.basename(ranks_file)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = library_encoding(SparkFiles.get(name), frozenset(special.items()))
        part, made = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64).tolist()
        end = np.array([end_id], np.uint32)

        def rows(ids: pa.Array, first: int, texts: list[list[np.ndarray]]) -> pa.RecordBatch:
            out: list[tuple] = []
            for row, parts in enumerate(texts, first):
                tokens = np.concatenate([*parts, end]).astype("<u4", copy=False)
                start, stop = 0, len(tokens) % size or size
                for number in range(-(-len(tokens) // size)):
                    out.append((row, number, start, stop - start, made[stop - start], tokens[start:stop].tobytes()))
                    made[stop - start] += 1
                    start, stop = stop, stop + size
            row, number, start, length, place, data = zip(*out)
            return pa.RecordBatch.from_arrays(
                [ids.take(pa.array(row)), pa.array(number, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array([part] * len(out), pa.int32()), pa.array(place, pa.int64()), pa.array(data, pa.binary())],
                names=[id_col, "piece", "start", "length", "part", "place", "token_ids"])

        for batch in batches:
            first, waiting = 0, []
            for piece in windows(batch.column(1), safe_cuts):
                found = [[encoding.encode_to_numpy(t.decode("utf-8", "replace"), allowed_special="all")] for t in piece.texts()]
                if waiting and piece.first == first:  # the same long text goes on
                    waiting[0] += found[0]
                    continue
                if waiting:
                    yield rows(batch.column(0), first, waiting)
                first, waiting = piece.first, found
            if waiting:
                yield rows(batch.column(0), first, waiting)

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, piece int, start long, length long, part int, place long, token_ids binary")


def pack(docs: DataFrame, ranks_file: str, size: int = 1024, end_id: int = 2, special: dict[str, int] | None = None,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where every piece of every document goes: id, piece (from 0), start (ids of the
    document before it), length, token_ids (little-endian unsigned 32-bit),
    sequence_id, and offset in that sequence. Pieces of a sequence follow each other
    without gaps and have at most ``size`` tokens together.

    A document is the tokens of its text, then ``end_id``; only one of more than
    ``size`` tokens is cut, and then its first piece may be shorter than the others.
    The strings in ``special`` count as those tokens. A null or empty text is
    ``end_id`` alone. Repeated rows and null ids are packed row by row, other columns
    are ignored, and an empty table gives an empty result.

    The driver receives the number of pieces per length and sends back the plan, both
    bounded by ``size``."""
    made = materialize(token_pieces(docs, ranks_file, size, end_id, special or {}, id_col, text_col), "token-pieces")
    per_part = made.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for row in made.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    table = made.sparkSession.createDataFrame(
        places(plan(counts)), "length long, first long, stop long, sequence long, offset long")
    # Ranks among all pieces of a length: those of earlier tasks come first.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    if per_part.count() <= BROADCAST_ROWS:  # one row per task and length; more are joined by a shuffle
        bases = F.broadcast(bases)
    ranked = made.join(bases, ["part", "length"]).withColumn("rank", F.col("base") + F.col("place"))
    return (ranked.join(F.broadcast(table), "length")
            .where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("stop")))
            .select(id_col, "piece", "start", "length", "token_ids",
                    (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"))
