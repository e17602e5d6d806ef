"""Removal of passages that repeat across documents, by runs of sentences.

Texts are marked where sentences begin. Longer sentences get more marks inside: of
any ``WINDOW`` words in a row without a beginning, the one with the smallest hash.
So the marks within a passage follow from its own words, whatever surrounds it.

A run leads from mark to mark and holds a few whole sentences or ``LEAST`` words. Of
a run that occurs more than once, in one document or many, the first occurrence
stays; all others go. Every passage of more than 50 words holds a run, even if no
sentence begins or ends in it: LEAST + 3 * WINDOW - 2 words are enough, and one more
where only one of the copies begins a sentence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.text import ALPHANUMERIC, LOWER, Piece, pieces, powers, span_hashes, with_columns

WINDOW, LEAST = 12, 16

_STOPS = np.isin(np.arange(256), list(b".!?"))
_SPACE = np.isin(np.arange(256), list(b" \t\r\x0b\x0c\n"))


def sentences(piece: Piece, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the sentences with a word, and the number of their first word.
    A sentence ends at a line end, or at white space after a full stop, question or
    exclamation mark."""
    data = piece.data
    after = np.zeros(len(data) + 1, dtype=bool)  # a sentence begins here
    after[1:-1] = _STOPS[data[:-1]] & _SPACE[data[1:]] if len(data) else False
    after[1:] |= data == 10
    after[piece.offsets] = True
    starts = np.flatnonzero(after[:-1])
    ends = np.append(starts[1:], len(data))
    first_word = np.searchsorted(words, np.append(starts, len(data)))
    filled = np.diff(first_word) > 0
    return starts[filled], ends[filled], first_word[:-1][filled]


def runs(piece: Piece, run_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of all runs: from each mark the shortest one onwards and
    the shortest one back. A text too short for a run is one as a whole. The hash is
    that of the lower-cased words."""
    words, word_ends, bounds = piece.words(ALPHANUMERIC)
    count = len(words)
    if not count:
        return words, words, np.zeros(0, np.uint64)
    starts, ends, opening = sentences(piece, words)
    hashes = span_hashes(piece.prefix_hashes(LOWER), words, word_ends)
    marked = np.zeros(count + 1, dtype=bool)
    marked[opening] = marked[count] = True
    if count >= WINDOW:
        ranks = np.where(marked[:-1], np.uint64(0), hashes | np.uint64(1))
        marked[np.arange(count - WINDOW + 1) + np.lib.stride_tricks.sliding_window_view(ranks, WINDOW).argmin(axis=1)] = True
    marks, edges = np.flatnonzero(marked), np.append(opening, count)

    begin = marks[:-1]
    limit = bounds[np.searchsorted(bounds, begin, "right")]  # where the text ends
    stop = np.append(marks, count + 1)[np.searchsorted(marks, begin + LEAST)]
    at = np.searchsorted(begin, opening)
    few = np.append(edges, np.full(run_length, count + 1))[run_length : run_length + len(opening)]
    stop[at] = np.minimum(stop[at], few)
    onward = stop <= limit

    end = marks[1:]
    limit = bounds[np.searchsorted(bounds, end - 1, "right") - 1]  # where the text begins
    start = np.append(marks, -1)[np.searchsorted(marks, end - LEAST, "right") - 1]
    at = np.searchsorted(end, edges[1:])
    few = np.append(np.full(run_length, -1), edges)[1 : len(edges)]
    start[at] = np.maximum(start[at], few)
    start = np.where(np.isin(end, bounds), np.maximum(start, limit), start)
    back = start >= limit

    pairs = np.unique(np.concatenate([begin[onward] * (count + 1) + stop[onward], start[back] * (count + 1) + end[back]]))
    first, last = np.divmod(pairs, count + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(count)[0], dtype=np.uint64)])
    from_byte, to_byte = words.copy(), np.append(words, 0)
    from_byte[opening] = starts
    to_byte[edges[1:]] = ends
    return from_byte[first], to_byte[last], span_hashes(sums, first, last)


def span_keys(docs: DataFrame, run_length: int, id_col: str, text_col: str) -> DataFrame:
    """(key, doc, body, at): each run, the id and hash of its text, and its place there,
    first byte * 2^32 + end."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(2)):
                starts, ends, keys = runs(piece, run_length)
                text = np.searchsorted(piece.offsets, starts, "right") - 1
                begin, row = piece.offsets[text], pa.array(text + piece.first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), batch.column(0).take(row), batch.column(1).take(row),
                     pa.array((starts - begin << 32) + ends - begin)], names=["key", "doc", "body", "at"])

    return docs.select(id_col, F.xxhash64(text_col), text_col).mapInArrow(run, f"key long, doc {id_type}, body long, at long")


def remove_repeats(docs: DataFrame, run_length: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text, and two more columns:
    n_sentences and n_removed (sentences cut in whole or in part).

    The first occurrence of a run is the one in the row of smallest id, earliest in
    the text. Rows that share an id, null ids among them, are told apart by a hash of
    the text; only plain copies of a row count as one document and are treated alike.
    Texts shorter than a run go if they equal an earlier one; empty and null texts come
    back unchanged."""
    kept = docs.drop("n_sentences", "n_removed")
    spans = span_keys(docs, run_length, id_col, text_col)
    place = F.rank().over(Window.partitionBy("key").orderBy("doc", "body", "at"))
    repeats = (spans.withColumn("place", place).where("place > 1")
               .groupBy("doc", "body").agg(F.collect_set("at").alias("__repeats")))
    same = kept[id_col].eqNullSafe(repeats["doc"]) & (F.xxhash64(kept[text_col]) == repeats["body"])
    joined = kept.join(repeats, same, "left").select(*(kept[f"`{c}`"] for c in kept.columns), "__repeats")
    names = kept.columns
    text_at = names.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(text_at)):
                rows = batch.slice(piece.first, len(piece))
                starts, ends, _ = sentences(piece, piece.words(ALPHANUMERIC)[0])
                first = np.searchsorted(starts, piece.offsets)
                texts = rows.column(text_at).to_pylist()
                removed = np.zeros(len(piece), dtype=np.int64)
                for i, found in enumerate(rows.column(len(names)).to_pylist()):
                    if not found:
                        continue
                    begin, end = piece.offsets[i], piece.offsets[i + 1]
                    keep = np.ones(end - begin, dtype=bool)
                    for at in found:
                        keep[at >> 32 : at & 0xFFFFFFFF] = False
                    texts[i] = piece.data[begin:end][keep].tobytes().decode("utf-8", "replace")
                    gone = np.concatenate([[0], np.cumsum(~keep)])
                    own = slice(first[i], first[i + 1])
                    removed[i] = (gone[ends[own] - begin] > gone[starts[own] - begin]).sum()
                columns = rows.columns[: len(names)]
                columns[text_at] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(first), pa.int64()), pa.array(removed)],
                                                 names=[*names, "n_sentences", "n_removed"])

    return joined.mapInArrow(cut, with_columns(kept, {"n_sentences": "long", "n_removed": "long"}))
