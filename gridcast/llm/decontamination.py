"""Benchmark decontamination with a generalised suffix automaton.

The normalised words of all test items form one automaton. Training texts are
streamed through it; after each word its state tells the longest run of words,
ending there, that occurs in any item. Runs of ``window`` words or more, and whole
items that are shorter, are contamination.

The items are read in blocks of bounded size, one automaton each, and every block
is held against all texts. So what is broadcast never exceeds ``BLOCK_WORDS``
words, however many items there are (a single longer item makes its own block).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import ALPHANUMERIC, LOWER, Piece, follow, per_text, pieces, span_hashes, with_columns

BLOCK_WORDS = 200_000
FILTER_BITS = 22


class SuffixAutomaton:
    """All runs of words of several items. Words are 64-bit hashes."""

    def __init__(self, items: list[tuple[object, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(key, words) for key, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.shortest = min((min(window, len(words)) for _, words in items), default=window)
        self.found: list[dict[int, set]] = [{} for _ in self.next]
        for key, words in items:
            size, state, matched = min(window, len(words)), 0, 0
            for word in words:
                state, matched = self.step(state, matched, word)
                if matched >= size:
                    self.found[self._holder(state, size)].setdefault(size, set()).add(key)

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            self.link[new] = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        return new

    def _state(self, arcs: dict[int, int], link: int, length: int) -> int:
        self.next.append(arcs)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, word: int, target: int) -> int:
        """Give the shorter runs of ``target`` a state of their own."""
        short = self._state(dict(self.next[target]), self.link[target], self.length[last] + 1)
        self.link[target] = short
        while last >= 0 and self.next[last].get(word) == target:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def _holder(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= size and state:
            state = self.link[state]
        return state

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """Read a word: the new state and the longest length that still matches."""
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        if word in self.next[state]:
            return self.next[state][word], matched + 1
        return 0, 0

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, set]]:
        """(first word, end, items) of every window or whole short item in ``words``."""
        state = matched = 0
        for end, word in enumerate(words, 1):
            state, matched = self.step(state, matched, word)
            at = state
            while at and matched >= self.shortest:
                for size, keys in self.found[at].items():
                    if size <= matched:
                        yield end - size, end, keys
                at = self.link[at]


class Matcher:
    """An automaton behind a bitmap of its words or word pairs, which most text
    fails at once, so that only likely runs are walked."""

    def __init__(self, items: list[tuple[object, str | None]], window: int):
        words = []
        for key, text in items:
            for piece in pieces(pa.array([text], pa.string())):
                words.append((key, hashed_words(piece)[2].tolist()))
        self.automaton = SuffixAutomaton(words, window)
        self.pairs = self.automaton.shortest > 1
        self.bitmap = np.zeros(1 << FILTER_BITS, dtype=bool)
        for _, found in words:
            self.bitmap[self.slots(np.array(found, np.uint64))] = True

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        if self.pairs:
            hashes = follow(hashes[:-1], hashes[1:])
        return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def matches(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, set]]:
        """(text, first word, end, items) over the words of several texts; text i
        has the words from ``first[i]`` on."""
        likely = self.bitmap[self.slots(hashes)] if len(hashes) > 1 or not self.pairs else np.zeros(0, bool)
        if self.pairs:
            meets = first[1:-1]
            likely[meets[(meets > 0) & (meets <= len(likely))] - 1] = False
        edges = np.diff(likely.astype(np.int8), prepend=np.int8(0), append=np.int8(0))
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + self.pairs
        long = ends - starts >= self.automaton.shortest
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            at = start
            while at < end:  # single words may run on into the next text
                text = int(np.searchsorted(first, at, "right")) - 1
                stop = min(end, int(first[text + 1]))
                for a, b, keys in self.automaton.matches(hashes[at:stop].tolist()):
                    yield text, at + a, at + b, keys
                at = stop


def hashed_words(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the lower-cased words, and each text's first."""
    starts, ends, first = piece.words(ALPHANUMERIC)
    return starts, ends, span_hashes(piece.prefix_hashes(LOWER), starts, ends), first


def matchers(benchmark: DataFrame, window: int, id_col: str, text_col: str) -> list:
    """One broadcast matcher for each block of items."""
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(id_col).alias("key"), F.col(text_col).alias("body"))
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = 1 + size // (2 * BLOCK_WORDS)  # a word and what divides it take two bytes or more
    items = items.withColumn("block", F.pmod(F.xxhash64("key", "body"), F.lit(blocks)))
    return [spark.sparkContext.broadcast(Matcher([(r.key, r.body) for r in items.where(F.col("block") == b).collect()], window))
            for b in range(blocks)]


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with what each text shares with the items: n_words, hit_spans (an
    array of [start, end) byte spans, merged, of the words inside any match),
    n_hit (those words) and hit_items (the ids of the items, as sorted strings).

    A null text has no words. Items without words match nothing; items with a null
    id count as hits but are not listed. All rows and columns are kept, repeated
    rows included; existing columns of the new names are replaced."""
    new = {"n_words": "long", "n_hit": "long", "hit_spans": "array<struct<start:long,end:long>>", "hit_items": "array<string>"}
    kept = docs.drop(*new)
    at = kept.columns.index(text_col)
    blocks = matchers(benchmark, window, item_id, item_text)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(at)):
                starts, ends, hashes, first = hashed_words(piece)
                hit = np.zeros(len(hashes), dtype=bool)
                items = [set() for _ in range(len(piece))]
                for block in blocks:
                    for text, a, b, keys in block.value.matches(hashes, first):
                        hit[a:b] = True
                        items[text] |= keys
                spans = [[] for _ in range(len(piece))]
                counts = np.zeros(len(piece), dtype=np.int64)
                for i in np.flatnonzero(per_text(hit, first)).tolist():
                    marks = np.flatnonzero(np.diff(hit[first[i] : first[i + 1]].astype(np.int8), prepend=np.int8(0), append=np.int8(0)))
                    spans[i] = [{"start": int(starts[first[i] + a] - piece.offsets[i]), "end": int(ends[first[i] + b - 1] - piece.offsets[i])}
                                for a, b in zip(marks[::2], marks[1::2])]
                    counts[i] = hit[first[i] : first[i + 1]].sum()
                rows = batch.slice(piece.first, len(piece))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(np.diff(first), pa.int64()), pa.array(counts, pa.int64()),
                     pa.array(spans, spans_type), pa.array([sorted(str(k) for k in s if k is not None) for s in items], pa.list_(pa.string()))],
                    names=[*rows.schema.names, *new])

    return kept.mapInArrow(run, with_columns(kept, new))


def remove_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with every matched span cut out of its text; rows without a match,
    null texts included, come back as they are."""
    found = find_matches(docs, benchmark, window, text_col, item_id, item_text)
    raw = F.col(text_col).cast("binary")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.col("hit_spans.end"))
    starts = F.concat(F.col("hit_spans.start"), F.array(F.octet_length(text_col).cast("long")))
    kept = F.transform(F.arrays_zip(ends.alias("a"), starts.alias("b")),
                       lambda x: F.substring(raw, (x["a"] + 1).cast("int"), (x["b"] - x["a"]).cast("int")))
    cut = F.aggregate(kept, F.lit(b""), lambda a, b: F.concat(a, b)).cast("string")
    return found.withColumn(text_col, F.when(F.col("n_hit") > 0, cut).otherwise(F.col(text_col))).select(docs.columns)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: its words, those hit, and a digest of the items."""
    return find_matches(docs.select("doc_id", "text"), benchmark, window).select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
