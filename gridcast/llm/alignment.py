"""Alignment of two tokenizers' tokens over the same bytes.

Wherever tokens of both end at the same byte, a group closes: the tokens of the one
and of the other since the last such place spell the same bytes. A stretch of text
becomes a fragment: an open head before the first common end, closed groups, and an
open tail after the last one. Fragments join associatively, as only the tail of the
left and the head of the right have to be looked at. So a very long document is cut
into ranges that separate tasks tokenize, and its fragments are joined in a tree.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import PIECE_BYTES, pieces
from gridcast.llm.windows import library_encoding, safe_cuts
from gridcast.session import materialize

#: Texts of more bytes are divided into ranges of about this size.
RANGE_BYTES = 1 << 16
#: Neighbouring fragments that one task joins in a round.
JOINED = 16

_SPACE = "▁"
_NONE = np.zeros(0, np.int64)


# --- fragments ------------------------------------------------------------------------

@dataclass
class Tokens:
    """Tokens of both tokenizers with the byte after each, counted in the document."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate([x, y]) for x, y in zip(self.arrays(), other.arrays())))

    def arrays(self) -> tuple[np.ndarray, ...]:
        return self.a, self.a_ends, self.b, self.b_ends

    def between(self, a: slice, b: slice) -> Tokens:
        return Tokens(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])

    def common(self) -> tuple[np.ndarray, np.ndarray]:
        """Which tokens of the first and of the second end together."""
        if not len(self.b_ends):
            return _NONE, _NONE
        at = np.minimum(np.searchsorted(self.b_ends, self.a_ends), len(self.b_ends) - 1)
        first = np.flatnonzero(self.b_ends[at] == self.a_ends)
        return first, at[first]


NO_TOKENS = Tokens(_NONE, _NONE, _NONE, _NONE)


@dataclass
class Groups:
    """Closed groups: their text (ids with commas, a bar between the tokenizers, a
    semicolon after each group), how many tokens they hold, and each group's link,
    the pair of tokens that end together."""

    text: bytes
    n_a: int
    n_b: int
    links: np.ndarray

    def __add__(self, other: Groups) -> Groups:
        return Groups(self.text + other.text, self.n_a + other.n_a, self.n_b + other.n_b,
                      np.concatenate([self.links, other.links]))


@dataclass
class Fragment:
    """``groups`` is None where no tokens end together; then all tokens are in ``head``."""

    head: Tokens
    groups: Groups | None = None
    tail: Tokens = None


class Aligner:
    """Tokenizes with both tokenizers and groups their tokens."""

    def __init__(self, ranks_file: str, pieces_file: str):
        import sentencepiece

        self.first = library_encoding(ranks_file)
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        a = [self.first.decode_single_token_bytes(i) for i in range(self.first.n_vocab)]
        n_b = self.second.get_piece_size()
        names = [self.second.id_to_piece(i) for i in range(n_b)]
        if any(x != _SPACE and y == _SPACE for name in names for x, y in zip(name, name[1:])):
            raise ValueError("a piece goes on past a space, so texts can't be divided there")
        if len(names) * self.first.n_vocab > 1 << 32:
            raise ValueError("the vocabularies have too many pairs to number in 32 bits")
        b = [bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace(_SPACE, " ").encode("utf-8")
             for i, name in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in v], np.int64) for v in (a, b))
        self.b_bytes = np.array(b, dtype=object)
        # Each id as text, with what follows it inside a group and at its end.
        self.a_text, self.b_text = (np.array([[b"%d%c" % (i, s) for i in range(n)] for s in (44, last)], dtype=object)
                                    for n, last in ((len(a), 124), (len(b), 59)))

    def tokens_of_first(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts joined, and the number of each text's."""
        found = [self.first.encode_to_numpy(t, disallowed_special=()) for t in texts]
        return np.concatenate([_NONE, *found]).astype(np.int64), np.array([len(x) for x in found], np.int64)

    def tokens_of_second(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same by the second tokenizer, which puts a space before each text."""
        found = self.second.encode(texts, num_threads=1)
        sizes = np.array([len(x) for x in found], np.int64)
        return np.fromiter((i for x in found for i in x), np.int64, int(sizes.sum())), sizes

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        """Whether the second tokenizer's ids spell ``text``; the first's always do."""
        return b"".join(self.b_bytes[ids].tolist()) == text

    def items(self, tokens: Tokens, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens as text in the order of the groups' text, and where the items of
        each group end. Every token must lie in a group."""
        a_last, b_last = np.zeros(len(tokens.a), np.int64), np.zeros(len(tokens.b), np.int64)
        a_last[first], b_last[second] = 1, 1
        out = np.empty(len(tokens.a) + len(tokens.b), dtype=object)
        # Before a token come those of its own side, and the other's of earlier groups;
        # before one of the second tokenizer also the first's of its own group.
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        out[np.arange(len(tokens.a)) + np.append(0, second + 1)[a_group]] = self.a_text[a_last, tokens.a]
        out[np.arange(len(tokens.b)) + (first + 1)[b_group]] = self.b_text[b_last, tokens.b]
        return out, first + second + 2

    def links(self, tokens: Tokens, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (tokens.a[first] * len(self.b_sizes) + tokens.b[second]).astype(np.uint32)

    def close(self, tokens: Tokens) -> Groups:
        """Groups of tokens that begin and end together."""
        first, second = tokens.common()
        items, _ = self.items(tokens, first, second)
        return Groups(b"".join(items.tolist()), len(tokens.a), len(tokens.b), self.links(tokens, first, second))

    def fragment(self, tokens: Tokens) -> Fragment:
        first, second = tokens.common()
        if not len(first):
            return Fragment(tokens, None, NO_TOKENS)
        a, b, c, d = first[0] + 1, second[0] + 1, first[-1] + 1, second[-1] + 1
        return Fragment(tokens.between(slice(a), slice(b)), self.close(tokens.between(slice(a, c), slice(b, d))),
                        tokens.between(slice(c, None), slice(d, None)))

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring stretches. Associative."""
        if left.groups is None:
            middle = self.fragment(left.head + right.head)
            if right.groups is None:
                return middle
            return Fragment(middle.head, middle.groups + right.groups, right.tail)
        open_part = left.tail + right.head
        if right.groups is not None:
            return Fragment(left.head, left.groups + self.close(open_part) + right.groups, right.tail)
        middle = self.fragment(open_part)
        if middle.groups is None:
            return Fragment(left.head, left.groups, open_part)
        return Fragment(left.head, left.groups + self.close(middle.head) + middle.groups, middle.tail)

    def whole(self, fragment: Fragment) -> Groups:
        """The groups of a document, whose tokens begin and end together."""
        groups = self.close(fragment.head)
        return groups if fragment.groups is None else groups + fragment.groups + self.close(fragment.tail)


@cache
def _aligner(ranks_file: str, pieces_file: str) -> Aligner:
    return Aligner(ranks_file, pieces_file)


# --- documents --------------------------------------------------------------------------

ALIGNED = "n_a long, n_b long, n_groups long, groups binary, links binary"
PARTS = ("head_a", "head_a_ends", "head_b", "head_b_ends", "tail_a", "tail_a_ends", "tail_b", "tail_b_ends")
FRAGMENT = ("text_key string, number long, spelled boolean, closed boolean, " + ", ".join(f"{c} binary" for c in PARTS)
            + ", groups binary, n_a long, n_b long, links binary")


def _align_short(aligner: Aligner, column: pa.Array) -> Iterator[tuple[int, list[tuple]]]:
    """For each few texts of a column: the row of the first, and (n_a, n_b, n_groups,
    groups, links) of each."""
    for piece in pieces(column, PIECE_BYTES // 4):
        raw = list(piece.texts())
        texts = [t.decode("utf-8", "replace") for t in raw]
        a, a_sizes = aligner.tokens_of_first([" " + t if t else "" for t in texts])
        b, b_sizes = aligner.tokens_of_second(texts)
        empty = np.array([not t for t in texts])
        if (b_sizes[empty] > 0).any():
            raise ValueError("an empty text has tokens")
        size = np.diff(piece.offsets) + ~empty
        spelled = b"".join(b" " + t for t in raw if t)
        ok = np.ones(len(raw), dtype=bool)
        if not aligner.spells(b, spelled):
            b_at = np.append(0, np.cumsum(b_sizes))
            ok = np.array([aligner.spells(b[x:y], b" " + t if t else b"") for x, y, t in zip(b_at, b_at[1:], raw)])
            a, b = a[np.repeat(ok, a_sizes)], b[np.repeat(ok, b_sizes)]
            a_sizes, b_sizes, size = a_sizes * ok, b_sizes * ok, size * ok
        tokens = Tokens(a, np.cumsum(aligner.a_sizes[a]), b, np.cumsum(aligner.b_sizes[b]))
        first, second = tokens.common()
        items, ends = aligner.items(tokens, first, second)
        links = aligner.links(tokens, first, second)
        # Every text ends with a group.
        upto = np.append(0, np.searchsorted(tokens.a_ends[first], np.cumsum(size), "right"))
        at = np.append(0, ends)[upto].tolist()
        items = items.tolist()
        yield piece.first, [
            (n_a, n_b, y - x, b"".join(items[i:j])[:-1], links[x:y].tobytes())
            for n_a, n_b, x, y, i, j in zip(a_sizes.tolist(), b_sizes.tolist(), upto.tolist(), upto[1:].tolist(), at, at[1:])]


def cut_ranges(data: np.ndarray, size: int) -> Iterator[tuple[int, int, int, int]]:
    """(start and end for the first tokenizer, start and end for the second) of each
    range of a text. The first can begin at any white space after a visible
    character, the second only at a space, so their ranges can differ. Neither begins
    at a last space, as the second tokenizer finds no token in an empty text."""
    spaces = safe_cuts(data[:-1])
    lines = np.flatnonzero((data[1:] == 10) & (data[:-1] > 32) & (data[:-1] < 127)) + 1
    a_cuts = np.sort(np.concatenate([spaces, lines]))
    a = b = 0
    for goal in range(size, len(data) + size, size):
        found = [int(cuts[i]) if (i := np.searchsorted(cuts, goal)) < len(cuts) else len(data) for cuts in (a_cuts, spaces)]
        if found != [a, b]:
            yield a, found[0], b, found[1]
        a, b = found


def _ranges(docs: DataFrame, text_col: str, size: int) -> DataFrame:
    """Long texts as ranges, each distinct text once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                data = b" " + text.as_py().encode("utf-8")
                for number, (a, a_end, b, b_end) in enumerate(cut_ranges(np.frombuffer(data, np.uint8), size)):
                    yield pa.RecordBatch.from_pylist([{
                        "text_key": key.as_py(), "number": number, "a_start": a, "a_text": data[a:a_end],
                        "b_start": b, "b_text": data[b:b_end]}], _RANGE)

    texts = docs.groupBy(F.sha2(text_col, 256).alias("text_key")).agg(F.first(text_col).alias("text"))
    return texts.mapInArrow(run, "text_key string, number long, a_start long, a_text binary, b_start long, b_text binary")


_RANGE = pa.schema([("text_key", pa.string()), ("number", pa.int64()), ("a_start", pa.int64()), ("a_text", pa.binary()),
                    ("b_start", pa.int64()), ("b_text", pa.binary())])


def _row(key: str, number: int, spelled: bool, f: Fragment) -> pa.RecordBatch:
    groups = f.groups or Groups(b"", 0, 0, _NONE.astype(np.uint32))
    ends = [x.tobytes() for x in (*f.head.arrays(), *f.tail.arrays())]
    values = [key, number, spelled, f.groups is not None, *ends, groups.text, groups.n_a, groups.n_b, groups.links.tobytes()]
    types = [pa.string(), pa.int64(), pa.bool_(), pa.bool_(), *[pa.binary()] * 9, pa.int64(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                      names=[c.split()[0] for c in FRAGMENT.split(", ")])


def _fragment_of(row: dict) -> Fragment:
    parts = [np.frombuffer(row[c], np.int64) for c in PARTS]
    groups = Groups(row["groups"], row["n_a"], row["n_b"], np.frombuffer(row["links"], np.uint32)) if row["closed"] else None
    return Fragment(Tokens(*parts[:4]), groups, Tokens(*parts[4:]))


def _align_long(docs: DataFrame, text_col: str, load, size: int) -> DataFrame:
    """(text_key and the columns of ALIGNED) of every distinct text of ``docs``."""
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load()
        for batch in batches:
            for r in batch.to_pylist():
                a, _ = aligner.tokens_of_first([r["a_text"].decode("utf-8")])
                # The range begins with the space that the second tokenizer adds.
                b, _ = aligner.tokens_of_second([r["b_text"][1:].decode("utf-8")] if r["b_text"] else [])
                tokens = Tokens(a, r["a_start"] + np.cumsum(aligner.a_sizes[a]), b, r["b_start"] + np.cumsum(aligner.b_sizes[b]))
                yield _row(r["text_key"], r["number"], aligner.spells(b, r["b_text"]), aligner.fragment(tokens))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for batch in batches for r in batch.to_pylist()), key=lambda r: r["number"])
        spelled, out = all(r["spelled"] for r in rows), _fragment_of(rows[0])
        if spelled:
            for r in rows[1:]:
                out = load().join(out, _fragment_of(r))
        yield _row(rows[0]["text_key"], rows[0]["number"] // JOINED, spelled, out)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                g = load().whole(_fragment_of(r)) if r["spelled"] else Groups(b"", 0, 0, _NONE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v]) for v in (r["text_key"], g.n_a, g.n_b, len(g.links), g.text[:-1], g.links.tobytes())],
                    names=["text_key", "n_a", "n_b", "n_groups", "groups", "links"])

    ranges = materialize(_ranges(docs, text_col, size), "text-ranges")
    last = ranges.agg(F.max("number")).first()[0] or 0
    fragments = ranges.repartition("text_key", "number").mapInArrow(tokenize, FRAGMENT)
    while last:
        group = (F.col("number") / JOINED).cast("long")
        fragments = fragments.groupBy("text_key", group.alias("next")).applyInArrow(_whole_group(join), FRAGMENT)
        last //= JOINED
    return fragments.mapInArrow(finish, f"text_key string, {ALIGNED}")


def _whole_group(function):
    """``function`` over record batches as one over a group's table."""
    def run(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(function(iter(table.to_batches())))
    return run


def align(docs: DataFrame, ranks_file: str, pieces_file: str, range_bytes: int = RANGE_BYTES, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, tokens of the first tokenizer (a rank file) and
    of the second (a sentencepiece model), n_groups, groups (their text, such as
    ``1,2|7;3|8,9``) and links, the pair of tokens that end each group together, as
    one number each. Both read the text with a space before it; special tokens'
    strings are plain text.

    A null or empty text has no tokens, nor has one that the tokens of either do not
    spell exactly. Repeated rows and null ids are aligned row by row, other
    columns are ignored, and an empty table gives an empty result. Texts of more than
    ``range_bytes`` are aligned in ranges, with the same result."""
    context = docs.sparkSession.sparkContext
    for path in (ranks_file, pieces_file):
        context.addFile(path)
    names = os.path.basename(ranks_file), os.path.basename(pieces_file)
    id_type = docs.schema[id_col].dataType.simpleString()

    def load() -> Aligner:
        return _aligner(*map(SparkFiles.get, names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load()
        for batch in batches:
            for first, found in _align_short(aligner, batch.column(1)):
                columns = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(found)), *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.binary()] * 2))],
                    names=[id_col, "n_a", "n_b", "n_groups", "groups", "links"])

    rows = docs.select(id_col, text_col)
    is_long = F.coalesce(F.octet_length(text_col) > range_bytes, F.lit(False))
    short = rows.where(~is_long).mapInArrow(run, f"`{id_col}` {id_type}, {ALIGNED}")
    long = rows.where(is_long)
    aligned = _align_long(long, text_col, load, range_bytes)
    keyed = long.select(id_col, F.sha2(text_col, 256).alias("text_key"))
    return short.unionByName(keyed.join(aligned, "text_key").drop("text_key"))


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, count): how often each pair of tokens ends together in all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for batch in batches:
            found = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column(0)])
            new, n = np.unique(found, return_counts=True)
            links, which = np.unique(np.concatenate([links, new]), return_inverse=True)
            counts = np.bincount(which, np.concatenate([counts, n]), len(links)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links.astype(np.int64)), pa.array(counts)], names=["link", "n"])

    return aligned.select("links").mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("count"))


def link_agreement(aligned: DataFrame, pieces_file: str) -> DataFrame:
    """``aligned`` with n_best (links whose pair is the most common one of its second
    token, ties included) and count_sum (the counts of all its links) in place of ``links``.

    One of two linked tokens always ends with the other, so there are no more
    distinct links than bytes in both vocabularies. That bounds what is collected
    and broadcast."""
    import sentencepiece

    pieces_in_second = sentencepiece.SentencePieceProcessor(model_file=pieces_file).get_piece_size()
    found = link_counts(aligned).orderBy("link").toArrow()
    links, counts = found.column("link").to_numpy(), found.column("count").to_numpy()
    best = np.zeros(pieces_in_second, np.int64)
    np.maximum.at(best, links % pieces_in_second, counts)
    sent = aligned.sparkSession.sparkContext.broadcast((links.astype(np.uint32), counts, counts == best[links % pieces_in_second]))
    kept = aligned.select(*[c for c in aligned.columns if c not in ("links", "n_best", "count_sum")], "links")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = sent.value
        for batch in batches:
            n_best, total = [], []
            for x in batch.column(batch.num_columns - 1):
                at = np.searchsorted(links, np.frombuffer(x.as_buffer(), np.uint32))
                n_best.append(int(best[at].sum()))
                total.append(int(counts[at].sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(n_best, pa.int64()), pa.array(total, pa.int64())],
                                             names=[*batch.schema.names[:-1], "n_best", "count_sum"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "links")
    return kept.mapInArrow(run, f"{schema}, n_best long, count_sum long")
