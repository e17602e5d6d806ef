"""Byte-level BPE encoding by dynamic programming over prefixes.

The encoding of a byte string ends in one token, and without that token it is
the encoding of a shorter prefix. So one number per prefix, its last token, holds
the encodings of all prefixes. A token may follow another only if the two, merged
from their bytes, come out as those two again. Bytes can be appended without
changing what is stored, and an edit keeps everything before it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from gridcast.llm.text import SPACES, chunks, pieces, with_columns

#: Split pattern of the rank files: contractions, then letters, digits and other
#: visible characters with at most one space before, then white space.
SPLIT_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}]+"
                 rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")

#: Encoded pieces that a worker remembers before it starts afresh, and half the token pairs.
#: Workers keep this memory while they do other work.
REMEMBERED = 200_000


class Vocabulary:
    """Token bytes by rank, and which token may follow which."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=1)
        self.tokens = {i: token for token, i in ranks.items()}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.whole: dict[int, bool] = {}

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merged(self, data: bytes, never: int = 0) -> list[int] | None:
        """The encoding by its definition: merge the pair of lowest rank, leftmost
        first, until none is a token. None as soon as a merge spans ``never``."""
        rank_of, none = self.ranks.get, 1 << 60
        cuts = list(range(len(data) + 1))
        ranks = [rank_of(data[i : i + 2], none) for i in range(len(data) - 1)]
        while ranks and (lowest := min(ranks)) != none:
            i = ranks.index(lowest)
            if cuts[i + 1] == never:
                return None
            del cuts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of(data[cuts[i] : cuts[i + 2]], none)
            if i:
                ranks[i - 1] = rank_of(data[cuts[i - 1] : cuts[i + 1]], none)
        return [self.ranks[data[a:b]] for a, b in zip(cuts, cuts[1:])]

    def reachable(self, token: int) -> bool:
        """Whether merging the token's own bytes gives the token."""
        if token not in self.whole:
            self.whole[token] = self.merged(self.tokens[token]) == [token]
        return self.whole[token]

    def may_follow(self, left: int, right: int) -> bool:
        key = left, right
        if key not in self.pairs:
            if len(self.pairs) > 2 * REMEMBERED:
                self.pairs.clear()
            self.pairs[key] = self.merged(
                self.tokens[left] + self.tokens[right], len(self.tokens[left])) == [left, right]
        return self.pairs[key]


class PrefixEncoder:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored for earlier prefixes stays."""
        v, last = self.vocabulary, self.last
        self.data = data = self.data + more
        ranks, may_follow, reachable = v.ranks, v.may_follow, v.reachable
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(end - 1, max(-1, end - 1 - v.longest), -1):
                token = ranks.get(data[start:end])
                if token is not None and (may_follow(last[start - 1], token) if start else reachable(token)):
                    last.append(token)
                    break
            else:
                raise ValueError("a byte of the text is not in the vocabulary")

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``end``; only
        prefixes that reach past ``start`` are worked out again."""
        tail = new + self.data[end:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(tail)

    def become(self, data: bytes) -> None:
        """Turn into ``data``, keeping what is known of the prefix both share."""
        same = next((i for i, (a, b) in enumerate(zip(self.data, data)) if a != b), min(len(data), len(self.data)))
        self.replace(same, len(self.data), data[same:])

    def tokens(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class TextEncoder:
    """Encodes whole texts: each match of the split pattern on its own."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        import regex

        self.vocabulary, self.split = vocabulary, regex.compile(pattern).findall
        self.encoder = PrefixEncoder(vocabulary)
        self.raw: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}
        self.matches: dict[str, bytes] = {}

    def learn(self, known: dict[str, bytes], new: set[str], before: str) -> None:
        """Encode new pieces; new matches in sorted order, each an edit of the last."""
        split = {piece: self.split(before + piece) for piece in new}
        for match in sorted({m for found in split.values() for m in found if m not in self.matches}):
            self.encoder.become(match.encode("utf-8"))
            self.matches[match] = np.array(self.encoder.tokens(), "<u4").tobytes()
        for piece, found in split.items():
            known[piece] = b"".join([self.matches[m] for m in found])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        for known in (self.raw, self.spaced, self.matches):
            if len(known) > REMEMBERED:
                known.clear()
        cut = [chunks(text) for text in texts]
        for k, known, before in ((0, self.raw, ""), (1, self.spaced, " ")):
            self.learn(known, {x for pair in cut for x in pair[k] if x not in known}, before)
        raw, spaced = self.raw.__getitem__, self.spaced.__getitem__
        return [b"".join([*map(raw, a), *map(spaced, b)]) for a, b in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def _encoder(ranks_file: str) -> TextEncoder:
    """One encoder for all tasks of a worker process, so each starts with what
    earlier ones learned."""
    return TextEncoder(Vocabulary.from_file(ranks_file))


def _with_encoder(docs: DataFrame, ranks_file: str):
    """Ship the rank file to the executors; a function that loads it there."""
    docs.sparkSession.sparkContext.addFile(ranks_file)
    name = os.path.basename(ranks_file)
    return lambda: _encoder(SparkFiles.get(name))


def encode(docs: DataFrame, ranks_file: str, text_col: str = "text", ids_col: str = "token_ids",
           decoded_col: str = "decoded") -> DataFrame:
    """``docs`` with two more columns: the token ids of the text (binary,
    little-endian unsigned 32-bit) and the bytes those ids decode to.

    A null or empty text has no ids and decodes to no bytes. All rows and columns
    are kept, repeated rows and nulls included; existing columns of the new names
    are replaced."""
    kept = docs.drop(ids_col, decoded_col)
    at, load = kept.columns.index(text_col), _with_encoder(docs, ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load()
        for batch in batches:
            for piece in pieces(batch.column(at)):
                ids = coder.encode([t.decode("utf-8", "replace") for t in piece.texts()])
                rows = batch.slice(piece.first, len(piece))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.binary())],
                    names=[*rows.schema.names, ids_col, decoded_col])

    return kept.mapInArrow(run, with_columns(kept, {ids_col: "binary", decoded_col: "binary"}))


def round_trip_digests(docs: DataFrame, ranks_file: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_tokens, and SHA-256 digests of the token
    ids and of the decoded bytes. Nulls and repeated rows as in ``encode``."""
    from pyspark.sql import functions as F

    coded = encode(docs.select(id_col, text_col), ranks_file, text_col, "token_ids", "decoded")
    return coded.select(id_col, (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
