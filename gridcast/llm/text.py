"""Shared helpers for work on whole texts inside Arrow batches.

A batch's texts lie in one byte buffer. Words, lines and their hashes are
found for the whole buffer at once, so no Python code runs per word. Buffers
are cut into pieces of a few megabytes to bound a task's memory; a single text
is never cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PIECE_BYTES = 2 << 20

#: The characters that Unicode calls white space.
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

_CHUNK = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
_UNEVEN = re.compile(f" [{SPACES}]|[{SPACES.replace(' ', '')}] ")


def chunks(text: str) -> tuple[list[str], list[str]]:
    """``text`` as (raw, spaced): its pieces are those of ``raw`` as they are and
    those of ``spaced`` with one space before each, in that order. Every cut lies
    between a visible character and the white space after it, where no match of
    a byte-level BPE split pattern can cross."""
    if not text:
        return [], []
    if text[0] == " " or text[-1] == " " or _UNEVEN.search(text):
        return _CHUNK.findall(text), []
    first, *rest = text.split(" ")
    return [first], rest


def byte_class(pattern: str) -> np.ndarray:
    """A table of 256 flags: the bytes that the character class matches, with
    every byte of a non-ASCII character taken as a match."""
    inside = re.compile(pattern)
    return np.array([b >= 128 or bool(inside.match(chr(b))) for b in range(256)])


#: Words are runs of anything but space and the controls 9 to 13.
VISIBLE = byte_class(r"[^\x20\x09-\x0D]")
#: Words are runs of letters and digits; every non-ASCII character is a letter.
ALPHANUMERIC = byte_class(r"[0-9A-Za-z]")

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = []


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base modulo 2^64, and their inverses."""
    if not _powers or len(_powers[0]) < n:
        def run(base: int) -> np.ndarray:
            factors = np.full(max(PIECE_BYTES + 2, n), base % 2**64, dtype=np.uint64)
            factors[0] = 1
            return np.multiply.accumulate(factors)

        _powers[:] = run(_BASE), run(pow(_BASE, -1, 2**64))
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits; a bijection."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def follow(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The hash of a sequence with hash ``a`` followed by an item with hash ``b``."""
    return mix(a * np.uint64(0xD6E8FEB86659FD93) + b)


@dataclass
class Piece:
    """Some texts of a batch: ``data`` holds their bytes one after another, text
    i from ``offsets[i]`` to ``offsets[i + 1]``; ``first`` is the row of its first text."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def texts(self) -> Iterator[bytes]:
        whole = self.data.tobytes()
        for a, b in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            yield whole[a:b]

    def prefix_hashes(self, table: np.ndarray | None = None) -> np.ndarray:
        """Sums from which ``span_hashes`` takes the hash of any span."""
        values = (_VALUES if table is None else _VALUES[table])[self.data]
        values *= powers(len(self.data))[0]
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of set flags, cut where texts meet."""
        padded = np.zeros(len(inside) + 1, dtype=np.int8)
        padded[:-1] = inside
        edges = np.diff(padded, prepend=np.int8(0))
        starts, ends = edges == 1, edges == -1
        cut = self.offsets[1:-1]
        cut = cut[(cut > 0) & (cut < len(inside))]
        cut = cut[inside[cut] & inside[cut - 1]]
        starts[cut] = True
        ends[cut] = True
        return np.flatnonzero(starts), np.flatnonzero(ends)

    def words(self, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and where each text's words begin."""
        starts, ends = self.runs(word_bytes[self.data])
        return starts, ends, np.searchsorted(starts, self.offsets)


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, equal for equal bytes wherever they lie."""
    h = (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]
    return mix(h + (ends - starts).astype(np.uint64))


def pieces(column: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """The texts of an Arrow column, nulls as empty texts, in pieces of about
    ``limit`` bytes (or one text, if that is longer)."""
    before = 0
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = part.cast(pa.large_binary()).fill_null(b"")
        if not len(part):
            continue
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(part):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield Piece(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at], before + at)
            at = end
        before += len(part)


def per_text(sums_of: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; ``bounds[i]`` is where text i begins."""
    total = np.concatenate([np.zeros(1, sums_of.dtype if sums_of.dtype.kind == "f" else np.int64), np.cumsum(sums_of)])
    return total[bounds[1:]] - total[bounds[:-1]]


def with_columns(df: DataFrame, new: dict[str, str]) -> str:
    """The schema of ``df`` with more columns, as text."""
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), *(f"`{k}` {v}" for k, v in new.items())])
