"""Long texts in windows of bounded size, for work that needs no text whole.

Tokenizers can take a text in parts that begin at a space after a visible
character: no token lies across such a place.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from gridcast.llm.text import PIECE_BYTES, Piece, pieces

#: How the rank files' tokenizer splits a text before it merges bytes.
LIBRARY_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_ASCII_SPACE = np.zeros(256, dtype=bool)
_ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: White space beyond ASCII, as the numbers that its UTF-8 bytes form.
_OTHER_SPACE = np.array(sorted(
    int.from_bytes(chr(c).encode("utf-8"), "big")
    for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """The positions of the spaces that follow a visible character."""
    at = np.flatnonzero(data == 32)
    at = at[at > 0]
    at = at[~_ASCII_SPACE[data[at - 1]]]
    wide = np.flatnonzero((data[at - 1] >= 0x80) & (at >= 2))
    if len(wide):
        last = [data[at[wide] - k].astype(np.int64) for k in (3, 2, 1)]
        two = last[1] << 8 | last[2]
        space = np.isin(two, _OTHER_SPACE) | np.isin(last[0] << 16 | two, _OTHER_SPACE)
        at = np.delete(at, wide[space])
    return at


def windows(column: pa.Array | pa.ChunkedArray, cuts: Callable[[np.ndarray], np.ndarray],
            limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Pieces of a column as ``pieces`` gives them, but a text of more than
    ``limit`` bytes comes as several, each with the same ``first``. It is divided at
    places that ``cuts`` finds; a stretch without one stays whole."""
    for piece in pieces(column, limit):
        if len(piece.data) <= limit:
            yield piece
            continue
        at, size = 0, len(piece.data)
        while at < size:
            end, reach = size, limit
            while at + reach < size:
                found = cuts(piece.data[at : at + reach])
                if len(found):
                    end = at + int(found[-1])
                    break
                reach *= 2
            yield Piece(piece.data[at:end], np.array([0, end - at]), piece.first)
            at = end


@cache
def library_encoding(ranks_file: str, special: frozenset[tuple[str, int]] = frozenset()):
    """The tiktoken encoding of a rank file; one for all tasks of a worker process."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=LIBRARY_PATTERN, mergeable_ranks=ranks,
                             special_tokens=dict(special))
