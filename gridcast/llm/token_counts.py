"""Token counts of whole texts with a tokenizer file of the tokenizers library.

Texts are taken in batches of equal bytes and cut at safe boundaries, so a very
long text is never encoded in one go. Only pieces not met before are encoded,
all of a batch in one call, and only their lengths are kept.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from gridcast.llm.text import chunks, pieces

#: Lengths that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: New pieces encoded as one string.
JOINED = 500
#: How byte-level vocabularies write a space.
SPACE = "\u0120"


class LengthCounter:
    """Counts tokens by adding up the lengths of pieces."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.begins = np.array([(self.tokenizer.id_to_token(i) or "").startswith(SPACE)
                                for i in range(self.tokenizer.get_vocab_size())])
        self.raw: dict[str, int] = {}
        self.spaced: dict[str, int] = {}

    def learn(self, raw: list[str], spaced: list[str]) -> None:
        """Encode new pieces. Those that follow a space hold no other, so many are
        encoded as one string and told apart by the tokens that begin with a space."""
        found = self.tokenizer.encode_batch_fast(raw, add_special_tokens=False)
        self.raw.update(zip(raw, map(len, found)))
        lines = [spaced[i : i + JOINED] for i in range(0, len(spaced), JOINED)]
        for line, found in zip(lines, self.tokenizer.encode_batch_fast(
                [" " + " ".join(line) for line in lines], add_special_tokens=False)):
            ids = np.array(found.ids)
            starts = np.flatnonzero(self.begins[ids])
            self.spaced.update(zip(line, np.diff(starts, append=len(ids)).tolist()))

    def counts(self, texts: list[str]) -> list[int]:
        cut = [chunks(text) for text in texts]
        if len(self.raw) + len(self.spaced) > REMEMBERED:
            self.raw.clear()
            self.spaced.clear()
        raw, spaced = (set().union(*(x[k] for x in cut)) for k in (0, 1))
        self.learn([x for x in raw if x not in self.raw], [x for x in spaced if x not in self.spaced])
        raw, spaced = self.raw.__getitem__, self.spaced.__getitem__
        return [sum(map(raw, a)) + sum(map(spaced, b)) for a, b in cut]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_bytes (UTF-8), n_tokens and over_limit
    (more than ``limit`` tokens). No tokens are added, cut off or padded; the
    strings of special tokens inside a text count as those tokens.

    A null or empty text has 0 bytes and 0 tokens. Repeated rows, null ids and
    ties are counted row by row; other columns are ignored. The tokenizer must be
    a byte-level BPE, whose pieces are encoded independently."""
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = LengthCounter(SparkFiles.get(name))
        for batch in batches:
            sizes, tokens = [], []
            for piece in pieces(batch.column(1)):
                sizes += (piece.offsets[1:] - piece.offsets[:-1]).tolist()
                tokens += counter.counts([t.decode("utf-8", "replace") for t in piece.texts()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_())],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, n_bytes long, n_tokens long, over_limit boolean")
