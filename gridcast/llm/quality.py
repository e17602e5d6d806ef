"""Document quality by weak supervision.

Each rule looks at one property of a text and votes good, bad or abstains.
Expectation-maximisation finds, without labels, how often each rule votes which way on
good documents and on each kind of bad ones. There is one kind per rule, as bad texts
differ: one in capitals passes most rules. A document is kept if, given its votes, it
is probably good. An abstention counts for nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import VISIBLE, Piece, follow, mix, per_text, pieces, span_hashes
from gridcast.session import materialize

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_marks"]

#: (name, value, vote bad if above, vote good if at or below); between the two the
#: rule abstains, and so it does on a text without words.
RULES: list[tuple[str, str, float, float]] = [
    ("symbols", "n_symbols / n_words", 0.1, 0.02),
    ("capitals", "n_capitals / greatest(n_letters, 1)", 0.4, 0.15),
    ("marks", "n_marks / n_words", 0.6, 0.3),
    ("repeated_lines", "n_dup_lines / n_lines", 0.3, 0.05),
    ("repeated_words", "n_repeat_words / n_words", 0.3, 0.05),
    ("short_words", "3 - word_chars / n_words", 0.0, -1.0),
    ("long_words", "word_chars / n_words", 9.0, 8.0),
    ("letters", "1 - n_letters / greatest(word_chars, 1)", 0.3, 0.15),
]

#: The least share of a rule's bad votes that fall on bad documents.
BAD_VOTES_RIGHT = 0.9


def _flags(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode("ascii"))] = True
    return table


_SYMBOLS = _flags("#*$%&|<>")
_MARKS = _flags("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
_CAPITALS = _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _CAPITALS | _flags("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 0xC0)
_CHARACTERS = (np.arange(256) & 0xC0) != 0x80  # the first byte of each character


def _owners(first: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def measure(piece: Piece) -> dict[str, np.ndarray]:
    """The measures of each text of a piece."""
    data, offsets = piece.data, piece.offsets
    visible = VISIBLE[data]
    starts, ends, first = piece.words(VISIBLE)
    sums = piece.prefix_hashes()

    line_starts, line_ends = piece.runs(data != 10)
    line_words = np.concatenate([[0], np.cumsum(visible)])
    worded = line_words[line_ends] > line_words[line_starts]
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_first = np.searchsorted(line_starts, offsets)
    keys = follow(span_hashes(sums, line_starts, line_ends), mix(_owners(line_first).astype(np.uint64)))
    repeated_lines = np.ones(len(keys), dtype=bool)
    repeated_lines[np.unique(keys, return_index=True)[1]] = False

    words = span_hashes(sums, starts, ends)
    repeated = np.zeros(len(words), dtype=bool)
    if len(words) > 2:
        owner = _owners(first)
        whole = owner[2:] == owner[:-2]
        keys = follow(follow(follow(words[:-2], words[1:-1]), words[2:]), mix(owner[2:].astype(np.uint64)))
        ordered = np.sort(keys[whole])
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            at = np.flatnonzero((twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys) & whole)
            for k in range(3):
                repeated[at + k] = True

    def total(flags: np.ndarray) -> np.ndarray:
        return per_text(flags, offsets)

    return {
        "n_words": np.diff(first), "word_chars": total(visible & _CHARACTERS[data]), "n_symbols": total(_SYMBOLS[data]),
        "n_dup_lines": per_text(repeated_lines, line_first), "n_repeat_words": per_text(repeated, first),
        "n_lines": np.diff(line_first), "n_letters": total(_LETTERS[data]), "n_capitals": total(_CAPITALS[data]),
        "n_marks": total(_MARKS[data]),
    }


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and the measures that rules look at.
    A null text has no words and zero measures."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                found = measure(piece)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, len(piece)), *(pa.array(found[m], pa.int64()) for m in MEASURES)],
                    names=[id_col, *MEASURES])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, " + ", ".join(f"{m} long" for m in MEASURES))


def votes() -> Column:
    """All rules' votes as one array: 0 bad, 1 good, 2 abstains."""
    return F.array(*[F.when(F.col("n_words") == 0, 2).when(F.expr(value) > bad, 0).when(F.expr(value) <= good, 1).otherwise(2)
                     for _, value, bad, good in RULES])


def fit(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """The probability that a document with each vote pattern is good, by
    expectation-maximisation over (patterns, their counts). The good come first, then
    a kind of bad document for each rule, which begins with those it votes bad."""
    bad = patterns == 0
    doubt = np.where(bad.any(axis=1), 0.9, 0.1)
    kinds = np.where(bad.any(axis=1, keepdims=True), bad, 1.0)
    share = np.vstack([1 - doubt, (kinds / kinds.sum(axis=1, keepdims=True)).T * doubt])
    for _ in range(rounds):
        weight = share * counts
        score = np.log(weight.sum(axis=1, keepdims=True) + 0.1) + np.zeros_like(weight)
        for votes_of in patterns.T:
            table = np.stack([np.bincount(votes_of, w, 3) for w in weight])[:, :2].astype(float)
            table[0, 0] = min(table[0, 0], (1 - BAD_VOTES_RIGHT) * table[:, 0].sum())
            table += 0.1
            said = np.log(table / table.sum(axis=1, keepdims=True))
            score += np.where(votes_of < 2, said[:, np.minimum(votes_of, 1)], 0.0)
        new = np.exp(score - score.max(axis=0, initial=-np.inf))
        new /= new.sum(axis=0)
        if np.abs(new - share).max(initial=0) < 1e-9:
            break
        share = new
    return share[0]


def judge(docs: DataFrame, threshold: float = 0.5, min_words: int = 50, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, the measures, base_failed (under
    ``min_words`` words, or over half of them in repeated three-word windows),
    quality (probability of being good, from the votes) and kept (not base_failed
    and quality of ``threshold`` or more).

    Empty and null texts fail the base test. Repeated rows, null ids and ties are
    judged row by row. An empty table gives an empty result. Only vote patterns and
    their counts reach the driver: three votes to the power of the number of rules
    at most."""
    measured = materialize(measures(docs, id_col, text_col), "quality-measures").withColumn("votes", votes())
    seen = measured.groupBy("votes").count().collect()
    patterns = np.array([r.votes for r in seen], dtype=np.int64).reshape(-1, len(RULES))
    quality = fit(patterns, np.array([r["count"] for r in seen], dtype=float))
    table = docs.sparkSession.createDataFrame(
        [(r.votes, float(q)) for r, q in zip(seen, quality)], "votes array<int>, quality double")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.join(F.broadcast(table), "votes").drop("votes")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))
