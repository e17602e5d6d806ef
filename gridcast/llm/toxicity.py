"""Toxic documents, found by a support vector machine on a subsequence kernel.

The kernel compares words by the three-letter subsequences they share, each gap
costing a factor. So a word with letters put in between, left out or written as
digits stays close to the insult it stands for. The machine is trained on
the words of labelled texts in the coordinates of some landmark words (Nyström's
method). Its decision is linear in the subsequences, so scoring sums one table
entry for each subsequence of a word instead of meeting every landmark again.

A text is judged by its worst words: the highest margin and how much lies above
zero, turned into a probability by a logistic fit on texts the machine has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import LOWER, VISIBLE, Piece, per_text, pieces, span_hashes, with_columns

#: Labelled texts of each class, and distinct words, that a model is fitted on.
SAMPLE_TEXTS, SAMPLE_WORDS = 6_000, 40_000
LANDMARKS = 300
GAP_COST, REACH = 0.7, 6
#: Weight of a word in clean texts against one in toxic texts.
CLEAN_WEIGHT = 3.0

#: Letter classes: a to z with the digits and signs that stand for them, then the
#: second bytes of accented letters; other signs are left out of a word.
CLASSES = 38
_CODES = np.full(256, -1, dtype=np.int64)
for _sign, _letter in [*((chr(97 + i), chr(97 + i)) for i in range(26)), *zip("0134578@$!", "oieastbasi")]:
    _CODES[ord(_sign)] = ord(_letter) - 97
_CODES[65:91] = np.arange(26)
_CODES[0x80:0xC0] = 26 + np.arange(64) % (CLASSES - 26)

_STEPS = [(a, b) for b in range(2, REACH + 1) for a in range(1, b)]
_ENERGY = np.array([sum(GAP_COST ** (2 * b) * max(0, n - b) for _, b in _STEPS) for n in range(4096)])


def subsequences(codes: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(position, subsequence, weight) of all three-letter subsequences within a
    reach; word i has the codes from ``first[i]`` on."""
    end = np.repeat(first[1:], np.diff(first))
    for a, b in _STEPS:
        at = np.flatnonzero(np.arange(len(codes)) + b < end)
        yield at, (codes[at] * CLASSES + codes[at + a]) * CLASSES + codes[at + b], GAP_COST**b


def scale(first: np.ndarray) -> np.ndarray:
    """What makes a word's similarity to itself about one."""
    return 1 / np.sqrt(np.maximum(_ENERGY[np.minimum(np.diff(first), len(_ENERGY) - 1)], 1e-9))


def spelled(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The piece's distinct words: their letter codes, where each begins, the word
    of every occurrence, and each text's first occurrence."""
    starts, ends, first = piece.words(VISIBLE)
    _, at, word = np.unique(span_hashes(piece.prefix_hashes(LOWER), starts, ends), return_index=True, return_inverse=True)
    sizes = ends[at] - starts[at]
    begins = np.concatenate([[0], np.cumsum(sizes)])
    codes = _CODES[piece.data[np.repeat(starts[at] - begins[:-1], sizes) + np.arange(begins[-1])]]
    kept = np.concatenate([[0], np.cumsum(codes >= 0)])
    return codes[codes >= 0], kept[begins], word, first


@dataclass
class Model:
    """``table``: weight of each subsequence; ``bias``: of any word; ``judge``:
    logistic weights of a text's features."""

    table: np.ndarray
    bias: float
    judge: np.ndarray

    def margins(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        total = np.zeros(len(codes) + 1)
        for at, found, weight in subsequences(codes, first):
            total[at] += weight * self.table[found]
        return per_text(total[:-1], first) * scale(first) + self.bias

    def features(self, piece: Piece) -> np.ndarray:
        """For each text: one, the highest margin, and the margins above zero."""
        codes, begins, word, first = spelled(piece)
        out = np.zeros((len(piece), 3))
        out[:, 0], out[:, 1] = 1, -1
        if len(word):
            margin = self.margins(codes, begins)[word]
            filled = np.diff(first) > 0
            out[filled, 1] = np.clip(np.maximum.reduceat(margin, first[:-1][filled]), -1, 3)
            out[:, 2] = np.log1p(per_text(np.maximum(margin, 0), first))
        return out

    def scores(self, piece: Piece) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(piece) @ self.judge, -50, 50)))


def nystroem(codes: np.ndarray, first: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of all words by the landmarks ``marks``, and the table that turns
    weights in these coordinates into weights of subsequences."""
    where = np.full(len(first) - 1, -1)
    where[marks] = np.arange(len(marks))
    word, size = np.repeat(np.arange(len(first) - 1), np.diff(first)), scale(first)
    landmarks = np.zeros((CLASSES**3, len(marks)), dtype=np.float32)
    for at, found, weight in subsequences(codes, first):
        own = where[word[at]] >= 0
        np.add.at(landmarks, (found[own], where[word[at[own]]]), weight * size[word[at[own]]])
    kernel = np.zeros((len(first) - 1, len(marks)), dtype=np.float32)
    for at, found, weight in subsequences(codes, first):
        for i in range(0, len(at), 10_000):
            part = slice(i, i + 10_000)
            owner = word[at[part]]
            begins = np.flatnonzero(np.diff(owner, prepend=-1))
            kernel[owner[begins]] += weight * np.add.reduceat(landmarks[found[part]], begins, axis=0)
    kernel *= size[:, None].astype(np.float32)
    values, vectors = np.linalg.eigh(kernel[marks].astype(float))
    root = (vectors / np.sqrt(np.maximum(values, 1e-3 * values.max()))).astype(np.float32)
    return kernel @ root, landmarks @ root


def support_vectors(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """A linear machine with squared hinge loss. Each row of ``x`` is an example of
    both classes, with these weights. Newton steps over those inside the margin, a
    few thousand rows at a time."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inner, pull = penalty * np.eye(len(w)), np.zeros(len(w))
        for i in range(0, len(x), 4000):
            rows = x[i : i + 4000].astype(float)
            margin = rows @ w
            for_, against = toxic[i : i + 4000] * (margin < 1), clean[i : i + 4000] * (margin > -1)
            inner += (rows * (for_ + against)[:, None]).T @ rows
            pull += rows.T @ (for_ - against)
        new = np.linalg.solve(inner, pull)
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
    return w


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> Model:
    """A model of the labelled texts. Of each class, ``SAMPLE_TEXTS`` texts are used,
    chosen by a hash of the id, and of their words the ``SAMPLE_WORDS`` most common:
    these bounds alone fix what reaches the driver. Rows without an id, text or label
    are not learned from. Without texts of both classes, everything scores 0."""
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("__id")).agg(F.max(label_col).alias("__toxic"))
    chosen = [known.where(F.col("__toxic") == c).orderBy(F.xxhash64("__id"), "__id").limit(SAMPLE_TEXTS) for c in (0, 1)]
    sample = (docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text"))
              .join(F.broadcast(chosen[0].union(chosen[1])), "__id")
              .select("__text", "__toxic", (F.pmod(F.xxhash64("__id", F.lit(1)), F.lit(3)) == 0).alias("__judge")))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy().astype(np.int64)
            for piece in pieces(batch.column(0)):
                codes, begins, word, first = spelled(piece)
                text = np.repeat(np.arange(len(piece)), np.diff(first))
                once = np.unique(word * len(piece) + text) if len(word) else np.zeros(0, np.int64)
                found, bad = once // len(piece), toxic[once % len(piece) + piece.first]
                a, b = (np.bincount(found, x, len(begins) - 1) for x in (bad, 1 - bad))
                letters = codes.astype(np.uint8).tobytes()
                words = [letters[i:j] for i, j in zip(begins[:-1].tolist(), begins[1:].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(a), pa.array(b)], names=["word", "a", "b"])

    words = (sample.where("not __judge").select("__text", "__toxic").mapInArrow(spell, "word binary, a double, b double")
             .where("octet_length(word) > 2").groupBy("word").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
             .orderBy(F.desc(F.col("a") + F.col("b")), "word").limit(SAMPLE_WORDS).collect())
    a, b = (np.array([r[k] for r in words], dtype=float) for k in ("a", "b"))
    never = Model(np.zeros(CLASSES**3), -1.0, np.array([-50.0, 0, 0]))
    if not a.sum() or not b.sum():
        return never
    codes = np.frombuffer(b"".join(bytes(r.word) for r in words), np.uint8).astype(np.int64)
    first = np.concatenate([[0], np.cumsum([len(r.word) for r in words])])
    a, b = a / a.sum(), CLEAN_WEIGHT * b / b.sum()
    telling = np.argsort(b - a, kind="stable")[: LANDMARKS // 2]
    spread = np.linspace(0, len(words) - 1, LANDMARKS // 2).astype(int)
    x, table = nystroem(codes, first, np.unique(np.concatenate([telling, spread])))
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    w = support_vectors(x, a, b)
    model = Model(table @ w[:-1], w[-1], np.zeros(3))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(0)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(piece.first, len(piece)), *map(pa.array, model.features(piece).T)], names=["y", "one", "top", "above"])

    seen = np.array([list(r) for r in sample.where("__judge").select("__text", F.col("__toxic").cast("int")).mapInArrow(
        measure, "y int, one double, top double, above double").collect()], dtype=float).reshape(-1, 4)
    if len(np.unique(seen[:, 0])) < 2:
        return never
    return Model(model.table, model.bias, logistic(seen[:, 1:], seen[:, 0]))


def score(docs: DataFrame, model: Model, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each text is toxic. Empty and null texts
    get the score of a text without any suspicious word. All rows and columns stay;
    an existing column of the new name is replaced."""
    kept = docs.drop(name)
    at, shared = kept.columns.index(text_col), docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(at)):
                rows = batch.slice(piece.first, len(piece))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(shared.value.scores(piece))], names=[*rows.schema.names, name])

    return kept.mapInArrow(run, with_columns(kept, {name: "double"}))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure the model on."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2
