"""Near-duplicate documents by SimHash fingerprints and vantage-point search.

Fingerprints within ``distance`` differing bits are linked; linked documents form
classes. Two fingerprints that close agree on some of ``distance + 2`` bands of
bits, on two at least, so they meet in one of the shards that each pair of bands
makes. Within a shard, fingerprints are divided by their Hamming distance to a
vantage point. By the triangle inequality, only parts whose distances differ by
``distance`` or less can hold a pair; those overlapping parts are compared, after
further vantage points while that thins them out.

A shard of more than ``LARGE_SHARD`` fingerprints is spread over tasks in the same
way: by distance to a vantage point, each fingerprint also visiting the next parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.components import components
from gridcast.llm.text import pieces, with_columns
from gridcast.session import materialize

LARGE_SHARD = 20_000
COMPARED = 1 << 20


def fingerprint(texts: list[bytes], shingle: int) -> np.ndarray:
    """SimHash of each text: XXH64 (seed 42) of its lower-cased word shingles; a bit
    is set if more than half of the shingles set it. No words: zero."""
    from xxhash import xxh64_intdigest

    hashes, first = [], [0]
    for text in texts:
        words = text.lower().split()
        runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)] * bool(words)
        hashes += [xxh64_intdigest(run, 42) for run in runs]
        first.append(len(hashes))
    first = np.array(first)
    out, filled = np.zeros(len(texts), dtype=np.uint64), np.diff(first) > 0
    if filled.any():
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts = np.add.reduceat(bits, first[:-1][filled], axis=0, dtype=np.int32)
        majority = 2 * counts > np.diff(first)[filled][:, None]
        out[filled] = np.packbits(majority, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def with_fingerprints(docs: DataFrame, shingle: int = 3, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of the text as a signed 64-bit column."""
    kept = docs.drop(name)
    at = kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(at)):
                rows = batch.slice(piece.first, len(piece))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(fingerprint(list(piece.texts()), shingle).view(np.int64))],
                    names=[*rows.schema.names, name])

    return kept.mapInArrow(run, with_columns(kept, {name: "long"}))


def unite(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked items, and all that share their labels, their smallest label."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        target = np.arange(len(labels))
        np.minimum.at(target, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (target != target[target]).any():
            target = target[target]
        labels[:] = target[labels]


def link(values: np.ndarray, home: np.ndarray, distance: int) -> np.ndarray:
    """Labels of the fingerprints, equal for those joined by links of which one end
    at least is at home."""
    labels = np.arange(len(values))

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        step = max(1, COMPARED // max(len(b), 1))
        for i in range(0, len(a), step):
            near = np.bitwise_count(values[a[i : i + step], None] ^ values[None, b]) <= distance
            left, right = np.nonzero(near)
            unite(labels, a[i : i + step][left], b[right])

    def search(a: np.ndarray, b: np.ndarray) -> None:
        if len(a) * len(b) <= COMPARED // 16:
            return compare(a, b)
        vantage = values[a[len(a) // 2]]
        from_a, from_b = np.bitwise_count(values[a] ^ vantage), np.bitwise_count(values[b] ^ vantage)
        parts = [(a[from_a == d], b[np.abs(from_b.astype(int) - int(d)) <= distance]) for d in np.unique(from_a)]
        if sum(len(x) * len(y) for x, y in parts) > 0.7 * len(a) * len(b):
            return compare(a, b)
        for x, y in parts:
            search(x, y)

    search(np.flatnonzero(home), np.arange(len(values)))
    return labels


def links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """(a, b): enough links between distinct fingerprints (a column ``fingerprint``)
    to join all that are ``distance`` or fewer bits apart, at most one for each
    fingerprint in a shard."""
    bands = distance + 2
    edges = [64 * k // bands for k in range(bands + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    shards = [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(masks, 2)]
    value = F.col("fingerprint")
    sharded = fingerprints.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(k), value.bitwiseAND(F.lit(mask))) for k, mask in enumerate(shards)])).alias("shard"))
    sizes = sharded.groupBy("shard").agg(F.count("*").alias("size")).where("size > 1")
    part = F.bit_count(value.bitwiseXOR(F.xxhash64("shard"))).cast("int")
    spread = (sharded.join(sizes, "shard")
              .withColumn("own", F.when(F.col("size") > LARGE_SHARD, part).otherwise(0))
              .withColumn("part", F.explode(F.when(F.col("size") > LARGE_SHARD, F.sequence("own", F.col("own") + distance))
                                            .otherwise(F.array(F.lit(0)))))
              .select("shard", "part", "fingerprint", (F.col("own") == F.col("part")).alias("home")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def settled(last: bool) -> Iterator[pa.RecordBatch]:
            """Link the shards that are complete; hold back the one still coming."""
            table = pa.Table.from_batches(held)
            shard, part, values, home = (c.to_numpy() for c in table.columns)
            cuts = np.flatnonzero((np.diff(shard) != 0) | (np.diff(part) != 0)) + 1
            cuts = np.concatenate([[0], cuts, [len(shard)] if last else []]).astype(int)
            a, b = [], []
            for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                found = values[i:j][link(values[i:j].view(np.uint64), home[i:j], distance)]
                linked = found != values[i:j]
                a.append(values[i:j][linked])
                b.append(found[linked])
            held[:] = [] if last else table.slice(cuts[-1]).combine_chunks().to_batches()
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            same = held and held[0].column(0)[0] == batch.column(0)[-1] and held[0].column(1)[0] == batch.column(1)[-1]
            held.append(batch)
            if not same:
                yield from settled(last=False)
        if held:
            yield from settled(last=True)

    return (spread.repartition("shard", "part").sortWithinPartitions("shard", "part")
            .mapInArrow(run, "a long, b long").distinct())


def linked_fingerprints(docs: DataFrame, shingle: int, distance: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The id and fingerprint of each row, and (fingerprint, least, root): each distinct
    fingerprint with its smallest id and its class."""
    marked = materialize(with_fingerprints(docs.select(id_col, text_col), shingle, text_col).drop(text_col), "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min(id_col).alias("least")), "distinct-fingerprints")
    roots = components(links(distinct.select("fingerprint"), distance))
    return marked, distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicate_classes(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, fingerprint (signed 64-bit) and component_id,
    the smallest id among all documents reachable over links.

    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows and equal texts share a class. Null ids are ignored when the
    smallest is sought; a class of null ids only has a null component_id. Copies are
    counted once: the search sees each distinct fingerprint a single time."""
    marked, joined = linked_fingerprints(docs, shingle, distance, id_col, text_col)
    smallest = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = materialize(joined.join(smallest, "root").select("fingerprint", "component_id"), "duplicate-classes")
    return marked.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near duplicates: one with the smallest
    id. Different texts that share an id are told apart by their fingerprints."""
    _, joined = linked_fingerprints(docs, shingle, distance, id_col, text_col)
    first = F.min(F.struct(F.col("least").isNull().alias("nameless"), "least", "fingerprint"))
    chosen = materialize(joined.groupBy("root").agg(first.alias("first")).select(
        F.col("first.least").alias("__least"), F.col("first.fingerprint").alias("__chosen")), "chosen-documents")
    marked = with_fingerprints(docs, shingle, text_col, "__fingerprint")
    found = marked.join(chosen, (marked["__fingerprint"] == chosen["__chosen"]) & marked[id_col].eqNullSafe(chosen["__least"]))
    once = Window.partitionBy("__chosen").orderBy(F.xxhash64(text_col))
    return found.withColumn("__row", F.row_number().over(once)).where("__row = 1").select(docs.columns)
