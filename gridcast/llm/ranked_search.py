"""Ranked lexical search of a set of queries in all documents.

Each task indexes its documents for the queries' terms: one row per shard of
documents, with a posting list per term. A query is then answered shard by shard. Its
short lists are summed into one list of accumulators; that list and the long ones
each know their greatest score in every window of documents. Windows are taken by the
sum of those bounds, and once it falls below the k-th best score found, the rest of
the shard is skipped. All arithmetic is on integers, so scores don't depend on
the shards or their order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.text import ALPHANUMERIC, LOWER, Piece, per_text, span_hashes
from gridcast.llm.windows import windows
from gridcast.session import materialize

#: Documents per shard, and postings after which a shard ends early.
SHARD_DOCS, SHARD_POSTINGS = 1 << 15, 1 << 21
#: Documents whose scores are bounded together.
WINDOW = 256
#: Lists with fewer postings than this share of a shard's windows are summed up first.
SHORT = 0.5
#: Terms of queries that are searched in one pass over the documents.
BLOCK_TERMS = 500_000


def word_ends(data: np.ndarray) -> np.ndarray:
    """Where a text may be cut without dividing a word."""
    return np.flatnonzero(~ALPHANUMERIC[data][:-1]) + 1


def terms(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a piece's terms, and where each text's terms begin."""
    starts, ends, first = piece.words(ALPHANUMERIC)
    return span_hashes(piece.prefix_hashes(LOWER), starts, ends), first


# --- queries --------------------------------------------------------------------------

def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, term): the distinct terms of every query, as hashes."""
    id_type = queries.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in windows(batch.column(1), word_ends):
                found, first = terms(piece)
                rows = piece.first + np.repeat(np.arange(len(piece)), np.diff(first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(found.view(np.int64))], names=["item", "term"])

    return queries.select(id_col, text_col).mapInArrow(run, f"item {id_type}, term long").distinct()


def query_blocks(found: DataFrame, limit: int = BLOCK_TERMS) -> Iterator[DataFrame]:
    """The queries in blocks of at most ``limit`` terms, or one query if it has more."""
    total, items = found.agg(F.count("*"), F.count_distinct(F.struct("item"))).first()
    blocks = -(-total // limit)
    while blocks > 1:
        block = F.pmod(F.xxhash64("item"), F.lit(blocks))
        sizes = found.groupBy(block.alias("block")).agg(F.count("*").alias("n"), F.count_distinct(F.struct("item")).alias("items")).collect()
        if blocks >= 64 * items or all(r.n <= limit or r["items"] == 1 for r in sizes):
            for r in sizes:
                yield found.where(block == r.block)
            return
        blocks *= 2
    if total:
        yield found


# --- the index ------------------------------------------------------------------------

INDEX = "n_terms binary, terms binary, ends binary, docs binary, counts binary, total long, worded long"


def index(docs: DataFrame, vocabulary: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """One row per shard: the ids of its documents, how many terms each has, and for
    every term of ``vocabulary`` (sorted hashes) that occurs, the documents holding it
    and how often. ``total`` and ``worded`` count all terms and the documents with any."""
    id_type = docs.schema[id_col].dataType.simpleString()
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known.value
        ids: list[pa.Array] = []
        sizes: list[np.ndarray] = []
        keys: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        n_docs = n_postings = 0

        def shard() -> pa.RecordBatch:
            key, which = np.unique(np.concatenate(keys), return_inverse=True)
            times = np.bincount(which, np.concatenate(counts), len(key)).astype(np.int64)
            term, doc = key >> 32, (key & 0xFFFFFFFF).astype(np.int32)
            heads = np.flatnonzero(np.diff(term, prepend=-1))
            length = np.zeros(n_docs, np.int64)
            for at, found in sizes:
                length[at : at + len(found)] += found
            binary = [length, vocabulary[term[heads]], np.append(heads, len(term))[1:].astype(np.int64), doc, times]
            column = pa.concat_arrays(ids)
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column),
                 *(pa.array([x.tobytes()], pa.binary()) for x in binary),
                 pa.array([int(length.sum())]), pa.array([int((length > 0).sum())])],
                names=["ids", "n_terms", "terms", "ends", "docs", "counts", "total", "worded"])

        for batch in batches:
            done = 0  # rows of this batch that the open shard or an earlier one holds
            for piece in windows(batch.column(1), word_ends):
                if piece.first >= done and (n_docs >= SHARD_DOCS or n_postings >= SHARD_POSTINGS):
                    yield shard()
                    ids, sizes, keys, counts, n_docs, n_postings = [], [], [], [], 0, 0
                if piece.first >= done:
                    ids.append(batch.column(0).slice(piece.first, len(piece)))
                    n_docs += len(piece)
                    done = piece.first + len(piece)
                base = n_docs - len(piece)
                found, first = terms(piece)
                sizes.append((base, np.diff(first)))
                at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
                hit = np.flatnonzero(vocabulary[at] == found)
                doc = base + np.searchsorted(first, hit, "right") - 1
                key, times = np.unique(at[hit] << 32 | doc, return_counts=True)
                keys.append(key)
                counts.append(times)
                n_postings += len(key)
        if n_docs:
            yield shard()

    return docs.select(id_col, text_col).mapInArrow(run, f"ids array<{id_type}>, {INDEX}")


def document_counts(shards: DataFrame) -> DataFrame:
    """(term, df): how many documents hold each indexed term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, ends in zip(batch.column(0), batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(found.as_buffer(), np.int64)),
                     pa.array(np.diff(np.frombuffer(ends.as_buffer(), np.int64), prepend=0))], names=["term", "df"])

    return shards.select("terms", "ends").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))


# --- search ---------------------------------------------------------------------------

@dataclass
class Scored:
    """Documents in order, the score that each gains here, and the greatest score, 0
    at least, in every window of documents. ``edges`` are the windows' places."""

    docs: np.ndarray
    scores: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, docs: np.ndarray, scores: np.ndarray, n_windows: int) -> Scored:
        edges = np.searchsorted(docs, np.arange(n_windows + 1) * WINDOW)
        bounds = np.zeros(n_windows, np.int64)
        np.maximum.at(bounds, docs // WINDOW, scores)
        return cls(docs, scores, edges, bounds)


def summed(lists: list[Scored], n_windows: int) -> Scored:
    """Several lists as one, term after term: each document with its scores added up."""
    docs, which = np.unique(np.concatenate([x.docs for x in lists]), return_inverse=True)
    scores = np.zeros(len(docs), np.int64)
    np.add.at(scores, which, np.concatenate([x.scores for x in lists]))
    return Scored.of(docs, scores, n_windows)


def best_documents(lists: list[Scored], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Every document of a shard that can be among the k best, with its score: those
    of the k-th best score or more, ties included, and above 0."""
    n_windows = -(-n_docs // WINDOW)
    short = [x for x in lists if len(x.docs) < SHORT * n_windows]
    if len(short) > 1:
        lists = [x for x in lists if len(x.docs) >= SHORT * n_windows] + [summed(short, n_windows)]
    bounds = np.sum([x.bounds for x in lists], axis=0)
    docs, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    for w in np.argsort(-bounds, kind="stable").tolist():
        if bounds[w] < least:
            break
        window = np.zeros(WINDOW, np.int64)
        for x in lists:
            a, b = x.edges[w], x.edges[w + 1]
            window[x.docs[a:b] - w * WINDOW] += x.scores[a:b]
        found = np.flatnonzero(window >= least)
        docs, scores = np.append(docs, found + w * WINDOW), np.append(scores, window[found])
        if len(scores) >= k:
            least = max(1, int(np.partition(scores, -k)[-k]))
            keep = scores >= least
            docs, scores = docs[keep], scores[keep]
    return docs, scores


def search_shard(shard: dict, items: list[tuple[int, np.ndarray]], weights: dict[int, int], n: int, total: int,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(item, documents, scores) of every query with a hit in the shard."""
    length, found, ends, docs, counts = (
        np.frombuffer(shard[c], d) for c, d in (("n_terms", np.int64), ("terms", np.int64), ("ends", np.int64),
                                                ("docs", np.int32), ("counts", np.int64)))
    if not len(found):
        return
    n_windows = -(-len(length) // WINDOW)
    # A document's length against the mean one, in hundredths.
    m = 10 + (90 * length * n) // max(total, 1)
    place = {term: i for i, term in enumerate(found.tolist())}
    lists: dict[int, Scored] = {}

    def scored(i: int) -> Scored:
        if i not in lists:
            a, b = int(ends[i - 1]) if i else 0, int(ends[i])
            tf = counts[a:b]
            lists[i] = Scored.of(docs[a:b], weights[int(found[i])] * ((1_000_000_000 * tf) // (1000 * tf + 8 * m[docs[a:b]])), n_windows)
        return lists[i]

    for item, wanted in items:
        here = [scored(place[t]) for t in wanted.tolist() if t in place]
        if here:
            best, scores = best_documents(here, len(length), k)
            if len(best):
                yield item, best, scores


def _search_block(docs: DataFrame, block: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    pairs = block.groupBy("item").agg(F.collect_list("term").alias("terms")).collect()
    vocabulary = np.unique(np.concatenate([np.array(r.terms, np.int64) for r in pairs]).view(np.uint64))
    shards = materialize(index(docs, vocabulary, id_col, text_col), "search-index")
    n, total = shards.agg(F.coalesce(F.sum("worded"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    weights = {r.term: math.floor(1000 * math.log((2 * n + 2) / (2 * r.df + 1))) for r in document_counts(shards).collect()}
    items = [(i, np.array(r.terms, np.int64)) for i, r in enumerate(pairs)]
    sent = spark.sparkContext.broadcast((items, weights))
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = sent.value
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column(0)[row].values
                shard = {name: batch.column(name)[row].as_buffer() for name in ("n_terms", "terms", "ends", "docs", "counts")}
                for item, best, scores in search_shard(shard, items, weights, n, total, k):
                    hits = pa.table([ids.take(pa.array(best)), pa.array(scores)], names=["id", "score"])
                    hits = hits.take(pc.sort_indices(hits, [("score", "descending"), ("id", "ascending")])[:k]).combine_chunks()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item] * len(hits), pa.int32()), *(c.chunk(0) for c in hits.columns)], names=["number", id_col, "score"])

    hits = (shards.select("ids", "n_terms", "terms", "ends", "docs", "counts")
            .mapInArrow(run, f"number int, `{id_col}` {id_type}, score long"))
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.col(id_col).asc_nulls_last())
    top = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(pairs)], f"number int, item {block.schema['item'].dataType.simpleString()}")
    return top.join(F.broadcast(names), "number").select("item", "rank", id_col, "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS, id_col: str = "doc_id",
           query_id: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of every query: query id, rank (from 1), document id
    and score, which is above 0; equal scores rank by ascending id, null ids last.

    A term is a run of letters and digits, A-Z in lower case. A rare term weighs more
    (one that over half the documents hold counts against a document), repeats count
    ever less, and long documents need more of them. Null and empty texts match
    nothing. Repeated documents rank row by row; rows that share a query id are one
    query with the terms of all. Empty tables give an empty result.

    Queries are searched in blocks of ``block_terms`` terms, which bounds what the
    driver and the tasks hold of them."""
    wanted = materialize(query_terms(queries, query_id, text_col), "query-terms")
    found = [_search_block(docs, block, k, id_col, text_col) for block in query_blocks(wanted, block_terms)]
    if not found:
        types = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c, df in ((query_id, queries), (id_col, docs))]
        return docs.sparkSession.createDataFrame([], f"{types[0]}, rank int, {types[1]}, score long")
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.withColumnRenamed("item", query_id)
