"""Removal of repeated byte strings by blockwise suffix sorting.

A byte is removed if a string of ``length`` bytes that covers it also starts
anywhere else. Such strings are neighbours once all suffixes are sorted, but the
suffixes of a whole corpus are never held together:

1. Suffixes are dealt into buckets by the smallest hash among the half-length
   strings at their head, so equal heads share a bucket. Neighbouring suffixes
   mostly have the same smallest string and travel as one slice of text.
2. Buckets that hold one slice, or copies of one slice only, are settled by counts.
3. The other buckets are sorted a few at a time. Ranks of the suffixes at a
   difference cover, a set of places modulo ``PERIOD`` such that any two suffixes
   reach it after the same number of steps, are worked out first. Suffixes are
   sorted by ``PERIOD`` bytes and ties, however long, by the rank at that step.

A block sends each different slice once. A bucket of more than ``LARGE_BUCKET``
slices, as around a passage that very many texts share, is divided by the whole
strings at the heads of its suffixes: 128-bit digests, of which equal ones meet.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridcast.llm.blocks import in_blocks, pack, ranges, unpack
from gridcast.llm.text import Piece, follow, mix, pieces, span_hashes, with_columns

SORTED_BYTES = 1 << 20
#: Slices beyond which a bucket is not sorted but divided further, by whole strings.
LARGE_BUCKET = 2_000

#: A perfect difference set: each step from 1 to 56 is one difference modulo 57.
PERIOD, COVER = 57, np.array([0, 1, 3, 13, 32, 36, 43, 52])

_IN_COVER = np.isin(np.arange(PERIOD), COVER)
#: After how many steps suffixes at places a and b, modulo the period, both reach it.
_STEPS = np.array([[next(s for s in range(PERIOD) if _IN_COVER[(a + s) % PERIOD] and _IN_COVER[(b + s) % PERIOD])
                    for b in range(PERIOD)] for a in range(PERIOD)])


def slices(piece: Piece, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, bucket, content) of the runs of suffix starts that share their
    smallest half-length string; ``content`` tells slices of a bucket apart."""
    half, size = length // 2, len(piece.data)
    reach = length - half + 1
    if size < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    sums, every = piece.prefix_hashes(), np.arange(size - half + 1)
    hashes = span_hashes(sums, every, every + half)
    ordered = np.full(-(-len(hashes) // reach) * reach, np.iinfo(np.uint64).max)
    ordered[: len(hashes)] = (hashes & np.uint64(0xFFFFFFFF00000000)) | every.astype(np.uint64)
    rows = ordered.reshape(-1, reach)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = size - length + 1
    smallest = (np.minimum(behind[:starts], ahead[reach - 1 : reach - 1 + starts]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    for end in piece.offsets[1:-1].tolist():
        smallest[max(0, end - length + 1) : end] = -1  # these would run into the next text
    edges = np.flatnonzero(np.diff(smallest, prepend=-2)) if starts else np.zeros(0, np.int64)
    last = np.append(edges[1:], starts) - 1
    edges, last = edges[smallest[edges] >= 0], last[smallest[edges] >= 0]
    place = smallest[edges]
    # The smallest of many hashes are all small; mixed again, they spread evenly.
    return edges, last, mix(hashes[place]), follow(span_hashes(sums, edges, last + length), (place - edges).astype(np.uint64))


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes of ``data``, of those at ``starts``, share their first
    ``length`` bytes with another."""
    padded = np.concatenate([data, np.zeros(length + PERIOD, np.uint8)])
    heads = np.lib.stride_tricks.sliding_window_view(padded, length)

    words = np.zeros(len(data) + PERIOD, np.uint64)  # eight bytes from each place on
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k : k + len(words)]

    def ranked(places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The order of the suffixes by ``width`` bytes, and their ranks."""
        order, ranks, ties = np.arange(len(places)), np.zeros(len(places), np.int64), np.arange(len(places))
        for at in range(0, width, 8):
            # Only suffixes that tie so far are sorted by their next eight bytes.
            begin = places[order[ties]] + at
            value = np.where(begin < len(words), words[np.minimum(begin, len(words) - 1)], np.uint64(0))
            if width - at < 8:
                value >>= np.uint64(8 * (8 - width + at))
            moved, rank = np.lexsort((value, ranks[ties])), ranks[ties]
            order[ties], value = order[ties[moved]], value[moved]
            begins = np.flatnonzero(np.append(True, (np.diff(rank) != 0) | (value[1:] != value[:-1]))[: len(ties)])
            sizes = np.diff(np.append(begins, len(ties)))
            ranks[ties] = np.repeat(ties[begins], sizes)
            ties = ties[np.repeat(sizes, sizes) > 1]
            if not len(ties):
                break
        return order, ranks

    places = np.flatnonzero(_IN_COVER[np.arange(len(data) + PERIOD) % PERIOD])
    places = places[places <= len(padded) - length]
    order, ranks = ranked(places, length)
    cover = np.zeros(len(padded), np.int64)
    cover[places[order]] = ranks

    order, group = ranked(starts, min(PERIOD, length))
    tied = np.flatnonzero(np.bincount(group, minlength=len(group))[group] > 1)
    order, group = starts[order[tied]], group[tied]
    tie, open_ = group.copy(), np.arange(len(order))
    while len(open_):
        # Split each group of ties by how its members compare with its middle one.
        begins = np.flatnonzero(np.diff(group[open_], prepend=-1))
        sizes = np.diff(np.append(begins, len(open_)))
        pivot, own = np.repeat(order[open_[begins + sizes // 2]], sizes), order[open_]
        step = _STEPS[own % PERIOD, pivot % PERIOD]
        side = np.sign(cover[own + step] - cover[pivot + step])
        moved = np.lexsort((side, group[open_]))
        order[open_], side, rank = own[moved], side[moved], group[open_]
        begins = np.flatnonzero((np.diff(rank, prepend=-1) != 0) | (np.diff(side, prepend=-2) != 0))
        sizes = np.diff(np.append(begins, len(open_)))
        group[open_] = np.repeat(open_[begins], sizes)
        open_ = open_[(side != 0) & (np.repeat(sizes, sizes) > 1)]

    pairs, same = np.flatnonzero(tie[1:] == tie[:-1]), np.zeros(len(padded), bool)
    for i in range(0, len(pairs), 50_000):
        at = pairs[i : i + 50_000]
        equal = at[(heads[order[at]] == heads[order[at + 1]]).all(axis=1)]
        same[order[equal]] = same[order[equal + 1]] = True
    return same[starts]


def joined(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans sorted by start, those that meet or overlap as one."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return starts[fresh], reach[np.append(fresh[1:], len(starts)) - 1]


def remove_repeats(docs: DataFrame, length: int = 200, text_col: str = "text") -> DataFrame:
    """``docs`` with four more columns: kept_bytes (the text's UTF-8 bytes without the
    removed ones), n_bytes, n_removed and n_spans (runs of removed bytes).

    Matches lie within one text each, may overlap, and are judged on the input. Every
    copy of a string goes, the first included. Null texts count as empty. All rows
    and columns are kept; repeated rows are copies of each other like any others.
    Existing columns of the new names are replaced."""
    new = {"kept_bytes": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    kept = docs.drop(*new)
    names, at = kept.columns, kept.columns.index(text_col) + 2
    dealt, count = in_blocks(kept, text_col=text_col)

    def texts(table: pa.Table) -> pa.Table:
        return table.sort_by("__place")

    def all_slices(table: pa.Table) -> list[tuple]:
        return [(piece, *slices(piece, length)) for piece in pieces(table.column(at), SORTED_BYTES // 2)]

    def ask(table: pa.Table) -> pa.Table:
        """For each bucket a block has slices of: how many, and their content if equal."""
        found = all_slices(texts(table))
        bucket, content = (np.concatenate([np.zeros(0, np.uint64), *(x[k] for x in found)]) for k in (3, 4))
        order = np.argsort(bucket, kind="stable")
        bucket, content = bucket[order], content[order]
        begins = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
        keys, times = bucket[begins], np.diff(np.append(begins, len(bucket)))
        if len(keys):
            alike = np.minimum.reduceat(content, begins) == np.maximum.reduceat(content, begins)
            content = np.where(alike, content[begins], np.uint64(0))
        cuts = ranges(keys, count)
        parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        return pa.table({
            "shard": pa.array([k for k, _, _ in parts], pa.int32()),
            "block": pa.array([table["__block"][0].as_py()] * len(parts), pa.int32()),
            "keys": pa.array([pack(keys[a:b]) for _, a, b in parts], pa.binary()),
            "content": pa.array([content[a:b].tobytes() for _, a, b in parts], pa.binary()),
            "times": pa.array([times[a:b].astype("<u4").tobytes() for _, a, b in parts], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        """Per bucket: 0 for a single slice, 1 for copies of one, 2 if it is to be
        sorted, 3 if it is too large for that."""
        keys = [unpack(x) for x in table["keys"].to_pylist()]
        found, where = np.unique(np.concatenate(keys), return_inverse=True)
        content = np.frombuffer(b"".join(table["content"].to_pylist()), np.uint64)
        times = np.bincount(where, np.frombuffer(b"".join(table["times"].to_pylist()), "<u4"))
        low, high = np.full(len(found), np.iinfo(np.uint64).max), np.zeros(len(found), np.uint64)
        np.minimum.at(low, where, content)
        np.maximum.at(high, where, content)
        verdict = np.where(times < 2, 0, np.where((low == high) & (low > 0), 1, np.where(times > LARGE_BUCKET, 3, 2))).astype(np.uint8)
        replies = np.split(verdict[where], np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"block": table["block"], "shard": table["shard"], "verdicts": pa.array([r.tobytes() for r in replies], pa.binary())})

    def settle(table: pa.Table, replies: pa.Table) -> pa.Table:
        """Spans already known to repeat, and one of each different slice (or, from
        large buckets, string) that is still to be compared with other blocks."""
        found = all_slices(texts(table))
        bucket = np.concatenate([np.zeros(0, np.uint64), *(x[3] for x in found)])
        verdicts = np.frombuffer(b"".join(replies.sort_by("shard")["verdicts"].to_pylist()), np.uint8)
        verdict = verdicts[np.unique(bucket, return_inverse=True)[1]] if len(bucket) else verdicts
        rows, done, block = [], 0, table["__block"][0].as_py()
        for piece, first, last, keys, content in found:
            own, done = verdict[done : done + len(first)], done + len(first)
            sort, large = own == 2, own == 3
            many = last[large] - first[large] + 1
            single = np.repeat(first[large] - np.cumsum(many) + many, many) + np.arange(many.sum())
            sums = piece.prefix_hashes() if len(single) else None
            halves = [span_hashes(sums, single + i, single + j) for i, j in ((0, length // 2), (length // 2, length))] if len(single) else [single.astype(np.uint64)] * 2
            digest = np.column_stack(halves).astype("<u8").tobytes()
            start, end = np.concatenate([first[sort], single]), np.concatenate([last[sort], single]) + length
            key = np.concatenate([keys[sort], follow(*halves)])
            _, lead, same, times = np.unique(np.concatenate([content[sort], key[sort.sum() :]]), return_index=True, return_inverse=True, return_counts=True)
            again = times[same] > 1
            known = np.concatenate([first[own == 1], start[again]]), np.concatenate([last[own == 1] + length, end[again]])
            # A gap of one byte keeps spans of adjacent texts apart.
            apart = np.searchsorted(piece.offsets, known[0], "right") - 1
            a, b = joined(known[0] + apart, known[1] + apart)
            apart = np.searchsorted(piece.offsets + np.arange(len(piece.offsets)), a, "right") - 1
            a, b, data = a - apart, b - apart, piece.data.tobytes()
            slices_of = [data[start[i] : end[i]] if i < sort.sum() else digest[16 * (i - sort.sum()) :][:16] for i in lead.tolist()]
            start, end, key = np.concatenate([a, start[lead]]), np.concatenate([b, end[lead]]), key[lead]
            text = np.searchsorted(piece.offsets, start, "right") - 1
            shard = np.searchsorted(np.array([(k << 64) // count for k in range(1, count)], np.uint64), key, "right")
            rows.append(pa.table({
                "shard": pa.array(np.concatenate([np.full(len(a), block % count), shard]), pa.int32()),
                "block": pa.array(np.full(len(start), block), pa.int32()),
                "key": np.concatenate([np.zeros(len(a), np.int64), key.view(np.int64)]), "text": pa.array(text + piece.first, pa.int32()),
                "start": pa.array(start - piece.offsets[text], pa.int32()), "end": pa.array(end - piece.offsets[text], pa.int32()),
                "slice": pa.array([None] * len(a) + slices_of, pa.binary())}))
        return pa.concat_tables(rows)

    def sort(table: pa.Table) -> pa.Table:
        """Spans of repeated strings, from whole buckets of about ``SORTED_BYTES``."""
        columns, slices_of = ["block", "text", "start", "end"], table["slice"].to_pylist()
        seen = Counter(slices_of)
        out = [table.filter(pa.array([x is None or seen[x] > 1 for x in slices_of])).select(columns)]
        last = {x: i for i, x in enumerate(slices_of) if x is not None and len(x) >= length}
        table = table.take(pa.array(last.values(), pa.int64())).sort_by("key")
        key, begin = table["key"].to_numpy(), table["start"].to_numpy()
        sizes = table["end"].to_numpy() - begin
        total, cuts, a = np.cumsum(sizes), np.flatnonzero(np.diff(key, append=key[-1:] + 1)) + 1, 0
        while a < len(key):
            far = np.searchsorted(total, (total[a - 1] if a else 0) + SORTED_BYTES, "right")
            b = int(cuts[min(np.searchsorted(cuts, max(far, a + 1)), len(cuts) - 1)])
            data = np.frombuffer(b"".join(table["slice"].slice(a, b - a).to_pylist()), np.uint8)
            offsets = np.concatenate([[0], np.cumsum(sizes[a:b])])
            many = sizes[a:b] - length + 1
            owner = np.repeat(np.arange(b - a), many)
            inner = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
            hit = repeated_starts(data, offsets[owner] + inner, length)
            owner, inner = owner[hit], inner[hit]
            edges = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(inner) != 1))[: len(owner)])
            rows, end = a + owner[edges], inner[np.append(edges[1:], len(owner)) - 1] if len(edges) else edges
            out.append(table.select(columns[:2]).take(pa.array(rows))
                       .append_column("start", pa.array(begin[rows] + inner[edges], pa.int32()))
                       .append_column("end", pa.array(begin[rows] + end + length, pa.int32())))
            a = b
        return pa.concat_tables(out)

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        """The texts of a block without what was found."""
        table, out = texts(table), {k: [] for k in new}
        spans = spans.sort_by("text")
        text, start, end = (spans[k].to_numpy() for k in ("text", "start", "end"))
        for piece in pieces(table.column(at)):
            first = np.searchsorted(text, np.arange(piece.first, piece.first + len(piece) + 1))
            for i, whole in enumerate(piece.texts()):
                own = slice(first[i], first[i + 1])
                a, b = joined(start[own], end[own])
                out["kept_bytes"].append(b"".join(whole[i:j] for i, j in zip([0, *b.tolist()], [*a.tolist(), len(whole)])))
                out["n_bytes"].append(len(whole))
                out["n_removed"].append(int((b - a).sum()))
                out["n_spans"].append(len(a))
        for name, values in out.items():
            table = table.append_column(name, pa.array(values, pa.binary() if name == "kept_bytes" else pa.int64()))
        return table.select([*names, *new])

    blocks = dealt.groupBy("__block")
    answers = (blocks.applyInArrow(ask, "shard int, block int, keys binary, content binary, times binary")
               .groupBy("shard").applyInArrow(answer, "block int, shard int, verdicts binary"))
    found = blocks.cogroup(answers.groupBy("block")).applyInArrow(
        settle, "shard int, block int, key long, text int, start int, end int, slice binary")
    spans = found.repartition(count, "shard").groupBy("shard").applyInArrow(sort, "block int, text int, start int, end int")
    return blocks.cogroup(spans.groupBy("block")).applyInArrow(cut, with_columns(kept, new))
