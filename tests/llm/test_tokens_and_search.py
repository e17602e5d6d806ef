"""Packing, alignment of two tokenizers and ranked search against plain computations."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gridcast.llm import alignment, packing, ranked_search
from gridcast.llm.windows import library_encoding, safe_cuts, windows

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, PIECES, TOKENIZER = (os.path.join(FOLDER, n) for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model", "byte_bpe_50k.json"))
# Made-up texts with white space, signs and special tokens in odd places.
ODD = ["", " ", "  a", "a  b ", "a \n b", "\x1c x \x1f", "I'm  don't", "<|endoftext|> a<|endoftext|> b</s>", "é　 ñ  z", "\xa0 y",
       "🙂🙂 \r\n\r\n x", "\x00 b", "a ▁ b", "x;\r\n\ty " * 40, "no,spaces\nhere;" * 30]


@pytest.fixture
def texts(spark, docs):
    return docs.select("doc_id", "text", "lang").union(spark.createDataFrame(
        [(100 + i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, lang string"))


def rows_of(df):
    return [(r.doc_id, r.text or "") for r in df.collect()]


def the_tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER)


@pytest.mark.parametrize("limit", [1, 7, 50])
def test_tokens_of_windows_are_those_of_the_text(limit):
    encoding, found = library_encoding(RANKS), defaultdict(list)
    for piece in windows(pa.array(ODD), safe_cuts, limit):
        for i, text in enumerate(piece.texts(), piece.first):
            found[i] += encoding.encode_ordinary(text.decode())
    assert [found[i] for i in range(len(ODD))] == [encoding.encode_ordinary(t) for t in ODD]


# --- packing --------------------------------------------------------------------------

@pytest.mark.parametrize("size", [16, 1024])
def test_every_piece_has_its_place(spark, texts, size):
    special = {"<|endoftext|>": 50256}
    packed = packing.pack(texts, RANKS, size, special=special).collect()
    expected, total = Counter(), 0
    for i, text in rows_of(texts):
        ids = the_tokenizer().encode(text, add_special_tokens=False).ids + [2]
        first, total = len(ids) % size or size, total + len(ids)
        for k, start in enumerate([0, *range(first, len(ids), size)]):
            part = ids[start : start + size if k else first]
            expected[i, k, start, len(part), np.array(part, "<u4").tobytes()] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.token_ids)) for r in packed) == expected
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= size
    assert len(sequences) <= -(-total // size) + 1
    assert packing.pack(texts.limit(0), RANKS, size).count() == 0


def test_plans_hold_every_length_and_waste_little():
    rng = np.random.default_rng(3)
    for top, many in ((800, 40), (800, 5000), (100, 3000), (1024, 1), (1024, 5000)):
        counts = np.zeros(1025, np.int64)
        counts[1:top] = rng.integers(0, many + 1, top - 1)
        counts[1024] = 3
        plan, held = packing.plan(counts), np.zeros(1025, np.int64)
        for lengths, times in plan:
            assert sum(lengths) <= 1024 and times > 0
            for length in lengths:
                held[length] += times
        assert (held == counts).all()
        # Nothing fits beside very long documents, so plans that hold them waste more.
        assert sum(times for _, times in plan) <= (1.02 if top > 800 else 1.001) * (counts @ np.arange(1025)) / 1024 + 5
    assert packing.plan(np.zeros(1025, np.int64)) == []
    # Three lengths of which only pairs fit: one long and one short each.
    counts = np.bincount([700] * 50 + [324] * 50, minlength=1025)
    assert packing.plan(counts) == [((700, 324), 50)]


# --- alignment ------------------------------------------------------------------------

@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(RANKS, PIECES)


def plain_groups(aligner, text):
    """Group text and links, by walking over both token lists."""
    if not text or "▁" in text:
        return "", []
    a, b = aligner.first.encode_ordinary(" " + text), aligner.second.encode(text)
    groups, links, left, right, x, y = [], [], [], [], 0, 0
    b = b[::-1]
    for i in a:
        left.append(i)
        x += aligner.a_sizes[i]
        while b and y < x:
            right.append(b.pop())
            y += aligner.b_sizes[right[-1]]
        if x == y:
            groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
            links.append((left[-1], right[-1]))
            left, right = [], []
    assert not left and not right and not b
    return ";".join(groups), links


@pytest.mark.parametrize("range_bytes", [30, 1 << 16])
def test_groups_and_agreement(spark, texts, aligner, range_bytes):
    aligned = alignment.align(texts, RANKS, PIECES, range_bytes).persist()
    plain = [(i, *plain_groups(aligner, text)) for i, text in rows_of(texts)]
    assert Counter((r.doc_id, r.groups.decode(), r.n_groups) for r in aligned.collect()) == Counter(
        (i, groups, len(links)) for i, groups, links in plain)
    seen = Counter(link for _, _, links in plain for link in links)
    most = Counter()
    for (_, b), n in seen.items():
        most[b] = max(most[b], n)
    assert Counter((r.doc_id, r.n_best, r.count_sum) for r in alignment.link_agreement(aligned, PIECES).collect()) == Counter(
        (i, sum(seen[x] == most[x[1]] for x in links), sum(seen[x] for x in links)) for i, _, links in plain)
    empty = alignment.align(texts.limit(0), RANKS, PIECES)
    assert alignment.link_agreement(empty, PIECES).count() == 0


def test_fragments_join_in_any_order(aligner):
    text = "Ein längerer, zusammenhängender Text;\r\nwith unusual words: antidisestablishmentarianism " * 3
    a, _ = aligner.tokens_of_first([" " + text])
    b, _ = aligner.tokens_of_second([text])
    tokens = alignment.Tokens(a, np.cumsum(aligner.a_sizes[a]), b, np.cumsum(aligner.b_sizes[b]))
    whole, rng = plain_groups(aligner, text)[0] + ";", random.Random(4)
    for _ in range(40):
        # Cut both token lists anywhere, each at places of its own, then join neighbours at random.
        cuts = [sorted(rng.choices(range(len(x) + 1), k=6)) for x in (a, b)]
        parts = [aligner.fragment(tokens.between(slice(*x), slice(*y)))
                 for x, y in zip(*(zip([0, *c], [*c, None]) for c in cuts))]
        while len(parts) > 1:
            k = rng.randrange(len(parts) - 1)
            parts[k : k + 2] = [aligner.join(parts[k], parts[k + 1])]
        assert aligner.whole(parts[0]).text.decode() == whole


# --- ranked search ----------------------------------------------------------------------

def terms_of(text):
    lower = (text or "").encode().translate(bytes(c + 32 if 65 <= c <= 90 else c for c in range(256)))
    return Counter(re.findall(rb"[0-9A-Za-z\x80-\xff]+", lower))


def plain_search(docs, queries, k):
    found = [(i, terms_of(text)) for i, text in docs]
    sizes = [sum(t.values()) for _, t in found]
    n, total = sum(map(bool, sizes)), sum(sizes)
    df = Counter(t for _, terms in found for t in terms)
    wanted, out = defaultdict(set), set()
    for item, text in queries:
        wanted[item] |= set(terms_of(text))
    for item, terms in wanted.items():
        scores = []
        for (i, has), size in zip(found, sizes):
            m = 10 + (90 * size * n) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * has[t] // (1000 * has[t] + 8 * m))
                        for t in terms if has[t])
            scores.append((-score, i is None, i))
        out |= {(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)}
    return out


def test_search_equals_scoring_everything(spark, texts):
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(30000)]
    more = [(1000 + i, " ".join(words[i * 20 : i * 20 + rng.randint(0, 40)]), "x") for i in range(1500)]
    docs = texts.union(spark.createDataFrame(more, "doc_id long, text string, lang string"))
    queries = [(1, "The FOX w1 w2 w7"), (2, None), (2, "w3 w3 w900, w5"), (3, ""), (None, "id lazy là"), (4, " ".join(words[:200])), (5, "absent")]
    table = spark.createDataFrame([(i, t, i) for i, t in queries], "item_id long, text string, doc_id long")
    expected = plain_search([(r.doc_id, r.text) for r in docs.collect()], queries, 7)
    for block in (500_000, 5):
        found = ranked_search.search(docs, table, 7, block)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert {tuple(r) for r in found.collect()} == expected
    assert ranked_search.search(docs.limit(0), table).count() == 0
    assert ranked_search.search(docs, table.limit(0)).count() == 0
    assert ranked_search.search(docs, table.where("doc_id = 5")).count() == 0


def test_best_documents_are_exact_with_skipping():
    rng = np.random.default_rng(6)
    for _ in range(30):
        n_docs, lists = 3000, []
        total = np.zeros(n_docs, np.int64)
        for size in rng.integers(1, 2500, 8).tolist() + [1, 2, 3]:
            docs = np.sort(rng.choice(n_docs, size, replace=False))
            scores = rng.integers(-3, 40, size) // (1 + size // 500)
            total[docs] += scores
            lists.append(ranked_search.Scored.of(docs, scores, -(-n_docs // ranked_search.WINDOW)))
        found, scores = ranked_search.best_documents(lists, n_docs, 5)
        least = max(1, np.sort(total)[-5])
        assert dict(zip(found.tolist(), scores.tolist())) == {i: int(s) for i, s in enumerate(total) if s >= least}
