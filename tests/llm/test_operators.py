"""Corpus operators against plain computations on small, odd rows."""

import hashlib
import os
import random
import re
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from gridcast.llm import (bpe, components, decontamination, language_model, quality, revisits, sentences,
                          simhash, suffixes, token_counts, toxicity)
from pyspark.sql import functions as F

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rows_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def by_row(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(RANKS)


ODD = ["", " ", "  a", "a  b ", "a \n b", "\x1c x \x1f", "I'm  don't", "<|endoftext|> a<|endoftext|>", "é　ñ    z", "🙂🙂 \r\n\r\n x", "1234 abc_5"]


def test_token_ids_equal_the_library(spark, docs, vocabulary):
    import tiktoken

    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string"))
    expected = Counter()
    for i, text in rows_of(texts):
        ids = np.array(library.encode_ordinary(text), "<u4")
        expected[i, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()] += 1
    assert by_row(bpe.round_trip_digests(texts, RANKS), "*") == expected


def test_appends_and_edits_equal_a_fresh_encoding(vocabulary):
    rng = random.Random(5)
    encoder = bpe.PrefixEncoder(vocabulary, b"reconsideration")
    for _ in range(60):
        start = rng.randint(0, len(encoder.data))
        encoder.replace(start, rng.randint(start, len(encoder.data)), bytes(rng.choices(b"aeinrst ", k=rng.randint(0, 6))))
        assert encoder.tokens() == vocabulary.merged(encoder.data)


def test_token_counts_equal_the_library(spark, docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string"))
    sizes = [(i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in rows_of(texts)]
    assert by_row(token_counts.count_tokens(texts, TOKENIZER), "*") == Counter((*s, s[2] > 512) for s in sizes)


def test_repeated_bytes(docs):
    texts = [(i, t.encode()) for i, t in rows_of(docs)]
    seen = Counter(t[k : k + 200] for _, t in texts for k in range(len(t) - 199))
    expected = Counter()
    for i, text in texts:
        keep = np.ones(len(text), bool)
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                keep[k : k + 200] = False
        expected[i, len(text), int((~keep).sum()), np.frombuffer(text, np.uint8)[keep].tobytes()] += 1
    found = suffixes.remove_repeats(docs)
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept_bytes)) for r in found.collect()) == expected
    assert found.columns[:5] == docs.columns


@pytest.mark.parametrize("letters, length", [(1, 200), (2, 12), (3, 60), (4, 9)])
def test_suffix_sort_finds_repeated_heads(letters, length):
    data = np.random.default_rng(letters).integers(97, 97 + letters, 3000).astype(np.uint8)
    data[1500:2250] = data[:750]
    starts = np.arange(len(data) - length + 1)
    heads = [data[i : i + length].tobytes() for i in starts]
    times = Counter(heads)
    assert (suffixes.repeated_starts(data, starts, length) == [times[h] > 1 for h in heads]).all()


def test_large_buckets_give_the_same_result(docs, monkeypatch):
    whole = by_row(suffixes.remove_repeats(docs), "doc_id", "n_removed", "n_spans")
    monkeypatch.setattr(suffixes, "LARGE_BUCKET", 1)
    assert by_row(suffixes.remove_repeats(docs), "doc_id", "n_removed", "n_spans") == whole


def test_near_duplicates(spark, monkeypatch):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(60)]
    values = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 5))) for b in base for _ in range(8)}
    near = {v: [w for w in values if (v ^ w).bit_count() <= 3] for v in values}

    def reach(v, seen):
        todo = [v]
        while todo:
            todo += [w for w in near[todo.pop()] if w not in seen and not seen.add(w)]
        return frozenset(seen)

    expected = {reach(v, {v}) for v in values}
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    for large in (20_000, 2):
        monkeypatch.setattr(simhash, "LARGE_SHARD", large)
        found = components.components(simhash.links(spark.createDataFrame(signed, "fingerprint long"), 3)).collect()
        roots = {r.node: r.root for r in found}
        groups = {}
        for (v,) in signed:
            groups.setdefault(roots.get(v, v), set()).add(v % 2**64)
        assert {frozenset(g) for g in groups.values()} == expected


def test_one_document_of_each_class_stays(docs):
    classes = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_classes(docs).collect()}
    assert {(2, 1), (4, 3), (5, 3), (6, 6), (None, None)} <= classes
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({c for _, c in classes})


def test_different_texts_with_one_id_both_stay(spark):
    # Made up: four unlike texts, two of them under one id and two without, and a copy of each.
    texts = [" ".join(f"{c}{k * k}" for k in range(60)) for c in "abcd"]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), *((7 + k, t) for k, t in enumerate(texts[:3])), (None, texts[3])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert by_row(kept, "doc_id", "text") == Counter([(1, texts[0]), (1, texts[1]), (9, texts[2]), (None, texts[3])])


def test_components_of_a_long_chain(spark):
    found = components.components(spark.range(1, 60).selectExpr("id as a", "id - 1 as b")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 0) for i in range(1, 60)}


@pytest.mark.parametrize("window", [10, 3])
def test_benchmark_matches(spark, docs, window):
    items = [(1, "quick brown FOX jumps over the lazy dog then it sleeps"), (2, "under a tree"), (3, None), (4, "..."), (None, "no id here"), (5, "word5")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda text: re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    expected = Counter()
    for i, text in rows_of(docs):
        body, hit, found = words(text), set(), set()
        for key, item in items:
            item = words(item)
            size = min(window, len(item))
            heads = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if size else ()
            for k in range(len(body)):
                if tuple(body[k : k + size]) in heads:
                    hit |= set(range(k, k + size))
                    found |= {key} - {None}
        expected[i, len(body), len(hit), tuple(sorted(map(str, found)))] += 1
    found = decontamination.find_matches(docs, benchmark, window)
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.hit_items)) for r in found.collect()) == expected
    cleaned = decontamination.remove_matches(docs, benchmark, window)
    assert cleaned.columns == docs.columns
    assert "No id here" not in {r.text for r in cleaned.collect()}


def test_repeated_passages_keep_their_first_occurrence(docs):
    found = {r.doc_id: r for r in sentences.remove_repeats(docs, 3).where("doc_id in (1, 2, 4, 9)").collect()}
    assert (found[1].n_sentences, found[1].n_removed) == (9, 6)  # its own repetitions of the first three
    assert found[2].n_removed == 9 and found[2].text.isspace()
    assert found[9].text.strip() == "One more sentence." and found[4].text is None


@pytest.mark.parametrize("breaks, size", [((), 51), ((), 400), ((70,), 140), ((0, 100), 100), ((0, 60, 120), 120)])
def test_long_passages_of_few_sentences_go(spark, breaks, size):
    # Made up: invented words, with one passage in both texts of a pair and a short text that is there twice.
    rng = random.Random(size)
    words = lambda n: ["".join(rng.choices("aeiourstln", k=7)) for _ in range(n)]
    rows = []
    for i in range(0, 40, 2):
        passage = words(size)
        shared = " ".join(w + "." * (k + 1 in breaks) for k, w in enumerate(passage))
        rows += [(i + k, " ".join(words(30)) + "." * (0 in breaks) + f" {shared} " + " ".join(words(30)), passage) for k in (0, 1)]
    found = {r.doc_id: r.text for r in sentences.remove_repeats(spark.createDataFrame(
        [r[:2] for r in rows] + [(100, "Only these words."), (101, "Only these words.")], "doc_id long, text string")).collect()}
    assert (found[100], found[101]) == ("Only these words.", "")
    for i, text, passage in rows:
        left = re.findall(r"\w+", found[i])
        if i % 2 == 0:
            assert found[i] == text
        else:
            assert len(left) - 60 <= min(size - sentences.LEAST, 4 * sentences.WINDOW)
            assert set(re.findall(r"\w+", text)) - set(passage) <= set(left)
            assert 0 not in breaks or not set(passage) & set(left)


def test_rows_that_share_an_id_keep_their_own_text(spark):
    passage = "This passage is here for the first time. It comes back in other rows of the table. "
    own = "Nothing in this text occurs anywhere else at all. So each of its words has to stay. Number "
    rows = [(i, own.replace(" ", f" {n}{i} ")) for i in (None, 5) for n in "ab"] + [(i, f"{passage}Row {i}.") for i in (None, 5, 6)]
    found = Counter(r.text for r in sentences.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert all(found[text] == 1 for _, text in rows[:4])
    assert sum(passage in text for text in found) == 1


def test_quality_measures_equal_plain_counts(spark, docs):
    # Made up: repeated lines and words, signs, and white space of other kinds.
    odd = ["a b\n\n a b\na b\n#", "x y z x y z x\x0by", "çà\xa0là <b> | çà\xa0là <b> |\n \n", "a a a a", "\r\n#$%\r\n#$%"]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 200)), "doc_id long, text string"))
    expected = Counter()
    for i, text in rows_of(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        expected[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                 len(repeated)] += 1
    assert by_row(quality.measures(texts), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == expected


def test_quality_votes(spark, docs):
    found = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert len(found) == 11 and found[4].base_failed and not found[3].kept
    assert found[1].n_repeat_words == 57 and found[1].base_failed
    assert quality.judge(docs.limit(0)).count() == 0
    # Made up: clean texts, and texts full of signs or capitals.
    good = [(i, " ".join(f"plain{i * k % 83}" for k in range(80))) for i in range(1, 60)]
    bad = [(100 + i, (t.upper() if i % 2 else t.replace(" ", "%%% "))) for i, t in good[:10]]
    kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(good + bad, "doc_id long, text string")).collect()}
    assert all(kept[i] == (i < 100) for i in kept)


@pytest.mark.parametrize("settings, order", [({}, 3), ({"order": 2}, 2), ({"order": 4}, 4)])
def test_language_model(spark, docs, settings, order):
    tokens = [(i, [*t.lower().split(), None]) for i, t in rows_of(docs)]
    learned = [t for i, t in tokens if i is not None and i % 2 == 0]
    one = Counter(w for t in learned for w in t)
    seen = Counter(tuple(t[k : k + n]) for n in range(1, order + 1) for t in learned for k in range(len(t) - n + 1))
    total, distinct = sum(one.values()), len(one)
    expected = []
    for i, t in tokens:
        base = [(one[w] + 1) / (total + distinct + 1) for w in t]
        score = list(base)
        for k in range(1, len(t)):
            for n in range(1, min(order, k + 1)):
                before = seen[tuple(t[k - n : k])]
                price = language_model.DISCOUNT * before ** (language_model.GROWTH - 1) if before else 1
                score[k] = (1 - price) * (seen[tuple(t[k - n : k + 1])] / before if before else 0) + price * score[k]
        expected.append((i or 0, len(t), sum(one[w] > 0 for w in t), total, np.log10(base).sum(), np.log10(score).sum()))
    found = language_model.score(docs, F.col("doc_id") % 2 == 0, **settings).collect()
    found = [(r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in found]
    np.testing.assert_allclose(sorted(found), sorted(expected), rtol=1e-9)


def test_toxicity_tolerates_inserted_characters(spark):
    # Made up: an invented insult, spelled in several ways, in half of the texts.
    rng = random.Random(1)
    plain = lambda: " ".join("".join(rng.choices("aeiourstln", k=6)) for _ in range(30))
    rows = [(i, plain() + (f" {rng.choice(['grumbok', 'grumbok', 'grumxbok', 'gr-umbok'])} {plain()}" if i % 2 else ""), i % 2) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.select("doc_id", "toxic"))
    new = [(1, f"{plain()} grum.b0k {plain()}"), (2, f"{plain()} grummbok"), (3, plain()), (4, None), (5, "")]
    found = {r.doc_id: r.toxicity for r in toxicity.score(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert min(found[1], found[2]) > 0.5 > 0.3 > max(found[3], found[4], found[5])
    never = toxicity.fit(table.drop("toxic").limit(0), table.select("doc_id", "toxic"))
    assert toxicity.score(table, never).agg(F.max("toxicity")).first()[0] < 0.01


def test_revisits(spark):
    t = datetime(2025, 1, 1, 12)
    at = lambda hours: t + timedelta(hours=hours)
    url = "HTTP://Example.com:80/a/?y=2&x=1#top"
    records = [
        (1, url, at(0), "response", {"etag": "A", "date": "1", "server": "s"}), (2, "http://example.com/a?x=1&y=2", at(1), "revisit", {"etag": "A", "date": "2", "server": "t"}),
        (3, url, at(50), "revisit", {"etag": "A"}), (4, url, at(60), "response", {"etag": "B"}), (5, url, at(60), "revisit", {"etag": "A"}),
        (6, url, at(61), "revisit", {"etag": "A"}), (7, "no url", at(61), "revisit", {}), (8, "http://other.org", at(61), "revisit", None), (9, url, None, "revisit", None)]
    found = {r.record_id: r for r in revisits.resolve(spark.createDataFrame(
        records, "record_id long, url string, fetched_at timestamp, kind string, headers map<string,string>")).collect()}
    assert {k: (r.outcome, r.response_id) for k, r in found.items()} == {
        2: ("resolved", 1), 3: ("resolved", 1), 5: ("resolved", 1), 6: ("changed", None), 7: ("missing", None), 8: ("missing", None), 9: ("missing", None)}
    assert found[2].headers == {"etag": "A", "date": "2", "server": "s"}


@pytest.mark.parametrize("apply", [
    suffixes.remove_repeats, sentences.remove_repeats, simhash.drop_near_duplicates, simhash.near_duplicate_classes,
    lambda d: language_model.score(d, F.lit(True)), lambda d: token_counts.count_tokens(d, TOKENIZER), lambda d: bpe.encode(d, RANKS)])
def test_empty_tables(docs, apply):
    assert apply(docs.limit(0)).count() == 0
