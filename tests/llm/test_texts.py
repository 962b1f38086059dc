"""Text operators against brute force, on texts made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeload.llm.bpe import BytePairVocabulary, ChunkCache, TokenTexts, decode_tokens, encode_texts
from lakeload.llm.exact_dedup import exact_duplicates
from lakeload.llm.near_dedup import near_duplicates, shingles, super_minhash
from lakeload.llm.passages import repeated_passages, repeated_suffixes, without_passages
from lakeload.llm.scoring import CountFilter, score_texts
from lakeload.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, slot string, component_id long, n int, word string"


def _texts():
    """Random prose with copies, near copies, shared passages and odd rows."""
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(pick.choices(words, k=n))

    texts = [prose(pick.randint(1, 150)) for _ in range(40)]
    shared = prose(40)
    texts += [f"{prose(30)} {shared} {prose(10)}" for _ in range(6)] + [f"{shared} {shared}"]
    long = prose(120)
    texts += [long, long, long.upper(), long.replace(" ", "\n\t ")]
    for cut in range(1, 12):
        texts.append(" ".join(long.split(" ")[cut:]) + " " + prose(cut))
    texts += [None, "", " ", "\n", "word", "word", "a b c", "a  b c", "x <|endoftext|> y", "日本語 🙂", "  two  spaces ", "z" * 30_000, "it's 12 o'clock!"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The other columns are named like columns that the operators use themselves.
    return spark.createDataFrame([(i, t, "s", 1, 2, "w") for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as fh:
        return fh.read()


def _components(ids, linked):
    root = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return root


def test_exact_duplicates(docs, rows, nothing):
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    expected = {(i, min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == expected
    assert {tuple(r) for r in exact_duplicates(docs, slots=1).collect()} == expected
    assert exact_duplicates(nothing).collect() == []


def test_near_duplicates(docs, rows, nothing):
    sets = {}
    for i, t in rows:
        words = (t or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = _components(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    expected = {(i, len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert {tuple(r) for r in near_duplicates(docs).collect()} == expected
    # Buckets and candidate groups that are cut into blocks lose no link.
    assert {tuple(r) for r in near_duplicates(docs, cell_rows=3, cell_texts=4).collect()} == expected
    assert near_duplicates(nothing).collect() == []


def test_signatures_estimate_similarity():
    pick = np.random.default_rng(1)
    errors = []
    for _ in range(200):
        both = pick.integers(0, 2**63, 300).astype(np.uint64)
        a, b = super_minhash([np.unique(both[:250]), np.unique(both[50:])])
        errors.append((a == b).mean() - 200 / 300)
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < np.sqrt(2 / 9 / 64)
    assert len(shingles("one two", 5)) == 1 and len(shingles(" ", 5)) == 0


def test_encoding_equals_the_library(vocabulary):
    library, cache = Tokenizer.from_str(vocabulary), ChunkCache(BytePairVocabulary(vocabulary), 50)
    texts, pick = TokenTexts(vocabulary), random.Random(3)
    letters = "ab'st \n\t <|endoftext|>éß日²½\x1c\x85\xa01.,!🙂re ll ve"
    for _ in range(3000):
        text = "".join(pick.choices(letters, k=pick.randint(0, 40)))
        ids = np.frombuffer(cache.encode_text(text), "<u4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text
        assert texts.decode(ids) == text


def test_tokens_of_a_table(docs, rows, nothing, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    expected = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, vocabulary, table_size=5, cache_chunks=20).collect()} == {
        i: len(x) for i, x in expected.items()
    }
    encoded = encode_texts(docs, vocabulary, cache_chunks=20)
    decoded = {r.doc_id: r for r in decode_tokens(encoded, vocabulary).collect()}
    assert {i: np.frombuffer(r.token_ids, "<u4").tolist() for i, r in decoded.items()} == expected
    assert {i: r.text for i, r in decoded.items()} == {i: t or "" for i, t in rows}
    assert count_tokens(nothing, vocabulary).collect() == [] == encode_texts(nothing, vocabulary).collect()


def test_repeated_passages(docs, rows, nothing):
    words = {i: (t or "").encode().split() for i, t in rows}
    seen = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    expected = {}
    for i, w in words.items():
        covered = {k + j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(35)}
        expected[i] = (b" ".join(x for k, x in enumerate(w) if k not in covered).decode(), len(w), len(covered))
    for group_words in (2_000_000, 20):
        spans = repeated_passages(docs, window=35, group_words=group_words)
        assert {r.doc_id: tuple(r)[1:] for r in without_passages(docs, spans).collect()} == expected
    assert repeated_passages(nothing).collect() == []


def test_scores(docs, rows, nothing):
    training = F.col("doc_id") % 3 != 0
    words = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}
    seen = Counter(w for i, ws in words.items() if i % 3 for w in ws)
    total, kinds = sum(seen.values()), len(seen)
    for sizes in ({}, {"chunk_rows": 7, "part_bytes": 1000}):
        found = {r.doc_id: r for r in score_texts(docs, training, **sizes).collect()}
        assert found.keys() == words.keys()
        for i, ws in words.items():
            assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ws), sum(seen[w] > 0 for w in ws), total)
            assert found[i].base_score == pytest.approx(sum(log10((seen[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws))
    held_out = [r for i, r in found.items() if i % 3 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert score_texts(nothing, training).collect() == []


def test_scores_are_those_of_the_word_pair_model(spark):
    pick = random.Random(4)
    texts = [" ".join(f"w{int(pick.paretovariate(0.7))}" for _ in range(60)) for _ in range(200)]
    # Seven successors that occur once each, as rounding up their shares would give too much in all.
    texts += [" ".join(f"seven s{i}" for i in range(7))] * 2
    ids = [None if i == 3 else i // 2 for i in range(len(texts))]
    table = spark.createDataFrame([(i, t, n % 4 != 0) for n, (i, t) in enumerate(zip(ids, texts))], "doc_id long, text string, learn boolean")
    words = [["", *t.split(), None] for t in texts]
    learnt = [ws for n, ws in enumerate(words) if n % 4]
    tokens = Counter(w for ws in learnt for w in ws[1:])
    firsts = tokens | Counter({"": len(learnt)})
    pairs = Counter(p for ws in learnt for p in zip(ws, ws[1:]))
    total, unseen = sum(tokens.values()), (sum(n == 1 for n in tokens.values()) + 1) / (sum(tokens.values()) + 2)

    def chance(a, b):
        follows = 2 ** (pairs[a, b].bit_length() - 1) / firsts[a] if pairs[a, b] else 0
        return 0.1 * follows + 0.9 * ((1 - unseen) * tokens[b] / total if tokens[b] else unseen)

    expected = sorted((i is None, i or 0, sum(log10(chance(a, b)) for a, b in zip(ws, ws[1:]))) for i, ws in zip(ids, words))
    for sizes in ({}, {"chunk_rows": 16, "part_bytes": 100}):
        found = sorted((r.doc_id is None, r.doc_id or 0, r.score) for r in score_texts(table, F.col("learn"), **sizes).collect())
        assert [f[:2] for f in found] == [e[:2] for e in expected]
        # The filter may take a few pairs for more frequent than they are.
        assert np.mean([abs(f[2] - e[2]) for f, e in zip(found, expected)]) < 0.1
    for first in firsts:
        assert sum(chance(first, b) for b in tokens) + 0.9 * unseen <= 1 + 1e-9


def test_count_filter_never_reports_too_little():
    names = np.random.default_rng(2).integers(0, 2**64, 4000, np.uint64)
    counts, parts = np.arange(1, 2001), 16
    own = names[:2000] >> np.uint64(60)
    segments = {int(p): CountFilter.segment(names[:2000][own == p], counts[own == p]) for p in np.unique(own) if p != 5}
    found = CountFilter.joined(segments, parts).counts(names)
    wanted = np.array([1 << (int(c).bit_length() - 1) for c in counts]) * (own != 5)
    assert (found[:2000] >= wanted).all() and (found[:2000] > wanted).mean() < 0.05
    assert (found[2000:] > 0).mean() < 0.05



def test_internal_nodes_are_what_counting_finds():
    pick = random.Random(5)
    for _ in range(200):
        words = np.array([pick.randint(0, 1) for _ in range(pick.randint(1, 60))])
        depth = pick.randint(1, 8)
        places = range(len(words) - depth + 1)
        copies = np.array([pick.choice([1, 1, 2]) for _ in places], np.int64)
        seen = Counter()
        for i in places:
            seen[tuple(words[i : i + depth])] += copies[i]
        expected = [i for i in places if seen[tuple(words[i : i + depth])] > 1]
        assert sorted(repeated_suffixes(words, np.array(places, np.int64), copies, depth)) == expected
