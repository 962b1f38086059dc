"""Chat formatting, vector compression and source comparison against plain versions, on made-up rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeload.llm import reports
from lakeload.llm.chat import ChatTemplate, format_conversations, read_conversations
from lakeload.llm.divergence import distances, source_divergence
from lakeload.llm.quantise import compress_vectors, nearest, restore_vectors


@pytest.fixture(scope="module")
def vocabulary():
    return reports.read_vocabulary(os.environ["TOKENIZER_DIR"])


# Made-up chat turns, with texts that look like marks of the template.
TURNS = [
    (1, 0, "user", "Hello <|end|> <\\|end|> <|endoftext|>"), (1, 1, "assistant", " é🙂 日本 <|turn|>user<|text|>x \n\n"),
    (1, 2, "assistant", ""), (1, 3, "assistant", "<"), (1, 4, "assistant", "\\|end|> !"),
    (2, None, "assistant", "first"), (2, 5, None, None), (2, 5, "assistant", "b"), (2, 5, "assistant", "b"), (2, 4, "as\nk<|text|>", "\\\\"),
    (3, 1, "user", None), (None, 0, "assistant", "no id"), (4, 0, "assistant", "long " * 20_000),
]


def test_conversations_survive_formatting(spark, vocabulary):
    rows = spark.createDataFrame([(*t, 1, "m") for t in TURNS], "conv_id long, turn int, role string, text string, turns int, loss_mask string")
    found = {r.conv_id: r for r in read_conversations(format_conversations(rows.repartition(3), vocabulary), vocabulary).collect()}
    expected = defaultdict(list)
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        expected[conv].append((role or "", text or ""))
    tokenizer = ChatTemplate(vocabulary).tokenizer
    assert found.keys() == expected.keys()
    for conv, turns in expected.items():
        r = found[conv]
        assert [tuple(t) for t in r.turns] == turns
        assert r.learnt == [text for role, text in turns if role == "assistant" and text]
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == len(r.loss_mask) and tokenizer.decode(ids, skip_special_tokens=False) == r.text
        assert ids == tokenizer.encode(r.text, add_special_tokens=False).ids
    assert format_conversations(rows.limit(0), vocabulary).collect() == []


def test_conversation_digests(spark):
    found = reports.conversation_digests(spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")).where("conv_id = 1").first()
    turns = [(role, text) for conv, _, role, text in TURNS if conv == 1]
    learnt = "".join(text for role, text in turns if role == "assistant")
    digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
    assert found[1:5] == (5, digest, len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def _compressed(table, parts, entries, rounds):
    """Plain k-means on whole numbers, comparing every part with every entry."""
    kept = sorted((i, v) for i, v, _ in table if v and None not in v and np.isfinite(v).all())
    cells = np.floor(np.array([v for _, v in kept], np.float32).astype(float) * 256).astype(int).reshape(len(kept), parts, -1)
    books = cells[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        apart = ((cells[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        if turn < rounds:
            for p, e in np.ndindex(parts, len(books[0])):
                if (codes[:, p] == e).any():
                    books[p, e] = cells[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    return {(i, bytes(c.tolist()), int(a.min(axis=1).sum())) for (i, _), c, a in zip(kept, codes, apart)}, books


@pytest.mark.parametrize("entries", [7, 64])
def test_compressed_vectors(spark, entries):
    pick = np.random.default_rng(3)
    vectors = (pick.integers(-4, 5, (300, 12)) * pick.choice([0.004, 0.11], (300, 1))).tolist()
    vectors += [vectors[5], None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    table = [(i * 3 % 1009, v, i % 4 or None) for i, v in enumerate(vectors)]
    rows = spark.createDataFrame([(*r, 1) for r in table], "vec_id long, embedding array<float>, label int, code int").repartition(4)
    found, books = compress_vectors(rows, parts=4, entries=entries)
    expected, expected_books = _compressed(table, 4, entries, 2)
    assert {(r.id, bytes(r.code), r.error) for r in found.collect()} == expected and (books == expected_books).all()
    back = restore_vectors(found, books).join(rows.select(F.col("vec_id").alias("id"), "embedding"), "id").collect()
    assert all(np.abs(np.array(r.vector) - r.embedding).max() ** 2 <= (r.error**0.5 + 1) ** 2 / 256**2 for r in back)
    assert compress_vectors(rows.limit(0), parts=4)[0].collect() == []
    with pytest.raises(Exception, match="one length"):
        compress_vectors(rows, parts=5)


def test_nearest_entry_from_any_ball():
    pick = np.random.default_rng(4)
    cells, entries = pick.integers(-9, 9, (500, 3)), pick.integers(-9, 9, (40, 3))
    apart = ((cells[:, None] - entries) ** 2).sum(axis=2)
    for start in (np.zeros(500, int), pick.integers(0, 40, 500), apart.argmin(axis=1)):
        code, best = nearest(cells, entries, start)
        assert (code == apart.argmin(axis=1)).all() and (best == apart.min(axis=1)).all()


def test_distances_of_columns():
    pick = np.random.default_rng(5)
    for most in (3, 10**9):
        left, right = pick.integers(0, most, (700, 5)), pick.integers(0, most, (700, 3))
        assert (distances(left, right) == np.abs(left[:, :, None] - right[:, None]).sum(axis=0)).all()


def _divergence(rows, least_docs, top):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or ""].add(source or "")
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
        counts[lang or "", None].update(terms)
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        shares = {}
        for source in (*sources, None):
            own = counts[lang, source]
            total = sum(own[t] for t in kept)
            shares[source] = {t: 1 + 10**9 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for source in sources:
            pairs = [(-sum(abs(shares[source][t] - shares[o][t]) for t in kept), o.encode()) for o in sources if o != source]
            above = [(shares[None][t] - shares[source][t], t.encode()) for t in kept if counts[lang, source][t]]
            for part, found in (("pair", pairs), ("term", [x for x in above if x[0] < 0])):
                for rank, (value, item) in enumerate(sorted(found)[: top if part == "term" else None], 1):
                    yield lang, source, part, item.decode(), -value, rank


@pytest.mark.parametrize("sources", [4, 70])
def test_source_divergence(spark, sources):
    pick = np.random.default_rng(6)
    words = [f"{a}{b}{c}" for a in "abÉz" for b in "éñoß" for c in "xyzåk"]
    rows = []
    for i in range(420):
        chosen = pick.choice(words, int(pick.integers(0, 60)), p=np.arange(1, 81) / 3240)
        rows.append((["en", "fr", None][i % 5 % 3], f"s{i % sources}" if i % 11 else None, "1, ".join(chosen).title() or None))
    rows += [("xx", "a", "rare words"), ("xx", "b", None), ("xx", "c", " 12 _ "), ("en", "s1", "often " * 40_000), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, term int, n int").repartition(5)
    found = [tuple(r) for r in source_divergence(table, least_docs=12, top_terms=6).collect()]
    expected = set(_divergence(rows, 12, 6))
    assert len(found) == len(expected) and set(found) == expected
    assert source_divergence(table.limit(0)).collect() == []
