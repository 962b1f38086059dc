"""The columns that the corpus reports derive, against plain Python over a small table of odd documents."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from lakeload.llm import reports

SPACE = r"[\x20\x09-\x0D]+"
PASSAGE = " ".join(f"shared{i}" for i in range(40))
# Made-up documents: nulls, white space, other scripts, copies, a shared passage and a very long text.
TEXTS = [
    None, "", " \t\n", "a  b\tc", "a b c", "A b c", "é ñ 漢字   🙂", f"start one {PASSAGE} end one", f"{PASSAGE} tail",
    "word " * 1500, "<|endoftext|> kept", "a b c", PASSAGE.upper(),
]
DOCS = {i * 7 - 7: text for i, text in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def folder(spark, work_dir):
    path = f"{work_dir}/report-tables"
    spark.createDataFrame(list(DOCS.items()), "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def by_id(df):
    rows = df.collect()
    assert len(rows) == len(DOCS)
    return {r.doc_id: r for r in rows}


def words(text):
    return [w for w in re.split(SPACE, text or "") if w]


def test_token_columns(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in DOCS.items()}
    counts, back = by_id(reports.token_counts(spark, folder)), by_id(reports.token_round_trip(spark, folder))
    for i, text in DOCS.items():
        assert tuple(counts[i]) == (i, len((text or "").encode()), len(ids[i]), len(ids[i]) > 1024)
        packed = b"".join(n.to_bytes(4, "little") for n in ids[i])
        assert tuple(back[i]) == (i, len(ids[i]), sha(packed), sha(library.decode(ids[i], skip_special_tokens=False)))
    assert any(r.over_limit for r in counts.values())


def test_columns_of_equal_texts(spark, folder):
    plain = {i: re.sub(SPACE, " ", t or "") for i, t in DOCS.items()}
    for i, r in by_id(reports.exact_duplicate_documents(spark, folder)).items():
        same = [k for k, t in plain.items() if t == plain[i]]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (min(same), len(same), i == min(same), sha(plain[i]))


def test_columns_of_kept_words(spark, folder):
    found = {i: words(t) for i, t in DOCS.items()}
    starts = Counter(tuple(w[k : k + 35]) for w in found.values() for k in range(len(w) - 34))
    for i, r in by_id(reports.repeated_passage_removal(spark, folder)).items():
        w = found[i]
        cut = {j for k in range(len(w) - 34) if starts[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        kept = [x for j, x in enumerate(w) if j not in cut]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), len(cut), sha(" ".join(kept)))


def test_columns_of_shards(spark, folder):
    rows = by_id(reports.document_shards(spark, folder))
    for i, r in rows.items():
        data = (DOCS[i] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "rows", None)
    filled = Counter(r.shard for r in rows.values())
    assert set(filled) <= set(range(24)) and max(filled.values()) == 1
    assert all(r.slot == 0 for r in rows.values())


def test_columns_of_scores(spark, folder):
    def tokens(text):
        return [*words(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]

    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in DOCS}
    seen = Counter(w for i, t in DOCS.items() if not held_out[i] for w in tokens(t))
    total = sum(seen.values())
    for i, r in by_id(reports.language_model_scores(spark, folder)).items():
        own = tokens(DOCS[i])
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[i], len(own), sum(seen[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0
