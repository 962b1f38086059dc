"""The pipeline over a small table of documents made up for the test."""

import corpus_pipeline
from lakeload.llm.common import in_file_order
from lakeload.session import conf_override


def test_stages_drop_copies_and_keep_the_rest(spark, scratch):
    words = "the quick brown fox jumps over one lazy dog near an old stone wall while rain falls on green hills".split()
    texts = [" ".join(words[i % 7 :] + words[: i % 5] + [str(i)] * (1 + i % 3)) + f" number {i} {i * i}" for i in range(12)]
    long = " ".join(f"w{i}" for i in range(200))
    texts += [long, long, long.replace(" ", "  "), long + " more", None, "", "%% 12"]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(kept) == set(range(13))
    assert all(r.reversible and r.n_tokens * 4 == len(r.token_ids) for r in kept.values())
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
        assert stage(spark, docs.limit(0), scratch).collect() == []


def test_stages_handle_repeated_and_missing_ids(spark, scratch):
    words = "the quick brown fox jumps over one lazy dog near an old stone wall while rain falls on green hills".split()
    texts = [" ".join(words[i:] + words[:i]) + f" number {i} {i * i}" for i in range(6)]
    long = " ".join(f"w{i}" for i in range(200))
    ids = [(7, texts[0]), (7, texts[0]), (7, texts[0]), (7, texts[1]), (None, texts[2]), (None, texts[3]), (None, long), (9, long), (9, long + " more")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in ids], "doc_id long, text string, lang string, source string, n_chars long")
    once = [(7, texts[0]), (7, texts[1]), (None, texts[2]), (None, texts[3]), (9, long)]
    wanted = {
        corpus_pipeline.known_language: ids,
        corpus_pipeline.distinct_texts: [*once, (9, long + " more")],
        corpus_pipeline.distinct_content: once,
        corpus_pipeline.mixed_sources: ids,
    }
    for stage, rows in wanted.items():
        found = [(r.doc_id, r.text) for r in stage(spark, docs, scratch).collect()]
        if stage is corpus_pipeline.distinct_content:  # either of the two near copies with the id 9 may stay
            found = [(i, t.removesuffix(" more")) for i, t in found]
        assert sorted(found, key=str) == sorted(rows, key=str), stage.__name__


def test_mix_of_sources_reaches_the_result(spark, scratch):
    # One source has long texts, so files differ in size and are not read in the order they were written.
    rows = [(i, f"{i} {i * i} " + "long text " * (400 if i % 4 == 0 else 1), "en", f"s{i % 4}", 1) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    with conf_override(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        corpus_pipeline.mixed_sources(spark, docs, scratch).write.parquet(f"{scratch}/mixed")
    tokens = corpus_pipeline.tokenised(spark, spark.read.parquet(f"{scratch}/mixed"), scratch)
    found = tokens.select("position", "source").orderBy("position").collect()
    assert [r.position for r in found] == list(range(4000))
    for end in range(64, 3800, 64):
        seen = [r.source for r in found[:end]]
        assert all(abs(seen.count(f"s{k}") - end / 4) < 64 for k in range(4))


def test_rows_keep_their_number_in_every_scan(spark, scratch):
    spark.range(0, 1000, 1, 7).write.parquet(f"{scratch}/numbers")
    for most in ("100", "100000"):
        with conf_override(spark, "spark.sql.files.maxPartitionBytes", most):
            found = in_file_order(spark.read.parquet(f"{scratch}/numbers"), "n").collect()
        assert len(found) == 1000 and all(r.id == r.n for r in found)
