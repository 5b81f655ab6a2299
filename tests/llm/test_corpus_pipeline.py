"""What each stage of the corpus pipeline keeps, on stored and on odd documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_hand_on_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, counts, kept = docs.schema.names, [docs.count()], docs
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, kept.limit(0), odd).count() == 0
        kept = stage(spark, kept, odd).checkpoint()
        counts.append(kept.count())
        if name != "tokens":
            assert kept.columns == columns
    print(counts)
    assert counts == sorted(counts, reverse=True)
    assert counts[1] >= 0.97 * counts[0] and counts[-1] > 0.7 * counts[0]
    items = [r.text for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    texts = [r.text for r in kept.select("text").collect()]
    assert not [t for t in texts if any(i in t for i in items)]
    assert kept.where(F.size("ids") != F.col("n_tokens")).count() == 0


def test_passages_over_fifty_words_are_cut(spark, odd):
    shared = " ".join(f"w{i}" for i in range(51))
    rows = [(1, f"first {shared} end", "en", "a", 9), (2, f"other é {shared}", "en", "a", 9), (3, shared, "en", "b", 9), (4, "", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.cut_repeated_passages(spark, docs, odd).collect()}
    assert found == {1: (rows[0][1], 9), 2: ("other é", 7), 4: ("", None)}


def test_columns_of_any_name_pass_the_stages(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(40)
    for name in ("is_cut", "row", "kept", "spans"):
        docs = docs.withColumn(name, F.lit(7))
    passage = "a passage of many words that two documents share " * 4
    shared = docs.limit(2).withColumn("text", F.concat(F.lit(passage), F.col("doc_id").cast("string")))
    found = corpus_pipeline.cut_repeated_passages(spark, shared, odd)
    assert found.columns == docs.columns
    assert sorted(len(r.text) == r.n_chars for r in found.collect() if passage not in r.text) == [True]
    assert corpus_pipeline.keep_known_languages(spark, docs, odd).columns == docs.columns
