"""Languages of labelled documents that the model has not seen, and of pages."""

from __future__ import annotations

from pyspark.sql import functions as F

from runlens.llm import languages, queries


def test_held_out_accuracy_and_odd_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("order", F.xxhash64("doc_id"))
    model = languages.TextModel.fit(docs, "text", "lang", "doc_id", sample_rows=300)
    held_out = docs.orderBy("order").offset(300)
    none = F.lit(None)
    found = languages.identify_languages(held_out, model, "doc_id", F.col("text"), none, none, none)
    right = found.join(docs, found.id == docs.doc_id).agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.95

    rows = [(1, None, None), (1, "", "de"), (None, "ab", "xx"), (2, "\x01\x7f\x02\x05%&)=(" * 30, "en"), (3, "the and of that with", "en")]
    odd = spark.createDataFrame(rows, "doc_id long, text string, language string")
    judged = languages.identify_languages(odd, model, "doc_id", F.col("text"), F.col("language"), none, none).collect()
    assert len(judged) == 5 and all(r.language and 0 < r.probability <= 1 for r in judged)
    assert {r.language for r in judged if r.id == 2} == {languages.UNKNOWN}
    assert {r.language for r in judged if r.id == 3} == {"en"}
    assert languages.identify_languages(odd.limit(0), model, "doc_id", F.col("text"), none, none, none).count() == 0


def test_language_of_a_few_rows_is_known(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    # Greek sentences made up for the test.
    greek = ["Η γάτα κοιμάται στον ήλιο και ο σκύλος τρέχει στον κήπο.", "Ο ήλιος λάμπει και η γάτα τρέχει στον κήπο με τον σκύλο.", "Στον κήπο ο σκύλος κοιμάται και η γάτα κοιτάζει τον ήλιο."]
    few = spark.createDataFrame([(-1 - i, text, "el") for i, text in enumerate(greek)], "doc_id long, text string, lang string")
    labelled, none = docs.union(few), F.lit(None)
    model = languages.TextModel.fit(labelled, "text", "lang", "doc_id", sample_rows=50)
    assert model.languages == ["de", "el", "en", "es", "fr", languages.UNKNOWN]
    found = languages.identify_languages(labelled, model, "doc_id", F.col("text"), F.col("lang"), none, none)
    assert [r.language for r in found.where("id < 0").collect()] == ["el"] * 3


def test_hosts_and_declarations_settle_short_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = languages.TextModel.fit(docs, "text", "lang", "doc_id")
    known = docs.where("lang = 'de' or lang = 'es'").select("doc_id", "text", "lang", F.concat("lang", F.lit("-host")).alias("host"))
    short = spark.createDataFrame([(-1, "", None, "de-host"), (-2, "", "es", None)], "doc_id long, text string, lang string, host string")
    all_rows = known.union(short)
    found = languages.identify_languages(all_rows, model, "doc_id", F.col("text"), F.col("lang"), F.lit("org"), F.col("host"))
    assert {r.id: r.language for r in found.where("id < 0").collect()} == {-1: "de", -2: "es"}


def test_every_page_gets_a_language(spark, odd):
    found = queries.page_languages(spark, odd)
    assert found.count() == spark.read.parquet(f"{odd}/pages.parquet").count()
    assert found.where("language is null").count() == 0
