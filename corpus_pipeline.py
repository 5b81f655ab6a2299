"""A pipeline that turns raw documents into training tokens.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All stages
but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm import contamination, languages, queries, simhash, substrings, token_automaton
from runlens.session import new_run_dir
from runlens.sources.tables import read_table

# A passage of over 50 words has over 100 bytes; shorter repeats are left alone.
REPEATED_BYTES = 101
# Whole texts pass between Spark and Python in batches of so many rows.
BATCH_ROWS = "1000"


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose text is in none of the languages of the labelled documents.

    As the first stage, it also sets the session's Arrow batches to a size that suits whole texts.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    model = languages.TextModel.fit(read_table(spark, folder, "documents"), "text", "lang", "doc_id")
    found = languages.identify_languages(
        docs,
        model,
        "doc_id",
        text=F.col("text"),
        declared=F.col("lang"),
        suffix=F.lit(None),
        host=F.col("source"),
        with_rows=True,
    )
    return found.where(F.col("language") != languages.UNKNOWN).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    return simhash.one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document has; documents of which nothing is left go."""
    found = substrings.without_repeats(docs, min_bytes=REPEATED_BYTES, whole_characters=True)
    cut, text = F.size("spans") > 0, F.decode("kept", "UTF-8")
    n_chars = F.when(cut, F.char_length(text)).otherwise(F.col("document.n_chars"))
    changed = {"text": text, "n_chars": n_chars.cast(docs.schema["n_chars"].dataType)}
    columns = (changed.get(name, F.col("document")[name]).alias(name) for name in docs.columns)
    return found.where(~cut | (F.trim(text) != "")).select(*columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    leaks = contamination.contaminated_spans(docs, read_table(spark, folder, "benchmark"))
    leaked = leaks.select(F.col("id").alias("leaked")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["leaked"], "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of what is left, with the text they decode to."""
    coded = token_automaton.encode_and_decode(docs, queries.tokenizer_file("byte_bpe_50k.json"))
    return coded.select(F.col("id").alias("doc_id"), F.size("ids").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in `folder` and returns the tokens."""
    docs = read_table(spark, folder, "documents")
    path = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
