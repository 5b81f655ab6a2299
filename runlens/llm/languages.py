"""The language of each text, from the text itself and from where it was found."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.llm.batches import in_pieces, let_go
from runlens.session import new_run_dir

# Labelled texts that the text model is fitted on.
SAMPLE_ROWS = 2000
# Labelled texts of each language at least, or all if it has fewer.
LANGUAGE_ROWS = 20
UNKNOWN = "und"
_CELLS = 1 << 16
# Three bytes overlap, so each counts for a third.
_WEIGHT = 1 / 3
# Rows that the prior of the next wider group is worth.
_PRIOR_ROWS = 5.0


def byte_triples(text: bytes) -> np.ndarray:
    """A cell number for every three neighbouring bytes; A-Z are lower-cased."""
    data = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.int64)
    return (((data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA6B + data[2:] * 0xC2B2AE35) & 0xFFFFFFFF) >> 16).astype(np.int64)


@dataclass
class TextModel:
    """Log-probabilities of byte triples for each language; the last language is unknown and has all triples alike."""

    languages: list[str]
    log_shares: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame, text_col: str, language_col: str, id_col: str, sample_rows: int = SAMPLE_ROWS) -> TextModel:
        """Learns from `sample_rows` labelled texts, those whose ids have the smallest hashes.

        Languages with under LANGUAGE_ROWS texts among them are drawn anew, with
        so many texts each or all they have, so that every label is known.

        A bound on the hashes, which about twice as many rows meet, keeps each
        task from sending a whole sample of its own to the driver.
        """
        usable = labelled.where(F.col(text_col).isNotNull() & F.col(language_col).isNotNull()).select(
            F.col(text_col).cast("binary").alias("body"), F.col(language_col).alias("language"), F.xxhash64(id_col).alias("order")
        )
        known = {r.language: r["count"] for r in usable.groupBy("language").count().collect()}
        bound = lambda wanted, count: int(min(1.0, (2 * wanted + 50) / max(count, 1)) * 2**64) - 2**63 - 1
        rows = usable.where(F.col("order") <= bound(sample_rows, sum(known.values()))).orderBy("order", "language").limit(sample_rows).collect()
        drawn = Counter(r.language for r in rows)
        rare = [(name, bound(LANGUAGE_ROWS, count)) for name, count in known.items() if drawn[name] < min(count, LANGUAGE_ROWS)]
        if rare:
            bounds = labelled.sparkSession.createDataFrame(rare, "language string, bound long")
            found = usable.join(F.broadcast(bounds), "language").where(F.col("order") <= F.col("bound")).collect()
            rows = [r for r in rows if r.language not in dict(rare)]
            for _, some in groupby(sorted(found, key=lambda r: (r.language, r.order)), key=lambda r: r.language):
                rows += islice(some, LANGUAGE_ROWS)
        languages = sorted({r.language for r in rows})
        shares = np.full((len(languages) + 1, _CELLS), 0.1)
        for r in rows:
            np.add.at(shares[languages.index(r.language)], byte_triples(bytes(r.body)), 1)
        shares /= shares.sum(axis=1, keepdims=True)
        return cls([*languages, UNKNOWN], np.log(shares).astype(np.float32))

    def log_likelihoods(self, text: bytes) -> np.ndarray:
        triples = byte_triples(text)
        counts = np.bincount(triples, minlength=_CELLS) if len(triples) > _CELLS else None
        summed = self.log_shares @ counts if counts is not None else self.log_shares[:, triples].sum(axis=1, dtype=float)
        return summed * _WEIGHT


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    id_col: str,
    text: Column,
    declared: Column,
    suffix: Column,
    host: Column,
    with_rows: bool = False,
) -> DataFrame:
    """The most probable language of each text: `id`, `language`, `probability` and `text_language`.

    Four kinds of evidence are fused by Bayes' rule: the byte triples of the
    text, the language that its markup declares, the suffix of its address,
    and how often its host has each language. How far declarations and
    suffixes can be trusted, and what hosts hold, is counted over all rows, by
    what their texts alone suggest (`text_language`). A host with few rows
    leans on its suffix, and that on all rows.

    `und` stands for text in none of the model's languages. A null `declared`,
    `suffix` or `host` is evidence for nothing, and a null text counts as
    empty. Rows with null or repeated ids are judged like others. An empty
    table gives an empty result. `with_rows` adds each row of `docs` as the
    struct `row`, so that whole texts need no join with their language.
    """
    spark, n = docs.sparkSession, len(model.languages)
    kept = ["id", "declared", "suffix", "host", *(["row"] if with_rows else [])]

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        for batch in in_pieces(batches):
            found = [model.log_likelihoods(t or b"").tolist() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(found, pa.list_(pa.float64()))], [*kept, "text"])

    path = new_run_dir(spark, "languages")
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        text.cast("binary").alias("text"),
        declared.cast("string").alias("declared"),
        F.coalesce(suffix.cast("string"), F.lit("")).alias("suffix"),
        host.cast("string").alias("host"),
        *([F.struct(*(docs[c] for c in docs.columns)).alias("row")] if with_rows else []),
    )
    schema = T.StructType([texts.schema[c] for c in kept]).add("text", T.ArrayType(T.DoubleType()))
    texts.mapInArrow(per_batch, schema).write.parquet(f"{path}/texts")
    judged = spark.read.parquet(f"{path}/texts").withColumn("guess", F.array_position("text", F.array_max("text")).cast("int") - 1)

    def counted(*keys: str) -> DataFrame:
        votes = F.array(*(F.count_if(F.col("guess") == i) for i in range(n)))
        return judged.groupBy(*keys).agg(votes.alias("votes"))

    def smoothed(votes: Column, prior: Column) -> Column:
        total = F.reduce(votes, F.lit(0).cast("long"), lambda a, b: a + b) + _PRIOR_ROWS
        return F.zip_with(votes, prior, lambda v, p: (v + _PRIOR_ROWS * p) / total)

    overall = judged.agg(*(F.count_if(F.col("guess") == i) for i in range(n))).first()
    rows = sum(overall)
    whole = F.array(*(F.lit((v + 1) / (rows + n)) for v in overall))
    suffixes = counted("suffix").select("suffix", smoothed(F.col("votes"), whole).alias("suffix_prior"))
    hosts = counted("host", "suffix").join(suffixes, "suffix", "left").select(
        "host", "suffix", smoothed(F.col("votes"), F.coalesce("suffix_prior", whole)).alias("prior")
    )
    # How often texts of each language come with a declaration: P(declaration | language).
    said = counted("declared").select(
        "declared", F.array(*(F.log((F.col("votes")[i] + 0.5) / (overall[i] + 1.0)) for i in range(n))).alias("said")
    )
    # Once written, their sizes are known, and while they are small no text moves to meet them.
    hosts.write.parquet(f"{path}/hosts")
    said.write.parquet(f"{path}/said")
    hosts, said = spark.read.parquet(f"{path}/hosts"), spark.read.parquet(f"{path}/said")
    fused = judged.join(hosts, ["host", "suffix"], "left").join(said, "declared", "left").select(
        *(["row"] if with_rows else []), "id", "guess", F.array(*(_sum(F.col("text")[i], F.log(F.coalesce("prior", whole)[i]), F.col("said")[i]) for i in range(n))).alias("weight")
    )
    top = F.array_max("weight")
    names = F.array(*(F.lit(name) for name in model.languages))
    return fused.select(
        *(["row"] if with_rows else []),
        "id",
        names[F.array_position("weight", top).cast("int") - 1].alias("language"),
        (1 / F.reduce(F.transform("weight", lambda w: F.exp(w - top)), F.lit(0.0), lambda a, b: a + b)).alias("probability"),
        names[F.col("guess")].alias("text_language"),
    )


def _sum(*terms: Column) -> Column:
    return reduce(add, (F.coalesce(t, F.lit(0.0)) for t in terms))
