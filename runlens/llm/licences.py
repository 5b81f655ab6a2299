"""Licence notices in texts, found by the Dice coefficient of word bigrams."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.licence_texts import LICENCE_NOTICES

MIN_SIMILARITY = 0.8
# Word pairs at which the passages of one block may begin.
BLOCK = 1000


def normalised_words(text: Column) -> Column:
    """Lower-case words of letters, digits and inner dots; all other signs separate words."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?![\p{L}\p{N}])", " ")
    return F.filter(F.split(plain, " "), lambda word: word != "")


def neighbours(words: Column) -> Column:
    """The pairs of neighbouring words, repeats included."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.concat_ws(" ", a, b))


def telling_pairs(pairs: list[str], least: int) -> list[str]:
    """Pairs of which every passage that shares `least` with the notice has one; long ones, as those are rare elsewhere."""
    times, chosen, covered = Counter(pairs), [], 0
    for pair in sorted(times, key=lambda pair: (-len(pair), pair)):
        if covered > len(pairs) - least:
            break
        chosen.append(pair)
        covered += times[pair]
    return chosen


def closest_passages(hits: Column, size: Column, widest: Column, min_similarity: float) -> Column:
    """For each shared pair of a text, the passage from there that is most similar to the notice, if similar enough.

    A hit is the place `i` of a pair, and the place `back` from which on the
    notice has no more such pairs to match: it counts in passages that begin
    after `back`.
    """

    def from_here(first: Column, number: Column) -> Column:
        def longer(best: Column, hit: Column) -> Column:
            common = best.seen + 1
            similarity = 2 * common / (hit.i - first.i + 1 + size)
            better = similarity > best.similarity
            return F.when((hit.back >= first.i) | (hit.i >= first.i + widest), best).otherwise(
                F.struct(
                    best.start.alias("start"), F.when(better, hit.i).otherwise(best.stop).alias("stop"), common.alias("seen"),
                    F.when(better, common).otherwise(best.common).alias("common"), F.greatest(similarity, best.similarity).alias("similarity"),
                )
            )

        none = F.struct(
            first.i.alias("start"), first.i.alias("stop"), F.lit(0).alias("seen"), F.lit(0).alias("common"), F.lit(0.0).alias("similarity")
        )
        return F.aggregate(F.slice(hits, number + 1, widest), none, longer)

    return F.filter(F.transform(hits, from_here), lambda p: (p.similarity >= min_similarity) & (p.start < BLOCK))


def apart(passages: Column, rank: Callable[[Column], Column]) -> Column:
    """Passages without overlaps: going through them by their starts, the higher rank stays, of equals the first."""

    def step(kept: Column, passage: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        return (
            F.when((F.size(kept) == 0) | (last.stop < passage.start), F.concat(kept, F.array(passage)))
            .when(rank(passage) > rank(last), F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(passage)))
            .otherwise(kept)
        )

    return F.aggregate(passages, F.slice(passages, 1, 0), step)


def licence_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_similarity: float = MIN_SIMILARITY,
    notices: dict[str, list[str]] | None = None,
) -> DataFrame:
    """The licence notices in each text, wherever they stand and however their lines are broken.

    One row for each passage that resembles a notice in `notices` (by default
    those of common licences): `id`, `first_word` and `last_word` (counted from
    0), `licence` and `similarity`, the Dice coefficient of their word bigrams,
    at least `min_similarity`. Of overlapping passages the one with more
    bigrams of its notice stays, then the more similar one, then the first.

    With n and m bigrams, two texts cannot be more similar than
    2 * min(n, m) / (n + m). This bounds the size of passages, and how many
    bigrams a text must share with a notice before passages are compared.

    Null and empty texts have no notices, and notices of a single word are never
    found. Rows with null or repeated ids are scanned like others; rows equal in
    id and text give equal rows.
    """
    spark = docs.sparkSession
    rows = [(name, text) for name, texts in (notices or LICENCE_NOTICES).items() for text in texts]
    templates = spark.createDataFrame(rows, "licence string, notice string").select("licence", neighbours(normalised_words(F.col("notice"))).alias("pairs"))
    entries, telling, widest = [], set(), 1
    for number, (licence, pairs) in enumerate(templates.where(F.size("pairs") > 0).collect()):
        least = math.ceil(len(pairs) * min_similarity / (2 - min_similarity) - 1e-9)
        most = int(len(pairs) * (2 - min_similarity) / min_similarity + 1e-9)
        entries += [(pair, number, licence, len(pairs), least, most, times) for pair, times in Counter(pairs).items()]
        telling.update(telling_pairs(pairs, least))
        widest = max(widest, most)
    known = spark.createDataFrame(entries, "pair string, notice int, licence string, size int, least int, widest int, times int")
    has_telling = lambda pairs: F.arrays_overlap(pairs, F.lit(sorted(telling)) if telling else F.array().cast("array<string>"))

    texts = (
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), normalised_words(F.col(text_col)).alias("words"))
        .select("row", "id", neighbours(F.col("words")).alias("pairs"))
        .where(has_telling(F.col("pairs")))
    )
    # Each block reaches far enough to hold every passage that begins in it.
    begins = F.sequence(F.lit(0), F.size("pairs") - 1, F.lit(BLOCK))
    parts = F.transform(begins, lambda at: F.struct(at.alias("at"), F.slice("pairs", at + 1, BLOCK + widest).alias("pairs")))
    blocks = texts.select("row", "id", F.explode(parts).alias("block")).where(has_telling(F.col("block.pairs")))
    notice = ["row", "id", "at", "notice", "licence", "size", "least", "widest"]
    places = (
        blocks.select("row", "id", "block.at", F.posexplode("block.pairs").alias("i", "pair"))
        .join(F.broadcast(known), "pair")
        .groupBy(*notice, "pair", "times")
        .agg(F.sort_array(F.collect_list("i")).alias("places"))
    )
    hits = F.transform(
        "places", lambda i, k: F.struct(i.alias("i"), F.coalesce(F.get("places", k - F.col("times")), F.lit(-1)).alias("back"))
    )
    similar = (
        places.select(*notice, hits.alias("hits"))
        .groupBy(*notice)
        .agg(F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"))
        .where(F.size("hits") >= F.col("least"))
        .select("row", "id", "at", "licence", closest_passages(F.col("hits"), F.col("size"), F.col("widest"), min_similarity).alias("passages"))
        .select("row", "id", "at", "licence", F.explode(apart(F.col("passages"), lambda p: p.similarity)).alias("p"))
    )
    passage = F.struct((F.col("at") + F.col("p.start")).alias("start"), "licence", (F.col("at") + F.col("p.stop")).alias("stop"), "p.common", "p.similarity")
    return (
        similar.groupBy("row", "id")
        .agg(F.sort_array(F.collect_list(passage)).alias("passages"))
        .select("id", F.explode(apart(F.col("passages"), lambda p: F.struct(p.common, p.similarity))).alias("p"))
        .select("id", F.col("p.start").alias("first_word"), (F.col("p.stop") + 1).alias("last_word"), "p.licence", "p.similarity")
    )
