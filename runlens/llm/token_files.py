"""Token ids of a corpus in Parquet files that can be read in parts."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from runlens.llm.batches import in_pieces, int_lists

ROW_GROUP_BYTES = 32_000_000
PAGE_BYTES = 256_000
_MOST_KEPT = 1_000_000
# A text is cut at these, and between a word of letters after them and the sign that ends it: tokens never reach
# across. The signs leave out the apostrophe of contractions and the bar in special tokens' names.
_WHITE = b" \n"
_SIGNS = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~"
_LETTERS = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Letters from U+00C0 to U+00FF have two bytes: this one, then one of the others.
_LATIN, _LATIN_ENDS = 0xC3, bytes(b for b in range(0x80, 0xC0) if b not in (0x97, 0xB7))
_AT_ONCE = 5_000
_WORDS_AT_ONCE = 500


def _among(chosen: bytes) -> np.ndarray:
    """A table that tells of each byte whether it is one of `chosen`."""
    return np.isin(np.arange(256), list(chosen))


_IS_WHITE, _IS_SIGN, _IS_LETTER, _ENDS_LATIN = map(_among, (_WHITE, _SIGNS, _LETTERS, _LATIN_ENDS))


def text_parts(texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
    """The parts of all texts, one after the other, and how many there are up to the end of each text."""
    coded = [text.encode() for text in texts]
    joined = b"\n".join([b"", *coded, b""])
    data = np.frombuffer(joined, np.uint8)
    letters = _IS_LETTER[data]
    latin = np.flatnonzero(data == _LATIN)
    latin = latin[_ENDS_LATIN[data[latin + 1]]]
    letters[latin] = letters[latin + 1] = True
    # Parts begin after white space, or at a sign with nothing but letters between it and white space.
    others = np.flatnonzero(~letters)
    white = _IS_WHITE[data[others]]
    gaps = np.diff(others) > 1
    begins = white.copy()
    begins[:-1] &= gaps | ~white[1:]
    begins[-1] = False
    begins[1:] |= _IS_SIGN[data[others[1:]]] & white[:-1] & gaps
    places = (others + white)[begins]
    text = joined.translate(None, _WHITE)
    offsets = np.append(places - np.cumsum(white)[begins], len(text)).astype(np.int32)
    parts = pa.StringArray.from_buffers(len(places), pa.py_buffer(offsets), pa.py_buffer(text))
    return parts, np.searchsorted(places, np.cumsum([len(c) + 1 for c in coded]))


class PartEncoder:
    """Encodes texts with the tokenizers library, each distinct part once.

    Texts are cut at spaces and line ends, and between words and the signs that
    follow. That changes nothing for a vocabulary that drops white space and
    merges only within words.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        parts, stops = text_parts(texts)
        found = parts.dictionary_encode()
        distinct = found.dictionary.to_pylist()
        new = [part for part in distinct if part not in self.known]
        if len(self.known) > _MOST_KEPT:
            self.known = {part: self.known[part] for part in distinct if part in self.known}
        words = [part for part in new if part.isalpha()]
        for at in range(0, len(words), _WORDS_AT_ONCE):
            self._learn_words(words[at : at + _WORDS_AT_ONCE])
        self._learn([part for part in new if not part.isalpha()])
        # The end of a text is one more part.
        coded = [*map(self.known.__getitem__, distinct), array("i", [end_id]).tobytes()]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        tokens = pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.frombuffer(b"".join(coded), np.int32))
        )
        order = np.insert(found.indices.to_numpy(), stops, len(distinct))
        ids = tokens.take(pa.array(order)).flatten().to_numpy()
        return np.split(ids, np.cumsum(sizes[order])[stops + np.arange(len(stops))][:-1])

    def _learn(self, parts: list[str]) -> None:
        for at in range(0, len(parts), _AT_ONCE):
            some = parts[at : at + _AT_ONCE]
            for part, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self.known[part] = array("i", found.ids).tobytes()

    def _learn_words(self, words: list[str]) -> None:
        """Encodes words of letters as one text with a digit between, which costs less than a text for each.

        Where the digit's token does not part them all, each is encoded alone.
        """
        digit = self.tokenizer.encode("1", add_special_tokens=False).ids
        text = "".join(f"{word} 1 " for word in words)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
        ends = np.flatnonzero(ids == digit[0]) if len(digit) == 1 else []
        if len(ends) != len(words):
            self._learn(words)
            return
        data, stops = ids.tobytes(), (4 * ends).tolist()
        self.known.update(zip(words, (data[a:b] for a, b in zip([0, *(stop + 4 for stop in stops)], stops))))


_encoders: dict[str, PartEncoder] = {}


def _encoder(definition: str) -> PartEncoder:
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = PartEncoder(definition)
    return _encoders[definition]


def write_tokens(
    docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Writes the token ids of every text, in ascending order of ids over all files.

    `definition` is the text of a tokenizer file in JSON whose words exclude
    white space; `end_id` closes each document. Rows are `id`, `n_tokens` and
    `tokens`. Token columns are dictionary-encoded, row groups and pages are
    small and pages are indexed, so readers can fetch the lengths alone or the
    tokens of a few documents. A null text counts as empty; null ids come
    first, and rows that repeat an id all stay.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in in_pieces(batches):
            ids = encoder.encode([text or "" for text in batch.column(1).to_pylist()], end_id)
            lengths = pa.array(map(len, ids), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), lengths, int_lists(ids)], ["id", "n_tokens", "tokens"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    (
        ordered.mapInArrow(per_batch, "id long, n_tokens long, tokens array<int>")
        .write.option("parquet.enable.dictionary", "true")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files, each with its `file` and its `place` there."""
    return spark.read.parquet(path).select(
        "*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place")
    )


def with_starts(rows: DataFrame, path: str) -> DataFrame:
    """Adds `start`, the number of tokens in all documents before, to rows that `read_tokens` gave.

    Starts are sums of stored lengths: first over whole files, of which there
    is one row each and no tokens are read, then within each file. `rows` needs
    `n_tokens`, `file` and `place`, and had better leave out the tokens.
    """

    def before(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    files = (
        read_tokens(rows.sparkSession, path)
        .groupBy("file")
        .agg(F.min("id").alias("first_id"), F.sum("n_tokens").alias("n_tokens"))
    )
    offsets = files.select("file", before(Window.orderBy(F.asc_nulls_first("first_id"))).alias("offset"))
    within = rows.withColumn("within", before(Window.partitionBy("file").orderBy("place")))
    return within.join(offsets, "file").withColumn("start", F.col("offset") + F.col("within")).drop("offset", "within")


def checksums(tokens: DataFrame) -> DataFrame:
    """Replaces `tokens` by `crc32`, that of the ids as little-endian unsigned 32-bit integers."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch.column("tokens")]
            kept = [c for c in batch.schema.names if c != "tokens"]
            arrays = [*(batch.column(c) for c in kept), pa.array(found, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, [*kept, "crc32"])

    return tokens.mapInArrow(per_batch, tokens.drop("tokens").withColumn("crc32", F.lit(0).cast("long")).schema)
