"""Both token operators against the tokenizers library on whole texts."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from runlens.llm import queries, token_automaton, token_files

ODD = [
    None, "", " ", "\n", "a", "  two  spaces ", "tab\t\ttab \n\n x", "I'll they've 'S 's x's", "<|endoftext|>", "x<|endoftext|> <|endoftext|>y ",
    "<|endof text|>", "<|startoftext|>Z", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "ÀÉ é  nbsp em line \x85 \x1c\x1d x", "数字１２３ ½ ²",
    "😀👍🏽 ‍ zero", "ΑΣ ΟΔΟΣ İstanbul", "\x00\x01\x7f", "www.example.com/a?b=c&d=%20", "1234567890 12,5", "ab" * 500, "\r\n\r\n", " ́x", "ﬁ ǅ",
    "a=\u0338b a.\u0301 (b)...c-d_e", "naïveœ.Łx'll. a|b <|endoftext|.", "x[1]{y}~z`w^v@u\\t/s",
]


@pytest.fixture(scope="module")
def library():
    return lambda name: Tokenizer.from_str(queries.tokenizer_file(name))


@pytest.fixture(scope="module")
def texts(data_root):
    import pyarrow.parquet as pq

    rng = random.Random(3)
    made = ["".join(rng.choice("aehint  \n.'s1éß,|") for _ in range(rng.randint(1, 200))) for _ in range(300)]
    return ODD + made + pq.read_table(os.path.join(data_root, "odd", "documents.parquet"))["text"].to_pylist()


def test_automaton_gives_the_librarys_tokens(library, texts):
    theirs = library("byte_bpe_50k.json")
    ours = token_automaton.TokenAutomaton(queries.tokenizer_file("byte_bpe_50k.json"))
    for text, ids in zip(texts, ours.encode([t or "" for t in texts])):
        wanted = theirs.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == wanted, text
        assert ours.decode(ids) == theirs.decode(wanted, skip_special_tokens=False) == (text or "")


def test_automaton_takes_little_memory_for_new_words(monkeypatch):
    ours = token_automaton.TokenAutomaton(queries.tokenizer_file("byte_bpe_50k.json"))
    words = ["".join(p) for p in itertools.product("aeio", "nrst", "aeio", "nrst", "aeio", "nrst", "aeio")]
    tracemalloc.start()
    first = ours.encode([" ".join(words)])[0].tolist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25_000_000
    monkeypatch.setattr(token_automaton, "_MOST_KEPT", 100)
    some = " ".join(words[:50])
    assert first[:20] == ours.encode([some])[0].tolist()[:20]
    assert len(ours.parts) == 50


def test_part_encoder_gives_the_librarys_tokens(library, texts):
    theirs = library("word_bpe_49k.json")
    ours = token_files.PartEncoder(queries.tokenizer_file("word_bpe_49k.json"))
    for text, ids in zip(texts, ours.encode([t or "" for t in texts], 2)):
        assert ids.tolist() == [*theirs.encode(text or "", add_special_tokens=False).ids, 2], text


def test_parts_end_at_white_space_and_at_signs_after_words():
    texts = ["", "one, two.three\n\n x's", "  ", "été! 3,4 a×b é÷.", "<|endoftext|> b<|endoftext|>", "tab\tx"]
    wanted = [
        [], ["one", ",", "two", ".three", "x's"], [], ["été", "!", "3,4", "a×b", "é÷."], ["<|endoftext|>", "b", "<|endoftext|>"], ["tab\tx"],
    ]
    parts, stops = token_files.text_parts(texts)
    assert parts.to_pylist() == list(itertools.chain.from_iterable(wanted))
    assert stops.tolist() == list(itertools.accumulate(map(len, wanted)))


def test_part_encoder_looks_up_each_distinct_part_once(library):
    """A look-up for every word of the texts costs more than all else but the tokenizers library."""
    looked_up = []

    class Counted(dict):
        def __getitem__(self, part):
            looked_up.append(part)
            return super().__getitem__(part)

    ours = token_files.PartEncoder(queries.tokenizer_file("word_bpe_49k.json"))
    ours.known = Counted()
    text = "again and again, " * 1000
    wanted = library("word_bpe_49k.json").encode(text, add_special_tokens=False).ids
    assert [ids.tolist() for ids in ours.encode([text, text], 2)] == [[*wanted, 2]] * 2
    assert sorted(looked_up) == [",", "again", "and"]


def test_part_encoder_encodes_new_words_together(library, monkeypatch):
    """A call of the library for each word costs more than the word; few stay known when too many are."""
    theirs = library("word_bpe_49k.json")
    ours = token_files.PartEncoder(queries.tokenizer_file("word_bpe_49k.json"))
    monkeypatch.setattr(token_files, "_MOST_KEPT", 100)
    given = []

    class Counted:
        encode = staticmethod(theirs.encode)

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return theirs.encode_batch_fast(texts, **options)

    ours.tokenizer = Counted()
    words = ["".join(p) for p in itertools.product("aeiß", "nrst", "数oé", "xy", "aeiou")]
    for part in (words[:300], words[200:], words[:50]):
        text = " ".join(part)
        assert ours.encode([text, "", text], 2)[2].tolist() == [*theirs.encode(text, add_special_tokens=False).ids, 2]
    assert len(given) <= 5


def test_round_trip_query(spark, odd, library):
    theirs = library("byte_bpe_50k.json")
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    found = queries.token_round_trip(spark, odd).collect()
    assert len(found) == len(docs)
    for r in found[::9]:
        ids = theirs.encode(docs[r.doc_id], add_special_tokens=False).ids
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(",".join(map(str, ids))), digest(docs[r.doc_id]))


def test_stored_tokens_query(spark, odd, library):
    theirs = library("word_bpe_49k.json")
    start = 0
    found = {r.doc_id: r for r in queries.stored_tokens(spark, odd).collect()}
    docs = spark.read.parquet(f"{odd}/documents.parquet").orderBy("doc_id").collect()
    assert len(found) == len(docs)
    for d in docs:
        ids = [*theirs.encode(d.text or "", add_special_tokens=False).ids, 2]
        r = found[d.doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_tables_null_and_repeated_ids(spark, tmp_path):
    docs = spark.createDataFrame([(None, "b"), (4, "a"), (4, "a"), (1, None)], "doc_id long, text string")
    definition = queries.tokenizer_file("word_bpe_49k.json")
    for rows, path in ((docs, f"{tmp_path}/some"), (docs.limit(0), f"{tmp_path}/none")):
        token_files.write_tokens(rows, path, definition, 2)
        read = token_files.with_starts(token_files.read_tokens(spark, path).drop("tokens"), path)
        wanted = [(None, 0, 2), (1, 2, 1), (4, 3, 2), (4, 5, 2)] if "some" in path else []
        assert [(r.id, r.start, r.n_tokens) for r in read.orderBy("start").collect()] == wanted
    coded = token_automaton.encode_and_decode(docs, queries.tokenizer_file("byte_bpe_50k.json"))
    assert sorted(r.decoded for r in coded.collect()) == ["", "a", "a", "b"]
