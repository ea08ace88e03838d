"""The encoder must give the ids of the tokenizers library for any text."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sightline.llm.bpe import (
    OTHER_CHARACTER,
    PIECE,
    TEXTS_AT_ONCE,
    BytePairCodec,
    default_tokenizer_file,
    encoded_documents,
)

# Texts made up for the test.
TEXTS = [
    "", " ", "\n\n  \t x", "It's 12345 o'clock, we'll see", "a" * 3000, " " * 500 + "x", "ab" * 999,
    "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "<|endoftext", "çèéñ 你好 🙂🙂 ՘ՠ",
    "\x00\x1c\x85  ﻿", "réeaution\r\nöäü", "=" * 700 + "-" * 33, "\U0001fae8 ꟏1",
]


@pytest.fixture(scope="module")
def codec():
    with open(default_tokenizer_file(), encoding="utf-8") as f:
        return BytePairCodec(f.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.mark.parametrize("text", TEXTS)
def test_ids_match_the_library(codec, library, text):
    ids = codec.encode(text)
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert codec.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False) == text


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=200))
def test_any_text(codec, library, text):
    assert codec.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_runs_of_few_letters(codec, library):
    rng = random.Random(5)
    for letters in ("ab", "the", "ing", "ers ", "aeionst"):
        text = "".join(rng.choice(letters) for _ in range(5000))
        assert codec.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_a_worker_hands_on_few_texts_at_a_time(codec):
    texts = [None, *(f"text {i}" for i in range(2 * TEXTS_AT_ONCE))]
    parts = list(codec.round_trips(pa.array(texts, pa.string())))
    assert [len(p) for p in parts] == [TEXTS_AT_ONCE, TEXTS_AT_ONCE, 1]
    assert [t for p in parts for t in p.field("decoded").to_pylist()] == ["", *texts[1:]]


def test_documents_with_nulls_copies_and_other_columns(spark, library):
    rows = [(i, t, "x") for i, t in enumerate([*TEXTS, None, TEXTS[3]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = {r.doc_id: r for r in encoded_documents(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id].n_tokens == len(ids)
        assert got[doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encoded_documents(docs).collect() == []


def test_common_characters_are_cut_as_the_library_does(library):
    for code in [*range(0x558), *range(0x2010, 0x2028), *range(0x2030, 0x205F), *range(0x20A0, 0x20C0)]:
        c = chr(code)
        text = f"a{c} 1{c}!{c} {c}{c}b  {c}\n"
        assert not OTHER_CHARACTER.search(text)
        cut = [text[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)]
        assert PIECE.findall(text) == cut, hex(code)


def test_each_text_is_encoded_once(spark):
    docs = spark.createDataFrame([(1, "Once")], "doc_id long, text string")
    plan = encoded_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("round_trips(") == 1
