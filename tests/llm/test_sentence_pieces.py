"""SentencePiece encoding against the library, and the exact round trip of whole texts."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

from sightline.llm.sentence_pieces import SentencePieceCodec, default_model_file, encoded_documents

# Made-up texts: runs of spaces, the space mark itself, unknown characters, names of tokens.
ODD_TEXTS = [
    "", " ", "a", "  a  b ", "a\tb\nc\r\n", "▁", "a▁▁b", "<s>x</s>", "<0x41>", "ﬁ ａ", "\x00", "é",
    "\U0001f642\U0001f642 ok", "日本語", "word " * 30_000, "x" * 100_000, " " * 70 + "end", "1234 5", "﻿a",
]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(default_model_file(), "rb") as f:
        return f.read()


def test_ids_and_texts_equal_the_library(model):
    codec, library = SentencePieceCodec(model), SentencePieceProcessor(model_proto=model)
    draw = random.Random(1)
    parts = [*"aabcdeeehhilnorst   ", "  ", "\n", "é", "日", "▁", "ﬁ", "\x00", "the", "ing", "    ", "\U0001f642"]
    made = ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(5000)]
    runs = [" " * n + word for n in range(70) for word in ("", "a", "日")]
    for text in ODD_TEXTS + made + runs:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text), repr(text)
        assert codec.decode(ids) == library.decode(ids.tolist()), repr(text)


def test_documents(spark, model):
    library = SentencePieceProcessor(model_proto=model)
    rows = [(i, t) for i, t in enumerate([None, *ODD_TEXTS])] + [(1, "twice"), (1, "twice"), (None, "no id")]
    docs = spark.createDataFrame([(*r, 7, "clash") for r in rows], "doc_id long, text string, n_tokens int, encoded string")
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "")
        digests = [sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), library.decode(ids))]
        expected.append((doc_id, len(ids), *digests))
    assert sorted(map(repr, map(tuple, encoded_documents(docs).collect()))) == sorted(map(repr, expected))
    assert encoded_documents(docs.limit(0)).collect() == []
