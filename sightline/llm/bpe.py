"""Byte-level BPE encoding and decoding of whole texts.

The encoder finds the same tokens as applying the merges one by one, in time
linear in the text.  An Aho-Corasick automaton gives the longest token starting
at each byte.  Two neighbouring tokens may stand side by side only if no merge
would have joined them across their boundary; the answers are kept in a
pair-compatibility table.  When the longest token does not fit, the encoder
tries its next shorter prefix, and steps back one token if none fits.

Decoding reads the bytes of all tokens from one buffer through an offset table.

The tokenizer file is a byte-level BPE in the JSON format of the ``tokenizers``
library.  It is read on the driver and broadcast, so executors need no copy.
Its size does not depend on the data.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from sightline.sources.tables import table_path

# Up to here (Latin, Greek, Cyrillic and Armenian capitals) a character's class is the
# same in every Unicode version, and Python's pattern engine cuts as the tokenizer does.
COMMON_END = 0x558
COMMON_SPACE = "\t-\r \x85\xa0"


def _common(category: str) -> str:
    """The common characters of a Unicode category, for use inside brackets."""
    return "".join(chr(c) for c in range(COMMON_END) if unicodedata.category(chr(c))[0] == category)


# How a byte-level tokenizer cuts a text before merging: English endings, letters,
# digits, other characters, and white space without the space that leads a word.
PIECE = re.compile(
    "'(?:s|t|re|ve|m|ll|d)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+".format(
        L=_common("L"), N=_common("N"), S=COMMON_SPACE
    )
)
# A text with a character that is neither common nor general punctuation or a currency
# sign is cut by the tokenizer's own splitter.
OTHER_CHARACTER = re.compile("[^\x00-\u0557\u2010-\u2027\u2030-\u205e\u20a0-\u20bf]")

# Pieces that a Python worker remembers at most twice over, and how long they may be.
REMEMBERED_PIECES = 150_000
REMEMBERED_LENGTH = 48
# Pairs of tokens that it remembers; all are forgotten when there are more.
REMEMBERED_PAIRS = 500_000
# Tokens decoded at a time.
DECODE_TOKENS = 1_000_000
# Texts whose ids and decoded text a Python worker holds before it hands them on.
TEXTS_AT_ONCE = 256


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in the tokenizer file.

    Printable Latin-1 characters stand for themselves, and the other bytes take
    the characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class BytePairCodec:
    """Encodes texts to token ids and decodes ids to texts."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        to_char = _byte_characters()
        self._byte_map = {i: c for i, c in enumerate(to_char)}
        size = 1 + max([*vocabulary.values(), *(t["id"] for t in spec["added_tokens"])])
        self._length = [0] * size
        self._rank = [-1] * size
        self._left = [-1] * size
        self._right = [-1] * size
        self._shorter = [-1] * size
        self._merges: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            a, b, joined = vocabulary[left], vocabulary[right], vocabulary[left + right]
            if self._rank[joined] >= 0:
                raise ValueError(f"two merges make the token {left + right!r}")
            self._merges[a, b] = rank
            self._rank[joined], self._left[joined], self._right[joined] = rank, a, b
        self._automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            self._length[i] = len(token)
            self._automaton.add_word(token, (i, len(token) - 1))
            for end in range(len(token) - 1, 0, -1):
                if (prefix := vocabulary.get(token[:end])) is not None:
                    self._shorter[i] = prefix
                    break
        self._automaton.make_automaton()
        self._compatible: dict[tuple[int, int], bool] = {}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = re.compile(
            "(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")"
        ) if self._special else None
        self._definition = definition
        self._splitter = None
        self._vocabulary = vocabulary
        self._pieces: dict[str, bytes] = {}
        self._older_pieces: dict[str, bytes] = {}

        to_byte = {c: i for i, c in enumerate(to_char)}
        spelled = [b""] * size
        for token, i in vocabulary.items():
            spelled[i] = bytes(to_byte[c] for c in token)
        for content, i in self._special.items():
            spelled[i] = content.encode()
        self._token_bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(s) for s in spelled])])

    def _fits(self, left: int, right: int) -> bool:
        """Whether the merges leave the boundary between two tokens standing.

        Undoes the latest merge on either side step by step.  The boundary falls
        if the two pieces touching it would have been merged before that.
        """
        limit = len(self._merges)
        while True:
            if self._merges.get((left, right), limit) < limit:
                return False
            if self._rank[left] > self._rank[right]:
                limit, left = self._rank[left], self._right[left]
            elif self._rank[right] >= 0:
                # Of two equal pairs the one further left is merged first.
                limit, right = self._rank[right] + 1, self._left[right]
            else:
                return True

    def _encode_piece(self, piece: str) -> list[int]:
        spelled = piece.encode("utf-8").decode("latin-1").translate(self._byte_map)
        if (whole := self._vocabulary.get(spelled)) is not None:
            return [whole]
        length, shorter, compatible = self._length, self._shorter, self._compatible
        longest = [-1] * len(spelled)
        for end, (token, before) in self._automaton.iter(spelled):
            longest[end - before] = token
        tokens: list[int] = []
        dead_ends: set[int] = set()
        at, token, before = 0, longest[0], -1
        while True:
            while token >= 0:
                end = at + length[token]
                if end not in dead_ends:
                    if before < 0:
                        break
                    pair = before, token
                    if pair not in compatible:
                        compatible[pair] = self._fits(before, token)
                    if compatible[pair]:
                        break
                token = shorter[token]
            if token >= 0:
                tokens.append(token)
                if end == len(spelled):
                    return tokens
                at, before, token = end, token, longest[end]
            elif tokens:
                dead_ends.add(at)
                token = tokens.pop()
                at -= length[token]
                before = tokens[-1] if tokens else -1
            else:
                raise ValueError(f"the vocabulary cannot spell {piece!r}")

    def _split(self, text: str) -> list[str]:
        if not OTHER_CHARACTER.search(text):
            return PIECE.findall(text)
        if self._splitter is None:
            from tokenizers import Tokenizer

            self._splitter = Tokenizer.from_str(self._definition).pre_tokenizer
        return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special tokens spelled out in it count as such."""
        parts = self._special_pattern.split(text) if self._special_pattern else [text]
        if len(self._pieces) > REMEMBERED_PIECES:
            self._pieces, self._older_pieces = {}, self._pieces
        if len(self._compatible) > REMEMBERED_PAIRS:
            self._compatible.clear()
        known, older, out = self._pieces, self._older_pieces, []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(np.int32(self._special[part]).tobytes())
                continue
            pieces, long = self._split(part), {}
            for piece in set(pieces).difference(known):
                kept = known if len(piece) <= REMEMBERED_LENGTH else long
                kept[piece] = older.get(piece) or array("i", self._encode_piece(piece)).tobytes()
            out.extend([known[p] if p in known else long[p] for p in pieces] if long else map(known.__getitem__, pieces))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids spell; bytes that are not UTF-8 become U+FFFD."""
        out = []
        for at in range(0, len(ids), DECODE_TOKENS):
            part = ids[at:at + DECODE_TOKENS]
            starts, sizes = self._offsets[part], self._offsets[part + 1] - self._offsets[part]
            shift = starts - np.cumsum(sizes) + sizes
            out.append(self._token_bytes[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes())
        return b"".join(out).decode("utf-8", "replace")

    def round_trips(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Structs of ``token_ids`` and the text ``decoded`` from them, a few texts at a time."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            ids = [self.encode(t.as_py() or "") for t in texts[at:at + TEXTS_AT_ONCE]]
            yield pa.StructArray.from_arrays(
                [_id_lists(ids), pa.array(map(self.decode, ids), pa.string())], ["token_ids", "decoded"]
            )


_codecs: dict[int, BytePairCodec] = {}


def _codec(definition) -> BytePairCodec:
    """The codec of a broadcast tokenizer file, built once per Python worker."""
    key, text = definition.value
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(text)
    return _codecs[key]


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))


class BytePairEncoding:
    """Column expressions that encode and decode with one tokenizer file."""

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as f:
            text = f.read()
        self._definition = spark.sparkContext.broadcast((hash(text), text))

    def encode(self, text: Column | str) -> Column:
        """``array<int>`` of token ids; a null text counts as empty."""
        definition = self._definition

        @F.arrow_udf("array<int>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            codec = _codec(definition)
            return _id_lists([codec.encode(t.as_py() or "") for t in texts])

        return encode_texts(text)

    def round_trip(self, text: Column | str) -> Column:
        """``token_ids`` of a text and the text ``decoded`` from them; a null text counts as empty."""
        definition = self._definition

        @F.arrow_udf(StructType().add("token_ids", ArrayType(IntegerType())).add("decoded", StringType()))
        def round_trips(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(definition)
            for texts in batches:
                yield from codec.round_trips(texts)

        return round_trips(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of an ``array<int>`` of token ids; null ids give an empty text."""
        definition = self._definition

        @F.arrow_udf("string")
        def decode_ids(ids: pa.Array) -> pa.Array:
            codec = _codec(definition)
            return pa.array([
                codec.decode(i.values.to_numpy(zero_copy_only=False)) if i.is_valid else "" for i in ids
            ], pa.string())

        return decode_ids(ids)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256, one row per input row.  A null or empty text has no tokens.
    Other columns of ``docs`` are ignored.
    """
    codec = BytePairEncoding(docs.sparkSession, tokenizer_file or default_tokenizer_file())
    encoded = docs.select("doc_id", codec.round_trip("text").alias("encoded"))
    return encoded.select(
        "doc_id",
        F.size("encoded.token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("encoded.token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("encoded.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document of the documents table."""
    return encoded_documents(spark.read.parquet(table_path(data_dir, "documents")))
