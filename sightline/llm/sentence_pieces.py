"""SentencePiece BPE encoding and decoding of whole texts.

A text's tokens are those that merging neighbours, best score first, would leave.  Every
prefix of a text ends in exactly one token when encoded by itself.  The encoder keeps that
token for each prefix in a table.  An automaton names the vocabulary's pieces that end at a
character; the one that belongs there is the one that may stand next to the last token of
the prefix before it.  Which tokens may be neighbours is kept in a pair-compatibility
table.  Reading the table from the end of the text backwards gives the tokens, in time linear
in the text.

Characters outside the vocabulary become byte tokens.  Decoding reads the bytes of all tokens
from one buffer through an offset table.

The model must be of the BPE type with byte tokens, and must not normalise texts beyond
marking their spaces.  It is read on the driver and broadcast, so executors need no copy.  Its
size does not depend on the data.
"""

from __future__ import annotations

import os
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from sentencepiece import SentencePieceProcessor

from sightline.sources.tables import table_path

SPACE = "▁"
# No piece reaches over the start of a word.
WORD = re.compile(f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+")
# Words that a Python worker remembers at most twice over, and how long they may be.
REMEMBERED_WORDS = 150_000
REMEMBERED_LENGTH = 48
# Pairs of tokens that it remembers; all are forgotten when there are more.
REMEMBERED_PAIRS = 500_000
# Tokens decoded at a time.
DECODE_TOKENS = 1_000_000
UNKNOWN = -1


class SentencePieceCodec:
    """Encodes texts to token ids and decodes ids to texts."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        if processor.normalize("ﬁ  a") != f"{SPACE}ﬁ{SPACE * 2}a":
            raise ValueError("the model normalises texts")
        size = processor.get_piece_size()
        pieces = [processor.id_to_piece(i) for i in range(size)]
        self._score = [processor.get_score(i) for i in range(size)]
        plain = [i for i in range(size) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
        if any(SPACE in pieces[i].lstrip(SPACE) for i in plain):
            raise ValueError("the model has pieces of several words")
        self._pieces = pieces
        self._ids = {pieces[i]: i for i in plain}
        self._byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._length = [len(p) for p in pieces]
        # The two tokens that the last merge of each token joins.
        self._parts: dict[int, tuple[int, int]] = {}
        self._automaton = ahocorasick.Automaton()
        for piece, i in self._ids.items():
            tokens, parts = self._merge([self._ids.get(c, UNKNOWN) for c in piece])
            if tokens == [i]:  # other pieces can never come out of merging
                self._automaton.add_word(piece, (i, len(piece)))
                if parts:
                    self._parts[i] = parts
        self._automaton.make_automaton()
        self._compatible: dict[tuple[int, int], bool] = {}
        self._words: dict[str, bytes] = {}
        self._older_words: dict[str, bytes] = {}

        spelled = [b""] * size
        for i in plain:
            spelled[i] = pieces[i].replace(SPACE, " ").encode()
        for b, i in enumerate(self._byte_ids):
            spelled[i] = bytes([b])
        self._token_bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(s) for s in spelled])])

    def _joined(self, left: int, right: int) -> int:
        """The token that two tokens merge into, if any."""
        return UNKNOWN if UNKNOWN in (left, right) else self._ids.get(self._pieces[left] + self._pieces[right], UNKNOWN)

    def _merge(self, tokens: list[int]) -> tuple[list[int], tuple[int, int] | None]:
        """Plain merging of a few tokens, and what the last merge joined."""
        parts = None
        while True:
            best, at = UNKNOWN, 0
            for i, pair in enumerate(zip(tokens, tokens[1:])):
                joined = self._joined(*pair)
                if joined != UNKNOWN and (best == UNKNOWN or self._score[joined] > self._score[best]):
                    best, at = joined, i
            if best == UNKNOWN:
                return tokens, parts
            parts = tokens[at], tokens[at + 1]
            tokens = [*tokens[:at], best, *tokens[at + 2:]]

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging leaves the boundary between two tokens standing.

        Undoes the later merge on either side, step by step.  The boundary falls if the
        two tokens that touch it would have been merged before that.
        """
        if self._score[left] == self._score[right] and left != right:
            # Merges of one score go from left to right, whatever they make.
            letters = [self._ids[c] for c in self._pieces[left] + self._pieces[right]]
            return self._merge(letters)[0] == [left, right]
        needed, equal = -np.inf, False  # a merge over the boundary must score more, or as much if equal
        while True:
            joined = self._joined(left, right)
            if joined != UNKNOWN and (self._score[joined] > needed or equal and self._score[joined] == needed):
                return False
            inner_left, inner_right = self._parts.get(left), self._parts.get(right)
            if inner_left and (not inner_right or self._score[left] < self._score[right]):
                needed, equal, left = self._score[left], False, inner_left[1]
            elif inner_right:
                # Of two merges of one score the one further left comes first.
                needed, equal, right = self._score[right], True, inner_right[0]
            else:
                return True

    def _encode_word(self, word: str) -> bytes:
        """Token ids of a word, as 32-bit integers."""
        word = word.replace(" ", SPACE)
        whole = self._ids.get(word)
        if whole is not None and whole in self._parts:
            return array("i", (whole,)).tobytes()
        compatible, last, done = self._compatible, [UNKNOWN] * (len(word) + 1), -1
        for end, (token, length) in self._automaton.iter(word):
            if end == done:
                continue
            before = last[end - length]
            if before >= 0:
                pair = before, token
                if pair not in compatible:
                    compatible[pair] = self._fits(before, token)
                if not compatible[pair]:
                    continue
            last[end] = token
            done = end
        tokens, at = [], len(word) - 1
        while at >= 0:
            token = last[at]
            if token >= 0:
                tokens.append(token)
                at -= self._length[token]
            else:
                tokens.extend(self._byte_ids[b] for b in reversed(word[at].encode()))
                at -= 1
        return array("i", tokens[::-1]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text, without begin and end."""
        words = WORD.findall(" " + text) if text else []
        if len(self._words) > REMEMBERED_WORDS:
            self._words, self._older_words = {}, self._words
        if len(self._compatible) > REMEMBERED_PAIRS:
            self._compatible.clear()
        known, older, long = self._words, self._older_words, {}
        for word in set(words).difference(known):
            kept = known if len(word) <= REMEMBERED_LENGTH else long
            kept[word] = older.get(word) or self._encode_word(word)
        ids = [known[w] if w in known else long[w] for w in words] if long else map(known.__getitem__, words)
        return np.frombuffer(b"".join(ids), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids spell, without the space that encoding puts before it.

        Bytes that are not UTF-8 become U+FFFD.
        """
        out = []
        for at in range(0, len(ids), DECODE_TOKENS):
            part = ids[at:at + DECODE_TOKENS]
            starts, sizes = self._offsets[part], self._offsets[part + 1] - self._offsets[part]
            shift = starts - np.cumsum(sizes) + sizes
            out.append(self._token_bytes[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes())
        return b"".join(out).removeprefix(b" ").decode("utf-8", "replace")


_codecs: dict[int, SentencePieceCodec] = {}


class SentencePieceEncoding:
    """Column expressions that encode and decode with one model file."""

    def __init__(self, spark: SparkSession, model_file: str) -> None:
        with open(model_file, "rb") as f:
            model = f.read()
        self._model = spark.sparkContext.broadcast((hash(model), model))

    def round_trip(self, text: Column | str) -> Column:
        """``token_ids`` of a text and the text ``decoded`` from them; a null text counts as empty."""
        model = self._model

        @F.arrow_udf(StructType().add("token_ids", ArrayType(IntegerType())).add("decoded", StringType()))
        def round_trips(texts: pa.Array) -> pa.Array:
            key, definition = model.value
            if key not in _codecs:
                _codecs.clear()
                _codecs[key] = SentencePieceCodec(definition)
            codec = _codecs[key]
            ids = [codec.encode(t.as_py() or "") for t in texts]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return pa.StructArray.from_arrays([
                pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids])),
                pa.array(map(codec.decode, ids), pa.string()),
            ], ["token_ids", "decoded"])

        return round_trips(text)


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256, one row per input row.  A null or empty text has no tokens.  Other
    columns of ``docs`` are ignored.
    """
    codec = SentencePieceEncoding(docs.sparkSession, model_file or default_model_file())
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
