"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  An n-gram's vector binds the
vectors of its letters, each permuted by its place, by multiplying them.  A text's
vector bundles (adds up) those of its n-grams, and a language's prototype bundles
the texts known to be in it.  A text gets the language whose prototype has the
highest cosine with its vector.

Vectors are kept as bits, so that binding is an exclusive or.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.sources.tables import table_path

UNDETERMINED = "und"
# Components of a vector, in words of 64 bits.
WORDS = 16
# Letters in an n-gram; runs of anything else count as one space.
NGRAM = 3
# N-grams whose vectors are unpacked at a time, and texts compared at a time.
NGRAM_BLOCK = 8192
TEXT_BLOCK = 128
# Bits that a character takes in an n-gram's key.
KEY_BITS = 21


@cache
def _letters() -> np.ndarray:
    """The lower-case letter of every code point; 0 for those that are no letters."""
    table = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, as integer keys, and their counts."""
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    if not codes.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    keys = np.zeros(len(codes) - NGRAM + 1, np.int64)
    for place in range(NGRAM):
        keys = keys << KEY_BITS | codes[place:place + len(keys)]
    return np.unique(keys, return_counts=True)


def _random_words(letters: np.ndarray) -> np.ndarray:
    """The random vector of each letter, as WORDS words of 64 bits."""
    x = letters.astype(np.uint64)[:, None] * np.uint64(WORDS) + np.arange(1, WORDS + 1, dtype=np.uint64)
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def ngram_vectors(keys: np.ndarray) -> np.ndarray:
    """A row of +1 and -1 for each n-gram key."""
    bound = np.zeros((len(keys), WORDS), np.uint64)
    for place in range(NGRAM):
        letters, which = np.unique(keys >> KEY_BITS * place & (1 << KEY_BITS) - 1, return_inverse=True)
        bound ^= np.roll(_random_words(letters), place, axis=1)[which]
    bits = np.unpackbits(bound.view(np.uint8), axis=1)
    return 1 - 2 * bits.astype(np.float32)


def bundle(texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The vector of each text, given its n-grams and their counts."""
    out = np.zeros((len(texts), WORDS * 64), np.float32)
    keys, which = np.unique(np.concatenate([k for k, _ in texts]), return_inverse=True)
    row = np.repeat(np.arange(len(texts)), [len(k) for k, _ in texts])
    counts = np.concatenate([c for _, c in texts])
    order = np.argsort(which, kind="stable")
    row, which, counts = row[order], which[order], counts[order]
    for at in range(0, len(keys), NGRAM_BLOCK):
        a, b = np.searchsorted(which, [at, at + NGRAM_BLOCK])
        block = keys[at:at + NGRAM_BLOCK]
        weights = np.zeros((len(texts), len(block)), np.float32)
        weights[row[a:b], which[a:b] - at] = counts[a:b]
        out += weights @ ngram_vectors(block)
    return out


def _partial_prototypes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bundled vectors of each language over one task's texts."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        texts = batch.column(1)
        for at in range(0, len(langs), TEXT_BLOCK):
            grams = [ngram_counts(t.as_py()) for t in texts[at:at + TEXT_BLOCK]]
            block = langs[at:at + TEXT_BLOCK]
            for lang in set(block):
                own = [g for g, l in zip(grams, block, strict=True) if l == lang]
                keys, which = np.unique(np.concatenate([k for k, _ in own]), return_inverse=True)
                counts = np.bincount(which, np.concatenate([c for _, c in own]), len(keys))
                sums[lang] = sums.get(lang, 0) + bundle([(keys, counts)])[0].astype(float)
    yield pa.RecordBatch.from_pydict({
        "lang": pa.array(list(sums), pa.string()),
        "bundled": pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64())),
    })


class LanguageProfiles:
    """Language prototypes: one unit vector per language, in the order of their names."""

    def __init__(self, langs: list[str], prototypes: np.ndarray) -> None:
        self.langs, self.prototypes = langs, prototypes

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageProfiles:
        """Learn from every row of ``docs`` that has a language.

        Each task sends one vector per language, and the driver gets one per language.
        """
        rows = (
            docs.where(F.col(lang).isNotNull())
            .select(F.col(lang).alias("lang"), F.col(text).alias("text"))
            .mapInArrow(_partial_prototypes, "lang string, bundled array<double>")
            .select("lang", F.posexplode("bundled").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .collect()
        )
        langs = sorted({r.lang for r in rows})
        sums = np.zeros((len(langs), WORDS * 64))
        for r in rows:
            sums[langs.index(r.lang), r.place] = r.value
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        return cls(langs, (sums / np.where(norms > 0, norms, 1)).astype(np.float32))

    def predict(self, text: Column | str) -> Column:
        """A struct of ``lang`` and ``score``, the cosine from 0 to 1.

        A text that is null or has no letter gets ``und`` and 0, and so does every
        text if no language was learned.  Ties go to the language that sorts first.
        """
        langs, prototypes = np.array([*self.langs, UNDETERMINED], object), self.prototypes

        @F.arrow_udf("lang string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            best = np.full(len(texts), len(langs) - 1)
            score = np.zeros(len(texts))
            for at in range(0, len(texts), TEXT_BLOCK):
                grams = [ngram_counts(t.as_py()) for t in texts[at:at + TEXT_BLOCK]]
                full = [i for i, (k, _) in enumerate(grams) if len(k)]
                if full and len(langs) > 1:
                    vectors = bundle([grams[i] for i in full])
                    norms = np.linalg.norm(vectors, axis=1)
                    cosines = vectors @ prototypes.T / np.where(norms > 0, norms, 1)[:, None]
                    rows = at + np.array(full)
                    best[rows], score[rows] = cosines.argmax(1), np.clip(cosines.max(1), 0, 1)
            return pa.StructArray.from_arrays(
                [pa.array(langs[best], pa.string()), pa.array(score)], ["lang", "score"]
            )

        return identify(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept apart from training: one in five, by its id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from its text alone.

    Learns from the documents that are not held out.  Returns doc_id, held_out,
    lang_pred and score, one row per input row.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    profiles = LanguageProfiles.fit(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), profiles.predict("text").alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"
    )
