"""From raw documents to training tokens, in five stages.

Each stage takes all documents that the stage before it kept.  Its result is written as
Parquet to the shared checkpoint folder and read again, so that a lost executor costs no
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.bpe import BytePairEncoding, default_tokenizer_file
from sightline.operators.components import stored
from sightline.llm.language import UNDETERMINED, LanguageProfiles
from sightline.llm.mixing import mix_sources
from sightline.llm.near_duplicates import BROADCAST_IDS, near_duplicate_groups
from sightline.llm.toxicity import ToxicityModel
from sightline.session import fresh_work_dir
from sightline.sources.tables import bounded_broadcast, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic; texts without words are clean."""
    marks = spark.read.parquet(table_path(sf_dir, "labels"))
    return docs.where(ToxicityModel.fit(docs, marks).score("text") < 0.5)


def drop_undetermined(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages learned from the documents themselves.

    Texts that are null or have no letter go.
    """
    return docs.where(LanguageProfiles.fit(docs).predict("text")["lang"] != UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    copies = stored(near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id"))
    return docs.join(bounded_broadcast(copies, BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, small sources repeated up to twice."""
    return mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the text again."""
    codec = BytePairEncoding(spark, default_tokenizer_file())
    encoded = docs.select("doc_id", "source", "text", codec.round_trip("text").alias("encoded"))
    return encoded.select(
        "doc_id", "source", F.size("encoded.token_ids").alias("n_tokens"), "encoded.token_ids",
        (F.col("encoded.decoded") == F.coalesce("text", F.lit(""))).alias("decodes"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_undetermined),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        folder = fresh_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
