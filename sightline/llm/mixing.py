"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent.  One leaves the
shares as they are, zero gives every source the same weight.  The exponent is found by
bisection: the one that meets a target entropy of the weights, or the smallest that
repeats no source more often than a limit.

The mix is as long as it must be for every document to be in it at least once.  A
source's documents are put in a random order, and the order is cut into blocks.  Whole
passes over the source and then whole blocks of one more pass are taken while they fit
the source's budget, and the last block is cut at the document that fills it.

Every source is spread evenly over the whole mix: a row's place is how far the source has
got in its budget.  Read in this order, any long stretch has the target weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.operators.components import stored
from sightline.sources.tables import bounded_broadcast, table_path

MOST_REPEATS = 2.0
# Blocks into which a source's order is cut, as bits of its sort key.
BLOCK_BITS = 12
# Up to so many sources are sent to every task; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000
# Each step computes so many exponents at once, which is worth several bisections.
GRID = 16
STEPS = 8


def word_count(text: Column | str) -> Column:
    """Words between single white-space characters, at least one, as a text's tokens."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return (F.length(text) - F.length(F.translate(text, " \n\t", "")) + 1).cast("long")


def temperature(sources: DataFrame, most_repeats: float | None, entropy: float | None) -> float:
    """The exponent for ``sources`` (one row each, with ``tokens``).

    ``entropy`` is in nats and wins over ``most_repeats``.  It falls as the exponent
    grows.  A target that no exponent from 0 to 1 meets gives the nearest end.
    """
    total = sources.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    if total[0] is None:
        return 1.0
    if entropy is None:
        def too_flat(exponents: list[float]) -> list[bool]:
            return [(1 - e) * math.log(total[2] / total[1]) > math.log(most_repeats) for e in exponents]
    else:
        share = F.col("tokens") / F.lit(total[0])

        def too_flat(exponents: list[float]) -> list[bool]:
            sums = sources.agg(*(
                c for e in exponents for c in (F.sum(F.pow(share, F.lit(e))), F.sum(F.pow(share, F.lit(e)) * F.log(share)))
            )).first()
            return [math.log(sums[2 * i]) - e * sums[2 * i + 1] / sums[2 * i] > entropy for i, e in enumerate(exponents)]
    low, high = 0.0, 1.0
    if not too_flat([low])[0]:
        return low
    for _ in range(STEPS):
        grid = [low + (high - low) * i / GRID for i in range(GRID + 1)]
        flat = too_flat(grid[1:-1])
        step = sum(flat)
        low, high = grid[step], grid[step + 1]
    return high


def mix_sources(
    docs: DataFrame, most_repeats: float = MOST_REPEATS, entropy: float | None = None, seed: int = 0
) -> DataFrame:
    """``docs`` with a row for each time that a document is in the mix.

    Needs doc_id, text and source, and keeps all columns of ``docs``.  Two are added
    (columns of their names are replaced): ``mix_pass`` counts a document's rows from 1, and
    ``mix_order``, from 0 to 1, puts the rows in the order of the mix.  Rows that repeat a
    doc_id share a place.
    Every document is in the mix at least once.  Documents without a source are a source
    of their own, and a null or empty text counts as one token.  Documents that share a
    doc_id in a source are in or out of the last pass together.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1)
    tokens = stored(docs.select("source", key.alias("key"), word_count("text").alias("tokens")))
    blocks = stored(
        tokens.groupBy("source", F.shiftright("key", 63 - BLOCK_BITS).alias("block")).agg(F.sum("tokens").alias("tokens"))
    )
    sources = stored(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    exponent = temperature(sources, most_repeats, entropy)
    largest = sources.agg(F.max("tokens")).first()[0] or 1
    # The largest source is taken once; flatter weights repeat the others.
    repeats = F.pow(F.lit(largest) / F.col("tokens"), F.lit(1 - exponent))
    planned = sources.select(
        "source", F.floor(repeats + 1e-9).alias("passes"),
        F.round((repeats - F.floor(repeats + 1e-9)) * F.col("tokens")).cast("long").alias("rest"),
    )
    # The block in which the last pass ends, and what is left for it.
    ahead = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        blocks.withColumn("before", F.coalesce(F.sum("tokens").over(ahead), F.lit(0)))
        .join(planned.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("tokens") >= F.col("rest")))
        .select(F.col("source").alias("s"), F.col("block").alias("b"), (F.col("rest") - F.col("before")).alias("left"))
    )
    in_order = Window.partitionBy("source").orderBy("key")
    cut = (
        tokens.join(
            bounded_broadcast(stored(last), BROADCAST_SOURCES),
            F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("key", 63 - BLOCK_BITS) == F.col("b")),
        )
        .withColumn("filled", F.sum("tokens").over(in_order))
        .where("filled <= left").groupBy("source", "b").agg(F.max("key").alias("end"))
    )
    # A block without a document that fits still follows the whole blocks before it.
    plan = stored(
        planned.alias("p").join(last, F.col("p.source").eqNullSafe(F.col("s")), "left")
        .join(cut.select(F.col("source").alias("c"), "end"), F.col("p.source").eqNullSafe(F.col("c")), "left")
        .select(
            F.col("p.source").alias("planned_source"), F.col("passes").alias("planned_passes"),
            F.coalesce("end", F.shiftleft("b", 63 - BLOCK_BITS) - 1, F.lit(-1)).alias("planned_end"),
        )
    )
    kept = [c for c in docs.columns if c not in ("mix_pass", "mix_order")]
    whole = F.lit(2.0**63)
    return (
        docs.withColumn("mix_pass", key).withColumn("mix_order", F.col("mix_pass") / whole)
        .join(bounded_broadcast(plan, BROADCAST_SOURCES), docs["source"].eqNullSafe(F.col("planned_source")))
        .withColumn("mix_pass", F.explode(F.sequence(
            F.lit(1).cast("long"), F.col("planned_passes") + (F.col("mix_pass") <= F.col("planned_end")).cast("long")
        )))
        .select(
            *kept, F.col("mix_pass").cast("int").alias("mix_pass"),
            ((F.col("mix_pass") - 1 + F.col("mix_order")) / (F.col("planned_passes") + (F.col("planned_end") + 1) / whole))
            .alias("mix_order"),
        )
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, source, mix_pass, mix_order, tokens) for each place of a document in the mix."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    mixed = mix_sources(docs.select("doc_id", "text", "source"))
    return mixed.select("doc_id", "source", "mix_pass", "mix_order", word_count("text").alias("tokens"))
