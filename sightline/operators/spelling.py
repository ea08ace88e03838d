"""Towns whose names differ by a single slip of the pen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.components import connected_components, stored_small
from sightline.operators.waves import with_us_town


def near_spellings(names: DataFrame) -> DataFrame:
    """Links (a, b) that connect all names of a ``state`` that are one slip apart.

    A slip inserts, deletes or replaces a character, or swaps two neighbours.  Every name is
    spelled in ways that such names have in common: itself and itself less one character; a
    gap at one place; and two neighbours in sorted order.  Names that share a spelling are
    near each other, or near the one it came from, so each is linked to a single one of them.
    No two names are ever compared.
    """
    town, at = F.col("town"), F.col("at")
    places = F.sequence(F.lit(1), F.length("town"))
    cut = names.select("state", "town", F.explode(places).alias("at")).select(
        "*", F.substring(town, F.lit(1), at - 1).alias("head"), F.substring(town, at, F.lit(1)).alias("one"),
        F.substring(town, at + 1, F.lit(1)).alias("two"), F.substring(town, at + 1, F.length(town)).alias("tail"),
    )
    shorter = cut.select("state", F.concat("head", "tail").alias("spelling"), "town")
    lost = shorter.join(names.select("state", F.col("town").alias("spelling")), ["state", "spelling"]).select(
        "state", F.col("spelling").alias("a"), F.col("town").alias("b")
    )
    after = F.substring(town, at + 2, F.length(town))
    gap = F.struct("at", "head", "tail", F.lit("").alias("pair"))
    swap = F.struct("at", "head", after.alias("tail"), F.concat(F.least("one", "two"), F.greatest("one", "two")).alias("pair"))
    shared = cut.select("state", "town", F.explode(F.array(gap, F.when(F.col("two") != "", swap))).alias("spelling"))
    shared = shared.where("spelling is not null").groupBy("state", "spelling").agg(F.collect_set("town").alias("towns"))
    same = shared.where("size(towns) > 1").select("state", F.array_min("towns").alias("a"), F.explode("towns").alias("b"))
    return lost.unionByName(same).where("a != b").distinct()


def town_spelling_groups(lines: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Towns of a US state that are linked by names one slip apart.

    Returns state, town (in lower case), report_count, main_town (the group's most reported
    town, the first by name among equals) and group_size.  Towns without a near name are left out.
    """
    towns = stored_small(with_us_town(lines, state_codes).groupBy("state", "town").agg(F.count(F.lit(1)).alias("report_count")))
    # A state code has no comma, so this names one town.
    links = near_spellings(towns.select("state", "town")).select(
        F.concat_ws(",", "state", "a").alias("a"), F.concat_ws(",", "state", "b").alias("b")
    )
    grouped = stored_small(
        towns.withColumn("id", F.concat_ws(",", "state", "town")).join(connected_components(links), "id")
        .select("component", "state", "town", "report_count")
    )
    groups = grouped.groupBy("component").agg(
        F.min_by("town", F.struct(-F.col("report_count"), F.col("town"))).alias("main_town"), F.count(F.lit(1)).alias("group_size")
    )
    return grouped.join(groups, "component").select("state", "town", "report_count", "main_town", "group_size")
