"""Sightings of a place over time.

A place with most of all reports is no hot spot here: its reports are first counted, or their
earliest found, per day inside each task.  Only one row per place and day is then put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import fields as fx
from sightline.operators.cleaning import filter_us_states
from sightline.session import checkpoint_root

POSITION = ["source_file", "line_offset"]


def _day_of_sighting() -> F.Column:
    """The day sighted of a well-formed line, if it is a real one."""
    return fx.calendar_date(fx.coerce_date(fx.field("value", fx.SIGHTED_AT)))


def sighting_waves(lines: DataFrame) -> DataFrame:
    """Runs of two or more days in a row on each of which a place was reported.

    Returns location (as written), first_day, last_day, days and report_count.  Lines that are
    malformed, name no real day of sighting or have no location are left out.
    """
    daily = (
        lines.where(fx.is_well_formed("value"))
        .select(fx.field("value", fx.LOCATION).alias("location"), _day_of_sighting().alias("day"))
        .where((F.col("location") != "") & F.col("day").isNotNull())
        .groupBy("location", "day").agg(F.count(F.lit(1)).alias("reports"))
    )
    # Within a run the day and its place in order rise together, so their difference stays.
    place = F.row_number().over(Window.partitionBy("location").orderBy("day"))
    runs = daily.withColumn("run", F.unix_date("day") - place).groupBy("location", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"), F.sum("reports").alias("report_count"),
    )
    return runs.where("days >= 2").drop("run")


def with_us_town(lines: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Well-formed lines in a town of a US state, with ``state`` and ``town`` (in lower case)."""
    location = fx.field("value", fx.LOCATION)
    part = [F.btrim(F.get(F.split(location, ",", -1), i), F.lit(fx.CONTROL_AND_SPACE)) for i in (0, 1)]
    placed = lines.where(fx.is_well_formed("value")).withColumns({"town": F.lower(part[0]), "state": part[1]})
    return filter_us_states(placed.where("town != '' and state is not null"), state_codes)


def previous_report_nearby(lines: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Each report with the last day before its own on which its town was reported.

    Returns source_file, line_offset, state, town, day, and previous_day with the position
    of that day's first report (previous_file, previous_offset), null if there is none.
    Copies of a line count once.  Reports need a real day of sighting and a US town.
    """
    checkpoint_root(lines.sparkSession)
    place = ["state", "town", "day"]
    # Stored without their texts, so that the reports of a busy town and day can be split
    # between tasks when they are joined.
    reports = (
        with_us_town(lines, state_codes).select(*POSITION, "state", "town", _day_of_sighting().alias("day"))
        .where("day is not null").distinct().checkpoint()
    )
    first = F.min(F.struct(*POSITION)).alias("first")
    before = Window.partitionBy("state", "town").orderBy("day")
    days = reports.groupBy(*place).agg(first).select(
        *place, F.lag("day").over(before).alias("previous_day"), F.lag("first").over(before).alias("previous")
    ).checkpoint()
    return reports.join(days, place).select(
        *POSITION, *place, "previous_day",
        F.col("previous.source_file").alias("previous_file"), F.col("previous.line_offset").alias("previous_offset"),
    )
