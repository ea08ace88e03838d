"""Places as reports write them."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import fields as fx
from sightline.sources.tables import MAX_US_CODES, bounded_broadcast


def _ascii_upper(text: F.Column) -> F.Column:
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def place_lookup(lines: DataFrame, us_states: DataFrame) -> DataFrame:
    """The US town and code of every location in well-formed lines.

    Returns location (as written), town, code and report_count.  What stands in parentheses
    is ignored.  Of the parts between commas, the last must be a US code in any letter case
    and the first is the town, in lower case with single spaces.  Both are null for other
    places.  Locations are counted first, so that each is taken apart once.
    """
    locations = (
        lines.where(fx.is_well_formed("value"))
        .groupBy(fx.field("value", fx.LOCATION).alias("location")).agg(F.count(F.lit(1)).alias("report_count"))
        .where("location != ''")
    )
    parts = F.filter(
        F.transform(
            F.split(F.regexp_replace("location", r"\([^)]*\)", ""), ",", -1),
            lambda part: F.btrim(part, F.lit(fx.CONTROL_AND_SPACE)),
        ),
        lambda part: part != "",
    )
    codes = us_states.select("code", _ascii_upper(F.col("code")).alias("last_part"))
    placed = locations.withColumn("parts", parts).withColumn(
        "last_part", F.when(F.size("parts") >= 2, _ascii_upper(F.element_at("parts", -1)))
    ).join(bounded_broadcast(codes, MAX_US_CODES), "last_part", "left")
    town = F.regexp_replace(F.lower(F.get("parts", 0)), r"[\x00-\x20]+", " ")
    return placed.select("location", F.when(F.col("code").isNotNull(), town).alias("town"), "code", "report_count")
