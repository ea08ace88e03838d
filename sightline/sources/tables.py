"""Loaders for the three Parquet tables the jobs read.

``report_lines`` holds one row per line read from a landed report file,
``saved_outputs`` one row per text line written by earlier count runs, and
``us_states`` the reference list of US codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_LINES_SCHEMA = "source_file string, line_offset bigint, received_at timestamp, value string"
SAVED_OUTPUTS_SCHEMA = (
    "output_dir string, part_file string, line_no bigint, written_at timestamp, value string"
)
US_STATES_SCHEMA = "code string, name string, kind string, census_region string"

# Upper bound on the rows of the US code list: codes are unique two-letter
# upper-case strings, so there can be no more than 26 * 26 of them.
MAX_US_CODES = 26 * 26


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "report_lines"))


def load_saved_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "saved_outputs"))


def load_us_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "us_states"))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows each time, as the table may
    have changed since the last one.  A larger table is returned unmarked, and
    Spark joins it with a shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def us_state_codes(us_states: DataFrame) -> DataFrame:
    """The 50 state codes (kind 'state'): one column ``code``, broadcast-ready.

    DC and the territories are excluded.
    """
    codes = us_states.where(F.col("kind") == "state").select("code")
    return bounded_broadcast(codes, MAX_US_CODES)


def us_state_details(us_states: DataFrame) -> DataFrame:
    """Code, name and census region of the 50 states, broadcast-ready."""
    states = us_states.where(F.col("kind") == "state").select(
        "code", F.col("name").alias("state_name"), "census_region"
    )
    return bounded_broadcast(states, MAX_US_CODES)
