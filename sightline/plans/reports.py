"""Batch queries over a folder holding the report tables.

Each function takes a session and the folder that holds
``report_lines.parquet``, ``saved_outputs.parquet`` and
``us_states.parquet``, and returns the query's result as a lazy DataFrame.
The functions only compose operators; the rules live in
``sightline.functions`` and the operators in ``sightline.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import (
    analytics,
    approximate,
    cleaning,
    counting,
    coverage,
    linking,
    places,
    quality,
    saved,
    spelling,
    text_models,
    waves,
    witnesses,
    wording,
)
from sightline.operators.sampling import sample_per_group
from sightline.session import checkpoint_root
from sightline.sources.tables import (
    MAX_US_CODES,
    bounded_broadcast,
    load_report_lines,
    load_saved_outputs,
    load_us_states,
    table_path,
    us_state_codes,
    us_state_details,
)

POSITION = ["source_file", "line_offset"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_report_lines(spark, data_dir)


def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return us_state_codes(load_us_states(spark, data_dir))


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reports keyed by position (received_at dropped)."""
    return cleaning.parse_reports(_lines(spark, data_dir).drop("received_at"))


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the state-and-year job counts: well-formed, with a year and a US state."""
    return cleaning.state_year_rows(
        _lines(spark, data_dir).select(*POSITION, "value"), _codes(spark, data_dir)
    )


def _us_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed reports whose state part is a US state, whatever their year."""
    reports = _reports(spark, data_dir).transform(cleaning.with_state)
    return cleaning.filter_us_states(reports, _codes(spark, data_dir))


# Row-level cleaning -------------------------------------------------------

def filter_well_formed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines with exactly six tab-separated fields, unchanged."""
    return cleaning.filter_well_formed(_lines(spark, data_dir))


def parse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed lines as typed reports with defaults."""
    return _reports(spark, data_dir)


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both date fields of well-formed lines as BIGINT, 0 when not integers."""
    return cleaning.coerce_dates(_lines(spark, data_dir).select(*POSITION, "value"))


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text fields of well-formed lines, defaulted, with the shape stripped."""
    return cleaning.clean_text_fields(_lines(spark, data_dir).select(*POSITION, "value"))


def restore_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original text of every parsed report."""
    return cleaning.restore_report_lines(_reports(spark, data_dir))


def reject_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines each job skips, with the reason."""
    return cleaning.reject_invalid_records(_lines(spark, data_dir).drop("received_at"))


def with_report_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year reported of each parsed report."""
    return (
        _reports(spark, data_dir)
        .transform(cleaning.with_report_year)
        .select(*POSITION, "reported_at", "year")
    )


def with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """State part of each parsed report's location."""
    return (
        _reports(spark, data_dir)
        .transform(cleaning.with_state)
        .select(*POSITION, "location", "state")
    )


def filter_us_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed reports whose state part is one of the 50 US states."""
    return _us_reports(spark, data_dir).select(*POSITION, "state")


# The two report jobs and their steps -------------------------------------

def count_by_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per shape over all well-formed lines, worldwide."""
    return counting.count_by_shape(cleaning.parse_reports(_lines(spark, data_dir).select("value")))


def count_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per state part and year, before any US filter."""
    keyed = cleaning.state_year_rows(_lines(spark, data_dir).select("value"))
    return counting.count_by_state_year(keyed)


def audit_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records surviving each stage of both jobs, in one row."""
    return counting.audit_record_counts(_lines(spark, data_dir), _codes(spark, data_dir))


def top_k_by_count(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k shapes with the highest counts, count first."""
    return counting.top_k_by_count(count_by_shape(spark, data_dir), k)


def top_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most reported shapes (see ``plans.jobs`` for the text output)."""
    return counting.top_shapes(_lines(spark, data_dir))


def state_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per US state and year reported."""
    return counting.state_year_report(_lines(spark, data_dir), _codes(spark, data_dir))


# Copies and resubmissions -------------------------------------------------

def dedupe_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file position, with its number of copies."""
    return quality.dedupe_report_lines(_lines(spark, data_dir))


def top_shapes_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten shapes counting each file position once."""
    return quality.top_shapes_distinct_lines(_lines(spark, data_dir))


def resubmitted_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report texts found at more than one file position."""
    return quality.resubmitted_reports(_lines(spark, data_dir))


def linked_report_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions transitively linked as the same sighting."""
    return linking.linked_report_clusters(_lines(spark, data_dir))


def reject_reasons_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per landed file and reject reason of the state-and-year job."""
    return quality.reject_reasons_by_file(_lines(spark, data_dir))


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, copies, parse failures and usable reports."""
    return quality.file_quality_report(_lines(spark, data_dir), _codes(spark, data_dir))


# Years, shapes and descriptions ------------------------------------------

def reports_per_reported_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed reports per year reported, worldwide."""
    return analytics.reports_per_reported_year(_reports(spark, data_dir))


def state_sighted_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per US state and year of sighting."""
    return analytics.state_sighted_year_counts(_reports(spark, data_dir), _codes(spark, data_dir))


def shape_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per shape and year reported."""
    return analytics.shape_year_counts(_reports(spark, data_dir))


def shape_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shape's share of a year's reports."""
    return analytics.shape_share_by_year(_reports(spark, data_dir))


def shape_first_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last year each shape was reported."""
    return analytics.shape_first_year(_reports(spark, data_dir))


def shape_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapes that differ only by letter case."""
    return analytics.shape_spelling_variants(_reports(spark, data_dir))


def description_length_by_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description length statistics per shape."""
    return analytics.description_length_by_shape(_lines(spark, data_dir))


def description_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over all report descriptions."""
    return analytics.description_word_counts(_lines(spark, data_dir).select("value"))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most reported locations."""
    return analytics.top_locations(_reports(spark, data_dir))


def sighted_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per month of the year of sighting."""
    return analytics.sighted_month_profile(_reports(spark, data_dir))


# US states ---------------------------------------------------------------

def reporting_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting delay per US state."""
    return analytics.reporting_lag_summary(_us_reports(spark, data_dir))


def state_year_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per US state and year with the state's name and region."""
    details = us_state_details(load_us_states(spark, data_dir))
    return analytics.state_year_named(state_year_report(spark, data_dir), details)


def region_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per census region and year reported."""
    details = us_state_details(load_us_states(spark, data_dir))
    return analytics.region_year_counts(_counted(spark, data_dir), details)


def state_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-and-year counts with per-state subtotals and a grand total."""
    return analytics.state_year_rollup(_counted(spark, data_dir))


def state_shape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per US state and shape."""
    return analytics.state_shape_counts(_counted(spark, data_dir))


def top_shape_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most reported shape or shapes of each US state."""
    return analytics.top_shape_per_state(_counted(spark, data_dir))


def state_year_top_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single most reported shape of each US state and year."""
    return analytics.state_year_top_shape(_counted(spark, data_dir))


def state_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of reports per US state."""
    return analytics.state_year_change(state_year_report(spark, data_dir))


def cumulative_state_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of reports per US state over the years."""
    return analytics.cumulative_state_reports(state_year_report(spark, data_dir))


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per US state: reports, distinct shapes, first and last date reported."""
    return analytics.state_summary(_counted(spark, data_dir))


def non_us_place_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """State parts the state-and-year job filters out, with counts."""
    keyed = cleaning.state_year_rows(_lines(spark, data_dir).select("value"))
    return analytics.non_us_place_codes(keyed, _codes(spark, data_dir))


def state_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """US state by year reported, one column per year."""
    return analytics.state_year_matrix(state_year_report(spark, data_dir))


# Estimates and samples ---------------------------------------------------

def approx_top_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated ten most reported shapes, in bounded memory."""
    return approximate.approx_top_shapes(cleaning.parse_reports(_lines(spark, data_dir).select("value")))


def approx_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct locations, overall and in US states."""
    reports = cleaning.parse_reports(_lines(spark, data_dir).select("value"))
    return approximate.approx_distinct_locations(reports, _codes(spark, data_dir))


def approx_reporting_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of reporting delay per US state."""
    return approximate.approx_reporting_lag_quantiles(_us_reports(spark, data_dir))


def sample_reports_by_state(spark: SparkSession, data_dir: str, n: int = 100,
                            seed: int = 42) -> DataFrame:
    """A seeded uniform sample of up to n counted reports per US state.

    Positions are sampled without their text: copies merge per position,
    then the n smallest seeded draws per state are kept.  Only then are the
    lines of the sampled positions fetched, through a broadcast join on at
    most n rows per state code, so no line text is shuffled.
    """
    counted = _counted(spark, data_dir)
    positions = counted.select(*POSITION, "state").distinct()
    sample = sample_per_group(positions, "state", POSITION, n, seed)
    # Stored, as the size check and the join both read it.
    checkpoint_root(spark)
    sampled = bounded_broadcast(sample.checkpoint(), n * MAX_US_CODES)
    lines = counted.select(*POSITION, F.col("raw").alias("value")).join(sampled, POSITION)
    return lines.dropDuplicates(POSITION).select("state", *POSITION, "value")


# Saved outputs of earlier runs ---------------------------------------------

def read_shape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved intermediate shape-count lines as a shape-count table."""
    return saved.saved_shape_counts(load_saved_outputs(spark, data_dir))


def merge_saved_shape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One total per shape over all saved runs."""
    return saved.merge_saved_shape_counts(load_saved_outputs(spark, data_dir))


def merge_saved_state_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One total per state and year over all saved runs."""
    return saved.merge_saved_state_year_counts(load_saved_outputs(spark, data_dir))


def saved_output_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved lines that break their folder's layout, and crowded final folders."""
    return saved.saved_output_problems(load_saved_outputs(spark, data_dir))


def rank_saved_shape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved run's top ten shapes, from its saved counts."""
    return saved.rank_saved_shape_counts(load_saved_outputs(spark, data_dir))


# Models over descriptions -------------------------------------------------

def predict_missing_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested shapes for reports without one, learned from descriptions."""
    return text_models.predict_missing_shape(_lines(spark, data_dir))


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description topics, one label per report."""
    return text_models.description_topics(_lines(spark, data_dir))


def late_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that arrived a day or more after the date in their path."""
    return quality.late_landed_files(_lines(spark, data_dir))


def duration_seconds_by_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sighting durations in seconds per shape, read from free text."""
    return analytics.duration_seconds_by_shape(_lines(spark, data_dir))


def linked_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, files, arrivals and shapes of each cluster of linked reports."""
    return linking.linked_cluster_summary(_lines(spark, data_dir))


def shape_vocabulary_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten shapes after the reviewed vocabulary has merged spellings."""
    vocabulary = spark.read.parquet(table_path(data_dir, "shape_vocabulary"))
    counts = counting.count_by_shape(cleaning.parse_reports(_lines(spark, data_dir).select("value")))
    return counting.top_k_by_count(counting.merge_spellings(counts, vocabulary))


def saved_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts that changed, appeared or vanished from one saved run to the next."""
    return saved.saved_run_changes(load_saved_outputs(spark, data_dir))


def saved_top_ten_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrong, surplus and missing shapes in the top ten that each run saved."""
    return saved.saved_top_ten_errors(load_saved_outputs(spark, data_dir))


def landed_file_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files with the bytes that none of their lines covers."""
    return coverage.landed_file_gaps(_lines(spark, data_dir))


def place_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every location as written, with its US town and code."""
    return places.place_lookup(_lines(spark, data_dir), load_us_states(spark, data_dir))


def recut_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, how many of its report texts an earlier file already holds."""
    return quality.recut_files(_lines(spark, data_dir))


def state_month_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per US state and month of sighting, with the month's share."""
    return analytics.state_month_seasonality(_us_reports(spark, data_dir))


def resubmission_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between a resubmitted text's first arrival and each of its positions."""
    return quality.resubmission_delay(_lines(spark, data_dir))


def sighting_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places with reports on consecutive days."""
    return waves.sighting_waves(_lines(spark, data_dir))


def previous_report_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report with the last sighting before it in the same town."""
    return waves.previous_report_nearby(_lines(spark, data_dir), _codes(spark, data_dir))


def shape_distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that set each shape's reports apart from the rest."""
    return wording.shape_distinctive_words(_lines(spark, data_dir))


def description_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-word phrases that descriptions use more often than by chance."""
    return wording.description_phrases(_lines(spark, data_dir))


def word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a description word was reported unusually often."""
    return wording.word_bursts(_lines(spark, data_dir))


def town_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Town names of a US state that differ by a single slip of the pen."""
    return spelling.town_spelling_groups(_lines(spark, data_dir), _codes(spark, data_dir))


def witness_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports by different witnesses that seem to be of one event."""
    return witnesses.witness_events(_lines(spark, data_dir), _codes(spark, data_dir))


def _query_names() -> list[str]:
    import inspect

    names = []
    for name, fn in globals().items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != __name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    """Command line: run one query over a folder of tables and write its
    result as Parquet (an existing output is refused), or show its first
    rows when no output is given."""
    import argparse

    from sightline.session import build_session

    parser = argparse.ArgumentParser(description="Run one report query over a folder of tables.")
    parser.add_argument("query", choices=_query_names())
    parser.add_argument("--tables", required=True,
                        help="folder holding report_lines, saved_outputs and us_states")
    parser.add_argument("--output", help="Parquet folder for the result (must not exist)")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"sightline-{args.query}")
    result = globals()[args.query](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=80)
    spark.stop()


if __name__ == "__main__":
    main()
