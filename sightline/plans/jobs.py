"""File-to-file jobs: the top-shapes job, the state-and-year job, and the
ranking of shape counts saved by earlier runs.

The report jobs read report lines, skip bad lines without failing and write
their results as headerless text in one of three layouts:

* shapes:      ``shape<TAB>count``, in shape order;
* top:         ``count<TAB>shape``, count descending, ties by shape;
* state_years: ``STATE YEAR<TAB>count``, by state, then year as text.

An existing output folder is refused.  Run from the command line with
``python -m sightline.plans.jobs {top-shapes,state-year,rank-saved,text-reports} ...``.
"""

from __future__ import annotations

import argparse
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sightline.operators import cleaning, counting, saved
from sightline.session import build_session, folder_exists, fresh_work_dir
from sightline.sources.tables import (
    load_report_lines,
    load_saved_outputs,
    load_us_states,
    us_state_codes,
)
from sightline.sources.text import read_numbered_lines, read_report_lines, read_text_lines, write_text_lines

SHAPES_LAYOUT = "shapes"
TOP_LAYOUT = "top"
STATE_YEARS_LAYOUT = "state_years"


def shape_count_lines(shape_counts: DataFrame) -> DataFrame:
    """``shape<TAB>count`` lines in shape order (an empty shape starts with a tab)."""
    return shape_counts.orderBy("shape").select(
        F.concat_ws("\t", "shape", F.col("report_count").cast("string")).alias("value")
    )


def top_lines(top: DataFrame) -> DataFrame:
    """``count<TAB>shape`` lines, count descending then shape."""
    return top.orderBy(F.col("report_count").desc(), "shape").select(
        F.concat_ws("\t", F.col("report_count").cast("string"), "shape").alias("value")
    )


def state_year_lines(state_years: DataFrame) -> DataFrame:
    """``STATE YEAR<TAB>count`` lines by state, then year as text ('none' last)."""
    key = F.concat_ws(" ", "state", "year")
    return state_years.orderBy("state", "year").select(
        F.concat_ws("\t", key, F.col("report_count").cast("string")).alias("value")
    )


LAYOUTS = {
    SHAPES_LAYOUT: shape_count_lines,
    TOP_LAYOUT: top_lines,
    STATE_YEARS_LAYOUT: state_year_lines,
}


def write_layout(counts: DataFrame, path: str, layout: str) -> None:
    """Write a count result as headerless text lines in one of the three
    layouts ('shapes', 'top' or 'state_years'), in that layout's order.
    An existing ``path`` is refused and left unchanged."""
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; expected one of {sorted(LAYOUTS)}")
    write_text_lines(LAYOUTS[layout](counts), path)


def parse_top_lines(lines: DataFrame) -> DataFrame:
    """Written top lines back to (report_count, shape), other columns kept."""
    parts = F.split("value", "\t", 2)
    keep = [c for c in lines.columns if c != "value"]
    return lines.select(
        *keep, F.get(parts, 0).cast("bigint").alias("report_count"), F.get(parts, 1).alias("shape")
    )


def parse_state_year_lines(lines: DataFrame) -> DataFrame:
    """Written state-and-year lines back to (state, year, report_count)."""
    parts = F.split("value", "\t", 2)
    key = F.get(parts, 0)
    return lines.select(
        F.substring_index(key, " ", 1).alias("state"),
        F.substring_index(key, " ", -1).alias("year"),
        F.get(parts, 1).cast("bigint").alias("report_count"),
    )


def refuse_existing(spark: SparkSession, *folders: str) -> None:
    """Raise FileExistsError if any of the output folders exists."""
    for folder in folders:
        if folder_exists(spark, folder):
            raise FileExistsError(f"output folder {folder} exists")


def run_top_shapes(lines: DataFrame, output_dir: str, counts_dir: str | None = None,
                   k: int = 10) -> DataFrame:
    """Write the k most reported shapes to ``output_dir`` as top lines and,
    on request, every shape's count to ``counts_dir``.  Returns the top rows.

    The counts are aggregated once and reused by both outputs when both are
    written.  If either folder exists, nothing is written.
    """
    refuse_existing(lines.sparkSession, output_dir, *([counts_dir] if counts_dir else []))
    counts = counting.count_by_shape(cleaning.parse_reports(lines.select("value")))
    if counts_dir is not None:
        counts = counts.cache()
        write_layout(counts, counts_dir, SHAPES_LAYOUT)
    top = counting.top_k_by_count(counts, k)
    write_layout(top, output_dir, TOP_LAYOUT)
    if counts_dir is not None:
        counts.unpersist()
    return top


def run_state_year_report(lines: DataFrame, state_codes: DataFrame, output_dir: str) -> DataFrame:
    """Write reports per US state and year to ``output_dir``, sorted."""
    counts = counting.state_year_report(lines, state_codes)
    write_layout(counts, output_dir, STATE_YEARS_LAYOUT)
    return counts


def run_rank_saved_shape_counts(saved_lines: DataFrame, output_dir: str, k: int = 10) -> DataFrame:
    """Rank each saved run folder's shape counts to its top k and write them
    as ``count<TAB>shape`` lines, one folder per run (``output_dir=...``),
    count descending then shape.  Returns the ranked rows."""
    ranked = saved.rank_saved_shape_counts(saved_lines, k)
    lines = ranked.orderBy("output_dir", F.col("report_count").desc(), "shape").select(
        "output_dir",
        F.concat_ws("\t", F.col("report_count").cast("string"), "shape").alias("value"),
    )
    lines.write.mode("errorifexists").partitionBy("output_dir").text(output_dir)
    return ranked


def run_rank_saved_folder(spark: SparkSession, counts_dir: str, output_dir: str, k: int = 10) -> DataFrame:
    """Rank the shape counts saved as text in ``counts_dir``, over all of its
    files, and write the top k to ``output_dir``.  Returns the top rows."""
    counts = saved.shape_count_lines(read_text_lines(spark, counts_dir))
    top = counting.top_k_by_count(
        counts.groupBy("shape").agg(F.sum("report_count").alias("report_count")), k
    )
    write_layout(top, output_dir, TOP_LAYOUT)
    return top


def run_text_reports(spark: SparkSession, folder: str, state_codes: DataFrame, output_dir: str, k: int = 10) -> dict:
    """Both reports from a folder of landed text files, as text below ``output_dir``.

    All shape counts are saved first (``shapes``).  A second stage ranks the saved folder
    (``top``), so it can be run anew without the reports.  ``state_years`` has the reports
    per US state and year.  An existing ``output_dir`` is refused.

    Returns what the run saw: reports parsed, reports keyed (with a year and a state) and
    distinct_shapes.  These are counted while the results are written, without another scan.
    """
    refuse_existing(spark, output_dir)
    lines, count = read_report_lines(spark, folder).select("value"), F.count(F.lit(1))
    seen = {name: Observation(name) for name in ("parsed", "keyed", "distinct_shapes")}
    parsed = cleaning.parse_reports(lines).select("shape").observe(seen["parsed"], count.alias("parsed"))
    # Observed after the sort, whose first pass would otherwise count every shape twice.
    shapes = shape_count_lines(counting.count_by_shape(parsed)).observe(seen["distinct_shapes"], count.alias("distinct_shapes"))
    write_text_lines(shapes, f"{output_dir}/{SHAPES_LAYOUT}")
    run_rank_saved_folder(spark, f"{output_dir}/{SHAPES_LAYOUT}", f"{output_dir}/{TOP_LAYOUT}", k)
    keyed = cleaning.state_year_rows(lines).select("state", "year").observe(seen["keyed"], count.alias("keyed"))
    counts = cleaning.filter_us_states(counting.count_by_state_year(keyed), state_codes)
    write_layout(counts, f"{output_dir}/{STATE_YEARS_LAYOUT}", STATE_YEARS_LAYOUT)
    return {name: observation.get.get(name, 0) for name, observation in seen.items()}


def read_text_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every line that ``run_text_reports`` wrote: layout, line_no (from 1 in each) and line."""
    layouts = [
        read_numbered_lines(spark, f"{output_dir}/{name}").select(F.lit(name).alias("layout"), "line_no", "line") for name in LAYOUTS
    ]
    return reduce(DataFrame.unionByName, layouts)


def rank_saved_shape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved shape counts of every run into a fresh folder and
    return the ranked rows read back from the written text."""
    out = fresh_work_dir(spark, "ranked")
    run_rank_saved_shape_counts(load_saved_outputs(spark, data_dir), out)
    written = spark.read.schema("value string, output_dir string").option("lineSep", "\n").text(out)
    return parse_top_lines(written.select("value", "output_dir")).select(
        "output_dir", "report_count", "shape"
    )


def top_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the top-shapes job on the report table into a fresh folder under
    the checkpoint root, and return the ten rows read back from its text."""
    out = fresh_work_dir(spark, "top-shapes")
    run_top_shapes(load_report_lines(spark, data_dir), f"{out}/final", f"{out}/intermediate")
    return parse_top_lines(read_text_lines(spark, f"{out}/final"))


def state_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the state-and-year job on the report table into a fresh folder and
    return its rows read back from the written text."""
    out = fresh_work_dir(spark, "state-year")
    codes = us_state_codes(load_us_states(spark, data_dir))
    run_state_year_report(load_report_lines(spark, data_dir), codes, out)
    return parse_state_year_lines(read_text_lines(spark, out))


def write_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all three layouts into fresh folders and return every written
    line as (layout, line), read back from the files."""
    out = fresh_work_dir(spark, "counts")
    lines = load_report_lines(spark, data_dir)
    codes = us_state_codes(load_us_states(spark, data_dir))
    run_top_shapes(lines, f"{out}/{TOP_LAYOUT}", f"{out}/{SHAPES_LAYOUT}")
    run_state_year_report(lines, codes, f"{out}/{STATE_YEARS_LAYOUT}")
    layouts = [SHAPES_LAYOUT, TOP_LAYOUT, STATE_YEARS_LAYOUT]
    frames = [
        read_text_lines(spark, f"{out}/{layout}").select(
            F.lit(layout).alias("layout"), F.col("value").alias("line")
        )
        for layout in layouts
    ]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def _load_lines(spark: SparkSession, source: str, text: bool) -> DataFrame:
    if text:
        return read_report_lines(spark, source)
    return spark.read.parquet(source)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    shapes = sub.add_parser("top-shapes", help="ten most reported shapes")
    shapes.add_argument("--input", required=True, help="folder of report text files or a Parquet table")
    shapes.add_argument("--output", required=True, help="folder for the top lines (must not exist)")
    shapes.add_argument("--counts-output", help="also write every shape's count here")
    shapes.add_argument("--k", type=int, default=10)
    shapes.add_argument("--parquet", action="store_true", help="input is a Parquet table of lines")
    state = sub.add_parser("state-year", help="reports per US state and year")
    state.add_argument("--input", required=True)
    state.add_argument("--states", required=True, help="Parquet table of US codes")
    state.add_argument("--output", required=True)
    state.add_argument("--parquet", action="store_true")
    rank = sub.add_parser("rank-saved", help="top shapes of each run folder's saved counts")
    source = rank.add_mutually_exclusive_group(required=True)
    source.add_argument("--saved", help="Parquet table of saved count lines")
    source.add_argument("--counts", help="text folder that top-shapes --counts-output wrote")
    rank.add_argument("--output", required=True)
    rank.add_argument("--k", type=int, default=10)
    both = sub.add_parser("text-reports", help="both reports from text files, with the run's counts")
    both.add_argument("--input", required=True, help="folder of report text files")
    both.add_argument("--states", required=True, help="Parquet table of US codes")
    both.add_argument("--output", required=True)
    both.add_argument("--k", type=int, default=10)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"sightline-{args.job}")
    if args.job == "text-reports":
        print(run_text_reports(spark, args.input, us_state_codes(spark.read.parquet(args.states)), args.output, args.k))
    elif args.job == "rank-saved" and args.counts:
        run_rank_saved_folder(spark, args.counts, args.output, args.k)
    elif args.job == "rank-saved":
        run_rank_saved_shape_counts(spark.read.parquet(args.saved), args.output, args.k)
    elif args.job == "top-shapes":
        lines = _load_lines(spark, args.input, text=not args.parquet)
        run_top_shapes(lines, args.output, args.counts_output, args.k)
    else:
        lines = _load_lines(spark, args.input, text=not args.parquet)
        codes = us_state_codes(spark.read.parquet(args.states))
        run_state_year_report(lines, codes, args.output)
    spark.stop()


if __name__ == "__main__":
    main()
