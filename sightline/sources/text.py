"""Text files in and out: landed report files and saved count lines.

Reports arrive as headerless tab-separated text.  They are read with Spark's
line reader (``spark.read.text``), never the CSV reader, which would pad
short lines, cut long ones, honour quotes and drop blank lines.  Results are
written as plain text lines: no header, quoting or escaping.
"""

from __future__ import annotations

import datetime as dt
import re
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.session import qualified_folder

# Scheme and authority at the start of a file URI ("file:", "hdfs://host:port").
_URI_PREFIX = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"

# Bytes of the mark that some programs write at the start of a UTF-8 file.
BYTE_ORDER_MARK = 3


def _path_part(location: str) -> str:
    """The path of a qualified folder location, without scheme or host."""
    parsed = urlparse(location)
    path = parsed.path if parsed.scheme else location
    return re.sub(r"/+$", "", path) or "/"


def _relative_path(location: str, file_path: str | Column) -> Column:
    """A file's path below the folder ``location``, from its URI.

    The scheme goes and percent escapes are undone; a literal '+' is kept, as URL decoding
    would turn it into a space.
    """
    column = F.col(file_path) if isinstance(file_path, str) else file_path
    uri_path = F.regexp_replace(column, _URI_PREFIX, "")
    path = F.url_decode(F.replace(uri_path, F.lit("+"), F.lit("%2B")))
    return F.substring(path, len(_path_part(location)) + 2, 1 << 30)


def read_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``: source_file, value.

    ``source_file`` is the file's path relative to ``folder``.  A line ends
    at LF, CRLF or a lone CR, and the terminator is dropped; nothing is
    trimmed or unquoted, empty lines are rows and repeated lines stay
    separate.  Files are split across tasks like any text input.
    """
    location = qualified_folder(spark, folder)
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(location)
        .select(_relative_path(location, "_metadata.file_path").alias("source_file"), "value")
    )


def landed_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files under ``folder``: source_file and received_at, without reading them."""
    location = qualified_folder(spark, folder)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
    return files.select(
        _relative_path(location, "_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def read_positioned_lines(spark: SparkSession, folder: str, received_since: dt.datetime | None = None) -> DataFrame:
    """Every line of every file under ``folder`` with where it starts.

    Returns source_file, line_offset (bytes in the file before the line), received_at (when
    the file was last written) and value.  Lines are those of ``read_report_lines``.  With
    ``received_since``, files written before it are not opened.

    Large files are read in pieces by many tasks.  Each piece's length in bytes is summed
    first, which tells where it starts.  Within a piece, a running sum of line lengths gives
    the offsets, so they do not depend on how files are cut.  Files are read twice for this.
    A byte order mark belongs to no line.
    """
    location = qualified_folder(spark, folder)
    files = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(location)
    if received_since is not None:
        files = files.where(F.col("_metadata.file_modification_time") >= F.lit(received_since))
    # A record ends at a line feed; carriage returns are still in it.
    records = files.select(
        _relative_path(location, "_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("piece"),
        F.col("_metadata.file_size").alias("file_size"), F.col("_metadata.file_modification_time").alias("received_at"),
        F.monotonically_increasing_id().alias("record"), "value",
    )
    file = Window.partitionBy("source_file")
    earlier = file.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    # The reader drops a byte order mark.  Without one, at most the last line feed is missing.
    mark = F.when(F.col("file_size") - F.sum("bytes").over(file) >= 2, BYTE_ORDER_MARK).otherwise(0)
    starts = records.groupBy("source_file", "piece", "file_size").agg(
        F.sum(F.octet_length("value") + 1).alias("bytes")
    ).select("source_file", "piece", (F.coalesce(F.sum("bytes").over(earlier), F.lit(0)) + mark).alias("start"))

    value, cr = F.col("value"), F.lit("\r")
    ended = value.endswith(cr)
    returns = F.octet_length(value) - F.octet_length(F.replace(value, cr, F.lit("")))
    body = F.when(ended, F.call_function("substring_index", value, cr, returns)).otherwise(value)
    parts = F.when(body.contains("\r"), F.split(body, "\r", -1)).otherwise(F.array(body))
    lines = records.select(
        "source_file", "piece", "received_at", "record", ended.alias("ended"), F.size(parts).alias("parts"),
        F.posexplode(parts).alias("part", "value"),
    )
    last = F.col("ended") & (F.col("part") == F.col("parts") - 1)
    before = Window.partitionBy("source_file", "piece").orderBy("record", "part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("value") + 1 + last.cast("int")).over(before), F.lit(0))
    return lines.withColumn("within", offset).join(starts, ["source_file", "piece"]).select(
        "source_file", (F.col("start") + F.col("within")).alias("line_offset"), "received_at", "value"
    )


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that ``write_text_lines`` wrote, unchanged (column ``value``).

    Only a line feed ends a line, so a carriage return in a value stays.
    """
    return spark.read.option("lineSep", "\n").text(folder)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of ``read_text_lines`` with ``line_no``, from 1 through all files in name order."""
    rows = read_text_lines(spark, folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("record"), F.col("value").alias("line"),
    )
    # The records of a piece follow each other, so only the pieces need to be put in order.
    earlier = Window.orderBy("file", "piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("file", "piece").agg(F.min("record").alias("first"), F.count(F.lit(1)).alias("held")).select(
        "file", "piece", (F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")
    )
    return rows.join(pieces, ["file", "piece"]).select((F.col("record") + F.col("shift")).alias("line_no"), "line")


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write the single string column of ``lines`` as text files.

    Fails, leaving everything unchanged, if ``path`` already exists.  Rows
    keep their order: a DataFrame sorted with ``orderBy`` is written as part
    files whose name order is the sort order.
    """
    if len(lines.columns) != 1:
        raise ValueError("write_text_lines expects exactly one string column")
    lines.write.mode("errorifexists").text(path)

