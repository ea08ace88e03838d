"""Column expressions for the sighting-report line format.

A report line holds six tab-separated fields: sighted_at, reported_at,
location, shape, duration and description.  Every rule that turns a raw line
into typed values is defined here once, as a built-in Spark column
expression, so that every job, reject list and audit applies it the same way
and the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of fields in a well-formed report line.
FIELD_COUNT = 6

# Separator between fields.  Quotes mean nothing in this format.
FIELD_SEPARATOR = "\t"

# Default written in place of an empty text field.
MISSING_TEXT = "none"

# The characters U+0000 to U+0020 that a shape loses at both ends
# (the set a Java String.trim removes).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# A date field counts as a number only if it is wholly an optional sign and
# ASCII digits; \A and \z anchor the whole value, unlike ^ and $.
SIGNED_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# A location has a state part only if some comma is followed by a
# character that is not a comma.
STATE_PART_PATTERN = r",[^,]"

# Words of a description: maximal runs of Unicode letters.
WORD_PATTERN = r"\p{L}+"

# Index, in the split field array, of each field of a report line.
SIGHTED_AT, REPORTED_AT, LOCATION, SHAPE, DURATION, DESCRIPTION = range(6)


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(value: str | Column, index: int) -> Column:
    """Field ``index`` (0-based) of a well-formed line.

    The field is cut out with ``substring_index``: the first five fields are
    found by scanning only up to their tab, and the description from the
    end of the line, so no array of fields is built.  Filters that Spark
    pushes below a projection copy these expressions, and the copies stay
    cheap however long the description is.
    """
    v = as_column(value)
    if index == FIELD_COUNT - 1:
        return F.substring_index(v, FIELD_SEPARATOR, -1)
    return F.substring_index(F.substring_index(v, FIELD_SEPARATOR, index + 1), FIELD_SEPARATOR, -1)


def tab_count(value: str | Column) -> Column:
    """Number of tabs in a line."""
    v = as_column(value)
    return F.length(v) - F.length(F.replace(v, F.lit(FIELD_SEPARATOR), F.lit("")))


def field_count(value: str | Column) -> Column:
    """Number of tab-separated fields in a line; NULL for a NULL line."""
    return (tab_count(value) + 1).cast("int")


def is_well_formed(value: str | Column) -> Column:
    """True for a non-null line with exactly six tab-separated fields."""
    v = as_column(value)
    return v.isNotNull() & (tab_count(v) == FIELD_COUNT - 1)


def coerce_date(text: str | Column) -> Column:
    """A yyyymmdd field as BIGINT; 0 unless wholly a signed ASCII integer
    that fits in 64 bits.  No calendar check is made."""
    t = as_column(text)
    return F.coalesce(
        F.when(t.rlike(SIGNED_INTEGER_PATTERN), t.try_cast("bigint")), F.lit(0).cast("bigint")
    )


def default_text(text: str | Column) -> Column:
    """The text unchanged, or 'none' when it is the empty string."""
    t = as_column(text)
    return F.when(t == "", F.lit(MISSING_TEXT)).otherwise(t)


def clean_shape(text: str | Column) -> Column:
    """'none' for an empty shape, else the shape stripped of U+0000-U+0020.

    The empty test comes before the strip, so an all-space shape becomes ''.
    """
    t = as_column(text)
    return F.when(t == "", F.lit(MISSING_TEXT)).otherwise(F.btrim(t, F.lit(CONTROL_AND_SPACE)))


def year_of(date_number: str | Column) -> Column:
    """Year of a coerced date: 'none' for 0, else the first four characters
    of the number in decimal (a minus sign included); NULL when the number
    has fewer than four characters."""
    s = as_column(date_number).cast("string")
    return F.when(s == "0", F.lit(MISSING_TEXT)).when(F.length(s) >= 4, F.substring(s, 1, 4))


def state_of(location: str | Column) -> Column:
    """Second comma-separated part of a location, stripped of U+0000-U+0020.

    NULL unless some comma is followed by a non-comma character, the case in
    which the part does not exist.  Case and U+00A0 are kept.
    """
    loc = as_column(location)
    part = F.get(F.split(loc, ",", -1), 1)
    return F.when(loc.rlike(STATE_PART_PATTERN), F.btrim(part, F.lit(CONTROL_AND_SPACE)))


def is_four_digit_year(year: str | Column) -> Column:
    """True for a year of exactly four ASCII digits."""
    return as_column(year).rlike(r"\A[0-9]{4}\z")


def calendar_date(date_number: str | Column, earliest_year: int | None = None) -> Column:
    """DATE for an eight-digit yyyymmdd number naming a real Gregorian day,
    else NULL.  With ``earliest_year`` the day must also fall in that year or
    later."""
    n = as_column(date_number)
    low = max(earliest_year or 1000, 1000) * 10000 + 101
    in_range = (n >= low) & (n <= 99991231)
    return F.when(in_range, F.try_to_date(n.cast("string"), "yyyyMMdd"))


def utc_day(ts: str | Column) -> Column:
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_column(ts)) / 86400).cast("int"))


def utc_midnight(day: str | Column) -> Column:
    """Timestamp of midnight UTC at the start of a DATE."""
    return F.timestamp_seconds(F.unix_date(as_column(day)).cast("bigint") * 86400)


def words_of(text: str | Column) -> Column:
    """Lower-cased maximal runs of Unicode letters in a text."""
    return F.transform(F.regexp_extract_all(as_column(text), F.lit(WORD_PATTERN), 0), F.lower)


# An amount in a duration: "1 1/2", "1/2", "5:00" (a clock), "1.5" or ".5".
AMOUNT_PATTERN = r"(?:[0-9]+\s+[0-9]+/[0-9]+|[0-9]+/[0-9]+|[0-9]+:[0-9]{2}|[0-9]*\.?[0-9]+)"

# An amount or a range of two ("4-5", "4 to 5"), then a unit of seconds,
# minutes, hours or days.  Matching ignores case.
TERM_PATTERN = (
    rf"({AMOUNT_PATTERN})\s*(?:(?:-|to)\s*({AMOUNT_PATTERN}))?\s*"
    r"(seconds?|secs?|s|minutes?|mins?|m|hours?|hrs?|h|days?|d)\b"
)

# A duration: one term, or several that follow each other ("5 min 30 sec").
DURATION_PATTERN = rf"(?i){TERM_PATTERN}(?:[\s.,]*(?:and\s+)?{TERM_PATTERN})*"

# Seconds per unit, keyed by the unit's first letter.
SECONDS_PER_UNIT = {"s": 1, "m": 60, "h": 3600, "d": 86400}


def _amount(text: Column) -> Column:
    """The number that an amount stands for; of a clock, the part after the
    colon counts as sixtieths.  Empty text gives NULL."""
    whole = F.regexp_extract(text, r"^([0-9]+)\s", 1).try_cast("double")
    fraction = F.regexp_extract(text, r"([0-9]+)/", 1).try_cast("double")
    parts = F.regexp_extract(text, r"/([0-9]+)", 1).try_cast("double")
    clock = F.substring_index(text, ":", -1).try_cast("double")
    return (
        F.when(text.contains("/"), F.coalesce(whole, F.lit(0.0)) + F.try_divide(fraction, parts))
        .when(text.contains(":"), F.substring_index(text, ":", 1).try_cast("double") + clock / 60)
        .otherwise(text.try_cast("double"))
    )


def _term_seconds(term: Column) -> Column:
    """Seconds of one amount or range with its unit; a range gives its middle."""
    pattern = f"(?i){TERM_PATTERN}"
    low = _amount(F.regexp_extract(term, pattern, 1))
    high = _amount(F.regexp_extract(term, pattern, 2))
    unit = F.lower(F.substring(F.regexp_extract(term, pattern, 3), 1, 1))
    per_unit = F.coalesce(*[F.when(unit == u, F.lit(float(n))) for u, n in SECONDS_PER_UNIT.items()])
    return (low + F.coalesce(high, low)) / 2 * per_unit


def duration_seconds(text: str | Column) -> Column:
    """Seconds of the first duration written in free text, else NULL.

    '5 minutes' gives 300, '4-5 sec' the middle of the range (4.5), '1 1/2
    hours' 5400, '5:00 minutes' 300 and '5 min 30 sec' 330; text without a
    number and a unit ('?', 'several minutes') gives NULL.
    """
    dashes = F.translate(as_column(text), "\u2010\u2011\u2012\u2013\u2014\u2212", "------")
    duration = F.regexp_extract(dashes, DURATION_PATTERN, 0)
    terms = F.regexp_extract_all(duration, F.lit(f"(?i){TERM_PATTERN}"), 0)
    seconds = F.aggregate(F.transform(terms, _term_seconds), F.lit(0.0), lambda total, s: total + s)
    return F.when(duration != "", seconds)
