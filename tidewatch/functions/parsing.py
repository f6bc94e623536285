"""Strict parsing of raw report text into typed values.

All parsers are built from native expressions (regular expressions,
``try_cast``), kept small so whole-stage generated code
stays compact, and they never throw under ANSI mode: unreadable text is
NULL.
Times are read as UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The accepted time layouts, tried in this order.
DAY_FIRST = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})\z"  # dd/MM/yyyy HH:mm:ss
YEAR_FIRST = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"  # yyyy-MM-dd HH:mm:ss
ISO_8601 = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-](0\d|1[0-8])(:?[0-5]\d)?)?\z"
ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)\z"

# Signed integer text with optional surrounding white space.
INTEGER_TEXT = r"^\s*[+-]?\d+\s*\z"
# Characters of decimal numbers, or NaN between blanks.
DECIMAL_TEXT = r"^([0-9+\-.eE \t\r\n]*| *[nN][aA][nN] *)\z"

TIME_FORMATS = ("day_first", "year_first", "iso")


def _layout(t: Column) -> Column:
    """1 for day-first, 2 for year-first, 3 for ISO text; NULL when no layout matches."""
    return F.when(t.rlike(DAY_FIRST), F.lit(1)).when(t.rlike(YEAR_FIRST), F.lit(2)).when(t.rlike(ISO_8601), F.lit(3))


def _parse(t: Column, layout: Column) -> Column:
    """UTC timestamp of text ``t`` whose layout code is ``layout``.

    The text is put year first, without its offset, and cast as UTC. The cast
    rejects impossible dates and times and cuts off digits beyond
    microseconds. An ISO offset is then subtracted. This takes little
    generated code, so that the JVM still compiles the loops it is part of.
    """
    part = lambda pos, length: F.substring(t, pos, length)
    year_first = F.concat(part(7, 4), F.lit("-"), part(4, 2), F.lit("-"), part(1, 2), part(11, 9))
    local = F.when(layout == 1, year_first).when(layout == 2, t).when(layout == 3, F.regexp_replace(t, ZONE, ""))
    # Sign, hours and minutes as one number: -05:30 is -530.
    offset = F.rpad(F.translate(F.regexp_extract(t, ZONE, 0), "Z:", ""), 5, "0").cast("int")
    seconds = F.when(layout == 3, offset * 36 + offset % 100 * 24).otherwise(F.lit(0))
    return F.timestamp_micros(F.unix_micros(F.concat(local, F.lit("Z")).try_cast("timestamp")) - seconds * F.lit(1_000_000).cast("long"))


def parse_report_time(text: Column | str) -> Column:
    """Report time text to a UTC timestamp, by the first layout that matches.

    Layouts: ``dd/MM/yyyy HH:mm:ss``, ``yyyy-MM-dd HH:mm:ss``, then ISO-8601
    with ``T``, an optional fraction and an optional offset (converted to
    UTC). Every field needs two digits (four for the year); impossible
    dates and times give NULL. The result does not depend on the session
    time zone.
    """
    t = F.col(text) if isinstance(text, str) else text
    return _parse(t, _layout(t))


def with_report_time(df: DataFrame, text: str, out: str, format_out: str | None = None) -> DataFrame:
    """Add the parsed UTC time of column ``text`` as ``out`` (and its layout name as ``format_out``)."""
    t = F.col(text)
    laid = df.withColumn("_lay", _layout(t))
    stamped = laid.withColumn(out, _parse(t, F.col("_lay")))
    if format_out:
        stamped = stamped.withColumn(
            format_out,
            F.when(t.isNull() | (t == ""), F.lit("missing"))
            .when(F.col(out).isNull(), F.lit("unreadable"))
            .otherwise(F.element_at(F.array(*[F.lit(f) for f in TIME_FORMATS]), F.col("_lay"))),
        )
    return stamped.drop("_lay")


def parse_long(text: Column | str) -> Column:
    """Signed digits (white space around allowed) within BIGINT range, else NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def parse_double(text: Column | str) -> Column:
    """Decimal text to DOUBLE; 'NaN' gives NaN; anything else gives NULL.

    Text made only of digits, signs, a point, an exponent mark and white
    space is handed to ``try_cast``, which rejects malformed numbers; this
    keeps out the extra spellings a cast accepts ('Infinity', '1.5d', hex).
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def is_blank(text: Column | str) -> Column:
    """NULL or only white space."""
    t = F.col(text) if isinstance(text, str) else text
    return t.isNull() | (F.regexp_replace(t, r"^\s+|\s+$", "") == "")
