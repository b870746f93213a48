"""Strict timestamp parsing for the feed's change times and the run log.

Every form is read as UTC wall-clock time whatever the session time zone is:
the text gets an explicit ``+0000`` offset before parsing.  Parsing is strict,
so impossible dates such as February 30 or second 60 give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from maltflow.functions.columns import as_column

# Accepted forms of the feed's updated_at text.
UPDATED_AT_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?Z?\z"
UPDATED_AT_SPACED = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# A run-log time: 'YYYY-MM-DD HH:MM:SS,mmm'.
LOG_TIME = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}"


def _utc(text: Column, pattern: str) -> Column:
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{pattern} Z"))


def parse_updated_at(c) -> Column:
    """UTC instant of an updated_at text, or NULL when it is in no accepted form."""
    c = as_column(c)
    fits = c.rlike(UPDATED_AT_ISO) | c.rlike(UPDATED_AT_SPACED)
    millis = F.regexp_extract(c, r"\.(\d{3})", 1)
    text = F.concat(
        F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8), F.lit("."),
        F.when(millis == "", F.lit("000")).otherwise(millis),
    )
    return F.when(fits, _utc(text, "yyyy-MM-dd HH:mm:ss.SSS"))


def parse_log_time(c) -> Column:
    """UTC instant of a 'YYYY-MM-DD HH:MM:SS,mmm' text, NULL for no real time."""
    c = as_column(c)
    return F.when(c.rlike(f"^{LOG_TIME}$"), _utc(c, "yyyy-MM-dd HH:mm:ss,SSS"))


def seconds_between(later, earlier) -> Column:
    """Seconds from one timestamp to another, with microsecond precision."""
    return (F.unix_micros(as_column(later)) - F.unix_micros(as_column(earlier))) / F.lit(1e6)
