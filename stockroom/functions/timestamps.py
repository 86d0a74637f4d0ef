"""Parsing of the feeds' business time text.

Feeds send times as ``yyyy-MM-dd HH:mm:ss UTC`` with an optional fraction of
one to nine digits. Anything else (no ``UTC`` suffix, ISO ``T..Z`` form, empty
text, impossible dates) becomes NULL. The result is a ``timestamp_ntz`` in UTC
wall-clock time, truncated to microseconds; it does not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Accepted text: date, time, optional 1-9 digit fraction, then " UTC".
UTC_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(\.\d{1,9})? UTC\z"
_FRACTION_PATTERN = r"\.(\d{1,9}) UTC\z"


def _piece(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse feed time text to ``timestamp_ntz``; NULL when the text does not fit."""
    text = F.col(text) if isinstance(text, str) else text
    # Fixed-width up to the seconds; the fraction is cut to microseconds.
    micros = F.substring(F.rpad(F.regexp_extract(text, _FRACTION_PATTERN, 1), 6, "0"), 1, 6)
    seconds = F.concat(F.substring(text, 18, 2), F.lit("."), micros).cast("decimal(8,6)")
    built = F.try_make_timestamp_ntz(
        _piece(text, 1, 4), _piece(text, 6, 2), _piece(text, 9, 2),
        _piece(text, 12, 2), _piece(text, 15, 2), seconds)
    return F.when(text.rlike(UTC_TEXT_PATTERN), built)
