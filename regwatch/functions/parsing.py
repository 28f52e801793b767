"""Typing of text values: dates, JSON leaves and file names.

JSON payloads are parsed with string leaves, so a JSON number, boolean or
nested value arrives as its JSON text. These helpers turn such text into typed
values and give NULL for anything that is not of the expected form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bulk register dates are day first, with one- or two-digit day and month.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# API dates are ISO calendar dates.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_PATTERN = r"^-?[0-9]+$"
# File names of the monthly bulk register, as a glob and as a regular expression.
BULK_FILE_GLOB = "BasicCompanyData*.csv"
BULK_FILE_PATTERN = r"^BasicCompanyData.*\.csv$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_first_date(c: Column | str) -> Column:
    """``d/M/yyyy`` text to a date; blank, malformed or impossible dates give NULL."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.call_function("try_to_date", c, F.lit("d/M/yyyy")))


def iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.call_function("try_to_date", c, F.lit("yyyy-MM-dd")))


def json_bool(c: Column | str) -> Column:
    """JSON ``true``/``false`` (or the same text) to a boolean, else NULL."""
    c = _col(c)
    return F.when(c == "true", F.lit(True)).when(c == "false", F.lit(False))


def json_int(c: Column | str) -> Column:
    """A JSON integer (or its text) to an int, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def basename(c: Column | str) -> Column:
    """Last ``/``-separated part of a path."""
    return F.element_at(F.split(_col(c), "/"), -1)


def bulk_file_line(source_file: Column | str = "source_file") -> Column:
    """True for lines that came from a ``BasicCompanyData*.csv`` file."""
    return F.coalesce(basename(source_file).rlike(BULK_FILE_PATTERN), F.lit(False))
