"""Column functions shared by the jobs.

All of them are built from Spark's own expressions so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written year-month-day; month and day may have one digit.
_DATE_TEXT = r"^\s*(\d{4}-\d{1,2}-\d{1,2})\s*$"


def game_date(text: Column) -> Column:
    """The date a game's date text names, or null when it is not a real
    ``yyyy-mm-dd`` calendar date (``01.12.2015`` and ``2016-02-30`` give null)."""
    body = F.regexp_extract(text, _DATE_TEXT, 1)
    return F.when(body != "", body.try_cast("date"))


def archive_name(url: Column) -> Column:
    """Local file name of a downloaded archive: the link's last path segment
    without its final three characters, followed by ``.7z``."""
    last = F.substring_index(url, "/", -1)
    return F.concat(F.left(last, F.length(last) - 3), F.lit(".7z"))


def stripped(name: str) -> Column:
    """A text column without leading and trailing white space of any kind."""
    return F.regexp_replace(name, r"^\s+|\s+$", "")


def whole_number(text: Column, kind: str = "bigint") -> Column:
    """A JSON number's text as an integer type, ``101.0`` and ``1e3`` included;
    null unless it is whole."""
    whole = F.when(text.rlike(r"^-?\d+\.0+$"), F.substring_index(text, ".", 1))
    scaled = F.when(text.rlike(r"^-?\d+(\.\d+)?[eE][+-]?\d+$"), text.try_cast("decimal(38,18)"))
    return F.coalesce(text.try_cast(kind), whole.try_cast(kind), F.when(scaled == F.floor(scaled), scaled.try_cast(kind)))


def float32(text: Column) -> Column:
    """A JSON number's text as the nearest 32-bit float; null otherwise.  The
    casts also read ``NaN``, ``Infinity`` and ``1.5d``, which end in a letter."""
    return F.when(F.right(text, F.lit(1)).between("0", "9"), text.try_cast("float"))


def sha256_hex(text: Column) -> Column:
    """Lower-case hex SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(F.encode(text, "UTF-8"), 256)
