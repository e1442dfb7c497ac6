"""Column expressions for cleaning text and dates. All run JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space (tabs, no-break and other
# spaces, line and paragraph separators).
_EDGE_SPACE = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"
# A date written as four-digit year, two-digit month and two-digit day.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove all leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def blank_to_null(c: str | Column) -> Column:
    """Strip Unicode white space; an empty result becomes NULL."""
    stripped = strip_space(c)
    return F.when(stripped != "", stripped)


def normalize_text(c: str | Column) -> Column:
    """``lower(trim(x))``: trims U+0020 only, so tabs stay; '' stays ''."""
    return F.lower(F.trim(_col(c)))


def iso_date(c: str | Column) -> Column:
    """The text as a DATE when it is a real calendar date in YYYY-MM-DD, else NULL."""
    text = _col(c)
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def is_iso_date(c: str | Column) -> Column:
    return iso_date(c).isNotNull()


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, surname; a NULL part counts as empty."""
    return F.concat_ws("", _col(first), F.lit(" "), _col(last))


def _yyyymmdd(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def age_in_years(dob: str | Column, as_of_date: str | Column) -> Column:
    """Completed years from ``dob`` to ``as_of_date``.

    ``(yyyymmdd(as_of) - yyyymmdd(dob)) div 10000``, which truncates toward
    zero: 2000-02-29 to 2001-02-28 is 0, and a future birth date gives 0 or a
    negative number rather than rounding down.
    """
    diff = _yyyymmdd(_col(as_of_date)) - _yyyymmdd(_col(dob))
    return F.when(_col(dob).isNotNull(), (diff / 10000).cast("int"))


def char_length(c: str | Column) -> Column:
    """Length in Unicode characters, surrounding white space included."""
    return F.char_length(_col(c))
