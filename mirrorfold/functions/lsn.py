"""Log sequence numbers (LSN) of the PostgreSQL write-ahead log.

The text form is ``HI/LO``: two hexadecimal numbers of at most eight digits,
either case. Its value is ``HI * 2^32 + LO``. Text order is not log order
('0/A0' follows '0/F'), so every comparison uses the numeric value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LSN_TEXT = r"^([0-9A-Fa-f]{1,8})/([0-9A-Fa-f]{1,8})\z"
_TWO_POW_32 = 4294967296
_TWO_POW_63 = "9223372036854775808"


def parse_lsn(c: str | Column) -> Column:
    """Numeric LSN as BIGINT; NULL for any other text or a value of 2^63 or more."""
    text = F.col(c) if isinstance(c, str) else c
    ok = text.rlike(_LSN_TEXT)
    hi = F.conv(F.regexp_extract(text, _LSN_TEXT, 1), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.regexp_extract(text, _LSN_TEXT, 2), 16, 10).cast("decimal(20,0)")
    value = hi * F.lit(_TWO_POW_32) + lo
    return F.when(ok & (value < F.lit(_TWO_POW_63).cast("decimal(20,0)")), value.cast("bigint"))


def format_lsn(c: str | Column) -> Column:
    """Text form ``HI/LO`` of a numeric LSN, upper-case hex without leading zeros."""
    v = F.col(c) if isinstance(c, str) else c
    return F.concat(F.upper(F.hex(F.shiftright(v, 32))), F.lit("/"),
                    F.upper(F.hex(F.pmod(v, F.lit(_TWO_POW_32)))))


def lsn_value_sql(column: str) -> str:
    """DuckDB SQL for the numeric value of an ``HI/LO`` text column (NULL when malformed)."""
    return (f"CASE WHEN regexp_full_match({column}, '[0-9A-Fa-f]{{1,8}}/[0-9A-Fa-f]{{1,8}}') "
            f"THEN TRY_CAST('0x' || split_part({column}, '/', 1) AS UBIGINT) * 4294967296 "
            f"+ TRY_CAST('0x' || split_part({column}, '/', 2) AS UBIGINT) END")
