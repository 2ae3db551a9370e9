"""Hexadecimal text to ``bigint``.

A valid field is an optional ``0x``/``0X`` prefix, any leading zeros and 1 to
16 hex digits whose value fits a signed 64-bit integer.  Spark's ``conv``
alone would read ``0x1f`` as 0 and ``1zz`` as 1, so the digits are extracted
with a strict pattern first.  Spaces, signs, underscores and empty text are
invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_DIGITS = r"^(?:0[xX])?0*([0-9a-fA-F]{1,16})\z"


def hex_to_bigint(text: Column) -> Column:
    """Integer value of a valid hex text; null for null or invalid text."""
    digits = F.regexp_extract(text, HEX_DIGITS, 1)
    return F.when(digits != "", F.conv(digits, 16, 10).try_cast("bigint"))



def hex_to_bigint_sql(text: str) -> str:
    """SQL text of ``hex_to_bigint`` over the column or expression ``text``."""
    digits = f"regexp_extract({text}, '{HEX_DIGITS_SQL}', 1)"
    return f"CASE WHEN {digits} != '' THEN try_cast(conv({digits}, 16, 10) AS bigint) END"


# The same pattern as the body of a SQL string literal.
HEX_DIGITS_SQL = HEX_DIGITS.replace("\\", "\\\\")
