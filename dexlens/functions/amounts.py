"""Raw token amounts and the three roundings of the marts.

* Volumes are rounded once, half away from zero, on the exact integer sum:
  ``round(total, -9) / 10^9``.  Rounding ``total / 10^9`` instead rounds twice.
* TVL of a pool without the native coin rounds a double half to even.
* Stored TVL is the double cast to ``decimal(38,0)``, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# \z, unlike $, does not match before a final newline.
AMOUNT_DIGITS = r"^[0-9]{1,38}\z"


def amount_from_text(text: Column) -> Column:
    """``decimal(38,0)`` of 1 to 38 ASCII digits, else null."""
    return F.when(text.rlike(AMOUNT_DIGITS), text.try_cast("decimal(38,0)"))


def exact_sum(c: Column) -> Column:
    """Exact decimal sum; null instead of an error when it exceeds 38 digits."""
    return F.try_sum(c)


def split_amount(amount: str, decimals: int = 9) -> tuple[str, str]:
    """SQL of an amount's whole units and of its remainder, which keep its sign."""
    scale = 10**decimals
    return (
        f"cast(({amount} - {amount} % {scale}) / {scale} AS decimal({38 - decimals},0))",
        f"cast({amount} % {scale} AS decimal({decimals},0))",
    )


def joined_amount(whole: str, rest: str, decimals: int = 9) -> Column:
    """The exact amount of summed whole units and remainders; null beyond 38 digits."""
    scale = 10**decimals
    units = f"cast({whole} + ({rest} - {rest} % {scale}) / {scale} AS decimal(38,0))"
    left = f"{rest} % {scale}"
    # With one sign for both parts, no step is longer than the amount itself.
    carry = f"CASE WHEN {units} > 0 AND {left} < 0 THEN 1 WHEN {units} < 0 AND {left} > 0 THEN -1 ELSE 0 END"
    return F.expr(f"cast(try_add(try_multiply(cast({units} - {carry} AS decimal(38,0)), {scale}), {left} + {carry} * {scale}) AS decimal(38,0))")


def amount_parts(amount: str, decimals: int = 9) -> list[Column]:
    """Sums of an amount's whole units and of its remainders, as ``_whole`` and ``_rest``.

    Each part has far fewer than 38 digits, so sums of amounts of any size stay exact; the parts may be
    summed again with ``sum_parts``.
    """
    return [F.expr(f"sum({part})").alias(name) for part, name in zip(split_amount(amount, decimals), ("_whole", "_rest"))]


def sum_parts() -> list[Column]:
    return [F.sum("_whole").alias("_whole"), F.sum("_rest").alias("_rest")]


def units_of_parts(decimals: int = 9) -> Column:
    """The parts' total in whole units, rounded once half away from zero."""
    return (F.col("_whole") + F.round(F.col("_rest") / F.lit(10**decimals))).cast("decimal(38,0)")


def double_sum(c: Column) -> Column:
    """The sum as a double: of the exact sum, or of the terms where that exceeds 38 digits."""
    return F.coalesce(F.try_sum(c).cast("double"), F.sum(c.cast("double")))


def round_to_amount(x: Column) -> Column:
    """A double rounded half away from zero to ``decimal(38,0)``; null beyond 38 digits."""
    return F.round(x).try_cast("decimal(38,0)")



def amount_from_text_sql(text: str) -> str:
    """SQL text of ``amount_from_text`` over an expression."""
    return f"CASE WHEN ({text}) RLIKE '^[0-9]{{1,38}}\\\\z' THEN try_cast(({text}) AS decimal(38,0)) END"
