"""Money as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def cents(c: Column | str) -> Column:
    """Dollars as ``decimal(18,2)``, rounded half up to cents.

    Spark casts a double through its shortest decimal text, so 1.005 becomes
    1.01 (not 1.00 as the binary value would suggest). Doing this once, when
    staging, makes every later sum exact.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(MONEY)


def rounded_ratio(num: Column, den: Column, scale: int = 2, factor: int | None = None, count_divisor: bool = True) -> Column:
    """``num * factor / den`` rounded half up to ``scale`` places as a decimal.

    Both sides are exact decimals, so a quotient that falls on half a cent is
    rounded up rather than lost to float error, and ``try_divide`` turns a zero
    divisor into NULL instead of failing the job. NULL in, NULL out.
    """
    n = num.cast("decimal(28,2)")
    d = den.cast("decimal(20,0)") if count_divisor else den.cast("decimal(28,2)")
    if factor is not None:
        # narrower operands leave the quotient 15 decimal places, so that only the last step rounds
        n, d = num.cast("decimal(18,2)") * F.lit(factor).cast("decimal(5,0)"), den.cast("decimal(12,0)")
    return F.round(F.try_divide(n, d), scale).cast(f"decimal(18,{scale})")
