"""Money and ratio expressions, exact in decimal arithmetic."""

from decimal import Decimal

from pyspark.sql import Column, functions as F

from ratioflow.schemas import MONEY, RATIO

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"\A[-+]?[0-9]+(\.[0-9]+)?\z"


def zero_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(0))


def loss_ratio(claims: Column, premiums: Column) -> Column:
    """claims / premiums rounded to 4 places with halves away from zero;
    NULL when premiums are 0 or NULL.

    Decimal division in Spark first rounds to 6 places, and rounding that again
    to 4 can be off by one unit (1.00 / 20000.01 gives 0.0001 instead of
    0.0000).  So the quotient is taken once, exactly, as the integral division
    of |c| * 20000 + |p| by 2 |p|, which is 10000 * |c| / |p| rounded half up.
    """
    c = F.abs(claims)
    p = F.abs(premiums)
    q = F.call_function("div", c * F.lit(20000) + p, p * F.lit(2))
    sign = F.when((claims < 0) != (premiums < 0), F.lit(-1)).otherwise(F.lit(1))
    ratio = (q * sign).cast("decimal(19,0)") * F.lit(Decimal("0.0001"))
    safe = F.when(premiums.isNull() | (premiums == 0), F.lit(None)).otherwise(ratio)
    return safe.cast(RATIO)


def parse_money(text: Column) -> Column:
    """Text holding a plain decimal number, kept to cents (halves away from
    zero); NULL when it is not such a number or does not fit."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(MONEY)).cast(MONEY)
