"""Money expressions.

Line amounts are rounded to cents per line and summed as decimals, so totals are exact
and do not depend on the order in which partitions are summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Type of one rounded line amount.
AMOUNT_TYPE = "decimal(18,2)"
#: Type of summed line amounts.
SALES_TYPE = "decimal(28,2)"
#: Types of the whole and the fractional part of an unrounded product.
WHOLE_TYPE, FRACTION_TYPE = "decimal(28,0)", "decimal(19,18)"


def line_amount(quantity: Column, price: Column) -> Column:
    """``quantity * price`` rounded half-up to cents.

    Rounding applies to the shortest decimal text of the double product, so 1.005 gives
    1.01. NULL when either input is NULL or the product is not finite or too large.
    """
    return (quantity * price).try_cast(AMOUNT_TYPE)


def unrounded_total(quantity: Column, price: Column) -> Column:
    """Aggregate: the sum of the double products ``quantity * price``, as a double.

    Whole and fractional parts are summed apart as decimals, so the sum is exact in any order and
    has room for more than a billion products. Only products of 1e28 and more are summed
    as doubles. Lines without a price or quantity are skipped; NULL if none is left.
    """
    product = quantity * price
    whole = F.rint(product).try_cast(WHOLE_TYPE)
    fraction = F.when(whole.isNotNull(), (product - F.rint(product)).try_cast(FRACTION_TYPE))
    parts = [F.sum(whole), F.sum(fraction), F.sum(F.when(whole.isNull(), product))]
    return F.when(F.count(product) > 0, sum((F.coalesce(p.cast("double"), F.lit(0.0)) for p in parts), F.lit(0.0)))


def cents_text(total: Column) -> Column:
    """A decimal total as text with exactly two decimals (``1238666.90``)."""
    return total.cast("decimal(38,2)").cast("string")
