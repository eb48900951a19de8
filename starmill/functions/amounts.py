"""Exact 64-bit integer arithmetic on monetary amounts, which the source systems store in whole units."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when


def int_divide(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate toward zero. Return null if the divisor is 0."""
    return call_function("div", dividend.cast("bigint"), when(divisor != 0, divisor))


def int_mean(value: Column | str, weight: Column | str) -> Column:
    """Return an aggregate expression for the weighted mean of non-null values, truncated toward zero."""
    value, weight = (
        col(column) if isinstance(column, str) else column for column in (value, weight)
    )
    return int_divide(
        F.sum(value.cast("bigint") * weight), F.sum(when(value.isNotNull(), weight))
    )


def sum_or_zero(value: Column | str) -> Column:
    """Return an aggregate expression for the sum, defaulting to 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def repair_sales(sales: Column, quantity: Column, price: Column) -> Column:
    """Return quantity * abs(price). If either is null, fall back to the raw sales amount when it is positive."""
    return coalesce(quantity * F.abs(price.cast("bigint")), when(sales > 0, sales))


def repair_price(sales: Column, quantity: Column, price: Column) -> Column:
    """Return the raw price if it is positive, otherwise the raw sales amount divided by quantity."""
    return when(price > 0, price).otherwise(int_divide(sales, quantity))
