"""Value- and row-level data quality rules shared by batch checks, profiles and the stream monitor."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from starmill.functions.dates import (
    EARLIEST_BIRTHDATE,
    INT_DATE_RANGE,
    LATEST_SALES_DATE,
    date_literal,
    parse_int_date,
)


def is_untrimmed(text: Column) -> Column:
    """Flag strings with a leading or trailing space."""
    return text.startswith(" ") | text.endswith(" ")


def is_null_or_negative(number: Column) -> Column:
    """Flag null or negative values."""
    return number.isNull() | (number < 0)


def is_bad_int_date(number: Column, latest: date = LATEST_SALES_DATE) -> Column:
    """Flag yyyyMMdd dates that are not positive eight-digit integers or are after `latest`. Nulls are not flagged."""
    return (number < INT_DATE_RANGE[0]) | (number > int(latest.strftime("%Y%m%d")))


def is_impossible_date(number: Column) -> Column:
    """Flag yyyyMMdd integers that are in range but are not valid calendar dates."""
    return ~is_bad_int_date(number) & parse_int_date(number).isNull()


def is_implausible_birthdate(
    birthdate: Column, today: date, earliest: date = EARLIEST_BIRTHDATE
) -> Column:
    """Flag birthdates before `earliest` or after `today`. Nulls are not flagged."""
    return (birthdate < date_literal(earliest)) | (birthdate > date_literal(today))


def is_out_of_sequence() -> Column:
    """Flag order lines whose ship date or due date precedes the order date."""
    return (col("sls_ship_dt") < col("sls_order_dt")) | (
        col("sls_due_dt") < col("sls_order_dt")
    )


def is_shipped_late() -> Column:
    """Flag order lines shipped after their due date. Null dates are not flagged."""
    return col("sls_ship_dt") > col("sls_due_dt")


def is_inconsistent_sale() -> Column:
    """Flag order lines unless quantity and price are positive and the sales amount equals quantity * price."""
    quantity = col("sls_quantity")
    price = col("sls_price")
    is_valid = (
        (quantity > 0)
        & (price > 0)
        & (col("sls_sales") == quantity.cast("bigint") * price)
    )
    return ~coalesce(is_valid, lit(False))
