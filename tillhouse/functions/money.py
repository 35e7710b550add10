"""Exact monetary arithmetic. Doubles are cast to decimals so that sums are order-independent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,4)"
CENTS_TYPE = "decimal(38,2)"


def line_amount() -> Column:
    """Return quantity times unit price, with the price first rounded half up to 4 decimals."""
    return (F.col("quantity") * F.col("unitprice").cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE)


def round_to_cents(column: str) -> Column:
    """Round a source amount half up to 2 decimals."""
    return F.col(column).cast(CENTS_TYPE)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_sales_and_returns() -> list[Column]:
    """Sum the line ``amount`` separately for sales and returns, both as positive totals."""
    quantity = F.col("quantity")
    amount = F.col("amount")
    return [
        sum_or_zero(F.when(quantity > 0, amount)).alias("gross_amount"),
        sum_or_zero(F.when(quantity < 0, -amount)).alias("returned_amount"),
    ]
