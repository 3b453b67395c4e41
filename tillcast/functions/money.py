"""Monetary aggregates. Amounts are summed as decimals, so totals don't depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

TOTAL_TYPE = "decimal(28,2)"


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if all are null."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)
