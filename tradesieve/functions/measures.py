"""Aggregates and column helpers shared by several reports."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradesieve import schema


def total_notional(amount: Column | str = "notional") -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(schema.MONEY)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def make_struct(**fields: Column | str | int) -> Column:
    """Build a struct from named fields. Plain Python values become literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def non_null_array(columns: Iterable[Column]) -> Column:
    """Build an array of the non-null values in ``columns``, ready to explode into one row each."""
    return F.array_compact(F.array(*columns))


def combine_totals(*totals: DataFrame) -> DataFrame:
    """Combine several single-row DataFrames into one row with all of their columns."""
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), totals
    )
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))
