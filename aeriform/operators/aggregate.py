"""Averages per group, mergeable totals, and report formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeriform.functions.display import display_number
from aeriform.schemas import MEASURES


def average_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """Mean of each measure per group, as DOUBLE columns named ``avg_<measure>``.

    Nulls are skipped per measure, an all-null measure gives null and one NaN
    makes the mean NaN.  Null keys form their own groups.  Spark computes a
    partial aggregate per task before the shuffle, so only one small row per
    group and task moves, however skewed the keys.
    """
    return df.groupBy(*keys).agg(*[F.avg(F.col(m).cast("double")).alias(f"avg_{m}") for m in measures])


def format_measures(df: DataFrame, columns: Sequence[str], decimals: int = 3) -> DataFrame:
    """Replace ``columns`` by display text: ``decimals`` places, thousands separated."""
    return df.withColumns({c: display_number(F.col(c), decimals) for c in columns})


def measure_totals(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """Mergeable totals per group: ``rows``, and ``n_X`` / ``sum_X`` per measure.

    ``n_X`` counts non-null values and ``sum_X`` sums them as DOUBLE (NaN if
    any is NaN), so ``sum_X / n_X`` is the group's mean and totals of
    disjoint inputs add up.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for m in measures:
        aggs += [F.count(F.col(m)).alias(f"n_{m}"), F.sum(F.col(m).cast("double")).alias(f"sum_{m}")]
    return df.groupBy(*keys).agg(*aggs)


def sum_totals(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """Add up totals rows per group of ``keys``."""
    cols = ["rows"] + [c for m in measures for c in (f"n_{m}", f"sum_{m}")]
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])


def averages_from_totals(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """``avg_X = sum_X / n_X`` per group; null where no value was present."""
    return df.select(
        *keys,
        *[
            F.when(F.col(f"n_{m}") > 0, F.col(f"sum_{m}") / F.col(f"n_{m}")).alias(f"avg_{m}")
            for m in measures
        ],
    )


def average_columns(measures: Sequence[str] = MEASURES) -> list[str]:
    return [f"avg_{m}" for m in measures]
