"""An additive model of group means for high-cardinality factors such as zones and routes."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.folders import materialize, materialized
from meterbook.session import run_concurrently

# Pseudo-count of zero-effect trips that shrinks each level's effect towards zero.
_PRIOR_TRIPS = 3


class Effects(NamedTuple):
    """A global mean and, for each factor, a lookup table of additive effects by level."""

    mean: float
    factors: list[tuple[Column, DataFrame]]

    @classmethod
    def fit(
        cls, df: DataFrame, target: Column, main_factor: Column, *other_factors: Column
    ) -> "Effects":
        """Fit the main factor, then fit each other factor to the main factor's residuals.

        Factors must be non-null integers. The input is scanned once and aggregated by level pair.
        """
        spark = df.sparkSession
        levels = F.array(
            *(factor.cast("bigint") for factor in other_factors or [main_factor])
        )
        sums_df = (
            df.select(
                target.alias("y"), main_factor.alias("main"), F.posexplode(levels)
            )
            .filter("y IS NOT NULL")
            .groupBy("main", "pos", "col")
            .agg(F.sum("y").alias("y"), F.count("*").alias("trips"))
        )
        with materialized(spark, sums_df) as stats_df:
            main_stats_df = stats_df.filter("pos = 0")
            mean = (
                main_stats_df.selectExpr("sum(y) / sum(trips)").collect()[0][0] or 0.0
            )
            effect_dfs = [_fit_level_effects(main_stats_df, "main", F.lit(mean))]
            joined_df = stats_df.join(effect_dfs[0], F.expr("main = level"))
            fitted = mean + F.col("effect")
            factor_dfs = (
                joined_df.filter(F.col("pos") == i) for i in range(len(other_factors))
            )
            effect_dfs += run_concurrently(
                spark,
                [
                    partial(_fit_level_effects, factor_df, "col", fitted)
                    for factor_df in factor_dfs
                ],
            )
        return cls(
            mean, list(zip([main_factor, *other_factors], effect_dfs, strict=True))
        )

    def apply(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Unseen levels contribute zero."""
        joined_df, prediction = df, F.lit(self.mean)
        for i, (factor, effect_df) in enumerate(self.factors):
            lookup_df = effect_df.toDF(f"level_{i}", f"effect_{i}")
            joined_df = joined_df.join(lookup_df, factor == F.col(f"level_{i}"), "left")
            prediction += F.coalesce(f"effect_{i}", F.lit(0.0))
        return joined_df.select(*df.columns, prediction.alias(output_col))


def _fit_level_effects(stats_df: DataFrame, level: str, fitted: Column) -> DataFrame:
    effect = F.sum(F.col("y") - fitted * F.col("trips")) / (
        F.sum("trips") + _PRIOR_TRIPS
    )
    return materialize(stats_df.groupBy(level).agg(effect).toDF("level", "effect"))
