"""Additive regression on categorical features: an intercept plus a learned effect for each feature value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from scripdesk.functions.columns import alias_columns
from scripdesk.operators.joins import lookup_join
from scripdesk.scratch import materialize


@dataclass(frozen=True)
class AdditiveModel:
    """Additive model that stores effects as DataFrames with one row per category, so cardinality is unbounded."""

    base: float
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Null is its own category, and categories unseen in training have no effect."""
        df = df.withColumn("prediction", lit(self.base))
        for feature, effects in self.effects.items():
            joined = lookup_join(df, effects, [feature], nulls_match=True)
            df = joined.withColumn(
                "prediction", expr("prediction + coalesce(effect, 0)")
            ).drop("effect")
        return df


def fit_additive(
    examples: DataFrame,
    target_col: str,
    feature_cols: Sequence[str],
    shrinkage: float,
    fallback: float,
) -> AdditiveModel:
    """Fit each feature sequentially to the residuals of the previous features.

    Effects are shrunk towards 0 by ``shrinkage`` pseudo-observations with zero residual, which avoids overfitting
    rare categories. If there are no training examples, the model predicts ``fallback``.
    """
    aggregations = alias_columns(examples="count(*)", total=f"sum({target_col})")
    group_stats = materialize(
        examples.groupBy(*feature_cols).agg(*aggregations), "training"
    )
    (mean,) = group_stats.selectExpr("sum(total) / sum(examples)").first()
    model = AdditiveModel(fallback if mean is None else mean, {})
    for feature in feature_cols:
        effect_agg = alias_columns(
            effect=f"sum(total - examples * prediction) / (sum(examples) + {shrinkage}D)"
        )
        effects = model.predict(group_stats).groupBy(feature).agg(*effect_agg)
        model = AdditiveModel(model.base, {**model.effects, feature: effects})
    return model
