"""Estimate the probability of a binary label from categorical features, using only grouped sums."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log,
    tanh,
    xxhash64,
)

from snapferry.operators.relational import lookup_join
from snapferry.runtime import ScratchDir

# Round effects so that probabilities do not depend on the floating-point summation order across tasks.
EFFECT_DIGITS = 6
# Clip rates this far from 0 and 1 to keep their log-odds finite.
_RATE_EPSILON = 1e-9


def _level_key(columns: Sequence[str]) -> Column:
    """Hash the columns into a single join key, treating null as a distinct value."""
    return xxhash64(*columns, *(col(column).isNull() for column in columns)).alias(
        "_level"
    )


def _log_odds(rate: Column) -> Column:
    clipped_rate = least(greatest(rate, lit(_RATE_EPSILON)), lit(1 - _RATE_EPSILON))
    return log(clipped_rate / (1 - clipped_rate))


def _shift_log_odds(rate: Column, shift: Column) -> Column:
    """Return the rate after adding `shift` to its log-odds. Uses tanh because, unlike exp, it cannot overflow."""
    return (1 + tanh((_log_odds(rate) + shift) / 2)) / 2


def _join_level_values(
    df: DataFrame, columns: Sequence[str], lookup_df: DataFrame
) -> DataFrame:
    return lookup_join(df.select("*", _level_key(columns)), lookup_df, "_level").drop(
        "_level"
    )


@dataclass(frozen=True)
class RateModel:
    """A positive rate per cell, adjusted on the log-odds scale by one effect per additional feature.

    A cell is a combination of `cell_columns` values. Parameters are DataFrames, so features can have any cardinality.
    """

    overall: float
    cell_columns: Sequence[str]
    cells: DataFrame
    effects: tuple[tuple[str, DataFrame], ...] = ()

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probability` and `baseline`, the cell's unadjusted rate. Unseen categories have no effect."""
        scored_df = _join_level_values(df, self.cell_columns, self.cells).withColumn(
            "_shift", lit(0.0)
        )
        for column, effects_df in self.effects:
            scored_df = _join_level_values(scored_df, [column], effects_df)
            scored_df = scored_df.withColumn(
                "_shift", expr("_shift + coalesce(_effect, 0)")
            ).drop("_effect")
        # Smooth with one pseudo-observation at the overall rate to keep sparse cells away from 0 and 1.
        rate = coalesce(
            (col("_cell_yes") + self.overall) / (col("_cell_rows") + 1),
            lit(self.overall),
        )
        return scored_df.select(
            *df.columns,
            _shift_log_odds(rate, col("_shift")).alias("probability"),
            coalesce(col("_cell_yes") / col("_cell_rows"), lit(self.overall)).alias(
                "baseline"
            ),
        )


def fit_rate_model(
    df: DataFrame,
    label_column: str,
    cell_columns: Sequence[str],
    effect_columns: Sequence[str],
    validates: Column,
) -> RateModel:
    """Fit a model to rows whose `label_column` is 0 or 1.

    Rows matching `validates` form the validation set. Each feature's effects are first fitted on the remaining rows.
    The feature is selected only if it reduces squared error on the validation set, and is then refitted on all rows.
    """
    scratch = ScratchDir(df.sparkSession, "rates")
    grouped = df.groupBy(*cell_columns, *effect_columns, validates.alias("_validates"))
    grouped = grouped.agg(count("*").alias("_rows"), F.sum(label_column).alias("_yes"))
    grouped, metrics = scratch.save_measured(
        grouped, overall=expr("coalesce(sum(_yes) / sum(_rows), 0.5D)")
    )
    cells_df = grouped.groupBy(_level_key(cell_columns)).agg(
        F.sum("_rows").alias("_cell_rows"), F.sum("_yes").alias("_cell_yes")
    )
    model = RateModel(metrics["overall"], cell_columns, scratch.save(cells_df))

    for column in effect_columns:
        scored_df = scratch.save(model.score(grouped))
        candidate_effects_df = _fit_effects(
            scored_df.filter("NOT _validates"), column, scratch
        )
        if (
            _compute_error_reduction(
                _join_level_values(
                    scored_df.filter("_validates"), [column], candidate_effects_df
                )
            )
            > 0
        ):
            model = replace(
                model,
                effects=(
                    *model.effects,
                    (column, _fit_effects(scored_df, column, scratch)),
                ),
            )
    return model


def _fit_effects(scored_df: DataFrame, column: str, scratch: ScratchDir) -> DataFrame:
    """Return the log-odds difference between the smoothed and expected rates for each category in `column`.

    The smoothed rate lies between the expected and observed rates, so effects never overshoot. Shrinkage depends on
    the between-category variance, estimated by the method of moments. Uninformative features get no weight and rare
    categories get little, with no hyperparameter to tune.
    """
    stats_df = scored_df.groupBy(_level_key([column])).agg(
        expr("sum(_yes) / sum(_rows) AS observed"),
        expr("sum(_rows * probability) / sum(_rows) AS expected"),
        expr("sum(_yes - _rows * probability) AS residual"),
        expr("sum(_rows * probability * (1 - probability)) AS information"),
    )
    excess_variance = "try_divide(sum(try_divide(residual * residual, information) - 1), sum(information))"
    stats_df, moments = scratch.save_measured(
        stats_df, variance=expr(f"greatest({excess_variance}, 0D)")
    )
    observed_weight = 1 - 1 / (moments["variance"] * col("information") + 1)
    smoothed_rate = observed_weight * col("observed") + (1 - observed_weight) * col(
        "expected"
    )
    effect = _log_odds(smoothed_rate) - _log_odds(col("expected"))
    return stats_df.select("_level", F.round(effect, EFFECT_DIGITS).alias("_effect"))


def _compute_error_reduction(scored_df: DataFrame) -> float:
    """Return the reduction in the sum of squared errors from applying `_effect`."""

    def squared_error(probability: Column) -> Column:
        return (
            col("_yes") * (1 - probability) ** 2
            + (col("_rows") - col("_yes")) * probability**2
        )

    base_prob = col("probability")
    reduction = scored_df.agg(
        F.sum(
            squared_error(base_prob)
            - squared_error(_shift_log_odds(base_prob, col("_effect")))
        )
    ).first()[0]
    return round(reduction or 0, EFFECT_DIGITS)
