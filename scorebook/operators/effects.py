"""Ridge regression of an outcome on two crossed factors, with one effect per level of each factor."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    lit,
    posexplode,
)

from scorebook.operators.joins import PartitionedRows, fits_broadcast
from scorebook.storage.scratch import checkpoint

_MAX_ITERATIONS = 1000
_OTHER_SIDE = {"left": "right", "right": "left"}
_SOLVER_STATE_COLUMNS = (
    "diagonal",
    "effect",
    "residual",
    "direction",
    "direction_image",
)


def fit_crossed_effects(
    df: DataFrame,
    left_col: str,
    right_col: str,
    outcome: Column,
    penalty: float,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Fit ``outcome = mean + left effect + right effect``, shrinking effects with ``penalty`` pseudo-observations.

    Returns one row per ``role`` (the name of either column) and ``id``, with its ``appearances``,
    ``raw_rate`` and ``adjusted_rate`` (the mean plus its effect). Every effect is within ``tolerance``
    of the exact solution. Effects stay in DataFrames, so the factors can have any cardinality.
    """
    pairs_df = checkpoint(
        df.dropna(subset=[left_col, right_col])
        .groupBy(col(left_col).alias("left"), col(right_col).alias("right"))
        .agg(count("*").alias("meetings"), F.sum(outcome.cast("double")).alias("total"))
    )
    equations = _NormalEquations(pairs_df, penalty)
    left_effects_df = checkpoint(
        equations.fit_side("left", _solve(equations, tolerance))
    )
    right_effects_df = equations.fit_side("right", left_effects_df)

    def format_effects(role: str, side_df: DataFrame) -> DataFrame:
        adjusted_rate = (col("effect") + equations.mean).alias("adjusted_rate")
        return side_df.select(
            lit(role).alias("role"),
            side_df[0].alias("id"),
            "appearances",
            "raw_rate",
            adjusted_rate,
        )

    return format_effects(left_col, left_effects_df).unionByName(
        format_effects(right_col, right_effects_df)
    )


class _NormalEquations:
    """The normal equations, reduced to the right effects by eliminating the left effects (Schur complement)."""

    def __init__(self, pairs_df: DataFrame, penalty: float):
        self.pairs = pairs_df
        self.penalty = penalty
        levels_df = pairs_df.select(
            "meetings", "total", posexplode(array("left", "right")).alias("side", "id")
        )
        level_count, mean = levels_df.agg(
            count_distinct("side", "id"), F.sum("total") / F.sum("meetings")
        ).first()
        self.mean = mean or 0.0
        # If the effects are too large to broadcast, join them to a copy of the pairs partitioned by their side.
        self._partitioned = {}
        if not fits_broadcast(pairs_df.sparkSession, level_count, column_count=2):
            self._partitioned = {
                side: PartitionedRows(pairs_df, side, other)
                for side, other in _OTHER_SIDE.items()
            }

    def fit_side(self, side: str, other_effects_df: DataFrame | None) -> DataFrame:
        """Fit the ``effect`` of each level on one side, holding the other side's effects fixed (at 0 if None)."""
        if other_effects_df is None:
            pairs_df = self.pairs.withColumn("effect", lit(0.0))
        else:
            pairs_df = self._pairs_with(_OTHER_SIDE[side], other_effects_df)
        partial_residual = col("total") - col("meetings") * (col("effect") + self.mean)
        return pairs_df.groupBy(side).agg(
            F.sum("meetings").alias("appearances"),
            (F.sum("total") / F.sum("meetings")).alias("raw_rate"),
            (F.sum(partial_residual) / (F.sum("meetings") + self.penalty)).alias(
                "effect"
            ),
        )

    def start(self) -> DataFrame:
        """Return the initial solver state, with all right effects set to 0."""
        diagonal = col("appearances") + float(self.penalty)
        return self.fit_side("right", self.fit_side("left", None)).select(
            "right",
            diagonal.alias("diagonal"),
            (col("effect") * diagonal).alias("residual"),
            *[
                lit(0.0).alias(name)
                for name in ("effect", "direction", "direction_image")
            ],
        )

    def with_step(self, state_df: DataFrame) -> DataFrame:
        """Add the preconditioned residual as ``step``, and its product with the system matrix as ``step_image``."""
        step = col("residual") / col("diagonal")
        weighted_effect = col("meetings") * col("effect")
        left_effects_df = (
            self._pairs_with("right", state_df.withColumn("effect", step))
            .groupBy("left")
            .agg(
                (F.sum(weighted_effect) / (F.sum("meetings") + self.penalty)).alias(
                    "effect"
                )
            )
        )
        correction_df = self._pairs_with("left", left_effects_df).select(
            "right", weighted_effect.alias("returned")
        )
        return (
            state_df.unionByName(correction_df, allowMissingColumns=True)
            .groupBy("right")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in (*_SOLVER_STATE_COLUMNS, "returned")
                ]
            )
            .withColumns(
                {"step": step, "step_image": col("residual") - col("returned")}
            )
        )

    def _pairs_with(self, side: str, effects_df: DataFrame) -> DataFrame:
        effects_df = effects_df.select(side, "effect")
        if self._partitioned:
            return self._partitioned[side].join(effects_df)
        return self.pairs.join(broadcast(effects_df), side)


def _solve(equations: _NormalEquations, tolerance: float) -> DataFrame:
    """Solve with the single-reduction conjugate gradient method of Chronopoulos and Gear (1989).

    Alternating least squares would converge slowly when observation counts far exceed ``penalty``.
    The system is diagonally dominant by ``penalty``, so the largest residual divided by ``penalty``
    bounds the error of every effect.
    """
    state_df = equations.start()
    prev_gamma, alpha = math.inf, 1.0
    for _ in range(_MAX_ITERATIONS):
        state_df = checkpoint(equations.with_step(state_df))
        gamma, delta, max_residual = state_df.agg(
            F.sum(col("step") * col("residual")),
            F.sum(col("step") * col("step_image")),
            F.max(F.abs("residual")),
        ).first()
        if (max_residual or 0.0) <= tolerance * equations.penalty:
            return state_df.select("right", "effect")
        beta = gamma / prev_gamma
        alpha = gamma / (delta - beta * gamma / alpha)
        prev_gamma = gamma
        direction = col("step") + beta * col("direction")
        direction_image = col("step_image") + beta * col("direction_image")
        state_df = state_df.select(
            "right",
            "diagonal",
            (col("effect") + alpha * direction).alias("effect"),
            (col("residual") - alpha * direction_image).alias("residual"),
            direction.alias("direction"),
            direction_image.alias("direction_image"),
        )
    raise ArithmeticError(f"the effects did not settle within {_MAX_ITERATIONS} steps")
