"""Predict edge ratings in a bipartite graph."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit

from edgeloom.operators.skew import find_hubs, skew_join, join_endpoints
from edgeloom.storage.scratch import Snapshot, replace_snapshot


@dataclass(frozen=True)
class RatingModel:
    """Baseline predictor that models a rating as the global mean plus source and target effects (biases)."""

    mean: float
    source_effects: DataFrame
    target_effects: DataFrame
    scale: tuple[float, float]

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Sources and targets not seen in training get an effect of zero."""
        effect_cols = ["source_effect", "target_effect"]
        joined = join_endpoints(
            pairs, self.source_effects, self.target_effects, "left"
        ).fillna(0.0, effect_cols)
        min_rating, max_rating = map(lit, self.scale)
        predicted = greatest(
            min_rating, least(max_rating, sum(map(col, effect_cols), lit(self.mean)))
        )
        return joined.select(*pairs.columns, predicted.alias("predicted"))


def fit_ratings(
    ratings: DataFrame,
    scale: tuple[float, float] = (1.0, 5.0),
    shrinkage: float = 2.0,
    tolerance: float = 1e-4,
) -> RatingModel:
    """Fit (``source``, ``target``, ``rating``) by ridge regression, alternating between target and source effects.

    ``shrinkage`` is the rating count at which an effect is shrunk by half (Koren, "Factor in the
    Neighbors", 2010). Iteration stops once the relative decrease in regularized squared error is at most ``tolerance``.
    """
    mean = ratings.agg(coalesce(avg("rating"), lit(sum(scale) / 2))).first()[0]
    hubs = find_hubs(ratings)
    effects: dict[str, Snapshot] = {}
    loss = math.inf

    def get_effects(side: str) -> DataFrame:
        return effects[side].df.select(side, col("effect").alias(f"{side}_effect"))

    for side, other in cycle([("target", "source"), ("source", "target")]):
        df = ratings
        residual = col("rating") - mean
        penalty = 0.0
        if other in effects:
            df = skew_join(ratings, get_effects(other), [other], hot=hubs)
            residual = residual - col(f"{other}_effect")
            penalty = shrinkage * (effects[other].stats["squares"] or 0.0)
        effect = F.sum(residual) / (count("*") + shrinkage)
        node_loss = F.sum(residual * residual) - effect * F.sum(residual)
        fitted = df.groupBy(side).agg(effect.alias("effect"), node_loss.alias("loss"))
        effects[side] = replace_snapshot(
            effects.get(side),
            fitted,
            loss=F.sum("loss"),
            squares=F.sum(F.pow("effect", 2)),
        )
        previous_loss = loss
        loss = (effects[side].stats["loss"] or 0.0) + penalty
        if previous_loss - loss <= tolerance * abs(loss):
            return RatingModel(
                mean, get_effects("source"), get_effects("target"), scale
            )
