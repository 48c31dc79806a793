"""Degree skew reports, computed from a DataFrame of ``id``, ``out_degree`` and ``in_degree``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from edgeloom.storage.scratch import snapshot

# The rank error of an approximate quantile is at most N / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def top_hubs(degrees: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` nodes by total degree: ``rank``, ``id``, both degrees and ``share`` of all arc endpoints."""
    total_degree = col("in_degree") + col("out_degree")
    degree_snapshot = snapshot(degrees, ends=F.sum(total_degree))
    hubs = degree_snapshot.df.orderBy(total_degree.desc(), "id").limit(k)
    sorted_hubs = sort_array(
        collect_list(struct(-total_degree, "id", "in_degree", "out_degree"))
    )
    exploded = hubs.agg(sorted_hubs.alias("hubs")).select(posexplode("hubs"))
    ranked_hubs = exploded.select(
        (col("pos") + 1).alias("rank"), "col.id", "col.in_degree", "col.out_degree"
    )
    return ranked_hubs.withColumn(
        "share", try_divide(total_degree, lit(degree_snapshot.stats["ends"] or 0))
    )


def degree_quantiles(
    degrees: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Return the approximate ``degree`` quantile for each ``direction`` and ``permille``.

    Quantiles come from a mergeable sketch and are always degrees that occur in the input.
    """
    quantiles = percentile_approx(
        "degree", [permille / 1000 for permille in permilles], QUANTILE_ACCURACY
    )
    return (
        degrees.selectExpr(
            "stack(2, 'out', out_degree, 'in', in_degree) AS (direction, degree)"
        )
        .groupBy("direction")
        .agg(map_from_arrays(lit(list(permilles)), quantiles).alias("quantiles"))
        .select("direction", explode("quantiles").alias("permille", "degree"))
    )
