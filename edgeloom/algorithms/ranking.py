"""PageRank."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from edgeloom.algorithms.blocks import Arrays, block_metric, in_blocks, take
from edgeloom.algorithms.topology import Topology
from edgeloom.storage.scratch import replace_snapshot, snapshot

# Must be even, so that scores oscillating between two nodes are compared in the same phase.
STEPS_PER_SNAPSHOT = 6

# Contributions are summed in double precision, but shuffled in single precision unless changes below this matter.
SINGLE_PRECISION_THRESHOLD = 1e-4


def _sum_inflow(arcs: Arrays, sources: Arrays, _: Arrays) -> Arrays:
    contribs = sources["share"]
    return {
        "index": arcs["targets"],
        "inflow": np.bincount(arcs["row"], contribs[arcs["column"]]).astype(
            contribs.dtype
        ),
    }


def pagerank(
    graph: Topology, damping: float = 0.85, tolerance: float = 5e-3
) -> DataFrame:
    """Return the ``id`` and PageRank ``score`` of every node. Scores sum to 1.

    Dangling nodes distribute their score uniformly, like the random jump, which only rescales the solution.
    The iteration therefore omits their contributions and normalises once at the end, avoiding a global sum
    per step. Changes decay by a factor of ``damping`` per step; the iteration stops once the estimated
    remaining relative change in every node's score is within ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    decay = damping**STEPS_PER_SNAPSHOT
    dtype = (
        np.float32
        if tolerance * (1 - damping) >= SINGLE_PRECISION_THRESHOLD
        else np.float64
    )

    def compute_contribs(own: Arrays, scores: np.ndarray) -> Arrays:
        return {
            "share": (damping * scores / np.maximum(own["degree"], 1)).astype(dtype)
        }

    def init_state(own: Arrays) -> Arrays:
        scores = np.ones(len(own["degree"]))
        return own | compute_contribs(own, scores) | {"score": scores}

    def update_scores(own: Arrays, found: Arrays) -> Arrays:
        """Compute the next contributions, plus scores and convergence metrics if ``own`` has a previous ``score``."""
        scores = np.full(len(own["degree"]), 1.0 - damping)
        if found:
            scores += np.bincount(found["place"], found["inflow"], len(scores))
        if "score" not in own:
            return compute_contribs(own, scores)
        metrics = np.array([scores.sum(), np.abs(scores / own["score"] - 1).max()])
        return (
            own | compute_contribs(own, scores) | {"score": scores, "figures": metrics}
        )

    with in_blocks(graph, directed=True) as blocks:
        degrees = snapshot(blocks.pack(blocks.indexed(graph.degrees()))).df
        state, remaining_error = (
            snapshot(
                blocks.update(degrees, degrees.limit(0), lambda own, _: init_state(own))
            ),
            np.inf,
        )
        while remaining_error > tolerance:
            scores = state.df
            for base_state in [*[degrees] * (STEPS_PER_SNAPSHOT - 1), state.df]:
                scores = blocks.update(
                    base_state,
                    blocks.gather(scores, partial(take, names=["share"]), _sum_inflow),
                    update_scores,
                )
            state = replace_snapshot(
                state,
                scores,
                total=F.sum(block_metric(0)),
                change=F.max(block_metric(1)),
            )
            remaining_error = (state.stats["change"] or 0) * decay / (1 - decay)
    scores = blocks.named(blocks.unpack(state.df, "score double"))
    return scores.select(
        "id", (col("score") / (state.stats["total"] or 1.0)).alias("score")
    )
