"""Fit the Kronecker generator to a real graph by the method of moments.

A generated node's expected degree depends only on the number of set bits in its id, so the generator's
degree moments reduce to short sums. They are computed on a log scale, because a single hub would otherwise
dominate the fit and leave most generated nodes isolated.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql.functions import avg, covar_pop, log, log1p

from edgeloom.algorithms.topology import Topology
from edgeloom.storage.scratch import snapshot

# Grid search candidates for the probability of a zero bit.
MARGINALS = np.linspace(0.5, 0.99, 491)
MIN_WEIGHT = 0.001
MAX_SUMMED_RATE = 40


class DegreeMoments(NamedTuple):
    """Moments of the source's log out-degree and the target's log in-degree, computed over all arcs.

    ``alignment`` is positive if nodes with a high out-degree also have a high in-degree.
    """

    mean_log_out: float
    mean_log_in: float
    covariance: float
    alignment: float


class KroneckerFit(NamedTuple):
    weights: tuple[float, float, float, float]
    levels: int
    moments: DegreeMoments


def degree_moments(graph: Topology) -> DegreeMoments:
    arcs = graph.with_ends(snapshot(graph.directed_degrees()).df)
    log_out = log("source_out_degree")
    log_in = log("target_in_degree")
    alignment = covar_pop(log_out, log1p("source_in_degree"))
    moments = arcs.agg(
        avg(log_out), avg(log_in), covar_pop(log_out, log_in), alignment
    ).first()
    return DegreeMoments(*[moment or 0.0 for moment in moments])


def _expected_log_degree(rates: np.ndarray) -> np.ndarray:
    """Return the expected log degree of an arc's endpoint, given a Poisson-distributed number of other arcs."""
    excess_degrees = np.arange(3 * MAX_SUMMED_RATE)
    log_factorials = np.log(np.maximum(excess_degrees, 1)).cumsum()
    pmf = np.exp(
        np.outer(np.log(rates), excess_degrees) - rates[:, None] - log_factorials
    )
    return np.where(
        rates < MAX_SUMMED_RATE, pmf @ np.log1p(excess_degrees), np.log(rates + 0.5)
    )


def _fit_marginal(
    mean_log_degree: float, n_arcs: int, levels: int
) -> tuple[float, float]:
    """Return the best-fit zero-bit probability for one endpoint and the resulting log-degree standard deviation."""
    bit_counts = np.arange(levels + 1)
    n_nodes = np.array([math.comb(levels, count) for count in bit_counts], dtype=float)
    fits = []
    for p_zero in MARGINALS:
        probs = p_zero ** (levels - bit_counts) * (1 - p_zero) ** bit_counts
        log_deg = _expected_log_degree(max(n_arcs, 1) * probs)
        mean = (n_nodes * probs) @ log_deg
        fits.append(
            (
                abs(mean - mean_log_degree),
                float(p_zero),
                math.sqrt((n_nodes * probs) @ (log_deg - mean) ** 2),
            )
        )
    return min(fits)[1:]


def fit_kronecker(graph: Topology) -> KroneckerFit:
    """Estimate the Kronecker initiator weights for a directed graph.

    The degree skew of the sources and targets determines the two marginals, and the covariance of their
    log degrees determines the correlation between a source bit and a target bit.
    """
    levels = max(1, int(math.log2(max(graph.n_nodes, 1)) + 0.5))
    moments = degree_moments(graph)
    p, source_std = _fit_marginal(moments.mean_log_out, graph.n_arcs, levels)
    q, target_std = _fit_marginal(moments.mean_log_in, graph.n_arcs, levels)
    correlation = (
        moments.covariance / (source_std * target_std) if min(p, q) > 0.5 else 0.0
    )
    joint_prob = p * q + correlation * math.sqrt(p * (1 - p) * q * (1 - q))
    a = min(max(joint_prob, p + q - 1 + MIN_WEIGHT), min(p, q) - MIN_WEIGHT)
    b, c, d = p - a, q - a, 1 - p - q + a
    return KroneckerFit(
        (a, b, c, d) if moments.alignment >= 0 else (b, a, d, c), levels, moments
    )
