"""Jobs that estimate sizes and help pick settings, plus approximate baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mistgrid.operators import distance, estimates, neighbors
from mistgrid.operators.points import point_masses
from mistgrid.plans.common import CURRENT_CELLS_CTE, SHARED_PAIRS_CTE, cells, massed_cells

EPS_SAMPLE_FRACTION = 0.3
EPS_SAMPLE_SEED = 17
KMEANS_GROUPS = 4


def approx_points_per_space(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct current points per space, for sizing jobs."""
    return estimates.approx_points(cells(spark, base))


def approx_kdistance_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per space, approximate quartiles and 90th percentile of the sixth-neighbour distance."""
    return estimates.kdist_quantiles(neighbors.k_distance(cells(spark, base), k=6))


def approx_pairs_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Per space, the cell-count bound on sharing pairs against the exact pair count."""
    table = massed_cells(spark, base)
    return estimates.pairs_estimate(table, distance.support_distance(table))


def sampled_eps_choice(spark: SparkSession, base: str) -> DataFrame:
    """Per space, eps at the knee of the k-distance curve of a hashed sample of points.

    Sampled points are measured against every point of their space, so the
    curve is exact for them; only the set of points is sampled.
    """
    table = massed_cells(spark, base)
    sample = estimates.hashed_sample(point_masses(table), EPS_SAMPLE_FRACTION, EPS_SAMPLE_SEED)
    return estimates.knee_eps(neighbors.k_distance(table, k=6, probes=sample))


def hashed_neighbor_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Neighbour candidates from MinHash buckets of cell sets, with exact distances."""
    return estimates.hashed_neighbor_candidates(cells(spark, base))


def kmeans_expected_positions(spark: SparkSession, base: str) -> DataFrame:
    """Points of each space split into four k-means groups by expected position."""
    return estimates.kmeans_positions(cells(spark, base), k=KMEANS_GROUPS)


# Reference SQL (DuckDB) for the pair estimate, used by the tests.
APPROX_PAIRS_ESTIMATE_SQL = CURRENT_CELLS_CTE + SHARED_PAIRS_CTE + """,
occ AS (SELECT space_id, cell, count(*) AS n FROM cur GROUP BY space_id, cell),
upper_bound AS (SELECT space_id, CAST(sum(n * (n - 1) // 2) AS BIGINT) AS upper_pairs FROM occ GROUP BY space_id),
found AS (SELECT space_id, count(*) AS exact_pairs FROM pairs GROUP BY space_id)
SELECT u.space_id, u.upper_pairs, coalesce(f.exact_pairs, 0) AS exact_pairs,
       CASE WHEN u.upper_pairs = 0 THEN NULL ELSE CAST(coalesce(f.exact_pairs, 0) AS DOUBLE) / u.upper_pairs END AS ratio
FROM upper_bound u LEFT JOIN found f ON f.space_id = u.space_id
"""
