"""Minimum covariance determinant (MCD) estimation for any number of groups at once, in Spark SQL.

See Rousseeuw and Van Driessen, "A Fast Algorithm for the Minimum Covariance Determinant Estimator"
(1999). A concentration step (C-step) refits each group to the half of its points closest to the
previous fit. Here each step is one aggregation: points are summed in narrow distance buckets, and
the closest buckets make up that half. No group's points are ever sorted or collected.

The identity matrix is added to every covariance matrix, as in the regularized estimator of Boudt
et al. (2020). Coordinates should therefore be scaled so that differences below 1 are negligible.
"""

import math
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.frames import semi_join_ids, broadcast_or_salted_join
from reeltally.operators.rows import first_per_key
from reeltally.scratch import save_step

_BANDS_PER_DOUBLING = 8
_REWEIGHTING_QUANTILE = 0.975


def chi_square_cdf(x: float, dof: int) -> float:
    """Return the chi-square CDF at ``x`` for ``dof`` degrees of freedom."""
    shape, half_x = dof / 2, x / 2
    log_terms = (
        (shape + n) * math.log(half_x) - half_x - math.lgamma(shape + n + 1)
        for n in range(1000)
    )
    return sum(map(math.exp, log_terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


class RobustCovarianceEstimator:
    """Fits and applies MCD estimates for points with a long ``group`` and doubles ``x0``, ``x1``...

    An estimate holds the mean ``m<i>``, the inverse covariance entries ``c<i>_<j>`` and the
    covariance matrix's log determinant ``log_det``.
    """

    def __init__(self, dimensions: int, max_steps: int = 10, tolerance: float = 0.05):
        self._max_steps = max_steps
        self._tolerance = tolerance
        self._axes = range(dimensions)
        self._cells = list(combinations_with_replacement(self._axes, 2))
        self.coordinates = [f"x{i}" for i in self._axes]
        self._terms = {
            "n": "1",
            **{f"s{i}": f"x{i}" for i in self._axes},
            **{f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._cells},
        }

    def fit(self, points: DataFrame) -> DataFrame:
        """Return each group's reweighted estimate, fitted on deduplicated points.

        Iteration stops once no log determinant decreases by more than the tolerance.
        """
        points = save_step(points.select("group", *self.coordinates).distinct())
        estimates = save_step(self._starts(points))
        for _ in range(self._max_steps):
            estimates = save_step(self._concentrate(points, estimates))
            if not estimates.filter(
                f"log_det < last_log_det - {self._tolerance}"
            ).count():
                break
        best_estimates = save_step(
            first_per_key(estimates, ["group"], ["log_det", "start"])
        )
        cutoff = chi_square_quantile(_REWEIGHTING_QUANTILE, len(self._axes))
        inliers = self.with_distances(points, best_estimates).filter(
            F.col("squared_distance") <= cutoff
        )
        sums = inliers.groupBy("group").agg(*self._sums())
        return save_step(self._estimate(sums, ["group"], _REWEIGHTING_QUANTILE))

    def with_peer_distances(self, points: DataFrame) -> DataFrame:
        """Fit and add ``squared_distance`` for points with hierarchical ``groups``, finest first.

        In a group with at most ``dimensions + 1`` points, the MCD subset is the entire group, which
        masks its outliers. Each point is therefore scored against the first of its groups with
        more distinct points than that, falling back to the last. Points with null coordinates are
        excluded from the fit.
        """
        points = points.withColumn("narrowest", F.col("groups")[0])
        valid_points = points.dropna(subset=self.coordinates)
        members = valid_points.select(
            F.explode("groups").alias("group"), *self.coordinates
        )
        group_sizes = save_step(
            members.distinct().groupBy("group").agg(F.count("*").alias("n"))
        )
        hierarchies = valid_points.select("narrowest", "groups").distinct()
        levels = hierarchies.select("*", F.posexplode("groups").alias("level", "group"))
        eligible = broadcast_or_salted_join(
            levels, group_sizes, "group", ["narrowest"]
        ).filter(f"n > {len(self._axes) + 1} OR level = size(groups) - 1")
        group_map = eligible.groupBy("narrowest").agg(
            F.min_by("group", "level").alias("group")
        )
        group_map = save_step(group_map)
        estimates = self.fit(
            semi_join_ids(members, F.col("group"), group_map.select("group"))
        )
        points = points.drop("groups")
        assigned = broadcast_or_salted_join(
            points, group_map, "narrowest", points.columns, "left"
        )
        assigned = assigned.withColumn("group", F.coalesce("group", "narrowest")).drop(
            "narrowest"
        )
        return self.with_distances(assigned, estimates)

    def with_distances(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Add each point's group estimate and Mahalanobis ``squared_distance``, null if missing."""
        terms = (
            f"{1 if i == j else 2} * c{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
            for i, j in self._cells
        )
        row_bytes = 8 * len(estimates.columns)
        joined = broadcast_or_salted_join(
            points, estimates, "group", points.columns, "left", row_bytes
        )
        return joined.withColumn("squared_distance", F.expr(" + ".join(terms)))

    def _sums(self) -> list:
        return [F.expr(f"sum({term}) AS {name}") for name, term in self._terms.items()]

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two initial estimates: classical, and spherical around the approximate medians."""
        medians = [
            F.expr(f"median(rint(4 * x{i})) / 4 AS median{i}") for i in self._axes
        ]
        sums = points.groupBy("group").agg(*self._sums(), *medians)
        classical = self._estimate(
            sums, ["group", *(f"median{i}" for i in self._axes)], 1.0
        )
        return classical.selectExpr("*", "explode(array(0, 1)) AS start").selectExpr(
            "group",
            "start",
            "double('inf') AS log_det",
            *(f"IF(start = 0, median{i}, m{i}) AS m{i}" for i in self._axes),
            *(
                f"IF(start = 0, {int(i == j)}, c{i}_{j}) AS c{i}_{j}"
                for i, j in self._cells
            ),
        )

    def _concentrate(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        """Run one C-step: refit to the closest half, giving the boundary bucket partial weight."""
        keys = ["group", "start", "last_log_det"]
        bucket = F.expr(
            f"floor({_BANDS_PER_DOUBLING} * log2(1 + squared_distance)) AS band"
        )
        subset_size = (
            f"(sum(n) OVER (PARTITION BY group, start) + {len(self._axes) + 1}) DIV 2"
        )
        n_closer = "sum(n) OVER (PARTITION BY group, start ORDER BY band) - n"
        sums = (
            self.with_distances(points, estimates)
            .withColumn("last_log_det", F.col("log_det"))
            .groupBy(*keys, bucket)
            .agg(*self._sums())
            .selectExpr(
                "*",
                f"greatest(0, least(1, ({subset_size} - ({n_closer})) / n)) AS share",
            )
            .groupBy(*keys)
            .agg(*(F.expr(f"sum(share * {name}) AS {name}") for name in self._terms))
        )
        return self._estimate(sums, keys, 0.5)

    def _estimate(self, sums: DataFrame, keys: list[str], fraction: float) -> DataFrame:
        """Compute each group's estimate from sums over the innermost ``fraction`` of its points."""
        dof = len(self._axes)
        # Consistency correction: truncating a normal distribution shrinks variance by this factor.
        correction = fraction / chi_square_cdf(
            chi_square_quantile(fraction, dof), dof + 2
        )
        passthrough_columns = [*keys, *(f"m{i}" for i in self._axes)]
        matrix = sums.selectExpr(
            *keys,
            *(f"s{i} / n AS m{i}" for i in self._axes),
            "0d AS log_det",
            *(
                f"{correction}d * (s{i}_{j} - s{i} * s{j} / n) / n + {int(i == j)} AS c{i}_{j}"
                for i, j in self._cells
            ),
        )
        for pivot in self._axes:
            matrix = matrix.selectExpr(
                *passthrough_columns,
                f"log_det + ln(c{pivot}_{pivot}) AS log_det",
                *(
                    f"{_sweep_cell_expr(i, j, pivot)} AS c{i}_{j}"
                    for i, j in self._cells
                ),
            )
        inverse = (f"-c{i}_{j} AS c{i}_{j}" for i, j in self._cells)
        return matrix.selectExpr(*passthrough_columns, "log_det", *inverse)


def _sweep_cell_expr(i: int, j: int, pivot: int) -> str:
    """Return the SQL expression for cell ``(i, j)`` after applying the sweep operator at ``pivot``.

    Sweeping every pivot yields the negated inverse of the matrix.
    """

    def get_cell_name(row: int, column: int) -> str:
        return f"c{min(row, column)}_{max(row, column)}"

    if i == j == pivot:
        return f"-1 / {get_cell_name(i, j)}"
    if pivot in (i, j):
        return f"{get_cell_name(i, j)} / {get_cell_name(pivot, pivot)}"
    return f"{get_cell_name(i, j)} - {get_cell_name(i, pivot)} * {get_cell_name(j, pivot)} / {get_cell_name(pivot, pivot)}"
