"""Climate zones: k-means clustering of each location's twelve mean monthly highs."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    count,
    element_at,
    forall,
    lit,
    max_by,
    sqrt,
    transform,
    var_pop,
    when,
    zip_with,
)

from gaugebook.functions.numbers import EPSILON, array_sum
from gaugebook.operators.series import daily_highs
from gaugebook.sources.scratch import materialize
from gaugebook.sources.store import Store, TableSpec

MONTHS = range(1, 13)

# A clustering has converged if at least this share of the profiles is assigned to the nearest centre.
MIN_CONVERGED_SHARE = 0.98

# Each retry starts from different initial centres and allows ten times as many iterations.
ITERATIONS_BY_ATTEMPT = (100, 1_000, 10_000)

ZONE_CENTRES = TableSpec(
    "climate_zone_centres", "zone_no int, centre array<double>, location_count bigint"
)


def fit_climate_zones(
    store: Store,
    observations: DataFrame,
    zone_count: int = 8,
    seed: int = 1,
    max_variance_share: float = 0.2,
) -> DataFrame:
    """Cluster the locations with highs for all twelve months into zones, and write ``climate_zone_centres``.

    There are ``zone_count`` non-empty zones, or one per distinct profile if those are fewer. Each
    location is returned with its profile, its zone and its distance from the zone's centre.

    Raises:
        RuntimeError: If no attempt converges with a within-zone variance of at most
            ``max_variance_share`` of the total. Try more zones or a larger share.
    """
    profiles = materialize(compute_monthly_profiles(observations), "profiles")
    zone_count = min(zone_count, profiles.select("monthly_highs").distinct().count())
    for attempt, max_iterations in enumerate(ITERATIONS_BY_ATTEMPT):
        clustered = _cluster(profiles, zone_count, seed + attempt, max_iterations)
        assignments = materialize(assign_zone_numbers(clustered, zone_count), "zones")
        converged_share, variance_share = _evaluate_clustering(assignments)
        if (
            converged_share >= MIN_CONVERGED_SHARE
            and variance_share <= max_variance_share
        ):
            with_distances = _with_distance(
                assignments, store[ZONE_CENTRES].replace(_compute_centres(assignments))
            )
            return with_distances.select(
                "location_name", "monthly_highs", "zone_no", "centre_distance"
            )
    raise RuntimeError(
        f"no good zones: {converged_share:.0%} settled, with {variance_share:.0%} of the variance left"
    )


def compute_monthly_profiles(observations: DataFrame) -> DataFrame:
    """Return each location's mean high per calendar month, January first. Locations missing a month are dropped."""
    monthly_means = [
        avg(when(col("month_no") == month, col("high"))) for month in MONTHS
    ]
    return (
        daily_highs(observations)
        .repartition("location_name")
        .withColumn("month_no", F.month("weather_date"))
        .groupBy("location_name")
        .agg(array(*monthly_means).alias("monthly_highs"))
        .filter(forall("monthly_highs", lambda mean: mean.isNotNull()))
    )


def assign_zone_numbers(clustered: DataFrame, zone_count: int) -> DataFrame:
    """Number the clusters from 1. For each empty one, move the profile farthest from its centre to a new zone."""
    cluster_ids = sorted(
        row.cluster for row in clustered.select("cluster").distinct().collect()
    )
    position = array_position(lit(cluster_ids).cast("array<int>"), col("cluster"))
    assignments = clustered.withColumn("zone_no", position.cast("int"))
    for zone_no in range(len(cluster_ids) + 1, zone_count + 1):
        outlier = (
            _with_distance(assignments, _compute_centres(assignments))
            .agg(max_by("monthly_highs", "centre_distance"))
            .first()[0]
        )
        is_outlier = col("monthly_highs") == lit(outlier)
        assignments = assignments.withColumn(
            "zone_no", when(is_outlier, zone_no).otherwise(col("zone_no"))
        )
    return assignments


def _cluster(
    profiles: DataFrame, zone_count: int, seed: int, max_iterations: int
) -> DataFrame:
    if zone_count < 2:
        return profiles.withColumn("cluster", lit(0))
    with_features = profiles.withColumn(
        "features", array_to_vector(col("monthly_highs"))
    )
    model = KMeans(
        k=zone_count,
        seed=seed,
        maxIter=max_iterations,
        tol=1e-3,
        predictionCol="cluster",
    ).fit(with_features)
    return model.transform(with_features).drop("features")


def _evaluate_clustering(assignments: DataFrame) -> tuple[float, float]:
    """Return the share of profiles assigned to their nearest centre, and the within-zone share of the variance."""
    centres = lit(
        [
            row.centre
            for row in _compute_centres(assignments).orderBy("zone_no").collect()
        ]
    ).cast("array<array<double>>")
    assigned_sq_distance = element_at("squares", col("zone_no"))
    converged_share, within_variance, total_variance = (
        assignments.withColumn("squares", transform(centres, _squared_distance))
        .agg(
            avg((assigned_sq_distance <= array_min("squares") + EPSILON).cast("int")),
            avg(assigned_sq_distance),
            sum(var_pop(element_at("monthly_highs", month)) for month in MONTHS),
        )
        .first()
    )
    return (
        (converged_share, within_variance / total_variance)
        if (total_variance or 0) > EPSILON
        else (1.0, 0.0)
    )


def _squared_distance(centre: Column) -> Column:
    return array_sum(
        zip_with("monthly_highs", centre, lambda high, mean: (high - mean) ** 2)
    )


def _compute_centres(assignments: DataFrame) -> DataFrame:
    centre = array(*[avg(element_at("monthly_highs", month)) for month in MONTHS])
    return assignments.groupBy("zone_no").agg(
        centre.alias("centre"), count("*").alias("location_count")
    )


def _with_distance(assignments: DataFrame, centres: DataFrame) -> DataFrame:
    """Add each profile's distance from its centre. There is one centre per zone, so they are safe to broadcast."""
    distance = sqrt(_squared_distance(col("centre")))
    return assignments.join(broadcast(centres), "zone_no").withColumn(
        "centre_distance", distance
    )
