"""Compute trip anomaly scores to detect faulty meters and fraud.

Each trip is compared with peer groups: distance by route, duration by distance and time of day,
and fare by distance and that year's tariff. Each comparison is a robust z-score, based on the
group's median and interquartile range so that outliers don't distort it. The smaller a peer group,
the more its baseline shrinks towards its parent groups, up to the whole city. The score also covers
rare routes and hours, impossible speeds, inconsistent totals and timestamps far from the source
file's month.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    greatest,
    hypot,
    isnull,
    least,
    lit,
    log,
    log10,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from tripmart.functions.calendar import (
    date_of,
    day_type_hour,
    duration_seconds,
    matches_file_month,
    is_rush_hour,
    months_late,
)
from tripmart.operators.joins import broadcast_if_small, materialize_for_join
from tripmart.operators.quantiles import MEDIAN, exact_quantiles
from tripmart.periods import HOUR_SECONDS
from tripmart.runtime.scratch import materialize, materialize_with_metrics
from tripmart.schemas import CORE_COLUMNS, PICKUP, ROUTE
from tripmart.sources.tables import read_trips

# Log-scale bin widths: 2% for the compared values, and 10% for grouping similar distances.
VALUE_STEP, DISTANCE_STEP = 0.02, 0.1
# Weight of the parent group's baseline, as an equivalent number of peers.
PEER_PRIOR_WEIGHT = 3
MIN_SPREAD_STEPS = 5
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Deviation assigned to a non-positive distance, duration or fare, or to an excessive speed. It is
# well above that of normal trips, but these faults are common, so extreme outliers can outrank it.
IMPOSSIBLE_DEVIATION = 6.0
MAX_MPH = 100
# The relative error in the total, and the delay in months, that each give a deviation of 1.
TOTAL_TOLERANCE, USUAL_DELAY_MONTHS = 0.05, 2

_GROUP_LEVELS = ("city", "wider", "peers")


def _measure_specs() -> dict[str, tuple[Column, list[Column], list[Column]]]:
    """Return each measure's value, parent group keys and additional peer group keys."""
    distance = col("trip_distance")
    coarse_distance_bin = floor(log(distance))
    fine_distance_bin = floor(log(distance) / DISTANCE_STEP)
    tariff = [year(date_of(PICKUP)), col("rate_code")]
    return {
        "distance": (distance, [col("pulocationid")], [col("dolocationid")]),
        "duration": (
            duration_seconds(),
            [coarse_distance_bin],
            [fine_distance_bin, is_rush_hour(PICKUP)],
        ),
        # Use the absolute fare so that a refund is scored like the charge it reverses.
        "fare": (
            F.abs("fare_amount"),
            [coarse_distance_bin],
            [fine_distance_bin, *tariff],
        ),
    }


def _rarity_features() -> dict[str, list[Column]]:
    """Return the feature combinations scored for rarity: route, and pickup location by hour."""
    return {
        "route": [col(endpoint) for endpoint in ROUTE],
        "local_hour": [col("pulocationid"), day_type_hour(PICKUP)],
    }


def _group_key(name: str, features: list[Column]) -> Column:
    return xxhash64(lit(name), *features, *map(isnull, features))


def _with_bins_and_groups(trips: DataFrame) -> DataFrame:
    columns = {
        name: _group_key(name, features)
        for name, features in _rarity_features().items()
    }
    for name, (value, parent_keys, peer_keys) in _measure_specs().items():
        columns[f"{name}_value"] = value
        columns[f"{name}_step"] = floor(log(value) / VALUE_STEP)
        for level, features in zip(
            _GROUP_LEVELS, ([], parent_keys, parent_keys + peer_keys), strict=True
        ):
            columns[f"{name}_{level}"] = _group_key(name, features)
    return trips.withColumns(columns)


def _compute_peer_baselines(binned_trips: DataFrame, measures: list[str]) -> DataFrame:
    """Compute each peer group's ``median`` and ``spread``, shrunk towards its parent groups.

    A trip doesn't count as its own peer, so a single-trip group uses only its parents' baselines.
    """
    fields = (*_GROUP_LEVELS, "step")
    stack_args = ", ".join(f"{name}_{field}" for name in measures for field in fields)
    bins = (
        binned_trips.selectExpr(f"stack({len(measures)}, {stack_args})")
        .toDF(*fields)
        .dropna()
    )
    counts = materialize(bins.groupBy(*fields).count(), "steps")
    group_counts = counts.withColumn("circle", explode(array(*_GROUP_LEVELS)))
    quartiles = {"low": Fraction(1, 4), "middle": MEDIAN, "high": Fraction(3, 4)}
    group_stats = exact_quantiles(
        group_counts, ["circle"], "step", quartiles, copies="count"
    ).selectExpr(
        "circle",
        "middle",
        f"greatest((high - low) / {NORMAL_IQR}D, {MIN_SPREAD_STEPS}) AS width",
        f"(row_count - 1) / (row_count - 1 + {PEER_PRIOR_WEIGHT}) AS trust",
    )
    group_stats = materialize(group_stats, "circles")
    baselines = counts.selectExpr(
        *_GROUP_LEVELS, "double(NULL) median", "double(NULL) spread"
    ).distinct()
    for level in _GROUP_LEVELS:
        baselines = baselines.join(
            group_stats.withColumnRenamed("circle", level), level
        ).selectExpr(
            *_GROUP_LEVELS,
            "coalesce(median + trust * (middle - median), middle) AS median",
            "coalesce(spread + trust * (width - spread), width) AS spread",
        )
    return baselines.select("peers", "median", "spread")


def _compute_rarity_scores(binned_trips: DataFrame, feature: str) -> DataFrame:
    """Score each feature value by how many orders of magnitude rarer it is than a typical trip's."""
    mean_log_count = expr("sum(count * log10(count)) / sum(count) AS typical")
    counts, metrics = materialize_with_metrics(
        binned_trips.groupBy(feature).count(), "occasions", mean_log_count
    )
    rarity = greatest(lit(metrics["typical"]) - log10("count"), lit(0.0))
    return broadcast_if_small(
        counts.select(feature, F.round(rarity, 6).alias(f"{feature}_rarity"))
    )


def _speed_deviation() -> Column:
    hours = duration_seconds() / HOUR_SECONDS
    return when(
        (hours > 0) & (col("trip_distance") > MAX_MPH * hours), IMPOSSIBLE_DEVIATION
    )


def _total_deviation() -> Column:
    expected_total = "fare_amount + extra + tip_amount + tolls_amount"
    relative_error = expr(
        f"abs(total_amount - ({expected_total})) / greatest(abs({expected_total}), 1)"
    )
    return relative_error / TOTAL_TOLERANCE


def _timestamp_deviation() -> Column:
    delay = zeroifnull(when(~matches_file_month(), F.abs(months_late(date_of(PICKUP)))))
    return least(delay / USUAL_DELAY_MONTHS, lit(IMPOSSIBLE_DEVIATION))


def score_trips(trips: DataFrame) -> DataFrame:
    """Score each trip with seven deviations and their Euclidean norm, ``anomaly_score``.

    ``main_reason`` names the largest deviation. Normal trips score below about 4. A deviation that
    can't be computed because of missing values is 0.
    """
    measures = list(_measure_specs())
    scored = binned_trips = _with_bins_and_groups(trips)
    baselines = materialize_for_join(
        _compute_peer_baselines(binned_trips, measures), "norms"
    )
    deviations = {}
    for name in measures:
        baseline = baselines.toDF(*[f"{name}_{column}" for column in baselines.columns])
        scored = scored.join(baseline, f"{name}_peers", "left")
        deviations[name] = expr(
            f"IF({name}_value <= 0, {IMPOSSIBLE_DEVIATION}, abs({name}_step - {name}_median) / {name}_spread)"
        )
    for name in _rarity_features():
        scored = scored.join(_compute_rarity_scores(binned_trips, name), name, "left")
    deviations["rarity"] = hypot(*(f"{name}_rarity" for name in _rarity_features()))
    deviations.update(
        speed=_speed_deviation(), total=_total_deviation(), clock=_timestamp_deviation()
    )
    columns = {
        f"{name}_deviation": zeroifnull(value) for name, value in deviations.items()
    }
    reason_cases = " ".join(
        f"WHEN {name}_deviation THEN '{name}'" for name in deviations
    )
    return scored.withColumns(columns).selectExpr(
        "source_file",
        *CORE_COLUMNS,
        f"sqrt({' + '.join(f'{column} * {column}' for column in columns)}) AS anomaly_score",
        f"CASE greatest({', '.join(columns)}) WHEN 0 THEN NULL {reason_cases} END AS main_reason",
        *columns,
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip for anomalies in its route, time, distance, duration and amounts."""
    return score_trips(read_trips(spark, data_dir))
