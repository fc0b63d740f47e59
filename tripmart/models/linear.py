"""Linear models trained in a single pass over any number of trips.

Trips are first aggregated into bins, one per combination of categorical and discretized numeric
features. MLlib then fits the bin means, weighted by distinct trip count, so the cost of its
iterations doesn't grow with the data. The fitted model is applied as a plain column expression.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import exp

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    collect_set,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    xxhash64,
    zeroifnull,
)

from tripmart.runtime.literals import literal_array
from tripmart.runtime.scratch import materialize_with_metrics

TEXT_HASH_BUCKETS = 256
BINS_PER_UNIT = 10
# Prior precision (inverse variance) of the coefficients; regularization weakens as the data grows.
AMOUNT_PRIOR, CHANCE_PRIOR = 0.02, 5.0
COEFFICIENT_TOLERANCE = 1e-3


def hash_text_feature(name: str) -> Column:
    """Hash a string column into buckets, bounding the model size regardless of cardinality."""
    return pmod(F.hash(name), lit(TEXT_HASH_BUCKETS))


@dataclass(frozen=True)
class Features:
    """The feature expressions a model uses for each trip.

    ``categories`` are booleans or small zero-based codes. Each code seen in training gets its own
    coefficient; null and unseen codes have no effect. ``numbers`` must not be null.
    """

    categories: Mapping[str, Column]
    numbers: Mapping[str, Column]

    def add_to(self, df: DataFrame) -> DataFrame:
        codes = {name: code.cast("int") for name, code in self.categories.items()}
        return df.withColumns({**codes, **self.numbers})


@dataclass(frozen=True)
class _BinnedTrainingData:
    """Binned trips with the ``codes`` seen per categorical feature, total weight and label range."""

    features: Features
    rows: DataFrame
    codes: Mapping[str, list[int]]
    weight: float | None
    low: float | None
    high: float | None

    def fit(self, family: str, prior_precision: float) -> Column:
        """Fit a GLM and return its linear predictor, for rows prepared by ``Features.add_to``."""
        varying = {name: codes for name, codes in self.codes.items() if len(codes) > 1}
        one_hot = [
            f"double({name} <=> {code})" for name in varying for code in varying[name]
        ]
        feature_array = expr(f"array({', '.join([*self.features.numbers, *one_hot])})")
        model = GeneralizedLinearRegression(
            family=family,
            weightCol="weight",
            regParam=prior_precision / self.weight,
            tol=COEFFICIENT_TOLERANCE,
        ).fit(self.rows.withColumn("features", array_to_vector(feature_array)))

        coefficients = iter(model.coefficients.toArray().tolist())
        terms = [col(name) * next(coefficients) for name in self.features.numbers]
        for name, codes in varying.items():
            effects = [
                next(coefficients) if code in codes else 0
                for code in range(codes[-1] + 1)
            ]
            terms.append(zeroifnull(get(literal_array(effects), name)))
        return sum(terms, lit(model.intercept))


def _bin_training_data(
    features: Features, train_df: DataFrame, label: Column
) -> _BinnedTrainingData:
    bin_keys = [floor(col(name) * BINS_PER_UNIT) for name in features.numbers]
    means = [avg(name).alias(name) for name in (*features.numbers, "label")]
    # Duplicate records must not add weight. An approximate count avoids shuffling the trips.
    weight = approx_count_distinct(xxhash64(*train_df.columns)).cast("double")
    binned_df, metrics = materialize_with_metrics(
        features.add_to(train_df.withColumn("label", label))
        .groupBy(*features.categories, *bin_keys)
        .agg(weight.alias("weight"), *means)
        .select(*features.categories, *features.numbers, "label", "weight"),
        "cells",
        F.sum("weight").alias("weight"),
        F.min("label").alias("low"),
        F.max("label").alias("high"),
        *[collect_set(name).alias(name) for name in features.categories],
    )
    codes = {name: sorted(metrics[name]) for name in features.categories}
    return _BinnedTrainingData(
        features, binned_df, codes, metrics["weight"], metrics["low"], metrics["high"]
    )


def predict_amount(
    features: Features,
    train_df: DataFrame,
    label_col: str,
    test_df: DataFrame,
    output_col: str,
    default: float,
) -> DataFrame:
    """Add a prediction of the positive amount in ``label_col`` to ``test_df``.

    The label is log-transformed, so effects are multiplicative and outliers have little influence.
    Predictions are clipped to the training range, or equal ``default`` if ``train_df`` is empty.
    """
    binned = _bin_training_data(features, train_df, log(label_col))
    if binned.low == binned.high:
        return test_df.withColumn(
            output_col, lit(exp(binned.low) if binned.weight else default)
        )
    log_prediction = binned.fit("gaussian", AMOUNT_PRIOR)
    prediction = F.exp(
        least(greatest(log_prediction, lit(binned.low)), lit(binned.high))
    )
    return features.add_to(test_df).select(
        *test_df.columns, prediction.alias(output_col)
    )


def predict_probability(
    features: Features,
    train_df: DataFrame,
    label: Column,
    test_df: DataFrame,
    output_col: str,
) -> DataFrame:
    """Add the probability that ``label`` is true to ``test_df``; 0.5 if ``train_df`` is empty."""
    binned = _bin_training_data(features, train_df, label.cast("double"))
    if binned.low == binned.high:
        return test_df.withColumn(output_col, lit(binned.low if binned.weight else 0.5))
    probability = 1 / (1 + F.exp(-binned.fit("binomial", CHANCE_PRIOR)))
    return features.add_to(test_df).select(
        *test_df.columns, probability.alias(output_col)
    )
