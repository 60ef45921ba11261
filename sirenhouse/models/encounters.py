"""Encounter-level models that predict naloxone administration and response time.

Both are linear models over hashed categorical features. Feature hashing needs no vocabulary, so the model size is
fixed regardless of free-text cardinality, and unseen values contribute nothing to the prediction.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    count,
    dayofweek,
    expm1,
    floor,
    greatest,
    hour,
    least,
    lit,
    log1p,
    lower,
    substring_index,
)

from sirenhouse import feed
from sirenhouse.functions.text import null_to_empty
from sirenhouse.functions.times import timestamp_literal
from sirenhouse.operators.frames import df_from_values, union_all
from sirenhouse.operators.sizes import estimate_size_bytes
from sirenhouse.scratch import materialize_observed, scratch_folder
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.star import PROVIDER
from sirenhouse.tables import CLEAN

# The queries train on encounters before this date and score those on or after it.
SCORING_START_DATE = date(2024, 10, 1)

# Response times below 0 or above this limit are data entry errors and are excluded from training.
MAX_RESPONSE_MINS = 180

HASH_BUCKETS = 2**16
MAX_ITERATIONS = 1000
TASK_BYTES = 8 * 1024 * 1024
# Insignificant whitespace and quotes that senders leave around values.
TRIM_CHARS = ' \t\N{NO-BREAK SPACE}"'


def naloxone_use_model(
    spark: SparkSession, location: str, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Return the probability of naloxone use and the reported flag, to impute missing flags and find reporting gaps."""
    train_df, scoring_df = _split(spark, location, scored_from)
    path = scratch_folder(spark, "naloxone-model")
    fit_naloxone_model(train_df, path)
    reported_flag = col("naloxone_given_flg").alias("reported_flg")
    return score_naloxone(scoring_df, path).select(
        "silver_id", reported_flag, "probability"
    )


def scene_time_model(
    spark: SparkSession, location: str, scored_from: date = SCORING_START_DATE
) -> DataFrame:
    """Return predicted and actual minutes to scene, to benchmark each call against comparable ones."""
    train_df, scoring_df = _split(spark, location, scored_from)
    path = scratch_folder(spark, "scene-time-model")
    fit_scene_time_model(train_df, path)
    actual_mins = col("provider_to_scene_mins").alias("actual_mins")
    return score_scene_time(scoring_df, path).select(
        "silver_id", actual_mins, "predicted_mins"
    )


def fit_naloxone_model(clean: DataFrame, path: str) -> None:
    """Fit a logistic regression on the rows flagged Y or N, and save it to `path`."""
    flag = col("naloxone_given_flg")
    train_df = clean.filter(flag.isin("Y", "N")).withColumn(
        "label", (flag == "Y").cast("double")
    )
    _fit(
        LogisticRegression(family="binomial"),
        train_df,
        _naloxone_features(),
        priors=(0.0, 1.0),
        penalty=10,
    ).save(path)


def score_naloxone(clean: DataFrame, path: str) -> DataFrame:
    """Add the `probability` of naloxone use from the model saved at `path`."""
    scored_df = _score(LogisticRegressionModel.load(path), clean, _naloxone_features())
    return scored_df.select(
        *clean.columns, vector_to_array("probability")[1].alias("probability")
    )


def fit_scene_time_model(clean: DataFrame, path: str) -> None:
    """Fit a linear regression on log-transformed, in-range minutes to scene, and save it to `path`.

    Distance, traffic and crew have multiplicative effects on response time. The log transform makes them additive,
    and the model predicts a typical time rather than a mean skewed by the slowest calls.
    """
    minutes = col("provider_to_scene_mins")
    train_df = clean.filter(minutes.between(0, MAX_RESPONSE_MINS)).withColumn(
        "label", log1p(minutes)
    )
    _fit(
        LinearRegression(solver="l-bfgs"),
        train_df,
        _dispatch_features(),
        priors=(1.5, 3.0),
        penalty=5,
    ).save(path)


def score_scene_time(clean: DataFrame, path: str) -> DataFrame:
    """Add `predicted_mins` from the model saved at `path`."""
    scored_df = _score(LinearRegressionModel.load(path), clean, _dispatch_features())
    minutes = least(greatest(expm1("prediction"), lit(0)), lit(MAX_RESPONSE_MINS))
    return scored_df.select(*clean.columns, minutes.alias("predicted_mins"))


def _naloxone_features() -> dict[str, Column]:
    # Strip qualifiers such as "- mild" or "(suspected)" so rare variants share a feature with their base value.
    return _categorical_features(
        **{name: col(name) for name in feed.ATTRIBUTE_FIELDS},
        symptom_stem=substring_index("primary_symptom", " - ", 1),
        impression_stem=substring_index("provider_impression_primary", " (", 1),
    )


def _dispatch_features() -> dict[str, Column]:
    known_at_dispatch = (
        "incident_county",
        "chief_complaint_dispatch",
        *PROVIDER.value_columns,
    )
    return _categorical_features(**{name: col(name) for name in known_at_dispatch})


def _categorical_features(**text_cols: Column) -> dict[str, Column]:
    """Build categorical features from `text_cols` and the incident time. Missing values get their own category."""
    features = {
        name: lower(btrim(null_to_empty(text), lit(TRIM_CHARS)))
        for name, text in text_cols.items()
    }
    features["hours"] = floor(hour("incident_dttm") / 2).cast("string")
    features["weekday"] = dayofweek("incident_dttm").cast("string")
    # The feature cross gives a heavily duplicated record its own coefficient, so it does not skew the others.
    features["combination"] = concat_ws("|", *features.values())
    return {f"input_{name}": feature for name, feature in features.items()}


def _split(
    spark: SparkSession, location: str, scored_from: date
) -> tuple[DataFrame, DataFrame]:
    clean_df = Warehouse.open(spark, location).read(CLEAN)
    is_train = col("incident_dttm") < timestamp_literal(scored_from)
    return clean_df.filter(is_train), clean_df.filter(~is_train)


def _fit(
    estimator: Estimator,
    rows: DataFrame,
    features: Mapping[str, Column],
    priors: tuple[float, float],
    penalty: float,
) -> Model:
    """Fit `label` with L2 regularisation equivalent to `penalty` rows, which shrinks coefficients of rare values.

    Duplicate examples are aggregated into one weighted row to speed up each iteration. Two featureless
    pseudo-observations, labelled with `priors`, keep the fit defined when the input is empty or has only one label.
    """
    weighted_df = (
        rows.withColumns(features)
        .groupBy("label", *features)
        .agg(count("*").alias("weight"))
    )
    priors_df = df_from_values(rows.sparkSession, "label", priors).withColumn(
        "weight", lit(1)
    )
    train_df, metrics = materialize_observed(
        union_all([weighted_df, priors_df]), weight=F.sum("weight")
    )
    estimator.setParams(
        weightCol="weight",
        regParam=penalty / metrics["weight"],
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-5,
    )
    # Each task sends a full gradient per iteration, so partitions must be large enough to justify that overhead.
    num_partitions = max(estimate_size_bytes(train_df) // TASK_BYTES, 1)
    model = estimator.fit(
        _build_feature_hasher(features).transform(train_df.coalesce(num_partitions))
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the fit did not converge in {MAX_ITERATIONS} iterations")
    return model


def _score(model: Model, rows: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    return model.transform(
        _build_feature_hasher(features).transform(rows.withColumns(features))
    )


def _build_feature_hasher(features: Mapping[str, Column]) -> FeatureHasher:
    return FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=HASH_BUCKETS
    )
