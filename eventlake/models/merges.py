"""Predict whether pull requests get merged."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.analytics.event_reports import classify_pull_origin, pull_request_field
from eventlake.functions.times import instant
from eventlake.operators.events import event_time, valid_events
from eventlake.schemas import PULL_REQUEST
from eventlake.session import materialize

# Distributed floating-point sums vary slightly between runs; results are stable at this precision.
_DECIMALS = 8


def extract_closed_pull_features(lines: DataFrame) -> DataFrame:
    """Return ``line_id``, ``time``, ``merged`` and ``features`` per pull request close event.

    Features are never null and do not depend on the ``merged`` label.
    """
    body_length = F.length(pull_request_field("body"))
    counts = [
        pull_request_field("commits"),
        pull_request_field("comments"),
        pull_request_field("base.repo.forks"),
        F.length(pull_request_field("title")),
        body_length,
    ]
    flags = [
        classify_pull_origin() == "same_repo",
        pull_request_field("head.repo.full_name").isNull(),
        pull_request_field("base.repo.full_name").isNull(),
        pull_request_field("base.repo.license.key").isNull(),
        body_length > 0,
    ]
    features = [
        *map(_log_scale, counts),
        *(flag.eqNullSafe(True).cast("double") for flag in flags),
    ]
    events = valid_events(lines, PULL_REQUEST.event_type)
    closed_pulls = events.filter(F.col("event.payload.action") == "closed").select(
        "line_id",
        event_time().alias("time"),
        pull_request_field("merged").alias("merged"),
        F.array(*features).alias("features"),
    )
    return closed_pulls.dropna(subset=["time", "merged"])


def predict_pull_merge(
    lines: DataFrame, train_before: datetime | str, regularization: float = 0.01
) -> DataFrame:
    """Predict the merge ``probability`` of pull requests closed at or after ``train_before``.

    Fits a logistic regression to the pull requests closed earlier. If the training set does not
    contain both classes, all predictions fall back to its Laplace-smoothed merge rate.
    """
    pulls = materialize(extract_closed_pull_features(lines), "pulls")
    pulls = pulls.withColumn("features", array_to_vector("features"))
    is_training = F.col("time") < instant(train_before)
    train_df = pulls.filter(is_training)
    test_df = pulls.filter(~is_training)

    total_count, merged_count = train_df.agg(F.count("*"), F.count_if("merged")).first()
    if 0 < merged_count < total_count:
        labelled_df = train_df.withColumn("label", F.col("merged").cast("double"))
        test_df = (
            LogisticRegression(regParam=regularization)
            .fit(labelled_df)
            .transform(test_df)
        )
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit((merged_count + 1) / (total_count + 2))
    return test_df.select(
        "line_id", "merged", F.round(probability, _DECIMALS).alias("probability")
    )


def _log_scale(amount: Column) -> Column:
    return F.log1p(F.greatest(amount, F.lit(0)))
