"""Predict page view dwell time to fill missing values more accurately than mean imputation.

Dwell time is heavy-tailed, so the target is log-transformed. The model then estimates the typical
value, which keeps the absolute error low, and page type and device have multiplicative effects.
"""

import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.parsing import parsed
from footfall.models.features import CONTEXT_FIELDS, fit_on_context, with_context
from footfall.operators.cleaning import dedup_events, filter_by_type, timed
from footfall.schema import DWELL, PAGE_VIEW
from footfall.session import checkpointed

log = logging.getLogger(__name__)


def views_with_observed_dwell(raw: DataFrame) -> DataFrame:
    """Return deduplicated, timestamped page views with non-negative dwell time as ``observed``."""
    dwell = parsed(DWELL)
    return timed(dedup_events(filter_by_type(raw, PAGE_VIEW))).select(
        "session_id",
        "timestamp",
        "page_url",
        *CONTEXT_FIELDS,
        F.when(dwell >= 0, dwell).alias("observed"),
    )


def train(views_df: DataFrame) -> PipelineModel:
    """Fit a linear regression on the page views that have an observed dwell time."""
    # Uniform regularization keeps the mean in the intercept, the fallback for unseen values.
    estimator = LinearRegression(regParam=0.001, standardization=False, maxIter=500)
    return fit_on_context(
        views_df.dropna(subset="observed"), F.log1p("observed"), estimator
    )


def predict(model: PipelineModel, views_df: DataFrame) -> DataFrame:
    """Add the estimated dwell time in seconds as ``predicted``."""
    seconds = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return model.transform(with_context(views_df)).select(
        *views_df.columns, seconds.alias("predicted")
    )


def evaluate(predictions_df: DataFrame, train_df: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error of the model and of a training-mean imputation baseline."""
    train_mean = train_df.agg(F.avg("observed")).scalar()
    errors_df = predictions_df.select(
        F.abs(F.col("observed") - F.col("predicted")).alias("model_error"),
        F.abs(F.col("observed") - train_mean).alias("mean_fill_error"),
    )
    return (
        errors_df.agg(*(F.avg(column).alias(column) for column in errors_df.columns))
        .first()
        .asDict()
    )


def run_dwell_imputation(raw: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on page views before ``cutoff`` and predict dwell time for the rest."""
    views_df = checkpointed(views_with_observed_dwell(raw))
    train_df = views_df.filter(F.col("timestamp") < cutoff)
    holdout_df = predict(train(train_df), views_df.filter(F.col("timestamp") >= cutoff))
    log.info("Dwell estimates on held-out views: %s", evaluate(holdout_df, train_df))
    return holdout_df.drop(*CONTEXT_FIELDS)
