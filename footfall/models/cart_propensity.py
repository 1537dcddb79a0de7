"""Predict a session's add-to-cart probability from its first page view."""

import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import lower_label
from footfall.models.features import CONTEXT_FIELDS, fit_on_context, with_context
from footfall.operators.cleaning import (
    drop_incomplete,
    filter_by_type,
    parse_timestamps,
)
from footfall.schema import CART_EVENT, PAGE_VIEW
from footfall.session import checkpointed

log = logging.getLogger(__name__)

# L2 regularization strength. It does not scale with the dataset size, so a feature value seen in
# a few hundred sessions gets very little shrinkage.
PRIOR_PRECISION = 10.0


def session_entries(raw: DataFrame) -> DataFrame:
    """Return each session's first timestamped page view, with ``added`` flagging any cart add."""
    events_df = drop_incomplete(
        filter_by_type(raw, PAGE_VIEW, CART_EVENT), ["session_id"]
    )
    is_valid_view = (F.col("event_type") == PAGE_VIEW) & F.col("timestamp").isNotNull()
    is_cart_add = (F.col("event_type") == CART_EVENT) & lower_label(
        "action"
    ).eqNullSafe("add")
    return (
        parse_timestamps(events_df)
        .groupBy("session_id")
        .agg(
            F.min(F.when(is_valid_view, F.struct("timestamp", *CONTEXT_FIELDS))).alias(
                "entry"
            ),
            F.bool_or(is_cart_add).alias("added"),
        )
        .filter(F.col("entry").isNotNull())
        .select("session_id", "added", "entry.*")
    )


def train(sessions_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression, regularized to shrink rare feature values toward the average."""
    reg_param = PRIOR_PRECISION / max(1, sessions_df.count())
    estimator = LogisticRegression(regParam=reg_param, standardization=False, tol=1e-5)
    return fit_on_context(sessions_df, F.col("added").cast("double"), estimator)


def score(model: PipelineModel, sessions_df: DataFrame) -> DataFrame:
    """Add the predicted add-to-cart probability as ``score``."""
    predictions_df = model.transform(with_context(sessions_df))
    return predictions_df.select(
        *sessions_df.columns, vector_to_array("probability")[1].alias("score")
    )


def evaluate(scored_df: DataFrame) -> dict[str, float | None]:
    """Return the session count, observed add-to-cart rate, mean score and ROC AUC."""
    metrics = scored_df.agg(
        F.count("*").alias("sessions"),
        F.avg(F.col("added").cast("double")).alias("share_added"),
        F.avg("score").alias("mean_score"),
    ).first()
    labelled_df = scored_df.withColumn("label", F.col("added").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return metrics.asDict() | {
        "auc": evaluator.evaluate(labelled_df) if metrics.sessions else None
    }


def run_cart_propensity(
    raw: DataFrame, cutoff: datetime, output_path: str
) -> DataFrame:
    """Train on sessions that started before ``cutoff``, save the model and score the rest.

    Scoring uses the reloaded model, since a freshly fitted one would serialize its SparkSession
    into the tasks.
    """
    sessions_df = checkpointed(session_entries(raw))
    model = train(sessions_df.filter(F.col("timestamp") < cutoff))
    model.write().overwrite().save(f"{output_path}/model")
    holdout_df = score(
        load_model(output_path), sessions_df.filter(F.col("timestamp") >= cutoff)
    )
    log.info("Cart propensity on held-out sessions: %s", evaluate(holdout_df))
    return holdout_df.select("session_id", "added", "score")


def load_model(output_path: str) -> PipelineModel:
    """Load the model saved by :func:`run_cart_propensity` for use with :func:`score`."""
    return PipelineModel.load(f"{output_path}/model")
