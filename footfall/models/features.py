"""Build the context features available at the start of a page view and fit linear models."""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import Classifier
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import lower_label
from footfall.functions.times import utc_hour_of_day
from footfall.session import checkpointed

CONTEXT_FIELDS = ("page_type", "referrer", "device_type", "country")
HOURS_PER_PART_OF_DAY = 6


def with_context(views_df: DataFrame) -> DataFrame:
    """Add a ``context`` array of terms such as ``device_type=mobile`` to timestamped page views."""
    features = {field: lower_label(field) for field in CONTEXT_FIELDS}
    features["part_of_day"] = F.floor(
        utc_hour_of_day("timestamp") / HOURS_PER_PART_OF_DAY
    )
    terms = (F.concat_ws("=", F.lit(name), value) for name, value in features.items())
    return views_df.withColumn("context", F.array(*terms))


def fit_on_context(
    views_df: DataFrame, label: Column, estimator: Estimator
) -> PipelineModel:
    """Fit ``estimator`` to predict ``label`` from one-hot encoded context features.

    Views with the same context (and, for a classifier, the same label) are aggregated into one
    example with their mean label and their count as its ``weight``, so training iterations do not
    rescan the events. Two placeholder examples with negligible weight are added so that fitting
    succeeds even on empty input.
    """
    placeholders_df = views_df.sparkSession.range(0, 2, numPartitions=1).select(
        F.lit(["placeholder"]), F.col("id").cast("double"), F.lit(1e-6)
    )
    label_keys = [label] if isinstance(estimator, Classifier) else []
    examples_df = checkpointed(
        with_context(views_df)
        .groupBy("context", *label_keys)
        .agg(F.avg(label).alias("label"), F.count("*").alias("weight"))
        .select("context", "label", "weight")
        .union(placeholders_df)
    )
    vocab_size = examples_df.select(F.explode("context")).distinct().count()
    encoder = CountVectorizer(
        inputCol="context", outputCol="features", vocabSize=vocab_size
    )
    return Pipeline(stages=[encoder, estimator.setWeightCol("weight")]).fit(examples_df)
