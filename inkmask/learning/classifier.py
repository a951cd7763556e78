"""Binary logistic regression over bags of string features, using Spark MLlib."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkmask.sources.scratch import materialize

# Feature hashing bounds the model size regardless of the amount of training data.
_NUM_HASH_BUCKETS = 1 << 16

_PRIOR_WEIGHT = 0.01


def fit_classifier(
    examples: DataFrame, *, penalty: float, iterations: int = 20
) -> PipelineModel:
    """Fit a classifier on rows of ``features`` (ARRAY<STRING>), a Boolean ``target`` and a ``weight``.

    Regularization applies to the unstandardized coefficients, so rare features have little influence and the
    model learns word forms and contexts instead of memorizing names. One low-weight synthetic example is added
    per class, so that fitting succeeds even if a class is missing from the data.
    """
    priors = examples.sparkSession.range(2, numPartitions=1).select(
        F.array().alias("features"),
        (F.col("id") == 1).alias("target"),
        F.lit(_PRIOR_WEIGHT).alias("weight"),
    )
    examples = examples.select(priors.columns).union(priors)
    stages = [
        HashingTF(
            inputCol="features",
            outputCol="vector",
            numFeatures=_NUM_HASH_BUCKETS,
            binary=True,
        ),
        LogisticRegression(
            featuresCol="vector",
            weightCol="weight",
            regParam=penalty,
            standardization=False,
            maxIter=iterations,
        ),
    ]
    label = F.when(F.col("target"), 1.0).otherwise(0.0)
    return Pipeline(stages=stages).fit(materialize(examples.withColumn("label", label)))


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Replace ``features`` with ``output_col``, the predicted probability of the positive class."""
    passthrough_cols = [column for column in df.columns if column != "features"]
    return model.transform(df).select(
        *passthrough_cols, vector_to_array("probability")[1].alias(output_col)
    )
