"""Fit, apply, save and load classifiers over numeric feature columns."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import Classifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from formlake.sources.lakehouse import Lakehouse

# Weight of the synthetic all-zero example added for each class. These examples allow a model to be
# fitted with all its classes even when the training data is empty or contains only one class.
PRIOR_WEIGHT = 0.01


def fit_classifier(
    examples: DataFrame,
    feature_cols: Sequence[str],
    classifier: Classifier,
    n_classes: int = 2,
) -> PipelineModel:
    """Fit a classifier on examples whose ``label`` is a zero-based class index."""
    casts = [f"double({name}) AS {name}" for name in (*feature_cols, "label")]
    prior_examples = examples.sparkSession.range(n_classes, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in feature_cols),
        "double(id) AS label",
        f"{PRIOR_WEIGHT}D AS weight",
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        classifier.setWeightCol("weight"),
    ]
    return Pipeline(stages=stages).fit(
        examples.selectExpr(*casts, "1D AS weight").union(prior_examples)
    )


def with_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a ``probabilities`` array column with one entry per class."""
    probabilities = vector_to_array("probability").alias("probabilities")
    return model.transform(df).select(*df.columns, probabilities)


def generate_model_version(task: str, trained_until: date) -> str:
    """Generate a unique version for a newly fitted model, so saved models are never overwritten."""
    return f"{task}-{trained_until}-{uuid.uuid4().hex[:8]}"


def save_model(lake: Lakehouse, model: PipelineModel, version: str) -> None:
    """Save a model to the lakehouse for later scoring."""
    model.save(lake.model_path(version))


def load_model(lake: Lakehouse, version: str) -> PipelineModel:
    """Load the model saved under the given version."""
    return PipelineModel.load(lake.model_path(version))
