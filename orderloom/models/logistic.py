"""Binary classification with logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_HASHED_FEATURES = 2**12

# One-hot indicators sum to 1 and are collinear. This penalty gives convergence in few iterations.
REGULARISATION = 0.01


def predict_probability(
    train_df: DataFrame,
    rows: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    output_column: str,
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add its predicted probability to ``rows``.

    String features are categorical and hashed, so null and unseen values need no special handling.
    If either class is missing from training, every row gets the Laplace-smoothed positive rate.
    """
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if(label_column)
    ).first()
    if num_positives in (0, num_examples):
        return rows.withColumn(
            output_column, F.lit((num_positives + 1) / (num_examples + 2))
        )

    stages = [
        FeatureHasher(
            inputCols=list(feature_columns),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        LogisticRegression(regParam=REGULARISATION, maxIter=50, tol=1e-5),
    ]
    labelled_df = train_df.withColumn("label", F.col(label_column).cast("double"))
    predictions = Pipeline(stages=stages).fit(labelled_df).transform(rows)
    return predictions.select(
        *rows.columns, vector_to_array(F.col("probability"))[1].alias(output_column)
    )
