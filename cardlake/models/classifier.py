"""A persisted classifier over numeric feature columns, shared by the labelling models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, lit, map_from_arrays, when

from cardlake.sources.publishing import get_published_folder, publish

HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class Classifier:
    """Logistic regression that predicts the ``target`` column, one of ``classes``, from ``features``."""

    target: str
    classes: Sequence[str]
    features: Sequence[str]

    def role(self, key: str) -> Column:
        """Return the dataset split: 'unlabelled' without a known class, 'test' for every fifth key, else 'train'."""
        split = when(col(key) % HOLDOUT_MODULUS == 0, "test").otherwise("train")
        return when(col(self.target).isin(*self.classes), split).otherwise("unlabelled")

    def train(self, train_df: DataFrame, path: str) -> None:
        """Fit on labelled rows and overwrite the model at ``path``.

        One all-zero example is added per class, as in add-one smoothing, so the model is defined even
        when a class has no rows.
        """
        spark = train_df.sparkSession
        classes = lit(list(self.classes))
        label = (array_position(classes, col(self.target)) - 1).cast("double")
        prior_df = spark.range(0, len(self.classes), 1, 1).select(
            col("id").cast("double").alias("label")
        )
        df = train_df.select(label.alias("label"), *self.features).unionByName(
            prior_df, allowMissingColumns=True
        )
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="features")
        model = Pipeline(
            stages=[assembler, LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)]
        ).fit(df.fillna(0))
        publish(spark, path, model.write().overwrite().save)

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Add the stored model's ``predicted`` class and ``chances``, a map from class to probability."""
        classes = lit(list(self.classes))
        scored = PipelineModel.load(
            get_published_folder(df.sparkSession, path)
        ).transform(df)
        return scored.select(
            *df.columns,
            get(classes, col("prediction").cast("int")).alias("predicted"),
            map_from_arrays(classes, vector_to_array("probability")).alias("chances"),
        )
