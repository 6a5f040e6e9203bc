"""Class probabilities that mean what they say: of documents given 0.8, eight in ten belong to the class."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventml.operators.classify import TrainedModel
from eventml.session import path_exists


def calibrated(scored: DataFrame, model: TrainedModel, cls: str, digits: int = 3) -> DataFrame:
    """Adds ``calibrated``, the probability of ``cls`` corrected by a rising step function.

    The function is fitted once, on the validation rows among ``scored`` that the model assigns to the class, and saved
    beside the model; later calls load it. Probabilities are rounded to ``digits`` first, so that what is fitted stays
    small however many rows there are. Test documents take no part.
    """
    path = f"{model.path}/calibration_{model.classes.index(cls)}"
    scored = scored.withColumn("_p", F.col("probs")[model.classes.index(cls)])
    if not path_exists(scored.sparkSession, f"{path}/metadata/_SUCCESS"):
        rows = scored.where(F.col("is_validation") & (F.col("prediction") == cls)).groupBy(F.round("_p", digits).alias("_p")).agg(
            F.avg((F.col("y") == cls).cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("n"))
        IsotonicRegression(featuresCol="_p", labelCol="share", weightCol="n", predictionCol="calibrated").fit(rows).write(
            ).overwrite().save(path)
    return IsotonicRegressionModel.load(path).transform(scored).drop("_p")
