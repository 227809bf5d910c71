"""Training the downstream step-detection model on the curated training table.

The model learns the device's distance reading from the phone's three
acceleration axes (Spark MLlib, distributed training). Rows are split into
training and held-out sets by a hash of the reading, so the split is the same
on every run and independent of partitioning; the result reports held-out
error next to a constant-mean baseline, so a reader sees whether the model
learned anything.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.tables import checkpointed

FEATURES = ["x", "y", "z"]
LABEL = "distanceFromObject"


def holdout_flag(df: DataFrame, percent: int = 20) -> DataFrame:
    """Adds ``held_out``: true for about ``percent``% of rows, chosen by a hash
    of the reading's own values."""
    h = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(100))
    return df.withColumn("held_out", h < percent)


def train_step_detector(training: DataFrame, max_iter: int = 20) -> tuple[PipelineModel, DataFrame]:
    """Fit the model on the training split; returns it and a one-row report of
    held-out RMSE, MAE and R^2 beside the mean-only baseline RMSE. Rows without a distance
    or with an axis that is null or not a number can't be learnt from; the report counts
    them in ``left_out_rows``."""
    usable = F.col("label").isNotNull()
    for axis in FEATURES:
        usable &= F.col(axis).isNotNull() & ~F.isnan(axis)
    # Materialised once: fitting and evaluation read the data several times.
    every = checkpointed(
        holdout_flag(training.select(*FEATURES, F.col(LABEL).cast("double").alias("label"))).withColumn("usable", usable)
    )
    data, left_out = every.where("usable"), every.where("NOT usable").count()
    train = data.where(~F.col("held_out"))
    test = data.where(F.col("held_out"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", maxIter=max_iter),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    ev = RegressionEvaluator(labelCol="label", predictionCol="prediction")
    mean, train_rows = train.agg(F.avg("label"), F.count(F.lit(1))).first()
    baseline, test_rows = test.agg(
        F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2)), F.count(F.lit(1))
    ).first()
    spark = training.sparkSession
    report = spark.createDataFrame(
        [
            (
                "linear_regression",
                train_rows,
                test_rows,
                left_out,
                float(ev.setMetricName("rmse").evaluate(scored)),
                float(ev.setMetricName("mae").evaluate(scored)),
                float(ev.setMetricName("r2").evaluate(scored)),
                float(baseline) if baseline is not None else None,
            )
        ],
        "model STRING, train_rows BIGINT, test_rows BIGINT, left_out_rows BIGINT, rmse DOUBLE, mae DOUBLE, r2 DOUBLE, "
        "baseline_rmse DOUBLE",
    )
    return model, report
