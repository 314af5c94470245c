"""Distance model for the step trainer: predict the device's distance reading
from the phone's motion at the same instant, trained on the curated
same-person alignment with Spark ML (distributed fitting and scoring)."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.plans import lake
from riverbed.sources.tables import read_table
from riverbed.session import work_dir

log = logging.getLogger(__name__)

FEATURES = ["x", "y", "z", "magnitude"]


def with_features(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.col(c).cast("double").alias(f"f_{c}") for c in ("x", "y", "z")],
                     lake.magnitude().alias("f_magnitude"))


def training_examples(ml_same_user: DataFrame) -> DataFrame:
    return with_features(ml_same_user.where(F.col("distancefromobject").isNotNull())).withColumn(
        "label", F.col("distancefromobject").cast("double"))


def is_test_row(col: str = "sensorreadingtime"):
    """Hold-out rule: readings whose time ends in 0 ms (mod 10) are test rows."""
    return F.pmod(F.col(col), F.lit(10)) == 0


def distance_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=[f"f_{c}" for c in FEATURES], outputCol="features")
    return Pipeline(stages=[assembler, LinearRegression(featuresCol="features", labelCol="label",
                                                        predictionCol="prediction")])


def train_distance_model(examples: DataFrame, model_path: str) -> tuple[PipelineModel, DataFrame, dict]:
    """Fit on the training rows, save the model, and return the test-row
    predictions with their mean absolute error next to the error of always
    predicting the training mean."""
    train = examples.where(~is_test_row())
    test = examples.where(is_test_row())
    model = distance_pipeline().fit(train)
    model.write().save(model_path)
    mean = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test)
    errs = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"),
                      F.avg(F.abs(F.lit(mean) - F.col("label"))).alias("baseline")).first()
    metrics = {"test_mae": errs.mae, "baseline_mae": errs.baseline, "train_mean": mean}
    spark = examples.sparkSession
    spark.createDataFrame([(errs.mae, errs.baseline, mean)],
                          "test_mae double, baseline_mae double, train_mean double") \
        .coalesce(1).write.json(f"{model_path}_metrics")
    log.info("distance model: test MAE %.3f, baseline MAE %.3f", errs.mae or 0.0, errs.baseline or 0.0)
    out = scored.select("serialnumber", "sensorreadingtime",
                        F.col("distancefromobject").alias("label"),
                        F.col("prediction").cast("double").alias("prediction"))
    return model, out, metrics


def score_readings(model: PipelineModel, readings: DataFrame) -> DataFrame:
    scored = model.transform(with_features(readings))
    return scored.select("user", "timestamp", "x", "y", "z",
                         F.col("prediction").alias("predicted_distance"))


def _same_user_examples(spark: SparkSession, root: str) -> DataFrame:
    """Training examples, stored once: fitting and scoring read them several times."""
    path = f"{work_dir(spark, 'distance_examples')}/examples"
    training_examples(lake.machine_learning_curated_same_user_job(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def step_distance_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Distance model trained on same-person pairs; hold-out predictions."""
    _, preds, _ = train_distance_model(_same_user_examples(spark, root),
                                       f"{work_dir(spark, 'distance_model')}/model")
    return preds


def step_distance_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the model, load it back as a scoring job would, and
    score every trusted phone reading."""
    path = f"{work_dir(spark, 'distance_model')}/model"
    train_distance_model(_same_user_examples(spark, root), path)
    model = PipelineModel.load(path)
    c = read_table(spark, root, "customer_landing")
    a = read_table(spark, root, "accelerometer_landing")
    return score_readings(model, lake.accelerometer_trusted(a, lake.customer_trusted(c)))
