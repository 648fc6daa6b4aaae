"""Saving and loading what a training run produces.

A model folder holds Parquet tables ``centroids`` (one row per cluster and
variant, with the variant KEY so scoring aligns features by join, not by
position), ``mapping`` (cluster renumbering), ``variant_lists``,
``predictions`` and a one-row ``params`` table with k, iterations, seed and
the no-call rule.  Everything is written by Spark, so the folder can live
on any shared file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from popstrat.plans.training import TrainedModel
from popstrat.schemas import CENTROIDS, PREDICTIONS


def save_variant_lists(lists: DataFrame, model_dir: str) -> DataFrame:
    lists.write.mode("errorifexists").parquet(f"{model_dir}/variant_lists")
    return load_variant_lists(lists.sparkSession, model_dir)


def load_variant_lists(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.parquet(f"{model_dir}/variant_lists")


def save_predictions(predictions: DataFrame, model_dir: str) -> DataFrame:
    predictions.write.mode("errorifexists").parquet(f"{model_dir}/predictions")
    return load_predictions(predictions.sparkSession, model_dir)


def load_predictions(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.schema(PREDICTIONS).parquet(f"{model_dir}/predictions")


def save_model(model: TrainedModel, model_dir: str) -> DataFrame:
    """Persist centroids, renumbering and parameters together; return centroids read back."""
    spark = model.centroids.sparkSession
    model.centroids.write.mode("errorifexists").parquet(f"{model_dir}/centroids")
    model.mapping.write.mode("errorifexists").parquet(f"{model_dir}/mapping")
    spark.createDataFrame([Row(**{k: (None if v is None else str(v)) for k, v in model.params.items()})]).write.mode(
        "errorifexists"
    ).json(f"{model_dir}/params")
    return load_centroids(spark, model_dir)


def load_centroids(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.schema(CENTROIDS).parquet(f"{model_dir}/centroids")


def load_params(spark: SparkSession, model_dir: str) -> dict:
    """The saved parameters (one small row) as a dict of strings."""
    row = spark.read.json(f"{model_dir}/params").first()
    return row.asDict() if row is not None else {}


def save_training(model: TrainedModel, model_dir: str) -> None:
    """Write every artifact of a training run under ``model_dir``."""
    save_variant_lists(model.variant_lists, model_dir)
    save_model(model, model_dir)
    save_predictions(model.predictions, model_dir)
