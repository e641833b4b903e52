"""Saving and loading fitted linear models as a Parquet model table.

A model store is one Parquet table partitioned by ``model_id``: one row per
term ('Intercept' first, then the features in order) with the parameters that
produced it.  A whole sweep or grid is written by one Spark job straight from
the fit results, each model landing in its own partition; a later job -- on
any node -- loads one model by partition pruning and scores with a built-in
column expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators.elastic_net import ElasticNetModel

MODEL_COLUMNS = ["model_id", "position", "term", "coefficient", "label", "reg_param", "elastic_net_param",
                 "fit_intercept"]


def save_models(rows: DataFrame, path: str) -> None:
    """Write model rows into the store at ``path``, replacing only the models present in ``rows``."""
    (rows.select(*MODEL_COLUMNS).hint("rebalance", "model_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("model_id").parquet(path))


def save_model(spark: SparkSession, model: ElasticNetModel, path: str, model_id: str = "model") -> None:
    save_named_models(spark, {model_id: model}, path)


def save_named_models(spark: SparkSession, models: dict[str, ElasticNetModel], path: str) -> None:
    """Write fitted models, each under its name, with one job."""
    rows = [(name, i, term, value, model.label, model.reg_param, model.elastic_net_param, model.fit_intercept)
            for name, model in models.items() for i, (term, value) in enumerate(model.coefficient_rows())]
    schema = ("model_id string, position int, term string, coefficient double, label string, "
              "reg_param double, elastic_net_param double, fit_intercept boolean")
    save_models(spark.createDataFrame(rows, schema), path)


def load_model(spark: SparkSession, path: str, model_id: str = "model") -> ElasticNetModel:
    rows = (spark.read.parquet(path).where(F.col("model_id") == model_id).orderBy("position").collect())
    if not rows or rows[0]["term"] != "Intercept":
        raise ValueError(f"no model {model_id!r} at {path}")
    first = rows[0]
    return ElasticNetModel(
        features=[r["term"] for r in rows[1:]], intercept=first["coefficient"],
        coefficients=[r["coefficient"] for r in rows[1:]], reg_param=first["reg_param"],
        elastic_net_param=first["elastic_net_param"], fit_intercept=first["fit_intercept"],
        label=first["label"])


def coefficient_frame(spark: SparkSession, path: str, model_id: str = "model") -> DataFrame:
    """A saved model's terms in order: term and coefficient."""
    return (spark.read.parquet(path).where(F.col("model_id") == model_id).orderBy("position")
            .select("term", "coefficient"))
