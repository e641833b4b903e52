"""What the position model rests on: how sure its numbers are, what each input explains, and what a linear model misses."""

from __future__ import annotations

import json

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import importance
from pitlane.operators.cleaning import FEATURES, LABEL
from pitlane.operators.resampling import resampled_fits
from pitlane.operators.scoring import regression_metrics
from pitlane.operators.splits import with_holdout_role
from pitlane.plans.artifact_jobs import record_runs
from pitlane.plans.common import BASELINE, in_test, in_train, load_split_rows
from pitlane.plans.model_jobs import ENRICHED_FEATURES, baseline_fit, enriched_rows
from pitlane.sources.storage import fresh_dir


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of the finishing position each input explains, lap pace, pit stops and age included."""
    return importance.feature_importance(in_train(enriched_rows(spark, base_dir)), ENRICHED_FEATURES, LABEL)


def coefficient_intervals(spark: SparkSession, base_dir: str, resamples: int = 2000, seed: int = 12345) -> DataFrame:
    """The baseline's coefficients and test RMSE with their 95% intervals over redrawn races.

    ``share_zero`` tells how often the penalty removed a feature.
    """
    fits = resampled_fits(load_split_rows(spark, base_dir), FEATURES, LABEL, "raceId", BASELINE, resamples, seed)

    def terms(rmse) -> F.Column:
        values = [F.col("intercept"), *[F.col("coefficients")[k] for k in range(len(FEATURES))], rmse]
        return F.inline(F.array(*[F.struct(F.lit(t).alias("term"), v.alias("value")) for t, v in zip(["Intercept", *FEATURES, "rmse"], values)]))

    ends = F.percentile("value", F.array(F.lit(0.025), F.lit(0.975)))
    spread = fits.select(terms(F.col("rmse"))).groupBy("term").agg(ends[0].alias("lower"), ends[1].alias("upper"), F.avg((F.col("value") == 0).cast("int")).alias("zero"))
    whole = baseline_fit(spark, base_dir).select(terms(F.sqrt("eval_mse"))).withColumnRenamed("value", "estimate")
    return whole.join(spread, "term", "left").select("term", "estimate", "lower", "upper", F.when(F.col("term") != "rmse", F.col("zero")).alias("share_zero"))


#: Forests tried: deeper trees catch finer interactions, larger leaves resist noise.
FOREST_SETTINGS = [{"maxDepth": 6, "minInstancesPerNode": 10}, {"maxDepth": 8, "minInstancesPerNode": 5}, {"maxDepth": 10, "minInstancesPerNode": 10}]


def nonlinear_position_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test rows predicted by a forest of regression trees, which can express thresholds and interactions.

    Each setting is fitted on most of the train rows, scored on the rest and recorded as a run; the best is refitted on all
    train rows and saved.  Without train rows, predictions are NULL.
    """
    out_dir = out_dir or fresh_dir(spark, "nonlinear-model")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_holdout_role(load_split_rows(spark, base_dir)))
    rows = rows.select("resultId", LABEL, "split", "role", "features").checkpoint()
    train, test = in_train(rows), in_test(rows).select("resultId", LABEL, "features")
    if train.isEmpty():
        return test.select("resultId", LABEL, F.lit(None).cast("double").alias("prediction"))

    def forest(settings: dict[str, int], on: DataFrame):
        return RandomForestRegressor(labelCol=LABEL, numTrees=40, featureSubsetStrategy="all", maxBins=64, seed=12345, **settings).fit(on)

    fitting, validation = train.where("role = 'fit'"), train.where("role = 'validation'")
    best, least = FOREST_SETTINGS[0], float("inf")
    if not fitting.isEmpty() and not validation.isEmpty():
        runs = []
        for settings in FOREST_SETTINGS:
            score = regression_metrics(forest(settings, fitting).transform(validation)).first()
            runs.append(("nonlinear-position", f"forest depth={settings['maxDepth']}", json.dumps(settings), *(score[c] for c in ("n_test", "rmse", "mse", "mae", "r2"))))
            if score["rmse"] < least:
                best, least = settings, score["rmse"]
        none = {c: F.lit(None).cast(kind) for c, kind in (("reg_param", "double"), ("elastic_net_param", "double"), ("fit_intercept", "boolean"), ("model_path", "string"))}
        record_runs(spark.createDataFrame(runs, "experiment string, run_name string, settings string, n_test bigint, rmse double, mse double, mae double, r2 double")
                    .withColumns(none), out_dir)
    model = forest(best, train)
    model.write().overwrite().save(f"{out_dir}/forest")
    return model.transform(test).select("resultId", LABEL, "prediction")
