"""Elastic-net fitting on Spark: one scan for moments, solves spread over executors.

``fit_tasks`` is the engine behind every fit, sweep, grid search and
cross-validation in the package:

1. rows are reduced to moments per (group, part) -- one partial aggregation;
2. each group's parts are bundled into one row (bounded by the part count);
3. the bundle row is exploded into one task per candidate (and per held-out
   fold), each naming which parts it fits on and which it scores;
4. tasks are spread round-robin over partitions and solved in ``mapInPandas``
   with the exact solver, which also scores the held-out parts from their
   moments.

So 88 or 500 candidate fits cost one pass over the data instead of one each,
and only a few numbers per candidate ever move.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.operators.moments import bundle_parts, merge_parts, part_moments
from pitlane.operators.solver import residual_mse, solve_elastic_net


@dataclass(frozen=True)
class Candidate:
    """One parameter setting of the model family."""

    reg_param: float
    elastic_net_param: float
    fit_intercept: bool = True
    standardize: bool = False


def grid(reg_params, fit_intercepts, mixings, order=("reg_param", "fit_intercept", "elastic_net_param")):
    """Cartesian product of value lists in grid order: the last named parameter varies fastest."""
    values = {"reg_param": reg_params, "fit_intercept": fit_intercepts, "elastic_net_param": mixings}
    out = [{}]
    for name in order:
        out = [{**d, name: v} for d in out for v in values[name]]
    return [Candidate(float(d["reg_param"]), float(d["elastic_net_param"]), bool(d["fit_intercept"]))
            for d in out]


def mixing_values(steps: int = 10) -> list[float]:
    """0, 1/steps, ..., 1 as exact decimal values (0.1 is 0.1, not 0.30000000000000004 for 3 steps)."""
    return [round(i / steps, 10) for i in range(steps + 1)]


def _in_fit(p: Column) -> Column:
    return F.col("split.fit_all") | F.array_contains(F.col("split.fit"), p["part"])


TASK_RESULT_FIELDS = [
    T.StructField("candidate", T.IntegerType()),
    T.StructField("reg_param", T.DoubleType()),
    T.StructField("elastic_net_param", T.DoubleType()),
    T.StructField("fit_intercept", T.BooleanType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("n_fit", T.LongType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("sweeps", T.IntegerType()),
    T.StructField("n_eval", T.LongType()),
    T.StructField("eval_mse", T.DoubleType()),
]


def _solve_partition(batches: Iterator[pd.DataFrame], group_cols: list[str], max_iter: int,
                     tol: float) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            r = row._asdict()
            cand = r["cand"]
            n_fit, mean, cov = merge_parts(r["fit_parts"])
            rec = {c: r[c] for c in group_cols}
            rec.update(candidate=int(cand["candidate"]), reg_param=float(cand["reg_param"]),
                       elastic_net_param=float(cand["elastic_net_param"]),
                       fit_intercept=bool(cand["fit_intercept"]), fold=r.get("fold"), n_fit=n_fit,
                       intercept=None, coefficients=None, sweeps=None, n_eval=None, eval_mse=None)
            n_eval, emean, ecov = merge_parts(r["eval_parts"])
            rec["n_eval"] = n_eval
            if n_fit > 0:
                b0, beta, sweeps = solve_elastic_net(
                    mean, cov, cand["reg_param"], cand["elastic_net_param"], bool(cand["fit_intercept"]),
                    bool(cand["standardize"]), max_iter=max_iter, tol=tol)
                rec.update(intercept=b0, coefficients=[float(b) + 0.0 for b in beta], sweeps=sweeps)
                if n_eval > 0:
                    rec["eval_mse"] = residual_mse(emean, ecov, b0, beta)
            out.append(rec)
        frame = pd.DataFrame(out, columns=[*group_cols, *[f.name for f in TASK_RESULT_FIELDS]])
        if "fold" in frame:
            frame["fold"] = frame["fold"].astype("Int32")
        yield frame


def moment_bundle(rows: DataFrame, features: list[str], label: str, part: Column | str,
                  group_cols: list[str] = ()) -> DataFrame:
    """One row per group holding the moments of every part: the only pass over the data a search needs."""
    return bundle_parts(part_moments(rows, [*features, label], part, list(group_cols)), list(group_cols))


def solve_tasks(bundle: DataFrame, candidates: list[Candidate], fit_parts: list[str] | None = None,
                eval_parts: list[str] | None = None, n_folds: int | None = None,
                schedule: list[tuple[int, list[str], list[str]]] | None = None, group_cols: list[str] = (),
                max_iter: int = 100000, tol: float = 1e-13) -> DataFrame:
    """Solve every candidate (per group, per scheduled split) from a moment bundle; no pass over the rows.

    By default each candidate fits on the parts in ``fit_parts`` (all parts when
    None) and is scored on ``eval_parts``.  With ``n_folds`` (parts named by fold
    number) each (candidate, fold) fits on the other folds and is scored on the
    held-out one.  A ``schedule`` of (split id, fit parts, eval parts) gives any
    other set of splits, such as growing training sets or a refit on all train
    parts scored on the test part.  The split id is returned as ``fold``.
    """
    group_cols = list(group_cols)
    spark = bundle.sparkSession
    cands = F.array(*[F.struct(F.lit(i).alias("candidate"), F.lit(c.reg_param).alias("reg_param"),
                               F.lit(c.elastic_net_param).alias("elastic_net_param"),
                               F.lit(c.fit_intercept).alias("fit_intercept"),
                               F.lit(c.standardize).alias("standardize"))
                      for i, c in enumerate(candidates)])
    if n_folds:
        schedule = [(k, [str(j) for j in range(n_folds) if j != k], [str(k)]) for k in range(n_folds)]
    splits = schedule or [(None, fit_parts, eval_parts or [])]

    def names(values):
        return F.array(*[F.lit(str(v)) for v in values]) if values else F.array().cast("array<string>")

    plan = F.array(*[F.struct(F.lit(sid).cast("int").alias("fold"), F.lit(fit is None).alias("fit_all"),
                              names(fit or []).alias("fit"), names(ev).alias("eval"))
                     for sid, fit, ev in splits])
    tasks = bundle.select(*group_cols, "parts", F.explode(cands).alias("cand"))
    tasks = tasks.select(*group_cols, "parts", "cand", F.explode(plan).alias("split"))
    tasks = tasks.select(*group_cols, "cand", F.col("split.fold").alias("fold"),
                         F.filter("parts", _in_fit).alias("fit_parts"),
                         F.filter("parts", lambda p: F.array_contains(F.col("split.eval"), p["part"]))
                         .alias("eval_parts"))
    # Solves are independent: spread them round-robin.  Without groups the task count is
    # known here; with groups it grows with the number of groups, so use the full parallelism.
    parallelism = spark.sparkContext.defaultParallelism
    n_tasks = len(candidates) * len(splits)
    target = parallelism if group_cols else max(1, min(n_tasks, parallelism))
    if target > 1:
        # A single ungrouped task needs no shuffle: its bundle row is already in one partition.
        tasks = tasks.repartition(target)
    key_fields = [f for f in bundle.schema.fields if f.name in group_cols]
    schema = T.StructType([*key_fields, *TASK_RESULT_FIELDS])
    fn = functools.partial(_solve_partition, group_cols=group_cols, max_iter=max_iter, tol=tol)
    return tasks.mapInPandas(fn, schema)


def fit_tasks(rows: DataFrame, features: list[str], label: str, candidates: list[Candidate],
              part: Column | str, fit_parts: list[str] | None = None, eval_parts: list[str] | None = None,
              n_folds: int | None = None, schedule: list[tuple[int, list[str], list[str]]] | None = None,
              group_cols: list[str] = (), max_iter: int = 100000, tol: float = 1e-13) -> DataFrame:
    """Fit every candidate (per group, per scheduled split) from one moment aggregation of ``rows``.

    ``part`` labels each row's part; see ``solve_tasks`` for how splits are chosen.
    """
    bundle = moment_bundle(rows, features, label, part, group_cols)
    return solve_tasks(bundle, candidates, fit_parts, eval_parts, n_folds, schedule, group_cols, max_iter, tol)


def model_from_fit(row, features: list[str], label: str = "positionOrder") -> "ElasticNetModel":
    """An ElasticNetModel from one row of solve results; one fitted on no rows has no coefficients and predicts NULL."""
    return ElasticNetModel(list(features), row["intercept"], row["coefficients"] or [None] * len(features), row["reg_param"],
                           row["elastic_net_param"], row["fit_intercept"], label,
                           {"n_fit": row["n_fit"], "sweeps": row["sweeps"], "n_eval": row["n_eval"],
                            "eval_mse": row["eval_mse"]})


@dataclass
class ElasticNetModel:
    """A fitted linear model: named coefficients, intercept and the parameters that made it."""

    features: list[str]
    intercept: float | None
    coefficients: list[float | None]
    reg_param: float | None
    elastic_net_param: float | None
    fit_intercept: bool | None
    label: str = "positionOrder"
    extra: dict = field(default_factory=dict)

    def prediction(self) -> Column:
        """``intercept + x . coefficients`` as a built-in column expression (stays in codegen)."""
        if self.intercept is None:
            return F.lit(None).cast("double")
        expr = F.lit(float(self.intercept))
        for name, b in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(b)) * F.col(name).cast("double")
        return expr

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        return df.withColumn(output, self.prediction())

    def coefficient_rows(self) -> list[tuple[str, float]]:
        """('Intercept', b0) first, then each feature with its coefficient."""
        return list(zip(["Intercept", *self.features], [self.intercept, *self.coefficients]))


def fit_model(rows: DataFrame, features: list[str], label: str, candidate: Candidate,
              max_iter: int = 100000, tol: float = 1e-13) -> ElasticNetModel:
    """Fit one candidate on all ``rows`` and bring back its p + 1 numbers."""
    fits = fit_tasks(rows, features, label, [candidate], F.lit("all"), max_iter=max_iter, tol=tol)
    return model_from_fit(fits.first(), features, label)


def coefficient_table(fits: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    """Long form of fitted models: ``keys`` + term + coefficient, 'Intercept' first."""
    terms = F.array(*[F.lit(t) for t in ["Intercept", *features]])
    values = F.concat(F.array(F.col("intercept")), F.col("coefficients"))
    zipped = F.arrays_zip(terms.alias("term"), values.alias("coefficient"))
    return fits.select(*keys, F.inline(zipped))


def zero_features(fits: DataFrame, features: list[str], threshold: float = 1e-9) -> Column:
    """Names of coefficients below ``threshold`` in magnitude, in feature order."""
    names = F.array(*[F.lit(f) for f in features])
    pairs = F.arrays_zip(names.alias("name"), F.col("coefficients").alias("value"))
    return F.transform(F.filter(pairs, lambda p: F.abs(p["value"]) < threshold), lambda p: p["name"])


def rank_candidates(results: DataFrame, metric: str, keys: list[str] = (), digits: int = 10) -> DataFrame:
    """Mark the best candidate per group: lowest metric (compared at ``digits`` places), then grid order.

    One aggregation finds each group's winner as the minimum of (rounded metric,
    grid position); an equi-join on (group, position) marks it.  Candidates
    without a metric never win.  The results are checkpointed first (into the
    session's checkpoint folder), since the ranking reads them twice.
    """
    keys = list(keys)
    # The results are read twice below; keep them once (a few rows per candidate) so the
    # solves behind them run once.
    results = results.checkpoint()
    winner = F.min(F.struct(F.round(F.col(metric), digits).alias("m"), F.col("candidate").alias("c")))
    best = (results.where(F.col(metric).isNotNull()).groupBy(*keys).agg(winner["c"].alias("candidate"))
            .withColumn("chosen", F.lit(True)))
    marked = results.join(best, [*keys, "candidate"], "left")
    return marked.withColumn("chosen", F.coalesce(F.col("chosen"), F.lit(False)))
