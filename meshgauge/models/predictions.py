"""Models that train on the runs before a split day and score the runs on or after it."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshgauge.functions import profile, radios, times
from meshgauge.functions.values import named, record
from meshgauge.kpis.outcomes import run_outcomes
from meshgauge.models.features import (
    EFFECTS,
    proposal_effects,
    request_features,
    with_feature_vector,
)
from meshgauge.session import materialize


def rollout_failure_model(
    staged: DataFrame, outcomes: DataFrame, split_day: date
) -> DataFrame:
    """Predict the rollout failure probability of each proposal on or after ``split_day``.

    A logistic regression is trained on the home's size and equipment and on how much the
    proposal changes. ``failed`` is the observed label; for the scored runs it does not affect
    ``failure_probability``. Unless the training data contains both classes, every run gets the
    Laplace-smoothed failure rate.
    """
    request_cols = request_features()
    inputs = F.when(
        radios.has_proposal(), record(effects=proposal_effects(), **request_cols)
    )
    effect_cols = {f"log_{name}": F.log1p(f"effects.{name}") for name in EFFECTS}
    effect_cols |= {f"any_{name}": F.signum(f"effects.{name}") for name in EFFECTS}
    runs = (
        _deduplicate_runs(staged, inputs)
        .join(run_outcomes(outcomes), "optimizationid")
        .withColumns({"failed": (~F.col("applied")).cast("int"), **effect_cols})
    )
    runs = with_feature_vector(materialize(runs), [*request_cols, *effect_cols])
    train_df, test_df = _split(runs, split_day)

    n_examples, n_failures = train_df.agg(
        F.count("*"), F.count_if(F.col("failed") == 1)
    ).first()
    if 0 < n_failures < n_examples:
        classifier = LogisticRegression(
            labelCol="failed", regParam=0.02, maxIter=25, tol=1e-4
        )
        test_df = classifier.fit(train_df).transform(test_df)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((n_failures + 1) / (n_examples + 2))
    return test_df.select(
        "optimizationid", "failed", probability.alias("failure_probability")
    )


def runtime_model(staged: DataFrame, split_day: date) -> DataFrame:
    """Predict end-to-end runtime from request features alone for runs on or after ``split_day``.

    Solver time grows as a power of the network size, so the model is a log-log ridge
    regression, solved in one pass. Predictions are clipped to the range of the training labels.
    Without training runs it predicts one second.
    """
    request_cols = request_features()
    timed_runs = staged.filter(profile.e2e_runtime() > 0)
    runs = _deduplicate_runs(
        timed_runs, record(**request_cols), runtime=profile.e2e_runtime()
    )
    runs = with_feature_vector(materialize(runs), request_cols).withColumn(
        "label", F.log("runtime")
    )
    train_df, test_df = _split(runs, split_day)

    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label != max_label:
        test_df = (
            LinearRegression(solver="normal", regParam=0.005)
            .fit(train_df)
            .transform(test_df)
        )
        log_seconds = F.least(
            F.greatest("prediction", F.lit(min_label)), F.lit(max_label)
        )
    else:
        log_seconds = F.lit(min_label or 0.0)
    return test_df.select(
        "optimizationid", "runtime", F.exp(log_seconds).alias("predicted_runtime")
    )


def _deduplicate_runs(
    staged: DataFrame, inputs: Column, **max_cols: Column
) -> DataFrame:
    """Return one row per run with ``first_day`` and the maxima of ``inputs`` and ``max_cols``.

    The ``inputs`` struct is flattened into columns. Runs with only null inputs are dropped.
    """
    run_inputs = staged.filter(F.col("id").isNotNull()).select(
        *named(
            optimizationid=F.col("id"),
            day=times.source_day(),
            inputs=inputs,
            **max_cols,
        )
    )
    return (
        run_inputs.groupBy("optimizationid")
        .agg(
            F.min("day").alias("first_day"),
            *(F.max(name).alias(name) for name in ("inputs", *max_cols)),
        )
        .filter(F.col("inputs").isNotNull())
        .select("optimizationid", "first_day", "inputs.*", *max_cols)
    )


def _split(runs: DataFrame, split_day: date) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("first_day") < times.date_literal(split_day)
    return runs.filter(is_train), runs.filter(~is_train)
