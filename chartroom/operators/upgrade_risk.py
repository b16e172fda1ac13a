"""Predict upgrade failures with a sparse logistic regression.

Each request's text features are hashed into buckets, so no vocabulary is needed and rare charts and
subjects are not dropped. The model is a plain table of (bucket, weight), so it can be stored
like any other table and applied with a join.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    avg,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exp,
    explode,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from chartroom.formats.yaml_text import read_mapping
from chartroom.functions.cells import flat_map_rows
from chartroom.functions.json_objects import json_number
from chartroom.functions.nodes import MAX_SUMMARY_CHARS, shape, stream_subtrees
from chartroom.functions.versions import is_stable
from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.parallelism import repartition_small_input

N_BUCKETS = 1 << 18
# Extra bucket assigned to every request; its weight is the intercept.
BASELINE = -1

# The L1 penalty is divided by the square root of the training set size. It is the same for every bucket, so a rare
# feature gets a nonzero weight only when enough examples support it.
_REG_PARAM = 0.1
# Each iteration is a full pass over the examples, and the risk ranking stabilizes within about ten.
_ITERATIONS = 15

_NUMBER_THRESHOLDS = (1, 2, 4, 8, 16)
_NAME_COLUMNS = ("subject", "namespace", "repo_name", "chart_name")


def build_upgrade_examples(upgrades: DataFrame) -> DataFrame:
    """Build (op_id, requested_at, failed, features) rows. Features use only data available before the upgrade."""

    def stream_settings(text: str | None) -> Iterator[tuple]:
        """Yield the scalar settings, then one request-level row whose address is null if the values are invalid."""
        try:
            yield from (
                node[:2]
                for node in stream_subtrees(read_mapping(text), MAX_SUMMARY_CHARS)
                if node[2] is None
            )
            yield "", None
        except ValueError:
            yield None, None

    setting = shape(col("address"))
    number = json_number(col("json"))
    setting_features = array(
        concat(setting, lit("="), "json"),
        *(
            when(number >= threshold, concat(setting, lit(f">={threshold}")))
            for threshold in _NUMBER_THRESHOLDS
        ),
    )
    request_features = array(
        *(concat(lit(f"{name}="), name) for name in _NAME_COLUMNS),
        when((col("version") != "") & ~is_stable(col("version")), "unstable version"),
        when(col("address").isNull(), "invalid values"),
    )
    features = array_compact(
        when(col("json").isNull(), request_features).otherwise(setting_features)
    )
    example_columns = ["op_id", "requested_at", "failed"]
    passthrough_columns = [*example_columns, *_NAME_COLUMNS, "version"]
    requests = repartition_small_input(
        upgrades.withColumn("failed", ~col("succeeded")).select(
            *passthrough_columns, "values_yaml"
        )
    )
    return (
        flat_map_rows(
            requests,
            passthrough_columns,
            ["values_yaml"],
            stream_settings,
            "address string, json string",
        )
        .select(*example_columns, explode(features).alias("feature"))
        .groupBy(*example_columns)
        .agg(collect_set(xxhash64("feature")).alias("features"))
    )


def fit_weights(examples: DataFrame) -> DataFrame:
    """Fit (bucket, weight) rows to labelled examples. With only one class, return just the base-rate intercept."""
    n_examples, n_failed = examples.agg(count("*"), count_if("failed")).first()
    intercept = math.log((n_failed + 1) / (n_examples - n_failed + 1))
    weights = np.zeros(0)
    if 0 < n_failed < n_examples:
        vectors = HashingTF(
            numFeatures=N_BUCKETS, inputCol="features", outputCol="vector"
        ).transform(examples)
        regression = LogisticRegression(
            featuresCol="vector",
            elasticNetParam=1.0,
            regParam=_REG_PARAM / math.sqrt(n_examples),
            standardization=False,
            maxIter=_ITERATIONS,
        )
        model = regression.fit(
            vectors.withColumn("label", col("failed").cast("double"))
        )
        intercept = model.intercept
        weights = model.coefficients.toArray()
    nonzero_buckets = np.flatnonzero(weights)
    table = {
        "bucket": np.append(nonzero_buckets, BASELINE).astype(np.int32),
        "weight": np.append(weights[nonzero_buckets], intercept),
    }
    return examples.sparkSession.createDataFrame(pa.table(table))


def score(examples: DataFrame, weights: DataFrame) -> DataFrame:
    """Predict each example's failure probability as (op_id, failed, risk). Unseen features have weight 0."""
    # For integers, HashingTF and the SQL function compute the same hash.
    buckets = array_append(
        transform("features", lambda feature: pmod(F.hash(feature), N_BUCKETS)),
        BASELINE,
    )
    return (
        skew_safe_join(
            examples.select("op_id", "failed", explode(buckets).alias("bucket")),
            weights,
            ["bucket"],
            "inner",
        )
        .groupBy("op_id", "failed")
        .agg((1 / (1 + exp(-F.sum("weight")))).alias("risk"))
    )


def evaluate_model(scored: DataFrame) -> DataFrame:
    """Return one row of metrics for the labelled predictions: count, failure rate, mean risk and area under ROC."""
    labelled = scored.where(col("failed").isNotNull()).withColumn(
        "label", col("failed").cast("double")
    )
    has_both_labels = labelled.select("label").distinct().count() == 2
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
        if has_both_labels
        else None
    )
    return labelled.agg(
        count("*").alias("n_tested"),
        avg("label").alias("failure_rate"),
        avg("risk").alias("mean_risk"),
        lit(auc).cast("double").alias("area_under_roc"),
    )
