"""Log analytics for test output, failures, access denials and chart usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chartroom.functions.errors import extract_access_denials, status_code
from chartroom.functions.text import or_empty
from chartroom.functions.times import utc_date
from chartroom.keys import RELEASE_KEY
from chartroom.scaling.keyed import skew_safe_join

# Request actions that count as a view of a single chart.
VIEW_ACTIONS = ("chart", "readme", "values", "schema", "icon", "find")

# 2**14 HyperLogLog registers give a 0.8% standard error. Low cardinalities use far less memory and are nearly exact.
_AUDIENCE_SKETCH_BITS = 14


def group_test_output(test_runs: DataFrame) -> DataFrame:
    """Group each test run's messages by status, preserving order, and flag the latest run of each release."""
    latest_runs = test_runs.groupBy(*RELEASE_KEY).agg(
        F.max("op_id").alias("newest_run")
    )
    return (
        skew_safe_join(
            test_runs.select("op_id", *RELEASE_KEY, "test_output"),
            latest_runs,
            RELEASE_KEY,
        )
        .withColumn("is_latest", col("op_id") == col("newest_run"))
        .select(
            "op_id",
            *RELEASE_KEY,
            "is_latest",
            posexplode("test_output").alias("place", "line")
        )
        .groupBy(
            "op_id",
            coalesce("line.status", lit("UNKNOWN")).alias("status"),
            *RELEASE_KEY,
            "is_latest"
        )
        .agg(
            sort_array(
                collect_list(struct("place", or_empty("line.message").alias("text")))
            ).alias("lines")
        )
        .select(
            "op_id",
            "status",
            *RELEASE_KEY,
            col("lines.text").alias("messages"),
            "is_latest"
        )
    )


def classify_failures(release_ops: DataFrame, default_code: int = 500) -> DataFrame:
    """Return deduplicated failed operations with each error's status ``code``. Supports streaming input."""
    code = status_code(col("error"), default_code)
    failures = release_ops.where(~col("succeeded"))
    return failures.select(
        "op_id", "action", code.alias("code"), "requested_at"
    ).distinct()


def count_failures(release_ops: DataFrame) -> DataFrame:
    """Count failed operations by UTC day, action and status code. Supports streaming input."""
    return (
        classify_failures(release_ops)
        .groupBy(utc_date("requested_at").alias("day"), "action", "code")
        .agg(
            count("*").alias("n_failures"),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
    )


def extract_denials(release_ops: DataFrame) -> DataFrame:
    """Extract denied permissions from each operation's error message, merging verbs per resource."""
    denials = (
        release_ops.where(col("error").contains(" cannot "))
        .select(
            "op_id",
            posexplode(extract_access_denials(col("error"))).alias("place", "denial"),
        )
        .groupBy("op_id", "denial.namespace", "denial.api_group", "denial.resource")
        .agg(sort_array(collect_set(struct("place", "denial.verb"))).alias("mentions"))
    )
    return denials.withColumns(
        {
            "cluster_wide": col("namespace") == "",
            "verbs": array_distinct("mentions.verb"),
        }
    ).drop("mentions")


def aggregate_chart_usage(catalog_requests: DataFrame) -> DataFrame:
    """Compute the exact request count and approximate distinct user count per chart name."""
    views = (
        catalog_requests.where(
            col("action").isin(*VIEW_ACTIONS) & col("chart_name").isNotNull()
        )
        .select("request_id", "chart_name", "subject")
        .distinct()
    )
    # Hash the subject because the HLL sketch ignores empty strings.
    subject_hash = when(col("subject").isNotNull(), xxhash64("subject"))
    return views.groupBy("chart_name").agg(
        count("*").alias("n_requests"),
        hll_sketch_estimate(hll_sketch_agg(subject_hash, _AUDIENCE_SKETCH_BITS)).alias(
            "approx_subjects"
        ),
    )
