"""Jobs that process releases, their history and their operation log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartroom.keys import RELEASE_KEY
from chartroom.operators import activity, history, releases, replay
from chartroom.sources.cluster_lists import cluster_objects
from chartroom.sources.logs import finished_ops, pending_ops
from chartroom.sources.schemas import column_names
from chartroom.sources.tables import read_table, read_tables
from chartroom.sources.workspace import Workspace

# Used when no queries are given. Includes one example of each supported status query form.
DEFAULT_STATUS_QUERIES = (
    "",
    "all",
    "deleted,none,Deployed",
    "pending,deleting",
    "superseded",
)


def list_releases(
    spark: SparkSession,
    input_dir: str,
    *,
    status_queries: Sequence[str] = DEFAULT_STATUS_QUERIES,
    namespace: str = "",
    limit: int | None = None,
) -> DataFrame:
    """List the releases matching each status query, with their latest matching revision."""
    return releases.list_releases(
        read_table(spark, input_dir, "releases"), status_queries, namespace, limit
    )


def get_releases(
    spark: SparkSession, input_dir: str, *, with_notes: bool = False
) -> DataFrame:
    """Resolve each pending release lookup to the latest or requested revision, optionally including its notes."""
    stored, release_ops = read_tables(spark, input_dir, "releases", "release_ops")
    return releases.get_releases(stored, pending_ops(release_ops, "get"), with_notes)


def check_release_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check pending requests against the stored releases for conflicts and missing targets."""
    stored, release_ops = read_tables(spark, input_dir, "releases", "release_ops")
    requests = pending_ops(
        release_ops, "install", "upgrade", "rollback", "delete", "test"
    )
    checked = releases.check_release_requests(
        stored, requests.select("op_id", "action", *RELEASE_KEY, "target_revision")
    )
    return checked.select("op_id", "action", "outcome", "current_revision")


def rollback_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the revisions each release can be rolled back to, and its default rollback target."""
    return releases.list_rollback_targets(read_table(spark, input_dir, "releases"))


def normalize_releases(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert exported release records from the newer storage format to the common schema.

    Writes ``normalized_releases`` (with the same schema as ``releases``) and ``unconvertible_records``.
    """
    key_columns = ["namespace", "record_name", "release_name", "revision"]
    with Workspace(spark, input_dir, output_dir) as workspace:
        records = cluster_objects(
            workspace.read_input("cluster_lists"), "ReleaseRecord"
        )
        converted = workspace.write_split(
            releases.normalize_releases(records),
            "normalized_releases",
            "unconvertible_records",
            col("error"),
            columns=column_names("releases"),
            aside_columns=key_columns,
        )
    text_columns = [
        "chart_name",
        "chart_version",
        "app_version",
        "notes",
        "manifest",
        "chart_values",
        "config",
    ]
    return converted.select(
        *key_columns, "error", "status", "deleted_at", *text_columns
    )


def apply_release_ops(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge completed installs, upgrades, rollbacks and deletes into each release's history.

    Writes ``release_history`` and ``misfit_ops``. The job always replays from the input releases, so
    reruns are idempotent and late-arriving operations are applied in the correct order.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        stored = workspace.read_input("releases")
        release_ops = workspace.read_input("release_ops")
        effects = replay.replay_operations(stored, release_ops)
        workspace.write(
            release_history=history.merge_history(stored, release_ops, effects),
            misfit_ops=history.find_inapplicable_operations(effects),
        )
    return workspace.read("release_history").drop(
        "target_revision", "origin_revision", "hops"
    )


def rollback_origins(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each rollback to the original revision it restored, following chained rollbacks."""
    stored, release_ops = read_tables(spark, input_dir, "releases", "release_ops")
    effects = replay.replay_operations(stored, release_ops)
    return history.rollback_origins(history.merge_history(stored, release_ops, effects))


def release_test_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the recorded output of each release test by test status."""
    return activity.group_test_output(
        finished_ops(read_table(spark, input_dir, "release_ops"), "test")
    )


def classify_errors(
    spark: SparkSession, input_dir: str, *, default_code: int = 500
) -> DataFrame:
    """Map the error message of every failed operation to an HTTP status code."""
    release_ops = read_table(spark, input_dir, "release_ops")
    return activity.classify_failures(release_ops, default_code).drop("requested_at")


def extract_denials(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract denied permissions from operation error messages."""
    return activity.extract_denials(read_table(spark, input_dir, "release_ops"))
