"""Repository registry operations: validation, updates, deletion and sync job reconciliation."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    map_keys,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from chartroom.functions.json_objects import is_json_object, parse_json_fields
from chartroom.functions.text import is_blank, or_empty
from chartroom.functions.urls import index_url, is_http_url
from chartroom.keys import REPO_KEY
from chartroom.operators.sync import exclude_repos
from chartroom.scaling.keyed import latest_per_key, skew_safe_join
from chartroom.scaling.ordering import with_preceding
from chartroom.scaling.scratch import materialize
from chartroom.sources.indexes import index_checksum

REPO_ACTIONS = ("create_repo", "delete_repo", "resync_repo")

# Cluster naming conventions for repository objects, their Secrets, Secret keys and sync jobs.
REPO_KIND = "AppRepository"
NAME_PREFIX = "apprepo-"
AUTH_HEADER_KEY = "authorizationHeader"
CUSTOM_CA_KEY = "ca.crt"
SYNC_JOB_INFIX = "-sync-"
NAMESPACE_LABEL = "repo-namespace"
NAME_LABEL = "repo-name"


def sync_job_name() -> Column:
    return concat(lit(NAME_PREFIX), "repo_namespace", lit(SYNC_JOB_INFIX), "repo_name")


def sync_secret_name(repo_secret_name: Column, system_namespace: str) -> Column:
    """Return the name of the sync job's Secret: the original if in ``system_namespace``, otherwise its copy there."""
    copy_name = concat("repo_namespace", lit(f"-{NAME_PREFIX}"), "repo_name")
    return when(col("repo_namespace") == system_namespace, repo_secret_name).otherwise(
        copy_name
    )


def check_credentials(
    repos: DataFrame, secrets: DataFrame, system_namespace: str
) -> DataFrame:
    """Return one row per repository ``credential`` reference, with an ``outcome`` of 'ok', 'no_secret' or 'no_key'.

    A reference points to a key of a Secret in the repository's namespace. Sync jobs run in ``system_namespace``,
    so repositories in other namespaces need a copy of the Secret there; ``sync_outcome`` is the result for the
    Secret that the job reads. Only keys are checked, so secret values cannot leak into the output.
    """
    references = array(
        *(
            struct(
                lit(credential).alias("credential"),
                col(f"{credential}_ref").alias("reference"),
            )
            for credential in ("auth_header", "custom_ca")
        )
    )
    required_credentials = (
        repos.select(*REPO_KEY, inline(references))
        .where(col("reference").isNotNull())
        .select(*REPO_KEY, "credential", "reference.*")
        .withColumnsRenamed({"name": "secret_name", "key": "secret_key"})
    )
    secret_keys = materialize(
        secrets.select(
            "namespace", "name", coalesce(map_keys("data"), array()).alias("keys")
        )
    )
    outcome = (
        when(col("keys").isNull(), "no_secret")
        .when(array_contains("keys", col("secret_key")), "ok")
        .otherwise("no_key")
    )

    def with_outcome(
        df: DataFrame, namespace: Column, name_col: str, outcome_col: str
    ) -> DataFrame:
        with_join_keys = df.withColumns({"namespace": namespace, "name": col(name_col)})
        return skew_safe_join(
            with_join_keys, secret_keys, ["namespace", "name"]
        ).select(*df.columns, outcome.alias(outcome_col))

    job_secret_name = sync_secret_name(col("secret_name"), system_namespace)
    checked = with_outcome(
        required_credentials, col("repo_namespace"), "secret_name", "outcome"
    ).withColumn("sync_secret_name", job_secret_name)
    return with_outcome(
        checked, lit(system_namespace), "sync_secret_name", "sync_outcome"
    )


def validate_repos(repos: DataFrame, fetches: DataFrame) -> DataFrame:
    """Check that each repository has a valid URL and a reachable index."""
    return _validate_against_fetches(repos.select(*REPO_KEY, "url"), fetches, REPO_KEY)


def validate_requested_repos(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Validate create requests like :func:`validate_repos`. New repositories have no fetch, so use the latest by URL."""
    requested = requests.select("request_id", *REPO_KEY, col("repo_url").alias("url"))
    return _validate_against_fetches(
        requested, fetches.withColumn("index_url", index_url("repo_url")), ["index_url"]
    )


def evaluate_repo_requests(repos: DataFrame, catalog_requests: DataFrame) -> DataFrame:
    """Return one row per create, delete or resync request, with its ``rejection`` reason (null if accepted).

    Requests do not need to be replayed sequentially. Whether or not it is accepted, the repository
    exists after a create and is absent after a delete, so each request depends only on the most
    recent preceding create or delete.
    """
    action = col("action")
    requests = catalog_requests.where(action.isin(*REPO_ACTIONS))
    exists_after_request = when(action != "resync_repo", action == "create_repo")
    with_previous_state = with_preceding(
        requests.select(
            "request_id",
            "action",
            *REPO_KEY,
            "repo_url",
            "has_auth_header",
            "has_custom_ca",
        ),
        REPO_KEY,
        col("request_id"),
        exists_after_request,
        "left_existing",
    )
    exists = coalesce("left_existing", "registered", lit(False))
    rejection = (
        when(is_blank("repo_namespace") | is_blank("repo_name"), "no_name")
        .when((action == "create_repo") & exists, "already_exists")
        .when((action != "create_repo") & ~exists, "not_found")
    )
    return (
        skew_safe_join(
            with_previous_state,
            repos.select(*REPO_KEY, lit(True).alias("registered")),
            REPO_KEY,
        )
        .withColumn("rejection", rejection)
        .drop("left_existing", "registered")
    )


def merge_repo_requests(repos: DataFrame, evaluated_requests: DataFrame) -> DataFrame:
    """Apply accepted requests to ``repos`` and add a ``created`` flag for repositories created by a request.

    New repositories store references to the Secret holding their credentials, never the credentials themselves.
    """
    accepted = evaluated_requests.where(col("rejection").isNull())
    is_resync = col("action") == "resync_repo"
    last_change = latest_per_key(accepted.where(~is_resync), REPO_KEY, "request_id")
    created = last_change.where(col("action") == "create_repo").select(
        *REPO_KEY,
        col("repo_url").alias("url"),
        _secret_reference("has_auth_header", AUTH_HEADER_KEY).alias("auth_header_ref"),
        _secret_reference("has_custom_ca", CUSTOM_CA_KEY).alias("custom_ca_ref"),
        lit(True).alias("created"),
    )
    unchanged = exclude_repos(repos, last_change).withColumn("created", lit(False))
    last_change_ids = last_change.select(*REPO_KEY, col("request_id").alias("since"))
    resync_counts = (
        skew_safe_join(accepted.where(is_resync), last_change_ids, REPO_KEY)
        .where(col("since").isNull() | (col("request_id") > col("since")))
        .groupBy(*REPO_KEY)
        .agg(count("*").alias("resyncs"))
    )
    return (
        unchanged.unionByName(created, allowMissingColumns=True)
        .join(resync_counts, REPO_KEY, "left")
        .withColumn(
            "resync_requests", zeroifnull("resync_requests") + zeroifnull("resyncs")
        )
        .drop("resyncs")
    )


def build_deletion_report(
    repos: DataFrame, charts: DataFrame, chart_files: DataFrame, doomed: DataFrame
) -> DataFrame:
    """Count the charts and files removed and remaining per repository if the repositories in ``doomed`` are deleted."""
    count_inputs = [
        table.select(
            *REPO_KEY, lit(n_charts).alias("charts"), lit(n_files).alias("files")
        )
        for table, n_charts, n_files in (
            (repos, 0, 0),
            (charts, 1, 0),
            (chart_files, 0, 1),
        )
    ]
    repo_counts = (
        reduce(DataFrame.unionByName, count_inputs)
        .groupBy(*REPO_KEY)
        .agg(F.sum("charts").alias("charts"), F.sum("files").alias("files"))
    )
    deleted = col("deleted")
    return (
        repo_counts.join(doomed.withColumn("deleted", lit(True)), REPO_KEY, "left")
        .fillna({"deleted": False})
        .select(
            *REPO_KEY,
            deleted,
            when(deleted, col("charts")).otherwise(0).alias("charts_removed"),
            when(~deleted, col("charts")).otherwise(0).alias("charts_left"),
            when(deleted, col("files")).otherwise(0).alias("files_removed"),
            when(~deleted, col("files")).otherwise(0).alias("files_left"),
        )
    )


def reconcile_sync_jobs(
    repos: DataFrame, cron_jobs: DataFrame, system_namespace: str
) -> DataFrame:
    """Determine the action for each repository's sync job: 'create', 'update', 'conflict' or 'cleanup'.

    All jobs run in ``system_namespace``. Owner references cannot cross namespaces, so jobs for
    repositories in other namespaces are matched by their labels.
    """
    expected = repos.select(sync_job_name().alias("job_name"), *REPO_KEY)
    scheduled = cron_jobs.where(col("namespace") == system_namespace).select(
        col("name").alias("job_name"), "metadata"
    )
    namespace_label, name_label = (
        col("metadata.labels")[key] for key in (NAMESPACE_LABEL, NAME_LABEL)
    )
    labels_match = (namespace_label == col("repo_namespace")) & (
        name_label == col("repo_name")
    )
    owner_matches = (col("repo_namespace") == system_namespace) & F.exists(
        "metadata.ownerReferences",
        lambda owner: owner["controller"]
        & (owner["kind"] == REPO_KIND)
        & (owner["name"] == col("repo_name")),
    )
    job_name = col("job_name")
    is_sync_job = job_name.startswith(NAME_PREFIX) & job_name.contains(SYNC_JOB_INFIX)
    action = (
        when(col("repo_name").isNull(), "cleanup")
        .when(col("metadata").isNull(), "create")
        .when(labels_match | owner_matches, "update")
        .otherwise("conflict")
    )
    return expected.join(scheduled.where(is_sync_job), "job_name", "full").select(
        job_name,
        or_empty(coalesce("repo_namespace", namespace_label)).alias("repo_namespace"),
        or_empty(coalesce("repo_name", name_label)).alias("repo_name"),
        action.alias("action"),
    )


def extract_repo_changes(watch_events: DataFrame) -> DataFrame:
    """Filter to valid repository events and select the fields that can trigger a sync."""
    event_type = col("event_type")
    is_valid = (event_type == "DELETED") | (
        (event_type != "ERROR") & is_json_object("body")
    )
    spec = parse_json_fields(
        "body", "spec struct<url string, resyncRequests decimal(38, 0)>"
    )["spec"]
    return (
        watch_events.where((col("kind") == REPO_KIND) & is_valid)
        .withColumn("spec", spec)
        .select(
            "seq",
            col("namespace").alias("repo_namespace"),
            col("name").alias("repo_name"),
            "event_type",
            "spec.url",
            zeroifnull("spec.resyncRequests").alias("resync_requests"),
        )
    )


def determine_repo_action(change: Column, previous: Column) -> Column:
    """Return 'sync', 'cleanup' or null for an :func:`extract_repo_changes` row, given the previous row, if any.

    A modification needs a sync only if it changes the URL or the resync counter.
    """

    def extract_state(event: Column) -> Column:
        fields = (
            event["event_type"] == "DELETED",
            or_empty(event["url"]),
            event["resync_requests"],
        )
        return struct(
            *(
                field.alias(name)
                for field, name in zip(fields, ["deleted", "url", "resync_requests"])
            )
        )

    needs_sync = (change["event_type"] == "ADDED") | ~extract_state(change).eqNullSafe(
        extract_state(previous)
    )
    return when(change["event_type"] == "DELETED", "cleanup").when(needs_sync, "sync")


def _validate_against_fetches(
    repos: DataFrame, fetches: DataFrame, join_keys: list[str]
) -> DataFrame:
    # Hash on the map side to avoid shuffling the index content.
    responses = fetches.select(
        *join_keys,
        "fetch_id",
        "http_status",
        index_checksum().alias("checksum"),
        coalesce(octet_length("content"), lit(0)).cast("bigint").alias("size_bytes"),
    )
    verdict = (
        when(~is_http_url("url"), "bad_url")
        .when(col("fetch_id").isNull(), "not_fetched")
        .when(col("http_status").isNull(), "no_answer")
        .when(col("http_status") != 200, "http_error")
        .otherwise("ok")
    )
    is_ok = col("verdict") == "ok"
    with_index_url = repos.withColumn(
        "index_url", when(is_http_url("url"), index_url("url"))
    )
    return (
        skew_safe_join(
            with_index_url, latest_per_key(responses, join_keys, "fetch_id"), join_keys
        )
        .withColumn("verdict", verdict)
        .select(
            *repos.drop("url").columns,
            "index_url",
            "verdict",
            "http_status",
            when(is_ok, col("checksum")).alias("checksum"),
            when(is_ok, col("size_bytes")).alias("size_bytes"),
        )
    )


def _secret_reference(flag_col: str, key: str) -> Column:
    secret_name = concat(lit(NAME_PREFIX), "repo_name")
    return when(col(flag_col), struct(secret_name.alias("name"), lit(key).alias("key")))
