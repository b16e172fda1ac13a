"""Run all preflight checks for an install or upgrade without applying any changes."""

from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from chartroom.keys import (
    CHART_KEY,
    CHART_VERSION_KEY,
    RELEASE_KEY,
    REPO_KEY,
    REVISION_KEY,
)
from chartroom.operators.access import forbidden_actions, get_requester_grants
from chartroom.operators.lookups import resolve_downloads
from chartroom.operators.releases import (
    ALL_NAMESPACES,
    check_release_requests,
    get_current_revisions,
    filter_status,
)
from chartroom.operators.updates import find_outdated_releases
from chartroom.operators.validation import (
    check_values,
    schema_rules,
    verdicts,
    with_schema,
)
from chartroom.operators.value_changes import rebase_values
from chartroom.scaling.parallelism import map_concurrently
from chartroom.scaling.scratch import materialize

# HTTP status code for each verdict. 'no_package' returns 404 instead if the package does not exist.
VERDICT_CODES = {
    "no_namespace": 422,
    "bad_values": 422,
    "no_package": 500,
    "bad_manifest": 500,
    "forbidden": 403,
    "conflict": 409,
    "not_found": 404,
    "deleted": 422,
    "accepted": 200,
}


def with_checks(
    deployments: DataFrame,
    key_columns: list[str],
    chart_files: DataFrame,
    fetches: DataFrame,
    api_resources: DataFrame,
    grants: DataFrame,
) -> DataFrame:
    """Check each deployment's values, package and permissions, and add the results.

    ``deployments`` must contain ``key_columns``, the chart version key, subject, action, namespace,
    values_yaml and manifest. Adds values_verdict and violations; package_url and package_error; and
    bad_manifest and denied (the missing permissions as strings).
    """
    # Materialize first so that each check reads only the columns it needs and all three can run concurrently.
    deployments = materialize(deployments)
    checks = [
        lambda: _check_values(deployments, key_columns, chart_files),
        lambda: _check_packages(deployments, key_columns, fetches),
        lambda: materialize(
            _check_permissions(deployments, key_columns, api_resources, grants)
        ),
    ]
    values_results, package_results, permission_results = map_concurrently(
        deployments.sparkSession, call, checks
    )
    return (
        deployments.join(values_results, key_columns, "left")
        .join(package_results, key_columns, "left")
        .join(permission_results, key_columns, "left")
        .fillna({"bad_manifest": False})
        .withColumn("denied", when(~col("bad_manifest"), coalesce("denied", array())))
    )


def get_admission_candidates(requests: DataFrame) -> DataFrame:
    """Prepare pending installs and upgrades as input for :func:`with_checks`."""
    return requests.select(
        "op_id",
        "subject",
        "action",
        *RELEASE_KEY,
        *CHART_VERSION_KEY,
        "values_yaml",
        "manifest",
    )


def with_release_outcome(check_results: DataFrame, releases: DataFrame) -> DataFrame:
    """Check each install or upgrade against the stored releases and add its ``outcome``.

    Runs after :func:`with_checks` to avoid shuffling the large values and manifest columns.
    """
    # Only rollbacks target a stored revision. A null target lets Spark optimize away the lookup join.
    requests = check_results.withColumn(
        "target_revision", lit(None).cast(releases.schema["revision"].dataType)
    )
    return check_release_requests(releases, requests).select(
        *check_results.columns, "outcome"
    )


def get_admission_verdicts(check_results: DataFrame) -> DataFrame:
    """Return each request's first failed check, or 'accepted', with the HTTP ``code`` and ``reason``."""
    values_verdict = col("values_verdict")
    package_error = col("package_error")
    is_all_namespaces_install = (col("action") == "install") & (
        col("namespace") == ALL_NAMESPACES
    )
    rejection_rules = [
        (is_all_namespaces_install, "no_namespace", "an install needs one namespace"),
        (
            values_verdict == "unreadable",
            "bad_values",
            "the values or their schema cannot be read",
        ),
        (values_verdict == "invalid", "bad_values", array_join("violations", "; ")),
        (package_error.isNotNull(), "no_package", package_error),
        (
            col("bad_manifest"),
            "bad_manifest",
            "the manifest is invalid or has an unknown kind",
        ),
        (size("denied") > 0, "forbidden", array_join("denied", "; ")),
        (col("outcome") == "conflict", "conflict", "the release exists already"),
        (col("outcome") == "not_found", "not_found", "the release does not exist"),
        (col("outcome") == "deleted", "deleted", "the release has been deleted"),
    ]
    first_rejection = coalesce(
        *(
            when(
                condition,
                struct(lit(verdict).alias("verdict"), lit(reason).alias("reason")),
            )
            for condition, verdict, reason in rejection_rules
        )
    )
    verdict = coalesce("refusal.verdict", lit("accepted"))
    status_code = coalesce(
        when(
            (verdict == "no_package") & (package_error == "not_found"),
            VERDICT_CODES["not_found"],
        ),
        *(
            when(verdict == name, status_code)
            for name, status_code in VERDICT_CODES.items()
        ),
    )
    return check_results.withColumn("refusal", first_rejection).select(
        "op_id",
        "action",
        *RELEASE_KEY,
        verdict.alias("verdict"),
        status_code.alias("code"),
        when(col("refusal").isNull(), col("package_url")).alias("package_url"),
        "refusal.reason",
    )


def get_upgrade_candidates(
    releases: DataFrame, charts: DataFrame, chart_files: DataFrame, deployer: str
) -> DataFrame:
    """Build an upgrade request for every outdated release as input for :func:`with_checks`.

    The release's values are rebased onto the new defaults. Its stored manifest is used as an
    approximation of the one that the new version would render.
    """
    outdated = find_outdated_releases(releases, charts).select(
        *REVISION_KEY, *CHART_KEY, "chart_version", "latest_version", "config"
    )
    # Manifests are large, so join them last, when both sides are already partitioned by release.
    manifests = get_current_revisions(filter_status(releases)).select(
        *RELEASE_KEY, "manifest"
    )
    rebased = rebase_values(outdated, chart_files).join(
        manifests.hint("merge"), RELEASE_KEY, "left"
    )
    return rebased.select(
        *REVISION_KEY,
        *CHART_KEY,
        col("latest_version").alias("version"),
        lit(deployer).alias("subject"),
        lit("upgrade").alias("action"),
        col("values_json").alias("values_yaml"),
        "manifest",
    )


def get_upgrade_verdicts(check_results: DataFrame) -> DataFrame:
    """Return each upgrade's verdict: its first failed check, or 'ready' if all checks pass."""
    is_readable = col("values_yaml").isNotNull() & (
        col("values_verdict") != "unreadable"
    )
    verdict = (
        when(~col("violations").eqNullSafe(0), "bad_values")
        .when(col("package_url").isNull(), "no_package")
        .when(~col("missing_permissions").eqNullSafe(0), "forbidden")
        .otherwise("ready")
    )
    return check_results.select(
        *REVISION_KEY,
        *REPO_KEY,
        col("version").alias("target_version"),
        col("values_yaml").alias("values_json"),
        when(is_readable, size("violations")).cast("bigint").alias("violations"),
        "package_url",
        array_size("denied").cast("bigint").alias("missing_permissions"),
    ).withColumn("verdict", verdict)


def _check_values(
    deployments: DataFrame, key_columns: list[str], chart_files: DataFrame
) -> DataFrame:
    documents = materialize(
        with_schema(
            deployments.select(*key_columns, *CHART_VERSION_KEY, "values_yaml"),
            chart_files,
        )
    )
    findings = check_values(
        documents, key_columns, materialize(schema_rules(documents, chart_files))
    )
    return verdicts(findings, key_columns).withColumnRenamed(
        "verdict", "values_verdict"
    )


def _check_packages(
    deployments: DataFrame, key_columns: list[str], fetches: DataFrame
) -> DataFrame:
    downloads = resolve_downloads(
        deployments.select(*key_columns, *CHART_VERSION_KEY), fetches
    )
    return downloads.select(
        *key_columns,
        col("url").alias("package_url"),
        col("error").alias("package_error"),
    )


def _check_permissions(
    deployments: DataFrame,
    key_columns: list[str],
    api_resources: DataFrame,
    grants: DataFrame,
) -> DataFrame:
    scope = when(~col("cluster_wide"), concat(lit("in "), "object_namespace"))
    denial_message = concat_ws(
        " ", array_join("verbs", ","), concat_ws("/", "api_version", "resource"), scope
    )
    return (
        forbidden_actions(
            deployments,
            key_columns,
            api_resources,
            get_requester_grants(deployments, grants),
        )
        .groupBy(*key_columns)
        .agg(
            bool_or("error").alias("bad_manifest"),
            sort_array(collect_list(denial_message)).alias("denied"),
        )
    )
