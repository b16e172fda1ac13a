"""Jobs that process the configuration values of releases and pending requests."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from chartroom.keys import CHART_KEY, CHART_VERSION_KEY, RELEASE_KEY, REVISION_KEY
from chartroom.operators import (
    forms,
    full_validation,
    validation,
    value_changes,
    values,
)
from chartroom.operators.releases import get_current_revisions
from chartroom.operators.updates import find_outdated_releases
from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.scratch import materialize
from chartroom.sources.logs import DEPLOY_ACTIONS, pending_ops
from chartroom.sources.tables import read_table, read_tables
from chartroom.sources.workspace import Workspace

# JSON pointers of commonly audited settings, mapped to the JSON-encoded default used when unset.
DEFAULT_SETTINGS = MappingProxyType(
    {
        "/replicaCount": "1",
        "/service/type": '"ClusterIP"',
        "/ingress/enabled": "true",
        "/auth/user": '"guest"',
        "/extraEnv/0/name": "null",
        "/podLabels/metrics.example~1scrape": '"false"',
        "/resources": "{}",
    }
)


def flatten_values(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each revision's configuration to one row per node and publish it as ``value_nodes``."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        workspace.write(
            value_nodes=values.flatten_values(
                workspace.read_input("releases"), REVISION_KEY, "config"
            )
        )
    return workspace.read("value_nodes").drop("address", "ordinal")


def render_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render each release's configuration from its flattened nodes as canonical JSON and as YAML."""
    current_revisions = get_current_revisions(read_table(spark, input_dir, "releases"))
    return values.render_values(
        values.flatten_values(current_revisions, REVISION_KEY, "config"), REVISION_KEY
    )


def get_values(
    spark: SparkSession,
    input_dir: str,
    *,
    settings: Mapping[str, str] = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the given settings from each release's configuration, falling back to their defaults."""
    current_revisions = get_current_revisions(read_table(spark, input_dir, "releases"))
    return values.get_values(current_revisions, RELEASE_KEY, "config", settings)


def patch_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply each pending request's form edits to its values."""
    return value_changes.patch_values(
        pending_ops(read_table(spark, input_dir, "release_ops"))
    )


def diff_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Diff the values of each pending install or upgrade against the deployed or default values."""
    return value_changes.diff_values(
        _requests_with_baseline(spark, input_dir), ["op_id"]
    )


def diff_values_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count unchanged, removed and added lines for each pending install or upgrade."""
    return value_changes.diff_lines(_requests_with_baseline(spark, input_dir))


def rebase_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebase each outdated release's customisations onto the defaults of its new chart version."""
    rebased = value_changes.rebase_values(
        *_read_outdated_releases_and_files(spark, input_dir)
    )
    return rebased.select(
        *RELEASE_KEY,
        col("latest_version").alias("target_version"),
        "outcome",
        "n_changes",
        "values_json"
    )


def rebase_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the customisations of outdated releases that would override a changed default."""
    conflicts = value_changes.rebase_conflicts(
        *_read_outdated_releases_and_files(spark, input_dir)
    )
    value_cols = ["old_default_json", "new_default_json", "user_json"]
    return conflicts.select(
        *RELEASE_KEY, col("latest_version").alias("target_version"), "path", *value_cols
    )


def customised_settings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count, per chart and setting, the deployed releases that override the default."""
    return value_changes.customised_settings(read_table(spark, input_dir, "releases"))


def validate_values(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the values of every pending install or upgrade against its chart's schema.

    Publishes ``value_violations`` with a message per violation, and ``unchecked_assertions`` with the
    schema assertions that only :func:`validate_values_full_schema` checks.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        chart_files = workspace.read_input("chart_files")
        requests = _requests_with_schema(
            workspace.read_input("release_ops"), chart_files
        )
        rules = materialize(validation.schema_rules(requests, chart_files))
        findings = materialize(validation.check_values(requests, ["op_id"], rules))
        workspace.write(
            value_violations=validation.violations(findings),
            unchecked_assertions=validation.unchecked_assertions(rules, requests),
        )
    return validation.verdicts(findings, ["op_id"]).drop("errors")


def validate_values_full_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate pending requests' values against every JSON Schema keyword and report the errors.

    ``unchecked_formats`` lists the ``format`` values in a request's schema that are not enforced.
    """
    release_ops, chart_files = read_tables(
        spark, input_dir, "release_ops", "chart_files"
    )
    requests = _requests_with_schema(release_ops, chart_files)
    keywords = materialize(validation.schema_keywords(requests, chart_files))
    verdicts = validation.verdicts(
        full_validation.check_all_keywords(requests, ["op_id"], keywords), ["op_id"]
    )
    formats = skew_safe_join(
        requests, full_validation.find_unchecked_formats(keywords), ["schema_id"]
    )
    unchecked_formats = coalesce("unchecked_formats", array()).alias(
        "unchecked_formats"
    )
    return verdicts.join(formats.select("op_id", unchecked_formats), "op_id")


def form_params(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive each pending request's form fields from its chart's schema, with their values and visibility."""
    release_ops, chart_files = read_tables(
        spark, input_dir, "release_ops", "chart_files"
    )
    requests = _requests_with_schema(release_ops, chart_files)
    return forms.form_params(
        requests,
        forms.extract_form_fields(validation.schema_rules(requests, chart_files)),
    )


def _read_outdated_releases_and_files(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    releases, charts, chart_files = read_tables(
        spark, input_dir, "releases", "charts", "chart_files"
    )
    outdated = find_outdated_releases(releases, charts)
    return (
        outdated.select(
            *RELEASE_KEY, *CHART_KEY, "chart_version", "latest_version", "config"
        ),
        chart_files,
    )


def _requests_with_baseline(spark: SparkSession, input_dir: str) -> DataFrame:
    release_ops, releases, chart_files = read_tables(
        spark, input_dir, "release_ops", "releases", "chart_files"
    )
    return value_changes.with_baseline(
        pending_ops(release_ops, *DEPLOY_ACTIONS), releases, chart_files
    )


def _requests_with_schema(release_ops: DataFrame, chart_files: DataFrame) -> DataFrame:
    requests = pending_ops(release_ops, *DEPLOY_ACTIONS).select(
        "op_id", *CHART_VERSION_KEY, "values_yaml"
    )
    return materialize(validation.with_schema(requests, chart_files))
