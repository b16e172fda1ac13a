"""Jobs that find available updates and evaluate upgrades and installs before they are applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from chartroom.keys import RELEASE_KEY
from chartroom.operators import (
    chart_graphs,
    preflight,
    ranking,
    support,
    updates,
    upgrade_risk,
)
from chartroom.operators.releases import get_deployed_revisions
from chartroom.scaling.scratch import materialize
from chartroom.sources.indexes import last_valid_listings
from chartroom.sources.logs import DEPLOY_ACTIONS, logged_ops, pending_ops
from chartroom.sources.packages import downloaded_packages
from chartroom.sources.tables import read_table, read_tables
from chartroom.sources.workspace import Workspace

# Defaults for the subject that applies planned upgrades and for the risk model's training cutoff.
DEFAULT_DEPLOYER = "system:serviceaccount:edge-system:deployer"
DEFAULT_TRAINING_END = "2024-03-22T00:00:00Z"

_CHECK_TABLES = ("chart_files", "index_fetches", "api_resources", "access_grants")


def release_updates(
    spark: SparkSession, input_dir: str, *, pick: str = "lowest"
) -> DataFrame:
    """Find outdated deployed releases and the repository that provides each update.

    When several repositories contain a release's chart, ``pick`` selects the one with the 'lowest' or
    the 'highest' latest version. The CLI publishes the report as ``release_updates``.
    """
    return updates.release_updates(
        *read_tables(spark, input_dir, "releases", "charts"), pick
    )


def unsupported_releases(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find deployed releases whose chart version is removed or deprecated, or that depend on a deprecated chart.

    Uses each repository's last valid index, so a failed fetch does not mark versions as removed. Corrupt
    packages are skipped. Publishes the report as ``unsupported_releases``.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        entries = ranking.rank_versions(
            last_valid_listings(workspace.read_input("index_fetches"))
        )
        dependencies = chart_graphs.extract_direct_dependencies(
            downloaded_packages(workspace.read_input("downloads"))
        )
        deployed = get_deployed_revisions(workspace.read_input("releases"))
        workspace.write(
            unsupported_releases=support.find_unsupported_releases(
                deployed, entries, dependencies
            )
        )
    return workspace.read("unsupported_releases")


def upgrade_plan(
    spark: SparkSession, input_dir: str, *, deployer: str = DEFAULT_DEPLOYER
) -> DataFrame:
    """Plan each outdated release's upgrade: compute and validate its values, and check its package and permissions.

    Permissions are checked for ``deployer``. The CLI publishes the report as
    ``upgrade_plan``; nothing is applied to a cluster.
    """
    releases, charts, chart_files, fetches, api_resources, grants = read_tables(
        spark, input_dir, "releases", "charts", *_CHECK_TABLES
    )
    candidates = preflight.get_upgrade_candidates(
        releases, charts, chart_files, deployer
    )
    deployer_grants = grants.where(col("subject") == deployer)
    checked = preflight.with_checks(
        candidates, RELEASE_KEY, chart_files, fetches, api_resources, deployer_grants
    )
    return preflight.get_upgrade_verdicts(checked)


def admit_release_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all preflight checks on each pending install or upgrade and return its admission verdict.

    Publishes ``accepted_requests``, and ``refused_requests`` with the reason for each refusal.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        requests = pending_ops(workspace.read_input("release_ops"), *DEPLOY_ACTIONS)
        candidates = preflight.get_admission_candidates(requests)
        checked = preflight.with_checks(
            candidates, ["op_id"], *map(workspace.read_input, _CHECK_TABLES)
        )
        checked = preflight.with_release_outcome(
            checked, workspace.read_input("releases")
        )
        is_refused = col("verdict") != "accepted"
        verdicts = workspace.write_split(
            preflight.get_admission_verdicts(checked),
            "accepted_requests",
            "refused_requests",
            is_refused,
        )
    return verdicts.select("op_id", "action", "verdict", "code", "package_url")


def upgrade_failure_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    training_end: str = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Train a failure risk model on finished upgrades requested before ``training_end``, and score the rest.

    Publishes the model as ``upgrade_risk_model``, and its evaluation metrics on later finished upgrades
    as ``upgrade_risk_quality``.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        examples = materialize(
            upgrade_risk.build_upgrade_examples(
                logged_ops(workspace.read_input("release_ops"), "upgrade")
            )
        )
        is_finished = col("failed").isNotNull()
        is_training = is_finished & (
            col("requested_at") < lit(training_end).cast("timestamp")
        )
        workspace.write(
            upgrade_risk_model=upgrade_risk.fit_weights(examples.where(is_training))
        )
        scored = materialize(
            upgrade_risk.score(
                examples.where(~is_training), workspace.read("upgrade_risk_model")
            )
        )
        workspace.write(upgrade_risk_quality=upgrade_risk.evaluate_model(scored))
    return scored.select(
        "op_id",
        when(is_finished, "test").otherwise("pending").alias("cohort"),
        "failed",
        "risk",
    )


def score_pending_upgrades(
    spark: SparkSession, input_dir: str, *, model_dir: str
) -> DataFrame:
    """Score pending upgrades with the model published in ``model_dir``, without retraining."""
    release_ops = read_table(spark, input_dir, "release_ops")
    weights = read_table(spark, model_dir, "upgrade_risk_model")
    examples = upgrade_risk.build_upgrade_examples(pending_ops(release_ops, "upgrade"))
    return upgrade_risk.score(examples, weights).drop("failed")
