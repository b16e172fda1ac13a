"""Jobs that manage the repository registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartroom.keys import REPO_KEY
from chartroom.operators import repositories, sync_jobs
from chartroom.operators.sync import exclude_repos
from chartroom.operators.sync_jobs import SyncJobConfig
from chartroom.scaling.scratch import materialize
from chartroom.sources.cluster_lists import cluster_objects
from chartroom.sources.folders import read_index_folder
from chartroom.sources.logs import logged_requests
from chartroom.sources.tables import empty_table, read_tables
from chartroom.sources.workspace import Workspace

# Default namespace for the platform's own jobs.
SYSTEM_NAMESPACE = "edge-system"
# Default sync job configuration: image, command, database and schedule.
SYNC_PROGRAM = SyncJobConfig(
    image="chart-sync:latest",
    command=("/chart-sync",),
    database_args=(
        "--database-type=mongodb",
        "--database-url=localhost",
        "--database-user=root",
        "--database-name=charts",
    ),
    database_secret=("mongodb", "mongodb-root-password"),
    schedule="*/10 * * * *",
    namespace=SYSTEM_NAMESPACE,
)
_TEMPLATES_SCHEMA = "repo_namespace string, repo_name string, template string"


def validate_repos(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    index_dir: str | None = None,
    requested: bool = False,
) -> DataFrame:
    """Validate each repository's URL and latest fetch, or its index in the mirror directory ``index_dir``.

    If ``requested`` is set, validate each logged create request instead, using the latest fetch of its URL.
    Writes the report to ``repo_validation``.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        fetches = (
            read_index_folder(spark, index_dir)
            if index_dir
            else workspace.read_input("index_fetches")
        )
        if requested:
            requests = logged_requests(
                workspace.read_input("catalog_requests"), "create_repo"
            )
            workspace.write(
                repo_validation=repositories.validate_requested_repos(requests, fetches)
            )
        else:
            workspace.write(
                repo_validation=repositories.validate_repos(
                    workspace.read_input("repos"), fetches
                )
            )
    return workspace.read("repo_validation")


def check_repo_credentials(
    spark: SparkSession, input_dir: str, *, system_namespace: str = SYSTEM_NAMESPACE
) -> DataFrame:
    """Check that the referenced credential secrets and keys exist for each repository and its sync job."""
    repos, pages = read_tables(spark, input_dir, "repos", "cluster_lists")
    return repositories.check_credentials(
        repos, cluster_objects(pages, "Secret"), system_namespace
    )


def apply_repo_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the logged create, delete and resync requests to the repository registry.

    Writes ``repos`` and ``rejected_repo_requests``. The job always starts from the input registry,
    so reruns are idempotent.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        repos = workspace.read_input("repos")
        evaluated = materialize(
            repositories.evaluate_repo_requests(
                repos, workspace.read_input("catalog_requests")
            )
        )
        merged = materialize(repositories.merge_repo_requests(repos, evaluated))
        workspace.write(
            repos=merged.drop("created"),
            rejected_repo_requests=evaluated.where(col("rejection").isNotNull()),
        )
    return merged.select(
        *REPO_KEY,
        "url",
        "resync_requests",
        col("auth_header_ref.name").alias("auth_secret"),
        col("auth_header_ref.key").alias("auth_key"),
        col("custom_ca_ref.name").alias("ca_secret"),
        col("custom_ca_ref.key").alias("ca_key"),
        "created",
    )


def delete_repos(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the repositories named in logged delete requests, cascading to their charts and files.

    Writes ``repos``, ``charts`` and ``chart_files`` in one atomic commit, so readers never see orphaned
    charts. Like a sync, it reads these tables from the output directory once they exist there.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        requests = workspace.read_input("catalog_requests")
        repos_to_delete = materialize(
            requests.where(col("action") == "delete_repo").select(*REPO_KEY).distinct()
        )
        existing_tables = {
            name: workspace.read(name) for name in ("repos", "charts", "chart_files")
        }
        workspace.write(
            **{
                name: exclude_repos(table, repos_to_delete)
                for name, table in existing_tables.items()
            }
        )
    return repositories.build_deletion_report(**existing_tables, doomed=repos_to_delete)


def reconcile_sync_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    system_namespace: str = SYSTEM_NAMESPACE,
) -> DataFrame:
    """Compare repositories with their scheduled sync jobs to determine what to create, update or clean up.

    Writes the actions to ``sync_job_actions``; nothing is applied to a cluster.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        cron_jobs = cluster_objects(workspace.read_input("cluster_lists"), "CronJob")
        actions = repositories.reconcile_sync_jobs(
            workspace.read_input("repos"), cron_jobs, system_namespace
        )
        workspace.write(sync_job_actions=actions)
    return workspace.read("sync_job_actions")


def build_sync_jobs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    templates_dir: str | None = None,
    image: str = SYNC_PROGRAM.image,
    command: Sequence[str] = SYNC_PROGRAM.command,
    database_args: str = " ".join(SYNC_PROGRAM.database_args),
    database_secret: Sequence[str] = SYNC_PROGRAM.database_secret,
    schedule: str = SYNC_PROGRAM.schedule,
    system_namespace: str = SYSTEM_NAMESPACE,
) -> DataFrame:
    """Build each repository's scheduled sync job, using its custom pod template if it has one.

    ``templates_dir`` is a Parquet table of repo_namespace, repo_name and the ``template`` as JSON. Writes the
    definitions to ``sync_jobs``. Credentials are referenced rather than embedded, and nothing is applied to a cluster.
    """
    config = SyncJobConfig(
        image,
        command,
        database_args.split(),
        database_secret,
        schedule,
        system_namespace,
    )
    reader = spark.read.schema(_TEMPLATES_SCHEMA)
    templates = (
        reader.parquet(templates_dir)
        if templates_dir
        else empty_table(spark, _TEMPLATES_SCHEMA)
    )
    with Workspace(spark, input_dir, output_dir) as workspace:
        return publish_sync_jobs(workspace, templates, config)


def publish_sync_jobs(
    workspace: Workspace, templates: DataFrame, config: SyncJobConfig = SYNC_PROGRAM
) -> DataFrame:
    """Build and write sync jobs like :func:`build_sync_jobs`, taking the templates as a DataFrame."""
    workspace.write(
        sync_jobs=sync_jobs.build_sync_jobs(
            workspace.read_input("repos"), templates, config
        )
    )
    return sync_jobs.summarize_sync_jobs(workspace.read("sync_jobs"))
