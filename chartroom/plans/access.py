"""Access control jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartroom.operators import access, request_access
from chartroom.operators.repositories import REPO_ACTIONS
from chartroom.plans.repositories import SYSTEM_NAMESPACE
from chartroom.sources.cluster_lists import namespace_names
from chartroom.sources.logs import logged_requests, pending_ops
from chartroom.sources.tables import read_table, read_tables


def release_resource_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the distinct resource types in each release's manifest, as parsed for permission checks."""
    return access.get_release_resource_types(read_table(spark, input_dir, "releases"))


def forbidden_actions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the permissions that each pending request's subject lacks for the affected objects."""
    release_ops, releases, api_resources, grants = read_tables(
        spark, input_dir, "release_ops", "releases", "api_resources", "access_grants"
    )
    requests = access.with_affected_manifest(pending_ops(release_ops), releases)
    requester_grants = access.get_requester_grants(
        release_ops.where(col("succeeded").isNull()), grants
    )
    return access.forbidden_actions(
        requests, ["op_id"], api_resources, requester_grants
    ).select(
        "op_id",
        "api_version",
        "resource",
        col("object_namespace").alias("namespace"),
        "cluster_wide",
        "verbs",
        "error",
    )


def allowed_namespaces(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the namespaces that each subject can access, based on permission to read secrets."""
    grants, pages = read_tables(spark, input_dir, "access_grants", "cluster_lists")
    return access.get_allowed_namespaces(grants, namespace_names(pages))


def authorize_repo_requests(
    spark: SparkSession, input_dir: str, *, system_namespace: str = SYSTEM_NAMESPACE
) -> DataFrame:
    """Check every request to create, delete or resync a repository, and list any missing permissions."""
    requests, repos, grants = read_tables(
        spark, input_dir, "catalog_requests", "repos", "access_grants"
    )
    repo_requests = logged_requests(requests, *REPO_ACTIONS)
    return request_access.authorize_repo_requests(
        repo_requests, repos, grants, system_namespace
    )


def service_permissions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which service requests each subject may make in each of its namespaces, and any missing permissions."""
    return request_access.evaluate_service_permissions(
        read_table(spark, input_dir, "access_grants")
    )
