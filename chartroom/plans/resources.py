"""Jobs that report on the cluster resources owned by releases and their health."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, sha2

from chartroom.functions.text import or_empty
from chartroom.keys import REVISION_KEY
from chartroom.operators import (
    container_images,
    live_state,
    overviews,
    resources,
    services,
    updates,
)
from chartroom.operators.releases import get_deployed_revisions
from chartroom.scaling.keyed import skew_safe_join
from chartroom.sources.cluster_lists import cluster_objects, namespace_names
from chartroom.sources.manifests import (
    PARSED_MANIFEST,
    lenient_objects,
    with_parsed_manifest,
)
from chartroom.sources.schemas import column_names
from chartroom.sources.tables import read_table, read_tables
from chartroom.sources.workspace import Workspace


def manifest_objects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the stored manifests into a table of objects with their classifications and API paths.

    Writes ``manifest_objects`` (with each object's body as JSON) and ``invalid_manifests``.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        objects = resources.manifest_objects(workspace.read_input("releases"))
        written = workspace.write_split(
            objects, "manifest_objects", "invalid_manifests", col("error")
        )
    return written.drop("body", "problem")


def store_parsed_manifests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each distinct manifest once and cache the result for the health, link and resource jobs.

    ``manifest_parses`` is keyed by manifest checksum, so later runs and revisions that share a manifest reuse
    the cached result. Writes the input ``releases`` with the parsed manifest as an extra column, which those
    jobs use when present. Returns each revision's object count, or the error if its manifest is invalid.
    """
    parsed = col(PARSED_MANIFEST)
    with Workspace(spark, input_dir, output_dir) as workspace:
        releases = workspace.read_input("releases").select(*column_names("releases"))
        releases = releases.withColumn("checksum", sha2(or_empty("manifest"), 256))
        unparsed = releases.select("checksum", or_empty("manifest").alias("manifest"))
        if workspace.has("manifest_parses"):
            unparsed = skew_safe_join(
                unparsed, workspace.read("manifest_parses"), ["checksum"], "left_anti"
            )
        workspace.upsert(
            "manifest_parses",
            with_parsed_manifest(unparsed.distinct(), ["checksum"]),
            ["checksum"],
        )
        workspace.write(
            releases=skew_safe_join(
                releases, workspace.read("manifest_parses"), ["checksum"]
            ).drop("checksum")
        )
    n_objects = array_size(lenient_objects(parsed["value"], col("namespace")))
    return workspace.read("releases").select(
        *REVISION_KEY, n_objects.alias("n_objects"), parsed["error"].alias("problem")
    )


def image_inventory(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the container images in deployed releases, with the workloads, releases and namespaces using each.

    Writes ``image_inventory``, ``image_uses`` (the release and object for each image reference) and
    ``uninventoried_releases`` (releases with an invalid manifest).
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        refs = container_images.extract_image_references(
            get_deployed_revisions(workspace.read_input("releases"))
        )
        columns = refs.drop("problem").columns, [*REVISION_KEY, "problem"]
        workspace.write_split(
            refs,
            "image_uses",
            "uninventoried_releases",
            col("problem").isNotNull(),
            *columns
        )
        workspace.write(
            image_inventory=container_images.build_image_inventory(
                workspace.read("image_uses")
            )
        )
    return workspace.read("image_inventory")


def attach_live_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each release's declared objects to their latest observed state."""
    return resources.attach_live_state(
        *read_tables(spark, input_dir, "releases", "watch_events")
    )


def release_secrets(
    spark: SparkSession, input_dir: str, *, reveal: Sequence[str] = ()
) -> DataFrame:
    """List the keys of each release's live secrets, decoding only the values named in ``reveal``."""
    return resources.release_secrets(
        *read_tables(spark, input_dir, "releases", "watch_events"), reveal
    )


def resource_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find objects that are declared but missing, not owned by any release, or claimed by multiple releases."""
    return resources.resource_drift(
        *read_tables(spark, input_dir, "releases", "watch_events")
    )


def workload_summaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the desired, up-to-date and available replica counts of each live workload."""
    return live_state.summarize_workloads(read_table(spark, input_dir, "watch_events"))


def service_summaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the type, addresses and ports of each live service."""
    return live_state.service_summaries(read_table(spark, input_dir, "watch_events"))


def release_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each release is ready, not ready, deleted or in another state."""
    releases, events = read_tables(spark, input_dir, "releases", "watch_events")
    health = resources.release_health(
        resources.declared_workloads(releases),
        live_state.get_workload_readiness(events),
    )
    return health.drop("last_seq")


def access_urls(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the URLs at which each release is reachable through its ingresses and load balancers."""
    return resources.access_urls(
        *read_tables(spark, input_dir, "releases", "watch_events")
    )


def rollback_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the objects that each release's default rollback would create, delete or change."""
    return resources.rollback_impact(read_table(spark, input_dir, "releases"))


def workload_outages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find every period in which a workload was not ready, and how long it took to recover."""
    return live_state.workload_outages(read_table(spark, input_dir, "watch_events"))


def approx_recovery_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of workload recovery time."""
    return live_state.summarize_recovery_times(workload_outages(spark, input_dir))


def release_overview(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an overview of each release: health, resources, links, and update and rollback information.

    Writes the result to ``release_overview``.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        inputs = map(workspace.read_input, ("releases", "watch_events", "charts"))
        workspace.write(release_overview=overviews.build_release_overview(*inputs))
    return workspace.read("release_overview")


def namespace_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each namespace: releases, their health and updates, service instances and access grants."""
    releases, charts, pages, grants = read_tables(
        spark, input_dir, "releases", "charts", "cluster_lists", "access_grants"
    )
    return overviews.summarize_namespaces(
        namespace_names(pages),
        release_health(spark, input_dir),
        updates.release_updates(releases, charts),
        services.get_instance_status(cluster_objects(pages, "ServiceInstance")),
        grants,
    )
