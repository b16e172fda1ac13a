"""Graph analysis of repositories and charts: mirror groups and transitive dependencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    inline,
    struct,
    substring_index,
)

from chartroom.formats.yaml_text import read_mapping
from chartroom.functions.cells import convert_with_errors
from chartroom.keys import REPO_KEY
from chartroom.scaling.graphs import connected_components, shortest_paths
from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.scratch import materialize
from chartroom.sources.packages import with_members

_REQUIREMENTS_PATH = r"\A[^/]+/requirements\.yaml\Z"


def find_mirror_groups(charts: DataFrame) -> DataFrame:
    """Group the repositories that share package digests, directly or transitively.

    Repositories that share a digest are linked only to the first of them rather than pairwise, so even
    a package found in a third of all repositories adds just one edge per repository.
    """
    repository = struct(*REPO_KEY).alias("node")
    repo_digests = (
        charts.select(repository, explode("versions.digest").alias("digest"))
        .where(col("digest") != "")
        .distinct()
    )
    shared = (
        repo_digests.groupBy("digest")
        .agg(F.min("node").alias("neighbour"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    edges = materialize(
        skew_safe_join(repo_digests, shared, ["digest"], "inner")
        .groupBy("node", "neighbour")
        .count()
    )
    components = connected_components(edges)
    group_sizes = components.groupBy("root").agg((count("*") + 1).alias("group_size"))
    shared_counts = edges.groupBy("node").agg(F.sum("count").alias("shared_digests"))
    members = (
        charts.select(repository)
        .distinct()
        .join(shared_counts, "node", "left")
        .join(components, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    return (
        skew_safe_join(members, group_sizes, ["root"])
        .fillna({"group_size": 1, "shared_digests": 0})
        .select(
            "node.*",
            col("root.repo_namespace").alias("group_namespace"),
            col("root.repo_name").alias("group_name"),
            "group_size",
            "shared_digests",
        )
    )


def extract_direct_dependencies(packages: DataFrame) -> DataFrame:
    """Return a (chart_name, needs) row for each dependency in a readable package's requirements file."""
    return (
        with_members(packages.select("content"), _REQUIREMENTS_PATH)
        .select(inline("members"))
        .select(
            substring_index("path", "/", 1).alias("chart_name"),
            convert_with_errors(_read_requirements, "array<string>", "content")[
                "value"
            ].alias("needs"),
        )
        .withColumn("needs", explode("needs"))
    )


def compute_dependency_closure(dependencies: DataFrame) -> DataFrame:
    """Return each chart's direct and transitive dependencies with their minimum depth. Cycles are allowed."""
    edges = dependencies.select(
        col("chart_name").alias("source"), col("needs").alias("target")
    )
    return shortest_paths(edges).toDF("chart_name", "needs", "depth")


def _read_requirements(content: bytes) -> list[str]:
    dependencies = read_mapping(content.decode()).get("dependencies")
    if not isinstance(dependencies, list):
        return []
    names = [entry.get("name") for entry in dependencies if isinstance(entry, dict)]
    return [name for name in names if name and type(name) is str]
