"""Jobs that ingest raw downloads and exports into typed tables, and export those tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from chartroom.functions.charts import latest
from chartroom.keys import CHART_KEY, CHART_VERSION_KEY
from chartroom.operators import ranking
from chartroom.scaling.parallelism import map_concurrently
from chartroom.sources import (
    catalog_documents,
    cluster_lists,
    folders,
    indexes,
    packages,
)
from chartroom.sources.schemas import column_names
from chartroom.sources.tables import read_table
from chartroom.sources.workspace import Workspace


def parse_indexes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each repository's latest index into one row per chart version.

    Writes ``index_entries`` and ``invalid_indexes``, which records why each index is invalid.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        entries = indexes.index_entries(
            indexes.latest_listings(workspace.read_input("index_fetches"))
        )
        written = workspace.write_split(
            entries, "index_entries", "invalid_indexes", col("error")
        )
    detail_columns = [
        "version",
        "app_version",
        "digest",
        "description",
        "urls",
        "keywords",
        "created",
        "deprecated",
    ]
    return written.select(*CHART_KEY, "entry_pos", *detail_columns, "error")


def rank_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each chart's index entries by semantic version and flag whether the chart is live."""
    listings = indexes.latest_listings(read_table(spark, input_dir, "index_fetches"))
    return ranking.rank_versions(listings).select(
        *CHART_KEY,
        "entry_pos",
        "version",
        "version_rank",
        "parsable",
        "stable",
        "chart_live",
    )


def unpack_packages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    package_dir: str | None = None,
) -> DataFrame:
    """Unpack every downloaded package, or those in ``package_dir``, into a table of their files.

    Writes ``package_members`` (with chunked file contents) and ``corrupt_packages``.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        downloads = (
            folders.read_package_folder(spark, package_dir)
            if package_dir
            else workspace.read_input("downloads")
        )
        members = packages.package_members(packages.downloaded_packages(downloads))
        written = workspace.write_split(
            members, "package_members", "corrupt_packages", col("error")
        )
    return written.where(col("chunk") == 0).drop("chunk", "content", "problem")


def read_cluster_lists(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    export_dir: str | None = None,
) -> DataFrame:
    """Load exported pages of cluster objects from the table or ``export_dir``, keeping the latest record per object.

    Writes ``cluster_objects``, a typed table such as ``cluster_ServiceInstance`` for each known
    kind, and ``unreadable_pages``.
    """
    summary_columns = [
        "kind",
        "namespace",
        "name",
        "page_id",
        "item_pos",
        "copies",
        "n_labels",
        "n_conditions",
    ]
    with Workspace(spark, input_dir, output_dir) as workspace:
        pages = (
            folders.read_export_folder(spark, export_dir)
            if export_dir
            else workspace.read_input("cluster_lists")
        )
        workspace.write_split(
            cluster_lists.object_inventory(pages),
            "cluster_objects",
            "unreadable_pages",
            col("unreadable"),
            columns=[*summary_columns, "item"],
            aside_columns=pages.columns,
        )
        inventory = workspace.read("cluster_objects")
        kinds = cluster_lists.KIND_FIELDS
        workspace.write(
            **{
                f"cluster_{kind}": cluster_lists.parse_inventory_objects(
                    inventory, kind
                )
                for kind in kinds
            }
        )
    return inventory.select(summary_columns)


def export_table(spark: SparkSession, input_dir: str, *, table: str) -> DataFrame:
    """Return the current rows of any table in the input directory, for display or export to another tool."""
    return read_table(spark, input_dir, table)


def migrate_catalog_documents(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog as JSON documents, reload them and summarize the loaded records.

    The documents remain in ``chart_documents/`` and ``file_documents/`` under the output directory.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    chart_dir = workspace.export_path("chart_documents")
    file_dir = workspace.export_path("file_documents")
    exports = {
        chart_dir: catalog_documents.to_chart_documents(workspace.read_input("charts")),
        file_dir: catalog_documents.to_file_documents(
            workspace.read_input("chart_files")
        ),
    }
    map_concurrently(
        spark, catalog_documents.write_documents, exports.values(), exports
    )
    return load_catalog_documents(
        spark, input_dir, workspace.output_dir, chart_dir=chart_dir, file_dir=file_dir
    )


def load_catalog_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    chart_dir: str,
    file_dir: str,
) -> DataFrame:
    """Load the catalog from directories of chart and file documents (JSON Lines).

    Writes ``charts`` and ``chart_files``. The raw text of malformed documents is quarantined in
    ``unreadable_charts`` and ``unreadable_chart_files``.
    """
    parsed = {
        "charts": catalog_documents.parse_chart_documents(
            catalog_documents.read_documents(spark, chart_dir)
        ),
        "chart_files": catalog_documents.parse_file_documents(
            catalog_documents.read_documents(spark, file_dir)
        ),
    }
    is_malformed = col("unreadable").isNotNull()
    with Workspace(spark, input_dir, output_dir) as workspace:

        def load_table(name: str) -> DataFrame:
            quarantine = f"unreadable_{name}"
            written = workspace.write_split(
                parsed[name],
                name,
                quarantine,
                is_malformed,
                column_names(name),
                ["unreadable"],
            )
            return written.where(~is_malformed)

        charts, files = map_concurrently(spark, load_table, parsed)

    return (
        charts.withColumn("version", latest("version"))
        .join(files, CHART_VERSION_KEY, "left")
        .select(
            *CHART_KEY,
            "chart_id",
            "description",
            "keywords",
            col("maintainers.name").alias("maintainer_names"),
            sha2("raw_icon", 256).alias("icon_sha256"),
            col("versions.version").alias("versions"),
            latest("created").alias("latest_created"),
            col("readme").alias("latest_readme"),
        )
    )
