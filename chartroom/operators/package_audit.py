"""Check that the catalog's packages are installable and match their index entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, lit, sha2, struct, when

from chartroom.formats.json_text import scalar_text
from chartroom.formats.yaml_text import read_mapping
from chartroom.functions.cells import convert_with_errors
from chartroom.functions.nodes import extract_json_at_pointers
from chartroom.functions.text import is_blank, null_if_empty
from chartroom.keys import CHART_VERSION_KEY
from chartroom.scaling.keyed import skew_safe_join
from chartroom.sources.packages import member_text, package_folder, with_members

_CHART_FILES_PATTERN = r"(?i)\A[^/]+/(Chart|values)\.yaml\Z"
_CHART_METADATA_TYPE = (
    "struct<declared_name string, declared_version string, api_version string>"
)


def audit_packages(listed_packages: DataFrame, packages: DataFrame) -> DataFrame:
    """Return a ``verdict`` for each package from :func:`~chartroom.operators.chart_files.get_listed_packages`.

    The verdict is the first match among 'not_downloaded', 'unloadable' (``problem`` gives the reason),
    'wrong_chart' (name or version mismatch), 'wrong_digest' and 'ok'. Each package is opened
    only once, even if several mirrors list it.
    """
    declared_chart = struct("declared_name", "declared_version")
    verdict = (
        when(col("package_digest").isNull(), "not_downloaded")
        .when(col("problem").isNotNull(), "unloadable")
        .when(declared_chart != struct("chart_name", "version"), "wrong_chart")
        .when(null_if_empty("digest") != col("package_digest"), "wrong_digest")
        .otherwise("ok")
    )
    package_metadata = _load_package_metadata(packages)
    return skew_safe_join(listed_packages, package_metadata, ["url"]).select(
        *CHART_VERSION_KEY,
        "is_latest",
        verdict.alias("verdict"),
        *package_metadata.columns,
    )


def _load_package_metadata(packages: DataFrame) -> DataFrame:
    """Return each package's digest, declared metadata, and any ``problem`` that would stop it from loading."""
    chart_file, values_file = (
        member_text("members", concat(package_folder("members"), lit(f"/{name}")))
        for name in ("Chart.yaml", "values.yaml")
    )
    missing_name_or_version = is_blank("identity.declared_name") | is_blank(
        "identity.declared_version"
    )
    load_error = coalesce(
        "problem",
        when(
            missing_name_or_version, "no readable Chart.yaml with a name and a version"
        ),
        when(col("defaults").isNull(), "invalid default values"),
    )
    packages_with_digest = packages.withColumn(
        "package_digest", sha2(coalesce("content", lit(b"")), 256)
    )
    metadata = convert_with_errors(_read_identity, _CHART_METADATA_TYPE, chart_file)[
        "value"
    ]
    return (
        with_members(packages_with_digest, _CHART_FILES_PATTERN)
        .withColumns(
            {
                "identity": metadata,
                "defaults": extract_json_at_pointers(
                    values_file, array().cast("array<string>")
                ),
            }
        )
        .select("url", "package_digest", "identity.*", load_error.alias("problem"))
    )


def _read_identity(chart_file: str) -> tuple:
    fields = read_mapping(chart_file)
    return tuple(
        scalar_text(fields.get(name)) for name in ("name", "version", "apiVersion")
    )
