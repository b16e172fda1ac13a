"""Find outdated releases and the repositories that provide their updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, inline_outer, struct, when

from chartroom.functions.text import or_empty
from chartroom.functions.versions import is_strict, version_sort_key
from chartroom.keys import REPO_KEY, REVISION_KEY
from chartroom.operators.lookups import get_available_versions
from chartroom.operators.releases import get_current_revisions, filter_status
from chartroom.scaling.keyed import skew_safe_join

OUTDATED_STATES = ("app_update", "chart_update")

_UPDATE_CANDIDATE_FIELDS = [*REPO_KEY, "latest_version", "latest_app_version"]
_INSTALLED_VERSION_KEY = ["chart_name", "chart_version", "installed_app_version"]


def with_update_state(
    revisions: DataFrame, charts: DataFrame, pick: str = "lowest"
) -> DataFrame:
    """Add ``state`` and the selected candidate's repository, ``latest_version`` and ``latest_app_version``.

    A release does not record its source repository, so any chart that contains its exact version
    and app version is a candidate. ``pick`` selects the candidate whose latest version is the 'lowest'
    (the conservative choice) or the 'highest'.
    """
    installed = revisions.withColumn("installed_app_version", or_empty("app_version"))
    chart_version = col("chart_version")
    state = (
        when(col("offer").isNull(), "no_match")
        .when(~col("all_strict") | ~is_strict(chart_version), "invalid_version")
        .when(version_sort_key(chart_version) >= col("offer.precedence"), "current")
        .when(
            col("offer.latest_app_version") != col("installed_app_version"),
            "app_update",
        )
        .otherwise("chart_update")
    )
    include_candidate = col("state") != "invalid_version"
    return (
        skew_safe_join(
            installed, _get_update_candidates(charts, pick), _INSTALLED_VERSION_KEY
        )
        .withColumn("state", state)
        .select(
            *revisions.columns,
            "state",
            *(
                or_empty(when(include_candidate, col("offer")[name])).alias(name)
                for name in _UPDATE_CANDIDATE_FIELDS
            ),
        )
    )


def release_updates(
    releases: DataFrame, charts: DataFrame, pick: str = "lowest"
) -> DataFrame:
    """Return the update state of each release's latest deployed or failed revision."""
    return _check_current_revisions(releases, charts, pick).select(
        *REVISION_KEY,
        "chart_name",
        "chart_version",
        "state",
        col("state").isin("no_match", "current").alias("up_to_date"),
        *_UPDATE_CANDIDATE_FIELDS,
    )


def find_outdated_releases(releases: DataFrame, charts: DataFrame) -> DataFrame:
    """Return the full rows of the revisions for which :func:`release_updates` finds an update."""
    return _check_current_revisions(releases, charts, "lowest").where(
        col("state").isin(*OUTDATED_STATES)
    )


def _check_current_revisions(
    releases: DataFrame, charts: DataFrame, pick: str
) -> DataFrame:
    return with_update_state(
        get_current_revisions(filter_status(releases)), charts, pick
    )


def _get_update_candidates(charts: DataFrame, pick: str) -> DataFrame:
    """Return one row per installable version, so that mirrored charts do not cause join fan-out."""
    latest_version = col("latest_version")
    candidate = struct(
        version_sort_key(latest_version).alias("precedence"),
        "repo_name",
        "repo_namespace",
        "latest_version",
        "latest_app_version",
    )
    candidates = (
        get_available_versions(charts)
        .withColumns({"offer": candidate, "all_strict": is_strict(latest_version)})
        .select("chart_name", inline_outer("held"), "offer", "all_strict")
        .toDF(*_INSTALLED_VERSION_KEY, "offer", "all_strict")
    )
    all_strict = bool_and("all_strict").alias("all_strict")
    if pick == "lowest":
        return candidates.groupBy(*_INSTALLED_VERSION_KEY).agg(
            F.min("offer").alias("offer"), all_strict
        )
    if pick == "highest":
        # Aggregate in two steps so that ties still go to the repository that sorts first.
        return (
            candidates.groupBy(*_INSTALLED_VERSION_KEY, "offer.precedence")
            .agg(F.min("offer").alias("offer"), all_strict)
            .groupBy(*_INSTALLED_VERSION_KEY)
            .agg(F.max("offer").alias("offer"), all_strict)
        )
    raise ValueError(f"pick must be 'lowest' or 'highest', not {pick!r}")
