"""Build the catalog history: the validity interval and digest of each published chart version.

Most fetches return the same index as the previous one, so each distinct index of a repository is parsed once and
versions are compared only when the checksum changes. No single task processes all fetches of a repository.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    min_by,
    posexplode,
    struct,
    when,
)

from chartroom.functions.text import or_empty
from chartroom.keys import CHART_KEY, CHART_VERSION_KEY, REPO_KEY
from chartroom.operators.sync import inspect_fetches
from chartroom.scaling.keyed import latest_per_key, skew_safe_join
from chartroom.scaling.ordering import add_row_numbers, with_following
from chartroom.scaling.scratch import materialize
from chartroom.sources.indexes import (
    fetch_succeeded,
    with_row_location,
    summarise_fetches,
)

_INDEX_SNAPSHOT_KEY = [*REPO_KEY, "checksum"]


def catalog_history(fetches: DataFrame) -> DataFrame:
    """Return one row per chart version and interval of consecutive valid fetches that list it with the same digest.

    A fetch is valid if it succeeded and its index has a non-deprecated chart; only versions of such charts count as
    listed. Null versions and digests become ''. An interval spans ``n_fetches`` fetches, from ``from_fetch_id`` and
    ``valid_from`` to ``to_fetch_id`` and ``valid_to``, which are null while it is current. ``opened`` records why it
    began: 'initial' (the repository's first fetch), 'republished' (new digest), 'restored' (after a gap) or 'added'.
    """
    successful_fetches = with_row_location(fetches).where(fetch_succeeded())
    summaries = materialize(summarise_fetches(successful_fetches))
    inspected = inspect_fetches(
        latest_per_key(summaries, _INDEX_SNAPSHOT_KEY, "fetch_id"), successful_fetches
    )
    charts = materialize(
        inspected.where("live").select(
            *CHART_KEY, "checksum", "versions.version", "versions.digest"
        )
    )
    valid_fetches = skew_safe_join(
        summaries.select(*_INDEX_SNAPSHOT_KEY, "fetch_id", "fetched_at"),
        charts,
        _INDEX_SNAPSHOT_KEY,
        "left_semi",
    )
    numbered_fetches, _ = add_row_numbers(
        valid_fetches.distinct(), *REPO_KEY, "fetch_id"
    )

    changes = materialize(
        _detect_version_changes(_detect_index_changes(numbered_fetches), charts)
    )
    first_listed = changes.groupBy(*CHART_VERSION_KEY).agg(
        F.min("fetch.position").alias("first_listed")
    )
    bounds = numbered_fetches.groupBy(*REPO_KEY).agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    position = col("fetch.position")
    intervals = with_following(
        changes, CHART_VERSION_KEY, position, col("fetch"), "end"
    ).dropna(subset="digest")
    open_reason = (
        when(position == col("first"), "initial")
        .when(col("old_digest").isNotNull(), "republished")
        .when(position > col("first_listed"), "restored")
        .otherwise("added")
    )
    return skew_safe_join(
        skew_safe_join(intervals, first_listed, CHART_VERSION_KEY), bounds, REPO_KEY
    ).select(
        *CHART_VERSION_KEY,
        col("fetch.fetch_id").alias("from_fetch_id"),
        "digest",
        col("fetch.fetched_at").alias("valid_from"),
        col("end.fetch_id").alias("to_fetch_id"),
        col("end.fetched_at").alias("valid_to"),
        (coalesce("end.position", col("last") + 1) - position).alias("n_fetches"),
        open_reason.alias("opened"),
    )


def _detect_index_changes(fetches: DataFrame) -> DataFrame:
    """Return two rows per ``fetch`` whose checksum changed: one with the previous checksum and one with its own."""
    previous = fetches.select(
        *REPO_KEY,
        (col("position") + 1).alias("position"),
        col("checksum").alias("previous"),
    )
    changed = fetches.join(previous, [*REPO_KEY, "position"], "left").where(
        ~col("checksum").eqNullSafe(col("previous"))
    )
    sides = posexplode(array("previous", "checksum")).alias("side", "checksum")
    return changed.select(
        *REPO_KEY, struct("position", "fetch_id", "fetched_at").alias("fetch"), sides
    )


def _detect_version_changes(index_changes: DataFrame, charts: DataFrame) -> DataFrame:
    """Return the versions whose ``digest`` differs from ``old_digest`` at each fetch. Null means "not listed"."""
    entries = posexplode(arrays_zip("version", "digest")).alias("place", "entry")
    old, new = (
        min_by(or_empty("entry.digest"), when(col("side") == side, col("place")))
        for side in (0, 1)
    )
    return (
        skew_safe_join(charts, index_changes, _INDEX_SNAPSHOT_KEY, "inner")
        .select(*CHART_KEY, "fetch", "side", entries)
        .groupBy(*CHART_KEY, or_empty("entry.version").alias("version"), "fetch")
        .agg(old.alias("old_digest"), new.alias("digest"))
        .where(~col("digest").eqNullSafe(col("old_digest")))
    )
