"""Patch and diff configuration values, and rebase them onto newer chart defaults."""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    to_json,
    when,
)

from chartroom.formats.edits import (
    Edit,
    common_line_count,
    apply_edits,
    parse_valid_edits,
)
from chartroom.formats.json_text import canonical_json
from chartroom.formats.trees import RawJson
from chartroom.functions.cells import convert_with_errors, flat_map_groups
from chartroom.functions.nodes import (
    get_json_at_pointer,
    address_to_pointer,
    parse_yaml_values,
    steps,
)
from chartroom.functions.text import null_if_empty, or_empty
from chartroom.keys import CHART_KEY, CHART_VERSION_KEY, RELEASE_KEY
from chartroom.operators.differences import diff_documents
from chartroom.operators.releases import get_current_revisions
from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.parallelism import rebalance, repartition_small_input
from chartroom.scaling.scratch import materialize

# Many releases share their defaults, so each task caches parsed defaults for about this many characters of YAML.
_MAX_CACHED_CHARS = 1 << 18


def patch_to_json(text: Column | str, edits: Column | str) -> Column:
    """Apply a list of (op, path, value_json) edits to a YAML document and return canonical JSON.

    Edits are applied sequentially. Returns null if the document is invalid.
    """
    return convert_with_errors(_patch, "string", text, to_json(edits))["value"]


def patch_values(requests: DataFrame) -> DataFrame:
    """Return the patched values of each request that has form edits."""
    edited = requests.where(col("edits").isNotNull()).select(
        "op_id", "values_yaml", "edits"
    )
    return repartition_small_input(edited).select(
        "op_id", patch_to_json("values_yaml", "edits").alias("values_json")
    )


def with_baseline(
    requests: DataFrame, releases: DataFrame, chart_files: DataFrame
) -> DataFrame:
    """Pair each install or upgrade with its diff baseline, as (op_id, baseline, old_text, new_text).

    The baseline is the 'deployed' values when upgrading a release with a non-empty config, and otherwise
    the 'defaults' of the requested chart version.
    """
    deployed = get_current_revisions(releases).select(
        *RELEASE_KEY,
        lit("upgrade").alias("action"),
        null_if_empty("config").alias("deployed")
    )
    defaults = chart_files.select(
        *CHART_VERSION_KEY, col("values_yaml").alias("defaults")
    )
    return skew_safe_join(
        skew_safe_join(requests, deployed, [*RELEASE_KEY, "action"]),
        defaults,
        CHART_VERSION_KEY,
    ).select(
        "op_id",
        when(col("deployed").isNotNull(), "deployed")
        .otherwise("defaults")
        .alias("baseline"),
        or_empty(coalesce("deployed", "defaults")).alias("old_text"),
        or_empty("values_yaml").alias("new_text"),
    )


def diff_values(pairs: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the topmost nodes at which ``new_text`` differs from ``old_text``, or one 'invalid' row."""
    changes = diff_documents(
        materialize(pairs.select(*key, "old_text", "new_text")), key
    )
    return changes.select(*key, _path(), "op", "old_json", "new_json")


def diff_lines(pairs: DataFrame) -> DataFrame:
    """Replace ``old_text`` and ``new_text`` with the line counts of a minimal diff between them."""
    counts_schema = "struct<lines_kept int, lines_removed int, lines_added int>"
    return (
        rebalance(pairs)
        .withColumn(
            "counts",
            convert_with_errors(_count_lines, counts_schema, "old_text", "new_text")[
                "value"
            ],
        )
        .select("*", "counts.*")
        .drop("counts", "old_text", "new_text")
    )


def rebase_values(outdated: DataFrame, chart_files: DataFrame) -> DataFrame:
    """Rebase each release's config onto newer defaults, adding ``outcome``, ``n_changes`` and ``values_json``.

    This is a three-way merge: the user's changes to the defaults of ``chart_version``, including
    removals, are replayed on the defaults of ``latest_version``. User changes take precedence on conflict.
    """
    releases = _with_defaults(outdated, chart_files)
    changes = (
        _diff_user_overrides(releases, ["new"])
        .withColumn("steps", steps(col("address")))
        .drop("address")
    )
    # Apply removals first, in descending path order, so that array indexes stay valid.
    replay_order = [
        when(col("member.op") == "remove", col("member.steps")).desc_nulls_last(),
        col("member.steps"),
    ]
    merged = _apply_to_new_defaults(
        releases, changes, _replay, "n_changes int, values_json string", replay_order
    )
    outcome = (
        when(col("new_defaults").isNull(), "no_defaults")
        .when(col("values_json").isNull(), "invalid")
        .otherwise("ok")
    )
    rebased = releases.join(merged.hint("merge"), RELEASE_KEY, "left")
    return rebased.select(
        *outdated.columns, outcome.alias("outcome"), "n_changes", "values_json"
    )


def rebase_conflicts(outdated: DataFrame, chart_files: DataFrame) -> DataFrame:
    """Find the settings that the user and the new chart version both changed, to different values.

    :func:`rebase_values` keeps the user's value for these, so they should be reviewed before upgrading.
    A null JSON column means that the setting is absent. Releases that cannot be rebased produce no rows.
    """

    def lookup_three_way_values(
        defaults: dict, changes: Iterator[dict]
    ) -> Iterator[tuple]:
        for change in changes:
            yield change["path"], change["old_json"], get_json_at_pointer(
                defaults, change["path"]
            ), change["new_json"]

    releases = _with_defaults(outdated, chart_files)
    changes = _diff_user_overrides(releases, ["old", "new"]).where(
        col("op") != "invalid"
    )
    result_schema = "path string, old_default_json string, new_default_json string, user_json string"
    changes_by_path = changes.select(*RELEASE_KEY, _path(), "old_json", "new_json")
    settings = _apply_to_new_defaults(
        releases, changes_by_path, lookup_three_way_values, result_schema
    )
    equals_new_default = col("new_default_json").eqNullSafe
    conflicts = settings.where(
        ~equals_new_default(col("old_default_json"))
        & ~equals_new_default(col("user_json"))
    )
    return skew_safe_join(conflicts, releases.select(outdated.columns), RELEASE_KEY)


def customised_settings(releases: DataFrame) -> DataFrame:
    """For each chart setting, count the deployed releases that override it and find the most common override."""
    deployed = get_current_revisions(releases).where(col("status") == "DEPLOYED")
    key = [*RELEASE_KEY, "chart_name"]
    pairs = materialize(
        deployed.select(*key, "chart_values", "config").toDF(
            *key, "old_text", "new_text"
        )
    )
    changes = diff_documents(pairs, key, ["new"])
    valid_pairs = pairs.join(
        changes.where(col("op") == "invalid"), RELEASE_KEY, "left_anti"
    )
    totals = valid_pairs.groupBy("chart_name").agg(count("*").alias("chart_releases"))
    settings = (
        changes.where(col("op").isin("add", "replace"))
        .groupBy("chart_name", _path(), "new_json")
        .count()
        .groupBy("chart_name", "path")
        .agg(
            F.sum("count").alias("n_releases"),
            count("*").alias("n_values"),
            min_by("new_json", struct(-col("count"), "new_json")).alias(
                "top_value_json"
            ),
        )
    )
    return skew_safe_join(settings, totals, ["chart_name"]).select(
        "chart_name",
        "path",
        "n_releases",
        "chart_releases",
        "n_values",
        "top_value_json",
    )


def _with_defaults(outdated: DataFrame, chart_files: DataFrame) -> DataFrame:
    """Add the default values of the installed and latest versions, or null where they are not stored."""
    for version_column, defaults_column in (
        ("chart_version", "old_defaults"),
        ("latest_version", "new_defaults"),
    ):
        files = chart_files.select(
            *CHART_KEY,
            col("version").alias(version_column),
            col("values_yaml").alias(defaults_column)
        )
        outdated = skew_safe_join(outdated, files, [*CHART_KEY, version_column])
    return materialize(outdated)


def _diff_user_overrides(releases: DataFrame, sides: Sequence[str]) -> DataFrame:
    """Diff each release's config against its old defaults, skipping releases without new defaults."""
    pairs = releases.dropna(subset="new_defaults").select(
        *RELEASE_KEY, "old_defaults", "config"
    )
    return diff_documents(
        pairs.toDF(*RELEASE_KEY, "old_text", "new_text"), RELEASE_KEY, sides
    )


def _apply_to_new_defaults(
    releases: DataFrame,
    changes: DataFrame,
    func: Callable,
    result_schema: str,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Flat-map ``func`` over each release's parsed new defaults and streamed changes, skipping invalid defaults."""
    defaults_cache: dict[str, dict | None] = {}

    def process_release(text: str, release_changes: Iterator[dict]) -> Iterator[tuple]:
        if text not in defaults_cache:
            if sum(map(len, defaults_cache)) > _MAX_CACHED_CHARS:
                defaults_cache.clear()
            try:
                defaults_cache[text] = parse_yaml_values(text)
            except ValueError:
                defaults_cache[text] = None
        if defaults_cache[text] is not None:
            yield from func(defaults_cache[text], release_changes)

    defaults = releases.select(*RELEASE_KEY, "new_defaults").dropna(
        subset="new_defaults"
    )
    return flat_map_groups(
        defaults, changes, RELEASE_KEY, process_release, result_schema, order
    )


def _replay(defaults: dict, changes: Iterator[dict]) -> Iterator[tuple]:
    op_counts = Counter()

    def to_edit(change: dict) -> Edit:
        op_counts[change["op"]] += 1
        path = [step["key"] for step in change["steps"]] or [""]
        new_json = change["new_json"]
        return Edit(
            "set" if new_json else "delete",
            path,
            None if new_json in (None, "null") else RawJson(new_json),
        )

    merged = apply_edits(defaults, map(to_edit, changes))
    if not op_counts["invalid"]:
        yield op_counts.total(), canonical_json(merged)


def _path() -> Column:
    return address_to_pointer(col("address")).alias("path")


def _patch(text: str | None, edits_json: str | None) -> str:
    return canonical_json(
        apply_edits(
            parse_yaml_values(text), parse_valid_edits(json.loads(edits_json or "[]"))
        )
    )


def _count_lines(old_text: str, new_text: str) -> tuple[int, int, int]:
    old_lines, new_lines = (
        text.removesuffix("\n").split("\n") if text else []
        for text in (old_text, new_text)
    )
    n_unchanged = common_line_count(old_lines, new_lines)
    return n_unchanged, len(old_lines) - n_unchanged, len(new_lines) - n_unchanged
