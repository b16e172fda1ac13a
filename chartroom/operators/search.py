"""Batch regular expression search over the catalog.

Testing every pattern against every chart would require a cross join. Instead, each pattern is reduced to its
rarest trigrams, at least one of which must appear in any match. An equi-join on those trigrams selects the
candidates, and the full pattern is evaluated only on those (see R. Cox, "Regular Expression Matching with a
Trigram Index"). A pattern with no required trigrams must scan its whole scope. It is replicated to each block
of charts, so that only its matches are shuffled.

Patterns proven cheap for every text in the catalog are evaluated in the JVM. The rest run in separate tasks
with a timeout, so a malicious pattern cannot block other searches.

Charts, postings and searches use sort-merge joins. Spark would estimate their size from the compressed files
without accounting for the explode, and broadcast millions of rows through the driver. Only a bounded set of
hash buckets may be broadcast.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    exists,
    explode,
    flatten,
    forall,
    isnull,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from chartroom.formats.dialects import PERL
from chartroom.formats.matching import ANY_LENGTH
from chartroom.functions.charts import latest, mirror_key
from chartroom.functions.patterns import as_pattern, with_matches
from chartroom.functions.text import is_blank, or_empty
from chartroom.keys import CHART_KEY
from chartroom.operators.listings import deduplicate_mirrors
from chartroom.scaling.keyed import skew_safe_join
from chartroom.scaling.parallelism import map_concurrently, repartition_small_input
from chartroom.scaling.scratch import materialize

SEARCH_KEY = ["pattern", "scope"]

# Number of hash buckets for required trigrams. Collisions retain extra postings but do not change the result.
TRIGRAM_SLOTS = 1 << 18

# A pattern token: an escape, a character class without nested classes, or a character.
_ESCAPE = r"\\[^A-Za-z0-9]|\\[dDsSwWbBAzZtnrf]"
_CLASS = rf"\[\^?+(?:{_ESCAPE}|[^\\\[\]])++\]"
_GROUP = rf"\((?:\?:|(?!\?))(?:{_ESCAPE}|{_CLASS}|[^\\\[()])*+\)"
_QUANTIFIER = r"(?:[*+?]|\{\d+(?:,\d*)?\})"
_TOKEN = rf"(?s)(?:{_ESCAPE}|{_CLASS}|{_GROUP}|[^\\\[(){{*+?]){_QUANTIFIER}*+"
_LITERAL_TOKEN = r"(?s)^(?:\\[^A-Za-z0-9]|[^\\.^$|])\z"

# Placeholders for non-literal tokens and for "|" during pattern parsing.
_GAP, _OR = "\n", "\r"


class SearchResults(NamedTuple):
    """Result rows in ``answers``, and failed searches in ``failed`` as (pattern, scope, outcome, problem)."""

    answers: DataFrame
    failed: DataFrame


def search_charts(
    charts: DataFrame, requests: DataFrame, show_duplicates: bool = False
) -> SearchResults:
    """Return the charts matching each distinct (pattern, scope) in ``requests``.

    Patterns are Perl-style, case-sensitive and unanchored. They are matched against the chart's name, description
    and repository name, and each keyword, source and maintainer name. An 'invalid' pattern returns no matches.

    A search is 'abandoned' if its pattern times out on any chart. Partial or empty results would be misleading,
    so it returns a single row with null chart columns.
    """
    searches = materialize(_parse_searches(requests))
    invalid = searches.where(col("problem").isNotNull()).select(
        *SEARCH_KEY, lit("invalid").alias("outcome"), "problem"
    )
    described = charts.select(
        *CHART_KEY,
        mirror_key().alias("latest_digest"),
        latest("version").alias("latest_version"),
        _searchable_texts().alias("texts"),
    )
    postings, length_bounds = map_concurrently(
        charts.sparkSession,
        lambda step: step(described, searches),
        [_build_trigram_postings, _get_length_bounds],
    )

    def select_results(evaluated: DataFrame) -> DataFrame:
        matches = evaluated.where("is_match").drop("is_match")
        deduplicated = (
            matches.distinct()
            if show_duplicates
            else deduplicate_mirrors(matches, within=SEARCH_KEY)
        )
        return deduplicated.select(*SEARCH_KEY, *CHART_KEY, "latest_version")

    (max_text_length, min_safe_length), safe_length = length_bounds, col(
        "regex.safe_length"
    )
    cheap_matches = _filter_regex_matches(
        _find_candidate_pairs(
            described, postings, searches.where(safe_length >= max_text_length)
        ),
        may_be_open=False,
    )
    if min_safe_length >= max_text_length:
        return SearchResults(select_results(cheap_matches), invalid)

    evaluated = _filter_regex_matches(
        _find_candidate_pairs(
            described, postings, searches.where(safe_length < max_text_length)
        ),
        True,
    )
    expensive_matches = materialize(
        evaluated.withColumn("turn", monotonically_increasing_id())
    )
    chart_id = concat_ws("/", *CHART_KEY)
    # After a timeout, the task leaves the pattern's remaining charts undecided too, so report the first one processed.
    problem = concat(
        lit("ran out of time on the chart "), min_by(chart_id, "turn")
    ).alias("problem")
    timed_out = (
        expensive_matches.where(isnull("is_match"))
        .groupBy(*SEARCH_KEY)
        .agg(lit("abandoned").alias("outcome"), problem)
    )
    results = select_results(
        cheap_matches.unionByName(
            skew_safe_join(
                expensive_matches.drop("turn"),
                timed_out.hint("merge"),
                SEARCH_KEY,
                "left_anti",
            )
        )
    )
    return SearchResults(
        results.unionByName(timed_out.select(*SEARCH_KEY), allowMissingColumns=True),
        invalid.union(timed_out),
    )


def required_trigrams(pattern: Column) -> Column:
    """Return the trigrams that a matching text must contain, for each top-level alternative of a valid pattern.

    Trigrams are extracted from runs of literal characters. The result is null if any alternative has no run of
    three literals, or if the pattern uses unsupported syntax.
    """

    def to_literal_or_placeholder(token: Column) -> Column:
        return (
            when(token.startswith("|"), _OR)
            .when(
                token.rlike(_LITERAL_TOKEN) & ~token.endswith(_OR), right(token, lit(1))
            )
            .otherwise(_GAP)
        )

    tokens = regexp_extract_all(pattern, lit(_TOKEN), 0)
    is_supported = array_join(tokens, "") == pattern
    trigrams = transform(
        split(array_join(transform(tokens, to_literal_or_placeholder), ""), _OR),
        _extract_trigrams,
    )
    return when(
        is_supported
        & forall(trigrams, lambda alternative_trigrams: size(alternative_trigrams) > 0),
        trigrams,
    )


def filter_by_name(
    entries: DataFrame, substrings: Sequence[str], column: str = "name"
) -> DataFrame:
    """Filter entries by case-insensitive substring match on the name, with one row per matching ``filter_text``."""
    name = lower(column)
    matched_substrings = F.filter(
        lit(list(dict.fromkeys(substrings))), lambda text: contains(name, lower(text))
    )
    return entries.select(explode(matched_substrings).alias("filter_text"), "*")


def _parse_searches(requests: DataFrame) -> DataFrame:
    """Parse each distinct search into a ``regex`` and its ``trigrams``, with any parse error in ``problem``."""
    scope = when(is_blank("repo_name"), "").otherwise(_repo_scope())
    return (
        requests.select(or_empty("pattern").alias("pattern"), scope.alias("scope"))
        .distinct()
        .withColumn("reading", as_pattern("pattern", PERL))
        .select(
            *SEARCH_KEY,
            col("reading.value").alias("regex"),
            col("reading.error").alias("problem"),
        )
        .withColumn("trigrams", required_trigrams(col("regex.regex")))
    )


def _get_length_bounds(described: DataFrame, searches: DataFrame) -> tuple[int, int]:
    """Return the maximum text length and the minimum safe length across all patterns."""
    text_lengths = described.select(
        array_max(transform("texts", length)).alias("length")
    )
    all_lengths = text_lengths.unionByName(
        searches.select("regex.safe_length"), allowMissingColumns=True
    )
    return all_lengths.agg(
        zeroifnull(F.max("length")), coalesce(F.min("safe_length"), lit(ANY_LENGTH))
    ).first()


def _filter_regex_matches(pairs: DataFrame, may_be_open: bool) -> DataFrame:
    """Return the pairs that match or timed out. Timed-out pairs have a null ``is_match``."""
    evaluated = with_matches(
        pairs, "found", col("texts"), array("regex"), may_be_open, gives_up=True
    )
    is_match = exists("found", lambda found: found).alias("is_match")
    return evaluated.select(
        *SEARCH_KEY, *CHART_KEY, "latest_digest", "latest_version", is_match
    ).where("is_match IS NOT FALSE")


def _find_candidate_pairs(
    described: DataFrame, postings: DataFrame, searches: DataFrame
) -> DataFrame:
    unindexed = searches.where(col("trigrams").isNull()).select(*SEARCH_KEY, "regex")
    return _join_by_trigram(described, postings, searches).unionByName(
        _join_by_scope(described, unindexed)
    )


def _build_trigram_postings(described: DataFrame, searches: DataFrame) -> DataFrame:
    """Build (chart, trigram) postings, limited to the hash buckets of the trigrams that the searches require."""
    bucket = pmod(F.hash("trigram"), lit(TRIGRAM_SLOTS))
    postings = repartition_small_input(described).select(
        *CHART_KEY,
        explode(_extract_trigrams(array_join("texts", _GAP))).alias("trigram"),
    )
    required_buckets = (
        searches.select(explode(flatten("trigrams")).alias("trigram"))
        .select(bucket.alias("slot"))
        .distinct()
    )
    return materialize(
        postings.join(required_buckets, bucket == col("slot"), "left_semi")
    )


def _join_by_trigram(
    described: DataFrame, postings: DataFrame, searches: DataFrame
) -> DataFrame:
    """Join each search to the charts in its scope that contain the rarest trigram of any of its alternatives."""
    alternatives = searches.select(
        *SEARCH_KEY, "regex", posexplode("trigrams").alias("alternative", "trigram")
    )
    trigram_counts = postings.groupBy("trigram").count()
    rarest_trigrams = (
        skew_safe_join(
            alternatives.withColumn("trigram", explode("trigram")),
            trigram_counts.hint("merge"),
            ["trigram"],
        )
        .groupBy(*SEARCH_KEY, "regex", "alternative")
        .agg(min_by("trigram", struct(zeroifnull("count"), "trigram")).alias("trigram"))
    )
    candidates = skew_safe_join(
        _explode_scopes(postings),
        rarest_trigrams.hint("merge"),
        ["scope", "trigram"],
        "inner",
    )
    return skew_safe_join(
        candidates.select(*CHART_KEY, *SEARCH_KEY, "regex"),
        described.hint("merge"),
        CHART_KEY,
        "inner",
    )


def _join_by_scope(described: DataFrame, searches: DataFrame) -> DataFrame:
    """Join each search to every chart in its scope. The catalog-wide scope is a hot key, so it is salted into blocks."""
    n_blocks = when(
        col("scope") == "", 4 * described.sparkSession.sparkContext.defaultParallelism
    ).otherwise(1)
    salted_charts = _explode_scopes(described).withColumn(
        "block", pmod(F.hash(*CHART_KEY), n_blocks)
    )
    replicated_searches = searches.withColumn(
        "block", explode(sequence(lit(0), n_blocks - 1))
    )
    return salted_charts.join(
        replicated_searches.hint("merge"), ["scope", "block"]
    ).drop("block")


def _explode_scopes(df: DataFrame) -> DataFrame:
    return df.withColumn("scope", explode(array(lit(""), _repo_scope())))


def _repo_scope() -> Column:
    return concat(or_empty("repo_namespace"), lit("/"), "repo_name")


def _searchable_texts() -> Column:
    fields = array(
        array("chart_name", "description", "repo_name"),
        "keywords",
        "sources",
        "maintainers.name",
    )
    return array_compact(flatten(array_compact(fields)))


def _extract_trigrams(text: Column) -> Column:
    """Return the distinct trigrams in ``text``, excluding any that span lines."""
    return array_distinct(regexp_extract_all(text, lit("(?d)(?=(...))."), 1))
