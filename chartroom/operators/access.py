"""RBAC checks: the permissions each request requires and the namespaces each subject can access."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    bit_or,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    map_from_entries,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from chartroom.keys import RELEASE_KEY, REVISION_KEY
from chartroom.operators.releases import get_current_revisions
from chartroom.scaling.keyed import first_per_key, skew_safe_join
from chartroom.scaling.parallelism import rebalance
from chartroom.sources.logs import DEPLOY_ACTIONS
from chartroom.sources.manifests import (
    PARSED_MANIFEST,
    strict_objects,
    with_parsed_manifest,
)

WILDCARD = "*"

# The verbs to check, in reporting order, and the verbs that each action requires
# on every affected object.
VERBS = ("create", "update", "delete", "get")
ACTION_VERBS = {
    "install": ["create"],
    "upgrade": ["create", "update", "delete"],
    "rollback": ["create", "update", "delete"],
    "get": ["get"],
    "delete": ["delete"],
    "test": ["create"],
}

# A release test's only effect on the cluster is to create pods.
_TEST_MANIFEST = "apiVersion: v1\nkind: Pod\n"

_OBJECT_TYPE = ["object_namespace", "api_version", "kind"]

# Verb sets are encoded as bitmasks so that they can be merged with a plain hash aggregation.
_VERB_BITS = {verb: 1 << index for index, verb in enumerate(VERBS)}


def get_release_resource_types(releases: DataFrame) -> DataFrame:
    """Return the distinct object types in each current manifest in order of appearance, using strict parsing."""
    # Each group is bounded by one manifest, so the aggregation and the window can share a shuffle.
    position = row_number().over(
        Window.partitionBy(*RELEASE_KEY).orderBy("first_ordinal")
    )
    error = col("error")
    return (
        _parse_objects_strict(get_current_revisions(releases), RELEASE_KEY)
        .repartition(*RELEASE_KEY)
        .groupBy(*RELEASE_KEY, *_OBJECT_TYPE, "error")
        .agg(F.min("ordinal").alias("first_ordinal"), count("*").alias("n_objects"))
        .select(
            *RELEASE_KEY,
            when(error, 0).otherwise(position).alias("position"),
            *_OBJECT_TYPE,
            when(~error, col("n_objects")).alias("n_objects"),
            error,
        )
    )


def with_affected_manifest(requests: DataFrame, releases: DataFrame) -> DataFrame:
    """Resolve the manifest each request affects, returning (op_id, subject, action, namespace, manifest).

    Installs and upgrades supply their own manifest, and tests use a fixed Pod manifest. Other requests
    use a stored revision and are dropped if it does not exist.
    """
    action = col("action")
    columns = ["op_id", "subject", "action", "namespace", "manifest"]
    inline_requests = requests.where(action.isin(*DEPLOY_ACTIONS, "test")).withColumn(
        "manifest", when(action == "test", _TEST_MANIFEST).otherwise(col("manifest"))
    )
    lookup_requests = requests.where(action.isin("rollback", "get", "delete")).drop(
        "manifest"
    )
    with_revision = skew_safe_join(
        lookup_requests,
        get_current_revisions(releases.select(*REVISION_KEY)),
        RELEASE_KEY,
    ).withColumn(
        "revision",
        when(action == "rollback", col("target_revision")).otherwise(col("revision")),
    )
    with_manifest = skew_safe_join(
        with_revision, releases.select(*REVISION_KEY, "manifest"), REVISION_KEY, "inner"
    )
    return inline_requests.select(columns).unionByName(
        rebalance(with_manifest.select(columns))
    )


def get_requester_grants(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Filter grants to the subjects in ``requests`` to avoid expanding other subjects' wildcards."""
    return skew_safe_join(
        grants, requests.select("subject").distinct(), ["subject"], "left_semi"
    )


def forbidden_actions(
    requests: DataFrame,
    key_cols: Sequence[str],
    api_resources: DataFrame,
    grants: DataFrame,
) -> DataFrame:
    """Return the verbs that each request's subject is missing, per API version, resource and namespace.

    ``requests`` must have ``key_cols``, subject, action, namespace and manifest. A request whose manifest is
    invalid or references a kind that its API version does not serve yields a single ``error`` row instead.

    Joining on subject alone would pair every requirement of a hot subject with all of its grants. Instead,
    grants are aggregated by subject and namespace, and each requirement is checked with two equi-joins: one
    on its own namespace and, if verbs are still missing, one on the wildcard namespace.
    """
    served_resources = first_per_key(api_resources, ["api_version", "kind"], "ordinal")
    requirements = _resolve_required_resources(
        requests, key_cols, served_resources
    ).withColumnRenamed("needed", "missing")
    permissions = _collect_permission_rules(grants, served_resources)
    is_wildcard = col("object_namespace") == WILDCARD
    error, missing = col("error"), col("missing")
    unmet_requirements = _subtract_granted_verbs(
        requirements, permissions.where(~is_wildcard), ["subject", "object_namespace"]
    )
    forbidden = (
        _subtract_granted_verbs(
            unmet_requirements, permissions.where(is_wildcard), ["subject"]
        )
        # Each request is bounded by one manifest, so the window and later aggregations can share a shuffle.
        .repartition(*key_cols).withColumn(
            "error", bool_or(error).over(Window.partitionBy(*key_cols))
        )
    )
    scope = when(col("cluster_wide"), "").otherwise(col("object_namespace"))
    resource_cols = {
        "api_version": col("api_version"),
        "resource": col("resource"),
        "object_namespace": scope,
    }
    verbs = array(
        *(
            when(bit_or(missing).bitwiseAND(bit) != 0, verb)
            for verb, bit in _VERB_BITS.items()
        )
    )
    return (
        forbidden.withColumns(
            {
                name: when(error, "").otherwise(value)
                for name, value in resource_cols.items()
            }
        )
        .groupBy(*key_cols, *resource_cols, error)
        .agg(
            when(~error, bool_or("cluster_wide")).alias("cluster_wide"),
            when(~error, array_compact(verbs)).alias("verbs"),
        )
    )


def get_secret_readers(grants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the subjects that can read secrets in all namespaces, and (subject, namespace) pairs for other readers."""
    secret_grants = grants.where(
        col("verb").isin("get", WILDCARD)
        & col("api_group").isin("", WILDCARD)
        & col("resource").isin("secrets", WILDCARD)
    ).select("subject", "namespace")
    global_readers = (
        secret_grants.where(col("namespace") == WILDCARD).select("subject").distinct()
    )
    return global_readers, skew_safe_join(
        secret_grants.distinct(), global_readers, ["subject"], "left_anti"
    )


def get_allowed_namespaces(grants: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Return the namespaces each subject can access, based on permission to read secrets.

    A subject with global access gets a row for every namespace. To distribute this fan-out, namespaces
    are hashed into buckets and the subject is replicated to each bucket. The partition count is
    set explicitly because Spark would otherwise derive it from the small input size.
    """
    global_readers, scoped_readers = get_secret_readers(grants)
    n_partitions = grants.sparkSession.sparkContext.defaultParallelism
    n_buckets = 8 * n_partitions
    bucketed = namespaces.withColumn(
        "bucket", pmod(xxhash64("namespace"), lit(n_buckets)).cast("int")
    )
    replicated = global_readers.withColumn(
        "bucket", explode(sequence(lit(0), lit(n_buckets - 1)))
    )
    global_access = bucketed.repartition(n_partitions, "bucket").join(
        replicated.repartition(n_partitions, "bucket"), "bucket"
    )
    scoped_access = skew_safe_join(
        scoped_readers, namespaces, ["namespace"], "left_semi"
    )
    return global_access.select(
        "subject", "namespace", lit(True).alias("everywhere")
    ).unionByName(
        scoped_access.select("subject", "namespace", lit(False).alias("everywhere"))
    )


def _parse_objects_strict(
    manifests: DataFrame, passthrough_cols: Sequence[str], once_per_type: bool = False
) -> DataFrame:
    """Explode manifests into object types, keeping ``passthrough_cols``. An invalid manifest yields one ``error`` row."""
    objects = strict_objects(col(PARSED_MANIFEST)["value"], col("namespace"))
    if once_per_type:
        objects = array_distinct(
            transform(objects, lambda obj: obj.dropFields("name", "body"))
        )
    return (
        with_parsed_manifest(manifests, passthrough_cols)
        .withColumn("objects", objects)
        .withColumn("error", col("objects").isNull())
        .select(
            *passthrough_cols,
            "error",
            posexplode_outer("objects").alias("ordinal", "object"),
        )
        .where(col("error") | col("ordinal").isNotNull())
        .select(
            *passthrough_cols,
            "error",
            "ordinal",
            *(f"object.{name}" for name in _OBJECT_TYPE),
        )
    )


def _resolve_required_resources(
    requests: DataFrame, key_cols: Sequence[str], served_resources: DataFrame
) -> DataFrame:
    """Map each request's object types to API resources, skipping API versions that are not served."""
    kinds_by_version = served_resources.groupBy("api_version").agg(
        map_from_entries(
            collect_list(struct("kind", struct("resource", "namespaced")))
        ).alias("kinds")
    )
    passthrough_cols = list(
        dict.fromkeys([*key_cols, "subject", "namespace", "needed"])
    )
    with_verbs = requests.withColumn("needed", _verb_mask("action", ACTION_VERBS))
    objects = _parse_objects_strict(with_verbs, passthrough_cols, once_per_type=True)
    resource_info = try_element_at("kinds", col("kind"))
    return (
        skew_safe_join(objects, kinds_by_version, ["api_version"])
        .where(col("error") | col("kinds").isNotNull())
        .select(
            *key_cols,
            "subject",
            "needed",
            "api_version",
            resource_info["resource"].alias("resource"),
            "object_namespace",
            (~resource_info["namespaced"]).alias("cluster_wide"),
            resource_info.isNull().alias("error"),
        )
    )


def _collect_permission_rules(
    grants: DataFrame, served_resources: DataFrame
) -> DataFrame:
    """Aggregate distinct ``rules`` by subject and namespace, leaving wildcard namespaces unexpanded.

    Only rules that match a served resource are kept, so row size is bounded by the size of the API.
    """
    resource_patterns = (
        served_resources.select("api_version", "resource")
        .withColumn("api_group", explode(_matching_api_groups()))
        .withColumn("named_resource", explode(array("resource", lit(WILDCARD))))
    )
    rules = grants.where(col("verb").isin(WILDCARD, *VERBS)).select(
        "subject",
        "api_group",
        col("resource").alias("named_resource"),
        col("namespace").alias("object_namespace"),
        _verb_mask("verb", {WILDCARD: VERBS} | {verb: [verb] for verb in VERBS}).alias(
            "granted"
        ),
    )
    return (
        skew_safe_join(
            rules, resource_patterns, ["api_group", "named_resource"], "inner"
        )
        .groupBy("subject", "object_namespace")
        .agg(
            collect_set(struct("api_group", "named_resource", "granted")).alias("rules")
        )
    )


def _subtract_granted_verbs(
    requirements: DataFrame, permissions: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Clear granted verbs from each ``missing`` bitmask and drop satisfied requirements, keeping error rows."""
    resource = col("resource")
    missing = col("missing")

    def clear_granted_bits(mask: Column, rule: Column) -> Column:
        matches_resource = resource.isNotNull() & rule["named_resource"].isin(
            resource, WILDCARD
        )
        rule_applies = matches_resource & array_contains(
            _matching_api_groups(), rule["api_group"]
        )
        return when(
            rule_applies, mask.bitwiseAND(bitwise_not(rule["granted"]))
        ).otherwise(mask)

    return (
        skew_safe_join(requirements, permissions.select(*join_keys, "rules"), join_keys)
        .withColumn(
            "missing",
            coalesce(aggregate("rules", missing, clear_granted_bits), missing),
        )
        .where(col("error") | (missing != 0))
        .drop("rules")
    )


def _matching_api_groups() -> Column:
    """Return the grant ``api_group`` values that match a row's ``api_version``."""
    api_version = col("api_version")
    wildcard = lit(WILDCARD)
    return when(api_version == "v1", array(lit(""), wildcard)).otherwise(
        array(api_version, substring_index(api_version, "/", 1), wildcard)
    )


def _verb_mask(column: str, verb_mapping: Mapping[str, Sequence[str]]) -> Column:
    """Map a column's values to verb bitmasks using ``verb_mapping``."""
    value = col(column)
    return coalesce(
        *(
            when(value == name, sum(map(_VERB_BITS.get, verbs)))
            for name, verbs in verb_mapping.items()
        )
    )
