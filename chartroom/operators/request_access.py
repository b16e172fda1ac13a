"""Authorization for repository and service requests, whose required permissions depend only on the action.

There are only a few such permissions, so each grant is encoded as a bitmask of those it covers. Masks are
aggregated per subject and namespace, so a request joins to one row per scope regardless of the number of grants.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    col,
    concat,
    getbit,
    inline,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from chartroom.functions.text import is_blank
from chartroom.keys import REPO_KEY
from chartroom.operators.access import WILDCARD
from chartroom.scaling.keyed import skew_safe_join

# API versions for secrets, repositories and the service catalog.
CORE_API = "v1"
CATALOG_API = "catalog.cluster.example/v1alpha1"
SERVICES_API = "services.cluster.example/v1beta1"

# Maps each service action to its required verb and the resources that verb applies to.
SERVICE_ACTIONS = {
    "provision": ("create", ["serviceinstances"]),
    "deprovision": ("delete", ["serviceinstances"]),
    "bind": ("create", ["servicebindings"]),
    "unbind": ("delete", ["servicebindings"]),
    "resync_broker": ("patch", ["clusterservicebrokers"]),
    "view_instance": (
        "list",
        [
            "clusterserviceclasses",
            "clusterserviceplans",
            "serviceinstances",
            "servicebindings",
        ],
    ),
}


class _RequiredPermission(NamedTuple):
    verb: str
    resource: str
    api_version: str

    def is_covered(self) -> Column:
        """Return whether the row's grant covers this permission, ignoring the grant's namespace."""
        groups = (
            [""]
            if self.api_version == CORE_API
            else [self.api_version, self.api_version.partition("/")[0]]
        )
        return (
            col("verb").isin(self.verb, WILDCARD)
            & col("resource").isin(self.resource, WILDCARD)
            & col("api_group").isin(*groups, WILDCARD)
        )


def authorize_repo_requests(
    requests: DataFrame, repos: DataFrame, grants: DataFrame, system_namespace: str
) -> DataFrame:
    """Return a ``verdict`` for each create, delete or resync request: 'bad_request', 'forbidden' or 'allowed'.

    ``missing`` lists the subject's missing permissions as '<verb> <resource> <namespace>'. Creating a repository
    with credentials also creates their Secret, and deleting one also deletes the copy in ``system_namespace``.
    Requests are evaluated independently, whether or not the repository exists. A blank repository namespace or
    name is a bad request.
    """
    is_create, is_delete, is_resync = (
        col("action") == f"{action}_repo" for action in ("create", "delete", "resync")
    )
    delete_secret_copy = _RequiredPermission("delete", "secrets", CORE_API)
    required_when = {
        _RequiredPermission("create", "apprepositories", CATALOG_API): is_create,
        _RequiredPermission("get", "apprepositories", CATALOG_API): is_delete
        | is_resync,
        _RequiredPermission("delete", "apprepositories", CATALOG_API): is_delete,
        _RequiredPermission("update", "apprepositories", CATALOG_API): is_resync,
        _RequiredPermission("create", "secrets", CORE_API): is_create
        & (col("has_auth_header") | col("has_custom_ca")),
        delete_secret_copy: is_delete & col("has_copy"),
    }
    permissions = list(required_when)

    def describe_if_missing(permission: _RequiredPermission) -> Column:
        mask_col, namespace = (
            ("in_system", lit(system_namespace))
            if permission == delete_secret_copy
            else ("here", "repo_namespace")
        )
        is_missing = required_when[permission] & _lacks_permission(
            permissions, permission, mask_col, "everywhere"
        )
        return when(
            is_missing,
            concat(lit(f"{permission.verb} {permission.resource} "), namespace),
        )

    has_credentials = (
        col("auth_header_ref").isNotNull() | col("custom_ca_ref").isNotNull()
    )
    repos_with_secret_copy = repos.where(
        has_credentials & (col("repo_namespace") != system_namespace)
    )
    relevant_grants = _with_permission_mask(grants, permissions).where(
        col("covered") != 0
    )
    namespace_masks = relevant_grants.groupBy(
        "subject", col("namespace").alias("repo_namespace")
    ).agg(bit_or("covered").alias("here"))
    subject_masks = relevant_grants.groupBy("subject").agg(
        _namespace_permission_mask(WILDCARD).alias("everywhere"),
        _namespace_permission_mask(system_namespace).alias("in_system"),
    )
    enriched = skew_safe_join(
        requests,
        repos_with_secret_copy.select(*REPO_KEY, lit(True).alias("has_copy")),
        REPO_KEY,
    )
    enriched = skew_safe_join(
        skew_safe_join(enriched, namespace_masks, ["subject", "repo_namespace"]),
        subject_masks,
        ["subject"],
    )
    has_blank_key = is_blank("repo_namespace") | is_blank("repo_name")
    missing = when(has_blank_key, array()).otherwise(
        array_compact(array(*map(describe_if_missing, permissions)))
    )
    verdict = (
        when(has_blank_key, "bad_request")
        .when(size("missing") > 0, "forbidden")
        .otherwise("allowed")
    )
    return enriched.withColumn("missing", missing).select(
        "request_id", "subject", "action", verdict.alias("verdict"), "missing"
    )


def evaluate_service_permissions(grants: DataFrame) -> DataFrame:
    """Return whether each service action is ``allowed`` for each subject and namespace in ``grants``.

    ``missing`` lists the missing permissions as '<verb> <resource>'. Brokers, classes and plans are
    cluster-scoped, so only cluster-wide grants cover them.
    """
    permissions_by_action = {
        action: [
            _RequiredPermission(verb, resource, SERVICES_API)
            for resource in sorted(resources)
        ]
        for action, (verb, resources) in SERVICE_ACTIONS.items()
    }
    permissions = [
        permission
        for required in permissions_by_action.values()
        for permission in required
    ]

    def describe_if_missing(permission: _RequiredPermission) -> Column:
        mask_cols = (
            ["everywhere"]
            if permission.resource.startswith("cluster")
            else ["everywhere", "here"]
        )
        return when(
            _lacks_permission(permissions, permission, *mask_cols),
            f"{permission.verb} {permission.resource}",
        )

    access_checks = (
        struct(
            lit(action).alias("action"),
            array_compact(array(*map(describe_if_missing, required))).alias("missing"),
        )
        for action, required in permissions_by_action.items()
    )
    grants_with_mask = _with_permission_mask(grants, permissions)
    namespace_masks = grants_with_mask.groupBy("subject", "namespace").agg(
        bit_or("covered").alias("here")
    )
    cluster_grants = grants_with_mask.where(col("namespace") == WILDCARD)
    cluster_masks = cluster_grants.groupBy("subject").agg(
        bit_or("covered").alias("everywhere")
    )
    return (
        skew_safe_join(namespace_masks, cluster_masks, ["subject"])
        .select("subject", "namespace", inline(array(*access_checks)))
        .select(
            "subject",
            "namespace",
            "action",
            (size("missing") == 0).alias("allowed"),
            "missing",
        )
    )


def _with_permission_mask(
    grants: DataFrame, permissions: Sequence[_RequiredPermission]
) -> DataFrame:
    bits = (
        when(permission.is_covered(), 1 << index).otherwise(0)
        for index, permission in enumerate(permissions)
    )
    return grants.withColumn("covered", sum(bits))


def _namespace_permission_mask(namespace: str) -> Column:
    return bit_or(when(col("namespace") == namespace, col("covered")))


def _lacks_permission(
    permissions: Sequence[_RequiredPermission],
    permission: _RequiredPermission,
    *mask_cols: str,
) -> Column:
    return (
        sum(
            getbit(zeroifnull(mask_col), lit(permissions.index(permission)))
            for mask_col in mask_cols
        )
        == 0
    )
