"""Column expressions for Kubernetes objects: category, API path, readiness and addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_size,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    get,
    lit,
    lower,
    nullifzero,
    transform,
    when,
)

from chartroom.functions.json_objects import (
    is_json_object,
    parse_json_fields,
    parse_json_object,
)
from chartroom.functions.text import is_true, null_if_empty, or_empty

WORKLOAD_KINDS = ("Deployment", "StatefulSet", "DaemonSet")
CATEGORY_KINDS = (*WORKLOAD_KINDS, "Service", "Ingress", "Secret")

# Kinds whose plural name, and therefore API path, is known without querying the cluster.
_ADDRESSABLE_KINDS = (*CATEGORY_KINDS, "ClusterRole", "ConfigMap")

# Parse numbers as doubles because JSON may encode an integer as 3.0.
_WORKLOAD_SCHEMA = """status struct<
    replicas double, updatedReplicas double, availableReplicas double, readyReplicas double,
    currentNumberScheduled double, numberReady double
>"""
_SERVICE_SCHEMA = """
    spec struct<
        type string, clusterIP string,
        ports array<struct<port double, nodePort double, protocol string>>
    >,
    status struct<loadBalancer struct<ingress array<struct<hostname string, ip string>>>>
"""
_INGRESS_SCHEMA = """spec struct<
    rules array<struct<host string, http struct<paths array<struct<path string>>>>>,
    tls array<struct<hosts array<string>>>
>"""

# Placeholder shown for a load balancer that has not been assigned an address yet.
PENDING_ADDRESS = "Pending"


def category(kind: Column) -> Column:
    """Return the kind if the application view has a section for it, otherwise 'other'."""
    return when(kind.isin(*CATEGORY_KINDS), kind).otherwise("other")


def api_path(
    api_version: Column, kind: Column, namespace: Column, name: Column
) -> Column:
    """Build the object's Kubernetes API path, or return null if the kind's plural name is unknown."""
    root = when(api_version == "v1", "api").otherwise("apis")
    plural = concat(lower(kind), when(kind.endswith("s"), "es").otherwise("s"))
    path = concat_ws("/", root, api_version, lit("namespaces"), namespace, plural, name)
    return when(kind.isin(*_ADDRESSABLE_KINDS), path)


def observed_state(event_type: Column, body: Column) -> Column:
    """Derive an object's state from a watch event: 'deleted', 'error' or 'live'."""
    return (
        when(event_type == "DELETED", "deleted")
        .when((event_type == "ERROR") | ~is_json_object(body), "error")
        .otherwise("live")
    )


def parse_workload(body: Column | str) -> Column:
    """Parse a workload body into a struct with replica counts in ``status``; null if it is not a JSON object."""
    return parse_json_object(body, _WORKLOAD_SCHEMA)


def replica_counts(kind: Column, status: Column) -> tuple[Column, Column]:
    """Return a workload's desired and available replica counts, each null if missing from the status."""
    desired = when(kind == "DaemonSet", status["currentNumberScheduled"]).otherwise(
        status["replicas"]
    )
    available = (
        when(kind == "Deployment", status["availableReplicas"])
        .when(kind == "StatefulSet", status["readyReplicas"])
        .otherwise(status["numberReady"])
    )
    return desired, available


def is_ready(kind: Column, status: Column) -> Column:
    """Check whether the desired and available counts are equal. Null-safe: null matches null, but not 0."""
    desired, available = replica_counts(kind, status)
    return desired.eqNullSafe(available)


def parse_service(body: Column | str) -> Column:
    """Parse a Service body into the struct expected by the Service functions below."""
    return parse_json_fields(body, _SERVICE_SCHEMA)


def parse_ingress(body: Column | str) -> Column:
    """Parse an Ingress body into the struct expected by :func:`ingress_urls`."""
    return parse_json_fields(body, _INGRESS_SCHEMA)


def external_address(service: Column) -> Column:
    """Return a load balancer's first address, 'Pending' if it has none, or 'None' for other Service types."""
    endpoint = get(_load_balancer_ingress(service), 0)
    address = coalesce(
        null_if_empty(endpoint["hostname"]),
        null_if_empty(endpoint["ip"]),
        lit(PENDING_ADDRESS),
    )
    return when(_is_load_balancer(service), address).otherwise("None")


def format_ports(service: Column) -> Column:
    """Format a Service's ports as a string, such as ``80:31000/TCP, 53/UDP``."""

    def format_port(port: Column) -> Column:
        numbers = concat_ws(
            ":",
            _to_integer_string(port["port"]),
            _to_integer_string(nullifzero(port["nodePort"])),
        )
        return concat_ws(
            "/", numbers, coalesce(null_if_empty(port["protocol"]), lit("TCP"))
        )

    return concat_ws(", ", transform(service["spec"]["ports"], format_port))


def service_urls(service: Column) -> Column:
    """Return a URL per load balancer address and port, ['Pending'] if it has no address, or null for other types."""

    def build_url(address: Column, port: Column) -> Column:
        scheme = when(port == 443, "https://").otherwise("http://")
        port_suffix = when(
            ~port.isin(80, 443), concat(lit(":"), _to_integer_string(port))
        )
        return concat(scheme, null_if_empty(address), or_empty(port_suffix))

    def build_endpoint_urls(endpoint: Column) -> Column:
        return _flat_map(
            service["spec"]["ports"],
            lambda port: F.array(
                build_url(endpoint["hostname"], port["port"]),
                build_url(endpoint["ip"], port["port"]),
            ),
        )

    endpoints = _load_balancer_ingress(service)
    urls = when(
        array_size(endpoints) > 0,
        array_compact(_flat_map(endpoints, build_endpoint_urls)),
    )
    return when(
        _is_load_balancer(service), urls.otherwise(F.array(lit(PENDING_ADDRESS)))
    )


def ingress_urls(ingress: Column) -> Column:
    """Return a URL for each Ingress rule and path, using https for hosts listed in its TLS configuration."""

    def build_rule_urls(rule: Column) -> Column:
        host = or_empty(rule["host"])
        paths = rule["http"]["paths"]["path"]
        has_tls = exists(
            ingress["spec"]["tls"], lambda tls: array_contains(tls["hosts"], host)
        )
        origin = concat(when(is_true(has_tls), "https://").otherwise("http://"), host)
        path_urls = transform(paths, lambda path: concat(origin, or_empty(path)))
        return when(array_size(paths) > 0, path_urls).otherwise(F.array(origin))

    return _flat_map(ingress["spec"]["rules"], build_rule_urls)


def _is_load_balancer(service: Column) -> Column:
    return service["spec"]["type"] == "LoadBalancer"


def _load_balancer_ingress(service: Column) -> Column:
    return service["status"]["loadBalancer"]["ingress"]


def _to_integer_string(number: Column) -> Column:
    return number.try_cast("bigint").cast("string")


def _flat_map(array: Column, function) -> Column:
    return flatten(transform(array, function))
