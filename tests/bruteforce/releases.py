"""Brute-force reference implementations of the release history, manifest, health and permission jobs."""

from collections import Counter
from functools import cache
from types import SimpleNamespace

from tests.bruteforce.catalog import precedence
from tests.bruteforce.documents import (
    INVALID,
    canonical,
    get_nested,
    from_base64,
    load_all,
    load_json,
)
from tests.bruteforce.tables import group_by_key, get_release_key

_READY_COUNTS = {
    "Deployment": ("availableReplicas", "replicas"),
    "StatefulSet": ("readyReplicas", "replicas"),
    "DaemonSet": ("numberReady", "currentNumberScheduled"),
}
_CATEGORIES = [*_READY_COUNTS, "Service", "Ingress", "Secret"]


def build_release_histories(releases, release_ops) -> dict:
    """Replay the operations and return each release's revisions by number. release_ops must already be sorted."""
    histories = {}
    for row in releases:
        content = row.chart_name, row.chart_version, row.config
        stored = SimpleNamespace(
            status=row.status, content=content, op_id=None, target=None
        )
        histories.setdefault(get_release_key(row), {})[row.revision] = stored
    for op in [op for op in release_ops if op.succeeded is not None]:
        history = histories.setdefault(get_release_key(op), {})
        latest_revision = max(history, default=0)
        content = (op.chart_name, op.version, op.values_yaml)
        target = None
        if op.action == "delete" and op.succeeded and history:
            history[latest_revision].status = "DELETED"
            if op.purge:
                history.clear()
            continue
        if op.action == "rollback" and op.succeeded and op.target_revision in history:
            content = history[op.target_revision].content
            target = op.target_revision
        elif op.action == "upgrade":
            if not history or history[latest_revision].status == "DELETED":
                continue
        elif not (op.action == "install" and op.succeeded and not history):
            continue
        for previous in history.values():
            if op.succeeded and previous.status == "DEPLOYED":
                previous.status = "SUPERSEDED"
        status = "DEPLOYED" if op.succeeded else "FAILED"
        history[latest_revision + 1] = SimpleNamespace(
            status=status, content=content, op_id=op.op_id, target=target
        )
    return {release: history for release, history in histories.items() if history}


def apply_release_ops(tables):
    for release, history in build_release_histories(
        tables.releases, tables.release_ops
    ).items():
        yield from (
            (*release, revision, row.status, *row.content, row.op_id)
            for revision, row in history.items()
        )


def rollback_origins(tables):
    for release, history in build_release_histories(
        tables.releases, tables.release_ops
    ).items():
        for revision, row in history.items():
            origin, hops = revision, 0
            while history[origin].target is not None:
                origin, hops = history[origin].target, hops + 1
            if hops:
                yield *release, revision, row.op_id, row.target, origin, hops, history[
                    origin
                ].content[1]


def stream_release_state(tables):
    for release, history in build_release_histories(
        tables.releases, tables.release_ops
    ).items():
        latest = history[max(history)]
        deployed_revision = max(
            (revision for revision, row in history.items() if row.status == "DEPLOYED"),
            default=None,
        )
        yield *release, max(history), latest.status, *latest.content[:2], len(
            history
        ), deployed_revision


@cache
def objects_of(manifest: str | None, namespace: str) -> list | None:
    """Return ((api_version, kind, namespace, name), body) for each manifest object, or None for invalid YAML."""

    def flatten_objects(documents):
        for document in [
            document
            for document in documents
            if isinstance(document, dict) and document.get("kind")
        ]:
            yield from (
                flatten_objects(document["items"])
                if isinstance(document.get("items"), list)
                else [document]
            )

    documents = load_all(manifest or "")
    return (
        None
        if documents is INVALID
        else [
            (_resource_key(obj, namespace), obj) for obj in flatten_objects(documents)
        ]
    )


def strict_types(manifest: str | None, namespace: str) -> list | None:
    documents = load_all(manifest or "")
    if documents is INVALID or not all(
        document is None or get_nested(document, "kind") for document in documents
    ):
        return None
    object_lists = [
        doc["items"] if isinstance(doc.get("items"), list) else [doc]
        for doc in documents
        if doc
    ]
    return [
        _resource_key(obj, namespace)[:3] for items in object_lists for obj in items
    ]


def manifest_objects(tables):
    for row in tables.releases:
        objects = objects_of(row.manifest, row.namespace)
        if objects is None:
            yield *get_release_key(row), row.revision, -1, *[None] * 6, True
        for ordinal, ((api_version, kind, namespace, name), _) in enumerate(
            objects or []
        ):
            api_root = "api/v1" if api_version == "v1" else f"apis/{api_version}"
            plural = "ingresses" if kind == "Ingress" else kind.lower() + "s"
            is_known_kind = kind in [*_CATEGORIES, "ClusterRole", "ConfigMap"]
            path = (
                f"{api_root}/namespaces/{namespace}/{plural}/{name}"
                if is_known_kind
                else None
            )
            category = kind if kind in _CATEGORIES else "other"
            yield *get_release_key(
                row
            ), row.revision, ordinal, api_version, kind, namespace, name, category, path, False


def image_inventory(tables):
    pod_spec_paths = {"Pod": [], "CronJob": ["jobTemplate", "spec", "template", "spec"]}
    image_usages = set()
    for release, row in tables.deployed().items():
        for key, obj in dict(objects_of(row.manifest, row.namespace) or []).items():
            pod_spec = get_nested(
                obj, "spec", *pod_spec_paths.get(key[1], ["template", "spec"])
            )
            for containers in (
                get_nested(pod_spec, "containers"),
                get_nested(pod_spec, "initContainers"),
            ):
                for container in containers if isinstance(containers, list) else []:
                    if (image := get_nested(container, "image")) and isinstance(
                        image, str
                    ):
                        image_usages.add(
                            (image, (release, row.namespace, row.chart_name, key))
                        )
    for image, usages in group_by_key(image_usages).items():
        name_and_tag, separator, digest = image.partition("@")
        name, tag = (
            name_and_tag.rsplit(":", 1)
            if ":" in name_and_tag.split("/")[-1]
            else (name_and_tag, None)
        )
        releases, namespaces, charts, _ = map(set, zip(*usages))
        yield image, name, tag, digest if separator else None, len(usages), len(
            releases
        ), len(namespaces), sorted(charts)


@cache
def observations(tables) -> dict:
    """Return the latest state of each release's objects that have watch events, in manifest order."""
    latest_events = {
        (event.api_version, event.kind, event.namespace, event.name): event
        for event in tables.watch_events
    }
    by_release = {release: [] for release in tables.current()}
    for release, row in tables.current().items():
        for ordinal, (key, _) in enumerate(
            objects_of(row.manifest, row.namespace) or []
        ):
            if event := latest_events.get(key):
                body = load_json(event.body)
                has_error = event.event_type == "ERROR" or not isinstance(body, dict)
                state = (
                    "deleted"
                    if event.event_type == "DELETED"
                    else "error" if has_error else "live"
                )
                observation = SimpleNamespace(
                    ordinal=ordinal, identity=key, event=event, state=state, body=body
                )
                by_release[release].append(observation)
    return by_release


def attach_live_state(tables):
    for release, objects in observations(tables).items():
        for obj in objects:
            body = obj.event.body if obj.state == "live" else None
            yield *release, obj.ordinal, *obj.identity, obj.state, obj.event.seq, obj.event.error, body


def release_secrets(tables):
    for release, objects in observations(tables).items():
        live_secrets = {
            obj.identity: obj.body
            for obj in objects
            if obj.identity[1] == "Secret" and obj.state == "live"
        }
        for (_, _, namespace, name), body in live_secrets.items():
            for key, encoded in get_nested(body, "data", default={}).items():
                decoded = from_base64(encoded)
                size = None if decoded is None else len(decoded)
                yield *release, namespace, name, body.get(
                    "type"
                ), key, decoded is not None, size, None


def resource_drift(tables):
    owners_by_resource = group_by_key(
        (key, "/".join(release))
        for release, row in tables.current().items()
        if row.status != "DELETED" and row.deleted_at is None
        for key, _ in objects_of(row.manifest, row.namespace) or []
    )
    state_rows = tables.result_of("stream_resource_state")
    states = {
        (row.api_version, row.kind, row.namespace, row.name): row.state
        for row in state_rows
    }
    kinds = {key[1] for key in owners_by_resource} & {key[1] for key in states}
    for key in {*owners_by_resource, *states}:
        owners = set(owners_by_resource[key])
        exists = states.get(key) in ("live", "error")
        if key[1] in kinds and len(owners) != int(exists):
            drift = "missing" if not exists else "contested" if owners else "unowned"
            yield *key, drift, min(owners, default=None), states.get(key)


def stream_release_health(tables):
    for release, row in tables.current().items():
        workloads = [
            obj
            for obj in observations(tables)[release]
            if obj.event.kind in _READY_COUNTS
        ]
        n_ready = sum(
            len(
                {
                    get_nested(obj.body, "status", field)
                    for field in _READY_COUNTS[obj.event.kind]
                }
            )
            == 1
            for obj in workloads
            if obj.state == "live"
        )
        health = "Ready" if n_ready == len(workloads) else "Not Ready"
        if row.deleted_at or row.status != "DEPLOYED":
            health = (
                "Deleted" if row.deleted_at else row.status.replace("_", " ").title()
            )
        yield *release, health, len(workloads), n_ready, max(
            (obj.event.seq for obj in workloads), default=None
        )


def release_health(tables):
    current = tables.current()
    return [
        (*row[:2], current[row[:2]].revision, *row[2:5])
        for row in stream_release_health(tables)
    ]


def access_urls(tables):
    for release, objects in observations(tables).items():
        urls = [
            (kind, obj.event.name, url, url != "Pending")
            for kind, get_urls in (
                ("Ingress", _ingress_urls),
                ("Service", _service_urls),
            )
            for obj in objects
            if obj.state == "live" and obj.event.kind == kind
            for url in get_urls(obj.body)
        ]
        yield from (
            (*release, position, *url) for position, url in enumerate(urls, start=1)
        )


def rollback_impact(tables):
    revisions = tables.revisions()
    for release, row in tables.current().items():
        target = revisions.get((*release, row.revision - 1))
        manifests = [
            objects_of(revision.manifest, row.namespace)
            for revision in (row, target or row)
        ]
        if row.deleted_at is None and None not in manifests:
            current, previous = (
                {key: canonical(body) for key, body in objects} for objects in manifests
            )
            for key in {key for key, _ in current.items() ^ previous.items()}:
                effect = (
                    "create"
                    if key not in current
                    else "delete" if key not in previous else "change"
                )
                yield *release, *key, target.revision, effect


def release_overview(tables):
    health = {row[:2]: row[2] for row in stream_release_health(tables)}
    urls = group_by_key((row[:2], row[5]) for row in access_urls(tables) if row[6])
    charts = group_by_key((chart.chart_name, chart) for chart in tables.charts)
    for release, row in tables.current().items():
        kinds = Counter(
            key[1] for key, _ in objects_of(row.manifest, row.namespace) or []
        )
        counts = [
            sum(kinds[kind] for kind in _READY_COUNTS),
            kinds["Service"],
            kinds["Ingress"],
            kinds["Secret"],
        ]
        counts.append(kinds.total() - sum(counts))
        update_state = (
            _update_state(row, charts[row.chart_name]) if row.app_version else None
        )
        details = (
            health[release],
            *counts,
            urls[release],
            update_state,
            row.revision > 1 and row.deleted_at is None,
        )
        yield *release, row.revision, row.chart_name, row.chart_version, *details


def release_resource_types(tables):
    for release, row in tables.current().items():
        resource_types = strict_types(row.manifest, row.namespace)
        if resource_types is None:
            yield *release, 0, None, None, None, None, True
        for position, ((api_version, kind, namespace), count) in enumerate(
            Counter(resource_types).items(), start=1
        ):
            yield *release, position, namespace, api_version, kind, count, False


@cache
def _grants_by_subject(tables) -> dict:
    return group_by_key((grant.subject, grant) for grant in tables.access_grants)


def find_missing_permissions(
    tables, subject: str, verbs: list, manifest: str | None, namespace: str
) -> list | None:
    """Return the permissions the subject lacks, or None if the manifest is invalid.

    Each row is (api_version, resource, namespace, cluster_wide, verbs).
    """
    resource_types = strict_types(manifest, namespace)
    missing = {}
    for api_version, kind, object_namespace in resource_types or []:
        api_resources = [
            api for api in tables.api_resources if api.api_version == api_version
        ]
        api = min(
            (api for api in api_resources if api.kind == kind),
            key=lambda api: api.ordinal,
            default=None,
        )
        if api_resources and not api:
            return None
        api_groups = (
            [""] if api_version == "v1" else [api_version, api_version.split("/")[0]]
        )
        for verb in verbs if api_resources else []:
            if not any(
                grant.verb in (verb, "*")
                and grant.api_group in (*api_groups, "*")
                and grant.resource in (api.resource, "*")
                and grant.namespace in (object_namespace, "*")
                for grant in _grants_by_subject(tables)[subject]
            ):
                key = (
                    api_version,
                    api.resource,
                    object_namespace if api.namespaced else "",
                    not api.namespaced,
                )
                missing.setdefault(key, set()).add(verb)
    return (
        None
        if resource_types is None
        else [
            (*key, sorted(denied, key=verbs.index)) for key, denied in missing.items()
        ]
    )


def forbidden_actions(tables):
    revisions = tables.revisions()
    current = tables.current()
    for op in tables.pending("install", "upgrade", "rollback", "get", "delete", "test"):
        verbs, source = {
            "install": (["create"], op),
            "upgrade": (["create", "update", "delete"], op),
            "rollback": (
                ["create", "update", "delete"],
                revisions.get((*get_release_key(op), op.target_revision)),
            ),
            "test": (
                ["create"],
                SimpleNamespace(manifest="{apiVersion: v1, kind: Pod}"),
            ),
        }.get(op.action, ([op.action], current.get(get_release_key(op))))
        rows = (
            find_missing_permissions(
                tables, op.subject, verbs, source.manifest, op.namespace
            )
            if source
            else []
        )
        if rows is None:
            yield op.op_id, "", "", "", None, None, True
        yield from ((op.op_id, *row, False) for row in rows or [])


def _resource_key(obj, namespace: str) -> tuple:
    api_version = get_nested(obj, "apiVersion", default="")
    kind = get_nested(obj, "kind", default="")
    return (
        api_version,
        kind,
        get_nested(obj, "metadata", "namespace") or namespace,
        get_nested(obj, "metadata", "name") or "",
    )


def _ingress_urls(body):
    tls_hosts = [
        host
        for tls in get_nested(body, "spec", "tls", default=[])
        for host in get_nested(tls, "hosts", default=[])
    ]
    for rule in get_nested(body, "spec", "rules", default=[]):
        host = get_nested(rule, "host", default="")
        for path in get_nested(rule, "http", "paths") or [{}]:
            yield f"{'https' if host in tls_hosts else 'http'}://{host}{get_nested(path, 'path', default='')}"


def _service_urls(body):
    if get_nested(body, "spec", "type") != "LoadBalancer":
        return
    endpoints = get_nested(body, "status", "loadBalancer", "ingress", default=[])
    if not endpoints:
        yield "Pending"
    for endpoint in endpoints:
        for port in [
            int(port["port"]) for port in get_nested(body, "spec", "ports", default=[])
        ]:
            for address in filter(
                None, (get_nested(endpoint, "hostname"), get_nested(endpoint, "ip"))
            ):
                yield {443: f"https://{address}", 80: f"http://{address}"}.get(
                    port, f"http://{address}:{port}"
                )


def _update_state(row, charts: list) -> str:
    def is_strict_semver(version: str) -> bool:
        core, _, prerelease = version.removeprefix("v").split("+")[0].partition("-")
        numeric_parts = [
            part for part in core.split(".") + prerelease.split(".") if part.isdigit()
        ]
        return (
            bool(precedence(version))
            and core.count(".") == 2
            and all(str(int(n)) == n for n in numeric_parts)
        )

    candidates = [
        (
            precedence(chart.versions[0]["version"]),
            chart.repo_name,
            chart.repo_namespace,
            chart.versions[0],
        )
        for chart in charts
        if (row.chart_version, row.app_version)
        in [(entry["version"], entry["app_version"]) for entry in chart.versions]
    ]
    if not candidates:
        return "no_match"
    if not all(
        map(
            is_strict_semver,
            [row.chart_version, *(candidate[3]["version"] for candidate in candidates)],
        )
    ):
        return "invalid_version"
    if precedence(row.chart_version) >= min(candidates)[0]:
        return "current"
    return (
        "chart_update"
        if min(candidates)[3]["app_version"] == row.app_version
        else "app_update"
    )
