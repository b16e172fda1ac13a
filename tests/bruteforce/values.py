"""Brute-force reference implementations for configuration values, their validation, and related checks."""

import copy
import re
from collections import Counter
from functools import reduce

from tests.bruteforce import catalog, releases
from tests.bruteforce.documents import (
    INVALID,
    MISSING,
    to_json_pointer,
    canonical,
    children,
    get_nested,
    from_base64,
    load_json,
    load_values,
    type_name,
)
from tests.bruteforce.tables import get_chart_key, group_by_key, get_release_key

_SETTINGS = [
    (["replicaCount"], 1.0),
    (["service", "type"], "ClusterIP"),
    (["ingress", "enabled"], True),
    (["auth", "user"], "guest"),
    (["extraEnv", "0", "name"], None),
    (["podLabels", "metrics.example/scrape"], "false"),
    (["resources"], {}),
]


def edit_at_path(node, path: list, value):
    """Return a copy of ``node`` with ``path`` set to ``value``, or removed if the value is MISSING."""
    if not path:
        return value
    segment, rest = path[0], path[1:]
    if node is None or node is MISSING:
        return (
            node if value is MISSING else {segment: edit_at_path(MISSING, rest, value)}
        )
    if isinstance(node, dict):
        merged = {
            **node,
            segment: edit_at_path(node.get(segment, MISSING), rest, value),
        }
        return {key: child for key, child in merged.items() if child is not MISSING}
    if isinstance(node, list) and re.fullmatch("[0-9]+", segment):
        items = [*node, MISSING]
        index = min(int(segment), len(node))
        items[index] = edit_at_path(items[index], rest, value)
        return [item for item in items if item is not MISSING]
    return node


def patch_document(document: dict, edits: list) -> dict:
    for edit in filter(None, edits):
        value = {"set": load_json(edit["value_json"]), "delete": MISSING}.get(
            edit["op"], INVALID
        )
        if value is not INVALID and edit["path"] and None not in edit["path"]:
            document = edit_at_path(document, edit["path"], value)
    return document


def iter_changes(old, new, path=()):
    """Yield (path, old, new) for the topmost differing nodes, with array indexes as integers."""
    if isinstance(old, dict | list) and type(old) is type(new):
        old_children = children(old)
        new_children = children(new)
        for key in {*old_children, *new_children}:
            segment = int(key) if isinstance(old, list) else key
            yield from iter_changes(
                old_children.get(key, MISSING),
                new_children.get(key, MISSING),
                (*path, segment),
            )
    elif old is MISSING or new is MISSING or canonical(old) != canonical(new):
        yield path, old, new


def violations(value, schema, path=()):
    if not isinstance(schema, dict):
        return
    kind = type_name(value)
    allowed_types = schema.get("type", kind)
    value_types = {kind, "integer" if kind == "number" and value.is_integer() else kind}
    checks = {
        "type": value_types
        & set(allowed_types if isinstance(allowed_types, list) else [allowed_types]),
        "enum": canonical(value) in map(canonical, schema.get("enum", [value])),
        "minimum": kind != "number" or value >= schema.get("minimum", value),
        "maximum": kind != "number" or value <= schema.get("maximum", value),
        "minLength": kind != "string" or len(value) >= schema.get("minLength", 0),
        "maxLength": kind != "string"
        or len(value) <= schema.get("maxLength", len(value)),
        "pattern": kind != "string" or _matches(schema.get("pattern", ""), value),
    }
    yield from (
        f"{to_json_pointer(path)} {keyword}"
        for keyword, passed in checks.items()
        if not passed
    )
    if kind == "object":
        missing_fields = [
            name for name in schema.get("required", []) if name not in value
        ]
        yield from (
            f"{to_json_pointer([*path, name])} required" for name in missing_fields
        )
    items = schema.get("items")
    for key, child in children(value).items():
        item_schema = get_nested(items, key) if isinstance(items, list) else items
        yield from violations(
            child,
            get_nested(schema, "properties", key) if kind == "object" else item_schema,
            (*path, key),
        )


def flatten_values(tables):
    def iter_nodes(value, path):
        is_container = isinstance(value, dict | list)
        details = (None, len(value)) if is_container else (canonical(value), None)
        yield to_json_pointer(path), type_name(value), *details
        for key, child in children(value).items():
            yield from iter_nodes(child, (*path, key))

    for row in tables.releases:
        root = load_values(row.config)
        for node in (
            [("", "invalid", None, None)] if root is INVALID else iter_nodes(root, ())
        ):
            yield *get_release_key(row), row.revision, *node


def get_values(tables):
    for release_key, row in tables.current().items():
        root = load_values(row.config)
        for path, default in [] if root is INVALID else _SETTINGS:
            yield *release_key, to_json_pointer(path), canonical(
                get_nested(root, *path, default=default)
            ), get_nested(root, *path) is None


def patch_values(tables):
    for op in [op for op in tables.pending() if op.edits is not None]:
        root = load_values(op.values_yaml)
        yield op.op_id, (
            None if root is INVALID else canonical(patch_document(root, op.edits))
        )


def diff_values(tables):
    for op, _, old_text in _baselines(tables):
        old = load_values(old_text)
        new = load_values(op.values_yaml)
        if old is INVALID or new is INVALID:
            yield op.op_id, "", "invalid", None, None
            continue
        for path, *values in iter_changes(old, new):
            kind = (
                "add"
                if values[0] is MISSING
                else "remove" if values[1] is MISSING else "replace"
            )
            yield op.op_id, to_json_pointer(path), kind, *(
                None if value is MISSING else canonical(value) for value in values
            )


def lcs_length(old: list, new: list) -> int:
    lengths = [0] * (len(new) + 1)
    for old_line in old:
        prev_lengths = copy.copy(lengths)
        for i, new_line in enumerate(new):
            lengths[i + 1] = (
                prev_lengths[i] + 1
                if old_line == new_line
                else max(prev_lengths[i + 1], lengths[i])
            )
    return lengths[-1]


def diff_values_text(tables):
    for op, baseline, old_text in _baselines(tables):
        old, new = (
            re.findall(r"([^\n]*)\n|([^\n]+)", text or "")
            for text in (old_text, op.values_yaml)
        )
        n_unchanged = lcs_length(list(map("".join, old)), list(map("".join, new)))
        yield op.op_id, baseline, n_unchanged, len(old) - n_unchanged, len(
            new
        ) - n_unchanged


def rebase_conflicts(tables):
    for (
        update,
        target_files,
        (old_defaults, config, new_defaults),
    ) in _three_way_merge_inputs(tables):
        if target_files and INVALID not in (old_defaults, config, new_defaults):
            for path, old_value, user_value in iter_changes(old_defaults, config):
                new_value = reduce(
                    lambda node, segment: children(node).get(str(segment), MISSING),
                    path,
                    new_defaults,
                )
                values = [
                    None if value is MISSING else canonical(value)
                    for value in (old_value, new_value, user_value)
                ]
                if len(set(values)) == 3:
                    yield *get_release_key(
                        update
                    ), update.latest_version, to_json_pointer(path), *values


def rebase_values(tables):
    for update, target_files, (old_defaults, config, merged) in _three_way_merge_inputs(
        tables
    ):
        if not target_files or INVALID in (old_defaults, config, merged):
            yield *get_release_key(update), update.latest_version, (
                "invalid" if target_files else "no_defaults"
            ), None, None
            continue
        changes = sorted(
            iter_changes(old_defaults, config), key=lambda change: change[0]
        )
        removals = [change for change in reversed(changes) if change[2] is MISSING]
        for path, _, value in removals + [
            change for change in changes if change[2] is not MISSING
        ]:
            merged = edit_at_path(merged, list(map(str, path)), value)
        yield *get_release_key(update), update.latest_version, "ok", len(
            changes
        ), canonical(merged)


def customised_settings(tables):
    deployed = [row for row in tables.current().values() if row.status == "DEPLOYED"]
    parsed = [
        (row.chart_name, load_values(row.chart_values), load_values(row.config))
        for row in deployed
    ]
    valid = [row for row in parsed if INVALID not in row]
    release_counts = Counter(chart for chart, _, _ in valid)
    overrides = group_by_key(
        ((chart, to_json_pointer(path)), canonical(value))
        for chart, defaults, config in valid
        for path, _, value in iter_changes(defaults, config)
        if value is not MISSING
    )
    for (chart, path), values in overrides.items():
        yield chart, path, len(values), release_counts[chart], len(set(values)), max(
            sorted(set(values)), key=values.count
        )


def validate_values(tables):
    for op, values, schema in _requests_with_schemas(tables):
        if values is MISSING or values is INVALID:
            yield op.op_id, "skipped" if values is MISSING else "unreadable", []
        else:
            errors = sorted(set(violations(values, schema)))
            yield op.op_id, "invalid" if errors else "valid", errors


def form_params(tables):
    def iter_form_fields(schema, path, parent):
        for name, field in get_nested(schema, "properties", default={}).items():
            in_form = get_nested(field, "form") is True
            if in_form:
                yield (*path, name), parent, field
            if get_nested(field, "type") == "object":
                yield from iter_form_fields(
                    field,
                    (*path, name),
                    to_json_pointer([*path, name]) if in_form else parent,
                )

    for op, values, schema in _requests_with_schemas(tables):
        for path, parent, field in (
            iter_form_fields(schema, (), None) if isinstance(values, dict) else []
        ):
            field_type = (
                get_nested(field, "type", "0")
                if isinstance(field.get("type"), list)
                else field.get("type")
            )
            value = get_nested(values, *path, default=field.get("default", MISSING))
            value_json = None if value is MISSING else canonical(value)
            rule = field.get("hidden")
            condition_path, expected = (
                (rule, True)
                if isinstance(rule, str)
                else (get_nested(rule, "value"), get_nested(rule, "condition"))
            )
            is_hidden = (
                isinstance(condition_path, str)
                and type_name(expected) in ("string", "number", "boolean")
                and canonical(get_nested(values, *condition_path.split(".")))
                == canonical(expected)
            )
            slider_value = None
            if field_type == "string" and field.get("render") == "slider":
                digits = "".join(re.findall("[0-9.]", value_json or ""))
                is_numeric = digits.count(".") <= 1 and digits.strip(".")
                slider_value = (
                    (is_numeric and float(digits)) or field.get("sliderMin") or 1.0
                )
            yield op.op_id, to_json_pointer(path), parent, field_type, field.get(
                "title"
            ), value_json, is_hidden, slider_value


def upgrade_plan(tables):
    revisions = tables.revisions()
    files = tables.files()
    fetches = catalog.latest_fetches(tables)
    deployer = "system:serviceaccount:edge-system:deployer"
    verbs = ["create", "update", "delete"]
    for update, (*_, values_json) in zip(
        _outdated_releases(tables), rebase_values(tables)
    ):
        target = (*get_chart_key(update), update.latest_version)
        n_violations = None
        if values_json and isinstance(
            schema := load_json(files[target].schema_json or "{}"), dict
        ):
            n_violations = len(set(violations(load_json(values_json), schema)))
        _, url, _ = catalog.resolve_version(fetches, *target)
        manifest = revisions[(*get_release_key(update), update.revision)].manifest
        denied = releases.find_missing_permissions(
            tables, deployer, verbs, manifest, update.namespace
        )
        conditions = {
            "bad_values": n_violations != 0,
            "no_package": url is None,
            "forbidden": denied != [],
            "ready": True,
        }
        status = next(name for name, applies in conditions.items() if applies)
        details = (
            values_json,
            n_violations,
            url,
            None if denied is None else len(denied),
            status,
        )
        yield *get_release_key(update), update.revision, *target[
            :2
        ], update.latest_version, *details


def admit_release_requests(tables):
    validation_statuses = {
        op_id: status for op_id, status, _ in validate_values(tables)
    }
    downloads = {
        op_id: (url, error)
        for op_id, _, url, error in catalog.resolve_downloads(tables)
    }
    denials = {row[0]: row[-1] for row in releases.forbidden_actions(tables)}
    outcomes = {
        row.op_id: row.outcome for row in tables.result_of("check_release_requests")
    }
    for op in tables.pending("install", "upgrade"):
        (url, error), outcome = downloads[op.op_id], outcomes[op.op_id]
        if op.action == "install" and op.namespace == "_all":
            response = "no_namespace", 422, None
        elif validation_statuses[op.op_id] in ("invalid", "unreadable"):
            response = "bad_values", 422, None
        elif error:
            response = "no_package", 404 if error == "not_found" else 500, None
        elif op.op_id in denials:
            response = (
                ("bad_manifest", 500, None)
                if denials[op.op_id]
                else ("forbidden", 403, None)
            )
        elif outcome != "ok":
            response = (
                outcome,
                {"conflict": 409, "not_found": 404, "deleted": 422}[outcome],
                None,
            )
        else:
            response = "accepted", 200, url
        yield op.op_id, op.action, *response


def exported(tables, kind: str) -> dict:
    """Return the exported objects of the given kind, keyed by (namespace, name)."""
    rows = [row for row in tables.result_of("read_cluster_lists") if row.kind == kind]
    page_ids = {row.page_id for row in rows}
    pages = {
        page.page_id: load_json(page.body)
        for page in tables.cluster_lists
        if page.page_id in page_ids
    }
    return {
        (row.namespace, row.name): pages[row.page_id]["items"][row.item_pos]
        for row in rows
    }


def drop_empty_parameters(tables):
    def is_empty(value) -> bool:
        return (
            all(map(is_empty, children(value).values()))
            if isinstance(value, dict | list)
            else value in (None, "")
        )

    for kind in ("ServiceInstance", "ServiceBinding"):
        for key, item in exported(tables, kind).items():
            raw_parameters = get_nested(item, "spec", "parameters")
            parameters = raw_parameters if isinstance(raw_parameters, dict) else {}
            non_empty = {
                name: value for name, value in parameters.items() if not is_empty(value)
            }
            yield kind, *key, canonical(non_empty), sorted(
                set(parameters) - set(non_empty)
            )


def validate_service_parameters(tables, default_schema=lambda kind, is_free: {}):
    plans = exported(tables, "ClusterServicePlan")
    instances = exported(tables, "ServiceInstance")
    for kind, prefix in (
        ("ServiceInstance", "instance"),
        ("ServiceBinding", "serviceBinding"),
    ):
        for (namespace, name), item in exported(tables, kind).items():
            instance_name = (
                name
                if kind == "ServiceInstance"
                else get_nested(item, "spec", "instanceRef", "name")
            )
            plan_name = get_nested(
                instances.get((namespace, instance_name)),
                "spec",
                "clusterServicePlanRef",
                "name",
            )
            if (plan := plans.get(("", plan_name))) is None:
                yield kind, namespace, name, None, "no_plan", []
                continue
            schema = get_nested(plan, "spec", f"{prefix}CreateParameterSchema")
            if not isinstance(schema, dict):
                schema = default_schema(kind, get_nested(plan, "spec", "free") is True)
            errors = sorted(
                set(
                    violations(
                        get_nested(item, "spec", "parameters", default={}), schema
                    )
                )
            )
            yield kind, namespace, name, plan_name, (
                "invalid" if errors else "valid"
            ), errors


def binding_secret_entries(tables):
    secrets = exported(tables, "Secret")
    for (namespace, name), binding in exported(tables, "ServiceBinding").items():
        secret_name = get_nested(binding, "spec", "secretName")
        for key, encoded in get_nested(
            secrets.get((namespace, secret_name)), "data", default={}
        ).items():
            decoded = from_base64(encoded)
            if decoded is None:
                yield namespace, name, key, secret_name, False, None, None
            else:
                plaintext = (
                    decoded.decode(errors="replace")
                    if key in ("host", "port")
                    else None
                )
                yield namespace, name, key, secret_name, True, len(decoded), plaintext


def _outdated_releases(tables) -> list:
    return [
        row
        for row in tables.result_of("release_updates")
        if row.state in ("app_update", "chart_update")
    ]


def _three_way_merge_inputs(tables):
    """Yield (update, target chart files, (old defaults, config, new defaults)) for each outdated release."""
    revisions = tables.revisions()
    files = tables.files()
    for update in _outdated_releases(tables):
        old, new = (
            files.get((*get_chart_key(update), version))
            for version in (update.chart_version, update.latest_version)
        )
        config = revisions[(*get_release_key(update), update.revision)].config
        yield update, new, map(
            load_values, (old and old.values_yaml, config, new and new.values_yaml)
        )


def _baselines(tables):
    current, files = tables.current(), tables.files()
    for op in tables.pending("install", "upgrade"):
        release = current.get(get_release_key(op))
        chart_files = files.get((*get_chart_key(op), op.version))
        if op.action == "upgrade" and release and release.config:
            yield op, "deployed", release.config
        else:
            yield op, "defaults", chart_files and chart_files.values_yaml


def _requests_with_schemas(tables):
    """Yield (request, values, schema), with values set to MISSING or INVALID if either input is absent or malformed."""
    files = tables.files()
    for op in tables.pending("install", "upgrade"):
        chart_files = files.get((*get_chart_key(op), op.version))
        if not (op.values_yaml and chart_files and chart_files.schema_json):
            yield op, MISSING, None
        else:
            schema = load_json(chart_files.schema_json)
            yield op, (
                load_values(op.values_yaml) if isinstance(schema, dict) else INVALID
            ), schema


def _matches(pattern: str, text: str) -> bool:
    try:
        return bool(re.search(pattern, text))
    except re.error:
        return True
