"""Small edge-case tables with nulls, duplicates, ties and malformed documents.

All data is synthetic, including the secrets and the deliberately corrupt files.
"""

import gzip
import hashlib
import io
import json
import struct
import tarfile
import zlib
from datetime import UTC, datetime, timedelta
from itertools import count

START = datetime(2024, 3, 1, 23, 30, 0, 123456, tzinfo=UTC)
DEPLOYER = "system:serviceaccount:edge-system:deployer"
REPO_URL = "https://charts.example/team/main/"


def make_package(*members: tuple[str, str | bytes | None]) -> bytes:
    """Build a gzipped tar archive from (path, content) pairs. A content of None creates a directory."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for path, content in members:
            data = content.encode() if isinstance(content, str) else content or b""
            member = tarfile.TarInfo(path)
            member.size, member.type = len(data), (
                tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            )
            archive.addfile(member, io.BytesIO(data))
    return gzip.compress(buffer.getvalue(), mtime=0)


def make_padded_package(
    padding_mib: int, *members: tuple[str, str], path: str = "web/padding"
) -> bytes:
    """Build a package whose first file is ``padding_mib`` MiB of zeros, concatenating gzip streams to save memory."""
    padding = tarfile.TarInfo(path)
    padding.size = padding_mib << 20
    return (
        gzip.compress(padding.tobuf())
        + gzip.compress(bytes(1 << 20)) * padding_mib
        + make_package(*members)
    )


def make_nested_alias_yaml(levels: int, leaf: str = "1") -> str:
    """Build YAML with nested aliases, where key ``l<n>`` expands to 10 ** (n + 1) leaves."""
    items = [leaf, *(f"*l{level}" for level in range(levels - 1))]
    return "".join(
        f"l{level}: &l{level} [{','.join([item] * 10)}]\n"
        for level, item in enumerate(items)
    )


def make_png(width: int, height: int, pixel: bytes = b"\x20\x60\xc0\xff") -> bytes:
    """Build a PNG filled with a single RGBA colour."""

    def make_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    header = make_chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0))
    pixels = make_chunk(b"IDAT", zlib.compress((b"\0" + pixel * width) * height))
    return b"\x89PNG\r\n\x1a\n" + header + pixels + make_chunk(b"IEND", b"")


def make_log(id_column: str, time_column: str, rows: list[dict]) -> list[dict]:
    """Assign sparse IDs and timestamps, then return the rows in reverse order plus a duplicate of every third row."""
    log_rows = [
        {
            id_column: index * 100_003 - 500_000,
            time_column: START + timedelta(minutes=7 * index),
            **row,
        }
        for index, row in enumerate(rows)
    ]
    return log_rows[::-1] + log_rows[::3]


def make_repo(path: str | None, **fields) -> dict:
    namespace, _, name = (path or "").partition("/")
    return {
        "repo_namespace": namespace if path else None,
        "repo_name": name if path else None,
        **fields,
    }


def make_release(path: str, **fields) -> dict:
    namespace, _, name = path.partition("/")
    return {"namespace": namespace, "release_name": name, **fields}


def make_fetch(
    path: str, content: str | bytes | None, status: int | None = 200
) -> dict:
    data = content.encode() if isinstance(content, str) else content
    return make_repo(path, repo_url=f" {REPO_URL}\t", http_status=status, content=data)


def version(
    chart_version: str,
    digest: str | None = None,
    app: str | None = None,
    url: str | None = None,
) -> dict:
    return {
        "version": chart_version,
        "app_version": app,
        "digest": digest,
        "urls": url and [url],
        "created": url and START,
    }


def make_chart(path: str, name: str, *versions: dict, **fields) -> dict:
    return make_repo(
        path, chart_name=name, repo_url=REPO_URL, versions=list(versions), **fields
    )


def files(
    path: str,
    name: str,
    chart_version: str,
    digest=None,
    readme="",
    values="",
    schema="",
) -> dict:
    return make_repo(
        path,
        chart_name=name,
        version=chart_version,
        digest=digest,
        readme=readme,
        values_yaml=values,
        schema_json=schema,
    )


def revision(
    path: str, revision_number: int, status: str = "DEPLOYED", **fields
) -> dict:
    defaults = {"chart_name": "web", "chart_version": "1.0.0", "app_version": "1"}
    return make_release(
        path, revision=revision_number, status=status, **{**defaults, **fields}
    )


def make_operation(
    action: str, path: str, succeeded: bool | None = None, **fields
) -> dict:
    defaults = make_repo("a/main", subject="ana", chart_name="web", version="2.0.0")
    return make_release(
        path, action=action, succeeded=succeeded, **{**defaults, **fields}
    )


def event(kind: str, path: str, body, event_type: str = "MODIFIED", **fields) -> dict:
    namespace, _, name = path.partition("/")
    serialized_body = json.dumps(body) if isinstance(body, dict) else body
    resource_key = {
        "api_version": _API_VERSIONS.get(kind, "v1"),
        "kind": kind,
        "namespace": namespace,
        "name": name,
    }
    return {**resource_key, "event_type": event_type, "body": serialized_body, **fields}


def make_manifest(kind: str, name: str, extra_yaml: str = "") -> str:
    return f"---\napiVersion: {_API_VERSIONS.get(kind, 'v1')}\nkind: {kind}\nmetadata:\n  name: {name}\n{extra_yaml}"


def item(path: str, **fields) -> dict:
    namespace, _, name = path.rpartition("/")
    metadata = {
        "name": name,
        **({"namespace": namespace} if namespace else {}),
        **fields.pop("metadata", {}),
    }
    return {"metadata": metadata, **fields}


def edit(op: str | None, path: list | None, value_json: str | None = None) -> dict:
    return {"op": op, "path": path, "value_json": value_json}


_API_VERSIONS = dict.fromkeys(["Deployment", "StatefulSet", "DaemonSet"], "apps/v1") | {
    "Ingress": "net.example/v1",
    "ClusterRole": "rbac.example/v1",
}

MAIN_INDEX = """
apiVersion: v1
entries:
  web:
  - {version: 1.9.0, digest: d19, urls: [" ../../../../web-1.9.0.tgz?x=1#top "], created: yesterday}
  - &latest
    version: 2.0.0
    appVersion: 1.10
    digest: d2-again
    description: "Größe: \\"groß\\"\\nzweite Zeile"
    icon: https://img.example/wide
    created: 2023-03-07T23:59:59.123456789-02:30
    urls: [./pool/../web-2.0.0.tgz, second.tgz]
    keywords: [cms, cms, ~, 010, true]
    maintainers: [{name: Zoë, email: z@example.test}, {email: x@example.test}, ~]
  - *latest
  - {version: 1.10, digest: d110, urls: [//other.example/a/./b.tgz], created: 2023-02-30T00:00:00Z}
  - {version: 3.0.0-rc.10, deprecated: "true", urls: [/root.tgz], icon: "https://img.example/wide"}
  - {version: 3.0.0-rc.2, deprecated: true, urls: []}
  - {version: nightly, urls: [~], created: 2023-01-01}
  - {digest: no-version, description: [not, text]}
  - {version: v02.0+build.5, digest: ~, urls: ["https://dl.example/a/../x.tgz"]}
  - {version: " 9.0.0", urls: not-a-list}
  retired:
  - {version: 1.0.0, urls: [retired.tgz]}
  - {version: 99999999999999999999999.0.0, deprecated: True}
  emptied: []
  010: [{version: 1.0.0-alpha, urls: [broken.tgz]}]
"""
JSON_INDEX = json.dumps(
    {
        "entries": {
            "db": [{"version": "1.0.0", "description": "🙂", "deprecated": False}]
        }
    }
)
SMALL_INDEX = "entries: {db: [{version: 1.0.0, digest: db1}]}"

SCHEMA = json.dumps(
    {
        "type": "object",
        "required": ["image", "a/b", "image"],
        "additionalProperties": True,
        "properties": {
            "replicaCount": {
                "type": "integer",
                "form": True,
                "title": "Kopien",
                "minimum": 1,
                "maximum": 5.5,
            },
            "properties": {
                "type": "object",
                "properties": {"type": {"enum": [1.0, None, {"a": []}], "form": True}},
            },
            "name": {
                "type": ["string", "null"],
                "minLength": 2,
                "maxLength": 2,
                "form": True,
                "default": "zoë",
            },
            "odd": {"pattern": "(unclosed", "form": "yes"},
            "anything": True,
            "pair": {"items": [{"type": "string"}, {"type": "number"}]},
            "extraEnv": {
                "type": "array",
                "items": {
                    "required": ["name"],
                    "properties": {"name": {"pattern": "^[A-Z]+$"}},
                },
            },
            "loose": {
                "type": ["object"],
                "properties": {"unreached": {"form": True, "type": "boolean"}},
            },
            "ingress": {
                "type": "object",
                "form": True,
                "hidden": {"value": "replicaCount", "condition": 2},
                "properties": {
                    "tls": {
                        "type": "object",
                        "properties": {
                            "size": {
                                "type": "string",
                                "form": True,
                                "render": "slider",
                                "sliderMin": 3,
                            },
                            "cap": {
                                "type": "string",
                                "form": True,
                                "render": "slider",
                                "hidden": "ingress.enabled",
                            },
                        },
                    }
                },
            },
        },
    }
)

OLD_DEFAULTS = (
    "replicaCount: 1\nimage: {tag: old}\nlist: [a, b, c, d]\nshape: {x: 1}\ngone: 1\n"
)
NEW_DEFAULTS = (
    "replicaCount: 1\nimage: {tag: new}\nlist: [a, b, c, d, e]\nshape: 5\na/b: 1\n"
)
VALUES = [
    None,
    "",
    "# only a comment\n",
    "{}",
    "- a list\n",
    "a: [1, 2\n",
    "a: 1\n---\nb: 2\n",
    "limit: .inf\n",
    "loop: &loop [*loop]\n",
    "[1, 2]: key\n",
    OLD_DEFAULTS,
    "image: x\na/b: 1\n",
    "replicaCount: 2.0\nimage: {tag: old}\nlist: [a, z]\nshape: {x: 2}\nname: 🙂é\nodd: x\nresources: {}\n",
    "replicaCount: 010\nlist: [a, b, c, d, 4, 5, 6, 7, 8, 9, 10, 11]\nname: ~\npair: [1, 2, 3]\n\n\nlast: line",
    "on: yes\nday: 2024-03-01\n1.10: 1.10\nnull: Null\na: 1\na: 0x1F\nbig: 1e21\nsmall: -1.5e-7\nzero: -0.0\n",
    '"": {"": []}\n"~#0": [[], {}, [[~]]]\n'
    '"a\\u001f\\"\\\\u001F": "\\u001f\\u2028\\x7f\\\\"\n"\\U0001F642": 1\n"\\uFF5E": 2\n',
    "base: &b {port: 80, hosts: [a]}\ncopy: *b\n<<: *b\ntext: |\n  ---\n  two lines\nservice: 5\nauth: {user: ''}\n",
    "ingress: {enabled: true, tls: {size: 2.5Gi, cap: 1.2.3}}\nproperties: {type: {a: []}}\nreplicaCount: 0\n",
    "ingress: {enabled: false, tls: {size: 0Gi}}\nproperties: {type: true}\nextraEnv: [{name: OK}, {name: no}, {}]\n",
    "extraEnv: {'0': {name: keyed}}\npodLabels: {metrics.example/scrape: false}\nlist: {'0': a}\n",
]
EDITS = [
    [],
    [
        edit("set", ["copy", "port"], "81"),
        edit("delete", ["base", "hosts", "0"]),
        edit("set", ["service", "x"], "1"),
    ],
    [
        edit("delete", ["list", "0"]),
        edit("delete", ["list", "0"]),
        edit("set", ["list", "9", "deep", "0"], "null"),
    ],
    [
        edit("set", ["name", "a", "b"], '{"z": 1.0, "a": []}'),
        edit("delete", ["name", "a", "b", "z"]),
    ],
    [
        None,
        edit("move", ["a"], "1"),
        edit("set", [], "1"),
        edit("set", None, "1"),
        edit("set", ["a", None], "1"),
    ],
    [
        edit("set", ["a"], "{oops"),
        edit("set", ["b"]),
        edit("set", ["c"], "NaN"),
        edit("set", ["list", "-1"], "1"),
    ],
    [
        edit("delete", ["absent", "key"]),
        edit("delete", ["name", "x"]),
        edit("set", ["list", "01"], '"\\u00e9"'),
    ],
]

WEB_MANIFEST = "\n\n" + "".join(
    [
        make_manifest("Service", "web"),
        make_manifest("Deployment", "web", "spec: {replicas: 2, args: [a, b]}\n"),
        make_manifest(
            "Deployment", "web", "spec: {replicas: 1}\nnote: |\n  ---\n  kind: Secret\n"
        ),
        "---\n# nothing\n",
        make_manifest("Ingress", "web"),
        make_manifest("Service", "waiting"),
        make_manifest("ClusterRole", "reader", "  namespace: other\n"),
        make_manifest("ClusterRole", "writer", "  namespace: ''\n"),
        "---\n{apiVersion: unserved/v9, kind: Widget, spec: {template: {spec: {containers: [{image: widget}]}}}}\n",
    ]
)
NESTED_MANIFEST = """
kind: List
apiVersion: v1
items:
- {apiVersion: apps/v1, kind: StatefulSet, metadata: {name: db}}
- {apiVersion: v1, kind: List, items: [{apiVersion: apps/v1, kind: DaemonSet, metadata: {name: agent}}]}
- {metadata: {name: kindless}}
- {apiVersion: v1, kind: Secret, metadata: {name: login}, items: not-a-list}
"""
MANIFESTS = [
    None,
    "",
    "a: [",
    "just text\n" + make_manifest("Secret", "s"),
    make_manifest("Nonesuch", "n"),
    NESTED_MANIFEST,
]

DENIAL_TEMPLATE = 'User "ana" cannot {} resource "{}" in API group "{}"'
ERRORS = [
    None,
    "",
    "forbidden: already exists",
    "Release x\nfailed",
    "release x\r failed",
    "Not Found",
    "; ".join(
        DENIAL_TEMPLATE.format(verb, "secrets", "") + ' in the namespace "a"'
        for verb in ("get", "create", "get")
    ),
    DENIAL_TEMPLATE.format("", "roles", "rbac")
    + '  in the namespace "a"\n'
    + DENIAL_TEMPLATE.format("li\nst", "pods", ""),
]

PATTERNS = [
    *(
        None,
        "",
        "web",
        "^web$",
        "(",
        "*web",
        "[a-",
        "cms|Zoë",
        "zz|.",
        "Gr..e",
        "line$",
        "one.two",
        "(?i)WEB",
    ),
    *(
        "sh(op|ip)s?",
        "x{0}web",
        r"code\.example/[a-z]+",
        "cms.*shop",
        "webb?",
        r"\bshops\b",
        r"w\x65b",
        "main|",
    ),
]

_ids = count(1)
_CONDITIONS = [
    {
        "reason": "Late",
        "message": "first",
        "lastTransitionTime": "2024-03-02T00:00:00+01:00",
    },
    {"reason": "Tied", "lastTransitionTime": "2024-03-02T00:00:00+01:00"},
    {"reason": "Timeless"},
]


def make_page(kind: str, *items, body: str | None = "") -> dict:
    return {
        "page_id": next(_ids),
        "kind": kind,
        "body": json.dumps({"items": items}) if body == "" else body,
    }


def make_service_instance(
    path: str, class_name: str | None, reason: str | None = None, **spec
) -> dict:
    references = {
        "clusterServiceClassRef": {"name": class_name},
        "clusterServicePlanRef": {"name": class_name},
    }
    return item(
        path,
        spec={**references, **spec},
        status={"conditions": [{"reason": reason}, *_CONDITIONS]},
    )


def make_release_record(
    name: str, status: str | None, deleted_at: str | None = None, **fields
) -> dict:
    chart = {
        "metadata": {"name": "web", "version": "1.0.0"},
        "values": {"b": ["yes", "010", 1.5], "a": {}},
    }
    release = {
        "name": name,
        "version": 1,
        "info": {"status": status, "deleted": deleted_at},
        "chart": chart,
    }
    return item(f"a/{name}.v1", release={**release, **fields})


TABLES = {
    "repos": [
        make_repo("a/main", url=f" {REPO_URL} ", checksum="stale", last_update=START),
        make_repo(
            "b/main",
            url="http://b.example//",
            resync_requests=3,
            auth_header_ref={"name": "login", "key": None},
        ),
        make_repo(
            "a/same",
            url="https://same.example",
            checksum=hashlib.sha256(SMALL_INDEX.encode()).hexdigest(),
        ),
        *(
            make_repo(f"a/{name}", url="https://x.example")
            for name in ("down", "silent", "blank", "html", "never")
        ),
        make_repo("edge-system/own", url="https:///no-host"),
        make_repo("edge-system/taken", url=None),
        make_repo("a/json", url="charts.example"),
    ],
    "index_fetches": make_log(
        "fetch_id",
        "fetched_at",
        [
            *(
                make_fetch(path, SMALL_INDEX)
                for path in (
                    "a/main",
                    "a/same",
                    "a/same",
                    "a/down",
                    "a/html",
                    "new/one",
                )
            ),
            make_fetch("a/html", JSON_INDEX),
            make_fetch("a/main", MAIN_INDEX),
            make_fetch("a/json", JSON_INDEX),
            make_fetch("a/down", SMALL_INDEX, 503),
            make_fetch("a/silent", None, None),
            make_fetch("a/blank", None),
            *[make_fetch("a/html", "<html>for sale</html>")] * 2,
            make_fetch(
                "b/main", "entries: {old: [{version: 1.0.0, deprecated: true}]}"
            ),
            make_fetch("new/bytes", b"entries: {a: [{version: \xff}]}"),
            make_fetch("new/list", "entries: [a]"),
            make_fetch("new/null", "entries: {a: ~}"),
            make_fetch("new/none", "entries:\n"),
        ],
    ),
    "downloads": [
        {
            "url": url,
            "http_status": 404 if "gone" in url else 200,
            "content_type": media_type,
            "content": content,
        }
        for url, media_type, content in [
            (
                REPO_URL + "web-2.0.0.tgz",
                None,
                make_package(
                    ("web", None),
                    ("web/README.md", "first"),
                    ("WEB/readme.MD", b"caf\xc3\xa9 \xff\xe2\x82 last"),
                    ("web/charts/db/values.yaml", "nested: true"),
                    (
                        "web/charts/db/requirements.yaml",
                        "dependencies: [{name: nested}]",
                    ),
                    (
                        "web/requirements.yaml",
                        "dependencies: [{name: db}, {name: ''}, {name: 5}, x, {name: lib}]",
                    ),
                ),
            ),
            (
                REPO_URL + "db.tgz",
                None,
                make_package(("db/requirements.yaml", "dependencies: [{name: cache}]")),
            ),
            (
                REPO_URL + "cache.tgz",
                None,
                make_package(
                    ("cache/requirements.yaml", "dependencies: [{name: web}]")
                ),
            ),
            (
                REPO_URL + "bad-yaml.tgz",
                None,
                make_package(("lib/requirements.yaml", "dependencies: [")),
            ),
            (REPO_URL + "empty.tgz", None, make_package()),
            (
                REPO_URL + "broken.tgz",
                None,
                make_package(("010/README.md", "cut off"))[:-6],
            ),
            (REPO_URL + "not-tar.tgz", None, gzip.compress(b"plain text")),
            (REPO_URL + "null.tgz", None, None),
            (
                REPO_URL + "gone.tgz",
                None,
                make_package(("db/README.md", "unreachable")),
            ),
            ("https://img.example/wide", "text/plain", make_png(1000, 3)),
            ("https://img.example/small", None, make_png(160, 20)),
            ("https://img.example/flat", "image/png", make_png(0, 5)),
            ("https://img.example/cut", "image/png", make_png(9, 9)[:20]),
            (
                "https://img.example/gif",
                "image/png",
                b"GIF89a" + struct.pack("<HH", 161, 333),
            ),
            (
                "https://img.example/jpeg",
                None,
                b"\xff\xd8\xff\xfe\x00\x03x\xff\xff\xc2\x00\x0b\x08\x00\x5a\x00\xa1",
            ),
            ("https://img.example/svg", "image/svg+xml", b""),
            ("https://img.example/upper", "IMAGE/SVG", b"<svg/>"),
            ("https://img.example/null", "image/svg", None),
            ("https://img.example/gone", "image/png", make_png(1, 1)),
        ]
    ],
    "charts": [
        make_chart(
            "a/main",
            "web",
            version("2.0.0", "d2", "2", "web-2.0.0.tgz"),
            version("1.0.0", "d1", "1", "../../../up.tgz"),
            version("1.0.0", "d1-twice", None, "/root.tgz"),
            version("1.1", None, "1"),
            description="Größe " + "x" * 84 + " tail",
            keywords=["cms", None, "shop"],
            sources=["https://code.example/web"],
            maintainers=[
                {"name": "Zoë", "email": ""},
                {"email": "x@example.test"},
                {},
                None,
            ],
            icon="https://img.example/wide",
        ),
        make_chart(
            "a/main",
            "retired",
            version("1.0.0", "r1"),
            icon="https://img.example/flat",
            description="y" * 91,
        ),
        make_chart(
            "a/main",
            "emptied",
            version("1.0.0", ""),
            icon="",
            description="🙂" * 90,
            keywords=[],
        ),
        make_chart(
            "b/main",
            "web",
            version("2.0.0", "d2", "2", "web-2.0.0.tgz"),
            version("1.0.0", "d1", "1"),
            raw_icon=b"",
        ),
        make_chart(
            "a/later",
            "web",
            version("v3.0.0+b", "d3", "3"),
            version("1.0.0", "d1", "1"),
            description="one\rtwo",
        ),
        make_chart(
            "a/later",
            "Web",
            *(version(f"1.{n}.0", f"w{n}") for n in range(6, 0, -1)),
            description="a line\n",
        ),
        make_chart(
            "c/far",
            "copy",
            version("0.1.0-rc.01", "w1", "1"),
            version("0.0.1", "c", "1"),
            description="one\ntwo",
        ),
        make_chart(
            "a/same",
            "db",
            version("1.0.0", None, "", "gone.tgz"),
            version("1.0.0-rc.1", "x", None, "empty.tgz"),
        ),
        make_chart(
            "a/same",
            "bare",
            version("2.0.0", "b2", "1"),
            version("1.0.0", "b1", "1"),
            description="ships",
        ),
        *(
            make_chart(
                "a/down",
                name,
                version("", name),
                icon=f"https://img.example/{name}",
                raw_icon=b"old" * 40,
            )
            for name in (
                "small",
                "cut",
                "gif",
                "jpeg",
                "svg",
                "upper",
                "null",
                "gone",
                "unknown",
            )
        ),
    ],
    "chart_files": [
        files("a/main", "web", "2.0.0", "d2", "# Größe\r\n", NEW_DEFAULTS, SCHEMA),
        files("a/main", "web", "1.0.0", "old", values=OLD_DEFAULTS, schema="{cut"),
        files("a/main", "web", "1.1", "", schema="[]", values="a: ["),
        files("a/main", "web", "1.9.0", "d19", schema="{}"),
        files("b/main", "web", "2.0.0", None, "stale"),
        files("a/same", "db", "1.0.0", "other", "the chart db", "a: 1"),
        files(
            "a/same",
            "db-1.0.0",
            "rc.1",
            None,
            "its document ID is that of db 1.0.0-rc.1",
        ),
        files("left/over", "web", "2.0.0"),
    ],
    "catalog_requests": make_log(
        "request_id",
        "requested_at",
        [
            *(
                make_repo(path, action="search", pattern=pattern)
                for pattern in PATTERNS
                for path in (None, "b/main")
            ),
            {"action": "search", "pattern": "web", "repo_name": "main"},
            *(
                make_repo(
                    path,
                    action="list",
                    page=page,
                    page_size=page_size,
                    show_duplicates=show_duplicates,
                )
                for path, show_duplicates in [
                    (None, None),
                    ("a/", True),
                    ("a/main", False),
                    ("a/down", True),
                    ("no/such", None),
                ]
                for page, page_size in [
                    (None, None),
                    (0, 2),
                    (2, 2),
                    (2**31 - 1, 4),
                    (2, -1),
                    (1, 2**31 - 1),
                ]
            ),
            {"action": "list", "repo_name": "main"},
            *(
                make_repo(
                    path,
                    action=action,
                    chart_name=name,
                    version=chart_version,
                    subject=chart_version,
                )
                for action in ("chart", "readme", "values", "schema", "icon")
                for path, name in [
                    ("a/main", "web"),
                    ("b/main", "web"),
                    ("a/main", "WEB"),
                    (None, None),
                    ("a/down", "gif"),
                ]
                for chart_version in (None, "", "1.0.0", "2.0.0", "9")
            ),
            *(
                {
                    "action": "find",
                    "chart_name": name,
                    "version": chart_version,
                    "app_version": app,
                }
                for name, chart_version in [
                    ("web", "1.0.0"),
                    ("web", "2.0.0"),
                    ("db", "1.0.0"),
                    ("gif", None),
                    (None, None),
                ]
                for app in (None, "", "1")
            ),
            *(
                make_repo(
                    path,
                    action=f"{action}_repo",
                    repo_url=f" url {index}",
                    has_auth_header=index > 3 or None,
                )
                for path in ("b/main", "fresh/one", "a/", None)
                for index, action in enumerate(
                    "resync create resync delete delete resync create create resync".split()
                )
            ),
            make_repo("a/never", action="delete_repo"),
            make_repo("left/over", action="delete_repo"),
            make_repo("a/main", action="resync_repo"),
            make_repo("fresh/two", action="create_repo", has_custom_ca=True),
        ],
    ),
    "releases": [
        revision(
            "a/shop",
            4,
            manifest=WEB_MANIFEST.replace("replicas: 1", "replicas: 1.0")
            + make_manifest("Secret", "old"),
        ),
        revision(
            "a/shop",
            5,
            manifest=WEB_MANIFEST + make_manifest("Service", "web", "spec: {}\n"),
            config=VALUES[12],
        ),
        revision(
            "b/shop", 1, "FAILED", manifest=WEB_MANIFEST, chart_metadata={"icon": "i"}
        ),
        revision("b/shop", 2, "PENDING_ROLLBACK", manifest=NESTED_MANIFEST, config=""),
        revision("a/gone", 1, "SUPERSEDED", manifest=WEB_MANIFEST),
        revision("a/gone", 2, "DELETED", deleted_at=START),
        revision("a/holes", 1, "DEPLOYED"),
        revision("a/holes", 3, "DELETED"),
        revision("/rootless", 0, "UNKNOWN"),
        revision("a/loose", 1, chart_version="1.1"),
        revision("a/newest", 1, chart_version="2.0.0", app_version="2"),
        revision("a/appless", 1, app_version=None),
        revision(
            "a/rc", 1, chart_name="db", chart_version="1.0.0-rc.1", app_version=""
        ),
        revision("a/bare", 1, chart_name="bare"),
        revision("a/copy", 1, chart_name="copy", chart_version="0.0.1"),
        *(
            revision(
                f"a/m{n}", revision_number, manifest=MANIFESTS[n - revision_number]
            )
            for n in range(len(MANIFESTS))
            for revision_number in (1, 2)
        ),
        *(
            revision(f"v/v{n}", 1, config=config, chart_values=VALUES[n - 1])
            for n, config in enumerate(VALUES)
        ),
    ],
    "release_ops": make_log(
        "op_id",
        "requested_at",
        [
            *(
                make_operation("upgrade", f"v/v{n + 1}", values_yaml=values)
                for n, values in enumerate(VALUES)
            ),
            *(
                make_operation("install", "a/new", values_yaml=VALUES[n], edits=edits)
                for n in (0, 5, 13, 16)
                for edits in EDITS
            ),
            *(
                make_operation(
                    "install", "a/new", values_yaml="a: 1", version=chart_version
                )
                for chart_version in (
                    None,
                    "",
                    "1.0.0",
                    "1.1",
                    "1.9.0",
                    "1.10",
                    "3.0.0-rc.10",
                    "3.0.0-rc.2",
                    "nightly",
                )
            ),
            *(
                make_operation("install", "a/new", **make_repo(path))
                for path in (None, "a/", "a/html", "a/blank", "a/down")
            ),
            make_operation("install", "a/new", chart_name="retired", version="1.0.0"),
            make_operation("install", "a/new", chart_name="010", version=None),
            *(
                make_operation("install", "a/new", manifest=manifest)
                for manifest in MANIFESTS
            ),
            *(
                make_operation(
                    action,
                    path,
                    manifest=WEB_MANIFEST,
                    target_revision=target,
                    subject=subject,
                )
                for action in (
                    "install",
                    "upgrade",
                    "rollback",
                    "delete",
                    "test",
                    "get",
                    "dance",
                )
                for path, target in [
                    ("a/shop", 4),
                    ("a/shop", 0),
                    ("/shop", None),
                    ("_all/x", 1),
                    ("a/gone", None),
                ]
                for subject in ("ana", "root")
            ),
            make_operation("get", "/rootless"),
            *(
                make_operation(
                    action,
                    path,
                    succeeded,
                    target_revision=target,
                    version=f"{index}",
                    purge=index == 11 or None,
                )
                for path in ("a/shop", "a/gone", "a/holes", "a/fresh", "/rootless")
                for index, (action, succeeded, target) in enumerate(
                    [
                        *(
                            ("upgrade", True, None),
                            ("install", False, None),
                            ("install", True, None),
                        ),
                        *(
                            ("rollback", True, 2),
                            ("upgrade", False, None),
                            ("delete", True, None),
                        ),
                        *(
                            ("upgrade", True, None),
                            ("rollback", True, 1),
                            ("rollback", True, None),
                        ),
                        *(
                            ("rollback", True, 3),
                            ("rollback", True, 4),
                            ("delete", path == "a/gone", None),
                        ),
                        *(
                            ("rollback", True, 5),
                            ("install", True, None),
                            ("rollback", False, 1),
                        ),
                    ]
                )
            ),
            make_operation("delete", "a/loose", True, purge=True),
            *(
                make_operation("install", "a/failing", False, error=error)
                for error in ERRORS
            ),
            make_operation(
                "test",
                "a/shop",
                True,
                test_output=[
                    {"message": "b"},
                    {"status": "ok"},
                    None,
                    {"message": "a"},
                ],
            ),
            make_operation("test", "a/shop", False, test_output=[]),
            make_operation(
                "test",
                "b/shop",
                True,
                test_output=[{"status": "UNKNOWN", "message": "x"}] * 2,
            ),
        ],
    ),
    "watch_events": make_log(
        "seq",
        "event_time",
        [
            *(
                event("Deployment", "a/web", body, event_type)
                for event_type, body in [
                    ("MODIFIED", {"status": {"replicas": 0}}),
                    ("ERROR", {"status": {}}),
                    *(
                        ("MODIFIED", raw_body)
                        for raw_body in (
                            '{"status": {',
                            "{} x",
                            "[{}]",
                            "null",
                            "{'a': 1}",
                            None,
                        )
                    ),
                    ("MODIFIED", {"status": {"replicas": 2, "availableReplicas": 3}}),
                    ("MODIFIED", {"status": "not an object"}),
                    ("ADDED", {"status": {"replicas": 2, "readyReplicas": 2}}),
                    ("DELETED", None),
                    (
                        "ADDED",
                        {
                            "status": {
                                "replicas": 2.0,
                                "availableReplicas": 2,
                                "updatedReplicas": None,
                            }
                        },
                    ),
                ]
            ),
            event("Deployment", "b/web", {"status": {"replicas": 1}}),
            event(
                "StatefulSet",
                "a/db",
                {"status": {"replicas": 1, "readyReplicas": 1, "updatedReplicas": 1}},
            ),
            event("StatefulSet", "b/db", {}, "ERROR", error="watch closed"),
            event(
                "DaemonSet",
                "a/agent",
                {"status": {"currentNumberScheduled": 3, "numberReady": 2}},
            ),
            event("DaemonSet", "b/agent", {}, "DELETED"),
            event("Secret", "a/login", " {} "),
            event(
                "Secret",
                "b/login",
                {
                    "type": "Opaque",
                    "data": {"user": "em/Dqw==", "cut": "eA=", "none": None},
                },
            ),
            event("Secret", "a/s", {"data": {"user": "eA=="}}, "DELETED"),
            event(
                "Service",
                "a/waiting",
                {"spec": {"type": "LoadBalancer"}, "status": {"loadBalancer": {}}},
            ),
            event("Service", "b/waiting", {}),
            event(
                "Service",
                "a/web",
                {
                    "spec": {
                        "type": "LoadBalancer",
                        "clusterIP": "10.0.0.1",
                        "ports": [
                            {"port": 80, "nodePort": 0},
                            {"port": 443, "protocol": ""},
                            {"port": 53, "nodePort": 3},
                        ],
                    },
                    "status": {
                        "loadBalancer": {
                            "ingress": [
                                {"hostname": ""},
                                {"hostname": "lb", "ip": "192.0.2.1"},
                            ]
                        }
                    },
                },
            ),
            event(
                "Service",
                "b/web",
                {
                    "spec": {"type": "LoadBalancer"},
                    "status": {"loadBalancer": {"ingress": [{"ip": "x"}]}},
                },
            ),
            event(
                "Ingress",
                "a/web",
                {
                    "spec": {
                        "rules": [
                            {"host": "shop", "http": {"paths": [{"path": "/a"}, {}]}},
                            {"http": {"paths": []}},
                            {"host": "Shop"},
                        ],
                        "tls": [{}, {"hosts": [None, "shop"]}],
                    }
                },
            ),
            event("Ingress", "b/web", {"spec": {}}),
            *(
                event("AppRepository", "a/main", body and {"spec": body}, event_type)
                for event_type, body in [
                    *(("MODIFIED", {"url": url}) for url in ("u", "u", "u ", "", None)),
                    ("MODIFIED", {"resyncRequests": 0}),
                    ("ERROR", {"url": "ignored"}),
                    ("MODIFIED", None),
                    *[
                        ("MODIFIED", {"resyncRequests": 1}),
                        ("ADDED", {"resyncRequests": 1}),
                    ],
                    *[
                        ("DELETED", {"resyncRequests": 1}),
                        ("MODIFIED", {"resyncRequests": 1}),
                        ("DELETED", None),
                    ],
                ]
            ),
        ],
    ),
    "cluster_lists": [
        make_page(
            "Namespace",
            item("a"),
            None,
            5,
            {"metadata": {}},
            item("b"),
            item("a", metadata={"labels": {"x": None}}),
        ),
        *(
            make_page("Namespace", body=raw_body)
            for raw_body in (
                None,
                "{}",
                '{"items": {}}',
                '{"items": [{"metadata": {"name": "cut"}},',
            )
        ),
        make_page(
            "Namespace", body='{"items": [{"metadata": {"name": "trailing"}}]} x'
        ),
        make_page("Namespace", item("idle")),
        make_page("Gadget", item("a/unknown-kind", status={"conditions": [{}, None]})),
        make_page(
            "CronJob",
            item(
                "edge-system/apprepo-a-sync-main",
                metadata={"labels": {"repo-name": "main", "repo-namespace": "a"}},
            ),
            item(
                "edge-system/apprepo-b-sync-main",
                metadata={"labels": {"repo-name": "main", "repo-namespace": "a"}},
            ),
            *(
                item(
                    f"edge-system/apprepo-{namespace}-sync-{name}",
                    metadata={
                        "ownerReferences": [
                            {},
                            {
                                "kind": "AppRepository",
                                "name": name,
                                "controller": controller,
                            },
                        ]
                    },
                )
                for namespace, name, controller in [
                    ("edge-system", "own", True),
                    ("edge-system", "taken", None),
                    ("a", "same", True),
                ]
            ),
            item(
                "edge-system/apprepo-x-sync-orphan",
                metadata={"labels": {"repo-name": "orphan"}},
            ),
            item("edge-system/backup"),
            item("a/apprepo-a-sync-down"),
        ),
        make_page(
            "ClusterServiceBroker",
            item(
                "fresh", status={"lastCatalogRetrievalTime": "2024-03-01T00:00:00.5Z"}
            ),
            item("vague", status={"lastCatalogRetrievalTime": "lately"}),
        ),
        make_page(
            "ClusterServiceClass",
            item(
                "sql",
                spec={
                    "externalName": "",
                    "bindable": True,
                    "externalMetadata": {},
                    "description": "hidden",
                },
            ),
            item(
                "mail",
                spec={
                    "externalName": "Zebra",
                    "clusterServiceBrokerName": "vague",
                    "description": "shown",
                },
            ),
            item("bare"),
            *(
                item(
                    f"c{n}",
                    spec={"externalName": name, "clusterServiceBrokerName": "fresh"},
                )
                for n, name in enumerate(["éb", "Eb", "eb", "Éa", "ec", "eb"])
            ),
        ),
        make_page(
            "ClusterServicePlan",
            item(
                "sql",
                spec={
                    "clusterServiceClassRef": {"name": "sql"},
                    "externalMetadata": {"bullets": []},
                    "free": True,
                },
            ),
            item(
                "plain",
                spec={
                    "clusterServiceClassRef": {"name": "mail"},
                    "externalName": "plain",
                    "free": None,
                },
            ),
            item(
                "lost",
                spec={
                    "clusterServiceClassRef": {"name": "nowhere"},
                    "externalName": "lost",
                },
            ),
        ),
        make_page(
            "ServiceInstance",
            make_service_instance("a/db", "mail", "superseded by a later page"),
        ),
        make_page(
            "ServiceInstance",
            make_service_instance(
                "a/db",
                "sql",
                "Success",
                parameters={
                    "a": {"b": [None, ""]},
                    "z": [{}, 0],
                    "f": False,
                    "~/": " ",
                },
            ),
            make_service_instance(
                "a/Main.CACHE",
                "mail",
                "Error provisioning",
                parameters={"～": 1.50, "🙂": {"x": "y", "e": ""}},
            ),
            make_service_instance("b/db", "lost", "Deprovisioning", parameters=None),
            make_service_instance(
                "z/alone", None, "ProvisionCallFailed", parameters={"": "", "é": []}
            ),
            make_service_instance("z/quiet", "sql", None, parameters={"": 1e21}),
            item("z/empty"),
        ),
        make_page(
            "ServiceBinding",
            *(
                item(
                    path,
                    spec={"instanceRef": {"name": "db"}, "secretName": secret_name},
                    status={"conditions": _CONDITIONS[n:]},
                )
                for n, (path, secret_name) in enumerate(
                    [
                        ("a/one", "login"),
                        ("a/two", "hollow"),
                        ("a/three", None),
                        ("b/one", "login"),
                    ]
                )
            ),
        ),
        make_page(
            "Secret",
            item(
                "a/login",
                data={
                    "port": "",
                    "host": "Y2Fm6Q==",
                    "HOST": "eA==",
                    "a": "eA=",
                    "b": None,
                    "c": "eA==\n",
                    "d": "====",
                },
            ),
            item("a/hollow"),
        ),
        make_page(
            "ReleaseRecord",
            make_release_record(
                "one",
                "uninstalled",
                "2024-03-01T10:00:00.123456789+02:00",
                config={"k" * 1100: "a\nb", "": None},
            ),
            make_release_record(
                "two", "pending-install", "0001-01-01T00:00:00Z", manifest="\nkind: A\n"
            ),
            make_release_record("three", "uninstalling", ""),
            make_release_record("four", "paused", "soon"),
            make_release_record("five", None),
            make_release_record("six", "deployed", info=None),
            make_release_record("seven", "deployed", chart={"values": {}}),
        ),
    ],
    "api_resources": [
        ("v1", 7, "Service", "services/status", True),
        *(
            ("v1", n, kind, kind.lower() + "s", True)
            for n, kind in enumerate(["Pod", "Service", "Secret"])
        ),
        *(
            ("apps/v1", n, kind, kind.lower() + "s", True)
            for n, kind in enumerate(["Deployment", "StatefulSet"])
        ),
        ("net.example/v1", 0, "Ingress", "ingresses", True),
        ("rbac.example/v1", 0, "ClusterRole", "clusterroles", False),
    ],
    "access_grants": [
        *[("root", "*", "*", "*", "*")] * 2,
        ("root", "get", "", "secrets", "a"),
        ("ana", "get", "", "secrets", "a"),
        ("ana", "get", "", "secrets", "unexported"),
        ("ana", "*", "v1", "*", "*"),
        ("ana", "update", "apps", "deployments", "a"),
        ("ana", "create", "apps/v1", "*", "*"),
        ("ana", "*", "rbac.example", "clusterroles", "other"),
        ("ana", "update", "rbac.example", "clusterroles", "a"),
        ("ben", "*", "*", "secrets", "b"),
        (DEPLOYER, "*", "*", "*", "a"),
    ],
}
