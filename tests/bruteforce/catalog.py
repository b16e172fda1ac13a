"""Brute-force reference implementations of the index, package, sync and iterative catalog jobs."""

import gzip
import hashlib
import io
import operator
import posixpath
import re
import tarfile
import zlib
from datetime import datetime
from functools import cache
from itertools import groupby
from types import SimpleNamespace
from urllib.parse import urljoin, urlsplit

from tests.bruteforce.documents import (
    INVALID,
    PlainScalar,
    get_nested,
    load_all,
    load_values,
)
from tests.bruteforce.tables import get_chart_key, group_by_key, repo_of

_SEMVER_IDENTIFIERS_PATTERN = r"[0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*"


def sha256(data: bytes | None) -> str:
    return hashlib.sha256(data or b"").hexdigest()


def precedence(version: str | None) -> tuple:
    """Return a SemVer sort key, or () if the version cannot be parsed."""
    match = re.fullmatch(
        rf"v?([0-9]+(?:\.[0-9]+){{0,2}})(?:-({_SEMVER_IDENTIFIERS_PATTERN}))?(?:\+{_SEMVER_IDENTIFIERS_PATTERN})?",
        version or "",
    )
    if not match:
        return ()
    core = [*map(int, match[1].split(".")), 0, 0][:3]
    prerelease = [
        (0, int(part)) if part.isdigit() else (1, part)
        for part in (match[2] or "").split(".")
    ]
    return core, match[2] is None, prerelease


@cache
def read_index(content: bytes | None) -> dict | None:
    """Return each chart's entries in descending version order, or None if the index is invalid."""
    try:
        documents = load_all((content or b"").decode(), typed=False)
    except UnicodeDecodeError:
        return None
    if (
        documents is INVALID
        or len(documents) > 1
        or not all(isinstance(root, dict | None) for root in documents)
    ):
        return None
    entries_by_chart = get_nested(documents, "0", "entries", default={})
    if not isinstance(entries_by_chart, dict):
        return None
    if not all(
        isinstance(rows, list) and all(isinstance(row, dict) for row in rows)
        for rows in entries_by_chart.values()
    ):
        return None
    return {
        name: sorted(
            map(_parse_entry, range(len(rows)), rows),
            key=lambda entry: precedence(entry.version),
            reverse=True,
        )
        for name, rows in entries_by_chart.items()
        if rows
    }


def live_charts(fetch) -> dict:
    index = read_index(fetch.content) if fetch.http_status == 200 else None
    return {
        name: entries
        for name, entries in (index or {}).items()
        if not entries[0].deprecated
    }


def latest_fetches(tables) -> dict:
    return {repo_of(fetch): fetch for fetch in tables.index_fetches}


def compute_sync_outcomes(tables) -> dict:
    stored_checksums = {repo_of(repo): repo.checksum for repo in tables.repos}
    outcomes = dict.fromkeys(stored_checksums, "not_fetched")
    for repo, fetch in latest_fetches(tables).items():
        if fetch.http_status != 200:
            outcomes[repo] = "fetch_failed"
        elif sha256(fetch.content) == stored_checksums.get(repo):
            outcomes[repo] = "unchanged"
        elif read_index(fetch.content) is None:
            outcomes[repo] = "invalid_index"
        else:
            outcomes[repo] = "synced" if live_charts(fetch) else "no_charts"
    return outcomes


@cache
def read_package(content: bytes | None) -> list | None:
    try:
        with tarfile.open(
            fileobj=io.BytesIO(gzip.decompress(content or b"")), mode="r:"
        ) as archive:
            return [
                (member.name, archive.extractfile(member).read())
                for member in archive
                if member.isfile()
            ]
    except (OSError, EOFError, zlib.error, tarfile.TarError):
        return None


def resolve_version(
    fetches: dict, repo_namespace, repo_name, chart_name, version
) -> tuple:
    """Look up a chart version in its repository index and return (resolved version, url, error)."""
    fetch = fetches.get((repo_namespace, repo_name))
    if not repo_name:
        return None, None, "no_repository"
    if not fetch or fetch.http_status != 200 or read_index(fetch.content) is None:
        return None, None, "no_index"
    for entry in read_index(fetch.content).get(chart_name, []):
        if (
            entry.version == version
            if version
            else precedence(entry.version)[1:2] == (True,)
        ):
            if not entry.urls or entry.urls[0] is None:
                return entry.version, None, "no_urls"
            index_url = fetch.repo_url.strip().removesuffix("/") + "/index.yaml"
            # urljoin does not normalize dot segments in a URL with a host, so resolve the path again.
            url = urlsplit(urljoin(index_url, entry.urls[0].strip()))
            return (
                entry.version,
                urljoin(url.geturl(), url._replace(scheme="", netloc="").geturl()),
                None,
            )
    return None, None, "not_found"


def parse_indexes(tables):
    for repo, fetch in latest_fetches(tables).items():
        index = read_index(fetch.content) if fetch.http_status == 200 else {}
        if index is None:
            yield *repo, "", -1, *[None] * 8, True
        for name, entries in (index or {}).items():
            for e in entries:
                details = (
                    e.version,
                    e.app_version,
                    e.digest,
                    e.description,
                    e.urls,
                    e.keywords,
                    e.created,
                )
                yield *repo, name, e.position, *details, e.deprecated, False


def rank_versions(tables):
    for repo, fetch in latest_fetches(tables).items():
        for name, entries in (
            (fetch.http_status == 200 and read_index(fetch.content)) or {}
        ).items():
            for rank, entry in enumerate(entries, start=1):
                sort_key = precedence(entry.version)
                flags = (
                    bool(sort_key),
                    bool(sort_key and sort_key[1]),
                    not entries[0].deprecated,
                )
                yield *repo, name, entry.position, entry.version, rank, *flags


def sync_repo_state(tables):
    stored_states = {
        repo_of(repo): (repo.checksum, repo.last_update) for repo in tables.repos
    }
    fetches = latest_fetches(tables)
    for repo, outcome in compute_sync_outcomes(tables).items():
        state = stored_states.get(repo, (None, None))
        if outcome == "synced":
            state = sha256(fetches[repo].content), fetches[repo].fetched_at
        yield *repo, outcome, *state, repo not in stored_states


def rebuild_catalog(tables):
    fetches = latest_fetches(tables)
    for repo in set(map(repo_of, tables.repos)) & set(fetches):
        for name, entries in live_charts(fetches[repo]).items():
            latest = entries[0]
            metadata = (
                latest.description,
                latest.home,
                latest.icon,
                latest.keywords,
                latest.sources,
                latest.maintainer_names,
            )
            latest_fields = latest.app_version, latest.digest, latest.created
            versions = [entry.version for entry in entries]
            yield *repo, name, f"{repo[1]}/{name}", fetches[
                repo
            ].repo_url.strip(), *metadata, *latest_fields, versions


def catalog_changes(tables):
    stored_charts = group_by_key((repo_of(chart), chart) for chart in tables.charts)
    fetches = latest_fetches(tables)
    for repo in [
        repo
        for repo, outcome in compute_sync_outcomes(tables).items()
        if outcome == "synced"
    ]:
        old_charts = {chart.chart_name: chart.versions for chart in stored_charts[repo]}
        new_charts = {
            name: list(map(vars, entries))
            for name, entries in live_charts(fetches[repo]).items()
        }
        for name in {*old_charts, *new_charts}:
            old, new = (
                {
                    entry["version"] or "": entry["digest"] or ""
                    for entry in reversed(snapshot.get(name, []))
                }
                for snapshot in (old_charts, new_charts)
            )
            removal_reason = (
                "deprecated" if name in read_index(fetches[repo].content) else "gone"
            )
            chart_change = "kept" if old and new else "new" if new else removal_reason
            for version in {version for version, _ in old.items() ^ new.items()}:
                change = (
                    "added"
                    if version not in old
                    else "removed" if version not in new else "republished"
                )
                yield *repo, name, version, change, old.get(version), new.get(
                    version
                ), chart_change


def listed_versions(charts):
    """Yield (chart, entry, package URL) per chart and version string, keeping the first of any duplicates."""
    for chart in charts:
        for entry in {
            entry["version"]: entry for entry in reversed(chart.versions)
        }.values():
            url = (entry["urls"] or [None])[0]
            if url is not None and not url.startswith("/") and not urlsplit(url).scheme:
                base = urlsplit(chart.repo_url)
                url = f"{base.scheme}://{base.netloc}" + posixpath.normpath(
                    f"{base.path.rstrip('/')}/{url}"
                )
            if entry["version"] is not None:
                yield chart, entry, url


def pending_chart_files(tables, charts=None):
    files = tables.files()
    for chart, entry, url in listed_versions(
        tables.charts if charts is None else charts
    ):
        stored = files.get((*get_chart_key(chart), entry["version"]))
        if not (stored and (stored.digest or "") == (entry["digest"] or "")):
            is_latest = entry is chart.versions[0]
            reason = "stale" if stored else "missing"
            yield *get_chart_key(chart), entry["version"], entry[
                "digest"
            ], is_latest, reason, url


def check_packages(tables):
    packages = read_packages(tables)
    contents = {download.url: download.content for download in tables.downloads}
    for chart, entry, url in listed_versions(tables.charts):
        text_by_path = {
            path.lower().partition("/")[2]: data.decode(errors="replace")
            for path, data in packages.get(url) or []
        }
        chart_yaml = load_all(text_by_path.get("chart.yaml", ""), typed=False)
        metadata = [
            get_nested(chart_yaml, "0", name)
            for name in ("name", "version", "apiVersion")
        ]
        if url not in packages:
            verdict = "not_downloaded"
        elif (
            not all(metadata[:2])
            or load_values(text_by_path.get("values.yaml")) is INVALID
        ):
            verdict = "unloadable"
        elif metadata[:2] != [chart.chart_name, entry["version"]]:
            verdict = "wrong_chart"
        else:
            verdict = (
                "ok"
                if entry["digest"] in (None, "", sha256(contents[url]))
                else "wrong_digest"
            )
        digest = sha256(contents[url]) if url in packages else None
        yield *get_chart_key(chart), entry["version"], entry is chart.versions[
            0
        ], verdict, url, digest, *metadata


def sync_chart_files(tables, charts=None):
    rows = {
        key: (f.digest, f.readme, f.values_yaml, f.schema_json, "kept")
        for key, f in tables.files().items()
    }
    packages = {
        download.url: download.content
        for download in tables.downloads
        if download.http_status == 200
    }
    for *key, digest, _, reason, url in pending_chart_files(tables, charts):
        if (members := read_package(packages.get(url))) is not None:
            text_by_path = {
                path.lower(): data.decode(errors="replace") for path, data in members
            }
            filenames = "readme.md", "values.yaml", "values.schema.json"
            file_contents = [
                text_by_path.get(f"{key[2].lower()}/{name}", "") for name in filenames
            ]
            rows[tuple(key)] = (
                digest,
                *file_contents,
                "replaced" if reason == "stale" else "inserted",
            )
    return [(*key, *row) for key, row in rows.items()]


def sync_chart_icons(tables, charts=None):
    downloads = {download.url: download for download in tables.downloads}
    for chart in tables.charts if charts is None else charts:
        download, sizes = downloads.get(chart.icon), [None] * 4
        data = chart.raw_icon
        media_type = chart.icon_content_type
        if not chart.icon:
            outcome = "no_icon"
        elif not download or download.http_status != 200 or download.content is None:
            outcome = "fetch_failed"
        elif "image/svg" in (download.content_type or ""):
            outcome = "svg"
            data = download.content
            media_type = download.content_type
        elif (header := parse_image_header(download.content)) and min(header[1]) > 0:
            outcome, data, (media_type, size) = "image", download.content, header
            sizes = [
                *size,
                *(
                    dim if max(size) <= 160 else max(1, dim * 160 // max(size))
                    for dim in size
                ),
            ]
        else:
            outcome = "not_image"
        yield *get_chart_key(chart), outcome, *sizes, media_type, (
            None if data is None else sha256(data)
        )


def parse_image_header(data: bytes) -> tuple | None:
    if match := re.match(rb"\x89PNG\r\n\x1a\n....IHDR(....)(....)", data, re.DOTALL):
        return "image/png", [int.from_bytes(dim, "big") for dim in match.groups()]
    if match := re.match(rb"GIF8[79]a(..)(..)", data, re.DOTALL):
        return "image/gif", [int.from_bytes(dim, "little") for dim in match.groups()]
    if match := re.match(rb"\xff\xd8.*?\xff[\xc0-\xc2]...(..)(..)", data, re.DOTALL):
        return "image/jpeg", [
            int.from_bytes(dim, "big") for dim in reversed(match.groups())
        ]
    return None


def sync_catalog(tables):
    fetches = latest_fetches(tables)
    synced_repos = {
        repo
        for repo, outcome in compute_sync_outcomes(tables).items()
        if outcome == "synced"
    }
    charts = [chart for chart in tables.charts if repo_of(chart) not in synced_repos]
    for repo in synced_repos:
        for name, entries in live_charts(fetches[repo]).items():
            chart = SimpleNamespace(
                **vars(entries[0]), raw_icon=None, icon_content_type=None
            )
            chart.repo_namespace, chart.repo_name, chart.chart_name = *repo, name
            chart.repo_url, chart.versions = fetches[repo].repo_url.strip(), list(
                map(vars, entries)
            )
            charts.append(chart)
    file_keys = {row[:4] for row in sync_chart_files(tables, charts)}
    for chart, icon in zip(charts, sync_chart_icons(tables, charts)):
        is_replaced, versions = repo_of(chart) in synced_repos, [
            entry["version"] for entry in chart.versions
        ]
        has_icon = (icon[-1] if is_replaced else chart.raw_icon) is not None
        n_with_files = sum(
            (*get_chart_key(chart), version) in file_keys for version in set(versions)
        )
        yield *get_chart_key(chart), chart.description, versions, chart.versions[0][
            "digest"
        ], has_icon, n_with_files, is_replaced


def stream_catalog_sync(tables):
    for repo, fetch in {
        repo_of(fetch): fetch for fetch in tables.index_fetches if live_charts(fetch)
    }.items():
        for name, entries in live_charts(fetch).items():
            latest_fields = entries[0].version, entries[0].digest
            yield *repo, name, fetch.fetch_id, sha256(fetch.content), len(
                entries
            ), *latest_fields


def resolve_downloads(tables):
    fetches = latest_fetches(tables)
    return [
        (op.op_id, *resolve_version(fetches, *get_chart_key(op), op.version))
        for op in tables.pending("install", "upgrade")
    ]


def satisfies(version: str | None, version_range: str | None) -> bool:
    comparators = {
        "": operator.eq,
        "=": operator.eq,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
    }
    version_key, matches = precedence(version), []
    for alternative in (version_range or "*").split("||"):
        matches.append(bool(version_key))
        for comparison in map(str.strip, alternative.split(",")):
            op = re.match("<=|>=|[=<>~^]?", comparison)[0]
            bound = precedence(comparison.removeprefix(op).strip())
            prefix_len = {"^": 1, "~": 2}.get(op, 0)
            if not bound and comparison != "*":
                return False
            if version_key and bound:
                matches[-1] &= (
                    comparators.get(op, operator.ge)(version_key, bound)
                    and version_key[0][:prefix_len] == bound[0][:prefix_len]
                )
            matches[-1] &= bool(version_key) and (
                version_key[1] or bound[1:2] == (False,)
            )
    return any(matches)


def resolve_range(fetches: dict, chart: tuple, version_range: str | None) -> tuple:
    """Resolve a range to its highest matching version and return (match count, resolved version, url, error)."""
    fetch = fetches.get(chart[:2])
    index = (fetch and fetch.http_status == 200 and read_index(fetch.content)) or {}
    matches = [
        entry.version
        for entry in index.get(chart[2], [])
        if satisfies(entry.version, version_range)
    ]
    return len(matches), *resolve_version(
        fetches, *chart, matches[0] if matches else object()
    )


def resolve_version_ranges(tables, get_ranges=lambda version: [version]):
    fetches = latest_fetches(tables)
    for op in tables.pending("install", "upgrade"):
        for version_range in get_ranges(op.version):
            yield op.op_id, version_range, *resolve_range(
                fetches, get_chart_key(op), version_range
            )


def catalog_history(tables):
    fetches_by_repo = group_by_key(
        (repo_of(fetch), fetch) for fetch in tables.index_fetches if live_charts(fetch)
    )
    for repo, fetches in fetches_by_repo.items():
        snapshots = [{} for _ in fetches]
        for snapshot, fetch in zip(snapshots, fetches):
            for name, entries in live_charts(fetch).items():
                for entry in sorted(entries, key=lambda entry: entry.position):
                    snapshot.setdefault((name, entry.version or ""), entry.digest or "")
        for key in set().union(*snapshots):
            digests, start = [snapshot.get(key) for snapshot in snapshots], 0
            for digest, run in groupby(digests):
                end, was_listed = start + len(list(run)), [
                    prior_digest is not None for prior_digest in digests[:start]
                ]
                reasons = {
                    "initial": not start,
                    "republished": any(was_listed[-1:]),
                    "restored": any(was_listed),
                }
                first_fetch = fetches[start]
                next_fetch = [
                    (f.fetch_id, f.fetched_at) for f in fetches[end : end + 1]
                ]
                if digest is not None:
                    validity = (
                        first_fetch.fetched_at,
                        *(next_fetch[0] if next_fetch else (None, None)),
                        end - start,
                    )
                    yield *repo, *key, first_fetch.fetch_id, digest, *validity, next(
                        filter(reasons.get, reasons), "added"
                    )
                start = end


def read_packages(tables) -> dict:
    successful = [
        download for download in tables.downloads if download.http_status == 200
    ]
    return {
        download.url: read_package(download.content)
        for download in successful
        if download.url.endswith(".tgz")
    }


def unpack_packages(tables):
    for url, members in read_packages(tables).items():
        if members is None:
            yield url, -1, None, None, None, True
        for ordinal, (path, data) in enumerate(members or []):
            yield url, ordinal, path, len(data), sha256(data), False


def dependency_closure(tables):
    direct_deps = group_by_key(
        (path.split("/")[0], dependency["name"])
        for members in read_packages(tables).values()
        for path, data in members or []
        if path.split("/")[1:] == ["requirements.yaml"]
        and isinstance(
            dependencies := get_nested(load_all(data.decode()), "0", "dependencies"),
            list,
        )
        for dependency in dependencies
        if isinstance(get_nested(dependency, "name"), str) and dependency["name"]
    )
    for chart in list(direct_deps):
        visited, frontier, depth = set(), {chart}, 0
        while (
            frontier := {dep for name in frontier for dep in direct_deps[name]}
            - visited
        ):
            visited, depth = visited | frontier, depth + 1
            yield from ((chart, dep, depth) for dep in frontier)


def unsupported_releases(tables):
    parsed = [
        (repo_of(fetch), read_index(fetch.content))
        for fetch in tables.index_fetches
        if fetch.http_status == 200
    ]
    indexes = {repo: index for repo, index in parsed if index is not None}
    listings_by_chart = group_by_key(
        listing for index in indexes.values() for listing in index.items()
    )
    deprecated_charts = {
        name
        for name, group in listings_by_chart.items()
        if all(entries[0].deprecated for entries in group)
    }
    closure = group_by_key(
        (chart, dep) for chart, dep, _ in dependency_closure(tables) if dep != chart
    )
    for release, row in tables.deployed().items():
        listings = listings_by_chart[row.chart_name]
        matches = [
            entries
            for entries in listings
            if row.chart_version in [entry.version for entry in entries]
        ]
        is_published = not all(entries[0].deprecated for entries in matches)
        support_status = (
            "published"
            if is_published
            else "deprecated" if matches else "withdrawn" if listings else "unlisted"
        )
        deprecated_deps = sorted(
            deprecated_charts.intersection(closure[row.chart_name])
        )
        if deprecated_deps or not is_published:
            yield *release, row.revision, row.chart_name, row.chart_version, len(
                matches
            ), support_status, deprecated_deps


def mirror_groups(tables):
    repo_digests = {
        (repo_of(chart), entry["digest"])
        for chart in tables.charts
        for entry in chart.versions
    }
    repos_by_digest = group_by_key(
        (digest, repo) for repo, digest in repo_digests if digest
    )
    groups = {repo: {repo} for repo, _ in repo_digests}
    for repos in repos_by_digest.values():
        merged = set().union(*(groups[repo] for repo in repos))
        groups.update(dict.fromkeys(merged, merged))
    for repo, digests in group_by_key(repo_digests).items():
        yield *repo, *min(groups[repo]), len(groups[repo]), sum(
            len(repos_by_digest[digest]) > 1 for digest in digests
        )


def search_charts(tables):
    searches = {
        (
            request.pattern or "",
            (
                f"{request.repo_namespace or ''}/{request.repo_name}"
                if request.repo_name
                else ""
            ),
        )
        for request in tables.catalog_requests
        if request.action == "search"
    }
    charts = sorted(tables.charts, key=lambda chart: get_chart_key(chart)[::-1])
    for pattern, scope in searches:
        try:
            search = re.compile(pattern).search
        except re.error:
            continue
        matches_by_digest = {}
        for chart in [
            chart for chart in charts if scope in ("", "/".join(repo_of(chart)))
        ]:
            maintainer_names = [
                maintainer["name"]
                for maintainer in chart.maintainers or []
                if maintainer
            ]
            search_fields = [
                chart.chart_name,
                chart.description,
                chart.repo_name,
                *maintainer_names,
            ]
            search_fields += (chart.keywords or []) + (chart.sources or [])
            if any(text is not None and search(text) for text in search_fields):
                matches_by_digest.setdefault(chart.versions[0]["digest"] or "", chart)
        yield from (
            (pattern, scope, *get_chart_key(chart), chart.versions[0]["version"])
            for chart in matches_by_digest.values()
        )


def apply_repo_requests(tables):
    def unpack_secret_ref(ref):
        return (ref["name"], ref["key"]) if ref else (None, None)

    state = {
        repo_of(r): [
            r.url,
            r.resync_requests or 0,
            *unpack_secret_ref(r.auth_header_ref),
            *unpack_secret_ref(r.custom_ca_ref),
            False,
        ]
        for r in tables.repos
    }
    for request in [
        request for request in tables.catalog_requests if all(repo_of(request))
    ]:
        repo, secret_name = repo_of(request), f"apprepo-{request.repo_name}"
        if request.action == "create_repo" and repo not in state:
            auth = (
                (secret_name, "authorizationHeader")
                if request.has_auth_header
                else (None, None)
            )
            ca = (secret_name, "ca.crt") if request.has_custom_ca else (None, None)
            state[repo] = [request.repo_url, 0, *auth, *ca, True]
        elif request.action == "delete_repo":
            state.pop(repo, None)
        elif request.action == "resync_repo" and repo in state:
            state[repo][1] += 1
    return [(*repo, *row) for repo, row in state.items()]


def _parse_entry(position: int, fields: dict) -> SimpleNamespace:
    def to_string(value):
        return (
            str(value).lower()
            if isinstance(value, bool)
            else value if isinstance(value, str) else None
        )

    def get_string_list(name, *path):
        return (
            [to_string(get_nested(item, *path)) for item in fields[name]]
            if isinstance(fields.get(name), list)
            else None
        )

    try:
        created = datetime.fromisoformat(fields.get("created"))
    except (TypeError, ValueError):
        created = None
    deprecated = fields.get("deprecated")
    return SimpleNamespace(
        **{
            name: to_string(fields.get(name))
            for name in ("version", "digest", "description", "home", "icon")
        },
        **{name: get_string_list(name) for name in ("urls", "keywords", "sources")},
        position=position,
        app_version=to_string(fields.get("appVersion")),
        maintainer_names=get_string_list("maintainers", "name"),
        created=created if created and created.tzinfo else None,
        deprecated=deprecated is True
        or (
            isinstance(deprecated, PlainScalar)
            and deprecated in ("true", "True", "TRUE")
        ),
    )
