from collections import defaultdict
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.support import sql_result

_LOG_ID_COLUMNS = {
    "index_fetches": "fetch_id",
    "catalog_requests": "request_id",
    "release_ops": "op_id",
    "watch_events": "seq",
}


@cache
class Tables:
    """Expose a folder's Parquet tables as attributes, with log tables deduplicated and sorted by ID."""

    def __init__(self, folder: str):
        self.folder = folder

    def __getattr__(self, name: str) -> list:
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        if name in _LOG_ID_COLUMNS:
            rows = [
                row
                for _, row in sorted(
                    {row[_LOG_ID_COLUMNS[name]]: row for row in rows}.items()
                )
            ]
        setattr(self, name, [SimpleNamespace(**row) for row in rows])
        return getattr(self, name)

    def result_of(self, job: str) -> list:
        return [SimpleNamespace(**row) for row in sql_result(self.folder, job)]

    def pending(self, *actions: str) -> list:
        return [
            op
            for op in self.release_ops
            if op.succeeded is None and (op.action in actions or not actions)
        ]

    def revisions(self) -> dict:
        return {(*get_release_key(row), row.revision): row for row in self.releases}

    def current(self) -> dict:
        return {
            get_release_key(row): row
            for row in sorted(self.releases, key=lambda row: row.revision)
        }

    def deployed(self) -> dict:
        sorted_releases = sorted(self.releases, key=lambda row: row.revision)
        return {
            get_release_key(row): row
            for row in sorted_releases
            if row.status == "DEPLOYED"
        }

    def files(self) -> dict:
        return {(*get_chart_key(row), row.version): row for row in self.chart_files}


def repo_of(row) -> tuple:
    return row.repo_namespace, row.repo_name


def get_chart_key(row) -> tuple:
    return row.repo_namespace, row.repo_name, row.chart_name


def get_release_key(row) -> tuple:
    return row.namespace, row.release_name


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups
