"""DuckDB SQL reference implementations of the jobs, used to cross-check their results."""

import re
from importlib.resources import files

# An "-- include name" line expands to the common table expressions in plans/sql/_name.sql.
_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)$", re.MULTILINE)


def load_job_statements() -> dict[str, str]:
    """Map the name of each job with a SQL equivalent to a self-contained statement over the input tables."""
    sql_dirs = [
        files(package) / "sql" for package in ("chartroom.plans", "chartroom.streaming")
    ]

    def expand(sql: str) -> str:
        return _INCLUDE_PATTERN.sub(
            lambda match: expand((sql_dirs[0] / f"_{match[1]}.sql").read_text("utf-8")),
            sql,
        )

    return {
        path.name.removesuffix(".sql"): expand(path.read_text("utf-8"))
        for sql_dir in sql_dirs
        for path in sorted(sql_dir.iterdir(), key=str)
        if not path.name.startswith("_")
    }
