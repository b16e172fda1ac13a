"""Job registry. A job is a public function in the modules below whose first parameters are (spark, input_dir)."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from chartroom.plans import (
    access,
    catalog,
    fetch,
    ingest,
    releases,
    repositories,
    resources,
    services,
    sync,
    upgrades,
    values,
)
from chartroom.streaming import catalog as catalog_streams
from chartroom.streaming import cluster as cluster_streams
from chartroom.streaming import operations as operation_streams

_BATCH_MODULES = (
    fetch,
    ingest,
    sync,
    repositories,
    catalog,
    releases,
    upgrades,
    resources,
    access,
    values,
    services,
)
_STREAM_MODULES = (catalog_streams, cluster_streams, operation_streams)


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in the given modules, keyed by name."""
    members = (
        (module, *member) for module in modules for member in vars(module).items()
    )
    return {
        name: job
        for module, name, job in members
        if _is_job(name, job) and job.__module__ == module.__name__
    }


JOBS = discover_jobs(*_BATCH_MODULES, *_STREAM_MODULES)
