"""Read the request and operation logs. Delivery is at-least-once, so records are deduplicated on read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

DEPLOY_ACTIONS = ("install", "upgrade")


def logged_requests(catalog_requests: DataFrame, *actions: str) -> DataFrame:
    """Return deduplicated catalog requests, filtered to ``actions`` if any are given."""
    return _filter_and_deduplicate(catalog_requests, "request_id", actions)


def logged_ops(release_ops: DataFrame, *actions: str) -> DataFrame:
    """Return deduplicated release operations, pending or finished, filtered to ``actions`` if any are given."""
    return _filter_and_deduplicate(release_ops, "op_id", actions)


def pending_ops(release_ops: DataFrame, *actions: str) -> DataFrame:
    """Return the :func:`logged_ops` that have not run yet."""
    return logged_ops(release_ops.where(col("succeeded").isNull()), *actions)


def finished_ops(release_ops: DataFrame, *actions: str) -> DataFrame:
    """Return the :func:`logged_ops` that have run, successfully or not."""
    return logged_ops(release_ops.where(col("succeeded").isNotNull()), *actions)


def _filter_and_deduplicate(
    log: DataFrame, id_column: str, actions: Sequence[str]
) -> DataFrame:
    if actions:
        log = log.where(col("action").isin(*actions))
    return log.dropDuplicates([id_column])
