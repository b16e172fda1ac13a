"""Build the Kubernetes CronJob definition that syncs each repository."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    isnotnull,
    lit,
    map_entries,
    parse_json,
    size,
    sort_array,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from chartroom.functions.text import is_blank, or_empty
from chartroom.functions.variants import (
    Json,
    items,
    get_member,
    to_variant,
    append_items,
    with_members,
)
from chartroom.keys import REPO_KEY
from chartroom.operators import repositories
from chartroom.scaling.keyed import latest_per_key

# Environment variables and mount path from which the sync container reads its credentials.
PASSWORD_VARIABLE = "DB_PASSWORD"
HEADER_VARIABLE = "AUTHORIZATION_HEADER"
CERTIFICATE_FOLDER = "/usr/local/share/ca-certificates"

_POD_TEMPLATE_PATH = "$.spec.jobTemplate.spec.template"


class SyncJobConfig(NamedTuple):
    """Settings shared by all sync jobs. ``database_secret`` is the name and key of the password's Secret."""

    image: str
    command: Sequence[str]
    database_args: Sequence[str]
    database_secret: Sequence[str]
    schedule: str
    namespace: str


def build_sync_jobs(
    repos: DataFrame, templates: DataFrame, config: SyncJobConfig
) -> DataFrame:
    """Build each repository's ``job_name`` and JSON job ``definition``, using its custom pod ``template``, if any.

    The repository's labels and a restart policy are set on the template. Its first container becomes the sync
    container, and credentials are appended to its environment variables and volumes. Other fields are preserved.
    A template that is not a JSON object is treated as empty and flagged as ``bad_template``. If a repository has
    several templates, the one that sorts last is used.

    Credentials appear only as references to the Secrets ``auth_secret`` and ``ca_secret`` in the jobs' namespace.
    """
    secrets = {
        name: when(
            isnotnull(reference),
            repositories.sync_secret_name(col(reference)["name"], config.namespace),
        )
        for name, reference in (
            ("auth_secret", "auth_header_ref"),
            ("ca_secret", "custom_ca_ref"),
        )
    }
    is_object = col("pod").try_cast("map<string, variant>").isNotNull()
    return (
        repos.join(
            latest_per_key(
                templates.select(*REPO_KEY, "template"), REPO_KEY, "template"
            ),
            REPO_KEY,
            "left",
        )
        .withColumns(
            {
                "job_name": repositories.sync_job_name(),
                "pod": try_parse_json("template"),
                **secrets,
            }
        )
        .select(
            *REPO_KEY,
            "job_name",
            to_json(
                to_variant(
                    _build_cron_job(_merge_pod_template(col("pod"), config), config)
                )
            ).alias("definition"),
            *secrets,
            (~is_blank("template") & ~is_object).alias("bad_template"),
        )
    )


def summarize_sync_jobs(jobs: DataFrame) -> DataFrame:
    """Extract the main fields of each definition from :func:`build_sync_jobs`. Null names are listed as ''."""

    def get_field(path: str, data_type: str) -> Column:
        return try_variant_get("job", path, data_type)

    def get_names(path: str) -> Column:
        return transform(
            get_field(
                f"{_POD_TEMPLATE_PATH}.spec.{path}", "array<struct<name: string>>"
            )["name"],
            or_empty,
        )

    labels = map_entries(
        get_field(f"{_POD_TEMPLATE_PATH}.metadata.labels", "map<string, string>")
    )
    formatted_labels = transform(
        labels, lambda label: concat(label["key"], lit("="), or_empty(label["value"]))
    )
    return jobs.withColumn("job", parse_json("definition")).select(
        *REPO_KEY,
        "job_name",
        get_field("$.spec.schedule", "string").alias("schedule"),
        get_field(f"{_POD_TEMPLATE_PATH}.spec.restartPolicy", "string").alias(
            "restart_policy"
        ),
        sort_array(formatted_labels).alias("labels"),
        get_names("containers").alias("containers"),
        get_field(
            f"{_POD_TEMPLATE_PATH}.spec.containers[0].args", "array<string>"
        ).alias("args"),
        get_names("containers[0].env").alias("env"),
        get_names("volumes").alias("volumes"),
        "auth_secret",
        "ca_secret",
    )


def _build_cron_job(pod: Column, config: SyncJobConfig) -> Json:
    """Build the CronJob definition. A run that is still active when the next one is due is replaced."""
    return {
        "apiVersion": "batch/v1beta1",
        "kind": "CronJob",
        "metadata": {
            "name": col("job_name"),
            "namespace": config.namespace,
            "labels": _repo_labels(),
        },
        "spec": {
            "schedule": config.schedule,
            "concurrencyPolicy": "Replace",
            "jobTemplate": {"spec": {"template": pod}},
        },
    }


def _merge_pod_template(pod: Column, config: SyncJobConfig) -> Column:
    containers = items(get_member(pod, "spec.containers"))
    sync_container = _build_sync_container(get(containers, 0), config)
    sidecars = F.slice(containers, 2, size(containers))
    certificate = {"key": col("custom_ca_ref.key"), "path": repositories.CUSTOM_CA_KEY}
    volume = _build_certificate_entry(
        {"secret": {"secretName": col("ca_secret"), "items": [certificate]}}
    )
    spec = {
        "restartPolicy": "OnFailure",
        "containers": to_variant_object(concat(array(sync_container), sidecars)),
        "volumes": append_items(get_member(pod, "spec.volumes"), [volume]),
    }
    overrides = {
        "metadata": {
            "labels": with_members(get_member(pod, "metadata.labels"), _repo_labels())
        },
        "spec": spec,
    }
    return with_members(
        pod,
        {
            section: with_members(get_member(pod, section), fields)
            for section, fields in overrides.items()
        },
    )


def _build_sync_container(base_container: Column, config: SyncJobConfig) -> Column:
    def build_secret_env_var(
        env_name: str, secret_name: Json, secret_key: Json
    ) -> Column:
        return to_variant(
            {
                "name": env_name,
                "valueFrom": {"secretKeyRef": {"name": secret_name, "key": secret_key}},
            }
        )

    header_env = build_secret_env_var(
        HEADER_VARIABLE, col("auth_secret"), col("auth_header_ref.key")
    )
    password_env = build_secret_env_var(PASSWORD_VARIABLE, *config.database_secret)
    repo_args = (
        concat(lit("--namespace="), "repo_namespace"),
        col("repo_name"),
        or_empty("url"),
    )
    fields = {
        "name": "sync",
        "image": config.image,
        "command": list(config.command),
        "args": ["sync", *config.database_args, *repo_args],
        "env": append_items(
            get_member(base_container, "env"),
            [password_env, when(isnotnull("auth_header_ref"), header_env)],
        ),
        "volumeMounts": append_items(
            get_member(base_container, "volumeMounts"),
            [
                _build_certificate_entry(
                    {"mountPath": CERTIFICATE_FOLDER, "readOnly": True}
                )
            ],
        ),
    }
    return with_members(base_container, fields)


def _build_certificate_entry(fields: dict[str, Json]) -> Column:
    """Build a volume or volume mount named after the repository's custom CA, or null if it has none."""
    return when(
        isnotnull("custom_ca_ref"),
        to_variant({"name": col("custom_ca_ref.name"), **fields}),
    )


def _repo_labels() -> dict[str, Json]:
    return {
        repositories.NAMESPACE_LABEL: col("repo_namespace"),
        repositories.NAME_LABEL: col("repo_name"),
    }
