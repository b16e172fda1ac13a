"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import StructType

MAINTAINERS_TYPE = "array<struct<name: string, email: string, url: string>>"
SECRET_REF_TYPE = "struct<name: string, key: string>"
VERSIONS_TYPE = """array<struct<
    version: string, app_version: string, created: timestamp, digest: string, urls: array<string>
>>"""

# Metadata fields shared by index entries, charts and releases.
METADATA_FIELDS = ["description", "home", "icon", "keywords", "sources", "maintainers"]
METADATA_DDL = f"""
    description string, home string, icon string, keywords array<string>, sources array<string>,
    maintainers {MAINTAINERS_TYPE}
"""

TABLE_SCHEMAS = {
    "repos": f"""
        repo_namespace string, repo_name string, url string, resync_requests bigint,
        auth_header_ref {SECRET_REF_TYPE}, custom_ca_ref {SECRET_REF_TYPE},
        checksum string, last_update timestamp
    """,
    "index_fetches": """
        fetch_id bigint, fetched_at timestamp, repo_namespace string, repo_name string,
        repo_url string, http_status int, content binary
    """,
    "downloads": "url string, http_status int, content_type string, content binary",
    "charts": f"""
        repo_namespace string, repo_name string, chart_name string, repo_url string, {METADATA_DDL},
        raw_icon binary, icon_content_type string, versions {VERSIONS_TYPE}
    """,
    "chart_files": """
        repo_namespace string, repo_name string, chart_name string, version string, digest string,
        readme string, values_yaml string, schema_json string
    """,
    "catalog_requests": """
        request_id bigint, requested_at timestamp, subject string, action string,
        repo_namespace string, repo_name string, chart_name string, version string,
        app_version string, pattern string, page int, page_size int, show_duplicates boolean,
        repo_url string, has_auth_header boolean, has_custom_ca boolean
    """,
    "releases": f"""
        namespace string, release_name string, revision bigint, status string, chart_name string,
        chart_version string, app_version string, chart_metadata struct<{METADATA_DDL}>,
        chart_values string, config string, manifest string, notes string,
        deployed_at timestamp, deleted_at timestamp
    """,
    "release_ops": """
        op_id bigint, requested_at timestamp, subject string, action string, namespace string,
        release_name string, repo_namespace string, repo_name string, chart_name string,
        version string, values_yaml string,
        edits array<struct<op: string, path: array<string>, value_json: string>>,
        manifest string, target_revision bigint, purge boolean, succeeded boolean, error string,
        test_output array<struct<status: string, message: string>>
    """,
    "watch_events": """
        seq bigint, event_time timestamp, event_type string, api_version string, kind string,
        namespace string, name string, body string, error string
    """,
    "cluster_lists": "page_id bigint, kind string, body string",
    "api_resources": """
        api_version string, ordinal bigint, kind string, resource string, namespaced boolean
    """,
    "access_grants": "subject string, verb string, api_group string, resource string, namespace string",
}


def column_names(table: str) -> list[str]:
    """Return the column names of a table in :data:`TABLE_SCHEMAS`, in schema order."""
    return StructType.fromDDL(TABLE_SCHEMAS[table]).names
