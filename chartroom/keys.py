"""Key columns that identify each entity."""

REPO_KEY = ["repo_namespace", "repo_name"]
CHART_KEY = [*REPO_KEY, "chart_name"]
CHART_VERSION_KEY = [*CHART_KEY, "version"]

RELEASE_KEY = ["namespace", "release_name"]
REVISION_KEY = [*RELEASE_KEY, "revision"]

# Keys of a cluster object in the watch log and in a release manifest, respectively.
OBJECT_KEY = ["api_version", "kind", "namespace", "name"]
DECLARED_OBJECT_KEY = ["api_version", "kind", "object_namespace", "name"]
