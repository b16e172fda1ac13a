"""Tests for downloads, with network calls mocked. All credentials are fake."""

import base64
import io
import urllib.error
import urllib.request
import urllib.response

import pytest

from chartroom.plans import fetch, sync
from chartroom.sources.remote import http_get
from tests import awkward
from tests.support import assert_same_rows, write_tables

CREDENTIALS = {"header": "Bearer made-up", "ca": "made-up certificate"}


def test_fetch_and_sync_use_credentials_only_for_repo_host(spark, tmp_path):
    secret_data = {
        key: base64.b64encode(value.encode()).decode()
        for key, value in CREDENTIALS.items()
    }
    repo = awkward.make_repo(
        "a/main",
        url="https://own.example/",
        auth_header_ref={"name": "login", "key": "header"},
        custom_ca_ref={"name": "login", "key": "ca"},
    )
    pages = [awkward.make_page("Secret", awkward.item("a/login", data=secret_data))]
    input_dir = write_tables(
        tmp_path / "in", repos=[repo], cluster_lists=pages, charts=[], chart_files=[]
    )
    index = """entries: {web: [
        {version: 2.0.0, urls: [web.tgz], icon: "https://own.example.evil.test/logo"},
        {version: 1.0.0, urls: ["file:///etc/hostname"]}
    ]}"""
    responses = {
        ("https://own.example/index.yaml", *CREDENTIALS.values()): index.encode(),
        ("https://own.example/web.tgz", *CREDENTIALS.values()): awkward.make_package(
            ("web/README.md", "hello")
        ),
        ("https://own.example.evil.test/logo", None, None): awkward.make_png(1, 1),
    }
    output_dir = str(tmp_path / "out")
    for job in (fetch.fetch_indexes, fetch.fetch_downloads):
        job(
            spark,
            input_dir,
            output_dir,
            lambda *request: (200, None, responses[request]),
        )
    synced_df = sync.sync_catalog(spark, input_dir, output_dir)
    assert_same_rows(
        synced_df.select("versions", "has_icon", "versions_with_files"),
        [(["2.0.0", "1.0.0"], True, 1)],
    )


def test_auth_header_is_sent_but_not_forwarded_on_redirect(monkeypatch):
    def fake_urlopen(request, **_):
        assert request.unredirected_hdrs == {"Authorization": CREDENTIALS["header"]}
        assert "Authorization" not in request.headers
        return urllib.response.addinfourl(
            io.BytesIO(b"index"), {"Content-Type": "text/yaml"}, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get("https://own.example/", CREDENTIALS["header"], None) == (
        200,
        "text/yaml",
        b"index",
    )


@pytest.mark.parametrize(
    ("failure", "status"),
    [
        (
            urllib.error.HTTPError(
                "https://own.example/", 404, "Not Found", None, None
            ),
            404,
        ),
        (TimeoutError(), None),
    ],
)
def test_failed_download_returns_result_instead_of_raising(
    monkeypatch, failure, status
):
    def fake_urlopen(*_, **__):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get("https://own.example/", None, None) == (status, None, None)


def test_no_request_is_sent_with_invalid_ca_certificate(monkeypatch):
    monkeypatch.setattr(
        urllib.request, "urlopen", lambda *_, **__: pytest.fail("a request was made")
    )
    assert http_get("https://own.example/", None, CREDENTIALS["ca"]) == (
        None,
        None,
        None,
    )
