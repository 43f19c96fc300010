"""Readers of raw stored files on a small made-up storage folder."""

from __future__ import annotations

import json
import os
import tempfile

from trendlake.sources.stored_files import read_category_documents, read_stored_responses


def _write(root, path, text):
    target = os.path.join(root, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w", encoding="utf-8") as f:
        f.write(text)


def test_responses_recover_run_token_and_status(spark):
    root = tempfile.mkdtemp(prefix="trendlake-stored-")
    run = "responses/region=US/2025-01-02T030405Z"
    _write(root, f"{run}/page-000.json", json.dumps({"items": [{"id": "a"}], "nextPageToken": "T1"}))
    _write(root, f"{run}/page-001.json", json.dumps({"items": [{"id": "b"}], "nextPageToken": "T2"}))
    _write(root, f"{run}/page-001.retry1.json", json.dumps({"items": [{"id": "b"}], "nextPageToken": "T2"}))
    _write(root, f"{run}/page-002.json", '{"items": [')
    _write(root, f"{run}/page-003.json", json.dumps({"error": {"code": 429}}))
    rows = {r.page_path: r for r in read_stored_responses(spark, root).collect()}
    assert set(rows) == {f"{run}/page-00{i}.json" for i in range(4)} | {f"{run}/page-001.retry1.json"}
    assert rows[f"{run}/page-000.json"].page_token is None
    assert rows[f"{run}/page-001.json"].page_token == "T1" and rows[f"{run}/page-001.retry1.json"].page_token == "T1"
    assert rows[f"{run}/page-002.json"].page_token == "T2"
    assert rows[f"{run}/page-003.json"].page_token == "#page-3"
    assert rows[f"{run}/page-003.json"].http_status == 429 and rows[f"{run}/page-000.json"].http_status == 200
    assert len({r.run_id for r in rows.values()}) == 1 and rows[f"{run}/page-000.json"].region == "US"


def test_documents_keep_names_with_spaces(spark):
    root = tempfile.mkdtemp(prefix="trendlake-docs-")
    _write(root, "dimension/region=gb/category list 2025.json", json.dumps({"items": []}))
    rows = read_category_documents(spark, root).collect()
    assert [(r.doc_path, r.region) for r in rows] == [("dimension/region=gb/category list 2025.json", "gb")]
