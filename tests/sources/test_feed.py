import json

import pytest

from tests.support import at, create_df, collect_rows
from tollgate.errors import ExtractFailed
from tollgate.plans.extracts import LiveFeed
from tollgate.sources import feed, zones
from tollgate.sources.datasets import SCHEMAS
from tollgate.sources.endpoint import Endpoint

RECORDS = [{"id": f"TR{i}"} for i in range(7)]


def publish(folder, records, page_size=3):
    """Write paginated JSON files, including trailing empty pages, and return their URL template."""
    folder.mkdir(exist_ok=True)
    for offset in range(0, len(records) + 3 * page_size, page_size):
        for limit in range(1, page_size + 1):
            page = json.dumps(records[offset : offset + limit], indent=1)
            (folder / f"{offset}-{limit}.json").write_text(page)
    return folder.as_uri() + "/{offset}-{limit}.json"


def read(spark, url, **options):
    return collect_rows(
        feed.read_feed(spark, url, "id string", 3, connections=2, **options)
    )


@pytest.mark.parametrize("max_rows", [None, 5])
def test_every_page_is_read_once(spark, tmp_path, max_rows):
    expected = [(record["id"],) for record in RECORDS[:max_rows]]
    assert read(spark, publish(tmp_path, RECORDS), max_rows=max_rows) == expected


def test_short_non_final_page_fails_extract(spark, tmp_path):
    url = publish(tmp_path, RECORDS)
    (tmp_path / "0-3.json").write_text(json.dumps(RECORDS[:2]))
    with pytest.raises(ExtractFailed, match="page 0 is short"):
        read(spark, url)


@pytest.mark.parametrize("max_rows", [None, 3])
def test_oversized_page_fails_extract(spark, tmp_path, max_rows):
    url = publish(tmp_path, RECORDS)
    (tmp_path / "0-3.json").write_text(json.dumps(RECORDS[:4]))
    with pytest.raises(ExtractFailed, match="page 0 is longer"):
        read(spark, url, max_rows=max_rows)


def test_fetch_respects_pages_per_task_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feed, "PAGES_PER_TASK", 2)
    url = publish(tmp_path, RECORDS + RECORDS[:2], page_size=1)
    responses_df = feed.fetch_responses(
        spark, Endpoint(url, 1), "20240101", connections=2
    )
    assert collect_rows(responses_df.filter("received = 1"), "page_no") == [
        (page,) for page in range(9)
    ]
    assert max(
        collect_rows(responses_df.groupBy("_metadata.file_path").count(), "count")
    ) == (2,)


def test_feed_exceeding_max_rows_writes_no_raw_data(spark, tmp_path, root):
    url = publish(tmp_path, RECORDS)
    results = LiveFeed(Endpoint(url, 3, max_rows=6), 2).land(spark, root, ["20240101"])
    with pytest.raises(ExtractFailed, match="more than 6"):
        feed.get_landed_row_count(results, "20240101")
    assert zones.list_run_dates(spark, root, zones.RAW) == []
    source_at_limit = LiveFeed(Endpoint(url, 3, max_rows=7), 2)
    assert source_at_limit.land(spark, root, ["20240101"]) == {"20240101": 7}


def test_exhausted_page_retries_write_no_raw_data(spark, tmp_path, root):
    url = publish(tmp_path, RECORDS)
    (tmp_path / "3-3.json").write_text('[{"id": "cut off on purpose')
    results = LiveFeed(Endpoint(url, 3, pause_seconds=0), 2).land(
        spark, root, ["20240101"]
    )
    with pytest.raises(ExtractFailed, match="1 of"):
        feed.get_landed_row_count(results, "20240101")
    assert zones.list_run_dates(spark, root, zones.RAW) == []


def test_since_placeholder_resolves_to_previous_day(spark, tmp_path, root):
    url = publish(tmp_path / "2024-02-29", RECORDS).replace(
        "2024-02-29", feed.SINCE_PLACEHOLDER
    )
    source = LiveFeed(Endpoint(url, 3, attempts=1), connections=1)
    assert source.land(spark, root, ["20240301"]) == {"20240301": len(RECORDS)}


def test_page_is_retried_until_http_200_with_valid_json_array():
    mock_responses = iter(
        [(None, None), (202, "[]"), (200, "[{"), (200, "[{}]"), (200, "[]")]
    )
    endpoint = Endpoint(
        "{offset}", 1, pause_seconds=0, fetch=lambda *_: next(mock_responses)
    )
    attempts = [
        (response["page_no"], response["http_status"])
        for response in endpoint.responses(range(9))
    ]
    assert attempts == [(0, None), (0, 202), (0, 200), (0, 200), (1, 200)]


def test_land_responses_preserves_all_fields_and_number_formatting(spark, root):
    responses = [
        (2, "20240101", 0, at("2024-01-01T06:00"), 200, '[{"id": "superseded"}]'),
        (
            1,
            "20240101",
            0,
            at("2024-01-01T06:01"),
            200,
            '[\n {"id": "a  b",\n  "new": 43.50}\n]',
        ),
    ]
    feed.land_responses(create_df(spark, responses, SCHEMAS["feed_pages"]), root)
    landed_df = zones.scan_raw_json(spark, root, "20240101", "id string, new string")
    assert collect_rows(landed_df) == [("a  b", "43.50")]


def test_endpoint_url_requires_offset_placeholder():
    with pytest.raises(ValueError, match="offset"):
        Endpoint("file:///feed.json")
