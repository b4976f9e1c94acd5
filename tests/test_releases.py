"""Jobs that publish tables together: pages, web reports, partners, the nightly refresh and the catalog."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone

import pytest

from gatehouse.plans import loads
from gatehouse.sources import api_pages, partner_seed, web_reports
from tests.builders import table, utc

NOW = datetime(2026, 3, 2, 6, 0, tzinfo=timezone.utc)


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def data_folder(spark, folder: str, **tables) -> str:
    """A data folder with the given rows; tables are made up."""
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


def page(page_id: int, body, fetched_at: str = "2026-03-01T10:00:00Z", request: str = "r1", endpoint: str = "tickets") -> dict:
    return {"page_id": page_id, "endpoint": endpoint, "request_id": request, "skip": 0, "fetched_at": fetched_at,
            "body": body if isinstance(body, str) else json.dumps(body)}


# Made-up response pages: an overlap, a newer version with a null, and broken bodies.
PAGES = [
    page(1, {"rows": [{"_id": "a", "status": "VALID", "realPrice": 5}, {"_id": "b", "realPrice": "?"}, {"_id": ""}, {}], "total": 3}),
    page(2, {"rows": [{"_id": "b", "status": " é\n", "realPrice": "7.5"}, {"_id": "b", "status": "LAST"}], "total": 3}),
    page(3, {"docs": [{"_id": "a", "status": None, "createdAt": "2026-02-01T00:00:00.5Z"}], "rows": None, "total": 1}, "2026-03-01T11:00:00Z", "r2"),
    page(4, '{"rows":[{"_id":"c","sta', request="r3"),
    page(5, {"error": "try again"}, request="r3"),
    page(6, {"rows": [], "total": 0}, request="r4"),
    page(7, '{"rows":[{"_id":"d"}],"total":1} trailing', request="r5"),
]


def test_pages_give_the_newest_version_of_each_record(spark):
    found = api_pages.read_api_pages(table(spark, "api_pages", PAGES))
    assert rows_of(found.select("record_id", "page_id", "status", "real_price", "created_at")) == [
        ("a", 3, None, None, utc("2026-02-01T00:00:00.5Z")),
        ("b", 2, "LAST", None, None),
    ]


def test_merged_pages_replace_stored_rows_and_list_what_is_missing(spark, scratch_dir):
    data = data_folder(spark, f"{scratch_dir}/data", api_pages=PAGES, raw_transactions=[], raw_scans=[],
                       raw_tickets=[{"ticket_id": "a", "status": "OLD"}, {"ticket_id": "a", "status": "OLDER"}, {"ticket_id": "z", "status": "KEPT"}])
    release = loads.merge_api_pages(spark, data, f"{scratch_dir}/raw", "catchup-1", NOW)
    assert rows_of(release["raw_tickets"].select("ticket_id", "status", "ingestion_batch_id")) == [
        ("a", None, "catchup-1"), ("b", "LAST", "catchup-1"), ("z", "KEPT", None)]
    assert rows_of(release["unread_pages"].select("page_id", "reason")) == [(4, "not a JSON object"), (5, "no records"), (7, "not a JSON object")]
    assert rows_of(release["short_requests"].select("request_id", "held", "total")) == [("r1", 2, 3), ("r3", 0, None), ("r5", 0, None)]


def report(load: str, day: str, name: str = "pages", row: int = 0, dims: tuple = ("/", "Home")) -> dict:
    return {"load_id": load, "report": name, "fetched_at": "2026-03-05T00:00:00Z", "row_index": row,
            "dimension_values": [day, *dims], "metric_values": ["3", "x"]}


def load(name: str, start: int, end: int, hour: int) -> dict:
    return {"load_id": name, "start_date": date(2026, 3, start), "end_date": date(2026, 3, end), "fetched_at": f"2026-03-10T{hour:02}:00:00Z"}


def test_ranges_that_loads_ask_for():
    today = date(2026, 3, 10)
    assert loads.web_range(today) == (date(2026, 3, 9), date(2026, 3, 9))
    assert loads.web_range(today, 7) == (date(2026, 3, 3), date(2026, 3, 9))
    assert loads.search_range(today) == (date(2026, 3, 6), date(2026, 3, 6))
    assert loads.search_range(today, 7) == (date(2026, 2, 28), date(2026, 3, 7))


def test_the_newest_seed_that_is_an_array_becomes_the_partner_table(spark, scratch_dir):
    # Made-up seed versions; the last two are no arrays.
    good = [{"sales_channel_id": "sch_a", "partner_name": " Ä ", "commission_rate": 1, "is_active": False}, {"sales_channel_id": "sch_a", "notes": None}, 5]
    seeds = [("s9", "2026-01-01", "[]"), ("s1", "2026-02-01", json.dumps(good, indent=2) + "\n"), ("s2", "2026-03-01", '{"a": []}'), ("s3", "2026-03-02", "[{")]
    rows = [{"seed_id": seed, "uploaded_at": f"{day}T00:00:00Z", "content": content} for seed, day, content in seeds]
    data = data_folder(spark, f"{scratch_dir}/data", partner_seed=rows)
    partners = loads.load_partner_seed(spark, data, f"{scratch_dir}/partners", NOW)["partners"]
    stamp = NOW.replace(tzinfo=None)
    rest = (None, None, None, True, stamp, stamp)
    assert rows_of(partners) == sorted([("sch_a", " Ä ", None, None, 1.0, *rest), ("sch_a", None, None, None, None, *rest)], key=repr)
    assert partner_seed.partners_of_seed(table(spark, "partner_seed", rows[2:]), NOW).count() == 0
