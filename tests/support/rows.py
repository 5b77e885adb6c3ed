"""Test row builders for each table. Timestamps use ``MM-dd HH:mm[:ss]`` and assume the year 2024."""

import json
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(f"2024-{text}")


def parse_date(text: str) -> date:
    return parse_timestamp(text).date()


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_observation(
    timestamp: str,
    name: str | None,
    ups: int | None = 1,
    subreddit: str | None = "a",
    **overrides,
) -> dict:
    time_fields = {
        "apicall_date": parse_date(timestamp),
        "apicall_time": f"{parse_timestamp(timestamp):%H:%M:%S}",
    }
    return {
        **time_fields,
        "subreddit": subreddit,
        "name": name,
        "ups": ups,
        "post_rank": 1,
        **overrides,
    }


def make_fact(
    timestamp: str,
    post_id: str,
    upvotes: int | None = 1,
    subreddit: str | None = "a",
    **overrides,
) -> dict:
    return {
        "snapshotted_on": parse_date(timestamp),
        "snapshotted_hour": parse_timestamp(timestamp).hour,
        "snapshotted_at": f"{parse_timestamp(timestamp):%H:%M:%S}",
        "post_id": post_id,
        "subreddit": subreddit,
        "upvote_count": upvotes,
        **overrides,
    }


def make_metric(
    timestamp: str, upvotes: int | None, subreddit: str | None = "a", **overrides
) -> dict:
    return {
        "subreddit": subreddit,
        "snapshotted_on": parse_date(timestamp),
        "snapshotted_hour": parse_timestamp(timestamp).hour,
        "overlapping_posts_between_snapshots": 1,
        "upvotes": upvotes,
        **overrides,
    }


def make_scraped_titles(timestamp: str, *titles: str, site: str = "s") -> list[dict]:
    time_fields = {
        "scrape_date": parse_date(timestamp),
        "scrape_time": f"{parse_timestamp(timestamp):%H:%M:%S}",
    }
    return [{**time_fields, "site": site, "title": title} for title in titles]


def make_post(name: str | None, **overrides) -> dict:
    defaults = {
        "subreddit": "a",
        "ups": 10,
        "upvote_ratio": 0.5,
        "created_utc": 1704067200,
    }
    return {"name": name, **defaults, **overrides}


def body(*posts: dict) -> str:
    return json.dumps({"data": {"children": [{"data": post} for post in posts]}})


def make_listing_capture(
    capture_id: int,
    response_body: str | None,
    timestamp: str = "03-30 10:08",
    subreddit: str = "a",
    **overrides,
) -> dict:
    capture = {
        "capture_id": capture_id,
        "fetched_at": parse_timestamp(timestamp),
        "http_status": 200,
    }
    return {
        **capture,
        "requested_subreddit": subreddit,
        "body": response_body,
        **overrides,
    }


def make_page_capture(
    capture_id: int,
    html: bytes | None,
    timestamp: str = "03-30 10:08",
    site: str = "s",
    **overrides,
) -> dict:
    capture = {
        "capture_id": capture_id,
        "fetched_at": parse_timestamp(timestamp),
        "http_status": 200,
    }
    return {**capture, "site": site, "html": html, **overrides}


def site_list(list_id: int = 1, **rules_by_site: list) -> dict:
    sites = [{"name": name, "rules": rules} for name, rules in rules_by_site.items()]
    return {"list_id": list_id, "sites_json": json.dumps(sites)}
