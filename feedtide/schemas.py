"""Schemas of the inputs and of the four main tables.

Dates and times are in UTC and stored without a time zone. Times of day are ``HH:mm:ss`` strings,
which sort chronologically.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
SHORT = ShortType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

# String columns that hold a time of day.
TIME_COLUMNS = ("apicall_time", "scrape_time", "snapshotted_at")


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``columns``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


LISTING_CAPTURE_SCHEMA = build_schema(
    capture_id=LONG,
    requested_subreddit=TEXT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=TEXT,
)

PAGE_CAPTURE_SCHEMA = build_schema(
    capture_id=LONG, site=TEXT, fetched_at=TIMESTAMP, http_status=INT, html=BINARY
)

HTTP_OK = 200

WATCHLIST_SCHEMA = build_schema(list_id=LONG, subreddits=TEXT)

SITE_LIST_SCHEMA = build_schema(list_id=LONG, sites_json=TEXT)

OBSERVATION_SCHEMA = build_schema(
    apicall_date=DATE,
    apicall_time=TEXT,
    subreddit=TEXT,
    name=TEXT,
    ups=INT,
    downs=INT,
    created_utc=DOUBLE,
    upvote_ratio=DOUBLE,
    num_comments=INT,
    total_awards_received=INT,
    post_rank=SHORT,
    created_at=TEXT,
)

TITLE_SCHEMA = build_schema(scrape_date=DATE, scrape_time=TEXT, site=TEXT, title=TEXT)

FACT_SCHEMA = build_schema(
    snapshotted_on=DATE,
    snapshotted_hour=INT,
    post_id=TEXT,
    snapshotted_at=TEXT,
    subreddit=TEXT,
    upvote_count=INT,
    downvote_count=INT,
    upvote_ratio=DOUBLE,
    comment_count=INT,
    award_count=INT,
    post_created_at=TEXT,
)
FACT_KEY = ("snapshotted_on", "snapshotted_hour", "post_id")

METRIC_SCHEMA = build_schema(
    subreddit=TEXT,
    snapshotted_on=DATE,
    snapshotted_hour=INT,
    overlapping_posts_between_snapshots=LONG,
    upvotes=LONG,
    downvotes=LONG,
    comments=LONG,
    awards=LONG,
)
METRIC_KEY = ("subreddit", "snapshotted_on", "snapshotted_hour")
METRIC_MEASURES = tuple(name for name in METRIC_SCHEMA.names if name not in METRIC_KEY)
