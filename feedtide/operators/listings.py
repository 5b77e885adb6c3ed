"""Parse stored listing responses into post observations.

A response is JSON of the form ``{"data": {"children": [{"data": {...}}, ...]}}``, newest post
first. Nothing here shuffles the responses.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    posexplode,
    posexplode_outer,
    split,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from feedtide.functions import clock, strict_json
from feedtide.functions.votes import estimated_downvotes
from feedtide.operators.relational import with_expensive_column
from feedtide.schemas import DOUBLE, INT, OBSERVATION_SCHEMA, TEXT, build_schema

# Maximum number of posts expected in one listing API response.
MAX_POSTS = 100

# Post fields to parse, keyed by their names in the listing API.
POST_FIELDS = {
    "subreddit": TEXT,
    "name": TEXT,
    "ups": INT,
    "created_utc": DOUBLE,
    "upvote_ratio": DOUBLE,
    "num_comments": INT,
    "total_awards_received": INT,
    "title": TEXT,
}
OBSERVED_FIELDS = tuple(
    name for name in POST_FIELDS if name in OBSERVATION_SCHEMA.names
)
REQUIRED_FIELDS = ("name", "ups", "created_utc", "upvote_ratio")


def watched_names(watchlists: DataFrame) -> DataFrame:
    """Explode comma-separated names into ``requested_subreddit``, keeping whitespace and case."""
    return watchlists.select(
        explode(split("subreddits", ",")).alias("requested_subreddit")
    )


def filter_watched_captures(captures: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Keep the captures whose ``requested_subreddit`` is on a watchlist."""
    return captures.join(watched_names(watchlists), "requested_subreddit", "left_semi")


def parse_listings(
    captures: DataFrame,
    fields: Sequence[str] = OBSERVED_FIELDS,
    post_limit: int = MAX_POSTS,
) -> DataFrame:
    """Replace ``body`` with ``posts`` (the ``fields`` of its newest posts) and ``fault``.

    Exactly one of the two is null. A fault is ``no_body``, ``not_json`` or ``no_children``. A field
    that is missing or has the wrong type is null and does not affect the rest of the response.
    """
    if post_limit < 1:
        raise ValueError("post_limit must be at least 1")
    body = col("body")
    parse_result = col("_outcome")
    child_schema = build_schema(
        data=build_schema(**{name: POST_FIELDS[name] for name in fields})
    )
    # Nearly every body matches the schema and is parsed once. The rest fall back to per-post parsing.
    posts = when(
        strict_json.succeeded(parse_result),
        strict_json.parsed_value(parse_result)["data"]["children"]["data"],
    ).when(strict_json.is_valid(body), _parse_posts_individually(body, child_schema))
    fault = (
        when(col("posts").isNotNull(), None)
        .when(body.isNull() | (body == ""), "no_body")
        .when(strict_json.is_valid(body), "no_children")
        .otherwise("not_json")
    )
    parsed = with_expensive_column(
        captures, "_outcome", strict_json.try_parse(body, _listing_schema(child_schema))
    )
    parsed = with_expensive_column(
        parsed, "posts", F.slice(posts, 1, min(post_limit, MAX_POSTS))
    )
    return parsed.withColumn("fault", fault).drop("body", "_outcome")


def _listing_schema(child_schema: DataType) -> StructType:
    return build_schema(data=build_schema(children=ArrayType(child_schema)))


def _parse_posts_individually(body: Column, child_schema: StructType) -> Column:
    """Parse each child separately, so a malformed one cannot null out the whole array."""
    json_options = strict_json.STANDARD_SYNTAX
    children = from_json(body, _listing_schema(TEXT), json_options)["data"]["children"]
    return transform(
        children, lambda text: from_json(text, child_schema, json_options)["data"]
    )


def explode_ranked_posts(listings: DataFrame) -> DataFrame:
    """Explode parsed listings into one row per post, with its 1-based position as ``post_rank``."""
    capture_cols = listings.drop("posts", "fault").columns
    posts = listings.select(*capture_cols, posexplode("posts").alias("index", "post"))
    return posts.select(
        *capture_cols, (col("index") + 1).cast("short").alias("post_rank"), "post.*"
    )


def observations(listings: DataFrame) -> DataFrame:
    """Convert parsed listings to rows for the raw post table, each with its ``capture_id``."""
    capture_cols = {
        "apicall_date": col("fetched_at").cast("date"),
        "apicall_time": clock.time_text(col("fetched_at")),
    }
    post_cols = {
        "downs": estimated_downvotes(col("ups"), col("upvote_ratio")),
        "created_at": clock.date_time_text(col("created_utc")),
    }
    posts = explode_ranked_posts(listings.withColumns(capture_cols)).withColumns(
        post_cols
    )
    return posts.select("capture_id", *OBSERVATION_SCHEMA.names)


def get_unreadable_rejects(listings: DataFrame) -> DataFrame:
    """Return a reject row with ``post_rank`` 0 for each listing that failed to parse."""
    return _to_reject_rows(
        listings.filter(col("fault").isNotNull()), lit(0), col("fault")
    )


def get_all_rejects(listings: DataFrame) -> DataFrame:
    """Return the rows of `get_unreadable_rejects`, plus one for each check that a post fails."""
    post = col("post")
    errors = [when(post[name].isNull(), f"no_{name}") for name in REQUIRED_FIELDS]
    errors.append(when(post["upvote_ratio"] == 0, "zero_ratio"))
    reasons = when(col("index").isNull(), array("fault")).otherwise(array(*errors))
    posts = listings.select("*", posexplode_outer("posts").alias("index", "post"))
    rejects = _to_reject_rows(
        posts, coalesce(col("index") + 1, lit(0)), explode(reasons)
    )
    return rejects.filter(col("reason").isNotNull())


def _to_reject_rows(
    listings: DataFrame, post_rank: Column, reason: Column
) -> DataFrame:
    return listings.select(
        "capture_id",
        post_rank.alias("post_rank"),
        reason.alias("reason"),
        "requested_subreddit",
        col("fetched_at").cast("date").alias("fetched_on"),
    )
