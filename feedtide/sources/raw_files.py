"""Readers for captures and configuration stored as plain files, e.g. by a minimal collector.

Each response is saved as ``FOLDER/SOURCE/yyyyMMddTHHmmss.EXTENSION``, where ``SOURCE`` is the
community or site and the timestamp is the UTC fetch time. Any suffix may follow the timestamp.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    substring_index,
    to_timestamp_ntz,
    when,
    xxhash64,
)

from feedtide.schemas import HTTP_OK, LISTING_CAPTURE_SCHEMA, PAGE_CAPTURE_SCHEMA

_FETCH_TIME_PATTERN = r"/(\d{8}T\d{6})[^/]*$"


def read_listing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read listing captures from ``*.json`` files."""
    captures = _read_captures(spark, folder, "*.json").toDF(
        *LISTING_CAPTURE_SCHEMA.names
    )
    return captures.withColumn("body", col("body").cast("string"))


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read page captures from ``*.html`` files, preserving the raw bytes."""
    return _read_captures(spark, folder, "*.html").toDF(*PAGE_CAPTURE_SCHEMA.names)


def _read_captures(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read captures. IDs hash the source and file name, so they are stable if the folder moves."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    relative_path = substring_index("path", "/", -2)
    timestamp_str = regexp_extract(relative_path, _FETCH_TIME_PATTERN, 1)
    fetched_at = to_timestamp_ntz(timestamp_str, lit("yyyyMMdd'T'HHmmss"))
    invalid_name_error = raise_error(
        concat(lit("no fetch time in the name of "), "path")
    )
    return files.select(
        xxhash64(relative_path),
        substring_index(relative_path, "/", 1),
        when(relative_path.rlike(_FETCH_TIME_PATTERN), fetched_at).otherwise(
            invalid_name_error
        ),
        lit(HTTP_OK),
        "content",
    )


def create_watchlist(spark: SparkSession, names: str) -> DataFrame:
    """Create a single-row watchlist from comma-separated subreddit names."""
    return spark.range(1).select(
        col("id").alias("list_id"), lit(names).alias("subreddits")
    )


def read_site_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON file at ``path`` as a site list table."""
    document = spark.read.text(path, wholetext=True)
    return document.select(lit(0).cast("long"), "value").toDF("list_id", "sites_json")
