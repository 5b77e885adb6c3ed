"""Aggregate raw observations into per-post time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence, unix_date

from feedtide.operators.facts import observed_second
from feedtide.operators.relational import disable_broadcast


def aggregate_post_readings(
    observations: DataFrame,
    key_cols: Sequence[str],
    per_second: Sequence[Column],
    per_post: Sequence[Column],
) -> DataFrame:
    """Return one row per post and ``second``, with both per-second and per-post aggregates.

    A window partitioned by post would be equivalent, but observations per post are unbounded.
    Instead, both sides are partially aggregated before their shuffles and joined on the post and
    epoch ``day``, so no task gets more than 86,400 rows per key. ``key_cols`` identify the post and
    must not contain nulls.
    """
    day = unix_date("apicall_date")
    by_second = observations.groupBy(
        *key_cols, day.alias("day"), observed_second().alias("second")
    )
    post_aggregates = observations.groupBy(*key_cols).agg(
        *per_post, sequence(F.min(day), F.max(day)).alias("day")
    )
    post_days = post_aggregates.withColumn("day", explode("day"))
    return by_second.agg(*per_second).join(
        disable_broadcast(post_days), [*key_cols, "day"]
    )
