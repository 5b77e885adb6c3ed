"""Backfill a streaming query's tables by replaying archived rows."""

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor
from pyspark.sql.streaming import StreamingQuery

from feedtide.operators.relational import union_all
from feedtide.runtime import run_in_parallel, repartition_small_scan
from feedtide.sources.files import Folder
from feedtide.streaming.landing import Feed, Landing

DEFAULT_DELIVERIES = 3


def replay(
    landing: Landing,
    archives: Mapping[Feed, DataFrame],
    start_query: Callable[[], StreamingQuery],
    num_deliveries: int = DEFAULT_DELIVERIES,
) -> None:
    """Split ``archives`` into consecutive time spans, then land and process each span in order.

    ``start_query`` is called once per span. It must return a query that terminates after processing
    all available data, so every span after the first is read by resuming from the checkpoint.
    """
    if landing.interval:
        raise ValueError(
            "a replay needs streams that stop, so its landing can have no interval"
        )
    event_times = union_all(
        df.select(feed.second().alias("second")) for feed, df in archives.items()
    )
    min_second, max_second = event_times.agg(F.min("second"), F.max("second")).first()
    if min_second is None:
        return

    # Stage all spans first, outside the directories that the streams monitor.
    replay_id = f"replay-{uuid4().hex}"
    staging_dir = Folder(landing.spark, landing.folder).child(replay_id)
    for feed, df in archives.items():
        span = floor(
            (feed.second() - min_second)
            * num_deliveries
            / (max_second + 1 - min_second)
        )
        _write_spans(df, span, staging_dir.child(feed.name))

    for span in range(num_deliveries):
        for feed in archives:
            if (
                partition_dir := staging_dir.child(feed.name)
                .partitions()
                .get(str(span))
            ):
                partition_dir.move_to(landing.inbox(feed).child(f"{replay_id}-{span}"))
        start_query().awaitTermination()


def _write_spans(df: DataFrame, span: Column, output_dir: Folder) -> None:
    """Write each non-empty span with a separate scan, avoiding the sort of a partitioned write."""

    def write_span(span_id: int) -> None:
        repartition_small_scan(df).filter(span == span_id).write.parquet(
            output_dir.child(f"span={span_id}").path
        )

    non_empty_spans = df.select(span.alias("span")).dropna().distinct().collect()
    run_in_parallel(
        df.sparkSession, write_span, [span_id for (span_id,) in non_empty_spans]
    )
