"""Read a landing folder as a stream and run a handler on each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedtide import schemas
from feedtide.functions import clock
from feedtide.operators.facts import observed_second
from feedtide.operators.titles import scraped_second
from feedtide.runtime import cached
from feedtide.sources.files import Folder
from feedtide.sources.store import Store
from feedtide.sources.table import Batch, TableSpec

BatchHandler = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class Feed:
    """An input feed: its folder name, schema, and event-time expression in epoch seconds."""

    name: str
    schema: StructType
    second: Callable[[], Column]


def micro_batch_marker() -> Column:
    """Return the micro-batch timestamp, which is unique per batch and stable across retries."""
    return unix_micros(current_timestamp())


def _fetched_second() -> Column:
    return clock.to_epoch_seconds(col("fetched_at"))


LISTING_FEED = Feed("listing_captures", schemas.LISTING_CAPTURE_SCHEMA, _fetched_second)
PAGE_FEED = Feed("page_captures", schemas.PAGE_CAPTURE_SCHEMA, _fetched_second)
OBSERVATION_FEED = Feed(
    "post_observations", schemas.OBSERVATION_SCHEMA, observed_second
)
TITLE_FEED = Feed("scraped_titles", schemas.TITLE_SCHEMA, scraped_second)

# By default, the file source skips files over a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Landing:
    """A folder of incoming Parquet files, with one subfolder per feed.

    With a trigger ``interval`` such as ``"5 minutes"``, a stream runs indefinitely. Without one,
    it processes all available files and stops.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def inbox(self, feed: Feed) -> Folder:
        """Return the feed's subfolder, creating it if needed. Files may be nested at any depth."""
        return Folder(self.spark, self.folder).child(feed.name).create()

    def stream(self, feed: Feed) -> DataFrame:
        reader = self.spark.readStream.schema(feed.schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.inbox(feed).path, recursiveFileLookup=True)

    def start(
        self,
        rows: DataFrame,
        store: Store,
        target: TableSpec,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the query for ``target``, checkpointing in that table's folder."""

        def process_batch(micro_batch: DataFrame, batch_id: int) -> None:
            # Batch IDs reset with a new checkpoint, so scope them by query ID, which changes too.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(micro_batch, Batch(f"stream-{query_id}", batch_id))

        checkpoint = store.table(target).create().folder.child("_checkpoint").path
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = rows.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return (
            writer.outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .start()
        )

    def start_on_updates(
        self,
        aggregates: DataFrame,
        store: Store,
        target: TableSpec,
        handler: BatchHandler,
    ) -> StreamingQuery:
        """Run `start` in update mode, passing each micro-batch's updated groups to ``handler``."""

        def process_updates(updates: DataFrame, batch: Batch) -> None:
            # Force evaluation: state only advances when updates are computed, which a replayed
            # write skips. Coalesce to drop the aggregation's sort order, which prevents caching.
            num_partitions = int(
                updates.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            with cached(updates.coalesce(num_partitions)) as rows:
                if rows.count():
                    handler(rows, batch)

        return self.start(aggregates, store, target, process_updates, "update")
