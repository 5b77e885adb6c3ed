"""The folder-based table store and the specs of its main tables."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from feedtide import schemas
from feedtide.schemas import DATE, INT, LONG, TEXT, build_schema
from feedtide.sources.files import Folder
from feedtide.sources.manifest import unused_folders
from feedtide.sources.table import Table, TableSpec

TEST_PREFIX = "test_"

OBSERVATIONS = TableSpec(
    "post_observations",
    schemas.OBSERVATION_SCHEMA,
    day="apicall_date",
    order=("apicall_time",),
    partition_prefix="rd_",
    fold_by=("subreddit", "name", "apicall_time", "post_rank"),
)
TITLES = TableSpec(
    "scraped_titles",
    schemas.TITLE_SCHEMA,
    day="scrape_date",
    order=("site",),
    partition_prefix="st_",
    fold_by=("site", "scrape_time", "title"),
)
FACTS = TableSpec(
    "post_snapshots",
    schemas.FACT_SCHEMA,
    day="snapshotted_on",
    key=schemas.FACT_KEY,
    order=("snapshotted_hour",),
    partition_prefix="frsh_",
)
METRICS = TableSpec(
    "subreddit_metrics",
    schemas.METRIC_SCHEMA,
    day="snapshotted_on",
    order=schemas.METRIC_KEY,
)
MAIN_TABLES = (OBSERVATIONS, TITLES, FACTS, METRICS)

REJECTED_LISTINGS = TableSpec(
    "rejected_listings",
    build_schema(
        capture_id=LONG,
        post_rank=INT,
        reason=TEXT,
        requested_subreddit=TEXT,
        fetched_on=DATE,
    ),
    day="fetched_on",
)
UNIDENTIFIED_OBSERVATIONS = TableSpec(
    "nameless_observations", schemas.OBSERVATION_SCHEMA, day="apicall_date"
)


@dataclass(frozen=True)
class Store:
    """The tables under ``root``. Setting ``test`` selects separate tables prefixed ``test_``."""

    spark: SparkSession
    root: str
    test: bool = False

    def name_of(self, spec: TableSpec) -> str:
        return TEST_PREFIX + spec.name if self.test else spec.name

    def table(self, spec: TableSpec) -> Table:
        """Open the current version of a table. A missing table reads as empty."""
        return Table(Folder(self.spark, self.root).child(self.name_of(spec)), spec)

    def unused_folders(self) -> list[str]:
        """List data folders that no table references, including those of in-progress writes."""
        root = Folder(self.spark, self.root)
        table_names = [
            name for name in root.names() if name.startswith(TEST_PREFIX) == self.test
        ]
        return [
            folder
            for name in table_names
            for folder in unused_folders(root.child(name))
        ]
