"""Input tables: a folder with one Parquet file or folder, ``NAME.parquet``, per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedtide import schemas
from feedtide.runtime import repartition_small_scan
from feedtide.sources.store import FACTS, METRICS, OBSERVATIONS, TITLES, Store
from feedtide.sources.table import TableSpec


@dataclass(frozen=True)
class Dataset:
    """Reader for captures, configuration and the four main tables, each with a fixed schema."""

    spark: SparkSession
    folder: str

    def listing_captures(self) -> DataFrame:
        return repartition_small_scan(
            self._read("listing_captures", schemas.LISTING_CAPTURE_SCHEMA), "capture_id"
        )

    def page_captures(self) -> DataFrame:
        return repartition_small_scan(
            self._read("page_captures", schemas.PAGE_CAPTURE_SCHEMA), "capture_id"
        )

    def watchlists(self) -> DataFrame:
        return self._read("watchlists", schemas.WATCHLIST_SCHEMA)

    def site_lists(self) -> DataFrame:
        return self._read("site_lists", schemas.SITE_LIST_SCHEMA)

    def observations(self) -> DataFrame:
        return self.table(OBSERVATIONS)

    def titles(self) -> DataFrame:
        return self.table(TITLES)

    def facts(self) -> DataFrame:
        return self.table(FACTS)

    def metrics(self) -> DataFrame:
        return self.table(METRICS)

    def table(self, spec: TableSpec) -> DataFrame:
        """Read the store table if the folder contains one, otherwise read ``NAME.parquet``."""
        store_table = Store(self.spark, self.folder).table(spec)
        return (
            store_table.read()
            if store_table.version
            else self._read(spec.name, spec.schema)
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        path = f"{self.folder.rstrip('/')}/{name}.parquet"
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)
