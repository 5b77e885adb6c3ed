"""Read input tables from a folder with one ``NAME.parquet`` file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedtide.llm.training import is_held_out
from feedtide.runtime import repartition_small_scan


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents table: ``doc_id``, ``text`` and any additional columns."""
        return repartition_small_scan(self._read("documents"), "doc_id")

    def training_labels(self, label_column: str) -> DataFrame:
        """Return ``doc_id`` and the given column as ``label``, excluding held-out rows."""
        labels = self._read("labels").select("doc_id", col(label_column).alias("label"))
        return labels.filter(~is_held_out(col("doc_id")))

    def embeddings(self) -> DataFrame:
        """Read the embeddings table: ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    def pages(self) -> DataFrame:
        """Read the pages table: ``page_id`` and ``url``."""
        return self._read("pages")

    def conversations(self) -> DataFrame:
        """Read the conversations table: ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._read("conversations")

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(
            f"{self.folder.rstrip('/')}/{table_name}.parquet"
        )
