"""Skew-resistant helpers for joins, partitioning, key validation and row numbering."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from math import ceil
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedtide.runtime import materialize

# Number of salt buckets, and so the maximum number of tasks that one key is spread over.
SALTS = 256

# Caps both the number of hot keys that `skew_safe_lookup` salts and the buckets per key.
MAX_HOT_KEYS = 10_000

_ROWS_PER_SALT_BUCKET = 256

# Up to this many shuffle partitions, hash partitioning colocates enough of each group.
FEW_PARTITIONS = 200

# Maximum number of 8-byte key hashes to broadcast as a scan filter.
BROADCAST_KEYS = 5_000_000

# Rows per task in `range_partition_scan`: few enough to sort in memory, enough to avoid small files.
MOST_RANGE_ROWS = 500_000
_MIN_ROWS_PER_RANGE = 20_000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from query plans."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from driver-side rows, embedded in the plan so no Python task starts."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def collect_distinct_days(df: DataFrame, date_col: Column | str) -> list[date]:
    """Collect the sorted, distinct non-null dates in ``df``, for use in partition pruning."""
    return sorted(day for (day,) in df.select(date_col).dropna().distinct().collect())


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream use.

    Predicate pushdown copies a projected expression into each filter pushed below the projection.
    Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for joins where both sides grow with the data.

    Spark estimates size from compressed files, and these tables compress so well that it would
    otherwise broadcast millions of rows.
    """
    return df.hint("merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Like ``left.join(right, on, how)``, but null keys match each other."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {name: coalesce(name, alias) for name, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Return a null-safe 128-bit hash of ``columns`` as two long columns."""
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    values = [expr for name in columns for expr in (isnull(name), col(name))]
    return [xxhash64(lit(seed), *values).alias(f"digest_{seed}") for seed in (1, 2)]


def salt_bucket(column: str) -> Column:
    """Hash each row into one of `SALTS` buckets, deterministically across task retries."""
    return pmod(xxhash64(column), lit(SALTS))


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Perform a salted inner join for keys that can have many rows on both sides.

    Adaptive execution splits a key with a large input, but not one that only has a large output.
    So ``left`` is salted, and each row of ``right`` is replicated only to the salt buckets its key
    uses, usually just one. ``left`` is read twice, and the result keeps the ``salt`` column.
    """
    salted = left.withColumn("salt", salt_bucket(spread_by))
    replicated = disable_broadcast(right).join(
        salted.select(*on, "salt").distinct(), list(on)
    )
    return salted.join(disable_broadcast(replicated), [*on, "salt"])


def skew_safe_lookup(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join ``df`` to a ``lookup`` table with one row per ``key``, salting hot keys.

    The most frequent keys are counted first and salted by a hash of ``spread_by``, so no bucket
    holds much over 1/`MAX_HOT_KEYS` of a large input, with or without adaptive execution. Only the
    hot keys are broadcast. ``df`` is read twice.
    """
    required_buckets = least(
        F.ceil(count("*") / _ROWS_PER_SALT_BUCKET), lit(MAX_HOT_KEYS)
    )
    hot_keys = df.groupBy(key).agg(required_buckets.alias("_parts")).where("_parts > 1")
    hot_keys = broadcast(hot_keys.orderBy(desc("_parts"), key).limit(MAX_HOT_KEYS))
    num_buckets = coalesce("_parts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(hot_keys, key, "left").withColumn("_part", salt).drop("_parts")

    salted = add_salt(df, pmod(xxhash64(spread_by), num_buckets))
    replicated = add_salt(lookup, explode(sequence(lit(0), num_buckets - 1)))
    return salted.join(disable_broadcast(replicated), [key, "_part"], "left").drop(
        "_part"
    )


def colocate_groups(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Partition ``df`` for a per-member window followed by a per-group aggregation.

    Hash partitioning over thousands of tasks scatters a group's members, which defeats partial
    aggregation before the second shuffle. Range partitioning keeps small groups together and still
    splits large ones. It needs a sampling pass, so it is skipped when there are few partitions.
    """
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) <= FEW_PARTITIONS:
        return df
    return df.repartitionByRange(group_col, member_col)


def range_partition_scan(scan: DataFrame, date_col: str, *columns: str) -> DataFrame:
    """Range-partition a scan once, for both per-key processing and a date-partitioned write.

    A window or aggregation whose key includes all the columns needs no further shuffle. Small days
    share a partition, and large ones are split by ``columns``. The partition count scales with the
    row count to avoid spills. Counting and sampling each require an extra read of ``scan``.
    """
    num_rows = scan.count()
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        ceil(num_rows / MOST_RANGE_ROWS),
        min(num_cores, num_rows // _MIN_ROWS_PER_RANGE),
        1,
    )
    return scan.repartitionByRange(num_partitions, date_col, *columns)


def require_unique_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return ``df`` with a lazy check that fails any action on a duplicate or null key.

    Rows that are already partitioned by the key are checked without another shuffle.
    """
    is_valid = reduce(
        and_, [col(name).isNotNull() for name in key_cols], col("_copies") == 1
    )
    message = concat(lit("repeated or null key: "), struct(*key_cols).cast("string"))
    return (
        df.withColumn("_copies", count("*").over(Window.partitionBy(*key_cols)))
        .where(when(is_valid, True).otherwise(raise_error(message)))
        .drop("_copies")
    )


def add_global_row_number(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position``, a 1-based global row number, without moving all rows to one partition.

    Sorting produces evenly sized range partitions, within which generated IDs are consecutive.
    Per-partition row counts then give the offsets that make them consecutive across partitions.
    """
    helper_cols = {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order).withColumns(helper_cols), "ranges")
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets, position = {}, 1
    for partition_id, first_id, num_rows in partition_stats:
        offsets[partition_id] = position - first_id
        position += num_rows
    offset_array = lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return sorted_df.withColumn(
        "position", col("_id") + get(offset_array, "_range")
    ).drop(*helper_cols)
