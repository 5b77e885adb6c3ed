"""Find the hours that are missing from a target table.

An hour counts as fully loaded if the target has any row for it, regardless of community.
"""

from collections import Counter
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from feedtide.functions import clock

# Length of the backfill lookback window in days, including today.
LOOKBACK_DAYS = 28


def horizon(today: date, lookback_days: int = LOOKBACK_DAYS) -> date:
    """Return the exclusive lower bound of the lookback window. There is no upper bound."""
    return today - timedelta(days=lookback_days)


@dataclass(frozen=True)
class Hourly:
    """A DataFrame with column expressions for each row's date and hour of day."""

    rows: DataFrame
    day: Column
    hour: Column

    @classmethod
    def observations(cls, df: DataFrame) -> "Hourly":
        return cls(df, col("apicall_date"), clock.hour_of("apicall_time"))

    @classmethod
    def titles(cls, df: DataFrame) -> "Hourly":
        return cls(df, col("scrape_date"), clock.hour_of("scrape_time"))

    @classmethod
    def snapshots(cls, df: DataFrame) -> "Hourly":
        """Wrap a DataFrame of facts or metrics."""
        return cls(df, col("snapshotted_on"), col("snapshotted_hour"))

    def stamp(self) -> list[Column]:
        """Return the date and hour expressions, aliased as ``day`` and ``hour_of_day``."""
        return [self.day.alias("day"), self.hour.alias("hour_of_day")]

    def hours(self) -> DataFrame:
        """Return the distinct hours that have data."""
        return self.rows.select(*self.stamp()).distinct()

    def starts(self) -> set[datetime]:
        """Collect the start time of each hour that has data, at most 24 values per day."""
        return {
            datetime.combine(day, time(hour)) for day, hour in self.hours().collect()
        }

    def during(self, hour_starts: list[datetime]) -> DataFrame:
        """Return the rows in the given hours, pruning the partitions of all other days."""
        pruned = self.rows.filter(
            self.day.isin(sorted({start.date() for start in hour_starts}))
        )
        return self._where_hour(pruned, "IN", hour_starts)

    def outside(self, hour_starts: list[datetime]) -> DataFrame:
        """Return the rows outside the given hours."""
        return (
            self._where_hour(self.rows, "NOT IN", hour_starts)
            if hour_starts
            else self.rows
        )

    def _where_hour(
        self, df: DataFrame, operator: str, hour_starts: list[datetime]
    ) -> DataFrame:
        # A SQL string sends hundreds of hours to the JVM in one Py4J call instead of one per hour.
        hours_sql = ", ".join(
            str(clock.datetime_to_epoch_hour(start)) for start in hour_starts
        )
        with_epoch_hour = df.withColumn("_hour", clock.epoch_hour(self.day, self.hour))
        return with_epoch_hour.filter(f"_hour {operator} ({hours_sql or 'NULL'})").drop(
            "_hour"
        )


def missing_hours(
    source: Hourly, target: Hourly, today: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the hours in the lookback window that are in ``source`` but not in ``target``."""
    is_recent = col("day") > lit(horizon(today, lookback_days))
    target_hours = target.hours().filter(is_recent)
    return (
        source.hours()
        .filter(is_recent)
        .join(target_hours, ["day", "hour_of_day"], "left_anti")
    )


def collect_missing_hours(
    source: Hourly, target: Hourly, cutoff_date: date
) -> list[datetime]:
    """Collect the sorted start times of missing hours after ``cutoff_date``, for use as a filter.

    Only distinct hours are collected, at most 24 per day. Days that are complete in the target are
    not read from the source, so an up-to-date store scans one day of it rather than four weeks.
    """
    is_recent = col("day") > cutoff_date
    target_hours = set(target.hours().filter(is_recent).collect())
    hours_per_day = Counter(day for day, _ in target_hours)
    complete_days = [
        day for day, count in hours_per_day.items() if count == clock.DAY_HOURS
    ]
    source_hours = set(
        source.hours().filter(is_recent & ~col("day").isin(complete_days)).collect()
    )
    return sorted(
        datetime.combine(day, time(hour)) for day, hour in source_hours - target_hours
    )
