"""Compute metrics incrementally for selected hours, reading as few facts as possible."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from feedtide.functions import clock
from feedtide.operators import gains
from feedtide.operators.backlog import Hourly
from feedtide.operators.facts import snapshot_hour
from feedtide.operators.relational import BROADCAST_KEYS
from feedtide.runtime import cached

# Above this many hours, most facts in the date partitions are needed anyway.
FEW_HOURS_THRESHOLD = 12


@contextmanager
def metrics_of_hours(
    facts: DataFrame, starts: list[datetime], bridge_days: int
) -> Iterator[DataFrame]:
    """Yield metric rows for the hours beginning at ``starts``, for use inside the ``with`` block.

    Without filtering, an hourly run would shuffle three days of facts to compute one hour. It needs
    only that hour, the previous hour, the last snapshot before each outage that has just ended, and
    the posts that changed community. The last two are found by aggregation and, unless there are
    too many, broadcast to filter the scan.
    """
    facts = _prune_fact_partitions(
        facts, {start.date() for start in starts}, bridge_days
    )
    if len(starts) > FEW_HOURS_THRESHOLD:
        yield Hourly.snapshots(gains.anchored_metrics(facts, bridge_days)).during(
            starts
        )
        return

    hours = [clock.datetime_to_epoch_hour(start) for start in starts]
    with (
        cached(gains.build_snapshot_calendar(facts, bridge_days)) as calendar,
        cached(_get_distant_partner_hashes(facts, calendar, hours)) as partner_hashes,
    ):
        if partner_hashes.count() <= BROADCAST_KEYS:
            facts = facts.filter(
                snapshot_hour().isin(*hours, *[hour - 1 for hour in hours])
                | xxhash64("subreddit", snapshot_hour()).isin(broadcast(partner_hashes))
                | xxhash64("post_id").isin(broadcast(partner_hashes))
            )
        yield Hourly.snapshots(
            gains.anchored_metrics(facts, bridge_days, calendar)
        ).during(starts)


def _prune_fact_partitions(
    facts: DataFrame, days: Iterable[date], bridge_days: int
) -> DataFrame:
    """Filter to the partitions for ``days`` and their ``bridge_days`` lookback."""
    partition_dates = {
        day - timedelta(days=offset)
        for day in days
        for offset in range(bridge_days + 1)
    }
    return facts.filter(col("snapshotted_on").isin(sorted(partition_dates)))


def _get_distant_partner_hashes(
    facts: DataFrame, calendar: DataFrame, hours: list[int]
) -> DataFrame:
    """Return key hashes for pre-outage snapshots and multi-community posts.

    Hash collisions are harmless: they only let an unneeded fact through the filter.
    """
    hour, gap = col("hour"), col("gap_hours")
    outages = calendar.filter(hour.isin(hours) & col("bridged") & (gap > 1))
    multi_community_posts = gains.find_multi_community_posts(facts, "post_id")
    snapshot_hashes = outages.select(xxhash64("subreddit", hour - gap).alias("hash"))
    return snapshot_hashes.union(multi_community_posts.select(xxhash64("post_id")))
