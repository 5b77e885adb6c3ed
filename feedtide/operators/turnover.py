"""Membership turnover between consecutive snapshots of a set."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, max_by, when

from feedtide.operators.relational import colocate_groups


def compute_turnover(
    df: DataFrame,
    group_col: str,
    member_col: str,
    time_col: str,
    weight: Column | None = None,
) -> DataFrame:
    """Compare each snapshot of a group with the previous one, omitting the group's first snapshot.

    ``df`` must have one row per group, member and numeric time. The result has the ``gap`` between
    the two snapshots, counts of the members that ``stayed``, ``entered`` for the first time,
    ``returned`` and ``departed``, and ``entry_weight``, the sum of ``weight`` over new members.

    Snapshots are never collected into arrays or joined. A window finds each member's previous
    appearance, and the member has stayed if that was in the group's previous snapshot.
    """
    member_window = Window.partitionBy(group_col, member_col).orderBy(time_col)
    transitions = colocate_groups(df, group_col, member_col).select(
        group_col,
        time_col,
        lag(time_col).over(member_window).alias("since"),
        (lit(1) if weight is None else weight).alias("weight"),
    )
    cohorts = transitions.groupBy(group_col, time_col, "since").agg(
        count("*").alias("members"), F.sum("weight").alias("weight")
    )

    def sum_over_new_members(measure_col: str) -> Column:
        return coalesce(F.sum(when(col("since").isNull(), col(measure_col))), lit(0))

    totals = cohorts.groupBy(group_col, time_col).agg(
        F.sum("members").alias("size"),
        sum_over_new_members("members").alias("entered"),
        sum_over_new_members("weight").alias("entry_weight"),
        F.max("since").alias("latest_since"),
        max_by("members", "since").alias("latest_cohort"),
    )
    group_window = Window.partitionBy(group_col).orderBy(time_col)
    with_previous = totals.withColumns(
        {
            "previous": lag(time_col).over(group_window),
            "previous_size": lag("size").over(group_window),
        }
    )
    retained_count = when(
        col("latest_since") == col("previous"), col("latest_cohort")
    ).otherwise(0)
    return with_previous.filter(col("previous").isNotNull()).select(
        group_col,
        time_col,
        (col(time_col) - col("previous")).alias("gap"),
        retained_count.alias("stayed"),
        "entered",
        (col("size") - retained_count - col("entered")).alias("returned"),
        (col("previous_size") - retained_count).alias("departed"),
        "entry_weight",
    )
