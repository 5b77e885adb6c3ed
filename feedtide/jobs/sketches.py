"""Daily sketches of the raw post table, used to compute estimates over any date range."""

from pyspark.sql import DataFrame

from feedtide.operators.relational import collect_distinct_days
from feedtide.reports.estimates import build_post_sketches
from feedtide.schemas import BINARY, DATE, LONG, TEXT, build_schema
from feedtide.sources.store import Store
from feedtide.sources.table import TableSpec

POST_SKETCHES = TableSpec(
    "post_sketches",
    build_schema(subreddit=TEXT, apicall_date=DATE, observations=LONG, sketch=BINARY),
    day="apicall_date",
)


def store_post_sketches(store: Store, observations: DataFrame) -> None:
    """Overwrite the sketches for each day in ``observations``, which must contain complete days."""
    table = store.table(POST_SKETCHES)
    days = collect_distinct_days(observations, "apicall_date") if table.days() else []
    table.replace(days, build_post_sketches(observations))
