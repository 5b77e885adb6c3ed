"""Track the captures loaded into each raw table, for exactly-once ingestion.

The raw tables have no capture id, and identical captures with different ids must each be loaded,
so a ledger table records the ids. A run first records its ids under a unique writer name, then
writes its rows as a batch with that name. Ledger entries are valid only once the raw table has
committed their batch, so an interrupted run can never lose or duplicate a capture.
"""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedtide.operators.relational import collect_distinct_days
from feedtide.schemas import DATE, LONG, TEXT, build_schema
from feedtide.sources.store import Store
from feedtide.sources.table import Batch, Table, TableSpec

_ENTRY_SCHEMA = build_schema(capture_id=LONG, fetched_on=DATE, run=TEXT)


def claim_new_captures(
    store: Store, target: Table, captures: DataFrame, purpose: str = "ledger"
) -> tuple[DataFrame, Batch | None]:
    """Claim captures not yet loaded into ``target``; return them and the batch to write under."""
    ledger = store.table(
        TableSpec(f"{target.spec.name}_{purpose}", _ENTRY_SCHEMA, day="fetched_on")
    )
    batch = Batch(f"extract-{uuid4().hex}", 0)
    fetched_on = col("fetched_at").cast("date")
    entries = captures.select("capture_id", fetched_on, lit(batch.writer)).toDF(
        *_ENTRY_SCHEMA.names
    )

    if not ledger.writers() & target.writers():
        ledger.append(entries, batch)
        return captures, batch

    uncommitted_runs = sorted(ledger.writers() - target.writers())
    committed_entries = ledger.read(
        collect_distinct_days(entries, "fetched_on")
    ).filter(~col("run").isin(uncommitted_runs))
    new_entries = entries.join(committed_entries, "capture_id", "left_anti")
    if new_entries.isEmpty():
        return captures.limit(0), None
    # Join the capture payloads against only the new ids. Reading the ids back from the ledger gives
    # Spark size statistics, so it can use a broadcast join when there are few of them.
    claimed = ledger.append(new_entries, batch)
    candidate_captures = captures.filter(fetched_on.isin(list(claimed.days)))
    return candidate_captures.join(claimed.read(), "capture_id", "left_semi"), batch
