"""Run the jobs, streams and plans from a scheduler or a shell."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedtide.jobs import history, maintenance, post_state, publish, sketches
from feedtide.jobs.extract import Feeds, recover_headlines, validate_rules, run_extract
from feedtide.jobs.transform import Schedule, run_transform
from feedtide.models import forecasts
from feedtide.operators.backlog import LOOKBACK_DAYS
from feedtide.operators.gains import BRIDGE_DAYS
from feedtide.operators.listings import MAX_POSTS
from feedtide.operators.pages import find_malformed_rules, parse_selector_rules
from feedtide.plans import (
    audits,
    engagement,
    extract,
    learning,
    news,
    storage,
    streams,
    transform,
)
from feedtide.session import get_submit_session
from feedtide.sources import raw_files
from feedtide.sources.database import Database
from feedtide.sources.dataset import Dataset
from feedtide.sources.store import FACTS, MAIN_TABLES, OBSERVATIONS, TITLES, Store
from feedtide.sources.table import TableSpec
from feedtide.streaming import headlines, hourly, ingest, milestones, monitors
from feedtide.streaming.landing import Landing

PLANS = {
    name: plan
    for module in (
        extract,
        transform,
        storage,
        audits,
        engagement,
        news,
        learning,
        streams,
    )
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}

TABLES = {spec.name: spec for spec in MAIN_TABLES}

STREAMS = {
    "posts": ingest.start_post_ingest,
    "headlines": ingest.start_headline_ingest,
    "hourly-refresh": hourly.start_hourly_refresh,
    "post-feed": hourly.start_post_feed,
    "live-facts": hourly.start_fact_upsert,
    "new-headlines": headlines.start_new_headlines,
    "headline-matches": headlines.start_headline_post_matches,
    "capture-health": monitors.start_capture_health,
    "polling-sessions": monitors.start_polling_sessions,
    "milestones": milestones.start_post_milestones,
}

_OPTIONS = {
    "--store": dict(required=True, help="the folder of the tables"),
    "--input": dict(
        help="the folder of the captures and configuration; default: the store"
    ),
    "--raw-files": dict(
        action="store_true", help="the captures are *.json and *.html files"
    ),
    "--watchlist": dict(
        help="comma-separated communities, in place of the input's watchlists"
    ),
    "--site-list": dict(
        help="a JSON file of sites and rules, in place of the input's site lists"
    ),
    "--posts": dict(
        type=int, default=MAX_POSTS, help="newest posts per listing, at most 100"
    ),
    "--strict": dict(
        action="store_true", help="fail on an unusable response, post or rule"
    ),
    "--today": dict(type=date.fromisoformat, help="default: the current UTC date"),
    "--lookback-days": dict(
        type=int, default=LOOKBACK_DAYS, help="how far back to look"
    ),
    "--since": dict(
        type=date.fromisoformat, default=date.min, help="default: all days"
    ),
    "--bridge-days": dict(
        type=int, default=BRIDGE_DAYS, help="dates that an outage may span"
    ),
    "--closed-before": dict(
        type=datetime.fromisoformat, help="skip hours that end later (UTC)"
    ),
    "--hour": dict(
        type=datetime.fromisoformat, required=True, help="such as 2024-03-08T00 (UTC)"
    ),
    "--landing": dict(required=True, help="the folder in which files arrive"),
    "--interval": dict(help="such as '5 minutes'; default: stop once caught up"),
    "--files-per-batch": dict(type=int, help="default: all that have landed"),
    "--added-rules": dict(
        required=True, help="a JSON site list with only the rules to add"
    ),
    "--post-model": dict(required=True, help="the folder of the post model"),
    "--community-model": dict(required=True, help="the folder of the community model"),
    "--output": dict(help="a new Parquet folder; default: show the first rows"),
}

_SHOWN_ROWS = 50

_log = logging.getLogger("feedtide")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit status is 1 if any of its jobs failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    try:
        options.run(spark or get_submit_session(f"feedtide {options.command}"), options)
    except Exception:
        _log.exception("%s failed", options.command)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="feedtide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[[Store, Namespace], None], *flags: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for flag in ("--store", *flags):
            subparser.add_argument(flag, **_OPTIONS[flag])
        subparser.add_argument(
            "--test", action="store_true", help="work on the tables prefixed test_"
        )
        subparser.set_defaults(
            run=lambda spark, options: job(_open_store(spark, options), options),
            mode=None,
        )
        return subparser

    config_flags = ("--input", "--watchlist", "--site-list")
    schedule_flags = ("--today", "--lookback-days")
    model_flags = ("--post-model", "--community-model")
    ingest_flags = ("--raw-files", "--since", "--posts", "--strict")
    for job_parser in (
        add_command("extract", _extract, *config_flags, *ingest_flags),
        add_command(
            "transform", _transform, *schedule_flags, "--bridge-days", "--closed-before"
        ),
    ):
        job_parser.add_argument(
            "mode", nargs="?", choices=["test"], help="the same as --test"
        )
    add_command("upsert-facts", _upsert_facts, "--since")
    add_command("repair-metrics", _repair_metrics, *schedule_flags, "--bridge-days")
    add_command("recompute-hour", _recompute_hour, "--hour", "--bridge-days")
    add_command("compact", _compact, "--today")
    add_command("post-states", _post_states, "--since")
    add_command("sketch", _sketch, "--since")
    add_command("check-rules", _check_rules, "--input", "--site-list")
    add_command(
        "recover-headlines",
        _recover,
        "--input",
        "--site-list",
        "--raw-files",
        "--added-rules",
    )
    add_command("train", _train, "--today", *model_flags)
    add_command("forecast", _forecast, "--since", "--output", *model_flags)
    add_command("publish", _publish)
    add_command("unused-folders", _unused_folders)
    add_command("sql", _sql).add_argument("statement")

    import_parser = add_command("import", _import)
    import_parser.add_argument(
        "tables",
        nargs="*",
        type=_source,
        metavar="TABLE[=SOURCE]",
        help="default: all four",
    )

    trigger_flags = ("--interval", "--files-per-batch")
    stream_parser = add_command(
        "stream", _stream, "--landing", *trigger_flags, *config_flags
    )
    stream_parser.add_argument("name", choices=STREAMS)

    plan_parser = subparsers.add_parser(
        "plan", help=_plan.__doc__, description=_plan.__doc__
    )
    plan_parser.add_argument(
        "name", choices=PLANS, metavar="NAME", help=", ".join(PLANS)
    )
    plan_parser.add_argument(
        "--input", required=True, help="the folder of a dataset or store"
    )
    plan_parser.add_argument("--output", **_OPTIONS["--output"])
    plan_parser.add_argument("--today", **_OPTIONS["--today"])
    plan_parser.set_defaults(run=_plan)
    return parser


def _extract(store: Store, options: Namespace) -> None:
    """Load new listing responses, then new front pages, into the raw tables."""
    listings = _read_listings(store, options)
    pages = _read_pages(store, options)
    feeds = Feeds(
        listings, _watchlists(store, options), pages, _site_lists(store, options)
    )
    run_extract(store, feeds.since(options.since), options.strict, options.posts)


def _transform(store: Store, options: Namespace) -> None:
    """Backfill missing hours in the fact table, then in the metrics table."""
    bounds = {
        "bridge_days": options.bridge_days,
        "closed_before": options.closed_before,
    }
    run_transform(store, replace(_build_schedule(options), **bounds))


def _upsert_facts(store: Store, options: Namespace) -> None:
    """Upsert late-arriving observations into hours already loaded in the fact table."""
    maintenance.upsert_facts(store, _read_since(store, OBSERVATIONS, options))


def _repair_metrics(store: Store, options: Namespace) -> None:
    """Reconcile recent metrics with the fact table."""
    schedule = replace(_build_schedule(options), bridge_days=options.bridge_days)
    facts = store.table(FACTS).read_after(schedule.partner_horizon)
    maintenance.repair_metrics(store, facts, schedule).groupBy(
        "repair_action"
    ).count().show()


def _recompute_hour(store: Store, options: Namespace) -> None:
    """Recompute and overwrite one hour of metrics."""
    facts = store.table(FACTS).read()
    hour_start = options.hour
    maintenance.recompute_metric_hour(
        store, facts, hour_start.date(), hour_start.hour, options.bridge_days
    )


def _compact(store: Store, options: Namespace) -> None:
    """Compact closed daily partitions, dropping exact duplicates and stale streaming revisions."""
    for spec in (OBSERVATIONS, TITLES, hourly.LIVE_FACTS, headlines.DAILY_MATCHES):
        maintenance.compact_closed_days(store.table(spec), _get_run_date(options))


def _post_states(store: Store, options: Namespace) -> None:
    """Upsert each post's latest state into the state table."""
    post_state.load_facts(store, _read_since(store, FACTS, options))
    post_state.load_observations(store, _read_since(store, OBSERVATIONS, options))


def _sketch(store: Store, options: Namespace) -> None:
    """Store the daily sketches of each community's distinct posts."""
    sketches.store_post_sketches(store, _read_since(store, OBSERVATIONS, options))


def _check_rules(store: Store, options: Namespace) -> None:
    """Show the malformed selector rules, which select nothing, and fail if there are any."""
    site_lists = _site_lists(store, options)
    find_malformed_rules(site_lists).show(_SHOWN_ROWS, truncate=False)
    validate_rules(site_lists)


def _recover(store: Store, options: Namespace) -> None:
    """Reprocess stored pages with added rules and append the titles that the old rules missed."""
    added_rules = raw_files.read_site_list(store.spark, options.added_rules)
    validate_rules(added_rules)
    pages = _read_pages(store, options)
    site_lists = _site_lists(store, options)
    recover_headlines(store, pages, site_lists, parse_selector_rules(added_rules))


def _train(store: Store, options: Namespace) -> None:
    """Fit both forecast models to the observations before today, and save them in new folders."""
    observations = store.table(OBSERVATIONS).read()
    forecasts.train(
        observations,
        _get_run_date(options),
        options.post_model,
        options.community_model,
    )


def _forecast(store: Store, options: Namespace) -> None:
    """Score new posts and forecast each community's next hour with the saved models."""
    observations = store.table(OBSERVATIONS)
    model_paths = (options.post_model, options.community_model)
    _write_or_show(
        forecasts.score(observations.read(), options.since, *model_paths), options
    )


def _publish(store: Store, options: Namespace) -> None:
    """Sync the store's four main tables to the database at FEEDTIDE_DB_URL."""
    publish.publish_store(Database.from_environment(store.spark), store)


def _import(store: Store, options: Namespace) -> None:
    """Import missing daily partitions from the database at FEEDTIDE_DB_URL."""
    sources = dict(options.tables) or {
        spec: store.name_of(spec) for spec in MAIN_TABLES
    }
    report = history.import_history(
        Database.from_environment(store.spark), store, sources
    )
    report.groupBy("table_name", "import_action").sum("source_rows", "row_count").show()


def _sql(store: Store, options: Namespace) -> None:
    """Show the first rows of a Spark SQL query over the four main tables."""
    for spec in TABLES.values():
        store.table(spec).read().createOrReplaceTempView(store.name_of(spec))
    store.spark.sql(options.statement).show(_SHOWN_ROWS, truncate=False)


def _unused_folders(store: Store, options: Namespace) -> None:
    """List orphaned data folders that are no longer referenced by any table."""
    for folder in store.unused_folders():
        print(folder)


def _stream(store: Store, options: Namespace) -> None:
    """Start or resume a stream."""
    landing = Landing(
        store.spark, options.landing, options.files_per_batch, options.interval
    )
    readers = {
        "posts": [_watchlists],
        "post-feed": [_watchlists],
        "headlines": [_site_lists],
    }
    config_dfs = [reader(store, options) for reader in readers.get(options.name, [])]
    STREAMS[options.name](landing, store, *config_dfs).awaitTermination()


def _plan(spark: SparkSession, options: Namespace) -> None:
    """Run a report or any other plan, without changing its input."""
    plan = PLANS[options.name]
    needs_date = "today" in inspect.signature(plan).parameters
    result = plan(
        spark,
        options.input,
        **({"today": _get_run_date(options)} if needs_date else {}),
    )
    _write_or_show(result, options)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(_SHOWN_ROWS, truncate=False)


def _open_store(spark: SparkSession, options: Namespace) -> Store:
    return Store(spark, options.store, test=options.test or options.mode == "test")


def _open_input_dataset(store: Store, options: Namespace) -> Dataset:
    return Dataset(store.spark, options.input or store.root)


def _read_listings(store: Store, options: Namespace) -> DataFrame:
    dataset = _open_input_dataset(store, options)
    if options.raw_files:
        return raw_files.read_listing_files(store.spark, dataset.folder)
    return dataset.listing_captures()


def _read_pages(store: Store, options: Namespace) -> DataFrame:
    dataset = _open_input_dataset(store, options)
    if options.raw_files:
        return raw_files.read_page_files(store.spark, dataset.folder)
    return dataset.page_captures()


def _watchlists(store: Store, options: Namespace) -> DataFrame:
    if options.watchlist is None:
        return _open_input_dataset(store, options).watchlists()
    return raw_files.create_watchlist(store.spark, options.watchlist)


def _site_lists(store: Store, options: Namespace) -> DataFrame:
    if options.site_list is None:
        return _open_input_dataset(store, options).site_lists()
    return raw_files.read_site_list(store.spark, options.site_list)


def _get_run_date(options: Namespace) -> date:
    return options.today or datetime.now(UTC).date()


def _build_schedule(options: Namespace) -> Schedule:
    return Schedule(_get_run_date(options), options.lookback_days)


def _read_since(store: Store, spec: TableSpec, options: Namespace) -> DataFrame:
    table = store.table(spec)
    return table.read(day for day in table.days() if day >= options.since)


def _source(argument: str) -> tuple[TableSpec, str]:
    table, _, source = argument.partition("=")
    if table not in TABLES:
        raise ArgumentTypeError(f"choose from {', '.join(TABLES)}")
    return TABLES[table], source or table
