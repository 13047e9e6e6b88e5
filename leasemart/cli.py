"""Command-line interface: `python -m leasemart --settings conf/local.json <command>`."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from leasemart.catalog import library_queries
from leasemart.jobs.csv_import import import_files, rejects_table_name
from leasemart.jobs.refresh import DEFAULT_PAUSE_SECONDS, poll, refresh
from leasemart.jobs.snapshot import MANIFEST, latest_snapshot_dir, take_snapshot
from leasemart.plans.marts import MARTS
from leasemart.session import build_session
from leasemart.settings import Settings, load_settings
from leasemart.storage.folders import prepare_shared_folder
from leasemart.storage.store import TableStore, publish_table
from leasemart.streaming.comment_mirror import follow_comments
from leasemart.streaming.contact_alerts import follow_contact_alerts
from leasemart.streaming.deal_milestones import follow_deal_milestones
from leasemart.streaming.group_queues import follow_group_queues
from leasemart.streaming.lead_intake import follow_lead_intake
from leasemart.streaming.marts import follow_marts
from leasemart.streaming.runner import read_inbox
from leasemart.streaming.staff_activity import follow_staff_activity

MARTS_BY_NAME = {mart.name: mart for mart in MARTS}

# Streaming job name -> (start function, input tables read from the inbox).
STREAMS = {
    "marts": (follow_marts, ["source_changes"]),
    "comments": (follow_comments, ["source_changes"]),
    "group_queues": (follow_group_queues, ["source_changes"]),
    "lead_intake": (follow_lead_intake, ["leads"]),
    "deal_milestones": (follow_deal_milestones, ["deal_comments"]),
    "staff_activity": (follow_staff_activity, ["deal_comments"]),
    "contact_alerts": (follow_contact_alerts, ["deals", "deal_comments"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the environment configured by the settings file."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leasemart").setLevel(logging.INFO)
    settings = load_settings(options.settings)
    spark = SparkSession.getActiveSession() or build_session(settings.spark)
    prepare_shared_folder(spark, f"{settings.target_dir}/scratch")
    options.command(spark, settings, options)


def _refresh(spark: SparkSession, settings: Settings, _options: Namespace) -> None:
    """Rebuild both marts from one snapshot of the source."""
    refresh(settings.open_source(spark), settings.open_warehouse(spark)).show()


def _poll(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Refresh the marts periodically, resuming after the last completed cycle."""
    poll(
        lambda _: settings.open_source(spark),
        settings.open_warehouse(spark),
        options.pause,
        options.last_cycle,
    )


def _follow(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Run a streaming job on files arriving in an inbox, writing its tables to <target_dir>/live/<job>."""
    start_stream, tables = STREAMS[options.job]
    warehouse = settings.open_warehouse(spark)
    store = warehouse.live_store(options.job)
    kwargs = {"every_seconds": None if options.once else options.pause}
    if _has_parameter(start_stream, "source_dir"):
        kwargs["source_dir"] = settings.source_dir or _get_initial_snapshot(
            settings, store
        )
    read_stream = partial(
        read_inbox,
        spark,
        options.inbox,
        max_bytes_per_batch=options.max_bytes_per_batch,
    )
    if start_stream is follow_marts:
        kwargs |= {"warehouse": warehouse, "serve_every": options.serve_every}
        kwargs["lookup_changes"] = read_stream("lookup_changes")
    start_stream(*map(read_stream, tables), store, **kwargs).awaitTermination()


def _get_initial_snapshot(settings: Settings, store: TableStore) -> str:
    """Return the path of the source snapshot that bootstraps a stream, creating it only on the job's first run."""
    snapshots = TableStore(store.spark, store.folder.path_of("snapshot"))
    if not snapshots.current().number:
        take_snapshot(settings.open_source(store.spark), snapshots, with_manifest=False)
    return latest_snapshot_dir(snapshots)


def _snapshot(spark: SparkSession, settings: Settings, _options: Namespace) -> None:
    """Extract and validate the source without modifying the marts."""
    snapshots = settings.open_warehouse(spark).snapshots
    take_snapshot(settings.open_source(spark), snapshots)
    snapshots.read(MANIFEST).show(100)


def _run(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Run a query on source_dir (or the latest snapshot if unset) and write to <target_dir>/results/<query>."""
    query = library_queries()[options.query]
    source_dir = settings.source_dir or latest_snapshot_dir(
        settings.open_warehouse(spark).snapshots
    )
    output_dir = f"{settings.target_dir}/results/{options.query}"
    kwargs = {"output_dir": output_dir} if _has_parameter(query, "output_dir") else {}
    publish_table("result", query(spark, source_dir, **kwargs), output_dir).show()


def _import_csv(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Overwrite a mart with data from CSV files."""
    mart = MARTS_BY_NAME[options.mart]
    warehouse = settings.open_warehouse(spark)
    imported = import_files(options.files, mart, warehouse.marts)
    warehouse.serve([mart])
    rejected = warehouse.marts.read(rejects_table_name(mart))
    print(
        f"{imported.count()} records kept, {rejected.count()} set aside in {rejects_table_name(mart)}"
    )


def _create(spark: SparkSession, settings: Settings, _options: Namespace) -> None:
    """Create the marts if they do not exist."""
    settings.open_warehouse(spark).create()


def _truncate(spark: SparkSession, settings: Settings, _options: Namespace) -> None:
    """Delete all rows from both marts."""
    settings.open_warehouse(spark).truncate()


def _reset(spark: SparkSession, settings: Settings, _options: Namespace) -> None:
    """Drop and recreate both marts."""
    settings.open_warehouse(spark).reset()


def _list_superseded(
    spark: SparkSession, settings: Settings, _options: Namespace
) -> None:
    """List mart and snapshot directories from earlier runs that are no longer in use."""
    warehouse = settings.open_warehouse(spark)
    for path in warehouse.marts.superseded() + warehouse.snapshots.superseded():
        print(path)


def _has_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="leasemart", description="Build and administer the CRM's reporting marts."
    )
    parser.add_argument(
        "--settings", required=True, help="the environment's JSON settings file"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Callable, **kwargs) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, **kwargs
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("refresh", _refresh)
    add_command("snapshot", _snapshot)

    poll_cmd = add_command("poll", _poll)
    poll_cmd.add_argument(
        "--pause",
        type=float,
        default=DEFAULT_PAUSE_SECONDS,
        help="seconds between cycles",
    )
    poll_cmd.add_argument(
        "--last-cycle", type=int, help="stop after the cycle with this number"
    )

    follow_cmd = add_command("follow", _follow)
    follow_cmd.add_argument("job", choices=STREAMS)
    follow_cmd.add_argument(
        "inbox",
        help="the folder in which Parquet files arrive, in one sub-folder per table",
    )
    follow_cmd.add_argument(
        "--pause",
        type=float,
        default=DEFAULT_PAUSE_SECONDS,
        help="seconds between batches",
    )
    follow_cmd.add_argument(
        "--once", action="store_true", help="stop when the files present are used up"
    )
    follow_cmd.add_argument(
        "--max-bytes-per-batch",
        type=int,
        help="split a backlog into batches of this size",
    )
    follow_cmd.add_argument(
        "--serve-every",
        type=int,
        default=1,
        help="serve the marts after every so many batches",
    )

    queries = library_queries()
    query_help = "\n".join(
        f"  {name}: {query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    run_cmd = add_command(
        "run",
        _run,
        epilog=f"queries:\n{query_help}",
        formatter_class=RawDescriptionHelpFormatter,
    )
    run_cmd.add_argument("query", choices=queries, metavar="query")

    import_cmd = add_command("import-csv", _import_csv)
    import_cmd.add_argument("mart", choices=MARTS_BY_NAME)
    import_cmd.add_argument("files", nargs="+")

    add_command("create", _create)
    add_command("truncate", _truncate)
    add_command("reset", _reset)
    add_command("superseded", _list_superseded)
    return parser
