"""Command-line interface: ``python -m changelake <command> --help``."""

from __future__ import annotations

import argparse
import logging
import signal
import threading
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from changelake.lake import Lake
from changelake.plans.bronze import erasure, upkeep
from changelake.plans.capture import snapshots
from changelake.plans.dead_letters import recovery, repair, replay
from changelake.plans.quality import checks
from changelake.plans.refresh import refresh
from changelake.plans.silver import evolution, merges, models
from changelake.queries import discover_queries
from changelake.session import build_session, configure_shuffle_partitions
from changelake.sinks.catalog import DEFAULT_SCHEMA, Schema
from changelake.sinks.stored import VersionedTable
from changelake.sources.bronze import read_all_bronze
from changelake.sources.extracts import read_extract
from changelake.sources.mixed_schemas import read_mixed_bronze
from changelake.sources.registry import SchemaCache, open_registry, read_registry
from changelake.sources.topics import Topics, open_topics
from changelake.streaming import jobs, monitors, orders, silver
from changelake.streaming.archive import DeadLetterArchive
from changelake.streaming.ingest import BronzeIngest
from changelake.tables import DEAD_LETTER_TOPICS, ORDERS, TABLES

CommandHandler = Callable[[SparkSession, Namespace], int | None]

_TABLES_BY_NAME = {table.name: table for table in TABLES}
_MAX_DISPLAY_ROWS = 30

_OPTIONS = {
    "--lake": {
        "required": True,
        "help": "root of the lake, such as /data/lake or s3a://bucket",
    },
    "--source": {
        "required": True,
        "help": "the change topics: kafka://host:port, or a folder of message files",
    },
    "--dead-letters": {
        "help": "the dead-letter topics, given like --source (default: message files in the lake)"
    },
    "--registry": {
        "required": True,
        "help": "the Avro schemas: URL of a registry service, or a Parquet table",
    },
    "--ingestion-time": {
        "choices": ["clock", "message"],
        "default": "clock",
        "help": "what stamps landed rows",
    },
    "--drop-tombstones": {
        "action": "store_true",
        "help": "skip null values instead of making them dead letters",
    },
    "--wait-for-registry": {
        "action": "store_true",
        "help": "in a registry outage, hold up frames with new schemas",
    },
    "--allow-data-loss": {
        "action": "store_true",
        "help": "go on if the broker has expired unread messages",
    },
    "--retry-wait": {
        "type": float,
        "default": jobs.RetryDelays.other,
        "help": "seconds to wait after a source error",
    },
    "--outage-wait": {
        "type": float,
        "default": jobs.RetryDelays.brokers_down,
        "help": "the same when no broker answers",
    },
    "--batch-size": {
        "type": int,
        "help": "most messages (broker) or files (folder) per batch",
    },
    "--interval": {
        "type": float,
        "default": jobs.DEFAULT_INTERVAL_SECONDS,
        "help": "seconds between batches",
    },
    "--once": {"action": "store_true", "help": "process what has arrived, then exit"},
    "--bronze": {
        "help": "folder of the five bronze tables (default: bronze in the lake)"
    },
    "--mixed-schemas": {
        "action": "store_true",
        "help": "the bronze files differ in their columns and types",
    },
    "--schema": {
        "default": DEFAULT_SCHEMA,
        "type": str.strip,
        "help": "catalog schema of the silver tables",
    },
    "--table": {"required": True, "choices": list(_TABLES_BY_NAME)},
    "--only": {
        "nargs": "+",
        "choices": list(_TABLES_BY_NAME),
        "default": list(_TABLES_BY_NAME),
        "help": "default: all five tables",
    },
    "--extract": {
        "required": True,
        "help": "the table in full: Parquet files or a jdbc: URL",
    },
    "--previous": {
        "help": "the extract that was last published; only the differences from it are sent"
    },
    "--target": {"required": True, "help": "folder that holds the versions of a table"},
    "--file-megabytes": {
        "type": int,
        "default": upkeep.DEFAULT_FILE_BYTES >> 20,
        "help": "target size of a file",
    },
    "--cutoff": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "history before this UTC time is thinned",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "help": "merge again what was ingested from this UTC time on",
    },
    "--before": {
        "type": datetime.fromisoformat,
        "help": "merge only what was ingested before this UTC time",
    },
    "--data": {
        "required": True,
        "help": "folder of the input tables, each as <name>.parquet, or a lake",
    },
    "--output": {
        "help": "new folder for the whole result as Parquet (default: print the first rows)"
    },
    "order_view": {"choices": ["changes", "counts", "enriched", "stuck"]},
    "topic_view": {"choices": ["health", "history"]},
    "statement": {"help": "such as: SELECT count(*) FROM silver.stg_orders"},
    "query": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
_SOURCE_OPTIONS = ("--source", "--allow-data-loss", "--registry")
_INGEST_OPTIONS = (
    "--lake",
    *_SOURCE_OPTIONS,
    "--wait-for-registry",
    "--dead-letters",
    "--ingestion-time",
    "--drop-tombstones",
)
_SCHEDULE_OPTIONS = ("--interval", "--once", "--retry-wait", "--outage-wait")

_COMMANDS: dict[str, tuple[CommandHandler, Sequence[str]]] = {}


def _register_command(
    name: str, *options: str
) -> Callable[[CommandHandler], CommandHandler]:
    """Register a subcommand handler. Its docstring is the help text and its return value is the exit code."""

    def register(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_register_command(
    "capture", "--lake", "--source", "--table", "--extract", "--previous"
)
def capture_command(spark: SparkSession, args: Namespace) -> None:
    """Publish a source table to its CDC topic, as an initial snapshot or a diff against the previous extract."""
    table = _TABLES_BY_NAME[args.table]
    topics = open_topics(args.source)
    extract_df = read_extract(spark, args.extract, table)
    if args.previous:
        changes_df = snapshots.diff_snapshots(
            read_extract(spark, args.previous, table), extract_df, table
        )
        topics.publish(snapshots.encode_messages(changes_df, table))
    else:
        snapshots.publish_snapshots(
            spark, {table: extract_df}, topics, Lake(args.lake).checkpoint("snapshots")
        )


@_register_command("ingest", *_INGEST_OPTIONS, "--batch-size", *_SCHEDULE_OPTIONS)
def ingest_command(spark: SparkSession, args: Namespace) -> None:
    """Stream the CDC topics into bronze and the dead-letter topics."""
    _run_stream(_build_ingest_job(spark, args), args)


@_register_command(
    "archive",
    "--lake",
    "--dead-letters",
    "--allow-data-loss",
    "--batch-size",
    *_SCHEDULE_OPTIONS,
)
def archive_command(spark: SparkSession, args: Namespace) -> None:
    """Stream the dead-letter topics into the JSON archive."""
    _run_stream(
        DeadLetterArchive(
            spark, _open_dead_letter_topics(args), Lake(args.lake), args.batch_size
        ),
        args,
    )


@_register_command(
    "silver", "--lake", "--bronze", "--mixed-schemas", "--schema", "--only"
)
def silver_command(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the silver tables from bronze."""
    lake = Lake(args.lake)
    tables = [_TABLES_BY_NAME[name] for name in args.only]
    bronze_root = args.bronze or lake.bronze_root
    configure_shuffle_partitions(spark, bronze_root)
    if args.mixed_schemas:
        bronze_dfs = {
            table: read_mixed_bronze(spark, f"{bronze_root}/{table.name}", table)
            for table in tables
        }
    else:
        bronze_dfs = read_all_bronze(spark, bronze_root, tables)
    _show(
        models.row_counts(
            models.rebuild(bronze_dfs, Schema(spark, lake.silver_root, args.schema))
        )
    )


@_register_command("check", "--lake")
def check_command(spark: SparkSession, args: Namespace) -> int:
    """Run the twelve data quality checks on the stored silver tables. Exits with 1 if an expectation fails."""
    lake = Lake(args.lake)
    configure_shuffle_partitions(spark, lake.silver_root)
    silver_tables = {
        table: VersionedTable(spark, lake.silver(table)) for table in TABLES
    }
    results = checks.run_checks(
        spark,
        {
            table: stored.read()
            for table, stored in silver_tables.items()
            if stored.exists()
        },
        lake,
    )
    for name, df in (*results.findings.items(), ("verdicts", results.verdicts)):
        print(name)
        _show(df)
    return 0 if results.verdicts.filter("NOT passed").isEmpty() else 1


@_register_command("refresh", *_INGEST_OPTIONS, "--batch-size", "--schema")
def refresh_command(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline once: ingest, archive dead letters, rebuild silver and run data quality checks."""
    configure_shuffle_partitions(spark, Lake(args.lake).bronze_root)
    _show(refresh(_build_ingest_job(spark, args), schema_name=args.schema))


@_register_command("merge-orders", "--lake", "--since", "--before")
def merge_orders_command(spark: SparkSession, args: Namespace) -> None:
    """Merge bronze orders ingested since the last run into the status history table."""
    lake = Lake(args.lake)
    history = merges.IncrementalOrders(
        spark, lake.bronze(ORDERS), lake.view("merged-orders")
    )
    if args.since and (high_watermark := history.position.read()):
        history.backfill(args.since, high_watermark)
    history.advance(args.before)


@_register_command("widen", "--lake", "--registry", "--schema")
def widen_command(spark: SparkSession, args: Namespace) -> None:
    """Add new source columns to the silver tables and backfill them from bronze."""
    lake = Lake(args.lake)
    new_columns = evolution.detect_new_columns(read_registry(spark, args.registry))
    configure_shuffle_partitions(spark, lake.bronze_root)
    bronze_dfs = read_all_bronze(spark, lake.bronze_root, list(new_columns))
    evolution.widen_silver(
        bronze_dfs, new_columns, Schema(spark, lake.silver_root, args.schema)
    )
    for table, columns in new_columns.items():
        print(table.silver_name, *columns)


@_register_command("replay", "--lake", "--dead-letters", "--registry")
def replay_command(spark: SparkSession, args: Namespace) -> None:
    """Replay dead letters into bronze if they can now be decoded. Pause ingestion while this runs."""
    lake = Lake(args.lake)
    replay.replay(*_load_dead_letters_and_schemas(spark, args), lake)
    _show(
        replay.read_replay_outcomes(spark, lake)
        .groupBy("table_name", "recovered")
        .count()
    )


@_register_command("recover", "--lake", "--dead-letters", "--registry", "--schema")
def recover_command(spark: SparkSession, args: Namespace) -> None:
    """Replay dead letters and merge the recovered records into silver. Pause ingestion while this runs."""
    effects_df = recovery.recover(
        *_load_dead_letters_and_schemas(spark, args),
        Lake(args.lake),
        schema_name=args.schema,
    )
    _show(effects_df.groupBy("tbl", "effect").count())


@_register_command("repair", "--lake", "--dead-letters", "--registry")
def repair_command(spark: SparkSession, args: Namespace) -> None:
    """Repair malformed dead letters. Replay them with --dead-letters LAKE/topics/repaired."""
    dead_letters_df = _open_dead_letter_topics(args).read(spark, DEAD_LETTER_TOPICS)
    outcomes_df = repair.repair(
        dead_letters_df, read_registry(spark, args.registry), Lake(args.lake)
    )
    _show(outcomes_df.groupBy("outcome", "method").count())


@_register_command("compact", "--lake", "--table", "--target", "--file-megabytes")
def compact_command(spark: SparkSession, args: Namespace) -> None:
    """Compact a bronze table's hourly partitions and deduplicate redelivered records. Prints the output path."""
    _run_rewrite_job(upkeep.compact, spark, args, file_bytes=args.file_megabytes << 20)


@_register_command("prune", "--lake", "--table", "--target", "--cutoff")
def prune_command(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a bronze table, pruning history before the cutoff to one row per active key. Prints the output path."""
    _run_rewrite_job(upkeep.prune, spark, args, cutoff=args.cutoff)


@_register_command("erase", "--lake", "--target", "--schema")
def erase_command(spark: SparkSession, args: Namespace) -> None:
    """Rewrite bronze and silver without the PII of deleted customers. Prints the remaining manual steps."""
    lake = Lake(args.lake)
    configure_shuffle_partitions(spark, lake.bronze_root)
    sources = {table: lake.bronze(table) for table in erasure.PII_COLUMNS}
    targets = {
        table: VersionedTable(spark, f"{args.target}/{table.name}") for table in sources
    }
    for path in erasure.erase(
        sources, targets, Schema(spark, lake.silver_root, args.schema)
    ):
        print("Remove", path)
    for table, target in targets.items():
        print("Move", target.location(), "to", sources[table])


@_register_command("superseded", "--target")
def superseded_command(spark: SparkSession, args: Namespace) -> None:
    """List the obsolete directories of a versioned table."""
    for path in VersionedTable(spark, args.target).superseded():
        print(path)


@_register_command("mirror", "--lake", "--table", *_SCHEDULE_OPTIONS)
def mirror_command(spark: SparkSession, args: Namespace) -> None:
    """Maintain a current-state view of a table from its bronze stream."""
    lake = Lake(args.lake)
    table = _TABLES_BY_NAME[args.table]
    _maintain_view(
        silver.CurrentStateJob(spark, lake.bronze(table), lake.view(table.name), table),
        args,
    )


@_register_command("watch-orders", "order_view", "--lake", *_SCHEDULE_OPTIONS)
def watch_orders_command(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming view of the bronze orders."""
    lake = Lake(args.lake)
    job_args = (spark, lake.bronze(ORDERS), lake.view(args.order_view))
    if args.order_view == "enriched":
        job = orders.EnrichedOrders(
            *job_args, lambda table: VersionedTable(spark, lake.silver(table)).read()
        )
    else:
        job_classes = {
            "changes": orders.RedeliveryFilter,
            "counts": orders.StatusCounts,
            "stuck": orders.StuckOrders,
        }
        job = job_classes[args.order_view](*job_args)
    _maintain_view(job, args)


@_register_command(
    "watch-topics",
    "topic_view",
    "--lake",
    *_SOURCE_OPTIONS,
    "--batch-size",
    *_SCHEDULE_OPTIONS,
)
def watch_topics_command(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming view directly from the CDC topics."""
    job_class = {
        "health": monitors.TopicHealth,
        "history": silver.OrderHistoryFromTopic,
    }[args.topic_view]
    view_path = Lake(args.lake).view(args.topic_view)
    _maintain_view(
        job_class(
            spark,
            _open_topics(args.source, args),
            args.registry,
            view_path,
            args.batch_size,
        ),
        args,
    )


@_register_command(
    "watch-bursts", "--lake", "--dead-letters", "--allow-data-loss", *_SCHEDULE_OPTIONS
)
def watch_bursts_command(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming view of dead-letter bursts."""
    view_path = Lake(args.lake).view("bursts")
    _maintain_view(
        monitors.DeadLetterBursts(
            spark, _open_dead_letter_topics(args), view_path, topics=DEAD_LETTER_TOPICS
        ),
        args,
    )


@_register_command("query", "query", "--data", "--output")
def query_command(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    configure_shuffle_partitions(spark, args.data)
    _write_or_show(discover_queries()[args.query](spark, args.data), args)


@_register_command("sql", "statement", "--lake", "--schema", "--output")
def sql_command(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on the stored silver tables."""
    silver_root = Lake(args.lake).silver_root
    configure_shuffle_partitions(spark, silver_root)
    Schema(spark, silver_root, args.schema).attach()
    _write_or_show(spark.sql(args.statement), args)


def _build_ingest_job(spark: SparkSession, args: Namespace) -> BronzeIngest:
    return BronzeIngest(
        spark,
        _open_topics(args.source, args),
        args.registry,
        Lake(args.lake),
        rejects=_open_dead_letter_topics(args),
        ingestion_time=args.ingestion_time,
        batch_size=args.batch_size,
        drop_tombstones=args.drop_tombstones,
        wait_for_registry=args.wait_for_registry,
    )


def _run_rewrite_job(
    job: Callable[..., str], spark: SparkSession, args: Namespace, **settings: object
) -> None:
    table = _TABLES_BY_NAME[args.table]
    source_path = Lake(args.lake).bronze(table)
    configure_shuffle_partitions(spark, source_path)
    print(job(source_path, table, VersionedTable(spark, args.target), **settings))


def _open_dead_letter_topics(args: Namespace) -> Topics:
    return _open_topics(args.dead_letters or Lake(args.lake).dead_letter_topics, args)


def _open_topics(address: str, args: Namespace) -> Topics:
    return open_topics(
        address, fail_on_data_loss=not getattr(args, "allow_data_loss", False)
    )


def _load_dead_letters_and_schemas(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, dict[int, str]]:
    dead_letters_df = _open_dead_letter_topics(args).read(spark, DEAD_LETTER_TOPICS)
    return dead_letters_df, SchemaCache(
        open_registry(spark, args.registry), wait=True
    ).for_messages(dead_letters_df)


def _run_stream(job: jobs.StreamJob, args: Namespace) -> None:
    stop_event = threading.Event()
    if not args.once:
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
    jobs.supervise(
        job,
        stop_event,
        None if args.once else args.interval,
        jobs.RetryDelays(args.outage_wait, args.retry_wait),
    )


def _maintain_view(job: jobs.StreamJob, args: Namespace) -> None:
    _run_stream(job, args)
    if args.once:
        _show(job.read())


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="changelake", description="Build and check a lake from database changes."
    )
    parser.add_argument(
        "--hive", action="store_true", help="publish tables in the Hive metastore"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("changelake").setLevel(logging.INFO)
    return args.run(build_session(args.command, args.hive), args) or 0
