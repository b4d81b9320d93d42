"""Run the sale-event jobs. Commands exit with 0 on success or graceful shutdown, and with 1 on failure."""

import argparse
import inspect
import json
import logging
import os
import signal
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream import names, schemas
from tillstream.catalog import JOBS
from tillstream.functions.avro_schema import build_record_schema_json
from tillstream.functions.text import decode_utf8_lenient
from tillstream.plans.compaction import compact
from tillstream.plans.deployment import deploy_text
from tillstream.session import get_session
from tillstream.sinks.connectors import mongodb_collection, snowflake_tables
from tillstream.sinks.console import ConsoleSink
from tillstream.sinks.files import AppendLog
from tillstream.sources.generator import generate_requests
from tillstream.sources.tables import get_table_folder
from tillstream.sources.topics import FolderTopic
from tillstream.streaming import archive, dashboard, documents, relay, warehouse
from tillstream.streaming.connector import WarehouseConnector
from tillstream.streaming.connector_settings import ConnectorSettings
from tillstream.workspace import Workspace

logger = logging.getLogger(__name__)

# Conventional shell exit code for SIGINT. Only long-running services treat an interrupt as a graceful shutdown.
EXIT_INTERRUPTED = 130


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if args.command == "relay":
        _configure_relay(args)
    try:
        _execute_command(args)
    except KeyboardInterrupt:
        logger.info("stopped; a new start goes on from the saved positions")
        return EXIT_INTERRUPTED if args.every_ms is None else 0
    except Exception:
        logger.exception("%s failed", args.command)
        return 1
    return 0


def _execute_command(args: argparse.Namespace) -> None:
    """Run a command and, if it leaves streaming queries active, block until one terminates or a signal arrives."""
    spark = get_session(args.app_name)
    path = args.workspace or Workspace.fresh(spark, args.command).path
    work = Workspace(spark, path, args.every_ms, args.brokers, args.registry)
    old_handlers = {
        sig: signal.signal(sig, signal.default_int_handler)
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        args.action(args, work)
        work.await_streams()
    finally:
        work.stop_streams()
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def _run_job(args: argparse.Namespace, work: Workspace) -> None:
    """Run a job by name, and show its result or write it as Parquet."""
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    options = {"work": work} if "work" in parameters else {}
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        if name not in parameters:
            raise ValueError(f"{args.job} has no parameter {name!r}")
        options[name] = (
            raw_value
            if isinstance(parameters[name].default, str)
            else json.loads(raw_value)
        )
    result = job(work.spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    elif not any(stream.isActive for stream in work.streams):
        result.show(truncate=60)


def _run_relay(args: argparse.Namespace, work: Workspace) -> None:
    """Relay the raw text topic in uppercase, as a service configured through environment variables."""
    relay.uppercase_relay(work.spark, args.data, work, args.settings)


def _configure_relay(args: argparse.Namespace) -> None:
    args.settings = relay.RelaySettings.from_environment(os.environ)
    args.app_name = args.settings.job_name
    args.brokers = args.brokers or args.settings.brokers or None
    if args.every_ms is None and not args.once:
        args.every_ms = args.settings.save_interval_ms


def _generate_submissions(args: argparse.Namespace, work: Workspace) -> None:
    """Append valid and invalid synthetic submissions to the request table."""
    request_log = AppendLog(
        get_table_folder(work.spark, args.data, "sale_requests"), schemas.REQUEST_SCHEMA
    )
    first_id = request_log.read().agg(F.zeroifnull(F.max("request_id") + 1)).first()[0]
    new_requests = generate_requests(
        work.spark, args.count, args.defective, args.seed, first_id
    )
    request_log.append(new_requests, request_log.next_batch_id())
    print(f"submitted {args.count} valid and {args.defective} defective sales")


def _send_lines(args: argparse.Namespace, work: Workspace) -> None:
    """Publish the lines of text files to a text topic."""
    messages = work.spark.read.text(args.path).select(
        F.col("value").cast("binary").alias("msg_value")
    )
    if work.brokers:
        work.topic(args.topic).append(messages, 0)
    else:
        topic = FolderTopic(
            get_table_folder(work.spark, args.data, "text_messages"), args.topic
        )
        topic.append(messages, topic.log.next_batch_id())


def _show_lines(args: argparse.Namespace, work: Workspace) -> None:
    """Print the messages a job has published to a text topic since this command last ran."""
    console = ConsoleSink(decode_utf8_lenient(F.col("msg_value")))
    work.for_each_batch(
        f"shown-{args.topic}", work.topic(args.topic).stream(), console.append
    )


def _deploy_schema(args: argparse.Namespace, work: Workspace) -> None:
    """Register a schema file (default: the sale record schema) unless it already exists under the subject."""
    default_schema = build_record_schema_json(
        "PurchaseEvent", StructType.fromDDL(schemas.SALE_SCHEMA)
    )
    schema_text = args.file.read_text(encoding="utf-8") if args.file else default_schema
    outcome = deploy_text(args.subject, schema_text, work.registry(args.data), work)
    if outcome.action == "failed":
        raise ValueError(f"{args.file} does not hold one JSON object")
    print(
        f"{args.subject} version {outcome.version_no}: {outcome.action}, schema id {outcome.schema_id}"
    )


def _show_alerts(args: argparse.Namespace, work: Workspace) -> None:
    """Print the alerts a workspace's dashboard has received since this command last ran."""
    dashboard.print_alerts(work)


def _compact_archive(args: argparse.Namespace, work: Workspace) -> None:
    """Compact the workspace archive written by object_store_archive."""
    compact(archive.get_sale_archive(work), work).orderBy(F.desc("archive_date")).show()


def _export_to_mongodb(args: argparse.Namespace, work: Workspace) -> None:
    """Export the sale topic to MongoDB. The JSON file contains "uri" and, optionally, "database" and "collection"."""
    collection = mongodb_collection(
        **json.loads(args.connection.read_text(encoding="utf-8"))
    )
    frames = work.subscribe(args.data, "sale_frames", names.SALE_TOPIC)
    documents.write_documents(frames, work.registry(args.data), collection, work)


def _export_to_snowflake(args: argparse.Namespace, work: Workspace) -> None:
    """Load the text topics into Snowflake. The JSON file contains the connector options."""
    connection = json.loads(args.connection.read_text(encoding="utf-8"))
    if args.settings:
        settings = ConnectorSettings.from_file(args.settings).deployed_in(work)
        WarehouseConnector(
            settings, snowflake_tables(connection, settings.tables), work
        ).run(args.data)
    else:
        records = warehouse.read_warehouse_topics(args.data, work)
        warehouse.load_warehouse(
            records,
            snowflake_tables(connection),
            work,
            tolerate_errors=not args.fail_fast,
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tillstream", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the jobs.")

    def add_command(
        name: str, action: Callable, required: Sequence[str] = ("data",)
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, app_name=f"tillstream {name}")
        subparser.add_argument(
            "--data", required="data" in required, help="folder of the input tables"
        )
        subparser.add_argument(
            "--workspace",
            required="workspace" in required,
            help="folder for outputs and checkpoints",
        )
        subparser.add_argument(
            "--registry",
            help="folder of deployed schemas, if several workspaces share them",
        )
        subparser.add_argument(
            "--brokers",
            help="Kafka bootstrap servers; without them, topics are folders",
        )
        subparser.add_argument(
            "--every-ms",
            type=int,
            help="keep running, and look for input at this interval",
        )
        return subparser

    data_and_workspace = ("data", "workspace")
    run = add_command("run", _run_job)
    run.add_argument("job", choices=JOBS, metavar="job", help="see the command 'list'")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run.add_argument("--output", help="new folder for the result")

    add_command("relay", _run_relay, data_and_workspace).add_argument(
        "--once", action="store_true", help="stop after the backlog"
    )

    generate = add_command("generate", _generate_submissions)
    generate.add_argument(
        "--count", type=int, default=1, help="number of valid submissions"
    )
    generate.add_argument(
        "--defective", type=int, default=0, help="number of defective submissions"
    )
    generate.add_argument("--seed", type=int, default=0)

    send = add_command("send-lines", _send_lines)
    send.add_argument("path", help="text file or folder of text files")
    send.add_argument("--topic", default=names.RAW_TEXT_TOPIC)

    add_command("show-lines", _show_lines, ["workspace"]).add_argument(
        "--topic", default=names.RELAYED_TEXT_TOPIC
    )

    deploy = add_command("deploy-schema", _deploy_schema, data_and_workspace)
    deploy.add_argument("file", type=Path, nargs="?")
    deploy.add_argument("--subject", default=names.SALE_SUBJECT)

    add_command("watch", _show_alerts, ["workspace"])
    add_command("compact", _compact_archive, ["workspace"])
    add_command("to-mongodb", _export_to_mongodb, data_and_workspace).add_argument(
        "connection", type=Path
    )

    snowflake = add_command("to-snowflake", _export_to_snowflake, data_and_workspace)
    snowflake.add_argument("connection", type=Path)
    policy = snowflake.add_mutually_exclusive_group()
    policy.add_argument("--fail-fast", action="store_true", help="stop at a bad record")
    policy.add_argument(
        "--settings",
        type=Path,
        help="a connector's settings file: topics, tables, flushes, errors",
    )
    return parser
