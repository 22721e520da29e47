"""The command line: list the queries, run one on stored tables, or serve a streaming job.

Options can also be kept in a file, one per line, and passed as ``@path``.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from topupwatch.catalog import discover_queries
from topupwatch.jobs.word_table import maintain_words
from topupwatch.session import build_session
from topupwatch.settings import MONITOR_GROUP, Subscription
from topupwatch.sources.jdbc import JdbcTable
from topupwatch.sources.provinces import configured_provinces, provinces_from_csv
from topupwatch.sources.streams import FileSource, KafkaSource, Source
from topupwatch.sources.tables import SCHEMAS, read_log
from topupwatch.storage.files import Location
from topupwatch.storage.key_value import KeyValueStore
from topupwatch.storage.tables import Table
from topupwatch.streaming.intake import LogArchive
from topupwatch.streaming.live import LiveMonitor
from topupwatch.streaming.services import SERVICES, serve_until_signalled

# Map the library's column names to those in the relational database, where they differ.
OFFSET_COLUMNS = {
    "topic_name": "topicName",
    "partition_id": "partitionId",
    "next_offset": "offset",
    "group_id": "groupId",
}
WORD_COLUMNS = {"word_count": "count"}
PASSWORD_ENV_VAR = "TOPUPWATCH_DB_PASSWORD"


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse ``arguments`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("topupwatch").setLevel(logging.INFO)
    options = build_parser().parse_args(arguments)
    options.command(options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in ``command``."""
    parser = argparse.ArgumentParser(
        "topupwatch", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name and describe the queries").set_defaults(
        command=_list
    )
    _add_run_args(subparsers.add_parser("run", help="run a query on stored tables"))
    _add_serve_args(
        subparsers.add_parser("serve", help="run a streaming job until it is stopped")
    )
    _add_reset_args(
        subparsers.add_parser("reset-offsets", help="rewind or advance a monitor")
    )
    _add_maintain_args(
        subparsers.add_parser("maintain-words", help="change a database's word table")
    )
    _add_unused_args(
        subparsers.add_parser("unused", help="list the folders that no table uses")
    )
    return parser


def _add_run_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_run)
    parser.add_argument("query", choices=sorted(discover_queries()), metavar="QUERY")
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--output-dir", help="where a job keeps its tables from one run to the next"
    )
    parser.add_argument(
        "--save", help="write the result to this new Parquet folder, or else show it"
    )
    parser.add_argument(
        "--set",
        type=_pairs,
        default={},
        help="other query parameters: name=value,name=value",
    )
    _add_subscription_args(parser)


def _add_serve_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_serve)
    parser.add_argument("service", choices=SERVICES)
    parser.add_argument(
        "--folder", required=True, help="where the job keeps tables and checkpoint"
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--brokers", help="Kafka brokers, as host:port,host:port")
    source_group.add_argument(
        "--inbox", help="a folder to which Parquet files of the log are added"
    )
    source_group.add_argument(
        "--archive", help="the --folder of an archive service, to replay it"
    )
    parser.add_argument(
        "--kafka-option",
        type=_pair,
        action="append",
        help="name=value; may be repeated",
    )
    parser.add_argument(
        "--partitions", type=_pairs, help="topic=count,...; or brokers are asked"
    )
    parser.add_argument("--files-per-batch", type=int, help="with --inbox or --archive")
    parser.add_argument("--deployment", help="a new name starts from the saved offsets")
    parser.add_argument(
        "--provinces", help="a CSV file of code,name in place of the built-in names"
    )
    parser.add_argument("--redis", help="publish the counters to this redis:// address")
    parser.add_argument(
        "--key-prefix", help="what precedes the day in a daily success key"
    )
    parser.add_argument(
        "--import-counters", help="a Parquet export of counters to go on from"
    )
    parser.add_argument(
        "--once", action="store_true", help="end when the source is drained"
    )
    _add_offset_database_args(parser)
    _add_subscription_args(parser)


def _add_reset_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_reset)
    parser.add_argument(
        "--folder", required=True, help="the folder of a monitor that isn't running"
    )
    parser.add_argument("--data", required=True, help="the folder of the stored log")
    parser.add_argument(
        "--to", required=True, type=_time, help="the time of arrival to go on from"
    )
    parser.add_argument("--group", default=MONITOR_GROUP, help="default: %(default)s")
    _add_offset_database_args(parser)


def _add_offset_database_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--offsets-url", help="also keep offsets in this JDBC database")
    parser.add_argument(
        "--offsets-table", default="streaming_offset", help="default: %(default)s"
    )
    parser.add_argument(
        "--offsets-user", help=f"its password is read from {PASSWORD_ENV_VAR}"
    )


def _add_maintain_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_maintain)
    parser.add_argument("--url", required=True, help="the JDBC address of the database")
    parser.add_argument("--table", default="wordcount", help="default: %(default)s")
    parser.add_argument("--user", help=f"its password is read from {PASSWORD_ENV_VAR}")


def _add_unused_args(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_unused)
    parser.add_argument(
        "--folder", required=True, help="the folder of a job that isn't running"
    )


def _add_subscription_args(parser: argparse.ArgumentParser) -> None:
    consumer_args = parser.add_argument_group(
        "consumer", "what is left out keeps the job's own default"
    )
    consumer_args.add_argument("--topics", help="comma-separated topic names")
    consumer_args.add_argument("--group", help="the consumer group")
    consumer_args.add_argument(
        "--batch-interval", type=float, help="seconds from one batch to the next"
    )
    consumer_args.add_argument(
        "--rate-cap", type=int, help="records per second and partition; 0 lifts the cap"
    )


def _list(options: argparse.Namespace) -> None:
    for name, query in sorted(discover_queries().items()):
        print(f"{name:<30}{inspect.getdoc(query).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    query = discover_queries()[options.query]
    defaults = _get_parameter_defaults(query)
    settings = {
        name: _parse_setting_value(defaults.get(name), text)
        for name, text in options.set.items()
    }
    settings |= {
        "output_dir": options.output_dir,
        **_build_consumer_settings(query, options),
    }
    result_df = _call_with_settings(query, build_session(), options.data, **settings)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=False)


def _serve(options: argparse.Namespace) -> None:
    spark = build_session()
    source = _build_source(spark, options)
    service = SERVICES[options.service]
    needs_provinces = options.provinces or "provinces" in _get_parameter_defaults(
        service
    )
    if not options.brokers and options.rate_cap is None:
        # The default rate cap is for Kafka only. Keep an explicit cap so file sources reject it.
        options.rate_cap = 0
    job = _call_with_settings(
        service,
        spark,
        options.folder,
        **_build_consumer_settings(service, options),
        provinces=(
            _load_provinces(spark, options.provinces) if needs_provinces else None
        ),
        deployment=options.deployment,
        key_prefix=options.key_prefix,
        counter_store=KeyValueStore.from_url(options.redis) if options.redis else None,
        offset_database=_build_offset_table(spark, options),
        opening_counters=_load_counters(spark, options.import_counters),
    )
    if options.once:
        job.run(source)
    else:
        serve_until_signalled(job, source)


def _reset(options: argparse.Namespace) -> None:
    spark = build_session()
    monitor = LiveMonitor(
        spark,
        options.folder,
        configured_provinces(spark),
        Subscription(group=options.group),
        offset_database=_build_offset_table(spark, options),
    )
    monitor.reset_offsets(read_log(spark, options.data), options.to)


def _maintain(options: argparse.Namespace) -> None:
    table = _build_jdbc_table(
        build_session(), options.url, options.table, options.user, WORD_COLUMNS
    )
    maintain_words(table)
    table.read().show(truncate=False)


def _unused(options: argparse.Namespace) -> None:
    spark = build_session()
    for name in Location(spark, options.folder).subfolders():
        table = Table(spark, f"{options.folder}/{name}", StructType())
        if table.version():
            for folder in table.unused_folders():
                print(folder)


def _call_with_settings[T](
    function: Callable[..., T], *arguments: object, **settings: object
) -> T:
    """Call ``function`` with the non-None settings, exiting if any of them is unsupported."""
    kwargs = {name: value for name, value in settings.items() if value is not None}
    if unsupported := kwargs.keys() - _get_parameter_defaults(function).keys():
        raise SystemExit(
            f"{function.__name__} has no use for: {', '.join(sorted(unsupported))}"
        )
    return function(*arguments, **kwargs)


def _get_parameter_defaults(function: Callable) -> dict[str, object]:
    return {
        name: param.default
        for name, param in inspect.signature(function).parameters.items()
    }


def _build_consumer_settings(
    job: Callable, options: argparse.Namespace
) -> dict[str, object]:
    """Return the consumer overrides, merged into the job's ``subscription`` if it accepts one."""
    field_names = (field.name for field in dataclasses.fields(Subscription))
    overrides = {
        name: value
        for name in field_names
        if (value := getattr(options, name)) is not None
    }
    default = _get_parameter_defaults(job).get("subscription")
    if default is None:
        return overrides
    if overrides.get("rate_cap") == 0:
        overrides["rate_cap"] = None
    return {"subscription": dataclasses.replace(default, **overrides)}


def _parse_setting_value(default: object, text: str) -> object:
    """Parse ``text`` as the type of ``default``. Naive datetimes are treated as UTC."""
    match default:
        case datetime():
            return _time(text)
        case date():
            return date.fromisoformat(text)
        case int() | float():
            return type(default)(text)
        case _:
            return text


def _time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", maxsplit=1)
    return name.strip(), value


def _pairs(text: str) -> dict[str, str]:
    return dict(map(_pair, text.split(",")))


def _build_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    if options.brokers:
        partition_counts = {
            topic: int(count) for topic, count in (options.partitions or {}).items()
        }
        return KafkaSource(
            options.brokers, partition_counts, dict(options.kafka_option or ())
        )
    if options.inbox:
        return FileSource(options.inbox, files_per_batch=options.files_per_batch)
    archive_source = LogArchive(spark, options.archive).source
    return dataclasses.replace(archive_source, files_per_batch=options.files_per_batch)


def _build_offset_table(
    spark: SparkSession, options: argparse.Namespace
) -> JdbcTable | None:
    jdbc_args = (options.offsets_url, options.offsets_table, options.offsets_user)
    return (
        _build_jdbc_table(spark, *jdbc_args, OFFSET_COLUMNS)
        if options.offsets_url
        else None
    )


def _load_provinces(spark: SparkSession, path: str | None) -> DataFrame:
    return provinces_from_csv(spark, path) if path else configured_provinces(spark)


def _load_counters(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.schema(SCHEMAS["counter_store"]).parquet(path) if path else None


def _build_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    user: str | None,
    columns: Mapping[str, str],
) -> JdbcTable:
    credentials = {"user": user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {name: value for name, value in credentials.items() if value}
    return JdbcTable(spark, url, table, properties, columns)
