"""Command-line interface with one subcommand per job, for manual and scheduled runs.

The exit code is 0 on success, 1 if the job failed or its data was rejected, and 2 for a usage
error, which is not retryable.
"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from ordermill import commands
from ordermill.errors import UsageError
from ordermill.quality.monitoring import ERROR_AFTER, WARN_AFTER
from ordermill.registry import QUERIES
from ordermill.session import get_session
from ordermill.storage.warehouse import target_name

logger = logging.getLogger(__name__)

type Command = Callable[[SparkSession, Namespace], bool]
type Arguments = Callable[[ArgumentParser], None]

# Limits the work a stream loses if it is stopped while catching up on a backlog.
BYTES_PER_BATCH = 2**40


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    try:
        options = _build_parser().parse_args(argv)
    except SystemExit as exc:
        return exc.code
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordermill").setLevel(options.log_level)
    try:
        return 0 if options.command(spark or get_session(), options) else 1
    except Exception as error:
        logger.error("%s", error, exc_info=logger.isEnabledFor(logging.DEBUG))
        return 2 if isinstance(error, UsageError) else 1


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def positive(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def hours(text: str) -> timedelta:
    """Parse a number of hours into a timedelta."""
    return timedelta(hours=float(text))


def _build_parser() -> ArgumentParser:
    command_args: dict[Command, list[Arguments]] = {
        commands.load: [_warehouse, _csv_extract],
        commands.build: [_warehouse, _build_options, _build],
        commands.check: [_warehouse],
        commands.catalog: [_warehouse, _output],
        commands.run: [_warehouse, _csv_extract, _build_options],
        commands.trusted: [_warehouse, _parquet_extract],
        commands.monitor: [_warehouse, _monitor],
        commands.merge: [_warehouse, _buckets, _feed, _merge],
        commands.history: [_warehouse, _buckets, _feed],
        commands.stream: [_warehouse, _buckets, _stream, _batch_size],
        commands.deliveries: [_warehouse, _buckets, _feed, _deliveries, _batch_size],
        commands.metrics: [_warehouse, _metrics, _output],
        commands.ask: [_warehouse, _question, _output],
        commands.query: [_queries],
        commands.compact: [_warehouse, _table],
        commands.unused: [_root],
    }
    parser = ArgumentParser(prog="ordermill", description=__doc__)
    parser.add_argument(
        "--log-level", choices=["DEBUG", "INFO", "WARNING"], default="INFO"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_groups in command_args.items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for add_arguments in arg_groups:
            add_arguments(subparser)
    return parser


def _root(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--root", required=True, help="the folder that holds all tables"
    )


def _warehouse(parser: ArgumentParser) -> None:
    _root(parser)
    parser.add_argument(
        "--target", type=target_name, default="dev", help="prefix of the schemas"
    )
    parser.set_defaults(buckets=None)


def _buckets(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--buckets",
        type=positive,
        help="for new keyed tables, about one per GB; by default the shuffle partitions",
    )


def _table(parser: ArgumentParser) -> None:
    parser.add_argument("layer", type=target_name, help="such as merged")
    parser.add_argument("table", type=target_name, help="such as orders")


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )


def _csv_extract(parser: ArgumentParser) -> None:
    parser.add_argument(
        "sources", nargs="+", help="URLs or paths of the extract's CSV files"
    )
    parser.add_argument(
        "--run-at", type=instant, help="names the run, so a retry is harmless"
    )
    parser.add_argument(
        "--single-line",
        action="store_true",
        help="no field holds a line break, so large files can be split among tasks",
    )


def _parquet_extract(parser: ArgumentParser) -> None:
    parser.add_argument("extract", help="the Parquet extract")


def _feed(parser: ArgumentParser) -> None:
    parser.add_argument("feed", help="the Parquet feed")


def _build_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail on a bad quantity or price"
    )
    parser.add_argument(
        "--cluster-by-date", action="store_true", help="lay the facts out by date"
    )


def _build(parser: ArgumentParser) -> None:
    parser.add_argument("--extract", help="a Parquet extract to load first")
    parser.add_argument(
        "--checked", action="store_true", help="hold back what follows an error"
    )


def _monitor(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--feed", help="a Parquet feed to watch too, storing its drift per run"
    )
    parser.add_argument("--warn-after", type=hours, default=WARN_AFTER, metavar="HOURS")
    parser.add_argument(
        "--error-after", type=hours, default=ERROR_AFTER, metavar="HOURS"
    )


def _merge(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--extract", help="the Parquet extract that the first merge starts from"
    )


def _stream(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=commands.STREAM_JOBS)
    parser.add_argument("folder", help="where the job's input files appear")
    parser.add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )


def _deliveries(parser: ArgumentParser) -> None:
    parser.add_argument("landing", help="the folder in which CSV files of orders land")
    parser.add_argument(
        "--extract", help="the Parquet extract that the first run starts from"
    )
    parser.add_argument(
        "--extract-at", type=instant, help="when that extract was taken"
    )


def _batch_size(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--bytes-per-batch", type=positive, default=BYTES_PER_BATCH, metavar="N"
    )


def _metrics(parser: ArgumentParser) -> None:
    parser.add_argument("metrics", nargs="*", help="all metrics if none is named")
    parser.add_argument("--by", action="append", default=[], metavar="DIMENSION")
    parser.add_argument(
        "--where",
        action="append",
        default=[],
        nargs=3,
        metavar=("NAME", "COMPARISON", "VALUE"),
    )
    ranking_group = parser.add_mutually_exclusive_group()
    for flag in ("--top", "--bottom"):
        ranking_group.add_argument(
            flag, type=positive, metavar="N", help="ranks the last --by"
        )


def _question(parser: ArgumentParser) -> None:
    parser.add_argument(
        "question", help="such as 'Which product sold the most units in 2025?'"
    )


def _queries(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("dataset", help="the folder that holds the input tables")
        _output(subparser)
