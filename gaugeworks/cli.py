"""Command-line interface: `python -m gaugeworks <command>`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.operators.cleaning import parse_valid_readings
from gaugeworks.operators.maintenance import append_new_readings
from gaugeworks.plans import catalog, inputs, upkeep
from gaugeworks.programs.batch_reports import (
    print_reports,
    run_batch_reports,
    make_csv_report_sink,
)
from gaugeworks.programs.consumer import consume_to_console, consume_to_table
from gaugeworks.programs.producer import publish_export, resend_repaired
from gaugeworks.session import ROCKSDB_STATE_STORE_CONF, set_defaults
from gaugeworks.sources import tables
from gaugeworks.sources.csv_export import scan_csv
from gaugeworks.sources.topic import read_topic_stream
from gaugeworks.streaming import dew_point, rain, readings, silences
from gaugeworks.streaming.hourly import WATERMARK_DELAY
from gaugeworks.streaming.sinks import TRIGGER_INTERVAL, append_to_table, read_result

# Streaming table name -> (function that starts the query, optional lookup table loader).
STREAMING_JOBS = {
    "raw-messages": (append_to_table, None),
    "clean-readings": (readings.start_clean_readings, None),
    "dead-letters": (readings.start_dead_letters, None),
    "latest-readings": (readings.start_latest_readings, None),
    "daily-stats": (readings.start_daily_sensor_stats, None),
    "outlier-alerts": (readings.start_outlier_alerts, inputs.bands),
    "heavy-rain-alerts": (rain.start_heavy_rain_alerts, None),
    "rain-events": (rain.start_rain_events, None),
    "station-silences": (silences.start_station_silences, None),
    "dew-point": (dew_point.start_dew_point, tables.sensor_specs),
}

# Batch table name -> job that creates or updates the table.
MAINTENANCE_JOBS = {
    "quarantine": upkeep.quarantine_rejected_rows,
    "controlled-archive": upkeep.quality_controlled_archive,
    "hourly-precipitation": upkeep.hourly_precipitation_backfill,
    "current-values": upkeep.merge_revisions,
    "daily-report": upkeep.refresh_daily_sensor_stats,
}


def _handle_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    sink = make_csv_report_sink(args.output) if args.output else print_reports
    run_batch_reports(spark, args.export, sink)


def _handle_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    publish_export(spark, args.export, args.topic)


def _handle_consume(spark: SparkSession, args: argparse.Namespace) -> None:
    options = (
        args.trigger,
        args.starting_offsets,
        args.delay,
        args.guard_clocks,
        args.max_per_batch,
    )
    if args.folder:
        consume_to_table(spark, args.topic, args.folder, *options)
    else:
        consume_to_console(spark, args.topic, *options)


def _handle_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    start_job, load_lookup = STREAMING_JOBS[args.name]
    if load_lookup and not args.data_dir:
        raise SystemExit(f"{args.name} needs --data-dir.")
    set_defaults(spark, ROCKSDB_STATE_STORE_CONF)
    lookups = [load_lookup(spark, args.data_dir)] if load_lookup else []
    messages_df = read_topic_stream(
        spark, args.topic, args.starting_offsets, args.max_per_batch
    )
    start_job(messages_df, *lookups, args.folder, args.trigger).query.awaitTermination()


def _handle_resend(spark: SparkSession, args: argparse.Namespace) -> None:
    dead_letters_df = read_result(spark, args.folder)
    replay_df = dead_letters_df.filter(
        F.to_date("received_at") == F.to_date(F.lit(args.day))
    )
    resend_repaired(replay_df, args.topic)


def _handle_load(spark: SparkSession, args: argparse.Namespace) -> None:
    append_new_readings(parse_valid_readings(scan_csv(spark, args.export)), args.folder)


def _handle_update(spark: SparkSession, args: argparse.Namespace) -> None:
    MAINTENANCE_JOBS[args.name](spark, args.data_dir, args.folder)


def _handle_run(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(catalog.get_jobs()[args.job](spark, args.data_dir), args.output)


def _handle_show(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(read_result(spark, args.folder), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--trigger", default=TRIGGER_INTERVAL, help="time between batches (%(default)s)"
    )
    parser.add_argument(
        "--once",
        dest="trigger",
        action="store_const",
        const=None,
        help="catch up, then stop",
    )
    parser.add_argument(
        "--starting-offsets",
        default="latest",
        help="where a new job starts in a broker topic",
    )
    parser.add_argument(
        "--max-per-batch", type=int, help="messages (broker) or files (folder)"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `handler` to the function that runs it."""
    parser = argparse.ArgumentParser(
        prog="gaugeworks", description="Weather-station analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    export_help = "CSV file, folder or pattern, or a .parquet table of CSV lines"
    topic_help = "kafka://host:port/name, or a folder"
    output_help = "write Parquet to this new folder instead of printing"

    def add_command(
        name: str, handler, summary: str, **options
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **options
        )
        subparser.set_defaults(handler=handler)
        return subparser

    reports = add_command(
        "reports", _handle_reports, "clean a CSV export and deliver the eight reports"
    )
    reports.add_argument("export", help=export_help)
    reports.add_argument(
        "--output", help="write CSV to this new folder instead of printing"
    )

    publish = add_command(
        "publish", _handle_publish, "publish a CSV export to a topic as JSON messages"
    )
    publish.add_argument("export", help=export_help)
    publish.add_argument("topic", help=topic_help)

    consume = add_command(
        "consume",
        _handle_consume,
        "keep the mean precipitation per hour and department",
    )
    consume.add_argument("topic", help=topic_help)
    consume.add_argument(
        "--folder", help="keep a table and resume from here instead of printing"
    )
    consume.add_argument(
        "--delay", default=WATERMARK_DELAY, help="wait for late readings (%(default)s)"
    )
    consume.add_argument(
        "--guard-clocks",
        action="store_true",
        help="let no reading from the future close an hour",
    )
    _add_stream_options(consume)

    stream = add_command("stream", _handle_stream, "keep one of the other live tables")
    stream.add_argument("name", choices=STREAMING_JOBS)
    stream.add_argument("topic", help=topic_help)
    stream.add_argument("folder", help="where the table and its checkpoint are kept")
    stream.add_argument("--data-dir", help="folder of the stored tables, for lookups")
    _add_stream_options(stream)

    resend = add_command(
        "resend", _handle_resend, "repair one day's dead letters and publish them again"
    )
    resend.add_argument("folder", help="folder of the dead-letters stream")
    resend.add_argument("day", help="day on which they arrived, as 2026-01-31")
    resend.add_argument("topic", help=topic_help)

    load = add_command(
        "load", _handle_load, "add the new readings of a CSV export to a clean table"
    )
    load.add_argument("export", help=export_help)
    load.add_argument("folder", help="where the table is kept, partitioned by day")

    update = add_command(
        "update", _handle_update, "create a stored table or bring it up to date"
    )
    update.add_argument("name", choices=MAINTENANCE_JOBS)
    update.add_argument("data_dir", help="folder of the stored tables")
    update.add_argument("folder", help="where the table is kept")

    show = add_command("show", _handle_show, "read a table that another command keeps")
    show.add_argument("folder", help="the folder that was given to that command")
    show.add_argument("--output", help=output_help)

    jobs = catalog.get_jobs()
    summaries = (
        f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    run = add_command(
        "run",
        _handle_run,
        "run a ready-made job on the stored tables",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run.add_argument("job", choices=jobs, metavar="job")
    run.add_argument("data_dir", help="folder of the stored tables")
    run.add_argument("--output", help=output_help)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in a SparkSession configured by `spark-submit` or Spark's defaults."""
    args = build_parser().parse_args(argv)
    args.handler(SparkSession.builder.appName("gaugeworks").getOrCreate(), args)
