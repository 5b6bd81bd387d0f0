"""Command-line interface with one subcommand per job, each taking its input and output paths."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from logstrata.jobs import STREAM_JOBS, TABLE_JOBS
from logstrata.plans import layers
from logstrata.plans.amplifier import write_amplified
from logstrata.plans.compaction import SMALL_FILE_BYTES, compact
from logstrata.plans.erasure import erase_clients, erase_from_incremental_lake
from logstrata.plans.growing import IncrementalLake
from logstrata.plans.lake import OUTPUTS, Lake
from logstrata.plans.retention import enforce_on_incremental_lake, enforce_on_lake
from logstrata.plans.steps import StepFailed, step
from logstrata.schemas import ACCESS_LINES, LATE_REQUESTS
from logstrata.session import build_session
from logstrata.sources.layer_csv import with_published_names
from logstrata.sources.log_files import (
    to_access_lines,
    read_lines,
    read_numbered_lines,
    stream_lines,
)
from logstrata.sources.tables import BYTES_PER_BATCH, stream_table
from logstrata.sources.versioned import VersionedTable, stored_partition
from logstrata.website import Website

log = logging.getLogger(__name__)

_OUTPUTS = {output.name: output for output in OUTPUTS}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. A failed step is logged by name and returns 1."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _print_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("logstrata").setLevel(logging.INFO)
    try:
        with step(f"command {options.command}"):
            options.action(build_session(), options)
    except StepFailed:
        return 1
    return 0


def _create_lake(spark: SparkSession, options: Namespace) -> Lake:
    return Lake(spark, options.lake, options.database, options.compression)


def _job_kwargs(job: Callable, options: Namespace) -> dict:
    """Return the supplied CLI options that match the job's optional parameters."""
    param_names = (
        p.name
        for p in inspect.signature(job).parameters.values()
        if p.default != p.empty
    )
    return {
        name: value for name in param_names if (value := getattr(options, name, None))
    }


def _layers(spark: SparkSession, options: Namespace) -> None:
    """Build all three layers and both hourly reports from log files."""
    layers.run_layers(_create_lake(spark, options), options.logs, resume=options.resume)


def _raw(spark: SparkSession, options: Namespace) -> None:
    """Build the raw layer from log files."""
    layers.load_raw(_create_lake(spark, options), options.logs)


def _cleansed(spark: SparkSession, options: Namespace) -> None:
    """Build the cleansed layer from the raw layer."""
    layers.load_cleansed(
        _create_lake(spark, options), options.csv, line_breaks=options.line_breaks
    )


def _curated(spark: SparkSession, options: Namespace) -> None:
    """Build the curated details and both hourly reports from the cleansed layer."""
    layers.load_curated(
        _create_lake(spark, options), options.csv, line_breaks=options.line_breaks
    )


def _show(spark: SparkSession, options: Namespace) -> None:
    """Print the schema, first rows and row count of a layer or hourly report."""
    lake = _create_lake(spark, options)
    output = _OUTPUTS[options.output]
    df = with_published_names(lake.stored(output))
    df.printSchema()
    df.show(options.rows)
    print(f"{lake.count(output)} rows")


def _amplify(spark: SparkSession, options: Namespace) -> None:
    """Generate a large synthetic log from a template to load-test the layers."""
    template_df = read_numbered_lines(spark, options.template)
    write_amplified(template_df, options.logs, options.thousands, options.seed)


def _drops(spark: SparkSession, options: Namespace) -> None:
    """Ingest new log files from a directory into an incremental lake and update its reports."""
    IncrementalLake(spark, options.folder, options.database).load_drops(options.logs)


def _late(spark: SparkSession, options: Namespace) -> None:
    """Merge batches of late or corrected requests into an incremental lake and its reports."""
    late_df = spark.read.schema(LATE_REQUESTS).parquet(options.batches)
    IncrementalLake(spark, options.folder, options.database).merge_late(late_df)


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Delete requests by client IP from a full-load or incremental lake and update its reports."""
    erasure_requests_df = read_lines(spark, options.addresses).toDF("client_ip")
    incremental_lake = IncrementalLake(spark, options.lake, options.database)
    if incremental_lake.inputs:
        _print_stale_paths(
            erase_from_incremental_lake(incremental_lake, erasure_requests_df)
        )
    else:
        erase_clients(_create_lake(spark, options), erasure_requests_df)


def _retain(spark: SparkSession, options: Namespace) -> None:
    """Mask a lake's requests after one week, delete them after three, and update its reports."""
    incremental_lake = IncrementalLake(spark, options.lake, options.database)
    if incremental_lake.inputs:
        _print_stale_paths(enforce_on_incremental_lake(incremental_lake, options.today))
    else:
        enforce_on_lake(_create_lake(spark, options), options.today)


def _print_stale_paths(paths: Sequence[str]) -> None:
    if paths:
        log.warning(
            "%d replaced paths may still hold personal data; delete them", len(paths)
        )
        print(*paths, sep="\n")


def _tables(spark: SparkSession, options: Namespace) -> None:
    """Export log files and their layers as input tables for the run command."""
    layers.export_report_inputs(
        _create_lake(spark, options), options.logs, options.tables
    )


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a report, model or maintenance job on a directory of tables and save the result."""
    job = TABLE_JOBS[options.job]
    result_df = job(spark, options.tables, **_job_kwargs(job, options))
    result_df.write.save(
        f"{options.out_dir}/{options.job}", options.format, "overwrite", header=True
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on files as they arrive in a directory."""
    job_class = STREAM_JOBS[options.job]
    if not options.text:
        stream_df = stream_table(
            spark, options.inbox, job_class.input_schema, options.batch_bytes
        )
    elif job_class.input_schema == ACCESS_LINES:
        stream_df = to_access_lines(
            stream_lines(spark, options.inbox, options.batch_bytes)
        )
    else:
        raise ValueError(f"{options.job} reads cleansed rows, not log lines")
    job = job_class(spark, options.folder, **_job_kwargs(job_class, options))
    job.start(stream_df, options.every).awaitTermination()


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files of an incremental table and print the paths it no longer uses."""
    table = VersionedTable(spark, options.folder, stored_partition())
    if not table.exists:
        raise FileNotFoundError(f"{options.folder} holds no table")
    print(*compact(table, options.small_bytes), sep="\n")


def _docstring_summary(obj: Callable) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _print_jobs() -> None:
    for command, jobs in (("run", TABLE_JOBS), ("stream", STREAM_JOBS)):
        for name, job in jobs.items():
            print(f"{command} {name}".ljust(30), _docstring_summary(job))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "logstrata", description="Process and analyse access logs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = _docstring_summary(action)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    logs, lake, csv = (ArgumentParser(add_help=False) for _ in range(3))
    logs.add_argument(
        "logs", help="a log file or a folder of them, plain or compressed"
    )
    lake.add_argument("lake", help="the folder of the layers and hourly reports")
    lake.add_argument("--database", help="the catalog database of their tables")
    lake.add_argument(
        "--compression",
        default="auto",
        help="of the CSV files: none, gzip, or auto by their size",
    )
    csv.add_argument(
        "--csv", help="read the layer before from this CSV folder, not from the lake"
    )
    csv.add_argument(
        "--no-line-breaks",
        dest="line_breaks",
        action="store_false",
        help="no text in that CSV holds a line break, so its files can be split",
    )

    layers_cmd = add_command("layers", _layers, logs, lake)
    layers_cmd.add_argument(
        "--resume", action="store_true", help="keep what a stopped run finished"
    )
    add_command("raw", _raw, logs, lake)
    add_command("cleansed", _cleansed, lake, csv)
    add_command("curated", _curated, lake, csv)

    show_cmd = add_command("show", _show, lake)
    show_cmd.add_argument("output", choices=_OUTPUTS)
    show_cmd.add_argument("--rows", type=int, default=20)

    amplify_cmd = add_command("amplify", _amplify)
    amplify_cmd.add_argument("template", help="a short log file")
    amplify_cmd.add_argument("logs", help="the folder to add the lines to")
    amplify_cmd.add_argument(
        "--thousands", type=int, default=1, help="thousands of passes"
    )
    amplify_cmd.add_argument("--seed", type=int, default=0)

    drops_cmd = add_command("drops", _drops, logs)
    late_cmd = add_command("late", _late)
    late_cmd.add_argument(
        "batches", help="a Parquet file or folder with the columns of late_requests"
    )
    for incremental_cmd in (drops_cmd, late_cmd):
        incremental_cmd.add_argument("folder", help="the folder of the growing lake")
        incremental_cmd.add_argument(
            "--database", help="the catalog database of its tables"
        )

    erase_cmd = add_command("erase", _erase, lake)
    erase_cmd.add_argument(
        "addresses", help="a text file or folder with one address per line"
    )

    retain_cmd = add_command("retain", _retain, lake)
    retain_cmd.add_argument(
        "today", type=date.fromisoformat, help="the day to count ages from"
    )

    tables_cmd = add_command("tables", _tables, logs, lake)
    tables_cmd.add_argument("tables", help="the folder to write the tables into")

    run_cmd = add_command("run", _run)
    run_cmd.add_argument(
        "job", choices=TABLE_JOBS, metavar="job", help="a name from the list command"
    )
    run_cmd.add_argument(
        "tables", help="the folder of the input tables, each as NAME.parquet"
    )
    run_cmd.add_argument("out_dir", help="the folder to write below")
    run_cmd.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    run_cmd.add_argument(
        "--site", type=Website.from_file, help="a JSON file that describes the site"
    )
    run_cmd.add_argument(
        "--test-from", type=date.fromisoformat, help="hold out verdicts from this day"
    )

    stream_cmd = add_command("stream", _stream)
    stream_cmd.add_argument("job", choices=STREAM_JOBS)
    stream_cmd.add_argument("inbox", help="the folder in which files arrive")
    stream_cmd.add_argument(
        "folder", help="the folder of the job's checkpoint and outputs"
    )
    stream_cmd.add_argument(
        "--every", help="keep running at an interval, such as '1 minute'"
    )
    stream_cmd.add_argument("--batch-bytes", type=int, default=BYTES_PER_BATCH)
    stream_cmd.add_argument(
        "--text", action="store_true", help="the files are logs, not Parquet"
    )
    stream_cmd.add_argument(
        "--remember-for", help="forget request keys after, say, '30 days'"
    )

    compact_cmd = add_command("compact", _compact)
    compact_cmd.add_argument(
        "folder", help="the folder of a table whose job isn't running"
    )
    compact_cmd.add_argument("--small-bytes", type=int, default=SMALL_FILE_BYTES)

    subparsers.add_parser("list", help="Name and describe the jobs for run and stream.")
    return parser
