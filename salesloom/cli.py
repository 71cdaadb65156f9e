"""Run salesloom's jobs and queries from the command line."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from salesloom.errors import SalesloomError
from salesloom.operators.cleaning import build_allow_list
from salesloom.plans.analysis import run_analysis
from salesloom.plans.end_to_end import run_landing_folder
from salesloom.plans.fact_reload import INPUT_LAYOUTS, read_fact_files, run_fact_reload
from salesloom.plans.fact_repair import run_fact_repair
from salesloom.plans.fact_store import FactStore
from salesloom.plans.folder_etl import run_folder_etl
from salesloom.plans.handover import audit_facts, source_columns
from salesloom.plans.sheet_etl import run_sheet_etl
from salesloom.plans.warehouse import VIEW_SORT_KEYS, Warehouse
from salesloom.queries.catalog import discover_queries
from salesloom.schema import FACT_COLUMNS
from salesloom.session import build_session
from salesloom.sources.csv_files import write_csv
from salesloom.sources.fact_lines import split_valid_and_rejected
from salesloom.sources.landing import stream_landing_folder, find_skipped_files
from salesloom.sources.storage import materialize, require_input, temporary_scratch
from salesloom.sources.tables import FILES_PER_BATCH
from salesloom.streaming.sheet_ingest import SheetIngest

Command = Callable[[SparkSession, argparse.Namespace], None]


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build all reports and models from a landing folder of sheets and workbooks."""
    options = {"guess_dates": args.guess_dates, "require_scope": True}
    run_landing_folder(
        spark, args.input, _read_allow_list(spark, args), args.output, **options
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a sheet or workbook, or a folder of them, to an audited fact CSV."""
    run_folder_etl(spark, args.input, args.output, guess_dates=args.guess_dates)


def _reshape(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reshape a Parquet table of wide sheet rows into an audited fact CSV."""
    run_sheet_etl(spark, args.input, args.output)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print health checks, null rates, labels, age bands and rejection counts for fact files."""
    validated_lines = read_fact_files(spark, args.input, args.layout).drop("outcomes")
    facts, rejected = split_valid_and_rejected(
        materialize(validated_lines, "judged-lines")
    )
    _, report = audit_facts(facts, source_columns(facts))
    report.show(args.rows, truncate=40)
    rejected.groupBy("reason").count().show()


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the warehouse from fact files, and export the reports and models."""
    settings = args.warehouse, args.output, args.layout, args.database
    summary = run_analysis(
        spark, args.input, _read_allow_list(spark, args), *settings, require_scope=True
    )
    summary.show(truncate=False, vertical=True)


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load fact files into a typed table, audit numeric values and quarantine rejected lines."""
    run_fact_reload(spark, args.input, args.output, args.layout)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair a Parquet table of staged facts and publish the warehouse's clean table."""
    require_input(spark, args.input)
    staged = spark.read.parquet(args.input)
    facts = staged.select(*source_columns(staged), *FACT_COLUMNS)
    run_fact_repair(Warehouse(spark, args.output), facts, _read_allow_list(spark, args))


def _revise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet table of dealers' revisions into a stored fact table."""
    require_input(spark, args.input)
    store = FactStore(spark, args.output)
    if args.facts and store.table.is_empty():
        require_input(spark, args.facts)
        store.load(spark.read.parquet(args.facts))
    store.merge(spark.read.parquet(args.input))


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the CSV sheets that arrive in a landing folder into a fact table."""
    files = stream_landing_folder(spark, args.input, args.files_per_batch)
    job = SheetIngest(spark, args.output, guess_dates=args.guess_dates)
    job.refuse(find_skipped_files(spark, args.input))
    job.start(files, args.interval).awaitTermination()


def _view(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print or export a warehouse view."""
    _write_or_show(Warehouse(spark, args.warehouse).view(args.name), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query over a data folder."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def _read_allow_list(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.allow_list is None:
        return build_allow_list(spark)
    require_input(spark, args.allow_list)
    if args.allow_list.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(args.allow_list)
    return spark.read.text(args.allow_list).filter("value != ''").toDF("sub_category")


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        write_csv(df, args.output, single_file=args.single_file)
    else:
        df.show(args.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, **options) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(command)
        sub = subparsers.add_parser(
            name, help=help_text, description=help_text, **options
        )
        sub.set_defaults(command=command)
        return sub

    def add_job(name: str, command: Command) -> argparse.ArgumentParser:
        sub = add_command(name, command)
        sub.add_argument("--input", required=True, help="file or folder to read")
        sub.add_argument("--output", required=True, help="folder to write")
        return sub

    run = add_job("run", _run_pipeline)
    load = add_job("load", _load)
    add_job("reshape", _reshape)
    analyse = add_job("analyse", _analyse)
    watch = add_job("watch", _watch)
    reload = add_job("reload", _reload)
    repair = add_job("repair", _repair)
    revise = add_job("revise", _revise)
    audit = add_command("audit", _audit)
    view = add_command("view", _view)
    queries = discover_queries()
    query = add_command(
        "query",
        _query,
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name}: {inspect.getdoc(queries[name])}" for name in sorted(queries)
        ),
    )

    for sub in (run, load, watch):
        sub.add_argument(
            "--guess-dates", action="store_true", help="date headers of any locale"
        )
    for sub in (analyse, audit, reload):
        sub.add_argument("--layout", choices=INPUT_LAYOUTS, default=INPUT_LAYOUTS[0])
    analyse.add_argument(
        "--database", help="also enter tables and reports in this database"
    )
    revise.add_argument(
        "--facts", help="Parquet facts to start from, if the table is new"
    )
    watch.add_argument(
        "--interval", help="such as '1 minute'; default: stop when caught up"
    )
    watch.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    audit.add_argument("--input", required=True, help="the fact files")
    view.add_argument("name", choices=VIEW_SORT_KEYS)
    query.add_argument("name", choices=queries, metavar="NAME")
    query.add_argument("--data", required=True, help="folder of NAME.parquet tables")
    for sub in (analyse, view):
        sub.add_argument(
            "--warehouse", required=True, help="folder of the warehouse's tables"
        )
    for sub in (run, analyse, repair):
        sub.add_argument(
            "--allow-list",
            help="Parquet table, or text with one sub-category per line; default: a bicycle range",
        )
    for sub in (view, query):
        sub.add_argument(
            "--output", help="write all rows to this CSV folder instead of printing"
        )
        sub.add_argument(
            "--single-file", action="store_true", help="write them as one file"
        )
    for sub in (audit, view, query):
        sub.add_argument("--rows", type=int, default=60, help="how many rows to print")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 0 on success, 1 for invalid input or settings."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesloom").setLevel(logging.INFO)
    spark = build_session()
    try:
        with temporary_scratch(spark):
            args.command(spark, args)
    except SalesloomError as error:
        print(f"salesloom: {error}", file=sys.stderr)
        return 1
    return 0
