"""Load, follow and query a lakehouse for a question-and-answer site."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from askhouse.plans.bronze import list_obsolete_load_folders, run_bronze
from askhouse.plans.catalog import list_tables, preview, run_sql
from askhouse.plans.gold import run_gold
from askhouse.plans.profiles import PROFILES, Profile
from askhouse.plans.purge import posts_voted_deleted, purge_posts
from askhouse.plans.refresh import refresh
from askhouse.plans.report import row_counts_to_df
from askhouse.plans.silver import run_silver
from askhouse.reports import all_reports
from askhouse.session import build_session
from askhouse.sources import Source
from askhouse.sources.exports import Exports
from askhouse.sources.urls import PublishedFiles
from askhouse.storage.layer import AnyLayer, Lake, Layer
from askhouse.storage.managed import ManagedLayer
from askhouse.streaming.jobs import STREAM_JOBS, start_stream_job

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    def build_layer(name: str, path: str | None) -> AnyLayer:
        if catalog := getattr(args, "catalog", None):
            return ManagedLayer(spark, f"{catalog}.{name}", dict(args.table_property))
        return Layer(spark, name, path or f"{args.lake}/{name}")

    bronze_path = args.bronze or f"{args.lake}/bronze"
    return Lake(
        bronze_path, build_layer("silver", args.silver), build_layer("gold", args.gold)
    )


def _build_source(spark: SparkSession, args: Namespace) -> Source:
    if args.published:
        return PublishedFiles(spark, args.published)
    return Exports(spark, args.exports, args.since, args.before)


def _resolve_profile(args: Namespace) -> Profile:
    options = ("years", "silver_audit_column", "gold_audit_column", "count_inputs")
    overrides = {
        name: value for name in options if (value := getattr(args, name, None))
    }
    return replace(PROFILES[args.profile], **overrides)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load bronze, silver and gold in order."""
    source = _build_source(spark, args)
    lake = _build_lake(spark, args)
    counts = refresh(
        source, lake, _resolve_profile(args), args.load_time, years=args.years
    )
    return row_counts_to_df(spark, counts)


def _bronze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land the source datasets, replacing their earlier loads."""
    counts = run_bronze(
        _build_source(spark, args),
        _build_lake(spark, args).bronze,
        _resolve_profile(args),
    )
    return row_counts_to_df(spark, counts)


def _silver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert bronze into the silver tables."""
    lake = _build_lake(spark, args)
    counts = run_silver(
        lake.bronze, lake.silver, _resolve_profile(args), args.load_time, args.years
    )
    return row_counts_to_df(spark, counts)


def _gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute the metrics from silver and store them."""
    lake = _build_lake(spark, args)
    profile = _resolve_profile(args)
    counts = run_gold(
        lake.silver, lake.gold, profile, args.load_time, replace=args.replace
    )
    return row_counts_to_df(spark, counts)


def _purge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove deleted posts and all records about them for good, and correct gold."""
    lake = _build_lake(spark, args)
    if args.ids:
        deleted_ids = spark.read.parquet(args.ids).select("id")
    else:
        deleted_ids = posts_voted_deleted(lake.silver.table("votes").read())
    return row_counts_to_df(
        spark, purge_posts(lake, deleted_ids, _resolve_profile(args), args.load_time)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Process the export files that arrive in a folder."""
    lake = _build_lake(spark, args)
    start_stream_job(
        args.job, args.arrivals, lake, args.checkpoint, args.every
    ).awaitTermination()


def _tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the stored silver and gold tables."""
    return list_tables(_build_lake(spark, args))


def _preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a stored table's columns and a few of its rows."""
    table = getattr(_build_lake(spark, args), args.layer).table(args.table)
    columns, sample_df = preview(table.read(), args.columns)
    print("\n".join(f"{name}: {dtype}" for name, dtype in columns))
    return sample_df


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL that names tables as silver.posts or gold.top_tags."""
    if args.catalog:
        spark.catalog.setCurrentCatalog(args.catalog)
    return run_sql(_build_lake(spark, args), args.text)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Fold the patches and small files of many small loads into a table, for quicker reads."""
    getattr(_build_lake(spark, args), args.layer).table(args.table).compact()


def _obsolete(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of past bronze loads, and those that recent table versions do not use."""
    lake = _build_lake(spark, args)
    folders = list_obsolete_load_folders(spark, lake.bronze)
    for table in lake.silver.tables() + lake.gold.tables():
        folders += table.obsolete_folders(args.keep_versions)
    for folder in folders:
        print(folder)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made report over a silver layer or an archive of exports."""
    return all_reports()[args.name](spark, args.location)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _build_parser() -> ArgumentParser:
    parent_parsers = (ArgumentParser(add_help=False) for _ in range(8))
    common, lake, catalog, table, source, profile, years, audit = parent_parsers
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "KEY=VALUE",
    }
    common.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    common.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    common.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )
    lake.add_argument(
        "--lake", required=True, help="the folder that holds the three layers"
    )
    for layer in ("bronze", "silver", "gold"):
        lake.add_argument(f"--{layer}", help=f"where {layer} is, if not under the lake")
    catalog.add_argument(
        "--catalog", help="keep silver and gold in this Spark catalog instead"
    )
    catalog.add_argument(
        "--table-property",
        help="a property of the catalog's new tables",
        **key_value_kwargs,
    )
    table.add_argument("layer", choices=["silver", "gold"])
    table.add_argument("table")
    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--exports", help="an archive with one raw_<table>.parquet per table"
    )
    source_group.add_argument(
        "--published", help="the base URL of <table>/<year>.parquet files"
    )
    source.add_argument(
        "--since", type=datetime.fromisoformat, help="skip earlier exports"
    )
    source.add_argument(
        "--before", type=datetime.fromisoformat, help="skip exports from then on"
    )
    profile.add_argument("--profile", choices=PROFILES, default="full")
    profile.add_argument(
        "--count-inputs", action="store_true", help="report gold's input rows"
    )
    years.add_argument("--years", type=int, nargs="+", help="load these years only")
    audit.add_argument(
        "--load-time", type=datetime.fromisoformat, help="the stamp for new rows"
    )
    for layer in ("silver", "gold"):
        audit.add_argument(
            f"--{layer}-audit-column", help=f"the name of the stamp in {layer}"
        )

    parser = ArgumentParser(prog="askhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[*parents, common],
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("refresh", _refresh, source, lake, catalog, profile, years, audit)
    add_command("bronze", _bronze, source, lake, profile, years)
    add_command("silver", _silver, lake, catalog, profile, years, audit)
    gold = add_command("gold", _gold, lake, catalog, profile, audit)
    gold.add_argument(
        "--replace", action="store_true", help="drop keys that a metric now lacks"
    )
    purge = add_command("purge", _purge, lake, catalog, profile, audit)
    purge.add_argument(
        "--ids", help="Parquet with the posts' id; by default, those voted deleted"
    )
    stream = add_command("stream", _stream, lake)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--arrivals", required=True, help="holds one folder of files per table"
    )
    stream.add_argument(
        "--checkpoint", required=True, help="a lasting folder for this job alone"
    )
    stream.add_argument(
        "--every", help="keep running, at an interval such as '5 minutes'"
    )
    add_command("tables", _tables, lake, catalog)
    add_command("preview", _preview, lake, catalog, table).add_argument(
        "--columns", nargs="+"
    )
    add_command("compact", _compact, lake, table)
    add_command("sql", _sql, lake, catalog).add_argument("text")
    add_command("obsolete", _obsolete, lake).add_argument(
        "--keep-versions", type=int, default=2
    )
    report = add_command("report", _report)
    report.add_argument(
        "name", choices=all_reports(), metavar="NAME", help="one of %(choices)s"
    )
    report.add_argument("location")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "published", None) and (args.since or args.before):
        parser.error("--since and --before need --exports")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("askhouse").setLevel(logging.INFO)

    spark = build_session(dict(args.conf))
    result = args.run(spark, args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=60)
