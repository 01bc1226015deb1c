"""The command line: one sub-command per job, each with an input folder and an output folder."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from careatlas.operators import statistics
from careatlas.plans import (
    collect,
    consolidate,
    export,
    prepare,
    publish,
    rebuild,
    refresh,
    store,
    validate,
)
from careatlas.plans.reports import save_report
from careatlas.queries.catalog import QUERIES
from careatlas.regions import OCCITANIE, Region
from careatlas.registry import StoredRegistry
from careatlas.schemas import (
    ACTIVITIES,
    EQUIPMENT,
    FACILITY_UPDATE_SCHEMA,
    LANDED_FILE_SCHEMA,
    SOURCES,
    Source,
)
from careatlas.session import build_session
from careatlas.settings import Settings
from careatlas.sources.storage import save_table
from careatlas.sources.tables import read_input
from careatlas.streaming import care, deliveries, equipment, facilities
from careatlas.streaming.runtime import read_parquet_stream

log = logging.getLogger(__name__)

SUCCEEDED, FOUND_ERRORS, BAD_INPUT = 0, 1, 2

_MAX_DISPLAY_ROWS = 50
_STREAM_SCHEMAS = {
    "equipment": EQUIPMENT.schema,
    "care": ACTIVITIES.schema,
    "deliveries": LANDED_FILE_SCHEMA,
    "facilities": FACILITY_UPDATE_SCHEMA,
}
# How the text of a query argument is read, by the type that the query declares for it.
_ARGUMENT_PARSERS = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "bool": lambda text: bool(["false", "true"].index(text)),
}


def _show(rows: DataFrame) -> int:
    rows.show(_MAX_DISPLAY_ROWS, truncate=60)
    return SUCCEEDED


def _resolve_extract_paths(args: argparse.Namespace) -> dict[Source, str]:
    """Each extract's own path if one is given, else its usual name in the input folder."""
    return {
        source: getattr(args, source.name) or usual
        for source, usual in prepare.resolve_extract_paths(args.input).items()
    }


def _collect(spark: SparkSession, args: argparse.Namespace) -> int:
    """Settle and verify the expected deliveries; exit with 1 if any has no usable file."""
    manifest, landed = (
        read_input(spark, args.input, name)
        for name in ("source_manifest", "landed_files")
    )
    collection = collect.collect_sources(manifest, landed, args.output)
    _show(collection.report.groupBy("status").count().orderBy("status"))
    return FOUND_ERRORS if collection.nb_errors else SUCCEEDED


def _prepare(spark: SparkSession, args: argparse.Namespace) -> int:
    """Curate the four delimited extracts into three CSV exports and a quality report."""
    return _show(
        prepare.prepare_exports(
            spark, _resolve_extract_paths(args), args.output, Settings(args.region)
        )
    )


def _store(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish the CSV exports with the department table, and validate the result."""
    return _show(
        store.store_registry(
            spark, _resolve_extract_paths(args), args.output, Settings(args.region)
        )
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the whole build, from the four delimited extracts to a published and validated registry."""
    return _show(
        rebuild.rebuild_registry(
            spark, _resolve_extract_paths(args), args.output, Settings(args.region)
        )
    )


def _consolidate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish the registry from the latest record of each facility, so that its keys hold."""
    published = consolidate.consolidate_extracts(
        spark, _resolve_extract_paths(args), args.output, Settings(args.region)
    )
    return _show(publish.summarize_tables(published))


def _correct(spark: SparkSession, args: argparse.Namespace) -> int:
    """Apply department corrections to the published registry."""
    region = StoredRegistry.open(spark, args.output).region
    refresh.upsert_departments(spark.read.parquet(args.updates), args.output, region)
    return _show(
        statistics.department_overview(StoredRegistry.open(spark, args.output)).orderBy(
            "code_dept"
        )
    )


def _columns(spark: SparkSession, args: argparse.Namespace) -> int:
    """Report which columns the published tables have and lack, and what they hold."""
    inventory = save_report(
        publish.build_column_inventory(spark, args.output), args.output, "columns"
    )
    return _show(inventory.orderBy("present", "table_name", "column_name"))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Replace the published registry by one that includes later facility updates."""
    before = StoredRegistry.open(spark, args.output)
    curation = prepare.open_extracts(
        spark, _resolve_extract_paths(args), Settings(before.region), args.output
    )
    after = refresh.refresh_registry(
        curation, spark.read.parquet(args.updates), args.output
    )
    return _show(
        refresh.compare_publications(before, after).orderBy("table_name", "departement")
    )


def _regions(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish the curated tables of every region from the four delimited extracts."""
    publish.publish_all_regions(
        prepare.open_extracts(
            spark, _resolve_extract_paths(args), output_dir=args.output
        ),
        args.output,
    )
    return _show(publish.summarize_regions(spark, args.output).orderBy("reg_code"))


def _profiles(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export one JSON document per facility of the published registry."""
    export.export_profiles(StoredRegistry.open(spark, args.output), args.output)
    return SUCCEEDED


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check that the published tables exist, with their columns and sizes; exit with 1 if not."""
    verdicts = validate.check_table_expectations(spark, args.output, args.region)
    _show(verdicts)
    return SUCCEEDED if verdicts.filter("NOT passed").isEmpty() else FOUND_ERRORS


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Keep a table up to date from the Parquet files that arrive in the input folder."""
    rows = read_parquet_stream(
        spark, args.input, _STREAM_SCHEMAS[args.job], args.files_per_batch
    )
    if args.job == "equipment":
        registry = StoredRegistry.open(spark, args.output)
        query = equipment.start_equipment_curation(
            rows,
            registry,
            args.output,
            history=registry.equipment,
            interval=args.interval,
        )
    elif args.job == "care":
        registry = StoredRegistry.open(spark, args.output)
        query = care.start_care_statistics(
            rows,
            registry,
            args.output,
            history=registry.activities,
            interval=args.interval,
        )
    elif args.job == "deliveries":
        if args.manifest is None:
            raise ValueError("the deliveries job needs --manifest")
        manifest = spark.read.parquet(args.manifest)
        query = deliveries.start_delivery_audit(
            rows, manifest, args.output, args.interval
        )
    else:
        query = facilities.start_facility_upserts(
            rows, args.output, interval=args.interval
        )
    query.awaitTermination()
    return SUCCEEDED


def _parse_query_arguments(
    run: Callable[..., DataFrame], assignments: Sequence[str], output_dir: str
) -> dict:
    """Read ``name=value`` texts as the query's keyword arguments. An empty value is ``None``."""
    _, _, *optional = inspect.signature(run).parameters.values()
    types = {
        parameter.name: parameter.annotation.removesuffix(" | None")
        for parameter in optional
    }
    arguments = {"output_dir": output_dir} if "output_dir" in types else {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if types.get(name) not in _ARGUMENT_PARSERS:
            raise ValueError(
                f"{run.__name__} takes no argument {name!r} on the command line"
            )
        arguments[name] = _ARGUMENT_PARSERS[types[name]](text) if text else None
    return arguments


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a ready-made query on Parquet input tables, or on a published registry, and save its result."""
    run = QUERIES[args.name].run
    result = run(
        spark, args.input, **_parse_query_arguments(run, args.set, args.output)
    )
    return _show(save_table(result, f"{args.output}/results/{args.name}"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="careatlas", description="Build and query a facility registry."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("queries", help="List the ready-made queries.")

    def add(run: Callable[..., int], **positionals: dict) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        for name, options in positionals.items():
            command.add_argument(name, **options)
        command.add_argument(
            "output", help="the folder of the exports, reports and published tables"
        )
        command.set_defaults(run=run)
        return command

    def add_build(run: Callable[..., int]) -> argparse.ArgumentParser:
        command = add(
            run,
            input={"help": "the folder of the extracts that have no path of their own"},
        )
        for source in SOURCES:
            command.add_argument(
                f"--{source.name}",
                metavar="PATH",
                help=f"by default INPUT/{source.name}.csv",
            )
        return command

    add(_collect, input={"help": "the folder of the Parquet input tables"})
    for regional in [
        *map(add_build, (_rebuild, _consolidate, _prepare, _store)),
        add(_check),
    ]:
        regional.add_argument(
            "--region",
            type=Region.from_file,
            default=OCCITANIE,
            help="a JSON file with a name and departments",
        )
    add_build(_regions)
    add_build(_refresh).add_argument(
        "--updates", required=True, help="a Parquet table of facility updates"
    )
    add(_correct, updates={"help": "a Parquet table of department updates"})
    add(_columns)
    add(_profiles)

    stream = add(
        _stream,
        job={"choices": _STREAM_SCHEMAS},
        input={"help": "the folder that files arrive in"},
    )
    stream.add_argument("--manifest", help="the Parquet table of expected deliveries")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--interval",
        help="for example '1 minute'; without it, stop once all files are done",
    )

    query = add(
        _query,
        name={"choices": QUERIES, "metavar": "name", "help": "see 'queries'"},
        input={
            "help": "the folder of the Parquet input tables, or the output folder of a build"
        },
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a query argument",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(f"{name:34}{query.purpose}")
        return SUCCEEDED

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("careatlas").setLevel(logging.INFO)
    try:
        return args.run(build_session(f"careatlas {args.command}"), args)
    except (FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return BAD_INPUT
