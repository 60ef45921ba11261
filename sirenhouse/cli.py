"""Command-line interface for schedulers and operators. Failed commands exit with a non-zero code."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sirenhouse import catalog
from sirenhouse.models.symptoms import store_symptom_mapping
from sirenhouse.operators.frames import df_from_values
from sirenhouse.plans.archive import archive_raw_rows
from sirenhouse.plans.audit import complete_audit
from sirenhouse.plans.history import merge_months
from sirenhouse.plans.options import DEFAULT_OPTIONS, LoadOptions
from sirenhouse.plans.preview import preview_load
from sirenhouse.plans.runner import load_files, run_load
from sirenhouse.plans.silver_repairs import (
    backfill_gaps,
    purge_duplicates,
    replay_rejects,
)
from sirenhouse.plans.single_runs import (
    lay_out_by_run,
    look_up_runs,
    requested_runs,
    withdraw_runs,
)
from sirenhouse.plans.star_repairs import merge_case_variants, repair_fact_keys
from sirenhouse.plans.summary import summarise_runs
from sirenhouse.quality.integrity import constraint_violations
from sirenhouse.reports.export import current_export_path, export_star
from sirenhouse.session import build_session
from sirenhouse.sources.warehouse import Warehouse
from sirenhouse.streaming.streams import (
    BATCH_BYTES,
    warehouse_writer,
    read_landing_stream,
)

REPAIRS = {
    "backfill-gaps": backfill_gaps,
    "replay-rejects": replay_rejects,
    "purge-duplicates": purge_duplicates,
    "merge-case-variants": merge_case_variants,
    "fact-keys": repair_fact_keys,
    "audit": complete_audit,
    "layout": lay_out_by_run,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_queries()
        return
    if args.command == "load":
        try:
            args.options = _load_options(args)
        except ValueError as exc:
            parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sirenhouse").setLevel(logging.INFO)
    args.run(spark or build_session(), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="sirenhouse",
        description="Load, check and query an ambulance-run warehouse.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], help_text: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("warehouse", help="root folder of the warehouse")
        subparser.set_defaults(run=handler)
        return subparser

    load = add_command("load", _load, "load landed files, if any, then silver and gold")
    load.add_argument(
        "--landing", help="file or folder of delimited files to load first"
    )
    load.add_argument(
        "--load-id",
        help="with --landing: skip the files that were loaded under this id before",
    )
    load.add_argument("--run-id", help="without --landing: GUID to log the steps under")
    load.add_argument("--silver-only", action="store_true")
    load.add_argument("--gold-only", action="store_true")
    load.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the tables instead of adding to them",
    )
    load.add_argument(
        "--no-summary", action="store_true", help="do not keep the daily summary"
    )
    load.add_argument(
        "--batch-size",
        type=int,
        default=DEFAULT_OPTIONS.batch_size,
        help="rows per restart point",
    )
    load.add_argument(
        "--batches-per-commit", type=int, default=DEFAULT_OPTIONS.batches_per_commit
    )
    load.add_argument(
        "--keep-batch-repeats",
        action="store_true",
        help="keep copies that arrive in one batch",
    )
    load.add_argument(
        "--dry-run",
        action="store_true",
        help="only count what a load without switches would add",
    )

    watch = add_command("watch", _watch, "load files through all layers as they land")
    watch.add_argument("landing", help="folder to watch")
    watch.add_argument(
        "checkpoint", help="shared folder in which the stream remembers its files"
    )
    watch.add_argument(
        "--every",
        help="keep running and look this often, as in '5 minutes'; else stop when done",
    )
    watch.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="about how much input a batch takes",
    )

    inspect = add_command("inspect", _inspect, "show what runs have left in each layer")
    inspect.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; else its first rows are shown",
    )
    summarise = add_command(
        "summarise", _summarise, "rebuild the daily summary of runs"
    )
    withdraw = add_command("withdraw", _withdraw, "take runs out of silver and gold")
    for run_parser in (inspect, summarise, withdraw):
        run_group = run_parser.add_mutually_exclusive_group(required=True)
        run_group.add_argument("--runs", nargs="+", metavar="RUN_ID")
        run_group.add_argument(
            "--requested",
            action="store_true",
            help="the runs that run_requests names for this",
        )
    for gold_parser in (load, watch, withdraw):
        gold_parser.add_argument(
            "--ignore-case",
            action="store_true",
            help="match members without case or end spaces",
        )
        gold_parser.add_argument(
            "--conform-symptoms",
            action="store_true",
            help="publish by the map-symptoms mapping",
        )

    add_command(
        "archive",
        _archive,
        "move the raw rows that silver has processed to the monthly archive",
    )
    add_command(
        "map-symptoms",
        _map_symptoms,
        "learn and store the mapping of symptom texts to standard symptoms",
    )

    history = add_command(
        "history",
        _history,
        "merge finished months into the history of agency service levels",
    )
    history.add_argument(
        "--since", type=date.fromisoformat, help="a day of the first month to read"
    )

    add_command(
        "check",
        _check,
        "fail if a foreign key, unique key or required value is violated",
    )
    add_command(
        "superseded", _list_superseded, "list the folders that no table uses any more"
    )

    repair = add_command("repair", _repair, "repair stored tables in place")
    repair.add_argument("repair", choices=REPAIRS)

    export = add_command(
        "export", _export, "write the star as one wide table for BI tools"
    )
    export.add_argument("curated", help="folder that gets the table")

    query = add_command(
        "query", _query, "run a ready-made query; the warehouse stays as it is"
    )
    query.add_argument(
        "name", choices=catalog.QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; else its first rows are shown",
    )
    return parser


def _load_options(args: Namespace) -> LoadOptions:
    options = LoadOptions(
        silver_only=args.silver_only,
        gold_only=args.gold_only,
        full_refresh=args.full_refresh,
        with_summary=not args.no_summary,
        batch_size=args.batch_size,
        batches_per_commit=args.batches_per_commit,
        ignore_case=args.ignore_case,
        keep_batch_repeats=args.keep_batch_repeats,
        conform_symptoms=args.conform_symptoms,
    )
    if args.dry_run and (args.landing or options != DEFAULT_OPTIONS):
        raise ValueError("--dry-run takes no other switches")
    if args.landing and args.run_id:
        raise ValueError(
            "each landed file gets a run id of its own; use --load-id to name the load"
        )
    return options


def _list_queries() -> None:
    for group, queries in catalog.QUERY_GROUPS.items():
        print(f"{group}:")
        for name, query in queries.items():
            print(f"  {name:30}{query.__doc__.splitlines()[0]}")


def _load(spark: SparkSession, args: Namespace) -> None:
    if args.dry_run:
        preview_load(Warehouse.open(spark, args.warehouse)).show()
    elif args.landing:
        load_files(
            Warehouse(spark, args.warehouse), args.landing, args.options, args.load_id
        )
    else:
        run_load(Warehouse.open(spark, args.warehouse), args.options, args.run_id)


def _watch(spark: SparkSession, args: Namespace) -> None:
    lines_df = read_landing_stream(spark, args.landing, args.batch_bytes)
    writer = warehouse_writer(
        Warehouse(spark, args.warehouse),
        lines_df,
        args.checkpoint,
        _publish_options(args),
        args.landing,
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.option("checkpointLocation", args.checkpoint).trigger(
        **trigger
    ).start().awaitTermination()


def _publish_options(args: Namespace) -> LoadOptions:
    return LoadOptions(
        ignore_case=args.ignore_case, conform_symptoms=args.conform_symptoms
    )


def _resolve_runs(spark: SparkSession, args: Namespace) -> tuple[Warehouse, DataFrame]:
    warehouse = Warehouse.open(spark, args.warehouse)
    runs_df = (
        requested_runs(warehouse, args.command.upper())
        if args.requested
        else df_from_values(spark, "run_id", args.runs)
    )
    return warehouse, runs_df


def _inspect(spark: SparkSession, args: Namespace) -> None:
    _write_or_show(
        look_up_runs(*_resolve_runs(spark, args)).orderBy("run_id", "source_row_num"),
        args.output,
    )


def _summarise(spark: SparkSession, args: Namespace) -> None:
    summarise_runs(*_resolve_runs(spark, args))


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    withdraw_runs(*_resolve_runs(spark, args), _publish_options(args))


def _archive(spark: SparkSession, args: Namespace) -> None:
    archive_raw_rows(Warehouse.open(spark, args.warehouse))


def _map_symptoms(spark: SparkSession, args: Namespace) -> None:
    store_symptom_mapping(Warehouse.open(spark, args.warehouse))


def _history(spark: SparkSession, args: Namespace) -> None:
    merge_months(Warehouse.open(spark, args.warehouse), args.since, before=date.today())


def _check(spark: SparkSession, args: Namespace) -> None:
    failed = [
        rule
        for rule in constraint_violations(spark, args.warehouse).collect()
        if rule.violations
    ]
    if failed:
        raise SystemExit(
            "\n".join(
                f"{rule.kind} {rule.rule_name}: {rule.violations} rows"
                for rule in sorted(failed)
            )
        )


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    for folder in Warehouse.open(spark, args.warehouse).superseded_folders():
        print(folder)


def _repair(spark: SparkSession, args: Namespace) -> None:
    REPAIRS[args.repair](Warehouse.open(spark, args.warehouse))


def _export(spark: SparkSession, args: Namespace) -> None:
    export_star(Warehouse.open(spark, args.warehouse), args.curated)
    print(current_export_path(spark, args.curated))


def _query(spark: SparkSession, args: Namespace) -> None:
    _write_or_show(catalog.QUERIES[args.name](spark, args.warehouse), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)
