"""Turn landed shop and manufacturer pages into product catalogs and price listings."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import get_args

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, desc

from shelfspark.plans import dictionaries, flyers, listings, run_all, site_settings
from shelfspark.plans.layouts import GRID, LAYOUTS, MARKETPLACE, PROMOS
from shelfspark.queries import all_queries, jobs
from shelfspark.queries.inputs import read_grid_cards
from shelfspark.session import SMALL_BATCH_CONF, build_session, use_default_settings
from shelfspark.sources import landing, rule_files
from shelfspark.sources.csv_export import write_csv
from shelfspark.sources.product_table import JdbcTable, ParquetTable, ProductTable
from shelfspark.sources.tables import read_table
from shelfspark.storage import checkpoint
from shelfspark.streaming.arrivals import stream_responses
from shelfspark.streaming.fetch_health import monitor_fetch_health
from shelfspark.streaming.new_products import ingest_incremental

_LISTING_JOBS = {
    PROMOS.name: jobs.listings_from_promos,
    GRID.name: jobs.listings_from_grid,
    MARKETPLACE.name: jobs.listings_from_marketplace,
}

_PATH_ARGUMENT_HELP = {
    "input": "folder of the input tables",
    "output": "folder to write to",
    "landing": "the fetcher's folder of lines and files",
    "arrivals": "folder in which Parquet files of responses arrive",
    "checkpoint": "folder in which the stream keeps its progress",
    "archive": "folder of a flyer archive",
    "settings": "a JSON settings file",
    "before": "folder with a file SITE.json per site, as it was before the edits",
    "after": "folder with those files as they are after the edits",
    "rules": "folder of the versions of a rule table",
    "learned": "the folder learned_rules in the output of a run",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a SparkSession if ``spark`` is not provided."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfspark").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    args.action(spark or build_session(master=args.master, settings=settings), args)


def _process_new_crawls(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process each new crawl with its layout's job and write to its sink; resumes on restart."""
    rules_df = rule_files.load_saved_rules(spark, args.rules) if args.rules else None
    run = run_all.Run(spark, args.input, args.output, rules_df, args.adopt)
    log_df = run.process_new_crawls(args.layouts, args.crawls_per_batch)
    if args.export:
        print("exports are in", run.export_sources())
    aggregations = [
        count("*").alias("crawls"),
        F.sum("rows_written").alias("rows_written"),
    ]
    log_df.groupBy("layout", "sink").agg(*aggregations).orderBy("layout").show()


def _reprocess_crawls(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reprocess crawls with refetched pages and replace their rows in the sinks."""
    rules_df = rule_files.load_saved_rules(spark, args.rules) if args.rules else None
    run = run_all.Run(spark, args.input, args.output, rules_df, args.adopt)
    report_df = run.redo_refetched_crawls()
    if args.export:
        print("exports are in", run.export_sources())
    aggregations = (
        F.sum(name).alias(name) for name in ("refetched", "rows_before", "rows_after")
    )
    report_df.filter("redone").groupBy("sink").agg(
        count("*").alias("crawls"), *aggregations
    ).show()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query and show its first rows, or write the full result to OUTPUT/result."""
    query = all_queries()[args.name]
    has_sinks = "output_dir" in inspect.signature(query).parameters
    result_df = (
        query(spark, args.input, args.output) if has_sinks else query(spark, args.input)
    )
    if not args.output:
        result_df.show()
    elif args.csv:
        write_csv(result_df, f"{args.output}/result")
    else:
        result_df.write.parquet(f"{args.output}/result")


def _scan_landing(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new data from a landing directory into the table of latest responses."""
    landing.scan_responses(spark, args.landing, args.output, args.format)


def _run_settings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process each site's grid crawls using its saved settings file and show label changes."""
    files_df = read_table(spark, args.input, "rule_files")
    site_settings.run_from_settings(
        files_df, read_grid_cards(spark, args.input), args.output
    )
    cards_df = site_settings.compare_last_runs(spark, args.output).drop(
        *listings.LISTING_ORDER
    )
    old_cols = cards_df.columns[:3]
    new_cols = cards_df.columns[3:]
    changed_df = cards_df.filter(array(*old_cols) != array(*new_cols))
    changed_df.groupBy(*old_cols, *new_cols).count().orderBy(
        desc("count"), *old_cols, *new_cols
    ).show()


def _merge_settings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge edits from copies of the site settings files into the saved settings."""
    snapshots = (
        rule_files.read_settings_files(spark, path)
        for path in (args.before, args.after)
    )
    site_settings.merge_edits(*snapshots, args.output)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append one layout's listings in tracked categories to the product table."""
    products_df = listings.build_product_rows(
        _LISTING_JOBS[args.layout](spark, args.input)
    )
    with use_default_settings(spark, SMALL_BATCH_CONF):
        _load_product_table(args).append(
            products_df, listings.LISTING_ORDER, args.batch
        )


def _import_rules(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the rules from a settings file as the next version of a rule table."""
    contents_df = rule_files.read_settings_files(spark, args.settings)
    files_df = checkpoint(rule_files.parse_rule_files(contents_df))
    if files_df.count() != 1:
        raise SystemExit(f"{args.settings} is not one non-empty file")
    if invalid := dictionaries.invalid_files(files_df).first():
        raise SystemExit(
            f"{args.settings} is not a valid settings file: {invalid.reason}"
        )
    print(
        "saved version",
        rule_files.save_rules(dictionaries.extract_file_rules(files_df), args.rules),
    )


def _import_learned_rules(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append brand rules learned in previous runs to a rule table and save a new version."""
    rules_df = rule_files.load_saved_rules(spark, args.rules)
    learned_df = spark.read.schema(run_all.LEARNED_SCHEMA).parquet(args.learned)
    crawls_df = read_table(spark, args.input, "crawls")
    updated_df = dictionaries.append_adopted_rules(
        rules_df,
        dictionaries.select_adoptable_crawl_rules(rules_df, learned_df, crawls_df),
    )
    print("saved version", rule_files.save_rules(updated_df, args.rules))


def _export_rules(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the latest version of a rule table as an editable JSON settings file."""
    rules_df = rule_files.load_saved_rules(spark, args.rules)
    print("written to", rule_files.export_rules(rules_df, args.output))


def _extract_flyers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the flyers from an archive as PDF files."""
    print(flyers.unpack_flyers(spark, args.archive, args.output), "files written")


def _stream_fetch_metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update hourly fetch metrics per site as responses arrive."""
    responses_df = stream_responses(spark, args.arrivals, args.files_per_batch)
    monitor_fetch_health(responses_df, args.output, args.every).awaitTermination()


def _ingest_products(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append marketplace products not yet in the product table as their pages arrive."""
    responses_df = stream_responses(spark, args.arrivals, args.files_per_batch)
    table = _load_product_table(args)
    ingest_incremental(
        responses_df, args.input, table, args.checkpoint, args.every
    ).awaitTermination()


def _load_product_table(args: argparse.Namespace) -> ProductTable:
    if args.table:
        return ParquetTable(args.table)
    return JdbcTable(**json.loads(args.database.read_text(encoding="utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfspark", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARGUMENT_HELP[path_arg]
            )
        return subparser

    run_parser = add_command("run", _process_new_crawls, "input", "output")
    run_parser.add_argument(
        "--layouts", nargs="+", choices=[layout.name for layout in LAYOUTS]
    )
    run_parser.add_argument(
        "--crawls-per-batch", type=int, default=run_all.CRAWLS_PER_BATCH
    )
    for crawl_parser in (
        run_parser,
        add_command("redo", _reprocess_crawls, "input", "output"),
    ):
        crawl_parser.add_argument(
            "--rules", help="use the latest version here, not keyword_rules"
        )
        crawl_parser.add_argument(
            "--adopt", action="store_true", help="add what earlier runs learned"
        )
        crawl_parser.add_argument(
            "--export", action="store_true", help="keep one sorted CSV per source"
        )

    query_parser = add_command("query", _run_query, "input")
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument("--output", help=_PATH_ARGUMENT_HELP["output"])
    query_parser.add_argument(
        "--csv", action="store_true", help="write CSV instead of Parquet"
    )

    scan_parser = add_command("scan", _scan_landing, "landing", "output")
    scan_parser.add_argument(
        "--format", choices=get_args(landing.LineFormat), default="json"
    )
    add_command("run-settings", _run_settings, "input", "output")
    add_command("merge-settings", _merge_settings, "before", "after", "output")
    add_command("import-rules", _import_rules, "settings", "rules")
    add_command("adopt-rules", _import_learned_rules, "input", "learned", "rules")
    add_command("export-rules", _export_rules, "rules", "output")
    add_command("unpack-flyers", _extract_flyers, "archive", "output")

    load_parser = add_command("load", _load, "input")
    load_parser.add_argument(
        "--layout", choices=list(_LISTING_JOBS), default=PROMOS.name
    )
    load_parser.add_argument(
        "--batch", type=int, help="a number under which the load is stored only once"
    )
    watch_parser = add_command("watch", _stream_fetch_metrics, "arrivals", "output")
    ingest_parser = add_command(
        "ingest", _ingest_products, "arrivals", "input", "checkpoint"
    )

    for product_parser in (load_parser, ingest_parser):
        target_group = product_parser.add_mutually_exclusive_group(required=True)
        target_group.add_argument("--table", help="folder of a Parquet product table")
        target_group.add_argument(
            "--database", type=Path, help="JSON file with url, table and options"
        )
    for stream_parser in (watch_parser, ingest_parser):
        stream_parser.add_argument(
            "--every", help="such as '5 minutes'; by default stop when caught up"
        )
        stream_parser.add_argument("--files-per-batch", type=int)
    return parser
