"""Command-line interface with one subcommand per job or stream and function parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import SparkSession

from forecourt.jobs import (
    cache,
    details,
    frontier,
    maintenance,
    migration,
    pricing,
    refresh,
    search,
    summaries,
    tables,
)
from forecourt.session import build_session
from forecourt.streaming import frontier as frontier_streams
from forecourt.streaming import ingest, monitoring
from forecourt.streaming.runner import Pace

JOBS = (
    refresh.refresh_all_tables,
    search.ingest_search_visits,
    search.ingest_search_sample,
    search.ingest_search_range,
    search.crawl_page_folder,
    details.parse_details,
    details.ingest_details,
    details.ingest_page_folder,
    details.crawl_ad_frontier,
    cache.update_page_cache,
    cache.fetch_url_lists,
    cache.compact_page_folder,
    frontier.frontier_cycle,
    frontier.register_urls,
    frontier.mark_urls_fetched,
    frontier.discover_detail_urls,
    summaries.update_coverage,
    summaries.publish_url_filter,
    tables.import_tables,
    migration.import_flat_tables,
    migration.restore_listing_urls,
    maintenance.compact_tables,
    tables.export_flat_tables,
    tables.clean_listings,
    tables.clean_search_listings,
    tables.unify_listings,
    pricing.train_price_model,
    pricing.tune_price_model,
    pricing.price_listings,
    pricing.estimate_unpriced_listings,
    pricing.estimate_search_only_listings,
)
STREAMS = (
    ingest.stream_search_ingest,
    ingest.stream_detail_upsert,
    ingest.stream_cache_updates,
    frontier_streams.stream_frontier,
    frontier_streams.stream_discovery_latency,
    monitoring.stream_fetch_health,
    monitoring.stream_price_drops,
    monitoring.stream_price_estimates,
)

TOPICS = (
    "extraction",
    "crawling",
    "loading",
    "quality",
    "history",
    "market",
    "valuation",
)

# Parameter name -> (type converter, help text).
_OPTIONS: dict[str, tuple[Callable, str]] = {
    "input_dir": (str, "data folder with the input tables, each named <table>.parquet"),
    "inbox_dir": (str, "folder in whose <table>.parquet subfolders new files arrive"),
    "store_dir": (str, "root folder of the store"),
    "start_from": (
        str,
        "data folder that supplies the tables which the store does not have yet",
    ),
    "page_dir": (str, "folder of .html files"),
    "list_dir": (str, "folder of .txt files with one URL per line, or one such file"),
    "seed_file": (str, "file with one URL per line"),
    "discovered": (str, "label that new URLs get in the frontier"),
    "export_dir": (str, "folder in which to create the export"),
    "dump_dir": (str, "folder with the flat tables as Parquet, such as an export"),
    "scraped_at": (datetime.fromisoformat, "parse time in ISO-8601 (default: now)"),
    "run_name": (
        str,
        "name of this run; give it again to skip the tables that it finished",
    ),
    "draw": (int, "number that fixes the sample"),
    "first_page": (int, "first page of searches that name none"),
    "last_page": (int, "last page of searches that name none"),
    "batch_size": (int, "number of URLs to hand out"),
}


def discover_queries() -> dict[str, Callable]:
    """Return the public functions of each topic's ``queries`` module, keyed by name."""
    modules = (import_module(f"forecourt.plans.{topic}.queries") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None
) -> None:
    result_df = discover_queries()[name](spark, data_dir)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt", description="Used-car ads from fetched pages to fair prices."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in (*JOBS, *STREAMS):
        doc = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=doc.splitlines()[0],
            description=doc,
        )
        subparser.set_defaults(function=function)
        for name, parameter in inspect.signature(function).parameters.items():
            if name == "pace":
                subparser.add_argument(
                    "--interval", help="such as '1 minute' (default: catch up and stop)"
                )
                subparser.add_argument(
                    "--max-files", type=int, help="most files per micro-batch"
                )
            elif name != "spark":
                converter, help_text = _OPTIONS[name]
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    type=converter,
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    help=help_text,
                )
    query_parser = subparsers.add_parser(
        "query", help="Answer a named query about a data folder or a store."
    )
    query_parser.set_defaults(function=run_query)
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="data folder or store to read"
    )
    query_parser.add_argument(
        "--output-dir",
        help="new folder for the result as Parquet (default: show its first rows)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Batch jobs print their summary metrics as a single line of JSON."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    spark = build_session()
    if function is run_query:
        run_query(spark, **options)
    elif function in STREAMS:
        trigger_config = Pace(options.pop("interval"), options.pop("max_files"))
        function(spark, pace=trigger_config, **options).awaitTermination()
    else:
        print(json.dumps(function(spark, **options).figures))
