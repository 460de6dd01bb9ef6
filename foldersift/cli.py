"""Command-line interface. Run with ``python -m foldersift COMMAND`` or through ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldersift import named
from foldersift.activity.entries import ALL_USERS
from foldersift.functions.files import SENSITIVE_WORDS
from foldersift.functions.paths import path_to_text
from foldersift.hierarchy.nodes import ROOT_PATTERN
from foldersift.ingest.fields import ALL_FIELDS
from foldersift.operators.simple_paths import DEFAULT_LIMITS, PathLimits
from foldersift.plans import (
    activities,
    audit,
    catalog_sql,
    crawling,
    database,
    folder_audit,
    hierarchy,
    listing,
    refresh,
)
from foldersift.plans.domain_listing import PLANNED_REQUESTS
from foldersift.plans.hierarchy_update import update_hierarchy
from foldersift.plans.subtrees import get_subtree_paths
from foldersift.schemas import ACTIVITY_LOG, CATALOG, FILES, PAGES, Table
from foldersift.session import build_session
from foldersift.sources.database import Database
from foldersift.sources.export import Export
from foldersift.sources.landing import FORMATS, Landing
from foldersift.sources.service import LiveService, SavedResponses
from foldersift.sources.snapshot import LookupKeys
from foldersift.sources.warehouse import Warehouse
from foldersift.streaming import activity, listings, sessions
from foldersift.streaming.runner import StreamOptions

Arguments = argparse.Namespace
Command = Callable[[Warehouse, Arguments], DataFrame | None]

STREAMS = {
    "ingest": (PAGES, listings.ingest_listings),
    "sensitive-alerts": (PAGES, listings.sensitive_alerts),
    "crawl-progress": (PAGES, listings.crawl_progress),
    "hourly": (ACTIVITY_LOG, activity.activity_hourly),
    "sessions": (ACTIVITY_LOG, sessions.actor_sessions),
    "download-alerts": (ACTIVITY_LOG, activity.share_then_download),
    "visibility": (ACTIVITY_LOG, activity.current_visibility),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("foldersift").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result = arguments.run(Warehouse(spark, arguments.catalog), arguments)
    if result is None:
        return
    if arguments.output:
        result.write.format(arguments.format).option("header", True).save(
            arguments.output
        )
    else:
        result.show(arguments.show, truncate=False)


def import_export(catalog: Warehouse, arguments: Arguments) -> None:
    """Initialize a catalog from the four stored tables of an export."""
    listing.reset_loaded_files(catalog)
    Export(catalog.spark, arguments.export).copy_to(catalog)


def crawl(catalog: Warehouse, arguments: Arguments) -> DataFrame:
    """Paginate through users' listings and write the pages to the landing directory."""
    spark = catalog.spark
    if arguments.restart:
        restart_requests = crawling.build_restart_requests(catalog, arguments.run_id)
        requests = crawling.get_unfinished_requests(catalog).union(restart_requests)
    elif arguments.planned:
        catalog.require(PLANNED_REQUESTS)
        requests = catalog.read(PLANNED_REQUESTS).withColumn(
            "run_id", F.lit(arguments.run_id)
        )
    else:
        tokens = dict(arguments.page_token)
        requests = crawling.build_requests(
            spark, arguments.run_id, arguments.users, tokens
        )
    if arguments.fetch:
        source = LiveService(resolve_name(arguments.fetch), arguments.connections)
    else:
        source = SavedResponses(Export(spark, arguments.saved).pages)
    return crawling.crawl_users(
        requests,
        source,
        _get_landing(catalog, arguments),
        catalog,
        arguments.fields,
        arguments.search,
    )


def list_files(catalog: Warehouse, arguments: Arguments) -> DataFrame | None:
    """Load new rows from landed pages into the catalog. A full load skips files already loaded."""
    landing = _get_landing(catalog, arguments)
    is_partial = arguments.users or arguments.search or arguments.page_token
    is_full = arguments.fields == ALL_FIELDS and not is_partial
    with (
        listing.unloaded(landing, catalog) if is_full else nullcontext(landing)
    ) as source:
        listing.list_files(
            source,
            catalog,
            users=arguments.users,
            fields=arguments.fields,
            search=arguments.search,
            page_tokens=dict(arguments.page_token),
            strict=arguments.strict,
        )
    if arguments.update_hierarchy:
        return update_hierarchy(
            catalog, arguments.root_pattern, _get_path_limits(arguments)
        )
    return None


def refresh_catalog(catalog: Warehouse, arguments: Arguments) -> DataFrame:
    """Apply the renames, revocations and moves from landed pages to the catalog."""
    counts = refresh.refresh_catalog(_get_landing(catalog, arguments).read(), catalog)
    if arguments.update_hierarchy:
        return update_hierarchy(
            catalog, arguments.root_pattern, _get_path_limits(arguments)
        )
    return counts


def build_hierarchy(catalog: Warehouse, arguments: Arguments) -> DataFrame | None:
    """Rebuild the paths and labels, or update them incrementally."""
    catalog.require(FILES)
    rebuild = partial(hierarchy.rebuild_hierarchy, indexed=arguments.index)
    build = update_hierarchy if arguments.update else rebuild
    changes = build(catalog, arguments.root_pattern, _get_path_limits(arguments))
    return changes if arguments.changes else None


def list_subtree(catalog: Warehouse, arguments: Arguments) -> DataFrame:
    """List every path at or below a folder, from an indexed hierarchy."""
    paths = get_subtree_paths(catalog.snapshot(), arguments.folder_id).orderBy(
        "range_start"
    )
    return paths.select(
        "file_id", path_to_text("ids").alias("id_path"), "label", "path_count"
    )


def run_audit(catalog: Warehouse, arguments: Arguments) -> None:
    """Load pages, rebuild the hierarchy and publish the reports, resuming an interrupted run."""
    audit.run_audit(
        _get_landing(catalog, arguments),
        catalog,
        arguments.name,
        arguments.root_pattern,
        arguments.keywords,
        _get_path_limits(arguments),
    )


def audit_folders(catalog: Warehouse, arguments: Arguments) -> DataFrame:
    """Publish the reports for the given folders only, from an indexed hierarchy."""
    folder_keys = LookupKeys.of(catalog.spark, arguments.folder_ids)
    return folder_audit.audit_folders(
        catalog.snapshot(), folder_keys, catalog, arguments.keywords
    )


def compact(catalog: Warehouse, _arguments: Arguments) -> None:
    """Compact the catalog into evenly sized files. Loads can run concurrently."""
    catalog.require(FILES)
    for table in CATALOG:
        catalog.compact(table)


def run_sql(catalog: Warehouse, arguments: Arguments) -> DataFrame:
    """Run Spark SQL over the catalog and its hierarchy."""
    catalog.require(FILES)
    snapshot = catalog.snapshot()
    return catalog_sql.run_sql(
        arguments.statement, snapshot, snapshot, dict(arguments.subtree)
    )


def run_query(catalog: Warehouse, arguments: Arguments) -> DataFrame:
    """Run a named query over a catalog or an export."""
    return named.run(arguments.name, catalog.spark, catalog.root, dict(arguments.set))


def load_database(catalog: Warehouse, arguments: Arguments) -> DataFrame:
    """Load landed pages into a relational database."""
    properties = (
        json.loads(arguments.properties.read_text()) if arguments.properties else {}
    )
    target = Database(catalog.spark, arguments.url, properties, arguments.connections)
    batch = database.prepare_shipment(_get_landing(catalog, arguments).read(), catalog)
    return batch.tally().join(database.ship(batch, target), "table_name")


def list_activities(catalog: Warehouse, arguments: Arguments) -> None:
    """Store landed audit entries by day."""
    landing = _get_landing(catalog, arguments, ACTIVITY_LOG)
    activities.list_activities(
        landing, catalog, arguments.users, arguments.start, arguments.end
    )


def run_stream(catalog: Warehouse, arguments: Arguments) -> None:
    """Run a streaming job over a landing directory, resuming from its last checkpoint."""
    table, job = STREAMS[arguments.name]
    stream = _get_landing(catalog, arguments, table).stream()
    job(
        stream, catalog, StreamOptions(arguments.interval, arguments.horizon)
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="foldersift", description="Audit a cloud file store."
    )
    add_command = partial(
        _add_command, parser.add_subparsers(required=True, metavar="COMMAND")
    )

    add = add_command("import", import_export).add_argument
    add("export", help="folder of the export")

    crawl_parser = add_command(
        "crawl", crawl, _add_landing_options, _listing, _add_output_options
    )
    crawl_parser.add_argument(
        "--run-id", type=int, required=True, help="higher for later runs"
    )
    crawl_parser.add_argument("--search", help="search in the service's own language")
    crawl_parser.add_argument(
        "--connections", type=int, default=LiveService.connections
    )
    add = crawl_parser.add_mutually_exclusive_group(required=True).add_argument
    add("--users", nargs="+", help="addresses to list")
    add(
        "--restart",
        action="store_true",
        help="take up the listings that were stopped or stuck",
    )
    add(
        "--planned",
        action="store_true",
        help="list the accounts that plan_domain_listing wrote",
    )
    add = crawl_parser.add_mutually_exclusive_group(required=True).add_argument
    add(
        "--fetch",
        metavar="MODULE:FUNCTION",
        help="fetch(user, token, fields, search) -> body",
    )
    add("--saved", metavar="EXPORT", help="answer from the pages of an export")

    add = add_command(
        "list",
        list_files,
        _add_landing_options,
        _listing,
        _add_update_options,
        _add_output_options,
    ).add_argument
    add("--users", nargs="+", help="addresses whose pages to load (default: all)")
    add("--search", help="Spark SQL condition on a record's columns")
    add(
        "--strict",
        action="store_true",
        help="fail on any bad page or record, before any write",
    )

    add_command(
        "refresh",
        refresh_catalog,
        _add_landing_options,
        _add_update_options,
        _add_output_options,
    )

    hierarchy_parser = add_command(
        "hierarchy", build_hierarchy, _add_hierarchy_options, _add_output_options
    )
    add = hierarchy_parser.add_argument
    add(
        "--changes",
        action="store_true",
        help="report the paths that differ from the last build",
    )
    add = hierarchy_parser.add_mutually_exclusive_group().add_argument
    add(
        "--index",
        action="store_true",
        help="add the subtree index, which is kept from then on",
    )
    add(
        "--update",
        action="store_true",
        help="redo only the paths below what has changed",
    )

    add = add_command("subtree", list_subtree, _add_output_options).add_argument
    add("folder_id")

    add = add_command(
        "audit",
        run_audit,
        _add_landing_options,
        _add_hierarchy_options,
        _add_keyword_options,
    ).add_argument
    add(
        "--name",
        required=True,
        help="name of the run; give it again to carry on after a stop",
    )

    add = add_command(
        "audit-folders", audit_folders, _add_keyword_options, _add_output_options
    ).add_argument
    add("folder_ids", nargs="+", metavar="FOLDER_ID")

    add_command("compact", compact)

    add = add_command("sql", run_sql, _add_output_options).add_argument
    add("statement")
    add(
        "--subtree",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="VIEW=FOLDER_ID",
        help="define a view of the paths at or below a folder",
    )

    add = add_command(
        "query", run_query, _add_output_options, epilog=named.describe_queries()
    ).add_argument
    add("name", choices=named.QUERIES, metavar="NAME", help="one of the queries below")
    add(
        "--set",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
    )

    add = add_command(
        "database", load_database, _add_landing_options, _add_output_options
    ).add_argument
    add("--url", required=True, help="JDBC URL")
    add(
        "--properties",
        type=Path,
        help="JSON file with the user, password and other settings",
    )
    add("--connections", type=int, default=4, help="tasks per table")

    add = add_command("activities", list_activities, _add_landing_options).add_argument
    add(
        "--users",
        nargs="+",
        default=[ALL_USERS],
        help="addresses, or all (the default)",
    )
    add("--start", help="first instant, such as 2024-03-04T00:00:00Z")
    add("--end", help="first instant that is left out")

    add = add_command("stream", run_stream, _add_landing_options).add_argument
    add("name", choices=STREAMS)
    add("--interval", help="keep running, and look for new files this often")
    add(
        "--horizon",
        help="forget audit entries that are this much older than the newest",
    )
    return parser


def _add_command(
    commands,
    name: str,
    run: Command,
    *option_groups: Callable,
    epilog: str | None = None,
) -> argparse.ArgumentParser:
    parser = commands.add_parser(
        name,
        help=run.__doc__,
        description=run.__doc__,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(run=run)
    parser.add_argument("--catalog", required=True, help="folder of the tables")
    for add_options in option_groups:
        add_options(parser.add_argument)
    return parser


def _add_landing_options(add: Callable) -> None:
    add("--landing", required=True, help="folder of the landed files")
    add("--landing-format", choices=FORMATS, default=Landing.file_format)


def _listing(add: Callable) -> None:
    add(
        "--fields",
        default=ALL_FIELDS,
        help="keys to store, such as id,name (default: all)",
    )
    add(
        "--page-token",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="USER=TOKEN",
        help="start this user's listing at a saved token",
    )


def _add_update_options(add: Callable) -> None:
    _add_hierarchy_options(add)
    add(
        "--update-hierarchy",
        action="store_true",
        help="bring the hierarchy up to date afterwards, and report the paths that change",
    )


def _add_hierarchy_options(add: Callable) -> None:
    add(
        "--root-pattern",
        default=ROOT_PATTERN,
        help="LIKE pattern of the ids of users' roots",
    )
    add(
        "--max-depth",
        type=int,
        default=DEFAULT_LIMITS.max_depth,
        help="most nodes on a path",
    )
    add("--max-paths", type=int, help="most paths (default: grows with the graph)")


def _add_keyword_options(add: Callable) -> None:
    add(
        "--keywords",
        nargs="+",
        default=SENSITIVE_WORDS,
        help="words that make a name sensitive",
    )


def _get_path_limits(arguments: Arguments) -> PathLimits:
    return PathLimits(arguments.max_depth, arguments.max_paths)


def _add_output_options(add: Callable) -> None:
    add("--output", help="new folder for the whole result")
    add("--format", choices=("parquet", "csv", "json"), default="parquet")
    add("--show", type=int, default=20, help="rows to print without --output")


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _get_landing(
    catalog: Warehouse, arguments: Arguments, table: Table = PAGES
) -> Landing:
    return Landing(catalog.spark, arguments.landing, table, arguments.landing_format)
