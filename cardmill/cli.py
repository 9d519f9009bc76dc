"""Command-line interface for running jobs with ``python -m cardmill`` or ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from cardmill.errors import CardmillError
from cardmill.jobs import (
    discover,
    extract,
    id_files,
    ingest,
    load,
    logs,
    maintain,
    reshape,
)
from cardmill.operators.extras import profile_extra_fields
from cardmill.operators.listings import ListingEndpoint
from cardmill.operators.requests import Endpoints
from cardmill.queries import all_queries
from cardmill.schemas import PRODUCT_RECORDS, TABLES
from cardmill.session import build_session
from cardmill.sources.dataset import CODECS, DEFAULT_CODEC, ProductDataset
from cardmill.sources.lines import UTF_8
from cardmill.sources.markers import mark_run
from cardmill.sources.storage import Location, side_table_path
from cardmill.sources.tables import read_parquet, create_small_table, write_table
from cardmill.sources.transport import Client, http_get
from cardmill.streaming.products import stream_products

log = logging.getLogger("cardmill")

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if the job raises ``CardmillError``."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
    except CardmillError as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardmill")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    generate_cmd = add_command("generate-ids", _generate_ids, "output")
    generate_cmd.add_argument("--count", type=int, required=True)
    generate_cmd.add_argument("--seed", type=int, default=0)

    discover_cmd = add_command("discover", _discover, "categories", "log", "output")
    discover_cmd.add_argument(
        "--id", type=int, action="append", default=[], help="a category id"
    )
    discover_cmd.add_argument(
        "--name", action="append", default=[], help="a category name"
    )
    discover_cmd.add_argument(
        "--pages", type=int, default=1, help="pages to fetch per category"
    )
    discover_cmd.add_argument(
        "--array", action="store_true", help="write one JSON array"
    )
    _add_fetch_options(discover_cmd)

    extract_cmd = add_command("extract", _extract, "ids", "log", "feed")
    extract_cmd.add_argument("--input-encoding", default=UTF_8)
    extract_cmd.add_argument("--output-encoding", default=UTF_8)
    _add_fetch_options(extract_cmd)

    for cmd in (generate_cmd, discover_cmd, extract_cmd):
        cmd.add_argument(
            "--one-file", action="store_true", help="join the parts at the end"
        )

    load_cmd = add_command("load", _load, "feed", "dataset")
    load_cmd.add_argument(
        "--append", action="store_true", help="add new ids instead of replacing"
    )
    _add_load_options(load_cmd)

    ingest_cmd = add_command("ingest", _ingest, "ids", "log", "feed", "dataset")
    ingest_cmd.add_argument("--input-encoding", default=UTF_8)
    _add_fetch_options(ingest_cmd)
    _add_load_options(ingest_cmd)

    stream_cmd = add_command("stream", _stream, "landing", "dataset", "progress")
    stream_cmd.add_argument(
        "--poll-every", help='keep running, and look this often: "1 minute"'
    )
    stream_cmd.add_argument(
        "--wait-for-marker",
        action="store_true",
        help="load run-7 only once run-7.done is there",
    )
    _add_load_options(stream_cmd)

    mark_run_cmd = add_command("mark-run", _write_run_marker, "landing")
    mark_run_cmd.add_argument("--run-id", type=int, required=True)

    rollback_cmd = add_command("rollback", _rollback, "landing", "dataset")
    rollback_cmd.add_argument("--run-id", type=int, required=True)

    add_command("upsert", _upsert, "records", "dataset")

    retire_cmd = add_command("retire", _retire, "records", "dataset")
    retire_cmd.add_argument("--recent-crawls", type=int, default=3)

    compact_cmd = add_command("compact", _compact, "dataset")
    compact_cmd.add_argument(
        "--file-bytes", type=int, default=maintain.TARGET_FILE_BYTES
    )
    compact_cmd.add_argument(
        "--keep-layout", action="store_true", help="keep the partition folders"
    )

    compact_log_cmd = add_command("compact-log", _compact_log, "log")
    compact_log_cmd.add_argument(
        "--file-bytes", type=int, default=maintain.TARGET_FILE_BYTES
    )

    audit_cmd = add_command("audit-types", _audit_types, "dataset")
    audit_cmd.add_argument(
        "--output", metavar="PATH", help="write each value that does not convert"
    )

    unify_cmd = add_command("unify-types", _unify_types, "dataset")
    unify_cmd.add_argument("--mode", choices=list(load.MODES), default="raw")

    add_command("members", _show_overflow_fields, "dataset")

    add_command("retype-extras", _retype_extras, "dataset")

    repartition_cmd = add_command("repartition", _repartition, "dataset")
    repartition_cmd.add_argument(
        "--partition-by", nargs="*", required=True, metavar="COLUMN"
    )
    repartition_cmd.add_argument(
        "--plain-folders", action="store_true", help="keep Spark's folder names"
    )

    query_cmd = add_command("query", _query, "tables")
    query_cmd.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query_cmd.add_argument(
        "--output", metavar="PATH", help="write Parquet instead of a preview"
    )
    return parser


def _add_fetch_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--endpoints",
        type=lambda path: json.loads(Path(path).read_text(encoding=UTF_8)),
        metavar="FILE",
        help="a JSON object of URL templates; with it, whatever the log lacks is fetched",
    )
    parser.add_argument("--max-concurrent", type=int, default=Client.max_concurrent)


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--mode", choices=list(load.MODES), default="raw")
    parser.add_argument("--compression", choices=CODECS, default=DEFAULT_CODEC)
    parser.add_argument("--partition-by", nargs="+", metavar="COLUMN")
    parser.add_argument(
        "--exact-folders", action="store_true", help="escape texts in folder names"
    )
    parser.add_argument(
        "--keep-extras", action="store_true", help="keep undeclared members"
    )


def _extract_options(arguments: Arguments) -> dict:
    return {
        "transport": http_get if arguments.endpoints else None,
        "endpoints": Endpoints(**arguments.endpoints or {}),
        "max_concurrent": arguments.max_concurrent,
        "input_encoding": arguments.input_encoding,
    }


def _load_options(arguments: Arguments) -> dict:
    names = ("mode", "compression", "partition_by", "keep_extras", "exact_folders")
    return {name: getattr(arguments, name) for name in names}


def _generate_ids(spark: SparkSession, arguments: Arguments) -> None:
    """Write a file of random candidate ids."""
    id_files.generate_id_file(
        spark,
        arguments.count,
        arguments.output,
        arguments.seed,
        one_file=arguments.one_file,
    )


def _discover(spark: SparkSession, arguments: Arguments) -> None:
    """Export the product ids listed in the selected categories."""
    requested = [(cat_id, None) for cat_id in arguments.id] + [
        (None, n) for n in arguments.name
    ]
    selectors = [
        (index, *selector) for index, selector in enumerate(requested or [(None, None)])
    ]
    skipped_path = side_table_path(arguments.output, "skipped_categories")
    discover.discover_product_ids(
        create_small_table(spark, selectors, TABLES["category_selectors"]),
        discover.load_categories(spark, arguments.categories, skipped_path),
        arguments.log,
        arguments.output,
        as_array=arguments.array,
        one_file=arguments.one_file,
        strict=True,
        client=(
            Client(max_concurrent=arguments.max_concurrent)
            if arguments.endpoints
            else None
        ),
        pages=arguments.pages,
        endpoint=ListingEndpoint(**arguments.endpoints or {}),
    )


def _extract(spark: SparkSession, arguments: Arguments) -> None:
    """Extract product records for an id file into a JSONL feed."""
    output_options = {
        "output_encoding": arguments.output_encoding,
        "one_file": arguments.one_file,
    }
    options = _extract_options(arguments) | output_options
    extract.extract_to_jsonl(
        spark, arguments.ids, arguments.feed, arguments.log, **options
    )


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Load a JSONL feed into a Parquet dataset."""
    options = _load_options(arguments) | {"append": arguments.append}
    load.load_products(spark, arguments.feed, arguments.dataset, **options)


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Extract product records for an id file and load the resulting feed."""
    paths = (arguments.ids, arguments.log, arguments.feed, arguments.dataset)
    options = load.LoadOptions(**_load_options(arguments))
    ingest.ids_to_dataset(spark, *paths, options, **_extract_options(arguments))


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Append the feed runs that have landed since the last invocation."""
    paths = (arguments.landing, arguments.dataset, arguments.progress)
    options = load.LoadOptions(**_load_options(arguments))
    stream_products(
        spark,
        *paths,
        options,
        arguments.poll_every,
        wait_for_marker=arguments.wait_for_marker,
    ).awaitTermination()


def _write_run_marker(spark: SparkSession, arguments: Arguments) -> None:
    """Write a completion marker next to a finished run, listing its files and their sizes."""
    mark_run(Location(spark, arguments.landing), arguments.run_id)


def _rollback(spark: SparkSession, arguments: Arguments) -> None:
    """Roll back an appended run and load the later records that were skipped because of it."""
    maintain.rollback_load_run(
        spark, arguments.dataset, arguments.run_id, arguments.landing
    )


def _upsert(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert a Parquet table of recrawled records into a dataset."""
    records_df = read_parquet(spark, arguments.records, PRODUCT_RECORDS)
    maintain.upsert_products(records_df, arguments.dataset)


def _retire(spark: SparkSession, arguments: Arguments) -> None:
    """Archive products not found by recent crawls, based on a Parquet table of crawl records."""
    records_df = read_parquet(spark, arguments.records, PRODUCT_RECORDS)
    maintain.retire_gone_products(
        records_df, arguments.dataset, arguments.recent_crawls
    )


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact a dataset into a small number of files per shard."""
    maintain.compact_dataset(
        spark,
        arguments.dataset,
        arguments.file_bytes,
        keep_layout=arguments.keep_layout,
    ).show()


def _compact_log(spark: SparkSession, arguments: Arguments) -> None:
    """Compact the small files of a request log. Run this only between crawls."""
    logs.compact_log(spark, arguments.log, arguments.file_bytes)


def _audit_types(spark: SparkSession, arguments: Arguments) -> None:
    """Show columns with mismatched types across files and the data that casting would lose."""
    profile_df = reshape.audit_stored_types(spark, arguments.dataset).filter(
        "stored_type != read_type"
    )
    profile_df.orderBy(["unfit", "column"], ascending=[False, True]).show(
        truncate=False
    )
    if arguments.output:
        write_table(
            ProductDataset(spark, arguments.dataset).unconverted_values(),
            arguments.output,
        )


def _unify_types(spark: SparkSession, arguments: Arguments) -> None:
    """Rewrite dataset files with mismatched columns or types to a common schema."""
    reshape.unify_dataset_types(spark, arguments.dataset, arguments.mode).show(
        truncate=False
    )


def _show_overflow_fields(spark: SparkSession, arguments: Arguments) -> None:
    """Show the most frequent undeclared fields in a dataset's overflow column."""
    profile_df = profile_extra_fields(ProductDataset(spark, arguments.dataset).read())
    profile_df.orderBy(
        ["spilled", "products", "member"], ascending=[False, False, True]
    ).show()


def _retype_extras(spark: SparkSession, arguments: Arguments) -> None:
    """Re-infer a dataset's extra columns and their types."""
    reshape.retype_extras(spark, arguments.dataset).show(truncate=False)


def _repartition(spark: SparkSession, arguments: Arguments) -> None:
    """Repartition a dataset by different columns, or remove its partitioning."""
    reshape.repartition_dataset(
        spark,
        arguments.dataset,
        arguments.partition_by,
        exact_folders=not arguments.plain_folders,
    )


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a predefined query over a folder of tables."""
    result_df = all_queries()[arguments.name](spark, arguments.tables)
    if arguments.output:
        write_table(result_df, arguments.output)
    else:
        result_df.show()
