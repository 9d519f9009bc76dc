"""End-to-end pipelines that build a clean dataset from an id file or selected categories."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cardmill.jobs.discover import discover_product_ids
from cardmill.jobs.extract import Extraction, extract_to_jsonl
from cardmill.jobs.load import Loader, LoadOptions, LoadSummary
from cardmill.sources.dataset import ProductDataset
from cardmill.sources.id_files import write_id_list
from cardmill.sources.lines import UTF_8, read_lines
from cardmill.sources.storage import Location, PathLike

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IncrementalCrawlResult:
    """Result of an incremental crawl. ``extraction`` is None if no new ids were discovered."""

    discovered: int
    skipped: int
    extraction: Extraction | None = None
    load: LoadSummary = LoadSummary(0, 0, 0, 0, 0, 0)

    def __str__(self) -> str:
        return (
            f"discovered {self.discovered} ids and skipped {self.skipped}; {self.load}"
        )


def ids_to_dataset(
    spark: SparkSession,
    id_file: PathLike,
    response_log: PathLike,
    feed_path: PathLike,
    dataset_path: PathLike,
    options: LoadOptions | None = None,
    *,
    append: bool = False,
    **extract_options: Any,
) -> tuple[Extraction, LoadSummary]:
    """Extract ``id_file`` to a JSONL feed in line order, then load that feed into the dataset.

    ``extract_options`` are passed to :func:`~cardmill.jobs.extract.extract_to_jsonl`. The load
    options are validated first, to fail fast before a long crawl.
    """
    loader = Loader(ProductDataset(spark, dataset_path), options or LoadOptions())
    extraction = extract_to_jsonl(
        spark, id_file, feed_path, response_log, keep_order=True, **extract_options
    )
    lines_df = read_lines(
        spark, feed_path, extract_options.get("output_encoding", UTF_8)
    )
    return extraction, loader.append(lines_df) if append else loader.replace(lines_df)


def categories_to_dataset(
    selectors: DataFrame,
    categories: DataFrame,
    listing_log: PathLike,
    response_log: PathLike,
    staging_path: PathLike,
    dataset_path: PathLike,
    options: LoadOptions | None = None,
    discover_options: Mapping[str, Any] | None = None,
    **extract_options: Any,
) -> IncrementalCrawlResult:
    """Discover products in the selected categories, then extract and append those not yet loaded.

    Intermediate outputs are written under ``staging_path``: ``listed_ids``, ``new_ids`` (sorted
    ascending) and ``feed``. The job is idempotent and succeeds even if there are no new ids.
    """
    spark = selectors.sparkSession
    dataset = ProductDataset(spark, dataset_path)
    staging_dir = Location(spark, staging_path)
    Loader(dataset, options or LoadOptions()).prepare_append()
    discovered_df = discover_product_ids(
        selectors,
        categories,
        listing_log,
        staging_dir / "listed_ids",
        **discover_options or {},
    )
    discovered_count = discovered_df.count()
    new_ids_df = dataset.state.unknown(
        discovered_df.filter("id > 0"), discovered_count
    ).orderBy("id")
    new_count = write_id_list(new_ids_df, staging_dir / "new_ids", "id")

    paths = (staging_dir / "new_ids", response_log, staging_dir / "feed", dataset_path)
    ingest_results = (
        ids_to_dataset(spark, *paths, options, append=True, **extract_options)
        if new_count
        else ()
    )
    crawl_result = IncrementalCrawlResult(
        discovered_count, discovered_count - new_count, *ingest_results
    )
    log.info("%s: %s", dataset.folder, crawl_result)
    return crawl_result
