"""Maintenance jobs for an existing dataset and its state.

Each job patches the dataset: it stages the changed files, then swaps them in as one commit. All
other files, including the quarantine, are untouched, and an interruption at any step leaves either
the old or the new dataset intact.
"""

import logging
import math
from collections import defaultdict
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmill.errors import DatasetError
from cardmill.jobs.load import Loader, LoadOptions
from cardmill.operators import recrawls
from cardmill.operators.state import merge_state
from cardmill.plans.evaluation import checkpoint, checkpoint_with_metrics
from cardmill.sources.dataset import DEFAULT_CODEC, ProductDataset, require_codec
from cardmill.sources.feeds import RUN_ID_COLUMN, list_landed_runs, read_runs
from cardmill.sources.footers import FILE
from cardmill.sources.layout import OVERFLOW_FIELD, RUN_ID_FIELD, Layout
from cardmill.sources.state import read_state, write_state
from cardmill.sources.storage import (
    Location,
    PathLike,
    recover_interrupted_swap,
    unique_name,
    working_folder,
)
from cardmill.sources.tables import (
    conform_to_schema,
    empty_table,
    quoted,
    read_or_empty,
    create_small_table,
    snapshot,
    write_and_count,
)

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


def save_merged_state(
    written: DataFrame, state_path: PathLike, output_path: PathLike | None = None
) -> DataFrame:
    """Merge the ids of ``written`` into the state, and return every ``id`` with an ``added`` flag.

    The state is saved in lexicographic order, in place unless ``output_path`` is set. The write is
    skipped if no ids were added and the output already exists.
    """
    spark = written.sparkSession
    output = Location(spark, output_path or state_path)
    recover_interrupted_swap(output)
    merged_df, metrics = checkpoint_with_metrics(
        merge_state(read_state(spark, state_path), written), added=F.count_if("added")
    )
    if metrics["added"] or not output.exists():
        write_state(merged_df, output)
    log.info("Added %d ids to the state at %s", metrics["added"], output)
    return merged_df


def upsert_products(
    records: DataFrame, dataset_path: PathLike, compression: str = DEFAULT_CODEC
) -> DataFrame:
    """Upsert recrawled records into a dataset, and return the ``id`` and ``action`` of each change.

    Only data files containing an updated id are rewritten. Inserted rows and their ids are appended
    as new files. If nothing changes, nothing is written.
    """
    dataset = _open_dataset(records.sparkSession, dataset_path, compression)
    with working_folder(dataset.spark) as temp_dir:
        changed_df = recrawls.changed_records(dataset.read(), records)
        upserts_df, num_upserts = write_and_count(changed_df, temp_dir / "changes")
        if num_upserts:
            files = dataset.files_holding(upserts_df.filter("action = 'updated'"))
            with dataset.patch() as (staged, to_remove):
                to_remove += files
                merged_df = recrawls.apply_changes(dataset.read(files), upserts_df)
                staged.write_rows(merged_df, dataset.layout(), compression)
                inserted_ids = upserts_df.filter("action = 'inserted'").select("id")
                dataset.state.extend(
                    dataset.state.unknown(inserted_ids, num_upserts),
                    staged.state_folder,
                )
        log.info("%s: inserted or updated %d products", dataset.folder, num_upserts)
        return checkpoint(upserts_df.select("id", "action"))


def retire_gone_products(
    records: DataFrame,
    dataset_path: PathLike,
    recent_crawls: int = 3,
    compression: str = DEFAULT_CODEC,
) -> DataFrame:
    """Archive products that appear in earlier crawls but not in any recent one.

    Their ids are removed from the state, so a product that reappears is loaded again. Returns the
    ``id``, ``last_crawl_id`` and ``gone`` flag of every product found by a crawl.
    """
    dataset = _open_dataset(records.sparkSession, dataset_path, compression)
    last_seen_df = snapshot(recrawls.get_last_seen(records, recent_crawls))
    gone_ids = last_seen_df.filter("gone").select("id")
    num_archived = 0
    if files := dataset.files_holding(gone_ids):
        df = dataset.read(files)
        with dataset.patch() as (staged, to_remove):
            staged.write_rows(
                df.join(gone_ids, "id", "left_anti"), dataset.layout(), compression
            )
            archived_df, num_archived = write_and_count(
                df.join(gone_ids, "id", "left_semi"), staged.archive_folder
            )
            to_remove += [*files, *_remove_from_state(dataset, archived_df, staged)]
    log.info(
        "%s: kept %d and retired %d rows",
        dataset.folder,
        dataset.read().count(),
        num_archived,
    )
    return last_seen_df


def _remove_from_state(
    dataset: ProductDataset, ids: DataFrame, added: ProductDataset
) -> list[str]:
    """Rewrite the affected state files into ``added`` without ``ids``, and return the old paths."""
    return [
        *map(dataset.state_entry, dataset.state.remove(ids, into=added.state_folder))
    ]


@dataclass(frozen=True)
class RollbackSummary:
    """Counts of rows kept, replaced from a later run and removed, plus the ``withdrawn`` rows."""

    kept: int
    replaced: int
    removed: int
    withdrawn: DataFrame

    def __str__(self) -> str:
        return f"kept {self.kept}, replaced {self.replaced} and removed {self.removed} rows"


def rollback_load_run(
    spark: SparkSession,
    dataset_path: PathLike,
    run_id: int,
    landing: PathLike,
    options: LoadOptions | None = None,
) -> RollbackSummary:
    """Roll back a run in ``landing``, leaving the dataset and state as if it was never appended.

    Each id that the run added is backfilled from the first later run with a valid record for it. If
    there is none, the id is removed from the state so that a corrected feed can load it. Only later
    runs are read, excluding any already rolled back. Pass the ``options`` they were loaded with if
    those affected validation or sharding. Only files containing the run's rows are rewritten, and
    those rows are archived under ``_meta/withdrawn``. The operation is idempotent.
    """
    options = options or LoadOptions()
    dataset = _open_dataset(spark, dataset_path, options.compression)
    layout = dataset.require_layout()
    is_target_run = F.col(RUN_ID_COLUMN).eqNullSafe(run_id)
    if RUN_ID_FIELD not in layout.schema:
        raise DatasetError(
            f"The rows of {dataset.folder} do not tell which run added them"
        )

    archive_path = f"{RUN_ID_COLUMN}={run_id}/at={unique_name()}"
    num_replaced = 0
    num_withdrawn = 0
    if files := dataset.files_where(is_target_run):
        df = dataset.read(files)
        later_runs = _list_later_runs(dataset, run_id, Location(spark, landing))
        loader = Loader(
            dataset, replace(options, keep_extras=OVERFLOW_FIELD in layout.schema)
        )
        with working_folder(spark) as temp_dir, dataset.patch() as (staged, to_remove):
            withdrawn_df, num_withdrawn = write_and_count(
                df.filter(is_target_run), staged.withdrawn_folder / archive_path
            )
            replacements_df = empty_table(spark, layout.schema)
            if later_runs:
                matched_df = loader.rows_for(
                    withdrawn_df.select("id"), read_runs(spark, *later_runs), temp_dir
                )
                replacements_df, num_replaced = write_and_count(
                    conform_to_schema(matched_df, layout.schema), temp_dir / "later"
                )
            staged.write_rows(
                df.filter(~is_target_run).union(replacements_df),
                layout,
                options.compression,
            )
            removed_df = withdrawn_df.join(replacements_df, "id", "left_anti")
            to_remove += [*files, *_remove_from_state(dataset, removed_df, staged)]
    else:
        (dataset.withdrawn_folder / f"{RUN_ID_COLUMN}={run_id}").make_folder()

    withdrawn_df = read_or_empty(
        spark, dataset.withdrawn_folder / archive_path, layout.schema
    )
    summary = RollbackSummary(
        dataset.read().count() - num_replaced,
        num_replaced,
        num_withdrawn - num_replaced,
        withdrawn_df,
    )
    log.info("%s: withdrew run %d and %s", dataset.folder, run_id, summary)
    return summary


def _list_later_runs(
    dataset: ProductDataset, run_id: int, landing: Location
) -> list[Location]:
    """List the paths of runs after ``run_id``, excluding runs rolled back and not reloaded."""
    later_runs = {
        other_id: entries
        for other_id, entries in list_landed_runs(landing).items()
        if other_id > run_id
    }
    for entry in dataset.withdrawn_folder.children():
        other_id = int(entry.name.partition("=")[2])
        if (
            other_id in later_runs
            and dataset.read().filter(F.col(RUN_ID_COLUMN) == other_id).isEmpty()
        ):
            del later_runs[other_id]
    return [entry for entries in later_runs.values() for entry in entries]


def compact_dataset(
    spark: SparkSession,
    dataset_path: PathLike,
    target_file_bytes: int = TARGET_FILE_BYTES,
    compression: str = DEFAULT_CODEC,
    *,
    keep_layout: bool = False,
) -> DataFrame:
    """Compact a dataset and its state, and return its :func:`shard_report`.

    The output is partitioned by shard, and later appends cannot specify a different partitioning.
    Set ``keep_layout`` to preserve the existing partitioning instead. The compacted copy replaces
    the original only if every partition has the same row count and checksum.
    """
    dataset = _open_dataset(spark, dataset_path, compression)
    df, layout = dataset.read(), dataset.layout()
    layout = (
        replace(layout, foreign=())
        if keep_layout
        else Layout(layout.schema, ("shard",))
    )
    fingerprints = _partition_fingerprints(df, layout)
    estimated_files = (dataset.folder.size() - dataset.meta.size()) / target_file_bytes
    total_weight = sum(fingerprint["weight"] for fingerprint in fingerprints)
    file_counts = {
        f["folder"]: max(1, math.ceil(estimated_files * f["weight"] / total_weight))
        for f in fingerprints
    }

    with dataset.patch(layout) as (staged, to_remove):
        _write_compacted(df, staged, file_counts, target_file_bytes, compression)
        if _partition_fingerprints(staged.read(), layout) != fingerprints:
            raise DatasetError(
                f"The compacted copy at {staged.folder} differs from the original"
            )
        staged.state.replace(dataset.loaded_ids())
        to_remove += [*dataset.data_entries(), dataset.state_entry()]
    return shard_report(dataset)


def shard_report(dataset: ProductDataset) -> DataFrame:
    """Return the row count, id range, total description length and file count of each shard."""
    return (
        dataset.read_with_file()
        .groupBy("shard")
        .agg(
            F.count("*").alias("products"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.sum(F.length("description")).alias("description_chars"),
            F.count_distinct(FILE).alias("files"),
        )
    )


def sum_of_row_hashes(layout: Layout) -> Column:
    """Return an aggregate expression for an order-independent checksum of the rows."""
    row_json = F.to_json(F.struct(*map(quoted, layout.schema.names)))
    return F.sum(F.xxhash64(row_json).cast("decimal(38,0)"))


def _open_dataset(
    spark: SparkSession, path: PathLike, compression: str
) -> ProductDataset:
    require_codec(spark, compression)
    dataset = ProductDataset(spark, path)
    dataset.recover()
    return dataset


def _folder(layout: Layout) -> Column:
    """Return a string key that identifies a row's partition folder."""
    return F.to_json(F.struct(*map(quoted, layout.partition_by)))


def _partition_fingerprints(rows: DataFrame, layout: Layout) -> list[Row]:
    """Collect a small, order-independent fingerprint of each partition folder."""
    stats_df = rows.groupBy(_folder(layout).alias("folder")).agg(
        F.count("*").alias("rows"),
        sum_of_row_hashes(layout).alias("hashes"),
        F.sum(F.octet_length(F.concat_ws(" ", "id", "name", "description"))).alias(
            "weight"
        ),
    )
    return sorted(stats_df.collect())


def _write_compacted(
    rows: DataFrame,
    copy: ProductDataset,
    file_counts: dict[str, int],
    target_bytes: int,
    codec: str,
) -> None:
    """Write ``file_counts`` files per partition, rewriting while its actual size fits in fewer.

    Small files inflate a dataset, so its size before compaction is only an upper estimate.
    """
    layout = copy.layout()
    with working_folder(copy.spark, inside=copy.meta) as temp_dir:
        while file_counts:
            attempt = ProductDataset(copy.spark, temp_dir / unique_name())
            attempt.write_rows(
                _into_files(rows, layout, file_counts), layout, codec, arranged=True
            )
            sizes = defaultdict(dict)
            for folder, file, size in attempt.file_sizes(_folder(layout)):
                sizes[folder][file] = size
            required_counts = {
                f: math.ceil(sum(files.values()) / target_bytes)
                for f, files in sizes.items()
            }
            file_counts = {
                folder: count
                for folder, count in required_counts.items()
                if count < len(sizes[folder])
            }
            for file in (
                file
                for folder in sizes.keys() - file_counts.keys()
                for file in sizes[folder]
            ):
                (attempt.folder / file).merge_into(copy.folder / file)
            rows = attempt.read()


def _into_files(
    rows: DataFrame, layout: Layout, file_counts: dict[str, int]
) -> DataFrame:
    """Repartition ``rows`` into one Spark partition per output file.

    ``file_counts`` has one entry per folder, so it is about as small as a directory listing.
    """
    file_plan = list(
        zip(
            file_counts,
            accumulate(file_counts.values(), initial=0),
            file_counts.values(),
        )
    )
    schema = StructType.fromDDL("_folder string, _first int, _files int")
    file_plan_df = F.broadcast(create_small_table(rows.sparkSession, file_plan, schema))
    return (
        rows.join(file_plan_df, _folder(layout) == F.col("_folder"))
        .repartitionById(
            sum(file_counts.values()), F.col("_first") + F.pmod(F.hash("id"), "_files")
        )
        .sortWithinPartitions(*map(quoted, layout.partition_by), "id")
    )
