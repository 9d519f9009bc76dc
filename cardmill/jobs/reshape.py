"""Jobs that change a dataset's schema or partitioning while preserving its rows.

Like the jobs in :mod:`cardmill.jobs.maintain`, these patch the dataset, so an interruption at any
step leaves either the old or the new dataset intact. New files replace the old ones only if they
contain the same rows. The state is not modified.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from cardmill.errors import ConfigurationError, DatasetError
from cardmill.jobs.load import LoadOptions
from cardmill.jobs.maintain import sum_of_row_hashes
from cardmill.operators import extras
from cardmill.plans.evaluation import observe_metrics
from cardmill.sources.dataset import DEFAULT_CODEC, ProductDataset, require_codec
from cardmill.sources.foreign import TYPE_PROFILE_SCHEMA, ConvertingScan
from cardmill.sources.layout import OVERFLOW_FIELD, Layout, member_of
from cardmill.sources.storage import PathLike
from cardmill.sources.tables import empty_table, create_small_table, write_table

log = logging.getLogger(__name__)

_LAYOUT_REPORT_SCHEMA = "schema string, partition_by array<string>, files long, rows long, rewritten boolean"
_TYPE_REPORT_SCHEMA = "member string, type_before string, type_after string"


def audit_stored_types(spark: SparkSession, dataset_path: PathLike) -> DataFrame:
    """Profile the stored column types as a dry run of :func:`unify_dataset_types`.

    Returns one row per ``column`` and ``stored_type``, with the ``read_type``, counts of ``files``
    and ``rows``, and counts of ``filled``, ``imprecise``, ``rounded`` and ``unfit`` values.
    :meth:`ProductDataset.unconverted_values` lists the individual values in the last three groups.
    """
    dataset = ProductDataset(spark, dataset_path)
    schema = StructType.fromDDL(TYPE_PROFILE_SCHEMA)
    layout = dataset.require_layout().covering(file_groups := dataset.census())
    scans = (
        ConvertingScan(dataset.folder, group, group.files, layout)
        for group in file_groups
    )
    return (
        reduce(
            DataFrame.union,
            (scan.profile() for scan in scans),
            empty_table(spark, schema),
        )
        .groupBy(*schema.names[:3])
        .agg(*[F.sum(name).alias(name) for name in schema.names[3:]])
    )


def unify_dataset_types(
    spark: SparkSession,
    dataset_path: PathLike,
    mode: str = "raw",
    compression: str = DEFAULT_CODEC,
) -> DataFrame:
    """Migrate all data files to a single schema, so that any Parquet reader can load the dataset.

    The schema has the declared columns and types of ``mode``, plus any additional columns with a
    type compatible with all files. Missing and untyped columns become null, as do values in integer
    columns that are not valid 64-bit integers; their original text remains available from
    :meth:`ProductDataset.unconverted_values`. Files that already match the schema are skipped, so
    the operation is idempotent.

    Returns each stored ``schema`` and ``partition_by`` found, with its counts of ``files`` and
    ``rows`` and whether any of the files were ``rewritten``.
    """
    require_codec(spark, compression)
    dataset = ProductDataset(spark, dataset_path)
    current_layout = dataset.require_layout()
    file_groups = dataset.census()
    layout = current_layout.covering(file_groups, LoadOptions(mode).layout().schema)
    mismatched_groups = [
        *layout.foreign,
        *(group for group in file_groups if group.schema != layout.file_schema),
    ]
    stale_files = {file for group in mismatched_groups for file in group.files}

    if stale_files or layout != current_layout:
        with dataset.patch(new_layout := replace(layout, foreign=()), layout) as (
            staged,
            to_remove,
        ):
            to_remove += sorted(stale_files)
            if stale_files:
                _write_and_verify(
                    dataset.read(sorted(stale_files), layout),
                    staged,
                    new_layout,
                    compression,
                )

    report = []
    for group in file_groups:
        stats = (
            group.schema.simpleString(),
            group.partition_by,
            len(group.files),
            group.rows,
        )
        log.info(
            "%s: %s in folders %s has %d files and %d rows", dataset.folder, *stats
        )
        report.append((*stats, not stale_files.isdisjoint(group.files)))
    return create_small_table(spark, report, StructType.fromDDL(_LAYOUT_REPORT_SCHEMA))


def repartition_dataset(
    spark: SparkSession,
    dataset_path: PathLike,
    partition_by: Sequence[str] = (),
    compression: str = DEFAULT_CODEC,
    *,
    exact_folders: bool = True,
) -> None:
    """Repartition a dataset by zero or more columns. Later appends use the new partitioning.

    Each string value, including the empty string, gets its own folder and round-trips through
    :class:`ProductDataset`; other readers see it escaped. With ``exact_folders=False``, Spark's
    default folder naming is used, and the job fails if that would alter a value.
    """
    require_codec(spark, compression)
    dataset = ProductDataset(spark, dataset_path)
    current_layout = dataset.require_layout()
    new_layout = Layout(current_layout.schema, exact_folders=exact_folders).partitioned(
        partition_by
    )
    _check_partitioning(new_layout)
    if new_layout != current_layout:
        with dataset.patch(new_layout) as (staged, to_remove):
            _write_and_verify(dataset.read(), staged, new_layout, compression)
            to_remove += dataset.data_entries()
    log.info("%s is partitioned by %s", dataset.folder, list(new_layout.partition_by))


def retype_extras(
    spark: SparkSession, dataset_path: PathLike, compression: str = DEFAULT_CODEC
) -> DataFrame:
    """Re-infer a dataset's extra columns and their types from all the fields it now contains.

    Appends never alter a column, so a field whose type has drifted, or that arrived after the
    column limit was reached, is stored in the overflow column, which has no predicate pushdown.
    This job promotes the most frequent fields to columns of their most frequent type and demotes
    rare ones. All values are preserved, including in the archive, and partition columns are
    unchanged. If no column changes, nothing is written.

    Returns each field (``member``) whose column changed, with its ``type_before`` and
    ``type_after``. A null type means the field has no dedicated column.
    """
    require_codec(spark, compression)
    dataset = ProductDataset(spark, dataset_path)
    layout = dataset.require_layout()
    old_schema = new_schema = layout.schema
    if OVERFLOW_FIELD in old_schema:
        new_schema = extras.evolve_schema(
            dataset.read(), old_schema, layout.partition_by
        )

    def migrate(rows: DataFrame) -> DataFrame:
        return extras.migrate_to_schema(
            rows, old_schema, new_schema, layout.partition_by
        )

    if new_schema != old_schema:
        new_layout = replace(layout, schema=new_schema, foreign=())
        with dataset.patch(new_layout) as (staged, to_remove):
            _write_and_verify(migrate(dataset.read()), staged, new_layout, compression)
            to_remove += dataset.data_entries()
            if dataset.archive_folder.exists():
                write_table(migrate(dataset.read_archive()), staged.archive_folder)
                to_remove.append(f"{dataset.meta.name}/{dataset.archive_folder.name}")

    old_types = _get_field_types(old_schema)
    new_types = _get_field_types(new_schema)
    changed_fields = sorted(
        {field for field, _ in old_types.items() ^ new_types.items()}
    )
    log.info(
        "%s: the columns of %d members changed", dataset.folder, len(changed_fields)
    )
    report = [
        (field, old_types.get(field), new_types.get(field)) for field in changed_fields
    ]
    return create_small_table(spark, report, StructType.fromDDL(_TYPE_REPORT_SCHEMA))


def _get_field_types(schema: StructType) -> dict[str, str]:
    columns = (column for column in schema if member_of(column) is not None)
    return {member_of(column): column.dataType.simpleString() for column in columns}


def _check_partitioning(layout: Layout) -> None:
    atomic_cols = {
        column.name
        for column in layout.schema
        if isinstance(column.dataType, AtomicType)
    }
    if invalid_cols := [
        name for name in layout.partition_by if name not in atomic_cols
    ]:
        raise ConfigurationError(
            f"The dataset has no plain columns {invalid_cols} to partition by"
        )
    if (
        not len(set(layout.partition_by))
        == len(layout.partition_by)
        < len(layout.schema)
    ):
        raise ConfigurationError(
            "Partition columns must differ, and leave a column for the files"
        )


def _write_and_verify(
    rows: DataFrame, target: ProductDataset, layout: Layout, codec: str
) -> None:
    """Write ``rows``, read them back, and raise if the row count or checksum differs."""
    metrics = {"count": F.count("*"), "hashes": sum_of_row_hashes(layout)}
    rows, observation = observe_metrics(rows, **metrics)
    target.write_rows(rows, layout, codec)
    actual = (
        target.read()
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .first()
    )
    if actual.asDict() != observation.get:
        raise DatasetError(f"The copy at {target.folder} differs from the original")
