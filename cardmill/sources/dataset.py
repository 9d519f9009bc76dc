"""The product dataset: a plain Parquet directory with its id state stored alongside the data.

    <dataset>/part-*.parquet      data files, at the root or in column=value partitions
    <dataset>/_meta/state/        ids that are already loaded
    <dataset>/_meta/quarantine/   feed lines that could not be parsed
    <dataset>/_meta/archive/      rows of retired products
    <dataset>/_meta/withdrawn/    rows of withdrawn runs
    <dataset>/_meta/unconverted/  values from rewritten files that failed type conversion
    <dataset>/_meta/layout.json   schema, partition columns, and incompatible files
    <dataset>/_meta/status        whether the last load finished

Parquet readers skip ``_meta``. Data and state are not written atomically, so a load first writes an
in-progress marker to ``status``. Any job that finds that marker, or no state, rebuilds the state
from the data. Concurrent writers are not supported.

A legacy dataset from a single-machine loader has no ``_meta`` and stores its ids in
``state.parquet`` next to the data files. That file, or directory of part files, seeds the state and
is never read as data. The layout of such a dataset is inferred once from its Parquet footers. Files
stored with different types are left unchanged and converted on read.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardmill.errors import ConfigurationError, InputError
from cardmill.sources.footers import (
    FILE,
    FileGroup,
    get_file_column,
    escape_glob_paths,
    take_census,
)
from cardmill.sources.foreign import UNCONVERTED_SCHEMA, ConvertingScan
from cardmill.sources.layout import Layout
from cardmill.sources.state import IdState, read_state, select_state_keys
from cardmill.sources.storage import (
    Location,
    PathLike,
    recover_interrupted_swap,
    patching,
    replacing,
    quarantine_uncommitted,
    working_folder,
)
from cardmill.sources.tables import empty_table, quoted, read_or_empty, write_and_count

log = logging.getLogger(__name__)

DEFAULT_CODEC = "snappy"
CODECS = ("snappy", "gzip", "brotli", "zstd")
_BROTLI_CLASS = "org.apache.hadoop.io.compress.BrotliCodec"

_WRITE_ORDER_COLUMN = "_turn"
_LOADING = b"loading"
_FINISHED = b"finished"


def require_codec(spark: SparkSession, codec: str) -> None:
    """Raise unless this Spark installation can write Parquet with ``codec``."""
    if codec not in CODECS:
        raise ConfigurationError(
            f"Compression must be one of {', '.join(CODECS)}, not {codec!r}"
        )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if codec == "brotli" and hadoop_conf.getClassByNameOrNull(_BROTLI_CLASS) is None:
        raise ConfigurationError(
            f"brotli compression needs {_BROTLI_CLASS} on the class path"
        )


class ProductDataset:
    """Reads and writes a dataset directory, keeping the id state in sync with the data."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.folder = Location(spark, path)
        self.meta = self.folder / "_meta"
        self.state_folder = self.meta / "state"
        self.state = IdState(self.state_folder)
        self.quarantine_folder = self.meta / "quarantine"
        self.archive_folder = self.meta / "archive"
        self.withdrawn_folder = self.meta / "withdrawn"
        self.unconverted_folder = self.meta / "unconverted"
        self._inherited_state = self.folder / "state.parquet"
        self._layout_file = self.meta / "layout.json"
        self._status_file = self.meta / "status"
        self._forms: list[FileGroup] = []

    def layout(self) -> Layout | None:
        """Return the saved layout or infer it from the files; None if there is no dataset."""
        recover_interrupted_swap(self.folder)
        if layout_json := self._recorded_layout():
            return Layout.from_json(layout_json)
        return Layout.of_forms(file_groups) if (file_groups := self.census()) else None

    def require_layout(self) -> Layout:
        """Return the :meth:`layout`, raising if the dataset does not exist."""
        if (layout := self.layout()) is None:
            raise InputError(f"No dataset at {self.folder}")
        return layout

    def record_layout(self, layout: Layout) -> None:
        """Save ``layout``, which makes the dataset readable even with no data files."""
        if self._recorded_layout() != (layout_json := layout.to_json()):
            self._layout_file.write_bytes(layout_json)

    def _recorded_layout(self) -> bytes:
        return (
            self._layout_file.read_bytes(limit=2**31 - 1)
            if self._layout_file.exists()
            else b""
        )

    def census(self) -> list[FileGroup]:
        """Group the data files by footer schema and partition columns."""
        files = self.data_files()
        if files != sorted(file for group in self._forms for file in group.files):
            self._forms = take_census(self.folder, files)
        return self._forms

    def data_files(self) -> list[str]:
        """Return the relative paths of all data files."""
        if not self.folder.exists():
            return []
        reader = self.spark.read.schema(StructType()).option(
            "recursiveFileLookup", True
        )
        files = self._relative(reader.parquet(str(self.folder)).inputFiles())
        return sorted(
            file for file in files if file.split("/")[0] != self._inherited_state.name
        )

    def _relative(self, uris: Sequence[str]) -> list[str]:
        depth = urlsplit(self.folder.uri).path.count("/") + 1
        return [unquote(urlsplit(uri).path.split("/", depth)[-1]) for uri in uris]

    def read(
        self, files: Sequence[str] | None = None, layout: Layout | None = None
    ) -> DataFrame:
        """Read the dataset, or only the given ``files``, using the layout's schema."""
        return self.read_with_file(files, layout).drop(FILE)

    def read_partition(self, **values: object) -> DataFrame:
        """Read the rows matching the given partition values, pruning all other partitions."""
        return self.read_with_file(values=values).drop(FILE)

    def read_with_file(
        self,
        files: Sequence[str] | None = None,
        layout: Layout | None = None,
        values: dict[str, object] | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but add a ``_file`` struct with ``file_path`` and ``file_size``."""
        layout = layout or self.require_layout()
        if files is None and (layout.foreign or self.is_inherited()):
            files = self.data_files()
            files = files if layout.foreign else {file.split("/")[0] for file in files}
        converted_dfs = [
            scan.rows() for scan in self._foreign_scans(files or (), layout)
        ]
        native_files = set(files or ()).difference(
            *(group.files for group in layout.foreign)
        )

        reader = self.spark.read.schema(layout.scan_schema).option(
            "basePath", str(self.folder)
        )
        paths = (
            [str(self.folder)]
            if files is None
            else escape_glob_paths(self.folder, sorted(native_files))
        )
        if paths:
            native_df = reader.parquet(*paths)
            file_col = get_file_column(native_df)
        else:
            native_df = empty_table(self.spark, layout.scan_schema)
            file_col = (
                F.lit(None).cast("struct<file_path:string,file_size:long>").alias(FILE)
            )
        for name, value in (values or {}).items():
            column, value = F.col(quoted(name)), F.lit(value).cast(
                layout.schema[name].dataType
            )
            native_df = native_df.filter(column.eqNullSafe(layout.spelt(name, value)))
            converted_dfs = [
                df.filter(column.eqNullSafe(value)) for df in converted_dfs
            ]
        return reduce(
            DataFrame.union,
            converted_dfs,
            native_df.select(*layout.from_stored(), file_col),
        )

    def _foreign_scans(
        self, files: Iterable[str], layout: Layout
    ) -> list[ConvertingScan]:
        files = set(files)
        matches = (
            (group, sorted(files.intersection(group.files))) for group in layout.foreign
        )
        return [
            ConvertingScan(self.folder, group, paths, layout)
            for group, paths in matches
            if paths
        ]

    def unconverted_values(self) -> DataFrame:
        """Return externally written values that may not convert correctly, as their stored text.

        The columns are ``id``, ``column``, ``stored_type``, ``value``, ``file`` and the ``fault``
        from :func:`~cardmill.functions.conversions.conversion_error`. Rewriting the source files
        does not change the result, because the rewrite saves these values under ``_meta``.
        """
        layout = self.require_layout()
        saved_df = read_or_empty(
            self.spark, self.unconverted_folder, StructType.fromDDL(UNCONVERTED_SCHEMA)
        )
        scans = self._foreign_scans(self.data_files() if layout.foreign else (), layout)
        return reduce(DataFrame.union, (scan.unconverted() for scan in scans), saved_df)

    def _keep_unconverted(
        self, removed_paths: set[str], layout: Layout, into: Location
    ) -> None:
        """Save the unconverted values from the files and directories in ``removed_paths``."""
        files = self.data_files() if layout.foreign else ()
        removed_files = (
            file for file in files if removed_paths & {file, file.split("/")[0]}
        )
        if error_dfs := [
            scan.unconverted() for scan in self._foreign_scans(removed_files, layout)
        ]:
            _, count = write_and_count(reduce(DataFrame.union, error_dfs), into)
            if count:
                log.warning(
                    "%d values did not convert; see %s", count, self.unconverted_folder
                )

    def read_archive(self) -> DataFrame:
        """Read the archived rows of retired products."""
        return read_or_empty(
            self.spark, self.archive_folder, self.require_layout().schema
        )

    def files_holding(self, ids: DataFrame) -> list[str]:
        """Return the relative paths of the data files containing any ``id`` in ``ids``."""
        return self._files_of(self.read_with_file().join(ids, "id", "left_semi"))

    def files_where(self, condition: Column) -> list[str]:
        """Return the relative paths of the data files with a row matching ``condition``."""
        return self._files_of(self.read_with_file().filter(condition))

    def _files_of(self, rows: DataFrame) -> list[str]:
        paths = rows.select(f"{FILE}.file_path").distinct().collect()
        return sorted(self._relative([path for (path,) in paths]))

    def file_sizes(self, group_key: Column) -> list[tuple[str, str, int]]:
        """Return (``group_key`` value, relative path, bytes) for each non-empty data file."""
        files = (
            self.read_with_file().select(group_key, f"{FILE}.*").distinct().collect()
        )
        paths = self._relative([path for _, path, _ in files])
        return [(value, path, size) for (value, _, size), path in zip(files, paths)]

    def data_entries(self) -> list[str]:
        """Return the names of the top-level data files and directories."""
        excluded = (self.meta.name, self._inherited_state.name, "_SUCCESS")
        return [
            entry.name for entry in self.folder.children() if entry.name not in excluded
        ]

    def state_entry(self, file: str = "") -> str:
        """Return the relative path of the state directory, or of one of its files."""
        return f"{self.meta.name}/{self.state_folder.name}/{file}".rstrip("/")

    def loaded_ids(self) -> DataFrame:
        """Read the id state. Call :meth:`recover` first if a load may have been interrupted."""
        return read_state(self.spark, self.state_folder)

    def is_settled(self) -> bool:
        """Return whether the state exists and no load was left unfinished."""
        interrupted = (
            self._status_file.exists() and self._status_file.read_bytes() != _FINISHED
        )
        return self.state_folder.size() > 0 and not interrupted

    def is_inherited(self) -> bool:
        """Return whether the dataset contains legacy state from a single-machine loader."""
        return self._inherited_state.exists()

    def _is_untouched(self) -> bool:
        return not self.state_folder.exists() and not self._status_file.exists()

    def recover(self) -> bool:
        """Rebuild missing or possibly stale state from the data; return whether it was rebuilt.

        Legacy state is trusted as is, and a rebuild preserves its ids unless they are archived.
        """
        if layout := self.layout():
            self.record_layout(layout)
        recover_interrupted_swap(self.state_folder)
        if self.is_inherited() and self._is_untouched():
            self._adopt_inherited_state()
        if layout is None or self.is_settled():
            return False
        log.warning(
            "%s has an unfinished load or no state; rebuilding the state", self.folder
        )
        with self.loading():
            quarantine_uncommitted(self.folder)
            legacy_ids = read_state(self.spark, self._inherited_state)
            active_ids = legacy_ids.join(
                select_state_keys(self.read_archive()), "id", "left_anti"
            )
            self.state.replace(select_state_keys(self.read()).union(active_ids))
        return True

    def _adopt_inherited_state(self) -> None:
        quarantine_uncommitted(self.folder)
        ids = read_state(self.spark, self._inherited_state)
        with working_folder(self.spark, inside=self.meta) as staging:
            IdState(staging / "state").replace(ids, count := ids.count())
            (staging / "state").move_to(self.state_folder)
        log.info(
            "%s: inherited %d ids from %s",
            self.folder,
            count,
            self._inherited_state.name,
        )

    @contextmanager
    def loading(self) -> Iterator[None]:
        """Mark a load as in progress, then as finished only if the block succeeds."""
        self._status_file.write_bytes(_LOADING)
        yield
        self._status_file.write_bytes(_FINISHED)

    def write_rows(
        self,
        rows: DataFrame,
        layout: Layout,
        codec: str = DEFAULT_CODEC,
        *,
        arranged: bool = False,
    ) -> None:
        """Append data files without updating the state. Call this within :meth:`loading`.

        Unless the caller has already ``arranged`` the rows, they are rebalanced by the partition
        columns. A small partition then becomes one file, and a large one is split over many tasks.
        """
        self.record_layout(layout)
        _write_parts(
            layout.to_stored(rows), self.folder, layout.partition_by, codec, arranged
        )

    def append(
        self, rows: DataFrame, ids: DataFrame, layout: Layout, codec: str
    ) -> None:
        """Append new ``rows`` to the data, then add their ``ids`` to the state."""
        with self.loading():
            self.write_rows(rows, layout, codec)
            self.state.extend(ids)
        self.state.merge_tiers()

    def append_in_turn(
        self, rows: DataFrame, ids: DataFrame, turn: str, layout: Layout, codec: str
    ) -> None:
        """:meth:`append` one batch per value of the integer column ``turn``, in ascending order.

        All files are staged up front in two passes, so committing a batch only renames its files.
        """
        partition_cols = [_WRITE_ORDER_COLUMN, *layout.partition_by]
        with working_folder(self.spark, inside=self.meta) as staging:
            rows = layout.to_stored(rows).withColumn(_WRITE_ORDER_COLUMN, F.col(turn))
            _write_parts(
                rows,
                staging / "rows",
                partition_cols,
                codec,
                arranged=not layout.partition_by,
            )
            self.state.extend(
                ids.withColumn(_WRITE_ORDER_COLUMN, F.col(turn)),
                into=staging / "ids",
                by=_WRITE_ORDER_COLUMN,
            )

            batch_ids = [
                entry.name.partition("=")[2] for entry in (staging / "ids").children()
            ]
            for batch_id in sorted(filter(None, batch_ids), key=int):
                batch_dir, prefix = (
                    f"{_WRITE_ORDER_COLUMN}={batch_id}",
                    f"{turn}{batch_id}-",
                )
                with self.loading():
                    self.record_layout(layout)
                    (staging / "rows" / batch_dir).merge_into(self.folder, prefix)
                    (staging / "ids" / batch_dir).merge_into(self.state_folder, prefix)
        self.state.merge_tiers()

    @contextmanager
    def patch(
        self, layout: Layout | None = None, read_layout: Layout | None = None
    ) -> Iterator[tuple[ProductDataset, list[str]]]:
        """Yield an empty staging dataset for new files and a list for relative paths to remove.

        Both changes, and any new ``layout``, are committed together if the block succeeds. Other
        files are unchanged. The :meth:`unconverted_values` of the removed files are preserved. Pass
        ``read_layout`` to evaluate them against a layout other than the dataset's current one.
        """
        read_layout = read_layout or self.require_layout()
        with patching(self.folder) as patch:
            staged = ProductDataset(self.spark, patch.added)
            staged.record_layout(layout or read_layout)
            patch.retired.append(f"{self.meta.name}/{self._layout_file.name}")
            yield staged, patch.retired
            self._keep_unconverted(
                set(patch.retired), read_layout, staged.unconverted_folder
            )

    @contextmanager
    def replacement(self) -> Iterator[ProductDataset]:
        """Yield an empty staging dataset that replaces this one if the block succeeds."""
        with replacing(self.folder) as folder:
            staged = ProductDataset(self.spark, folder)
            with staged.loading():
                yield staged


def _write_parts(
    rows: DataFrame,
    folder: Location,
    partition_by: Sequence[str],
    codec: str,
    arranged: bool,
) -> None:
    if partition_by and not arranged:
        rows = rows.hint("rebalance", *[F.col(quoted(name)) for name in partition_by])
    rows.write.parquet(
        str(folder),
        mode="append",
        partitionBy=list(partition_by) or None,
        compression=codec,
    )
