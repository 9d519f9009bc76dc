"""Load a JSONL feed into the product dataset.

The feed is parsed once into a staging table without the payloads. Sharding, deduplication and the
state lookup use only ids and line positions, and only the remaining lines are joined back to their
text. Positions are derived from per-split line counts, which avoids a global sort.

The order of the steps matters. The quality gate runs first, so an invalid line never supersedes a
valid one. Shards are assigned before deduplication. Within a run, the last line for each id is
kept; across runs, the earliest run takes precedence because appends are insert-only.
"""

import logging
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardmill.errors import ConfigurationError, DatasetError
from cardmill.functions.quality import DEFAULT_GATE, GATE_ERRORS, QualityGate
from cardmill.operators import curate, extras, feed
from cardmill.schemas import LITE_DATASET, LOAD_RUN, PRODUCT_FIELDS, RAW_DATASET
from cardmill.sources.dataset import DEFAULT_CODEC, ProductDataset, require_codec
from cardmill.sources.feeds import RUN_ID_COLUMN, UNREADABLE_ERRORS, read_runs
from cardmill.sources.layout import RUN_ID_FIELD, Layout, build_extra_field, member_of
from cardmill.sources.lines import read_lines
from cardmill.sources.storage import (
    Location,
    PathLike,
    scratch_folder,
    unique_name,
    working_folder,
)
from cardmill.sources.tables import create_small_table, write_and_count, write_table

log = logging.getLogger(__name__)

MODES = {"raw": RAW_DATASET, "lite": LITE_DATASET}


@dataclass(frozen=True)
class LoadOptions:
    """Schema and storage options for the output dataset.

    In raw mode, ``keep_extras`` keeps all undeclared feed fields at the cost of an extra pass; see
    :mod:`cardmill.operators.extras`. Undeclared fields in ``partition_by`` are always kept, and
    lines missing them go to the null partition. If ``partition_by`` is None, an append uses the
    existing partitioning. With ``exact_folders``, all string partition values round-trip exactly,
    including the empty string; see :mod:`cardmill.functions.folder_names`.
    """

    mode: str = "raw"
    compression: str = DEFAULT_CODEC
    partition_by: Sequence[str] | None = None
    keep_extras: bool = False
    exact_folders: bool = False
    shard_count: int = curate.SHARD_COUNT
    gate: QualityGate = DEFAULT_GATE

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ConfigurationError(f"Mode must be raw or lite, not {self.mode!r}")
        if self.mode == "lite" and self.keep_extras:
            raise ConfigurationError("A lite dataset has no room for extra columns")
        unknown_cols = [
            name for name in self.partition_by or () if name not in LITE_DATASET.names
        ]
        if self.mode == "lite" and unknown_cols:
            raise ConfigurationError(
                f"A lite dataset cannot be partitioned by {unknown_cols}"
            )

    def layout(self, *additional_fields: StructField) -> Layout:
        """Build a layout from the declared columns and ``additional_fields``."""
        schema = StructType([*MODES[self.mode], *additional_fields])
        return Layout(schema, tuple(self.partition_by or ()), self.exact_folders)


@dataclass(frozen=True)
class LoadSummary:
    """Line counts by outcome for a single run."""

    lines: int
    blank: int
    malformed: int
    rejected: int
    valid: int
    appended: int

    @property
    def duplicates(self) -> int:
        """Number of valid lines skipped as duplicates within the run or of already loaded ids."""
        return self.valid - self.appended

    def __str__(self) -> str:
        return (
            f"appended {self.appended} rows; skipped {self.duplicates} duplicate, "
            f"{self.rejected} rejected, {self.malformed} malformed and {self.blank} blank lines"
        )


def load_products(
    spark: SparkSession,
    feed_path: PathLike,
    dataset_path: PathLike,
    *,
    mode: str = "raw",
    compression: str = DEFAULT_CODEC,
    partition_by: Sequence[str] | None = None,
    append: bool = False,
    keep_extras: bool = False,
    exact_folders: bool = False,
) -> LoadSummary:
    """Load a UTF-8 JSONL file or directory as one run, overwriting or appending to the dataset."""
    options = LoadOptions(mode, compression, partition_by, keep_extras, exact_folders)
    loader = Loader(ProductDataset(spark, dataset_path), options)
    lines_df = read_lines(spark, feed_path)
    return loader.append(lines_df) if append else loader.replace(lines_df)


def load_runs(
    spark: SparkSession,
    landing_path: PathLike,
    dataset_path: PathLike,
    options: LoadOptions | None = None,
) -> DataFrame:
    """Append the runs in ``landing_path`` in ascending order and report line counts for each.

    Returns one :class:`LoadSummary` row per run, plus ``state_ids``, the state size after that run.
    """
    dataset = ProductDataset(spark, dataset_path)
    summaries = Loader(dataset, options or LoadOptions()).append_runs(
        read_runs(spark, landing_path)
    )

    rows = []
    state_id_count = dataset.loaded_ids().count() - sum(
        summary.appended for summary in summaries.values()
    )
    for run_id, summary in summaries.items():
        state_id_count += summary.appended
        rows.append((run_id, *astuple(summary), summary.duplicates, state_id_count))
    return create_small_table(spark, rows, LOAD_RUN)


def audit_feed(lines: DataFrame, order_by: str, quarantine_path: PathLike) -> DataFrame:
    """Classify each line as a full load would and write invalid lines to ``quarantine_path``."""

    def prune_columns(validated_df: DataFrame) -> DataFrame:
        invalid_line = F.when(F.isnotnull("fault"), F.col("line"))
        return validated_df.withColumn("line", invalid_line).drop(
            *set(PRODUCT_FIELDS) - {"id"}
        )

    staging_dir = scratch_folder(lines.sparkSession, "audit")
    staged_df = feed.save_validated_feed(
        lines.select(order_by, "line"), staging_dir, prune_columns
    )
    audit_df = staged_df.select(order_by, "id", "fault", "line")
    invalid_df = audit_df.filter("fault != 'blank'").withColumnRenamed(
        "fault", "verdict"
    )
    write_table(invalid_df, quarantine_path)
    return feed.classify_feed_lines(audit_df, order_by)


class Loader:
    """Loads DataFrames with ``line``, ``file`` and ``seq`` (ordering) columns into a dataset.

    Lines that are not JSON objects are written to ``_meta/quarantine`` in the dataset, with their
    ``file``, ``line_number`` and ``fault``.
    """

    def __init__(self, dataset: ProductDataset, options: LoadOptions):
        require_codec(dataset.spark, options.compression)
        self.dataset = dataset
        self.options = options

    def replace(self, lines: DataFrame) -> LoadSummary:
        """Overwrite the dataset and its state, even if there are no valid lines."""
        layout = self._completed(self.options.layout(), lines)
        with working_folder(self.dataset.spark) as staging_dir:
            parsed = self._parse(lines, layout, staging_dir)
            keys_df, row_count = write_and_count(
                self._pick(parsed), staging_dir / "picks"
            )
            with self.dataset.replacement() as staged_dataset:
                staged_dataset.record_layout(layout)
                if row_count:
                    staged_dataset.write_rows(
                        parsed.rows(keys_df), layout, self.options.compression
                    )
                staged_dataset.state.replace(keys_df, row_count)
                parsed.quarantine(staged_dataset, unique_name())
        return self._report(parsed.summary(row_count))

    def append(self, lines: DataFrame) -> LoadSummary:
        """Append rows whose ids are not yet in the state. Existing rows are never modified."""
        layout = self._completed(self.prepare_append(), lines)
        with working_folder(self.dataset.spark) as staging_dir:
            parsed = self._parse(lines, layout, staging_dir)
            new_keys_df = self.dataset.state.unknown(
                self._pick(parsed), parsed.total("valid")
            )
            keys_df, row_count = write_and_count(new_keys_df, staging_dir / "picks")
            parsed.quarantine(self.dataset, unique_name())
            if row_count:
                self.dataset.append(
                    parsed.rows(keys_df), keys_df, layout, self.options.compression
                )
            self._create_if_new(keys_df, layout)
        return self._report(parsed.summary(row_count))

    def append_runs(
        self, lines: DataFrame, label: str | None = None
    ) -> dict[int, LoadSummary]:
        """Append each ``run_id`` in ``lines`` as a separate load, in ascending order.

        All runs are parsed, checked against the state and written together, then committed
        sequentially. Rows keep their ``run_id``. Quarantine writes are idempotent across calls
        with the same ``label``.
        """
        layout = self._completed(self.prepare_append(RUN_ID_FIELD), lines)
        codec = self.options.compression
        with working_folder(self.dataset.spark) as staging_dir:
            parsed = self._parse(lines, layout, staging_dir, F.col(RUN_ID_COLUMN))
            new_keys_df = self.dataset.state.unknown(
                self._pick(parsed), parsed.total("valid")
            )
            keys_df = write_table(new_keys_df, staging_dir / "picks")
            row_counts = dict(keys_df.groupBy(RUN_ID_COLUMN).count().collect())
            parsed.quarantine(self.dataset, label or unique_name())
            if row_counts:
                self.dataset.append_in_turn(
                    parsed.rows(keys_df, RUN_ID_COLUMN),
                    keys_df,
                    RUN_ID_COLUMN,
                    layout,
                    codec,
                )
            self._create_if_new(keys_df, layout)
        run_ids = sorted(parsed.counts)
        return {
            run_id: self._report(parsed.summary(row_counts.get(run_id, 0), run_id))
            for run_id in run_ids
        }

    def rows_for(
        self, ids_df: DataFrame, lines: DataFrame, staging_dir: Location
    ) -> DataFrame:
        """Return the rows :meth:`append_runs` would add for ``ids_df``, ignoring the state.

        The result reads from tables in ``staging_dir``. The dataset is not modified.
        """
        parsed = self._parse(
            lines, self.dataset.require_layout(), staging_dir, F.col(RUN_ID_COLUMN)
        )
        return parsed.rows(self._pick(parsed, ids_df), RUN_ID_COLUMN)

    def prepare_append(self, *additional_fields: StructField) -> Layout:
        """Validate append compatibility, recover the dataset's state and return its new layout."""
        if self.dataset.folder.is_file():
            raise DatasetError(
                f"Cannot append to {self.dataset.folder}, which is a file"
            )
        layout = self.options.layout(*additional_fields)
        if existing_layout := self.dataset.layout():
            if self.options.partition_by is None:
                layout = replace(layout, partition_by=existing_layout.partition_by)
            layout = existing_layout.extended_by(layout)
        self.dataset.recover()
        return layout

    def _completed(self, layout: Layout, lines: DataFrame) -> Layout:
        """Extend ``layout`` with extra columns inferred from ``lines``.

        Partition columns that are still missing after inference are added as strings.
        """

        def get_missing_partition_cols() -> list[str]:
            return [name for name in layout.partition_by if not layout.column_for(name)]

        if self.options.keep_extras or get_missing_partition_cols():
            valid_df = feed.validate_feed(
                lines.select("line"), self.options.gate
            ).filter(F.isnull("fault"))
            with working_folder(lines.sparkSession) as staging_dir:
                # Materialize between the two Python steps so each task needs one worker, not two.
                valid_df = write_table(valid_df.select("line"), staging_dir / "valid")
                schema = extras.infer_extended_schema(
                    layout.schema,
                    valid_df,
                    get_missing_partition_cols(),
                    others=self.options.keep_extras,
                )
            layout = replace(layout, schema=schema)
        for name in get_missing_partition_cols():
            partition_field = build_extra_field(name, StringType(), layout.schema.names)
            layout = replace(
                layout, schema=StructType([*layout.schema, partition_field])
            )
        return layout.partitioned(layout.partition_by)

    def _parse(
        self,
        lines: DataFrame,
        layout: Layout,
        staging_dir: Location,
        run_id: Column | int = 0,
    ) -> "_ParsedFeed":
        """Parse the feed in a single pass and write its lines to a staging table."""
        indexed_df = lines.select(
            "seq", "file", F.lit(run_id).cast("long").alias(RUN_ID_COLUMN), "line"
        )
        indexed_df = indexed_df.withColumn("row", F.monotonically_increasing_id())
        partition_fields = [layout.schema[name] for name in layout.partition_by]
        extra_partition_schema = StructType(
            [field for field in partition_fields if member_of(field) is not None]
        )

        def prepare_for_staging(validated_df: DataFrame) -> DataFrame:
            if projection_schema := (
                layout.schema if self.options.keep_extras else extra_partition_schema
            ):
                valid_line = F.when(F.isnull("fault"), F.col("line"))
                validated_df = validated_df.withColumn(
                    "extras", extras.project_raw(valid_line, projection_schema)
                )
            is_malformed = F.col("fault").isin(*UNREADABLE_ERRORS)
            return validated_df.withColumns(
                {name: F.when(is_malformed, F.col(name)) for name in ("file", "line")}
            )

        staged_df = feed.save_validated_feed(
            indexed_df, staging_dir / "parsed", prepare_for_staging, self.options.gate
        )
        parsed = _ParsedFeed(staged_df)
        for name in extra_partition_schema.names:
            if null_count := parsed.lines_without(name):
                log.warning(
                    "%d valid lines have no usable %r; they go under null",
                    null_count,
                    name,
                )
        return parsed

    def _pick(
        self, parsed: "_ParsedFeed", ids_df: DataFrame | None = None
    ) -> DataFrame:
        """Deduplicate by id, returning each kept line's ``row``, ``id``, ``run_id`` and ``shard``."""
        shard = F.col("position") % self.options.shard_count
        sharded_df = parsed.positions().withColumn("shard", shard)
        # Bitwise NOT reverses the run order, so keep-last picks the last line of the earliest run.
        order_by = [F.bitwise_not(RUN_ID_COLUMN), "position"]
        keys_df = curate.dedup_keep_last(sharded_df, order_by)
        return keys_df if ids_df is None else keys_df.join(ids_df, "id", "left_semi")

    def _create_if_new(self, keys_df: DataFrame, layout: Layout) -> None:
        """Initialize the layout and an empty state if the dataset has not received any rows yet."""
        if not self.dataset.is_settled():
            with self.dataset.loading():
                self.dataset.record_layout(layout)
                self.dataset.state.replace(keys_df, 0)

    def _report(self, summary: LoadSummary) -> LoadSummary:
        log.info("%s: %s", self.dataset.folder, summary)
        return summary


def _line_counts() -> dict[str, Column]:
    fault = F.col("fault")
    return {
        "lines": F.count("*"),
        "blank": F.count_if(fault == "blank"),
        "malformed": F.count_if(fault.isin(*UNREADABLE_ERRORS)),
        "rejected": F.count_if(fault.isin(*GATE_ERRORS)),
        "valid": F.count_if(fault.isNull()),
    }


class _ParsedFeed:
    """Staging table of parsed feed lines, with line counts per file split.

    Spark already lists all splits to plan the scan, so one row per split is safe to broadcast.
    """

    def __init__(self, lines: DataFrame):
        counts_struct = F.struct(
            *[expr.alias(name) for name, expr in _line_counts().items()]
        )
        split_stats_df = lines.groupBy("seq.file", "seq.split", RUN_ID_COLUMN).agg(
            F.min("seq.counter"), counts_struct
        )
        self._lines = lines
        self.counts: dict[int, Counter] = defaultdict(Counter)

        offsets, lines_before = [], Counter()
        for file, split, run_id, min_counter, split_counts in sorted(
            split_stats_df.collect()
        ):
            offsets.append(
                (
                    file,
                    split,
                    self.counts[run_id]["valid"],
                    lines_before[file] + 1 - min_counter,
                )
            )
            lines_before[file] += split_counts["lines"]
            self.counts[run_id].update(split_counts.asDict())
        schema = StructType.fromDDL(
            "_file int, _split long, _valid_before long, _shift long"
        )
        self._starts = F.broadcast(
            create_small_table(lines.sparkSession, offsets, schema)
        )

    def _with_starts(self, lines: DataFrame) -> DataFrame:
        return lines.join(
            self._starts, F.expr("seq.file = _file AND seq.split = _split")
        )

    def total(self, metric: str) -> int:
        """Sum the line count for ``metric`` across all runs."""
        return sum(counts[metric] for counts in self.counts.values())

    def lines_without(self, extra_col: str) -> int:
        """Count the valid lines where the given extra column is null."""
        return self._lines.filter(
            F.isnull("fault") & F.col("extras")[extra_col].isNull()
        ).count()

    def summary(self, appended_count: int, run_id: int = 0) -> LoadSummary:
        return LoadSummary(
            *[self.counts[run_id][name] for name in _line_counts()], appended_count
        )

    def positions(self) -> DataFrame:
        """Return each valid line's ``row``, ``id``, ``run_id`` and ``position`` within its run."""
        rank = F.row_number().over(
            Window.partitionBy("_file", "_split").orderBy("seq.counter")
        )
        valid_df = self._with_starts(self._lines.filter(F.isnull("fault")))
        return valid_df.select(
            "row",
            "id",
            RUN_ID_COLUMN,
            (F.col("_valid_before") + rank - 1).alias("position"),
        )

    def rows(self, keys_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the full rows for ``keys_df``. The join key ``row`` is unique, avoiding skew."""
        valid_df = self._lines.filter(F.isnull("fault")).drop(
            "seq", "fault", "file", "line", RUN_ID_COLUMN
        )
        joined_df = valid_df.join(
            keys_df.select("row", "shard", *passthrough_cols), "row"
        ).drop("row")
        return joined_df.select(
            *["extras.*" if name == "extras" else name for name in joined_df.columns]
        )

    def quarantine(self, dataset: ProductDataset, label: str) -> None:
        if malformed_count := self.total("malformed"):
            quarantine_dir = dataset.quarantine_folder / f"load={label}"
            malformed_df = self._with_starts(self._lines.dropna(subset="line"))
            columns = ("file", "seq.counter + _shift AS line_number", "fault", "line")
            write_table(malformed_df.selectExpr(*columns), quarantine_dir)
            log.warning(
                "Skipped %d malformed lines; see %s", malformed_count, quarantine_dir
            )
