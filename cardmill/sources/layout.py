"""A dataset's schema, its partition columns, and how partition values are encoded in paths."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from cardmill.errors import DatasetError
from cardmill.functions.conversions import common_type, to_storable_type
from cardmill.functions.folder_names import (
    encode_folder_name,
    decode_folder_name,
    unencodable_value,
)
from cardmill.schemas import LITE_DATASET, RAW_DATASET
from cardmill.sources.footers import (
    NULL_PARTITION_VALUE,
    FileGroup,
    parse_partition_values,
)
from cardmill.sources.tables import conform_to_schema, quoted

OVERFLOW_FIELD = StructField("overflow", MapType(StringType(), StringType()))
RUN_ID_FIELD = StructField("run_id", LongType())

_MEMBER_METADATA_KEY = "member"
_RESERVED_COLUMNS = (*RAW_DATASET.names, OVERFLOW_FIELD.name, RUN_ID_FIELD.name)


def member_of(column: StructField) -> str | None:
    """Return the feed's JSON key for an extra column, or None for any other column."""
    return column.metadata.get(_MEMBER_METADATA_KEY)


def build_extra_field(
    json_key: str, dtype: DataType, used_names: Iterable[str] = ()
) -> StructField:
    """Build a uniquely named field for ``json_key``, storing the original key in its metadata.

    Spark and this library reserve names with a leading underscore or dot, so ``_id`` becomes
    ``x_id``. A name that is reserved or in ``used_names``, ignoring case, is numbered: ``Color_2``.
    """
    used_names = {name.lower() for name in (*used_names, *_RESERVED_COLUMNS)}
    base_name = f"x{json_key}" if json_key[:1] in ("", "_", ".") else json_key
    candidates = (
        f"{base_name}_{suffix}" if suffix > 1 else base_name for suffix in count(1)
    )
    name = next(name for name in candidates if name.lower() not in used_names)
    return StructField(name, dtype, metadata={_MEMBER_METADATA_KEY: json_key})


@dataclass(frozen=True)
class Layout:
    """The schema and partition columns of a dataset.

    With ``exact_folders``, string partition values are escaped so that they round-trip exactly; see
    :mod:`cardmill.functions.folder_names`. ``foreign`` lists externally written files that cannot
    be read with this schema without conversion.
    """

    schema: StructType
    partition_by: tuple[str, ...] = ()
    exact_folders: bool = False
    foreign: tuple[FileGroup, ...] = ()

    @classmethod
    def of_forms(cls, file_groups: Sequence[FileGroup]) -> Layout:
        """Infer a layout from ``file_groups``, using the partitioning that covers the most rows."""
        row_counts = {group.partition_by: 0 for group in file_groups}
        for group in file_groups:
            row_counts[group.partition_by] += group.rows
        return cls(LITE_DATASET, max(sorted(row_counts), key=row_counts.get)).covering(
            file_groups
        )

    @classmethod
    def from_json(cls, layout_json: bytes) -> Layout:
        data = json.loads(layout_json)
        return cls(
            StructType.fromJson(data["schema"]),
            tuple(data["partition_by"]),
            data.get("exact_folders", False),
            tuple(map(FileGroup.from_json, data.get("foreign", ()))),
        )

    def to_json(self) -> bytes:
        nested = {
            "schema": self.schema.jsonValue(),
            "foreign": [g.to_json() for g in self.foreign],
        }
        return json.dumps(vars(self) | nested).encode()

    @property
    def mode(self) -> str:
        return "raw" if set(RAW_DATASET.names) <= set(self.schema.names) else "lite"

    def column_for(self, name: str) -> StructField | None:
        """Look up a column by name, falling back to its source JSON key."""
        matches = (column for column in self.schema if column.name == name)
        return next(matches, None) or next(
            (c for c in self.schema if member_of(c) == name), None
        )

    def partitioned(self, names: Sequence[str]) -> Layout:
        """Return a copy of this layout partitioned by the given column names or JSON keys."""
        columns = (self.column_for(name) for name in names)
        partition_by = (
            column.name if column else name for column, name in zip(columns, names)
        )
        return replace(self, partition_by=tuple(partition_by))

    def extended_by(self, other: Layout) -> Layout:
        """Merge in the new columns of ``other`` for an append; raise if it is incompatible."""
        if other.mode != self.mode:
            raise DatasetError(
                f"Cannot append {other.mode} rows to a {self.mode} dataset"
            )
        if self.partitioned(other.partition_by) != self:
            raise DatasetError(
                f"Cannot append rows partitioned by {list(other.partition_by)} "
                f"to a dataset partitioned by {list(self.partition_by)}"
            )
        if other.exact_folders and not self.exact_folders:
            raise DatasetError(
                "The dataset has plain folder names; repartition it first"
            )
        new_fields = [
            field for field in other.schema if field.name not in self.schema.names
        ]
        return replace(self, schema=StructType([*self.schema, *new_fields]))

    def covering(
        self, file_groups: Sequence[FileGroup], min_schema: StructType = LITE_DATASET
    ) -> Layout:
        """Return this layout widened to include every column of ``file_groups`` and ``min_schema``.

        Declared columns keep their declared types. Any other column gets the common supertype of
        its stored types, or string if it only appears as a partition column.
        """
        stored_types: dict[str, list[DataType]] = {}
        for group in file_groups:
            partition_fields = [
                StructField(name, NullType()) for name in group.partition_by
            ]
            for field in (*group.schema, *partition_fields):
                column = self.column_for(field.name) or field
                stored_types.setdefault(column.name, []).append(field.dataType)

        names = {*stored_types, *self.schema.names, *min_schema.names}
        is_raw = not names.isdisjoint(set(RAW_DATASET.names) - set(LITE_DATASET.names))
        columns = list(RAW_DATASET if is_raw else LITE_DATASET)
        for existing in (
            column for column in self.schema if column.name not in RAW_DATASET.names
        ):
            dtype = to_storable_type(
                reduce(
                    common_type, stored_types.get(existing.name, ()), existing.dataType
                )
            )
            columns.append(
                StructField(existing.name, dtype, metadata=existing.metadata)
            )
        for name in sorted(
            names - {*RAW_DATASET.names, *self.scan_schema.names}, reverse=True
        ):
            inferred = StructField(
                name, to_storable_type(reduce(common_type, stored_types[name]))
            )
            other_names = (other for other in names if other.lower() != name.lower())
            extra_field = build_extra_field(
                name, inferred.dataType, [*other_names, *(c.name for c in columns)]
            )
            columns.append(
                inferred if inferred in (OVERFLOW_FIELD, RUN_ID_FIELD) else extra_field
            )

        layout = replace(self, schema=StructType(columns)).partitioned(
            self.partition_by
        )
        incompatible = (
            replace(group, files=layout._misfits(group)) for group in file_groups
        )
        return replace(
            layout, foreign=tuple(group for group in incompatible if group.files)
        )

    def _misfits(self, group: FileGroup) -> tuple[str, ...]:
        """Return the files that Spark would reject or whose partition values it would misread."""
        expected_types = {field.name: field.dataType for field in self.file_schema}
        if group.partition_by != self.partition_by or any(
            expected_types.get(field.name) != field.dataType for field in group.schema
        ):
            return group.files

        def is_parseable(name: str, value: str) -> bool:
            if isinstance(self.schema[name].dataType, IntegralType):
                return bool(re.fullmatch(f"-?[0-9]+|{NULL_PARTITION_VALUE}", value))
            # Spark decodes each percent-encoded byte as a separate character.
            return bool(value) and not re.search("(?i)%[89a-f][0-9a-f]", value)

        return tuple(
            f
            for f in group.files
            if not all(is_parseable(*pair) for pair in parse_partition_values(f))
        )

    @property
    def _spares(self) -> dict[str, str]:
        """Map each escaped partition column to the fallback column for its unencodable values."""
        return {
            name: f"_unspelt_{index}"
            for index, name in enumerate(self.partition_by)
            if self.exact_folders and self.schema[name].dataType == StringType()
        }

    @property
    def scan_schema(self) -> StructType:
        """The full stored schema, including partition and fallback columns."""
        fallback_fields = [
            StructField(name, StringType()) for name in self._spares.values()
        ]
        return StructType([*self.schema, *fallback_fields])

    @property
    def file_schema(self) -> StructType:
        """The names and types of the columns inside a data file."""
        data_fields = (
            field for field in self.scan_schema if field.name not in self.partition_by
        )
        return StructType(
            [StructField(field.name, field.dataType) for field in data_fields]
        )

    def spelt(self, name: str, value: Column) -> Column:
        """Encode a value of the partition column ``name`` as it appears in the directory name."""
        return encode_folder_name(value) if name in self._spares else value

    def to_stored(self, df: DataFrame) -> DataFrame:
        """Convert ``df`` to the :attr:`scan_schema`, filling missing columns with null."""
        df = conform_to_schema(df, self.schema)
        for name, fallback in self._spares.items():
            value = F.col(quoted(name))
            df = df.withColumns(
                {fallback: unencodable_value(value), name: encode_folder_name(value)}
            )
        return df

    def from_stored(self) -> list[Column | str]:
        """Return the projection that converts :attr:`scan_schema` back to :attr:`schema`."""

        def decode_column(column: StructField) -> Column | str:
            if column.name not in self.partition_by:
                return quoted(column.name)
            value = F.col(quoted(column.name))
            if fallback := self._spares.get(column.name):
                value = decode_folder_name(value, F.col(fallback))
            return value.alias(column.name, metadata=column.metadata)

        return [decode_column(column) for column in self.schema]
