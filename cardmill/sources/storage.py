"""Path utilities for any file system Spark supports, and helpers to overwrite outputs safely."""

from __future__ import annotations

import json
import logging
import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from cardmill.session import shared_folder

log = logging.getLogger(__name__)

PathLike = str | os.PathLike

VERSIONS_FOLDER = "_versions"
# File systems that a Python task can access directly through Arrow.
ARROW_SCHEMES = ("file", "hdfs", "viewfs", "s3", "s3a", "s3n", "gs")


class Location(os.PathLike):
    """A file or directory accessed through a session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self._text = os.fspath(path).rstrip("/")

    def __fspath__(self) -> str:
        return self._text

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self._text}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, for non-Hadoop libraries."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file or directory tree, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def row_groups(self) -> int:
        """Return this Parquet file's row group count, which limits its read parallelism."""
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        return reader.readFooter(self._files.getConf(), self._path).getBlocks().size()

    def children(self) -> list[Location]:
        """The entries of this folder in name order; none if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each entry in this directory, keyed by name."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_bytes(self, limit: int = 2**24) -> bytes:
        """Read up to ``limit`` bytes of this file. Intended for small control files, not data."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readNBytes(limit))
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}")

    def join_files(self, parts: Sequence[Location]) -> None:
        """Concatenate one or more ``parts`` from the same directory into this file.

        The parts may be consumed. Uses the file system's zero-copy concat where supported, as on
        HDFS, and otherwise copies them through a small buffer.
        """
        first, *rest = parts
        if rest and self._files.hasPathCapability(
            first._path, "fs.capability.paths.concat"
        ):
            path_type = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
            paths = self.spark.sparkContext._gateway.new_array(path_type, len(rest))
            paths[:] = [part._path for part in rest]
            self._files.concat(first._path, paths)
        elif rest:
            io_utils = getattr(self.spark._jvm, "org.apache.hadoop.io.IOUtils")
            with closing(self._files.create(self._path, False)) as out_stream:
                for part in parts:
                    with closing(self._files.open(part._path)) as in_stream:
                        io_utils.copyBytes(
                            in_stream, out_stream, self._files.getConf(), False
                        )
            return
        first.move_to(self)

    def merge_into(self, target: Location, tag: str = "") -> None:
        """Move this file or directory to ``target``, merging into it if it is a directory.

        Merging skips ``_SUCCESS`` markers and fails if any other file already exists in ``target``.
        ``tag`` is added to each part file name to distinguish same-named parts from one task.
        """
        if self.is_file() or not (tag or target.exists()):
            target.parent.make_folder()
            self.move_to(target)
            return
        for child in self.children():
            if child.name != "_SUCCESS":
                child.merge_into(
                    target / re.sub("^part-", f"part-{tag}", child.name), tag
                )


def arrow_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a :attr:`Location.uri` to an Arrow file system and path, for use inside a task."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def side_table_path(output: PathLike, kind: str) -> str:
    """Return the path of a sidecar report stored next to ``output``."""
    return f"{os.fspath(output).rstrip('/')}.{kind}"


def unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def scratch_folder(spark: SparkSession, label: str) -> Location:
    """Return an unused path in the shared directory, under the current application id."""
    app_dir = Location(spark, shared_folder(spark)) / spark.sparkContext.applicationId
    return app_dir / f"{label}-{unique_name()}"


@contextmanager
def working_folder(
    spark: SparkSession, inside: Location | None = None
) -> Iterator[Location]:
    """Create a temporary directory for a job's intermediate tables and delete it on exit.

    It is created in the shared directory, or ``inside`` an output its files will be renamed into.
    """
    folder = (
        inside / f"work-{unique_name()}" if inside else scratch_folder(spark, "work")
    )
    folder.make_folder()
    try:
        yield folder
    finally:
        folder._files.delete(folder._path, True)


@contextmanager
def replacing(target: Location) -> Iterator[Location]:
    """Yield the path to write the new contents of ``target`` to.

    If ``target`` exists, the data is staged next to it and swapped in with two renames once the
    block succeeds. A failed job therefore leaves the old output intact, and a job can read the path
    it overwrites. The old output is kept at ``_versions/<name>/<time>/old``; cleanup is left to
    its owner.
    """
    recover_interrupted_swap(target)
    if not target.exists():
        yield target
        return
    version = _versions(target) / unique_name()
    yield version / "new"
    target.move_to(version / "old")
    (version / "new").move_to(target)
    log.info("Replaced %s; its earlier content is now at %s", target, version / "old")


@dataclass
class Patch:
    """A staging directory of new files (``added``) and relative paths to remove (``retired``)."""

    added: Location
    retired: list[str] = field(default_factory=list)


@contextmanager
def patching(target: Location) -> Iterator[Patch]:
    """Add and remove files in the directory ``target`` as one commit, once the block succeeds.

    The directory is temporarily renamed while files move, so readers never see a partial update,
    and :func:`recover_interrupted_swap` completes interrupted moves. No other files are copied.
    Removed files are kept at ``_versions/<name>/<time>/old``; cleanup is left to their owner.
    """
    version = _versions(target) / unique_name()
    patch = Patch(version / "added")
    patch.added.make_folder()
    yield patch
    paths_to_remove = [entry for entry in patch.retired if (target / entry).exists()]
    (version / "retired.json").write_bytes(json.dumps(paths_to_remove).encode())
    target.move_to(version / "patched")
    _finish_patch(version, target)


def _finish_patch(version: Location, target: Location) -> None:
    for entry in json.loads((version / "retired.json").read_bytes(limit=2**31 - 1)):
        if (version / "patched" / entry).exists() and not (
            version / "old" / entry
        ).exists():
            (version / "patched" / entry).merge_into(version / "old" / entry)
    (version / "added").merge_into(version / "patched")
    (version / "patched").move_to(target)


def recover_interrupted_swap(target: Location) -> None:
    """Complete an overwrite or patch of ``target`` that was interrupted between renames."""
    if target.exists():
        return
    for version in _versions(target).children()[-1:]:
        if (version / "patched").exists():
            _finish_patch(version, target)
        elif (version / "old").exists() and (version / "new").exists():
            (version / "new").move_to(target)


def quarantine_uncommitted(folder: Location) -> None:
    """Quarantine task output left by a killed write, so the next write does not commit it."""
    uncommitted = folder / "_temporary"
    if uncommitted.exists():
        uncommitted.move_to(folder / f"_uncommitted-{unique_name()}")


def _versions(target: Location) -> Location:
    return target.parent / VERSIONS_FOLDER / target.name
