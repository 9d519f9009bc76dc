"""Marker files that signal to readers that a run is complete.

A marker such as ``run-7.done`` is stored next to its run. It may be a *manifest*: a JSON object
mapping each of the run's files to its size. The run is then complete once every listed file exists
with that size, so a copy between stores can deliver the marker and part files in any order, and
unlisted files are ignored. Any other marker, such as an empty one, marks whichever files have
landed as complete, so it must be written last.
"""

import json
import logging
from collections.abc import Container, Sequence

from cardmill.errors import InputError
from cardmill.sources.feeds import DONE_SUFFIX, list_done_markers, list_landed_runs
from cardmill.sources.footers import escape_glob_paths
from cardmill.sources.storage import Location, unique_name

log = logging.getLogger(__name__)


def mark_run(landing: Location, run_id: int) -> Location:
    """Atomically write a manifest next to a fully written run.

    Idempotent, but raises ``InputError`` if the run has changed since it was first marked.
    """
    entries = list_landed_runs(landing).get(run_id)
    if not entries:
        raise InputError(f"No run {run_id} in {landing}")
    manifest = json.dumps(_file_sizes(entries), sort_keys=True, indent=1).encode()
    marker = list_done_markers(landing).get(run_id)
    if marker is None:
        marker = landing / f"run-{run_id}{DONE_SUFFIX}"
        tmp_file = landing / f"_{unique_name()}"
        tmp_file.write_bytes(manifest)
        tmp_file.move_to(marker)
    elif marker.read_bytes() != manifest:
        raise InputError(
            f"{marker} is already there, and does not list the run as it is now"
        )
    return marker


def find_complete_runs(
    landing: Location, skip: Container[int] = ()
) -> dict[int, list[str]]:
    """Return the input paths of each marked, complete run, excluding the run ids in ``skip``."""
    # List markers first, so the run listing includes every file written before them.
    markers = list_done_markers(landing)
    runs = list_landed_runs(landing)
    complete_runs = {}
    for run_id in (run_id for run_id in sorted(markers) if run_id not in skip):
        actual = _file_sizes(runs.get(run_id, ()))
        expected = _read_marker_manifest(markers[run_id], actual)
        if expected is None:
            log.warning("Run %d waits, as %s cannot be read", run_id, markers[run_id])
        elif pending := [
            file for file, size in expected.items() if actual.get(file) != size
        ]:
            log.warning(
                "Run %d waits for %d files, such as %s",
                run_id,
                len(pending),
                min(pending),
            )
        elif expected:
            complete_runs[run_id] = escape_glob_paths(landing, sorted(expected))
    return complete_runs


def _read_marker_manifest(
    marker: Location, actual_sizes: dict[str, int]
) -> dict[str, int] | None:
    content = marker.read_bytes()
    if not content.startswith(b"{"):
        return actual_sizes
    try:
        return json.loads(content)
    except ValueError:
        return None


def _file_sizes(entries: Sequence[Location]) -> dict[str, int]:
    """Return a run's file sizes in bytes, keyed by path relative to the landing directory."""
    sizes = {}
    for entry in entries:
        prefix = "" if entry.is_file() else f"{entry.name}/"
        files = entry.file_sizes().items()
        sizes |= {
            prefix + name: size
            for name, size in files
            if not name.startswith(("_", "."))
        }
    return sizes
