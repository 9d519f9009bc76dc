"""Incrementally load feed files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardmill.jobs.load import Loader, LoadOptions
from cardmill.sources.dataset import ProductDataset, require_codec
from cardmill.sources.feeds import read_runs, scan_runs
from cardmill.sources.lines import with_line_order
from cardmill.sources.markers import find_complete_runs
from cardmill.sources.storage import Location, PathLike
from cardmill.streaming.running import TriggerOptions


def stream_products(
    spark: SparkSession,
    landing_dir: PathLike,
    dataset_path: PathLike,
    checkpoint_dir: PathLike,
    options: LoadOptions | None = None,
    poll_every: str | None = None,
    *,
    wait_for_marker: bool = False,
) -> StreamingQuery:
    """Append each new run in ``landing_dir`` (a file or folder such as ``run-7``) as one load.

    With ``wait_for_marker``, a run's files may arrive incrementally. The run is loaded in full,
    exactly once, when a marker such as ``run-7.done`` confirms it is complete. Incomplete runs do
    not block later ones; see :mod:`cardmill.sources.markers`. Without this option, each run must
    be moved into place atomically.

    IDs are deduplicated against the dataset's own state, which is shared with batch loads and
    makes replays idempotent. Keep ``checkpoint_dir`` outside the dataset so it survives compaction.
    """
    options = options or LoadOptions()
    require_codec(spark, options.compression)
    trigger, checkpoint_dir = TriggerOptions(poll_every), Location(
        spark, checkpoint_dir
    )

    def append_batch(lines: DataFrame, batch_id: int) -> None:
        Loader(ProductDataset(spark, dataset_path), options).append_runs(
            lines, f"batch-{batch_id}"
        )

    def load_lines(lines: DataFrame, batch_id: int) -> None:
        files = [path for (path,) in lines.select("file").distinct().collect()]
        append_batch(with_line_order(lines, files), batch_id)

    def load_complete_runs(batch_df: DataFrame, batch_id: int) -> None:
        # Any new file triggers a batch. Its rows are ignored; complete runs are found by listing.
        claims_dir = checkpoint_dir / "runs"
        runs = find_complete_runs(
            Location(spark, landing_dir),
            skip=_get_previously_claimed_runs(batch_id, claims_dir),
        )
        for run_id in runs:
            (claims_dir / f"{run_id}@{batch_id}").write_bytes(b"")
        if runs:
            append_batch(
                read_runs(spark, *[file for files in runs.values() for file in files]),
                batch_id,
            )

    if wait_for_marker:
        stream = trigger.reader(spark).text(str(landing_dir), recursiveFileLookup=True)
        return trigger.start(
            stream.writeStream.foreachBatch(load_complete_runs), checkpoint_dir
        )
    lines = scan_runs(trigger.reader(spark), str(landing_dir))
    return trigger.start(lines.writeStream.foreachBatch(load_lines), checkpoint_dir)


def _get_previously_claimed_runs(batch_id: int, claims_dir: Location) -> set[int]:
    """Return the run IDs claimed by earlier batches. A replayed batch reprocesses its own runs."""
    claims = (
        map(int, claim_file.name.split("@")) for claim_file in claims_dir.children()
    )
    return {run_id for run_id, owner_batch_id in claims if owner_batch_id != batch_id}
