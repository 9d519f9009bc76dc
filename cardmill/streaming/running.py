"""Reader, trigger and state store configuration for streaming queries."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from cardmill.sources.storage import Location

# State never expires, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger settings for a file stream.

    ``poll_every`` is a processing-time interval such as "1 minute". ``files_per_batch`` is the
    maximum number of files per micro-batch.
    """

    poll_every: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a file stream reader that overrides Spark's default of skipping old files."""
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader

    def start(
        self, writer: DataStreamWriter, checkpoint_dir: Location
    ) -> StreamingQuery:
        """Start a query, applying defaults for unset state store settings to this query only."""
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        conf = checkpoint_dir.spark.conf
        missing_keys = [key for key in _STATE_DEFAULTS if conf.get(key, None) is None]
        for key in missing_keys:
            conf.set(key, _STATE_DEFAULTS[key])
        try:
            return writer.trigger(**trigger).start(
                checkpointLocation=str(checkpoint_dir)
            )
        finally:
            for key in missing_keys:
                conf.unset(key)


AVAILABLE_NOW = TriggerOptions()
