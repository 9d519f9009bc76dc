"""Training inputs and packing metrics for the output of :mod:`cardmill.llm.packing`."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.llm.batches import (
    flatten_binary,
    list_array,
    sizes_to_offsets,
    concat_ranges,
)
from cardmill.llm.packing import SEQUENCE_TOKENS


def build_training_rows(sequences: DataFrame) -> DataFrame:
    """Convert each ``padded_sequences`` row to three arrays for per-segment attention masking.

    ``input_ids`` holds the token ids. ``segment_ids`` numbers the segments from 1, and
    ``position_ids`` restarts at 0 in each segment; both are 0 for padding. Only ``sequence_id`` and
    ``doc_ids`` are passed through. Empty input returns no rows. Does not shuffle.
    """

    @F.arrow_udf(
        "input_ids array<int>, position_ids array<int>, segment_ids array<int>"
    )
    def build_arrays(ids: pa.Array, offsets: pa.Array, n_tokens: pa.Array) -> pa.Array:
        data, byte_bounds = flatten_binary(ids)
        input_ids = data.view("<i4")
        bounds = byte_bounds // 4
        n_tokens = n_tokens.to_numpy()
        n_segments = offsets.value_lengths().to_numpy()
        unpadded_bounds = sizes_to_offsets(n_tokens)
        starts = offsets.flatten().to_numpy() + np.repeat(
            unpadded_bounds[:-1], n_segments
        )
        lengths = np.diff(starts, append=unpadded_bounds[-1])
        token_idx = concat_ranges(bounds[:-1], n_tokens)

        position_ids, segment_ids = np.zeros((2, len(input_ids)), np.int32)
        position_ids[token_idx] = concat_ranges(0, lengths)
        segment_ids[token_idx] = np.repeat(concat_ranges(1, n_segments), lengths)
        return pa.StructArray.from_arrays(
            [
                list_array(values, bounds)
                for values in (input_ids, position_ids, segment_ids)
            ],
            ["input_ids", "position_ids", "segment_ids"],
        )

    arrays = build_arrays("ids", "offsets", "n_tokens").alias("arrays")
    training_df = sequences.select("sequence_id", "doc_ids", arrays)
    return training_df.select("sequence_id", "doc_ids", "arrays.*")


def packing_report(segments: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Summarize in one row how the slack in ``pack_documents`` trades padding against splits.

    Counts ``documents``, ``sequences``, ``tokens``, the ``padding`` added by ``padded_sequences``,
    splits within documents (``cuts``), and splits not required by document length (``extra_cuts``).
    All counts are 0 for empty input. Token ids are not read.
    """
    is_first_segment = F.col("start") == 0
    tokens = F.col("tokens")
    sequence_stats = segments.groupBy("sequence_id").agg(
        F.count_if(is_first_segment).alias("documents"),
        F.lit(1).alias("sequences"),
        F.sum("length").alias("tokens"),
        F.count_if(~is_first_segment).alias("cuts"),
        F.count_if(F.col("start") % capacity != 0).alias("extra_cuts"),
    )
    padding = F.when(F.bit_count(tokens) == 1, 0).otherwise(capacity - tokens)
    metric_names = ("documents", "sequences", "tokens", "padding", "cuts", "extra_cuts")
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_names]
    return sequence_stats.withColumn("padding", padding).agg(*totals)
