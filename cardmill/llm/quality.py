"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel, reducing the fit to a fixed-size linear
system. Each task computes partial sums of the normal equations, Spark aggregates them, and only the
total is collected to the driver. Isotonic regression then maps scores to probabilities. It is
fitted to ridge regression's closed-form leave-one-out scores, so no holdout set is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.llm.batches import list_array
from cardmill.llm.corpus import select_texts, sanitized_text
from cardmill.llm.text_statistics import STATISTICS, text_statistics
from cardmill.plans.partitioning import shuffle_partitions
from cardmill.sources.storage import working_folder
from cardmill.sources.tables import snapshot, write_and_count

MIN_QUALITY_SCORE = 0.5

_ROWS_PER_BLOCK = 2_000
_ROWS_PER_TASK = 10_000
# Ridge scores can overshoot the 0/1 targets. For calibration, clip them to this range and round.
_SCORE_RANGE = (-1.0, 2.0)
_SCORE_DECIMALS = 3


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, bandwidths: np.ndarray, count: int, seed: int
    ) -> "FourierFeatures":
        """Sample ``count`` random features for a kernel with one bandwidth per statistic."""
        samples = np.random.default_rng(seed).standard_normal((len(centre), count // 2))
        return cls(centre, samples / bandwidths[:, None])

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        phases = (statistics - self.centre) @ self.frequencies
        return np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(phases.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: ridge ``weights``, the positive-class prior as intercept, and calibration knots."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Return the calibrated probability that a text with these statistics is high quality."""

        @F.arrow_udf("double")
        def quality(rows: pa.Array) -> pa.Array:
            raw_scores = [
                self.features(block) @ self.weights
                for block in _split_into_blocks(rows)
            ]
            return pa.array(
                np.interp(
                    self.prior + np.concatenate(raw_scores), self.knots, self.chances
                )
            )

        return quality(statistics)


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` per row, materialised so that fitting never shuffles text.

    Each text is processed independently and in full, regardless of id or length. Statistics are zero
    for null and empty texts. Other columns are ignored regardless of name, and empty input returns
    no rows.
    """
    return snapshot(
        select_texts(docs).select("doc_id", text_statistics("text").alias("statistics"))
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    *,
    features: int = 512,
    bandwidth: float = 5.0,
    ridge: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to all :func:`document_statistics` rows whose ``quality`` in ``labels`` is 0 or 1.

    Labels with a null value or id are ignored, and multiple labels for one id are averaged.
    Duplicate documents each count as an example. With a single class, every text is scored as that
    class; with no labels, every text scores 0.5. ``bandwidth`` is in standard deviations.
    """
    spark = statistics.sparkSession
    targets = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("y"))
    )
    with working_folder(spark) as work_dir:
        labelled = statistics.join(targets, "doc_id").select("statistics", "y")
        examples, count = write_and_count(labelled, work_dir / "examples")
        prior, means, stddevs = _compute_moments(examples)
        feature_map = FourierFeatures.draw(means, stddevs * bandwidth, features, seed)
        if not count:
            weights = np.zeros(2 * feature_map.frequencies.shape[1])
            return QualityModel(
                feature_map, 0.5, weights, np.array([0.5]), np.array([0.5])
            )

        # Each task emits a fixed-size partial sum, so coalesce to amortise it over many rows.
        max_partitions = max(
            spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
        )
        examples = examples.coalesce(min(count // _ROWS_PER_TASK + 1, max_partitions))
        gram, moments = _normal_equations(examples, feature_map, prior)
        # OpenBLAS can deadlock in an LU factorisation once the process has forked the JVM.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
        weights = inverse @ moments
        histogram = _leave_one_out_histogram(
            examples, feature_map, prior, weights, inverse
        )
    return QualityModel(
        feature_map, prior, weights, *fit_isotonic_regression(histogram)
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` scoring at least ``min_score``, unchanged and without a shuffle."""
    return docs.filter(model.score(text_statistics(sanitized_text())) >= min_score)


def fit_isotonic_regression(
    points: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ``(score, mean label, weight)`` points.

    Scores must be distinct. Returns the mean score and mean label of each pool, both increasing.
    """
    pools: list[np.ndarray] = []
    for score, label, weight in sorted(points):
        pool = np.array([score * weight, label * weight, weight], float)
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    scores, labels, weights = np.transpose(pools)
    return scores / weights, np.clip(labels / weights, 0, 1)


def _split_into_blocks(statistics: pa.Array) -> list[np.ndarray]:
    rows = statistics.flatten().to_numpy().reshape(-1, len(STATISTICS)).astype(float)
    return np.array_split(rows, len(rows) // _ROWS_PER_BLOCK + 1)


def _iter_examples(
    batches: Iterator[pa.RecordBatch], feature_map: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        blocks = _split_into_blocks(batch["statistics"])
        yield from zip(
            map(feature_map, blocks), np.array_split(batch["y"].to_numpy(), len(blocks))
        )


def _compute_moments(examples: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean label and each statistic's mean and standard deviation (1 if constant)."""
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    prior, *moments = examples.agg(
        F.avg("y"), F.array(*map(F.avg, columns)), F.array(*map(F.stddev_pop, columns))
    ).first()
    means, stddevs = np.nan_to_num(np.array(moments, float))
    return prior, means, np.where(stddevs > 1e-6, stddevs, 1.0)


def _normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'(y - prior)`` by summing within each partition, then by equation."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            z.T @ np.column_stack([z, y - prior])
            for z, y in _iter_examples(batches, feature_map)
        )
        if np.ndim(partial_sum):
            terms = list_array(
                partial_sum.ravel(),
                np.arange(len(partial_sum) + 1) * partial_sum.shape[1],
            )
            yield pa.record_batch(
                {"equation": np.arange(len(partial_sum)), "terms": terms}
            )

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        terms = (
            partial_sums["terms"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(partial_sums), -1)
        )
        return pa.table(
            {"equation": partial_sums["equation"][:1], "terms": [terms.sum(axis=0)]}
        )

    schema = "equation long, terms array<double>"
    partial_sums = examples.mapInArrow(sum_partition, schema)
    totals = (
        partial_sums.groupBy("equation")
        .applyInArrow(merge_partial_sums, schema)
        .collect()
    )
    equations = np.array([terms for _, terms in sorted(totals)])
    return equations[:, :-1], equations[:, -1]


def _leave_one_out_histogram(
    examples: DataFrame,
    feature_map: FourierFeatures,
    prior: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, float, float]]:
    """Return ``(score, mean label, row count)`` for each rounded leave-one-out score."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for z, y in _iter_examples(batches, feature_map):
            leverage = np.einsum("ij,ij->i", z @ inverse, z)
            score = prior + (z @ weights - leverage * (y - prior)) / (1 - leverage)
            rounded = score.clip(*_SCORE_RANGE).round(_SCORE_DECIMALS)
            yield pa.record_batch({"score": rounded, "y": y})

    scored = examples.mapInArrow(score_leave_one_out, "score double, y double")
    return scored.groupBy("score").agg(F.avg("y"), F.count("*")).collect()
