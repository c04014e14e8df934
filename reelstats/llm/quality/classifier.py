"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a linear model.
Its normal equations are sums over documents, so each partition computes partial sums and only
fixed-size matrices are shuffled. Isotonic regression, fitted on out-of-fold scores, then maps
ridge scores to the fraction of positive examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.batches import Columns, map_arrow_partitions, with_arrow_columns
from reelstats.llm.quality.statistics import STATISTICS
from reelstats.operators.joins import join_aggregated
from reelstats.sources.scratch import materialize_and_aggregate

NUM_FOLDS = 4
# Bin width for calibrating ridge scores, which are fitted to labels of 0 and 1.
CALIBRATION_STEP = 1 / 512

# Prevents a statistic with near-zero variance in the training set from dominating the distance.
_MIN_DEVIATION = 0.02
_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate ``exp(-|x - y|^2 / 2)`` on scaled inputs."""

    frequencies: np.ndarray
    phases: np.ndarray

    @staticmethod
    def draw(scales: np.ndarray, num_features: int, seed: int) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(scales), num_features)) / scales[:, None]
        return FourierFeatures(frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            points @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights fitted to labels centered on the class prior, and the calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights, self.knots, self.probabilities
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    num_features: int = 384,
    bandwidth: float = 4.0,
    penalty: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a model of ``labels.quality`` (0 or 1) on the ``statistics`` of all labelled ``docs``.

    The inputs are joined on ``doc_id``; other columns are ignored. ``bandwidth`` is the kernel
    width in standard deviations. Null ids and labels other than 0 and 1 are excluded. Multiple
    labels for an id are averaged, and duplicate documents each count as an example. With
    single-class training data the model always predicts that class; with no training data every
    text scores 1.
    """
    targets = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    # Duplicate texts have identical statistics, so they are assigned to the same fold.
    examples, summary = materialize_and_aggregate(
        join_aggregated(
            docs.select("doc_id", "statistics"), targets, ["doc_id"]
        ).select(
            "statistics",
            "target",
            F.pmod(F.hash("statistics"), F.lit(NUM_FOLDS)).alias("fold"),
        ),
        prior=F.coalesce(F.avg("target"), F.lit(1.0)),
        **{
            name: F.stddev_pop(F.col("statistics")[i])
            for i, name in enumerate(STATISTICS)
        },
    )
    stddevs = np.array([max(summary[name] or 0, _MIN_DEVIATION) for name in STATISTICS])
    features = FourierFeatures.draw(bandwidth * stddevs, num_features, seed)

    def solve(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + penalty * np.eye(num_features), equations[:, -1]
        )

    by_fold = _normal_equations(examples, features, summary["prior"])
    total = by_fold.sum(axis=0)
    bins = _score_bins(
        examples, features, np.stack([solve(total - fold) for fold in by_fold])
    )
    knots, probabilities = fit_isotonic_regression(bins or [(0.0, summary["prior"], 1)])
    return QualityModel(features, solve(total), knots, probabilities)


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, computed from ``statistics`` only.

    Every row is scored, including null and empty texts, and identical texts get the same score.
    Duplicate rows are preserved, and an existing ``score`` column is overwritten.
    """

    def predict(statistics: pa.Array) -> Columns:
        return [
            np.concatenate(
                [
                    model.score(_to_matrix(batch))
                    for batch in _iter_batches([statistics])
                ]
            )
        ]

    return with_arrow_columns(docs, F.col("statistics"), predict, "score double")


def fit_isotonic_regression(
    bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots and values of the isotonic fit to ``(score, label sum, count)`` bins."""
    pools: list[tuple[float, float, float, int]] = []
    for high, total, count in sorted(bins):
        low = high
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            low, _, prev_total, prev_count = pools.pop()
            total, count = total + prev_total, count + prev_count
        pools.append((low, high, total, count))
    knots = {
        score: total / count
        for low, high, total, count in pools
        for score in (low, high)
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> np.ndarray:
    """Return the augmented matrix ``[Z'Z | Z'(target - prior)]`` for each fold."""
    num_features = len(features.phases)
    shape = (NUM_FOLDS, num_features, num_features + 1)

    def sum_partition(slices: Iterator[pa.Array]) -> Iterator[Columns]:
        sums = np.zeros(shape)
        for design, targets, folds in _iter_feature_batches(slices, features):
            augmented = np.column_stack([design, targets - prior])
            for fold in range(NUM_FOLDS):
                sums[fold] += design[folds == fold].T @ augmented[folds == fold]
        yield range(num_features), [
            sums[:, row].tobytes() for row in range(num_features)
        ]

    def merge_sums(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(part.as_py()) for batch in batches for part in batch["sums"]
        )
        yield pa.record_batch({"row": [key[0].as_py()], "sums": [total.tobytes()]})

    schema = "row long, sums binary"
    equations = np.zeros(shape)
    partial_sums = map_arrow_partitions(examples, F.struct("*"), sum_partition, schema)
    for row, sums in (
        partial_sums.groupBy("row").applyInArrow(merge_sums, schema).collect()
    ):
        equations[:, row] = np.frombuffer(sums).reshape(NUM_FOLDS, -1)
    return equations


def _score_bins(
    examples: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> list:
    """Score examples with their fold's ``weights`` and return the label sum and count per bin."""

    def bin_scores(slices: Iterator[pa.Array]) -> Iterator[Columns]:
        for design, targets, folds in _iter_feature_batches(slices, features):
            steps = (
                np.einsum("ij,ij->i", design, weights[folds]).clip(-2, 2)
                / CALIBRATION_STEP
            )
            yield np.rint(steps) * CALIBRATION_STEP, targets

    scored = map_arrow_partitions(
        examples, F.struct("*"), bin_scores, "score double, target double"
    )
    return scored.groupBy("score").agg(F.sum("target"), F.count("*")).collect()


def _iter_feature_batches(
    slices: Iterator[pa.Array], features: FourierFeatures
) -> Iterator[tuple]:
    for batch in _iter_batches(slices):
        statistics, targets, folds = batch.flatten()
        yield features(_to_matrix(statistics)), targets.to_numpy(), folds.to_numpy()


def _iter_batches(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for rows in slices:
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            yield rows[start : start + _ROWS_PER_BATCH]


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(len(statistics), len(STATISTICS))
