"""PCA whitening of embeddings: centre them and scale their principal components to unit variance.

Tasks multiply blocks of centred vectors and Spark sums the products element-wise, so the driver collects only one
dimension-by-dimension matrix regardless of the number of vectors. Its eigenvectors are computed by ``eigen``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.llm.eigen import refined_eigh
from reelcare.plans.scratch import materialize, release

_MODEL_SCHEMA = (
    "axis bigint, count bigint, origin double, remainder double, "
    "covariance array<double>, loadings array<double>, variance double"
)


class Moments(NamedTuple):
    """The count, mean and population covariance of a set of vectors.

    The mean is ``origin + remainder``. Storing it in two parts avoids precision loss when centring far from zero.
    """

    count: int
    origin: np.ndarray
    remainder: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model, with unit-length ``components`` as columns in descending order of ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def dimension(self) -> int:
        """The dimension of the input vectors."""
        return len(self.components)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()

    def transform(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix."""
        return (vectors - self.moments.origin - self.moments.remainder) @ (
            self.components / np.sqrt(self.variances)
        )


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite element."""
    return F.forall(
        vector, lambda x: F.abs(x.cast("double")) < float("inf")
    ).eqNullSafe(True)


def fit_whitening(
    df: DataFrame, column: str = "embedding", components: int | None = None
) -> Whitening:
    """Fit the leading ``components`` (all by default) on the distinct vectors in a numeric array column.

    Duplicates add no weight, even if they are a third of all rows. Vectors are ignored if they are null or empty, have
    a null or non-finite element, or differ from the most common length (the longer on a tie). Zero-variance directions
    cannot be scaled and are dropped, so an empty table or a single vector yields no components.
    Components with equal variance form an arbitrary orthogonal basis of their subspace.
    """
    if components is not None and components < 1:
        raise ValueError("components must be positive")
    vectors = materialize(_distinct_vectors(df, column))
    length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), F.desc("length")).first()
    dimension = most_common.length if most_common else 0
    stats = moments(vectors.filter(F.size("vector") == dimension), dimension)
    release(vectors)
    if not stats.count:
        return Whitening(stats, np.empty(0), np.empty((0, 0)))
    variances, eigenvectors = refined_eigh(stats.covariance)
    rank = np.count_nonzero(
        variances > max(variances[0], 0) * dimension * np.finfo(np.float64).eps
    )
    num_components = min(rank, components or rank)
    return Whitening(
        stats, variances[:num_components], eigenvectors[:, :num_components]
    )


def whiten(df: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add or replace ``whitened``, an array with one element per component. All rows are kept, including duplicates.

    The result is null if the vector is null, has a null or non-finite element, or does not match the model's dimension.
    """
    num_components = len(model.variances)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        whitened = model.transform(_to_matrix(vectors.drop_null(), model.dimension))
        end_offsets = (
            np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False))
            * num_components
        )
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), whitened.ravel(), mask=vectors.is_null()
        )

    vector = F.col(column).cast("array<double>")
    return df.withColumn(
        "whitened",
        project(
            F.when(is_finite(vector) & (F.size(vector) == model.dimension), vector)
        ),
    )


def identity_error(df: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """Return the maximum absolute difference between the identity and the covariance of the whitened distinct vectors.

    This measures rounding error on the training data and drift on new data. It is 0 if the model has no components.
    """
    whitened = whiten(_distinct_vectors(df, column), model, "vector").selectExpr(
        "whitened AS vector"
    )
    covariance = moments(whitened, len(model.variances)).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def save_whitening(spark: SparkSession, model: Whitening, model_dir: str) -> None:
    """Save a model to a new directory, so later jobs can project queries and new vectors into the same space.

    The model is stored as a Parquet table with one row per axis. The first rows also hold the component variances.
    """
    count, *axis_stats = model.moments
    columns = (
        values.tolist() for values in (*axis_stats, model.components, model.variances)
    )
    rows = [(axis, count, *values) for axis, values in enumerate(zip_longest(*columns))]
    spark.createDataFrame(rows, _MODEL_SCHEMA).write.parquet(model_dir)


def load_whitening(spark: SparkSession, model_dir: str) -> Whitening:
    """Load a model saved by ``save_whitening``, bit for bit. Raise ``ValueError`` on missing or duplicate rows."""
    table = (
        spark.read.schema(_MODEL_SCHEMA).parquet(model_dir).toArrow().sort_by("axis")
    )
    axes, counts, origin, remainder, covariance, loadings, variances = (
        col.combine_chunks() for col in table.columns
    )
    dimension = len(table)
    variances = variances.drop_null().to_numpy()
    if (
        axes.to_pylist() != list(range(dimension))
        or len(covariance.flatten()) != dimension**2
    ):
        raise ValueError(f"{model_dir} does not hold one whole whitening model")
    count = counts[0].as_py() if dimension else 0
    stats = Moments(
        count,
        origin.to_numpy(),
        remainder.to_numpy(),
        _to_matrix(covariance, dimension),
    )
    return Whitening(stats, variances, _to_matrix(loadings, len(variances)))


def moments(vectors: DataFrame, dimension: int) -> Moments:
    """Compute the moments of the non-null arrays in ``vector`` in two passes: the mean, then the centred products."""
    if not dimension:
        return Moments(0, np.empty(0), np.empty(0), np.empty((0, 0)))
    *sums, count = _sum_over_blocks(
        vectors, dimension, lambda block: np.append(block.sum(axis=0), len(block))
    )
    divisor = max(count, 1)
    origin = np.array(sums) / divisor

    def compute_centred_products(block: np.ndarray) -> np.ndarray:
        centred = block - origin
        return np.vstack([centred.T @ centred, centred.sum(axis=0)])

    means = _sum_over_blocks(vectors, dimension, compute_centred_products) / divisor
    if not np.isfinite(means).all():
        raise ValueError(
            "the vectors' covariance is beyond the range of doubles; scale them down"
        )
    return Moments(
        int(count), origin, means[-1], means[:-1] - np.outer(means[-1], means[-1])
    )


def _distinct_vectors(df: DataFrame, column: str) -> DataFrame:
    vectors = df.select(F.col(column).alias("vector"))
    return vectors.filter(
        is_finite(F.col("vector")) & (F.size("vector") > 0)
    ).distinct()


def _sum_over_blocks(
    vectors: DataFrame, dimension: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``block_fn`` element-wise over all blocks of vectors, first within each partition, then across partitions."""
    empty_block = np.empty((0, dimension))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            _to_matrix(batch["vector"].drop_null(), dimension) for batch in batches
        )
        cell_sums = sum(map(block_fn, blocks), block_fn(empty_block)).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(cell_sums), "value": cell_sums[cell_sums != 0]}
        )

    partial_sums = vectors.select(F.col("vector").cast("array<double>")).mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    cell_sums = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = block_fn(empty_block)
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)
