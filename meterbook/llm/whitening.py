"""PCA whitening of embeddings using MLlib block matrices.

Mean-centred vectors are indexed into a row-blocked matrix X. The scatter matrix X^T X is
eigendecomposed locally. Multiplying the blocks by the scaled eigenvectors then yields
uncorrelated coordinates with unit variance.
"""

import io
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook import folders
from meterbook.llm.row_blocks import RowBlocks

# The scatter and whitening matrices are held in local memory; this caps each at 134 MB.
MAX_DIMENSIONS = 4096


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform: sample count, mean, principal axes (columns) and variances."""

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix to apply to mean-centred rows."""
        return self.axes / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for whitening: the count, mean and centred scatter matrix.

    Moments can be merged with ``+``, so a growing dataset can be refitted incrementally from its
    new rows alone. Changing the number of components requires no additional scan.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Moments":
        """Load moments written by ``save``."""
        with np.load(io.BytesIO(folders.read_bytes(spark, path))) as arrays:
            return cls(int(arrays["count"]), arrays["mean"], arrays["scatter"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the moments losslessly to a new file."""
        buffer = io.BytesIO()
        np.savez(buffer, count=self.count, mean=self.mean, scatter=self.scatter)
        folders.write_bytes(spark, path, buffer.getvalue())

    def __add__(self, other: "Moments") -> "Moments":
        """Merge moments, squaring only the difference of the means for numerical stability."""
        dim = max(len(self.mean), len(other.mean))
        count = self.count + other.count
        left = self._padded(dim)
        right = other._padded(dim)
        delta = right.mean - left.mean
        weight = right.count / max(count, 1)
        correction = np.outer(delta, delta) * (left.count * weight)
        return Moments(
            count, left.mean + delta * weight, left.scatter + right.scatter + correction
        )

    def whitening(self, components: int | None = None) -> Whitening:
        """Compute the whitening transform from these moments. See ``fit_whitening`` for details."""
        count, mean = self.count, self.mean
        if not len(mean):
            return Whitening(count, mean, np.zeros((0, 0)), np.zeros(0), 0.0)
        covariance = self.scatter / count
        variances, axes = np.linalg.eigh(covariance)
        # Variances below the threshold are floating-point error and are treated as zero.
        rtol = np.finfo(float).eps * 4 * len(mean)
        threshold = max(variances[-1] * rtol, (np.abs(mean).max() * rtol) ** 2)
        top = np.flatnonzero(variances > threshold)[::-1][:components]
        signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(mean))])
        return Whitening(
            count, mean, (axes * signs)[:, top], variances[top], covariance.trace()
        )

    def _padded(self, dim: int) -> "Moments":
        pad_width = 0, dim - len(self.mean)
        return Moments(
            self.count, np.pad(self.mean, pad_width), np.pad(self.scatter, pad_width)
        )


def is_finite(column: str) -> Column:
    """Return a predicate that is true for non-null vectors whose elements are all finite."""
    vector = F.col(column).cast("array<double>")
    infinity = float("inf")
    # array_contains returns null if the value is absent and any element is null.
    # Spark orders NaN above infinity, so array_max catches both.
    below_infinity = F.ifnull(F.array_max(vector) < infinity, F.lit(True))
    return (~F.array_contains(vector, -infinity) & below_infinity).eqNullSafe(True)


def column_sums(vectors: DataFrame, column: str) -> tuple[int, list]:
    """Return the vector count and per-dimension sums. A sum is None on integer overflow."""
    exploded_df = vectors.select(F.posexplode_outer(column))
    totals_df = exploded_df.groupBy("pos").agg(F.count("*"), F.try_sum("col"))
    stats = {pos: values for pos, *values in totals_df.head(MAX_DIMENSIONS + 2)}
    empty_count, _ = stats.pop(None, (0, None))
    if len(stats) > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have at most {MAX_DIMENSIONS} dimensions")
    return empty_count + stats.get(0, [0])[0], [
        stats[pos][1] for pos in range(len(stats))
    ]


def compute_moments(vectors: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all finite vectors. Empty input yields moments with a zero count."""
    finite_df = _to_vector_rows(vectors, column, F.lit(True))
    count, sums = column_sums(finite_df, "vector")
    mean = np.array(sums, float) / max(count, 1)
    if not sums:
        return Moments(count, mean, np.zeros((0, 0)))
    blocks = RowBlocks(finite_df, mean)
    try:
        return Moments(count, mean, blocks.scatter())
    finally:
        blocks.discard()


def fit_whitening(
    vectors: DataFrame, column: str = "embedding", components: int | None = None
) -> Whitening:
    """Fit PCA whitening on all finite vectors, using the population covariance (divisor n).

    Null vectors and those containing null, NaN or infinite elements are excluded. Shorter vectors
    are zero-padded, and duplicates are not removed. At most ``components`` axes are kept, in
    descending order of variance. Zero-variance axes are dropped, so fewer than two vectors yield
    no axes. Each axis is signed so that its largest-magnitude element is positive; the basis is
    arbitrary where variances are equal.
    """
    return compute_moments(vectors, column).whitening(components)


def whiten(
    vectors: DataFrame, whitening: Whitening, column: str = "embedding"
) -> DataFrame:
    """Replace the vector column with its ``whitened`` coordinates, keeping all other columns.

    Rows with a null or non-finite vector are dropped; duplicate rows and null ids are kept. Vectors
    are zero-padded or truncated to the fitted dimensions. An existing ``whitened`` column is
    overwritten, and empty input yields empty output.
    """
    other_cols = [
        F.col(f"`{name}`") for name in vectors.drop(column, "whitened").columns
    ]
    empty_array = F.array().cast("array<double>").alias("whitened")
    if not whitening.variances.size:
        return vectors.filter(is_finite(column)).select(*other_cols, empty_array)
    blocks = RowBlocks(
        _to_vector_rows(vectors, column, F.struct(*other_cols, empty_array)),
        whitening.mean,
    )
    whitened_row = F.col("row").withField("whitened", F.col("product"))
    return (
        blocks.times(whitening.matrix).select(whitened_row.alias("row")).select("row.*")
    )


def identity_error(whitened_df: DataFrame, components: int) -> float:
    """Return the maximum absolute deviation of the ``whitened`` covariance from the identity."""
    errors = [
        F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)
        for i in range(components)
        for j in range(i + 1)
    ]
    return (
        max(abs(error or 0.0) for error in whitened_df.agg(*errors).first())
        if errors
        else 0.0
    )


def _to_vector_rows(vectors: DataFrame, column: str, payload: Column) -> DataFrame:
    vector = F.col(column).cast("array<double>")
    return vectors.filter(is_finite(column)).select(
        payload.alias("row"), vector.alias("vector")
    )
