"""A tall matrix stored as row blocks and multiplied with MLlib's ``BlockMatrix``.

PySpark's wrapper serializes every block through Python and cannot split a product along its inner
dimension, which would put an entire tall matrix into one task. This module therefore calls the JVM
class through the same Py4J bridge as the wrapper, using DataFrames for input and output.
"""

import uuid
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count
from math import gcd, isqrt

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from meterbook.folders import remove_owned_directory, scratch_folder
from meterbook.llm.tasks import Batches, map_batches, shuffle_cleanup

BLOCK_ENTRIES = 2**18
# MLlib plans a product from the full block list, so taller matrices are split into slabs this size.
BLOCKS_PER_SLAB = 2**16
# Approximate maximum number of blocks of one operand held by a multiplication task.
_BLOCKS_PER_TASK = 8


class RowBlocks:
    """A matrix of row vectors, padded or truncated to the length of ``origin`` and centered on it.

    ``rows`` has a ``vector`` column of doubles and an arbitrary payload column ``row``. Each task
    splits its rows into blocks, and block ids are assigned round-robin across tasks. Unused block
    ids and rows are implicit zeros that do not affect a product, so no shuffle is needed to fill
    the blocks.
    """

    def __init__(self, rows: DataFrame, origin: np.ndarray) -> None:
        self.spark = rows.sparkSession
        self.width = len(origin)
        self.height = max(BLOCK_ENTRIES // self.width, 1)
        self._folder = scratch_folder(self.spark, "blocks")
        payload_type = pa.list_(to_arrow_type(rows.schema["row"].dataType))
        fields = dict.fromkeys(["task", "turn"], pa.int64()) | {"rows": payload_type}
        schema = pa.schema(fields | {"entries": pa.list_(pa.float64())})
        blocks = map_batches(rows, partial(_build_blocks, origin, self.height), schema)
        stored = self._store_matrices(blocks, self.width)
        max_task_id, max_local_id = stored.agg(F.max("task"), F.max("turn")).first()
        self._tasks = (max_task_id or 0) + 1
        self._count = self._tasks * ((max_local_id or 0) + 1)
        self._blocks = stored.withColumn(
            "number", F.col("turn") * self._tasks + F.col("task")
        )

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix ``A.T @ A``."""
        total = np.zeros((self.width, self.width))
        for _, blocks, n_blocks in self._slabs():
            matrix = self._matrix(
                blocks, F.lit(0), (self.height, self.width), (n_blocks, 1)
            )
            product = matrix.transpose().multiply(
                matrix, self._splits(n_blocks / _BLOCKS_PER_TASK)
            )
            for entries in _matrix_to_blocks(product).toArrow()["entries"]:
                total += entries.values.to_numpy().reshape(total.shape)
        return total

    def times(self, factor: np.ndarray) -> DataFrame:
        """Multiply by a local matrix, returning each payload ``row`` with its ``product`` row.

        With a single block column, MLlib would reduce the task count to the square root of the
        input's. To preserve parallelism, the blocks are staggered across several block columns and
        ``factor`` is replicated once per column.
        """
        n_cols, products = factor.shape[1], []
        factor_table = pa.table(
            {"entries": pa.ListArray.from_arrays([0, factor.size], factor.ravel())}
        )
        factor_block = self._store_matrices(
            self.spark.createDataFrame(factor_table), n_cols
        )
        for first_id, blocks, n_blocks in self._slabs():
            n_tasks = isqrt(max(blocks.rdd.getNumPartitions(), 1))
            n_splits = self._splits(n_blocks / n_tasks / _BLOCKS_PER_TASK)
            replicas = factor_block.withColumn(
                "number", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1)))
            )
            block_col = F.col("number") % n_splits
            left = self._matrix(
                blocks, block_col, (self.height, self.width), (n_blocks, n_splits)
            )
            right = self._matrix(replicas, F.lit(0), factor.shape, (n_splits, 1))
            product = _matrix_to_blocks(left.multiply(right, n_splits))
            products.append(product.withColumn("number", F.col("number") + first_id))
        product = reduce(DataFrame.union, products)
        # Product blocks are column-major. Slice them into rows before exploding, otherwise every
        # output row would carry a copy of the whole block.
        entries_expr = (
            f"transform(sequence(0, {n_cols - 1}), c -> entries[c * size(rows) + r])"
        )
        explode_expr = f"inline(transform(rows, (row, r) -> struct(row AS row, {entries_expr} AS product)))"
        payloads = self._blocks.select("number", "rows")
        return payloads.join(self._store(product, product.schema), "number").selectExpr(
            explode_expr
        )

    def discard(self) -> None:
        """Remove the stored blocks."""
        remove_owned_directory(self.spark, self._folder)

    def _store(self, blocks: DataFrame, read_schema: StructType) -> DataFrame:
        """Write blocks to Parquet and read them back.

        Row groups are kept small because Spark otherwise reads thousands of rows at a time.
        """
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with shuffle_cleanup(self.spark):
            blocks.write.option(
                "parquet.block.row.count.limit", _BLOCKS_PER_TASK
            ).parquet(path)
        return self.spark.read.schema(read_schema).parquet(path)

    def _store_matrices(self, blocks: DataFrame, width: int) -> DataFrame:
        """Write row-major ``entries`` in a layout that reads back as an MLlib ``matrix``."""
        dense = F.expr(
            f"struct(1, size(entries) DIV {width}, {width}, NULL, NULL, entries, true)"
        )
        matrix_df = blocks.withColumn(
            "matrix", dense.cast(MatrixUDT.sqlType().simpleString())
        )
        schema = StructType(list(blocks.drop("entries").schema)).add(
            "matrix", MatrixUDT()
        )
        return self._store(matrix_df.drop("entries"), schema)

    def _slabs(self) -> Iterator[tuple[int, DataFrame, int]]:
        """Yield each slab's first block id, its blocks renumbered from 0, and its maximum size."""
        for first_id in range(0, self._count, BLOCKS_PER_SLAB):
            n_blocks = min(BLOCKS_PER_SLAB, self._count - first_id)
            blocks = self._blocks.select(
                (F.col("number") - first_id).alias("number"), "matrix"
            )
            yield first_id, blocks.where(
                F.col("number").between(0, n_blocks - 1)
            ), n_blocks

    def _splits(self, least: float) -> int:
        """Return the smallest split count above ``least`` that is coprime with the task count.

        Blocks are partitioned by id modulo the split count, so this spreads each task's blocks
        evenly.
        """
        return next(n for n in count(int(least) + 1) if gcd(n, self._tasks) == 1)

    @staticmethod
    def _matrix(
        blocks: DataFrame,
        block_col: Column,
        block_shape: tuple[int, int],
        grid_shape: tuple[int, int],
    ) -> JavaObject:
        block_index = F.struct(F.col("number").cast("long"), block_col.cast("long"))
        shape = block_shape[0] * grid_shape[0], block_shape[1] * grid_shape[1]
        return callMLlibFunc(
            "createBlockMatrix",
            blocks.select(block_index, "matrix"),
            *block_shape,
            *shape,
        )


def _matrix_to_blocks(matrix: JavaObject) -> DataFrame:
    blocks = callMLlibFunc("getMatrixBlocks", matrix).toDF("place", "matrix")
    entries = F.unwrap_udt("matrix")["values"].alias("entries")
    return blocks.select(F.col("place._1").cast("long").alias("number"), entries)


def _build_blocks(origin: np.ndarray, height: int, batches: Batches) -> Iterator[dict]:
    local_ids = count()
    for batch in batches:
        for block in (
            batch[start : start + height] for start in range(0, len(batch), height)
        ):
            lengths = block["vector"].value_lengths().to_numpy()
            padded = np.zeros((len(block), max(lengths.max(), len(origin))))
            padded[np.arange(padded.shape[1]) < lengths[:, None]] = block[
                "vector"
            ].flatten()
            entries = (padded[:, : len(origin)] - origin).ravel()
            yield {
                "task": [TaskContext.get().partitionId()],
                "turn": [next(local_ids)],
                "rows": pa.ListArray.from_arrays([0, len(block)], block["row"]),
                "entries": pa.ListArray.from_arrays([0, len(entries)], entries),
            }
