"""Exact top-k inner product search using vector-approximation files (Weber, Schek and Blott, 1998).

Each component is quantized to a four-bit cell id. Scanning the cells gives a lower and an upper bound on every
score. Candidates are then scored exactly in descending order of upper bound, until none of the rest can enter
the top k. The index and the queries are split into blocks, and a task searches one index block for one query
block at a time, so neither side has to fit in memory or be broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.keys import keep_first
from starmart.session import shuffle_partitions
from starmart.storage.files import literal_path

CELLS = 16
INDEX_BLOCK = 16_384
# The index is replicated for each query block, so smaller blocks are used only when tasks would otherwise be idle.
QUERY_BLOCK = 16_384
LEAST_QUERY_BLOCK = 1_024
QUERIES_PER_SCAN = 64

_DENSITY_BINS = 256
_LONGS = np.iinfo(np.int64)
_BLOCK = "block int, ids array<long>, dimensions int, dtype string, vectors binary"
_APPROXIMATION = "cells binary, cell_low array<double>, cell_high array<double>"


def quantize_vector(vector: str | Column, scale: float) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class VectorIndex:
    """A vector-approximation file (VA-file) of `block_count` blocks, with one row per non-empty block."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        *,
        id_column: str = "vec_id",
        vector: str = "vector",
        block: int = INDEX_BLOCK,
    ) -> "VectorIndex":
        """Index all valid integer vectors (see `top_inner_products`), with about `block` vectors per block."""
        num_blocks = max(1, -(-rows.count() // block))
        grouped = _group_into_blocks(rows, id_column, vector, num_blocks)
        return cls(
            grouped.applyInArrow(_index_block, f"{_BLOCK}, {_APPROXIMATION}"),
            num_blocks,
        )

    def save(self, path: str) -> None:
        """Write the index as Parquet to a new folder so it can be reused across searches."""
        self.blocks.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load an index written by `save`."""
        blocks = spark.read.parquet(literal_path(path))
        return cls(blocks, blocks.selectExpr("nvl(max(block), 0) + 1").first()[0])

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        id_column: str = "vec_id",
        vector: str = "vector",
        block: int = QUERY_BLOCK,
    ) -> DataFrame:
        """Compute `top_inner_products` against the index, processing up to about `block` queries at a time."""
        if k < 1:
            raise ValueError("k must be at least 1")
        num_queries = queries.count()
        max_tasks = shuffle_partitions(queries.sparkSession)
        query_blocks = max(
            1,
            -(-num_queries // block),
            min(
                -(-max_tasks // self.block_count), -(-num_queries // LEAST_QUERY_BLOCK)
            ),
        )
        num_tiles = self.block_count * query_blocks
        num_tasks = min(num_tiles, max_tasks)

        def replicate_to_tiles(
            blocks: DataFrame, alias: str, tiles_expr: str
        ) -> DataFrame:
            replicated = blocks.selectExpr(
                f"explode({tiles_expr}) AS tile", f"struct(*) AS {alias}"
            )
            return replicated.withColumn(
                "task", F.expr(f"int(tile % {num_tasks})")
            ).repartitionById(num_tasks, "task")

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index_block, query_block in zip(batch["indexed"], batch["asked"]):
                    yield _search_block(index_block, query_block, k)

        packed_queries = _group_into_blocks(
            queries, id_column, vector, query_blocks
        ).applyInArrow(_pack_block, _BLOCK)
        index_tiles = (
            f"sequence(block * {query_blocks}L, (block + 1) * {query_blocks}L - 1)"
        )
        query_tiles = f"sequence(bigint(block), {num_tiles - 1}L, {query_blocks}L)"
        tiles = replicate_to_tiles(self.blocks, "indexed", index_tiles).join(
            replicate_to_tiles(packed_queries, "asked", query_tiles), ["task", "tile"]
        )
        matches = tiles.mapInArrow(
            search_tiles, "query_id long, vec_id long, score long"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )


def top_inner_products(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector: str = "vector",
    index_block: int = INDEX_BLOCK,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """Return up to `k` candidates with the highest inner product for each query, using integer vectors.

    Candidates with the query's own id are excluded, and ties are broken by ascending id. Rows with a null id,
    vector or component are skipped, and rows are deduplicated by id, keeping the vector that sorts first. Shorter
    vectors are zero-padded. Scores are clamped to the range of a long. Other columns are ignored, and the result
    is empty if there are no queries or no candidates.

    Returns:
        `query_id`, the one-based `rank`, the candidate's `vec_id` and the `score`.
    """
    index = VectorIndex.build(
        candidates, id_column=id_column, vector=vector, block=index_block
    )
    return index.search(
        queries, k, id_column=id_column, vector=vector, block=query_block
    )


def _group_into_blocks(
    rows: DataFrame, id_column: str, vector: str, num_blocks: int
) -> GroupedData:
    projected = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    deduplicated = keep_first(
        projected.filter(F.forall("vector", F.isnotnull)), ["id"], ["vector"]
    )
    return deduplicated.withColumn(
        "block", F.expr(f"int(pmod(xxhash64(id), {num_blocks}))")
    ).groupBy("block")


def _pack_block(rows: pa.Table) -> pa.Table:
    """Pack a block's vectors into a single row, as a matrix of the smallest integer dtype that fits."""
    vectors = rows["vector"].combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    # Round up to an even number of dimensions so that two cell ids can be packed per byte.
    dimensions = max(2, int(lengths.max() + 1) // 2 * 2)
    dtype = np.min_scalar_type(
        min(int(values.min(initial=0)), -1 - int(values.max(initial=0)))
    )
    matrix = np.zeros((len(rows), dimensions), dtype)
    matrix[np.arange(dimensions) < lengths[:, None]] = values
    return pa.table(
        {
            "block": rows["block"][:1],
            "ids": [rows["id"].to_numpy()],
            "dimensions": pa.array([dimensions], pa.int32()),
            "dtype": [dtype.str],
            "vectors": [matrix.tobytes()],
        }
    )


def _unpack_block(block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.frombuffer(block["vectors"].as_buffer(), block["dtype"].as_py())
    return block["ids"].values.to_numpy(), matrix.reshape(
        -1, block["dimensions"].as_py()
    )


def _index_block(rows: pa.Table) -> pa.Table:
    """Pack a block and append its approximation: each component's cell id and each cell's value range."""
    block = _pack_block(rows)
    matrix = _unpack_block(block.to_struct_array()[0])[1]
    cells = np.empty(matrix.shape, np.uint8)
    low, high = np.empty((2, matrix.shape[1], CELLS))
    for dimension in range(matrix.shape[1]):
        values = matrix[:, dimension].astype(float)
        bins = (
            (values - values.min()) / (np.ptp(values) + 1) * (_DENSITY_BINS - 1)
        ).astype(int)
        # Mean cell width is smallest when cell density is proportional to the square root of the value density.
        weights = np.sqrt(np.bincount(bins))
        cells[:, dimension] = (
            (weights.cumsum() - weights / 2) / weights.sum() * CELLS
        ).astype(int)[bins]
        low[dimension], high[dimension] = values.max(), values.min()
        np.minimum.at(low[dimension], cells[:, dimension], values)
        np.maximum.at(high[dimension], cells[:, dimension], values)
    packed_cells = cells[:, 0::2] << 4 | cells[:, 1::2]
    for name, value in (
        ("cells", packed_cells.tobytes()),
        ("cell_low", low.ravel()),
        ("cell_high", high.ravel()),
    ):
        block = block.append_column(name, pa.array([value]))
    return block


def _score_bounds(
    block: pa.StructScalar, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's lower and upper score bounds for every vector in the block, based on the cell ranges."""
    dimensions = block["dimensions"].as_py()
    common_dims = queries.shape[1]
    packed_cells = np.frombuffer(block["cells"].as_buffer(), np.uint8)
    cells = np.column_stack([packed_cells >> 4, packed_cells & 15]).reshape(
        -1, dimensions
    )[:, :common_dims]
    low, high = (
        block[name].values.to_numpy().reshape(-1, CELLS)
        for name in ("cell_low", "cell_high")
    )
    rounding_error = (
        4 * dimensions * np.finfo(float).eps * np.maximum(abs(low), abs(high))
    )
    centres = ((low + high) / 2)[np.arange(common_dims), cells]
    radii = ((high - low) / 2 + rounding_error)[np.arange(common_dims), cells]
    for start in range(0, len(queries), QUERIES_PER_SCAN):
        query_batch = queries[start : start + QUERIES_PER_SCAN].astype(float)
        for estimate, margin in zip(
            query_batch @ centres.T, abs(query_batch) @ radii.T
        ):
            yield np.minimum(estimate - margin, _LONGS.max), np.maximum(
                estimate + margin, _LONGS.min
            )


def _search_block(
    block: pa.StructScalar, query_block: pa.StructScalar, k: int
) -> pa.RecordBatch:
    (ids, vectors), (query_ids, queries) = _unpack_block(block), _unpack_block(
        query_block
    )
    common_dims = min(vectors.shape[1], queries.shape[1])
    vectors = vectors[:, :common_dims]
    queries = queries[:, :common_dims].astype(np.int64)
    matches = []
    for query_id, query, (lower, upper) in zip(
        query_ids, queries, _score_bounds(block, queries)
    ):
        is_candidate = ids != query_id
        if len(ids) > k:
            is_candidate &= upper >= np.partition(lower[is_candidate], -k)[-k]
        pending = np.flatnonzero(is_candidate)
        pending = pending[np.argsort(-upper[pending])]
        top_indices = pending[:0]
        scores = np.empty(0, np.int64)
        batch_size = 2 * k
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            top_indices = np.append(top_indices, batch)
            scores = np.append(scores, _exact_scores(vectors[batch], query))
            order = np.lexsort((ids[top_indices], ~scores))[:k]
            top_indices = top_indices[order]
            scores = scores[order]
            pending = pending[upper[pending] >= scores[-1]]
        matches.append(
            np.stack([np.full(len(top_indices), query_id), ids[top_indices], scores])
        )
    return pa.record_batch(list(np.hstack(matches)), ["query_id", "vec_id", "score"])


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (abs(vectors.astype(float)) @ abs(query.astype(float))).max() < _LONGS.max / 2:
        return vectors @ query
    return np.clip(
        vectors.astype(object) @ query.astype(object), _LONGS.min, _LONGS.max
    ).astype(np.int64)
