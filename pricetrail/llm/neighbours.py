"""Approximate nearest neighbours by inner product.

Vectors are hash-partitioned by id into shards, and queries into blocks. Each task searches one
shard's hash tables for one query block. This bounds task size and handles skew: even a bucket or
vector shared by a third of all rows is spread across every shard. Candidates are scored within
the task that finds them, without a shuffle.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.multiprobe import ProbeConfig, ShardIndex
from pricetrail.operators.keyed import top_n_per_key

_CELL_KEYS = ("dimensions", "shard", "block")
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "examined": pa.float64(),
    }
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    probe_config: ProbeConfig = ProbeConfig(),
    shard_rows: int = 32768,
    block_rows: int = 32768,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score, examined) for two (vec_id, embedding) tables.

    Each query gets the top `k` vectors found by inner product, or all of them if there are fewer.
    Scores are exact, in double precision, and ties are broken by the smaller vec_id. `examined`
    is the fraction of the neighbour's shard that was scored.

    A row is dropped if its id is null, or its vector is null, zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the greatest vector. Only vectors of the same
    dimension are compared. Other columns are ignored.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    # The block count doesn't affect the result, so use at least enough to occupy every core.
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(max(queries.count() / block_rows, num_cores / num_shards))

    def replicate_to_cells(
        df: DataFrame,
        hash_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        deduplicated = df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
        return deduplicated.selectExpr(
            "*",
            "size(embedding) AS dimensions",
            f"int(pmod(xxhash64(vec_id), {num_buckets})) AS {hash_col}",
            f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
        ).repartition(num_shards * num_blocks, *_CELL_KEYS)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return _RESULT_SCHEMA.empty_table()
        index = ShardIndex(*_to_sorted_matrix(shard), k, probe_config)
        batches = []
        for query_id, query in zip(*_to_sorted_matrix(block)):
            ids, scores, num_scored = index.search(
                query, query_id if skip_own_id else None
            )
            columns = np.broadcast_arrays(
                query_id, ids, scores, num_scored / shard.num_rows
            )
            batches.append(
                pa.record_batch(
                    [column.copy() for column in columns], schema=_RESULT_SCHEMA
                )
            )
        return pa.Table.from_batches(batches).combine_chunks()

    shard_results = (
        replicate_to_cells(vectors, "shard", num_shards, "block", num_blocks)
        .groupBy(*_CELL_KEYS)
        .cogroup(
            replicate_to_cells(
                queries, "block", num_blocks, "shard", num_shards
            ).groupBy(*_CELL_KEYS)
        )
        .applyInArrow(
            search_shard, "query_id long, vec_id long, score double, examined double"
        )
    )
    return top_n_per_key(
        shard_results, ["query_id"], "score DESC, vec_id", k
    ).selectExpr("query_id", "place AS rank", "vec_id", "score", "examined")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a valid id and vector. Floats are widened only after the shuffles."""
    element_type = (
        "float" if df.select("embedding").dtypes[0][1] == "array<float>" else "double"
    )
    return df.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        f"CAST(embedding AS array<{element_type}>) AS embedding",
    ).filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('Infinity'))"
    )


def _to_sorted_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vector matrix, sorted by id so that task retries are deterministic."""
    table = table.sort_by("vec_id")
    components = (
        table["embedding"].combine_chunks().flatten().cast(pa.float64()).to_numpy()
    )
    return table["vec_id"].to_numpy(), components.reshape(table.num_rows, -1)
