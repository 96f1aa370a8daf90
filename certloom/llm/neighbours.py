"""Approximate nearest neighbour search by inner product, based on SRS (Sun et al., VLDB 2014).

An extra coordinate maps all vectors onto a sphere, where the largest inner product is the smallest distance.
They are then projected onto a few Gaussian (2-stable) directions. The ratio of a pair's squared projected
distance to its squared true distance is chi-square distributed. A search therefore reads projected neighbours
from a kd-tree, nearest first, and verifies them on the original vectors. It stops once the next is so distant
that anything better than the k-th result would have been found with probability `confidence`.

The top of the tree is fitted on a sample and partitions all rows into *cells*; a task builds the rest of the
tree for its cell. A query first probes its own cell, and then only the cells within its stopping radius.
Oversized cells are split into parts, and queries are batched into blocks, so every task's input is bounded.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    hypot,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    try_element_at,
    xxhash64,
)

from certloom.llm.batches import to_list_array, lengths_to_offsets, take_rows
from certloom.llm.kd_tree import KdTree
from certloom.operators.joins import join_facts
from certloom.operators.tuning import get_shuffle_partitions
from certloom.shipping import register_module_by_value
from certloom.sinks.scratch import materialize

register_module_by_value(__name__)

PART_ROWS = 16_384
SAMPLE_ROWS = 65_536
_LEAF_ROWS = 128
_INITIAL_VERIFY_ROWS = 256
_QUERIES_PER_BATCH = 256
# Added to squared distances on the unit sphere, so that ties are not lost to rounding error.
_ROUNDING_TOLERANCE = 1e-6
_RESULTS_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    confidence: float = 0.97,
    projections: int = 12,
    part_rows: int = PART_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return each query's approximate top `k` candidates: query_id, 1-based `rank`, vec_id and inner product `score`.

    Both inputs need vec_id and `embedding` columns. Each true neighbour is found with probability at least
    `confidence`. A candidate with the query's own id is excluded, and ties go to the smaller vec_id. The
    top of the tree is fitted on up to `sample_rows` rows; every row is indexed.

    Rows with a null id are ignored, as are vectors that are null, empty or all zero, or contain a null or
    non-finite value. Duplicate ids are resolved to the lexicographically greatest vector. Shorter vectors are
    zero-padded. The result is empty if there are no queries or no candidates.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be positive, and confidence between 0 and 1")
    spark = candidates.sparkSession
    queries, candidates = (
        materialize(_select_valid_vectors(df), "vectors")
        for df in (queries, candidates)
    )
    norm = aggregate("vector", lit(0.0), lambda acc, value: hypot(acc, value))
    n_rows, dimensions, max_norm = candidates.agg(
        count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    if n_rows == 0:
        return spark.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score double"
        )

    space = _ProjectionSpace(dimensions, max_norm, projections, confidence)
    tree = _fit_partition_tree(candidates, n_rows, space, part_rows, sample_rows)
    indexed = materialize(
        _assign_cells(candidates, tree, space.project_candidates), "index"
    )
    cell_sizes = np.zeros(tree.n_leaves, np.int64)
    for cell, size in indexed.groupBy("cell").count().collect():
        cell_sizes[cell] = size
    part_offsets = lengths_to_offsets(np.maximum(1, -(-cell_sizes // part_rows)))
    indexed = _assign_parts(indexed, part_offsets)
    assigned_queries = _assign_parts(
        _assign_cells(queries, tree, space.project_queries), part_offsets
    )

    probes = assigned_queries.select(
        "vec_id", "vector", lit(-math.inf).alias("floor"), array("part").alias("parts")
    )
    initial_results = materialize(
        _search_parts(probes, indexed, space, k, part_rows), "neighbours"
    )
    min_scores = initial_results.select(
        col("query_id").alias("vec_id"), try_element_at("scores", lit(k)).alias("floor")
    )
    bounded_queries = assigned_queries.join(min_scores, "vec_id", "left").fillna(
        {"floor": -math.inf}
    )
    extra_results = _search_parts(
        _find_additional_probes(bounded_queries, tree, part_offsets, space),
        indexed,
        space,
        k,
        part_rows,
    )

    results = initial_results.union(extra_results).select(
        "query_id", inline(arrays_zip("vec_ids", "scores"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = results.toDF("query_id", "vec_id", "score").select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection on the power series of the CDF."""
    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    shapes = degrees_of_freedom / 2 + np.arange(int(high))
    log_factorials = np.array([math.lgamma(shape + 1) for shape in shapes])
    while high - low > 1e-9:
        mid = (low + high) / 2
        cdf = np.exp(shapes * math.log(mid / 2) - mid / 2 - log_factorials).sum()
        low, high = (mid, high) if cdf < probability else (low, mid)
    return high


class _ProjectionSpace:
    """Maps vectors to projected points, and scores to the stopping radius of a search."""

    def __init__(
        self, dimensions: int, max_norm: float, projections: int, confidence: float
    ):
        self.dimensions = dimensions
        self.longest = max_norm
        self.directions = np.random.default_rng(0).standard_normal(
            (dimensions + 1, projections)
        )
        self.quantile = chi_square_quantile(confidence, projections)

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Pad or truncate vectors into a dense matrix. Query dimensions beyond the candidates' do not affect scores."""
        values = vectors.flatten().to_numpy()
        offsets = vectors.offsets.to_numpy()
        lengths = np.diff(offsets)
        padded = np.zeros((len(vectors), lengths.max(initial=self.dimensions)))
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = values
        return np.ascontiguousarray(padded[:, : self.dimensions])

    def project_candidates(self, vectors: pa.Array) -> np.ndarray:
        """Scale candidates by the maximum norm, add a coordinate to put them on the unit sphere, and project them."""
        scaled = self.matrix(vectors) / self.longest
        extra_coordinate = np.sqrt(
            np.maximum(1 - np.einsum("nd,nd->n", scaled, scaled), 0)
        )
        return np.column_stack([scaled, extra_coordinate]) @ self.directions

    def project_queries(self, vectors: pa.Array) -> np.ndarray:
        """Normalize queries to unit length, which does not affect the ranking, and project them."""
        matrix = self.matrix(vectors)
        return (
            matrix
            / np.hypot.reduce(matrix, axis=1, initial=np.finfo(float).tiny)[:, None]
            @ self.directions[:-1]
        )

    def cosine(self, score: float, query_norm: float) -> float:
        """Convert an inner product score to cosine similarity on the unit sphere."""
        return score / self.longest / query_norm if query_norm else -math.inf

    def squared_radius(self, score: float, query_norm: float) -> float:
        """Return the squared projected distance beyond which reaching `score` is unlikely, by the chi-square test."""
        return self.quantile * (
            max(2 - 2 * self.cosine(score, query_norm), 0) + _ROUNDING_TOLERANCE
        )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select one valid vector per id. Float32 is upcast only inside tasks, which halves storage and shuffle size."""
    vector_type = (
        "array<float>"
        if dict(df.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    df = df.select(
        col("vec_id").cast("long"), col("embedding").cast(vector_type).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    df = df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    return df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _fit_partition_tree(
    candidates: DataFrame,
    n_rows: int,
    space: _ProjectionSpace,
    part_rows: int,
    sample_rows: int,
) -> KdTree:
    def project(vectors: pa.Array) -> pa.Array:
        points = space.project_candidates(vectors)
        return to_list_array(
            points.ravel(), np.arange(len(points) + 1) * points.shape[1]
        )

    id_hash = xxhash64("vec_id")
    downsampled = candidates.filter(
        pmod(id_hash, lit(max(1, n_rows // max(sample_rows, 1000)))) == 0
    )
    sample = downsampled.select(
        id_hash.alias("draw"),
        arrow_udf(project, "array<double>")("vector").alias("point"),
    )
    sample = sample.orderBy("draw").limit(sample_rows).toArrow()
    points = (
        sample["point"].combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    )
    return KdTree(points, ((n_rows - 1) // part_rows).bit_length())


def _assign_cells(df: DataFrame, tree: KdTree, project) -> DataFrame:
    def find_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(project(vectors)))

    return df.withColumn("cell", arrow_udf(find_cells, "bigint")("vector"))


def _assign_parts(df: DataFrame, part_offsets: np.ndarray) -> DataFrame:
    """Hash-partition each cell's rows into its parts. The broadcast cell table has no more rows than the sample."""
    cells = {
        "cell": np.arange(len(part_offsets) - 1),
        "first_part": part_offsets[:-1],
        "n_parts": np.diff(part_offsets),
    }
    df = df.join(
        broadcast(df.sparkSession.createDataFrame(pa.table(cells))), "cell", "left"
    )
    part = col("first_part") + pmod(xxhash64("vec_id"), "n_parts")
    return df.select("vec_id", "vector", part.alias("part"))


def _find_additional_probes(
    queries: DataFrame, tree: KdTree, part_offsets: np.ndarray, space: _ProjectionSpace
) -> DataFrame:
    """List each query's unsearched `parts` in all cells within the radius implied by its minimum score (`floor`)."""

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_parts = np.arange(part_offsets[-1])
        for input_batch in batches:
            for batch in pa.table(input_batch).to_batches(_QUERIES_PER_BATCH):
                vectors = space.matrix(batch["vector"])
                points = space.project_queries(batch["vector"])
                routes = []
                for vector, point, min_score, initial_part in zip(
                    vectors, points, batch["floor"].tolist(), batch["part"].tolist()
                ):
                    cells, _ = tree.leaves_within(
                        point, space.squared_radius(min_score, math.hypot(*vector))
                    )
                    parts, _ = take_rows(all_parts, part_offsets, cells)
                    routes.append(parts[parts != initial_part])
                yield batch.select(["vec_id", "vector", "floor"]).append_column(
                    "parts", pa.array(routes)
                )

    vector_type = dict(queries.dtypes)["vector"]
    return queries.mapInArrow(
        route_queries,
        f"vec_id bigint, vector {vector_type}, floor double, parts array<bigint>",
    )


def _search_parts(
    probes: DataFrame,
    indexed: DataFrame,
    space: _ProjectionSpace,
    k: int,
    queries_per_block: int,
) -> DataFrame:
    """For each query and each part it probes, return the top `k` candidates that score at least its `floor`."""
    probes = (
        materialize(probes, "visits").withColumn("part", explode("parts")).drop("parts")
    )
    block_counts = probes.groupBy("part").agg(
        ceil(count("*") / queries_per_block).alias("n_blocks")
    )
    probes = join_facts(probes, block_counts, ["part"], salt_by=["vec_id"])
    probes = probes.withColumn("block", pmod(xxhash64("vec_id", "part"), "n_blocks"))
    replicas = indexed.join(block_counts, "part").withColumn(
        "block", explode(sequence(lit(0), col("n_blocks") - 1))
    )

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        queries = queries if len(candidates) else queries[:0]
        results = (
            list(_PartIndex(candidates, space).search(queries, k))
            if len(queries)
            else []
        )
        return pa.table(
            {
                "query_id": queries["query_id"],
                "vec_ids": pa.array([ids for ids, _ in results], pa.list_(pa.int64())),
                "scores": pa.array(
                    [scores for _, scores in results], pa.list_(pa.float64())
                ),
            }
        )

    def group_by_tile(df: DataFrame, **columns: str):
        df = df.select(xxhash64("part", "block"), *columns.values()).toDF(
            "tile", *columns
        )
        return df.repartition(get_shuffle_partitions(df.sparkSession), "tile").groupBy(
            "tile"
        )

    queries = group_by_tile(probes, query_id="vec_id", query="vector", floor="floor")
    return queries.cogroup(
        group_by_tile(replicas, vec_id="vec_id", vector="vector")
    ).applyInArrow(search_tile, _RESULTS_SCHEMA)


class _PartIndex:
    """Task-local index for one part of a cell: the original vectors, their projections and a kd-tree over those."""

    def __init__(self, candidates: pa.Table, space: _ProjectionSpace):
        candidates = candidates.sort_by("vec_id")
        vectors = candidates["vector"].combine_chunks()
        self.space = space
        self.ids = candidates["vec_id"].to_numpy()
        self.vectors = space.matrix(vectors)
        self.points = space.project_candidates(vectors).astype(np.float32)
        self.rough_vectors = (self.vectors / space.longest).astype(np.float32)
        self.tree = KdTree(
            self.points, ((len(candidates) - 1) // _LEAF_ROWS).bit_length()
        )

    def search(
        self, queries: pa.Table, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and scores of each query's neighbours, in descending score order."""
        vectors = queries["query"].combine_chunks()
        query_columns = queries["query_id"].to_numpy(), queries["floor"].to_numpy()
        for query in zip(
            *query_columns,
            self.space.matrix(vectors),
            self.space.project_queries(vectors),
        ):
            yield self._neighbours(*query, k)

    def _neighbours(
        self,
        query_id: int,
        min_score: float,
        vector: np.ndarray,
        point: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _INITIAL_VERIFY_ROWS
        norm = math.hypot(*vector)
        direction = (vector / (norm or 1)).astype(np.float32)
        point = point.astype(np.float32)
        for rows, distances in self.tree.nearest_first(
            self.points, point, self.space.squared_radius(min_score, norm)
        ):
            while len(rows):
                squared_radius = np.float32(self.space.squared_radius(min_score, norm))
                n_verify = min(
                    batch_size, np.searchsorted(distances, squared_radius, side="right")
                )
                if n_verify == 0:
                    return ids, scores
                batch = rows[:n_verify]
                rows = rows[n_verify:]
                distances = distances[n_verify:]
                batch_size = min(2 * batch_size, 2048)
                # A float32 prefilter discards most rows; only those that may reach min_score get an exact score.
                min_cosine = (
                    self.space.cosine(min_score, norm)
                    - (len(vector) + 4) * np.finfo(np.float32).eps
                )
                batch = batch[
                    self.rough_vectors.take(batch, axis=0) @ direction >= min_cosine
                ]
                exact_scores = np.einsum(
                    "nd,d->n", self.vectors.take(batch, axis=0), vector
                )
                keep_mask = (exact_scores >= min_score) & (self.ids[batch] != query_id)
                ids = np.append(ids, self.ids[batch[keep_mask]])
                scores = np.append(scores, exact_scores[keep_mask])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                min_score = scores[-1] if len(scores) == k else min_score
        return ids, scores
