"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns all vectors by a pseudo-random rotation (three rounds of sign
flips and a fast Hadamard transform) and puts each unit vector into the cell
of the signed axis nearest to it.  A query looks into the cells of its several
nearest axes in every table.  All vectors found there are compared exactly, in
double precision.  A query that finds too few there is compared with all.

Equal vectors are indexed once, with their smallest ids.  Cells are compared
in blocks of bounded size, so a cell may hold any share of the vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stayflow.session import persist_shared

TABLES = 7
#: Cells that a query looks into in each table, of twice as many as the vectors have dimensions (rounded up to a power of 2).
PROBES = 12
NEIGHBOURS = 20
#: Vectors and queries of a cell that one task compares at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 1_000
#: Scores within this distance of the last place are compared exactly.
MARGIN = 1e-9


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Vectors after the pseudo-rotation of a table, padded with zeros to a power of 2."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, size)):
        out, width = out * signs, 1
        while width < size:
            pairs = out.reshape(len(out), -1, 2, width)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), size)
            width *= 2
    return out


def _cells(tables: int, probes: int):
    """Each row once for each table and each of the `probes` axes nearest to its vector."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch.column("vector"))
            for table in range(tables):
                near = rotated(vectors, table)
                near = np.argsort(-np.hstack([near, -near]), axis=1, kind="stable")[:, :probes]
                rows = batch.take(pa.array(np.repeat(np.arange(len(batch)), near.shape[1])))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(near.ravel() * tables + table, pa.int64())], [*batch.schema.names, "cell"])

    return run


def _in_blocks(rows: DataFrame, own: str, other: str, blocks: DataFrame) -> DataFrame:
    """Rows dealt out to the blocks of their cell, once for each block of the other side."""
    spread = F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}s") - 1)
    return (rows.join(F.broadcast(blocks), "cell").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")))
            .withColumn(other, F.explode(spread)).select("cell", "a", "b", "id", "vector"))


def _compare(count: int):
    """The best `count` vectors of a block for each of its queries; ties go to the smaller id."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [[], [], []]
        if len(queries) and len(vectors):
            q, v = _matrix(queries.column("vector")), _matrix(vectors.column("vector"))
            query_ids, ids = queries.column("id").to_numpy(), vectors.column("id").to_numpy()
            most = min(count, len(ids))
            for start in range(0, len(q), 100):
                scores = q[start:start + 100] @ v.T
                least = np.partition(scores, len(ids) - most, axis=1)[:, len(ids) - most] - MARGIN
                for i, near in enumerate(scores >= least[:, None], start):
                    near = np.flatnonzero(near)
                    exact = (v[near] * q[i]).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[:most]
                    for part, values in zip(found, (np.full(len(best), query_ids[i]), ids[near][best], exact[best])):
                        part.append(values)
        return pa.table({name: np.concatenate([np.zeros(0, kind), *part]) for name, part, kind in zip(("query", "id", "score"), found, (np.int64, np.int64, np.float64))})

    return run


def nearest_vectors(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding", neighbours: int = NEIGHBOURS,
                    tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """For each row that `is_query` holds for, its `neighbours` nearest other rows: query_id, rank (from 1), id, score.

    Nearness is the inner product.  Ties go to the smaller id.  Vectors that
    are NULL, zero, or hold a NULL or non-finite component take no part, nor
    do vectors of another than the most common length, or NULL ids.  Rows that
    repeat an id and its vector count once.
    """
    value = F.col(vector_col)
    fine = value.isNotNull() & F.col(id_col).isNotNull() & F.forall(value, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists(value, lambda x: x != 0)
    rows = persist_shared(vectors.where(fine).select(F.col(id_col).cast("bigint").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.transform(value, lambda x: x + F.lit(0).cast("float")).alias("vector")))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (length["n"] if length else 0)).withColumn("same", F.unhex(F.md5(F.to_json("vector"))))
    # A query's result has room for so many copies of a vector, and for the query itself.
    place = F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))
    members = persist_shared(rows.groupBy("same", "vec_id").agg(F.first("vector").alias("vector"), F.max("asks").alias("asks")))
    few = persist_shared(members.withColumn("place", place).where(F.col("place") <= neighbours + 1))
    index = few.where("place = 1").select(F.col("vec_id").alias("id"), "vector")
    asking = members.where("asks").select("same", F.col("vec_id").alias("query_id"))
    first = few.where("place = 1").select("same", F.col("vec_id").alias("id"), "vector")
    queries = first.join(asking.select("same").distinct(), "same", "left_semi").select("id", "vector")

    kind = f"id bigint, vector {dict(index.dtypes)['vector']}, cell bigint"
    stored, asked = persist_shared(index.mapInArrow(_cells(tables, 1), kind)), persist_shared(queries.mapInArrow(_cells(tables, probes), kind))
    copies = few.join(first.select("same", "id"), "same").select("id", "vec_id")

    def compared(asked: DataFrame, stored: DataFrame) -> DataFrame:
        """The best rows in the cells of each query, itself among them."""
        blocks = (stored.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("bs"))
                  .join(asked.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("as")), "cell"))  # a row for each cell at most
        asked, stored = _in_blocks(asked, "a", "b", blocks), _in_blocks(stored, "b", "a", blocks)
        found = (asked.groupBy("cell", "a", "b").cogroup(stored.groupBy("cell", "a", "b"))
                 .applyInArrow(_compare(neighbours + 1), "query bigint, id bigint, score double").groupBy("query", "id").agg(F.max("score").alias("score")))
        best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= neighbours + 1)
        # From first copies back to all rows.
        return (found.select("query", "id", "score").join(copies, "id").withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")))
                .where(F.col("place") <= neighbours + 1).select("query", "vec_id", "score"))

    found = persist_shared(compared(asked, stored))
    enough = found.groupBy("query").count().where(F.col("count") > neighbours).select(F.col("query").alias("id"))
    short = persist_shared(queries.join(enough, "id", "left_anti").withColumn("cell", F.lit(0).cast("bigint")))
    if not short.isEmpty():
        everything = index.select(F.col("id").alias("id"), F.col("vector").alias("vector"), F.lit(0).cast("bigint").alias("cell"))  # columns apart from those of `short`
        rest = compared(short, everything)
        found = found.join(short.select(F.col("id").alias("query")), "query", "left_anti").union(rest)
    of = asking.join(first.select("same", F.col("id").alias("query")), "same").select("query", "query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (of.join(found, "query").where("vec_id <> query_id").withColumn("rank", rank).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", F.col("vec_id").alias(id_col), "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of `embeddings`."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
