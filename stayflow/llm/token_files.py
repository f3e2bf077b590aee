"""Token counts of documents in flat token files, which hold ids one after the other and no index.

A token stream is a folder of part files, ordered by name.  Each document ends
with a separator id; documents may run from one file into the next.  Every
task searches blocks of files for separators with vectorised comparisons.  A
prefix scan over the blocks' totals (one row for each) then tells where each
block begins in the stream and where the document that is open there began.

Spark reads a binary file in one piece, so only files of up to one block come
that way, from any store.  Larger ones are read by range through Arrow's file
systems: local and mounted folders, HDFS (with libhdfs), S3, GCS and Azure.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stayflow.llm.rows import broadcast_if_short
from stayflow.session import persist_shared

#: Blocks of large files are dealt out to so many tasks at most.
MOST_TASKS = 10_000
BLOCK_BYTES = 128 << 20


def _read(path: str, offset: int, size: int) -> pa.Buffer:
    """Up to `size` bytes of a file from `offset` on."""
    if path.startswith("file:"):
        system, place = fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    else:
        system, place = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    with system.open_input_file(place) as file:
        file.seek(offset)
        return file.read_buffer(size)


def count_tokens(spark: SparkSession, path: str, separator: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document of the stream: its number (from 0), first token's place in the stream, and number of tokens.

    The separator isn't counted.  Empty documents have 0 tokens.  Tokens after
    the last separator make a last document.  Files and folders without tokens
    give no rows; a file must hold whole ids.
    """
    width = np.dtype(dtype).itemsize
    size = max(1, block_bytes // width) * width  # no id is cut

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, offset, content in zip(*batch.columns):
                tokens = np.frombuffer((content.as_buffer() if content.is_valid else _read(file.as_py(), offset.as_py(), size)) or b"", dtype)
                found = pa.array([np.flatnonzero(tokens == separator)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array([file.as_py()]), pa.array([offset.as_py()], pa.int64()), pa.array([len(tokens)], pa.int64()), found], ["path", "offset", "tokens", "ends"])

    files = spark.read.format("binaryFile").load(path)
    blocks = files.where(F.col("length") <= size).select("path", F.lit(0).cast("bigint").alias("offset"), "content")
    large = files.where(F.col("length") > size).select("path", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(size).cast("bigint"))).alias("offset"))
    count = large.count()
    if count:
        blocks = blocks.union(large.repartition(min(count, MOST_TASKS)).select("path", "offset", F.lit(None).cast("binary")))
    blocks = persist_shared(blocks.mapInArrow(search, "path string, offset bigint, tokens bigint, ends array<bigint>"))

    earlier = Window.orderBy("path", "offset").rowsBetween(Window.unboundedPreceding, -1)  # one short row for each block
    totals = blocks.select("path", "offset", "tokens", F.size("ends").alias("count"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    begun = totals.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    scan = persist_shared(begun.select("path", "offset", "base", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("number"),
                                       F.coalesce(F.max(F.col("base") + F.col("last") + 1).over(earlier), F.lit(0)).alias("open")))
    ends = F.transform("ends", lambda e: e + F.col("base"))
    documents = (blocks.join(broadcast_if_short(scan), ["path", "offset"]).select("number", "open", ends.alias("ends"))
                 .select("number", F.posexplode(F.arrays_zip(F.concat(F.array("open"), F.transform(F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))), lambda e: e + 1)).alias("start"), F.col("ends").alias("end"))))
                 .where("col.end is not null").select((F.col("number") + F.col("pos")).alias("document"), F.col("col.start").alias("first_token"), (F.col("col.end") - F.col("col.start")).alias("n_tokens")))
    whole = begun.agg(F.sum("tokens").alias("n"), F.sum("count").alias("document"), F.coalesce(F.max(F.col("base") + F.col("last") + 1), F.lit(0)).alias("first_token"))
    return documents.union(whole.where("n > first_token").select("document", "first_token", F.col("n") - F.col("first_token")))
