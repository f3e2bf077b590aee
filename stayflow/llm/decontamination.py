"""Benchmark decontamination: find short test items inside long documents.

A document of thousands of words that quotes a test item of forty has a tiny
Jaccard similarity to it, so the search works on containment.  Each of an
item's MinHash values comes from one of its shingles, a uniform sample of
them.  The share of the sample that a document has estimates how much of the
item it contains.  Items are partitioned by size (powers of two): larger ones
get more hash functions, and each partition asks for as many hits as an item
of its size must give.  Candidates are then verified with all shingles.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.rows import broadcast_if_short, row_key, text_of, word_shingles
from stayflow.session import persist_shared

WIDTH = 5
#: Share of an item's shingles, in percent, that a document must contain.
PERCENT = 80
#: Hash functions for each doubling of the size.
FUNCTIONS = 8
#: Standard deviations by which the hits of an item that is contained may fall short of their mean.
TOLERANCE = 6


def _signatures(items: DataFrame, percent: int) -> DataFrame:
    """Rows (hash, _item, _asked): the shingles behind an item's MinHash values, and how many of them a candidate must have."""
    size = F.size("_shingles")
    functions = (F.floor(F.log2(size)) + 1).cast("int") * FUNCTIONS  # by size partition
    hashed = F.transform("_shingles", lambda s: F.xxhash64(s))
    picked = F.array_distinct(F.flatten(F.transform(F.array(hashed), lambda all_: F.transform(
        F.sequence(F.lit(1), functions), lambda k: F.array_min(F.transform(all_, lambda h: F.struct(F.xxhash64(h, k).alias("v"), h.alias("h"))))["h"]))))
    p, n = percent / 100, F.size("_picked")
    # At most size * (1 - p) of the shingles can be missing, and hardly more than chance allows of the sample.
    asked = F.greatest(F.lit(1), n - F.floor(size * (100 - percent) / 100), F.floor(n * p - F.sqrt(n * p * (1 - p)) * TOLERANCE))
    return items.withColumn("_picked", picked).select(F.explode("_picked").alias("hash"), "_item", asked.alias("_asked"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row for each document and item it contains: their ids, `_row` (the document row's key) and `containment` (0 to 1).

    Words are runs of letters and digits in lower case, so punctuation and
    line breaks don't matter.  Items of fewer than `width` words are too short
    to tell a leak from chance and never match; nor do NULL and empty texts.
    Repeated documents or items give a row each.
    """
    items = persist_shared(benchmark.select(F.struct(item_col, F.monotonically_increasing_id().alias("n")).alias("_item"),
                                            F.array_distinct(word_shingles(text_of(item_text_col), width)).alias("_shingles")).where(F.size("_shingles") > 0))
    signatures = broadcast_if_short(persist_shared(_signatures(items, percent)))
    texts = documents.select(F.col(id_col).alias("_id"), row_key(id_col, text_col).alias("_row"), text_of(text_col).alias("_text"))
    hashes = F.transform(word_shingles(F.col("_text"), width), lambda s: F.xxhash64(s))
    hits = texts.select("_row", F.explode(hashes).alias("hash")).join(signatures, "hash")
    candidates = persist_shared(hits.groupBy("_row", "_item").agg(F.count_distinct("hash").alias("_hits"), F.first("_asked").alias("_asked"))
                                .where("_hits >= _asked").select("_row", "_item").join(items, "_item"))
    common = F.size(F.array_intersect("_shingles", "_found"))
    keys = broadcast_if_short(persist_shared(candidates.select("_row").distinct()))
    found = texts.join(keys, "_row", "left_semi").select("_id", "_row", word_shingles(F.col("_text"), width).alias("_found"))
    return (found.join(candidates, "_row").where(common * 100 >= F.size("_shingles") * percent)
            .select(F.col("_id").alias(id_col), F.col(f"_item.{item_col}").alias(item_col), "_row", (common / F.size("_shingles")).alias("containment")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """`documents` without those that contain an item of `benchmark` (see `find_leaks`)."""
    leaks = persist_shared(find_leaks(documents, benchmark, id_col, text_col, **options).select(F.col("_row").alias("_leaked")).distinct())
    return documents.join(broadcast_if_short(leaks), row_key(id_col, text_col) == F.col("_leaked"), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of `benchmark` that documents of `documents` contain."""
    documents, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(documents, benchmark).drop("_row")
