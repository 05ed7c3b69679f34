"""Shards of near-equal size that are contiguous ranges of a key.

The key is a hash of the text, so equal texts lie side by side. Boundaries of many
small ranges come from a sample of keys drawn by size, every range is then measured
exactly, and ranges that are too full are cut again. Shards are runs of ranges.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markbook.session import Scratch
from markbook.sources.tables import table_path

RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 32
ROWS_PER_RANGE = 1_000_000


def sampled_splitters(keyed: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Keys that cut the rows into about `ranges` ranges of equal size.

    A row enters the sample with a chance in proportion to its size, which needs no
    pass over the data but the one that draws the sample.
    """
    rate = ranges * SAMPLES_PER_RANGE / max(total, 1)
    chance = F.xxhash64("key", "tie", F.lit("sample")).bitwiseAND(F.lit((1 << 53) - 1)) / (1 << 53)
    drawn = (keyed.where(chance < F.col("size") * rate)
             .select("key", F.greatest(F.lit(1.0), F.col("size") * rate).alias("weight"))
             .toPandas().sort_values("key"))
    if drawn.empty:
        return np.zeros(0, np.int64)
    filled = drawn["weight"].cumsum().to_numpy()
    at = np.searchsorted(filled, filled[-1] * np.arange(1, ranges) / ranges)
    return np.unique(drawn["key"].to_numpy()[np.minimum(at, len(drawn) - 1)])


def with_range(keyed: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Number each row's range by binary search among the splitters."""
    @F.pandas_udf("int")
    def place(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right").astype(np.int32))

    return keyed.withColumn("range", place("key"))


def shard(records: DataFrame, shards: int) -> DataFrame:
    """Give every record a shard and a slot in it, with total sizes per shard near equal.

    `records` has key and tie (bigint, never NULL) and size (positive); its other
    columns pass through. Records of one key share a shard unless their range holds
    over twice its share, as with one text repeated very often; such a range is cut
    by `tie`. Slots count from 0 without gaps. An empty table gives an empty result.
    """
    spark = records.sparkSession
    totals = records.agg(F.count("*"), F.sum("size")).first()
    rows, total = totals[0], totals[1] or 0
    ranges = max(shards * RANGES_PER_SHARD, -(-rows // ROWS_PER_RANGE))
    placed = with_range(records, sampled_splitters(records, total, ranges))

    full = placed.groupBy("range").agg(F.sum("size").alias("held"))
    parts = F.when(F.col("held") > 2 * total / ranges, F.ceil(F.col("held") * ranges / F.lit(max(total, 1))))
    full = full.select("range", F.coalesce(parts, F.lit(1)).cast("int").alias("parts"))
    cut = (placed.join(full, "range")
           .withColumn("part", F.expr("cast(pmod(tie, parts) as int)")).drop("parts"))

    # One row per range, so this table stays small however many records there are.
    held = (cut.groupBy("range", "part").agg(F.sum("size").alias("held"), F.count("*").alias("n"))
            .toPandas().sort_values(["range", "part"]))
    middle = held["held"].cumsum() - held["held"] / 2
    held["shard"] = np.minimum(middle * shards // max(total, 1), shards - 1).astype(int)
    held["before"] = held.groupby("shard")["n"].cumsum() - held["n"]
    where = spark.createDataFrame(held[["range", "part", "shard", "before"]],
                                  "range int, part int, shard int, before bigint")
    inside = Window.partitionBy("range", "part").orderBy("key", "tie")
    return (cut.withColumn("slot", F.row_number().over(inside) - 1)
            .join(where, ["range", "part"])
            .withColumn("slot", F.col("slot") + F.col("before")).drop("range", "part", "before"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shards of documents with near-equal bytes; a NULL text has size 1 and sorts as empty."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(folder, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"))
    records = Scratch(spark, "sharding").store(
        docs.withColumn("tie", F.xxhash64("doc_id", "key")), "records")
    return shard(records, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
