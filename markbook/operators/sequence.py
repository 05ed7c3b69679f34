"""Dense numbering of rows without funnelling a group into one task.

A window `row_number() OVER (PARTITION BY school ORDER BY ...)` sends every row
of a school to one task, and an unpartitioned window sends the whole table to
one task. Both break down when a group holds a large share of the data. The
operators here number rows with balanced partitions instead:

* `number_rows`: range-partition and sort on (group, order); every row gets
  its position within its partition; the row counts of earlier partitions
  (a table with one row per partition) turn that into a global position, and
  subtracting the group's first position gives the number within the group.
* `number_by_hash`: order by a salted hash of a key. Hash prefixes split the
  keys into equal buckets; bucket counts give each bucket's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.keys import null_safe_key
from markbook.session import shared_dir

_GROUP = "_seq_group"
_PART = "_seq_part"
_POS = "_seq_pos"
# monotonically_increasing_id puts the partition index above bit 33.
_PART_SHIFT = 33


def number_rows(df: DataFrame, order_by: Sequence[Column], partition_by: Sequence[str] = (),
                out: str = "row_number", start: int = 1, num_partitions: int | None = None
                ) -> DataFrame:
    """Add `out` = start, start+1, ... within each partition group, in `order_by` order.

    `order_by` must be a total order within a group (add a unique tie-break),
    which also makes the numbering repeatable.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = null_safe_key(partition_by) if partition_by else F.lit(0)
    sort_keys = [F.col(_GROUP).asc(), *order_by]
    ranged = (df.withColumn(_GROUP, group).repartitionByRange(n, *sort_keys)
              .sortWithinPartitions(*sort_keys))
    mid = F.monotonically_increasing_id()
    local = ranged.select("*", F.shiftright(mid, _PART_SHIFT).alias(_PART),
                          (mid.bitwiseAND(F.lit((1 << _PART_SHIFT) - 1))).alias(_POS))
    # Both uses below must see one partitioning: a range partitioner planned
    # twice may sample different bounds. A checkpoint pins one RDD (and saves
    # it to the shared folder, so a lost executor does not change positions).
    shared_dir(spark)
    local = local.checkpoint(eager=False)
    # One row per partition: a bounded table, numbered in one small task.
    sizes = local.groupBy(_PART).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    positioned = local.join(F.broadcast(offsets), _PART).withColumn(
        _POS, F.col(_POS) + F.col("_offset"))
    firsts = positioned.groupBy(_GROUP).agg(F.min(_POS).alias("_first"))
    value = F.col(_POS) - F.col("_first") + F.lit(start)
    return positioned.join(firsts, _GROUP).select(*df.columns, value.cast("long").alias(out))


def salted_hash(salt: str, *cols: Column | str) -> Column:
    """A repeatable 64-bit hash of the key columns under a salt."""
    return F.xxhash64(F.lit(salt), *[F.col(c) if isinstance(c, str) else c for c in cols])


def number_by_hash(keys: DataFrame, key: str, hashed: Column, out: str, start: int = 1,
                   bucket_bits: int = 12, keep_null: bool = False) -> DataFrame:
    """Dense numbers for distinct `key` values, ordered by `hashed` (a 64-bit hash of the key), then key.

    Keys fall into 2^bucket_bits buckets by the top bits of the hash. A bucket
    holds about 1/2^bucket_bits of the keys whatever their skew, because equal
    keys were removed first, and its offset is the count of earlier buckets.
    With `keep_null`, NULL is numbered as one more value.
    """
    shift = 64 - bucket_bits
    distinct = keys.select(key)
    if not keep_null:
        distinct = distinct.where(F.col(key).isNotNull())
    distinct = distinct.distinct()
    hashed = distinct.select(key, hashed.alias("_h")).withColumn(
        "_bucket", F.shiftrightunsigned("_h", shift).cast("int"))
    sizes = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: a fixed-size table, numbered in one small task.
    w_all = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(w_all), F.lit(0))
                           .alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy("_h", key)
    return (
        hashed.join(F.broadcast(offsets), "_bucket")
        .select(key, (F.row_number().over(within) + F.col("_offset") + F.lit(start - 1))
                .cast("long").alias(out))
    )
