"""Mix sources to target shares by repeating documents a random number of times.

Each source gets a rate: how often its text should occur on average. A document's
count follows a Poisson distribution with that mean, read off at a uniform number
that is a hash of the document, so every run and every retried task draws alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.session import Scratch
from markbook.sources.tables import table_path

# Means above this are drawn as a sum of smaller ones, which has the same distribution.
LARGEST_MEAN = 32.0


def _uniform(*of: Column) -> Column:
    """A number from 0 to 1 that depends on the given values alone."""
    return F.xxhash64(*of).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def repetition_rates(docs: DataFrame, shares: DataFrame | None = None, temperature: float = 0.7,
                     epochs: float = 1.0) -> DataFrame:
    """Mean repetitions per source that turn its present share of text into its target.

    `shares` has source and share (summing to any total; sources it leaves out get no
    text). Without it, shares follow size ** temperature, which lifts small sources.
    `epochs` is the size of the mix relative to the input. Text is counted in characters,
    plus one per document; a NULL source is a source of its own.
    """
    sizes = (docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1)
                                        .cast("double").alias("size")))
    if shares is None:
        wanted = sizes.withColumn("share", F.pow("size", F.lit(temperature)))
    else:
        own = shares.select(F.col("source").alias("wanted"), F.col("share").cast("double"))
        wanted = sizes.join(own, F.col("source").eqNullSafe(F.col("wanted")))
    # Two sums over the sources, not over their documents.
    everything = sizes.agg(F.sum("size")).first()[0] or 0.0
    shares_sum = wanted.agg(F.sum("share")).first()[0] or 1.0
    rate = F.col("share") * (everything * epochs / shares_sum) / F.col("size")
    return wanted.select("source", rate.alias("rate"))


def with_poisson(rates: DataFrame) -> DataFrame:
    """Add what it takes to invert the distribution of each rate.

    `draws` is the number of draws to add up and `cdf` the chance of 0, 1, 2... or
    fewer repetitions in one of them, as far as a double can tell it from 1.
    """
    step = """aggregate(sequence(1, cast(ceil(mean + 10 * sqrt(mean) + 20) as int)),
                        named_struct('p', exp(-mean), 'cdf', array(exp(-mean))),
                        (s, k) -> named_struct('p', s.p * mean / k,
                                               'cdf', array_append(s.cdf, element_at(s.cdf, -1) + s.p * mean / k)),
                        s -> s.cdf)"""
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN).cast("int"))
    return (rates.withColumn("draws", draws).withColumn("mean", F.col("rate") / F.col("draws"))
            .withColumn("cdf", F.expr(step)).drop("mean"))


def mix_sources(docs: DataFrame, shares: DataFrame | None = None, temperature: float = 0.7,
                epochs: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares, and shuffle.

    `docs` has doc_id, text and source; all its columns come back unchanged, once per
    repetition. Rows equal in id and text draw the same number. Documents with NULL
    ids or texts take part like others. An empty table gives an empty result.
    """
    # Stored first: Spark then knows that the table is small and sends it to the documents, so no
    # source has to meet in one task.
    rates = Scratch(docs.sparkSession, "mixing").store(
        with_poisson(repetition_rates(docs, shares, temperature, epochs)), "rates")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    key = F.xxhash64("doc.doc_id", "doc.text")
    drawn = rows.join(rates, F.col("doc.source").eqNullSafe(F.col("source"))).withColumn("key", key)
    count = F.aggregate(
        F.sequence(F.lit(1), "draws"), F.lit(0),
        lambda total, i: total + F.size(F.filter("cdf", lambda c: c <= _uniform("key", i, F.lit(seed)))))
    copies = (drawn.select("doc", "key", count.alias("count")).where("count > 0")
              .select("doc", "key", F.explode(F.sequence(F.lit(1), "count")).alias("copy")))
    # A hash decides both the partition and the place in it, so copies spread out evenly.
    place = F.xxhash64("key", "copy", F.lit(seed + 1))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (copies.select("doc", place.alias("place")).repartition(partitions, "place")
            .sortWithinPartitions("place").select("doc.*"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, mixed so that small sources weigh more than their size."""
    return mix_sources(spark.read.parquet(table_path(folder, "documents")))
