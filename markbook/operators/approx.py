"""One-pass approximate aggregates for district-scale dashboards.

Each is a mergeable sketch that Spark builds per partition and combines, so a
hot assessment or subject costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct-count sketch of 2^14 registers (8 KB): a relative standard error of 0.8%.
# Up to about 1,500 values it keeps their hashes, so small counts are exact.
DISTINCT_REGISTERS_LOG2 = 14
# Quantile sketch accuracy: rank error about 1/10000 of the group size.
QUANTILE_ACCURACY = 10000
# Frequent-items sketch size: count error at most about 3.5/size of all rows.
TOP_K_TRACKED = 10000


def students_per_assessment(results: DataFrame, registers_log2: int = DISTINCT_REGISTERS_LOG2) -> DataFrame:
    """Approximate distinct student keys (as stored text) per assessment."""
    key = F.concat(F.lit("="), "local_student_id")  # the sketch skips empty texts
    return results.groupBy("assessment_id").agg(F.coalesce(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, registers_log2)), F.lit(0).cast("long"))
        .alias("n_students"))


def score_quantiles(scores: DataFrame, group: list[str], score: str = "percent_correct",
                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx(score, [0.25, 0.5, 0.75], accuracy)
    return (scores.where(F.col(score).isNotNull()).groupBy(*group).agg(q.alias("_q"))
            .select(*group, *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50",
                                                                               "q75"))]))


def frequent_values(df: DataFrame, column: str, min_share: float = 0.01,
                    tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Values holding at least `min_share` of all rows, with estimated counts.

    A frequent-items sketch overestimates no count by more than about
    3.5/tracked of the rows, so values are kept down to `min_share` less that
    bound: nothing at or above the share is missed.
    """
    slack = 3.5 / tracked
    k = min(tracked, int(1 / max(min_share - slack, 1e-6)) + 1)
    top = df.agg(F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(tracked))
                 .alias("_top"),
                 F.count(F.lit(1)).alias("_total"))
    return (top.select(F.explode("_top").alias("_t"), "_total")
            .select(F.col("_t.item").alias(column), F.col("_t.count").cast("long").alias("est_rows"),
                    "_total")
            .where(F.col("est_rows") >= (F.lit(min_share - slack) * F.col("_total")))
            .drop("_total"))
