"""Reading the warehouse tables of one folder into declared-schema DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from markbook.sources.tables import read_base

# So many results, and the sums grouped from them, fit a task's memory with room to spare.
RESULTS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Tables:
    """Lazy handles to the tables of a folder; nothing is read until an action."""

    spark: SparkSession
    base_dir: str

    def table(self, name: str) -> DataFrame:
        return read_base(self.spark, self.base_dir, name)

    @property
    def results(self) -> DataFrame:
        return self.table("assessment_results_by_standard")

    @property
    def student_tasks(self) -> int | None:
        """The number of tasks for `report_rows` to deal results out to by student; None if one would hold them all.

        Spark sizes tasks by compressed bytes, of which a million results take few.
        """
        # A count without columns reads only the footers of files.
        results = read_base(self.spark, self.base_dir, "assessment_results_by_standard", spread=False).count()
        if results <= RESULTS_PER_TASK:
            return None
        return max(-(-results // RESULTS_PER_TASK), int(self.spark.conf.get("spark.sql.shuffle.partitions")))

    @property
    def assessments(self) -> DataFrame:
        return self.table("assessments")

    @property
    def roster(self) -> DataFrame:
        return self.table("roster")

    @property
    def schools(self) -> DataFrame:
        return self.table("schools")

    @property
    def person_names(self) -> DataFrame:
        return self.table("person_names")

    @property
    def alias_pool(self) -> DataFrame:
        return self.table("alias_pool")
