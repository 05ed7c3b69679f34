"""Merges, streams, stored tables and captions, with expected values written by hand."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from markbook.operators.corrections import latest_corrections
from markbook.plans import dataset
from markbook.plans.upsert import merge_into_store
from markbook.sources import jdbc, store
from markbook.streaming.common import results_stream


def test_merge_keeps_unidentified_students_and_other_years(spark, tmp_path):
    path = f"file://{tmp_path}/store"
    columns = {"assessment_id": "bigint", "local_student_id": "string", "custom_code": "string", "points": "double",
               "academic_year": "int"}
    def loaded(rows):
        short = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in columns.items()))
        return short.select(*[F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in dataset.LOADED_COLUMNS])
    stored = [(1, None, "A", 1.0, 2016), (1, None, "A", 2.0, 2016), (1, "n/a", "A", 3.0, 2016),
              (1, "0012", "A", 4.0, 2016), (1, "12", "B", 5.0, 2016), (2, "12", "A", 6.0, 2015), (3, "12", "A", 0.0, None)]
    store.save_dataset(loaded(stored), spark.range(1), path)
    files = lambda year: sorted(p.name for p in (tmp_path / "store" / "results" / f"academic_year={year}").glob("*.parquet"))
    before = files(2015)
    batch = [(1, None, "A", 7.0, 2016), (1, "n/a", "A", 8.0, 2016), (1, " 12.0 ", "A", 9.0, 2016), (3, "012", "A", 10.0, None)]
    merged = merge_into_store(spark, path, loaded(batch))
    assert sorted(r.points for r in merged.collect()) == [1.0, 2.0, 3.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0]
    assert before and files(2015) == before


def test_last_correction_counts(spark):
    rows = [(1, 5, "12", "A"), (2, 5, "012", "A"), (3, 5, None, "A"), (4, 5, None, "A"), (5, 5, "12", "B")]
    found = latest_corrections(spark.createDataFrame(
        rows, "correction_id bigint, assessment_id bigint, local_student_id string, custom_code string"))
    assert sorted(map(str, (r.local_student_id for r in found.collect()))) == ["012", "12", "None", "None"]


@pytest.mark.parametrize("parts", [1, 4])
def test_streams_read_tables_stored_as_folders(spark, tiny, tmp_path, parts):
    table = spark.read.parquet(f"{tiny}/assessment_results_by_standard.parquet")
    table.repartition(parts).write.parquet(str(tmp_path / "in/assessment_results_by_standard.parquet"))
    query = (results_stream(spark, str(tmp_path / "in")).writeStream.format("parquet")
             .option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True)
             .start(str(tmp_path / "out")))
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == table.count()


def test_streams_fail_without_input(spark, tmp_path):
    with pytest.raises(AnalysisException):
        results_stream(spark, str(tmp_path))


def test_loading_a_second_folder_leaves_the_first(spark, tiny, odd):
    first = dataset.load_dataset(spark, tiny)
    count = first.count()
    dataset.load_dataset(spark, odd)
    assert first.count() == count


def test_roster_query_passes_columns_through(spark, tiny, tmp_path):
    from pyspark.sql import functions as F

    roster = spark.read.parquet(f"{tiny}/roster.parquet").withColumn("Bus_Route", F.lit("7"))
    roster.write.parquet(str(tmp_path / "roster.parquet"))
    assert "bus_route" in dataset.load_roster_query(spark, str(tmp_path)).columns


def test_jdbc_bounds_and_table_use_separate_readers():
    class Reader:
        """Stands in for Spark's reader, which keeps every option it was given."""

        seen = []

        def __init__(self):
            self.own = {}

        def format(self, _):
            return self

        def option(self, key, value):
            self.own[key] = value
            return self

        def options(self, **more):
            self.own |= more
            return self

        def load(self):
            Reader.seen.append(self.own)
            return self

        def first(self):
            return {"lo": 3, "hi": 90}

    class Session:
        @property
        def read(self):
            return Reader()

    source = jdbc.JdbcSource(db_type="warehouse", server="host", database="db", user="u", password="p", port=99)
    jdbc.read_jdbc_table(Session(), source, "results", "assessment_id", 4)
    bounds, table = Reader.seen
    assert "dbtable" not in bounds and "query" not in table
    assert ":99;" in table["url"]
    assert (table["lowerBound"], table["upperBound"], table["numPartitions"]) == ("3", "90", "4")
