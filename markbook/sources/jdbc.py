"""Reading the assessment warehouse over JDBC.

Two source types exist: `warehouse` (SQL Server) and `direct` (PostgreSQL).
Any other type is rejected before anything is read. Large tables are read in
parallel ranges of a numeric column (for results, `assessment_id`), with the
bounds taken from the table itself, and landed unchanged in the lake.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

SOURCE_TYPES = ("warehouse", "direct")
DEFAULT_PORTS = {"warehouse": 1433, "direct": 5432}
DRIVERS = {
    "warehouse": "com.microsoft.sqlserver.jdbc.SQLServerDriver",
    "direct": "org.postgresql.Driver",
}
WAREHOUSE_TABLES = ("assessment_results_by_standard", "assessments")
# The column each table is split on for parallel reads.
SPLIT_COLUMNS = {"assessment_results_by_standard": "assessment_id",
                 "assessments": "assessment_id", "roster": "student_number"}


class UnknownSourceType(ValueError):
    pass


@dataclass(frozen=True)
class JdbcSource:
    server: str
    database: str
    user: str
    password: str = field(repr=False)
    port: int | None = None
    db_type: str = "warehouse"

    def __post_init__(self):
        if self.db_type not in SOURCE_TYPES:
            raise UnknownSourceType(
                f"db_type can only be one of {', '.join(SOURCE_TYPES)}, not {self.db_type!r}")

    @property
    def url(self) -> str:
        port = self.port or DEFAULT_PORTS[self.db_type]
        if self.db_type == "warehouse":
            return f"jdbc:sqlserver://{self.server}:{port};databaseName={self.database}"
        return f"jdbc:postgresql://{self.server}:{port}/{self.database}"

    def options(self) -> dict[str, str]:
        return {"url": self.url, "user": self.user, "password": self.password,
                "driver": DRIVERS[self.db_type]}


def partition_options(column: str, lower: int, upper: int, num_partitions: int
                      ) -> dict[str, str]:
    """Options that split a read into `num_partitions` ranges of `column`."""
    if upper < lower:
        upper = lower
    return {"partitionColumn": column, "lowerBound": str(lower), "upperBound": str(upper),
            "numPartitions": str(max(1, num_partitions))}


def read_jdbc_table(spark: SparkSession, source: JdbcSource, table: str,
                    split_column: str | None = None, num_partitions: int = 64,
                    fetch_size: int = 10000) -> DataFrame:
    """One table, read in parallel ranges of `split_column` when given."""
    def new_reader():
        # A reader keeps its options, and `query` may not meet `dbtable`.
        return (spark.read.format("jdbc").options(**source.options())
                .option("fetchsize", str(fetch_size)))

    reader = new_reader()
    if split_column:
        bounds = (new_reader().option("query", f"SELECT MIN({split_column}) AS lo, "
                                               f"MAX({split_column}) AS hi FROM {table}")
                  .load().first())
        if bounds is not None and bounds["lo"] is not None:
            reader = reader.options(**partition_options(split_column, int(bounds["lo"]),
                                                        int(bounds["hi"]), num_partitions))
    return reader.option("dbtable", table).load()


def extract_to_lake(spark: SparkSession, source: JdbcSource, lake_dir: str,
                    tables: tuple[str, ...] = ("assessment_results_by_standard", "assessments",
                                               "roster"),
                    num_partitions: int = 64) -> dict[str, DataFrame]:
    """Land warehouse tables unchanged as Parquet, overwriting earlier copies."""
    landed = {}
    for t in tables:
        df = read_jdbc_table(spark, source, t, SPLIT_COLUMNS.get(t), num_partitions)
        df.write.mode("overwrite").parquet(f"{lake_dir}/{t}.parquet")
        landed[t] = spark.read.parquet(f"{lake_dir}/{t}.parquet")
    return landed
