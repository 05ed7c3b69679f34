"""The pseudonymisation job: one school year of a dataset with new keys,
names, schools, homerooms and assessment codes, published with an allow-list
of columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.functions import whole_number
from markbook.operators import masking
from markbook.operators.selection import decode_assessments
from markbook.plans.dataset import Dataset, joined_results, select_active_year_from
from markbook.plans.inputs import Tables
from markbook.session import job_dir

ACTIVE_YEAR = 2016
# Columns of the published roster, in order.
MASKED_ROSTER_COLUMNS = ("lastfirst", "first_name", "last_name", "student_number",
                         "enroll_status", "grade_level", "schoolid", "school_name",
                         "school_initials", "gender", "ethnicity", "home_room")
# Columns of the published results, in order; the student key is the new number.
MASKED_RESULT_COLUMNS = ("local_student_id", "assessment_id", "custom_code",
                         "standard_description", "points", "points_possible", "percent_correct",
                         "mastered", "local_assessment_id", "assessment_description",
                         "administered_at", "academic_year", "local_id_conforms", "assm_type",
                         "assm_grade", "assm_subj", "assm_unit", "assm_week", "assm_school",
                         "assm_name")


def mask(results: DataFrame, assessments: DataFrame, roster: DataFrame,
         person_names: DataFrame, alias_pool: DataFrame, secret: str, year: int = ACTIVE_YEAR) -> Dataset:
    """Pseudonymise one academic year; returns the masked roster and results.

    One secret gives the same pseudonyms in every run. No student number, name, homeroom, school
    or school token of the input is left in either table.
    """
    assessments = masking.hide_schools(assessments)
    active = select_active_year_from(results, assessments, roster, year)
    loaded = joined_results(active.results.drop("academic_year"), assessments)
    ros = active.roster
    keys = masking.surrogate_keys(ros, secret)
    schools = masking.alias_schools(ros, alias_pool, secret)
    rooms = masking.alias_homerooms(ros, alias_pool, secret)
    names = masking.alias_students(ros, person_names, secret).dropDuplicates(["student_number"])
    tested = loaded.select(whole_number(F.col("local_student_id")).alias("student_number"))

    masked = (ros.join(tested, "student_number", "left_semi")
              .join(rooms, ros["home_room"].eqNullSafe(rooms["home_room"]))
              .drop(rooms["home_room"])
              .join(schools, "schoolid")
              .join(names.select("student_number", F.col("lastfirst").alias("_lastfirst"),
                                 "first_name", "last_name"), "student_number")
              .join(keys.select("student_number", "new_student_number", "new_schoolid"),
                    "student_number"))
    new_roster = masked.select(
        F.col("_lastfirst").alias("lastfirst"), "first_name", "last_name",
        F.col("new_student_number").alias("student_number"), "enroll_status", "grade_level",
        F.col("new_schoolid").alias("schoolid"), "school_name", "school_initials", "gender",
        "ethnicity", F.col("new_home_room").alias("home_room"))

    key_map = (keys.join(schools, "schoolid")
               .select("student_number", "new_student_number", "school_initials")
               .join(masked.select("student_number").distinct(), "student_number"))
    rebuilt = masking.rebuild_codes(loaded, key_map, every_school=True)
    new_results = rebuilt.withColumn(
        "local_student_id", F.col("new_student_number").cast("string")
    ).select(*MASKED_RESULT_COLUMNS)
    return Dataset(new_results, new_roster)


def _mask_folder(spark: SparkSession, base_dir: str, secret: str | None) -> Dataset:
    t = Tables(spark, base_dir)
    return mask(t.results, t.assessments, t.roster, t.person_names, t.alias_pool,
                secret or masking.session_secret(spark))


# Each job takes the secret, or uses the session's (`masking.SECRET_SETTING`).

def mask_dataset(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """The masked results of the active year."""
    return _mask_folder(spark, base_dir, secret).results


def masked_dataset_publish(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """Write the masked roster and results (allow-listed columns only),
    overwriting, and return the published roster as read back."""
    ds = _mask_folder(spark, base_dir, secret)
    out = job_dir(spark, "masked_dataset", base_dir)
    ds.results.write.mode("overwrite").partitionBy("academic_year").parquet(f"{out}/results")
    ds.roster.write.mode("overwrite").parquet(f"{out}/roster")
    return spark.read.parquet(f"{out}/roster").select(*MASKED_ROSTER_COLUMNS)


def surrogate_student_keys(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    return masking.surrogate_keys(masking.enrolled(Tables(spark, base_dir).roster),
                                  secret or masking.session_secret(spark))


def alias_schools(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return masking.alias_schools(masking.enrolled(t.roster), t.alias_pool, secret or masking.session_secret(spark))


def alias_homerooms(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return masking.alias_homerooms(masking.enrolled(t.roster), t.alias_pool, secret or masking.session_secret(spark))


def alias_students(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return masking.alias_students(masking.enrolled(t.roster), t.person_names, secret or masking.session_secret(spark))


def rebuild_masked_codes(spark: SparkSession, base_dir: str, secret: str | None = None) -> DataFrame:
    """Each enrolled student's result codes rebuilt with the masked school's initials."""
    t = Tables(spark, base_dir)
    ros = masking.enrolled(t.roster)
    schools = masking.alias_schools(ros, t.alias_pool, secret or masking.session_secret(spark))
    key_map = ros.select("student_number", "schoolid").join(schools, "schoolid").select(
        "student_number", "school_initials")
    loaded = joined_results(t.results, t.assessments)
    return masking.rebuild_codes(loaded, key_map).select(
        "assessment_id", "student_number", "local_assessment_id", "assm_school")
