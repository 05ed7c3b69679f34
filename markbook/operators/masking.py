"""Repeatable pseudonymisation of a dataset.

Students and schools get new numbers, fake names, schools and homerooms, and
assessment codes are rebuilt with the masked school's initials. Every draw is
an HMAC-SHA256 of the key under a secret, never `rand()` or row position. One secret
gives the same output on any cluster layout, and without it nobody can repeat the draw
from a list of students. The secret is part of the query plan, so event logs of a masking job
are as private as the secret. This is pseudonymisation: scores and demographics survive, so
the output is not anonymous.

Name and alias pools are fixed reference lists (hundreds to a few thousand
rows); they are numbered with small windows, and Spark broadcasts them if they are as
small as they should be. Everything keyed by
student stays a distributed join.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markbook.functions import decoded_columns, whole_number
from markbook.operators.sequence import number_by_hash

SECRET_SETTING = "spark.markbook.maskingSecret"
# Suffixes drawn (with replacement) after a school's fake prefix.
SCHOOL_SUFFIXES = ("School", "Academy", "College Prep", "Institute")
# Pools of alias_pool rows.
SCHOOL_PREFIX_POOL = "school_prefix"
HOMEROOM_POOL = "homeroom"
# A school token such as 'kabc' (k and two or more word characters) names a school.
SCHOOL_TOKEN = r"k\w{2,}"
# Where free-text codes name a school: such a token, or the part after a unit or week.
TOKEN_IN_CODE = r"\bk\w{2,}|(?<=\.[uw]\d{1,2}\.)[a-z]{3,4}\b"
# Stands for the school in a text until the student's school is known.
SCHOOL_MARK = "{school}"
FIRST_STUDENT_NUMBER = 1001
FIRST_SCHOOL_NUMBER = 1


def session_secret(spark: SparkSession) -> str:
    """The secret set for the session; without one, a random secret that ends with the session."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        secret = secrets.token_hex(32)
        spark.conf.set(SECRET_SETTING, secret)
    return secret


def keyed_hash(secret: str, purpose: str, column: str) -> Column:
    """The first 64 bits of the HMAC-SHA256 of a column under a secret; NULL has a value too."""
    if not secret:
        raise ValueError("masking needs a secret")
    key = secret.encode() if len(secret.encode()) <= 64 else hashlib.sha256(secret.encode()).digest()
    inner, outer = (bytes(b ^ pad for b in key.ljust(64, b"\0")) for pad in (0x36, 0x5C))
    # A value is marked, so that NULL differs from an empty text.
    text = F.coalesce(F.concat(F.lit(f"{purpose}="), F.col(column).cast("string")), F.lit(purpose))
    inside = F.unhex(F.sha2(F.concat(F.lit(inner), text.cast("binary")), 256))
    return F.conv(F.substring(F.sha2(F.concat(F.lit(outer), inside), 256), 1, 16), 16, -10).cast("bigint")


def enrolled(roster: DataFrame) -> DataFrame:
    return roster.where(F.col("enroll_status") == 0)


def surrogate_keys(active_roster: DataFrame, secret: str) -> DataFrame:
    """New student numbers from 1001 and school numbers from 1, one row per student.

    A student listed in two schools keeps the lower school id.
    """
    students = number_by_hash(active_roster, "student_number", keyed_hash(secret, "student", "student_number"),
                              "new_student_number", FIRST_STUDENT_NUMBER)
    schools = number_by_hash(active_roster, "schoolid", keyed_hash(secret, "school", "schoolid"), "new_schoolid",
                             FIRST_SCHOOL_NUMBER).withColumn("new_schoolid",
                                                             F.col("new_schoolid").cast("int"))
    home = active_roster.groupBy("student_number").agg(F.min("schoolid").alias("schoolid"))
    return (students.join(home, "student_number").join(schools, "schoolid")
            .select("student_number", "new_student_number", "schoolid", "new_schoolid"))


def _numbered_pool(pool: DataFrame, secret: str, purpose: str) -> DataFrame:
    """Pool entries numbered 1..n in an order fixed by the secret."""
    numbers = number_by_hash(pool, "alias_id", keyed_hash(secret, purpose, "alias_id"), "_n")
    return pool.join(numbers, "alias_id").select("alias", "_n")


def _pool_guard(alias: Column, what: str) -> Column:
    return F.when(alias.isNull(), F.raise_error(F.lit(f"the {what} pool has too few entries"))
                  ).otherwise(alias)


def school_initials(name: Column) -> Column:
    """Three upper-case letters: the first letters of the words, filled from
    the last word when there are fewer than three words."""
    words = F.filter(F.split(F.regexp_replace(name, "[^A-Za-z ]", ""), " "),
                     lambda w: F.length(w) > 0)
    firsts = F.array_join(F.transform(words, lambda w: F.substring(w, 1, 1)), "")
    last = F.element_at(words, -1)
    filled = F.when(F.length(firsts) >= 3, F.substring(firsts, 1, 3)).otherwise(
        F.concat(firsts, F.substring(last, 2, 3)))
    return F.upper(F.rpad(F.substring(filled, 1, 3), 3, "X"))


def alias_schools(active_roster: DataFrame, alias_pool: DataFrame, secret: str
                  ) -> DataFrame:
    """A fake name and initials per school: a distinct prefix and a suffix."""
    schools = number_by_hash(active_roster, "schoolid", keyed_hash(secret, "school-alias", "schoolid"), "_n")
    prefixes = _numbered_pool(alias_pool.where(F.col("pool") == SCHOOL_PREFIX_POOL),
                              secret, "prefix")
    pick = F.pmod(keyed_hash(secret, "suffix", "schoolid"), F.lit(len(SCHOOL_SUFFIXES)))
    suffix = F.when(pick == 0, F.lit(SCHOOL_SUFFIXES[0]))
    for i, s in enumerate(SCHOOL_SUFFIXES[1:], start=1):
        suffix = suffix.when(pick == i, F.lit(s))
    named = schools.join(prefixes, "_n", "left").select(
        F.col("schoolid").cast("int"),
        F.concat(_pool_guard(F.col("alias"), "school prefix"), F.lit(" "), suffix)
        .alias("school_name"))
    return named.withColumn("school_initials", school_initials(F.col("school_name")))


def alias_homerooms(active_roster: DataFrame, alias_pool: DataFrame, secret: str
                    ) -> DataFrame:
    """A distinct institution name per distinct homeroom (NULL is one homeroom)."""
    rooms = number_by_hash(active_roster, "home_room", keyed_hash(secret, "homeroom", "home_room"), "_n",
                           keep_null=True)
    pool = _numbered_pool(alias_pool.where(F.col("pool") == HOMEROOM_POOL), secret, "room")
    return rooms.join(pool, "_n", "left").select(
        "home_room", _pool_guard(F.col("alias"), "homeroom").alias("new_home_room"))


def alias_students(active_roster: DataFrame, person_names: DataFrame,
                   secret: str) -> DataFrame:
    """A fake 'Last, First' per enrolled roster row, the first name drawn by gender.

    Draws are with replacement: the hash of the student picks an entry of the
    pool, so two rows of one student get one name.
    """
    names = person_names.select(
        "name_id", "name",
        F.when(F.col("kind") == "last", F.lit("last"))
        .when((F.col("kind") == "first") & F.col("gender").isin("F", "M"),
              F.concat(F.lit("first:"), F.col("gender"))).alias("_pool"),
        (F.col("kind") == "first").alias("_first"))
    pools = names.where(F.col("_pool").isNotNull()).unionByName(
        names.where(F.col("_first")).withColumn("_pool", F.lit("first:any")))
    w = Window.partitionBy("_pool").orderBy(keyed_hash(secret, "names", "name_id"), "name_id")
    numbered = pools.select("_pool", "name", F.row_number().over(w).alias("_n"))
    sizes = numbered.groupBy("_pool").agg(F.max("_n").alias("_size"))

    first_pool = F.when(F.col("gender").isin("F", "M"),
                        F.concat(F.lit("first:"), F.col("gender"))).otherwise(F.lit("first:any"))
    draws = active_roster.select("student_number", first_pool.alias("_first_pool"),
                                 F.lit("last").alias("_last_pool"))

    def pick(pool_col: str, tag: str) -> tuple[DataFrame, DataFrame]:
        s = sizes.select(F.col("_pool").alias(pool_col), "_size")
        n = numbered.select(F.col("_pool").alias(pool_col), "_n", F.col("name").alias(tag))
        return s, n

    fs, fn = pick("_first_pool", "first_name")
    ls, ln = pick("_last_pool", "last_name")

    def idx(tag: str) -> Column:
        return (F.pmod(keyed_hash(secret, tag, "student_number"), F.col("_size"))
                + 1).alias("_n")

    with_first = (draws.join(fs, "_first_pool")
                  .select("student_number", "_first_pool", "_last_pool", idx("first"))
                  .join(fn, ["_first_pool", "_n"]).drop("_n"))
    with_last = (with_first.join(ls, "_last_pool")
                 .select("student_number", "first_name", "_last_pool", idx("last"))
                 .join(ln, ["_last_pool", "_n"]))
    return with_last.select(
        "student_number",
        F.concat(F.col("last_name"), F.lit(", "), F.col("first_name")).alias("lastfirst"),
        "first_name", "last_name")


def mask_school_token(assm_school: Column, initials: Column) -> Column:
    return F.when(assm_school.rlike(SCHOOL_TOKEN), F.lower(initials)).otherwise(assm_school)


def rebuilt_code(row_school: Column) -> Column:
    """Conforming codes reassembled in upper case; others unchanged."""
    fsa = F.upper(F.concat_ws(".", "assm_grade", "assm_subj", "assm_unit", "assm_week",
                              row_school))
    unit = F.upper(F.concat_ws(".", "assm_grade", "assm_subj", "assm_unit", row_school))
    conforms = F.coalesce(F.col("local_id_conforms"), F.lit(False))
    return (F.when(conforms & (F.col("assm_type") == "FSA"), fsa)
            .when(conforms & (F.col("assm_type") == "Unit"), unit)
            .otherwise(F.col("local_assessment_id")))


def hide_schools(assessments: DataFrame) -> DataFrame:
    """Assessments with SCHOOL_MARK wherever a free-text code or a title names a school.

    Schools are known by the tokens of conforming codes. Those codes stay as they are, since
    `rebuild_codes` gives them the masked school.
    """
    decoded = decoded_columns(F.col("local_assessment_id"))
    codes = assessments.withColumns({"_code": decoded["local_assessment_id"], "_conforms": decoded["local_id_conforms"],
                                     "_school": decoded["assm_school"]})
    schools = codes.where("_conforms").select(F.col("_school").alias("_word")).distinct()
    words = F.split(F.lower(F.concat_ws(" ", "_code", "description")), r"[^\p{L}\p{N}]+")
    named = (codes.select("assessment_id", F.explode(F.array_distinct(words)).alias("_word")).join(schools, "_word")
             .groupBy("assessment_id").agg(F.array_join(F.array_sort(F.collect_set("_word")), "|").alias("_named")))

    def hidden(text: Column) -> Column:
        pattern = F.concat(F.lit(r"(?iu)\b("), F.col("_named"), F.lit(r")\b"))
        return F.when(F.col("_named").isNull(), text).otherwise(F.regexp_replace(text, pattern, F.lit(SCHOOL_MARK)))

    code = F.regexp_replace(hidden(F.col("_code")), TOKEN_IN_CODE, SCHOOL_MARK)
    return (codes.join(named, "assessment_id", "left")
            .withColumn("local_assessment_id", F.when(F.col("_conforms"), F.col("local_assessment_id")).otherwise(code))
            .withColumn("description", hidden(F.col("description"))).select(*assessments.columns))


def rebuild_codes(loaded_results: DataFrame, key_map: DataFrame, every_school: bool = False) -> DataFrame:
    """Results of mapped students with masked school tokens and rebuilt codes.

    `key_map` has student_number and school_initials (one row per student). Tokens that
    don't look like a school's (`SCHOOL_TOKEN`) stay, unless `every_school` is set: then the last part of each
    conforming code is replaced, and so is every SCHOOL_MARK in a text.
    """
    r = loaded_results.withColumn("_key", whole_number(F.col("local_student_id")))
    joined = r.join(key_map, r["_key"] == key_map["student_number"], "inner")
    initials = F.lower("school_initials")
    school = mask_school_token(F.col("assm_school"), F.col("school_initials"))
    if every_school:
        school = F.when(F.col("local_id_conforms"), initials).otherwise(school)
    rebuilt = joined.withColumn("assm_school", school).withColumn("local_assessment_id", rebuilt_code(F.col("assm_school")))
    if every_school:
        for text in ("local_assessment_id", "assessment_description"):
            rebuilt = rebuilt.withColumn(text, F.replace(F.col(text), F.lit(SCHOOL_MARK), initials))
    return rebuilt
