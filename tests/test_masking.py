"""Masked tables hold no original key, name, homeroom or school token, and keep every score."""

import hashlib
import hmac
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from markbook.functions import whole_number
from markbook.operators import masking
from markbook.operators.selection import decode_assessments
from markbook.plans import masking as jobs
from markbook.plans.inputs import Tables
from markbook.session import job_dir

SCORES = ["assessment_id", "custom_code", "points", "points_possible", "percent_correct", "mastered"]


def test_hash_is_the_standard_keyed_one(spark):
    # Secrets and names are made up for the test.
    rows = spark.createDataFrame([("Zoë",), ("",), (None,)], "name string")
    for secret in ("short", "a secret of more than sixty-four bytes " * 3):
        found = {r[0]: r[1] for r in rows.select("name", masking.keyed_hash(secret, "p", "name")).collect()}
        for name, value in found.items():
            text = "p" if name is None else f"p={name}"
            digest = hmac.new(secret.encode(), text.encode(), hashlib.sha256).digest()
            assert value == int.from_bytes(digest[:8], "big", signed=True)
    with pytest.raises(ValueError, match="secret"):
        masking.keyed_hash("", "p", "name")


def test_nothing_original_is_published(spark, odd):
    t = Tables(spark, odd)
    published = jobs.masked_dataset_publish(spark, odd, "made-up secret")
    results = spark.read.parquet(f"{job_dir(spark, 'masked_dataset', odd)}/results")

    enrolled = t.roster.where("enroll_status = 0")
    keys = masking.surrogate_keys(enrolled, "made-up secret")
    for column in ("lastfirst", "home_room"):
        assert published.join(t.roster.where(f"{column} is not null"), column, "left_semi").count() == 0
    assert set(published.select("student_number").distinct().collect()) <= set(keys.select("new_student_number").collect())

    # Scores are those of the same students under their new numbers.
    year = t.assessments.where("academic_year = 2016").select("assessment_id")
    original = (t.results.join(year, "assessment_id").withColumn("student_number", whole_number(F.col("local_student_id")))
                .join(keys, "student_number").withColumn("percent_correct", F.nanvl("percent_correct", F.lit(None))))
    assert (Counter(original.select(F.col("new_student_number").cast("string"), *SCORES).collect())
            == Counter(results.select("local_student_id", *SCORES).collect()))

    tokens = {r[0] for r in decode_assessments(t.assessments).where("local_id_conforms").select("assm_school").distinct().collect()}
    given = {r[0].lower() for r in published.select("school_initials").distinct().collect()}
    texts = ["local_assessment_id", "assessment_description", "assm_subj", "assm_school"]
    words = {w for r in results.select(*texts).distinct().collect() for text in r if text
             for w in re.findall(r"\w+", text.lower())}
    assert not words & (tokens - given)
    assert not [w for w in words - given if re.fullmatch("k[a-z]{2,3}", w) and w in tokens]


def test_codes_get_the_masked_school(spark):
    # Codes and titles are made up for the test.
    made = [(1, "8.MATH.U1.W2.KABC", "Exit ticket for KABC", "8.MATH.U1.W2.XYZ", "Exit ticket for xyz"),
            (2, " 7.ela.u3.rfs", None, "7.ELA.U3.XYZ", None),
            (3, "K.math.u1.kabc", "Makeup", "k.math.u1.xyz", "Makeup"),
            (4, "7.sci.u2.w1.rfs.retake", "rfs, again", "7.sci.u2.w1.xyz.retake", "xyz, again"),
            (5, "10.math.u1.w2.new", "The new test", "10.math.u1.w2.xyz", "The new test"),
            (6, "Pop Quiz", "Kites", "pop quiz", "Kites"), (7, None, "kabc", None, "xyz")]
    assessments = spark.createDataFrame([(*r[:3], "2016-01-01", 2016) for r in made],
                                        "assessment_id bigint, local_assessment_id string, description string, "
                                        "administered_at string, academic_year int")
    key_map = spark.createDataFrame([(5, "XYZ")], "student_number bigint, school_initials string")
    loaded = lambda a: decode_assessments(a).withColumn("local_student_id", F.lit(" 005"))
    found = masking.rebuild_codes(loaded(masking.hide_schools(assessments)), key_map, every_school=True)
    assert {tuple(r) for r in found.select("assessment_id", "local_assessment_id", "assessment_description").collect()} == {
        (r[0], r[3], r[4]) for r in made}
    plain = masking.rebuild_codes(loaded(assessments), key_map).select("assessment_id", "local_assessment_id", "assm_school")
    assert {r[0]: (r[1], r[2]) for r in plain.collect()} == {
        1: ("8.MATH.U1.W2.XYZ", "xyz"), 2: ("7.ELA.U3.RFS", "rfs"), 3: ("k.math.u1.kabc", "xyz"),
        4: ("7.sci.u2.w1.rfs.retake", "retake"), 5: ("10.math.u1.w2.new", "new"), 6: ("pop quiz", "quiz"), 7: (None, None)}


def test_the_session_keeps_a_random_secret(spark):
    spark.conf.unset(masking.SECRET_SETTING)
    first = masking.session_secret(spark)
    assert len(first) == 64 and masking.session_secret(spark) == first
    spark.conf.unset(masking.SECRET_SETTING)
    assert masking.session_secret(spark) != first
