"""Decoding of dotted assessment codes such as `7.MATH.U3.W2.KABC`.

After trimming and lower-casing, a code conforms when it is one of two shapes:

* FSA (a weekly assessment): `<grade>.<subject>.u<unit>.w<week>.<school>`
* Unit (an end-of-unit test): `<grade>.<subject>.u<unit>.<school>`

The grade is one digit, the subject letters, unit and week one or two digits,
the school three or four letters. Fields are extracted from every code,
conforming or not, so data stewards can see what a malformed code holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from markbook.functions.text import capitalise_word, strip_space

# The two conforming shapes of a normalised assessment code.
FSA_SHAPE = r"^\d\.[a-z]+\.u\d{1,2}\.w\d{1,2}\.[a-z]{3,4}$"
UNIT_SHAPE = r"^\d\.[a-z]+\.u\d{1,2}\.[a-z]{3,4}$"
# Unit tests sit after every week of their unit.
UNIT_WEEK = "99"


def normalise_code(c: Column) -> Column:
    return F.lower(strip_space(c))


def _find(code: Column, pattern: str) -> Column:
    return F.regexp_substr(code, F.lit(pattern))


@dataclass(frozen=True)
class DecodedCode:
    """Column expressions decoded from one normalised code column."""

    code: Column
    single_digit: bool = False

    @property
    def assm_type(self) -> Column:
        return (
            F.when(self.code.rlike(FSA_SHAPE), F.lit("FSA"))
            .when(self.code.rlike(UNIT_SHAPE), F.lit("Unit"))
            .otherwise(F.lit(None).cast("string"))
        )

    @property
    def grade(self) -> Column:
        return _find(self.code, r"^\d")

    @property
    def subject(self) -> Column:
        return _find(self.code, "[a-z]+")

    @property
    def unit(self) -> Column:
        return _find(self.code, r"u\d" if self.single_digit else r"u\d+")

    def week(self, assm_type: Column) -> Column:
        found = _find(self.code, r"w\d" if self.single_digit else r"w\d+")
        return F.when(assm_type == "Unit", F.lit(UNIT_WEEK)).otherwise(found)

    @property
    def school(self) -> Column:
        return _find(self.code, "[a-z]+$")


def assessment_name(assm_type: Column, grade: Column, subject: Column, unit: Column,
                    week: Column) -> Column:
    """'8 Math Unit 1, Week 2\\nType: FSA' or '8 Math Unit 1\\nType: Unit'."""
    head = F.concat(grade, F.lit(" "), capitalise_word(subject), F.lit(" Unit "),
                    F.regexp_substr(unit, F.lit(r"\d+")))
    return (
        F.when(assm_type == "FSA", F.concat(head, F.lit(", Week "),
                                            F.regexp_substr(week, F.lit(r"\d+")),
                                            F.lit("\nType: FSA")))
        .when(assm_type == "Unit", F.concat(head, F.lit("\nType: Unit")))
        .otherwise(F.lit(None).cast("string"))
    )


def decoded_columns(raw_code: Column, single_digit: bool = False) -> dict[str, Column]:
    """Every decoded field of a raw code column, in output order.

    `single_digit=True` keeps only the first digit of units and weeks, which
    merges week 10 into week 1; the default keeps all digits.
    """
    code = normalise_code(raw_code)
    d = DecodedCode(code, single_digit)
    t = d.assm_type
    week = d.week(t)
    return {
        "local_assessment_id": code,
        "local_id_conforms": t.isNotNull(),
        "assm_type": t,
        "assm_grade": d.grade,
        "assm_subj": d.subject,
        "assm_unit": d.unit,
        "assm_week": week,
        "assm_school": d.school,
        "assm_name": assessment_name(t, d.grade, d.subject, d.unit, week),
    }
