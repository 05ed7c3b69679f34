"""The catalogue of named jobs, each a function of (session, folder of tables).

Used by the command line (`python -m markbook`) to run a job by name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from markbook.plans import dataset, masking, modelling, reports, stewardship, upsert
from markbook.streaming import cohort, ingest, quarantine

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    "load_dataset": dataset.load_dataset,
    "load_roster": dataset.load_roster_query,
    "save_and_reload_dataset": dataset.save_and_reload_dataset,
    "decode_assessment_codes": dataset.decode_assessment_codes,
    "parse_assessment_dates": dataset.parse_assessment_dates,
    "select_active_year": dataset.select_active_year,
    "student_standard_scores": reports.student_standard_scores,
    "cohort_mastery": reports.cohort_mastery,
    "student_assessment_scores": reports.student_assessment_scores,
    "student_mastery_totals": reports.student_mastery_totals,
    "standard_mastery_totals": reports.standard_mastery_totals,
    "assessment_averages": reports.assessment_averages,
    "overall_mastery": reports.overall_mastery,
    "grid_cells": reports.grid_cells,
    "grid_margins": reports.grid_margins,
    "latest_assessment_per_student": reports.latest_assessment_per_student,
    "rank_students": reports.rank_students,
    "order_grid_assessments": reports.order_grid_assessments,
    "flag_most_recent_week": reports.flag_most_recent_week,
    "order_grid_students": reports.order_grid_students,
    "score_bands": reports.score_bands,
    "cohort_report": reports.cohort_report,
    "mastery_by_homeroom": reports.mastery_by_homeroom,
    "mastery_by_grade": reports.mastery_by_grade,
    "mastery_by_student_over_time": reports.mastery_by_student_over_time,
    "quarantine_bad_results": stewardship.quarantine_bad_results,
    "dedupe_results": stewardship.dedupe_results,
    "nonconforming_codes_report": stewardship.nonconforming_codes_report,
    "late_scored_assessments": stewardship.late_scored_assessments,
    "stored_vs_recomputed_mastery": stewardship.stored_vs_recomputed_mastery,
    "roster_duplicates": stewardship.roster_duplicates,
    "standards_catalog": stewardship.standards_catalog,
    "standard_captions": stewardship.standard_captions,
    "school_subject_summary": stewardship.school_subject_summary,
    "assessment_participation": stewardship.assessment_participation,
    "unit_vs_weekly_growth": stewardship.unit_vs_weekly_growth,
    "hardest_standards_top10": stewardship.hardest_standards_top10,
    "score_band_distribution": stewardship.score_band_distribution,
    "year_over_year_standard_mastery": stewardship.year_over_year_standard_mastery,
    "students_needing_support": stewardship.students_needing_support,
    "students_with_results": stewardship.students_with_results,
    "approx_students_per_assessment": stewardship.approx_students_per_assessment,
    "approx_score_quantiles": stewardship.approx_score_quantiles,
    "approx_frequent_standards": stewardship.approx_frequent_standards,
    "mask_dataset": masking.mask_dataset,
    "masked_dataset_publish": masking.masked_dataset_publish,
    "surrogate_student_keys": masking.surrogate_student_keys,
    "alias_schools": masking.alias_schools,
    "alias_homerooms": masking.alias_homerooms,
    "alias_students": masking.alias_students,
    "rebuild_masked_codes": masking.rebuild_masked_codes,
    "streaming_results_ingest": ingest.streaming_results_ingest,
    "streaming_cohort_mastery": cohort.streaming_cohort_mastery,
    "streaming_quarantine": quarantine.streaming_quarantine,
    "rasch_standard_difficulty": modelling.rasch_standard_difficulty,
    "student_profile_clusters": modelling.student_profile_clusters,
    "predict_unit_mastery": modelling.predict_unit_mastery,
    "standard_mastery_trend_forecast": modelling.standard_mastery_trend_forecast,
    "merge_results_upsert": upsert.merge_results_upsert,
    "corrections_impact": upsert.corrections_impact,
    "grid_standard_captions": stewardship.grid_standard_captions,
}
