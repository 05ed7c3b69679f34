"""markbook: standards-based assessment analytics on Spark.

Loads assessment results, assessments and rosters; decodes assessment codes;
measures mastery of each learning standard by student, homeroom, grade and
school; returns report tables ready to plot; and pseudonymises datasets
repeatably. Every job is a lazy DataFrame plan built from Spark's own
functions.
"""

__version__ = "0.1.0"
