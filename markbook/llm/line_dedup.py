"""Remove passages that many documents repeat, by windows of three sentences or lines.

Texts are cut into units at line breaks and sentence ends. Every three consecutive units
form a window, and so do one or two that have more than 50 words, so that passages on a
single line and short texts have windows too. Where a window occurs more than once in
the corpus, all but its first occurrence (smallest id, then place) are marked, and the
units that marked windows cover are removed. The first occurrence of every unit
survives, so no content is lost from the corpus as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.session import Scratch
from markbook.sources.tables import table_path

WIDTH = 3
# One or two units with more words than this form a window of their own.
LONG = 50

# Put where a text is cut: after a space that follows a sentence's end, or after a full-width end.
CUT = "\x01"
# The same rule as a pattern, for texts that hold that character themselves.
SENTENCE_END = r"(?<=[.!?] |[。！？])(?!\n|$)"


def with_cuts(text: Column) -> Column:
    """The text with CUT at every sentence end that another sentence of the same line follows."""
    for end in ".!?":
        text = F.replace(text, F.lit(f"{end} "), F.lit(f"{end} {CUT}"))
    for end in "。！？":
        text = F.replace(text, F.lit(end), F.lit(end + CUT))
    return F.rtrim(F.replace(text, F.lit(f"{CUT}\n"), F.lit("\n")), F.lit(CUT))


def text_units(text: Column) -> Column:
    """A text's sentences in order, each with the number of its line; none spans two lines."""
    def in_lines(lines: Column, end: str) -> Column:
        return F.flatten(F.transform(F.split(lines, "\n"), lambda line, at: F.transform(
            F.split(line, end), lambda part: F.struct(at.alias("line"), part.alias("text")))))

    return F.when(F.contains(text, F.lit(CUT)), in_lines(text, SENTENCE_END)).otherwise(in_lines(with_cuts(text), CUT))


def unit_hashes(docs: DataFrame) -> DataFrame:
    """Per text: doc_id, text_key, and its units' hashes and numbers of words, in order.

    Units are compared without white space at their ends.
    """
    text = F.col("text")
    # The same units as those of `text_units`, without their lines.
    units = F.when(F.contains(text, F.lit(CUT)), F.split(text, rf"\n|{SENTENCE_END}")).otherwise(
        F.split(F.replace(with_cuts(text), F.lit("\n"), F.lit(CUT)), CUT))
    trimmed = F.transform(units, lambda unit: F.btrim(unit, F.lit(" \t\r")))
    spaces = lambda unit: F.octet_length(unit) - F.octet_length(F.replace(unit, F.lit(" "), F.lit("")))
    return (docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_key"), trimmed.alias("units"))
            .select("doc_id", "text_key", F.transform("units", lambda unit: F.xxhash64(unit)).alias("hashes"),
                    F.transform("units", lambda unit: spaces(unit) + 1).alias("words")))


def unit_windows(units: DataFrame) -> DataFrame:
    """One row per window: doc_id, text_key, place (unit number from 0), width and window hash."""
    after = lambda column, n: F.slice(column, F.lit(n + 1), F.size(column)).alias(f"{column}{n}")
    each = units.select("doc_id", "text_key", F.posexplode(F.arrays_zip(
        F.col("hashes").alias("hashes0"), after("hashes", 1), after("hashes", 2), F.col("words").alias("words0"),
        after("words", 1))).alias("place", "unit")).select("doc_id", "text_key", "place", "unit.*")

    def windows(rows: DataFrame, width: int) -> DataFrame:
        hashes = [F.col(f"hashes{n}") for n in range(width)]
        return rows.where(hashes[-1].isNotNull()).select("doc_id", "text_key", "place", F.lit(width).alias("width"),
                                                         F.xxhash64(F.lit(width), *hashes).alias("window"))

    return (windows(each, WIDTH).unionByName(windows(each.where(F.col("words0") + F.col("words1") > LONG), 2))
            .unionByName(windows(each.where(F.col("words0") > LONG), 1)))


def repeated_places(docs: DataFrame) -> DataFrame:
    """Units to remove, per document (doc_id, text_key): an array of unit numbers.

    A later occurrence that overlaps the first one in the same text covers only the
    units beyond it.
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    found = unit_windows(scratch.store(unit_hashes(docs), "units"))
    here = F.struct("doc_id", "text_key", "place")
    repeated = (found.groupBy("window").agg(F.count("*").alias("times"), F.min(here).alias("first"))
                .where("times > 1").select("window", "first"))
    # Stored, so that Spark knows its size and can split frequent windows over tasks.
    repeated = scratch.store(repeated, "repeated-windows")
    later = found.join(repeated, "window").where(here > F.col("first"))
    same_text = (F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                 & (F.col("text_key") == F.col("first.text_key")))
    start = F.when(same_text, F.greatest("place", F.col("first.place") + F.col("width"))).otherwise(F.col("place"))
    return (later.groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct(start.alias("start"), (F.col("place") + F.col("width") - 1).alias("end")))
                 .alias("spans"))
            .select("doc_id", "text_key", F.array_distinct(F.flatten(F.transform(
                "spans", lambda s: F.sequence(s["start"], s["end"])))).alias("places")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages removed; every row and column stays.

    Only `text` changes, and `n_chars` where there is one. A text may become empty. A
    NULL text stays NULL. Rows equal in id and text are treated alike, which keeps the
    units of both where theirs is the first occurrence. An empty table gives an empty
    result.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    same = (F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))
            & (F.xxhash64("doc.text") == F.col("text_key")))
    # Set difference keeps this linear in the number of units.
    stay = F.expr("array_except(sequence(0, size(units) - 1), places)")
    left = F.expr("array_join(transform(stay, (p, i) -> concat(if("
                  "i > 0 and units[p].line <> units[stay[greatest(i - 1, 0)]].line, '\n', ''), units[p].text)), '')")
    text = F.when(F.col("places").isNull(), F.col("doc.text")).otherwise(F.col("left"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("places").isNull(), F.col("doc.n_chars")).otherwise(
            F.length("left").cast(docs.schema["n_chars"].dataType))
    units = F.when(F.col("places").isNotNull(), text_units(F.col("doc.text")))
    return (rows.join(repeated_places(docs), same, "left")
            .withColumn("units", units).withColumn("stay", stay).withColumn("left", left)
            .select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with passages that occurred before in the corpus removed."""
    return drop_repeated_lines(spark.read.parquet(table_path(folder, "documents")))
