"""Document quality rules as a ledger of failure bits.

`measure` reads every text once and stores what the rules look at. `ledger` turns
the measurements into one bit per failed rule. A policy is a set of rules; applying
or changing one reads only the bits, and `ablation` tells from the bits alone what
each rule of a policy contributes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm.bytetext import SPACE, Block, blocks, repeated, spans, windows
from markbook.sources.tables import table_path

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_stutters", "n_letters", "n_capitals")
WINDOW = 8

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
NEWLINE = np.zeros(256, bool)
NEWLINE[10] = True
CAPITAL = np.zeros(256, bool)
CAPITAL[65:91] = True
LETTER = CAPITAL.copy()
LETTER[97:123] = True

# A rule is the condition under which a document fails it. Its place in this list is
# its bit, so new rules go to the end and stored ledgers keep their meaning.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "stutter": "5 * n_stutters > n_words",
    "capitals": "2 * n_capitals > n_letters",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "repeated_lines": "10 * n_dup_lines > n_words",
}

# Versioned policies: the rules that reject a document.
POLICIES = {
    "base": ("too_short", "repeated_passages"),
    "full-1": tuple(RULES),
}


def bits(names: Iterable[str]) -> int:
    """The ledger bits of some rules."""
    order = list(RULES)
    return reduce(or_, (1 << order.index(n) for n in names), 0)


def measure_block(block: Block) -> dict[str, np.ndarray]:
    """The measurements of every text of a block."""
    n, data = block.rows, block.data

    def per_row(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[block.offsets])

    words = spans(block, SPACE)
    lines = spans(block, NEWLINE)
    count = lambda rows: np.bincount(rows, minlength=n).astype(np.int64)

    # Lines equal to an earlier line of the text, among those that hold a word.
    seen = np.concatenate([[0], np.cumsum(~SPACE[data])])
    worded = seen[lines.start + lines.length] > seen[lines.start]
    _, again = repeated(lines.hash[worded], lines.row[worded])

    # Words that lie in a window that the text holds twice or more.
    window, first = windows(words.hash, words.row, WINDOW)
    twice, _ = repeated(window, words.row[first])
    cover = np.zeros(len(words.row) + 1, np.int64)
    cover[first[twice]] += 1
    cover[first[twice] + WINDOW] -= 1

    stutter = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    return {
        "n_words": count(words.row),
        "word_chars": per_row(~SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_row(SYMBOL[data]),
        "n_dup_lines": count(lines.row[worded][again]),
        "n_repeat_words": count(words.row[np.cumsum(cover[:-1]) > 0]),
        "n_stutters": count(words.row[1:][stutter]),
        "n_letters": per_row(LETTER[data]),
        "n_capitals": per_row(CAPITAL[data]),
    }


def measure(docs: DataFrame) -> DataFrame:
    """One row of measurements per row of `docs` (doc_id, text); other columns are left out.

    A NULL text measures as an empty one: every count is 0. Repeated rows and
    repeated ids each keep their own row.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for block in blocks(batch.column(1)):
                found = measure_block(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows),
                     *(pa.array(found[m], pa.int64()) for m in MEASURES)],
                    ["doc_id", *MEASURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        batches, f"doc_id {kind}, " + ", ".join(f"{m} bigint" for m in MEASURES))


def ledger(measured: DataFrame) -> DataFrame:
    """Add `failures`: the bits of all rules that the document fails."""
    failed = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
              for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), failed))


def rejects(policy: str) -> Column:
    """Whether a ledger row fails a rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(bits(POLICIES[policy]))) != 0


def ablation(ledger_rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and that no other rule rejects.

    The ledger is first counted by its distinct bit patterns, so the work after
    that does not grow with the documents.
    """
    active = bits(POLICIES[policy])
    patterns = (ledger_rows.groupBy(F.col("failures").bitwiseAND(F.lit(active)).alias("failures"))
                .agg(F.count("*").alias("docs")))
    own = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(bits([r])).cast("bigint").alias("bit"))
                    for r in POLICIES[policy]])
    return (patterns.select("*", F.explode(own).alias("r"))
            .groupBy("r.rule")
            .agg(F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("docs"))
                       .otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("docs"))
                       .otherwise(0)).alias("only_this_rule")))


def quality_ledger(spark: SparkSession, folder: str, policy: str = "full-1") -> DataFrame:
    """Measure every document, record the rules it fails and apply a policy."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return (ledger(measure(docs))
            .withColumns({"base_failed": rejects("base"),
                          "kept": ~(rejects("base") | rejects(policy))}))
