"""Order MinHash fingerprints, whose agreement follows edit distance.

A text is the sequence of its k-character pieces, each numbered by how often it
occurred before. Every slot of the fingerprint has its own random order: the two
smallest numbered pieces are picked, put back in text order and hashed together.
Two texts agree on a slot when they share those pieces in the same order, so moving
passages around lowers the likeness, which plain MinHash would not notice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markbook.llm.bytetext import mix
from markbook.session import Scratch
from markbook.sources.tables import table_path

SLOTS = 64
PIECE = 8

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = mix(np.arange(1, 2 * SLOTS + 1, dtype=np.uint64) * _ODD).astype(np.uint32)
_TIMES, _PLUS = _SEEDS[:SLOTS] | np.uint32(1), _SEEDS[SLOTS:]
# Characters hashed against all slots at once; longer texts go through in strips.
_STRIP = 1 << 14


def numbered_pieces(text: str) -> np.ndarray:
    """A 32-bit hash of each k-character piece and its occurrence number, in text order.

    A text shorter than a piece is one piece; an empty text has none.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(chars):
        return np.zeros(0, np.uint32)
    width = min(PIECE, len(chars))
    n = len(chars) - width + 1
    piece = np.full(n, width, np.uint64)
    for i in range(width):
        piece = piece * _ODD + chars[i:i + n]
    piece = mix(piece)
    # Sort by piece and place, so that equal pieces lie together in text order.
    place_bits = np.uint64(max(1, int(n - 1).bit_length()))
    packed = np.sort((piece >> place_bits << place_bits) | np.arange(n, dtype=np.uint64))
    place = (packed & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    same = packed >> place_bits
    begins = np.flatnonzero(np.concatenate([[True], same[1:] != same[:-1]]))
    if len(begins) < n:
        sizes = np.diff(np.append(begins, n))
        number = np.arange(n) - np.repeat(begins, sizes)
        piece[place] += number.astype(np.uint64) * _ODD
        piece = mix(piece)
    return (piece >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str) -> np.ndarray:
    """64 slots of 16 bits; equal texts have equal slots, an empty text has zeros."""
    pieces = numbered_pieces(text)
    if not len(pieces):
        return np.zeros(SLOTS, np.uint16)
    slot = np.arange(SLOTS)
    keys, places = [], []
    for at in range(0, len(pieces), _STRIP):
        order = pieces[None, at:at + _STRIP] * _TIMES[:, None] + _PLUS[:, None]
        for _ in range(min(2, order.shape[1])):
            best = order.argmin(axis=1)
            keys.append(order[slot, best].copy())
            places.append(best + at)
            order[slot, best] = np.uint32(0xFFFFFFFF)
    key, place = np.array(keys), np.array(places)
    two = np.argsort(key, axis=0, kind="stable")[:2]
    place = np.sort(np.take_along_axis(place, two, 0), axis=0)
    code = pieces[place].astype(np.uint64)
    total = code[0] * _ODD + (code[1] if len(code) > 1 else np.uint64(0))
    return (mix(total + np.uint64(1)) >> np.uint64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of slots on which two fingerprints agree."""
    return float(np.mean(a == b))


def _compared(doc: tuple, after: str) -> tuple:
    """A document's result row, given the text of the document after it."""
    doc_id, text, own = doc
    tail = len(text) // 3
    edited = text[:len(text) - tail] + after[:tail]
    changed = own if edited == text else fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).digest(),
            own.tobytes(), changed.tobytes(), likeness(own, changed))


RESULT = ("doc_id {kind}, n_chars bigint, edited_sha256 binary, fingerprint binary, "
          "edited_fingerprint binary, near_edited double, near_next double, "
          "part int, place string, text string")


def _scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fingerprint a sorted partition, pairing each document with the one after it.

    The first and last documents come out once more with their texts (`place`
    `head` and `tail`), since their neighbours lie in other partitions.
    """
    part = TaskContext.get().partitionId()
    before = None
    for batch in parts:
        out = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            doc = (doc_id, text, before[2] if before and before[1] == text else fingerprint(text))
            if before is None:
                out.append((doc_id, *[None] * 6, part, "head", text))
            else:
                out.append((*_compared(before, text), likeness(before[2], doc[2]), part, None, None))
            before = doc
        yield pd.DataFrame(out, columns=_COLUMNS)
    if before is not None:
        yield pd.DataFrame([(before[0], *[None] * 6, part, "tail", before[1])], columns=_COLUMNS)


def _join_borders(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in parts:
        out = []
        for doc_id, text, after in zip(batch["doc_id"], batch["text"], batch["after"], strict=True):
            own = fingerprint(text)
            out.append((*_compared((doc_id, text, own), after), likeness(own, fingerprint(after)),
                        None, None, None))
        yield pd.DataFrame(out, columns=_COLUMNS)


_COLUMNS = [f.split()[0] for f in RESULT.split(", ")]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited form of it, and compare it with its neighbour.

    Documents (doc_id, text) are taken by descending id; the last is followed by the
    first. The edited form has its last third replaced by the start of the next
    text. NULL texts count as empty, NULL ids come last, repeated ids are ordered by a
    hash of the text, and other columns are left out. An empty table gives an empty result.

    Texts are shuffled once, by ranges of the id. Only the two outermost documents of
    each partition are looked at again, to compare across partitions.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    # The range partitioner samples what it orders by, which must be short.
    order = [F.desc_nulls_last("doc_id"), "tie"]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = Scratch(spark, "order-minhash").store(
        texts.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
        .drop("tie").mapInPandas(_scan, RESULT.format(kind=kind)), "found")
    # Two rows per partition: a head, then a tail. Partitions are put in order by number alone.
    heads = found.where("place = 'head'").select(F.col("part").alias("next"), F.col("text").alias("after"))
    chain = Window.orderBy("part")
    whole = chain.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    follows = found.where("place = 'head'").select("part", F.coalesce(
        F.lead("part").over(chain), F.first("part").over(whole)).alias("next"))
    tails = (found.where("place = 'tail'").select("doc_id", "text", "part").join(follows, "part").join(heads, "next")
             .select("doc_id", "text", "after"))
    return (found.where("place is null")
            .unionByName(tails.mapInPandas(_join_borders, RESULT.format(kind=kind)))
            .drop("part", "place", "text"))


def order_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    found = compare_with_next(spark.read.parquet(table_path(folder, "documents")))
    return found.withColumns({c: F.lower(F.hex(c)) for c in
                              ("edited_sha256", "fingerprint", "edited_fingerprint")})
