"""Groups of near-duplicate documents.

Two documents are linked when their sets of 5-word shingles have a Jaccard
similarity of 0.75 or more. One-permutation MinHash with densified bins gives each
distinct set a signature, runs of four bins name its buckets, and in each bucket one
member becomes the centre of a star of candidate pairs, so pairs grow with the
members and not with their square. The centre is the member that meets most others
over all its buckets, which is how the original of many copies stands out. Members of a
bucket that the stars leave in different groups are then compared with each other by their
shingles (by 1,024 of them in long texts), and only those that are alike become
candidates too. Every candidate pair is confirmed on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm.bytetext import SPACE, Block, blocks, mix, runs, spans, windows
from markbook.llm.components import connected_components
from markbook.session import Scratch
from markbook.sources.tables import table_path

SHINGLE = 5
BINS = 128
BAND = 4
# Shingles by which the members of a bucket are compared: those with the smallest hashes.
SAMPLE = 1024
# Standard errors by which a sample may fall short of the similarity wanted; that a similar pair
# falls shorter has a chance below one in ten million.
MISS = 5.5
# Members of a bucket that are compared with all others in one task.
PROBES = 1 << 14

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _donors(tries: int = 4096) -> np.ndarray:
    """For each bin, the other bins to borrow from while it is empty, in order."""
    bin_and_try = np.arange(BINS * tries, dtype=np.uint64).reshape(BINS, tries)
    return (mix(bin_and_try * _ODD + np.uint64(7)) % np.uint64(BINS)).astype(np.int64)


DONORS = _donors()


def shingle_sets(block: Block) -> list[np.ndarray]:
    """Each text's distinct 5-word shingles as sorted hashes.

    A-Z are lower-cased. A text with fewer words is one shingle, one without words
    has none.
    """
    words = spans(block, SPACE, lower=True)
    hashes, first = windows(words.hash, words.row, SHINGLE)
    of_words, of_shingles = runs(words.row, block.rows), runs(words.row[first], block.rows)
    sets = []
    for i in range(block.rows):
        own = hashes[of_shingles[i]:of_shingles[i + 1]]
        if not len(own) and of_words[i + 1] > of_words[i]:
            own, total = None, np.zeros(1, np.uint64)
            for h in words.hash[of_words[i]:of_words[i + 1]]:
                total = total * _ODD + h
            own = mix(total + np.uint64(of_words[i + 1] - of_words[i]))
        own = np.sort(own)
        sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """One-permutation MinHash: the smallest hash in each of 128 bins.

    An empty bin borrows from a bin drawn by hashing its own number and the count of
    tries, so two sets agree on a bin with a chance equal to their similarity.
    """
    at = np.searchsorted(shingles, np.arange(BINS, dtype=np.uint64) << np.uint64(57))
    filled = np.append(at[1:], len(shingles)) > at
    source = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    if len(empty):
        for tries in (32, DONORS.shape[1]):
            hit = filled[DONORS[empty, :tries]]
            if hit.any(axis=1).all():
                break
        source[empty] = DONORS[empty, hit.argmax(axis=1)]
    return shingles[at[source]]


def bands(values: np.ndarray) -> np.ndarray:
    """A bucket key for each run of four bins."""
    total = np.arange(BINS // BAND, dtype=np.uint64)
    for column in values.reshape(-1, BAND).T:
        total = total * _ODD + column
    return mix(total)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(2)):
            sets = shingle_sets(block)
            keys = np.array([mix(s + _ODD).sum(dtype=np.uint64) for s in sets], np.uint64)
            mins = [signature(s) if len(s) else None for s in sets]
            own = [None if m is None else bands(m).view(np.int64) for m in mins]
            marks = [(s[:SAMPLE] >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets]
            part = [batch.column(i).slice(block.first, block.rows) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*part, pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(keys.view(np.int64)), pa.array(own, pa.list_(pa.int64())),
                 pa.array(marks, pa.binary())],
                ["doc_id", "text_key", "n_shingles", "set_id", "buckets", "marks"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose whole shingle sets are similar enough."""
    for batch in batches:
        sides = []
        for column in (2, 3):  # a text comes with each of its pairs
            texts = batch.column(column).dictionary_encode()
            sets = [s for block in blocks(texts.dictionary) for s in shingle_sets(block)]
            sides.append([sets[i] for i in texts.indices.to_pylist()])
        keep = []
        for own, other in zip(*sides, strict=True):
            both = len(np.intersect1d(own, other, assume_unique=True))
            keep.append(100 * both >= 75 * (len(own) + len(other) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)],
                                         ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """Each set in each bucket that it shares, with the bucket's number of members."""
    members = nodes.select("set_id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("met")).where("met > 1")
    return members.join(shared, "bucket")


def candidate_stars(shared: DataFrame) -> DataFrame:
    """Pairs (a: centre, b: member) of sets that share a bucket, one star per bucket."""
    weight = shared.groupBy("set_id").agg(F.sum("met").alias("weight"))
    centre = (shared.join(weight, "set_id").groupBy("bucket")
              .agg(F.max(F.struct("weight", "set_id")).getField("set_id").alias("a")))
    return (shared.join(centre, "bucket").where("a <> set_id")
            .select("a", F.col("set_id").alias("b")).distinct())


class Members(NamedTuple):
    """Sets of one bucket with their group, number of shingles and marks (`SAMPLE` smallest hashes)."""

    set_id: np.ndarray
    group: np.ndarray
    size: np.ndarray
    marks: list[np.ndarray]


def alike(probes: Members, members: Members) -> np.ndarray:
    """Pairs (2 rows of set ids) of a probe and a member that are of different groups and similar by their marks."""
    values, ends = np.concatenate(members.marks), np.cumsum([len(m) for m in members.marks])
    starts = np.append(0, ends[:-1])
    # Marks beyond the largest one of a sample are not known.
    known = np.where(members.size > SAMPLE, values[ends - 1], np.uint32(0xFFFFFFFF))
    slots, seen, found = values & 0xFFFFF, np.zeros(1 << 20, bool), [np.zeros((2, 0), np.int64)]
    for set_id, group, size, own in zip(*probes, strict=True):
        seen[own & 0xFFFFF] = True
        both, theirs = seen[slots], ends - starts
        seen[own & 0xFFFFF] = False
        if size > SAMPLE:
            in_reach = values <= own[-1]
            both, theirs = both & in_reach, np.add.reduceat(in_reach, starts, dtype=np.int64)
        both = np.add.reduceat(both, starts, dtype=np.int64)
        either = theirs + np.searchsorted(own, known, side="right") - both
        error = np.where((members.size > SAMPLE) | (size > SAMPLE), np.sqrt(0.75 * 0.25 / np.maximum(either, 1)), 0)
        other = members.set_id[(both >= (0.75 - MISS * error) * either) & (members.group != group)]
        found.append(np.stack([np.full(len(other), set_id), other]))
    return np.sort(np.concatenate(found, axis=1), axis=0)


def _look_alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets of one bucket and different groups that are alike.

    Rows come by bucket and part, probes first. Only the probes are held; the others pass by.
    """
    key, probes = None, []
    for batch in batches:
        bucket, part, set_id, group, size, probe = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(6))
        marks = [np.frombuffer(m, np.uint32) for m in batch.column(6).to_pylist()]
        starts = np.flatnonzero(np.append(True, (bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1]))[:len(bucket)])
        for first, end in zip(starts, np.append(starts[1:], len(bucket)), strict=True):
            if key != (bucket[first], part[first]):
                key, probes = (bucket[first], part[first]), []
            last_probe = first + int(probe[first:end].sum())
            if last_probe > first:
                own = slice(first, last_probe)
                probes.append(Members(set_id[own], group[own], size[own], marks[own]))
            members = Members(set_id[first:end], group[first:end], size[first:end], marks[first:end])
            for some in probes:
                a, b = alike(some, members)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def candidates_between_groups(shared: DataFrame, groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets that share a bucket, belong to different groups and look alike.

    Members of a bucket's largest group are linked already; every other member is
    compared with all members of other groups. Where these are many, tasks share them.
    """
    members = (shared.join(groups, F.col("set_id") == F.col("node"), "left")
               .select("bucket", "set_id", F.coalesce("component", "set_id").alias("group")))
    largest = (members.groupBy("bucket", "group").agg(F.count("*").alias("members")).groupBy("bucket")
               .agg(F.max(F.struct("members", "group")).alias("largest"), F.sum("members").alias("members"),
                    F.count("*").alias("groups")).where("groups > 1")
               .select("bucket", F.col("largest.group").alias("largest"),
                       F.ceil((F.col("members") - F.col("largest.members")) / PROBES).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")) == F.col("part")
    return (members.join(largest, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .join(nodes.select("set_id", "n_shingles", "marks"), "set_id")
            .select("bucket", "part", "set_id", "group", "n_shingles", (own & (F.col("group") != F.col("largest"))).alias("probe"),
                    "marks")
            .repartition("bucket", "part").sortWithinPartitions("bucket", "part", F.desc("probe"))
            .mapInArrow(_look_alike, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Assign every document (doc_id, text) to its group of near duplicates.

    Returns doc_id, text_key (xxhash64 of the text), n_shingles and component_id (the
    smallest id of the group). Texts
    without words (NULL, empty or blank) form no groups. Equal sets are one node, so a
    text repeated any number of times costs no pairs. Documents that share an id are
    told apart by text. Other columns are left out; an empty table gives an empty result.

    A pair at the threshold shares a bucket with a chance of 0.99999, and every pair that
    does ends in one group.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    sketches = scratch.store(texts.mapInArrow(
        _sketch, f"doc_id {kind}, text_key bigint, n_shingles bigint, set_id bigint, "
                 "buckets array<bigint>, marks binary"), "sketches")

    nodes = sketches.where("n_shingles > 0").groupBy("set_id").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets"),
        F.first("marks").alias("marks"))

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        pairs = scratch.store(pairs, f"{name}-pairs")
        # The texts of the sets that occur in pairs, one document for each.
        wanted = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "set_id")
        one = (sketches.where("n_shingles > 0").join(wanted, "set_id").groupBy("set_id")
               .agg(F.min(F.struct("doc_id", "text_key")).alias("one"))
               .select("set_id", "one.doc_id", "one.text_key"))
        same = texts["doc_id"].eqNullSafe(one["doc_id"]) & (texts["text_key"] == one["text_key"])
        found = scratch.store(texts.join(one, same).select("set_id", "text"), f"{name}-texts")
        side = lambda c: found.select(F.col("set_id").alias(c), F.col("text").alias(f"text_{c}"))
        return (pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")
                .mapInArrow(_confirm, "a bigint, b bigint"))

    shared = scratch.store(shared_buckets(nodes), "shared-buckets")
    groups = connected_components(confirmed(candidate_stars(shared), "star"), scratch, "star-groups")
    links = confirmed(candidates_between_groups(shared, groups, nodes), "other")
    groups = connected_components(
        groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links), scratch)
    labelled = sketches.drop("buckets", "marks").join(groups, F.col("set_id") == F.col("node"), "left")
    group = F.coalesce("component", "set_id")
    roots = (labelled.where("n_shingles > 0").groupBy(group.alias("group"))
             .agg(F.min("doc_id").alias("root")))
    rows = labelled.withColumn("group", F.when(F.col("n_shingles") > 0, group))
    return (rows.join(roots, "group", "left")
            .select("doc_id", "text_key", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates of a smaller id, columns unchanged.

    Rows repeated with id and text leave one row; texts without words all stay.
    """
    kept = (near_duplicates(docs).where("doc_id <=> component_id").groupBy("doc_id", "text_key")
            .agg(F.count("*").alias("rows"), F.max("n_shingles").alias("shingles")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    same = (F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))
            & (F.xxhash64(F.coalesce("doc.text", F.lit(""))) == F.col("text_key")))
    found = rows.join(kept, same)
    once = (F.col("rows") == 1) | (F.col("shingles") == 0)
    repeated = found.where(~once).groupBy("doc_id", "text_key").agg(F.first("doc").alias("doc"))
    return found.where(once).select("doc.*").unionByName(repeated.select("doc.*"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it represents it."""
    found = near_duplicates(spark.read.parquet(table_path(folder, "documents")))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
