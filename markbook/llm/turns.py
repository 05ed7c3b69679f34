"""Chat turns in their order, and digests of long ordered texts."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.operators.sequence import number_rows

# White space as in the word rule [^\x20\x09-\x0D]+.
SPACES = " \t\n\x0b\x0c\r"


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their place in the conversation, from 0.

    NULL turns come first. Turns that share a number follow each other by role and text
    (its first hundred characters, then a hash), so the order is repeatable. Repeated rows
    keep a place each. NULL role and text become empty. Other columns are left out. A
    conversation's rows are numbered in ranges, so one of any length is spread over tasks.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = [F.asc_nulls_first("turn"), F.col("role"), F.substring("text", 1, 100), F.xxhash64("text")]
    return number_rows(rows, order, ["conv_id"], out="place", start=0)


def _join_and_hash(separator: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest, kind = None, None, None
        for batch in batches:
            kind, done = batch.schema.field(0).type, []
            for next_key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if digest is not None and next_key == key:
                    digest.update(separator)
                else:
                    if digest is not None:
                        done.append((key, digest.hexdigest()))
                    key, digest = next_key, hashlib.sha256()
                digest.update(text.encode())
            yield _digest_rows(done, kind)
        if digest is not None:
            yield _digest_rows([(key, digest.hexdigest())], kind)
    return stream


def _digest_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in rows], kind), pa.array([d for _, d in rows], pa.string())],
                                      ["key", "sha256"])


def joined_sha256(rows: DataFrame, key: Column, place: Column, text: Column, separator: str) -> DataFrame:
    """SHA-256 (hex) of each key's texts, joined in order of place: key and sha256.

    Texts stream through the hash one after another, so a key may have any number of them.
    """
    keyed = rows.select(key.alias("key"), text.alias("text"), place.alias("place"))
    return (keyed.repartition("key").sortWithinPartitions("key", "place").select("key", "text")
            .mapInArrow(_join_and_hash(separator.encode()),
                        f"key {keyed.schema['key'].dataType.simpleString()}, sha256 string"))
