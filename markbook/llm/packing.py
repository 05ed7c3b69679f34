"""Pack token sequences into training rows of fixed length.

An example takes up tokens, one segment and some loss-bearing tokens, and a row has a
limit on each. Rows are filled one at a time: of the examples that still fit, the one
whose needs point most in the direction of the room left (largest dot product, both
measured against the limits) goes in next.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from markbook.llm.bytetext import SPACE, Block, blocks, hash_spans
from markbook.sources.tables import table_path

# Examples among which a task chooses at a time.
POOL = 2048


class Limits(NamedTuple):
    """What one row holds at most."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


def pack(needs: np.ndarray, limits: Limits, splittable: bool = False) -> list[list[tuple[int, int, int]]]:
    """Place examples into rows; returns each row's pieces as (example, start, length).

    `needs` has tokens, segments and loss-bearing tokens per example, none above its
    limit. With `splittable`, an example may be cut to fill the room left in a row (its
    tokens must then all bear loss alike); its rest goes on to a later row.
    """
    limit = np.array(limits, float)
    left = needs.astype(np.int64).copy()
    share = left / limit
    start = np.zeros(len(left), np.int64)
    waiting = np.ones(len(left), bool)
    rows = []
    while waiting.any():
        room, row = np.array(limits, np.int64), []
        alive = np.flatnonzero(waiting)
        while len(alive):
            alive = alive[(left[alive] <= room).all(axis=1)]
            if not len(alive):
                break
            pick = alive[np.argmax(share[alive] @ (room / limit))]
            row.append((int(pick), int(start[pick]), int(left[pick, 0])))
            room -= left[pick]
            waiting[pick] = False
            alive = alive[alive != pick]
        if splittable and room.min() > 0 and waiting.any():
            pick = np.flatnonzero(waiting)[np.argmax(left[waiting, 0])]
            part = int(min(room[0], room[2]))
            row.append((int(pick), int(start[pick]), part))
            start[pick] += part
            left[pick] -= (part, 0, part)
            share[pick] = left[pick] / limit
        rows.append(row)
    return rows


class ByteTokenizer:
    """Token ids of UTF-8 texts under a byte-level BPE vocabulary, for whole blocks.

    Such a vocabulary never joins a word with what follows it, so the ids of a text are
    those of its words, each taken with the white space before it. Every distinct word
    is tokenised once and kept by hash. Texts that hold other white space than ASCII's
    are tokenised whole.
    """

    OTHER_SPACE = "[\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
    # Words kept; beyond that the store starts afresh, which costs time only.
    KEPT = 4_000_000
    # New words tokenised as one text.
    TOGETHER = 256

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # A token spells each of its bytes as one character.
        self.width = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.width[i] = len(token)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def whole(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(f.ids, np.uint32) for f in found]

    def learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> None:
        """Tokenise new words; those that begin with white space go many to a text."""
        inner = SPACE[data[start]] & ~SPACE[data[end - 1]]
        raw = data.tobytes()
        order = np.concatenate([np.flatnonzero(inner), np.flatnonzero(~inner)])
        words = [raw[a:b] for a, b in zip(start[inner].tolist(), end[inner].tolist(), strict=True)]
        ids = np.concatenate([np.zeros(0, np.uint32), *self.whole(
            [b"".join(words[i:i + self.TOGETHER]) for i in range(0, len(words), self.TOGETHER)])])
        ends = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum((end - start)[inner])) + 1
        count = np.diff(ends, prepend=0)
        rest = self.whole([raw[a:b] for a, b in zip(start[~inner].tolist(), end[~inner].tolist(), strict=True)])
        count = np.concatenate([count, np.array([len(r) for r in rest], np.int64)]).astype(np.int64)
        at = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, ids, *rest])
        merged = np.concatenate([self.hashes, hashes[order]])
        place = np.argsort(merged)
        self.hashes = merged[place]
        self.at = np.concatenate([self.at, at])[place]
        self.count = np.concatenate([self.count, count])[place]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, and where each text's begin (one more entry ends them)."""
        # Cut after every word and at the end of every text.
        space = SPACE[block.data]
        last = np.append(space[1:], True)[:len(space)] & ~space
        last[block.offsets[block.offsets > 0] - 1] = True
        cuts = np.flatnonzero(last) + 1
        start = np.concatenate([[0], cuts[:-1]]).astype(np.int64)[:len(cuts)]
        hashes = hash_spans(block.data, start, cuts - start)
        order = np.argsort(hashes)
        ranked = hashes[order]
        new = np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)]
        distinct, first = ranked[new], order[new]
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        if len(self.hashes) > self.KEPT:
            self.forget()
        at = np.searchsorted(self.hashes, distinct)
        new = np.append(self.hashes, np.uint64(0))[at] != distinct
        new |= at == len(self.hashes)
        if new.any():
            self.learn(block.data, start[first[new]], cuts[first[new]], distinct[new])
        known = np.searchsorted(self.hashes, distinct)
        count, at = self.count[known][which], self.at[known][which]
        ends = np.cumsum(count)
        ids = self.ids[np.repeat(at - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.concatenate([[0], ends])[np.searchsorted(cuts, block.offsets, side="right")]


def token_ids(tokenizer: ByteTokenizer, column: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each text of a column; NULL has none."""
    column = column.cast(pa.large_string()).fill_null("")
    odd = pc.match_substring_regex(column, tokenizer.OTHER_SPACE).to_numpy(zero_copy_only=False)
    for block in blocks(column):
        ids, ofs = tokenizer.encode(block)
        for i in range(block.rows):
            if odd[block.first + i]:
                yield tokenizer.whole([block.data[block.offsets[i]:block.offsets[i + 1]].tobytes()])[0]
            else:
                yield ids[ofs[i]:ofs[i + 1]]


_TOKENIZERS: dict[str, ByteTokenizer] = {}

PIECES = ("doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str, limits: Limits = Limits()) -> DataFrame:
    """Tokenise documents (doc_id, text), end each with id 0, and pack them into rows.

    Returns one row per piece: where it lies in its document (`start`, `length` of
    `doc_tokens`) and in its sequence (`offset`), and the checksum of its ids. Every id
    lies in one piece. A document longer than a row fills whole rows first, and what
    is left is packed with others, cut where a row has room left. All ids bear loss.

    Each task packs the documents it reads, so nothing is shuffled, and at most its
    last row of each pool stays part empty. A NULL or empty text is its end id alone.
    Repeated rows are packed each. Other columns are left out.
    """
    longest = min(limits.tokens, limits.loss_tokens)

    def sequences(pool: list[tuple], first: int) -> tuple[pd.DataFrame, int]:
        needs = np.array([(len(p[2]), 1, len(p[2])) for p in pool], np.int64)
        out = []
        for row in pack(needs, limits, splittable=True):
            offset = 0
            for which, start, length in row:
                doc_id, at, ids, total = pool[which]
                part = ids[start:start + length]
                out.append((doc_id, at + start, length, zlib.crc32(part.astype("<u4").tobytes()),
                            total, first, offset))
                offset += length
            first += 1
        return pd.DataFrame(out, columns=[f.split()[0] for f in PIECES.split(", ")]), first

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _TOKENIZERS:
            _TOKENIZERS[tokenizer] = ByteTokenizer(tokenizer)
        # Sequence numbers of different tasks lie apart.
        number, pool = TaskContext.get().partitionId() << 40, []
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(),
                                   token_ids(_TOKENIZERS[tokenizer], batch.column(1)), strict=True):
                ids = np.append(ids, np.uint32(0))
                pool += [(doc_id, at, ids[at:at + longest], len(ids)) for at in range(0, len(ids), longest)]
                if len(pool) >= POOL:
                    out, number = sequences(pool, number)
                    pool = []
                    yield pa.RecordBatch.from_pandas(out, schema, preserve_index=False)
        if pool:
            yield pa.RecordBatch.from_pandas(sequences(pool, number)[0], schema, preserve_index=False)

    result = PIECES.format(kind=docs.schema["doc_id"].dataType.simpleString())
    schema = to_arrow_schema(StructType.fromDDL(result))
    return docs.select("doc_id", "text").mapInArrow(tasks, result)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in training rows of 1024 tokens.

    `tokenizer` is a tokenizer file that every executor can open; by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    return pack_documents(spark.read.parquet(table_path(folder, "documents")),
                          tokenizer or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
