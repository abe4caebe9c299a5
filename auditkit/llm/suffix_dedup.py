"""Remove every byte of a repeated substring but its first occurrence, by suffix arrays over shards.

A substring counts when it has ``width`` bytes.  The first occurrence is the one
in the document with the smallest id, within a document the one that starts
first.

1. Texts are cut into blocks (:mod:`auditkit.llm.passages`).  Blocks that equal
   an earlier one as a whole go without being sorted.
2. The other blocks that may share a substring are dealt into shards by their
   key, so equal substrings meet in one shard.  Spark's sort, which spills to
   disk, brings each shard to its task piece by piece.
3. Each piece is sorted by induction (:mod:`auditkit.llm.suffix_array`).
   Suffixes that share their first ``width`` bytes are neighbours then, and all
   but the earliest mark a repeated substring.

A key with very many different blocks is not sorted in one task: its substrings
are compared by hash, in aggregations that begin before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from auditkit.llm.columns import free_name
from auditkit.llm.passages import block_windows, byte_tokens, repeated_blocks
from auditkit.llm.regions import BYTE_VALUES, sequence_hashes
from auditkit.llm.suffix_array import suffix_array
from auditkit.llm.words import text_bytes

WIDTH = 100
GRAM = 20
#: Different blocks of one key that are sorted together.
MOST_BLOCKS = 10_000
#: Bytes of blocks that are sorted at a time, or one key's blocks if these are more.
PIECE = 1 << 21


def _contents(width: int):
    """The bytes of the blocks that ``asked`` names for each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, bounds = text_bytes(batch.column("text"))
            data, asked = raw.tobytes(), batch.column("asked")
            blocks = asked.flatten()
            text = np.repeat(np.arange(len(asked)), asked.value_lengths().to_numpy(zero_copy_only=False))
            start = blocks.field("start").to_numpy(zero_copy_only=False) + bounds[text]
            end = start + blocks.field("windows").to_numpy(zero_copy_only=False) + width - 1
            yield pa.record_batch({"key": blocks.field("key"), "doc_id": batch.column("doc_id").take(pa.array(text)),
                                   "start": blocks.field("start"),
                                   "content": pa.array([data[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())})
    return run


def _repeats_in(piece: pa.Table, width: int) -> pa.RecordBatch:
    """Runs of ``width``-byte substrings in ``piece`` that also occur earlier in it: doc_id, start, end."""
    piece = piece.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
    once = np.ones(len(piece), bool)  # a repeated row brings the same blocks again
    once[1:] = pc.or_(*(pc.not_equal(piece[c][1:], piece[c][:-1]) for c in ("doc_id", "start"))).to_numpy()
    piece = piece.filter(pa.array(once)).combine_chunks()
    contents = piece["content"].to_pylist()
    raw = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8)
    length = np.fromiter(map(len, contents), np.int64, len(contents))
    end = np.cumsum(length + 1) - 1
    symbols = raw.astype(np.int64) + 2
    symbols[end] = 1
    symbols[-1] = 0
    block = np.repeat(np.arange(len(contents)), length + 1)
    whole = np.arange(len(raw)) + width <= end[block]
    hashes = sequence_hashes(BYTE_VALUES[raw], width)
    order = suffix_array(symbols)
    order = order[whole[order]]
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    groups = np.flatnonzero(new)
    earliest = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(order))))
    again = np.sort(order[order > earliest])
    first = np.ones(len(again), bool)
    first[1:] = (again[1:] != again[:-1] + 1) | (block[again[1:]] != block[again[:-1]])
    last = np.append(first[1:], True)[: len(again)]
    of = block[again[first]]
    shift = piece["start"].to_numpy()[of] - (end - length)[of]
    return pa.record_batch({"doc_id": piece["doc_id"].combine_chunks().take(pa.array(of)),
                            "start": pa.array(again[first] + shift, pa.int64()), "end": pa.array(again[last] + shift + width, pa.int64())})


def _sorted_pieces(width: int, most_bytes: int):
    """Sorts the blocks of a shard, which come ordered by key, in pieces that hold all blocks of their keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            if not len(batch):
                continue
            if size > most_bytes:
                last = waiting[-1]["key"][-1]
                rest = pc.index(pc.equal(batch["key"], last), False).as_py()
                waiting.append(batch.slice(0, len(batch) if rest < 0 else rest))
                batch = batch.slice(len(waiting[-1]))
                if len(batch):
                    yield _repeats_in(pa.Table.from_batches(waiting), width)
                    waiting, size = [], 0
            if len(batch):
                waiting.append(batch)
                size += batch["content"].nbytes
        if waiting:
            yield _repeats_in(pa.Table.from_batches(waiting), width)
    return run


def repeated_spans(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH,
                   gram: int = GRAM, most_blocks: int = MOST_BLOCKS, piece: int = PIECE) -> DataFrame:
    """Spans (doc_id, start, end), in bytes, that cover all substrings of ``width`` bytes which occur earlier.

    Spans of a document may overlap.  Rows without an id are left out.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    index = repeated_blocks(texts, byte_tokens, width, gram)
    own = F.struct("doc_id", "start")
    sources = index.groupBy("key", "content").agg(F.min(own).alias("source"))
    varied = sources.groupBy("key").agg(F.count("*").alias("blocks")).where("blocks > 1")
    parsed = index.join(sources.join(varied, "key", "left"), ["key", "content"])
    # Of a run of equal blocks, all but the first are copies in any case.
    new = F.when(own == F.col("source"), F.col("windows")).otherwise(0)
    copies = parsed.where((own > F.col("source")) | (F.col("times") > 1)).select(
        "doc_id", (F.col("start") + new).cast("long").alias("start"),
        (F.col("start") + F.col("windows") * F.col("times") + width - 1).cast("long").alias("end"))
    different = parsed.where((own == F.col("source")) & F.col("blocks").isNotNull())

    asked = different.where(F.col("blocks") <= most_blocks).groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "start", "windows")).alias("asked"))
    shards = texts.join(asked, "doc_id").mapInArrow(_contents(width), f"key long, doc_id {id_type}, start int, content binary")
    in_shards = shards.repartition("key").sortWithinPartitions("key").mapInArrow(
        _sorted_pieces(width, piece), f"doc_id {id_type}, start long, end long")

    windows = block_windows(texts, different.where(F.col("blocks") > most_blocks), byte_tokens, width)
    first = windows.groupBy("window").agg(F.min(own).alias("source"), F.count("*").alias("times")).where("times > 1")
    by_hash = windows.join(first, "window").where(own > F.col("source")).select(
        "doc_id", F.col("start").cast("long"), (F.col("start") + width).cast("long").alias("end"))
    return copies.union(in_shards).union(by_hash)


@F.pandas_udf(StructType([StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())]))
def _cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for text, first, last in zip(texts, starts, ends):
        data = (text or "").encode()
        kept, at, spans = [], 0, 0
        for a, b in sorted(zip(first, last)) if first is not None else ():
            if a > at or not spans:
                kept.append(data[at:a])
                spans += 1
            at = max(at, b)
        kept = b"".join([*kept, data[at:]])
        rows.append((kept, len(data) - len(kept), spans))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def without_repeats(documents: DataFrame, name: str = "left", id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH,
                    gram: int = GRAM, most_blocks: int = MOST_BLOCKS, piece: int = PIECE) -> DataFrame:
    """``documents`` with a struct ``name``: kept (the bytes that stay), n_removed (bytes), n_spans (removed runs).

    A cut may split a character, so what stays is binary.  A null text is
    empty.  Ids should be unique; rows without one lose nothing.
    """
    spans = repeated_spans(documents, id_col, text_col, width, gram, most_blocks, piece)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    key, starts, ends = (free_name(documents, c) for c in ("repeated_id", "repeated_starts", "repeated_ends"))
    spans = spans.select(F.col("doc_id").alias(key), F.col("spans.start").alias(starts), F.col("spans.end").alias(ends))
    # With the same filter as in the comparison, Spark can use one shuffle of the texts for both.
    joined = documents.where(F.col(id_col).isNotNull()).join(spans, F.col(id_col) == F.col(key), "left")
    nothing = F.lit(None).cast("array<long>")
    unnamed = documents.where(F.col(id_col).isNull()).select("*", F.lit(None).alias(key), nothing.alias(starts), nothing.alias(ends))
    return joined.union(unnamed).withColumn(name, _cut(text_col, starts, ends)).select(*documents.columns, name)
