"""The index in which equal passages of different texts meet, for words and for bytes.

:mod:`auditkit.llm.regions` cuts texts into blocks of consecutive windows.  A
block that occurs once in the corpus has no window in common with any other
text; only blocks with a repeated key are kept and compared.

Text that goes on repeating itself gives equal blocks, one behind the other.
Such a run is one row, however long it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.llm.regions import BYTE_VALUES, Regions, find_regions, sequence_hashes
from auditkit.llm.storage import stored
from auditkit.llm.words import find_words, text_bytes, text_slices

#: From a column of texts the value of each token, and where each text's tokens begin and end.
Tokens = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def word_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(texts)
    return words.values(), words.bounds


def byte_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw, bounds = text_bytes(texts)
    return BYTE_VALUES[raw], bounds


def _runs(blocks: Regions) -> tuple[np.ndarray, np.ndarray]:
    """The first block of each run of equal adjacent blocks, and how many the run has."""
    new = np.ones(len(blocks.start), bool)
    new[1:] = blocks.start[1:] != blocks.start[:-1] + blocks.windows[:-1]
    for kind in (blocks.document, blocks.windows, blocks.key, blocks.content):
        new[1:] |= kind[1:] != kind[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(new)))


def _blocks(tokens: Tokens, width: int, gram: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                values, bounds = tokens(texts)
                found = find_regions(values, bounds, width, gram)
                run, times = _runs(found)
                document = found.document[run]
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(document + first)),
                    "start": pa.array(found.start[run] - bounds[document], pa.int32()),
                    "windows": pa.array(found.windows[run], pa.int32()), "times": pa.array(times, pa.int32()),
                    "key": pa.array(found.key[run]), "content": pa.array(found.content[run])})
    return index


def _windows(tokens: Tokens, width: int):
    """Hashes of the windows that ``asked`` names: (first window, number of windows) pairs of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch.column("text")):
                values, bounds = tokens(texts)
                hashes = sequence_hashes(values, width).view(np.int64)
                asked = batch.column("asked").slice(first, len(texts))
                pairs = asked.flatten()
                text = np.repeat(np.arange(len(texts)), asked.value_lengths().to_numpy(zero_copy_only=False))
                count = pairs.field("windows").to_numpy(zero_copy_only=False).astype(np.int64)
                start = np.repeat(pairs.field("start").to_numpy(zero_copy_only=False), count)
                start = start + np.arange(len(start)) - np.repeat(np.cumsum(count) - count, count)
                text = np.repeat(text, count)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(text + first)),
                    "start": pa.array(start, pa.int32()),
                    "window": pa.array(hashes[bounds[text] + start])})
    return run


def repeated_blocks(texts: DataFrame, tokens: Tokens, width: int, gram: int) -> DataFrame:
    """Blocks of ``texts`` (doc_id, text) whose key occurs more than once.

    Returns doc_id, start, windows, times, key, content: ``times`` equal blocks
    of ``windows`` windows each, the first one at ``start``.
    """
    id_type = texts.schema["doc_id"].dataType.simpleString()
    index = texts.mapInArrow(_blocks(tokens, width, gram),
                             f"doc_id {id_type}, start int, windows int, times int, key long, content long")
    repeated = index.groupBy("key").agg(F.sum("times").alias("blocks")).where("blocks > 1").select("key")
    # Stored keys are shuffled anew for the join, whose large partitions Spark can then split.
    return stored(index.join(stored(repeated), "key", "left_semi"))


def block_windows(texts: DataFrame, blocks: DataFrame, tokens: Tokens, width: int) -> DataFrame:
    """The hash of each window of ``blocks`` (doc_id, start, windows): doc_id, start, window."""
    id_type = texts.schema["doc_id"].dataType.simpleString()
    asked = blocks.groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows")).alias("asked"))
    return texts.join(asked, "doc_id").mapInArrow(_windows(tokens, width), f"doc_id {id_type}, start int, window long")
