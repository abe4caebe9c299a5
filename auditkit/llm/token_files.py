"""Token ids in compressed files that give access to single documents.

A folder holds, for each run of documents in ascending id order,

* ``part-N.ids``: one zstandard frame per document, of its ids as little-endian
  numbers (16 bits if the vocabulary allows it, else 32), the end id included;
* ``part-N.parquet``: the index, with doc_id, position and size of the frame,
  and n_tokens;

and ``dictionary``, which all frames share, so that short documents compress
well alone, and ``manifest.json``: the dictionary's SHA-256, the width of an id,
and for each part its documents, tokens and greatest id.

Files are written under another name and renamed when complete: a task that
runs twice leaves one result.  Paths are read and written by pyarrow, which
knows local or mounted folders, HDFS, S3 and GCS.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditkit.llm.storage import materialized
from auditkit.llm.tokens import SLICE, default_tokenizer, encoder
from auditkit.llm.words import text_slices

END_ID = 0
#: The dictionary learns from so many documents at most, and from so many characters in a row of each, anywhere in its text.
SAMPLE, SAMPLE_CHARACTERS = 2000, 20_000
DICTIONARY_BYTES = 1 << 16


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if ":" in folder.split("/")[0] else f"file://{folder}")


def _put(folder: str, name: str, write) -> None:
    system, path = _open(folder)
    partial = f"{path}/_{name}-{uuid.uuid4()}"
    with system.open_output_stream(partial) as out:
        write(out)
    system.move(partial, f"{path}/{name}")


def _get(folder: str, name: str) -> bytes:
    system, path = _open(folder)
    with system.open_input_stream(f"{path}/{name}") as source:
        return source.read()


def _serialized(texts: pa.Array, tokenizer: str, width: int, end_id: int) -> Iterator[bytes]:
    ids, bounds = encoder(tokenizer).encode(texts)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield np.append(ids[a:b], end_id).astype(f"<u{width}").tobytes()


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary for such samples; of few samples, these themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size].ljust(8, b"\0")


def _writer(folder: str, tokenizer: str | None, width: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(_get(folder, "dictionary")))
        part, index = TaskContext.get().partitionId(), []

        def write(out) -> None:
            position = 0
            for batch in batches:
                for first, texts in text_slices(batch.column("text"), SLICE):
                    rows = list(_serialized(texts, tokenizer or default_tokenizer(), width, end_id))
                    frames = [coder.compress(r) for r in rows]
                    sizes = np.array([len(f) for f in frames])
                    out.write(b"".join(frames))
                    index.append(pa.table({"doc_id": batch.column("doc_id").slice(first, len(texts)),
                                           "position": position + np.cumsum(sizes) - sizes, "size": sizes,
                                           "n_tokens": np.array([len(r) // width for r in rows])}))
                    position += int(sizes.sum())

        name = f"part-{part:06d}"
        _put(folder, f"{name}.ids", write)
        if index:
            table = pa.concat_tables(index)
            _put(folder, f"{name}.parquet", lambda out: pq.write_table(table, out))
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "documents": [len(table)],
                                   "tokens": [int(table["n_tokens"].to_numpy().sum())], "last_id": table["doc_id"].combine_chunks()[-1:]})
    return run


def _passage(text: str, seed: str, characters: int = SAMPLE_CHARACTERS) -> Column:
    """So many characters of a text in a row, from a place that follows from the column ``seed``; a shorter text is whole."""
    places = F.greatest(F.length(text) - characters, F.lit(0)) + 1
    return F.substring(text, F.pmod(F.xxhash64(F.lit("place"), seed), places).cast("int") + 1, F.lit(characters))


def write_token_files(documents: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Write the ids of all texts to a new or empty ``folder``; a null text is empty, rows without an id come first."""
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    chosen = texts.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    sample = texts.join(F.broadcast(chosen), "doc_id", "left_semi").select(_passage("text", "doc_id")).limit(SAMPLE)
    path = tokenizer or default_tokenizer()
    width = 2 if encoder(path).tokenizer.get_vocab_size() <= 1 << 16 else 4
    samples = list(_serialized(pa.array([r[0] for r in sample.collect()], pa.string()), path, width, end_id))
    dictionary = train_dictionary(samples)
    system, at = _open(folder)
    system.create_dir(at)
    _put(folder, "dictionary", lambda out: out.write(dictionary))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    parts = materialized(ordered.mapInArrow(_writer(folder, tokenizer, width, end_id), f"part int, documents long, tokens long, last_id {id_type}"))
    manifest = {"dictionary": hashlib.sha256(dictionary).hexdigest(), "width": width,
                "parts": [r.asDict() for r in parts.orderBy("part").collect()]}
    _put(folder, "manifest.json", lambda out: out.write(json.dumps(manifest, default=str).encode()))


def _manifest(folder: str) -> tuple[dict, zstandard.ZstdDecompressor]:
    manifest, dictionary = json.loads(_get(folder, "manifest.json")), _get(folder, "dictionary")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary"]:
        raise ValueError(f"{folder}: the dictionary is not the one that the files were written with")
    return manifest, zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))


def _reader(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        manifest, coder = _manifest(folder)
        system, path = _open(folder)
        for batch in batches:
            for part in batch.to_pylist():
                with system.open_input_file(f"{path}/part-{part['part']:06d}.parquet") as source:
                    index = pq.read_table(source)
                start = part["start"]
                with system.open_input_stream(f"{path}/part-{part['part']:06d}.ids") as frames:
                    for rows in index.to_batches(2000):
                        ids = [np.frombuffer(coder.decompress(frames.read(n)), f"<u{manifest['width']}").astype("<u4").tobytes()
                               for n in rows.column("size").to_pylist()]
                        count = rows.column("n_tokens").to_numpy()
                        yield pa.record_batch({"doc_id": rows.column("doc_id"), "start": start + np.cumsum(count) - count,
                                               "n_tokens": count, "ids": pa.array(ids, pa.binary())})
                        start += int(count.sum())
    return run


def read_token_files(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """All documents of a folder: doc_id, start (ids of the documents before), n_tokens, ids (32 bits each, little-endian)."""
    parts, start = [], 0
    for part in _manifest(folder)[0]["parts"]:
        parts.append((part["part"], start))
        start += part["tokens"]
    listed = spark.createDataFrame(parts, "part int, start long").repartition(max(1, len(parts)), "part")
    return listed.mapInArrow(_reader(folder), f"doc_id {id_type}, start long, n_tokens long, ids binary")


def ids_of(folder: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, of which only the index and its own bytes are read; None if there is no such document."""
    manifest, coder = _manifest(folder)
    system, path = _open(folder)
    for part in manifest["parts"]:
        if part["last_id"] is not None and doc_id <= part["last_id"]:
            name = f"{path}/part-{part['part']:06d}"
            found = pq.read_table(f"{name}.parquet", filesystem=system, filters=[("doc_id", "=", doc_id)]).to_pylist()
            if not found:
                return None
            with system.open_input_file(f"{name}.ids") as frames:
                return np.frombuffer(coder.decompress(frames.read_at(found[0]["size"], found[0]["position"])), f"<u{manifest['width']}")
    return None
