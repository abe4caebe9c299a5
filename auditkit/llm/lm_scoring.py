"""Score documents by how much better a model of wanted texts predicts them than one of the whole corpus.

Both are models of word pairs smoothed alike, with one vocabulary: the
most frequent words of the wanted texts.  All others are known by their last two
bytes alone, so neither model gains from words that only its own
texts have.
The target model learns from the wanted documents, the background model from
all.  A document's score is the mean, over its words, of the target model's loss
less the background model's: the lower, the more it resembles the wanted texts.

No document is scored by a model that has seen it, since its own word pairs
would favour the background model.  Texts fall into two halves by a hash of
their content, copies into the same one, and each half is scored by the models
that learned from the other.

The vocabulary has a fixed greatest size, so every task can hold it; the pairs,
which grow with the corpus, stay in Spark.  Texts of the same half, wanted or not,
are put together in slices.  A slice sends each of its different pairs once to
the bucket that counts the pair, and gets back how often the other half has it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from auditkit.llm.storage import stored
from auditkit.llm.words import Words, find_words, text_slices

#: Greatest number of words in the vocabulary, and their fewest occurrences in wanted texts.
VOCABULARY, KNOWN = 1 << 17, 2
#: What stands before a text's first word.  Numbers from 1 are endings of words outside the vocabulary, those from WORDS its words.
START, WORDS = 0, (1 << 16) + 1
#: Bytes of text in a slice, and for each bucket of pairs; both bound a task's memory.
SLICE, BUCKET = 1 << 23, 1 << 24
#: Tokens whose sums are added up together.
PART = 1 << 14

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _lower_words(texts: pa.Array) -> Words:
    words = find_words(texts)
    return replace(words, raw=_LOWER[words.raw])


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, most of them small, in few bytes: all first bytes, all second bytes and so on, compressed."""
    return zstandard.ZstdCompressor(1).compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of the same ``kind`` put together, as compressed Arrow tables."""
    for batch in batches:
        for kind in range(4):
            same = batch.filter(pc.equal(batch.column("kind"), kind)).select(["doc_id", "text"])
            for at, texts in text_slices(same.column("text"), SLICE):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, same.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(same.slice(at, len(texts)))
                size = pc.sum(pc.binary_length(texts)).as_py() or 0
                yield pa.record_batch({"kind": pa.array([kind], pa.int32()), "size": [size], "documents": [sink.getvalue().to_pybytes()]})


def _documents(packed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed).read_next_batch()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed in batch.column("documents"):
            word, times = np.unique(_lower_words(_documents(packed.as_py()).column("text")).values(), return_counts=True)
            yield pa.record_batch({"word": word.view(np.int64), "times": times})


def _vocabulary(wanted: DataFrame, size: int, known: int) -> np.ndarray:
    """The values of the most frequent words, in order; of equally frequent ones those with the smallest values.

    Numbers of words by frequency tell where to cut, then by the first bits of
    their values, so hardly more than the chosen words leave the executors.
    """
    counts = wanted.select("documents").mapInArrow(_counted, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    counts = stored(counts.where(F.col("times") >= known))
    fewest = _cut(counts, -F.col("times"), size)
    if fewest is None:
        chosen = counts
    else:
        more, tied = counts.where(F.col("times") > -fewest), counts.where(F.col("times") == -fewest)
        last = _cut(tied, F.shiftright("word", 48), size - more.count())
        chosen = more.union(tied if last is None else tied.where(F.shiftright("word", 48) <= last))
    found = chosen.toPandas().sort_values(["times", "word"], ascending=[False, True])[:size]
    return np.sort(found["word"].to_numpy(np.int64).view(np.uint64))


def _cut(rows: DataFrame, rank: Column, size: int) -> int | None:
    """The first ``rank`` up to which there are more than ``size`` rows; None if there are no more in all."""
    total = 0
    for value, n in sorted(map(tuple, rows.groupBy(rank.alias("rank")).count().collect())):
        total += n
        if total > size:
            return value
    return None


def _tokens(words: Words, vocabulary: np.ndarray) -> np.ndarray:
    before_last = np.where(words.end - words.first > 1, words.raw[words.end - 2], 0).astype(np.int64)
    ending = words.raw[words.end - 1] + 256 * before_last + 1
    if not len(vocabulary):
        return ending
    values = words.values()
    place = np.minimum(np.searchsorted(vocabulary, values), len(vocabulary) - 1)
    return np.where(vocabulary[place] == values, place + WORDS, ending)


@dataclass(frozen=True)
class _Pairs:
    """Pairs (context, token) as numbers that sort by bucket; ``tokens`` is how many different tokens there can be."""

    tokens: int
    buckets: int

    @property
    def width(self) -> int:
        return self.tokens**2 // self.buckets + 1

    def keys(self, context: np.ndarray, token: np.ndarray) -> np.ndarray:
        rest, bucket = np.divmod(context * self.tokens + token, self.buckets)
        return bucket * self.width + rest

    def parts(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The contexts and tokens of ``keys``."""
        bucket, rest = np.divmod(keys, self.width)
        return np.divmod(rest * self.buckets + bucket, self.tokens)

    def of(self, texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The key of each word with the one before it, and how many words each text has."""
        words = _lower_words(texts)
        token, count = _tokens(words, vocabulary), np.diff(words.bounds)
        context = np.roll(token, 1)
        context[words.bounds[:-1][count > 0]] = START
        return self.keys(context, token), count


def _sent(pairs: _Pairs, vocabulary) -> Callable:
    """For each slice and bucket the different pairs in order, as steps from one to the next, and how often each occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_, kind, packed in zip(*(batch.column(c) for c in ("slice", "kind", "documents"))):
                keys, times = np.unique(pairs.of(_documents(packed.as_py()).column("text"), vocabulary.value)[0], return_counts=True)
                bounds = np.searchsorted(keys, np.arange(pairs.buckets + 1) * pairs.width)
                used = np.flatnonzero(np.diff(bounds))
                spans = [slice(bounds[b], bounds[b + 1]) for b in used]
                yield pa.record_batch({
                    "bucket": pa.array(used, pa.int32()), "slice": pa.array([slice_.as_py()] * len(used), pa.int64()),
                    "kind": pa.array([kind.as_py()] * len(used), pa.int32()),
                    "steps": pa.array([_packed(np.diff(keys[s], prepend=0)) for s in spans], pa.binary()),
                    "times": pa.array([_packed(times[s]) for s in spans], pa.binary())})
    return run


_ANSWER = pa.schema({"slice": pa.int64(), "bucket": pa.int32(), "target": pa.binary(), "background": pa.binary(), "part": pa.int32(), "sums": pa.binary()})


def _answered(pairs: _Pairs) -> Callable:
    """Counts the pairs of a bucket.

    Each slice gets the counts of its pairs in the other half.  Rows with a
    ``part`` hold sums for that part of the tokens: of each half's target and
    background model the pairs after a token, the different ones among them, and
    the token's own occurrences.
    """
    def run(sent: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(steps.as_py())) for steps in sent["steps"]]
        ends = np.cumsum([len(k) for k in keys])
        kind = np.repeat(sent["kind"].to_numpy(), [len(k) for k in keys])
        times = np.concatenate([_unpacked(t.as_py()) for t in sent["times"]])
        different, place = np.unique(np.concatenate(keys), return_inverse=True)
        count = [np.bincount(place[kind == k], times[kind == k], len(different)).astype(np.int64) for k in range(4)]
        models = [(count[2 + half], count[half] + count[2 + half]) for half in (0, 1)]
        rows = []
        for slice_, k, first, end in zip(sent["slice"].to_pylist(), sent["kind"].to_pylist(), [0, *ends[:-1]], ends):
            target, background = (_packed(model[place[first:end]]) for model in models[1 - k % 2])
            rows.append({"slice": slice_, "bucket": sent["bucket"][0].as_py(), "target": target, "background": background})
        context, token = pairs.parts(different)
        sums = np.array([np.bincount(of, weights, pairs.tokens) for half in models for model in half
                         for of, weights in ((context, model), (context, model > 0), (token, model))]).astype(np.int64)
        rows += [{"part": i, "sums": _packed(sums[:, i * PART : (i + 1) * PART].ravel())} for i in range(-(-pairs.tokens // PART))]
        return pa.Table.from_pylist(rows, _ANSWER)
    return run


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, packed in zip(batch.column("part").to_pylist(), batch.column("sums")):
            sums[part] = sums.get(part, 0) + _unpacked(packed.as_py())
    yield pa.record_batch({"part": pa.array(sums, pa.int32()), "sums": pa.array(map(_packed, sums.values()), pa.binary())})


def _token_sums(answers: DataFrame) -> np.ndarray:
    """By half, model (target, background), kind of sum and token; there are at most as many tokens as the vocabulary allows."""
    schema = "part int, sums binary"
    parts = answers.where("part is not null").select("part", "sums").mapInArrow(_added, schema).repartition("part").mapInArrow(_added, schema).collect()
    return np.concatenate([_unpacked(r.sums).reshape(2, 2, 3, -1) for r in sorted(parts, key=lambda r: r.part)] or [np.zeros((2, 2, 3, 0), np.int64)], axis=3)


def _scored(pairs: _Pairs, vocabulary, sums) -> Callable:
    """The mean losses, in nats, of each text of a slice.

    The more different tokens follow a context, the more the token's own
    frequency weighs against the counts of the pair (Witten-Bell smoothing).
    """
    def run(slices: pa.Table, answers: pa.Table) -> pa.Table:
        documents = _documents(slices["documents"][0].as_py())
        keys, n_tokens = pairs.of(documents.column("text"), vocabulary.value)
        different, place = np.unique(keys, return_inverse=True)
        context, token = pairs.parts(different)
        text = np.repeat(np.arange(len(n_tokens)), n_tokens)
        answers, models = answers.sort_by("bucket"), sums.value[1 - slices["kind"][0].as_py() % 2]
        found = {"doc_id": documents.column("doc_id"), "n_tokens": pa.array(n_tokens, pa.int64())}
        n_different = np.count_nonzero(sums.value[:, 1, 2].sum(axis=0))
        for name, (after, kinds, alone) in zip(("target", "background"), models):
            count = np.concatenate([np.zeros(0, np.int64), *(_unpacked(c.as_py()) for c in answers[name])])
            weight = np.maximum(kinds, 1)[context]
            loss = -np.log((count + weight * ((alone[token] + 1) / (alone.sum() + n_different))) / (after[context] + weight))
            total = np.bincount(text, loss[place], len(n_tokens))
            found[f"{name}_loss"] = pa.array(total / np.maximum(n_tokens, 1), mask=n_tokens == 0)
        return pa.table(found)
    return run


def cross_entropy_difference(documents: DataFrame, wanted: str | Column, id_col: str = "doc_id", text_col: str = "text",
                             vocabulary: int = VOCABULARY, known: int = KNOWN) -> DataFrame:
    """One row for each of ``documents``: doc_id, n_tokens, target_loss, background_loss, score.

    ``wanted`` is true for documents that the target model learns from; null is
    false.  A-Z count as a-z.  The means are null for a text without words.
    Ids may be null or repeated: every row has its own score.
    """
    wanted = F.coalesce(wanted, F.lit(False)) if isinstance(wanted, Column) else F.coalesce(F.col(wanted), F.lit(False))
    kind = 2 * wanted.cast("int") + F.pmod(F.xxhash64(text_col), F.lit(2)).cast("int")
    chosen = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), kind.alias("kind"))
    slices = stored(chosen.mapInArrow(_sliced, "kind int, size long, documents binary").withColumn("slice", F.monotonically_increasing_id()))
    words = _vocabulary(slices.where("kind >= 2"), vocabulary, known)
    pairs = _Pairs(WORDS + len(words), (slices.agg(F.sum("size")).first()[0] or 0) // BUCKET | 1)
    share = documents.sparkSession.sparkContext.broadcast
    shared = share(words)
    sent = slices.mapInArrow(_sent(pairs, shared), "bucket int, slice long, kind int, steps binary, times binary")
    answers = stored(sent.groupBy("bucket").applyInArrow(
        _answered(pairs), "slice long, bucket int, target binary, background binary, part int, sums binary"))
    to_slices = answers.where("part is null").select("slice", "bucket", "target", "background")
    schema = StructType([StructField("doc_id", chosen.schema["doc_id"].dataType), StructField("n_tokens", LongType()),
                         StructField("target_loss", DoubleType()), StructField("background_loss", DoubleType())])
    out = slices.select("slice", "kind", "documents").groupBy("slice").cogroup(to_slices.groupBy("slice")).applyInArrow(
        _scored(pairs, shared, share(_token_sums(answers))), schema)
    return out.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def with_label(documents: DataFrame, labels: DataFrame, condition: str, name: str, id_col: str = "doc_id") -> DataFrame:
    """``documents`` with a column ``name``: true where a label of the document meets ``condition``, else null.

    Labels grow with the corpus, so both sides are always shuffled; the hint
    spares sorting the texts.
    """
    chosen = labels.where(condition).select(id_col).distinct().withColumn(name, F.lit(True))
    return documents.join(chosen.hint("shuffle_hash"), id_col, "left")
