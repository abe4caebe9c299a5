"""Rank all documents for a set of queries by the terms that they share, with exact scores.

Rare terms weigh more, and a term counts less the longer its document is.  A
document is a vector with one coordinate for each term, its share of the score.

The search keeps a posting list for each term that a query asks for.  Lists are
cut into blocks of documents that point in much the same direction: documents
are arranged by their largest coordinates before the lists are built.  A block
stores the greatest value of each coordinate among its documents.  The score of
that summary is at least the score of every document in the block, so a block
is skipped when this bound stays below the results found so far, and only then.
A document has to be found in one list alone, that of its heaviest term among
those of the query, so a block's bound counts no terms heavier than its list's.

Documents are counted once, in tasks, and only terms of the queries leave them.
Each task returns at most ``k`` documents for a query; Spark picks the best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from auditkit.llm.storage import stored
from auditkit.operators.ranking import top_k

#: Documents of a posting list that share a summary.
BLOCK = 64
#: Numbers that a task holds in one table of vectors.
CELLS = 1 << 22
#: Documents that a task searches.
TASK = 10_000
#: Queries that are answered in one pass over the documents: so many bytes of text, and so many queries.
QUERY_BYTES, QUERY_COUNT = 1 << 17, 500
#: Bytes of a text that are split into terms at a time.
PART = 1 << 20

#: Letters, digits and all characters beyond ASCII belong to terms; A-Z count as a-z, all else separates.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in parts of bounded size."""
    text, first = text.translate(_TERM_BYTES), 0
    while first < len(text):
        last = first + PART
        if last < len(text):
            last = text.find(b" ", last)
        yield text[first : last if last >= 0 else len(text)].split()
        first = last if last >= 0 else len(text)


@dataclass(frozen=True)
class QueryBlock:
    """Queries that are answered together."""

    ids: pa.Array
    counts: list[Counter]

    @classmethod
    def of(cls, rows: list[Row], id_type: pa.DataType) -> QueryBlock:
        counts = [sum((Counter(part) for part in _terms((row.text or "").encode())), Counter()) for row in rows]
        return cls(pa.array([row.id for row in rows], id_type), counts)

    @cached_property
    def vocabulary(self) -> dict[bytes, int]:
        return {term: i for i, term in enumerate(sorted(set().union(*self.counts)))}

    @cached_property
    def coordinates(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The terms of each query, and how often it names them."""
        return [(np.array([self.vocabulary[t] for t in c], np.int64), np.array(list(c.values()), np.int64)) for c in self.counts]


def _counted(vocabulary: dict[bytes, int]):
    """The number of terms of each document, and how often those of the vocabulary occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, times = [], [0], [], []
            for text in batch.column("text"):
                size, found = 0, Counter()
                for part in _terms(text.as_py() or b""):
                    size += len(part)
                    found.update(filter(vocabulary.__contains__, part))
                terms.extend(map(vocabulary.get, found))
                times.extend(found.values())
                sizes.append(size)
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "size": pa.array(sizes, pa.int64()),
                "terms": pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                "times": pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))})
    return run


def term_weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` have, in thousandths."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _vectors(weights: np.ndarray, documents: int, length: int):
    """Each document's share of the score for each term, and its two largest ones, by which documents are arranged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("terms")
            terms, times = lists.flatten().to_numpy().astype(np.int64), batch.column("times").flatten().to_numpy()
            bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
            row = np.repeat(np.arange(len(lists)), np.diff(bounds))
            # Documents of average length have the norm 100; a quarter of it follows the length.
            norms = np.array([75 + 25 * size * documents // length for size in batch.column("size").to_pylist()], np.int64)
            values = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * norms[row]))
            order = np.lexsort((terms, -values, row))
            largest = terms[order]
            second = np.where(np.diff(bounds) > 1, largest[np.minimum(bounds[:-1] + 1, len(largest) - 1)], -1)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "first": largest[bounds[:-1]].astype(np.int32), "second": second.astype(np.int32),
                "terms": lists, "values": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))})
    return run


class _Postings:
    """Posting lists of some documents in blocks.  The vector of document i has the coordinates bounds[i] to bounds[i + 1]."""

    def __init__(self, bounds: np.ndarray, terms: np.ndarray, values: np.ndarray, block: int):
        self.bounds, self.terms, self.values = bounds, terms, values
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        order = np.argsort(terms, kind="stable")
        self.row, term = row[order], terms[order]
        new = np.append(True, term[1:] != term[:-1])
        place = np.arange(len(term))
        place -= np.maximum.accumulate(np.where(new, place, 0))
        self.start = np.flatnonzero(place % block == 0)
        self.end = np.append(self.start[1:], len(term))
        self.term = term[self.start]

    def summary_scores(self, asked: np.ndarray, queries: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """For each query the score of each block's summary in the terms up to that of its list; zero in lists of other terms.

        The terms of a query come with the lightest one first.
        """
        size, out, first = asked.shape[1], np.zeros((len(queries), len(self.start)), self.values.dtype), 0
        length = np.diff(self.bounds)[self.row]
        until = np.cumsum(length)[self.end - 1]
        while first < len(self.start):
            last = int(np.searchsorted(until, (until[first - 1] if first else 0) + CELLS, "right"))
            last = max(first + 1, min(last, first + CELLS // size))
            members, count = self.row[self.start[first] : self.end[last - 1]], length[self.start[first] : self.end[last - 1]]
            place = np.repeat(self.bounds[members] - np.cumsum(count) + count, count) + np.arange(count.sum())
            block = np.repeat(np.repeat(np.arange(last - first), (self.end - self.start)[first:last]), count)
            summaries = np.zeros((last - first) * size, self.values.dtype)
            np.maximum.at(summaries, block * size + self.terms[place], self.values[place])
            summaries = summaries.reshape(-1, size)
            for q, (own, times) in enumerate(queries):
                place = asked[q, self.term[first:last]]
                blocks = np.flatnonzero(place)
                scores = np.cumsum(summaries[np.ix_(blocks, own)] * times, axis=1)
                out[q, first + blocks] = scores[np.arange(len(blocks)), place[blocks] - 1]
            first = last
        return out

    def members(self, blocks: np.ndarray) -> np.ndarray:
        return np.unique(np.concatenate([self.row[self.start[b] : self.end[b]] for b in blocks]))


def _best(queries: QueryBlock, weights: np.ndarray, k: int, block: int):
    """The ``k`` best documents of a task for each query; equal scores go by id, missing ids last."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(queries.vocabulary)
        # Whole numbers up to 2 ** 53 are exact as floating-point numbers, which multiply faster.
        longest = max(int(times.sum()) for _, times in queries.coordinates)
        kind = np.float64 if longest * 5e10 < 2**53 else np.int64
        coordinates, asked = [], np.zeros((len(queries.ids), size), np.int32)
        for q, (own, times) in enumerate(queries.coordinates):
            order = np.argsort(weights[own], kind="stable")
            coordinates.append((own[order], times[order].astype(kind)))
            asked[q, own[order]] = np.arange(1, len(own) + 1)
        best: list[pa.Table | None] = [None] * len(coordinates)
        for batch in batches:
            step = max(16, CELLS // size)
            for first in range(0, len(batch), step):
                part = batch.slice(first, step)
                lists = part.column("terms")
                ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
                terms, values = lists.flatten().to_numpy().astype(np.int64), part.column("values").flatten().to_numpy().astype(kind)
                postings = _Postings(ends, terms, values, block)
                vectors = np.zeros((len(part), size), kind)
                vectors[np.repeat(np.arange(len(part)), np.diff(ends)), terms] = values
                bounds = postings.summary_scores(asked, coordinates)
                for q, (own, times) in enumerate(coordinates):
                    blocks = np.flatnonzero(bounds[q])
                    blocks = blocks[np.argsort(-bounds[q, blocks], kind="stable")]
                    best[q] = _searched(postings, vectors, blocks, bounds[q], own, times, part.column("doc_id"), best[q], k)
        for q, found in enumerate(best):
            if found is not None:
                yield from found.append_column("query", pa.array(np.full(len(found), q, np.int32))).append_column(
                    "item_id", pa.array([queries.ids[q].as_py()] * len(found), queries.ids.type)).combine_chunks().to_batches()
    return run


def _searched(postings: _Postings, vectors: np.ndarray, blocks: np.ndarray, bounds: np.ndarray, own: np.ndarray, times: np.ndarray,
              ids: pa.Array, best: pa.Table | None, k: int) -> pa.Table | None:
    """``best`` with the documents of these blocks, the highest bound first, that belong to it."""
    seen, first, step = np.zeros(len(ids), bool), 0, 4
    while first < len(blocks):
        least = best["score"][k - 1].as_py() if best is not None and len(best) == k else 1
        near = blocks[first : first + step]
        near = near[bounds[near] >= least]
        if not len(near):
            break
        rows = postings.members(near)
        rows = rows[~seen[rows]]
        seen[rows] = True
        scores = vectors[np.ix_(rows, own)] @ times
        rows, scores = rows[scores >= least], scores[scores >= least].astype(np.int64)
        if len(rows):
            found = pa.table({"doc_id": ids.take(pa.array(rows)), "score": scores})
            found = found if best is None else pa.concat_tables([best, found])
            best = found.sort_by([("score", "descending"), ("doc_id", "ascending")]).slice(0, k)
        first, step = first + step, step * 2
    return best


def search(documents: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """The ``k`` best documents for each query: item_id, rank (from 1), doc_id, score.

    Only documents that share a term with the query are ranked; equal scores
    go by ascending id, rows without an id come last among them.  Null and empty
    texts have no terms: such documents are never found and don't count, such
    queries find nothing.  Repeated documents are ranked each.  A repeated query
    is answered once, one of several texts under one id on its own.

    Queries are answered in blocks of bounded size, each with one pass over the
    documents.
    """
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text")).distinct()
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    total = asked.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("queries")).first()
    blocks = max(1, math.ceil((total.bytes or 0) / QUERY_BYTES), math.ceil(total.queries / QUERY_COUNT))
    of_block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionAll, (_answered(texts, asked.where(of_block == b), k, block) for b in range(blocks)))


def _answered(texts: DataFrame, asked: DataFrame, k: int, block: int) -> DataFrame:
    kinds = {"doc_id": texts.schema["doc_id"].dataType.simpleString(), "item_id": asked.schema["id"].dataType.simpleString()}
    rows = asked.toArrow()
    queries = QueryBlock.of([Row(id=i, text=t) for i, t in zip(rows["id"].to_pylist(), rows["text"].to_pylist())], rows.schema.field("id").type)
    if not queries.vocabulary:
        return texts.sparkSession.createDataFrame([], f"item_id {kinds['item_id']}, rank int, doc_id {kinds['doc_id']}, score long")
    counted = stored(texts.mapInArrow(_counted(queries.vocabulary), f"doc_id {kinds['doc_id']}, size long, terms array<int>, times array<long>"))
    total = counted.where("size > 0").agg(F.count("*").alias("documents"), F.sum("size").alias("length")).first()
    weights = np.zeros(len(queries.vocabulary), np.int64)
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = term_weight(total.documents, holding)
    vectors = counted.where(F.size("terms") > 0).mapInArrow(
        _vectors(weights, total.documents, total.length or 1),
        f"doc_id {kinds['doc_id']}, first int, second int, terms array<int>, values array<long>")
    tasks = math.ceil(total.documents / TASK)
    arranged = vectors.repartitionByRange(max(1, tasks), "first", "second", "doc_id").sortWithinPartitions("first", "second")
    found = arranged.mapInArrow(_best(queries, weights, k, block), f"doc_id {kinds['doc_id']}, score long, query int, item_id {kinds['item_id']}")
    ranked = top_k(found, ["query"], [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], k, sequence_name="rank")
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
