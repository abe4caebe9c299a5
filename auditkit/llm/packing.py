"""Pack tokenized documents into as few training sequences as best-fit finds.

Texts become token ids with an end id.  Only a document longer than a sequence
is cut; its first piece takes what the full pieces leave over.

Best-fit runs in bulk.  A range sort orders all pieces by length, so pieces of
one length are a run of ranks, and sequences with one gap are a run of numbers.
Each sweep takes the longest pieces left and matches their ranks to the
smallest gap that holds them, as many at a time as that run of gaps has room
for; the gaps shrink, and the next sweep goes on.  A piece's place follows from
its rank, so no two pieces compete for one gap.  The sweeps only see how many
pieces each length has, which a sequence's length bounds; they end with a short
table of rank ranges, by which every task places its own pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.llm.storage import materialized
from auditkit.llm.tokens import SLICE, default_tokenizer, encoder
from auditkit.llm.words import text_slices

CAPACITY = 1024
END_ID = 2


def _pieces(tokenizer: str | None, capacity: int, end_id: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer or default_tokenizer())
        for batch in batches:
            for first, texts in text_slices(batch.column("text"), SLICE):
                ids, bounds = coder.encode(texts)
                document, piece, start, parts = [], [], [], []
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    own = np.append(ids[a:b], end_id).astype("<u4")
                    cuts = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    for k, (c, d) in enumerate(zip(cuts[:-1], cuts[1:])):
                        document.append(first + i)
                        piece.append(k)
                        start.append(c)
                        parts.append(own[c:d].tobytes())
                rows = {"doc_id": batch.column("doc_id").take(pa.array(document, pa.int64())), "piece": pa.array(piece, pa.int32()),
                        "start": pa.array(start, pa.int64()), "length": pa.array([len(p) // 4 for p in parts], pa.int64()),
                        "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64())}
                yield pa.record_batch(rows | ({"ids": pa.array(parts, pa.binary())} if with_ids else {}))
    return run


def token_pieces(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
                 capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Each document's pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32.

    ``with_ids`` adds the ids as little-endian unsigned 32-bit numbers.  A null
    or empty text is the end id alone.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return texts.mapInArrow(_pieces(tokenizer, capacity, end_id, with_ids), schema + ", ids binary" * with_ids)


def best_fit_sweeps(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where best-fit, longest first, puts the pieces of each length.

    ``counts``: pieces of each length.  Each row places ``count`` pieces, from
    rank ``first`` among all pieces (longest first), ``each`` to a sequence, into the
    sequences from number ``sequence``, after the ``offset`` tokens these hold.
    """
    rows, gaps, runs, sequences, rank = [], [], {}, 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = capacity // length
                gap, begin, size, sequences = capacity, sequences, -(-left // each), sequences - (-left // each)
            else:
                gap = gaps[at]
                begin, size = runs[gap].pop()
                if not runs[gap]:
                    gaps.pop(at)
                each = gap // length
            whole = min(size, left // each)
            rest = min(left - whole * each, each - 1) if whole < size else 0
            taken = whole * each + rest
            rows.append((rank, taken, length, each, begin, capacity - gap))
            used = whole + (rest > 0)
            for shrunk, a, n in ((gap - each * length, begin, whole), (gap - rest * length, begin + whole, int(rest > 0)), (gap, begin + used, size - used)):
                if n and shrunk:
                    if not runs.setdefault(shrunk, []):
                        insort(gaps, shrunk)
                    runs[shrunk].append((a, n))
            rank, left = rank + taken, left - taken
    return pd.DataFrame(rows, columns=["first", "count", "length", "each", "sequence", "offset"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with sequence_id and offset: their place in sequences of at most ``capacity`` tokens.

    Needs a column ``length`` from 1 to ``capacity``.  Repeated rows are packed
    once each.  Reruns over the same stored pieces agree.
    """
    order = [F.col("length").desc(), *(F.col(c) for c in pieces.columns if c in ("doc_id", "piece"))]
    # Stored first: a range sort reads its input twice, and tokenizing is dear.
    ordered = materialized(materialized(pieces).repartitionByRange(*order).sortWithinPartitions(*order))
    place = F.monotonically_increasing_id()  # the partition, then 33 bits that count its rows
    ordered = ordered.withColumn("part", F.shiftright(place, 33)).withColumn("rank", place.bitwiseAND((1 << 33) - 1))
    sizes = sorted(ordered.groupBy("part").count().collect())
    before = np.zeros(max([p for p, _ in sizes], default=0) + 1, np.int64)
    before[[p for p, _ in sizes]] = np.cumsum([n for _, n in sizes]) - [n for _, n in sizes]
    sweeps = best_fit_sweeps({r["length"]: r["count"] for r in ordered.groupBy("length").count().collect()}, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def placed(part: pd.Series, rank: pd.Series, length: pd.Series) -> pd.DataFrame:
        rank = before[part] + rank.to_numpy()
        row = np.searchsorted(sweeps["first"].to_numpy(), rank, "right") - 1
        nth = rank - sweeps["first"].to_numpy()[row]
        each = sweeps["each"].to_numpy()[row]
        return pd.DataFrame({"sequence_id": sweeps["sequence"].to_numpy()[row] + nth // each,
                             "offset": sweeps["offset"].to_numpy()[row] + nth % each * length.to_numpy()})

    return ordered.withColumn("place", placed("part", "rank", "length")).select(*pieces.columns, "place.*")
