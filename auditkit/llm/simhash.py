"""Groups of near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of a 64-bit hash: set where more than
half of the text's shingles have it set.  Texts that share most shingles get
fingerprints that differ in few bits.

Close fingerprints are found by *covering* locality-sensitive hashing.  Every
bit position gets a non-zero vector of r + 1 bits, where r is the greatest
distance; table v compares the positions whose vector has an odd product with
v.  The vectors of any r positions leave some v that is orthogonal to all of
them, so two fingerprints that differ only there agree in table v: none of the
2 ** (r + 1) - 1 tables alone finds every pair, together they miss none.

Fingerprints that agree in a table are compared in groups of bounded size.  A
larger group is dealt out anew by more bits: positions are dealt into r + 1
parts, and r different bits leave one part equal.  What is still large when all
parts are used is compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from auditkit.llm.columns import free_name
from auditkit.llm.components import connected_components
from auditkit.llm.storage import materialized

BITS = 64
SEED = 42
#: Fingerprints compared with each other in one step of a task.
GROUP = 1000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, as a signed number; zero for a text without words.

    A-Z count as a-z.  A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist())),
                         np.dtype("<u8"), len(words) - size + 1)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(distance: int) -> list[int]:
    """Bit masks of which at least one hides any ``distance`` bit positions."""
    vectors = range(1, 2 ** (distance + 1))
    of_bit = [vectors[i % len(vectors)] for i in range(BITS)]
    return [sum(1 << i for i, m in enumerate(of_bit) if (m & v).bit_count() % 2) for v in vectors]


def _parts(level: int, count: int) -> list[int]:
    """Bit positions dealt into ``count`` parts, by another digit of the position at each level."""
    return [sum(1 << i for i in range(BITS) if i // count**level % count == part) for part in range(count)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _links_within(distance: int):
    """Link each fingerprint of a group to the smallest one that it reaches within the group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low = [], []
            groups = batch.column("members")
            values, bounds = groups.flatten().to_numpy(), np.concatenate([[0], np.cumsum(groups.value_lengths().to_numpy())])
            for a, b in zip(bounds[:-1], bounds[1:]):
                members = np.sort(values[a:b])
                near = np.bitwise_count(members[:, None] ^ members[None, :]) <= distance
                reached, before = near.argmax(1), None
                while before is None or (reached != before).any():
                    before = reached
                    reached = np.where(near, reached[None, :], len(members)).min(1)
                other = np.flatnonzero(reached != np.arange(len(members)))
                high.append(members[other])
                low.append(members[reached[other]])
            yield pa.record_batch({"high": np.concatenate(high or [[]]).astype(np.int64), "low": np.concatenate(low or [[]]).astype(np.int64)})
    return run


def _linked(rows: DataFrame, keys: list[str], distance: int) -> DataFrame:
    members = rows.groupBy(*keys).agg(F.collect_list("fingerprint").alias("members")).select("members")
    return materialized(members.mapInArrow(_links_within(distance), "high long, low long").distinct())


def _in_blocks(keyed: DataFrame, sizes: DataFrame, group: int) -> DataFrame:
    """Groups above the limit cut into blocks; each pair of blocks (``one``, ``two``) is a group of its own."""
    large = sizes.where(F.col("count") > group).select("fixed", "key", F.ceil(F.col("count") / group).alias("blocks"))
    rows = keyed.join(large, ["fixed", "key"]).withColumn("block", F.pmod(F.xxhash64("fingerprint"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return rows.withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other"))


def near_fingerprints(fingerprints: DataFrame, distance: int = 3, group: int = GROUP) -> DataFrame:
    """Links (high, low) that connect all values of column ``fingerprint`` at most ``distance`` bits apart.

    A link joins two fingerprints of one component, not always a close pair.
    """
    fixed = F.explode(F.array(*(F.lit(_signed(m)).cast("long") for m in covering_masks(distance)))).alias("fixed")
    keyed = fingerprints.select("fingerprint").distinct().select("fingerprint", fixed)
    links, level = [], 0
    while True:
        keyed = keyed.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("fixed")))
        sizes = keyed.groupBy("fixed", "key").count().where("count > 1")
        last = (distance + 1) ** level >= BITS
        fitting = keyed.join(sizes.where(F.col("count") <= group), ["fixed", "key"], "left_semi")
        links.append(_linked(fitting, ["fixed", "key"], distance))
        if last:
            links.append(_linked(_in_blocks(keyed, sizes, group), ["fixed", "key", "one", "two"], distance))
            break
        keyed = materialized(keyed.join(sizes.where(F.col("count") > group), ["fixed", "key"], "left_semi"))
        if keyed.isEmpty():
            break
        parts = F.explode(F.array(*(F.lit(_signed(m)).cast("long") for m in _parts(level, distance + 1))))
        keyed = keyed.select("fingerprint", "fixed", parts.alias("part")).select(
            "fingerprint", F.col("fixed").bitwiseOR(F.col("part")).alias("fixed")).distinct()
        level += 1
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out


def _fingerprinted(documents: DataFrame, text_col: str, shingle: int, *columns: Column) -> DataFrame:
    hashed = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64"), LongType())
    return materialized(documents.select(*columns, hashed(text_col).alias("fingerprint")))


def _components(prints: DataFrame, smallest: Column, distance: int) -> tuple[DataFrame, DataFrame]:
    """The component of each fingerprint, and the smallest value of ``smallest`` in each component."""
    values = prints.groupBy("fingerprint").agg(F.min(smallest).alias("smallest"))
    components = connected_components(near_fingerprints(values, distance), "high", "low")
    grouped = values.join(components, values.fingerprint == components.node, "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component"))
    return grouped, grouped.groupBy("component").agg(F.min("smallest").alias("smallest"))


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row for each document: doc_id, fingerprint (long), component_id.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; component_id is the smallest id that a document reaches by links.
    Null and empty texts have fingerprint zero and are linked like any other.
    A row without an id is linked too, but never names a component.
    """
    prints = _fingerprinted(documents, text_col, shingle, F.col(id_col).alias("doc_id"))
    grouped, names = _components(prints, F.col("doc_id"), distance)
    names = names.withColumnRenamed("smallest", "component_id")
    return prints.join(grouped.join(names, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle: int = 3, distance: int = 3) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: the one with the smallest id.

    Ids need not be unique: rows are told apart by id and text, so different
    texts stay whatever their ids.  A row without an id stays only where its
    group has no document with one.
    """
    digest = F.md5(F.coalesce(F.col(text_col), F.lit("")))
    prints = _fingerprinted(documents, text_col, shingle, F.col(id_col).alias("doc_id"), digest.alias("digest"))
    first = F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "digest")
    _, chosen = _components(prints, first, distance)
    own, kept_id, kept_text = (free_name(documents, name) for name in ("digest", "kept_id", "kept_digest"))
    kept = chosen.select(F.col("smallest.doc_id").alias(kept_id), F.col("smallest.digest").alias(kept_text))
    rows = documents.withColumn(own, digest)
    rows = rows.join(kept, F.col(id_col).eqNullSafe(F.col(kept_id)) & (F.col(own) == F.col(kept_text)), "left_semi")
    # Equal texts are in one group, so rows that still share a text are repeats of the chosen one.
    return rows.dropDuplicates([own]).drop(own)
