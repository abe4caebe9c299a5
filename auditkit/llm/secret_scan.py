"""Find passwords, keys and tokens that were left in texts.

Some secrets have a known shape: a value assigned to a name like ``password``,
an access key with its fixed first letters, a long hexadecimal number.  Others
show by their novelty.  A string near a sensitive word is compressed together
with the text around it, by zstandard primed with a dictionary of the
identifiers that surround such places in the corpus.  Names, placeholders and
paths are made of parts that occur there and add few bytes; a random string
adds about as many bytes as it has characters, and is reported.

The dictionary is counted over all documents and has a fixed greatest size.
Documents are scanned whole, each on its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")
#: Bytes of the dictionary, and characters on each side of a string that it is compared with.
DICTIONARY, AROUND = 1 << 15, 150
#: A string is novel from this many characters and added bytes for each character, at most NEAR characters after a sensitive word.
LEAST, SHARE, NEAR = 16, 0.85, 40

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: This one and the sensitive words are looked for in lower-case text.
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_WORDS = ("pass", "pwd", "secret", "token", "key", "credential", "auth", "bearer")
_SENSITIVE = re.compile(r"pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|private|signing|encryption)[_\x20-]?key|credential|auth|bearer")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]+")
_DIGIT = re.compile(r"[0-9]")
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]{3,}")

Span = tuple[int, int, int, int, int]


def lower_case(text: str) -> str:
    """The text with a-z for A-Z; all other characters stay, and stay in their places."""
    return text.encode().lower().decode()


def known_spans(text: str, lower: str) -> list[Span]:
    """Spans of known shape: (start, kind, end, start of the value, its end); those of one kind don't overlap."""
    spans = []
    if any(name in lower for name in _NAMES):
        spans += [(m.start(), 0, m.end(), *m.span(1)) for m in _ASSIGN.finditer(lower) if m.end(1) - m.start(1) >= 8]
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        spans += [(m.start(), kind, m.end(), *m.span()) for m in pattern.finditer(text)]
    return sorted(spans)


def _merged(spans: list[Span]) -> list[tuple[int, int]]:
    """The stretches that spans, in order of their start, cover together."""
    out: list[tuple[int, int]] = []
    for start, _, end, _, _ in spans:
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def candidates(text: str, lower: str, known: list[Span]) -> list[Span]:
    """Long strings with a digit that follow a sensitive word, outside all spans of known shape."""
    if not any(word in lower for word in _WORDS):
        return []
    covered, found, done, k = _merged(known), [], 0, 0
    for word in _SENSITIVE.finditer(lower):
        run = _RUN.search(text, max(done, word.end()))
        while run and run.start() <= word.end() + NEAR:
            start, done = run.span()
            while k < len(covered) and covered[k][1] <= start:
                k += 1
            free = k == len(covered) or covered[k][0] >= done
            if free and done - start >= LEAST and _DIGIT.search(text, start, done):
                found.append((start, 3, done, start, done))
            run = _RUN.search(text, done)
    return found


def _around(text: str, span: Span) -> tuple[str, str]:
    """The text before and after a span's value."""
    _, _, _, first, last = span
    return text[max(0, first - AROUND) : first], text[last : last + AROUND]


def _identifiers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each identifier stands around a string that could be a secret, summed for each batch."""
    for batch in batches:
        counts: Counter[str] = Counter()
        for value in batch.column("text"):
            text = value.as_py() or ""
            lower = lower_case(text)
            known = known_spans(text, lower)
            stretches = _merged(sorted(known + candidates(text, lower, known)))
            starts, ends = [*(start for start, _ in stretches), len(text)], [0, *(end for _, end in stretches)]
            between = [text[a:b] for a, b in zip(ends, starts)]
            for part in [*(before[-AROUND:] for before in between[:-1]), *(after[:AROUND] for after in between[1:])]:
                counts.update(_IDENTIFIER.findall(part))
        yield pa.record_batch({"identifier": pa.array(list(counts), pa.string()), "times": pa.array(list(counts.values()), pa.int64())})


def identifier_dictionary(documents: DataFrame, text_col: str = "text", size: int = DICTIONARY) -> bytes:
    """The identifiers that most often surround possible secrets in all documents, the most frequent last.

    The strings themselves are left out: one that was copied to many places is still a secret.
    """
    counts = documents.select(F.col(text_col).alias("text")).mapInArrow(_identifiers, "identifier string, times long")
    counts = counts.groupBy("identifier").agg(F.sum("times").alias("times"))
    frequent = counts.orderBy(F.col("times").desc(), "identifier").limit(size // 5).select("identifier").collect()
    chosen, length = [], 0
    for row in frequent:
        length += len(row.identifier) + 1
        if length > size:
            break
        chosen.append(row.identifier)
    return " ".join(reversed(chosen)).encode()


class Novelty:
    """Measures how many bytes a string adds to the text around it."""

    def __init__(self, dictionary: bytes):
        options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        settings = zstandard.ZstdCompressionParameters.from_level(3, source_size=4 * AROUND, dict_size=len(dictionary), **options)
        primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(dictionary) >= 8 else None
        self.compress = zstandard.ZstdCompressor(dict_data=primed, compression_params=settings).compress

    def added_bytes(self, text: str, span: Span) -> int:
        before, after = _around(text, span)
        surrounding = (after + "\n" + before).encode()
        return len(self.compress(surrounding + text[span[3] : span[4]].encode())) - len(self.compress(surrounding))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("added_bytes", pa.int64())]))


def _scanned(dictionary: bytes):
    @F.arrow_udf("array<struct<kind string, start long, end long, added_bytes long>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        novelty = Novelty(dictionary)
        for texts in batches:
            out = []
            for value in texts:
                text = value.as_py() or ""
                lower = lower_case(text)
                known = known_spans(text, lower)
                spans = [(span, novelty.added_bytes(text, span)) for span in sorted(known + candidates(text, lower, known))]
                out.append([{"kind": KINDS[kind], "start": start, "end": end, "added_bytes": added}
                            for (start, kind, end, _, _), added in spans if kind < 3 or added >= SHARE * (end - start)])
            yield pa.array(out, _SPANS)
    return run


def with_secrets(documents: DataFrame, name: str = "secrets", text_col: str = "text", dictionary: bytes | None = None) -> DataFrame:
    """``documents`` with the column ``name``: the possible secrets of each text, by start and then in the order of KINDS.

    Each has a kind, its first character and the one after its last, counted in
    code points, and added_bytes, the compressed size of the value beside its
    surroundings.  ``dictionary`` comes from :func:`identifier_dictionary`, of
    these documents if it is not given.  Null and empty texts have no secrets;
    repeated rows are scanned each.
    """
    if dictionary is None:
        dictionary = identifier_dictionary(documents, text_col)
    return documents.withColumn(name, _scanned(dictionary)(text_col))
