"""Content-defined chunk fingerprints of documents.

A gear hash over the last few bytes decides where a text is cut, so an
insertion moves the cuts with the text and leaves all other chunks as they
were. Cutting is normalised: a strict test before the usual chunk length, a
lenient one after it. A fingerprint lists each chunk's digest and length.
The share of a text's length whose chunks occur in another text measures how
much of it the other one contains.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.llm.batches import parts, with_columns
from dealscope.llm.ordering import in_order_with_next
from dealscope.llm.words import span_names, utf8

#: Least, usual and largest chunk length in bytes. The hash looks back 16 bytes, never past a chunk's start.
LEAST, USUAL, MOST = 16, 32, 255
_STRICT, _LENIENT = np.uint16(0xFC00), np.uint16(0xE000)
_GEAR = np.random.default_rng(7).integers(0, 1 << 16, 256).astype(np.uint16)

#: Hex digits for each chunk: eight of its digest and two of its length.
_RECORD = 10


def _cut_points(raw: np.ndarray) -> tuple[list[int], list[int]]:
    """Byte positions after which the strict and the lenient test allow a cut."""
    gear = _GEAR[raw]
    for reach in (1, 2, 4, 8):
        earlier = gear[:-reach] << np.uint16(reach)
        gear = gear.copy()
        gear[reach:] += earlier
    return (np.flatnonzero((gear & _STRICT) == 0) + 1).tolist(), (np.flatnonzero((gear & _LENIENT) == 0) + 1).tolist()


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text: ten hex digits for each chunk, in text order. Null and empty give ''."""
    raw, at = utf8(texts)
    strict, lenient = _cut_points(raw)
    strict.append(len(raw) + MOST)
    lenient.append(len(raw) + MOST)
    cuts, counts = [], []
    for begin, end in zip(at[:-1].tolist(), at[1:].tolist()):
        before = len(cuts)
        while begin < end:
            cut = strict[bisect_left(strict, begin + LEAST)]
            if cut > begin + USUAL:
                cut = min(lenient[bisect_left(lenient, begin + USUAL)], begin + MOST)
            begin = min(cut, end)
            cuts.append(begin)
        counts.append(len(cuts) - before)
    ends = np.array(cuts, np.int64)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    records = np.empty((len(ends), 5), np.uint8)
    records[:, :4] = (span_names(raw, starts, ends) >> np.uint64(32)).astype(">u4").view(np.uint8).reshape(-1, 4)
    records[:, 4] = ends - starts
    digits = records.tobytes().hex()
    bounds = np.concatenate([[0], np.cumsum(counts)]) * _RECORD
    return [digits[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def containment(one: str, other: str) -> float:
    """Share of the first text's distinct chunks, by length, that the second text has too.

    An empty text is contained in an empty one only.
    """
    if one == other or not one:
        return float(one == other)
    chunks = {one[i : i + _RECORD] for i in range(0, len(one), _RECORD)}
    common = chunks.intersection([other[i : i + _RECORD] for i in range(0, len(other), _RECORD)])
    return sum(int(x[8:], 16) for x in common) / sum(int(x[8:], 16) for x in chunks)


def add_fingerprints(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``fingerprint`` column; equal texts get equal fingerprints.

    Null and empty texts get the empty string. An input column of that name is replaced.
    """
    added = T.StructType([T.StructField("fingerprint", T.StringType())])
    return with_columns(documents, text, added, lambda part: [fingerprints(part.column(text))])


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``following`` as there is."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


PROBE = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_chars", T.LongType()),
        T.StructField("edited_sha256", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("edited_fingerprint", T.StringType()),
        T.StructField("near_edited", T.DoubleType()),
        T.StructField("near_next", T.DoubleType()),
    ]
)


def _probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with its edited text and its successor, in one pass over ordered rows.

    Rows marked ``lent`` only serve as the successor of the row before them.
    """
    held = None
    for batch in batches:
        for part in parts(batch, "text"):
            prints = fingerprints(part.column("text"))
            rows = list(zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), part.column("lent").to_pylist(), prints))
            rows = [(i, t or "", lent, p) for i, t, lent, p in rows]
            pairs = [(a, b) for a, b in zip([held, *rows], rows) if a and not a[2]]
            held = rows[-1]
            texts = [edited(a[1], b[1]) for a, b in pairs]
            changed = fingerprints(pa.array(texts, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([a[0] for a, _ in pairs], pa.int64()),
                    pa.array([len(a[1]) for a, _ in pairs], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string()),
                    pa.array([a[3] for a, _ in pairs], pa.string()),
                    pa.array(changed, pa.string()),
                    pa.array([containment(a[3], c) for (a, _), c in zip(pairs, changed)], pa.float64()),
                    pa.array([containment(a[3], b[3]) for a, b in pairs], pa.float64()),
                ],
                names=PROBE.names,
            )


def fingerprint_shift_report(spark, folder: str) -> DataFrame:
    """Fingerprint every document and measure how far fingerprints survive an edit of half the text.

    Each document is compared with a version whose last half comes from the
    next document by id (after the last one: the first), and with that next
    document itself.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    return in_order_with_next(documents, "doc_id").mapInArrow(_probe, PROBE)
