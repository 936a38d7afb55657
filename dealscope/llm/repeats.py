"""Remove passages that an earlier document already has, by recompression.

A round of recompression gives every run of one word and then every chosen pair
of neighbours a new name. Names come from the content alone, so equal passages
in any two documents turn into equal symbols, except at their edges. That leaves
few symbols to compare across the corpus:

1. Reveal: each window of words is represented by one symbol group well inside
   it. Groups that occur in one place only rule out their windows.
2. Verify: the remaining windows are compared as a whole, and the document with
   the smallest id that has a window owns it.

Documents are dealt to homes, and symbols to buckets. A home sends each distinct
name once, however many of its documents have it, so a passage that a third of
all documents share costs one entry for each home.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.llm.packing import from_planes, in_buckets, to_planes
from dealscope.llm.words import Words, mix, spans_cover, window_names, window_starts

#: Words in the shortest repeat that is removed.
WIDTH = 13
#: Bytes of text in a home, and of the text whose names meet in a bucket.
HOME_BYTES = 1_000_000
BUCKET_BYTES = 64_000_000
FEWEST_BUCKETS = 64
#: Null ids count as the largest.
_LAST = np.iinfo(np.int64).max

SENT = T.StructType(
    [
        T.StructField("bucket", T.IntegerType()),
        T.StructField("home", T.IntegerType()),
        T.StructField("names", T.BinaryType()),
        T.StructField("owners", T.BinaryType()),
    ]
)


def recompress(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One round: name the runs of equal symbols, then the pairs of a left and a right symbol.

    ``starts`` marks the symbols that begin a text. Which side a symbol is on
    depends on its name alone. Returns the new symbols and where each begins.
    """
    new = starts.copy()
    new[1:] |= symbols[1:] != symbols[:-1]
    begin = np.flatnonzero(new)
    length = np.diff(np.append(begin, len(symbols)))
    run = np.where(length > 1, mix(symbols[begin] + length.astype(np.uint64)), symbols[begin])
    left = mix(run) & np.uint64(1) == 0
    joined = left[:-1] & ~left[1:] & ~starts[begin[1:]]
    run[:-1] = np.where(joined, mix(run[:-1] * np.uint64(3) + run[1:]), run[:-1])
    stays = np.ones(len(run), bool)
    stays[1:] = ~joined
    return run[stays], begin[stays]


class Windows:
    """All windows of a group of documents: word position, text, own name, and the symbol group inside."""

    def __init__(self, texts: pa.Array, width: int):
        self.words = Words(texts)
        names, first = self.words.name, self.words.first
        self.start, self.text = window_starts(first, width)
        self.name = window_names(names, width)[self.start]
        self.group = self.name
        if not len(self.start):
            return
        starts = np.zeros(len(names), bool)
        starts[first[:-1][np.diff(first) > 0]] = True
        symbols, begin = recompress(names, starts)
        # Three neighbouring symbols span three to six words if no word repeats at once.
        groups = np.full(len(names) + width, np.iinfo(np.uint64).max, np.uint64)
        groups[begin[: max(len(begin) - 2, 0)]] = window_names(symbols, 3)
        # Symbols from the third to the last but one word of a window don't depend on what is around it.
        inside = self.start[:, None] + np.arange(2, width - 7)
        repeats = np.zeros(len(names) + 1, np.int64)
        repeats[2:] = np.cumsum(names[1:] == names[:-1])
        steady = repeats[self.start + width] == repeats[self.start + 1]
        self.group = np.where(steady, groups[inside].min(1), self.name)


def _owners(names: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names in order, and the smallest owner of each."""
    order = np.lexsort([owners, names])
    names, owners = names[order], owners[order]
    head = np.ones(len(names), bool)
    head[1:] = names[1:] != names[:-1]
    return names[head], owners[head]


def _send(home: int, names: np.ndarray, owners: np.ndarray, buckets: int) -> pa.Table:
    names, owners = _owners(names, owners)
    rows = [(b, home, to_planes(names[a:z]), to_planes(owners[a:z])) for b, a, z in in_buckets(names, buckets)]
    return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 4, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=SENT.names)


def _shared(table: pa.Table) -> pa.Table:
    """Answer each home with those of its names that other homes have too, and their smallest owner."""
    names = [from_planes(x, np.uint64) for x in table.column("names").to_pylist()]
    owners = [from_planes(x, np.int64) for x in table.column("owners").to_pylist()]
    homes = np.repeat(table.column("home").to_numpy(), [len(x) for x in names])
    names, owners = np.concatenate(names), np.concatenate(owners)
    order = np.lexsort([owners, names])
    names, owners, homes = names[order], owners[order], homes[order]
    head = np.ones(len(names), bool)
    head[1:] = names[1:] != names[:-1]
    first = np.flatnonzero(head)
    times = np.diff(np.append(first, len(names)))
    owners = np.repeat(owners[first], times)
    several = np.repeat(times > 1, times)
    names, owners, homes = names[several], owners[several], homes[several]
    order = np.argsort(homes, kind="stable")
    names, owners, homes = names[order], owners[order], homes[order]
    each, begin = np.unique(homes, return_index=True)
    end = np.append(begin[1:], len(homes))
    columns = [
        pa.array(np.full(len(each), table.column("bucket")[0].as_py()), pa.int32()),
        pa.array(each, pa.int32()),
        pa.array([to_planes(names[a:z]) for a, z in zip(begin, end)], pa.binary()),
        pa.array([to_planes(owners[a:z]) for a, z in zip(begin, end)], pa.binary()),
    ]
    return pa.Table.from_arrays(columns, names=SENT.names)


def _answers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The shared names of a home in order, with their owners."""
    names = [from_planes(x, np.uint64) for x in table.column("names").to_pylist()]
    owners = [from_planes(x, np.int64) for x in table.column("owners").to_pylist()]
    return _owners(np.concatenate(names), np.concatenate(owners)) if names else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _find(names: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(names):
        return np.zeros(len(sought), np.int64), np.zeros(len(sought), bool)
    at = np.searchsorted(names, sought).clip(max=len(names) - 1)
    return at, names[at] == sought


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name).combine_chunks()
    return column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)


def remove_repeats(documents: DataFrame, text: str = "text", key: str = "doc_id", width: int = WIDTH) -> DataFrame:
    """Take out every passage of ``width`` words or more that a document with a smaller id has too.

    Returns one row per document: ``key``, ``n_words``, ``n_removed`` and
    ``kept_text``, the remaining words joined by one blank. Words are runs of
    anything but white space. All windows are judged on the input texts, so what
    one document loses does not depend on what another one does.

    Null and empty texts have no words. Documents with one id count as equally
    old and keep what they share; null ids count as the newest.
    """
    if width < 10:
        raise ValueError("symbols inside a window need at least 10 words")
    # Both follow the text: a home sends a row to each bucket that it has names for.
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    homes = int(size // HOME_BYTES) + 1
    buckets = min(homes, max(FEWEST_BUCKETS, int(size // BUCKET_BYTES)))
    home = F.pmod(F.xxhash64(key), F.lit(homes)).cast("int")
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), home.alias("home"))

    def reveal(table: pa.Table) -> pa.Table:
        groups = Windows(_column(table, "text"), width).group
        return _send(table.column("home")[0].as_py(), groups, np.zeros(len(groups), np.int64), buckets)

    def verify(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table) or not len(answers):
            return pa.Table.from_pylist([], _SENT)
        found = Windows(_column(table, "text"), width)
        _, shared = _find(_answers(answers)[0], found.group)
        ids = _column(table, "id").fill_null(_LAST).to_numpy()[found.text]
        return _send(table.column("home")[0].as_py(), found.name[shared], ids[shared], buckets)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = Windows(_column(table, "text"), width)
        ids = _column(table, "id").fill_null(_LAST).to_numpy()
        own = ids[found.text]
        names, owners = _owners(found.name, own)
        oldest = owners[_find(names, found.name)[0]] if len(names) else own
        names, owners = _answers(answers)
        at, elsewhere = _find(names, found.name)
        oldest[elsewhere] = np.minimum(oldest[elsewhere], owners[at[elsewhere]])
        words = found.words
        gone = spans_cover(len(words), found.start[oldest < own], width)
        kept = np.flatnonzero(~gone)
        borders = np.searchsorted(kept, words.first)
        # The kept words' bytes, each followed by a blank.
        raw = words.raw.tobytes()
        spans = list(zip(words.start[kept].tolist(), words.end[kept].tolist()))
        texts = [b" ".join([raw[a:z] for a, z in spans[i:j]]).decode() for i, j in zip(borders[:-1].tolist(), borders[1:].tolist())]
        columns = [_column(table, "id"), pa.array(np.diff(words.first)), pa.array(np.diff(words.first) - np.diff(borders)), pa.array(texts, pa.string())]
        return pa.Table.from_arrays(columns, names=["id", "n_words", "n_removed", "kept_text"])

    at_home = rows.groupBy("home")
    groups = at_home.applyInArrow(reveal, SENT).groupBy("bucket").applyInArrow(_shared, SENT)
    windows = at_home.cogroup(groups.groupBy("home")).applyInArrow(verify, SENT).groupBy("bucket").applyInArrow(_shared, SENT)
    result = at_home.cogroup(windows.groupBy("home")).applyInArrow(remove, "id long, n_words long, n_removed long, kept_text string")
    return result.withColumnRenamed("id", key)


_SENT = pa.schema([("bucket", pa.int32()), ("home", pa.int32()), ("names", pa.binary()), ("owners", pa.binary())])


def repeat_report(spark, folder: str) -> DataFrame:
    """Words of every document, how many repeat an earlier one, and a digest of what is left."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
