"""Score documents by how much better a target model predicts them than a background model.

Both are word bigram models over one vocabulary: one counts the target documents,
the other those they are to be told from. A document's score is the mean
difference of the two losses per word. Below 0 it reads like the target, above 0
like the background, and near 0 like neither.

Both models fall back, by the same fixed weights, first on their own single words
and then on those of the whole corpus. So a pair of words that neither has seen
favours neither, however much text each has counted. No document counts in the
models that score it: its own words and pairs are subtracted first.

Words and word pairs are counted under 64-bit names in a stored table that grows
with the corpus. The table is cut into buckets, ranges of names. To score, groups
of documents ask each bucket for the counts of the names they hold, every name
once, so a frequent pair costs a group no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from dealscope.llm.batches import parts
from dealscope.llm.ordering import release_shuffles, slices
from dealscope.llm.packing import from_planes, in_buckets, to_planes
from dealscope.llm.words import Words, mix
from dealscope.session import materialise

#: Share of a word's probability that comes from its pair with the word before it; single words give the rest.
PAIR_SHARE = 0.5
#: Share of a model's single words in that rest; the words of the whole corpus give what is left.
OWN_SHARE = 0.5
#: Share of the whole corpus's probability that all words of the vocabulary have in equal parts.
EVEN_SHARE = 0.1

#: Words that a task counts before it hands its counts on.
HELD_WORDS = 1_000_000
#: Bytes of text for each bucket of the table and each group of documents, at most on average.
SHARE_BYTES = 4_000_000
#: Bytes of text split into words at once.
PART_BYTES = 1_000_000

#: Names have 56 bits; the bit below them tells words from pairs, and the others are empty and not stored.
WORD = np.uint64(0x80)
NAME = ~np.uint64(0xFF)
EMPTY_BITS = np.uint64(7)
#: Stands before the first word of a text.
START = WORD
_PAIR = np.uint64(0xD1B54A32D192ED03)

#: What is counted: target documents, background documents, and single words of all documents.
KINDS = ("target", "background", "everything")
COUNT = T.StructType([T.StructField("bucket", T.IntegerType()), *(T.StructField(n, T.BinaryType()) for n in ("names", *KINDS))])
TABLE = T.StructType([*COUNT, *(T.StructField(n, T.LongType()) for n in ("n_names", *(f"{k}_words" for k in KINDS)))])
REQUEST = T.StructType([T.StructField("_group", T.LongType()), T.StructField("bucket", T.IntegerType()), T.StructField("names", T.BinaryType())])
REPLY = T.StructType([*REQUEST.fields[:2], *COUNT.fields[2:]])
_BOTH = T.StructType([T.StructField("whole", T.DoubleType()), T.StructField("others", T.DoubleType())])
LOSSES = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("_target", _BOTH), T.StructField("_background", _BOTH)])


def _pack(names: np.ndarray) -> bytes:
    """Sorted names as their differences, whose high bytes compress."""
    return to_planes(np.diff(names >> EMPTY_BITS, prepend=np.uint64(0)))


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data, np.uint64), dtype=np.uint64) << EMPTY_BITS


def _entries(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of each word, of the word before it, and of the pair."""
    word = words.name & NAME | WORD
    before = np.empty_like(word)
    before[1:] = word[:-1]
    before[words.first[:-1][np.diff(words.first) > 0]] = START
    return word, before, mix(before * _PAIR + word) & NAME


def _rows(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), to_arrow_schema(schema))], schema=to_arrow_schema(schema))


def _count(batches: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Counts of one task's words and pairs, by bucket."""
    held: list[tuple[int, np.ndarray]] = []

    def counted() -> Iterator[pa.RecordBatch]:
        names, at = np.unique(np.concatenate([n for _, n in held]), return_inverse=True)
        kind = np.repeat([k for k, _ in held], [len(n) for _, n in held])
        counts = [np.bincount(at[kind == k], minlength=len(names)) for k in range(len(KINDS))]
        held.clear()
        for bucket, a, b in in_buckets(names, buckets):
            yield _rows([(bucket, _pack(names[a:b]), *(to_planes(c[a:b]) for c in counts))], COUNT)

    for batch in batches:
        for part in parts(batch, "text", PART_BYTES):
            words = Words(part.column("text"))
            word, before, pair = _entries(words)
            held.append((2, word))
            kind = np.asarray(part.column("kind").to_pylist(), np.int64)[words.text_of()]
            for k in (0, 1):
                own = kind == k
                held.append((k, np.concatenate([word[own], pair[own], before[own & (before == START)]])))
            if sum(len(n) for _, n in held) > 2 * HELD_WORDS:
                yield from counted()
    if held:
        yield from counted()


def _total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of one bucket."""
    rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
    names = np.concatenate([_unpack(r[1]) for r in rows])
    order = np.argsort(names, kind="stable")
    names = names[order]
    first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    counts = [np.add.reduceat(np.concatenate([from_planes(r[k], np.int64) for r in rows])[order], first) for k in (2, 3, 4)]
    names = names[first]
    word = (names & WORD).astype(bool) & (names != START)
    yield _rows([(rows[0][0], _pack(names), *map(to_planes, counts), int(word.sum()), *(int(c[word].sum()) for c in counts))], TABLE)


@dataclass
class WordModels:
    """Counts of the target, the background and the whole corpus."""

    #: One row for each bucket of names.
    table: DataFrame
    buckets: int
    #: Different words, and one for all words never seen.
    vocabulary: int
    #: Words counted in each of ``KINDS``.
    words: tuple[int, int, int]


def _probability(pair: np.ndarray, before: np.ndarray, word: np.ndarray, total: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Probability of each word after the one before it, from one model's counts and the whole corpus's probability.

    Over all words of the vocabulary and the end of the text, it adds up to 1.
    """
    single = np.where(total > 0, OWN_SHARE * word / np.maximum(total, 1) + (1 - OWN_SHARE) * common, common)
    return np.where(before > 0, PAIR_SHARE * pair / np.maximum(before, 1) + (1 - PAIR_SHARE) * single, single)


def _within(text: np.ndarray, name: np.ndarray) -> np.ndarray:
    """How often each name occurs in its own text."""
    _, at, times = np.unique(text * (name.max(initial=0) + 1) + name, return_inverse=True, return_counts=True)
    return times[at]


def shares_of(rows: DataFrame, text: str = "text") -> int:
    """Number of buckets or groups for these texts: it grows with them, and every task gets some."""
    size = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(slices(rows), size // SHARE_BYTES)


def train(documents: DataFrame, text: str = "text", chosen: str = "chosen", shares: int | None = None) -> WordModels:
    """Count the target, rows where ``chosen`` is true, and the background, where it is false.

    Rows where it is null add their single words to the whole corpus only. Every
    document counts in full; null texts add nothing. The counts are stored in the
    shared folder. ``shares`` is what ``shares_of`` says of the documents, if known.
    """
    rows = documents.select(F.col(text).alias("text"), F.when(F.col(chosen), 0).when(~F.col(chosen), 1).otherwise(2).alias("kind"))
    buckets = shares or shares_of(rows)
    counts = rows.mapInArrow(lambda batches: _count(batches, buckets), COUNT)
    table = materialise(counts.groupBy("bucket").applyInArrow(_total, TABLE), "bigram-counts")
    release_shuffles(documents.sparkSession)
    names, *words = table.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in TABLE.names[len(COUNT) :]]).first()
    return WordModels(table.select(*COUNT.names), buckets, names + 1, tuple(words))


def _group_names(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted names that some texts hold; where in them the start and each word, and each pair, is found; and the texts' first words."""
    found, pairs, sizes = [np.array([START])], [], [np.zeros(1, np.int64)]
    for chunk in texts.chunks:
        for part in parts(pa.RecordBatch.from_arrays([chunk], names=["text"]), "text", PART_BYTES):
            words = Words(part.column("text"))
            word, _, pair = _entries(words)
            found.append(word)
            pairs.append(pair)
            sizes.append(np.diff(words.first))
    n = sum(map(len, found))
    names, at = np.unique(np.concatenate(found + pairs), return_inverse=True)
    return names, at[:n], at[n:], np.cumsum(np.concatenate(sizes))


def _answer(asked: pa.Table, table: pa.Table) -> pa.Table:
    """The counts of all names that the groups ask one bucket for; 0 for those that it doesn't hold."""
    names, counts = np.zeros(0, np.uint64), np.zeros((len(KINDS), 1), np.int64)
    for row in table.to_pylist():
        names = _unpack(row["names"])
        counts = np.array([np.append(from_planes(row[k], np.int64), 0) for k in KINDS])
    out = []
    for group, bucket, data in zip(*(asked.column(n).to_pylist() for n in REQUEST.names)):
        wanted = _unpack(data)
        at = np.searchsorted(names, wanted)
        at[np.append(names, np.uint64(0))[at] != wanted] = len(names)
        out.append((group, bucket, *(to_planes(c[at]) for c in counts)))
    return pa.Table.from_batches([_rows(out, REPLY)] if out else [], to_arrow_schema(REPLY))


def losses(documents: DataFrame, models: WordModels, text: str = "text", trained: bool = False, shares: int | None = None) -> DataFrame:
    """Add ``n_words`` and, for each model, the mean loss per word with all counts and without the document's own.

    ``trained`` says that the documents are those that the models were trained on.
    """
    taken = {f.name.lower() for f in LOSSES}
    kept = [f for f in documents.schema if f.name.lower() not in taken]
    schema = T.StructType([*kept, *LOSSES])
    arrow = to_arrow_schema(schema)
    buckets, vocabulary, totals = models.buckets, models.vocabulary, models.words
    # By content, so that a group is the same whenever it is read; copies of a text spread by their other columns.
    plain = [F.col(f.name) for f in kept if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType))]
    group = F.pmod(F.xxhash64(*plain), F.lit(shares or shares_of(documents, text)).cast("long"))
    grouped = documents.select(*[f.name for f in kept], group.alias("_group")).groupBy("_group")

    def ask(key: tuple, rows: pa.Table) -> pa.Table:
        names = _group_names(rows.column(text))[0]
        out = [(key[0].as_py(), bucket, _pack(names[a:b])) for bucket, a, b in in_buckets(names, buckets)]
        return pa.Table.from_batches([_rows(out, REQUEST)])

    def compute(rows: pa.Table, replies: pa.Table) -> pa.Table:
        _, found, pair, first = _group_names(rows.column(text))
        # Buckets are ranges of names, so their replies in order are the counts of the sorted names.
        told = replies.sort_by("bucket")
        counts = [np.concatenate([from_planes(x, np.int64) for x in told.column(k).to_pylist()]) for k in KINDS]
        n_words = np.diff(first)
        of = np.repeat(np.arange(len(n_words)), n_words)
        starts = first[:-1][n_words > 0]
        word, before = found[1:], found[:-1].copy()
        before[starts] = found[0]
        own_word, own_pair = _within(of, word), _within(of, pair)
        own_before = np.roll(own_word, 1)
        own_before[starts] = 1
        common = (1 - EVEN_SHARE) * (counts[2][word] - trained * own_word) / np.maximum(totals[2] - trained * n_words[of], 1) + EVEN_SHARE / vocabulary
        made = [pa.array(n_words, pa.int64())]
        for count, total in zip(counts[:2], totals):
            means = []
            for own in (0, 1):
                # A document that this model never counted has no loss without its own counts; what comes out isn't used.
                left = [np.maximum(x, 0) for x in (count[pair] - own * own_pair, count[before] - own * own_before, count[word] - own * own_word, total - own * n_words[of])]
                means.append(np.bincount(of, -np.log(_probability(*left, common)), len(n_words)) / np.maximum(n_words, 1))
            made.append(pa.StructArray.from_arrays([pa.array(x, pa.float64(), mask=n_words == 0) for x in means], names=["whole", "others"]))
        return pa.Table.from_arrays([*(rows.column(f.name) for f in kept), *made], schema=arrow)

    replies = grouped.applyInArrow(ask, REQUEST).groupBy("bucket").cogroup(models.table.groupBy("bucket")).applyInArrow(_answer, REPLY)
    return grouped.cogroup(replies.groupBy("_group")).applyInArrow(compute, schema)


def _judged(chosen: Column) -> list[Column]:
    """The result columns: each model's loss, without the own counts of documents that it counted."""
    target = F.when(chosen, F.col("_target.others")).otherwise(F.col("_target.whole"))
    background = F.when(~chosen, F.col("_background.others")).otherwise(F.col("_background.whole"))
    return [F.col("n_words"), target.alias("target_loss"), background.alias("background_loss"), (target - background).alias("loss_difference")]


def score(documents: DataFrame, models: WordModels, text: str = "text", chosen: str | None = None) -> DataFrame:
    """Add ``n_words``, both mean losses per word and their difference to every document.

    For documents that the models were trained on, ``chosen`` names the column
    that said how they count, so that none is scored by its own words. Leave it
    out for new documents. Copies of a text are documents of their own.

    Texts without words, and null ones, get 0 words and null losses. Input
    columns named like a result column are replaced. Rows may come back in
    another order.
    """
    taken = {"n_words", "target_loss", "background_loss", "loss_difference"}
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in taken]
    rows = losses(documents, models, text, trained=chosen is not None)
    return rows.select(*kept, *_judged(F.col(chosen) if chosen else F.lit(None).cast("boolean")))


def language_model_report(spark, folder: str) -> DataFrame:
    """Score every document against models of the documents labelled as good and as bad."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg((F.max("quality") == 1).alias("chosen"))
    # The same join for any size, so that the work grows evenly with the tables.
    labels, shares = labels.hint("shuffle_hash"), shares_of(documents)
    models = train(documents.join(labels, "doc_id", "left"), shares=shares)
    # Labels join the losses, so that texts move only once more.
    rows = losses(documents, models, trained=True, shares=shares).drop("text").join(labels, "doc_id", "left")
    return rows.select("doc_id", *_judged(F.col("chosen")))
