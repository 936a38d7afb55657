"""Find benchmark passages inside training documents.

Each task builds a suffix array over the words of its documents and looks up
every suffix of the benchmark in it by binary search, word by word. That gives
all verbatim matches with their places. Suffixes that begin alike are looked up
once, and their items are attached to the first place in each document only. So
a phrase that many items and documents repeat never turns into all its pairs.
Documents never move: the benchmark, read in blocks of bounded size, goes to them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.llm.batches import set_aside, with_columns
from dealscope.llm.words import NOT_ALPHANUMERIC, Words, spans_cover, window_names, window_starts

#: Bytes of benchmark text that tasks hold at once; a larger benchmark is searched block by block.
BLOCK_BYTES = 32_000_000

MATCH = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_word", T.IntegerType()),
        T.StructField("word", T.IntegerType()),
        T.StructField("words", T.IntegerType()),
    ]
)
SPAN = T.StructType([T.StructField("word", T.IntegerType()), T.StructField("words", T.IntegerType())])
RESULT = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("spans", T.ArrayType(SPAN)),
        T.StructField("matches", T.ArrayType(MATCH)),
    ]
)


class TestSuffixes:
    """The suffixes of a block of benchmark items, cut to the length that makes a match.

    ``groups`` has, per match length, the word numbers of each different suffix,
    where its occurrences begin in the lists that follow, and the item and the
    place there of each. Word numbers index the block's own vocabulary.
    """

    __test__ = False

    def __init__(self, item_ids: list[str], texts: list[str | None], width: int):
        words = Words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True)
        self.item_ids = item_ids
        self.vocabulary = np.unique(words.name)
        numbers = np.searchsorted(self.vocabulary, words.name) + 1
        counts = np.diff(words.first)
        self.groups = []
        for length in np.unique(np.minimum(counts[counts > 0], width)):
            here = np.minimum(counts, width) == length
            start, item = window_starts(words.first, int(length))
            start, item = start[here[item]], item[here[item]]
            order = np.argsort(window_names(words.name, int(length))[start], kind="stable")
            start, item = start[order], item[order]
            names = window_names(words.name, int(length))[start]
            first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
            rows = numbers[start[first][:, None] + np.arange(length)].astype(np.int32)
            self.groups.append((int(length), rows, np.append(first, len(start)), item, start - words.first[item]))

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Which words of the batch lie in a match, and matches as rows (text, item, place in item, word number in the batch, length).

        Of a suffix that a text has several times, only the first place is a row.
        """
        found, hit_words = [np.zeros((0, 5), np.int64)], np.zeros(len(words), bool)
        if not len(self.vocabulary) or not len(words):
            return hit_words, found[0]
        at = np.minimum(np.searchsorted(self.vocabulary, words.name), len(self.vocabulary) - 1)
        number = np.where(self.vocabulary[at] == words.name, at + 1, 0)
        # Words from each position on that the benchmark knows, up to the end of the text.
        stops = np.union1d(np.flatnonzero(number == 0), words.first)
        room = stops[np.searchsorted(stops, np.arange(len(number)), side="right").clip(max=len(stops) - 1)] - np.arange(len(number))
        room[number == 0] = 0
        text_of = words.text_of()
        for length, rows, begin, item, place in self.groups:
            suffixes = np.flatnonzero(room >= length)
            suffixes = suffixes[np.isin(number[suffixes], rows[:, 0])]
            if not len(suffixes):
                continue
            array = suffixes[np.lexsort([number[suffixes + k] for k in reversed(range(length))])]
            group, wanted, live = np.zeros(len(array), np.int64), np.zeros(len(rows), np.int64), np.arange(len(rows))
            for k in range(length):
                key = group * (len(self.vocabulary) + 1) + number[array + k]
                sought = wanted * (len(self.vocabulary) + 1) + rows[live, k]
                spot = np.searchsorted(key, sought).clip(max=len(key) - 1)
                hit = key[spot] == sought
                group = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
                live, wanted = live[hit], group[spot[hit]]
            low, high = np.searchsorted(group, wanted), np.searchsorted(group, wanted, side="right")
            times = high - low
            source = np.repeat(live, times)
            # Equal suffixes of the documents stand in the order of their places.
            word = array[_ranges(low, times)]
            hit_words |= spans_cover(len(words), word, length)
            first = np.ones(len(word), bool)
            first[1:] = (source[1:] != source[:-1]) | (text_of[word[1:]] != text_of[word[:-1]])
            word, source = word[first], source[first]
            times = begin[source + 1] - begin[source]
            word, at = np.repeat(word, times), _ranges(begin[source], times)
            found.append(np.column_stack([text_of[word], item[at], place[at], word, np.full(len(word), length)]))
        return hit_words, np.concatenate(found)


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``length`` of them, one range after the other."""
    return np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)


def longest(found: np.ndarray) -> np.ndarray:
    """Join matches that continue each other into the longest verbatim ones."""
    if not len(found):
        return found
    text, item, place, word, length = found.T
    found = found[np.lexsort([word, word - place, item, text])]
    text, item, place, word, length = found.T
    new = np.ones(len(found), bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (word[1:] - place[1:] != word[:-1] - place[:-1]) | (word[1:] != word[:-1] + 1)
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(found)) - 1
    out = found[begin].copy()
    out[:, 4] = word[last] + length[last] - word[begin]
    return out


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = 13,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans`` and ``matches`` to every document.

    Words are runs of letters and digits with A-Z in lower case. A match is
    ``width`` consecutive words of one item, or the whole item if it is shorter.
    ``n_hit`` counts words inside any match, and ``spans`` says where they are:
    first word, number of words. ``matches`` lists every item found, with the
    verbatim passages that the document shares with it: item, first word there,
    first word here, number of words. Passages run on as long as both texts do.
    One that the document repeats is listed where it comes first.

    Null or empty texts have no words and no matches; items without words match
    nothing; repeated documents each get their own row; an item id that occurs
    several times stands for all its texts. Input columns named like a result
    column are replaced.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("string").alias("passage")).where("passage is not null")
    total = items.agg(F.sum(F.octet_length("passage"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    out = documents.withColumns({"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "spans": F.array().cast(T.ArrayType(SPAN)), "matches": F.array().cast(T.ArrayType(MATCH))})
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "passage"), F.lit(blocks)) == k).collect()
        held = documents.sparkSession.sparkContext.broadcast(TestSuffixes([r["item"] for r in rows], [r["passage"] for r in rows], width))
        out = with_columns(out, text, RESULT, _matcher(held, text))
    return out


def _matcher(held, text: str):
    def match(part: pa.RecordBatch) -> list:
        suffixes = held.value
        words = Words(part.column(text), NOT_ALPHANUMERIC, lower=True)
        first = words.first
        matches = part.column("matches").to_pylist()
        hit, found = suffixes.search(words)
        for doc, item, place, word, length in longest(found).tolist():
            matches[doc].append({"item_id": suffixes.item_ids[item], "item_word": place, "word": word - int(first[doc]), "words": length})
        # Words that earlier blocks of the benchmark have hit.
        before = part.column("spans")
        spans = before.flatten()
        start = spans.field("word").to_numpy() + np.repeat(first[:-1], before.value_lengths().to_numpy())
        hit |= spans_cover(len(words), start, spans.field("words").to_numpy())
        return [np.diff(first), *_spans(hit, first), matches]

    return match


def _spans(hit: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """For each text, how many of its words are hit, and the stretches of those words."""
    edge = np.zeros(len(hit) + 1, bool)
    edge[first] = True
    before, after = np.append(False, hit[:-1]), np.append(hit[1:], False)
    start = np.flatnonzero(hit & (~before | edge[:-1]))
    end = np.flatnonzero(hit & (~after | edge[1:])) + 1
    offsets = np.searchsorted(start, first)
    text = np.repeat(np.arange(len(first) - 1), np.diff(offsets))
    spans = pa.StructArray.from_arrays([pa.array((start - first[text]).astype(np.int32)), pa.array((end - start).astype(np.int32))], names=["word", "words"])
    sums = np.append(0, np.cumsum(hit))
    return np.diff(sums[first]), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), spans)


def is_contaminated(least_share: float = 0.05) -> F.Column:
    """Whether matches cover at least ``least_share`` of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(least_share).cast("decimal(9,6)"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, least_share: float = 0.05, text: str = "text", **options) -> DataFrame:
    """The documents that benchmark passages do not make up to ``least_share`` or more, with their own columns."""
    plain, restored = set_aside(documents, text)
    return restored(benchmark_matches(plain, benchmark, text, **options).where(~is_contaminated(least_share)))


def contamination_report(spark, folder: str) -> DataFrame:
    """Words, hit words, items and the verdict for every document of a folder's tables."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = benchmark_matches(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
