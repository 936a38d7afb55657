"""Group documents whose word shingles overlap, with parity sketches.

Adding a shingle to a sketch flips bits that its hash chooses. Shingles that two
documents share cancel out, so the bits in which their sketches differ never
outnumber the shingles in which the documents do. That bound works twice:

* Pigeonhole: the shingles of documents of like size are dealt to one more part
  than two similar documents can differ in. At least one part's parity is then
  equal, and equal parts bring the documents together. Where similar documents
  must have several equal parts, each leaves out as many of its most common ones
  as it can spare. So passages that many documents share bring few together.
* Filter: of the documents in such a group, only those whose whole sketches
  differ in few enough bits are compared shingle by shingle. A short sketch
  travels with every key; a finer one, as long as the document needs, checks
  the pairs that pass before any shingle sets are moved.

Equal shingle sets are one class from the start. Inside a group only a spanning
forest of promising pairs is compared first; other pairs follow only where that
has left them in different components. So large groups of copies never turn into
all their pairs, and no link that joins two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.llm.batches import parts, set_aside
from dealscope.llm.components import components
from dealscope.llm.ordering import release_shuffles, slices
from dealscope.llm.packing import from_planes, to_planes
from dealscope.llm.words import Words, mix, window_names
from dealscope.session import shared_dir

#: Shares in which many candidate pairs are checked, and what counts as many.
SHARES = 6
MANY_PAIRS = 1_000_000

#: 64-bit words in a whole sketch.
SKETCH = 4

#: Most documents of one group that are compared with each other in the first pass.
BLOCK = 2_000

#: ``even`` and ``odd`` say how many keys a document can spare at its even and at its odd level.
SHAPE = "id long, n_shingles long, sum long, parity long, even long, odd long"
#: Keys are cut to 48 bits and one that tells even levels from odd ones. They stand last: zero bytes next to each other compress.
KEY = "id long, key long"
SHARED_KEY = "id long, key long, holders long"
SET = "id long, size long, sketch binary, fine binary, names binary"
PAIR = "a long, b long"
LINK = "parent long, child long, excess long"


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle names of each text in order, one text after the other, and how many each has.

    A text of fewer than ``width`` words, but not none, has its whole sequence as its only shingle.
    """
    words = Words(texts, lower=True)
    counts = np.diff(words.first)
    names = np.append(window_names(words.name, width), np.zeros(min(width - 1, len(words)), np.uint64))
    text = words.text_of()
    fits = np.arange(len(words)) + width <= words.first[1:][text]
    for short in np.unique(counts[(counts > 0) & (counts < width)]).tolist():
        start = words.first[:-1][counts == short]
        names[start] = mix(window_names(words.name, short)[start] + np.uint64(short))
        fits[start] = True
    names, text = names[fits], text[fits]
    order = np.lexsort([names, text])
    names, text = names[order], text[order]
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
    return names[new], np.bincount(text[new], minlength=len(texts))


def _by_text(step: np.ufunc, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``step`` over the run of values of each text that has any, else 0."""
    out = np.zeros(len(counts), values.dtype)
    if len(values):
        out[counts > 0] = step.reduceat(values, (np.cumsum(counts) - counts)[counts > 0])
    return out


def _rows(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for part in parts(batch, "text"):
            yield part.column("id"), *shingles(part.column("text"), width)


def _set_names(names: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers that stand for each text's shingle set."""
    return np.column_stack([_by_text(np.add, mix(names), counts), _by_text(np.bitwise_xor, mix(~names), counts)]).view(np.int64)


class Sizes:
    """Size bands, and how many shingles similar documents of a band can differ in."""

    def __init__(self, percent: int):
        self.percent = percent
        self.step = 100 / percent * (1 + 1e-9)
        # Parts for each shingle that may differ: as many as leave a twentieth more filled in the shortest texts of a level.
        self.room, shortest = 1.05, (100 + percent) / max(100 - percent, 1e-9) / 2 / self.step**2
        for _ in range(20):
            self.room = min(1.05 / -np.expm1(-shortest / self.room), 2)

    def band(self, size: np.ndarray) -> np.ndarray:
        """Similar documents lie in one band or in neighbouring ones."""
        return np.floor(np.log(np.maximum(size, 1)) / np.log(self.step)).astype(np.int64)

    def most_different(self, sizes: np.ndarray) -> np.ndarray:
        """Shingles that only one of two similar documents has, at most, given the sum of their sizes."""
        return np.floor((100 - self.percent) * sizes / (100 + self.percent) + 1e-9).astype(np.int64)

    def of_level(self, level: np.ndarray) -> np.ndarray:
        """The same for a band and the one below it."""
        return self.most_different(2 * np.floor(self.step ** (level + 1.0) + 1e-6))

    def parts_of_level(self, level: np.ndarray) -> np.ndarray:
        """Parts to deal shingles to: more than can differ, with room for empty and for common ones."""
        differ = self.of_level(level)
        return np.where(differ > 0, 2 + np.floor(differ * self.room).astype(np.int64), 0)


def _filled_parts(names: np.ndarray, counts: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles dealt to each text's ``number`` of parts: names in use, where each part with any begins, its text and its place."""
    text = np.repeat(np.arange(len(counts)), counts)
    used = number[text] > 0
    names, text = names[used], text[used]
    part = (names >> np.uint64(32)) * number[text].astype(np.uint64) >> np.uint64(32)
    new = np.ones(len(names), bool)
    new[1:] = (part[1:] != part[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return names, first, text[first], part[first]


def spare_keys(names: np.ndarray, counts: np.ndarray, level: np.ndarray, sizes: Sizes) -> np.ndarray:
    """How many of its keys at a level each text can do without and still share one with every similar text."""
    owners = _filled_parts(names, counts, sizes.parts_of_level(level))[2]
    return np.maximum(np.bincount(owners, minlength=len(counts)) - sizes.of_level(level) - 1, 0)


def part_keys(names: np.ndarray, counts: np.ndarray, level: np.ndarray, sizes: Sizes) -> tuple[np.ndarray, np.ndarray]:
    """Parities of the parts of each text at its level, as keys, and the text of each.

    Empty parts say nothing. Texts with so many of them that an empty part could
    be the only match get keys for those as well.
    """
    differ, number = sizes.of_level(level), sizes.parts_of_level(level)
    names, first, owners, part = _filled_parts(names, counts, number)
    if not len(names):
        return np.zeros(0, np.uint64), owners
    salt = mix(level[owners].astype(np.uint64) * np.uint64(1 << 32) + part)
    keys, holder = mix(np.bitwise_xor.reduceat(mix(names), first) + salt), owners
    filled = np.bincount(holder, minlength=len(counts))
    for sparse in np.flatnonzero((number > 0) & (counts > 0) & (filled <= differ)).tolist():
        empty = np.setdiff1d(np.arange(number[sparse], dtype=np.uint64), part[holder == sparse])
        keys = np.append(keys, ~mix(np.uint64(level[sparse] << 32) + empty))
        owners = np.append(owners, np.full(len(empty), sparse))
    return keys, owners


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, cut so that no key is spread over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column("key").to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if held and held[-1].column("key")[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _shared_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose key several documents have, with the number of rows that have it."""
    for table in _runs(batches):
        keys = table.column("key").to_numpy()
        same = keys[1:] == keys[:-1]
        several = np.append(same, False) | np.append(False, same)
        first = np.flatnonzero(np.append(True, ~same))
        holders = np.repeat(np.diff(np.append(first, len(keys))), np.diff(np.append(first, len(keys))))
        yield from table.append_column("holders", pa.array(holders)).filter(pa.array(several)).to_batches()


def _excess(sketch: np.ndarray, size: np.ndarray, other: np.ndarray, other_size: np.ndarray, sizes: Sizes) -> np.ndarray:
    """Bits by which sketches are too far from each other; above 0 means not similar."""
    bits = np.bitwise_count(sketch ^ other).sum(1, dtype=np.int64)
    far = np.minimum(size, other_size) * 100 < np.maximum(size, other_size) * sizes.percent
    return np.where(far, 1 << 30, bits - sizes.most_different(size + other_size))


def _forest(sketch: np.ndarray, size: np.ndarray, sizes: Sizes) -> list[tuple[int, int, int]]:
    """A spanning forest of the pairs that may be similar, closest pairs first: parent, child and excess."""
    nearest, link = np.full(len(size), 1 << 29), np.zeros(len(size), np.int64)
    waits, out, one = np.ones(len(size), bool), [], 0
    for _ in range(len(size) - 1):
        waits[one] = False
        excess = _excess(sketch, size, sketch[one], size[one], sizes)
        closer = excess < nearest
        nearest[closer], link[closer] = excess[closer], one
        one = int(np.argmin(np.where(waits, nearest, 1 << 31)))
        if nearest[one] <= 0:
            out.append((int(link[one]), one, int(nearest[one])))
    return out


def _forest_of_blocks(sketch: np.ndarray, size: np.ndarray, sizes: Sizes) -> list[tuple[int, int, int]]:
    """The same for each block of a large group, with the group's first document in every block."""
    out = []
    for begin in range(1, len(size), BLOCK):
        at = np.append(0, np.arange(begin, min(begin + BLOCK, len(size))))
        out += [(int(at[x]), int(at[y]), excess) for x, y, excess in _forest(sketch[at], size[at], sizes)]
    return out


def _crossing(sketch: np.ndarray, size: np.ndarray, component: np.ndarray, sizes: Sizes) -> list[tuple[int, int, int]]:
    """All pairs that may be similar and lie in different components.

    One of the two is then outside the largest component, so only such documents are compared with all.
    """
    _, number, times = np.unique(component, return_inverse=True, return_counts=True)
    outside, out = number != np.argmax(times), []
    for one in np.flatnonzero(outside).tolist():
        other = (_excess(sketch, size, sketch[one], size[one], sizes) <= 0) & (number != number[one])
        other[:one] &= ~outside[:one]
        out += [(one, k, 0) for k in np.flatnonzero(other).tolist()]
    return out


def fine_sketches(names: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """A sketch for each text with at least twice as many bits as shingles, and a power of two of them."""
    bits = 1 << np.maximum(np.ceil(np.log2(np.maximum(2 * counts, 1))).astype(np.int64), 6)
    start = np.cumsum(bits) - bits
    at = np.repeat(start, counts) + (mix(names ^ np.uint64(1)) & np.repeat(bits - 1, counts).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(at, minlength=int(bits.sum())) & 1).astype(np.uint8))
    return [packed[a:b].tobytes() for a, b in zip((start // 8).tolist(), ((start + bits) // 8).tolist())]


def differing_bits(one: bytes, other: bytes) -> int:
    """Bits in which two fine sketches differ; the longer one is first folded onto the length of the shorter."""
    short, long = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    while len(long) > len(short):
        long = long[: len(long) // 2] ^ long[len(long) // 2 :]
    return int(np.bitwise_count(short ^ long).sum(dtype=np.int64))


def _promising(batches: Iterable[pa.RecordBatch], sizes: Sizes) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose fine sketches differ in few enough bits."""
    for batch in batches:
        most = sizes.most_different(batch.column("sizes").to_numpy())
        bits = [differing_bits(one, other) for one, other in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist())]
        yield batch.select(["a", "b"]).filter(pa.array(np.array(bits, np.int64) <= most))


def _packed(names: np.ndarray) -> bytes:
    """The upper 40 bits of sorted names: ample to tell the shingles of two documents apart."""
    return to_planes(names >> np.uint64(24))[: 5 * len(names)]


def _unpacked(data: bytes) -> np.ndarray:
    return from_planes(data + bytes(len(data) // 5 * 3), np.uint64)


def _similar(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose shingle sets are similar."""
    for batch in batches:
        good = []
        for one, other in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist()):
            one, other = _unpacked(one), _unpacked(other)
            common = len(np.intersect1d(one, other, assume_unique=True))
            good.append(100 * common >= percent * (len(one) + len(other) - common))
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def near_duplicates(documents: DataFrame, text: str = "text", key: str = "doc_id", width: int = 4, percent: int = 85) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` per cent or more.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest id that
    links lead to, for every row. Shingles are ``width`` consecutive words with
    A-Z in lower case. Texts without words and null texts have none and are
    linked with nothing. Rows that share an id are one document. A row without
    an id joins the documents with the same shingles, or has no component.
    """
    shared_dir(documents.sparkSession)
    sizes, number = Sizes(percent), slices(documents)
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def shape(batches):
        for ids, names, counts in _rows(batches, width):
            band = sizes.band(counts)
            spare = [spare_keys(names, counts, band + (band + odd) % 2, sizes) for odd in (0, 1)]
            columns = map(pa.array, (counts, *_set_names(names, counts).T, *spare))
            yield pa.RecordBatch.from_arrays([ids, *columns], names=["id", "n_shingles", "sum", "parity", "even", "odd"])

    shapes = rows.mapInArrow(shape, SHAPE).checkpoint()
    classes = shapes.where("n_shingles > 0").groupBy("n_shingles", "sum", "parity").agg(F.min("id").alias("first"), F.min("even").alias("even"), F.min("odd").alias("odd"))

    def keys(batches):
        for ids, names, counts in _rows(batches, width):
            # Of equal sets, one in each run of rows is enough to find its class by.
            ids = ids.to_numpy()
            _, first, same = np.unique(_set_names(names, counts), axis=0, return_index=True, return_inverse=True)
            least = np.full(len(first), np.iinfo(np.int64).max)
            np.minimum.at(least, same.reshape(-1), ids)
            chosen = np.zeros(len(ids), bool)
            chosen[first] = True
            names, counts = names[np.repeat(chosen, counts)], np.where(chosen, counts, 0)
            ids, band = least[same.reshape(-1)], sizes.band(counts)
            for level in (band, band + 1):
                found, owner = part_keys(names, counts, level, sizes)
                found = (found >> np.uint64(16) << np.uint64(1)).view(np.int64) + level[owner] % 2
                yield pa.RecordBatch.from_arrays([pa.array(ids[owner]), pa.array(found)], names=["id", "key"])

    found = rows.where("id is not null").mapInArrow(keys, KEY).repartition(number, "key").sortWithinPartitions("key", "id").mapInArrow(_shared_keys, SHARED_KEY)
    found = found.join(classes.select(F.col("first").alias("id"), "even", "odd"), "id").distinct().withColumn("level", F.col("key") % 2)
    commonest = F.row_number().over(Window.partitionBy("id", "level").orderBy(F.desc("holders"), "key"))
    spare = F.when(F.col("level") == 0, F.col("even")).otherwise(F.col("odd"))
    shared = found.withColumn("place", commonest).where(F.col("place") > spare).select("id", "key").checkpoint()
    del found
    release_shuffles(documents.sparkSession)

    def sets(batches):
        for ids, names, counts in _rows(batches, width):
            bits = np.zeros((len(counts), SKETCH * 64), np.int64)
            np.add.at(bits, (np.repeat(np.arange(len(counts)), counts), (mix(names ^ np.uint64(SKETCH)) % np.uint64(SKETCH * 64)).astype(np.int64)), 1)
            sketch = np.packbits((bits & 1).astype(np.uint8), axis=1)
            packed = [_packed(x) for x in np.split(names, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([ids, pa.array(counts), pa.array([x.tobytes() for x in sketch]), pa.array(fine_sketches(names, counts), pa.binary()), pa.array(packed, pa.binary())], names=["id", "size", "sketch", "fine", "names"])

    known = rows.join(shared.select("id").distinct().hint("shuffle_hash"), "id", "left_semi").mapInArrow(sets, SET).checkpoint()
    release_shuffles(documents.sparkSession)

    def pairs(grouped: DataFrame, choose) -> DataFrame:
        """Promising pairs of the documents that share a key: parent, child and excess."""

        def run(batches):
            for table in _runs(batches):
                keys, ids = table.column("key").to_numpy(), table.column("id").to_numpy()
                size, component = table.column("size").to_numpy(), table.column("component").to_numpy()
                sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(-1, SKETCH)
                borders = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
                # Most groups are of two documents; all of those at once.
                i = borders[:-1][np.diff(borders) == 2]
                excess = _excess(sketch[i], size[i], sketch[i + 1], size[i + 1], sizes)
                close = (excess <= 0) & (component[i] != component[i + 1])
                i, excess = i[close], excess[close]
                larger = np.flatnonzero(np.diff(borders) > 2)
                groups = zip(borders[larger].tolist(), borders[larger + 1].tolist())
                found = [(ids[g + x], ids[g + y], e) for g, j in groups for x, y, e in choose(sketch[g:j], size[g:j], component[g:j])]
                columns = np.concatenate([np.column_stack([ids[i], ids[i + 1], excess]), np.array(found, np.int64).reshape(-1, 3)]).T
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["parent", "child", "excess"])

        return grouped.repartition(number, "key").sortWithinPartitions("key", "id").mapInArrow(run, LINK).where("parent <> child")

    def similar(found: DataFrame) -> DataFrame:
        def both(pairs: DataFrame, column: str) -> DataFrame:
            one = known.select(F.col("id").alias("a"), F.col("size").alias("n"), F.col(column).alias("one"))
            other = known.select(F.col("id").alias("b"), F.col("size").alias("m"), F.col(column).alias("other"))
            return pairs.join(one, "a").join(other, "b").select("a", "b", (F.col("n") + F.col("m")).alias("sizes"), "one", "other")

        each = found.select(F.least("parent", "child").alias("a"), F.greatest("parent", "child").alias("b")).distinct().checkpoint()
        release_shuffles(documents.sparkSession)
        # Pairs get the longer sketches of both documents. Share by share, a fraction of them is on disk at once.
        shares, close = SHARES if each.count() > MANY_PAIRS else 1, []
        for share in range(shares):
            some = each.where(F.pmod(F.xxhash64("a", "b"), F.lit(shares)) == share)
            close.append(both(some, "fine").mapInArrow(lambda x: _promising(x, sizes), PAIR).checkpoint())
            release_shuffles(documents.sparkSession)
        return both(reduce(DataFrame.union, close), "names").mapInArrow(lambda x: _similar(x, percent), PAIR)

    sketched = shared.join(known.drop("fine", "names"), "id")
    forest = pairs(sketched.withColumn("component", F.col("id")), lambda s, n, c: _forest_of_blocks(s, n, sizes))
    links = similar(forest).checkpoint()
    release_shuffles(documents.sparkSession)
    joined = components(links)
    # Pairs that the forest has left in different components.
    placed = sketched.join(joined.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    more = similar(pairs(placed, lambda s, n, c: _crossing(s, n, c, sizes))).checkpoint()
    release_shuffles(documents.sparkSession)
    if not more.isEmpty():
        joined = components(links.union(more))
    named = classes.join(joined.withColumnRenamed("node", "first"), "first", "left").withColumn("component", F.coalesce("component", "first"))
    result = shapes.join(named.drop("first", "even", "odd"), ["n_shingles", "sum", "parity"], "left")
    return result.select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Of equal texts with that id one stays. Different texts with one id all stay
    if one of them does, and so do rows without an id.
    """
    kept = near_duplicates(documents, key=key, text=text, **options).where(F.col(key) == F.col("component_id")).select(key).distinct()
    plain, restored = set_aside(documents, key, text)
    # Joined by shuffle, texts stay where the removal of repeats needs them and move only once.
    one = plain.withColumn("_text_name", F.xxhash64(text)).join(kept.hint("shuffle_hash"), key, "left_semi").dropDuplicates([key, "_text_name"])
    return restored(one).union(documents.where(F.col(key).isNull()))


def near_duplicate_report(spark, folder: str) -> DataFrame:
    """Shingle count and group of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
