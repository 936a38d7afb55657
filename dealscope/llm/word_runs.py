"""Find words that repeat at once, again and again, and collapse them to one round.

A run is a stretch of words that repeats its first ``period`` words at least
four times: ``go go go go go go``, a menu pasted in a loop, a generator that got
stuck. Texts are judged on their own, so the work needs no shuffle.

Each task turns the suspicious parts of its texts into a grammar: the pair of
neighbours that occurs most often becomes a new symbol, until few symbols are
left. A run lies across the border between the two halves of some symbol. It is
looked for there once per symbol, however often the symbol occurs, and then
translated to every place where the symbol stands. Parts of one run that
several symbols report merge into the longest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dealscope.llm.batches import with_columns
from dealscope.llm.words import Words, mix, spans_cover, window_names, window_starts

#: A run holds its period this many times, and this many words, at least.
LEAST_TIMES = 4
LEAST_WORDS = 6
#: Pairs of a border and a period that are compared at once.
AT_ONCE = 2_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])
RESULT = T.StructType(
    [T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed_text", T.StringType())]
)


def _stretches(place: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch of consecutive places of one owner."""
    new = np.ones(len(place) + 1, bool)
    new[1:-1] = (place[1:] != place[:-1] + 1) | (owner[1:] != owner[:-1])
    borders = np.flatnonzero(new)
    return borders[:-1], borders[1:] - 1


def suspicious(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of all stretches that can hold a run, and the ``n + 1`` offsets of the stretches.

    In a run, any three neighbouring words occur three times or more. Most
    texts hold no stretch of six words like that, so they end here.
    """
    at = np.arange(len(names))
    for _ in range(4):
        start, owner = window_starts(first, 3)
        if not len(start):
            return at[:0], np.zeros(1, np.int64)
        three = mix(window_names(names[at], 3)[start] ^ mix(owner.astype(np.uint64) + np.uint64(1)))
        _, which, times = np.unique(three, return_inverse=True, return_counts=True)
        often = times[which] >= LEAST_TIMES - 1
        start, owner = start[often], owner[often]
        begin, last = _stretches(start, owner)
        long = last - begin >= LEAST_WORDS - 3
        low, size = start[begin[long]], last[long] - begin[long] + 3
        first = np.concatenate([[0], np.cumsum(size)])
        before = len(at)
        at = at[np.arange(first[-1]) - np.repeat(first[:-1] - low, size)]
        if len(at) == before:
            break
    return at, first


@dataclass
class Grammar:
    """Symbols for pairs of neighbours, and where they stand.

    Symbol ``i`` covers ``low[i]:high[i]`` in one of its places and its two
    halves meet at ``middle[i]``. ``symbol`` and ``place`` list all places.
    """

    low: np.ndarray
    middle: np.ndarray
    high: np.ndarray
    symbol: np.ndarray
    place: np.ndarray


def pair_up(names: np.ndarray, first: np.ndarray) -> Grammar:
    """Replace frequent pairs of neighbours by symbols until each stretch is one symbol.

    All pairs that occur more often than the pairs overlapping them are
    replaced in one round. When no pair is left that occurs twice, neighbours
    join in order, which keeps the grammar flat.
    """
    _, symbol = np.unique(names, return_inverse=True)
    symbol = symbol.astype(np.int64)
    known = int(symbol.max(initial=0)) + 1
    begin = np.arange(len(names))
    end = begin + 1
    stretch = np.repeat(np.arange(len(first) - 1), np.diff(first))
    rules, places, made = [], [], 0
    for round_ in range(10_000):
        inside = stretch[1:] == stretch[:-1]
        if not inside.any():
            break
        pair = symbol[:-1] * known + symbol[1:]
        _, which, times = np.unique(np.where(inside, pair, -1), return_inverse=True, return_counts=True)
        rank = np.where(inside & (times[which] > 1), times[which], 0).astype(np.int64)
        if rank.any() and round_ < 60:
            # Equally frequent pairs are told apart by a hash, so that the choice depends on the pair alone.
            rank = np.where(rank > 0, (rank << 24) + (mix(pair.astype(np.uint64)) >> np.uint64(40)).astype(np.int64), 0)
        else:
            rank = inside.astype(np.int64)
        edge = np.flatnonzero(np.concatenate([[True], rank[1:] != rank[:-1]]))
        height = rank[edge]
        around = np.concatenate([[0], height, [0]])
        top = (height > around[:-2]) & (height > around[2:])
        block = np.cumsum(np.isin(np.arange(len(rank)), edge, assume_unique=True)) - 1
        chosen = np.flatnonzero(top[block] & ((np.arange(len(rank)) - edge[block]) % 2 == 0))
        _, one, which = np.unique(pair[chosen], return_index=True, return_inverse=True)
        low, middle, high = begin[chosen], end[chosen], end[chosen + 1]
        rules.append((low[one], middle[one], high[one]))
        places.append((which + made, low))
        symbol[chosen] = which + known
        end[chosen] = high
        made, known = made + len(one), known + len(one)
        stays = np.ones(len(symbol), bool)
        stays[chosen + 1] = False
        symbol, begin, end, stretch = symbol[stays], begin[stays], end[stays], stretch[stays]
        # Numbers stay small enough to pair them up in 64 bits.
        values, symbol = np.unique(symbol, return_inverse=True)
        known = len(values)
    if not rules:
        return Grammar(*[np.zeros(0, np.int64)] * 5)
    return Grammar(*[np.concatenate(x) for x in zip(*rules)], *[np.concatenate(x) for x in zip(*places)])


class Spans:
    """Names of all spans of 1, 2, 4, ... words, to compare two stretches in a few steps."""

    def __init__(self, names: np.ndarray, longest: int):
        self.levels = [names]
        while 2 << (len(self.levels) - 1) <= longest:
            wide, half = self.levels[-1].copy(), 1 << (len(self.levels) - 1)
            wide[:-half] = mix(wide[:-half] * _STEP + self.levels[-1][half:])
            self.levels.append(wide)

    def same(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``a`` and ``b`` on are equal, up to ``most``; with ``back``, words before them."""
        equal = np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.levels))):
            width, names = 1 << level, self.levels[level]
            fits = np.flatnonzero(equal + width <= most)
            shift = -equal[fits] - width if back else equal[fits]
            equal[fits[names[a[fits] + shift] == names[b[fits] + shift]]] += width
        return equal


def _seeds(grammar: Grammar, names: np.ndarray, rules: np.ndarray):
    """Places next to a symbol's middle where a word comes back after one period, as (rule, place, period)."""
    low, middle, high = grammar.low[rules], grammar.middle[rules], grammar.high[rules]
    for room, right in ((high - middle, True), (middle - low, False)):
        # Two of the four rounds or more lie on one side of the middle.
        most = np.minimum(room // (LEAST_TIMES // 2), (high - low) // LEAST_TIMES)
        rule = np.repeat(np.arange(len(rules)), most)
        period = np.arange(len(rule)) - np.repeat(np.cumsum(most) - most, most) + 1
        place = middle[rule] if right else middle[rule] - 1 - period
        again = names[place] == names[place + period]
        yield rules[rule[again]], place[again], period[again]


def border_runs(grammar: Grammar, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs across the middle of each symbol, cut at its ends: symbol, start from its begin, length, period."""
    size = grammar.high - grammar.low
    spans = Spans(names, int(size.max(initial=1)))
    wanted = np.flatnonzero(size >= LEAST_WORDS)
    shares = np.searchsorted(np.cumsum(size[wanted]), np.arange(0, size[wanted].sum() + 1, AT_ONCE))
    found = [np.zeros((0, 4), np.int64)]
    for a, z in zip(shares, [*shares[1:], len(wanted)]):
        for rule, place, period in _seeds(grammar, names, wanted[a:z]):
            low, high = grammar.low[rule], grammar.high[rule]
            start = place - spans.same(place, place + period, place - low, back=True)
            length = place + spans.same(place, place + period, high - place - period) + period - start
            run = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
            found.append(np.column_stack([rule, start - low, length, period])[run])
    found = np.concatenate(found)
    found = found[np.lexsort(found.T[::-1])]
    # Of several periods of one stretch, the smallest counts.
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :3] != found[:-1, :3]).any(1)
    return tuple(found[new].T)


def find_runs(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of a batch as word position, length and period, ordered by position and period.

    ``names`` are the word names and ``first[i]:first[i + 1]`` the words of text ``i``.
    """
    at, offsets = suspicious(names, first)
    none = np.zeros(0, np.int64)
    if not len(at):
        return none, none, none
    names = names[at]
    grammar = pair_up(names, offsets)
    rule, shift, length, period = border_runs(grammar, names)
    # Every place of a symbol has all runs of the symbol.
    low, high = np.searchsorted(rule, grammar.symbol), np.searchsorted(rule, grammar.symbol, side="right")
    times = high - low
    run = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
    start, length, period = at[np.repeat(grammar.place, times) + shift[run]], length[run], period[run]
    # Runs of one period that lie in each other are parts of the longest one.
    order = np.lexsort([-length, start, period])
    start, length, period = start[order], length[order], period[order]
    reach = start + length + period * (at[-1] + 2)
    whole = np.ones(len(reach), bool)
    whole[1:] = np.maximum.accumulate(reach)[:-1] < reach[1:]
    start, length, period = start[whole], length[whole], period[whole]
    order = np.lexsort([period, start])
    return start[order], length[order], period[order]


def collapse_runs(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed_text`` to every document.

    Words are runs of anything but white space. ``runs`` lists every stretch of
    six words or more that repeats its first ``period`` words four times or
    more and can't be extended: number of its first word, words, and smallest
    period, ordered by start and period. ``collapsed_text`` has the words that
    no run repeats, joined by one blank.

    Null and empty texts have no words, no runs and an empty collapsed text.
    Repeated rows each get their own result. Input columns named like a result
    column are replaced.
    """

    def compute(part: pa.RecordBatch) -> list:
        words = Words(part.column(text))
        start, length, period = find_runs(words.name, words.first)
        gone = spans_cover(len(words), start + period, length - period)
        owner = np.searchsorted(words.first, start, side="right") - 1
        bounds = np.searchsorted(owner, np.arange(len(part) + 1))
        fields = [pa.array(x, pa.int64()) for x in (start - words.first[owner], length, period)]
        runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(fields, names=RUN.names))
        raw, at, texts = words.raw.tobytes(), words.at.tolist(), []
        for i, has_runs in enumerate((np.diff(bounds) > 0).tolist()):
            own = raw[at[i] : at[i + 1]].split()  # at the same white space
            if has_runs:
                dropped = gone[words.first[i] : words.first[i + 1]].tolist()
                own = [w for w, drop in zip(own, dropped) if not drop]
            texts.append(b" ".join(own).decode())
        return [pa.array(np.diff(words.first), pa.int64()), runs, pa.array(texts, pa.string())]

    return with_columns(documents, text, RESULT, compute)
