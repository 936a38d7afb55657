"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over lower-case letters and
word borders. The models share one table: n-grams sorted by their hash, with one
log probability per language. A text gets the language with the lowest
cross-entropy per character. Texts far above the cross-entropy that is usual for
their language and length are rejected.

Training reads a bounded sample of labelled rows; prediction reads whole texts.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.llm.batches import parts, set_aside, with_columns
from dealscope.llm.words import window_names

#: Characters in the longest n-gram.
ORDER = 4
#: Labelled documents per language that the models are fitted on (expected number).
SAMPLE = 1500
#: Bytes of text, and characters of it, that a task scores at once.
AT_ONCE = 1_000_000
PIECE = 250_000
#: Standard deviations above the usual cross-entropy at which a text is rejected.
REJECT_AT = 8.0

UNKNOWN = "und"

RESULT = T.StructType(
    [
        T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("cross_entropy", T.DoubleType()),
        T.StructField("rejected", T.BooleanType()),
    ]
)


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _characters(texts: pa.Array, order: int = ORDER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters of all texts, other runs made one blank, with ``order - 1`` blanks before each text.

    Returns the code points, the ``n + 1`` borders of the texts, and the letters in each.
    """
    pad = " " * (order - 1)
    padded = [pad + (t or "").lower() + " " for t in texts.to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    borders = np.concatenate([[0], np.cumsum([len(t) for t in padded])]).astype(np.int64)
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first blank after a word
    for k in range(order - 1):
        keep[borders[:-1] + k] = True
    codes = np.where(letter, codes, 32)[keep]
    ends = np.concatenate([[0], np.cumsum(keep)])
    letters = np.concatenate([[0], np.cumsum(letter)])
    return codes.astype(np.uint64), ends[borders], np.diff(letters[borders])


def _own_windows(borders: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every n-gram that lies in one text, and how many each text has."""
    counts = np.maximum(np.diff(borders) - order + 1, 0)
    return np.arange(counts.sum()) + np.repeat(borders[:-1] - (np.cumsum(counts) - counts), counts), counts


class CharacterModels:
    """Kneser-Ney models of several languages over one set of n-grams.

    ``names[n]`` holds the sorted hashes of the n-grams, ``log_p[n]`` one row of
    log probabilities for each, and ``back_off[n]`` the log weight that each
    n-gram, as a context, leaves to shorter ones.
    """

    def __init__(self, counts: dict[tuple[str, str], int], order: int = ORDER):
        self.order = order
        self.languages = sorted({language for language, _ in counts})
        column = {language: i for i, language in enumerate(self.languages)}
        width = len(self.languages)
        grams: list[dict[str, int]] = [{} for _ in range(order + 1)]
        for _, gram in counts:
            grams[order].setdefault(gram, len(grams[order]))
        for n in range(order, 0, -1):
            for gram in grams[n]:
                grams[n - 1].setdefault(gram[1:], len(grams[n - 1]))
                grams[n - 1].setdefault(gram[:-1], len(grams[n - 1]))
        seen = np.zeros((len(grams[order]), width))
        for (language, gram), count in counts.items():
            seen[grams[order][gram], column[language]] += count
        occurrences = {order: seen}
        shorter, context = {}, {}
        for n in range(order, 0, -1):
            shorter[n] = np.array([grams[n - 1][g[1:]] for g in grams[n]], np.int64)
            context[n] = np.array([grams[n - 1][g[:-1]] for g in grams[n]], np.int64)
            # Below the top order, an n-gram counts once for each different character before it.
            occurrences[n - 1] = np.zeros((len(grams[n - 1]), width))
            np.add.at(occurrences[n - 1], shorter[n], occurrences[n] > 0)
        p = np.full((1, width), 1.0 / (len(grams[1]) + 1))
        self.names, self.log_p, self.back_off = {}, {0: np.log(p)}, {}
        for n in range(1, order + 1):
            c = occurrences[n]
            once, twice = (c == 1).sum(0), (c == 2).sum(0)
            discount = np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5).clip(0.1, 0.9)
            total, kinds = np.zeros((len(grams[n - 1]), width)), np.zeros((len(grams[n - 1]), width))
            np.add.at(total, context[n], c)
            np.add.at(kinds, context[n], c > 0)
            left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            p = np.maximum(c - discount, 0) / np.maximum(total, 1)[context[n]] + left[context[n]] * p[shorter[n]]
            self.log_p[n] = np.log(p)
            self.back_off[n - 1] = np.log(left)
            codes = np.array([ord(x) for g in grams[n] for x in g], np.uint64)
            self.names[n] = window_names(codes, n)[::n]
        for n in range(1, order + 1):
            by_name = np.argsort(self.names[n])
            self.names[n] = self.names[n][by_name]
            self.log_p[n] = self.log_p[n][by_name].astype(np.float32)
            if n < order:
                self.back_off[n] = self.back_off[n][by_name]
        #: Usual cross-entropy and its spread per character, for each language; sharpness of the score.
        self.usual = np.zeros(width)
        self.spread = np.full(width, np.inf)
        self.sharpness = 1.0

    def _find(self, n: int, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.names[n], names).clip(max=len(self.names[n]) - 1)
        return at, self.names[n][at] == names

    def cross_entropy(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean nats per character of each text under each language, and the letters of each text."""
        codes, borders, letters = _characters(texts, self.order)
        start, counts = _own_windows(borders, self.order)
        text = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        total = np.zeros((len(counts), len(self.languages)))
        # However long a text is, the numbers for each of its characters are summed up piece by piece.
        for a in range(0, len(start), PIECE):
            here, of = start[a : a + PIECE], text[a : a + PIECE]
            log_p = self._log_p(codes[here[0] : here[-1] + self.order], here - here[0])
            first = np.flatnonzero(np.diff(of, prepend=-1))
            total[of[first]] -= np.add.reduceat(log_p, first, axis=0, dtype=np.float64)
        return total / np.maximum(counts, 1)[:, None], letters

    def _log_p(self, codes: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Log probability of the last character of each n-gram under each language."""
        at, found = self._find(self.order, window_names(codes, self.order)[start])
        log_p = self.log_p[self.order][at]
        missing = np.flatnonzero(~found)
        log_p[missing] = 0
        for n in range(self.order - 1, -1, -1):
            if not len(missing):
                break
            if n == 0:
                log_p[missing] += self.log_p[0] + self.back_off[0]
                break
            begin = start[missing] + self.order - 1 - n
            names = window_names(codes, n)
            at, found = self._find(n, names[begin])
            log_p[missing[found]] += self.back_off[n][at[found]]
            at, found = self._find(n, names[begin + 1])
            log_p[missing[found]] += self.log_p[n][at[found]]
            missing = missing[~found]
        return log_p

    def calibrate(self, entropy: np.ndarray, letters: np.ndarray, labels: list[str]) -> None:
        """Fit the usual cross-entropy of each language and the sharpness of the score.

        The arguments are the results of ``cross_entropy`` for labelled texts, and their labels.
        """
        label = np.array([self.languages.index(x) if x in self.languages else -1 for x in labels])
        good = (letters > 0) & (label >= 0)
        for k in range(len(self.languages)):
            own = entropy[good & (label == k), k]
            if len(own) > 1:
                self.usual[k] = np.median(own)
                self.spread[k] = np.sqrt(np.mean((own - self.usual[k]) ** 2 * letters[good & (label == k)])) + 0.05
        if good.any():
            losses = {s: -np.log(self._shares(entropy[good], letters[good], s)[np.arange(good.sum()), label[good]] + 1e-9).mean() for s in 2.0 ** np.arange(-4, 5)}
            self.sharpness = min(losses, key=losses.get)

    def _shares(self, entropy: np.ndarray, letters: np.ndarray, sharpness: float) -> np.ndarray:
        weight = np.exp(-(entropy - entropy.min(1, keepdims=True)) * np.sqrt(letters)[:, None] * sharpness)
        return weight / weight.sum(1, keepdims=True)

    def predict(self, texts: pa.Array) -> list[list]:
        """Language, score, cross-entropy and rejection of each text."""
        if not self.languages:
            return [[UNKNOWN] * len(texts), [0.0] * len(texts), [None] * len(texts), [True] * len(texts)]
        entropy, letters = self.cross_entropy(texts)
        best = entropy.argmin(1)
        lowest = entropy[np.arange(len(best)), best]
        score = self._shares(entropy, letters, self.sharpness).max(1)
        usual = self.usual[best]
        # Far off for this language and length, and nearer to random letters than to the language.
        far = (lowest > usual + REJECT_AT * self.spread[best] / np.sqrt(np.maximum(letters, 1))) & (lowest > (usual - self.log_p[0][0, 0]) / 2)
        blank = letters == 0
        return [
            [UNKNOWN if b else self.languages[k] for b, k in zip(blank, best)],
            np.where(blank, 0.0, score).tolist(),
            [None if b else float(x) for b, x in zip(blank, lowest)],
            (far | blank).tolist(),
        ]


MEASURED = T.StructType([T.StructField("entropy", T.ArrayType(T.DoubleType())), T.StructField("letters", T.LongType())])
GRAM_COUNT = T.StructType([T.StructField("language", T.StringType()), T.StructField("gram", T.StringType()), T.StructField("n", T.LongType())])


def _count_grams(batches):
    for batch in batches:
        for part in parts(batch, "text", AT_ONCE):
            languages = np.array(part.column("language").to_pylist())
            for language in np.unique(languages):
                codes, borders, _ = _characters(part.column("text").filter(pa.array(languages == language)))
                start, _ = _own_windows(borders, ORDER)
                _, first, n = np.unique(window_names(codes, ORDER)[start], return_index=True, return_counts=True)
                at = start[first]
                grams = ["".join(map(chr, codes[i : i + ORDER].tolist())) for i in at.tolist()]
                yield pa.RecordBatch.from_arrays([pa.array([str(language)] * len(grams)), pa.array(grams, pa.string()), pa.array(n, pa.int64())], names=GRAM_COUNT.names)


def train(labelled: DataFrame, text: str = "text", language: str = "lang", sample: int = SAMPLE) -> CharacterModels:
    """Fit one model per language on about ``sample`` labelled documents of each.

    Rows without text or language are left out. Four fifths of the sample give
    the n-gram counts, the rest the usual cross-entropies. Without any rows the
    result knows no language.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(language).cast("string").alias("language")).where("text is not null and language is not null")
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    chosen = rows.sampleBy("language", {k: min(1.0, sample / n) for k, n in sizes.items()}, seed=11)
    kept_back = F.crc32("text") % 5 == 0
    counted = chosen.where(~kept_back).mapInArrow(_count_grams, GRAM_COUNT).groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow()
    models = CharacterModels({(a, b): n for a, b, n in zip(*(c.to_pylist() for c in counted.columns))})
    if not models.languages:
        return models
    held = labelled.sparkSession.sparkContext.broadcast(models)

    def measured(part: pa.RecordBatch) -> list:
        entropy, letters = held.value.cross_entropy(part.column("text"))
        return [entropy.tolist(), letters]

    # Tasks read the texts; the driver gets a few numbers for each of a bounded sample.
    checks = with_columns(chosen.where(kept_back), "text", MEASURED, measured, AT_ONCE).drop("text").toArrow()
    if checks.num_rows:
        entropy, letters = np.array(checks.column("entropy").to_pylist()), checks.column("letters").to_numpy()
        models.calibrate(entropy, letters, checks.column("language").to_pylist())
    return models


def identify(documents: DataFrame, models: CharacterModels, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` to every document.

    Null texts and texts without letters get ``und``, score 0, and count as
    rejected. Input columns named like a result column are replaced.
    """
    held = documents.sparkSession.sparkContext.broadcast(models)
    return with_columns(documents, text, RESULT, lambda part: held.value.predict(part.column(text)), AT_ONCE)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The fifth of all documents that training never reads."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def keep_identified(documents: DataFrame, models: CharacterModels) -> DataFrame:
    """The documents whose language is recognised, with their own columns."""
    plain, restored = set_aside(documents, "text")
    return restored(identify(plain, models).where(~F.col("rejected")))


def language_report(spark, folder: str) -> DataFrame:
    """Predicted language of every document, by models fitted on the documents that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    models = train(documents.where(~F.coalesce(held_out(), F.lit(True))))
    found = identify(documents.select("doc_id", "text", held_out().alias("held_out")), models)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected", "cross_entropy")
