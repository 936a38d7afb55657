"""Severity of toxic language by cumulative-link ordinal regression.

One weight vector over sparse text features serves all severity grades; ordered
thresholds split its score into grades. The result is the expected grade of
each document. Features are the distinct words of a text and their beginnings,
hashed, scaled so that long and short texts compare.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.llm.batches import with_columns
from dealscope.llm.words import _LOWER, NOT_ALPHANUMERIC, Words, span_names

FEATURES = 1 << 18
#: Bytes of a word that make its beginning, which related forms share.
STEM = 6
#: Labelled documents per class that the model is fitted on (expected number).
SAMPLE = 3000
STEPS = 150

RESULT = T.StructType(
    [
        T.StructField("severity", T.DoubleType()),
        T.StructField("p_toxic", T.DoubleType()),
        T.StructField("is_toxic", T.BooleanType()),
    ]
)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of each text, one after the other, and how many each has."""
    words = Words(texts, NOT_ALPHANUMERIC, lower=True)
    stems = span_names(_LOWER[words.raw], words.start, np.minimum(words.end, words.start + STEM))
    pair = np.concatenate([words.name, ~stems]) % np.uint64(FEATURES)
    text = np.tile(words.text_of(), 2).astype(np.uint64)
    pair = np.unique(text * np.uint64(FEATURES) + pair)
    return (pair % np.uint64(FEATURES)).astype(np.int64), np.bincount((pair // np.uint64(FEATURES)).astype(np.int64), minlength=len(texts))


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    upto = np.concatenate([[0.0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return (upto[ends] - upto[ends - counts]) / np.sqrt(np.maximum(counts, 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def evidence(features: np.ndarray, counts: np.ndarray, toxic: np.ndarray, smoothing: float = 10.0, least: float = 0.7) -> np.ndarray:
    """How strongly each feature speaks for (above 0) or against toxicity.

    The cube of the smoothed log ratio of document counts: features that are
    rare or about as common on both sides get 0 and leave the model.
    """
    share = toxic.mean()
    side = toxic[np.repeat(np.arange(len(counts)), counts)]
    inside, outside = (np.bincount(features[x], minlength=FEATURES) for x in (side, ~side))
    ratio = np.log((inside + smoothing * share) / (outside + smoothing * (1 - share)) * (1 - share) / share)
    return np.where(np.abs(ratio) > least, ratio**3, 0.0)


class _Steps:
    """Gradient steps with momentum, scaled by the recent size of each coordinate's gradient."""

    def __init__(self, size: int):
        self.mean, self.square, self.taken = np.zeros(size), np.zeros(size), 0

    def __call__(self, gradient: np.ndarray, rate: float = 0.1) -> np.ndarray:
        self.taken += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.99 * self.square + 0.01 * gradient**2
        return rate * self.mean / (1 - 0.9**self.taken) / (np.sqrt(self.square / (1 - 0.99**self.taken)) + 1e-4)


class SeverityModel:
    """Shared feature weights and one threshold below each grade above 0."""

    def __init__(self, grades: int):
        self.weights = np.zeros(FEATURES)
        self.thresholds = np.arange(grades - 1) + 1.0

    def fit(self, features: np.ndarray, counts: np.ndarray, grade: np.ndarray, penalty: float = 1e-4) -> SeverityModel:
        """Maximise the likelihood of the grades. Each text is a run of ``counts`` feature numbers.

        Weights are learned as multiples of each feature's evidence.
        """
        strength = evidence(features, counts, grade > 0)
        text, value = np.repeat(np.arange(len(counts)), counts), np.repeat(1 / np.sqrt(np.maximum(counts, 1)), counts) * strength[features]
        used, number = np.unique(features[value != 0], return_inverse=True)
        text, value = text[value != 0], value[value != 0]
        multiple, weight_step, threshold_step = np.zeros(len(used)), _Steps(len(used)), _Steps(len(self.thresholds))
        rows = np.arange(len(grade))
        for _ in range(STEPS):
            above = _sigmoid(np.bincount(text, multiple[number] * value, len(grade))[:, None] - self.thresholds)
            # Probability of at least each grade, from certainty at 0 to none past the last.
            ladder = np.column_stack([np.ones(len(grade)), above, np.zeros(len(grade))])
            slope = ladder * (1 - ladder)
            p = np.maximum(ladder[rows, grade] - ladder[rows, grade + 1], 1e-9)
            low, high = slope[rows, grade] / p, slope[rows, grade + 1] / p
            by_weight = np.bincount(number, (high - low)[text] * value, len(used)) / len(grade) + penalty * multiple
            by_threshold = np.array([low[grade == k].sum() - high[grade == k - 1].sum() for k in range(1, len(self.thresholds) + 1)]) / len(grade)
            multiple -= weight_step(by_weight)
            self.thresholds = np.sort(self.thresholds - threshold_step(by_threshold))
        self.weights[used] = multiple * strength[used]
        return self

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Expected grade, probability of any toxicity, and whether that is the likelier case."""
        features, counts = _features(texts)
        above = _sigmoid(_sums(self.weights[features], counts)[:, None] - self.thresholds)
        above[counts == 0] = 0
        return [above.sum(1), above[:, 0], above[:, 0] > 0.5]


def severity_grades(features: np.ndarray, counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades 0 to 3 for documents that are only marked toxic or not.

    Toxic documents are graded by thirds of how densely they use features that
    are at least ten times as common in toxic documents as in others.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    inside = np.bincount(features[toxic[text]], minlength=FEATURES)
    outside = np.bincount(features[~toxic[text]], minlength=FEATURES)
    marks = (inside >= 3) & (inside / max(toxic.sum(), 1) > 10 * (outside + 0.5) / max((~toxic).sum(), 1))
    density = _sums(marks[features].astype(float), counts)
    cuts = np.quantile(density[toxic], [1 / 3, 2 / 3]) if toxic.any() else [0, 0]
    return np.where(toxic, 1 + np.searchsorted(cuts, density), 0)


def train(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", toxic: str = "toxic", sample: int = SAMPLE) -> SeverityModel:
    """Fit the model on about ``sample`` toxic and twice as many other labelled documents.

    Rows with a null text, key or label are left out. Without both kinds of
    documents every text gets severity close to 0.
    """
    known = labels.select(F.col(key).alias("_key"), (F.col(toxic) > 0).cast("int").alias("_toxic")).where("_key is not null and _toxic is not null")
    sizes = {r["_toxic"]: r["count"] for r in known.groupBy("_toxic").count().collect()}
    chosen = known.sampleBy("_toxic", {k: min(1.0, sample * (2 - k) / n) for k, n in sizes.items()}, seed=5)
    rows = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text")).where("_text is not null").join(F.broadcast(chosen), "_key")
    found = T.StructType([T.StructField("_features", T.BinaryType())])

    def numbers(part: pa.RecordBatch) -> list:
        features, counts = _features(part.column("_text"))
        return [[x.astype(np.int32).tobytes() for x in np.split(features, np.cumsum(counts)[:-1])]]

    held = with_columns(rows, "_text", found, numbers).select("_toxic", "_features").toArrow()
    lists = [np.frombuffer(x, np.int32) for x in held.column("_features").to_pylist()]
    flags = np.array(held.column("_toxic").to_pylist(), dtype=bool)
    model = SeverityModel(4)
    if flags.any() and not flags.all():
        features, counts = np.concatenate(lists).astype(np.int64), np.array([len(x) for x in lists])
        model.fit(features, counts, severity_grades(features, counts, flags))
    return model


def score_severity(documents: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """Add ``severity`` (expected grade, 0 to 3), ``p_toxic`` and ``is_toxic`` to every document.

    Null texts and texts without words have severity 0. Input columns named
    like a result column are replaced.
    """
    held = documents.sparkSession.sparkContext.broadcast(model)
    return with_columns(documents, text, RESULT, lambda part: held.value.predict(part.column(text)))


def toxicity_report(spark, folder: str) -> DataFrame:
    """Expected severity and verdict for every document, by a model fitted on the labelled ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_severity(documents, model).drop("text")
