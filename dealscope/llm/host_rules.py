"""Judge documents by their own quality rules and by how their host does on them.

Rules on single documents miss the better pages of a bad host: a link farm has
pages that just pass. So failures are counted by host. A host with few documents
says little about itself; its failure rates are therefore drawn towards those of
all hosts, by a beta prior whose mean and strength are estimated from the hosts
themselves. Documents of hosts that fail are dropped with them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.llm.batches import with_columns
from dealscope.llm.words import Words, mix, span_names, spans_cover, window_names, window_starts
from dealscope.session import materialise

SYMBOLS = "#*$%&|<>"
MEASURES = T.StructType(
    [T.StructField(n, T.LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")]
)

#: A document that breaks one of these is dropped whatever its host.
DOCUMENT_RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
#: Signs of a bad host; a single document may show them for good reasons.
HOST_RULES = {
    **DOCUMENT_RULES,
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "odd_words": "word_chars < 3 * n_words or word_chars > 10 * n_words",
}
#: A host fails if it breaks some rule in more than this share of its documents, after shrinking.
MOST_FAILING = 0.5
#: The prior weighs as much as this many documents at most, so that a large host is judged by its own.
STRONGEST_PRIOR = 100.0


def _again(names: np.ndarray) -> np.ndarray:
    """Which entries are equal to an earlier one."""
    _, first = np.unique(names, return_index=True)
    again = np.ones(len(names), bool)
    again[first] = False
    return again


def _in_text(names: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Names that only agree within one text."""
    return mix(names ^ mix(text.astype(np.uint64) + np.uint64(1)))


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the numbers that the rules read to every document.

    ``n_words`` and ``word_chars``: words (anything but white space) and their
    characters. ``n_symbols``: characters of ``#*$%&|<>``. ``n_lines``: lines with a
    word; ``n_dup_lines``: those equal to an earlier line of the text.
    ``n_repeat_words``: words inside three neighbouring words that the text has
    twice or more. Null and empty texts have 0 of everything. Input columns named
    like a result column are replaced.
    """

    def compute(part: pa.RecordBatch) -> list:
        words = Words(part.column(text))
        raw, at, first = words.raw, words.at, words.first

        def per_text(marks: np.ndarray, borders: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(marks)])[borders])

        letters = (raw & 0xC0) != 0x80
        letters &= spans_cover(len(raw), words.start, words.end - words.start)
        start, owner = window_starts(first, 3)
        three = _in_text(window_names(words.name, 3)[start], owner) if len(start) else np.zeros(0, np.uint64)
        _, which, times = np.unique(three, return_inverse=True, return_counts=True)
        repeated = spans_cover(len(words), start[times[which] > 1], 3)
        # Lines end at a line feed or with the text.
        ends = np.union1d(np.flatnonzero(raw == 10) + 1, at[1:])
        begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        filled = np.searchsorted(words.start, ends) > np.searchsorted(words.start, begins)
        begins, ends = begins[filled], ends[filled]
        feed = raw[ends - 1] == 10 if len(ends) else np.zeros(0, bool)
        line_text = np.searchsorted(at, begins, side="right") - 1
        lines = np.searchsorted(line_text, np.arange(len(part) + 1))
        duplicate = _again(_in_text(span_names(raw, begins, ends - feed), line_text))
        symbols = np.isin(raw, np.frombuffer(SYMBOLS.encode(), np.uint8))
        return [np.diff(first), per_text(letters, at), per_text(symbols, at), per_text(duplicate, lines), per_text(repeated, first), np.diff(lines)]

    return with_columns(documents, text, MEASURES, compute)


def host_verdicts(measured: DataFrame, host: str, rules: dict[str, str] = HOST_RULES, most_failing: float = MOST_FAILING) -> DataFrame:
    """One row per host: documents, the shrunk failure rate of each rule, and whether the host fails.

    The prior of a rule has the failure rate of all documents as its mean. Its
    strength follows from how far the hosts' rates differ beyond what chance
    gives in hosts of their sizes: hosts all alike give a strong prior, hosts
    that differ a weak one. Documents without a host are left out.
    """
    fails = [F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items()]
    hosts = measured.where(F.col(host).isNotNull() & (F.col(host) != "")).groupBy(host).agg(F.count("*").alias("n_documents"), *fails)
    n = F.col("n_documents").cast("double")
    squares = [F.sum(F.col(r).cast("double") ** 2 / n).alias(f"{r}_squares") for r in rules]
    totals = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(n * n).alias("nn"), *[F.sum(r).alias(r) for r in rules], *squares).first()
    rates = []
    for rule in rules:
        mean, strength = beta_prior(totals["hosts"], totals["n"], totals["nn"], totals[rule], totals[f"{rule}_squares"])
        rates.append(((F.col(rule) + F.lit(mean * strength)) / (n + F.lit(strength))).alias(f"{rule}_rate"))
    judged = hosts.select(host, "n_documents", *rates)
    return judged.withColumn("host_fails", F.greatest(*[F.col(f"{r}_rate") for r in rules], F.lit(0.0)) > most_failing)


def beta_prior(hosts: int, n: float | None, nn: float | None, failures: int | None, squares: float | None) -> tuple[float, float]:
    """Mean and strength (in documents) of the failure rates' distribution, by the method of moments.

    ``n`` and ``nn`` sum the hosts' document counts and their squares,
    ``squares`` sums failures squared by documents.
    """
    mean = failures / n if n else 0.0
    noise = mean * (1 - mean)
    if hosts < 2 or noise <= 0:
        return mean, 1.0
    spread = squares - n * mean * mean
    alike = (spread - noise * (hosts - 1)) / (noise * (n - nn / n - (hosts - 1))) if n - nn / n > hosts - 1 else 0.0
    return mean, min(STRONGEST_PRIOR, max(1.0, 1 / alike - 1)) if alike > 0 else STRONGEST_PRIOR


def judge(documents: DataFrame, host: str = "source", text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The measures of every document with ``base_failed``, ``host_fails`` and ``kept``.

    ``base_failed``: the document itself is too short or too repetitive.
    ``kept``: neither the document nor its host fails. Documents with a null or
    empty host are judged alone. Returns one row for each input row, repeated
    ones too, with the columns in ``keep`` and the host; no rows give no rows.
    """
    rows = documents.select(*[F.col(c) for c in keep], F.col(host).cast("string").alias("host"), F.col(text).alias("_text"))
    # Measured once, read for the hosts and again for the documents.
    measured = materialise(measure(rows, "_text").drop("_text"), "measured-documents")
    failing = host_verdicts(measured, "host").where("host_fails").select("host", "host_fails")
    failed = F.expr(" or ".join(DOCUMENT_RULES.values()))
    fails = F.coalesce("host_fails", F.lit(False))
    return measured.join(failing, "host", "left").select(
        *keep, "host", *MEASURES.names, failed.alias("base_failed"), fails.alias("host_fails"), (~failed & ~fails).alias("kept")
    )


def host_rule_report(spark, folder: str) -> DataFrame:
    """Measures and verdict of every document, its source taken as its host."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_fails"]
    return judge(documents).select(*columns)
