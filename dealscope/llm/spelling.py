"""Group spelling variants: point each rare word to the frequent word it is a typing error of.

Two words are near if one inserted, deleted or replaced character turns one
into the other. Near words are found by a join on parts of words. One word
contributes two disjoint chunks, its halves; the other one contributes what it
has in the same positions, at most one further right. A single edit spares one
half. As thousands of words can share a half, a chunk is joined together with
that half of the rest that the edit spares too. What remains is verified.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.session import materialise

#: Letters that words are made of: A to Z and the accented Latin ones.
LETTERS = "A-Za-zÀ-ÿ"


def word_counts(documents: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """Words of at least ``least_length`` letters with their occurrences ``n``, A-Z in lower case."""
    long_runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    words = documents.select(F.explode(long_runs).alias("word"))
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return words.groupBy(lower.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _chunk_keys(length: Column, shift: int) -> Column:
    """Four keys of a word: each leaves out one quarter of the positions of a word of ``length``.

    What stays is a whole half and one half of the other half. With ``shift``
    1, the word is one letter longer and the left-out part holds it.
    """
    borders = [F.lit(0), F.floor(length / 4), F.floor(length / 2), F.floor(length * 3 / 4), length]
    keys = []
    for part, (low, high) in enumerate(zip(borders, borders[1:])):
        rest = F.concat(F.substring("word", F.lit(1), low.cast("int")), F.substring("word", (high + 1 + shift).cast("int"), length.cast("int")))
        keys.append(F.struct(F.lit(part).alias("part"), length.cast("int").alias("length"), rest.alias("rest")))
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, in both directions: ``word``, ``near`` and the occurrences ``near_n``."""
    length = F.char_length("word")
    own = words.select(F.explode(_chunk_keys(length, 0)).alias("key"), "word", "n")
    longer = words.select(F.explode(_chunk_keys(length - 1, 1)).alias("key"), "word", "n")
    other = own.withColumn("longer", F.lit(False)).union(longer.withColumn("longer", F.lit(True)))
    other = other.select("key.*", F.col("word").alias("b"), F.col("n").alias("b_n"), "longer")
    own = own.select("key.*", F.col("word").alias("a"), F.col("n").alias("a_n"))
    pairs = own.join(other, ["part", "length", "rest"]).where((F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    # An edit inside a double letter can lie in either of two quarters.
    pairs = pairs.select("a", "a_n", "b", "b_n").distinct()
    ways = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return pairs.select(F.inline(ways))


def roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` by following ``form``.

    Each round doubles the steps taken. A form is ten times as frequent as its
    word or more, so chains are short.
    """
    chains = forms.where("form is not null").select("word", F.col("form").alias("root"), "n")
    most = chains.agg(F.max("n")).first()[0]
    chains = chains.drop("n")
    # From the most frequent word that has a form, as many steps back as its count has digits.
    for _ in range(math.ceil(math.log2(len(str(most)) + 1)) if most else 0):
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        chains = chains.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return chains


def spelling_variants(documents: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2, least_ratio: int = 10) -> DataFrame:
    """Every word of the documents with the word it is probably a misspelling of.

    ``form`` is the most frequent near word (of equally frequent ones the first
    in code-point order) if it occurs at least ``least_ratio`` times as often,
    else null; ``form_n`` are its occurrences. ``root`` follows forms to the last
    one and is the word itself without a form. ``n`` are the word's occurrences
    and ``n_near`` counts its near words.

    Null and empty texts have no words; repeated rows count each time; without
    documents there are no words. Other columns are ignored.
    """
    words = materialise(word_counts(documents, text, least_length, least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = F.col("best.n") <= -least_ratio * F.col("n")
    forms = materialise(
        words.join(nearest, "word", "left").select(
            "word",
            F.when(found, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(found, -F.col("best.n")).alias("form_n"),
        ),
        "word-forms",
    )
    return forms.join(roots(forms), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
