"""Building blocks for the reference SQL (DuckDB dialect) of the test suite.

They spell the same rules as ``dealscope.functions.exprs`` in plain SQL, so
a second engine can state what several jobs must return.
"""

from __future__ import annotations

from dealscope.functions import vocab
from dealscope.functions.exprs import WHITESPACE

# Characters removed by trimming, as a DuckDB string expression.
WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
# The same characters as an RE2 character-class body.
WS_CLASS = "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE)
SENTINEL_LIST = ", ".join("'" + s.replace("'", "''") + "'" for s in vocab.SENTINELS)


def trimmed(col: str) -> str:
    return f"trim({col}, {WS})"


def is_sentinel(col: str) -> str:
    return f"(lower({trimmed(col)}) IN ({SENTINEL_LIST}))"


def nullified(col: str) -> str:
    return f"CASE WHEN {is_sentinel(col)} THEN NULL ELSE {col} END"


def header_row(columns: list[str]) -> str:
    return "(" + " OR ".join(f"coalesce({trimmed(c)} = '{c}', false)" for c in columns) + ")"


def money(col: str) -> str:
    """Amount of a money text, as in ``exprs.parse_money``."""
    head = f"split_part(regexp_replace({col}, '[₹$€£,{WS_CLASS}]', '', 'g'), '-', 1)"
    low = f"lower({head})"
    mult = f"(CASE WHEN {low} LIKE '%cr' THEN 10000000 WHEN {low} LIKE '%l' THEN 100000 WHEN {low} LIKE '%k' THEN 1000 ELSE 1 END)"
    cut = f"(CASE WHEN {low} LIKE '%cr' THEN 2 WHEN {low} LIKE '%l' OR {low} LIKE '%k' THEN 1 ELSE 0 END)"
    num = f"left({head}, length({head}) - {cut})"
    valid = f"regexp_full_match({num}, '([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE]\\+?[0-9]+)?')"
    return f"(CASE WHEN NOT coalesce({is_sentinel(col)}, true) AND {valid} THEN TRY_CAST({num} AS DOUBLE) * {mult} END)"


def label(col: str, labels: dict[str, list[str]]) -> str:
    """Canonical label of a raw text through one dictionary."""
    cases = " ".join(
        f"WHEN '{key.replace(chr(39), chr(39) * 2)}' THEN '{value}'" for key, value in vocab.lookup_table(labels).items()
    )
    t = trimmed(col)
    return f"(CASE WHEN coalesce({is_sentinel(col)}, true) THEN NULL ELSE coalesce(CASE lower({t}) {cases} END, {t}) END)"
