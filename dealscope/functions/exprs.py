"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealscope.functions import vocab

# Characters removed by trimming: ASCII white space, the information
# separators, NEL, and every Unicode space separator (no-break spaces too).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Internal money type: exact sums that do not depend on row order.
MONEY = "decimal(38,8)"
# Amounts from here on are summed as doubles: sums of smaller ones fit a decimal.
HUGE = 1e18
COUNT = "decimal(20,0)"


def sql_string(text: str) -> str:
    """A Spark SQL string literal for any text (non-ASCII as \\u escapes)."""
    out = []
    for ch in text:
        if ch in "'\\" or ord(ch) < 32 or ord(ch) > 126:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def col_sql(name: str) -> str:
    """SQL reference to a column by name."""
    return "`" + name.replace("`", "``") + "`"


# The cleaning expressions below are built as SQL text and parsed once per
# output column: a dictionary or date-pattern list built through the Column
# API would cost one driver-to-JVM call per literal, which dominates the
# planning time of every job that cleans a board.

_WS_SQL = sql_string(WHITESPACE)
_SENTINELS_SQL = ", ".join(sql_string(s) for s in vocab.SENTINELS)


def strip_sql(c: str) -> str:
    return f"btrim({c}, {_WS_SQL})"


def is_sentinel_sql(c: str) -> str:
    return f"(lower({strip_sql(c)}) IN ({_SENTINELS_SQL}))"


def nullify_sql(c: str) -> str:
    return f"CASE WHEN NOT coalesce({is_sentinel_sql(c)}, false) THEN {c} END"


def strip(c: str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces)."""
    return F.expr(strip_sql(c))


def strip_col(c: Column) -> Column:
    """``strip`` for a Column (inside higher-order functions)."""
    return F.btrim(c, F.lit(WHITESPACE))


def is_sentinel(c: str) -> Column:
    """True when the trimmed lower-cased text is a placeholder; null stays null."""
    return F.expr(is_sentinel_sql(c))


def nullify(c: str) -> Column:
    """Null for placeholder text, the untouched value otherwise."""
    return F.expr(nullify_sql(c))




# A plain decimal number (optional exponent) and an optional Cr / L / K
# suffix, matched in one pass over the compacted text.
_MONEY_PARTS_SQL = sql_string("^((?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+]?[0-9]+)?)((?i:cr|l|k)?)$")


# Characters dropped from money text: currency signs, commas, white space.
_MONEY_DROP_SQL = sql_string("₹$€£," + WHITESPACE)


def money_head_sql(c: str) -> str:
    """Money text without currency signs, commas and white space, cut at the first '-'."""
    return f"substring_index(translate({c}, {_MONEY_DROP_SQL}, ''), '-', 1)"


def money_number_sql(head: str) -> str:
    """The number part of a compacted money text; '' when the text is not a number."""
    return f"regexp_extract({head}, {_MONEY_PARTS_SQL}, 1)"


def money_suffix_sql(head: str) -> str:
    return f"lower(regexp_extract({head}, {_MONEY_PARTS_SQL}, 2))"


def money_amount_sql(number: str, suffix: str) -> str:
    """Amount from a number text and a lower-case suffix (see ``parse_money``)."""
    scale = f"(CASE {suffix} WHEN 'cr' THEN 10000000 WHEN 'l' THEN 100000 WHEN 'k' THEN 1000 ELSE 1 END)"
    exact = f"CAST(try_multiply(try_cast({number} AS DECIMAL(27,16)), CAST({scale} AS DECIMAL(10,0))) AS DOUBLE)"
    approx = f"(try_cast({number} AS DOUBLE) * CAST({scale} AS DOUBLE))"
    return f"CAST(CASE WHEN {number} != '' THEN coalesce({exact}, CASE WHEN abs({approx}) < double('inf') THEN {approx} END) END AS DOUBLE)"


def parse_money_sql(c: str) -> str:
    head = money_head_sql(c)
    amount = money_amount_sql(money_number_sql(head), money_suffix_sql(head))
    return f"CASE WHEN NOT coalesce({is_sentinel_sql(c)}, true) THEN {amount} END"


def parse_money(c: str) -> Column:
    """Amount in a money text (SQL expression ``c``), as double; null when unreadable.

    Currency signs, commas and white space are removed; the part before the
    first '-' is kept (so ranges give their low end and negative text gives
    null); a Cr / L / K suffix scales by 10^7 / 10^5 / 10^3; the rest must be
    a plain decimal number, optionally with an exponent. Ordinary amounts are
    computed exactly in decimal; huge exponents fall back to double, and an
    infinite result (overflow) gives null.
    """
    return F.expr(parse_money_sql(c))


# Text shapes of the date patterns. A pattern is only tried on text of its
# shape: a failed parse costs a caught exception, so trying all patterns on
# every cell would dominate the cleaning time. Shapes are disjoint, so their
# order here (most frequent first) does not change results, and the
# patterns inside one shape keep their order in DATE_PATTERNS, so the first
# matching pattern is the same as when trying the whole list. ISO shapes
# first try Spark's native string-to-timestamp cast, which accepts exactly
# these well-formed ISO texts and is much faster than a pattern parse.
_D12 = "[0-9]{1,2}"
_DATE_SHAPES = [
    (
        rf"^[0-9]{{4}}-{_D12}-{_D12}T{_D12}:{_D12}:{_D12}(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$",
        ["yyyy-M-d'T'H:m:sXXX", "yyyy-M-d'T'H:m:sXX"],
    ),
    (rf"^[0-9]{{4}}-{_D12}-{_D12}$", ["yyyy-M-d"]),
    (rf"^[0-9]{{4}}-{_D12}-{_D12}T{_D12}:{_D12}:{_D12}$", ["yyyy-M-d'T'H:m:s"]),
    (rf"^{_D12}/{_D12}/[0-9]{{4}}$", ["d/M/yyyy", "M/d/yyyy"]),
    (rf"^{_D12}-{_D12}-[0-9]{{4}}$", ["d-M-yyyy", "M-d-yyyy"]),
    (rf"^{_D12} [A-Za-z]+ [0-9]{{4}}$", ["d MMM yyyy", "d MMMM yyyy"]),
    (rf"^[A-Za-z]+ {_D12}, [0-9]{{4}}$", ["MMM d, yyyy", "MMMM d, yyyy"]),
    (rf"^{_D12}-[A-Za-z]+-[0-9]{{4}}$", ["d-MMM-yyyy", "d-MMMM-yyyy"]),
    (rf"^[0-9]{{4}}-{_D12}-{_D12} {_D12}:{_D12}(:{_D12})?$", ["yyyy-M-d H:m:s", "yyyy-M-d H:m"]),
    (rf"^[0-9]{{4}}/{_D12}/{_D12}$", ["yyyy/M/d"]),
]


def timestamp_from_trimmed_sql(text: str) -> str:
    """Timestamp of already trimmed, non-placeholder date text."""
    branches = []
    for shape, patterns in _DATE_SHAPES:
        tries = [f"try_to_timestamp({text}, {sql_string(p)})" for p in patterns]
        if patterns[0].startswith("yyyy-M-d") and " " not in patterns[0]:
            tries.insert(0, f"try_cast({text} AS TIMESTAMP)")
        attempt = f"coalesce({', '.join(tries)})" if len(tries) > 1 else tries[0]
        branches.append(f"WHEN {text} RLIKE {sql_string(shape)} THEN {attempt}")
    return f"CASE {' '.join(branches)} END"


def parse_timestamp_sql(c: str) -> str:
    return f"CASE WHEN NOT coalesce({is_sentinel_sql(c)}, true) THEN {timestamp_from_trimmed_sql(strip_sql(c))} END"


def parse_timestamp(c: str) -> Column:
    """UTC timestamp of a date text (SQL expression ``c``) by the first matching pattern.

    Patterns and their order are ``vocab.DATE_PATTERNS``; each is tried only
    on text of its shape (see ``_DATE_SHAPES``). Failures give null.
    """
    return F.expr(parse_timestamp_sql(c))


def _map_sql(table: dict) -> str:
    return "map(" + ", ".join(f"{sql_string(str(k))}, {sql_string(v) if isinstance(v, str) else repr(v)}" for k, v in table.items()) + ")"


def label_from_trimmed_sql(t: str, table: dict[str, str]) -> str:
    """Canonical label of already trimmed, non-placeholder text; ``table`` maps lower-case texts to labels."""
    return f"coalesce(try_element_at({_map_sql(table)}, lower({t})), {t})"


def canonical_label_sql(c: str, labels: dict[str, list[str]]) -> str:
    return f"CASE WHEN NOT coalesce({is_sentinel_sql(c)}, true) THEN {label_from_trimmed_sql(strip_sql(c), vocab.lookup_table(labels))} END"


def canonical_label(c: str, labels: dict[str, list[str]]) -> Column:
    """Canonical label through a dictionary; a miss keeps the trimmed text."""
    return F.expr(canonical_label_sql(c, labels))


def stage_probability_sql(stage: str) -> str:
    table = {k: f"{v:.2f}" for k, v in vocab.STAGE_PROBABILITY.items()}
    return f"CAST(try_element_at(map({', '.join(f'{sql_string(k)}, {v}D' for k, v in table.items())}), {stage}) AS DOUBLE)"


def stage_probability(stage: str) -> Column:
    """Win probability of a canonical stage; null for other stages."""
    return F.expr(stage_probability_sql(stage))


def effective_probability(label: str, stage: str) -> Column:
    """High/Medium/Low weight when labelled, else the stage probability."""
    weights = ", ".join(f"{sql_string(k)}, {v:.2f}D" for k, v in vocab.LABEL_PROBABILITY.items())
    return F.expr(f"coalesce(try_element_at(map({weights}), {label}), {stage_probability_sql(stage)})")


def floor_days(start: Column, end: Column) -> Column:
    """Whole days from start to end, rounded toward minus infinity."""
    seconds = F.unix_seconds(end) - F.unix_seconds(start)
    return F.floor(seconds / F.lit(86400)).cast("bigint")


def _total(exact: Column, huge: Column) -> Column:
    return F.struct(exact.cast(MONEY).alias("exact"), huge.alias("huge"))


def money(c: Column) -> Column:
    """A double amount in two parts: an exact decimal, or a double where it is too large for one.

    Cleaned boards can hold any number that someone typed. One absurd amount
    must neither stop a report nor cost the ordinary amounts their exactness.
    """
    fits = F.abs(c) < HUGE
    return _total(F.when(fits, c), F.when(~fits, c))


def money_sum(c: Column) -> Column:
    """Sum of a double amount in the parts of ``money``; 0 when every value is null."""
    fits = F.abs(c) < HUGE
    return _total(F.coalesce(F.sum(F.when(fits, c).cast(MONEY)), F.lit(0)), F.sum(F.when(~fits, c)))


def money_minus(a: Column, b: Column, places: int = 8) -> Column:
    """Difference of two totals, each rounded to ``places`` first."""
    huge = F.coalesce(a["huge"], F.lit(0.0)) - F.coalesce(b["huge"], F.lit(0.0))
    exact = F.bround(_exact(a), places) - F.bround(_exact(b), places)
    return _total(exact, F.when(a["huge"].isNotNull() | b["huge"].isNotNull(), huge))


def _exact(total: Column) -> Column:
    return F.coalesce(total["exact"], F.lit(0).cast(MONEY))


def money_out(total: Column) -> Column:
    """A total rounded half to even to 2 places, as double; 0 when there is none."""
    return F.bround(_exact(total), 2).cast("double") + F.coalesce(total["huge"], F.lit(0.0))


def pct(num: Column, den: Column) -> Column:
    """100 * num / den rounded half to even to one place; 0 when den is 0."""
    ratio = F.try_divide(num.cast(COUNT) * F.lit(100).cast(COUNT), den.cast(COUNT))
    return F.coalesce(F.bround(ratio, 1).cast("double"), F.lit(0.0))


def ratio_money(total: Column, den: Column) -> Column:
    """total / den for a total and a count, 2 places, 0 when den is 0."""
    huge = F.try_divide(total["huge"], den.cast("double"))
    return F.coalesce(F.bround(F.try_divide(_exact(total), den.cast(COUNT)), 2).cast("double"), F.lit(0.0)) + F.coalesce(huge, F.lit(0.0))


def label_or_unknown(c: Column) -> Column:
    """Display form of a group key: null shows as 'Unknown'."""
    return F.coalesce(c, F.lit("Unknown"))


def is_true(c: Column) -> Column:
    """Null-safe truth test: null counts as false."""
    return F.coalesce(c, F.lit(False))


def not_in(c: Column, values: list[str]) -> Column:
    """Negated membership where a null value is inside the negated set."""
    return ~F.coalesce(c.isin(values), F.lit(False))


def count_if(cond: Column) -> Column:
    return F.count_if(is_true(cond))


