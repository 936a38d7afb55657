"""Aggregations that can run alone or share one pass over a table.

A report made of global figures is an ``OnePass``: named aggregate columns
plus a function that turns the aggregated row into the report's rows. Run
alone, it is one aggregation. ``run_together`` evaluates the aggregates of
many reports in a single aggregation over the same table (one scan, one
shuffle of one partial row per task), keeps the resulting row in a reliable
checkpoint, and derives every report from it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class OnePass:
    aggs: list[tuple[str, Column]]
    finish: Callable[[DataFrame, list[str]], DataFrame]

    def run(self, df: DataFrame, group_by: list[str] | None = None) -> DataFrame:
        keys = group_by or []
        cols = [c.alias(n) for n, c in self.aggs]
        agg = df.groupBy(*keys).agg(*cols) if keys else df.agg(*cols)
        return self.finish(agg, keys)


def run_together(df: DataFrame, passes: dict[str, OnePass], materialise: bool = True) -> dict[str, DataFrame]:
    """Evaluate several reports' aggregates in one aggregation over ``df``."""
    cols = [c.alias(f"{key}__{n}") for key, p in passes.items() for n, c in p.aggs]
    row = df.agg(*cols)
    if materialise:
        row = row.checkpoint()
    return {
        key: p.finish(row.select(*[F.col(f"{key}__{n}").alias(n) for n, _ in p.aggs]), [])
        for key, p in passes.items()
    }
