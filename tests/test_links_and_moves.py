"""Link suggestions, cohorts and stage moves against brute force."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from dealscope import jobs
from dealscope.operators import link_suggestions, linkage, stage_moves
from tests.test_plans import plan

DEAL = "item_id string, name string, deal_value double, owner_code string, deal_stage string, sector string, created_date timestamp"
ORDER = (
    "item_id string, name string, revenue double, bd_kam_personnel_code string, execution_status string, billing_status string, "
    "sector string, billed_excl_gst double, collected_amount double"
)


def _boards():
    """Made-up boards on which one name has most rows and many amounts lie exactly 5% apart."""
    rng = random.Random(4)
    amounts = [0.0, 95.0, 100.0, 105.0, 1e5, 95e3, 105e3, 123456.78, 1e20] + [rng.choice([1e3, 1e5, 3e6]) * (1 + rng.random() / 5) for _ in range(60)]
    name = lambda: rng.choice(["Hot Name", " hot name\t", "hot NAME", "pair", "Trio", f"solo {rng.randrange(60)}", None, " "])
    owner = lambda: rng.choice(["o1", " o1 ", "o2", "o3", None])
    amount = lambda: rng.choice([*amounts, None])
    stage = lambda: rng.choice(["Closed Won", "Closed Won", "Demo", None])
    day = lambda: rng.choice([None, dt.datetime(2025, rng.randrange(1, 13), 28, 23, 59)])
    deals = [(f"d{rng.randrange(400)}", name(), amount(), owner(), stage(), None, day()) for _ in range(500)]
    orders = [(f"w{rng.randrange(200)}", name(), amount(), owner(), None, None, None, amount(), amount()) for _ in range(250)]
    return deals, orders


def _key(name):
    return (name or "").strip().lower()


def _by_key(rows):
    found = defaultdict(list)
    for r in rows:
        if _key(r[1]):
            found[_key(r[1])].append(r)
    return found


def test_suggestions_equal_brute_force(spark):
    deals, orders = _boards()
    by_deal, by_order = _by_key(deals), _by_key(orders)
    expected = []
    for key, own in by_order.items():
        if not by_deal[key] or len(own) == len(by_deal[key]) == 1:
            continue
        for order in own:
            fits = [d for d in by_deal[key] if d[2] is not None and order[2] is not None and abs(d[2] - order[2]) <= 0.05 * d[2]]
            same = lambda d: d[3] is not None and order[3] is not None and d[3].strip() == order[3].strip()
            best = min(fits, key=lambda d: (not same(d), abs(d[2] - order[2]), d[0]), default=None)
            expected.append((order[0], key, order[2], len(fits), *((best[0], best[2], same(best)) if best else (None,) * 3)))
    out = link_suggestions.ambiguous_link_suggestions(spark.createDataFrame(deals, DEAL), spark.createDataFrame(orders, ORDER))
    assert sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, expected))
    assert sum(e[3] > 1 for e in expected) > 50


def test_suggestions_never_pair_rows_by_name(spark, small_dir):
    # Every join has the amount or the value band in its keys, or keys that are unique on one side.
    p = plan(jobs.ambiguous_link_suggestions(spark, small_dir))
    assert "NestedLoop" not in p and "Cartesian" not in p


def test_cohorts_equal_brute_force(spark):
    deals, orders = _boards()
    deals = [d for d in deals if (d[2] or 0) < 1e18]
    orders = [o for o in orders if all((x or 0) < 1e18 for x in (o[2], o[7], o[8]))]
    by_deal, by_order = _by_key(deals), _by_key(orders)
    got = {r.cohort: r for r in linkage.cohort_realization(spark.createDataFrame(deals, DEAL), spark.createDataFrame(orders, ORDER)).collect()}
    cohorts = defaultdict(list)
    for d in deals:
        cohorts[f"{d[6].year}-Q{(d[6].month + 2) // 3}" if d[6] else "Unknown"].append(d)
    assert set(got) == set(cohorts)
    linked = 0
    for cohort, rows in cohorts.items():
        won = [d for d in rows if d[4] == "Closed Won"]
        pairs = [(d, by_order[_key(d[1])][0]) for d in won if _key(d[1]) and len(by_deal[_key(d[1])]) == len(by_order[_key(d[1])]) == 1]
        total = lambda values: round(sum(v or 0 for v in values), 2)
        value, billed = total(d[2] for d, _ in pairs), total(o[7] for _, o in pairs)
        r = got[cohort]
        assert (r.deal_count, r.won_count, r.linked_count) == (len(rows), len(won), len(pairs))
        assert abs(r.won_value - total(d[2] for d in won)) < 0.02 and abs(r.linked_value - value) < 0.02
        assert abs(r.order_value - total(o[2] for _, o in pairs)) < 0.02 and abs(r.collected_value - total(o[8] for _, o in pairs)) < 0.02
        pct = 100 * billed / value if value else 0
        assert abs(r.billed_value - billed) < 0.02 and abs(r.billed_pct - pct) < 0.06 + pct / 1e4
        linked += len(pairs)
    assert linked > 3


FLAT = (
    "sync_id long, item_id string, name string, state string, updated_at string, deal_stage string, masked_deal_value string, "
    "fetched_at timestamp, page_no int, item_pos int"
)


def _moves(spark, versions):
    rows = [(run, item, "n", "active", at, stage, value, dt.datetime(2026, 1, run), 0, i) for i, (item, run, at, stage, value) in enumerate(versions)]
    return {(r.from_stage, r.to_stage): (r.moves, r.avg_days, r.moved_value) for r in stage_moves.deal_stage_moves(spark.createDataFrame(rows, FLAT)).collect()}


def test_stage_moves(spark):
    # Made up: one deal stays, returns and moves again; another is seen twice at one time.
    got = _moves(spark, [
        ("a", 1, "2025-01-01T00:00:00Z", "lead", "1L"), ("a", 1, "2025-01-05T00:00:00Z", "a. lead generated", None),
        ("a", 2, "2025-01-11T12:00:00Z", "demo", "2L"), ("a", 2, "2025-01-12T00:00:00Z", "Lead", "x"),
        ("a", 3, "2025-01-20T00:00:00Z", "TBD", "3K"), ("a", 3, "2025-02-20T00:00:00Z", "Demo", "5"),
        ("b", 1, "2025-01-01T00:00:00Z", "demo", "7"), ("b", 2, "2025-01-01T00:00:00Z", "lead", "8"),
        ("b", 1, None, "won", "9"), ("b", 2, "2025-01-04T23:59:59Z", "demo", "11"),
    ])
    assert got == {
        ("Lead", "Demo"): (2, 6.5, 200011.0),
        ("Demo", "Lead"): (1, 0.0, 0.0),
        ("Lead", "Unknown"): (1, 8.0, 3000.0),
        ("Unknown", "Demo"): (1, 31.0, 5.0),
    }


def test_stage_moves_of_landed_pages(spark, small_dir):
    moves = jobs.deal_stage_moves(spark, small_dir)
    assert moves.count() > 0 and moves.where(F.col("from_stage") == F.col("to_stage")).count() == 0
