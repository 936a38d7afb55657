"""Change log, probability backtest, funnel bridge, delivery calendar and review list against brute force."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from dealscope.functions import vocab
from dealscope.operators import change_log, deal_history, delivery_load, review

FLAT = (
    "sync_id long, item_id string, name string, state string, group_title string, created_at string, updated_at string, "
    "masked_deal_value string, deal_stage string, closure_probability string, key_account boolean, fetched_at timestamp, page_no int, item_pos int"
)
RUNS = [dt.datetime(2026, 1, 5, 23), dt.datetime(2026, 1, 5, 23, 30), dt.datetime(2026, 3, 6), dt.datetime(2026, 5, 5)]


@pytest.fixture(scope="module")
def seen():
    """Made-up items as four fetch runs saw them, two of the runs on one day."""
    rng = random.Random(7)
    rows = []
    for i in range(150):
        for run, fetched in enumerate(RUNS):
            if rng.random() < 0.3:
                continue
            updated = rng.choice([None, *[f"2025-0{m}-01T00:00:00Z" for m in range(1, 8)]])
            stage = rng.choice(["Closed Won", "Closed Lost", "Demo", "Proposal", "Pilot", None])
            value = rng.choice([None, "100.1", "250", "0", "7000.05"])
            label = rng.choice(["High", "Low", None, "soon"])
            state = "deleted" if rng.random() < 0.15 else "active"
            rows.append((run, f"i{i}", f"Item {i}", state, "", "2024-12-01T00:00:00Z", updated, value, stage, label, rng.choice([True, False, None]), fetched, 0, i))
    return rows


def _versions(rows):
    """Item -> its versions in order of time; of equal times the one fetched last."""
    found = defaultdict(dict)
    for r in sorted(rows, key=lambda r: (r[11], r[0])):
        if r[6]:
            found[r[1]][r[6]] = r
    return {item: [v[t] for t in sorted(v)] for item, v in found.items()}


def test_changes_lead_from_the_first_version_to_the_last(spark, seen):
    log = change_log.board_change_log(spark.createDataFrame(seen, FLAT), 5).collect()
    names = [c.split()[0] for c in FLAT.split(", ")]
    text = lambda v: v if v is None or isinstance(v, str) else str(v).lower()
    by_item = defaultdict(list)
    for r in log:
        by_item[r.item_id].append(r)
    versions = _versions(seen)
    assert set(by_item) == set(versions)
    for item, own in versions.items():
        created = [r for r in by_item[item] if r.event == "item_created"]
        assert len(created) == 1 and created[0].changed_at == dt.datetime(2024, 12, 1) and created[0].column_name is None
        state = {n: text(v) for n, v in zip(names, own[0])}
        for r in sorted((r for r in by_item[item] if r.column_name), key=lambda r: r.changed_at):
            assert state[r.column_name] == r.old_value != r.new_value
            state[r.column_name] = r.new_value
        assert all(state[n] == text(v) for n, v in zip(names, own[-1]) if n not in change_log.NOT_COMPARED)


def test_backtest_equals_brute_force(spark, seen):
    value = lambda r: None if r[7] is None else float(r[7])
    expected = defaultdict(lambda: [0, 0, 0, 0.0, 0.0])
    for own in _versions(seen).values():
        first = {}
        for r in own:
            label = r[9] in vocab.LABEL_PROBABILITY
            chance = vocab.LABEL_PROBABILITY[r[9]] if label else vocab.STAGE_PROBABILITY.get(r[8])
            if chance is not None and r[8] not in ("Closed Won", "Closed Lost"):
                first.setdefault(("label", r[9], chance) if label else ("stage", r[8], chance), (value(r) or 0) * chance)
        end = own[-1]
        for rule, forecast in first.items():
            e = expected[rule]
            e[["Closed Won", "Closed Lost"].index(end[8]) if end[8] in ("Closed Won", "Closed Lost") else 2] += 1
            e[3] += forecast if end[8] in ("Closed Won", "Closed Lost") else 0
            e[4] += (value(end) or 0) if end[8] == "Closed Won" else 0
    rows = deal_history.probability_backtest(spark.createDataFrame(seen, FLAT)).collect()
    got = {(r.basis, r.rule, r.assumed_prob): [r.won, r.lost, r.still_open, r.forecast_value, r.won_value] for r in rows}
    assert got.keys() == expected.keys() and len(got) == 4
    for rule, e in expected.items():
        assert got[rule] == pytest.approx(e, abs=0.006)
    assert all(r.deals == r.won + r.lost + r.still_open and r.win_pct == pytest.approx(100 * r.won / (r.won + r.lost), abs=0.051) for r in rows)


def test_bridge_equals_boards_compared_date_by_date(spark, seen):
    # A last valid fetch without items leaves everything as it was.
    runs = [(f, "ok") for f in [*RUNS, dt.datetime(2026, 6, 1)]] + [(dt.datetime(2026, 7, 1), "truncated")]
    out = deal_history.funnel_bridge(spark.createDataFrame(seen, FLAT), spark.createDataFrame(runs, "fetched_at timestamp, status string"))
    got = {(r.fetch_date, r.movement): (r.deals, r.value) for r in out.collect()}
    expected, before = {}, {}
    for date in sorted({f.date() for f, status in runs if status == "ok"}):
        newest = {}
        for r in seen:
            if r[11].date() <= date:
                newest[r[1]] = max(newest.get(r[1], ((), None)), ((r[6] or "", r[11], r[0]), r), key=lambda x: x[0])
        board = {i: (r[8], float(r[7] or 0)) for i, (_, r) in newest.items() if r[3] != "deleted"}
        is_open = lambda b, i: i in b and b[i][0] not in ("Closed Won", "Closed Lost")
        moves = {m: [0, 0.0] for m in ["opening", *deal_history.MOVEMENTS, "closing"]}

        def add(movement, value):
            moves[movement][0] += 1
            moves[movement][1] += value

        for i in {*board, *before}:
            was, now = is_open(before, i), is_open(board, i)
            if was:
                add("opening", before[i][1])
            if now:
                add("closing", board[i][1])
            if now and not was:
                add("reopened" if i in before else "added", board[i][1])
            elif now and board[i][1] != before[i][1]:
                add("revalued", board[i][1] - before[i][1])
            elif was and not now:
                add("removed" if i not in board else "won" if board[i][0] == "Closed Won" else "lost", -before[i][1])
        expected |= {(date, m): tuple(v) for m, v in moves.items()}
        before = board
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v, abs=0.005) for k, v in expected.items())
    assert all(sum(v[0] for k, v in expected.items() if k[1] == m) > 0 for m in deal_history.MOVEMENTS)


def test_calendar_equals_day_by_day_count(spark):
    rng = random.Random(3)
    day = lambda: rng.choice([None, dt.datetime(2025, 1, 1, 23, 59) + dt.timedelta(days=rng.randrange(150))])
    orders = [(rng.choice(["Completed", "Cancelled", None]), rng.choice(["Rail", "Water", None]), day(), day(), day()) for _ in range(300)]
    deals = [(rng.choice(["Demo", "Closed Won", None]), None, rng.choice(["Rail", "Dams"]), rng.choice([None, 10.0]), day()) for _ in range(100)]
    load, in_month, due = Counter(), Counter(), defaultdict(lambda: [0, 0.0])
    for status, sector, begin, delivered, planned in orders:
        if status == "Cancelled":
            continue
        sector, end = sector or "Unknown", delivered or planned
        if not begin or not end or end < begin:
            in_month[None, sector] += 1
            continue
        days = [begin.date() + dt.timedelta(days=n) for n in range((end - begin).days + 1)]
        load.update((d, sector) for d in days)
        in_month.update({(d.replace(day=1), sector) for d in days})
    for stage, _, sector, value, close in deals:
        if stage != "Closed Won":
            key = (close and close.date().replace(day=1), sector)
            due[key][0] += 1
            due[key][1] += (value or 0) * vocab.STAGE_PROBABILITY.get(stage, 0)
    out = delivery_load.delivery_load_calendar(
        spark.createDataFrame(deals, "deal_stage string, closure_probability string, sector string, deal_value double, close_date timestamp"),
        spark.createDataFrame(orders, "execution_status string, sector string, probable_start_date timestamp, data_delivery_date timestamp, probable_end_date timestamp"),
    ).collect()
    assert {(r.month, r.sector) for r in out} == {*in_month, *due} and len(out) == len({*in_month, *due})
    for r in out:
        key = (r.month, r.sector)
        peak = None if r.month is None else max((n for (d, s), n in load.items() if (d.replace(day=1), s) == key), default=0)
        assert (r.orders, r.peak_orders, r.due_deals) == (in_month[key], peak, due[key][0])
        assert r.due_value == pytest.approx(due[key][1])


def test_review_lists_what_cleaning_could_not_read(spark):
    rows = [
        ("9", "a", "5 Lakh", "31/02/2024", "Wind ", "Demo"),
        ("10", "b", "2000", "2024-01-01", "wind", "N/A"),
        ("10", "b", "2000", "2024-01-01", "wind", "N/A"),
        ("11", "c", "1L", "TBD", " WIND", "E. Proposal/Commercials Sent"),
        ("12", "d", "5 lakh", None, "rail", "Deal Stage"),
        ("13", "e", "7", "Q3", "sector_service", "deal_stage"),
    ]
    raw = spark.createDataFrame(rows, "item_id string, name string, masked_deal_value string, close_date_a string, sector_service string, deal_stage string")
    got = {tuple(r) for r in review.cleaning_review_list(raw, "deals").collect()}
    assert got == {
        ("deals", "deal_value", "5 lakh", "amount", 2, 0.0, "12"),
        ("deals", "close_date", "31/02/2024", "date", 1, 0.0, "9"),
        ("deals", "sector", "wind", "label", 3, 102000.0, "10"),
        ("deals", "deal_stage", "deal stage", "label", 1, 0.0, "12"),
    }
    assert review.cleaning_review_list(raw.limit(0), "work_orders").count() == 0
