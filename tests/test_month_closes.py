"""Closes of many months against a simulation that closes them in turn (all rows are made up)."""

import random

from comptide.plans import month_closes, payments
from tests.builders import D, make
from tests.oracle import rows_of

SUM = "SC-DK-001-001-SUMMARY"
MONTHS = [(i, D(2023, i, 1), D(2023, i + 1, 1)) for i in range(1, 7)]


def made_up(seed):
    rng = random.Random(seed)
    txns, links, credits = [], [], []
    for i in range(1, 500):
        start = rng.choice([None, D(2022, 6, 1), D(2023, 1, 1)])
        cancel = D(2023, rng.randrange(1, 7), 3) if rng.random() < 0.2 else None
        txns.append(dict(
            txn_id=i, order_no=f"o{i}", line=1, subline=i % 3, event_type=SUM if rng.random() < 0.95 else "SC-DK-001-001",
            policy_no=rng.choice([None, "A", "B", "C", "D"]), comp_date=D(2023, rng.randrange(1, 7), rng.randrange(1, 28)),
            old_premium=rng.choice([None, 10, 20, 30]), new_premium=rng.choice([10, 20, 30]), policy_start=start,
            policy_end=rng.choice([None, D(2024, 1, 1)]), cancel_date=cancel, action_code="AFGA" if cancel else None,
            offset_flag=rng.choice([None] * 9 + ["DECR"]), unit_id=rng.choice([1, 2])))
        links += [dict(txn_id=i, position_id=p, position_name="p", comp_date=D(2023, 1, 1), set_number=1, is_processed=False)
                  for p in rng.choices([7, 8, 9], k=rng.randrange(3))]
    for i in range(40):
        credits.append(dict(credit_id=i, txn_id=i, position_id=7, period_id=1, order_no="o", name="n", value=rng.choice([-5, 5, 7]),
                            policy_no=rng.choice([None, "A", "B"]), policy_start=rng.choice([None, D(2022, 6, 1)]),
                            comp_date=D(rng.choice([2022, 2023]), rng.randrange(1, 13), 5)))
    return txns, links, credits


def year_later(day):
    return None if day is None else D(day.year + 1, day.month, day.day)


def closed_in_turn(txns, links, credits):
    txns = [dict(t) for t in txns]
    positions = {}
    for a in links:
        positions.setdefault(a["txn_id"], set()).add(a["position_id"])
    out = []

    def term(row):
        return row["policy_no"], row["policy_start"]

    def in_first_year(row):
        return row["policy_start"] is not None and row["policy_start"] <= row["comp_date"] < year_later(row["policy_start"])

    def lower(t):
        return t["old_premium"] is not None and t["old_premium"] > t["new_premium"]

    summaries = [t for t in txns if t["event_type"] == SUM]
    for period, start, end in MONTHS:
        rows = [t for t in summaries if start <= t["comp_date"] < end]
        higher = [t for t in rows if t["old_premium"] is not None and t["old_premium"] < t["new_premium"] and t["policy_no"]]
        flags = {}
        for t in (t for t in rows if lower(t) and t["cancel_date"] is None and t["offset_flag"] is None):
            same = [i["cancel_date"] is None for i in higher if (term(i), i["policy_end"]) == (term(t), t["policy_end"])]
            early = t["policy_start"] and any(c["policy_no"] == t["policy_no"] is not None and t["policy_start"] <= c["comp_date"]
                                              < year_later(t["policy_start"]) for c in credits)
            if same and not early:
                flags[t["txn_id"]] = "DECR" if any(same) else "CANC"
        for t in rows:
            t["offset_flag"] = t["offset_flag"] or flags.get(t["txn_id"])
        for unit in (1, 2):
            for kind in ("DECREASE", "CANCELLATION"):
                found = []
                for t in (t for t in rows if t["unit_id"] == unit and lower(t)):
                    if kind == "DECREASE" and t["cancel_date"] is None and t["offset_flag"] is None:
                        money = [c["value"] for c in credits if term(c) == term(t) and in_first_year(c)]
                        for p in positions.get(t["txn_id"], ()):
                            times = sum(1 for q in summaries if term(q) == term(t) and q["cancel_date"] is None
                                        and q["offset_flag"] is None and in_first_year(q) and p in positions.get(q["txn_id"], ()))
                            found.append((t, p, sum(money) * times if times else None))
                    elif kind == "CANCELLATION" and t["cancel_date"] and t["policy_start"] and t["cancel_date"] <= year_later(t["policy_start"]):
                        money = [c["value"] for c in credits if term(c) == term(t) and c["comp_date"] < end]
                        found += [(t, p, sum(money)) for p in positions.get(t["txn_id"], ()) if money]
                for t, p, base in found:
                    asked = {q for u, q, _ in found if u["policy_no"] == t["policy_no"]}
                    before = [(h["comp_date"], h["subline"], h["txn_id"], h["new_premium"]) for h in summaries
                              if h["policy_no"] == t["policy_no"] is not None and h["cancel_date"] is None and h["comp_date"] < start
                              and asked & positions.get(h["txn_id"], set())]
                    out.append((t["txn_id"], p, period, kind, base, max(before)[-1] if before else None))
    return sorted(out), {t["txn_id"]: t["offset_flag"] for t in txns}


def test_equals_closes_in_turn(spark):
    txns, links, credits = made_up(4)
    want, flags = closed_in_turn(txns, links, credits)
    changed = {t["txn_id"]: flags[t["txn_id"]] for t in txns if t["offset_flag"] != flags[t["txn_id"]]}
    assert len(changed) > 5 and {r[3] for r in want} == {"DECREASE", "CANCELLATION"}
    months = spark.createDataFrame(MONTHS, "period_id long, start_date date, end_date date")
    txn_changes, assignment_changes, results = month_closes.close_months(
        make(spark, "txns", txns), make(spark, "assignments", links), make(spark, "credits", credits), months)
    found = [tuple(None if v is None else v if isinstance(v, str) else int(v) for v in r) for r in results.collect()]
    assert sorted(found) == want
    assert {r.txn_id: r.offset_flag for r in txn_changes.collect()} == changed
    merged = {(r.txn_id, r.position_id): r.clawback_base for r in assignment_changes.collect()}
    assert all(merged[r[0], r[1]] == r[4] for r in want)


def test_days_add_up_to_the_credit_of_each_payment(spark, sf001):
    total = {r[:2]: r[2] for r in rows_of(payments.run_credit_since_last_payment(spark, sf001)) if r[2] is not None}
    days = {}
    for txn, position, day, number, credit, running in sorted(rows_of(payments.run_credit_days(spark, sf001))):
        assert number > 0
        days[txn, position] = days.get((txn, position), 0) + credit
        assert abs(days[txn, position] - running) < 1e-3, day
    assert days.keys() == total.keys() and days
    assert all(abs(days[k] - total[k]) < 1e-3 for k in days)
