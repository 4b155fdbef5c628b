"""Hand-built boundary cases across the jobs (all keys and names are made up for the tests)."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from comptide.operators.temporal import in_force_at_end, overlaps, whole_months
from comptide.operators.windows import dense_ids
from comptide.plans import ingest, lineage, payments, quotas
from tests.builders import D, T, make, month

PAY, SALE = "SC-DK-001-002", "SC-DK-001-001"


def _stage(stage_id, event_type, comp_date, policy="P-1", batch="B1", order_no=None, **kw):
    row = dict(stage_id=stage_id, tenant="T", batch=batch, order_no=order_no or f"O{stage_id}", line=1, subline=1,
               event_type=event_type, policy_no=policy, comp_date=comp_date)
    row.update(kw)
    return row


def test_last_payment_date_strictly_earlier_or_default(spark):
    stage = make(spark, "stage_lines", [
        _stage(1, PAY, D(2023, 1, 10)), _stage(2, PAY, D(2023, 2, 10)), _stage(3, PAY, D(2023, 2, 10)),
        _stage(4, PAY, D(2023, 1, 10), policy=None)])
    got = {r.stage_id: r.last_payment_date for r in ingest.payment_last_date(stage).collect()}
    assert got == {1: D(2000, 1, 1), 2: D(2023, 1, 10), 3: D(2023, 1, 10), 4: D(2000, 1, 1)}


def test_standard_summary_sums_and_takes_first_and_last_lines(spark):
    stage = make(spark, "stage_lines", [
        _stage(1, SALE, D(2023, 1, 1), old_premium=100, new_premium=150, accounting_date=D(2023, 1, 2), channel="WEB"),
        _stage(2, SALE, D(2023, 1, 5), old_premium=200, new_premium=250, accounting_date=D(2023, 1, 6), channel=None)])
    rows = ingest.standard_summaries(stage, "B1").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (float(r.old_premium), float(r.new_premium), r.accounting_date, r.channel, r.order_no) == \
        (300.0, 400.0, D(2023, 1, 2), None, "P-1-SUM")


def test_group_with_a_rule_line_only_gets_a_redemption_summary(spark):
    stage = make(spark, "stage_lines", [
        _stage(1, SALE, D(2023, 1, 1), action_code="OMTG", new_premium=10, replaced_premium=7),
        _stage(2, SALE, D(2023, 1, 5), action_code="NYTG", new_premium=20)])
    assert ingest.standard_summaries(stage, "B1").count() == 0
    red = ingest.redemption_summaries(stage, "B1").collect()
    assert [(float(r.old_premium), float(r.new_premium), r.order_no) for r in red] == [(7.0, 10.0, "P-1-Omtegning Summary")]


def test_restaging_a_batch_twice_gives_the_same_table(spark):
    stage = make(spark, "stage_lines", [
        _stage(1, PAY, D(2023, 1, 10), batch="B0", order_no="X"),
        _stage(5, PAY, D(2023, 2, 10), batch="B1", order_no="X"),      # re-delivers X
        _stage(6, PAY, D(2023, 2, 11), batch="B1", order_no="Y"),
        _stage(7, PAY, D(2023, 2, 12), batch="B1", order_no="Y", value=3),
        _stage(2, SALE, D(2023, 1, 1), batch="B0", order_no="Z")])
    once = ingest.restage(stage, "B1", ingest.stage_payment_batch(stage, "B1").drop("stage_id"))
    twice = ingest.restage(once, "B1", ingest.stage_payment_batch(once, "B1").drop("stage_id"))
    key = lambda df: sorted((r.stage_id, r.order_no, r.batch, str(r.value), r.unit) for r in df.collect())
    assert key(once) == key(twice)
    assert sorted(r.order_no for r in once.collect()) == ["X", "Y", "Z"]
    assert {r.order_no: r.stage_id for r in once.collect()} == {"Z": 2, "X": 3, "Y": 4}


def test_reloading_an_empty_batch_empties_only_that_batch(spark):
    from comptide.operators.changes import replace_batch
    stage = make(spark, "stage_lines", [_stage(1, PAY, D(2023, 1, 1), batch="B0"), _stage(2, PAY, D(2023, 1, 1), batch="B1")])
    out = replace_batch(stage, stage.limit(0), "batch", "B1").collect()
    assert [r.stage_id for r in out] == [1]


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k"))
    a = {r.k: r.seq for r in dense_ids(df, ["k"], 10, partitions=1).collect()}
    b = {r.k: r.seq for r in dense_ids(df.repartition(13), ["k"], 10, partitions=7).collect()}
    assert a == b and sorted(a.values()) == list(range(11, 511))


def test_credit_since_last_payment_window(spark):
    txns = make(spark, "txns", [
        dict(txn_id=1, order_no="S", line=1, subline=1, event_type=SALE, policy_no="P-1", comp_date=D(2023, 1, 1)),
        dict(txn_id=2, order_no="PAY", line=1, subline=1, event_type=PAY, policy_no="P-1", comp_date=D(2023, 3, 10),
             last_payment_date=D(2023, 1, 10))])
    positions = make(spark, "positions", [dict(position_id=7, name="A", payee_id=70, valid_from=D(2020, 1, 1),
                                               valid_to=D(2200, 1, 1), remove_date=D(2200, 1, 1), is_last=True)])
    periods = make(spark, "periods", [dict(period_id=p, name=f"m{p}", period_type="month", calendar="C",
                                           start_date=D(2023, p, 1), end_date=D(2023, p + 1, 1),
                                           remove_date=D(2200, 1, 1)) for p in (1, 2, 3)])
    credits = make(spark, "credits", [
        dict(credit_id=1, txn_id=1, position_id=7, period_id=1, comp_date=D(2023, 1, 10), value=10),
        dict(credit_id=2, txn_id=1, position_id=7, period_id=2, comp_date=D(2023, 2, 1), value=20),
        dict(credit_id=3, txn_id=1, position_id=7, period_id=3, comp_date=D(2023, 3, 10), value=40)])
    wl = txns.filter("txn_id = 2").select("txn_id", F.lit(7).cast("long").alias("position_id"), "policy_no",
                                         "comp_date", "last_payment_date")
    got = payments.credit_since_last_payment(wl, txns, credits, positions, periods).collect()
    assert [float(r.credit) for r in got] == [30.0]
    none = payments.credit_since_last_payment(wl, txns, credits.limit(0), positions, periods).collect()
    assert [r.credit for r in none] == [None]


def test_departure_flags_by_whole_months(spark):
    mv = "SC-DK-002-004"
    rows = [dict(txn_id=i, order_no=f"M{i}", line=1, subline=1, event_type=mv, policy_no=p, comp_date=d,
                 movement_code=c) for i, p, d, c in [
        (1, "P-3", D(2023, 4, 10), "TA"), (2, "P-3", D(2023, 1, 10), "AG+"),
        (3, "P-4", D(2023, 5, 10), "TA-"), (4, "P-4", D(2023, 1, 10), "AG-"),
        (5, "P-5", D(2023, 4, 10), "TA"), (6, "P-5", D(2023, 5, 10), "AG+"),
        (7, "P-6", D(2023, 4, 10), "ta "), (8, "P-7", D(2023, 4, 10), "TA")]]
    got = {r.txn_id: r.flagged for r in payments.flag_departures(make(spark, "txns", rows), 3).collect()}
    assert got == {1: True, 3: False, 5: True, 8: False}


def test_whole_months_end_of_month(spark):
    df = spark.createDataFrame([(D(2023, 1, 31), D(2023, 2, 28)), (D(2023, 1, 10), D(2023, 4, 10)),
                                (D(2023, 1, 10), D(2023, 4, 9))], "a date, b date")
    assert [r.m for r in df.select(whole_months("a", "b").alias("m")).collect()] == [0, 3, 2]


def test_tier_bonus_boundaries(spark):
    rows = [dict(payment_id=i, position_id=i, period_id=1, value=v, run_date=T(2024, 1, 1))
            for i, v in [(1, None), (2, 24999), (3, 25000), (4, 50000)]]
    got = {r.position_id: float(r.bonus) for r in payments.tier_bonus(make(spark, "payouts", rows)).collect()}
    assert got == {1: 0.0, 2: 0.0, 3: 500.0, 4: 1500.0}


def test_interval_conventions(spark):
    df = spark.createDataFrame([(D(2023, 1, 1), D(2023, 7, 1), D(2023, 7, 1), D(2023, 12, 1))], "a date, b date, c date, d date")
    r = df.select(overlaps("a", "b", "c", "d").alias("o"), in_force_at_end("a", "b", "b").alias("e")).first()
    assert (r.o, r.e) == (False, True)


def test_minimum_and_final_quota(spark):
    tq = make(spark, "territory_quotas", [
        dict(tq_id=t, program_id=1, program_name="FY2024 H1 X", program_start=D(2024, 1, 1), program_end=D(2024, 7, 1),
             territory_id=1, territory_name="T", territory_path="R/DK/T1", target=target, quota=q, final_quota=q,
             unit="DKK", tq_valid_from=D(2024, 1, 1), tq_valid_to=D(2025, 1, 1), position_id=pos, split=1,
             link_valid_from=D(2024, 1, 1), link_valid_to=D(2025, 1, 1))
        for t, pos, target, q in [(1, 10, "Revenue", 250), (2, 20, "Revenue", -400)]])
    live = dict(valid_from=D(2023, 1, 1), valid_to=D(2200, 1, 1), remove_date=D(2200, 1, 1), is_last=True, unit_id=1,
                title="M")
    positions = make(spark, "positions", [
        dict(position_id=10, name="BOSS", payee_id=1, plan_name="PLAN_6", country="DK", **live),
        dict(position_id=20, name="BOSS2", payee_id=2, plan_name="PLAN_6", country="DK", **live)]
        + [dict(position_id=30 + i, name=f"R{i}", payee_id=3 + i, manager_id=m, plan_name="PLAN_12", country="DK", **live)
           for i, m in enumerate([10, 10, 10, 20, 20, 20])])
    mins = make(spark, "quota_minimums", [dict(element="Revenue", country="DK", cycle=1, value=100.7)])
    rows = quotas.territory_quota_rows(tq, positions)
    orig = quotas.original_quotas(rows)
    m = quotas.minimum_quotas(orig, tq, positions, mins)
    f = {r.position_id: float(r.final) for r in quotas.final_quotas(orig, m).collect()}
    assert {r.position_id: float(r.minimum) for r in m.collect()} == {10: 300.0, 20: 300.0}
    assert f == {10: 300.0, 20: 400.0}


def test_second_acceptance_closes_the_first_only_in_its_half(spark):
    t1, t2 = T(2024, 1, 5), T(2024, 2, 1)
    trace = spark.createDataFrame([
        (1, 10, "HY1 2024", 1, "ACCEPTED", t1), (2, 10, "HY1 2024", 2, "ACCEPTED", t2),
        (3, 10, "HY2 2024", 1, "ACCEPTED", t1), (4, 10, "HY1 2024", 3, "PENDING", None)],
        "document_id long, position_id long, half_name string, run_key long, status string, accepted timestamp_ntz")
    got = {(r.half_name, r.run_key): (r.is_active, r.active_start, r.active_end)
           for r in quotas.activate_quota_versions(trace).collect()}
    from comptide.constants import OPEN_END
    assert got == {("HY1 2024", 1): (False, t1, t2), ("HY1 2024", 2): (True, t2, OPEN_END),
                   ("HY2 2024", 1): (True, t1, OPEN_END), ("HY1 2024", 3): (False, None, None)}


def test_invoice_statuses(spark):
    txns = make(spark, "txns", [
        dict(txn_id=i, order_no=f"O{i}", line=1, subline=1, event_type=SALE, comp_date=D(2023, 1, 1), invoice_no=inv,
             reason_code=rc) for i, inv, rc in [(1, "INV1", None), (2, "inv2 ", "RC1"), (3, "INV3", None), (4, "INV2", "RC9")]])
    credits = make(spark, "credits", [dict(credit_id=1, txn_id=1, order_no="O1", position_id=1, period_id=1,
                                           name="c", value=1, comp_date=D(2023, 1, 1))])
    products = make(spark, "reason_products", [dict(product_code="RC1", description="Missing  & late", remove_date=D(2200, 1, 1))])
    asked = spark.createDataFrame([("INV1",), ("inv2",), ("INV3",), ("NOPE",)], "invoice_no string")
    got = {r.invoice_no: (r.status, r.reason) for r in lineage.diagnose_invoices(txns, credits, products, asked).collect()}
    assert got == {"INV1": ("CREDITED", None), "INV2": ("UNCREDITED_REASON", "Missing  & late"),
                   "INV3": ("UNCREDITED", None), "NOPE": ("NOT_FOUND", None)}


def test_credit_since_last_payment_matches_brute_force_on_one_busy_policy(spark):
    # One policy with many payments whose windows overlap, credits on shared days, a payee holding two
    # positions, a payment without a last payment date and one whose last payment date is after it.
    import random
    rnd = random.Random(7)
    sales = [dict(txn_id=1, order_no="S", line=1, subline=1, event_type=SALE, policy_no="P-1", comp_date=D(2023, 1, 1))]
    pays, wl_rows = [], []
    for i in range(40):
        day = D(2023, 1, 1) + dt.timedelta(days=rnd.randrange(0, 170))
        last = None if i == 0 else (day + dt.timedelta(days=5) if i == 1 else day - dt.timedelta(days=rnd.randrange(0, 90)))
        pays.append(dict(txn_id=100 + i, order_no=f"PAY{i}", line=1, subline=1, event_type=PAY, policy_no="P-1",
                         comp_date=day, last_payment_date=last))
        wl_rows.append((100 + i, 7 if i % 3 else 8, "P-1", day, last))
    txns = make(spark, "txns", sales + pays)
    live = dict(valid_from=D(2020, 1, 1), valid_to=D(2200, 1, 1), remove_date=D(2200, 1, 1), is_last=True)
    positions = make(spark, "positions", [dict(live, position_id=7, name="A", payee_id=70),
                                          dict(live, position_id=8, name="B", payee_id=70),
                                          dict(live, position_id=9, name="C", payee_id=90)])
    periods = make(spark, "periods", [dict(period_id=p, name=f"m{p}", period_type="month", calendar="C",
                                           start_date=D(2023, p, 1), end_date=D(2023, p + 1, 1),
                                           remove_date=D(2200, 1, 1)) for p in range(1, 12)])
    cred_rows = []
    for c in range(120):
        day = D(2023, 1, 1) + dt.timedelta(days=rnd.randrange(0, 180))
        cred_rows.append(dict(credit_id=c, txn_id=1, position_id=rnd.choice([7, 8, 9]), period_id=day.month,
                              comp_date=day, value=rnd.randrange(-50, 100)))
    credits = make(spark, "credits", cred_rows)
    wl = spark.createDataFrame(wl_rows, "txn_id long, position_id long, policy_no string, comp_date date, "
                                        "last_payment_date date")
    got = {(r.txn_id, r.position_id): (None if r.credit is None else float(r.credit))
           for r in payments.credit_since_last_payment(wl, txns, credits, positions, periods).collect()}
    want = {}
    for txn_id, pos, _, day, last in wl_rows:
        hits = [c["value"] for c in cred_rows
                if last is not None and last <= c["comp_date"] < day and c["position_id"] in (7, 8)]
        want[(txn_id, pos)] = float(sum(hits)) if hits else None
    assert got == want


def test_previous_run_rows_end_where_the_next_run_starts(spark):
    cols = ("run_key long, territory_name string, t_valid_from date, t_valid_to date, target string, "
            "quota_from date, quota_to date, tpos_from date, tpos_to date, position_name string")
    open_end = D(2200, 1, 1)
    snap = spark.createDataFrame([
        (1, "T", D(2023, 1, 1), open_end, "Revenue", D(2023, 1, 1), open_end, D(2023, 1, 1), open_end, "P"),
        (2, "T", D(2023, 7, 1), open_end, "Revenue", D(2023, 7, 1), open_end, D(2023, 8, 1), open_end, "P"),
        (3, "T", D(2024, 1, 1), open_end, "Revenue", D(2024, 1, 1), open_end, D(2024, 1, 1), open_end, "P"),
        # run 1 of another target: its quota ends before the next run's quota starts, so it is kept
        (1, "T", D(2023, 1, 1), open_end, "Profit", D(2023, 1, 1), D(2023, 6, 1), D(2023, 1, 1), open_end, "P"),
        (2, "T", D(2023, 7, 1), open_end, "Profit", D(2023, 7, 1), open_end, D(2023, 7, 1), open_end, "P"),
    ], cols)
    got = {(r.run_key, r.target): (r.t_valid_to, r.quota_to, r.tpos_to)
           for r in quotas.close_previous_versions(snap).collect()}
    assert got == {
        (1, "Revenue"): (D(2023, 7, 1), D(2023, 7, 1), D(2023, 8, 1)),
        (2, "Revenue"): (D(2024, 1, 1), D(2024, 1, 1), D(2024, 1, 1)),
        (3, "Revenue"): (open_end, open_end, open_end),
        (1, "Profit"): (open_end, D(2023, 6, 1), open_end),
        (2, "Profit"): (open_end, open_end, open_end),
    }


def test_restage_change_set_gives_the_same_table_as_restaging(spark):
    stage = make(spark, "stage_lines", [
        _stage(1, PAY, D(2023, 1, 10), batch="B0", order_no="X"),
        _stage(2, PAY, D(2023, 1, 11), batch="B0", order_no="W"),
        _stage(5, PAY, D(2023, 2, 10), batch="B1", order_no="X"),      # re-delivers X of B0
        _stage(6, PAY, D(2023, 2, 11), batch="B1", order_no="Y"),
        _stage(3, SALE, D(2023, 2, 11), batch="B1", order_no="S")])     # the batch's sales stay
    new_rows = ingest.stage_payment_batch(stage, "B1").drop("stage_id")
    inserted, superseded = ingest.restage_changes(stage, "B1", new_rows)
    assert sorted(r.stage_id for r in superseded.collect()) == [1, 5, 6]
    key = lambda df: sorted((r.stage_id, r.order_no, r.batch) for r in df.collect())
    after = ingest.apply_restage(stage, inserted, superseded)
    assert key(after) == key(ingest.restage(stage, "B1", new_rows))
    assert key(after) == [(2, "W", "B0"), (3, "S", "B1"), (4, "X", "B1"), (5, "Y", "B1")]


def test_attainment_and_rates_per_incentive(spark):
    # Made-up credits: two incentives of one position and period, one name in mixed case and padded.
    credits = make(spark, "credits", [
        dict(credit_id=1, txn_id=1, order_no="O1", position_id=7, period_id=1, name="Revenue bonus",
             value=30, comp_date=D(2023, 1, 5), contribution=12.345),
        dict(credit_id=2, txn_id=2, order_no="O2", position_id=7, period_id=1, name="Revenue bonus",
             value=10, comp_date=D(2023, 1, 6), contribution=7.655),
        dict(credit_id=3, txn_id=3, order_no="O3", position_id=7, period_id=1, name=" signings Kicker",
             value=5, comp_date=D(2023, 1, 7), contribution=None)])
    att = sorted((r.incentive, None if r.attainment is None else float(r.attainment))
                 for r in lineage.attainment(credits).collect())
    assert att == [("REVENUE", 20.0), ("SIGNINGS", None)]
    rates = sorted((r.name, None if r.attainment is None else float(r.attainment),
                    None if r.rate is None else float(r.rate)) for r in lineage.commission_rates(credits).collect())
    assert rates == [(" SIGNINGS KICKER", None, None), ("REVENUE BONUS", 20.0, 2.0)]


def _two_runs(spark):
    """Two runs of one half-year for position 7: profit changes, revenue does not, signings are new."""
    runs = spark.createDataFrame([(1, 10, "HY1 2024"), (2, 20, "HY1 2024")], "run_key long, program_id long, half_name string")
    final = spark.createDataFrame(
        [(program, 7, element, "EUR", f"Q_{element}_Final", value) for program, element, value in [
            (10, "Revenue", 10.0), (10, "Profit", 9.0), (20, "Revenue", 10.0), (20, "Profit", 11.0), (20, "Signings", 5.0)]],
        "program_id long, position_id long, element string, unit string, quota_name string, final double")
    trace = spark.createDataFrame(
        [(1, 7, "HY1 2024", 1, "ACCEPTED", T(2024, 1, 5)), (2, 7, "HY1 2024", 2, "ACCEPTED", T(2024, 2, 5))],
        "document_id long, position_id long, half_name string, run_key long, status string, accepted timestamp_ntz")
    return runs, final, trace


def test_changed_quotas_compare_with_the_version_accepted_before(spark):
    runs, final, trace = _two_runs(spark)
    staged = (trace.join(runs.drop("half_name"), "run_key").join(final, ["program_id", "position_id"])
              .withColumnRenamed("final", "value"))
    got = sorted((r.document_id, r.element) for r in quotas.changed_quotas(staged, trace, final, runs).collect())
    assert got == [(1, "Profit"), (1, "Revenue"), (2, "Profit"), (2, "Signings")]


def test_item_acceptance_opens_the_newest_run(spark):
    runs, final, trace = _two_runs(spark)
    rows = quotas.accept_quota_items(trace.filter("document_id = 1"), final, runs).collect()
    assert sorted((r.element, r.run_key) for r in rows if r.is_active) == [("Profit", 2), ("Revenue", 2)]


def test_exact_product_of_wide_decimals(spark):
    from comptide.plans.statements import exact_product
    rows = [("150000000.1234567891", "2000000000.0000000009"), ("-3.5000000001", "7.25"), ("0.3333333333", "0.3333333333"), (None, "1")]
    wide = decimal.Context(prec=60)
    df = spark.createDataFrame(rows, "a string, b string").selectExpr("a AS x", "CAST(a AS decimal(25,10)) a", "CAST(b AS decimal(25,10)) b")
    got = {r.x: r.p for r in df.select("x", exact_product("a", "b").alias("p")).collect()}
    for a, b in rows[:3]:
        exact = wide.multiply(decimal.Decimal(a), decimal.Decimal(b))
        assert got[a] == exact.quantize(decimal.Decimal("1e-10"), decimal.ROUND_HALF_UP, wide)
    assert got[None] is None


def test_lookup_grid_cache_is_rebuilt_only_when_the_source_is_newer(spark, tmp_path):
    import os
    import time

    source, cache = str(tmp_path / "quota_minimums.parquet"), str(tmp_path / "grid")
    first = make(spark, "quota_minimums", [dict(element="Revenue", country="DK", cycle=1, value=100),
                                           dict(element="Profit", country="SE", cycle=2, value=50)])
    first.write.parquet(source)
    grid = quotas.cached_minimum_grid(spark, source, cache)
    assert grid.count() == 8                                   # 2 elements x 2 countries x 2 cycles
    assert len(os.listdir(cache)) == 1
    quotas.cached_minimum_grid(spark, source, cache).count()
    assert len(os.listdir(cache)) == 1                         # source unchanged: the build is reused
    time.sleep(1.1)
    make(spark, "quota_minimums", [dict(element="Signings", country="DK", cycle=1, value=7)]) \
        .write.mode("overwrite").parquet(source)               # the test replaces its own source file
    assert quotas.cached_minimum_grid(spark, source, cache).count() == 1
    assert len(os.listdir(cache)) == 2                         # a new build beside the old one
