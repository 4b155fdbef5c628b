"""Jobs that write tables, run twice into the same folder."""

from comptide.plans import ingest, payments, quotas, statements
from comptide.sources.sinks import newest_version
from comptide.sources.tables import Tables


def _rows(df):
    return sorted(map(str, df.collect()))


def _newest(spark, path):
    return spark.read.parquet(newest_version(spark, str(path)))


def test_staging_a_batch_twice_gives_the_same_table(spark, sf001, tmp_path):
    stage = Tables(spark, sf001)["stage_lines"]
    tables = []
    for _ in range(2):
        ingest.run_stage_payment_batch(spark, sf001, out=str(tmp_path))
        tables.append(_rows(ingest.apply_restage(stage, _newest(spark, tmp_path / "inserted"), _newest(spark, tmp_path / "superseded"))))
    assert tables[0] == tables[1]
    sales = stage.filter(f"batch = '{ingest.DEFAULT_BATCH}' AND event_type = 'SC-DK-001-001'")
    assert sales.count() and set(_rows(sales)) <= set(tables[0])


def test_staged_assignments_are_replaced(spark, sf001, tmp_path):
    other = "POLICY_P01_20231231_0300"
    first = _rows(ingest.run_stage_payment_assignments(spark, sf001, out=str(tmp_path)))
    ingest.run_stage_payment_assignments(spark, sf001, batch=other, out=str(tmp_path))
    again = _rows(ingest.run_stage_payment_assignments(spark, sf001, out=str(tmp_path)))
    table = _newest(spark, tmp_path / "staged_assignments")
    assert first == again
    assert table.count() == table.dropDuplicates([*ingest.KEY, "position_name"]).count()


def test_written_assignments_have_every_column(spark, sf001, tmp_path):
    before = Tables(spark, sf001)["assignments"]
    payments.run_apply_payment_credit(spark, sf001, out=str(tmp_path))
    after = _newest(spark, tmp_path / "assignments")
    assert after.columns == [*before.columns, "unit"]
    assert after.count() == before.count()


def test_trace_adds_only_unseen_rows_and_refreshes_pending_ones(spark, sf001, tmp_path):
    first = quotas.run_trace_plan_documents(spark, sf001, out=str(tmp_path))
    again = quotas.run_trace_plan_documents(spark, sf001, out=str(tmp_path))
    assert _rows(first) == _rows(again)
    stale = first.withColumn("status", first["status"].substr(1, 0)).replace("", "PENDING", "status").limit(5)
    t = Tables(spark, sf001)
    rows = quotas.territory_quota_rows(t["territory_quotas"], t["positions"])
    renewed = quotas.trace_plan_documents(t["plan_documents"], t["periods"], quotas.quota_runs(t), rows, stale)
    assert _rows(renewed) == _rows(first)


def test_export_replaces_the_earlier_one(spark, sf001, tmp_path):
    totals = statements.export_statements_json
    rows = spark.createDataFrame([(1, 2, 3.5, None)], "position_id long, period_id long, total double, first_run_date timestamp_ntz")
    totals(rows, str(tmp_path / "export"))
    assert totals(rows.limit(0), str(tmp_path / "export")).count() == 0


def test_sync_marks_only_runs_that_fail(spark, sf001, tmp_path):
    """One program's quotas are made too large to add up."""
    t = Tables(spark, sf001)
    good = quotas.sync_quotas(t, str(tmp_path / "good"))
    assert {r.status for r in good.collect()} == {3}
    table = t["territory_quotas"]
    bad = good.orderBy("run_key").first().program_id
    huge = table.selectExpr(*(f"CAST(IF(program_id = {bad}, 999999999999999, final_quota) AS decimal(25,10)) AS final_quota"
                              if c == "final_quota" else c for c in table.columns))
    runs = quotas.sync_quotas(Tables(spark, sf001).with_table("territory_quotas", huge), str(tmp_path / "bad")).collect()
    assert {r.program_id for r in runs if r.status == 1} == {bad}
    assert all(r.message for r in runs if r.status == 1)
