"""Plan checks: no Python in the hot path, pruned scans, no single-task sorts."""

import pytest

from orderguard.plans import master_data, models, screening

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")

JOBS = [screening.scored_messages, screening.message_fraud_reasons,
        screening.duplicate_orders, screening.distinct_buyers_by_country,
        models.savings_summary, models.fraud_by_user, models.fraud_by_product,
        models.daily_fraud_trend, master_data.order_reference_check,
        master_data.orphan_orders_by_day, master_data.voucher_usage_report]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf(spark, small, job):
    plan = _plan(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(models.fraud_amount_by_country(spark, small))
    schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert sorted(f.split(":")[0] for f in schema.split(",")) == [
        "amount", "country", "created_date", "status"]


def test_status_filter_reaches_the_scan(spark, small):
    plan = _plan(master_data.stored_fraud_orders(spark, small))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,frauds)]" in plan


def test_ranking_sorts_without_a_global_window(spark, small):
    df = models.ranked_fraud_by_product(spark, small)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number" not in plan.lower()
    positions = [r.position for r in df.orderBy("position").collect()]
    assert positions == list(range(1, len(positions) + 1))


def test_hot_user_is_reduced_before_the_user_join(spark, small):
    plan = _plan(models.fraud_by_user(spark, small))
    # the fraud rows are aggregated by (user_id, country) before meeting the users
    assert plan.count("HashAggregate") >= 4


def test_each_message_is_parsed_once(spark, small):
    plan = _plan(screening.scored_messages(spark, small))
    assert plan.count("from_json(") == 1
    assert plan.count("jsonObjectKeys") == 1


def test_day_range_and_status_reach_the_scan(spark, small):
    plan = _plan(master_data.stored_orders_of_day(spark, small))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(created_date" in pushed and "LessThan(created_dat" in pushed
