"""Physical plans: filters reach the scan, scans read only needed columns,
and no row-at-a-time Python runs in the reports."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from salesmart import catalog
from salesmart.operators import small
from salesmart.plans.sales import monthly_sales
from salesmart.sources.star import read_star


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_date_filter_is_pushed_into_the_scan(spark, sf0001):
    plan = _plan(catalog.kpis(spark, sf0001, "2024-01-01", "2024-03-31"))
    assert "GreaterThanOrEqual(sale_date,2024-01-01)" in plan
    assert "LessThanOrEqual(sale_date,2024-03-31)" in plan


def test_a_year_of_months_is_a_range_of_dates_at_the_scan(spark, sf0001):
    plan = _plan(catalog.latest_months(spark, sf0001, year=2023))
    assert "GreaterThanOrEqual(sale_date,2023-01-01)" in plan and "LessThan(sale_date,2024-01-01)" in plan


@pytest.mark.parametrize("name", ["customer_360", "retention_monthly"])
def test_later_steps_do_not_read_the_fact_again(spark, sf0001, name):
    assert "sale_facts.parquet" not in _plan(getattr(catalog, name)(spark, sf0001))


def test_monthly_mart_reads_only_its_columns(spark, sf0001):
    plan = _plan(monthly_sales(read_star(spark, sf0001).sale_facts))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    for needed in ("sale_date", "quantity", "net_revenue", "gross_profit"):
        assert needed in schema
    for unneeded in ("customer_id", "unit_cost", "recorded_at", "discount"):
        assert unneeded not in schema


def test_products_are_aggregated_before_the_catalog_join(spark, sf0001):
    plan = _plan(catalog.top_products(spark, sf0001))
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:]


@pytest.mark.parametrize(
    "name, dealt_by",
    [("store_business_grid", "customer_id"), ("report_matrix", "customer_id"), ("seller_mix", "product_id")],
)
def test_tasks_get_a_bounded_number_of_rows(spark, sf0001, monkeypatch, name, dealt_by):
    monkeypatch.setattr(small, "ROWS_PER_TASK", 100)
    plan = _plan(getattr(catalog, name)(spark, sf0001))
    counts = [int(n) for n in re.findall(rf"hashpartitioning\({dealt_by}#[^)]*, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert counts and min(counts) > read_star(spark, sf0001).sale_facts.count() // 100


@pytest.mark.parametrize(
    "name",
    ["monthly_sales", "kpis", "rfm_segment_counts", "abc_class_counts", "revenue_by_category", "active_customers",
     "customer_360", "month_over_month", "revenue_measures", "data_quality", "product_scorecard", "cohort_matrix"],
)
def test_no_row_at_a_time_python(spark, sf0001, name):
    plan = _plan(getattr(catalog, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan
