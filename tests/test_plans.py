import pytest

from martlake.functions.keys import hash_id, packed_ids, text_ids
from martlake.plans import history, measures, star
from martlake.plans.connectors import RETAIL
from martlake.sources.readers import Tables

FACT_SIZED = {
    "load_retail_sales": star.load_retail_sales,
    "harmonized_sales_fact": star.harmonized_sales_fact,
    "widened_sales": star.widened_sales,
    "monthly_sales_by_category_region": measures.monthly_sales_by_category_region,
    "rank_products": measures.rank_products,
    "top_products": measures.top_products,
}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(FACT_SIZED))
def test_fact_queries_stay_in_the_jvm_and_partitioned(spark, sf001, name):
    plan = _plan(FACT_SIZED[name](spark, sf001))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "SinglePartition" not in plan


def test_date_window_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(star.sales_fact(Tables(spark, sf001)))
    assert "LessThan(end_date,2025-01-01)" in plan
    assert "GreaterThanOrEqual(end_date,2016-01-01)" in plan


def test_dedupe_trims_rows_before_the_shuffle(spark, sf001):
    plan = _plan(star.load_retail_sales(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_load_logs_are_not_sorted_before_they_are_dealt_out(spark, sf001):
    steps = [line for line in _plan(star.load_retail_sales(spark, sf001)).splitlines() if "Exchange" in line or " Sort " in line]
    assert len([x for x in steps if "Exchange" in x]) == 1 and "Exchange" in steps[-1]


def test_restated_sales_deal_out_each_feed_once(spark, sf001):
    plan = _plan(history.restated_sales(spark, sf001))
    # one for each feed, one for the monthly sums
    assert plan.count("Exchange hashpartitioning") == 3


def test_ids_travel_in_short_form_and_come_back(spark):
    rows = spark.range(3).select(hash_id("id").alias("product_id"), "id")
    assert {len(r["product_id"]) for r in packed_ids(rows).collect()} == {16}
    assert text_ids(packed_ids(rows)).collect() == rows.collect()


def test_later_steps_read_what_was_stored(spark, sf001, scratch):
    tables = Tables(spark, sf001)
    stored = star.current_sales(tables, RETAIL).limit(3)
    stored.write.parquet(f"{scratch}/sales")
    tables.keep(("current_sales", RETAIL.retailer), spark.read.parquet(f"{scratch}/sales"))
    assert star.clean_sales(tables, [RETAIL]).count() == 3
