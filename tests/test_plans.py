"""Tests for the physical plan properties that jobs rely on at scale."""

import re

import pytest

from shopwake.operators.changelog import get_current_rows
from shopwake.operators.joins import join_dimension
from shopwake.plans import dashboards
from shopwake.plans.replicas import orders_as_of
from shopwake.plans.revenue import REVENUE_INPUTS
from shopwake.plans.sales import top_products_per_category
from shopwake.schema import ORDERS
from shopwake.sources.folder import Folder
from shopwake.streaming.deployment import run_all_jobs
from tests.comparison import assert_same_rows


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_latest_change_is_selected_before_single_shuffle(spark, messy_dir, plan_of):
    plan = plan_of(get_current_rows(Folder(spark, messy_dir).log(ORDERS), "status"))
    _, pre_shuffle_plan = plan.split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)
    assert (
        "ReadSchema: struct<seq:bigint,__op:string,id:bigint,status:string>"
        in pre_shuffle_plan
    )


def test_top_products_limit_is_applied_before_shuffle(spark, messy_dir, plan_of):
    assert re.search(
        "WindowGroupLimit .* 10, Partial",
        plan_of(top_products_per_category(spark, messy_dir)),
    )


def test_as_of_filter_is_pushed_down_to_scan(spark, messy_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*LessThan\(__source_ts_ms,",
        plan_of(orders_as_of(spark, messy_dir)),
    )


def test_filter_on_decoded_fields_does_not_reparse_json(spark, messy_dir, plan_of):
    changes = Folder(spark, messy_dir).changes(REVENUE_INPUTS[0])
    plan = plan_of(changes.filter("status = 'PLACED' AND total_amount > 0"))
    conditional_reparse, first_parse = (
        node for node in plan.splitlines() if "from_json" in node
    )
    assert "Generate" in first_parse and re.search(
        r"Project .*CASE WHEN \(+Contains\(image", conditional_reparse
    )
    assert plan.count("from_json") == plan_of(changes).count("from_json")
    assert "order_ref" not in plan and "Python" not in plan


def test_dashboards_read_stored_documents_without_parsing_json(
    spark, messy_dir, tmp_path, plan_of
):
    with pytest.raises(FileNotFoundError, match="No job has written"):
        dashboards.gold_tier_orders(spark, messy_dir, documents=str(tmp_path))
    run_all_jobs(spark, messy_dir, str(tmp_path))
    for dashboard in (
        dashboards.gold_tier_orders,
        dashboards.enriched_orders_histogram,
        dashboards.revenue_by_category,
        dashboards.top_customers_by_spend,
        dashboards.revenue_time_range,
    ):
        dashboard_df = dashboard(spark, "no topics here", documents=str(tmp_path))
        assert "from_json" not in plan_of(dashboard_df)
        assert_same_rows(dashboard_df, dashboard(spark, messy_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(window_start,.*LessThan\(window_start,",
        plan_of(dashboard_df),
    )

    exports = (
        dashboards.export_search_bulk_files(spark, messy_dir, None, source)
        for source in (str(tmp_path), None)
    )
    assert_same_rows(*(export.drop("bulk_file") for export in exports))


def test_dimension_join_splits_skewed_partition(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    facts = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined = join_dimension(
        facts, spark.range(1000).toDF("key").groupBy("key").count(), ["key"]
    )
    assert joined.toArrow().num_rows == 300_000
    assert "skew=true" in plan_of(joined)
