"""Check physical plans for optimizations that only matter at larger scales than the tests reach."""

import re

import pytest

from reeltally.models.growth_shapes import compute_weekly_shares
from reeltally.plans import collection, history, topic, warehouse
from reeltally.session import default_settings
from reeltally.sources.tables import read_table
from tests.builders import day


@pytest.fixture
def executed(spark, data_root):
    def get_final_plan(plan):
        result = plan(spark, f"{data_root}/sf0.01")
        result.collect()
        return (
            result._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan")[0]
        )

    return get_final_plan


@pytest.mark.parametrize(
    "plan, parser",
    [
        (topic.approx_delivery_lag, "from_json"),
        (collection.video_details, "from_json"),
        (warehouse.export_reconcile, "regexp_extract_all"),
    ],
)
def test_text_is_parsed_by_single_jvm_operator(executed, plan, parser):
    physical_plan = executed(plan)
    assert sum(parser in line for line in physical_plan.splitlines()) == 1
    assert "Python" not in physical_plan


def test_scan_uses_column_pruning_and_predicate_pushdown(executed):
    (scan,) = (
        line
        for line in executed(history.rolling_week_gains).splitlines()
        if "Scan" in line
    )
    assert "title" not in scan and "likes" not in scan
    assert "PushedFilters: [IsNotNull(video_id)" in scan


def test_growth_shapes_push_down_six_date_filters(spark, data_root):
    archive = read_table(spark, f"{data_root}/sf0.01", "video_snapshots")
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = (
            compute_weekly_shares(archive, day(0), 5)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert plan.partition("PushedFilters")[2].count("LessThan(observed_at") == 6


def test_daily_top_ten_limit_is_applied_before_shuffle(executed):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", executed(history.trending_videos_daily)
    )


def test_slice_lookup_uses_whole_stage_codegen(executed):
    operators = executed(history.counter_regressions).splitlines()
    lookup_operators = [line for line in operators if "found#" in line]
    assert lookup_operators and all("*(" in line for line in lookup_operators)
