"""Each job against a DuckDB statement of its result, on the small and the odd tables.

The odd tables repeat rows and keys and put nulls everywhere the schema allows.
"""

from __future__ import annotations

import os

import pytest

from clickweave.plans import (clicks, event_time, projections, running, sql, text, visitors,
                              windows)
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (windows, "tumbling_uv_pv"), (windows, "tumbling_user_click_count"),
    (windows, "hourly_uv_pv"), (windows, "window_report_lines"),
    (windows, "sliding_pv_per_uv"), (windows, "sliding_pv_per_uv_global"),
    (windows, "sliding_uv_per_pv"), (windows, "sliding_uv_per_pv_global"),
    (windows, "late_rows_dropped"),
    (running, "running_clicks_per_user"), (running, "running_max_by"),
    (running, "running_min_by"), (running, "running_sum"), (running, "running_max"),
    (running, "running_min"), (running, "global_running_total"),
    (running, "user_url_count_changelog"),
    (sql, "sql_over_stream"), (sql, "table_select_where"), (sql, "sql_group_count"),
    (sql, "udaf_avg"), (sql, "rowtime_view"), (sql, "sql_scalar_udf"),
    (event_time, "watermark_bounded"), (event_time, "watermark_monotonic"),
    (event_time, "delay_timer_events"), (event_time, "periodic_user_pv"),
    (clicks, "click_dedup_redeliveries"), (clicks, "click_db_append"),
    (clicks, "click_text_rolling_export"),
    (projections, "map_project"), (projections, "filter_rows"),
    (projections, "conditional_project"), (projections, "tee_side_output"),
    (projections, "process_with_timestamp"), (projections, "route_side_outputs"),
    (projections, "connect_coprocess"),
    (text, "text_file_lines"), (text, "flat_map_tokens"), (text, "batch_word_count"),
    (text, "bounded_word_count_running"),
    (visitors, "visitor_sessions"), (visitors, "product_funnel"), (visitors, "longest_pauses"),
    (windows, "hot_pages"), (windows, "user_click_pace"), (windows, "user_window_paths"),
    (event_time, "periodic_report_lines"),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_duckdb(spark, module, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(module, name)(spark, data_dir)
    assert_same(df, data_dir, getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_union_of_two_users(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(projections.union_all_users(spark, data_dir), data_dir, projections.UNION_ALL_SQL)
