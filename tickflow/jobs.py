"""Catalogue of runnable jobs by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickflow.plans import (
    board,
    change_log,
    companies,
    kept_summaries,
    loads,
    market_bars,
    market_trends,
    repairs,
    trade_analytics,
    trade_lake,
    trade_tables,
    trend_model,
)
from tickflow.streaming import delivery, landing, live, preview

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    market_bars,
    trade_analytics,
    market_trends,
    kept_summaries,
    repairs,
    trade_tables,
    change_log,
    trade_lake,
    companies,
    loads,
    board,
    trend_model,
)

# Jobs whose stream form replaces a batch function of the same name.
_STREAM_JOBS: dict[str, Job] = {
    "changes_to_lake": landing.changes_to_lake,
    "stream_progress": landing.stream_progress,
    "lake_to_warehouse": delivery.lake_to_warehouse,
    "stream_trade_dedup": live.stream_trade_dedup,
    "stream_latest_price": live.stream_latest_price,
    "stream_bars_1m": live.stream_bars_1m,
    "stream_cdc_upsert": live.stream_cdc_upsert,
    "stream_daily_vwap": live.stream_daily_vwap,
    "decode_wrapped_envelopes": preview.decode_wrapped_envelopes,
}

_JOB_NAMES = (
    "bars_1m bars_intraday_rollup bars_daily bars_weekly bars_monthly latest_quote newest_page_per_symbol "
    "bar_history_range bars_as_json upsert_bar_history bar_trade_reconciliation session_coverage_gaps "
    "daily_returns trend_slope moving_average_signals ema_trend live_vwap buy_sell_imbalance index_turnover "
    "top_turnover_symbols approx_trade_size_quantiles session_trades symbol_trades_in_range "
    "approx_distinct_trades duplicate_trade_conflicts trades_after_cursor intraday_trades validate_trade_feed "
    "decode_envelopes quarantine_envelopes latest_per_key current_trade_state apply_changes_to_store "
    "recent_trades_from_log audit_deletes change_lag_report route_changes parse_lake_times compact_lake "
    "recent_trades trades_in_lake_range tagged_companies streamed_rows_in_range active_symbols active_index_symbols untagged_companies "
    "current_listing index_members_of_group index_joiners_leavers tag_index_members "
    "tag_index_members_clear_leavers capture_listing_changes company_history load_companies "
    "export_companies csv_roundtrip_companies clear_company_table load_trades insert_if_absent_by_symbol_id "
    "load_bars flatten_board load_price_board board_spread_stats price_limit_hits "
    "foreign_flow_daily book_depth_imbalance trend_direction_model trades_with_quotes backtest_signals "
    "market_breadth market_index refresh_minute_bars activity_between_dates merge_lake_files query_lake_sql "
    "find_missing_volume fill_bar_history repair_lake load_trades_into_buckets "
    "comoving_symbols reconcile_trade_table changes_of_merge trades_from_clusters"
).split()


def catalogue() -> dict[str, Job]:
    """Every job by name."""
    jobs: dict[str, Job] = {}
    for name in _JOB_NAMES:
        for mod in _MODULES:
            if hasattr(mod, name):
                jobs[name] = getattr(mod, name)
                break
    jobs.update(_STREAM_JOBS)
    return jobs
