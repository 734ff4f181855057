"""Every query runnable over a folder of raw tables, by name (used by the command line)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plushlake.plans import analytics, checks, marts, refresh, reports, rules, upkeep
from plushlake.streaming import jobs as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "mart_daily_orders": marts.mart_daily_orders,
    "monthly_product_sales": marts.monthly_product_sales,
    "monthly_product_refunds": marts.monthly_product_refunds,
    "mart_product_items": marts.mart_product_items,
    "mart_traffic_summary": marts.mart_traffic_summary,
    "check_non_empty": checks.check_non_empty,
    "check_not_null": checks.check_not_null,
    "check_accepted_range": checks.check_accepted_range,
    "check_suite": checks.check_suite,
    "channel_performance_monthly": reports.channel_performance_monthly,
    "campaign_device_conversion": reports.campaign_device_conversion,
    "utm_content_performance": reports.utm_content_performance,
    "referer_host_breakdown": reports.referer_host_breakdown,
    "brand_share_monthly": reports.brand_share_monthly,
    "traffic_by_weekday_hour": reports.traffic_by_weekday_hour,
    "weekly_traffic_trend": reports.weekly_traffic_trend,
    "new_vs_repeat_conversion": reports.new_vs_repeat_conversion,
    "customer_value": reports.customer_value,
    "repeat_purchase_by_cohort": reports.repeat_purchase_by_cohort,
    "visitor_retention_cohorts": reports.visitor_retention_cohorts,
    "days_between_orders": reports.days_between_orders,
    "second_order_curve": reports.second_order_curve,
    "repeat_session_gap": reports.repeat_session_gap,
    "first_touch_attribution": reports.first_touch_attribution,
    "sessions_before_first_order": reports.sessions_before_first_order,
    "time_to_order": reports.time_to_order,
    "session_funnel_flags": reports.session_funnel_flags,
    "funnel_by_landing_page": reports.funnel_by_landing_page,
    "landing_page_test": reports.landing_page_test,
    "bounce_rate_by_landing_month": reports.bounce_rate_by_landing_month,
    "billing_page_test": reports.billing_page_test,
    "product_page_clickthrough": reports.product_page_clickthrough,
    "pageviews_per_session": reports.pageviews_per_session,
    "session_duration": reports.session_duration,
    "peak_open_sessions": reports.peak_open_sessions,
    "page_transitions": reports.page_transitions,
    "exit_pages": reports.exit_pages,
    "crawler_sessions": reports.crawler_sessions,
    "monthly_revenue_growth": reports.monthly_revenue_growth,
    "daily_revenue_running_total": reports.daily_revenue_running_total,
    "orders_by_weekday": reports.orders_by_weekday,
    "yearly_business_summary": reports.yearly_business_summary,
    "refund_rate_by_sale_month": reports.refund_rate_by_sale_month,
    "refund_delay_by_product": reports.refund_delay_by_product,
    "product_mix_share": reports.product_mix_share,
    "cross_sell_pairs": reports.cross_sell_pairs,
    "cross_sell_attach_rate": reports.cross_sell_attach_rate,
    "monthly_product_aov": reports.monthly_product_aov,
    "product_launch_ramp": reports.product_launch_ramp,
    "top_products_by_month": reports.top_products_by_month,
    "raw_table_profile": reports.raw_table_profile,
    "duplicate_rows_report": reports.duplicate_rows_report,
    "key_conflicts": reports.key_conflicts,
    "orphan_references": reports.orphan_references,
    "order_item_reconciliation": reports.order_item_reconciliation,
    "unparseable_timestamps": refresh.unparseable_timestamps_job,
    "late_arrivals": reports.late_arrivals,
    "approx_monthly_unique_users": analytics.approx_monthly_unique_users,
    "rolling_unique_visitors": analytics.rolling_unique_visitors,
    "approx_order_value_quantiles": analytics.approx_order_value_quantiles,
    "approx_session_duration_quantiles": analytics.approx_session_duration_quantiles,
    "conversion_propensity_model": analytics.conversion_propensity_model,
    "refund_risk_model": analytics.refund_risk_model,
    "repeat_buyer_model": analytics.repeat_buyer_model,
    "daily_revenue_forecast": analytics.daily_revenue_forecast,
    "markov_channel_attribution": analytics.markov_channel_attribution,
    "streaming_daily_orders": streaming.streaming_daily_orders,
    "streaming_traffic_summary": streaming.streaming_traffic_summary,
    "streaming_funnel_counts": streaming.streaming_funnel_counts,
    "streaming_session_activity": streaming.streaming_session_activity,
    "ingest_tables": refresh.ingest_tables_job,
    "build_models": refresh.build_models_job,
    "full_refresh": refresh.full_refresh_job,
    "channel_attribution": rules.channel_attribution,
    "funnel_step": rules.funnel_step,
    "attribution_defaults": rules.attribution_defaults,
    "visitor_type": rules.visitor_type,
    "product_short_name": rules.product_short_name,
    "multi_item_flag": rules.multi_item_flag,
    "cross_sell_flag": rules.cross_sell_flag,
    "order_profit_margin": rules.order_profit_margin,
    "item_profit": rules.item_profit,
    "join_orders_products": marts.join_orders_products,
    "join_items_products": marts.join_items_products,
    "join_refunds_items": marts.join_refunds_items,
    "join_sales_refunds": marts.join_sales_refunds,
    "join_sessions_orders": marts.join_sessions_orders,
    "parquet_snapshot": refresh.parquet_snapshot_job,
    "warehouse_overwrite": refresh.warehouse_overwrite_job,
    "clean_raw_tables": upkeep.clean_raw_tables,
    "order_fact_table": upkeep.order_fact_table,
    "order_version_history": upkeep.order_version_history,
    "refunds_with_order_as_of": upkeep.refunds_with_order_as_of,
    "materialize_view": refresh.materialize_views_job,
    "materialize_table": refresh.materialize_tables_job,
}
