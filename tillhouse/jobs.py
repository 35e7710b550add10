"""Registry of the jobs available from the CLI, grouped by category."""

from tillhouse.plans.bronze import (
    drills,
    export,
    ingestion,
    load,
    maintenance,
    previews,
    quarantine,
    replay,
    retention,
)
from tillhouse.plans.gold import (
    carts,
    customers,
    estimates,
    invoices,
    layers,
    products,
    revenue,
    star,
)
from tillhouse.plans.models import (
    anomalies,
    demand,
    recommendations,
    repeat_purchase,
    segments,
)
from tillhouse.plans.quality import (
    consistency,
    csv_inspection,
    deliveries,
    drift,
    faults,
    profile,
)
from tillhouse.plans.silver import current, history, identity, lines, merge
from tillhouse.streaming import cart_join, sales
from tillhouse.streaming import deliveries as live_deliveries

JOBS = {
    "bronze": (
        load.load_carts,
        load.load_cart_products,
        load.load_users,
        load.load_user_addresses,
        load.load_online_retail,
        ingestion.run_bronze_ingestion,
        drills.rerun_bronze_ingestion,
        drills.resume_bronze_ingestion,
        ingestion.load_report,
        quarantine.load_carts_with_quarantine,
        quarantine.load_users_with_quarantine,
        quarantine.load_retail_with_quarantine,
        replay.replay_quarantine,
        export.export_bronze_to_database,
        export.ingest_to_database,
        drills.rehearse_database_ingestion,
        retention.erase_inactive_users,
        maintenance.remove_replayed_batches,
        maintenance.compact_online_retail,
    ),
    "previews": (
        previews.unnest_envelope,
        previews.project_cart_header,
        previews.explode_cart_products,
        previews.project_user_profile,
        previews.flatten_user_address,
        previews.extract_sales,
        previews.split_parent_child,
        previews.normalize_missing,
        previews.parse_day_first_timestamp,
        previews.cast_nullable_string,
        previews.cast_required_long,
        previews.cast_double,
        previews.cast_nullable_long,
    ),
    "quality": (
        faults.check_cart_responses,
        faults.check_user_documents,
        faults.check_retail_files,
        faults.check_required_fields,
        faults.explain_failed_runs,
        csv_inspection.stage_csv_records,
        csv_inspection.infer_csv_types,
        csv_inspection.count_csv_missing_markers,
        deliveries.find_unloaded_fields,
        deliveries.check_cart_paging,
        deliveries.find_repeated_deliveries,
        profile.bronze_load_report,
        profile.profile_bronze_columns,
        profile.retail_arrival_delay,
        consistency.check_bronze_links,
        consistency.reconcile_cart_totals,
        consistency.find_price_outliers,
        drift.check_load_volumes,
        drift.find_column_drift,
    ),
    "silver": (
        current.silver_users,
        current.silver_carts,
        lines.silver_retail_lines,
        merge.merge_user_documents,
        merge.merge_cart_responses,
        merge.merge_retail_files,
        history.user_address_history,
        history.carts_with_address_as_of,
        history.cart_line_changes,
        identity.product_dimension,
        identity.match_product_catalogs,
        identity.link_user_accounts,
    ),
    "gold": (
        layers.run_files_to_gold,
        layers.run_documents_to_gold,
        layers.rebuild_sales_marts,
        star.gold_retail_star,
        revenue.gold_revenue_rollup,
        revenue.refresh_daily_revenue,
        revenue.gold_revenue_trend,
        invoices.gold_invoices,
        invoices.match_returns_to_purchases,
        products.gold_top_products,
        products.gold_product_abc,
        products.gold_product_pairs,
        products.frequent_product_sets,
        customers.gold_customer_rfm,
        customers.gold_cohort_retention,
        carts.gold_cart_discounts,
        carts.gold_cart_value_by_segment,
        estimates.approx_active_customers,
        estimates.approx_line_amount_quantiles,
        estimates.approx_frequent_products,
    ),
    "streams": (
        live_deliveries.stream_cart_responses,
        live_deliveries.stream_retail_files,
        live_deliveries.stream_user_upserts,
        sales.stream_distinct_retail_lines,
        sales.stream_hourly_revenue,
        sales.stream_customer_visits,
        cart_join.stream_cart_line_join,
    ),
    "models": (
        segments.segment_customers,
        recommendations.recommend_products,
        repeat_purchase.predict_repeat_purchase,
        demand.forecast_product_demand,
        anomalies.flag_unusual_invoices,
    ),
}
