"""Each job with reference SQL returns the same rows as DuckDB does for that query."""

import pytest

from tests.support.tables import assert_matches_reference_sql
from tillhouse.plans.bronze import maintenance
from tillhouse.plans.gold import carts, customers, invoices, products
from tillhouse.plans.quality import consistency
from tillhouse.plans.silver import current, history, identity, lines
from tillhouse.streaming import cart_join, sales


@pytest.mark.parametrize(
    "job",
    [
        maintenance.remove_replayed_batches,
        consistency.find_price_outliers,
        current.silver_carts,
        history.user_address_history,
        history.carts_with_address_as_of,
        history.cart_line_changes,
        identity.match_product_catalogs,
        identity.link_user_accounts,
        invoices.match_returns_to_purchases,
        products.gold_product_abc,
        products.gold_product_pairs,
        products.frequent_product_sets,
        customers.gold_customer_rfm,
        carts.gold_cart_discounts,
        sales.stream_customer_visits,
        cart_join.stream_cart_line_join,
    ],
)
def test_salted_joins_and_range_scans_match_reference_sql(
    spark, awkward_dir, large_scale_plans, job
):
    assert_matches_reference_sql(job(spark, awkward_dir), job, awkward_dir)
