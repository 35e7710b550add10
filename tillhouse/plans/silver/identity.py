"""Entity resolution for products and user accounts."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import (
    normalize_email,
    normalize_phone,
    trim_to_null,
    extract_distinct_words,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.nested import evaluate_once
from tillhouse.operators.similarity import set_similarity_join
from tillhouse.plans.silver.lines import PURCHASE_FILTER, read_lines
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


def build_product_master(lines: DataFrame) -> DataFrame:
    """Return each stock code's most common description, latest price and first/last seen times."""
    is_sale = F.expr(PURCHASE_FILTER) & F.isnotnull("invoicedate")
    price_stats = (
        lines.filter(F.isnotnull("stockcode"))
        .groupBy(
            "stockcode", trim_to_null("description").alias("description"), "unitprice"
        )
        .agg(
            F.count("*").alias("lines"),
            F.min("invoicedate").alias("first_seen"),
            F.max("invoicedate").alias("last_seen"),
            F.max(F.when(is_sale, F.col("invoicedate"))).alias("sold_at"),
        )
    )
    date_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    sale = F.when(F.isnotnull("sold_at"), F.struct("sold_at", "unitprice"))
    description_stats = price_stats.groupBy("stockcode", "description").agg(
        F.sum("lines").alias("lines"), F.max(sale).alias("sale"), *date_range_aggs
    )
    frequency_sort_key = F.when(
        F.isnotnull("description"), F.struct(-F.col("lines"), "description")
    )
    return description_stats.groupBy("stockcode").agg(
        F.min(frequency_sort_key)["description"].alias("description"),
        F.count("description").alias("description_count"),
        *date_range_aggs,
        F.max("sale")["unitprice"].alias("latest_price"),
        F.sum("lines").alias("line_count"),
    )


def product_dimension(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the product dimension from invoice lines with conflicting descriptions and prices."""
    catalog = build_product_master(read_lines(spark, data_dir))
    return Warehouse(spark, warehouse_dir).replace("silver_products", catalog)


def match_product_catalogs(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Fuzzy-match cart products to stock codes by name, since they share no join key.

    Names are compared by the Jaccard similarity of their word sets.
    """

    def read_tokenized_names(table: str, key: str, name_col: str) -> DataFrame:
        names = (
            read_table(spark, data_dir, table).select(key, name_col).dropna().distinct()
        )
        return evaluate_once(
            materialize(names), words=extract_distinct_words(name_col)
        ).drop(name_col)

    titles = read_tokenized_names("bronze_cart_products", "product_id", "title")
    descriptions = read_tokenized_names(
        "bronze_online_retail", "stockcode", "description"
    )
    similar_pairs = materialize(
        set_similarity_join(titles, descriptions, Fraction(str(threshold)))
    )
    # Common names can skew either side, so use lookup joins to spread each side across tasks.
    matched_titles = lookup_join(
        titles.withColumnRenamed("words", "left_words"), similar_pairs, ["left_words"]
    )
    stock_codes = descriptions.withColumnRenamed("words", "right_words")
    return (
        lookup_join(stock_codes, matched_titles.drop("left_words"), ["right_words"])
        .groupBy("product_id", "stockcode")
        .agg(F.max("similarity").alias("similarity"))
    )


def link_user_accounts(
    spark: SparkSession, data_dir: str, most_holders: int = 20
) -> DataFrame:
    """Group accounts that are transitively connected by shared emails or phone numbers.

    A value shared by more than ``most_holders`` accounts is treated as a placeholder and ignored.
    Each group is identified by its minimum account id.
    """
    users = read_table(spark, data_dir, "bronze_users").filter(F.isnotnull("id"))
    contact = F.posexplode(
        F.array(normalize_email("email"), normalize_phone("phone"))
    ).alias("kind", "value")
    contacts = users.select("id", contact).filter(F.isnotnull("value"))
    shared_contacts = (
        contacts.groupBy("kind", "value")
        .agg(F.count_distinct("id").alias("holders"), F.min("id").alias("b"))
        .filter(F.col("holders").between(2, most_holders))
    )
    # Linking accounts that share a contact to their minimum id connects them with one edge each.
    edges = lookup_join(contacts, shared_contacts, ["kind", "value"]).select(
        F.col("id").alias("a"), "b"
    )
    linked_accounts = materialize(
        connected_components(edges).withColumnRenamed("node", "id")
    )
    groups = linked_accounts.groupBy("component").agg(
        F.min("id").alias("least"), F.count("*").alias("size")
    )
    return (
        users.select("id")
        .distinct()
        .join(lookup_join(linked_accounts, groups, ["component"]), "id", "left")
        .select(
            "id",
            F.coalesce("least", "id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )
