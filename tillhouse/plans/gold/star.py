"""A star schema of invoice lines with date, product, customer and country dimensions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.keyed import union_all
from tillhouse.operators.lookup import estimate_size_bytes, lookup_join
from tillhouse.plans.silver.lines import deduplicate_lines
from tillhouse.session import limit_task_size, run_concurrently
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Commit, PublishCheckError, Snapshot, Warehouse

FACT_TABLE = "fact_invoice_lines"
DATE_DIMENSION = "dim_date"
UNKNOWN_KEY = 0


@dataclass(frozen=True)
class Dimension:
    """A dimension table that maps each ``natural`` key to a stable surrogate ``key``."""

    table: str
    key: str
    natural: str

    def extend(self, commit: Commit, distinct_values: DataFrame) -> DataFrame:
        """Append new members with surrogate keys above the current maximum; return the table."""
        natural_keys = distinct_values.select(self.natural).dropna()
        surrogate_key = F.monotonically_increasing_id() + 1
        if self.table in commit.tables:
            existing = commit.read(self.table)
            surrogate_key += existing.agg(F.max(self.key)).scalar()
            new_keys = natural_keys.join(existing, self.natural, "left_anti")
            members = new_keys.select(surrogate_key.alias(self.key), "*")
        else:
            members = _add_unknown_member(
                natural_keys.select(surrogate_key.alias(self.key), "*")
            )
        commit.append(self.table, members)
        return commit.read(self.table)


DIMENSIONS = (
    Dimension("dim_product", "product_key", "stockcode"),
    Dimension("dim_customer", "customer_key", "customerid"),
    Dimension("dim_country", "country_key", "country"),
)
_SURROGATE_KEYS = {
    DATE_DIMENSION: "date_key",
    **{dimension.table: dimension.key for dimension in DIMENSIONS},
}
STAR_TABLES = (FACT_TABLE, *_SURROGATE_KEYS)


def _add_unknown_member(members: DataFrame) -> DataFrame:
    """Add the unknown member to a dimension whose first column is its surrogate key."""
    unknown = members.sparkSession.sql(f"SELECT {UNKNOWN_KEY} AS {members.columns[0]}")
    return members.unionByName(unknown, allowMissingColumns=True)


def _date_key(day: Column) -> Column:
    key = F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
    return F.coalesce(key, F.lit(UNKNOWN_KEY)).alias("date_key")


def _value_counts(lines: DataFrame) -> dict[str, DataFrame]:
    """Compute value counts for ``day`` and each natural key column in a single pass."""
    names = ["day", *(dimension.natural for dimension in DIMENSIONS)]
    dated_lines = lines.withColumn("day", F.to_date("invoicedate"))
    grouping_col = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in names)
    ).alias("column")
    grouped = dated_lines.groupingSets([[name] for name in names], *names)
    counts = materialize(grouped.agg(grouping_col, F.count("*").alias("count")))
    return {
        name: counts.filter(F.col("column") == name).select(name, "count")
        for name in names
    }


def _build_date_dimension(invoice_days: DataFrame) -> DataFrame:
    """Build one row per day from the first invoice to the last, including days without sales."""
    date_range = invoice_days.agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    day = F.col("calendar_date")
    return date_range.select(F.explode("days").alias("calendar_date")).select(
        _date_key(day),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.weekofyear(day).alias("iso_week"),
        (F.weekday(day) + 1).alias("iso_weekday"),
    )


def check_referential_integrity(snapshot: Snapshot) -> None:
    """Raise unless every foreign key in the fact table matches exactly one dimension row."""
    fact_keys = snapshot.read(FACT_TABLE).unpivot(
        [], list(_SURROGATE_KEYS.values()), "dimension", "key"
    )
    dim_keys = [
        snapshot.read(table).selectExpr(
            f"'{key}' AS dimension", f"{key} AS key", "1 AS rows"
        )
        for table, key in _SURROGATE_KEYS.items()
    ]
    grouped = union_all([fact_keys.withColumn("rows", F.lit(0)), *dim_keys]).groupBy(
        "dimension", "key"
    )
    violation = grouped.agg(F.sum("rows").alias("rows")).filter("rows != 1").first()
    if violation:
        raise PublishCheckError(
            f"{violation.dimension} {violation.key} has {violation.rows} members"
        )


def write_star(
    commit: Commit, lines: DataFrame, source: DataFrame | None = None
) -> None:
    """Extend the dimensions, preserving existing surrogate keys, and replace the fact table.

    One scan of the key columns finds the dimension members, date range and hot keys; a second
    writes the facts. If ``lines`` is not persisted, pass the ``source`` it is derived from. The
    first scan then reads ``source``, so ``lines`` is computed only once.
    """
    counts = _value_counts(lines if source is None else source)
    dim_dfs = run_concurrently(
        commit.spark, lambda d: d.extend(commit, counts[d.natural]), DIMENSIONS
    )
    commit.replace(
        DATE_DIMENSION, _add_unknown_member(_build_date_dimension(counts["day"]))
    )
    facts = lines
    for dimension, dim_df in zip(DIMENSIONS, dim_dfs):
        join_key = dimension.natural
        joined = lookup_join(
            facts, dim_df, [join_key], "left", stored=True, key_counts=counts[join_key]
        )
        facts = joined.fillna({dimension.key: UNKNOWN_KEY})
    keys = [dimension.key for dimension in DIMENSIONS]
    date_key = _date_key(F.to_date("invoicedate"))
    commit.replace(
        FACT_TABLE, facts.select("invoiceno", date_key, *keys, "quantity", "amount")
    )
    check_referential_integrity(commit)


def gold_retail_star(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema for dashboards, and return the facts joined to their dimensions.

    Lines with a missing date, product, customer or country are kept and get the unknown key, 0.
    """
    bronze = read_table(spark, data_dir, "bronze_online_retail")
    warehouse = Warehouse(spark, warehouse_dir)
    with limit_task_size(
        spark, estimate_size_bytes(bronze)
    ), warehouse.commit() as commit:
        write_star(commit, deduplicate_lines(bronze, ranged_by=None), source=bronze)
    joined = facts = commit.read(FACT_TABLE)
    for dimension in DIMENSIONS:
        dim_df = commit.read(dimension.table)
        joined = lookup_join(
            joined, dim_df, [dimension.key], skewed_like=facts, stored=True
        )
    natural_keys = [dimension.natural for dimension in DIMENSIONS]
    return joined.select(
        "invoiceno", *_SURROGATE_KEYS.values(), *natural_keys, "quantity", "amount"
    )
