"""Frequent pair and itemset mining. Both operators take distinct ``basket`` and ``item`` rows.

Counts are aggregated map-side, so only partial counts are shuffled, and no task holds more than a
bounded part of any basket. The input is read several times and should be materialized.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.keyed import union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.session import settings, get_shuffle_partitions
from tillhouse.storage.scratch import materialize

_MASK_BITS = 63
# A task keeps one count per distinct pair, at about 100 bytes each.
_PAIRS_PER_TASK = 2_000_000


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile: int = 256
) -> DataFrame:
    """Return exact counts of the item pairs that co-occur in at least ``min_baskets`` baskets.

    Returns ``item_a`` < ``item_b``, ``baskets_both``, ``baskets_a`` and ``baskets_b``.

    The ``min_baskets - 1`` largest baskets cannot make a pair frequent on their own, so they are
    never expanded into pairs: each item tracks them in a bitmask, and the shared bits are added to
    the counts from the remaining baskets. In those, infrequent items are dropped, and any basket
    with more than ``tile`` items is split into tiles counted in separate tasks. The task count
    scales with the number of pairs, which Spark cannot infer from the input size in bytes.
    """
    spark = basket_items.sparkSession
    sizes = materialize(basket_items.groupBy("basket").agg(F.count("*").alias("size")))
    largest = sizes.orderBy(F.desc("size"), "basket").take(
        min(min_baskets - 1, _MASK_BITS)
    )
    bits = [
        F.when(F.col("basket") == row.basket, 1 << bit)
        for bit, row in enumerate(largest)
    ]
    basket_bit = F.coalesce(*bits, F.lit(0)).cast("long")
    items = materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"), F.bit_or(basket_bit).alias("bits"))
        .filter(F.col("baskets") >= min_baskets)
        .withColumn("code", F.monotonically_increasing_id())
    )

    size, is_pairable = F.col("size"), basket_bit == 0
    chunk_counts = sizes.filter(size > tile).select(
        "basket", F.ceil(size / tile).alias("pieces")
    )
    counts = sizes.withColumnRenamed("size", "count")
    pairable = lookup_join(
        basket_items.filter(is_pairable),
        chunk_counts,
        ["basket"],
        "left",
        key_counts=counts,
    )
    # Only frequent items are kept. They also use memory, so each counts as one extra pair.
    capped_size = F.least(size, F.lit(items.count()))
    num_pairs = (
        sizes.filter(is_pairable)
        .agg(F.sum(capped_size * (capped_size + 1) / 2))
        .first()[0]
        or 0
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_pairs / _PAIRS_PER_TASK)
    )
    num_partitions = max(num_tasks, get_shuffle_partitions(spark))
    with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        pairs_within = _pairs_within_chunks(
            _build_basket_chunks(pairable, items, num_tasks)
        )
        pairs_across = _pairs_across_chunks(
            _build_basket_chunks(
                pairable.filter(F.isnotnull("pieces")), items, num_tasks
            )
        )
        pair_counts = (
            pairs_within.union(pairs_across).groupBy("code_x", "code_y").count()
        )
        return materialize(_add_large_basket_counts(pair_counts, items, min_baskets))


def _build_basket_chunks(
    basket_items: DataFrame, items: DataFrame, num_tasks: int
) -> DataFrame:
    """Collect the sorted ``codes`` of frequent items per basket, or per chunk of a split basket."""
    counts = items.withColumnRenamed("baskets", "count")
    return (
        lookup_join(
            basket_items,
            items.select("item", "code"),
            ["item"],
            stored=True,
            key_counts=counts,
        )
        .select(
            "basket",
            "pieces",
            F.pmod(F.xxhash64("code"), "pieces").alias("piece"),
            "code",
        )
        .repartition(num_tasks, "basket", "piece")
        .groupBy("basket", "pieces", "piece")
        .agg(F.sort_array(F.collect_list("code")).alias("codes"))
    )


def _add_large_basket_counts(
    pair_counts: DataFrame, items: DataFrame, min_baskets: int
) -> DataFrame:
    """Add the co-occurrences recorded in the item bitmasks, and keep the frequent pairs.

    Most pairs are infrequent and few items have bits set, so the bitmasks alone are joined first.
    Only the frequent pairs are then joined with the full item table.
    """

    def join_item_fields(
        pairs: DataFrame, side: str, table: DataFrame, *fields: str
    ) -> DataFrame:
        key = f"code_{side}"
        code = F.col("code").alias(key)
        details = table.select(code, F.struct(*fields).alias(side))
        counts = items.select(code, F.col("baskets").alias("count"))
        return lookup_join(
            pairs, details, [key], "left", stored=True, key_counts=counts
        )

    bitmasks = materialize(items.filter("bits != 0").select("code", "bits"))
    x_bits = F.coalesce("x.bits", F.lit(0))
    y_bits = F.coalesce("y.bits", F.lit(0))
    upper_bound = F.col("count") + F.bit_count(x_bits)
    support = F.col("count") + F.bit_count(x_bits.bitwiseAND(y_bits))
    candidates = join_item_fields(pair_counts, "x", bitmasks, "bits").filter(
        upper_bound >= min_baskets
    )
    frequent = join_item_fields(candidates, "y", bitmasks, "bits").filter(
        support >= min_baskets
    )

    enriched = frequent.select("code_x", "code_y", support.alias("baskets_both"))
    for side in ("x", "y"):
        enriched = join_item_fields(enriched, side, items, "item", "baskets")
    first = F.least("x", "y")
    second = F.greatest("x", "y")
    return enriched.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        "baskets_both",
        first["baskets"].alias("baskets_a"),
        second["baskets"].alias("baskets_b"),
    )


def _pairs_within_chunks(chunks: DataFrame) -> DataFrame:
    """Generate the pairs within each chunk, which holds at most about ``tile`` items."""
    exploded = chunks.select("codes", F.posexplode("codes").alias("place", "code_x"))
    later_codes = F.slice("codes", F.col("place") + 2, F.size("codes"))
    return exploded.select("code_x", F.explode(later_codes).alias("code_y"))


def _pairs_across_chunks(chunks: DataFrame) -> DataFrame:
    """Generate the pairs across chunks of a split basket, using one tile per pair of chunks."""
    tiles = (
        chunks.select(
            "*", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("partner")
        )
        .filter("partner != piece")
        .withColumn("tile", F.sort_array(F.array("piece", "partner")))
        .repartition(get_shuffle_partitions(chunks.sparkSession), "basket", "tile")
        .groupBy("basket", "tile")
        .agg(F.min("codes").alias("these"), F.max("codes").alias("those"))
    )
    pairs = tiles.selectExpr("explode(these) AS x", "those").selectExpr(
        "x", "explode(those) AS y"
    )
    return pairs.select(F.least("x", "y"), F.greatest("x", "y"))


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each sorted set of ``items`` in at least ``min_baskets``, with its ``baskets`` count.

    Itemsets grow by one item per pass, and within a basket an itemset is extended only by items
    already known to be frequent with its prefix. Unlike FP-growth, which builds each item's baskets
    into a tree in a single task, this keeps only counts in memory. Baskets are filtered to frequent
    items, whose number is at most the mean basket size divided by the support.
    """

    def count_frequent(rows: DataFrame, *keys: str) -> DataFrame:
        counts = rows.groupBy(*keys).agg(F.count("*").alias("baskets"))
        return materialize(counts.filter(F.col("baskets") >= min_baskets))

    frequent_items = count_frequent(basket_items, "item")
    baskets = materialize(
        lookup_join(basket_items, frequent_items, ["item"], "left_semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .filter(F.size("rest") > 1)
    )
    levels = [frequent_items.select(F.array("item").alias("items"), "baskets")]
    prefixes = _extend_prefixes(baskets.withColumn("prefix", F.slice("rest", 1, 0)))
    while True:
        candidates = prefixes.select("prefix", F.explode("rest").alias("item"))
        level = count_frequent(candidates, "prefix", "item")
        levels.append(
            level.selectExpr("array_append(prefix, item) AS items", "baskets")
        )
        # A frequent itemset of size n + 1 requires n + 1 frequent subsets of size n.
        if level.count() <= len(levels):
            return union_all(levels)
        extensions = level.groupBy("prefix").agg(
            F.collect_list("item").alias("frequent")
        )
        extendable = lookup_join(
            prefixes, extensions.filter(F.size("frequent") > 1), ["prefix"]
        )
        pruned = extendable.select(
            "prefix", F.array_intersect("rest", "frequent").alias("rest")
        )
        # Materialize to avoid recomputing earlier passes; rebalance to split up large baskets.
        prefixes = _extend_prefixes(
            materialize(pruned.filter(F.size("rest") > 1).hint("rebalance"))
        )


def _extend_prefixes(rows: DataFrame) -> DataFrame:
    """Append each item of ``rest`` to ``prefix`` in its own row, keeping the items after it."""
    exploded = rows.select(
        "prefix", "rest", F.posexplode("rest").alias("place", "item")
    )
    return exploded.filter(F.col("place") + 1 < F.size("rest")).select(
        F.array_append("prefix", F.col("item")).alias("prefix"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
    )
