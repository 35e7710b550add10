"""Mixing sources to target weights, with built-in functions only.

A source is first taken whole as often as its target allows. The rest is a weighted sample without
replacement (Efraimidis and Spirakis, 2006): each document draws an exponential key, divided by its
quality, and the smallest keys are taken until their sizes add up to what is left.

Only sizes and keys are sorted, in ranges of equal size however large a source is. That yields one
cut-off key per source, by which each document decides for itself, so no text is sorted.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import null_to_empty
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.running import row_count, add_running_aggregates
from tillhouse.storage.scratch import materialize, materialize_result

# A source's weight, given its name and its place: from 0, by code point, with null last.
WeightFunction = Callable[[Column, Column], Column]

MIN_QUALITY = 1e-6
_UNIFORM_BITS = 52


def weights_by_source(
    weights: Mapping[str | None, float], others: float = 0.0
) -> WeightFunction:
    """A weight for each listed source, and one for all others."""
    return lambda source, _: reduce(
        lambda rest, name: F.when(source.eqNullSafe(name), weights[name]).otherwise(
            rest
        ),
        weights,
        F.lit(others),
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """The sources take these weights in turn."""
    return lambda _, place: F.lit(list(weights))[(place % len(weights)).cast("int")]


def prose_ratio(text: Column | str) -> Column:
    """A cheap quality weight: the share of characters that are neither digits nor ASCII symbols."""
    odd = F.regexp_count(null_to_empty(text), F.lit(r"[#-&*+/-9<->@\[-`{-~]"))
    return 1 - odd / F.greatest(F.length(text), F.lit(1))


def plan_mix(
    documents: DataFrame,
    weights: WeightFunction,
    size: Column,
    quality: Column,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (size times copies).

    The sources share ``budget`` times the sum of all sizes by their weights. A target stops at
    ``max_epochs`` times its source's size, and the excess is shared among the others by weight.
    Documents are taken whole, so a source ends within half a document of its target. The draw
    depends on ``seed`` and ``doc_id`` alone or, for a row without an id, its size, so reruns agree.

    A null ``source`` is a source like any other. A null size is 0, and a null or non-positive
    quality is the least there is. A source without size or weight is not taken. Rows that tie in id
    and quality are taken or left together, and so are rows without an id that tie in size and
    quality. Columns with the added names are replaced, others are kept, and no rows give no rows.
    """
    mixed = _assign_copy_counts(
        documents, weights, size, quality, budget, max_epochs, seed
    )
    added = ["size", "source_size", "target", "copies", "taken"]
    kept = [F.col("row")[name].alias(name) for name in documents.drop(*added).columns]
    return mixed.withColumn("taken", F.col("size") * F.col("copies")).select(
        *kept, *added
    )


def mix_sources(
    documents: DataFrame,
    weights: WeightFunction,
    size: Column,
    quality: Column,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Each row, unchanged, as often as ``plan_mix`` takes it."""
    mixed = _assign_copy_counts(
        documents, weights, size, quality, budget, max_epochs, seed
    )
    return mixed.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def _assign_copy_counts(
    documents: DataFrame,
    weights: WeightFunction,
    size: Column,
    quality: Column,
    budget: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Each input ``row`` with its source's plan and its own number of ``copies``."""
    stand_in = F.when(F.isnull("doc_id"), size.cast("long").cast("string"))
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", stand_in), 64 - _UNIFORM_BITS
    )
    draw = -F.log((bits + 0.5) / 2**_UNIFORM_BITS)
    strength = F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)
    )
    # As a struct, a null source sorts last and equals itself.
    origin = F.struct(
        F.isnull("source").alias("unnamed"), F.col("source").alias("name")
    )
    keyed = documents.select(
        F.struct("*").alias("row"),
        origin.alias("origin"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        (draw / strength).alias("key"),
    )

    def plan() -> DataFrame:
        draws = materialize(keyed.drop("row"))
        targets = materialize(
            _compute_source_targets(draws, weights, budget, max_epochs)
        )
        return _compute_sampling_cutoffs(draws, targets)

    sources = materialize_result(documents.sparkSession, plan)
    drawn = F.coalesce(F.col("key") <= F.col("cut_off"), F.lit(False)).cast("long")
    planned = lookup_join(keyed, sources, ["origin"], stored=True)
    return planned.withColumn("copies", F.col("epochs") + drawn)


def _compute_source_targets(
    draws: DataFrame, weights: WeightFunction, budget: float, max_epochs: int
) -> DataFrame:
    """Per source: ``source_size``, ``target`` and the whole ``epochs`` in it.

    Sources reach their caps in the order of cap per weight. If all before some source are capped,
    the others get a certain amount per weight; the true amount is the greatest of these.
    """
    sources = draws.groupBy("origin").agg(F.sum("size").alias("source_size"))
    ranked = add_running_aggregates(
        sources, [], ["origin"], before={"place": row_count()}
    ).fillna({"place": 0})
    weight = F.greatest(
        weights(F.col("origin.name"), F.col("place")).cast("double"), F.lit(0.0)
    )
    weighted = ranked.withColumns(
        {"weight": weight, "cap": F.col("source_size") * max_epochs}
    )
    filled = add_running_aggregates(
        weighted,
        [],
        [F.try_divide("cap", "weight").asc_nulls_last(), "origin"],
        before={
            "caps": (F.sum, F.col("cap")),
            "capped_weight": (F.sum, F.col("weight")),
        },
        overall={
            "sizes": (F.sum, F.col("source_size")),
            "weights": (F.sum, F.col("weight")),
        },
    ).fillna(0, ["caps", "capped_weight"])
    left = budget * F.col("sizes") - F.col("caps")
    per_weight = F.try_divide(left, F.col("weights") - F.col("capped_weight"))
    level = (
        filled.filter("weight > 0")
        .agg(F.coalesce(F.max(per_weight), F.lit(0.0)))
        .scalar()
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    return filled.withColumn("target", F.least(F.col("weight") * level, "cap")).select(
        "origin", "source_size", "target", epochs.alias("epochs")
    )


def _compute_sampling_cutoffs(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """The targets, each with the greatest key that its fractional epoch takes, if it takes any."""
    ties = draws.groupBy("origin", "key").agg(F.sum("size").alias("size"))
    summed = add_running_aggregates(
        ties, ["origin"], ["key"], before={"ahead": (F.sum, F.col("size"))}
    )
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    # A document is taken if that ends nearer to the target than stopping before it.
    taken = F.coalesce("ahead", F.lit(0)) + F.col("size") / 2 < rest
    placed = lookup_join(summed, targets, ["origin"], skewed_like=draws, stored=True)
    return placed.groupBy(*targets.columns).agg(
        F.max(F.when(taken, F.col("key"))).alias("cut_off")
    )
