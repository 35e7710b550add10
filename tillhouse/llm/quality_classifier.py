"""Score document quality from text features and source, using empirical Bayes.

A logistic regression on text metrics scores each document individually. The scores are then pooled:
a host's quality is shrunk toward the corpus mean, and a path's toward that of its host. The
shrinkage strength is estimated from the variance between hosts, and between paths within a host.
As a result, a site with few documents has little influence, while one with many can move a
borderline document to either side of the threshold.
"""

from dataclasses import dataclass
from functools import reduce
from math import log
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.measurements import compute_metrics, safe_ratio
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import materialize, materialize_result

# Metrics used as ratio features, mapped to their denominators.
_RATIO_DENOMINATORS = {
    "word_chars": "n_words",
    "n_symbols": "n_words",
    "n_repeat_words": "n_words",
    "n_letter_words": "n_words",
    "n_capital_words": "n_words",
    "n_stutter_words": "n_words",
    "n_top_word": "n_words",
    "n_distinct_words": "n_words",
    "n_dup_lines": "n_lines",
    "n_ended_lines": "n_lines",
    "n_bullet_lines": "n_lines",
    "n_ellipsis_lines": "n_lines",
    "dup_line_chars": "line_chars",
}
# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1e12)
_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class TextModel:
    """A logistic regression on text metrics, with the positive rate of its training data."""

    intercept: float
    coefficients: tuple[float, ...]
    base_rate: float

    def log_odds(self) -> Column:
        """Return the log odds that a document is high quality, given its metric columns."""
        terms = (
            weight * feature
            for weight, feature in zip(self.coefficients, _build_features())
        )
        return reduce(add, terms, F.lit(self.intercept))


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host (minus ``www.`` or ``m.``) and first directory; null if malformed."""
    host = F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def classify(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = 100_000,
) -> DataFrame:
    """Return ``doc_id``, ``host``, ``path``, four probabilities and ``kept`` for each input row.

    ``text_score`` depends only on the text. ``host_score`` and ``path_score`` are predicted from
    the other documents of the same host and path, and ``score`` combines the text and path scores.
    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). The regression is fitted on at most
    ``max_training_rows`` labelled rows, sampled by id hash; all other steps use every document.

    Null text is treated as empty, and long texts are never truncated. A null host or path forms its
    own group. Null labels are ignored, and conflicting labels resolve to the lowest. Unless both
    classes are present, all texts get the same score. Every row is scored and counted, even if its
    id is null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    site = F.struct(
        host.cast("string").alias("host"), path.cast("string").alias("path")
    )

    def score_documents() -> DataFrame:
        metrics = materialize(compute_metrics(documents, site=site))
        model = fit_text_model(metrics, labels, max_training_rows)
        text_score = _sigmoid(model.log_odds()).alias("text_score")
        scored = _with_site_scores(
            materialize(metrics.select("doc_id", "site", text_score))
        )
        log_likelihood_ratio = _logit(F.col("text_score")) - _logit(
            F.lit(model.base_rate)
        )
        score = _sigmoid(log_likelihood_ratio + _logit(F.col("path_score")))
        return scored.withColumns({"score": score, "kept": score >= threshold})

    return materialize_result(documents.sparkSession, score_documents)


def fit_text_model(metrics: DataFrame, labels: DataFrame, max_rows: int) -> TextModel:
    """Fit the text model on the metrics of at most ``max_rows`` labelled documents."""
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    examples = materialize(
        metrics.join(
            labels_by_doc.agg(F.min("quality").cast("double").alias("label")), "doc_id"
        ).select(
            (F.xxhash64("doc_id") / 2.0**64 + 0.5).alias("draw"),
            "label",
            F.array(*_build_features()).alias("features"),
        )
    )
    # Downsample within each task first, so the limit never collects many more rows than it keeps.
    downsampled = examples.filter(
        F.col("draw") <= 2 * max_rows / max(examples.count(), 1)
    )
    sample = materialize(downsampled.orderBy("draw", "features").limit(max_rows))
    total, positives = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    base_rate = (positives + 1) / (total + 2)
    if positives in (0, total):
        return TextModel(log(base_rate / (1 - base_rate)), (), base_rate)
    training_df = sample.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(training_df)
    return TextModel(
        model.intercept, tuple(model.coefficients.toArray().tolist()), base_rate
    )


def _build_features() -> list[Column]:
    """Return log length and square-rooted ratios, as the first few percent of noise matter most."""
    return [
        F.log1p("n_words"),
        *(F.sqrt(safe_ratio(*pair)) for pair in _RATIO_DENOMINATORS.items()),
    ]


def _with_site_scores(scored: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior means of each document's host and path."""
    score = F.col("text_score")
    path_stats = materialize(
        scored.groupBy("site")
        .agg(
            F.count("*").alias("n"),
            F.sum(score).alias("good"),
            F.sum(score * score).alias("squares"),
        )
        .withColumn("host", F.struct("site.host"))
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    )
    site_stats = materialize(lookup_join(path_stats, host_stats, ["host"]))
    mean, host_strength, path_strength = _estimate_priors(site_stats)

    def host_mean_excluding(n: Column, score_sum: Column) -> Column:
        smoothed_sum = F.col("host_good") - score_sum + host_strength * mean
        return smoothed_sum / (F.col("host_n") - n + host_strength)

    # A path's prior comes from the host's other paths, to avoid counting any document twice.
    prior = host_mean_excluding(F.col("n"), F.col("good"))
    path_score = (F.col("good") - score + path_strength * prior) / (
        F.col("n") - 1 + path_strength
    )
    return lookup_join(scored, site_stats, ["site"], stored=True).select(
        "doc_id",
        "site.*",
        "text_score",
        host_mean_excluding(F.lit(1), score).alias("host_score"),
        path_score.alias("path_score"),
    )


def _estimate_priors(site_stats: DataFrame) -> tuple[float, float, float]:
    """Return the mean score and the prior strengths for hosts and for paths.

    Each strength is the within-path variance divided by the between-group variance at that level.
    The variances are method-of-moments estimates from an unbalanced nested ANOVA.
    """
    sums = site_stats.selectExpr(
        "sum(n) AS n",
        "count(*) AS paths",
        "round(sum(n / host_n)) AS hosts",
        "sum(good) AS good",
        "sum(squares) AS squares",
        "sum(good * good / n) AS path_squares",
        "sum(good * host_good / host_n) AS host_squares",
        "sum(double(n) * n / host_n) AS paths_in_hosts",
        "sum(double(n) * n) AS path_pairs",
        "sum(double(n) * host_n) AS host_pairs",
    ).first()
    if not sums.n:
        return 0.5, _PRIOR_STRENGTH_BOUNDS[1], _PRIOR_STRENGTH_BOUNDS[1]

    def estimate_variance(sum_squares: float, divisor: float) -> float:
        return max(sum_squares, 0.0) / divisor if divisor > 1e-9 * sums.n else 0.0

    def prior_strength(between_var: float) -> float:
        lower, upper = _PRIOR_STRENGTH_BOUNDS
        return (
            min(max(within_var / between_var, lower), upper)
            if between_var > 1e-12
            else upper
        )

    within_var = estimate_variance(
        sums.squares - sums.path_squares, sums.n - sums.paths
    )
    between_path_var = estimate_variance(
        sums.path_squares - sums.host_squares - (sums.paths - sums.hosts) * within_var,
        sums.n - sums.paths_in_hosts,
    )
    explained = (sums.hosts - 1) * within_var
    explained += (sums.paths_in_hosts - sums.path_pairs / sums.n) * between_path_var
    between_host_var = estimate_variance(
        sums.host_squares - sums.good**2 / sums.n - explained,
        sums.n - sums.host_pairs / sums.n,
    )
    return (
        sums.good / sums.n,
        prior_strength(between_host_var),
        prior_strength(between_path_var),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    epsilon = F.lit(_MIN_PROBABILITY)
    return F.log(
        F.greatest(probability, epsilon) / F.greatest(1 - probability, epsilon)
    )
