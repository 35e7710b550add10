"""Tests for classifier accuracy on held-out labels and for site scores on synthetic sites."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_prose,
    records,
    with_conflicting_columns,
)
from tests.support.tables import create_df, read_rows, to_tuples
from tillhouse.llm import queries
from tillhouse.llm.quality_classifier import classify, parse_host_and_path

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy(spark, sample_dir, sample_texts):
    train_labels_df = queries.read_table(spark, sample_dir, "labels").filter(
        "doc_id % 3 != 0"
    )
    docs = queries.read_documents(spark, sample_dir)
    predictions = index_by_id(
        classify(docs, train_labels_df, F.col("source"), F.col("lang"))
    )
    assert predictions.keys() == sample_texts.keys()
    held_out = [
        (label["quality"], predictions[label["doc_id"]]["kept"])
        for label in read_rows(sample_dir, "labels")
        if label["doc_id"] % 3 == 0 and sample_texts[label["doc_id"]]
    ]
    positives, negatives = (
        [is_kept for quality, is_kept in held_out if quality == target]
        for target in (1, 0)
    )
    assert sum(positives) >= 0.95 * len(positives) and sum(negatives) <= 0.25 * len(
        negatives
    )


def test_site_priors_are_smoothed_for_sparse_sites_and_resolve_ambiguous_texts(spark):
    def make_text(seed, is_good):
        return (
            generate_prose(seed, 60)
            if is_good
            else generate_prose(seed, 60).replace(" ", "## ")
        )

    positives_per_20 = {
        "good.example/news": 19,
        "bad.example/ads": 1,
        "mixed.example/news": 18,
    }
    positives_per_20 |= {
        "mixed.example/ads": 2,
        "good.example/blog": 19,
        "bad.example/deals": 1,
    }
    rows = [
        (site, n % 20 < count)
        for site, count in positives_per_20.items()
        for n in range(60)
    ]
    rows += [("tiny.example/ads", False)] * 2
    pages = [
        (n, f"https://www.{site}/{n}", make_text(n, is_good))
        for n, (site, is_good) in enumerate(rows)
    ]
    labels = [(n, int(is_good)) for n, (_, is_good) in enumerate(rows)]
    # Uppercase texts get conflicting labels, so the text alone is ambiguous.
    sites = [
        *positives_per_20,
        "tiny.example/ads",
        "new.example/a",
        "bad.example/new",
        "good.example/new",
    ]
    ambiguous_ids = {site: 1000 + n for n, site in enumerate(sites)}
    pages += [
        (n, f"http://{site}/x", generate_prose(0, 60).upper())
        for site, n in ambiguous_ids.items()
    ]
    labels += [(n, n % 2) for n in ambiguous_ids.values()]

    docs = create_df(spark, "doc_id long, url string, text string", pages)
    predictions = index_by_id(
        classify(
            docs,
            create_df(spark, LABELS_SCHEMA, labels),
            *parse_host_and_path(F.col("url")),
        )
    )
    prior = {site: predictions[n]["path_score"] for site, n in ambiguous_ids.items()}
    assert prior["new.example/a"] == pytest.approx(0.5, abs=0.03)
    assert prior["bad.example/ads"] < prior["tiny.example/ads"] < prior["new.example/a"]
    assert prior["bad.example/new"] < 0.3 and prior["good.example/new"] > 0.7
    assert [predictions[ambiguous_ids[site]]["kept"] for site in positives_per_20] == [
        count > 10 for count in positives_per_20.values()
    ]
    assert all(predictions[n]["kept"] == is_good for n, (_, is_good) in enumerate(rows))


@pytest.mark.parametrize(
    "labels", [[], [(3, 1), (3, 0), (4, None), (7, 1), (None, 1), (99, 0)]]
)
def test_scores_all_edge_case_rows(spark, large_scale_plans, labels):
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")])
    host = F.when(F.col("doc_id") > 4, F.col("site"))
    labels_df = with_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels))
    predictions = records(
        classify(docs, labels_df, host, F.lit(None), max_training_rows=2)
    )
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 2
    assert all(
        0 <= row[name] <= 1
        for row in predictions
        for name in row
        if name.endswith("score")
    )
    assert labels or {row["text_score"] for row in predictions} == {0.5}


def test_empty_input(spark):
    result_df = classify(
        documents(spark, []),
        create_df(spark, LABELS_SCHEMA, []),
        F.lit("a"),
        F.lit("b"),
    )
    assert result_df.isEmpty()


def test_parses_host_and_path_from_urls(spark):
    urls = [
        ("https://M.Shop.example/en/1?a=/b/",),
        ("http://x.example/page",),
        ("::",),
        (None,),
    ]
    actual = to_tuples(
        create_df(spark, "url string", urls).select(*parse_host_and_path(F.col("url")))
    )
    assert actual == [
        ("shop.example", "en"),
        ("x.example", ""),
        (None, None),
        (None, None),
    ]
