"""Tests for the column helpers shared across operators."""

from tests.llm.corpus import documents
from tests.support.tables import assert_same_rows, create_df, get_query_plan
from tillhouse.llm.columns import anti_join_documents


def test_anti_join_drops_documents_without_broadcast_or_sort(spark):
    docs = documents(spark, [(1, "a"), (2, "b"), (2, "b"), (None, "c")])
    result_df = anti_join_documents(
        docs, create_df(spark, "doc_id long", [(1,), (1,), (None,)])
    )
    assert_same_rows(result_df, docs.filter("doc_id = 2"))
    assert "ShuffledHashJoin" in get_query_plan(
        result_df
    ) and "Broadcast" not in get_query_plan(result_df)
