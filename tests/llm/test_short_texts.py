"""Repeat removal on tables that hold only short texts, or columns named like intermediate ones. Texts are made up."""

from __future__ import annotations

import pytest

from playerlens.llm import string_dedup, window_dedup


@pytest.mark.parametrize("remove_repeats", [window_dedup.remove_repeats, string_dedup.remove_repeats])
def test_tables_of_short_texts_are_left_whole(spark, remove_repeats):
    for rows in ([(1, "short")], [(1, "short"), (2, "short"), (3, ""), (4, None)]):
        found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
        assert sorted(row["doc_id"] for row in found) == [i for i, _ in rows]
        assert all(row["n_removed"] == row["n_spans"] == 0 for row in found)


def test_columns_may_be_named_like_intermediate_ones(spark):
    text = "a passage of more than fifty bytes that two documents hold"
    rows = [(1, text, "a", 1, "x"), (2, "own " + text, "b", 2, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, _id long, `n.removed` string")
    found = {row["doc_id"]: row for row in string_dedup.without_repeats(docs).collect()}
    assert found[1] == rows[0] and tuple(found[2]) == (2, "own ", "b", 2, "y")
