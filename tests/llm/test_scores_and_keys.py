"""Word-frequency scores against a direct count, and plans that do not give the pseudonym key away. Texts are made up."""

from __future__ import annotations

import collections
import math

import pyarrow as pa
from pyspark.sql import functions as F

from playerlens.llm import ppm, pseudonyms


def test_word_scores_match_a_direct_count(spark):
    texts = ["a b a", "B c", "c d\te", "", None, "a b a", "new a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    tokens = [[*(text or "").lower().split(), None] for text in texts]
    counts = collections.Counter(token for i, own in enumerate(tokens) if i not in (2, 6) for token in own)
    total = sum(counts.values())
    rows = ppm.score_documents(docs, ~F.col("doc_id").isin(2, 6)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens[row["doc_id"]]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            row["doc_id"] in (2, 6), len(own), sum(counts[token] > 0 for token in own), total)
        score = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))) for token in own)
        assert math.isclose(row["base_score"], score, rel_tol=1e-9)


def test_plans_do_not_show_the_key(spark, capsys):
    docs = spark.createDataFrame([(1, "call 212-555-0100")], "doc_id long, text string")
    pseudonyms.pseudonymise_documents(docs, "made-up-key").explain("extended")
    shown = capsys.readouterr().out
    assert "Physical Plan" in shown and "made-up-key" not in shown


def test_texts_of_a_block_travel_compressed_together():
    texts = [f"Document {i} says much the same as all the others do." for i in range(200)] + [None]
    batch = pa.RecordBatch.from_pydict({"block": [7] * 100 + [9] * 101, "text": texts})
    boxes = pa.Table.from_batches(list(ppm._boxed([batch])))
    assert boxes.column("block").to_pylist() == [7, 9] and boxes.nbytes < batch.nbytes / 2
    assert [text for box in boxes.column("docs") for text in pa.ipc.open_stream(box.as_buffer()).read_all()["text"].to_pylist()] == texts
