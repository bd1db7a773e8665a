"""The whole corpus run on a table with odd rows and on an empty one."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from linkpulse.llm.near_duplicates import near_duplicates
from linkpulse.llm.toxicity import without_toxic
from linkpulse.sources import read_table


def test_a_run_keeps_clean_documents_once(spark, tables):
    root = tables("odd")
    docs = read_table(spark, root, "documents")
    written = corpus_pipeline.run(spark, root).collect()
    kept = {r.doc_id for r in written}
    assert kept <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert all(r.n_tokens >= 1 for r in written)
    start = 0
    for row in sorted(written, key=lambda r: r.start):  # documents lie one after the other in the files
        assert row.start == start
        start += row.n_tokens
    groups = defaultdict(set)
    for row in near_duplicates(docs).select("doc_id", "component_id").collect():
        groups[row.component_id].add(row.doc_id)
    assert all(len(kept & members) <= 1 for members in groups.values())
    clean = without_toxic(docs, read_table(spark, root, "labels")).select("doc_id").collect()
    assert kept <= {r.doc_id for r in clean}


def test_an_empty_table_gives_an_empty_corpus(spark, tables, scratch):
    for name in ("documents", "labels", "benchmark"):
        rows = read_table(spark, tables("odd"), name)
        (rows.limit(0) if name == "documents" else rows).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
