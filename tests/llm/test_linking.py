"""How documents that may belong together are paired, on rows made up for these tests."""

from __future__ import annotations

from jobmart.llm import linking


def test_keys_of_the_same_documents_share_their_centres(spark):
    members = spark.createDataFrame([(key, doc, doc) for key in range(40) for doc in range(100)], "key long, doc_id long, component_id long")
    for turn in (0, 1, 2):
        met = linking.with_centres(members, turn).select("doc_id", "c.doc_id").distinct().count()
        assert 99 <= met <= linking.CENTRES * 100
