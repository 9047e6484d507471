"""Failed rebuilds, tables of many files, threads without a post, and malformed replies.

All documents and replies here are made up for the tests.
"""

import pytest

from tierlake.functions.replies import decode_content
from tierlake.plans import pipelines


@pytest.mark.parametrize("text", ['{"summary": "half \\ud83d"}', '{"summary": "x", "score": NaN}', "[" * 100_000])
def test_malformed_replies_are_invalid(text):
    assert decode_content(text) == (False, None, None)


def _counted(docs, seen):
    def count(batches):
        for b in batches:
            seen.add(b.num_rows)
            yield b
    return docs.mapInArrow(count, docs.schema)


def test_kept_documents_need_no_further_shuffle(spark, sf_small):
    flat = pipelines.kept_together(pipelines.raw.flatten_entity(pipelines.read_export(spark, sf_small, "ballots"), "ballots"))
    last = pipelines.last_loaded(pipelines.raw.gate(flat, "ballots")[0])
    above = last._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert "Window" in above and "Exchange" not in above
    flat.unpersist()
