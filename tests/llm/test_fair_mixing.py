"""Every source keeps its target share of the blocks at every moment."""

import random

from tierlake.llm.fair_mixing import in_mixed_order, mix, mixed_documents, schedule


def test_deviation_from_the_given_weights_stays_small(spark):
    rnd = random.Random(5)
    cases = [{"0": 0.5} | {str(i): 0.5 / 19 for i in range(1, 20)}]
    cases += [{str(i): rnd.random() ** 3 + 1e-3 for i in range(rnd.randrange(2, 30))} for _ in range(3)]
    for weights, slots in zip(cases, (200, 30, 100, 7)):
        total = sum(weights.values())
        blocks = {s: int(6000 * w / total) + 1 for s, w in weights.items()}
        rows = sorted(schedule(spark, blocks, weights, slots).collect(), key=lambda r: r.slot)
        assert [r.slot for r in rows] == list(range(sum(blocks.values())))
        had = dict.fromkeys(weights, 0)
        for t, r in enumerate(rows[:5900]):
            assert r._block == had[r._source]
            had[r._source] += 1
            # Blocks have a third of the rows that a source may be off by.
            assert all(abs(had[s] - w / total * (t + 1)) < 3 for s, w in weights.items())


def test_more_sources_than_slots_of_a_stretch(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "cast(id % 1500 as string) source")
    assert mix(docs).select("slot", "place").distinct().count() == 3000


def test_rows_follow_the_weights(spark):
    rows = [(i, "big" if i % 3 else ["a", None][i % 2], "x") for i in range(3000)] + [(3000, "big", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = {"big": 0.5, "a": 0.3, "": 0.2}
    got = mix(docs, weights=weights, block_rows=8, slots=10, rows_per_bucket=100).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    order = sorted(got, key=lambda r: (r.slot, r.place))
    assert len({(r.slot, r.place) for r in got}) == len(rows)
    for n in range(80, 1600, 80):  # until the first source runs out
        for s, w in weights.items():
            assert abs(sum((r.source or "") == s for r in order[:n]) - w * n) <= 8
    kept = in_mixed_order(docs, weights=weights, block_rows=8, slots=10)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()][:500] == [r.doc_id for r in order][:500]
    assert mix(docs.limit(0)).count() == 0


def test_whole_table(spark, odd_dir):
    got = mixed_documents(spark, odd_dir)
    assert got.count() == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
