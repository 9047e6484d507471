"""Member segments: separate groups are found, equal members stay together."""

from tierlake.plans.segments import MEASURES, segment_rows

SCHEMA = "id_oid string, campaign_support double, lifetime_support double, n_comments bigint, n_ballots bigint"


def test_separate_groups_are_found_and_numbered_by_support(spark):
    centres = [(900.0, 900.0, 0, 0), (200.0, 200.0, 400, 300), (0.0, 0.0, 500, 0), (0.0, 0.0, 0, 0)]
    rows = [(f"{g}-{i}", a * (1 + i / 100), b * (1 + i / 100), c + i % 2, d) for g, (a, b, c, d) in
            enumerate(centres) for i in range(20)]
    found = segment_rows(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.id_oid: r.segment for r in found}.keys() == {r[0] for r in rows}
    by_group = {g: {r.segment for r in found if r.id_oid.startswith(f"{g}-")} for g in range(4)}
    assert by_group[0] == {0} and by_group[1] == {1} and by_group[2] | by_group[3] == {2, 3}
    assert len(by_group[2]) == len(by_group[3]) == 1
    same = {}
    for r in found:
        same.setdefault(tuple(r[m] for m in MEASURES), set()).add(r.segment)
    assert all(len(s) == 1 for s in same.values())


def test_equal_or_no_members(spark):
    one = spark.createDataFrame([("a", 1.0, 1.0, 1, 1), ("b", 1.0, 1.0, 1, 1)], SCHEMA)
    assert [r.segment for r in segment_rows(one).collect()] == [0, 0]
    assert segment_rows(one.limit(0)).count() == 0
