"""Reports against rows worked out by hand; all input here is made up."""

import datetime as dt
from tierlake.plans.replies import latest_summary_of


def test_latest_summary(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    choices = [("r1", "p", day(1), 0, True, "old", ["k"]), ("r2", "p", day(2), 1, True, "second choice", None),
               ("r2", "p", day(2), 0, True, "newest", ["a", "b"]), ("r3", "p", day(3), 0, False, None, None),
               ("r4", "q", day(1), 0, False, None, None)]
    parsed = spark.createDataFrame(choices, "request_id string, post_id string, requested_at timestamp, choice_index bigint, "
                                            "valid boolean, summary string, keywords array<string>")
    replies = parsed.select("request_id", "post_id")
    found = [tuple(r) for r in latest_summary_of(replies, parsed).collect()]
    assert found == [("p", "r2", day(2), "newest", ["a", "b"], 3)]
