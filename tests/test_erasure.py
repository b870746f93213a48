"""Erasing breweries from page bodies and from all layers of a lake."""

import datetime as dt

from maltflow.plans import erasure
from maltflow.session import fresh_folder
from maltflow.sources.snapshots import LayerSnapshots

AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
# Made-up bodies, and what is left of them without the breweries "x" and "y'1".
BODIES = [
    ('[ {"id":"a", "n": 1.50, "u":"\\u017d"} , {"id":"x"},{"id": null,"b":[ 1, {"id":"x"}]}]',
     '[{"id":"a", "n": 1.50, "u":"\\u017d"},{"id": null,"b":[ 1, {"id":"x"}]}]'),
    ('[ {"id" : "a"} ]', '[ {"id" : "a"} ]'),
    (' {"id":"y\'1"}', "[]"),
    ('{"id":"X"}', '{"id":"X"}'),
    ("[]", "[]"),
    ('[{"id":"a"},{"id":"x","na', None),
    ("<html>busy</html>", "<html>busy</html>"),
    ("", ""),
    (None, None),
]


def raw(spark):
    rows = [(i, 1, i, "u", AT, 503 if i == 3 else 200, "t", body) for i, (body, _) in enumerate(BODIES)]
    return spark.createDataFrame(rows, erasure.LAYERS["raw"])


def test_other_records_keep_their_text(spark):
    left = erasure.erase_from_bodies(raw(spark), ["x", "y'1"]).orderBy("page_id").collect()
    assert [r["body"] for r in left] == [after for _, after in BODIES]


def test_all_layers_lose_the_breweries_and_a_second_run_changes_nothing(spark):
    lake = LayerSnapshots(spark, fresh_folder(spark, "lake"))
    draft = lake.draft()
    draft.write("raw", raw(spark))
    feed = erasure.LAYERS["bronze"]
    bronze = [dict(id=i, run_id=run, page=page) for i, run, page in (("a", 1, 1), ("x", 1, 2), ("x", 1, 2), ("a", 2, 1), ("x", 2, 2))]
    draft.write("bronze", spark.createDataFrame([tuple(r.get(f) for f in feed.fieldNames()) for r in bronze], feed))
    silver = [("a", 1, 1, "micro", False, AT, "N"), ("x", 1, 2, "micro", False, AT, "N"), ("a", 3, 1, "micro", False, AT, None)]
    draft.write("silver", spark.createDataFrame(silver, erasure.LAYERS["silver"]))
    # Run 1 is counted by two writers; run 3 keeps a count that does not match its rows.
    draft.write("gold", spark.createDataFrame([(1, "N", "micro", 1), (1, "N", "micro", 1), (3, None, "micro", 9)], erasure.LAYERS["gold"]))
    draft.publish()

    def counts(ids):
        return {(r["layer"], r["run_id"]): (r["before"], r["after"]) for r in erasure.erase_breweries(lake, ids).collect()}

    first = counts(None)  # the newest run's last page holds only "x"
    assert first == {
        ("raw", 1): (6, 5), ("bronze", 1): (3, 1), ("bronze", 2): (2, 1), ("silver", 1): (2, 1), ("silver", 3): (1, 1),
        ("gold", 1): (2, 1), ("gold", 3): (9, 9),
    }
    assert counts(["x"]) == {k: (after, after) for k, (_, after) in first.items()}
    assert [tuple(r) for r in lake.read_layer("gold", erasure.LAYERS["gold"]).orderBy("run_id").collect()] == [
        (1, "N", "micro", 1), (3, None, "micro", 9)]
