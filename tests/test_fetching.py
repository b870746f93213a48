"""Fetching requested pages: waits, pages that keep failing, stops and restarts."""

import pytest

from maltflow.session import fresh_folder
from maltflow.sources.snapshots import SnapshotTable
from maltflow.streaming import fetching

# Made-up answers of an endpoint, by page and request; a request without an answer fails.
ANSWERS = {
    (1, 1): '[{"id": "a"}]', (1, 2): '[{"id": "never asked for"}]',
    (2, 2): '[{"id": "b", "sta', (2, 3): '{"id": "b", "name": "Žatec"}',
    (4, 1): "[]", (5, 1): "[1]", (5, 2): '[{"x": NaN}]',
}


@pytest.fixture
def endpoint(tmp_path):
    for (page, attempt), body in ANSWERS.items():
        (tmp_path / f"{page}-{attempt}").write_text(body, encoding="utf-8")
    return f"file://{tmp_path}"


def asked(endpoint, pages, tries=3):
    return [(7, page, f"{endpoint}/{page}-{{attempt}}", tries) for page in pages]


SETTLED = {
    (7, 1, 1, '[{"id": "a"}]'), (7, 2, 3, '{"id": "b", "name": "Žatec"}'), (7, 3, 3, None), (7, 4, 1, "[]"), (7, 5, 3, None),
}


def test_failed_pages_wait_together_and_longer_each_time(endpoint):
    waits = []
    got = list(fetching.fetch_group(asked(endpoint, range(1, 6)), 2, 3, 5, waits.append))
    assert set(got) == SETTLED and len(got) == 5
    assert waits == [2, 3]
    assert [g[1] for g in got[:2]] == [1, 4]  # good pages do not wait for failing ones


def test_fetching_goes_on_where_it_was_stopped(spark, endpoint, monkeypatch):
    folder, work = fresh_folder(spark, "requests"), fresh_folder(spark, "fetching")
    schema = "run_id long, page int, url string, tries int"
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    for page in range(1, 4):
        spark.createDataFrame(asked(endpoint, [page]), schema).coalesce(1).write.mode("append").parquet(folder)
    mark = SnapshotTable._mark

    def stop_in_second_batch(self, version, tag):
        if version == 2:
            raise RuntimeError("stopped before the commit")
        mark(self, version, tag)

    monkeypatch.setattr(SnapshotTable, "_mark", stop_in_second_batch)
    with pytest.raises(Exception, match="stopped before the commit"):
        fetching.fetched_pages(stream(), work, first_wait=0.01)
    monkeypatch.undo()
    spark.createDataFrame(asked(endpoint, [4, 5]), schema).coalesce(1).write.mode("append").parquet(folder)
    for _ in range(2):
        got = [tuple(r) for r in fetching.fetched_pages(stream(), work, first_wait=0.01).collect()]
        assert len(got) == 5 and set(got) == SETTLED
