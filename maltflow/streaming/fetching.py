"""Fetching requested pages as the requests arrive, asking again after failed answers.

The requests are a table or a stream with a row per page to fetch:
``(run_id, page, url, tries)``.  Each address is asked until its answer is good
(status 200 and a JSON array of objects or one object) or ``tries`` requests have
been made; ``{attempt}`` in an address stands for the number of the request.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from maltflow.session import fresh_folder
from maltflow.sources.rest import fetch
from maltflow.sources.snapshots import SnapshotTable
from maltflow.streaming.jobs import run_available

FETCHED_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("page", T.IntegerType()),
    T.StructField("requests", T.LongType()), T.StructField("body", T.StringType()),
])
# Pages that a task asks for at the same time; their bodies are held together.
AT_ONCE = 16


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def holds_records(body: str) -> bool:
    """Whether a body is a JSON array of objects or one object."""
    try:
        value = json.loads(body, parse_constant=_refuse, parse_int=str)
    except (ValueError, RecursionError):
        return False
    return isinstance(value, dict) or isinstance(value, list) and all(isinstance(x, dict) for x in value)


def fetch_group(requests: Iterable[tuple], first_wait: float, longest_wait: float, timeout: float,
                sleep: Callable[[float], None] = time.sleep) -> Iterator[tuple]:
    """Asks for a few pages side by side and yields (run_id, page, requests, body) as each is settled.

    After each round the pages without a good answer wait together, twice as long as
    before, and are asked for again; a page that keeps failing holds up no other."""
    waiting, asked = list(requests), 0
    with ThreadPoolExecutor(AT_ONCE) as pool:
        while waiting:
            asked += 1
            answers = list(pool.map(lambda r: fetch(r[2].replace("{attempt}", str(asked)), timeout), waiting))
            again = []
            for request, (status, _, body) in zip(waiting, answers):
                run_id, page, _, tries = request
                if status == 200 and holds_records(body):
                    yield run_id, page, asked, body
                elif asked >= tries:
                    yield run_id, page, asked, None
                else:
                    again.append(request)
            waiting = again
            if waiting:
                sleep(min(first_wait * 2 ** (asked - 1), longest_wait))


def fetch_pages(requests: DataFrame, first_wait: float = 1.0, longest_wait: float = 60.0, timeout: float = 30.0,
                tasks: int | None = None) -> DataFrame:
    """(run_id, page, requests, body) per requested page; the body is NULL if no answer was good.

    Requests are small rows and slow to serve, so they are dealt over ``tasks``
    tasks (default: one per core) whatever their size."""

    def serve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = list(batch.itertuples(index=False, name=None))
            for start in range(0, len(rows), AT_ONCE):
                settled = fetch_group(rows[start:start + AT_ONCE], first_wait, longest_wait, timeout)
                yield pd.DataFrame(settled, columns=FETCHED_SCHEMA.fieldNames())

    tasks = tasks or requests.sparkSession.sparkContext.defaultParallelism
    dealt = requests.select("run_id", "page", "url", "tries").repartition(tasks, "run_id", "page")
    return dealt.mapInPandas(serve, FETCHED_SCHEMA)


def fetched_pages(requests: DataFrame, work: str | None = None, **how) -> DataFrame:
    """Serves a stream of requests and returns all pages fetched so far.

    The checkpoint in ``work`` keeps the place reached.  The pages of a batch are
    committed together: a batch that was stopped is fetched again as a whole and
    counts once, and a committed one is never asked for again.  ``how`` goes to
    ``fetch_pages``."""
    spark = requests.sparkSession
    work = work or fresh_folder(spark, "fetching")
    table = SnapshotTable(spark, f"{work}/pages")

    def keep(batch: DataFrame, batch_id: int) -> None:
        table.commit(fetch_pages(batch, **how), version=batch_id + 1)

    run_available(requests.writeStream.foreachBatch(keep), f"{work}/checkpoint")
    return table.read_all(FETCHED_SCHEMA)
