"""Run-log tables against a line-by-line Python reading of the same lines."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from maltflow.operators import logs as L
from maltflow.operators import sequence

LEVELS = {"DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL"}

# Made up for the test: a log with tracebacks, repeats, blanks, carriage
# returns, impossible dates, ' - ' inside messages and a second file.
LOG_A = [
    "2024-01-01 10:00:00,123 - BronzeLayer - INFO - bronze run started",
    "2024-01-01 10:00:00,123 - BronzeLayer - INFO - bronze run started",
    "2024-01-01 10:00:01,000 - SilverLayer - WARNING - field 'phone' has 2 nulls\r",
    "2024-01-01 10:00:02,500 - GoldLayer - ERROR - read failed - no such path",
    "Traceback (most recent call last):",
    "  File \"x.py\", line 3, in main\r",
    "",
    "  after a blank line",
    "2024-02-30 10:00:03,000 - GoldLayer - ERROR - impossible date",
    "   ",
    "2024-01-01 10:00:04,000 -  - INFO - empty layer",
    "2024-01-01 10:00:05,000 - Bronze - Layer - INFO - layer with separator",
    "2024-01-01 10:00:06,000 - BronzeLayer - NOTICE - unknown level",
    "2024-01-01 10:00:07,000 - BronzeLayer - INFO - page 12 done in 340 ms",
    "2024-01-01 10:00:07,000 - BronzeLayer - INFO - page 12 done in 340 ms",
    "2024-01-01 10:00:07,000 - BronzeLayer - INFO - page 12 done in 340 ms",
    "2024-01-01 10:00:08,000 - BronzeLayer - ERROR - bronze run failed",
    "KeyError: 'x'",
    "2024-01-02 00:00:00,000 - BronzeLayer - INFO - bronze run started",
    "2024-01-02 00:00:01,000 - BronzeLayer - INFO - done - ok",
    "2024-01-02 00:00:0",
]
LOG_B = [
    "2024-03-01 08:00:00,000 - SilverLayer - INFO - silver run started",
    "2024-03-01 08:00:01,000 - SilverLayer - ERROR - boom",
]

ENTRY = re.compile(r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}) - (.*)$", re.S)


def py_parse(line):
    text = line[:-1] if line.endswith("\r") else line
    m = ENTRY.match(text)
    if m:
        parts = m.group(2).split(" - ", 2)
        if len(parts) == 3 and parts[0] and parts[1] in LEVELS:
            try:
                ts = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S,%f").replace(tzinfo=dt.timezone.utc)
            except ValueError:
                ts = None
            return {"entry": True, "text": text, "ts": ts, "layer": parts[0], "level": parts[1], "message": parts[2]}
    return {"entry": False, "text": text, "ts": None, "layer": None, "level": None, "message": None}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("/logs/a.log", i + 1, x) for i, x in enumerate(LOG_A)] + [("/logs/b.log", i + 1, x) for i, x in enumerate(LOG_B)]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, line string")


def _utc(v):
    return None if v is None else v.replace(tzinfo=dt.timezone.utc)


def files():
    return {"/logs/a.log": LOG_A, "/logs/b.log": LOG_B}


def test_entries(lines):
    got = {(r["log_file"], r["line_no"]): (_utc(r["ts"]), r["layer"], r["level"], r["message"])
           for r in L.log_entries(lines).collect()}
    expected = {}
    for f, ls in files().items():
        for i, line in enumerate(ls, 1):
            p = py_parse(line)
            if not p["text"].strip():
                continue
            expected[(f, i)] = (p["ts"], p["layer"], p["level"], p["message"] if p["entry"] else p["text"])
    assert got == expected


@pytest.fixture(params=[sequence.BLOCK, 3])
def block(request, monkeypatch):
    monkeypatch.setattr(sequence, "BLOCK", request.param)
    monkeypatch.setattr(sequence.running_max, "__defaults__", (request.param,))
    return request.param


def test_error_events(lines, block):
    got = {(r["log_file"], r["line_no"]): (r["message"], r["lines"]) for r in L.error_events(lines).collect()}
    expected = {}
    for f, ls in files().items():
        parsed = [py_parse(x) for x in ls]
        for i, p in enumerate(parsed):
            if p["entry"] and p["level"] == "ERROR":
                more = []
                for q in parsed[i + 1:]:
                    if q["entry"] or not q["text"].strip():
                        break
                    more.append(q["text"])
                expected[(f, i + 1)] = ("\n".join([p["message"]] + more), 1 + len(more))
    assert got == expected


def test_repeated_lines(lines, block):
    got = {(r["log_file"], r["first_line_no"]): (r["copies"], r["line"]) for r in L.repeated_lines(lines).collect()}
    expected = {}
    for f, ls in files().items():
        i = 0
        while i < len(ls):
            j = i
            while j + 1 < len(ls) and ls[j + 1] == ls[i]:
                j += 1
            stripped = ls[i][:-1] if ls[i].endswith("\r") else ls[i]
            if j > i and stripped.strip():
                expected[(f, i + 1)] = (j - i + 1, ls[i])
            i = j + 1
    assert got == expected


def test_layer_runs(lines, block):
    got = {(r["log_file"], r["layer"], r["start_line_no"]): (r["entries"], r["errors"], r["failed"])
           for r in L.layer_runs(lines).collect()}
    expected = {}
    for f, ls in files().items():
        current = {}
        for i, line in enumerate(ls, 1):
            if i > 1 and ls[i - 2] == line:
                continue
            p = py_parse(line)
            if not p["entry"] or p["ts"] is None:
                continue
            if "started" in p["message"]:
                current[p["layer"]] = i
                expected[(f, p["layer"], i)] = [0, 0]
            if p["layer"] in current:
                key = (f, p["layer"], current[p["layer"]])
                expected[key][0] += 1
                expected[key][1] += p["level"] == "ERROR"
    assert got == {k: (v[0], v[1], v[1] > 0) for k, v in expected.items()}


def test_templates(lines):
    got = {(r["layer"], r["level"], r["template"]): r["entries"] for r in L.message_templates(lines).collect()}
    assert got[("BronzeLayer", "INFO", "page <n> done in <n> ms")] == 3
    assert got[("SilverLayer", "WARNING", "field <s> has <n> nulls")] == 1


def test_log_files_read_from_text(spark, tmp_path):
    (tmp_path / "run.log").write_text("\n".join(LOG_B) + "\n")
    lines = L.log_scan(spark, str(tmp_path / "run.log"))
    assert [r["line"] for r in lines.orderBy("line_no").collect()] == LOG_B
    assert L.log_scan(spark, str(tmp_path / "missing.log")).count() == 0


def test_many_tasks_read_one_file_with_its_line_numbers(spark, tmp_path):
    # Made-up lines, some blank and some longer than a task's stretch of the file.
    lines = ["" if i % 7 == 0 else f"{i} " + "ž" * (i * 37 % 900) + "\r" * (i % 3 == 0) for i in range(3000)]
    (tmp_path / "long.log").write_bytes(("\n".join(lines) + "\n").encode())
    (tmp_path / "short.log").write_bytes(b"\n\nlast line without an end")
    (tmp_path / "empty.log").write_bytes(b"")
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
        spark.conf.set("spark.sql.files.openCostInBytes", "10")
        scan = L.log_scan(spark, str(tmp_path))
        rows = scan.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)
    read = {name: [r["line"] for r in sorted(rows, key=lambda r: r["line_no"]) if r["log_file"].endswith(name)]
            for name in ("long.log", "short.log", "empty.log")}
    assert read == {"long.log": lines, "short.log": ["", "", "last line without an end"], "empty.log": []}
    assert sorted(r["line_no"] for r in rows if r["log_file"].endswith("long.log")) == list(range(1, 3001))
    assert len({r["task"] for r in rows}) > 1
