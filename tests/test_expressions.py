"""Column expressions against plain-Python versions of the same rules."""

import datetime as dt
import re
import unicodedata

from pyspark.sql import functions as F

from maltflow.functions.text import city_key, name_key, national_phone, nfc, nfkc, normal_type, state_key, web_host
from maltflow.functions.times import parse_log_time, parse_updated_at

# Made up for the test: text in several Unicode forms, blanks and case.
TEXTS = [
    "São Brás", "São Brás", "  são brás ", "SÃO BRÁS", "ﬁne Ⅸ", "", "   ", None,
    "Vale = Sol", "a/b", "01", "1", "Café\t", "Tapröom 🍺",
]


def _py_state_key(s):
    if s is None:
        return None
    k = unicodedata.normalize("NFC", s).strip().lower()
    return k or None


def _py_name_key(s):
    if s is None:
        return None
    return "".join(ch for ch in unicodedata.normalize("NFKC", s).lower() if ch.isalnum())


def test_unicode_keys(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "s string")
    rows = df.select(
        "s", nfc("s").alias("nfc"), nfkc("s").alias("nfkc"), state_key("s").alias("sk"),
        city_key("s").alias("ck"), name_key("s").alias("nk"), normal_type("s").alias("nt"),
    ).collect()
    for r in rows:
        s = r["s"]
        assert r["nfc"] == (None if s is None else unicodedata.normalize("NFC", s))
        assert r["nfkc"] == (None if s is None else unicodedata.normalize("NFKC", s))
        assert r["sk"] == _py_state_key(s)
        assert r["ck"] == _py_state_key(s)
        assert r["nk"] == _py_name_key(s)
        expected_type = "unknown" if s is None or not s.strip() else s.strip().lower()
        assert r["nt"] == expected_type


def _py_host(u):
    if u is None:
        return None
    u = u.strip().lower()
    u = re.sub(r"^https?://", "", u)
    u = re.sub(r"^www\.", "", u)
    u = re.split(r"[/?#:]", u, maxsplit=1)[0]
    return u or None


def _py_national(p):
    d = "".join(ch for ch in p if "0" <= ch <= "9")
    if len(d) == 10:
        return d
    if len(d) == 11 and d.startswith("0"):
        return d[1:]
    return None


def test_hosts_and_phones(spark):
    # Made up for the test: web addresses and phone texts in mixed forms.
    urls = ["http://www.Ostmor.example/a", "HTTPS://lumor.example?x=1", "www.ostpo.example", " melsa.example:8080 ",
            "", "http://", "https://www.", "ftp://x.example", None, "http://www.a.example#frag"]
    phones = ["503-555-0100", "+0 915 140 9299", "(503) 555-0100", "5035550100", "", "12", "05035550100x"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    for r in df.select("u", web_host("u").alias("h")).collect():
        assert r["h"] == _py_host(r["u"])
    df = spark.createDataFrame([(p,) for p in phones], "p string")
    for r in df.select("p", national_phone("p").alias("n")).collect():
        assert r["n"] == _py_national(r["p"])


def _py_updated(s):
    if s is None:
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d{3})?Z?", s) or re.fullmatch(
        r"(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2})()", s)
    if not m:
        return None
    try:
        t = dt.datetime.strptime(f"{m.group(1)} {m.group(2)}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    millis = int(m.group(3)[1:]) if m.group(3) else 0
    return t.replace(microsecond=millis * 1000, tzinfo=dt.timezone.utc)


def test_updated_at_forms(spark):
    texts = ["2022-01-24T17:56:54.156Z", "2022-01-24T17:56:54Z", "2022-01-24T17:56:54", "2022-01-24T17:56:54.156",
             "2022-01-24 17:56:54", "2022-01-24 17:56:54.156", "2022-02-30T00:00:00Z", "2022-01-24T24:00:00Z",
             "2022-01-24T17:56:60Z", "n/a", "", None, "2022-1-24T17:56:54Z", " 2022-01-24T17:56:54Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", parse_updated_at("t").alias("ts")).collect():
        got = r["ts"]
        if got is not None:
            got = got.replace(tzinfo=dt.timezone.utc)
        assert got == _py_updated(r["t"]), r["t"]


def test_log_time_is_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame([("2024-01-01 10:00:00,123",), ("2024-02-30 10:00:00,123",)], "t string")
        micros = [r[0] for r in df.select(F.unix_micros(parse_log_time("t"))).collect()]
        assert micros == [1704103200123000, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
