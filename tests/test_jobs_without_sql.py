"""Jobs whose answer SQL cannot state exactly, checked on the real tables against a
plain-Python computation or the allowed error."""

import bisect
import itertools
import re
import unicodedata

import duckdb

from maltflow.plans import places, quality, reports


def active_rows(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    f = f"'{sf_dir}/brewery_feed.parquet'"
    return con.sql(f"""
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page DESC) rn
                       FROM {f} WHERE run_id = (SELECT max(run_id) FROM {f})) WHERE rn = 1
    """).df().to_dict("records")


def name_key(s):
    if s is None:
        return None
    return "".join(ch for ch in unicodedata.normalize("NFKC", s).lower() if ch.isalnum())


def nfc_key(s):
    if s is None:
        return None
    k = unicodedata.normalize("NFC", s).strip().lower()
    return k or None


def none_if_nan(v):
    return None if v is None or v != v else v


def test_duplicate_name_city(spark, sf001):
    groups = {}
    for r in active_rows(sf001):
        nk, ck = name_key(none_if_nan(r["name"])), nfc_key(none_if_nan(r["city"]))
        if nk and ck:
            groups.setdefault((nk, ck), []).append(r["id"])
    expected = {(k[0], k[1], i, len(v)) for k, v in groups.items() if len(v) > 1 for i in v}
    got = {tuple(r) for r in places.duplicate_name_city_candidates(spark, sf001).collect()}
    assert got == expected


def grams(k):
    return {k} if len(k) < 3 else {k[i:i + 3] for i in range(len(k) - 2)}


def test_fuzzy_duplicates(spark, sf001):
    recs = []
    for r in active_rows(sf001):
        nk, sk = name_key(none_if_nan(r["name"])), nfc_key(none_if_nan(r["state"]))
        if nk is not None and sk:
            recs.append((r["id"], sk, grams(nk)))
    expected = {}
    for a, b in itertools.combinations(recs, 2):
        if a[1] == b[1]:
            j = len(a[2] & b[2]) / len(a[2] | b[2])
            if j >= 0.8:
                expected[(min(a[0], b[0]), max(a[0], b[0]))] = j
    got = {(r["id_a"], r["id_b"]): r["similarity"] for r in places.fuzzy_duplicate_breweries(spark, sf001).collect()}
    assert set(got) == set(expected)


def phone_key(p):
    if p is None:
        return None
    d = "".join(ch for ch in p if "0" <= ch <= "9")
    return d if len(d) == 10 else d[1:] if len(d) == 11 and d.startswith("0") else None


def host_key(u):
    if u is None:
        return None
    u = re.sub(r"^www\.", "", re.sub(r"^https?://", "", u.strip().lower()))
    return re.split(r"[/?#:]", u, maxsplit=1)[0] or None


def test_shared_contacts(spark, sf001):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    owners = {}
    for r in active_rows(sf001):
        for k in (("phone", phone_key(none_if_nan(r["phone"]))), ("host", host_key(none_if_nan(r["website_url"])))):
            if k[1]:
                owners.setdefault(k, []).append(r["id"])
    for ids in owners.values():
        for x in ids:
            a, b = find(ids[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for i in {i for ids in owners.values() for i in ids}:
        comps.setdefault(find(i), set()).add(i)
    expected = {(i, min(c), len(c)) for c in comps.values() if len(c) >= 2 for i in c}
    got = {tuple(r) for r in places.shared_contact_components(spark, sf001).collect()}
    assert got == expected


def test_approx_distinct_within_bounds(spark, sf001):
    con = duckdb.connect()
    exact = dict(con.sql(f"SELECT state, count(DISTINCT id) FROM '{sf001}/brewery_feed.parquet' GROUP BY state").fetchall())
    got = {r["state"]: r["approx_ids"] for r in quality.approx_distinct_breweries_per_state(spark, sf001).collect()}
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert abs(got[s] - n) <= (2 if n < 40 else 0.05 * n), (s, got[s], n)


def test_staleness_quantiles_within_rank_bounds(spark, sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.sql(f"""
        SELECT state, (epoch_us(fetched_at) - epoch_us(u.updated_ts)) / 86400e6 AS days
        FROM '{sf001}/brewery_feed.parquet' b JOIN ({quality.UPDATED_AT_PARSING_SQL.replace('brewery_feed', f"'{sf001}/brewery_feed.parquet'")}) u
          ON u.updated_at = b.updated_at
        WHERE u.updated_ts IS NOT NULL
    """).fetchall()
    by_state = {}
    for s, d in rows:
        by_state.setdefault(s, []).append(d)
    got = {r["state"]: r for r in quality.approx_staleness_quantiles(spark, sf001).collect()}
    assert set(got) == set(by_state)
    for s, values in by_state.items():
        values.sort()
        n = len(values)
        assert got[s]["rows"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            lo, hi = bisect.bisect_left(values, got[s][col] - 1e-9), bisect.bisect_right(values, got[s][col] + 1e-9)
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1, (s, q)


def test_pivot_totals_match_counts(spark, sf001):
    wide = reports.state_type_pivot(spark, sf001)
    rows = wide.collect()
    types = [c for c in wide.columns if c not in ("state", "total")]
    assert [r["total"] for r in rows] == sorted((r["total"] for r in rows), reverse=True)
    for r in rows:
        assert r["total"] == sum(r[t] or 0 for t in types)
    con = duckdb.connect()
    n = con.sql(f"SELECT count(*) FROM '{sf001}/silver_breweries.parquet' WHERE state IS NOT NULL").fetchall()[0][0]
    assert sum(r["total"] for r in rows) == n


def _kind(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return ("struct", {k: _kind(x) for k, x in v.items()})
    merged = None
    for x in v:
        merged = _merge(merged, _kind(x))
    return ("array", merged)


def _merge(a, b):
    if a is None or b is None:
        return b if a is None else a
    if a == b:
        return a
    if isinstance(a, str) and isinstance(b, str) and {a, b} == {"bigint", "double"}:
        return "double"
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "struct":
        return ("struct", {k: _merge(a[1].get(k), b[1].get(k)) for k in set(a[1]) | set(b[1])})
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "array":
        return ("array", _merge(a[1], b[1]))
    return "string"


def _render(t):
    if t is None:
        return "string"
    if isinstance(t, str):
        return t
    if t[0] == "array":
        return f"array<{_render(t[1])}>"
    return "struct<" + ",".join(f"{k}:{_render(t[1][k])}" for k in sorted(t[1])) + ">"
