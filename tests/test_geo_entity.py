"""Proximity, clustering and entity resolution against brute force."""

import itertools
import math
import random

from pyspark.sql import functions as F

from maltflow.operators import entity, geo
from maltflow.plans import places

R = 6371.0088


def hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, h)))


def made_up_points(n=300, seed=3):
    """Made up for the test: clustered points, exact duplicates, poles, the antimeridian."""
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        c = rnd.choice([(10.0, 20.0), (-33.0, 151.0), (89.999, 0.0), (0.0, 179.999), (0.0, -179.999)])
        pts.append((f"id{i:04d}", c[0] + rnd.uniform(-0.02, 0.02), max(-180.0, min(180.0, c[1] + rnd.uniform(-0.02, 0.02)))))
    pts.append(("dupA", 10.0, 20.0))
    pts.append(("dupB", 10.0, 20.0))
    pts.append(("far", -60.0, -100.0))
    return pts


def test_pairs_within_match_brute_force(spark):
    pts = made_up_points()
    df = spark.createDataFrame(pts, "id string, latitude double, longitude double")
    got = {(r["id_a"], r["id_b"]) for r in geo.pairs_within(df, 1.0).collect()}
    expected = {(min(a[0], b[0]), max(a[0], b[0])) for a, b in itertools.combinations(pts, 2)
                if hav(a[1:], b[1:]) <= 1.0}
    assert got == expected and ("dupA", "dupB") in got


def test_nearest_match_brute_force(spark):
    pts = made_up_points(150)
    df = spark.createDataFrame(pts, "id string, latitude double, longitude double")
    got = {r["id"]: (r["nearest_id"], r["distance_km"]) for r in geo.nearest_neighbours(df).collect()}
    for p in pts:
        best = min(((hav(p[1:], q[1:]), q[0]) for q in pts if q[0] != p[0]))
        assert got[p[0]][0] == best[1], p[0]
        assert math.isclose(got[p[0]][1], best[0], rel_tol=1e-9, abs_tol=1e-9)


def test_kmeans_reaches_a_fixed_point(spark, sf001):
    out = places.geo_kmeans_clusters(spark, sf001).collect()
    clusters = {}
    for r in out:
        clusters.setdefault(r["cluster"], []).append(r)
    assert sorted(clusters) == list(range(12))
    centers = {c: (rs[0]["center_lat"], rs[0]["center_lon"]) for c, rs in clusters.items()}
    located = places._located(spark, sf001).select("id", "latitude", "longitude").collect()
    pos = {r["id"]: (r["latitude"], r["longitude"]) for r in located}
    assert set(pos) == {r["id"] for r in out}
    for c, rs in clusters.items():
        lat = sum(pos[r["id"]][0] for r in rs) / len(rs)
        lon = sum(pos[r["id"]][1] for r in rs) / len(rs)
        assert math.isclose(lat, centers[c][0], abs_tol=1e-9) and math.isclose(lon, centers[c][1], abs_tol=1e-9)
    for r in out:
        p = pos[r["id"]]
        own = (p[0] - centers[r["cluster"]][0]) ** 2 + (p[1] - centers[r["cluster"]][1]) ** 2
        assert all(own <= (p[0] - a) ** 2 + (p[1] - b) ** 2 + 1e-9 for a, b in centers.values())


def grams(k):
    return {k} if len(k) < 3 else {k[i:i + 3] for i in range(len(k) - 2)}


def test_similar_pairs_match_brute_force(spark):
    # Made up for the test: brewery-like names with small spelling changes.
    rnd = random.Random(5)
    base = ["pocavokuskbrewingco", "torzanbermordrifen", "ostsacabrewingco", "hapozanbrewery", "ab", "", "terpocervejaria"]
    names = []
    for i in range(120):
        n = list(rnd.choice(base))
        for _ in range(rnd.randint(0, 2)):
            if n:
                n[rnd.randrange(len(n))] = rnd.choice("abcxyz")
        names.append((f"id{i:03d}", rnd.choice(["s1", "s2"]), "".join(n)))
    df = spark.createDataFrame(names, "id string, block string, name string").select(
        "id", "block", entity.trigrams("name").alias("g"))
    got = {(r["id_a"], r["id_b"]): r["similarity"] for r in entity.similar_pairs(df, "block", "g").collect()}
    expected = {}
    for a, b in itertools.combinations(names, 2):
        if a[1] != b[1]:
            continue
        ga, gb = grams(a[2]), grams(b[2])
        j = len(ga & gb) / len(ga | gb)
        if j >= 0.8:
            expected[(min(a[0], b[0]), max(a[0], b[0]))] = j
    assert set(got) == set(expected)
    assert all(math.isclose(got[k], expected[k]) for k in got)


def exchanged_rows(df):
    """Rows that all shuffles of a query wrote."""
    df.collect()
    nodes, rows = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            rows += node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return rows


def test_similar_pairs_are_not_exchanged(spark):
    """Twice the listings of one name make four times the pairs, but only twice the exchanged rows."""
    def pairs(n):
        names = spark.range(n).select(F.format_string("%04d", "id").alias("id"), F.lit("s").alias("block"), F.lit("oldtownbrewery").alias("name"))
        return entity.similar_pairs(names.select("id", "block", entity.trigrams("name").alias("g")), "block", "g")

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # large tables are never broadcast
    try:
        small, large = pairs(150), pairs(300)
        assert 0 < exchanged_rows(large) <= 2.2 * exchanged_rows(small)
        assert large.count() == 300 * 299 // 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_components_match_union_find(spark):
    # Made up for the test: ids linked by shared keys in chains and stars.
    edges = [("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("d", "k3"), ("e", "k4"), ("e", "k5"),
             ("f", "k5"), ("g", "k5"), ("h", "k6"), ("h", "k6"), ("i", "k7"), ("c", "k8"), ("j", "k8")]
    df = spark.createDataFrame(edges, "id string, key string")
    got = {r["id"]: (r["component"], r["size"]) for r in entity.connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for i, k in edges:
        by_key.setdefault(k, []).append(i)
        find(i)
    for ids in by_key.values():
        for x in ids[1:]:
            ra, rb = find(ids[0]), find(x)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for i in parent:
        comps.setdefault(find(i), set()).add(i)
    expected = {i: (min(c), len(c)) for c in comps.values() for i in c}
    assert got == expected


def test_type_model_beats_majority_on_held_out_ids(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    from maltflow.functions.text import normal_type

    active = places._active(spark, root, "name", "brewery_type").withColumn("normal_type", normal_type("brewery_type"))
    labelled = active.where(F.col("normal_type") != "unknown")
    train, held = labelled.randomSplit([0.8, 0.2], seed=11)
    model = entity.fit_type_model(train)
    scored = entity.predict_types(model, held).select("normal_type", "predicted_type").collect()
    accuracy = sum(r["normal_type"] == r["predicted_type"] for r in scored) / len(scored)
    counts = {}
    for r in scored:
        counts[r["normal_type"]] = counts.get(r["normal_type"], 0) + 1
    majority = max(counts.values()) / len(scored)
    assert accuracy >= majority + 0.10, (accuracy, majority)


def test_exact_median_matches_python(spark):
    import statistics

    from maltflow.operators.sequence import exact_median

    # Made up for the test: one group holding most values, ties, odd and even counts.
    rnd = random.Random(9)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(997)] + [("b", 1.0), ("b", 4.0), ("c", 2.5)]
    rows += [("d", float(i)) for i in range(10)] + [("e", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["m"] for r in exact_median(df, "g", "v", "m", partitions=7).collect()}
    expected = {}
    for g, v in rows:
        if v is not None:
            expected.setdefault(g, []).append(v)
    assert got == {g: statistics.median(vs) for g, vs in expected.items()}


def test_components_of_a_long_chain(spark):
    # Made up for the test: id i shares a key with id i + 1, a chain of 300 ids.
    n = 300
    edges = [(f"id{i:04d}", f"k{i:04d}") for i in range(n)] + [(f"id{i + 1:04d}", f"k{i:04d}") for i in range(n - 1)]
    out = entity.connected_components(spark.createDataFrame(edges, "id string, key string")).collect()
    assert {(r["component"], r["size"]) for r in out} == {("id0000", n)} and len(out) == n
