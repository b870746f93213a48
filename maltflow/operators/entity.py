"""Entity resolution over active breweries: duplicate listings, near-identical
names, breweries linked by shared contacts, and missing types.

None of these compares all pairs of a group.  Exact duplicates meet by key;
near duplicates meet through rare name trigrams (prefix filtering), which is
exact for a Jaccard threshold; shared contacts are resolved by star
contraction of the id-contact graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from maltflow.operators.graph import star_components


def shared_key_groups(df: DataFrame, keys) -> DataFrame:
    """Rows whose key combination is shared with at least one other row, with the group size.

    Sizes come from an aggregate joined back, so a very large group is counted
    map-side and never gathered in one task."""
    keys = list(keys)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") > 1)
    return df.join(sizes, keys)


def trigrams(key) -> F.Column:
    """Distinct 3-character substrings of a text; a text shorter than 3 is its own only one."""
    k = F.col(key) if isinstance(key, str) else key
    grams = F.transform(F.sequence(F.lit(1), F.char_length(k) - 2), lambda i: F.substring(k, i, 3))
    return F.when(F.char_length(k) < 3, F.array(k)).otherwise(F.array_distinct(grams))


def similar_pairs(records: DataFrame, block: str, tokens: str, num: int = 4, den: int = 5) -> DataFrame:
    """Pairs of ids in the same block whose token sets have Jaccard index >= num/den.

    Records with equal token sets form a class, named by its least id; only
    classes are compared, and the pairs of ids follow from them at the end.

    Prefix filtering: tokens are ordered rarest first, and a pair reaching the
    threshold must share a token among the first |x| - ceil(t |x|) + 1 tokens
    of each side.  Only those prefix tokens are joined, with the whole token set
    beside them, so every candidate is verified exactly where it is found and
    none is exchanged."""
    recs = records.select("id", F.col(block).alias("_block"), F.array_sort(tokens).alias("_set")).where(F.size("_set") > 0)
    classes = recs.groupBy("_block", "_set").agg(F.min("id").alias("_class"), F.count(F.lit(1)).alias("_ids"))
    members = recs.join(classes, ["_block", "_set"]).select("_block", "_class", "id")

    exploded = classes.select("_block", "_class", F.explode("_set").alias("_tok"))
    freq = exploded.groupBy("_block", "_tok").agg(F.count(F.lit(1)).alias("_f"))
    ordered = exploded.join(freq, ["_block", "_tok"]).groupBy("_block", "_class").agg(
        F.array_sort(F.collect_list(F.struct("_f", "_tok")))["_tok"].alias("_toks")).withColumn("_n", F.size("_toks"))
    # ceil(t * n) with t = num / den, in integers.
    needed = F.floor((F.col("_n") * num + (den - 1)) / den).cast("int")
    prefix = ordered.select("*", F.posexplode(F.slice("_toks", F.lit(1), F.col("_n") - needed + 1)).alias("_at", "_tok"))
    a, b = prefix.alias("a"), prefix.alias("b")
    total, shared = F.col("a._n") + F.col("b._n"), F.array_intersect("a._toks", "b._toks")
    # A pair counts at its first common token only; from there on, no more tokens can be common than the shorter rest has.
    rest = F.least(F.col("a._n") - F.col("a._at"), F.col("b._n") - F.col("b._at"))
    near = a.join(b, (F.col("a._block") == F.col("b._block")) & (F.col("a._tok") == F.col("b._tok"))
                  & (F.col("a._class") < F.col("b._class")) & (rest * (num + den) >= total * num)
                  & (F.size(shared) * (num + den) >= total * num) & (shared[0] == F.col("a._tok")))
    pairs = near.select(
        F.col("a._block").alias("_block"), F.col("a._class").alias("_a"), F.col("b._class").alias("_b"),
        (F.size(shared) / (total - F.size(shared))).alias("similarity"))
    same = classes.where(F.col("_ids") > 1).select("_block", F.col("_class").alias("_a"), F.col("_class").alias("_b"), F.lit(1.0).alias("similarity"))

    left = members.select("_block", F.col("_class").alias("_a"), F.col("id").alias("_id_a"))
    right = members.select("_block", F.col("_class").alias("_b"), F.col("id").alias("_id_b"))
    return pairs.unionByName(same).join(left, ["_block", "_a"]).join(right, ["_block", "_b"]).where(
        (F.col("_a") != F.col("_b")) | (F.col("_id_a") < F.col("_id_b"))
    ).select(F.least("_id_a", "_id_b").alias("id_a"), F.greatest("_id_a", "_id_b").alias("id_b"), "similarity")


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the graph linking ids through shared keys.

    ``edges`` has (id, key).  Ids and keys are nodes of one graph, whose
    components come from star contraction.  Each id then gets the smallest id
    of its component and the number of ids in it."""
    links = edges.select(F.col("id").cast("string").alias("_id"), F.concat(F.lit("\u0000key:"), "key").alias("_key"))
    root = star_components(links, "_id", "_key")
    labelled = links.select(F.col("_id").alias("node")).distinct().join(root, "node").checkpoint()
    first = labelled.groupBy("component").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("size"))
    return labelled.join(first, "component").select(F.col("node").alias("id"), F.col("least").alias("component"), "size")


def type_model_tokens(name_col: str = "name") -> F.Column:
    """Name words used as features by the type model, plus the last word marked as such."""
    words = F.filter(F.split(F.lower(F.col(name_col)), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    last = F.element_at(words, -1)
    return F.when(
        F.size(words) > 0, F.concat(words, F.array(F.concat(F.lit("last:"), last)))
    ).otherwise(F.array().cast("array<string>"))


def fit_type_model(labelled: DataFrame, label: str = "normal_type"):
    """A multinomial naive Bayes model from hashed name words to the normal type.

    Hashing needs no word list, so every word counts, however rare."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, StringIndexer

    pipeline = Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="_label", handleInvalid="keep"),
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=1 << 18),
        NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=1.0, modelType="multinomial"),
    ])
    return pipeline.fit(labelled.withColumn("_tokens", type_model_tokens()))


def predict_types(model, rows: DataFrame) -> DataFrame:
    """Adds predicted_type to the given rows using a fitted type model."""
    labels = model.stages[0].labels
    out = model.transform(rows.withColumn("_tokens", type_model_tokens()))
    names = F.array(*[F.lit(x) for x in labels])
    return out.withColumn("predicted_type", names[F.col("prediction").cast("int")])
