"""Unsupervised topic clustering of walk-in enquiry text.

Each distinct wording is encoded as a unit vector of character trigrams, which is robust to misspellings. Clerks
write the subject first and remarks afterwards, so later clauses are down-weighted. Frequent wordings seed the initial
topics. A key phrase is extracted from each wording that matches none of them, and frequent phrases seed additional
topics. One iteration of visit-weighted spherical k-means then assigns all wordings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    log,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sqrt,
)

from scripdesk.functions.columns import alias_columns
from scripdesk.functions.text import compact_key
from scripdesk.operators.joins import lookup_join
from scripdesk.operators.ordering import get_latest_per_key
from scripdesk.operators.walkins.visits import with_enquiry
from scripdesk.scratch import materialize

# Minimum support for a topic, as a fraction of all visits. At least two visits are always required.
MIN_SHARE = 0.0002
OTHER_TOPIC = "(other)"

# Character trigrams are hashed into this many features, which bounds the vector size.
NUM_FEATURES = 2**18

# Wordings below this cosine similarity to every topic are assigned to OTHER_TOPIC.
MIN_TOPIC_SIMILARITY = 0.3

# A seed is dropped if it is a near-duplicate of a more frequent one, or moderately similar to a far more frequent one.
NEAR_DUPLICATE_SIMILARITY = 0.75
VARIANT_SIMILARITY = 0.45
VARIANT_FREQUENCY_RATIO = 20

PHRASE_LENGTHS = range(1, 5)
CLAUSE_PATTERN = r"[^:;.!?\n]+"


def learn_topics(visits: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Return one row per distinct enquiry with its topic, its similarity to that topic and the topic's total visits.

    Each topic is labelled with the wording or key phrase that seeded it.
    """
    enquiries = (
        with_enquiry(visits)
        .groupBy("enquiry")
        .agg(*alias_columns(visit_count="count(*)"))
    )
    wordings = materialize(
        enquiries.withColumn("wording", compact_key("enquiry")), "wordings"
    )
    vectors = materialize(_vectorize(wordings), "wording-vectors")
    min_visits = max(
        2, min_share * (wordings.agg(F.sum("visit_count")).first()[0] or 0)
    )

    wording_seeds = wordings.filter(f"visit_count >= {min_visits}").selectExpr(
        "*", "wording AS topic", "enquiry AS label"
    )
    initial_assignments = materialize(
        _assign_nearest_topic(vectors, _deduplicate_topics(wording_seeds, vectors)),
        "placed-wordings",
    )
    phrase_seeds = materialize(
        _extract_key_phrases(
            wordings.join(initial_assignments, "wording", "left_anti"), min_visits
        ),
        "key-phrases",
    )
    members = initial_assignments.select("wording", "topic")
    if not phrase_seeds.isEmpty():
        phrase_members = lookup_join(
            phrase_seeds,
            _deduplicate_topics(phrase_seeds, vectors).select("topic").distinct(),
            ["topic"],
            "left_semi",
        )
        members = members.unionByName(phrase_members.select("wording", "topic"))

    nearest_topics = _assign_nearest_topic(
        vectors, _compute_centroids(members, vectors)
    )
    assignments = materialize(
        wordings.join(nearest_topics, "wording", "left"), "wording-topics"
    )
    labels = (
        wording_seeds.select("topic", "label")
        .unionByName(phrase_seeds.select("topic", "label"))
        .distinct()
    )
    totals = (
        assignments.groupBy("topic")
        .agg(*alias_columns(topic_visits="sum(visit_count)"))
        .join(labels, "topic", "left")
    )
    return lookup_join(assignments, totals, ["topic"], nulls_match=True).select(
        "enquiry",
        "visit_count",
        *alias_columns(topic=coalesce("label", lit(OTHER_TOPIC))),
        "topic_visits",
        "similarity",
    )


def _vectorize(wordings: DataFrame) -> DataFrame:
    passthrough_cols = ("wording", "visit_count")
    clauses = wordings.select(
        *passthrough_cols,
        posexplode(regexp_extract_all("enquiry", lit(CLAUSE_PATTERN), 0)),
    )
    padded = regexp_replace(expr("concat(' ', col, ' ')"), r"[^\p{L}\p{N}]+", " ")
    trigram = explode(regexp_extract_all(padded, lit(r"(?=(.\S.))")))
    trigrams = clauses.select(*passthrough_cols, "pos", *alias_columns(triple=trigram))
    features = trigrams.groupBy(
        *passthrough_cols, *alias_columns(feature=f"pmod(hash(triple), {NUM_FEATURES})")
    )
    return _l2_normalize(
        features.agg(*alias_columns(weight="power(1 + min(pos), -2)")), "wording"
    )


def _l2_normalize(vectors: DataFrame, id_col: str) -> DataFrame:
    norm = sqrt(expr("sum(weight * weight)").over(Window.partitionBy(id_col)))
    return vectors.withColumn("weight", col("weight") / norm)


def _compute_centroids(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the L2-normalized centroid of each ``topic`` from its member wordings."""
    features = vectors.join(members.select("wording", "topic"), "wording").groupBy(
        "topic", "feature"
    )
    return materialize(
        _l2_normalize(
            features.agg(*alias_columns(weight="sum(weight * visit_count)")), "topic"
        ),
        "topics",
    )


def _cosine_similarities(
    vectors: DataFrame, id_col: str, centroids: DataFrame
) -> DataFrame:
    inverted_index = centroids.groupBy("feature").agg(
        *alias_columns(holders="collect_list(struct(topic, weight AS topic_weight))")
    )
    weight_pairs = lookup_join(
        vectors, inverted_index, ["feature"], "inner"
    ).selectExpr(id_col, "weight", "inline(holders)")
    return weight_pairs.groupBy(id_col, "topic").agg(
        *alias_columns(similarity="round(sum(weight * topic_weight), 6)")
    )


def _assign_nearest_topic(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    candidates = _cosine_similarities(vectors, "wording", centroids).filter(
        col("similarity") >= MIN_TOPIC_SIMILARITY
    )
    return get_latest_per_key(candidates, ["wording"], ["similarity", "topic"])


def _deduplicate_topics(seeds: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the centroids of the seed topics, excluding near-duplicates and rare variants of other topics."""
    centroids = _compute_centroids(seeds, vectors)
    topic_visits = seeds.groupBy("topic").agg(*alias_columns(visits="sum(visit_count)"))
    similar_pairs = _cosine_similarities(
        centroids.withColumnRenamed("topic", "own"), "own", centroids
    ).filter(f"similarity >= {VARIANT_SIMILARITY}")
    pairs_with_visits = similar_pairs.join(topic_visits, "topic").join(
        topic_visits.toDF("own", "own_visits"), "own"
    )
    variants = pairs_with_visits.filter(
        f"(visits > own_visits OR visits = own_visits AND topic < own) AND similarity >= {NEAR_DUPLICATE_SIMILARITY} "
        f"OR visits >= {VARIANT_FREQUENCY_RATIO} * own_visits"
    )
    return centroids.join(
        materialize(variants.selectExpr("own AS topic").distinct(), "variants"),
        "topic",
        "left_anti",
    )


def _extract_key_phrases(wordings: DataFrame, min_visits: float) -> DataFrame:
    """Return each wording with its top-scoring phrase as ``label`` and ``topic``, if enough visits share that choice.

    Longer, earlier and more frequent phrases score higher, while an IDF term penalises those in nearly every wording.
    """
    clauses = wordings.select(
        "wording",
        "visit_count",
        posexplode(regexp_extract_all("enquiry", lit(CLAUSE_PATTERN), 0)),
    )
    tokenized = clauses.withColumn(
        "words", regexp_extract_all("col", lit(r"\p{L}+"), 0)
    )
    with_ngram_size = tokenized.withColumn(
        "size", explode(lit(list(PHRASE_LENGTHS)))
    ).filter("size <= size(words)")
    ngram_expr = "explode(transform(sequence(1, size(words) - size + 1), at -> array_join(slice(words, at, size), ' ')))"
    phrases = with_ngram_size.withColumn("label", expr(ngram_expr)).groupBy(
        "wording", "visit_count", "label"
    )
    phrases = materialize(
        phrases.agg(*alias_columns(prominence="power(max(size) / (1 + min(pos)), 2)")),
        "phrases",
    )

    def filter_frequent_phrases(df: DataFrame) -> DataFrame:
        totals = (
            df.groupBy("label")
            .agg(*alias_columns(visits="sum(visit_count)"))
            .filter(col("visits") >= min_visits)
        )
        return lookup_join(df, totals, ["label"], "inner")

    idf = log((wordings.agg(F.sum("visit_count")).scalar() + 1) / col("visits"))
    scored = filter_frequent_phrases(phrases).withColumn(
        "score", col("prominence") * col("visits") * idf
    )
    top_phrases = get_latest_per_key(scored, ["wording"], ["score", "label"]).select(
        "wording", "visit_count", "label"
    )
    return filter_frequent_phrases(top_phrases).withColumn(
        "topic", compact_key("label")
    )
