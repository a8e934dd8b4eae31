"""Licence notice detection with a trained paragraph classifier.

A multinomial logistic regression over sparse word unigrams and bigrams assigns each paragraph to a licence family or
the ``unknown`` class. It is trained on synthetic notices built from ``licence_texts`` and on background paragraphs
from the corpus. Its temperature and the unknown class's offset are then calibrated on held-out examples. A predicted
family is confirmed only if the paragraph also contains one of that family's templates.

The model has a few thousand parameters and is embedded in the scan's expressions as literals, which avoids a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_intersect,
    array_max,
    array_position,
    array_union,
    col,
    collect_list,
    concat_ws,
    exp,
    explode,
    inline,
    least,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from scripdesk.functions.columns import alias_columns, evaluate_once
from scripdesk.llm.expressions import (
    bounded_sample,
    nested_literal,
    create_literal_df,
    let,
    null_to_empty,
)
from scripdesk.llm.licence_texts import (
    NOTICE_TEMPLATES,
    GRANT_TEMPLATES,
    MENTION_TEMPLATES,
    LICENCE_NAMES,
    HARD_NEGATIVES,
    LICENCE_EXCERPTS,
)
from scripdesk.scratch import materialize

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *sorted({*LICENCE_NAMES, *LICENCE_EXCERPTS}))
MAX_BACKGROUND = 1000
# Corpus paragraphs with these keywords might be notices, so they are excluded from the unknown class's examples.
LEGAL_KEYWORDS_PATTERN = (
    r"(?i)licen[sc]e|copyright|rights|permission|public domain|redistribut|proprietary"
)
NUM_HASH_BUCKETS = 2048


@dataclass(frozen=True)
class LicenceModel:
    """Per-class n-gram weights, stored in a hash table of ``NUM_HASH_BUCKETS`` maps, and calibration parameters."""

    table: list[dict[str, list[float]]]
    biases: list[float]
    temperature: float = 1.0
    unknown_offset: float = 0.0

    def log_odds(self, grams: Column) -> Column:
        """Return the uncalibrated score of each class for a paragraph's n-grams."""
        table = nested_literal(
            [entries or None for entries in self.table],
            "array<map<string, array<double>>>",
        )
        weights = array_compact(
            transform(grams, lambda gram: table[_hash_bucket(gram)][gram])
        )
        biases = nested_literal(self.biases, "array<double>")
        return aggregate(
            weights,
            biases,
            lambda acc, gram_weights: zip_with(acc, gram_weights, lambda a, b: a + b),
        )

    def probabilities(self, grams: Column) -> Column:
        """Return the calibrated probability of each class."""
        return _softmax(
            self.log_odds(grams), lit(self.temperature), lit(self.unknown_offset)
        )


def train_licence_model(
    documents: DataFrame, max_background: int = MAX_BACKGROUND
) -> LicenceModel:
    """Train and calibrate the classifier, sampling one paragraph from each of at most ``max_background`` documents."""
    spark = documents.sparkSession
    synthetic = _build_synthetic_examples(spark)
    vocabulary = synthetic.select(
        explode(ngrams(col("paragraph"))).alias("gram")
    ).distinct()
    bucket_by_gram = dict(
        sorted(vocabulary.select("gram", _hash_bucket(col("gram"))).collect())
    )

    examples = _add_background_examples(synthetic, documents, max_background).select(
        *alias_columns(
            label=array_position(lit(list(CLASSES)), col("family")).cast("int") - 1
        ),
        *alias_columns(
            grams=ngrams(col("paragraph")), held_out="pmod(xxhash64(paragraph), 5) = 0"
        ),
    )
    examples = materialize(examples, "licence-examples").coalesce(1)
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(bucket_by_gram), "grams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60, tol=1e-4
    )
    lr_model = estimator.fit(vectorizer.transform(examples.filter("NOT held_out")))

    table = [{} for _ in range(NUM_HASH_BUCKETS)]
    for (gram, bucket), weights in zip(
        bucket_by_gram.items(), lr_model.coefficientMatrix.toArray().T.round(3).tolist()
    ):
        table[bucket][gram] = weights
    return _calibrate_model(
        LicenceModel(table, lr_model.interceptVector.toArray().tolist()),
        examples.filter("held_out"),
    )


def scan_licences(
    documents: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_overlap: float = 0.8,
) -> DataFrame:
    """Return ``doc_id`` and a ``notices`` array for each input row. The array is empty for a null or empty text.

    Each line is classified as a paragraph. A notice has a zero-based ``paragraph_no``, the predicted ``family``, its
    ``probability``, and ``overlap``: the largest fraction of a family template's n-grams found in the paragraph. It is
    ``confirmed`` if ``overlap`` is at least ``min_overlap``. Ties between classes are broken by order in ``CLASSES``.
    """
    templates_by_family = {
        family: [*LICENCE_NAMES.get(family, ()), *LICENCE_EXCERPTS.get(family, ())]
        for family in CLASSES
    }
    templates = nested_literal(templates_by_family, "map<string, array<string>>")

    def classify(grams: Column, paragraph_no: Column) -> Column:
        return let(
            model.probabilities(grams),
            lambda probs: build_notice(paragraph_no, grams, probs),
        )

    def build_notice(paragraph_no: Column, grams: Column, probs: Column) -> Column:
        def compute_overlap(template: Column) -> Column:
            return let(
                ngrams(template),
                lambda template_grams: size(array_intersect(template_grams, grams))
                / size(template_grams),
            )

        max_prob = array_max(probs)
        family = lit(list(CLASSES))[array_position(probs, max_prob) - 1]
        overlap = array_max(transform(templates[family], compute_overlap))
        fields = alias_columns(
            paragraph_no=paragraph_no,
            family=family,
            probability=max_prob,
            overlap=overlap,
        )
        return when(
            (max_prob > probs[0]) & (max_prob >= min_probability), struct(*fields)
        )

    def add_confirmed_flag(notice: Column) -> Column:
        return notice.withField("confirmed", notice["overlap"] >= min_overlap)

    paragraph_grams = transform(split(null_to_empty(), "\n"), ngrams)
    notices = transform(
        array_compact(transform(paragraph_grams, classify)), add_confirmed_flag
    )
    return documents.select("doc_id", evaluate_once(notices).alias("notices"))


def ngrams(paragraph: Column) -> Column:
    """Return the distinct lower-case unigrams and bigrams, with "licence" normalized to "license"."""

    def add_bigrams(words: Column) -> Column:
        bigrams = zip_with(
            words,
            F.slice(words, 2, size(words)),
            lambda word, next_word: concat_ws(" ", word, next_word),
        )
        return array_union(words, bigrams)

    normalized = F.replace(lower(paragraph), lit("licence"), lit("license"))
    return let(regexp_extract_all(normalized, lit(r"[\p{L}0-9]+"), 0), add_bigrams)


def _build_synthetic_examples(spark: SparkSession) -> DataFrame:
    named_licences = [
        (family, name) for family, names in LICENCE_NAMES.items() for name in names
    ]
    examples = [
        *(
            (family, template.format(name))
            for family, name in named_licences
            for template in GRANT_TEMPLATES
        ),
        *(
            (family, template.format(text))
            for family, texts in LICENCE_EXCERPTS.items()
            for text in texts
            for template in NOTICE_TEMPLATES
        ),
        *(
            (UNKNOWN, template.format(name))
            for _, name in named_licences
            for template in MENTION_TEMPLATES
        ),
        *(
            (UNKNOWN, template.format(text))
            for text in HARD_NEGATIVES
            for template in NOTICE_TEMPLATES
        ),
    ]
    rows = [
        {"family": family, "paragraph": paragraph} for family, paragraph in examples
    ]
    return create_literal_df(spark, rows, "family string, paragraph string")


def _add_background_examples(
    synthetic: DataFrame, documents: DataFrame, limit: int
) -> DataFrame:
    """Add background paragraphs labelled unknown, and a copy of each synthetic example prefixed with one of them."""
    lines = split(null_to_empty(), "\n")
    paragraphs = documents.select(
        "doc_id", lines[pmod(F.hash("doc_id"), size(lines))].alias("paragraph")
    )
    background = bounded_sample(paragraphs, limit, "doc_id").filter(
        ~col("paragraph").rlike(LEGAL_KEYWORDS_PATTERN)
    )
    background = materialize(
        background.select(lit(UNKNOWN).alias("family"), "paragraph"),
        "ordinary-paragraphs",
    )
    prefix_pool = background.agg(
        array_append(sort_array(collect_list("paragraph")), "")
    ).scalar()
    augmented = synthetic.withColumn("pool", prefix_pool).selectExpr(
        "family",
        "pool[pmod(hash(paragraph), size(pool))] || ' ' || paragraph AS paragraph",
    )
    return (
        synthetic.unionByName(background)
        .unionByName(augmented)
        .coalesce(1)
        .sortWithinPartitions("paragraph")
    )


def _calibrate_model(model: LicenceModel, held_out: DataFrame) -> LicenceModel:
    """Return the model with the temperature and unknown offset that minimize held-out log loss in a grid search."""
    grid = [
        {"temperature": 2 ** (step / 4), "offset": offset / 2}
        for step in range(-4, 5)
        for offset in range(-4, 5)
    ]
    trials = held_out.select(
        "label", evaluate_once(model.log_odds(col("grams"))).alias("log_odds")
    ).select(
        "*",
        inline(
            nested_literal(grid, "array<struct<temperature double, offset double>>")
        ),
    )
    label_prob = _softmax(col("log_odds"), col("temperature"), col("offset"))[
        col("label")
    ]
    losses = trials.groupBy("temperature", "offset").agg(
        F.sum(-log(label_prob)).alias("loss")
    )
    best = losses.orderBy("loss", "temperature", "offset").first()
    return replace(model, temperature=best.temperature, unknown_offset=best.offset)


def _softmax(log_odds: Column, temperature: Column, unknown_offset: Column) -> Column:
    def normalize(exp_scores: Column) -> Column:
        total = aggregate(exp_scores, lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: transform(exp_scores, lambda x: x / denominator)
        )

    def exponentiate(score: Column, class_index: Column) -> Column:
        return exp(
            least(
                score / temperature
                + when(class_index == 0, unknown_offset).otherwise(0),
                lit(700.0),
            )
        )

    return let(transform(log_odds, exponentiate), normalize)


def _hash_bucket(gram: Column) -> Column:
    return F.hash(gram).bitwiseAND(NUM_HASH_BUCKETS - 1)
