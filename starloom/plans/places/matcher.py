"""A model that predicts the province for an unresolved town, phrase or misspelling.

Candidate provinces come from three signals: edit distance, word overlap with the province name, and
co-occurrence with the respondent's other place (home or workplace), since most people work where they live.
A logistic regression trained on the existing corrections weights these signals.

Corrections are biased toward frequent places, but most unresolved places occur only once. Each corrected
place is therefore used twice in training: with all its answers, and downsampled to one answer (flagged `once`).
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import trim_lower, words
from starloom.operators.cleaning import (
    ENTERED_COLUMN,
    build_official_lookup,
    filter_uncorrected,
    filter_unofficial,
)
from starloom.operators.joins import coalesce_lookups, join_lookup, translate
from starloom.operators.stacking import union_all
from starloom.plans.places.cleaning import get_active_corrections
from starloom.plans.places.corrections import fuzzy_match_provinces, typed_places
from starloom.runtime.parallel import run_in_parallel
from starloom.runtime.scratch import materialize
from starloom.sources.landing import Landing
from starloom.sources.layout import HOME, PROVINCE, WORKPLACE
from starloom.sources.seeds import create_seed_table
from starloom.sources.warehouse import Warehouse

FEATURES = (
    "one_edit",
    "two_edits",
    "name_coverage",
    "word_rarity",
    "other_place_share",
    "other_place_lift",
)
INTERCEPT = "intercept"
MIN_PROBABILITY = 0.5
HOLD_OUT_ONE_IN = 5

_LAYER = "models/places"
WEIGHTS_TABLE = f"{_LAYER}/matcher_weights"
EVALUATION_TABLE = f"{_LAYER}/matcher_evaluation"
PROPOSALS_TABLE = f"{_LAYER}/matcher_proposals"


def compute_edit_distance_features(
    places: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Compute indicator features for provinces one or two edits away from each place."""
    feature_distances = {"one_edit": 1, "two_edits": 2}
    flags = [
        (F.col("distance") == distance).cast("double").alias(name)
        for name, distance in feature_distances.items()
    ]
    return fuzzy_match_provinces(places, provinces).select(
        ENTERED_COLUMN, PROVINCE, *flags
    )


def compute_word_overlap_features(places: DataFrame, provinces: DataFrame) -> DataFrame:
    """Compute how much of a province name a place covers and the inverse frequency of their rarest shared word."""
    province_words = provinces.select(
        PROVINCE, F.explode(F.array_distinct(words(PROVINCE))).alias("word")
    )
    word_weights = province_words.withColumns(
        {
            "coverage": F.length("word")
            / F.sum(F.length("word")).over(Window.partitionBy(PROVINCE)),
            "rarity": 1 / F.count("*").over(Window.partitionBy("word")),
        }
    )
    place_words = places.select(
        ENTERED_COLUMN, F.explode(F.array_distinct(words(ENTERED_COLUMN))).alias("word")
    )
    return (
        join_lookup(place_words, word_weights, ["word"])
        .groupBy(ENTERED_COLUMN, PROVINCE)
        .agg(
            F.sum("coverage").alias("name_coverage"),
            F.max("rarity").alias("word_rarity"),
        )
    )


def count_place_cooccurrences(responses: DataFrame, provinces: DataFrame) -> DataFrame:
    """Count co-occurrences (`n`) of each unofficial place with each province given as the respondent's other place."""
    pairs = responses.groupBy(
        trim_lower(HOME).alias(HOME), trim_lower(WORKPLACE).alias(WORKPLACE)
    ).count()
    symmetric_pairs = pairs.select(
        F.stack(F.lit(2), HOME, WORKPLACE, WORKPLACE, HOME).alias(
            ENTERED_COLUMN, "other"
        ),
        "count",
    )
    matched = translate(
        filter_unofficial(symmetric_pairs, provinces),
        "other",
        build_official_lookup(provinces),
        PROVINCE,
        "inner",
    )
    return materialize(
        matched.groupBy(ENTERED_COLUMN, PROVINCE).agg(F.sum("count").alias("n"))
    )


def compute_cooccurrence_features(cooccurrences: DataFrame) -> DataFrame:
    """Compute co-occurrence share and lift per place and province, from all answers and from one sample (`once`)."""
    n = F.col("n")
    priors = cooccurrences.groupBy(PROVINCE).agg(
        (F.sum(n) / cooccurrences.agg(F.sum(n)).scalar()).alias("usual_share")
    )
    # Deterministic weighted sampling: the smallest exponential draw picks a province in proportion to its count.
    uniform = (
        F.shiftrightunsigned(F.xxhash64(ENTERED_COLUMN, PROVINCE), 11) + 1
    ) / 2.0**53
    sampled = cooccurrences.groupBy(ENTERED_COLUMN).agg(
        F.min_by(PROVINCE, -F.log(uniform) / n).alias(PROVINCE)
    )
    augmented = cooccurrences.withColumn("once", F.lit(False)).unionByName(
        sampled.withColumns({"n": F.lit(1), "once": F.lit(True)})
    )
    total = F.sum(n).over(Window.partitionBy(ENTERED_COLUMN, "once"))
    return join_lookup(augmented, priors, [PROVINCE]).select(
        ENTERED_COLUMN,
        PROVINCE,
        "once",
        (n / (total + 1)).alias("other_place_share"),
        F.log((n + 1) / (total * F.col("usual_share") + 1)).alias("other_place_lift"),
    )


def generate_province_candidates(places: DataFrame, landing: Landing) -> DataFrame:
    """Generate each place's candidate provinces and their features, from all answers and from one sample (`once`)."""
    *text_features, cooccurrence_features = run_in_parallel(
        landing.spark,
        lambda: compute_edit_distance_features(places, landing.provinces),
        lambda: compute_word_overlap_features(places, landing.provinces),
        lambda: compute_cooccurrence_features(
            count_place_cooccurrences(landing.responses, landing.provinces)
        ),
    )
    features = union_all(
        [
            union_all(text_features).withColumn(
                "once", F.explode(F.lit([False, True]))
            ),
            cooccurrence_features,
        ]
    )
    return features.groupBy(ENTERED_COLUMN, "once", PROVINCE).agg(
        *[F.zeroifnull(F.max(name)).alias(name) for name in FEATURES]
    )


def build_ground_truth(corrections: DataFrame, provinces: DataFrame) -> DataFrame:
    """Label each entered place with its official province (`answer`) if its corrections agree on exactly one."""
    province_lookup = coalesce_lookups(provinces.select(F.lower(PROVINCE), PROVINCE))
    valid_corrections = translate(
        corrections, trim_lower("corretto"), province_lookup, "answer", "inner"
    )
    labels = valid_corrections.groupBy(
        trim_lower("originale").alias(ENTERED_COLUMN)
    ).agg(F.min("answer").alias("answer"), F.max("answer").alias("last_answer"))
    return labels.filter(F.col("answer") == F.col("last_answer")).select(
        ENTERED_COLUMN, "answer"
    )


def fit_weights(examples: DataFrame) -> dict[str, float]:
    """Fit a logistic regression and return its intercept and weights, or an empty dict if either class is missing."""
    is_correct = F.col(PROVINCE) == F.col("answer")
    training = examples.select(
        is_correct.cast("double"), array_to_vector(F.array(*FEATURES))
    ).toDF("label", "features")
    if training.select("label").distinct().count() < 2:
        return {}
    model = LogisticRegression(regParam=0.0005, tol=1e-4, family="binomial").fit(
        training
    )
    return {
        INTERCEPT: model.intercept,
        **dict(zip(FEATURES, model.coefficients.toArray().tolist())),
    }


def select_best_candidates(
    candidates: DataFrame, weights: dict[str, float]
) -> DataFrame:
    """Return each place's top `candidate` and its `probability`, setting the province only if it meets the threshold."""
    best = F.min(F.struct((-_predict_probability(weights)).alias("doubt"), PROVINCE))
    candidate = best[PROVINCE]
    probability = -best["doubt"]
    return candidates.groupBy(ENTERED_COLUMN, "once").agg(
        F.when(probability >= MIN_PROBABILITY, candidate).alias(PROVINCE),
        candidate.alias("candidate"),
        probability.alias("probability"),
    )


def evaluate_matcher(examples: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute accuracy and precision on held-out corrections, from all answers and from one sample (`once`)."""
    is_holdout = F.pmod(F.xxhash64(ENTERED_COLUMN), F.lit(HOLD_OUT_ONE_IN)) == 0
    predictions = select_best_candidates(
        examples.filter(is_holdout), fit_weights(examples.filter(~is_holdout))
    )
    holdout_labels = labels.filter(is_holdout).withColumn(
        "once", F.explode(F.lit([False, True]))
    )
    label = F.col("answer")
    return (
        holdout_labels.join(predictions, [ENTERED_COLUMN, "once"], "left")
        .groupBy("once")
        .agg(
            F.count("*").alias("n_held_out"),
            (F.count_if(F.col("candidate") == label) / F.count("*")).alias("accuracy"),
            F.count(PROVINCE).alias("n_proposed"),
            F.try_divide(F.count_if(F.col(PROVINCE) == label), F.count(PROVINCE)).alias(
                "precision"
            ),
        )
    )


def place_matcher_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train on the corrections and propose a province for each unresolved place with a confident prediction.

    `candidate` is the most likely province and is copied to `provincia` if its `probability` is at least
    0.5. Also stores the model weights and the holdout metrics of a separately fitted model.
    """
    landing = Landing(spark, source_dir)
    with Warehouse(spark, warehouse_dir).load() as load:
        places = materialize(
            filter_unofficial(typed_places(landing), landing.provinces)
        )
        corrections = get_active_corrections(load, landing)
        ground_truth = build_ground_truth(corrections, landing.provinces)
        candidates, labels = run_in_parallel(
            spark,
            lambda: materialize(generate_province_candidates(places, landing)),
            lambda: materialize(
                join_lookup(
                    places.select(ENTERED_COLUMN), ground_truth, [ENTERED_COLUMN]
                )
            ),
        )
        examples = materialize(join_lookup(candidates, labels, [ENTERED_COLUMN]))
        weights, _ = run_in_parallel(
            spark,
            lambda: fit_weights(examples),
            lambda: load.replace(EVALUATION_TABLE, evaluate_matcher(examples, labels)),
        )
        load.replace(
            WEIGHTS_TABLE,
            create_seed_table(
                spark, list(weights.items()), "feature string, weight double"
            ),
        )
        predictions = select_best_candidates(
            candidates.filter(~F.col("once")), weights
        ).drop("once")
        return load.replace(
            PROPOSALS_TABLE,
            filter_uncorrected(places, ENTERED_COLUMN, corrections).join(
                predictions, ENTERED_COLUMN, "left"
            ),
        )


def _predict_probability(weights: dict[str, float]) -> Column:
    if not weights:
        return F.lit(None).cast("double")
    margin = sum(
        (F.col(name) * weights[name] for name in FEATURES), F.lit(weights[INTERCEPT])
    )
    return 1 / (1 + F.exp(-margin))
