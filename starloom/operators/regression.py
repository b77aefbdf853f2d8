"""Logistic regression on counts grouped by categorical feature pattern."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.runtime.scratch import materialize
from starloom.sources.seeds import create_seed_table

_COEFFICIENTS_SCHEMA = "feature string, value string, coefficient double"
_EVERY_VALUE = 2**31 - 1


def fit_logistic(
    patterns: DataFrame,
    feature_cols: Sequence[str],
    successes_col: str,
    trials_col: str,
    l2_penalty: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the patterns with their fitted `probability`, and the coefficient of each `feature` and `value`.

    Features are one-hot encoded, with no scaling or dropped category. The fit minimises the mean log loss plus
    `l2_penalty` times the sum of squared coefficients. The intercept is unpenalised and listed with a null value.
    """
    spark = patterns.sparkSession
    patterns = materialize(patterns)
    if patterns.isEmpty():
        return patterns.withColumn(
            "probability", F.lit(None).cast("double")
        ), create_seed_table(spark, [], _COEFFICIENTS_SCHEMA)

    with_terms = patterns.withColumn(
        "terms", F.array(*[F.concat(F.lit(f"{name}="), name) for name in feature_cols])
    )
    vectorizer = CountVectorizer(
        vocabSize=_EVERY_VALUE, inputCol="terms", outputCol="features"
    ).fit(with_terms)
    encoded = vectorizer.transform(with_terms)
    failures = F.col(trials_col) - F.col(successes_col)
    outcomes = F.stack(F.lit(2), F.lit(1.0), successes_col, F.lit(0.0), failures).alias(
        "label", "weight"
    )
    training_data = encoded.select("features", outcomes).filter(F.col("weight") > 0)
    # Spark's L2 penalty is regParam / 2 times the sum of squared coefficients.
    params = {
        "regParam": 2 * l2_penalty,
        "standardization": False,
        "tol": 1e-9,
        "maxIter": 1000,
    }
    model = LogisticRegression(family="binomial", weightCol="weight", **params).fit(
        training_data
    )

    term_coefs = zip(vectorizer.vocabulary, model.coefficients.toArray().tolist())
    coefficients = [
        ("intercept", None, model.intercept),
        *[(*term.split("=", 1), coef) for term, coef in term_coefs],
    ]
    probability = F.get(vector_to_array("probability"), 1).alias("probability")
    scored = model.transform(encoded).select(*patterns.columns, probability)
    return scored, create_seed_table(spark, coefficients, _COEFFICIENTS_SCHEMA)
