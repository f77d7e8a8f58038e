"""Infer a car's brand and model from its listing title.

Titles are tokenized into n-grams (the ``clue`` column): words, word bigrams, and character n-grams,
which tolerate typos. Each n-gram votes for the model it most often occurs with, weighted by how
reliably it predicts that model. Votes are stored in a regular table, so neither the vocabulary
size nor the number of models is limited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import unicode_pattern
from forecourt.operators.cleaning import clean_listings
from forecourt.operators.skew import salted_join
from forecourt.pricing.samples import FOLD, HELD_OUT_FOLD
from forecourt.sources.scratch import materialize

# Word unigrams, word bigrams and letter 4-grams.
NGRAM_PATTERNS = (r"(\w+)", r"\b(?=(\w++\W++\w++))", r"(?=(\p{L}{4}))")

# A vote is an n-gram's confidence raised to this power, so one reliable n-gram outweighs many ambiguous ones.
# Votes are integers, so their sums are independent of summation order.
VOTE_EXPONENT = 8
VOTE_SCALE = 10**9
# Pseudocount added to each n-gram's total, so a single observation does not give full confidence.
SMOOTHING = 0.25

_TEXT_ID = "unhex(md5(text)) AS text_id"


def learn_votes(examples: DataFrame) -> DataFrame:
    """Compute ``(clue, brand, model, vote)`` from examples with ``title``, ``brand`` and ``model`` columns."""
    vote = f"ceil({VOTE_SCALE} * pow(best.n / (total + {SMOOTHING}D), {VOTE_EXPONENT}))"
    return (
        _extract_ngrams(
            examples.groupBy(F.expr("lower(title) AS text"), "brand", "model").count()
        )
        .groupBy("clue", "brand", "model")
        .agg(F.expr("sum(count) AS n"))
        .groupBy("clue")
        .agg(F.expr("max(struct(n, brand, model)) AS best"), F.expr("sum(n) AS total"))
        .selectExpr("clue", "best.brand", "best.model", f"{vote} AS vote")
    )


def predict_models(listings: DataFrame, votes: DataFrame) -> DataFrame:
    """Return ``(listing_id, brand, model)`` predicted from each ``title``, with nulls for missing or empty titles."""
    titles = listings.selectExpr("listing_id", "lower(title) AS text")
    distinct_titles = (
        titles.filter("text <> ''")
        .select("text")
        .distinct()
        .selectExpr("text", _TEXT_ID)
    )
    ngrams = materialize(_extract_ngrams(distinct_titles).drop("text"))
    best_matches = (
        salted_join(ngrams, votes, ["clue"], ["text_id"], "inner")
        .groupBy("text_id", "brand", "model")
        .agg(F.expr("sum(vote) AS votes"))
        .groupBy("text_id")
        .agg(F.expr("max(struct(votes, brand, model)) AS winner"))
    )
    predictions = salted_join(
        titles.selectExpr("listing_id", _TEXT_ID),
        best_matches,
        ["text_id"],
        ["listing_id"],
    )
    return predictions.select("listing_id", "winner.brand", "winner.model")


def infer_models(listings: DataFrame, search_listings: DataFrame) -> DataFrame:
    """Predict brand and model for search listings, using the training folds of ``listings``.

    ``held_out`` flags predictions that can be evaluated against a listing excluded from training.
    """
    cars = clean_listings(
        listings, keep=["title", f"{FOLD} = {HELD_OUT_FOLD} AS is_held_out"]
    )
    cars = materialize(
        cars.select("listing_id", "title", "brand", "model", "is_held_out")
    )
    labelled = cars.dropna(subset=["brand", "model"])
    votes = materialize(learn_votes(labelled.filter("NOT is_held_out AND title <> ''")))
    return (
        predict_models(search_listings, votes)
        .join(
            labelled.filter("is_held_out").select("listing_id", "is_held_out"),
            "listing_id",
            "left",
        )
        .selectExpr(
            "listing_id",
            "brand",
            "model",
            "brand IS NOT NULL AND is_held_out IS NOT NULL AS held_out",
        )
    )


def _extract_ngrams(df: DataFrame) -> DataFrame:
    """Explode each ``text`` into its distinct n-grams, plus an empty one that guarantees a fallback prediction."""
    ngram_exprs = ", ".join(
        f"regexp_extract_all(text, {unicode_pattern(pattern)}, 1)"
        for pattern in NGRAM_PATTERNS
    )
    return df.selectExpr(
        "*", f"explode(array_distinct(concat(array(''), {ngram_exprs}))) AS clue"
    )
