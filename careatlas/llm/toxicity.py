"""Toxicity scoring based on abuse grammar matches, with the insult lexicon and calibration learned from labels."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    length,
    lit,
    log,
    row_number,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from careatlas.llm.abuse_grammar import abuse_grammar
from careatlas.llm.abuse_lexicon import STEM_LENGTHS, WORD, Lexicon, normalize_text
from careatlas.llm.batches import map_text_slices, sanitize_text
from careatlas.llm.fitting import Calibration, bounded_stratified_sample
from careatlas.operators.skew import lookup_join
from careatlas.session import materialized

DEFAULT_THRESHOLD = 0.7

# To be learned as an insult, a term must reach the minimum toxic-to-clean frequency ratio and log-likelihood
# ratio, and rank among the most discriminative words of several toxic texts.
_MIN_RATE_RATIO = 15
_MIN_LOG_LIKELIHOOD_RATIO = 10.0
_TELLING_WORDS, _MIN_TEXTS = 3, 2
_STEM_MARKER = "*"
_SHORT_TEXT_CHARS = 500


def _compute_raw_scores(evidence: np.ndarray, n_chars: np.ndarray) -> list[np.ndarray]:
    """Return log-scaled evidence and length features. Length offsets the spurious matches in long texts."""
    return [np.log1p(evidence), np.log1p(n_chars / _SHORT_TEXT_CHARS)]


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. By default, one targeted insult or threat, or two untargeted insults, flags a short text."""

    lexicon: Lexicon = Lexicon()
    calibration: Calibration = Calibration(intercept=-4.0, slopes=(5.0, -0.5))

    def assess(self, texts: pa.Array) -> pa.StructArray:
        grammar = abuse_grammar()
        evidence = np.zeros(len(texts))
        worst_clauses = [None] * len(texts)
        for i, text in enumerate(texts.to_pylist()):
            weighted_clauses = [
                (grammar.weight(symbols), clause)
                for clause, symbols in self.lexicon.suspect_clauses(text)
            ]
            evidence[i] = sum(weight for weight, _ in weighted_clauses)
            if evidence[i]:
                _, worst_clauses[i] = max(weighted_clauses)
        scores = self.calibration.probability(
            _compute_raw_scores(evidence, pc.utf8_length(texts).to_numpy())
        )
        columns = [scores, evidence, pa.array(worst_clauses, pa.string())]
        return pa.StructArray.from_arrays(
            columns, ["score", "evidence", "worst_clause"]
        )


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 2500
) -> ToxicityModel:
    """Fit a model on the full text of at most ``sample_rows`` documents per class (``toxic`` equal to 0 or 1).

    Other label values and labels without a matching document are ignored, and identical texts are deduplicated.
    Returns the default model unless both classes are present.
    """
    valid_labels = labels.filter(col("toxic").cast("double").isin(0, 1)).select(
        "doc_id", col("toxic").cast("int")
    )
    sampled_labels = bounded_stratified_sample(
        valid_labels, "toxic", "doc_id", sample_rows
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample = materialized(texts.select("toxic", "stratum_rows", "text").distinct())
    if sample.select("toxic").distinct().count() < 2:
        return ToxicityModel()

    model = ToxicityModel(_fit_lexicon(sample))
    evidence_col = _predict_toxicity(sample.sparkSession, model)["evidence"]
    features_df = sample.select(
        "toxic", "stratum_rows", evidence_col, length(sanitize_text("text"))
    )
    toxic, stratum_rows, evidence, n_chars = np.array(sorted(features_df.collect())).T
    # Both classes were sampled with the same cap, so reweight them to their true proportions. Toxic texts with no
    # grammar match get zero weight, because they say nothing about how much evidence indicates toxicity.
    weights = (
        stratum_rows
        / np.where(toxic, toxic.sum(), len(toxic) - toxic.sum())
        * ((toxic == 0) | (evidence > 0))
    )
    calibration = model.calibration.refitted(
        _compute_raw_scores(evidence, n_chars), toxic, weights / weights.mean()
    )
    return replace(model, calibration=calibration)


def _fit_lexicon(sample: DataFrame) -> Lexicon:
    """Learn the words and stems that discriminate toxic texts from clean ones.

    Rare words in a heavily duplicated toxic text are also discriminative, but less so than its insults. An entry is
    therefore kept only if it ranks among the strongest words of several toxic texts.
    """

    def extract_unique_words(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [
                list(set(WORD.findall(normalize_text(text))))
                for text in texts.to_pylist()
            ],
            pa.list_(pa.string()),
        )

    words = map_text_slices(extract_unique_words, "array<string>").alias("words")
    texts = materialized(
        sample.select(xxhash64("text").alias("text_id"), "toxic", words)
    )
    n_words = size("words")
    toxic_share = texts.agg(
        try_divide(F.sum(n_words * col("toxic")), F.sum(n_words))
    ).first()[0]
    if toxic_share in (None, 0, 1):
        return Lexicon()

    word = col("word")
    stems = (
        when(length(word) >= n, concat(word.substr(1, n), lit(_STEM_MARKER)))
        for n in STEM_LENGTHS
    )
    occurrences = texts.select("text_id", "toxic", explode("words").alias("word"))
    occurrences = occurrences.withColumn("entry", explode(array(word, *stems))).dropna(
        subset="entry"
    )

    toxic_count = F.sum("toxic")
    clean_count = F.sum(1 - col("toxic"))
    total = count("*")
    observed = ((toxic_count, toxic_share), (clean_count, 1 - toxic_share))
    log_likelihood_ratio = sum(
        when(n > 0, n * log(n / total / share)).otherwise(0.0) for n, share in observed
    )
    is_overrepresented = toxic_count / toxic_share >= _MIN_RATE_RATIO * clean_count / (
        1 - toxic_share
    )
    entries = occurrences.groupBy("entry").agg(
        when(is_overrepresented, log_likelihood_ratio).alias("strength")
    )
    candidates = materialized(
        entries.filter(col("strength") >= _MIN_LOG_LIKELIHOOD_RATIO)
    )

    # Break ties in strength by picking the most specific entry: a full word first, then the longest stem.
    best_entry = F.max(
        struct(
            "strength", ~col("entry").endswith(_STEM_MARKER), length("entry"), "entry"
        )
    )
    matched_df = lookup_join(occurrences.filter("toxic = 1"), candidates, ["entry"])
    best_per_word = matched_df.groupBy("text_id", "word").agg(best_entry.alias("best"))
    rank = row_number().over(Window.partitionBy("text_id").orderBy(desc("best")))
    top_entries = best_per_word.select(
        "text_id", "best.entry", rank.alias("rank")
    ).filter(col("rank") <= _TELLING_WORDS)
    selected_df = (
        top_entries.groupBy("entry")
        .agg(count_distinct("text_id").alias("n"))
        .filter(col("n") >= _MIN_TEXTS)
    )

    learned_entries = {row.entry for row in selected_df.collect()}
    stem_entries = {entry for entry in learned_entries if entry.endswith(_STEM_MARKER)}
    return Lexicon(
        frozenset(learned_entries - stem_entries),
        frozenset(entry.removesuffix(_STEM_MARKER) for entry in stem_entries),
    )


def _predict_toxicity(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return map_text_slices(
        lambda texts: broadcast_model.value.assess(texts),
        "score double, evidence double, worst_clause string",
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, score, evidence, worst_clause, rejected)`` for every row, based only on its full ``text``.

    ``evidence`` is the total weight of the matched clauses, ``worst_clause`` the highest-weighted clause and ``score``
    the probability of a toxic label. A null or empty text has no evidence and a score near 0. Duplicate rows and rows
    with a null id are scored like any other.
    """
    predictions = documents.select(
        "doc_id", _predict_toxicity(documents.sparkSession, model).alias("found")
    )
    return predictions.select(
        "doc_id", "found.*", (col("found.score") >= threshold).alias("rejected")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would reject, without a shuffle."""
    return documents.filter(
        _predict_toxicity(documents.sparkSession, model)["score"] < threshold
    )
