"""Language identification: predict the language whose character model gives a text the lowest cross-entropy."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from careatlas.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    list_array_to_matrix,
    map_text_slices,
    matrix_to_list_array,
)
from careatlas.llm.fitting import Calibration, bounded_stratified_sample
from careatlas.llm.kneser_ney import (
    CharacterModel,
    PassageCosts,
    fit_character_models,
    compute_passage_costs,
)
from careatlas.session import materialized

UNDETERMINED = "und"
MIN_FAMILIARITY = 0.02

_CALIBRATION_HOLDOUT_INTERVAL = 5
# Smoothing: score each text as if it had this many extra typical characters, since short texts give noisy estimates.
_BENEFIT_OF_DOUBT = 100
# Prior before calibration: probability 0.5 at two bits per character above a language's typical cross-entropy.
_DEFAULT_CALIBRATION = Calibration(intercept=6.0, slopes=(-3.0,))
_DEFAULT_ENTROPY = 4.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """One character model per language, along with its typical cross-entropy on texts in that language.

    ``calibration`` maps excess cross-entropy to the probability that a text is written in known languages.
    """

    order: int
    models: dict[str, CharacterModel]
    typical_entropy: np.ndarray
    calibration: Calibration = _DEFAULT_CALIBRATION

    def costs(self, texts: pa.Array) -> PassageCosts:
        return compute_passage_costs(texts, list(self.models.values()), self.order)

    def excess(self, costs: PassageCosts) -> np.ndarray:
        """Return each text's smoothed excess over the typical cross-entropy, in bits per character.

        The language is chosen per passage, so texts that mix known languages are not penalized.
        """
        excess_bits = (costs.bits - np.outer(costs.lengths, self.typical_entropy)).min(
            axis=1
        )
        return costs.per_text(excess_bits) / (
            costs.per_text(costs.lengths) + _BENEFIT_OF_DOUBT
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        shares = np.zeros(len(texts))
        familiarity = np.zeros(len(texts))
        min_entropies = np.full(len(texts), np.nan)
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.models and has_letters.any():
            costs = self.costs(texts.filter(has_letters))
            entropies = _compute_cross_entropies(costs)
            best_idx = entropies.argmin(axis=1)
            predictions[has_letters], min_entropies[has_letters] = np.array(
                list(self.models), object
            )[best_idx], entropies.min(axis=1)
            shares[has_letters] = _compute_language_shares(costs)[
                np.arange(len(best_idx)), best_idx
            ]
            familiarity[has_letters] = self.calibration.probability(
                [self.excess(costs)]
            )
        columns = [
            pa.array(predictions, pa.string()),
            shares * familiarity,
            pa.array(min_entropies, from_pandas=True),
            familiarity,
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "cross_entropy", "familiarity"]
        )


def _compute_cross_entropies(costs: PassageCosts) -> np.ndarray:
    """Return the cross-entropy of each text under each model, in bits per character."""
    return (
        costs.per_text(costs.bits)
        / np.maximum(costs.per_text(costs.lengths), 1)[:, None]
    )


def _compute_language_shares(costs: PassageCosts) -> np.ndarray:
    """Estimate the fraction of each text written in each language from its passage likelihoods."""
    likelihoods = np.exp2(costs.bits.min(axis=1, keepdims=True) - costs.bits)
    shares = costs.per_text(likelihoods / likelihoods.sum(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def fit_language_identifier(
    labelled_df: DataFrame, order: int = 5, sample_bytes: int = 1_500_000
) -> LanguageIdentifier:
    """Fit a language identifier on a deduplicated sample of ``text`` and ``lang``.

    Texts are not truncated, so each language's sample may exceed ``sample_bytes`` by one text. Rows with no language
    or text are ignored. Every fifth sampled text is held out from training and used to calibrate rejection.
    """
    text_bytes = octet_length("text")
    non_empty_df = labelled_df.select(
        col("lang").cast("string"), col("text").cast("string")
    ).where(text_bytes > 0)
    sample_df = materialized(
        bounded_stratified_sample(
            non_empty_df, "lang", "text", sample_bytes, text_bytes
        )
    )
    is_holdout = col("draw") % _CALIBRATION_HOLDOUT_INTERVAL == 0
    models = fit_character_models(sample_df.where(~is_holdout), order)
    identifier = LanguageIdentifier(
        order, models, np.full(len(models), _DEFAULT_ENTROPY)
    )
    return _calibrate_identifier(
        identifier, sample_df.where(is_holdout & col("lang").isin(list(models)))
    )


def _calibrate_identifier(
    identifier: LanguageIdentifier, holdout_df: DataFrame
) -> LanguageIdentifier:
    """Estimate typical cross-entropies and fit the calibration on held-out texts.

    Each text is a positive example (known language) and, with its own model masked, a negative one (unknown language).
    """
    broadcast_identifier = holdout_df.sparkSession.sparkContext.broadcast(identifier)

    def score_passages(texts: pa.Array) -> pa.ListArray:
        costs = broadcast_identifier.value.costs(texts)
        passages = pa.StructArray.from_arrays(
            [costs.lengths, matrix_to_list_array(costs.bits)], ["length", "bits"]
        )
        return to_list_array(passages, np.append(costs.firsts, len(passages)))

    passages_col = map_text_slices(
        score_passages, "array<struct<length: long, bits: array<double>>>"
    ).alias("passages")
    scored_table = (
        holdout_df.where(col("text").rlike(r"\p{L}"))
        .select("lang", "draw", passages_col)
        .toArrow()
    )
    if not len(scored_table):
        return identifier

    languages = list(identifier.models)
    scored_table = scored_table.sort_by([("lang", "ascending"), ("draw", "ascending")])
    label_indices = pc.index_in(scored_table["lang"], pa.array(languages)).to_numpy()
    n_passages = pc.list_value_length(scored_table["passages"]).to_numpy()
    lengths, bits = pc.list_flatten(scored_table["passages"]).flatten()
    known_costs = PassageCosts(
        lengths_to_offsets(n_passages)[:-1],
        lengths.to_numpy(),
        list_array_to_matrix(bits, len(languages)),
    )

    entropies = _compute_cross_entropies(known_costs)
    typical_entropy = identifier.typical_entropy.copy()
    for lang_idx in np.unique(label_indices):
        typical_entropy[lang_idx] = np.median(
            entropies[label_indices == lang_idx, lang_idx]
        )
    identifier = replace(identifier, typical_entropy=typical_entropy)
    if len(languages) == 1:
        return identifier

    is_label_model = np.repeat(label_indices, n_passages)[:, None] == np.arange(
        len(languages)
    )
    unknown_costs = known_costs._replace(
        bits=np.where(is_label_model, np.inf, known_costs.bits)
    )
    excess = np.concatenate(
        [identifier.excess(known_costs), identifier.excess(unknown_costs)]
    )
    return replace(
        identifier,
        calibration=_DEFAULT_CALIBRATION.refitted(
            [excess], np.repeat([1, 0], len(label_indices))
        ),
    )


def _predict_language(spark: SparkSession, identifier: LanguageIdentifier) -> Column:
    broadcast_identifier = spark.sparkContext.broadcast(identifier)
    schema = "lang_pred string, score double, cross_entropy double, familiarity double"
    return map_text_slices(
        lambda texts: broadcast_identifier.value.identify(texts), schema
    )


def identify_languages(
    documents_df: DataFrame,
    identifier: LanguageIdentifier,
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, cross_entropy, familiarity, rejected)`` per row, using only its full ``text``.

    ``lang_pred`` is the best-fitting language, with ties broken by name. ``familiarity`` is the probability that the
    text is in known languages; rows below ``min_familiarity`` are flagged as ``rejected``. ``score`` is that
    probability times the fraction of the text in ``lang_pred``. Null texts and texts with no letters get ``und`` with
    score 0, as do all texts if the identifier has no models. Duplicate rows and null ids get no special handling.
    """
    predictions_df = documents_df.select(
        "doc_id",
        _predict_language(documents_df.sparkSession, identifier).alias("found"),
    )
    return predictions_df.select(
        "doc_id",
        "found.*",
        (col("found.familiarity") < min_familiarity).alias("rejected"),
    )


def drop_unidentified(
    documents_df: DataFrame,
    identifier: LanguageIdentifier,
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Filter out the rows that ``identify_languages`` would reject, without a shuffle."""
    return documents_df.where(
        _predict_language(documents_df.sparkSession, identifier)["familiarity"]
        >= min_familiarity
    )
