"""Toxicity model: word features, CRF weights and score calibration."""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotelake.llm.batches import runs, segment_sums
from quotelake.llm.crf import forward_backward, minimize
from quotelake.llm.words import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    hash_strings,
    hash_windows,
    mix64,
)

# Byte lengths of the prefixes used as features alongside the full word, to match other inflections.
PREFIX_BYTES = range(3, 13)

PUNCTUATION = string.punctuation + "«»„“”‘’¿¡…"

# Minimum toxic-to-clean frequency ratios for a cue (a feature that indicates toxicity). Higher
# ratios are tried first, so a short prefix is not credited for toxic words that happen to share it.
CUE_RATIOS = (500.0, 50.0, 8.0)

# Rarer features can hardly reach significance, so the multiple-testing correction excludes them.
MIN_TESTABLE_OCCURRENCES = 10

# Marginals up to this value are ignored. Otherwise length alone would make a clean text toxic.
BACKGROUND_RATE = 0.02

WEIGHT_PENALTY = 0.5
CALIBRATION_PENALTY = 0.05

_WORD_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class ToxicityTagger:
    """CRF tagger for toxic words. With no features, it tags nothing and scores all texts clean."""

    features: np.ndarray
    weights: np.ndarray
    bias: float = -30.0
    coupling: float = 0.0
    calibration: Sequence[float] = (-30.0, 0.0, 0.0)

    def tag(self, words: TokenizedTexts) -> np.ndarray:
        """Return the marginal probability that each word is toxic."""
        indices = _lookup_feature_indices(
            extract_word_features(words.vocabulary), self.features
        )
        scores = self.bias + np.append(self.weights, 0.0)[indices].sum(axis=0)
        marginals = np.zeros(len(words.codes))
        for chunk, bounds in _split_into_chunks(words):
            chunk_marginals = forward_backward(
                scores[words.codes[chunk]], bounds, self.coupling
            )
            marginals[chunk] = chunk_marginals.tagged
        return marginals

    def score(self, words: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
        """Score each text from 0 to 1, where 0.5 means toxic and clean have equal likelihood."""
        return _sigmoid(_calibration_features(words, marginals) @ self.calibration)


def fit_tagger(
    words: TokenizedTexts, tags: np.ndarray, is_toxic: np.ndarray
) -> ToxicityTagger:
    """Fit the CRF on word-level tags, then fit the calibration on text-level labels.

    Only features of tagged words get a weight. The bias covers all other features.
    """
    all_features = extract_word_features(words.vocabulary)
    features = np.setdiff1d(all_features[:, words.codes[tags]], np.uint64(0))
    if not len(features):
        return ToxicityTagger(features, np.zeros(0))
    # Group words by feature set: most have none, and words with the same set are interchangeable.
    indices, group_ids = _deduplicate_columns(
        _lookup_feature_indices(all_features, features), len(features)
    )
    codes = group_ids[words.codes]
    observed = np.bincount(codes[tags], minlength=indices.shape[1])
    observed_pairs = (tags[1:] & tags[:-1] & (np.diff(words.owners()) == 0)).sum()

    def sum_by_feature(values: np.ndarray) -> np.ndarray:
        return np.bincount(
            indices.ravel(), np.tile(values, len(indices)), len(features) + 1
        )[:-1]

    def negative_log_likelihood(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (bias, coupling) = params[2:], params[:2]
        scores = bias + np.append(weights, 0.0)[indices].sum(axis=0)
        loss = -observed @ scores - coupling * observed_pairs
        score_grad = -observed.astype(float)
        coupling_grad = -observed_pairs
        for chunk, bounds in _split_into_chunks(words):
            marginals = forward_backward(scores[codes[chunk]], bounds, coupling)
            loss += marginals.log_partition
            score_grad += np.bincount(codes[chunk], marginals.tagged, len(score_grad))
            coupling_grad += marginals.neighbours
        gradient = np.concatenate(
            [[score_grad.sum(), coupling_grad], sum_by_feature(score_grad)]
        )
        return _add_l2_penalty(loss, gradient, params, WEIGHT_PENALTY)

    initial_params = np.zeros(2 + len(features))
    initial_params[0] = math.log(tags.mean())
    bias, coupling, *weights = minimize(negative_log_likelihood, initial_params)
    tagger = ToxicityTagger(features, np.array(weights), bias, coupling)
    return replace(
        tagger,
        calibration=_fit_calibration(
            _calibration_features(words, tagger.tag(words)), is_toxic
        ),
    )


def infer_tags(words: TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Infer word-level toxicity tags from text-level labels.

    Greedily selects the feature most strongly associated with toxic texts as a cue, removes its
    words, and repeats until no feature is significant. A word counts once per text, and
    near-duplicates count as one text. Words with a cue are tagged, but only in toxic texts.
    """
    if is_toxic.all() or not is_toxic.any() or not len(words.codes):
        return np.zeros(len(words.codes), bool)
    toxic_counts, clean_counts = (
        _document_frequencies(words, mask) for mask in (is_toxic, ~is_toxic)
    )
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    features = extract_word_features(words.vocabulary)
    word_ids = np.nonzero(features)[1]
    feature_ids = (
        pa.array(features[features != 0]).dictionary_encode().indices.to_numpy()
    )
    occurrences = np.bincount(feature_ids, (toxic_counts + clean_counts)[word_ids])
    min_llr = math.log(np.count_nonzero(occurrences >= MIN_TESTABLE_OCCURRENCES) + 20)

    is_cue = np.zeros(len(words.vocabulary), bool)
    while len(feature_ids):
        toxic = np.bincount(feature_ids, toxic_counts[word_ids])
        clean = np.bincount(feature_ids, clean_counts[word_ids])
        if (cue := _select_best_cue(toxic, clean, base_rate, min_llr)) is None:
            break
        is_cue[word_ids[feature_ids == cue]] = True
        is_candidate = ~is_cue[word_ids] & (
            -math.log(base_rate) * toxic[feature_ids] >= min_llr
        )
        word_ids = word_ids[is_candidate]
        feature_ids = np.unique(feature_ids[is_candidate], return_inverse=True)[1]
    return is_cue[words.codes] & is_toxic[words.owners()]


def extract_word_features(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word and its proper prefixes, after lowercasing and trimming punctuation.

    Returns a matrix with one column per word and one row per feature type. Missing features are 0.
    """
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), PUNCTUATION).cast(pa.binary())
    lengths = pc.binary_length(normalized).to_numpy()
    starts = np.frombuffer(normalized.buffers()[1], np.int32, len(normalized))
    padding = np.zeros(PREFIX_BYTES.stop, np.uint8)
    content = np.concatenate(
        [np.frombuffer(normalized.buffers()[2], np.uint8), padding]
    )
    features = [hash_strings(normalized)]
    prefix_hashes = np.ones(len(normalized), np.uint64)
    for length in range(1, PREFIX_BYTES.stop):
        prefix_hashes = prefix_hashes * GOLDEN_GAMMA + content[starts + (length - 1)]
        if length in PREFIX_BYTES:
            features.append(prefix_hashes * (lengths > length))
    return np.stack(features)


def _document_frequencies(words: TokenizedTexts, text_mask: np.ndarray) -> np.ndarray:
    """Count how many of the selected texts contain each vocabulary word.

    A text is skipped as a near-duplicate if most of its smallest shingle hashes were already seen.
    Otherwise every rare word in a heavily duplicated text would be mistaken for a cue.
    """
    counts = np.zeros(len(words.vocabulary), np.int64)
    seen = set()
    for text_idx in np.flatnonzero(text_mask):
        codes = words.codes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
        min_hashes = set(np.unique(hash_windows(mix64(codes), 4))[:8].tolist())
        if 2 * len(min_hashes & seen) <= len(min_hashes):
            counts[codes] += 1
        seen |= min_hashes
    return counts


def _lookup_feature_indices(hashes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the index of each hash in `features`, or `len(features)` if it is missing."""
    indices = pc.index_in(hashes.ravel(), pa.array(features)).fill_null(len(features))
    return indices.to_numpy().reshape(hashes.shape)


def _deduplicate_columns(
    indices: np.ndarray, missing_idx: int
) -> tuple[np.ndarray, np.ndarray]:
    group_ids = np.zeros(indices.shape[1], np.int32)
    has_features = (indices != missing_idx).any(axis=0)
    distinct, inverse = np.unique(indices[:, has_features], axis=1, return_inverse=True)
    group_ids[has_features] = inverse + 1
    return np.insert(distinct, 0, missing_idx, axis=1), group_ids


def _split_into_chunks(words: TokenizedTexts) -> list[tuple[slice, np.ndarray]]:
    """Group whole texts into CPU-cache-sized chunks, as (word slice, relative bounds) pairs."""
    bounds = words.bounds
    return [
        (slice(bounds[start], bounds[end]), bounds[start : end + 1] - bounds[start])
        for start, end in runs(bounds[:-1] // _WORD_BATCH_SIZE)
    ]


def _select_best_cue(
    toxic: np.ndarray, clean: np.ndarray, base_rate: float, min_llr: float
) -> int | None:
    """Return the eligible feature with the highest log-likelihood ratio (LLR), or None.

    Only the strictest `CUE_RATIOS` tier with a feature that reaches `min_llr` is considered.
    """
    total = toxic + clean + 1e-9
    llr = toxic * np.log((toxic + 1e-9) / (total * base_rate))
    llr += clean * np.log((clean + 1e-9) / (total * (1 - base_rate)))
    for ratio in CUE_RATIOS:
        eligible = (toxic / base_rate >= ratio * clean / (1 - base_rate)) & (
            llr >= min_llr
        )
        if eligible.any():
            return int((llr * eligible).argmax())
    return None


def _calibration_features(words: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
    """Return an intercept and log1p of each text's expected toxic words (total and per 100)."""
    expected = segment_sums(marginals * (marginals > BACKGROUND_RATE), words.bounds)
    per_hundred = 100 * expected / np.maximum(words.counts(), 1)
    return np.column_stack(
        [np.ones(len(expected)), np.log1p(expected), np.log1p(per_hundred)]
    )


def _fit_calibration(features: np.ndarray, is_toxic: np.ndarray) -> list[float]:
    """Fit a logistic regression, with balanced class weights to offset any sampling imbalance."""
    sample_weights = (
        len(is_toxic) / 2 / np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    )

    def log_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params
        loss = sample_weights @ (np.logaddexp(0, logits) - is_toxic * logits)
        gradient = (sample_weights * (_sigmoid(logits) - is_toxic)) @ features
        return _add_l2_penalty(loss, gradient, params, CALIBRATION_PENALTY)

    return minimize(log_loss, np.zeros(features.shape[1])).tolist()


def _add_l2_penalty(
    loss: float, gradient: np.ndarray, params: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    return loss + penalty / 2 * params @ params, gradient + penalty * params


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
