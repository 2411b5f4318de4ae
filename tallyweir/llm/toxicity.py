"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A sentence's probability is a logistic function of its terms (words and their stems). A document's probability is the
noisy-OR ``1 - prod(1 - p)`` over its sentences. Training uses only document-level labels, but the weights concentrate
on the terms of the offending sentences, so those sentences can be identified. Weights are constrained to be
non-negative so that benign words cannot offset an insult.

Only training uses a sample; scoring is a single pass over the full texts with no shuffle. A text with no words
scores 0. If no document is labelled toxic, no terms are learned and all scores are close to 0.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweir.llm.batches import (
    Batches,
    flatten,
    map_batches,
    map_column,
    to_list_array,
    counts_to_offsets,
    to_struct_array,
)
from tallyweir.llm.rows import pack_columns, unpack_columns, sanitize_text
from tallyweir.llm.training import (
    sample_labelled_texts,
    minimise_with_adam,
    sigmoid,
    limit_sample_bytes,
    drop_near_duplicates,
)
from tallyweir.llm.words import SPACE, WordBatch, split_words
from tallyweir.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.7

# ASCII terminators end a sentence only when followed by whitespace; newlines and full-width terminators always do.
_SENTENCE_TERMINATORS = [ord(char) for char in ".!?"]
_HARD_BREAKS = [ord(char) for char in "\n。！？"]
_STEM_LENGTHS = (5,)
_MIN_TOXIC_DOCUMENTS = 2
_MIN_RISK_RATIO = 3.0
_LLR_SIGNIFICANCE_THRESHOLD = 7.0
_L2_PENALTY = 0.1
_MIN_BIAS = -14.0
_LEARNING_RATE = 0.25
_PREDICTION_SCHEMA = "struct<score: double, offending: array<struct<start: int, end: int, score: double>>>"


class ToxicityModel(NamedTuple):
    """Term hashes, their weights, and the bias (the log-odds of a sentence with no known terms)."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


class CandidateTerms(NamedTuple):
    """Term hashes and their association with the label.

    ``evidence`` is each term's log-likelihood ratio, and ``purity`` is the fraction of documents containing the term
    that are toxic.
    """

    terms: np.ndarray
    evidence: np.ndarray
    purity: np.ndarray


class SentenceBatch(NamedTuple):
    """The sentences in a batch of texts, with the known terms that occur in each sentence."""

    words: WordBatch
    first_words: np.ndarray
    """The index of each sentence's first word, followed by the total word count."""
    texts: np.ndarray
    hit_sentences: np.ndarray
    hit_terms: np.ndarray


def _hash_terms(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every word and stem."""
    indexed_hashes = [
        (np.arange(len(words.hashes)), words.hashes),
        *map(words.stems, _STEM_LENGTHS),
    ]
    return tuple(map(np.concatenate, zip(*indexed_hashes)))


def _split_sentences(texts: pa.Array, known_terms: np.ndarray) -> SentenceBatch:
    words = split_words(texts)
    is_terminator = np.isin(words.points[:-1], _SENTENCE_TERMINATORS, kind="sort") & (
        words.kinds[1:] == SPACE
    )
    sentence_ends = np.flatnonzero(
        is_terminator | np.isin(words.points[:-1], _HARD_BREAKS, kind="sort")
    )
    first_words = np.union1d(np.searchsorted(words.starts, sentence_ends), words.first)

    word_idx, hashes = _hash_terms(words)
    term_idx = pd.Index(known_terms).get_indexer(hashes)
    sentence_idx = (
        np.searchsorted(first_words, word_idx[term_idx >= 0], side="right") - 1
    )
    hits = np.divmod(
        np.unique(sentence_idx * len(known_terms) + term_idx[term_idx >= 0]),
        max(len(known_terms), 1),
    )
    return SentenceBatch(
        words,
        first_words,
        np.searchsorted(words.first, first_words[:-1], side="right") - 1,
        *hits,
    )


def _count_terms(batches: Batches) -> Batches:
    for batch in batches:
        words = split_words(batch["text"])
        word_idx, hashes = _hash_terms(words)
        codes, unique_hashes = pd.factorize(hashes)
        term_idx, text_idx = np.divmod(
            pd.unique(codes * len(batch) + words.text_of_words()[word_idx]), len(batch)
        )
        toxic_counts = np.bincount(
            term_idx[batch["label"].to_numpy()[text_idx] == 1],
            minlength=len(unique_hashes),
        )
        yield pa.record_batch(
            {
                "term": unique_hashes.view(np.int64),
                "toxic": toxic_counts,
                "seen": np.bincount(term_idx),
            }
        )


def _select_candidate_terms(sample_df: DataFrame, max_terms: int) -> CandidateTerms:
    """Select the terms most overrepresented in toxic documents, ranked by log-likelihood ratio."""
    label_counts = dict(sample_df.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return CandidateTerms(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0))
    term_counts = map_batches(
        sample_df, _count_terms, "term long, toxic long, seen long"
    ).groupBy("term")
    term_counts = term_counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("seen") - F.col("toxic")
    toxic_rate = label_counts[1] / (label_counts[0] + label_counts[1])
    is_enriched = (toxic_count >= _MIN_TOXIC_DOCUMENTS) & (
        toxic_count / toxic_rate >= _MIN_RISK_RATIO * clean_count / (1 - toxic_rate)
    )
    llr = sum(
        count * F.log(F.greatest(count, F.lit(1)) / (F.col("seen") * expected_rate))
        for count, expected_rate in (
            (toxic_count, toxic_rate),
            (clean_count, 1 - toxic_rate),
        )
    )
    scored_df = term_counts.where(is_enriched).select(
        "term", llr.alias("evidence"), toxic_count / F.col("seen")
    )
    top_terms = scored_df.orderBy(F.desc("evidence"), "term").limit(max_terms).toArrow()
    return CandidateTerms(
        top_terms[0].to_numpy().view(np.uint64),
        top_terms[1].to_numpy(),
        top_terms[2].to_numpy(),
    )


def _build_bags(terms: np.ndarray, texts: pa.Array) -> pa.Array:
    sentences = _split_sentences(texts, terms)
    bag_sizes = np.bincount(sentences.texts, minlength=len(texts))
    hit_texts = sentences.texts[sentences.hit_sentences]
    hits = to_struct_array(
        sentence=sentences.hit_sentences - counts_to_offsets(bag_sizes)[hit_texts],
        term=sentences.hit_terms,
    )
    return to_struct_array(
        size=bag_sizes,
        hits=to_list_array(
            hits, counts_to_offsets(np.bincount(hit_texts, minlength=len(texts)))
        ),
    )


def fit_noisy_or(
    bags: pa.Table, candidates: CandidateTerms, steps: int
) -> tuple[np.ndarray, float]:
    """Return the MAP estimate of the weights and bias, given the bag labels and a Gaussian prior on each weight.

    The prior expects a statistically significant term to give its sentence even odds, and shrinks all other weights
    toward 0. Without it, co-occurring insults would explain each other away, and a rare word could overfit to the
    two documents it happens to appear in.
    Sentences with no known terms all have the bias as their log-odds, so only their count is needed.
    """
    is_toxic = bags["label"].to_numpy() == 1
    bag_sizes = bags["size"].to_numpy()
    hits, offsets = flatten(bags["hits"].combine_chunks())
    hit_bags = np.repeat(np.arange(len(bags)), np.diff(offsets))
    hit_terms = hits.field("term").to_numpy()
    global_sentence_idx = (
        counts_to_offsets(bag_sizes)[hit_bags] + hits.field("sentence").to_numpy()
    )
    _, first_hit_idx, hit_sentences = np.unique(
        global_sentence_idx, return_index=True, return_inverse=True
    )
    sentence_bags = hit_bags[first_hit_idx]
    no_hit_counts = bag_sizes - np.bincount(sentence_bags, minlength=len(bags))
    confidence = sigmoid(candidates.evidence - _LLR_SIGNIFICANCE_THRESHOLD)
    weights = np.zeros(len(confidence))
    bias = np.array([-5.0])

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        logits = bias + np.bincount(
            hit_sentences, weights[hit_terms], len(sentence_bags)
        )
        hazards = np.bincount(
            sentence_bags, np.logaddexp(0, logits), len(bags)
        ) + no_hit_counts * np.logaddexp(0, bias)
        hazard_grads = np.where(
            is_toxic, -1 / np.expm1(np.clip(hazards, 1e-9, 50)), 1.0
        )
        logit_grads = hazard_grads[sentence_bags] * sigmoid(logits)
        prior_mean = -bias * confidence * candidates.purity**2
        weight_grads = np.bincount(
            hit_terms, logit_grads[hit_sentences], len(weights)
        ) + _L2_PENALTY / confidence * (weights - prior_mean)
        return weight_grads, logit_grads.sum() + hazard_grads @ no_hit_counts * sigmoid(
            bias
        )

    def apply_constraints() -> None:
        np.maximum(weights, 0, out=weights)
        np.maximum(bias, _MIN_BIAS, out=bias)

    minimise_with_adam(
        [weights, bias], compute_gradients, steps, _LEARNING_RATE, apply_constraints
    )
    return weights, float(bias[0])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    max_documents: int = 16_000,
    max_bytes: int = 64 << 20,
    max_terms: int = 4096,
    steps: int = 400,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on a sample of the documents labelled 0 or 1 in ``labels``.

    The sample is capped at ``max_documents`` untruncated texts and ``max_bytes`` of text, with half of each limit per
    label. Near-duplicates are removed; otherwise the benign words in a heavily duplicated toxic text would be learned
    as toxic.
    """
    with scratch_scope(docs.sparkSession):
        sample_df = sample_labelled_texts(
            docs, labels, label, max_documents, seed, key, text
        ).rows
        sample_df = materialize(limit_sample_bytes(sample_df, max_bytes), "sample")
        sample_df = materialize(drop_near_duplicates(sample_df), "distinct-sample")
        candidates = _select_candidate_terms(sample_df, max_terms)
        terms = candidates.terms
        if not len(terms):
            return ToxicityModel(terms, np.zeros(0), _MIN_BIAS)
        bag_schema = (
            "struct<size: long, hits: array<struct<sentence: long, term: long>>>"
        )
        bags = sample_df.withColumn(
            "bag", map_column("text", lambda: partial(_build_bags, terms), bag_schema)
        )
        bags = (
            bags.select(F.xxhash64("text", "label").alias("order"), "label", "bag.*")
            .toArrow()
            .sort_by("order")
        )
    weights, bias = fit_noisy_or(bags, candidates, steps)
    return ToxicityModel(terms[weights > 0], weights[weights > 0], bias)


def score_batch(
    model: ToxicityModel, min_sentence_score: float, texts: pa.Array
) -> pa.Array:
    """Return each text's toxicity score and the spans of its sentences that score at least ``min_sentence_score``."""
    sentences = _split_sentences(texts, model.terms)
    logits = model.bias + np.bincount(
        sentences.hit_sentences,
        model.weights[sentences.hit_terms],
        len(sentences.texts),
    )
    hazards = np.bincount(sentences.texts, np.logaddexp(0, logits), len(texts))

    offending_idx = np.flatnonzero(sigmoid(logits) >= min_sentence_score)
    text_starts = sentences.words.text_starts[sentences.texts[offending_idx]]
    offending_spans = to_struct_array(
        start=(
            sentences.words.starts[sentences.first_words[offending_idx]] - text_starts
        ).astype(np.int32),
        end=(
            sentences.words.ends[sentences.first_words[offending_idx + 1] - 1]
            - text_starts
        ).astype(np.int32),
        score=sigmoid(logits[offending_idx]),
    )
    span_offsets = counts_to_offsets(
        np.bincount(sentences.texts[offending_idx], minlength=len(texts))
    )
    return to_struct_array(
        score=1 - np.exp(-hazards),
        offending=to_list_array(offending_spans, span_offsets),
    )


def score(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    min_sentence_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add ``score``, ``predicted`` and ``offending``, the toxic sentences as ``[start, end)`` code point spans."""
    prediction = map_column(
        sanitize_text(text),
        lambda: partial(score_batch, model, min_sentence_score),
        _PREDICTION_SCHEMA,
    )
    predicted_label = (F.col("found.score") >= threshold).cast("int")
    output_cols = {
        "score": "found.score",
        "predicted": predicted_label,
        "offending": "found.offending",
    }
    return unpack_columns(pack_columns(docs, found=prediction), output_cols)
