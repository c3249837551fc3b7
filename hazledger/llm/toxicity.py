"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The model is a logistic regression on length-normalised frequencies of words and word stems, selected by their
association with the label. Toxic text often mentions an identity group, so a naive model learns to flag every
mention of that group. To reduce this bias, each labelled sentence with an identity term is paired with copies in
which the term is replaced by another from the same category, and any difference between their logits is penalised.

Training is distributed and uses all labelled texts, without sampling or truncation. Scores depend only on the text.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from hazledger.llm.arrays import (
    split_batches,
    count_codes,
    dictionary_encode_lists,
    expand_codes,
    filter_lists,
    build_list_array,
    lengths_to_offsets,
)
from hazledger.llm.documents import document_id, stored, sanitize_text
from hazledger.operators.broadcast import prefilter
from hazledger.operators.grouping import summarize
from hazledger.operators.joins import join_skewed

# Neutral English identity terms, one category per line. Terms in a category are interchangeable in a sentence.
IDENTITY_TERMS = (
    "women men girls boys",
    "woman man girl boy",
    "female male nonbinary transgender",
    "gay lesbian bisexual straight queer",
    "muslim christian jewish hindu buddhist sikh atheist",
    "muslims christians jews hindus buddhists sikhs atheists",
    "black white asian latino arab african european indigenous",
    "american chinese french german indian mexican nigerian",
    "immigrants refugees citizens locals",
    "deaf blind disabled elderly young",
)
# Word prefixes of these lengths are used as stems, so inflected forms share features.
STEM_LENGTHS = (4, 5, 6, 7)
# Term density is the count per DENSITY_WORDS words, smoothed by adding PADDING_WORDS to the text length.
DENSITY_WORDS, PADDING_WORDS = 200, 20
Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The vocabulary is the top `max_terms` terms with a G statistic >= `min_evidence`.

    `counterfactual_weight` is the weight of one sentence's penalty relative to the loss on one labelled text, split
    evenly across its `swaps` counterfactual copies. Set it to zero to disable the penalty.
    """

    max_terms: int = 20_000
    min_evidence: float = 8.0
    ridge: float = 1.0
    counterfactual_weight: float = 4.0
    swaps: int = 3
    identity_terms: Sequence[str] = IDENTITY_TERMS
    max_iterations: int = 100


@dataclass(frozen=True)
class Vocabulary:
    """The feature `terms`, each scaled by the absolute log ratio of its rates in toxic and clean texts."""

    terms: pa.StringArray
    scales: np.ndarray

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-zero features in COO format (rows, columns, values), sorted by row and then column."""
        codes, terms = _extract_terms(texts)
        vocab_indices = pc.index_in(terms.flatten(), self.terms)
        feature_codes = expand_codes(
            codes,
            filter_lists(
                build_list_array(terms.offsets, vocab_indices), vocab_indices.is_valid()
            ),
        )
        rows, columns, counts = count_codes(feature_codes)
        density = (
            counts
            * DENSITY_WORDS
            / (codes.value_lengths().to_numpy()[rows] + PADDING_WORDS)
        )
        return rows, columns, np.sqrt(density) * self.scales[columns]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Its size is bounded by `TrainingConfig.max_terms`."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, assuming balanced classes."""
        rows, columns, values = self.vocabulary.features(texts)
        logits = self.bias + np.bincount(
            rows, values * self.weights[columns], len(texts)
        )
        return np.exp(-np.logaddexp(0, -logits))


def train_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a classifier on the documents that have a `toxic` label of 0 or 1, joined on `doc_id`.

    Null labels and ids are ignored, conflicting labels for an id resolve to 1, and examples are deduplicated. If
    either class has no examples, the model gives every text the same score: the smoothed fraction of toxic examples.
    """
    valid_labels_df = labels.select(
        document_id(), (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    valid_labels_df = summarize(valid_labels_df, "doc_id", toxic="max(toxic)")
    texts_df = prefilter(
        docs.select(document_id(), sanitize_text().alias("text")),
        valid_labels_df.select("doc_id"),
    )
    examples_df = stored(
        join_skewed(texts_df, valid_labels_df, "doc_id")
        .select("text", "toxic")
        .distinct(),
        "examples",
    )
    n_clean, n_toxic = examples_df.selectExpr(
        "count_if(NOT toxic)", "count_if(toxic)"
    ).first()
    if not (n_clean and n_toxic):
        empty_vocabulary = Vocabulary(pa.array([], pa.string()), np.zeros(0))
        return ToxicityModel(
            empty_vocabulary, np.zeros(0), math.log((n_toxic + 1) / (n_clean + 1))
        )

    vocabulary = _select_terms(examples_df, training)
    n_examples = n_clean + n_toxic
    class_weights = np.array([n_examples / 2 / n_clean, n_examples / 2 / n_toxic])
    schema = (
        StructType()
        .add("label", "double")
        .add("weight", "double")
        .add("features", VectorUDT())
    )
    train_df = stored(
        examples_df.mapInArrow(
            partial(_build_training_rows, vocabulary, class_weights, training), schema
        ),
        "features",
    )
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=training.ridge / train_df.selectExpr("sum(weight)").first()[0],
        fitIntercept=False,
        standardization=False,
        maxIter=training.max_iterations,
        tol=1e-8,
    ).fit(train_df)
    *weights, bias = lr_model.coefficients.toArray()
    return ToxicityModel(vocabulary, np.array(weights), float(bias))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score` for each row. Null and empty texts score like a text with no vocabulary terms."""
    texts_df = docs.select(document_id(), sanitize_text().alias("text"))
    return texts_df.mapInArrow(
        partial(_score_batches, model), "doc_id long, score double"
    )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[str], swaps: int
) -> Iterator[tuple[str, str]]:
    """Yield `swaps` lowercase (original, counterfactual) pairs for each sentence that contains an identity term."""
    category_by_term = {
        term: line.split() for line in identity_terms for term in line.split()
    }
    for sentence in re.split(r"[.!?\n]", text.lower()):
        parts = re.split(r"(\W+)", sentence)
        if not category_by_term.keys().isdisjoint(parts):
            seed = zlib.crc32(sentence.encode())
            for swap_index in range(seed, seed + swaps):
                swapped = (
                    (
                        _pick_replacement_term(part, category_by_term[part], swap_index)
                        if part in category_by_term
                        else part
                    )
                    for part in parts
                )
                yield sentence, "".join(swapped)


def _pick_replacement_term(
    term: str, category_terms: list[str], swap_index: int
) -> str:
    candidates = [
        candidate for candidate in category_terms if candidate != term
    ] or category_terms
    return candidates[swap_index % len(candidates)]


def _extract_terms(texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each text as dictionary-encoded lowercase words, and the terms (word and stems) for each code."""
    codes, distinct_tokens = dictionary_encode_lists(
        pc.ascii_split_whitespace(texts.cast(pa.string()))
    )
    parts = pc.split_pattern_regex(pc.utf8_lower(distinct_tokens), r"[^\pL\pM\pN]+")
    word_codes, words = dictionary_encode_lists(
        filter_lists(parts, pc.not_equal(parts.flatten(), ""))
    )
    stems = [
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, length), "-", "")
        for length in STEM_LENGTHS
    ]
    has_term = pc.utf8_length(words).to_numpy()[:, None] >= np.array([0, *STEM_LENGTHS])
    word_indices, form_indices = np.nonzero(has_term)
    terms = pa.concat_arrays([words, *stems]).take(
        form_indices * len(words) + word_indices
    )
    return expand_codes(codes, word_codes), build_list_array(
        lengths_to_offsets(has_term.sum(axis=1)), terms
    )


def _select_terms(examples_df: DataFrame, training: TrainingConfig) -> Vocabulary:
    partial_counts_df = examples_df.mapInArrow(
        _count_terms, "term string, toxic double, clean double"
    )
    counts_df = stored(
        summarize(partial_counts_df, "term", toxic="sum(toxic)", clean="sum(clean)"),
        "terms",
    )
    (toxic_prior,) = counts_df.selectExpr(
        "coalesce((sum(toxic) + 1) / (sum(toxic + clean) + 2), 0.5D)"
    ).first()
    priors = {"toxic": f"{toxic_prior!r}D", "clean": f"{1 - toxic_prior!r}D"}
    g_statistic_sql = " + ".join(
        f"coalesce(2 * {c} * ln({c} / (toxic + clean) / {p}), 0)"
        for c, p in priors.items()
    )
    # Smooth the ratio with four pseudo-counts, split between the classes according to the priors.
    log_ratio_sql = " - ".join(f"ln({c} / {p} + 4)" for c, p in priors.items())
    scored_df = counts_df.selectExpr(
        "term", f"{g_statistic_sql} AS evidence", f"abs({log_ratio_sql}) AS scale"
    )
    ranked_df = scored_df.where(col("evidence") >= training.min_evidence).orderBy(
        desc("evidence"), "term"
    )
    top_terms = ranked_df.limit(training.max_terms).toArrow()
    return Vocabulary(top_terms["term"].combine_chunks(), top_terms["scale"].to_numpy())


def _count_terms(batches: Batches) -> Batches:
    for chunk in split_batches(batches, "text"):
        codes, terms = _extract_terms(chunk["text"])
        counts = {"term": terms.flatten()}
        for class_name, mask in (
            ("toxic", chunk["toxic"]),
            ("clean", pc.invert(chunk["toxic"])),
        ):
            word_counts = np.bincount(
                codes.filter(mask).flatten().to_numpy(), minlength=len(terms)
            )
            counts[class_name] = np.repeat(
                word_counts.astype(float), terms.value_lengths().to_numpy()
            )
        yield pa.record_batch(counts)


def _build_training_rows(
    vocabulary: Vocabulary,
    class_weights: np.ndarray,
    training: TrainingConfig,
    batches: Batches,
) -> Batches:
    """Yield training rows for labelled texts (with a trailing bias feature of 1) and for counterfactual pairs.

    Each pair's feature difference is emitted twice, once per label. For a logit difference z, the combined loss is
    log(1 + exp(z)) + log(1 + exp(-z)), which is minimised at zero and grows like |z|.
    """
    featurize = vocabulary.features
    n_features = len(vocabulary.terms) + 1
    identity_pattern = "|".join(
        re.escape(term) for line in training.identity_terms for term in line.split()
    )
    for chunk in split_batches(batches, "text"):
        n_rows = chunk.num_rows
        labels = chunk["toxic"].cast(pa.int8()).to_numpy()
        bias = (np.arange(n_rows), np.full(n_rows, n_features - 1), np.ones(n_rows))
        # Spark ignores zero-variance features such as the bias. Prevent that by appending an all-zero row, whose
        # loss is constant.
        weights = np.append(class_weights[labels], n_rows)
        yield _build_sparse_batch(
            np.append(labels, 0), weights, n_features, featurize(chunk["text"]), bias
        )

        has_identity_term = pc.match_substring_regex(
            chunk["text"], rf"(^|\PL)({identity_pattern})($|\PL)", ignore_case=True
        )
        texts = (
            chunk["text"].filter(has_identity_term).to_pylist()
            if training.counterfactual_weight
            else []
        )
        pairs = [
            pair
            for text in texts
            for pair in generate_counterfactuals(
                text, training.identity_terms, training.swaps
            )
        ]
        if pairs:
            original_features, (rows, columns, values) = (
                featurize(pa.array(sentences)) for sentences in zip(*pairs)
            )
            weights = np.full(
                len(pairs), training.counterfactual_weight / training.swaps
            )
            for label in (0, 1):
                yield _build_sparse_batch(
                    np.full(len(pairs), label),
                    weights,
                    n_features,
                    original_features,
                    (rows, columns, -values),
                )


def _build_sparse_batch(
    labels: np.ndarray, weights: np.ndarray, n_features: int, *matrices: tuple
) -> pa.RecordBatch:
    """Build a training batch whose features are the sum of sparse matrices in COO format (rows, columns, values)."""
    rows, columns, values = (np.concatenate(parts) for parts in zip(*matrices))
    packed_coords, inverse_indices = np.unique(
        rows << 32 | columns, return_inverse=True
    )
    offsets = np.searchsorted(packed_coords >> 32, np.arange(len(labels) + 1))
    # Match the struct layout that VectorUDT uses for sparse vectors.
    vectors = {
        "type": np.zeros(len(labels), np.int8),
        "size": np.full(len(labels), n_features, np.int32),
        "indices": build_list_array(
            offsets, (packed_coords & 0xFFFFFFFF).astype(np.int32)
        ),
        "values": build_list_array(
            offsets, np.bincount(inverse_indices, values).astype(float)
        ),
    }
    features = pa.record_batch(vectors).to_struct_array()
    return pa.record_batch(
        {"label": labels.astype(float), "weight": weights, "features": features}
    )


def _score_batches(model: ToxicityModel, batches: Batches) -> Batches:
    for chunk in split_batches(batches, "text"):
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "score": model.scores(chunk["text"])}
        )
