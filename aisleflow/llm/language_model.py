"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of each order. The
weights depend on the frequency of the token's contexts and are fitted by expectation-maximisation on leave-one-out
estimates: each training document is removed from the counts in turn and predicted from the others.

The n-gram counts are never pruned, collected or broadcast: each chunk of documents looks up its own n-grams.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline, lit

from aisleflow.llm.arrays import lengths_to_segment_ids, segment_sums
from aisleflow.llm.chunks import (
    TEXT_END,
    Chunk,
    map_chunks,
    ngram_hashes,
    lag_within_documents,
    materialize_chunks,
)
from aisleflow.llm.counting import compute_corpus_counts
from aisleflow.session import materialize, temporary_tables

MAX_ORDER = 3
BASE_PSEUDO_COUNT = 0.1
# A context's level is 0 if it is unseen, and increases by one per factor of four in its count.
CONTEXT_LEVELS = 32
# Held-out tokens whose estimates all fall in the same power-of-two bins are aggregated into one cell.
ESTIMATE_LEVELS = 64
MAX_EM_ITERATIONS = 500
EM_TOLERANCE = 1e-7
SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class TrainingSize:
    documents: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class ChunkTokens:
    """A chunk's words with an end token after each document."""

    hashes: np.ndarray
    lengths: np.ndarray
    is_training: np.ndarray

    @classmethod
    def of(cls, chunk: Chunk) -> ChunkTokens:
        hashes = np.insert(chunk.words, np.cumsum(chunk.lengths), TEXT_END)
        lengths = chunk.lengths + 1
        return cls(
            hashes,
            lengths,
            np.repeat(
                ~chunk.carried("held_out").to_numpy(zero_copy_only=False), lengths
            ),
        )

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams and the index of the n-gram ending at each token."""
        return np.unique(
            ngram_hashes(self.hashes, self.lengths, order), return_inverse=True
        )


def score_texts(
    documents: DataFrame, held_out: Column, order: int = 3, deleted: bool = False
) -> DataFrame:
    """Train on the documents that aren't ``held_out`` and score all rows. To score new texts, add them as held out.

    Tokens are a text's words, with A-Z lowercased, plus one end token. Returns one row per input row with:

    - ``doc_id``, ``held_out`` and ``n_tokens``;
    - ``n_known``: the number of in-vocabulary tokens, and ``train_tokens``: the total number of training tokens;
    - ``base_score``: the log10 probability under a baseline unigram model with additive smoothing;
    - ``score``: the log10 probability under the interpolated model, and the per-token ``perplexity``.

    A training text contributes to its own counts, so it scores far better than a held-out one. To rank a whole
    corpus, set ``deleted`` to use leave-one-out counts: each text is then scored without its own n-grams.

    A null text is treated as empty and a null ``held_out`` as true. Duplicate rows are all counted, and ids may be null.
    With no training text, every token maps to the single unknown token and all scores are 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order has to lie between 1 and {MAX_ORDER}")
    is_held_out = coalesce(held_out, lit(True)).alias("held_out")
    texts = documents.select(col("doc_id").cast("bigint"), is_held_out, "text")
    with temporary_tables(documents.sparkSession) as persist_result:
        chunks, n_words = materialize_chunks(texts, ["doc_id", "held_out"])
        totals = [
            compute_corpus_counts(
                chunks, partial(_count_training_ngrams, order=n), n_words
            )
            for n in range(1, order + 1)
        ]
        size = _compute_training_size(chunks, unigram_totals=totals[0])
        for n, table in enumerate(totals, start=1):
            chunks = chunks.join(
                table.select("chunk", col("totals").alias(f"totals_{n}")),
                "chunk",
                "left",
            )
        score = partial(
            _score_chunk,
            order=order,
            size=size,
            weights=_fit_bucket_weights(chunks, order, size),
            deleted=deleted,
        )
        scores = persist_result(map_chunks(chunks, score, SCORE_SCHEMA), "scores")
    train_tokens = lit(size.tokens).cast("bigint").alias("train_tokens")
    perplexity = F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity")
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        perplexity,
    )


def fit_mixture(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights by EM to maximise the likelihood of the rows of ``estimates``, weighted by ``counts``.

    Each component gets a pseudo-count of one, so that a small sample can't drive its weight to zero.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(MAX_EM_ITERATIONS):
        expected_counts = 1 + weights * ((counts / (estimates @ weights)) @ estimates)
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < EM_TOLERANCE:
            break
    return weights


def _count_training_ngrams(chunk: Chunk, order: int) -> tuple[np.ndarray, np.ndarray]:
    tokens = ChunkTokens.of(chunk)
    ngrams, ngram_indices = tokens.ngrams(order)
    return ngrams, np.bincount(ngram_indices[tokens.is_training], minlength=len(ngrams))


def _compute_training_size(
    chunks: DataFrame, unigram_totals: DataFrame
) -> TrainingSize:
    training_docs = chunks.select(inline("documents")).filter(~col("held_out"))
    n_documents, n_tokens = training_docs.agg(
        F.count("*"), F.sum(col("n_words") + 1)
    ).first()
    return TrainingSize(
        n_documents, n_tokens or 0, unigram_totals.agg(F.sum("n_keys")).first()[0] or 0
    )


def _lookup_ngram_counts(
    chunk: Chunk, tokens: ChunkTokens, order: int, deleted: bool
) -> list[np.ndarray]:
    """Return each token's n-gram training count for each order, excluding its own document if ``deleted``."""
    doc_indices = lengths_to_segment_ids(tokens.lengths)
    counts = []
    for n in range(1, order + 1):
        _, ngram_indices = tokens.ngrams(n)
        counts.append(chunk.unpacked(f"totals_{n}")[ngram_indices])
        if deleted:
            _, pair_indices, in_doc_counts = np.unique(
                doc_indices << 32 | ngram_indices,
                return_inverse=True,
                return_counts=True,
            )
            counts[-1] -= in_doc_counts[pair_indices] * tokens.is_training
    return counts


def _estimate_probabilities(
    counts: list[np.ndarray], tokens: ChunkTokens, size: TrainingSize, deleted: bool
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Return each token's bucket, plus estimates and validity masks for the uniform component and each order.

    Because documents finish with an end token, every earlier n-gram's context count equals its occurrence count.
    """
    ones = np.ones_like(counts[0])
    is_deleted = segment_sums(tokens.is_training & deleted, tokens.lengths) > 0
    history_counts = [
        lag_within_documents(count, tokens.lengths, size.documents - is_deleted)
        for count in counts[:-1]
    ]
    buckets = np.zeros_like(ones)
    for history_count in history_counts:
        buckets = buckets * CONTEXT_LEVELS + (np.frexp(history_count)[1] + 1) // 2
    total_tokens = np.repeat(size.tokens - is_deleted * tokens.lengths, tokens.lengths)
    context_counts = [ones * (size.vocabulary + 1), total_tokens, *history_counts]
    estimates = [
        count / np.maximum(context_count, 1)
        for count, context_count in zip([ones, *counts], context_counts)
    ]
    return buckets, estimates, [context_count > 0 for context_count in context_counts]


def _aggregate_held_out_estimates(chunk: Chunk, order: int, size: TrainingSize) -> dict:
    """Bin training tokens by their leave-one-out estimates and return each cell's token count and estimate sums."""
    tokens = ChunkTokens.of(chunk)
    buckets, estimates, _ = _estimate_probabilities(
        _lookup_ngram_counts(chunk, tokens, order, deleted=True),
        tokens,
        size,
        deleted=True,
    )
    cells, estimates = buckets[tokens.is_training], [
        estimate[tokens.is_training] for estimate in estimates
    ]
    for estimate in estimates[1:]:
        cells = cells * ESTIMATE_LEVELS + np.where(
            estimate > 0, 2 - np.frexp(estimate)[1], 0
        )
    cells, cell_indices, cell_counts = np.unique(
        cells, return_inverse=True, return_counts=True
    )
    sums = {
        f"sum_{n}": np.bincount(cell_indices, weights=estimate).astype(float)
        for n, estimate in enumerate(estimates)
    }
    return {"cell": cells, "seen": cell_counts, **sums}


def _fit_bucket_weights(
    chunks: DataFrame, order: int, size: TrainingSize
) -> np.ndarray:
    """Fit one row of mixture weights per bucket. The numbers of buckets and of cells per bucket are fixed."""
    sum_cols = [f"sum_{n}" for n in range(order + 1)]
    schema = ", ".join(
        ["cell long", "seen long", *(f"{name} double" for name in sum_cols)]
    )
    cells = map_chunks(
        chunks, partial(_aggregate_held_out_estimates, order=order, size=size), schema
    )
    cell_totals = cells.groupBy("cell").agg(
        *(F.sum(name).alias(name) for name in ("seen", *sum_cols))
    )

    def fit_bucket(bucket: pa.Table) -> pa.Table:
        cell_counts = bucket["seen"].to_numpy()
        means = np.column_stack(
            [bucket[name].to_numpy() / cell_counts for name in sum_cols]
        )
        return pa.table(
            {
                "bucket": bucket["bucket"][:1],
                "weights": [fit_mixture(means, cell_counts)],
            }
        )

    buckets = cell_totals.withColumn(
        "bucket", expr(f"cell div {ESTIMATE_LEVELS**order}")
    ).groupBy("bucket")
    # Materialize to release the upstream shuffle data before scoring shuffles the chunks again.
    fitted = materialize(
        buckets.applyInArrow(fit_bucket, "bucket long, weights array<double>"),
        "weights",
    )
    weights = np.ones((CONTEXT_LEVELS ** (order - 1), order + 1))
    for bucket, bucket_weights in fitted.collect():
        weights[bucket] = bucket_weights
    return weights


def _score_chunk(
    chunk: Chunk, order: int, size: TrainingSize, weights: np.ndarray, deleted: bool
) -> dict:
    tokens = ChunkTokens.of(chunk)
    counts = _lookup_ngram_counts(chunk, tokens, order, deleted)
    buckets, estimates, valid_masks = _estimate_probabilities(
        counts, tokens, size, deleted
    )
    # Renormalise the weights over the orders with a seen context, so the probabilities still sum to 1.
    masked_weights = [
        weights[:, n][buckets] * is_valid for n, is_valid in enumerate(valid_masks)
    ]
    interpolated = sum(
        weight * estimate for weight, estimate in zip(masked_weights, estimates)
    ) / sum(masked_weights)
    smoothed = (counts[0] + BASE_PSEUDO_COUNT) / (
        size.tokens + BASE_PSEUDO_COUNT * (size.vocabulary + 1)
    )
    return {
        "doc_id": chunk.carried("doc_id"),
        "held_out": chunk.carried("held_out"),
        "n_tokens": tokens.lengths,
        "n_known": segment_sums(counts[0] > 0, tokens.lengths),
        "base_score": segment_sums(np.log10(smoothed), tokens.lengths),
        "score": segment_sums(np.log10(interpolated), tokens.lengths),
    }
