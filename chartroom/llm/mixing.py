"""Resample a corpus to target domain weights, using soft (probabilistic) domain assignments."""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    col,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    sequence,
    when,
)

from chartroom.llm.rows import uniform, unused_name
from chartroom.llm.subwords import SubwordClassifier
from chartroom.scaling.parallelism import coalesce_input_splits
from chartroom.scaling.scratch import materialized

logger = logging.getLogger(__name__)

# Each pass reads only two small columns of the materialized documents, so one task can scan many files.
_STORED_BYTES_PER_TASK = 4 << 30
# Rows are replicated in blocks of this many copies. Rows that need several blocks are spread across partitions.
COPIES_PER_BLOCK = 1 << 10


class Mixture(NamedTuple):
    """Documents with sampling rates (``rated``), and the target and achieved token counts per domain."""

    rated: DataFrame
    targets: dict[str, float]
    achieved: dict[str, float]


@materialized
def with_domains(
    docs: DataFrame,
    classifier: SubwordClassifier,
    count_tokens: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``posteriors`` (a map from domain to probability) and ``n_tokens`` (the word count by default).

    A text without spaces counts as one word. Pass a ``count_tokens`` transform to add ``n_tokens`` from a tokenizer
    instead. Its intermediate data is cleaned up; only the result stays materialized, since fitting reads it many times.

    Null or blank texts have zero words and a uniform distribution over domains. Texts are never truncated. Empty input
    produces empty output, and existing columns with the output names are overwritten.
    """
    prediction_col = unused_name("classified")
    output_columns = {
        "posteriors": map_from_arrays(
            lit(list(classifier.labels)).cast("array<string>"),
            f"{prediction_col}.posteriors",
        ),
        "n_tokens": col("n_tokens") if count_tokens else col(prediction_col)["n_words"],
    }
    input_df = count_tokens(docs) if count_tokens else docs
    return (
        input_df.withColumn(prediction_col, classifier.classify("text"))
        .withColumns(output_columns)
        .drop(prediction_col)
    )


def fit_sampling_rates(
    classified_df: DataFrame,
    weights: Mapping[str, float],
    *,
    pinned: Collection[str] = (),
    token_budget: float | None = None,
    max_rate: float = np.inf,
    tolerance: float = 1e-4,
    max_passes: int = 50,
) -> Mixture:
    """Fit a sampling ``rate`` per document so that the expected tokens per domain match ``weights``.

    Rates are non-negative and have no upper bound unless ``max_rate`` is set. They minimise the sum of squared
    errors against the targets, each divided by the domain's available tokens, using accelerated projected gradient
    descent initialised with uniform rates. If the targets are infeasible, the closest mixture is returned and a
    warning is logged. Domains without a weight have a target of 0, and ``token_budget`` defaults to the total
    token count of the corpus.

    A domain is considered absent if its posterior in every document is below both its weight and the uniform
    probability, since no rates can achieve that weight. Absent domains have no target, and documents are not
    upsampled for their residual probability. Their weight is redistributed among the present domains that are not
    ``pinned``, so the full budget is still used.

    Each iteration scans two columns and collects only per-domain totals to the driver. Fitting stops once the
    totals change by less than ``tolerance`` times the budget. Duplicate rows are counted separately, and rows without
    tokens get a rate of 0. If no present domain has a weight, all remaining rows get the same rate. An existing
    ``rate`` column is overwritten, and empty input produces empty output.
    """
    domain_stats = _compute_domain_stats(classified_df)
    if min(weights.values(), default=0) < 0 or (weights and not sum(weights.values())):
        raise ValueError("weights must not be negative, nor all zero")
    if domain_stats and weights.keys() - domain_stats.keys():
        raise ValueError(
            f"the classifier does not know the domains {sorted(weights.keys() - domain_stats.keys())}"
        )
    domains = sorted(domain_stats)
    available, max_posteriors = np.reshape(
        [domain_stats[domain] for domain in domains], (-1, 2)
    ).T
    budget = available.sum() if token_budget is None else token_budget
    optimiser = _GradientDescent(
        min(budget / available.sum(), max_rate) if available.any() else 1.0, max_rate
    )
    posteriors = array(*(col("posteriors")[domain] for domain in domains)).cast(
        "array<double>"
    )

    requested_shares = np.array([weights.get(domain, 0.0) for domain in domains]) / (
        sum(weights.values()) or 1
    )
    is_present = max_posteriors >= (1 - tolerance) * np.minimum(
        requested_shares, 1 / max(len(domains), 1)
    )
    targets = totals = lookahead_totals = optimiser.start * available
    if (requested_shares * is_present).any():
        targets = budget * _compute_target_shares(
            requested_shares,
            is_present,
            np.isin(domains, list(pinned)),
            available / available.sum(),
        )
        scales = is_present / np.maximum(available, 1.0)
        posteriors_df = coalesce_input_splits(
            classified_df.select(posteriors.alias("shares"), "n_tokens"),
            _STORED_BYTES_PER_TASK,
        )
        for _ in range(max_passes):
            optimiser = replace(
                optimiser,
                steps=(*optimiser.steps, (lookahead_totals - targets) * scales),
            )
            previous_totals, (totals, lookahead_totals) = (
                totals,
                optimiser.expected_tokens(posteriors_df, len(domains)),
            )
            if (
                min(
                    np.abs(totals - targets)[is_present].max(),
                    np.abs(totals - previous_totals).max(),
                )
                <= tolerance * budget
            ):
                break
    achieved = dict(zip(domains, totals.tolist()))
    if (
        weights
        and np.abs(totals - budget * requested_shares).max(initial=0)
        > 100 * tolerance * budget
    ):
        logger.warning("the closest mixture has these tokens: %s", achieved)
    rated_df = classified_df.withColumn(
        "rate", when(col("n_tokens") > 0, optimiser.rate(posteriors)).otherwise(0.0)
    )
    return Mixture(
        rated_df,
        {domains[idx]: targets[idx].item() for idx in np.flatnonzero(is_present)},
        achieved,
    )


def sample_copy_count(seed: int = 0) -> Column:
    """Stochastically round the rate from :func:`fit_sampling_rates` to a copy count. Deterministic for a given seed."""
    return floor(col("rate") + uniform("doc_id", "n_tokens", lit(seed)))


def resample(rated_df: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row :func:`sample_copy_count` times, spreading hot rows across tasks to avoid skew."""
    copies_col = unused_name("copies")
    exploded_col = unused_name("made")
    blocks = rated_df.withColumn(copies_col, sample_copy_count(seed))
    if (blocks.agg(F.max(copies_col)).first()[0] or 0) > COPIES_PER_BLOCK:
        is_hot = col(copies_col) > COPIES_PER_BLOCK
        block_offsets = explode(
            sequence(lit(0), col(copies_col) - 1, lit(COPIES_PER_BLOCK).cast("long"))
        )
        hot_blocks = blocks.where(is_hot).withColumn(exploded_col, block_offsets)
        hot_blocks = hot_blocks.repartition(
            4 * rated_df.sparkSession.sparkContext.defaultParallelism,
            "doc_id",
            exploded_col,
        )
        block_size = least(col(copies_col) - col(exploded_col), lit(COPIES_PER_BLOCK))
        blocks = blocks.where(~is_hot).union(
            hot_blocks.withColumn(copies_col, block_size).drop(exploded_col)
        )
    return blocks.withColumn(
        exploded_col, explode(array_repeat(lit(0), col(copies_col).cast("int")))
    ).drop(copies_col, exploded_col)


@dataclass(frozen=True)
class _GradientDescent:
    """Gradient descent state from which per-document rates are recomputed instead of being materialized.

    A document's gradient is the dot product of its posteriors and that step's scaled residuals. The residuals are
    therefore the entire state, and any task can replay them for its own rows, including after executor loss.
    Scaling by document and domain token counts bounds the eigenvalues by 1, so the step size is 1.
    """

    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def rate(self, posteriors: Column) -> Column:
        def compute_rates(column: pa.Array) -> pa.Array:
            return pa.array(self._replay(_to_matrix(column))[0])

        return arrow_udf(compute_rates, "double")(posteriors)

    def expected_tokens(self, posteriors_df: DataFrame, n_domains: int) -> np.ndarray:
        """Return expected tokens per domain at the current rates and at the lookahead rates for the next gradient."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((2, n_domains))
            for batch in filter(len, batches):
                posteriors = _to_matrix(batch["shares"])
                sums += (
                    np.stack(self._replay(posteriors)) * batch["n_tokens"].to_numpy()
                ) @ posteriors
            yield pa.record_batch(
                [np.arange(sums.size), sums.ravel()], ["cell", "tokens"]
            )

        partial_sums = posteriors_df.mapInArrow(
            sum_partition, "cell long, tokens double"
        )
        sum_exprs = (
            F.sum(when(col("cell") == cell, col("tokens")))
            for cell in range(2 * n_domains)
        )
        return np.reshape(partial_sums.agg(*sum_exprs).first(), (2, n_domains))

    def _replay(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rates = lookahead_rates = np.full(len(posteriors), self.start)
        for iteration, step in enumerate(self.steps):
            previous_rates = rates
            rates = np.clip(lookahead_rates - posteriors @ step, 0.0, self.max_rate)
            lookahead_rates = rates + (rates - previous_rates) * iteration / (
                iteration + 3
            )
        return rates, lookahead_rates


def _compute_target_shares(
    requested_shares: np.ndarray,
    is_present: np.ndarray,
    is_pinned: np.ndarray,
    corpus_shares: np.ndarray,
) -> np.ndarray:
    """Compute target shares. Absent domains keep their corpus share, and adjustable domains split the remainder."""
    is_adjustable = (
        is_present & ~is_pinned
        if (requested_shares * is_present * ~is_pinned).any()
        else is_present
    )
    fixed_shares = (
        np.where(is_present, requested_shares, corpus_shares) * ~is_adjustable
    )
    return (
        fixed_shares
        + requested_shares
        * is_adjustable
        * max(1 - fixed_shares.sum(), 0.0)
        / requested_shares[is_adjustable].sum()
    )


def _compute_domain_stats(classified_df: DataFrame) -> dict[str, tuple[float, float]]:
    """Return each domain's expected token count and its maximum posterior among documents with tokens."""
    posteriors_df = classified_df.select(
        "n_tokens", explode("posteriors").alias("domain", "share")
    )
    max_posterior = F.max(when(col("n_tokens") > 0, col("share")).otherwise(0.0))
    rows = (
        posteriors_df.groupBy("domain")
        .agg(F.sum(col("n_tokens") * col("share")), max_posterior)
        .collect()
    )
    return {domain: (tokens, posterior) for domain, tokens, posterior in rows}


def _to_matrix(column: pa.ListArray) -> np.ndarray:
    values = column.flatten().to_numpy()
    return values.reshape(len(column), len(values) // max(len(column), 1))
