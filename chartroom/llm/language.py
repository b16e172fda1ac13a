"""Language identification with a calibrated rejection threshold."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from operator import call

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    get,
    lit,
    struct,
    when,
)

from chartroom.llm.rows import balanced_sample, uniform, unused_name
from chartroom.llm.subwords import SubwordClassifier, train_classifier
from chartroom.scaling.parallelism import map_concurrently
from chartroom.scaling.scratch import materialize, temporary_scratch

UNDETERMINED = "und"

_TRIALS, _HELD_ASIDE = 4, 0.2


def train_language_model(
    docs: DataFrame,
    *,
    sample_rows: int = 8000,
    false_accept_rate: float = 0.05,
    false_reject_rate: float = 0.01
) -> SubwordClassifier:
    """Train a classifier to predict ``lang`` from ``text`` on a class-balanced sample of at most ``sample_rows`` rows.

    ``min_score`` is calibrated on holdout scores for full texts, from models that each exclude some languages from
    training. The threshold accepts ``false_accept_rate`` of unknown-language texts, unless that would reject more
    than ``false_reject_rate`` of known-language texts. It keeps its default value if there are fewer than three
    languages or too few texts to estimate these rates.

    Rows with a null in either column are dropped, and duplicate rows count once.
    """
    train = partial(train_classifier, letters_only=True, sample_rows=sample_rows)
    labelled = docs.select("text", col("lang").cast("string").alias("label"))
    with temporary_scratch(docs.sparkSession):
        sample = materialize(balanced_sample(labelled, sample_rows))
        languages = sorted(
            label for (label,) in sample.select("label").distinct().collect()
        )
        language_folds = [
            languages[fold::_TRIALS]
            for fold in range(min(_TRIALS, len(languages)))
            if len(languages) > 2
        ]
        holdout_tasks = (
            partial(_compute_holdout_scores, sample, unknown, train)
            for unknown in language_folds
        )
        model, *scores = map_concurrently(
            docs.sparkSession, call, [partial(train, sample), *holdout_tasks]
        )

    known_scores, unknown_scores = (
        np.sort(
            [row.score for rows in scores for row in rows if row.unknown == is_unknown]
        )
        for is_unknown in (0, 1)
    )
    n_false_accepts = int(false_accept_rate * len(unknown_scores))
    n_false_rejects = int(false_reject_rate * len(known_scores))
    if not n_false_accepts or not n_false_rejects:
        return model
    return replace(
        model,
        min_score=min(
            unknown_scores[-n_false_accepts], known_scores[n_false_rejects - 1]
        ).item(),
    )


def identify_languages(
    docs: DataFrame, model: SubwordClassifier, *, min_score: float | None = None
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag to every row.

    Reads only ``text``, without truncation, and requires no shuffle. Rows scoring below ``min_score`` (the model's
    threshold by default) are flagged as rejected but keep their prediction. Ties go to the language that sorts first.

    Text that is null or contains no letters is labelled ``und``, scored 0 and rejected, as is all text if the
    model has no labels. Null ids and duplicate rows are processed normally, empty input produces empty
    output, and existing columns with the same names as the output columns are overwritten.
    """
    posteriors_col = unused_name("posteriors")
    max_score = array_max(posteriors_col)
    is_classifiable = coalesce(col("text").rlike(r"\p{L}"), lit(False)) & lit(
        bool(model.labels)
    )
    prediction = get(
        lit(list(model.labels)).cast("array<string>"),
        array_position(posteriors_col, max_score).cast("int") - 1,
    )
    output_cols = {
        "lang_pred": when(is_classifiable, prediction).otherwise(UNDETERMINED),
        "score": when(is_classifiable, max_score).otherwise(0.0),
        "rejected": when(
            is_classifiable,
            max_score < (model.min_score if min_score is None else min_score),
        ).otherwise(True),
    }
    return (
        docs.withColumn(posteriors_col, model.classify("text")["posteriors"])
        .withColumns(output_cols)
        .drop(posteriors_col)
    )


def drop_rejected(
    docs: DataFrame, model: SubwordClassifier, *, min_score: float | None = None
) -> DataFrame:
    """Return the rows accepted by :func:`identify_languages`, with their original columns unchanged."""
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), model, min_score=min_score
    )
    return predictions.where(~col("rejected")).select("row.*")


def _compute_holdout_scores(
    sample: DataFrame,
    unknown: list[str],
    train: Callable[[DataFrame], SubwordClassifier],
) -> list:
    """Train a model without the ``unknown`` languages and return (score, unknown) rows for the holdout set."""
    is_unknown = col("label").isin(unknown)
    is_holdout = uniform("label", "text") < _HELD_ASIDE
    predictions = identify_languages(
        sample.where(is_holdout), train(sample.where(~is_holdout & ~is_unknown))
    )
    return (
        predictions.where(col("lang_pred") != UNDETERMINED)
        .select("score", is_unknown.alias("unknown"))
        .collect()
    )
