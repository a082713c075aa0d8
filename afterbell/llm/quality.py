"""Document quality scoring with co-training (Blum and Mitchell, 1998).

One classifier uses only content features and the other only metadata features. In each round both score every
unlabelled document, and a sample of each one's confident predictions is added to the other's training set. After
every fit, both are calibrated on held-out labelled documents. A final model, fitted on that set, combines the two.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbell.llm.documents import resolve_labels, materialize
from afterbell.llm.expressions import constant
from afterbell.llm.logistic import Logistic
from afterbell.llm.quality_views import (
    NUM_CONTENT_FEATURES,
    NUM_METADATA_FEATURES,
    build_content_view,
    build_metadata_view,
)
from afterbell.operators.joins import null_safe_join

_CALIBRATION_DIVISOR = 4
_CONTENT_RIDGE, _METADATA_RIDGE = 0.01, 3.0


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Up to ``max_labels`` labelled documents are used, a quarter of them only for calibration.

    In each of the ``rounds``, each view pseudo-labels about ``pseudo_labels`` documents, sampled from those whose
    predicted class has a probability of at least ``confidence``.
    """

    max_labels: int = 20_000
    rounds: int = 3
    pseudo_labels: int = 2_000
    confidence: float = 0.95


def score_quality(
    docs: DataFrame,
    metadata: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``content_score``, ``metadata_score``, the combined ``score`` and ``keep`` for each row.

    Scores are probabilities that ``labels.quality`` is 1, and ``keep`` is true for a score of at least 0.5.
    ``metadata`` has ``doc_id`` and any descriptive columns. Texts are read once, in full, and never shuffled.

    Null text is treated as empty and a null metadata value as its own category. Rows with no id or no metadata have
    no metadata features. Metadata rows are deduplicated deterministically. Null labels are ignored, and conflicting
    labels resolve to high quality. Duplicate documents each get an output row. With no low-quality examples, or no
    labels at all, every document is kept. Empty input gives empty output. Other columns of ``docs`` and ``labels``
    are ignored.
    """
    features = null_safe_join(
        build_content_view(docs), build_metadata_view(metadata), ["doc_id"], "left"
    )
    features = features.withColumn(
        "slots", F.coalesce("slots", F.array().cast("array<int>"))
    )
    targets = resolve_labels(labels, "quality").selectExpr("doc_id", "NOT label AS bad")
    dataset = materialize(null_safe_join(features, targets, ["doc_id"], "left"))

    labelled = (
        dataset.filter("bad IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "content")
        .limit(config.max_labels)
        .toArrow()
    )
    held_out = (
        np.arange(labelled.num_rows) % _CALIBRATION_DIVISOR == _CALIBRATION_DIVISOR - 1
    )
    calibration = labelled.filter(held_out)
    train_sets = {
        "content": labelled.filter(~held_out),
        "metadata": labelled.filter(~held_out),
    }
    views = _Views.fit(train_sets, calibration)
    for round_index in range(config.rounds):
        pseudo_labels = _sample_pseudo_labels(
            dataset.filter("bad IS NULL"), views, config, round_index
        )
        for learner, train_set in train_sets.items():
            unseen = ~np.isin(pseudo_labels["doc_id"], train_set["doc_id"])
            new_rows = pseudo_labels.filter(
                unseen & (np.asarray(pseudo_labels["learner"]) == learner)
            )
            train_sets[learner] = pa.concat_tables(
                [
                    train_set,
                    new_rows.select(train_set.column_names).cast(train_set.schema),
                ]
            )
        views = _Views.fit(train_sets, calibration)

    ensemble = views.combination(calibration)
    scored = dataset.select("doc_id", *views.logits())
    combined = (
        ensemble.bias
        + F.col("by_content") * float(ensemble.weights[0])
        + F.col("by_metadata") * float(ensemble.weights[1])
    )
    return scored.select(
        "doc_id",
        _quality_probability(F.col("by_content")).alias("content_score"),
        _quality_probability(F.col("by_metadata")).alias("metadata_score"),
        _quality_probability(combined).alias("score"),
        (combined <= 0).alias("keep"),
    )


@dataclass(frozen=True)
class _Views:
    """Calibrated content and metadata models that predict the log-odds that a document is low quality."""

    content: Logistic
    metadata: Logistic

    @classmethod
    def fit(cls, train_sets: dict[str, pa.Table], calibration: pa.Table) -> "_Views":
        content = Logistic.fit(
            _content_matrix(train_sets["content"]),
            _low_quality_mask(train_sets["content"]),
            _CONTENT_RIDGE,
        )
        metadata = Logistic.fit(
            _metadata_matrix(train_sets["metadata"]),
            _low_quality_mask(train_sets["metadata"]),
            _METADATA_RIDGE,
        )
        return cls(
            content.calibrated(
                _content_matrix(calibration), _low_quality_mask(calibration)
            ),
            metadata.calibrated(
                _metadata_matrix(calibration), _low_quality_mask(calibration)
            ),
        )

    def combination(self, calibration: pa.Table) -> Logistic:
        """Fit an ensemble on both views' logits, falling back to their mean if the calibration set lacks a class."""
        is_low_quality = _low_quality_mask(calibration)
        if is_low_quality.all() or not is_low_quality.any():
            return Logistic(np.array([0.5, 0.5]), 0.0)
        logits = self.content.logits(
            _content_matrix(calibration)
        ), self.metadata.logits(_metadata_matrix(calibration))
        return Logistic.fit(np.column_stack(logits), is_low_quality)

    def logits(self) -> list[Column]:
        """Return the logits as the column expressions ``by_content`` and ``by_metadata``."""
        terms = (
            f"content[{i}] * {weight!r}D"
            for i, weight in enumerate(self.content.weights.tolist())
        )
        weights = constant(self.metadata.weights.tolist(), "array<double>")
        metadata_logit = F.aggregate(
            "slots", F.lit(self.metadata.bias), lambda acc, slot: acc + weights[slot]
        )
        return [
            (F.expr(" + ".join(terms)) + self.content.bias).alias("by_content"),
            metadata_logit.alias("by_metadata"),
        ]


def _sample_pseudo_labels(
    unlabelled: DataFrame, views: _Views, config: CoTrainingConfig, seed: int
) -> pa.Table:
    """Uniformly sample confident predictions, each with its pseudo-label and the view it will train (``learner``)."""
    logit_threshold = float(np.log(config.confidence / (1 - config.confidence)))
    scored = unlabelled.filter("doc_id IS NOT NULL").select(
        "doc_id", "content", "slots", *views.logits()
    )
    unpivot_expr = (
        "stack(2, 'content', by_metadata, 'metadata', by_content) AS (learner, told)"
    )
    confident = scored.selectExpr("*", unpivot_expr).filter(
        f"abs(told) >= {logit_threshold}"
    )
    is_sampled = F.lit(False)
    for learner, num_candidates in confident.groupBy("learner").count().collect():
        bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(num_candidates))
        is_sampled |= (F.col("learner") == learner) & (bucket < config.pseudo_labels)
    sampled = confident.filter(is_sampled).groupBy("learner", "doc_id")
    sampled = sampled.agg(
        F.min(F.struct("content", "slots", (F.col("told") > 0).alias("bad"))).alias(
            "lesson"
        )
    )
    return sampled.select("learner", "doc_id", "lesson.*").toArrow().sort_by("doc_id")


def _content_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["content"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_CONTENT_FEATURES)
    )


def _metadata_matrix(table: pa.Table) -> np.ndarray:
    slots = table["slots"].combine_chunks()
    matrix = np.zeros((table.num_rows, NUM_METADATA_FEATURES), np.float32)
    np.add.at(
        matrix, (slots.value_parent_indices().to_numpy(), slots.flatten().to_numpy()), 1
    )
    return matrix


def _low_quality_mask(table: pa.Table) -> np.ndarray:
    return np.array(table["bad"], bool)


def _quality_probability(low_quality_logit: Column) -> Column:
    return 1 / (1 + F.exp(low_quality_logit))
