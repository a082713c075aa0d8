"""Compression-based toxicity classifier: toxic text compresses better with a dictionary trained on toxic text.

Two Zstandard dictionaries are trained, one on toxic and one on non-toxic documents. Insults make up a small share
even of toxic text, so dictionaries built on frequency alone would be nearly identical. Each dictionary therefore
holds the discriminative terms for its class, followed by the most common terms overall, whose effect cancels out.

Each window of a document is compressed with both dictionaries. The size differences (gains) yield two features: the
mean gain, and the largest gain above a threshold rate over any contiguous span, so a long text cannot dilute a toxic
passage. The threshold and the probability calibration are fitted on documents held out from the dictionaries.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbell.llm.batches import list_array, counts_to_offsets, rebatch_by_text_size
from afterbell.llm.compression import CompressorPair, Terms
from afterbell.llm.documents import select_id_and_text, materialize, sample_labels
from afterbell.llm.expressions import text_or_empty
from afterbell.llm.logistic import Logistic, sigmoid
from afterbell.llm.words import Words, shingle_hashes
from afterbell.operators.dedup import keep_first

_NUM_FOLDS = 4
# Maximum number of class-specific terms and common terms per dictionary.
_CLASS_TERMS, _COMMON_TERMS = 4096, 512
# A term is discriminative if it has at least this lift over the other class and its G statistic has p < 1e-4.
_MIN_LIFT, _MIN_EVIDENCE = 20.0, 15.2
# Cap each term's count per text so that a single repetitive text cannot dominate the statistics.
_USES_PER_TEXT = 3
_COUNTING_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Two compression dictionaries and their calibration. ``threshold`` is in bytes saved per word."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    window_words: int
    threshold: float
    calibration: Logistic

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Rows are scored independently; null counts as empty."""

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = CompressorPair(
                self.toxic_dictionary, self.ordinary_dictionary, self.window_words
            )
            for texts in batches:
                sub_batches = rebatch_by_text_size([pa.record_batch({"text": texts})])
                window_gains = [
                    gains
                    for batch in sub_batches
                    for gains in compressors.gains(batch["text"])
                ]
                yield pa.array(
                    sigmoid(
                        self.calibration.logits(
                            _compute_gain_features(window_gains, self.threshold)
                        )
                    )
                )

        return toxicity(F.coalesce(text.cast("string"), F.lit("")))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    window_words: int = 64,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` documents, using the ``toxic`` column of ``labels``.

    Null ids and labels are skipped. Examples are deduplicated by label and a single MinHash value, which removes
    exact and most near duplicates. Without toxic examples (e.g. empty input), every text is scored as non-toxic.
    """
    sampled_labels = sample_labels(
        labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "toxic", max_examples
    )
    labelled = select_id_and_text(docs).join(
        F.broadcast(sampled_labels.toDF("doc_id", "toxic")), "doc_id"
    )
    with_minhash = labelled.withColumn(
        "family", F.arrow_udf(_min_shingle_hash, "long")("text")
    )
    deduplicated = keep_first(with_minhash, ["family", "toxic"], ["text"])
    examples = materialize(
        deduplicated.select(
            "text", "toxic", F.pmod("family", F.lit(_NUM_FOLDS)).alias("fold")
        )
    )
    term_counts = _TermCounts.of(examples)

    out_of_fold_dicts = [
        term_counts.dictionaries(
            [other for other in range(_NUM_FOLDS) if other != fold]
        )
        for fold in range(_NUM_FOLDS)
    ]
    window_gains = materialize(
        _compute_window_gains(examples, out_of_fold_dicts, window_words)
    )
    threshold = _threshold_rate(window_gains)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            peak, mean = _compute_gain_features(
                [
                    windows.values.to_numpy().reshape(-1, 2)
                    for windows in batch["windows"]
                ],
                threshold,
            ).T
            yield pa.record_batch({"toxic": batch["toxic"], "peak": peak, "mean": mean})

    features = window_gains.mapInArrow(
        extract_features, "toxic boolean, peak double, mean double"
    ).toArrow()
    calibration = Logistic.fit(
        np.column_stack([features["peak"], features["mean"]]),
        np.array(features["toxic"], bool),
    )
    return ToxicityModel(
        *term_counts.dictionaries(range(_NUM_FOLDS)),
        window_words,
        threshold,
        calibration,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, cutoff: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if ``score >= cutoff``, else 0) without a shuffle.

    Null or empty text scores the same as text with no sign of toxicity, and long text is not truncated. Null ids
    and duplicate rows are each scored, and empty input produces empty output. Other columns are ignored.
    """
    scored = docs.select("doc_id", model.score(text_or_empty()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, cutoff: float = 0.3) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts to be toxic, keeping all columns."""
    return docs.filter(model.score(text_or_empty()) < cutoff)


@dataclass(frozen=True)
class _TermCounts:
    """Candidate dictionary terms, with counts in ``uses[term, fold, class]`` over ``sizes[fold, class]`` texts."""

    codes: np.ndarray
    uses: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, examples: DataFrame) -> "_TermCounts":
        cells = examples.select("text", F.expr("int(2 * fold + int(toxic)) AS cell"))
        docs_per_cell = dict(cells.groupBy("cell").count().collect())
        doc_counts = np.array(
            [docs_per_cell.get(cell, 0) for cell in range(2 * _NUM_FOLDS)]
        ).reshape(_NUM_FOLDS, 2)

        def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches, _COUNTING_BYTES):
                doc_terms = [
                    _limit_uses_per_text(codes)
                    for codes in Terms.of(batch["text"]).by_text()
                ]
                codes = pa.array(
                    np.concatenate(doc_terms).view(np.int64)
                ).dictionary_encode()
                bin_indices = (
                    np.repeat(batch["cell"], list(map(len, doc_terms)))
                    * len(codes.dictionary)
                    + codes.indices.to_numpy()
                )
                counts = np.bincount(
                    bin_indices, minlength=doc_counts.size * len(codes.dictionary)
                ).reshape(doc_counts.size, -1)
                yield pa.record_batch(
                    [codes.dictionary, *counts], ["code", *count_cols]
                )

        count_cols = [f"cell_{cell}" for cell in range(doc_counts.size)]
        partial_counts = cells.mapInArrow(
            count_terms, ", ".join(f"{name} long" for name in ["code", *count_cols])
        )
        non_toxic, toxic = (
            F.expr(" + ".join(count_cols[label::2])) for label in (0, 1)
        )
        totals = materialize(
            partial_counts.groupBy("code")
            .agg(*(F.sum(name).alias(name) for name in count_cols))
            .filter(non_toxic + toxic > 1)
        )
        # Z-score of a term's observed versus expected count in toxic texts, up to a constant factor.
        toxic_share = float(doc_counts[:, 1].sum() / max(doc_counts.sum(), 1))
        z_score = (toxic - (non_toxic + toxic) * toxic_share) / F.sqrt(
            non_toxic + toxic
        )
        rankings = [
            (-z_score, 2 * _CLASS_TERMS),
            (z_score, 2 * _CLASS_TERMS),
            (-(non_toxic + toxic), _COMMON_TERMS),
        ]
        top_terms = pa.concat_tables(
            totals.orderBy(sort_key, "code").limit(limit).toArrow()
            for sort_key, limit in rankings
        )
        codes, row_indices = np.unique(top_terms["code"], return_index=True)
        return cls(
            codes,
            np.column_stack([top_terms[name] for name in count_cols])[
                row_indices
            ].reshape(-1, _NUM_FOLDS, 2),
            doc_counts,
        )

    def dictionaries(self, folds: Sequence[int]) -> tuple[bytes, bytes]:
        """Build the toxic and non-toxic dictionaries using only the counts from the given folds."""
        term_counts = self.uses[:, folds].sum(axis=1)
        doc_counts = np.maximum(self.sizes[folds].sum(axis=0), 1)
        expected = (
            term_counts.sum(axis=1, keepdims=True) * doc_counts / doc_counts.sum()
        )
        g_statistic = 2 * (
            term_counts
            * np.log(np.maximum(term_counts, 1) / np.maximum(expected, 1e-9))
        ).sum(axis=1)
        rates = term_counts / doc_counts
        is_discriminative = (rates >= _MIN_LIFT * rates[:, ::-1]) & (
            g_statistic >= _MIN_EVIDENCE
        )[:, None]

        def select_top_terms(mask: np.ndarray, scores: np.ndarray, limit: int) -> bytes:
            return self.codes[mask][
                np.argsort(scores[mask], kind="stable")[-limit:]
            ].tobytes()

        common_terms = select_top_terms(
            ~is_discriminative.any(axis=1), term_counts.sum(axis=1), _COMMON_TERMS
        )
        non_toxic, toxic = (
            select_top_terms(is_discriminative[:, label], g_statistic, _CLASS_TERMS)
            + common_terms
            for label in (0, 1)
        )
        return toxic, non_toxic


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    min_hashes = []
    for batch in rebatch_by_text_size([pa.record_batch({"text": texts})]):
        words = Words.without_punctuation(batch["text"])
        hashes, offsets = shingle_hashes(words.hashes(), words.bounds, 3)
        min_hashes += [
            text_hashes.min(initial=2**63 - 1)
            for text_hashes in np.split(hashes.view(np.int64), offsets[1:-1])
        ]
    return pa.array(min_hashes, pa.int64())


def _limit_uses_per_text(codes: np.ndarray) -> np.ndarray:
    codes = np.sort(codes)
    return np.append(
        codes[:_USES_PER_TEXT],
        codes[_USES_PER_TEXT:][codes[_USES_PER_TEXT:] != codes[:-_USES_PER_TEXT]],
    )


def _compute_window_gains(
    examples: DataFrame, dictionaries: Sequence[tuple[bytes, bytes]], window_words: int
) -> DataFrame:
    """Compute (word count, bytes saved) for every window of each example, using the dictionaries for its fold."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors_by_fold = [
            CompressorPair(toxic, non_toxic, window_words)
            for toxic, non_toxic in dictionaries
        ]
        for batch in rebatch_by_text_size(batches):
            for fold in np.unique(batch["fold"]):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                gains = [
                    windows.astype(np.int64)
                    for windows in compressors_by_fold[fold].gains(fold_batch["text"])
                ]
                word_counts, bytes_saved = np.array(
                    [windows.sum(axis=0) for windows in gains]
                ).T
                flat_gains = list_array(
                    np.concatenate(gains).ravel(),
                    counts_to_offsets([windows.size for windows in gains]),
                )
                yield pa.record_batch(
                    {
                        "toxic": fold_batch["toxic"],
                        "words": word_counts,
                        "saved": bytes_saved,
                        "windows": flat_gains,
                    }
                )

    return examples.mapInArrow(
        compress, "toxic boolean, words long, saved long, windows array<long>"
    )


def _threshold_rate(window_gains: DataFrame) -> float:
    """Return the bytes saved per word at which both classes are equally likely: the logarithmic mean of their rates."""
    rates = dict(
        window_gains.groupBy("toxic")
        .agg(F.expr("sum(saved) / greatest(sum(words), 1)"))
        .collect()
    )
    toxic = max(rates.get(True, 0.0), 0.0)
    non_toxic = max(rates.get(False, 0.0), toxic / 100)
    return (
        (toxic - non_toxic) / math.log(toxic / non_toxic)
        if toxic > non_toxic
        else non_toxic
    )


def _compute_gain_features(texts: Sequence[np.ndarray], threshold: float) -> np.ndarray:
    """Return two scaled features from each text's windows: peak contiguous gain above ``threshold``, and mean gain."""
    features = np.zeros((len(texts), 2))
    for row, windows in zip(features, texts):
        if len(windows):
            word_counts, bytes_saved = windows.T
            cum_excess = np.append(0, np.cumsum(bytes_saved - threshold * word_counts))
            row[:] = (cum_excess - np.minimum.accumulate(cum_excess)).max(), max(
                bytes_saved.sum(), 0
            ) / word_counts.sum()
    return np.column_stack(
        [np.sqrt(features[:, 0]), np.log1p(features[:, 1] / max(threshold, 1e-3))]
    )
