"""PII detection and redaction.

Strict patterns match unambiguous values. For everything else, high-recall generators propose candidate spans, and
boosted trees classify each one by its format and context. Margins are calibrated and thresholds are tuned per PII
kind on held-out examples. Detection is a single pass over the texts and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, size, when, xxhash64

from snapferry.llm.boosting import (
    BoostedTrees,
    BoostingSettings,
    find_best_threshold,
    fit_platt_scaling,
    fit_trees,
    sigmoid,
)
from snapferry.llm.identifiers import (
    PII_KINDS,
    Span,
    find_candidate_spans,
    features,
    find_strict_spans,
)
from snapferry.llm.tasks import (
    distinct_sample,
    map_texts,
    lists_to_matrix,
    sanitize_text,
    ship_package,
)
from snapferry.runtime import ScratchDir

_FINDINGS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, probability: double, strict: boolean>>"
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "strict": pa.bool_(),
    }
)
# A numeric table yields about a dozen candidates per number, so featurize in batches to bound memory use.
_CANDIDATE_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class DetectorSettings:
    """Training settings for the PII detector.

    Training samples at most `max_candidates` labelled candidates and holds out those from a quarter of the texts.
    For threshold tuning, `miss_cost` is the cost of a false negative relative to a false positive.
    """

    max_candidates: int = 60_000
    miss_cost: float = 2.0
    boosting: BoostingSettings = BoostingSettings()


@dataclass(frozen=True)
class Detector:
    """Boosted trees with a calibration (slope, intercept) and a decision threshold for each of `PII_KINDS`."""

    trees: BoostedTrees
    calibrations: np.ndarray
    thresholds: np.ndarray

    def probabilities(
        self, feature_matrix: np.ndarray, kind_ids: np.ndarray
    ) -> np.ndarray:
        slopes, intercepts = self.calibrations[kind_ids].T
        return sigmoid(slopes * self.trees.margins(feature_matrix) + intercepts)

    def find(self, batch: pa.Array) -> pa.Array:
        """Return the PII findings for each text in the batch."""
        texts = batch.to_pylist()
        accepted: list[dict[Span, float]] = [{} for _ in texts]
        for row_indices, spans, kind_ids, feature_matrix in _featurize_candidates(
            texts
        ):
            probabilities = self.probabilities(feature_matrix, kind_ids)
            for i in np.flatnonzero(probabilities >= self.thresholds[kind_ids]):
                accepted[row_indices[i]][spans[i]] = probabilities[i]
        return pa.array(
            map(_collect_findings, texts, accepted), pa.list_(_FINDING_ARROW_TYPE)
        )


def train_detector(
    labelled_df: DataFrame, settings: DetectorSettings = DetectorSettings()
) -> Detector:
    """Train a detector on `text` and `spans` (kind, start, end), e.g. from `planting.generate_synthetic_examples`.

    A candidate is positive only if it exactly matches a labelled span. Null text and null spans are treated as empty,
    and duplicate rows count once. With no training candidates, the detector returns only strict pattern matches.
    """
    ship_package(labelled_df.sparkSession)
    texts_df = labelled_df.select(sanitize_text().alias("text"), "spans").withColumn(
        "digest", xxhash64("text")
    )
    schema = "digest long, start long, kind long, features array<double>, label boolean"
    with ScratchDir(labelled_df.sparkSession, "candidates") as scratch:
        candidates_df = scratch.save(texts_df.mapInArrow(_label_candidates, schema))
        sample = distinct_sample(candidates_df, settings.max_candidates).toArrow()

    kind_ids = sample["kind"].to_numpy()
    labels = sample["label"].to_numpy()
    holdout_mask = sample["digest"].to_numpy() % 4 == 0
    if holdout_mask.all():
        return Detector(
            BoostedTrees(*np.zeros((3, 0))),
            np.zeros((len(PII_KINDS), 2)),
            np.ones(len(PII_KINDS)),
        )
    feature_matrix = lists_to_matrix(sample["features"], len(sample["features"][0]))
    trees = fit_trees(
        feature_matrix[~holdout_mask], labels[~holdout_mask], settings.boosting
    )

    calibrations, thresholds = [], []
    for kind_id in range(len(PII_KINDS)):
        mask = holdout_mask & (kind_ids == kind_id)
        margins = trees.margins(feature_matrix[mask])
        slope, intercept = fit_platt_scaling(margins, labels[mask])
        calibrations.append((slope, intercept))
        thresholds.append(
            find_best_threshold(
                sigmoid(slope * margins + intercept), labels[mask], settings.miss_cost
            )
        )
    return Detector(trees, np.array(calibrations), np.array(thresholds))


def find_personal_data(docs_df: DataFrame, detector: Detector) -> DataFrame:
    """Add or replace a `spans` column of PII findings: kind, start, end, probability, strict.

    Spans are sorted by `PII_KINDS` order, then by start. Offsets are in code points and ends are exclusive. Every
    strict match is included. Overlapping candidates are resolved by highest probability, then greatest length, then
    earliest start, and candidates fully covered by strict matches are dropped. Null text has no spans, duplicate rows
    get identical spans, and empty input gives empty output.
    """
    return docs_df.withColumn(
        "spans",
        map_texts(docs_df.sparkSession, detector.find, "text", _FINDINGS_SCHEMA),
    )


def redact(findings_df: DataFrame) -> DataFrame:
    """Replace the `spans` in each `text` with placeholders for their kinds, e.g. [EMAIL]. Null text stays null.

    Overlapping spans are merged and take the kind of the first. Offsets in `spans` still refer to the original text.
    """

    @arrow_udf("string")
    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    ship_package(findings_df.sparkSession)
    has_spans = size("spans") > 0
    return findings_df.withColumn(
        "text",
        coalesce(redact_batch(when(has_spans, sanitize_text()), "spans"), "text"),
    )


def _featurize_candidates(
    texts: Sequence[str],
) -> Iterator[tuple[Sequence[int], Sequence[Span], np.ndarray, np.ndarray]]:
    """Yield all candidates in batches of (indices into `texts`, spans, indices into `PII_KINDS`, feature matrix)."""
    candidates = (
        (i, span) for i, text in enumerate(texts) for span in find_candidate_spans(text)
    )
    while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
        kind_ids = np.array([PII_KINDS.index(span.kind) for _, span in batch])
        yield *zip(*batch, strict=True), kind_ids, np.array(
            [features(texts[i], span) for i, span in batch], float
        )


def _label_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        true_spans = [
            {(span["kind"], span["start"], span["end"]) for span in spans or () if span}
            for spans in batch["spans"].to_pylist()
        ]
        for row_indices, spans, kind_ids, feature_matrix in _featurize_candidates(
            batch["text"].to_pylist()
        ):
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(list(row_indices)),
                    "start": [span.start for span in spans],
                    "kind": kind_ids,
                    "features": list(feature_matrix),
                    "label": [
                        span in true_spans[i]
                        for i, span in zip(row_indices, spans, strict=True)
                    ],
                }
            )


def _collect_findings(
    text: str, accepted: dict[Span, float]
) -> list[tuple[str, int, int, float, bool]]:
    findings = [(*span, 1.0, True) for span in find_strict_spans(text)]
    if accepted:
        strict_mask, selected_mask = np.zeros((2, len(text)), bool)
        for _, start, end, *_ in findings:
            strict_mask[start:end] = True
        for span in sorted(
            accepted,
            key=lambda span: (
                -accepted[span],
                span.start - span.end,
                span.start,
                span.kind,
            ),
        ):
            if not selected_mask[span.start : span.end].any():
                selected_mask[span.start : span.end] = True
                if not strict_mask[span.start : span.end].all():
                    findings.append((*span, accepted[span], False))
    return sorted(
        findings, key=lambda finding: (PII_KINDS.index(finding[0]), *finding[1:3])
    )


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
