"""Detect and redact PII by generating candidate spans and classifying them with boosted trees.

Strict pattern matches are always treated as PII. The model catches what they miss, such as national
phone numbers, obfuscated addresses or a card number directly followed by its expiry date, while
ignoring dates, prices and order numbers. Inference takes a single scan with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from formlake.llm.frames import (
    bounded_sample,
    refresh_char_counts,
    text_or_empty,
    deterministic_uniform,
)
from formlake.llm.learning import (
    BoostedTrees,
    fit_boosted_trees,
    fit_lasso_logistic,
    sigmoid,
)
from formlake.llm.pii_candidates import (
    PII_KINDS,
    PII_HINT_PATTERN,
    Span,
    find_candidate_spans,
    extract_features,
    find_strict_spans,
)
from formlake.session import materialize

FINDINGS_TYPE = "array<struct<kind:string,start:long,end:long,probability:double,is_strict:boolean>>"
FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "is_strict": pa.bool_(),
    }
)
SCORING_BATCH_SIZE = 10_000
CALIBRATION_SHARE = 1 / 3


@dataclass(frozen=True)
class Detector:
    """A PII classifier: boosted trees, Platt scaling coefficients and a decision threshold per kind."""

    trees: BoostedTrees
    intercept: float
    slope: float
    thresholds: dict[str, float]

    def find(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the findings for each text, sorted by kind and offset."""
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, PII_HINT_PATTERN).fill_null(False)
        ).to_pylist()
        accepted = {row: [] for row in candidate_rows}
        for chunk in batched(
            _iter_candidate_features(texts, candidate_rows), SCORING_BATCH_SIZE
        ):
            rows, spans, features = zip(*chunk)
            probs = sigmoid(
                self.intercept
                + self.slope * self.trees.margins(np.array(features, float))
            )
            for row, span, prob in zip(rows, spans, probs.tolist()):
                if prob >= self.thresholds[span.kind]:
                    accepted[row].append((prob, span))
        return [
            _select_spans(texts[row].as_py(), accepted[row]) if row in accepted else []
            for row in range(len(texts))
        ]


def _iter_candidate_features(
    texts: pa.Array, rows: list[int] | range
) -> Iterator[tuple[int, Span, list[float]]]:
    for row in rows:
        text = texts[row].as_py()
        yield from (
            (row, span, extract_features(text, span))
            for span in find_candidate_spans(text)
        )


def _select_spans(text: str, accepted: list[tuple[float, Span]]) -> list[tuple]:
    """Select all strict matches, then accepted spans that add coverage, in descending order of probability."""
    selected, covered = [], bytearray(len(text))
    ranked = sorted(
        accepted, key=lambda scored: (-scored[0], scored[1].start - scored[1].end)
    )
    for prob, span in [*((None, span) for span in find_strict_spans(text)), *ranked]:
        if prob is None or covered.find(0, span.start, span.end) >= 0:
            covered[span.start : span.end] = b"\x01" * (span.end - span.start)
            selected.append((*span, prob or 1.0, prob is None))
    return sorted(
        selected, key=lambda finding: (PII_KINDS.index(finding[0]), *finding[1:])
    )


def fit_detector(
    annotated: DataFrame,
    max_training_rows: int = 50_000,
    trees: int = 60,
    depth: int = 5,
    recall_weight: float = 1.0,
) -> Detector:
    """Train a detector on texts whose ``spans`` (``kind``, ``start``, ``end``) annotate all of their PII.

    At most ``max_training_rows`` candidates are collected to the driver. Candidates from a third of the
    texts are held out to calibrate probabilities (Platt, 1999) and tune each kind's threshold for
    the best F-beta score, with ``recall_weight`` as beta.
    Use ``pii_examples.generate_synthetic_annotations`` if no labelled data is available. Null texts and
    spans are treated as empty. Raises ValueError if there are no candidates to train on.
    """
    labelled = materialize(_labelled_candidates(annotated))
    sample = bounded_sample(
        labelled, struct("example", "features"), max_training_rows
    ).toArrow()
    if not len(sample):
        raise ValueError(
            "The annotated texts hold nothing that looks like personal data."
        )
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
    labels, kinds = sample["label"].to_numpy(), sample["kind"].to_numpy()
    held_out = sample["example"].to_numpy() < CALIBRATION_SHARE

    model = fit_boosted_trees(
        features[~held_out], labels[~held_out], trees, depth, rate=0.3
    )
    margins, labels, kinds = (
        model.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    smoothed_labels = np.where(
        labels,
        (labels.sum() + 1) / (labels.sum() + 2),
        1 / (len(labels) - labels.sum() + 2),
    )
    intercept, (slope,) = fit_lasso_logistic(
        margins[:, None], smoothed_labels, penalty=0
    )
    probs = sigmoid(intercept + slope * margins)
    thresholds = {
        kind: _best_threshold(
            probs[kinds == kind], labels[kinds == kind], recall_weight
        )
        for kind in PII_KINDS
    }
    return Detector(model, intercept, float(slope), thresholds)


def _labelled_candidates(annotated: DataFrame) -> DataFrame:
    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            annotations = batch["spans"].to_pylist()
            true_spans = [
                {(s["kind"], s["start"], s["end"]) for s in spans or () if s}
                for spans in annotations
            ]
            for chunk in batched(
                _iter_candidate_features(batch["text"], range(len(batch))),
                SCORING_BATCH_SIZE,
            ):
                rows, spans, features = zip(*chunk)
                yield pa.record_batch(
                    {
                        "example": batch["example"].take(list(rows)),
                        "kind": [span.kind for span in spans],
                        "features": list(np.array(features, float)),
                        "label": [
                            float(span in true_spans[row])
                            for row, span in zip(rows, spans)
                        ],
                    }
                )

    texts = annotated.select(
        text_or_empty(), "spans", deterministic_uniform("text").alias("example")
    )
    return texts.mapInArrow(
        label_batches,
        "example double, kind string, features array<double>, label double",
    )


def _best_threshold(
    probs: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Return the threshold with the best F-beta score, breaking ties by proximity to 0.5."""

    def score_threshold(threshold: float) -> tuple[float, float]:
        predicted = probs >= threshold
        score = labels[predicted].sum() / max(
            recall_weight**2 * labels.sum() + predicted.sum(), 1
        )
        return score, -abs(threshold - 0.5)

    return max((step / 20 for step in range(2, 19)), key=score_threshold)


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add a ``findings`` array with each span's ``kind``, ``start``, ``end``, ``probability`` and ``is_strict``.

    Offsets are end-exclusive code point indices into the full ``text``, and findings may overlap. Rows
    are scanned independently, including duplicates, and null or empty texts have no findings. All columns
    are preserved except an existing ``findings``. Empty input returns an empty result.
    """

    @arrow_udf(FINDINGS_TYPE)
    def detect_pii(texts: pa.Array) -> pa.Array:
        return pa.array(detector.find(texts), pa.list_(FINDING_ARROW_TYPE))

    return docs.withColumn("findings", detect_pii(text_or_empty()))


def redact_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each finding in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping findings are merged under the first one's placeholder. All columns are preserved,
    ``n_chars`` is recomputed, and null texts stay null.
    """

    @arrow_udf("string")
    def redact_pii(texts: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), detector.find(texts))
        return pa.array(
            [_redact(text, findings) if findings else text for text, findings in pairs],
            pa.string(),
        )

    return refresh_char_counts(
        docs.withColumn("text", redact_pii(col("text").cast("string")))
    )


def _redact(text: str, findings: list[tuple]) -> str:
    parts, offset = [], 0
    for kind, start, end, *_ in sorted(findings, key=lambda finding: finding[1]):
        if start >= offset:
            parts += text[offset:start], f"[{kind.upper()}]"
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
