"""PII detection and redaction using regex patterns and a semi-Markov CRF.

Patterns match email and IP addresses, card numbers and international phone numbers. The model
(see ``segment_crf``) detects entities that depend on token shape and context: names, street
addresses, dates of birth, ID and account numbers, local phone numbers and secrets. It scores every
segment of up to 14 tokens and predicts boundaries and entity kinds jointly. No shuffle is required.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from threadloom.llm.arrays import lengths_to_offsets, find_segment_indices
from threadloom.llm.pii_features import (
    CONTEXT_TOKENS,
    MAX_ENTITY_TOKENS,
    PADDING,
    Tokenizer,
    TokenAttributes,
    extract_segment_features,
)
from threadloom.llm.pii_patterns import PATTERN_KINDS, match_patterns
from threadloom.llm.segment_crf import Batch, Segment, SegmentCRF

_BATCH_SIZE = 32
_SCORING_BLOCK_SIZE = 4096
_BLOCKS_PER_BATCH = 16

_SPANS_TYPE = pa.list_(
    pa.struct(
        {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "by": pa.string()}
    )
)

Span = tuple[str, int, int, str]


@dataclass(frozen=True)
class PiiModel:
    """A trained CRF and its entity kinds, with the pattern-based kinds listed first."""

    kinds: tuple[str, ...]
    field: SegmentCRF


def train_pii_model(examples: DataFrame, max_examples: int = 10_000) -> PiiModel:
    """Train a model on (text, spans) rows, where spans are (kind, start, end) in code points.

    Training runs in memory on up to ``max_examples`` rows, sampled by hash. Null texts and spans
    are treated as empty. Entities that are too long or overlap an earlier one are skipped. A model
    trained on no examples detects nothing. Use ``pii_examples.generate_synthetic_examples`` to
    build training data from any corpus.
    """
    shuffled_df = examples.select("text", "spans").orderBy(F.xxhash64("text", "spans"))
    rows = shuffled_df.limit(max_examples).toArrow().to_pylist()
    sentences = [
        (
            row["text"] or "",
            [s for s in row["spans"] or [] if s and None not in s.values()],
        )
        for row in rows
    ]
    extra_kinds = {span["kind"] for _, spans in sentences for span in spans} - set(
        PATTERN_KINDS
    )
    kinds = (*PATTERN_KINDS, *sorted(extra_kinds))
    tokenizer = Tokenizer()
    labelled = [
        _label_tokens(text, spans, kinds, tokenizer) for text, spans in sentences
    ]
    return PiiModel(kinds, SegmentCRF.fit(list(_batch_by_length(labelled)), len(kinds)))


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (kind, start, end, by), sorted by kind and start.

    Offsets are in code points, and ``by`` is ``pattern`` or ``model``. All pattern matches are
    returned, even if different kinds overlap; model spans never overlap another span. Null text is
    treated as empty, long texts are not truncated, and IDs may be null or duplicated.
    """
    return docs.select(
        "doc_id",
        _apply_span_udf(model, lambda _, spans: spans, _SPANS_TYPE).alias("spans"),
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the first. Null texts and all other columns
    are unchanged; invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return docs.withColumn("text", _apply_span_udf(model, _redact, pa.string()))


def _apply_span_udf(
    model: PiiModel,
    func: Callable[[pa.Scalar, list[Span]], object],
    return_type: pa.DataType,
) -> Column:
    """Apply ``func`` to each ``text`` value and its detected spans in an Arrow UDF."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(map(func, texts, _find_spans(texts, model)), return_type)

    return F.arrow_udf(apply, from_arrow_type(return_type))(F.make_valid_utf8("text"))


def _find_spans(texts: pa.Array, model: PiiModel) -> Iterator[list[Span]]:
    """Yield the sorted spans of each text. Short texts are batched for inference."""
    pending, n_tokens, tokenizer = [], 0, Tokenizer()
    for row_number, value in enumerate(texts, 1):
        text = value.as_py() or ""
        bounds, attrs = tokenizer.split(text)
        pending.append((text, bounds, np.vstack([attrs, PADDING])))
        n_tokens += len(attrs) + 1
        if n_tokens >= _BLOCKS_PER_BATCH * _SCORING_BLOCK_SIZE or row_number == len(
            texts
        ):
            yield from _find_batch_spans(pending, model)
            pending, n_tokens = [], 0


def _find_batch_spans(
    tokenized: list[tuple[str, np.ndarray, np.ndarray]], model: PiiModel
) -> Iterator[list[Span]]:
    """Yield each text's pattern matches, plus the model entities that do not overlap them."""
    texts, bounds, attrs = zip(*tokenized)
    offsets = lengths_to_offsets([len(a) for a in attrs])
    entities = [[] for _ in texts]
    for first, end, kind, _ in _decode_entities(model.field, np.concatenate(attrs)):
        row = find_segment_indices(offsets, first)
        tokens = bounds[row][first - offsets[row] : end - offsets[row]]
        entities[row].append(
            (model.kinds[kind], int(tokens[0, 0]), int(tokens[-1, 1]), "model")
        )
    for text, model_spans in zip(texts, entities):
        spans, mask = [
            (*match, "pattern") for match in match_patterns(text)
        ], bytearray(len(text))
        for _, start, end, _ in spans:
            mask[start:end] = b"\1" * (end - start)
        spans += [span for span in model_spans if 1 not in mask[span[1] : span[2]]]
        yield sorted(spans, key=lambda span: (model.kinds.index(span[0]), span[1]))


def _decode_entities(crf: SegmentCRF, attrs: np.ndarray) -> list[Segment]:
    """Return the entities of the highest-scoring labelling, scoring in blocks to limit memory."""

    def iter_candidates() -> Iterator[Segment]:
        for block_start in range(0, len(attrs), _SCORING_BLOCK_SIZE):
            low = max(0, block_start - CONTEXT_TOKENS)
            high = block_start + _SCORING_BLOCK_SIZE
            features = extract_segment_features(
                attrs[low : high + MAX_ENTITY_TOKENS + CONTEXT_TOKENS]
            )
            for start, end, kind, score in crf.candidates(features):
                if block_start <= low + start < high:
                    yield Segment(low + start, low + end, kind, score)

    return crf.best_labelling(iter_candidates())


def _redact(value: pa.Scalar, spans: list[Span]) -> str | None:
    text, parts, cursor = value.as_py(), [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else text


def _label_tokens(
    text: str, spans: list[dict], kinds: tuple[str, ...], tokenizer: Tokenizer
) -> tuple[list[TokenAttributes], list[Segment]]:
    (bounds, attrs), entities = tokenizer.split(text), []
    for span in sorted(spans, key=lambda span: span["start"]):
        start = bisect_right(bounds, span["start"], key=lambda token: token[1])
        end = bisect_left(bounds, span["end"], key=lambda token: token[0])
        if 0 < end - start <= MAX_ENTITY_TOKENS and not (
            entities and entities[-1].end > start
        ):
            entities.append(Segment(start, end, kinds.index(span["kind"])))
    return list(map(tuple, attrs.tolist())), entities


def _batch_by_length(
    examples: list[tuple[list[TokenAttributes], list[Segment]]],
) -> Iterator[Batch]:
    """Yield padded batches, sorting by length within pools of a few batches to reduce padding."""
    for pool in batched(examples, 4 * _BATCH_SIZE):
        for batch in batched(
            sorted(pool, key=lambda example: len(example[0])), _BATCH_SIZE
        ):
            width = len(batch[-1][0]) + 1
            attrs = []
            entities = []
            for example_attrs, labels in batch:
                pos = len(attrs)
                entities += [
                    Segment(pos + start, pos + end, kind)
                    for start, end, kind, _ in labels
                ]
                attrs += example_attrs + [PADDING] * (width - len(example_attrs))
            yield Batch(len(batch), extract_segment_features(np.array(attrs)), entities)
