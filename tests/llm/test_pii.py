"""PII detection and redaction tests. All names, numbers, addresses and secrets are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import documents, generate_text
from threadloom.llm.pii import detect_pii, redact_pii, train_pii_model
from threadloom.llm.pii_examples import make_example, generate_synthetic_examples
from threadloom.llm.pii_features import (
    CONTEXT_TOKENS,
    MAX_ENTITY_TOKENS,
    Tokenizer,
    extract_segment_features,
)
from threadloom.llm.pii_patterns import match_patterns
from threadloom.llm.queries import read_corpus_table
from threadloom.llm.segment_crf import Batch, Features, Segment, SegmentCRF

FRAGMENTS = [
    *"a@.+- (",
    "25",
    "0",
    "256",
    "4111 1111",
    "1111",
    "b.c",
    "1.2.3",
    "é",
    "+1 555",
]


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return train_pii_model(
        generate_synthetic_examples(read_corpus_table(spark, data_dir, "documents"))
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert list(match_patterns(text)) == plain.find_pattern_spans(text)


def enumerate_labellings(start, n_tokens):
    """Yield every labelling with two entity types and spans of up to three tokens."""
    if start >= n_tokens:
        yield []
        return
    yield from enumerate_labellings(start + 1, n_tokens)
    for end in range(start + 1, min(start + 3, n_tokens) + 1):
        for kind in range(2):
            yield from (
                [Segment(start, end, kind), *rest]
                for rest in enumerate_labellings(end, n_tokens)
            )


@pytest.mark.parametrize("seed", range(8))
def test_crf_inference_matches_brute_force(seed):
    rng, n = np.random.default_rng(seed), 5
    crf = SegmentCRF(rng.normal(size=(30, 2)), 2 * rng.normal(size=(2, 2)))
    valid_mask = np.add.outer(np.arange(n), np.arange(3)) < n
    feature_ids = [rng.integers(30, size=shape) for shape in [(n, 1)] * 3 + [(n, 3, 1)]]
    features = Features(*feature_ids, valid_mask)
    labellings = list(enumerate_labellings(0, n))
    losses, *gradients = zip(
        *(
            crf.loss_and_slopes(Batch(1, features, labelling))
            for labelling in labellings
        )
    )
    probs = np.exp(-np.array(losses))
    assert probs.sum() == pytest.approx(1)
    assert all(
        np.allclose(np.tensordot(probs, gradient, 1), 0) for gradient in gradients
    )
    best = crf.best_labelling(crf.candidates(features))
    assert [segment._replace(score=0.0) for segment in best] == labellings[
        probs.argmax()
    ]


def test_detects_held_out_entities_with_correct_offsets_and_types(spark, model):
    rng = Random(9)
    examples = [make_example(generate_text(rng, 40).split(), rng) for _ in range(500)]
    docs = documents(
        spark, [(n, example["text"]) for n, example in enumerate(examples)]
    )
    predicted = {
        (n, *span[:3])
        for n, spans in detect_pii(docs, model).collect()
        for span in spans
    }
    expected = {
        (n, *span.values())
        for n, example in enumerate(examples)
        for span in example["spans"]
    }
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_redaction_replaces_only_pii(spark, model):
    page_refs = "page 7 of " * 3000
    long_word = "x" * 300_000
    cases = {
        "Ask Dr. Vexley, born on 1980-04-12, at 12 Fennel Road.": (
            "Ask Dr. <NAME>, born on <BIRTH_DATE>, at <ADDRESS>."
        ),
        "\U0001f600 a.b@c.example or 10.0.0.1 pays 4111 1111 1111 1111": (
            "\U0001f600 <EMAIL> or <IP> pays <CARD>"
        ),
        "use 1.2.3.4@host.example once": "use <EMAIL> once",
        f'{page_refs}{long_word} token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"': (
            f'{page_refs}{long_word} token = "<SECRET>"'
        ),
    }
    cases |= {
        text: text
        for text in (None, "", "Version 2.0 came out in 1999 and cost $15.50.")
    }
    docs = documents(spark, [(None, text) for text in cases] * 2)
    redacted_df = redact_pii(docs, model)
    assert redacted_df.columns == docs.columns
    assert_same_rows(
        redacted_df.select("text"), [(text,) for text in cases.values()] * 2
    )


def test_redacts_non_ascii_names_at_any_position(spark, model):
    filler = generate_text(Random(1), 300)
    names = {
        "Dr. Özdemir": "Dr. <NAME>",
        "Maria Álvarez": "<NAME>",
        "Dr. Иванов": "Dr. <NAME>",
    }
    templates = ["Ask {} about it.", f"page 7 of {filler} ask {{}} about {filler}"]
    cases = {
        t.format(name): t.format(redacted)
        for t in templates
        for name, redacted in names.items()
    }
    redacted_df = redact_pii(documents(spark, list(enumerate(cases))), model)
    assert_same_rows(
        redacted_df.select("doc_id", "text"), list(enumerate(cases.values()))
    )


def test_spans_match_full_document_decoding(spark, model):
    rng, expected = Random(2), []
    names = ["Dr. Özdemir", "Maria Álvarez", "Prof. Anna Łuska"]
    texts = [
        " ".join(
            f"{generate_text(rng, rng.randint(1, 6))} {rng.choice(names)}"
            for _ in range(n)
        )
        for n in (1, 0, 3000, 7, 12_000, 40)
    ]
    for doc_id, text in enumerate(texts):
        offsets, token_features = Tokenizer().split(text)
        best = model.field.best_labelling(
            model.field.candidates(extract_segment_features(token_features))
        )
        spans = sorted(
            (kind, int(offsets[a, 0]), int(offsets[b - 1, 1])) for a, b, kind, _ in best
        )
        assert bool(spans) == bool(text)
        expected.append(
            (doc_id, [(model.kinds[kind], a, b, "model") for kind, a, b in spans])
        )
    docs = documents(spark, list(enumerate(texts))).coalesce(1)
    assert_same_rows(detect_pii(docs, model), expected)


def test_feature_sharing_preserves_scores(model):
    rng = Random(3)
    text = " ".join(
        make_example(generate_text(rng, 40).split(), rng)["text"] for _ in range(40)
    )
    _, token_features = Tokenizer().split(text)
    for start, scores in enumerate(
        model.field.scores(extract_segment_features(token_features))
    ):
        window_start = max(0, start - CONTEXT_TOKENS)
        window_scores = model.field.scores(
            extract_segment_features(
                token_features[window_start : start + MAX_ENTITY_TOKENS + 1]
            )
        )
        assert np.array_equal(scores, window_scores[start - window_start])


def test_capitalised_or_repeated_words_are_not_flagged_as_pii(spark, model):
    phrases = ", ".join(generate_text(Random(n), 5) for n in range(8))
    texts = ["Again " * 40, "st " * 40, phrases.title(), phrases.upper()]
    detections_df = detect_pii(documents(spark, list(enumerate(texts))), model)
    assert_same_rows(detections_df, [(n, []) for n in range(len(texts))])


def test_pattern_detection_works_without_training_examples(spark):
    untrained_model = train_pii_model(generate_synthetic_examples(documents(spark, [])))
    assert detect_pii(documents(spark, []), untrained_model).collect() == []
    docs = documents(spark, [(1, "Dr. Vexley: v@x.example"), (2, None)])
    assert_same_rows(
        detect_pii(docs, untrained_model),
        [(1, [("email", 12, 23, "pattern")]), (2, [])],
    )
