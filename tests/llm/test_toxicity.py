"""Tests for toxicity scoring on held-out texts. The insults are made up for these tests."""

from __future__ import annotations

import random

import pytest

from tailrace.llm.toxicity import TrainingConfig, fit_toxicity
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    text,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, values

NON_TOXIC_WORDS = words("ordinary", 300)
LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_text(seed: int, toxic: bool) -> str:
    """Generate random text, inserting insults if `toxic` is set.

    Odd seeds use frequent insults; even seeds use rare variants of a single stem.
    """
    rng = random.Random(seed)
    tokens = rng.choices(NON_TOXIC_WORDS, k=rng.randint(40, 200))
    for _ in range(toxic * (2 + len(tokens) // 60)):
        insult = (
            rng.choice(["zork", "wumpus"])
            if seed % 2
            else f"snarg{rng.randrange(10**6)}"
        )
        tokens.insert(rng.randrange(len(tokens)), insult)
    return text(tokens)


@pytest.fixture(scope="module")
def model(small):
    rows = [(n, generate_text(n, n % 5 == 0)) for n in range(400)]
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    rows += [
        *[rows[0]] * 3,
        *((n, rows[0][1]) for n in range(500, 700)),
        (None, "zork"),
        (400, None),
    ]
    labels += [
        *((n, 1) for n in range(500, 700)),
        (0, 0),
        (None, 1),
        (1, None),
        (400, 1),
        (999, 1),
    ]
    docs = with_conflicting_columns(documents(small, rows))
    labels_df = with_conflicting_columns(make_df(small, labels, LABEL_SCHEMA))
    return fit_toxicity(docs, labels_df, TrainingConfig(sample_documents=250))


def test_classifies_held_out_texts(small, model):
    docs = documents(
        small, ((n, generate_text(n, n % 3 == 0)) for n in range(1_000, 1_150))
    )
    for row in model.score(docs).collect():
        assert (row.score >= 0.3) == (row.log_ratio > 0) == (row.doc_id % 3 == 0)


def test_scores_full_text_relative_to_length_and_handles_edge_cases(small, model):
    clean = generate_text(2_001, False)
    toxic = generate_text(2_001, True)
    texts = [
        toxic,
        toxic.upper().replace(" ", "!! "),
        f"{clean} " * 900 + f"{toxic} " * 3_000,
    ]
    texts += [f"{clean} " * 3_000 + "zork", *BLANK_TEXTS]
    actual = model.score(
        with_conflicting_columns(
            documents(small, ((None, doc_text) for doc_text in texts))
        )
    ).collect()
    assert [row.score >= 0.3 for row in actual] == [True] * 3 + [False] * 4
    assert (
        actual[0].score == actual[1].score
        and [row.score for row in actual[4:]] == [0] * 3
    )
    assert_conflicting_columns_preserved(actual, replaced=["score"])


def test_single_class_model_predicts_base_rate(small):
    docs = documents(small, ((n, generate_text(n, False)) for n in range(8)))
    model = fit_toxicity(docs, make_df(small, ((n, 0) for n in range(8)), LABEL_SCHEMA))
    assert values(model.score(docs), "score") == pytest.approx([0.1] * 8, abs=0.01)
