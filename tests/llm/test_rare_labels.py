"""A rare label survives the exchange of labels: what is likely for any document teaches nothing."""

import numpy as np

from citylens.llm.cotraining import _View, co_train


def test_a_view_without_evidence_teaches_nothing():
    rng = np.random.default_rng(3)
    n, marks = 12_000, 12
    rare = rng.random(n) < 0.015
    held = (rng.random((n, marks)) < 0.25) & rare[:, None]  # words that only rare documents use
    rows, words = np.nonzero(np.hstack([held, rng.random((n, 40)) < 0.2]))
    text = _View(rows.astype(np.int32), words.astype(np.int32), n)
    blind = _View(np.arange(n, dtype=np.int32), rng.integers(0, 5, n).astype(np.int32), n)
    labels = np.where(np.arange(n) < 2_000, rare, -1).astype(np.int64)
    weights, _ = co_train([text, blind], labels)
    alone, _ = co_train([text, blind], labels, rounds=1)
    found, before = (np.mean(v.logits(w)[2_000:][rare[2_000:]]) for v, w in ((text, weights[0]), (text, alone[0])))
    assert found > before - 0.5
