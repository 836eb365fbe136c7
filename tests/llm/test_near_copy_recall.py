"""Pairs right at the similarity threshold are found, not only close copies."""

import random

from citylens.llm.near_copies import near_copies

PAIRS = 2000


def test_recall_at_the_threshold(spark):
    """Made-up texts in pairs that share 178 of 222 runs of five words: a similarity of 0.802."""
    rng, rows = random.Random(5), []
    for pair in range(PAIRS):
        words = [f"w{rng.randrange(10 ** 9)}" for _ in range(204)]
        changed = ["other" if i in (20, 60, 100, 140, 141, 142) else w for i, w in enumerate(words)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(changed))]
    a, b = ({tuple(w[i:i + 5]) for i in range(200)} for w in (words, changed))
    assert (len(a & b), len(a | b)) == (178, 222)
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.class_id in (r.doc_id, r.doc_id - 1) for r in got)
    found = sum(r.links for r in got) / 2
    print(f"recall {found / PAIRS:.4f}")
    assert found >= 0.995 * PAIRS
