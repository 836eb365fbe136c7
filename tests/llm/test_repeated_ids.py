"""Different texts under one id, or under none, are all handled as they are."""

import random

from citylens.llm.passages import remove_repeated_passages


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n))


def test_passages_of_texts_that_share_an_id_or_have_none(spark):
    a, b, c = (prose(60, i) for i in range(3))
    rows = [(1, prose(200, 3) + " " + a), (1, b), (1, "short"), (2, b + " x1"), (3, "x2 " + a),
            (None, c + " x3"), (None, "x4 x5 " + c), (None, "x6 " + a), (None, "few words")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), shard_docs=100).collect()
    assert len(got) == len(rows)
    texts = {(r.doc_id, r.kept_text.strip()) for r in got}
    assert {(1, b), (1, "short"), (2, "x1"), (3, "x2"), (None, "x6"), (None, "few words")} <= texts
    assert sum(r.n_removed for r in got if r.doc_id is None) == 120
