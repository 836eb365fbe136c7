"""Near copies are removed by row, whatever ids the rows have."""

import random

from citylens.llm.near_copies import without_near_copies


def made(seed, change=None):
    rng = random.Random(seed)
    words = [rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(200)]
    if change is not None:
        words[change] = "other"
    return " ".join(words)


def test_one_row_of_each_group_stays(spark):
    clean = made(5)
    rows = [(1, made(4)), (2, made(4, 70)), (2, clean), (None, made(6)), (None, made(6, 20)), (None, made(6, 90)), (7, None), (8, "")]
    left = without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in left if r.doc_id} == {(1, made(4)), (2, clean), (7, None)}
    assert len(left) == 4 and sum(r.doc_id is None for r in left) == 1
