"""Near copies are grouped by row, whatever ids the rows have."""

import collections
import random

from citylens.llm.near_copies import near_copies


def made(seed, change=None):
    rng = random.Random(seed)
    words = [rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(200)]
    if change is not None:
        words[change] = "other"
    return " ".join(words)


def test_rows_without_an_id_and_repeated_rows_count_once_each(spark):
    rows = [(None, made(1)), (None, made(1, 50)), (2, made(2)), (2, made(2)), (3, made(2, 60)), (4, made(3))]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert collections.Counter((r.doc_id, r.class_id, r.links) for r in got) == collections.Counter(
        [(None, None, 1)] * 2 + [(2, 2, 2)] * 2 + [(3, 2, 2), (4, 4, 0)])
