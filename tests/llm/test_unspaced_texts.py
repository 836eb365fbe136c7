"""Texts with few or no spaces keep part of their fingerprint when edited."""

import random

from citylens.llm.winnowing import likeness, with_fingerprint


def test_edited_texts_without_spaces_stay_alike(spark):
    rng, rows = random.Random(2), []
    for letters in ([chr(0x4E00 + i) for i in range(900)], [chr(0x0E01 + i) for i in range(40)], "abcdefghijklmnop(){};=0123456789"):
        text, other = ("".join(rng.choices(letters, k=2000)) for _ in range(2))
        rows.append((text, text[:700] + "x" + text[701:1000] + "yz" + text[1000:], text[:1000] + other[:1000], other))
    docs = spark.createDataFrame(rows, "text string, edited string, half string, other string")
    for name in docs.columns:
        docs = with_fingerprint(docs, name, f"{name}_print")
    for r in docs.select(*[likeness("text_print", f"{x}_print").alias(x) for x in ("edited", "half", "other")]).collect():
        assert r.edited > 0.9 and 0.25 < r.half < 0.5 and r.other < 0.1
