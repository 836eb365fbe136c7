"""The filter audit counts what running the filters in every order counts."""

from itertools import permutations

from citylens.llm.filter_audit import audit_documents

LONG = " ".join(f"w{n}" for n in range(250))


def failures(text: str, doc_id, first: dict) -> set[str]:
    words = text.split()
    found = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
             "E": text in first and (doc_id is None or doc_id > first[text])}
    return {name for name, fails in found.items() if fails}


def test_every_order_matches_running_the_filters(spark):
    texts = [None, "", "same " * 300, LONG, LONG + " 5%", LONG.upper(), "SHORT #1", LONG, LONG, "a b" * 100_000, "w\x0bw\x0cw"]
    docs = [(n, text, source, 1) for n, (text, source) in enumerate(
        (text, source) for source in ("web", "books", None) for text in texts)]
    docs += [docs[3], (None, LONG, "web", 1), (None, "alone", "", 1)]  # a repeated row, and rows without an id
    labels = [(n, n % 2, int(n % 3 == 0), "x") for n in range(20)] + [(3, 1, 1, "again")]
    got = {(r["part"], r["filter_order"], r["step"]): r for r in audit_documents(
        spark.createDataFrame(docs, "doc_id long, text string, source string, row int"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int, part string")).collect()}
    first = {}
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    good, toxic = ({r[0] for r in labels if r[column] == 1} for column in (1, 2))
    parts = {}
    for doc_id, text, source, _ in docs:
        parts.setdefault(source or "", []).append((doc_id, failures(text or "", doc_id, first)))
    assert len(got) == 600 * len(parts)
    for part, rows in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [doc_id for doc_id, fails in left if name in fails]
                left = [(doc_id, fails) for doc_id, fails in left if name not in fails]
                total[name] += len(gone)
                row = got[part, "".join(order), step]
                assert (row["kept"], row["removed"], row["redundant"]) == (
                    len(left), len(gone), sum(name in fails for _, fails in rows) - len(gone))
                assert row["unique_fails"] == sum(fails == {name} for _, fails in rows)
                assert (row["good_lost"], row["toxic_lost"]) == (
                    sum(d in good for d in gone), sum(d in toxic for d in gone))
        assert {r["filter"]: r["shapley"] for (p, *_), r in got.items() if p == part} == total


def test_empty_table(spark):
    empty = audit_documents(spark.createDataFrame([], "doc_id long, text string, source string"),
                            spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert empty.collect() == []
