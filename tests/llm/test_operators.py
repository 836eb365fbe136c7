"""Each operator against a brute-force version, on small tables that the tests build."""

import collections
import hashlib
import itertools
import random
import tempfile

import pytest

from citylens.llm.chat import conversation_digests, format_conversations, marked_turns, turn_spans
from citylens.llm.cotraining import fit_quality, keep_good, score_quality
from citylens.llm.licenses import recognise_licenses
from citylens.llm.mixing import mix_sources
from citylens.llm.near_copies import near_copies, prefix_length
from citylens.llm.packing import Tokens, pack_documents, tokenizer_path
from citylens.llm.passages import remove_repeated_passages
from citylens.llm.vectors import nearest_vectors
from citylens.llm.warc import read_warc, write_warc
from citylens.llm.winnowing import likeness, run_positions, with_fingerprint

DOCS = "doc_id long, text string, source string, lang string, n_chars long, size string"


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages and odd rows."""
    base, passage = prose(300, 1), prose(60, 2)
    edited = base.split()
    edited[150] = "other"
    texts = [base, base, " ".join(edited), prose(80, 3) + " " + passage + " " + prose(20, 4),
             passage + "\n\t" + prose(90, 5), prose(30, 6) + " " + " ".join(passage.split()[:49]),
             None, "", " \n ", "one", "two words", "é🙂 ü", "a " * 700, prose(5000, 7), "one"]
    out = [(i, t, None if i == 3 else f"s{i % 3}", None, None, "clash") for i, t in enumerate(texts)]
    return [*out, out[3], (None, "no id", "s1", "en", 5, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def words(text):
    return (text or "").encode().split()


def test_repeated_passages(docs, no_docs, rows):
    key = lambda r: float("inf") if r[0] is None else r[0]
    first = {}
    for r in sorted(rows, key=key):
        w = words(r[1])
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i:i + 50]), key(r))
    expected = collections.Counter()
    for r in rows:
        w, gone = words(r[1]), set()
        for i in range(len(w) - 49):
            if first[tuple(w[i:i + 50])] < key(r):
                gone.update(range(i, i + 50))
        expected[r[0], len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()] += 1
    got = remove_repeated_passages(docs, shard_docs=4, carry=["size"]).collect()
    assert collections.Counter((r.doc_id, r.n_words, r.n_removed, " ".join(map(bytes.decode, words(r.kept_text))))
                               for r in got) == expected
    assert remove_repeated_passages(no_docs).count() == 0


def test_near_copies(docs, no_docs, rows):
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(r[1])) else set() for r in rows]
    alike = lambda a, b: a == b or len(a & b) >= 0.8 * len(a | b)
    links = [sum(alike(a, b) for j, b in enumerate(sets) if i != j) for i, a in enumerate(sets)]
    got = near_copies(docs).collect()
    assert collections.Counter((r.doc_id, r.links) for r in got) == collections.Counter(
        (r[0], n) for r, n in zip(rows, links))
    classes = {r.doc_id: r.class_id for r in got}
    assert classes[0] == classes[1] == classes[2] == 0 and classes[7] == classes[8] == 6 and classes[14] == 9
    assert near_copies(no_docs).count() == 0
    depth = prefix_length(0.8)
    assert 1 - (1 - 0.8 ** depth) ** 20 >= 0.999 > 1 - (1 - 0.8 ** (depth + 1)) ** 20


def test_mix(docs, no_docs, rows):
    got = mix_sources(docs).collect()
    assert collections.Counter((r.doc_id, r.size) for r in got) == collections.Counter((r[0], len(words(r[1]))) for r in rows)
    by_source = collections.defaultdict(list)
    for r in got:
        by_source[r.source].append(r)
    assert sum(v[0].target for v in by_source.values()) == pytest.approx(sum(r.size for r in got))
    for found in by_source.values():
        assert found[0].target <= 3 * sum(r.size for r in found)
        assert abs(sum(r.taken for r in found) - found[0].target) <= max(r.size for r in found) / 2
        assert max(r.copies for r in found) - min(r.copies for r in found) <= 1
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert mix_sources(no_docs).count() == 0


def test_packing(docs, no_docs, rows):
    from tokenizers import Tokenizer

    path = tokenizer_path()
    got = pack_documents(docs, path, most=512).collect()
    whole = Tokenizer.from_file(path)
    sizes = collections.Counter()
    for r in rows:
        n = len(whole.encode(r[1] or "", add_special_tokens=False).ids) + 1
        sizes[r[0], n] += 1
    pieces = collections.Counter()
    for r in got:
        if r.start + r.length == max(x.start + x.length for x in got if x.doc_id == r.doc_id):
            pieces[r.doc_id, r.start + r.length] += 1
    assert pieces == sizes
    for _, together in itertools.groupby(sorted(got, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for r in together:
            assert r.offset == end
            end += r.length
        assert end <= 512
    assert len({r.sequence_id for r in got}) == -(-sum(r.length for r in got) // 512)
    assert pack_documents(no_docs, path).count() == 0


def test_remembered_words_give_the_same_tokens():
    tokens, rng = Tokens(tokenizer_path()), random.Random(3)
    parts = ["a", "b ", "  ", " ", "\n", "\t", "\xa0", "'s", "é", "12", "<|endoftext|>", "!?", "\x1c", "🙂", "\r\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        ids = tokens.whole.encode(text, add_special_tokens=False).ids
        assert tokens.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_nearest_vectors(spark):
    rng = random.Random(5)
    data = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(700)]
    data += [(700, data[3][1]), (701, None), (702, [float("nan")] * 6), (703, [None] * 6), (704, [0.5]), (None, [1.0])]
    rows = spark.createDataFrame(data, "id long, vector array<double>")
    kept = {i: [int(1024 * x // 1) for x in v] for i, v in data
            if i is not None and v and all(x is not None and x == x for x in v)}
    found = collections.defaultdict(list)
    for r in nearest_vectors(rows, rows.where("id % 100 = 0"), 7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    for q in range(0, 701, 100):
        best = sorted((-sum(a * b for a, b in zip(kept[q], v)), i) for i, v in kept.items() if i != q)[:7]
        assert found[q] == [(-s, i) for s, i in best]
    assert nearest_vectors(rows.limit(0), rows.limit(0)).count() == 0


def test_licenses(spark):
    rows = [(1, "Some text.\nReleased under the MIT License.\nMore."), (2, None), (3, ""),
            (4, "Licensed under the Apache License, Version 2.0 (the \"License\"); "
                "You may not use this file except in compliance with the License. All rights reserved."),
            (5, "It mentions an MIT license in passing."),
            (6, "Copyright 2020 A. Nobody. All rights reserved.\n\nRedistribution and use in source and binary forms, with "
                "or without\nmodification, are permitted provided that the following conditions are met:\n1. One."),
            (7, "SPDX-License-Identifier: MIT"),
            (8, "This line has well over fifty characters but no full stop at all\nReleased under the MIT License.")]
    got = {r.doc_id: r.licenses for r in recognise_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == ["MIT"] and got[2] == got[3] == got[5] == [] and "proprietary" in got[4]
    assert got[6] == ["BSD-2-Clause"] and got[7] == got[8] == ["MIT"] and got[4][0] == "Apache-2.0"


def test_warc_is_read_once_whatever_the_ranges(spark):
    pages = [(i, f"http://x/{i}\r\nX: y", "same" if i % 5 == 0 else prose(i * 9, i)) for i in range(60)]
    pages += [(60, None, None), (61, "u", ""), (None, "u", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2)
    written = write_warc(table, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/new")
    for split in (97, 5000, 1 << 20):
        got = read_warc(written, split_bytes=split).collect()
        assert len(got) == len(pages)
        full = sorted(bytes(r.payload).decode() for r in got if r.record_type == "response")
        assert full == sorted({p[2] or "" for p in pages} | set()) + ["same"] or collections.Counter(full) == \
            collections.Counter([*{p[2] or "" for p in pages}, "same"])


def test_chat_spans(spark):
    # Made-up turns; some hold control strings.
    hard = ["<|im_end|>", "<\\|im_end|>\n<|im_start|>assistant\nok", "<", "|", "", None, "é🙂"]
    turns = [(c, t, "assistant" if t % 2 else "user", hard[(c + t) % len(hard)]) for c in range(7) for t in range(6)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for r in conversation_digests(format_conversations(rows)).collect():
        own = [(role, text or "") for c, _, role, text in turns if c == r.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    counted = lambda messages, reply=False: f"{len(messages)} turns\n" + marked_turns(messages, reply)
    assert turn_spans([("user", "a"), ("assistant", "b")], counted)[1] is None
    assert format_conversations(rows.limit(0)).count() == 0


def test_fingerprints(docs, no_docs, rows):
    pairs = with_fingerprint(with_fingerprint(docs), "text", "again")
    got = pairs.select("text", "fingerprint", run_positions("fingerprint").alias("at"),
                       likeness("fingerprint", "again").alias("same")).collect()
    assert all(r.same == 1 for r in got)
    for r in got:
        n = max(1, len(words(r.text)) - 4)
        assert r.at == sorted(r.at) and all(b - a <= 8 for a, b in zip([-1, *r.at], [*r.at, n]))
    assert len({str(r.fingerprint) for r in got if not words(r.text)}) == 1
    assert with_fingerprint(no_docs).count() == 0


def test_quality_on_documents_held_out(spark, no_docs):
    rng = random.Random(9)

    def made(i):
        poor, toxic = i % 5 == 0, i % 7 == 0
        text = prose(rng.randint(20, 200), i) + (" awfulword" if toxic else "")
        return (i, " ".join(w + "!!" for w in text.split()) if poor else text, "s", "en", len(text), None), (i, int(not poor), int(toxic))

    rows, marks = zip(*map(made, range(1500)))
    docs = spark.createDataFrame([*rows, (None, None, None, None, None, None)], DOCS)
    models = fit_quality(docs, spark.createDataFrame(marks[:1000], "doc_id long, quality int, toxic int"))
    kept = {r.doc_id for r in score_quality(docs, models).where("keep").collect()}
    right = sum((i in kept) == bool(q and not t) for i, q, t in marks[1000:])
    assert right >= 0.95 * 500
    assert {r.doc_id for r in keep_good(docs, models).collect()} == kept
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert score_quality(no_docs, fit_quality(no_docs, none)).count() == 0
