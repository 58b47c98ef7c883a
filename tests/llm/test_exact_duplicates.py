"""Exact duplicates: against grouping by text, and the index through insertions, deletions and resizing."""

import hashlib
import random

from catchrecon.llm.exact_duplicates import DigestIndex, duplicate_documents, exact_duplicates, text_digest, update_digests

TEXTS = ["Salmon run", "salmon RUN", "salmon  run", "", None, "É", "é", "x" * 300_000, "X" * 300_000]


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(lowered(text), []).append(doc_id)
    found = []
    for doc_id, text in rows:
        members = groups[lowered(text)]
        keep = max((m for m in members if m is not None), default=None)
        found.append((doc_id, keep, len(members), doc_id == keep))
    return sorted(found, key=str)


def test_groups_equal_those_by_text(spark):
    draw = random.Random(1)
    rows = [(k, TEXTS[k % len(TEXTS)]) for k in range(40)] + [(100 + k, "a very common line") for k in range(300)]
    rows += [(1000 + k, f"text {draw.randrange(150)}") for k in range(400)] + [(None, "nobody's"), (None, "a very common line"), (3, TEXTS[3])]
    docs = spark.createDataFrame([(a, b, "extra") for a, b in rows], "doc_id long, text string, digest string").repartition(7)
    found = exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_query_returns_digests_and_takes_an_empty_table(spark, tmp_path):
    spark.createDataFrame([(1, "Ab"), (2, "aB"), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {row.doc_id: row for row in duplicate_documents(spark, str(tmp_path)).collect()}
    assert [(rows[k].keep_id, rows[k].group_size, rows[k].kept) for k in (1, 2, 3)] == [(2, 2, False), (2, 2, True), (3, 1, True)]
    assert rows[1].text_sha256 == hashlib.sha256(b"ab").hexdigest() and rows[3].text_sha256 == hashlib.sha256(b"").hexdigest()
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_index_grows_and_forgets():
    index, draw, live = DigestIndex(nests=1), random.Random(2), {}
    for step in range(20_000):
        digest = hashlib.sha256(str(draw.randrange(6000)).encode()).digest()
        if draw.random() < 0.4:
            index.remove(digest)
            live.pop(digest, None)
        else:
            index.add(digest, step)
            live[digest] = step, live.get(digest, (0, 0))[1] + 1
    found = index.entries().to_pydict()
    assert {d: (i, n) for d, i, n in zip(*found.values(), strict=True)} == live
    assert index.last + 1 >= len(live) / 4  # four seats a nest


def test_later_batches_meet_stored_digests(spark):
    def batch(*rows):
        return spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", text_digest())

    stored = update_digests(batch((1, "a"), (2, "b"), (3, "A"), (4, "c")))
    after = update_digests(batch((5, "b"), (6, "C"), (7, "d")), stored, withdrawn=batch((None, "c"), (None, "unknown")))
    digests = {hashlib.sha256(t.encode()).digest(): t for t in "abcd"}
    assert {digests[bytes(r.digest)]: (r.doc_id, r.copies) for r in after.collect()} == {"a": (3, 2), "b": (5, 2), "c": (6, 1), "d": (7, 1)}
