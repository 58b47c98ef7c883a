"""The whole pipeline over a small made-up corpus."""

import random
from pathlib import Path

import corpus_pipeline
from catchrecon.session import checkpoint_dir

ENGLISH = "the of and to in is that it was for on are with as they be at one have this from or had by not but what all were when we there can".split()
GERMAN = "der die das und ist nicht ein ich sie es den mit auf dass zu wir haben aber sind wenn nur noch werden bei einen durch schon kein immer".split()


def folders(spark):
    return set(Path(checkpoint_dir(spark).removeprefix("file:")).glob("stage-*"))


def test_stages_keep_clean_documents(spark, tmp_path):
    draw = random.Random(5)
    docs = [(k, " ".join(draw.choices(GERMAN if k % 10 == 0 else ENGLISH, k=120)), "de" if k % 10 == 0 else "en") for k in range(300)]
    passage = " ".join(draw.choices(ENGLISH, k=40))
    copies = [(1000 + k, docs[7][1] + (" again" if k % 2 else ""), "en") for k in range(20)]
    hit = [(2000, passage + " " + " ".join(draw.choices(ENGLISH, k=100)), "en")]
    strange = [(3000, "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(200)), None), (3001, None, "en"), (3002, "", None)]
    rows = [(i, text, lang, "web", len(text or "")) for i, text, lang in docs + copies + hit + strange]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    before = folders(spark)
    found = corpus_pipeline.run(spark, str(tmp_path))
    times = {row.doc_id: row["count"] for row in found.groupBy("doc_id").count().collect()}
    assert set(times) == set(range(300))
    assert sum(times[k] for k in range(0, 300, 10)) > 1.5 * 30 and times[1] == 1  # the rarer language is read more often
    assert {"doc_id", "text", "lang", "source", "n_chars", "shard"} <= set(found.columns)
    assert len(folders(spark) - before) == 1  # only the result stays
