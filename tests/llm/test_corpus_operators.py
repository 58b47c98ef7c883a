"""Corpus operators on small hand-made rows, against brute force, exact round trips or held-out texts.

All texts, credentials, pages and conversations here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from catchrecon.llm import neighbours
from catchrecon.llm.decontamination import contaminated_documents, drop_contaminated
from catchrecon.llm.language_id import identify_languages, keep_identified, train_language_model
from catchrecon.llm.main_text import extract_main_text, main_text, train_block_tree
from catchrecon.llm.mixing import fit_rates, repeat_documents, train_mixer
from catchrecon.llm.near_duplicates import SLOTS, _meetings, _profile, drop_near_duplicates, near_duplicate_groups, shingle_sets
from catchrecon.llm.neighbours import nearest_neighbours
from catchrecon.llm.preferences import format_preferences
from catchrecon.llm.samples import labelled_sample
from catchrecon.llm.secrets import find_secrets, labelled_tokens, train_markov_ratio
from catchrecon.llm.sharding import balanced_shards
from catchrecon.llm.toxicity import score_toxicity, train_toxicity
from catchrecon.llm.wordhash import LETTERS_AND_DIGITS, NOT_SPACE, hash_words, text_buffer

DOCS = "doc_id long, text string"
ODD_TEXTS = [None, "", " \n\t ", "...", "é", "x" * 70_000, "one", "One", "one"]


def words(rng: random.Random, count: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=4)) for _ in range(count)]


@pytest.mark.parametrize(("word_byte", "pattern"), [(NOT_SPACE, r"[^\x20\x09-\x0D]+"), (LETTERS_AND_DIGITS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_word_hashes_follow_the_words(word_byte, pattern):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, "Ab aB,ba ab", "a" * 66_000 + " tail", *("".join(rng.choices("aB é,\n1", k=rng.randint(0, 40_000))) for _ in range(8))]
    found = hash_words(*text_buffer(pa.array(texts)), word_byte)
    expected = [re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) for text in texts]
    assert np.diff(found.bounds).tolist() == [len(row) for row in expected]
    by_word: dict[str, set[int]] = defaultdict(set)
    for word, value in zip((w for row in expected for w in row), found.hashes.tolist(), strict=True):
        by_word[word].add(value)
    assert all(len(values) == 1 for values in by_word.values())
    assert len(set.union(*by_word.values())) == len(by_word)


def brute_force_groups(rows: list[tuple[int, str]]) -> dict[int, int]:
    sets = [set(s.tolist()) for s in shingle_sets(pa.array([text for _, text in rows], pa.string()))]
    links = [
        (a, b)
        for i, (a, _) in enumerate(rows)
        for j, (b, _) in enumerate(rows[:i])
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])
    ]
    lowest, before = {doc_id: doc_id for doc_id, _ in rows}, None
    while lowest != before:
        before = dict(lowest)
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_near_duplicates_equal_brute_force(spark):
    rng, rows = random.Random(2), []
    for family in range(6):
        base = words(rng, 150)
        for copy in range(9):
            text = base.copy()
            for _ in range(rng.randint(0, 5)):
                text[rng.randrange(len(text))] = "edit" + str(rng.random())
            rows.append((100 * family + copy, " ".join(text)))
    rows += [(900 + k, text) for k, text in enumerate(ODD_TEXTS)]
    rng.shuffle(rows)
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    expected = brute_force_groups(rows)
    assert {row.doc_id: row.component_id for row in found} == expected
    assert len(set(expected.values())) < len(rows) - 15  # the rows do hold links
    assert all(row.kept == (row.doc_id == row.component_id) for row in found)


def test_half_alike_pages_and_many_empty_texts_equal_brute_force(spark):
    """Pages of one template meet in the index, but only copies with few changes are linked."""
    rng = random.Random(12)
    template, rows = words(rng, 120), [(k, "" if k % 2 else None) for k in range(1000, 1200)]
    for page in range(150):
        own = words(rng, rng.randint(5, 80))
        rows += [(page, " ".join(template + own)), (200 + page, " ".join([*template, *own[:-2], "changed", str(page)]))]
    rng.shuffle(rows)
    found = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert {row.doc_id: row.component_id for row in found} == brute_force_groups(rows)


def test_index_keys_are_not_sent_to_every_task(spark, tmp_path):
    """There are many keys for each class, so a small table of classes says little about their size."""
    spark.createDataFrame([(k, bytes(2 * SLOTS)) for k in range(3)], "set_key long, signature binary").write.parquet(f"{tmp_path}/classes")
    met = _meetings(spark.read.parquet(f"{tmp_path}/classes"))
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
    assert {tuple(row) for row in met.collect()} == {(0, 0), (0, 1), (0, 2)}


def test_signatures_hold_few_texts_at_once():
    texts = pa.array([" ".join(words(random.Random(k), 200)) for k in range(50)] * 100)
    tracemalloc.start()
    profiles = _profile(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(profiles) == len(texts) and profiles[50:] == profiles[:-50]
    assert peak < 8 * 200 * len(texts) * 2  # hashes of all words take half of this, and are needed several times


def test_near_duplicates_of_odd_rows(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "A  b c d e\nf", None), (None, "a b c d e f", "y"), (4, None, None), (5, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, [docs.collect()[k] for k in (0, 3, 4, 5)]))
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_contamination_equals_brute_force(spark):
    rng = random.Random(3)
    items = [(f"i{k}", " ".join(words(rng, n))) for k, n in enumerate((30, 13, 5, 1, 14))] + [(None, "lone item"), ("none", None), ("blank", "...")]
    long_item = items[0][1].split()
    docs = [
        (1, " ".join([*words(rng, 20), *long_item[3:25], *words(rng, 20)])),
        (2, " ".join([*words(rng, 500), *long_item[:13]])),
        (3, " ".join([*long_item[:12], "x", *long_item[12:]])),
        (4, items[2][1].upper() + "!" + items[2][1].replace(" ", " - ")),
        (5, "a LONE, item"), (6, items[3][1]), (7, " ".join(items[1][1].split()[1:])), (7, None), (None, items[1][1]), (8, ""),
    ]
    split = lambda text: re.findall("[a-z0-9]+", (text or "").lower())
    expected = []
    for doc_id, text in docs:
        own, hit, met = split(text), set(), set()
        for item_id, item in items:
            item = split(item)
            for start in range(len(item) - min(13, len(item)) + 1) if item else ():
                window = item[start : start + 13]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        met.add(item_id)
        expected.append((doc_id, len(own), len(hit), sorted(met - {None}), bool(hit) and 20 * len(hit) >= len(own)))
    frames = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id string, text string")
    found = [(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in contaminated_documents(*frames).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert {row.doc_id for row in drop_contaminated(*frames).collect()} == {row[0] for row in expected if not row[4]}
    assert contaminated_documents(frames[0], frames[1].limit(0)).where("n_hit > 0").count() == 0
    assert contaminated_documents(frames[0].limit(0), frames[1]).count() == 0


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(4)
    rows = [(k, rng.randint(0, 50), "old") for k in range(2000)] + [(5, 1, None), (5, 1, None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, shard string").repartition(7).cache()
    found = balanced_shards(docs, 10, "size").orderBy("shard", "slot").collect()
    assert sorted((row.doc_id or -1, row.size or 0) for row in found) == sorted((a or -1, b or 0) for a, b, _ in rows)
    sizes, slots = defaultdict(int), defaultdict(list)
    for row in found:
        sizes[row.shard] += row.size or 0
        slots[row.shard].append(row.slot)
    assert sorted(sizes) == list(range(10)) and max(sizes.values()) - min(sizes.values()) <= 100
    assert all(found == list(range(len(found))) for found in slots.values())
    assert balanced_shards(docs.limit(0), 10, "size").count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    alphabets = {"aa": "abcde", "bb": "defgh", "cc": "éàüñ"}
    rows = [(k, " ".join(words(rng, 30, letters)), lang) for k, (lang, letters) in enumerate(list(alphabets.items()) * 20)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "x y", None)], "doc_id long, text string, label string")
    model = train_language_model(docs, docs.select("doc_id", "label"))
    assert model.languages == ["aa", "bb", "cc"]
    fresh = [(k, " ".join(words(rng, 12, letters)), lang) for k, (lang, letters) in enumerate(list(alphabets.items()) * 5)]
    found = identify_languages(spark.createDataFrame(fresh, "doc_id long, text string, language string"), model).collect()
    assert [row.language.lang_pred for row in found] == [lang for *_, lang in fresh]
    odd = spark.createDataFrame(list(enumerate(ODD_TEXTS)), DOCS)
    scores = identify_languages(odd, model).collect()
    assert [row.language.lang_pred == "und" for row in scores] == [text is None or not re.search(r"[^\W\d_]", text) for text in ODD_TEXTS]
    assert all(0 <= row.language.score <= 1 for row in scores)
    assert keep_identified(docs, model).count() == 60  # without the null text and the one in letters of no language
    unlabelled = train_language_model(docs, docs.select("doc_id", "label").limit(0))
    assert {row.language.lang_pred for row in identify_languages(docs, unlabelled).collect()} == {"und"}


def test_rare_languages_are_learned_from_a_bounded_sample(spark):
    rng = random.Random(9)
    rows = [(k, " ".join(words(rng, 10, "αβγδ" if k % 1500 == 7 else "abcd")), "rare" if k % 1500 == 7 else "common") for k in range(4500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    sample = labelled_sample(docs, docs.select("doc_id", "label"), 50, even=True)
    assert {row.label: row["count"] for row in sample.groupBy("label").count().collect()} == {"common": 47, "rare": 3}
    assert train_language_model(docs, docs.select("doc_id", "label"), 50).languages == ["common", "rare"]
    assert train_mixer(docs, docs.select("doc_id", "label"), 50).domains == ["common", "rare"]


def test_code_lengths_are_those_of_a_complete_code(spark):
    """In every context, the chances of all bytes add up to 1."""
    docs = spark.createDataFrame([(1, "abracadabra abracadabra", "aa"), (2, "banana bandana", "bb")], "doc_id long, text string, label string")
    model = train_language_model(docs, docs.select("doc_id", "label"))
    chances = np.exp2(-model.costs.reshape(2, -1, 155) / 4096)
    assert np.allclose(chances.sum(axis=2), 1, atol=0.01)


def test_toxicity_learns_terms_and_pairs(spark):
    rng = random.Random(6)
    rows = []
    for k in range(600):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        text = words(rng, 20) + ["rotten"] * insult + ["gardeners"] * group
        rows.append((k, " ".join(text), int(insult and group)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    machine = train_toxicity(docs.where("doc_id < 400"), docs.select("doc_id", "label"))
    held_out = score_toxicity(docs.where("doc_id >= 400"), machine).collect()
    assert np.mean([(row.toxicity >= 0.7) == row.label for row in held_out]) >= 0.97
    odd = score_toxicity(spark.createDataFrame(list(enumerate(ODD_TEXTS)), DOCS), machine).collect()
    assert all(0 <= row.toxicity < 0.7 for row in odd)
    empty = train_toxicity(docs, docs.select("doc_id", "label").limit(0))
    assert {row.toxicity for row in score_toxicity(docs, empty).collect()} == {0.5}


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(8, 20))
    vectors = centres[draw.integers(0, 8, 600)] + 0.3 * draw.normal(size=(600, 20))
    vectors[10:40] = vectors[9]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(700, None), (701, [0.0] * 20), (702, [float("nan")] * 20), (703, [None] * 20), (704, [1.0] * 3), (None, [1.0] * 20), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
    assert sorted(found) == list(range(0, 600, 20))
    right = 0
    for query, near in found.items():
        scores = [(-sum(a * b for a, b in zip(vectors[query], v, strict=True)), k) for k, v in enumerate(vectors) if k != query]
        right += len({k for _, k in sorted(scores)[:10]} & {k for k, _ in near})
        assert all(abs(score + dict((k, s) for s, k in scores)[k]) < 1e-9 for k, score in near)
    assert right >= 0.95 * 10 * len(found)
    tied = [k for k, _ in found[20] if 9 <= k < 40]
    assert tied == [k for k in range(9, 40) if k != 20][: len(tied)]
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_only_the_best_vectors_are_summed_by_component(monkeypatch):
    """Of vectors that resemble each other too little to be told apart by their codes, most are ruled out by one product."""
    vectors = np.random.default_rng(3).normal(size=(1000, 16))
    vectors[500:520] = vectors[499]  # ties
    vectors[520:540] *= 1e9
    lists = pa.array(vectors.tolist(), pa.list_(pa.float64()))
    asks = pa.array([False] * 1000 + [True] * 50)
    table = pa.table({"query": asks, "vec_id": [*range(1000), *range(480, 530)], "embedding": pa.concat_arrays([lists, lists[480:530]])})
    codes = neighbours.encode(table["embedding"].combine_chunks())
    for name in ("bits", "length", "alignment"):
        table = table.append_column(name, codes.field(name))
    summed, scores = [], neighbours._scores

    def counted(queries, vectors):
        found = scores(queries, vectors)
        summed.append(found.size)
        return found

    monkeypatch.setattr(neighbours, "_scores", counted)
    found = neighbours._search(10)(table)
    assert found.num_rows == 500 and sum(summed) < 50 * (20 + 10 + 25)
    in_order = np.cumsum(vectors[found["query_id"].to_numpy()] * vectors[found["vec_id"].to_numpy()], axis=1)[:, -1]
    assert found["score"].to_pylist() == in_order.tolist()


def test_rates_meet_the_targets(spark):
    rng = random.Random(8)
    rows = [(k, " ".join(words(rng, rng.randint(5, 40), "abcd" if k % 5 else "wxyz")), "big" if k % 5 else "small") for k in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", "big")], "doc_id long, text string, label string")
    mixer = train_mixer(docs, docs.select("doc_id", "label"))
    growth = fit_rates(docs, mixer, {"big": 1.0, "small": 1.0})
    membership, tokens = mixer.membership(pa.array([text for _, text, _ in rows]))
    rates = mixer.rates(membership)
    totals = (rates * tokens) @ membership
    assert rates.min() >= 0 and abs(totals[0] / totals.sum() - 0.5) < 1e-3 and growth["small"] > 1 > growth["big"]
    repeated = repeat_documents(docs, mixer, growth)
    assert repeated.columns == docs.columns and repeated.select("doc_id").distinct().count() == 402
    counts = {row.label: row["count"] for row in repeated.groupBy("label").count().collect()}
    assert counts["big"] <= 330 and counts["small"] > 200


def test_secrets_by_pattern_and_model(spark):
    key = "Zk3xQ9vLw0TtR7bYp2MnXc8Hd5"  # made up
    texts = [
        'é set Password = "abcdef123456" now', "token: secret: abcdefghijklmnop", "AKIA" + "A1B2C3D4E5F6G7", "AKIA123 0123456789abcdef", f"see {key} here",
        "an internationalization_of_the_application is fine", None, "", "deadbeefdeadbeef" * 3000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "secrets long, text string")
    found = find_secrets(docs, train_markov_ratio(labelled_tokens(spark))).collect()
    spans = [[(s.kind, s.start, s.end) for s in row.secrets] for row in found]
    assert spans == [[("assign", 6, 30)], [], [("access", 0, 18)], [("hex", 8, 24)], [("random", 4, 4 + len(key))], [], [], [], [("hex", 0, 48000)]]
    assert train_markov_ratio(labelled_tokens(spark).limit(0)) == [0.0] * 128 * 128


def test_secrets_among_ordinary_words(spark):
    key = "Zk3xQ9vLw0TtR7bYp2MnXc8Hd5"  # made up
    runs = [f"/api/projects/settings/{key}", f"customer-database-connection-{key}", f"{key}/reports/annual/summary/index", f"user/{key}/application_settings_page",
            "/api/projects/settings/customer-database-connection", "usr/local/share/applications/2019/report_final_version"]
    docs = spark.createDataFrame(list(enumerate(runs)), DOCS)
    found = find_secrets(docs, train_markov_ratio(labelled_tokens(spark))).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end) for s in row.secrets] for row in found] == [*([("random", run.index(key), run.index(key) + len(key))] for run in runs[:4]), [], []]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="home">
<div id=header><h1>My site</h1></div><ul class="menu"><li><a href=x>Home</a><li><a href=y>News</a></ul>
<div class="cookie-notice">We use cookies on this site to give you the best experience.</div><script>var a = "</p>";</script>
<div id="main"><header><h2>A   title</h2></header><p>First with <a href=z>a link</a> &amp; &lt;b&gt;.</p><!-- <p>gone</p> -->
<div class="ad">Buy this great thing today</div><p>One.<p>Two<br>lines<form><p>Your name</p><input></form></div>
<section class="comments"><article><p>Great article, I liked reading all of it, thanks.</p></article></section>
<aside><p>Some more text in the sidebar</p></aside><footer>&copy; me</footer></body></html>"""


def test_main_text_leaves_the_surroundings_out(spark):
    tree = train_block_tree()
    assert main_text(PAGE, tree) == "A title\nFirst with a link & <b>.\nOne.\nTwo lines"
    odd = [None, "", "<", "<p", "<!-- open", "<script>x", "<article>" + "word " * 50_000 + "</article>", PAGE]
    pages = spark.createDataFrame([(page, "old") for page in odd], "html string, text string")
    found = [row.text for row in extract_main_text(pages, tree).collect()]
    assert found[0] == found[1] == found[4] == found[5] == "" and found[6].count("word") == 50_000 and found[7] == main_text(PAGE, tree)


@pytest.mark.parametrize("names", [
    "content no-sidebar", "site-content has-sidebar", "post comments-open", "post category-social hentry", "content sidebar-right", "page right-sidebar", "overflow-hidden page", "post social",
])
def test_main_text_survives_names_that_mention_surroundings(names):
    tree = train_block_tree()
    assert main_text(f'<div class="{names}"><article><h1>Title</h1><p>Some words.</p></article></div>', tree) == "Title\nSome words."
    assert main_text(f'<article class="{names}"><header class="entry-header"><h1>Title</h1></header><p>Some words.</p></article>', tree) == "Title\nSome words."


@pytest.mark.parametrize("names", ["ad", "post-comments", "main menu", "cookie-notice", "sidebar-left", "comment-text", "widget-area"])
def test_surroundings_inside_an_article_are_left_out(names):
    tree = train_block_tree()
    for tag in ("div", "article"):
        assert main_text(f'<article><p>Some words.</p><{tag} class="{names}"><p>Other words here.</p></{tag}></article>', tree) == "Some words."


@pytest.mark.parametrize("piece", ["<div ", "</b ", "<div>", '<a "b>" x', "<!-- "])
def test_broken_pages_are_read_in_linear_time(piece):
    """Made-up pages of many tags that never end, or are never closed."""
    start = time.perf_counter()
    main_text("<article><p>Some words.</p></article>" + piece * 40_000 + "</i>" * 40_000, train_block_tree())
    assert time.perf_counter() - start < 10


def test_links_inside_an_article_are_main_text():
    page = "<ul><li><a href=a>Home</a><li><a href=b>News</a></ul><article><h1><a href=c>Title</a></h1><p>Some words.</p><ul><li><a href=d>First source</a><li><a href=e>Second source</a></ul></article>"
    assert main_text(page, train_block_tree()) == "Title\nSome words.\nFirst source\nSecond source"


def test_preferences_share_one_prompt(spark):
    turns = "pair_id long, turn int, role string, text string"
    shared = [(1, 0, "system", "Be kind"), (1, 1, "user", "Hi <|im_end|>")]
    chosen = spark.createDataFrame([*shared, shared[0], (1, 2, "assistant", "Hellö"), (1, 3, "user", "?"), (1, 4, "assistant", "!"), (2, 0, "user", None), (3, 0, "user", "x")], turns)
    rejected = spark.createDataFrame([*shared, (1, 2, "assistant", "Go"), (2, 0, "user", ""), (None, 0, "user", "x")], turns)
    found = {row.pair_id: row for row in format_preferences(chosen, rejected).collect()}
    assert sorted(found) == [1, 2]
    one = found[1]
    assert one.prompt == "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user\nHi <| im_end |><|im_end|>\n" and one.prompt_turns == 2
    assert one.rejected == "<|im_start|>assistant\nGo<|im_end|>\n"
    assert [one.chosen[s.start : s.end] for s in one.chosen_learned] == ["Hellö<|im_end|>", "!<|im_end|>"]
    assert [one.rejected[s.start : s.end] for s in one.rejected_learned] == ["Go<|im_end|>"]
    assert (found[2].chosen, found[2].rejected, found[2].prompt_turns) == ("", "", 1)
    assert format_preferences(chosen.limit(0), rejected).count() == 0


def test_helper_columns_leave_the_tables_own_ones_alone(spark):
    """A table may bring columns named as the operators' own helpers."""
    clashing = ("_key", "_found", "_copy", "_fixed", "_random", "_size", "_row", "_part", "_cut", "_total", "own", "row", "key", "node", "label", "text_key", "component_id")
    values = {name: f"{name} stays" for name in clashing}
    docs = spark.createDataFrame([(k, text, *values.values()) for k, text in enumerate(["some plain words here", "und noch ein Satz", None])],
                                 f"{DOCS}, " + ", ".join(f"{name} string" for name in clashing))
    labels = spark.createDataFrame([(0, "en"), (1, "de")], "doc_id long, label string")
    model, mixer = train_language_model(docs, labels), train_mixer(docs, labels)
    items = spark.createDataFrame([("i", "nothing alike")], "item_id string, text string")
    results = [
        identify_languages(docs, model), keep_identified(docs, model), drop_near_duplicates(docs), drop_contaminated(docs, items),
        repeat_documents(docs, mixer, fit_rates(docs, mixer, {"en": 1.0, "de": 1.0})), balanced_shards(docs, 2, "doc_id"), find_secrets(docs, [0.0] * 128 * 128),
        score_toxicity(docs, train_toxicity(docs, labels.selectExpr("doc_id", "0 AS label"))),
    ]
    for found in results:
        rows = found.collect()
        assert len(rows) >= 2 and found.columns[: len(docs.columns)] == docs.columns
        assert all(row[name] == value for row in rows for name, value in values.items())


def test_every_telling_term_is_learned(spark):
    """600 insults, made up for the test, of which each toxic text holds eight."""
    rng = random.Random(21)
    insults, plain = ["".join(rng.choices("xyzvwq", k=9)) for _ in range(600)], words(rng, 400)
    rows = [(k, " ".join(rng.choices(plain, k=40) + (rng.sample(insults, 8) if k % 2 else []))) for k in range(2400)]
    docs = spark.createDataFrame(rows, DOCS)
    machine = train_toxicity(docs, docs.select("doc_id", (docs.doc_id % 2).alias("label")))
    assert len(machine.weights) >= 590
    unseen = spark.createDataFrame([(k, " ".join(rng.choices(plain, k=40) + rng.sample(insults, 8) * (k % 2))) for k in range(200)], DOCS)
    assert all((row.toxicity > 0.5) == bool(row.doc_id % 2) for row in score_toxicity(unseen, machine).collect())


def test_rare_languages_keep_their_own_contexts(spark):
    """Two made-up languages with the same letters and letter pairs; the rare one differs in longer stretches only."""
    rng = random.Random(22)
    common, rare = ["abcd", "cdab", "bcda", "dabc"], ["abdc", "dcab", "bdca", "cabd"]
    rows = [(k, "".join(rng.choices(rare if k % 100 == 0 else common, k=300)), k % 100 == 0) for k in range(3000)]
    docs = spark.createDataFrame(rows, f"{DOCS}, rare boolean")
    model = train_language_model(docs, docs.where("doc_id < 2500").select("doc_id", docs.rare.cast("string").alias("label")))
    found = identify_languages(docs.where("doc_id >= 2500"), model).collect()
    assert all(row.language.lang_pred == str(row.rare).lower() for row in found)


def test_benchmark_passages_are_extended_to_their_ends(spark):
    rng = random.Random(23)
    item, other = words(rng, 60, "klmno"), words(rng, 60)
    texts = {1: other[:5] + item[7:39] + other[5:], 2: item[:12] + other, 3: item[40:53] + other[:1] + item[:13], 4: other, 5: ["the"] * 50 + item[:12]}
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in texts.items()], DOCS)
    benchmark = spark.createDataFrame([("long", " ".join(item)), ("short", "the")], "item_id string, text string")
    found = {row.doc_id: (row.n_hit, row["items"]) for row in contaminated_documents(docs, benchmark).collect()}
    assert found == {1: (32, ["long"]), 2: (0, []), 3: (26, ["long"]), 4: (0, []), 5: (50, ["short"])}


SPAN_PATTERNS = {
    "assign": (r"(?i:(?:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16),
}


def test_pattern_spans_equal_a_plain_search(spark):
    """Thousands of matches in one text, beyond ASCII, too. All credentials are made up for the test."""
    rng = random.Random(24)
    parts = ["é", "🐟 ", "Token = '", "api_key:", "secret", "0123456789abcdef", "deadbeef", "AKIA" + "Q7" * 8, "x-9", " ", "\n", "password=short ", "PASSWD=abcdefghijkl."]
    texts = [None, "", *("".join(rng.choices(parts, k=size)) for size in (5, 40, 400, 9000))]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), DOCS), train_markov_ratio(labelled_tokens(spark))).collect()
    for row in found:
        expected = [(m.start(), m.end(), kind) for kind, (pattern, group, least) in SPAN_PATTERNS.items() for m in re.finditer(pattern, row.text or "") if len(m[group]) >= least]
        order = list(SPAN_PATTERNS)
        assert [(s.start, s.end, s.kind) for s in row.secrets if s.kind in order] == sorted(expected, key=lambda s: (s[0], order.index(s[2])))


def test_random_strings_beside_matches_and_ordinary_codes(spark):
    """Keys, ids and names here are made up for the test."""
    key = "Zk3xQ9vLmT2bWf8RyHc5NpJd7UsG"
    secret = [f"see /0123456789abcdef/{key} there", f"commit-0123456789abcdef0123-{key}", f"/api/projects/settings/{key}/customer-database-connection"]
    plain = ["id 3f2b8c1d-9a4e-4c7b-8f10-2d6e5a9b7c31 end", "pod checkout-service-7d9f8b6c5-x2x7k runs", "GATTACAGATTACACCGGTTAACCGGATCATTAG", "logs/customer-orders/2021-03-04/part-00017"]
    found = find_secrets(spark.createDataFrame(list(enumerate(secret + plain)), DOCS), train_markov_ratio(labelled_tokens(spark))).orderBy("doc_id").collect()
    for row in found[: len(secret)]:
        spans = [(s.start, s.end) for s in row.secrets if s.kind == "random"]
        assert spans == [(row.text.index(key), row.text.index(key) + len(key))]
    assert [row.text for row in found[len(secret) :] if any(s.kind == "random" for s in row.secrets)] == []
