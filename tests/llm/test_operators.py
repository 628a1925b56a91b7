"""The corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import identify_language
from souk.llm.benchmark_overlap import benchmark_overlap
from souk.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, encode_texts, load_ranks
from souk.llm.components import connected_components
from souk.llm.language_id import LanguageField, predict_language, train_language_field
from souk.llm.license_rules import license_notices
from souk.llm.near_duplicates import BANDS, ROWS, _links_between_components, near_duplicate_components
from souk.llm.page_text import Page, extract_main_text
from souk.llm.quality_ranking import score_quality, text_features, train_quality_ranking
from souk.llm.repeated_lines import kept_text, line_keep_bitmaps
from souk.llm.spot_signatures import fingerprints, similar_fingerprints, with_next_text
from souk.llm.warc_fixity import compare_replicas, record_hashes, write_warc

SCHEMA = "doc_id long, text string, words string, score string"  # two columns that clash with the operators' own
SYLLABLES = "ba ke li mo nu ra se ti vo za".split()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sentence(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(k, text, "x", None) for k, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared lines, a very long text, and odd rows."""
    rng = random.Random(4)
    base = [sentence(rng, 60) for _ in range(8)]
    near = [" ".join(w if rng.random() > p else "changed" for w in base[0].split()) for p in (0.01, 0.02, 0.03, 0.05, 0.1)]
    line = "One line that many documents share."
    return [*base, *near, base[1], base[1].upper(), None, "", " \n ", "word", "word", f"{line}\n{base[2]}", f"{base[3]}\n {line.upper()}", line, sentence(rng, 20_000), "é ß 中文 😀", "\n".join([line] * 3)]


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    rows = near_duplicate_components(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {k: (len(s), component[k], component[k] == k) for k, s in enumerate(sets)}
    assert near_duplicate_components(table(spark, [])).count() == 0


def test_a_pair_counts_as_compared_only_if_it_shared_a_bucket(spark):
    """Equal shortened minima in an earlier band do not mean that the pair met there."""
    shingles, signature = np.arange(50, dtype=np.uint64).tobytes(), np.zeros(BANDS * ROWS, np.uint16).tobytes()
    bands = [np.array([own, 9, *[own] * (BANDS - 2)], np.int64).tobytes() for own in (1, 2)]  # they meet in the second band only
    sets = spark.createDataFrame([(k, signature, bands[k], shingles) for k in (0, 1)], "id long, signature binary, bands binary, shingles binary")
    members = spark.createDataFrame([(9, 1, 0, 0), (9, 1, 1, 0)], "bucket long, band int, id long, least long")
    links = _links_between_components(members, spark.createDataFrame([], "id long, component long"), sets, 80)
    assert [tuple(r) for r in links.collect()] == [(1, 0)]


def test_buckets_whose_pairs_are_all_compared_are_left_out(spark):
    """Texts 0 to 2 are equal; bucket 7 holds all three, bucket 9 only the first two."""
    shingles, signature = np.arange(50, dtype=np.uint64).tobytes(), np.zeros(BANDS * ROWS, np.uint16).tobytes()
    bands = [np.full(BANDS, k, np.int64).tobytes() for k in range(3)]
    sets = spark.createDataFrame([(k, signature, bands[k], shingles) for k in range(3)], "id long, signature binary, bands binary, shingles binary")
    two, three = ([(bucket, band, k, 0) for k in range(n)] for bucket, band, n in ((9, 1, 2), (7, 2, 3)))

    def links(members):
        members = spark.createDataFrame(members, "bucket long, band int, id long, least long")
        return {tuple(r) for r in _links_between_components(members, spark.createDataFrame([], "id long, component long"), sets, 80, smallest=3).collect()}

    assert links(two) == set()
    assert links(two + three) == links(three) == {(1, 0), (1, 2), (2, 0), (2, 1)}


def test_members_that_differ_from_the_least_are_linked_with_each_other(spark):
    """Texts 1 and 2 are near copies; both resemble text 0 too little, but meet it in some buckets."""
    words = sentence(random.Random(6), 400).split()
    rows = [(0, [*words[:330], *["other"] * 70]), (1, words), (2, [*words[:-5], "changed"]), (2, [*words[:-5], "changed"]), (None, words)]
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in rows], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in near_duplicate_components(docs, percent=90).collect()) == [(0, 0), (1, 1), (2, 1), (2, 1)]


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_repeated_lines_equal_brute_force(spark, texts, partitions):
    holders = {}
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(lower(line.strip(" \t\n\v\f\r")), set()).add(k)

    def stays(k, line):
        key = lower(line.strip(" \t\n\v\f\r"))
        return len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == k

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    docs = table(spark, texts)
    rows = docs.join(line_keep_bitmaps(docs), "doc_id", "left").select("doc_id", kept_text("text", "keep_bitmap").alias("kept")).collect()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r.doc_id: r.kept for r in rows} == {k: t and "\n".join(x for x in t.split("\n") if stays(k, x)) for k, t in enumerate(texts)}


def test_benchmark_overlap_equals_brute_force(spark, texts):
    long_item = " ".join(texts[0].split()[10:40])
    items = [("a", long_item), ("b", long_item), ("c", "word"), ("d", None), ("e", "..."), (None, texts[4]), ("f", "never seen anywhere"), ("g", " ".join(texts[5].split()[:9]))]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    expected = {}
    for k, text in enumerate(texts):
        words, hit, names = split(lower(text)), set(), set()
        for name, item in items:
            wanted = split(lower(item))
            for at in range(max(1, len(wanted) - 12) if wanted else 0):
                window = wanted[at : at + 13]
                for start in range(len(words) - len(window) + 1):
                    if words[start] == window[0] and words[start : start + len(window)] == window:
                        hit |= set(range(start, start + len(window)))
                        names |= {name} - {None}
        expected[k] = (len(words), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(words))
    rows = benchmark_overlap(table(spark, texts), spark.createDataFrame(items, "item_id string, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in rows} == expected
    nothing = benchmark_overlap(table(spark, texts), spark.createDataFrame([], "item_id string, text string"))
    assert nothing.agg(F.count("*"), F.sum("n_hit")).first() == (len(texts), 0)


def test_byte_bpe_equals_the_tokenizer_library(spark, texts):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    coder = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})
    rng = random.Random(2)
    odd = ["".join(rng.choices(["a", "the", "  ", "\n", "é", "中", "12", "!", "ing", "'s", "<|endoftext|>"], k=30)) for _ in range(50)]
    every = [*texts, *odd, "a" * 5000]
    rows = encode_texts(table(spark, every), path).collect()
    assert {r.doc_id: (r.token_ids, bytes(r.decoded)) for r in rows} == {k: (coder.encode_ordinary(t or ""), (t or "").encode()) for k, t in enumerate(every)}


def test_language_and_quality_are_learned(spark):
    rng = random.Random(1)
    words = {"en": "the house and water of this thing", "de": "das haus und wasser von diesem ding", "fr": "la maison et eau de cette chose"}
    made = [(k, " ".join(rng.choices(words[lang].split(), k=30)), lang) for k, lang in enumerate(["en", "de", "fr"] * 40)]
    docs = spark.createDataFrame([*made, (900, None, "en"), (901, "12 ...", None)], "doc_id long, text string, lang string")
    rows = predict_language(docs, train_language_field(docs.filter("doc_id < 60"))).collect()
    assert {r.doc_id: r.lang_pred for r in rows} == {**{k: lang for k, _, lang in made}, 900: "und", 901: "und"}
    styled = [(k, text if k % 2 else text.upper().replace(" ", "!! "), k % 2) for k, text, _ in made]
    docs = spark.createDataFrame([*styled, (900, None, None), (901, "", 1)], "doc_id long, text string, quality int")
    rows = score_quality(docs, train_quality_ranking(docs, docs.filter("doc_id < 60"))).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows) and len(rows) == 122
    assert all(r.predicted == r.doc_id % 2 for r in rows if r.doc_id < 900)


def test_quality_is_learned_from_every_labelled_text(spark):
    rng = random.Random(6)
    texts = [sentence(rng, rng.randrange(1, 9)) + "!" * (k % 1000 == 0) for k in range(6000)]
    docs = spark.createDataFrame([(k, text, int(k % 1000 > 0)) for k, text in enumerate(texts)], "doc_id long, text string, quality int")
    ranking = train_quality_ranking(docs, docs)
    features = text_features(pa.array(texts))
    np.testing.assert_allclose(ranking.mean, features.mean(axis=0), rtol=1e-9, atol=1e-12)
    assert [k for k, score in enumerate(ranking.scores(features)) if score < 0.3] == list(range(0, 6000, 1000))


def test_a_wrong_stored_language_is_corrected(spark):
    rng = random.Random(1)
    words = {"en": "the house and water of this thing", "de": "das haus und wasser von diesem ding"}
    made = [(k, " ".join(rng.choices(words[lang].split(), k=30)), lang) for k, lang in enumerate(["en", "de"] * 40)]
    mixed = f"{words['en']} {words['de']}"
    docs = spark.createDataFrame([*made, (900, made[0][1], "de"), (901, made[1][1], None), (902, mixed, "en"), (903, mixed, "de"), (904, "12", "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in identify_language(spark, docs, "").collect()}
    assert found == {**{k: lang for k, _, lang in made}, 900: "en", 901: "de", 902: "en", 903: "de"}


def test_fingerprints(spark, texts):
    docs = table(spark, texts)
    rows = with_next_text(docs).collect()
    assert {r.doc_id: r.next_text for r in rows} == {k: texts[(k + 1) % len(texts)] for k in range(len(texts))}
    prints = fingerprints(docs.withColumn("other", F.lit(texts[0])), ["text", "other"], ["doc_id"])
    found = {r.doc_id: r for r in prints.collect()}
    assert found[0].other_likeness == 1 and found[8].other_likeness > found[1].other_likeness and found[15].text_spots == ""
    sets = {k: {r.text_spots[i : i + 8] for i in range(0, len(r.text_spots), 8)} for k, r in found.items() if r.text_spots}
    pairs = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert {tuple(r) for r in similar_fingerprints(prints.withColumnRenamed("text_spots", "spots")).collect()} == pairs


def test_license_notices(spark):
    texts = ["Released under the MIT License.", "GNU General Public License, version 3, or the Apache-License 2.0", "CC BY-SA 4.0", None, "", "a license to fish", "mit " * 3 + "license"]
    rows = {r.doc_id: r for r in license_notices(table(spark, texts)).collect()}
    plain = {k: [(p.start, p.label) for p in r.phrases] for k, r in rows.items()}
    assert plain == {0: [(3, "mit")], 1: [(0, "gpl"), (8, "apache")], 2: [(0, "cc-by")], 3: [], 4: [], 5: [], 6: [(2, "mit")]}
    assert [n.label for n in rows[0].notices] == ["mit"] and rows[5].notices == []


def test_main_text(spark):
    pages = [
        "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>Some  words\nof the <b>article</b> that go on for a while.<p>End.</article><footer>Imprint</footer><script>x='<p>no</p>'</script>",
        None,
        "",
        "<script>only()</script>",
    ]
    rows = extract_main_text(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").withColumn("url", F.lit(None).cast("string"))).collect()
    assert {r.page_id: r.text for r in rows} == {0: "A & B\nSome words of the article that go on for a while.\nEnd.", 1: "", 2: "", 3: ""}


@pytest.mark.parametrize(
    "before",
    [
        '<header><input list="c"><datalist id="c"><option value="Rome"><option value="Oslo"></datalist></header>',
        "<html><head><title>Trees</title><meta charset=utf-8>",
        "<header><button>Menu</header>",
        "<body><button>Menu",
        "<form><select><option>One<option>Two</form>",
        "<div><template><p>Draft</p></div>",
        "<div><svg><path d=''></div>",
        "<button><div>Menu</div>More</button>",
    ],
)
def test_main_text_after_omitted_end_tags(before):
    article = "<article><h1>Old trees</h1><p>Some words of the article that go on for a while, and then a few more.</p></article>"
    page = f"{before}{article}<footer><button>Top</button></footer>"
    assert [text for _, text in Page(page).blocks if text != "Draft"] == ["Old trees", "Some words of the article that go on for a while, and then a few more."]


def test_fixity_audit_finds_damage(spark, scratch):
    bodies = ["page\r\n\r\nWARC/1.0\r\n", None, "", *[f"page {k} é " * 200 for k in range(300)]]
    damaged = list(bodies)
    damaged[150] = damaged[150][:-2] + "è "  # made-up damage of the same length
    for name, side in (("one", bodies), ("two", damaged)):
        rows = spark.createDataFrame([(k, None, b) for k, b in enumerate(side)], "record_id long, url string, body string").coalesce(1)
        write_warc(rows, f"{scratch}/{name}", "2026-01-01T00:00:00Z")
    one, two = (record_hashes(spark, f"{scratch}/{name}") for name in ("one", "two"))
    assert one.count() == len(bodies)
    assert [(r.record_id, r.status) for r in compare_replicas(one, two).collect()] == [("150", "changed")]
    assert compare_replicas(one, one).count() == 0


def test_fixity_audit_passes_over_records_that_only_moved(spark, scratch):
    bodies = {k: f"page {k} " * 200 for k in range(300)}
    damaged = bodies | {20: "page 20", 250: bodies[250][:-2] + "? ", 400: "new"}  # made-up damage: one page cut short, one changed, one added
    del damaged[100]
    for name, side in (("one", bodies), ("two", damaged)):
        write_warc(spark.createDataFrame([(k, None, b) for k, b in side.items()], "record_id long, url string, body string").coalesce(1), f"{scratch}/{name}", "2026-01-01T00:00:00Z")
    one, two = (record_hashes(spark, f"{scratch}/{name}") for name in ("one", "two"))
    assert {(r.record_id, r.status) for r in compare_replicas(one, two).collect()} == {("20", "changed"), ("100", "missing"), ("250", "changed"), ("400", "added")}


def test_languages_without_labels_and_word_runs(spark):
    """No labelled row leaves every language open; a text that switches gives one run per language."""
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert {(r.lang_pred, r.score, len(r.runs)) for r in predict_language(docs, train_language_field(docs)).collect()} == {("und", 0.0, 0)}

    field = LanguageField(["x", "y"])
    field.fit([("ba ke li ba ke", "x"), ("ömü türü ümö ömü", "y")] * 40)
    told = field.tell(pa.array(["ba ke li ömü türü", "", None, "ke"]), np.array([True, False, False, True])).to_pylist()
    assert [[(r["lang"], r["first_word"], r["n_words"]) for r in t["runs"]] for t in told] == [[("x", 0, 3), ("y", 3, 2)], [], [], [("x", 0, 1)]]
    assert [t["lang_pred"] for t in told] == ["x", "und", "und", "x"]


def test_word_probabilities_equal_the_sum_over_all_label_paths():
    rng = np.random.default_rng(5)
    field = LanguageField(["a", "b", "c"])
    field.transitions = rng.normal(size=(3, 3)).astype(np.float32)
    for n in (1, 2, 5):
        scores = rng.normal(size=(n, 3))
        first = np.arange(n) == 0
        expected = np.zeros((n, 3))
        for path in itertools.product(range(3), repeat=n):
            weight = np.exp(sum(scores[t, k] for t, k in enumerate(path)) + sum(field.transitions[a, b] for a, b in itertools.pairwise(path)))
            expected[np.arange(n), path] += weight
        assert np.allclose(field.marginals(scores, first)[0], expected / expected.sum(axis=1, keepdims=True))


def test_a_filter_on_the_kept_text_builds_it_once(spark):
    docs = spark.createDataFrame([("one\ntwo", None)], "text string, keep_bitmap binary")
    kept = docs.select(kept_text("text", "keep_bitmap").alias("kept")).filter(F.col("kept").rlike(r"\S"))
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [row.kept for row in kept.collect()] == ["one\ntwo"]
