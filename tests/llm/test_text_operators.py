"""Operators that work on one text at a time: pages, quality, tokens, language, fingerprints, secrets."""

import math
import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from cyclelens.llm import bpe, fingerprints, language, pages, quality, secrets


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Texts made up for the tests, with characters that are easy to get wrong.
ODD = [
    None, "", "  ", "a<|endoftext|>b", "ΣΑΣ ΟΔΟΣ İstanbul", "x\x1cy \x1f", "éa ́x", "it's I'LL 123 4½", "\xa0a　b\x85c",
    "ab" * 3000, "!" * 4000, "日本語テキスト" * 200, "a\x00b", "😀👍🏽 ok", "ﬁ ǅ ſ",
]


def test_tokens_equal_the_librarys(tokenizer_file):
    ours, theirs = bpe.load_tokenizer(tokenizer_file), Library.from_file(tokenizer_file)
    rng = random.Random(3)
    made = ["".join(rng.choice("ethainrs") for _ in range(2500)), *("".join(rng.choice("aàß!1 'ś中😀.") for _ in range(80)) for _ in range(100))]
    for text in [*ODD, *made]:
        ids, tokens = ours.encode(text)
        expected = theirs.encode(text or "", add_special_tokens=False).ids
        assert ids == " ".join(map(str, expected))
        assert tokens == theirs.decode(expected, skip_special_tokens=False)


def test_stream_equals_merging_at_once():
    merges = bpe.Merges([("a", "b"), ("b", "a"), ("ab", "a"), ("b", "b"), ("ab", "ab"), ("aba", "b")])
    rng = random.Random(5)
    for _ in range(200):
        symbols = [rng.choice("ab") for _ in range(rng.randrange(0, 300))]
        assert list(merges.stream(symbols)) == merges.apply(symbols)


def test_words_merged_side_by_side_equal_one_at_a_time(tokenizer_file):
    tokenizer = bpe.load_tokenizer(tokenizer_file)
    rng = random.Random(7)
    words = ["".join(rng.choice("ethainrsß中") for _ in range(rng.randrange(1, 30))) for _ in range(500)]
    symbols, sizes = tokenizer.merges.apply_all([word.encode() for word in words])
    names = [tokenizer.merges.symbols[i] for i in symbols]
    for word, size in zip(words, sizes):
        assert names[:size] == list(tokenizer._tokens(word))
        del names[:size]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(200)] + [None, "", "a<|endoftext|>b"]
    assert list(tokenizer.encode_all(texts)) == [tokenizer.encode(text)[0] for text in texts]


def test_decoding_completes_characters_across_tokens(spark, tokenizer_file):
    rows = spark.createDataFrame([("Grüße, 😀!",), (None,)], "text string").select(bpe.encode_text(F.col("text"), tokenizer_file).alias("e")).select("e.*").collect()
    assert rows[0]["text"] == "grüße , 😀!"
    assert (rows[1]["ids"], rows[1]["text"]) == ([], "")


def test_page_keeps_the_article_only(spark):
    # Made-up pages: the notice has no telling name, but the site prints it everywhere.
    page = lambda i: (
        f"<title>t</title><nav>Home {i}</nav><div><p>Buy our book today</p></div><div class='x'><h2>Story {i} &amp; more</h2>"
        f"<p>Text  number\n{i}<br>goes on<script>var a='</p>'</script><p>End {i}</div><div class=comments>bad {i}</div><footer>f {i}</footer>"
    )
    rows = [(i, "http://h.example/a", page(i), "old") for i in range(12)] + [(20, None, None, None), (21, "x", "", ""), (22, "x", "plain < text", "")]
    df = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in pages.main_text(df, pages.site_templates(df)).collect()}
    assert got[3] == "Story 3 & more\n\nText number 3 goes on\n\nEnd 3"
    assert (got[20], got[21], got[22]) == ("", "", "plain < text")


def test_what_articles_of_a_large_site_share_stays(spark):
    # Made-up recipes: some share an ingredient, a table cell or a heading, and all of them a notice.
    notice = "<div><p>Buy our book today</p></div>"
    marked = lambda i: f"{notice}<div><article><h2>Dish {i}</h2><ul><li>Salt</li><li>Item {i}</li></ul><table><tr><td>0</td><td>{i}</td></tr></table></article></div>"
    plain = lambda i: f"{notice}<h2>{'Method' if i % 5 == 0 else f'Way {i}'}</h2><p>Stir {i} times</p>"
    again = lambda i: f"<div><article><p>The same story</p></article></div><div><p>Seen {i} times</p></div>"
    rows = [(i, "http://a.example/", marked(i)) for i in range(60)] + [(100 + i, "http://b.example/", plain(i)) for i in range(60)]
    rows += [(200 + i, "http://c.example/", again(i)) for i in range(12)]
    df = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r["page_id"]: r["text"] for r in pages.main_text(df, pages.site_templates(df)).collect()}
    assert got[7] == "Dish 7\n\nSalt\n\nItem 7\n\n0\n\n7"
    assert got[105] == "Method\n\nStir 5 times"
    assert got[203] == "The same story"


def test_what_a_site_adds_to_its_articles_goes(spark):
    # Made-up pages: an unnamed box in every article, one long box published again, and a menu named on most pages only.
    box = "<div><h3>Our app</h3><p>Get it today</p></div>"
    menu = "<ul><li>Start</li><li>About us</li></ul>"
    story = lambda i: f"<nav>{menu}</nav><article><h1>Story {i}</h1><div><p>It went on for {i} days</p><p>Then it ended</p></div>{box}</article>"
    again = lambda i: f"<article><p>Seen {i}</p><div><p>A long story that many pages tell</p><p>in the same words</p></div></article>"
    rows = [(i, "http://a.example/", story(i)) for i in range(20)] + [(50, "http://a.example/", f"<div>{menu}</div><p>Plain</p>")]
    rows += [(60, "http://a.example/", f"<article>{box}</article><p>Beside it</p>")] + [(100 + i, "http://b.example/", again(i)) for i in range(20)]
    df = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r["page_id"]: r["text"] for r in pages.main_text(df, pages.site_templates(df)).collect()}
    assert got[7] == "Story 7\n\nIt went on for 7 days\n\nThen it ended"
    assert (got[50], got[60]) == ("Plain", "")
    assert got[103] == "Seen 3\n\nA long story that many pages tell\n\nin the same words"


@pytest.mark.parametrize(
    "page, text",
    [
        ('<div class="content no-sidebar"><p>All of it</p></div>', "All of it"),
        ('<body class="has-sidebar"><div class="page with-sidebar"><p>Read on</p></div><div class="sidebar">Links</div>', "Read on"),
        ('<div class="header"><p>The Site</p></div><p>News</p>', "News"),
        ('<article><div class="header"><h1>Title</h1></div><div class="related-work"><p>Others</p></div><div class="related-posts">More</div></article>', "Title\n\nOthers"),
    ],
)
def test_names_of_a_layout_do_not_hide_the_text(page, text):
    assert "\n\n".join(pages.page_blocks(page)[0]) == text


def test_quality_is_learned_and_defined_for_odd_texts(spark):
    good = [(i, "the quick fox reads a long book " * (1 + i % 3), 1) for i in range(40)]
    bad = [(100 + i, "WIN$$$ now!!! " * (1 + i % 4), 0) for i in range(40)]
    df = spark.createDataFrame([*good, *bad], "doc_id int, text string, label int")
    model = quality.fit_quality_model(df.select("doc_id", "text"), df.select("doc_id", "label"))
    tests = spark.createDataFrame([("a quick book the fox",), ("WIN$$$ WIN$$$",), (None,), ("",)], "text string")
    scores = [r[0] for r in tests.select(quality.quality_score(F.col("text"), model)).collect()]
    assert scores[0] > 0.7 and scores[1] < 0.3 and scores[2] == scores[3] and 0 <= scores[2] <= 1
    nothing = quality.fit_quality_model(df.select("doc_id", "text"), df.select("doc_id", "label").limit(0))
    assert [r[0] for r in tests.select(quality.quality_score(F.col("text"), nothing)).collect()] == [0.5] * 4


def test_language_by_compression(spark):
    english = "the cat and the dog were walking in the garden when it started to rain "
    german = "der hund und die katze gingen durch den garten als es zu regnen begann "
    df = spark.createDataFrame([(i, t * 3, n) for i, (t, n) in enumerate([(english, "en"), (german, "de")] * 5)], "doc_id int, text string, lang string")
    dictionaries = language.fit_dictionaries(df)
    tests = spark.createDataFrame([("The dog and the cat were walking",), ("Die Katze und der Hund gingen",), (None,), ("123 !?",)], "text string")
    got = [r[0] for r in tests.select(language.identify_language(F.col("text"), dictionaries).alias("f")).select("f.closest").collect()]
    assert got == ["en", "de", None, None]


def test_fingerprints_follow_edits():
    text = " ".join(f"word{i * i % 97}" for i in range(400))
    a, same, edited, other, empty = fingerprints.fingerprints([text, text, text[:900] + "xyz" + text[900:], text[::-1], ""])
    assert a == same and empty == ""
    assert fingerprints.likeness(a, edited) > 0.9 > 0.4 > fingerprints.likeness(a, other)
    assert fingerprints.likeness(empty, empty) == 1 and fingerprints.likeness(a, empty) == 0


def test_near_copies_are_listed_once(spark):
    text = " ".join(f"word{i * i % 97}" for i in range(400))
    df = spark.createDataFrame([(1, text), (2, text + "!"), (3, text[::-1]), (4, None), (5, text)], "doc_id int, text string")
    got = {r["doc_id"]: r["copy_of"] for r in fingerprints.near_copies(df).collect()}
    assert got == {2: 1, 5: 1}


def test_near_copies_are_found_in_crowded_bands_and_across_lengths(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcdefghijklmnop ") for _ in range(600)) for _ in range(30)]
    # With bands of one letter, many unlike texts share a band with each pair of copies.
    crowded = spark.createDataFrame([*enumerate(texts), *((100 + i, t) for i, t in enumerate(texts))], "doc_id int, text string")
    got = {r["doc_id"]: r["copy_of"] for r in fingerprints.near_copies(crowded, bands=2, width=1, block_rows=5).collect()}
    assert got == {100 + i: i for i in range(30)}
    # The shortest start of a text that reaches into a further stretch, and the same without its last letter.
    sizes = [len(f) for f in fingerprints.fingerprints([texts[0][:n] for n in range(300, 600)])]
    n = 300 + next(i for i in range(1, 300) if sizes[i] > sizes[i - 1])
    df = spark.createDataFrame([(1, texts[0][:n]), (2, texts[0][: n - 1])], "doc_id int, text string")
    assert [(r["doc_id"], r["copy_of"]) for r in fingerprints.near_copies(df).collect()] == [(2, 1)]


# Credentials made up for the test.
SECRET_TEXTS = [
    'x password = "hunter22" y', "token=token:abcdef1", "api_key:abc", "é😀 AKIA" + "Q" * 16, "f" * 23 + " " + "0a" * 12, None, "",
    "key q7Zp0LkR3vXw9TnB5yHc2MdS8fJ end", "id 123e4567-e89b-12d3-a456-426614174000", "token=" + "aB3" * 9,
]


def test_secrets_match_plain_patterns_and_entropy(spark):
    kinds = [
        ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    ]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(SECRET_TEXTS)], "doc_id int, text string, secrets string")
    got = {r["doc_id"]: r["s"].split(",") if r["s"] else [] for r in secrets.find_secrets(df).select("doc_id", secrets.span_list(F.col("secrets")).alias("s")).collect()}
    for i, text in enumerate(SECRET_TEXTS):
        expected = sorted((m.start(), k, f"{n}:{m.start()}:{m.end()}") for k, (n, p, ok) in enumerate(kinds) for m in p.finditer(text or "") if ok(m))
        assert [s for s in got[i] if not s.startswith("entropy")] == [s for *_, s in expected], text
    assert got[7] == ["entropy:4:31"] and got[8] == []


def test_entropy_finds_keys_of_any_characters_beside_harmless_words(spark):
    # Credentials made up for the test.
    key = "q7Zp0LkR3vXw9TnB5yHc2"
    texts = {
        f"example_key={key}": f"entropy:12:{12 + len(key)}",
        f"example{key}": f"entropy:7:{7 + len(key)}",
        f"2024-01-02-{key}": None,
        "qhZpgLkRbvXwfTnBsyHc": "entropy:0:20",
        "83920174650291837465": "entropy:0:20",
        "2024-01-02-10-11-12-123": "",
        "/home/reader/books/about-typography/2024": "",
        "internationalisations": "",
        "00000000000000000000": "",
    }
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r["text"]: r["s"] for r in secrets.find_secrets(df).select("text", secrets.span_list(F.col("secrets")).alias("s")).collect()}
    assert got.pop(f"2024-01-02-{key}").endswith(f":{11 + len(key)}")
    assert got == {t: s for t, s in texts.items() if s is not None}


def test_sliding_entropy_equals_counting_anew(spark):
    run = "aaaaabbbbbcccccdddddq7Zp0LkR3vXw9TnB5yHc2aaaaaaaaaaaaaaaaaaaa"
    entropy = lambda w: -sum(w.count(c) / len(w) * math.log2(w.count(c) / len(w)) for c in set(w))
    hot = [i for i in range(len(run) - 19) if entropy(run[i : i + 20]) >= 3.8]
    got = spark.createDataFrame([(run,)], "run string").select(secrets.hot_part(F.col("run"), F.lit(3.8)).alias("h")).first()["h"]
    assert (got["first"], got["last"]) == (hot[0], hot[-1])


def test_a_very_long_random_string_is_scanned_in_time(spark):
    # A made-up string as long as an embedded image.
    rng = random.Random(8)
    run = "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWYZabcdefghijkmnopqrstuvwyz0123456789") for _ in range(100_000))
    begin = time.time()
    got = spark.createDataFrame([(f"see {run} end",)], "text string").select("*").transform(secrets.find_secrets).first()["secrets"]
    assert [s["kind"] for s in got] == ["entropy"] and got[0]["start"] < 24 and got[0]["end"] > 99_984
    assert time.time() - begin < 60
