"""Corpus operators against brute-force versions on small rows, odd ones included.

All texts, names and credentials here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
import time
import unicodedata

import numpy as np
import pytest

from pyspark.sql import functions as F

from marketlens.llm import (bpe_tokens, decontamination, line_rules, near_duplicates, quality_classifier, reply_trees,
                            secret_scan, token_counts, url_rules)
from marketlens.llm.components import smallest_reachable
from marketlens.llm.page_text import visible_text
from marketlens.llm.tokenizer_files import tokenizer_path

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, row_id string, tokens string"
ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "é" * 300, "x " * 3000, "a b c\na b c\n\n日本 語\r\n<|endoftext|>"]


def invented(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, edited copies and odd values; the last row is repeated."""
    rng = random.Random(7)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = invented(rng, rng.randint(60, 200))
        texts += [" ".join(words), " ".join(words).upper()]
        for edits in (1, 2, 4, 9):
            edited = list(words)
            for _ in range(edits):
                edited[rng.randrange(len(edited))] = "edited"
            texts.append(" ".join(edited))
    made = [(k, t, f"s{k % 3}", None, "clash", "clash") for k, t in enumerate(texts)]
    return made + made[-1:]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicate_groups_match_all_pairs(documents, rows):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}

    sets = {r[0]: shingles(r[1]) for r in rows}
    root = {k: k for k in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    got = near_duplicates.near_duplicate_groups(documents, 85).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], r.doc_id == root[r.doc_id])


def test_large_families_without_their_original_are_searched_in_full(spark):
    rng = random.Random(1)
    original, texts = invented(rng, 404), []
    for k in range(700):
        words = list(original)
        for _ in range(5):
            words[rng.randrange(len(words))] = f"edit{rng.random()}"
        texts.append((k, " ".join(words)))
    places = {}
    has = np.zeros((len(texts), 40_000), np.float32)
    for k, text in texts:
        words = text.split()
        for i in range(len(words) - 4):
            has[k, places.setdefault(tuple(words[i:i + 5]), len(places))] = 1
    common, sizes = has @ has.T, has.sum(1)
    near = 100 * common >= 85 * (sizes[:, None] + sizes - common)
    root = np.arange(len(texts))
    while (lower := np.where(near, root, len(texts)).min(1)).tolist() != root.tolist():
        root = lower
    frame = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(frame, 85).collect()}
    assert got == dict(enumerate(root.tolist()))


def test_smallest_reachable_follows_long_chains(spark):
    chain = [(k + 1, k) for k in range(40)] + [(100, 101), (7, 7)]
    got = {r.node: r.root for r in smallest_reachable(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(1, 41)}, 101: 100}


def test_benchmark_overlaps_survive_substitutions(spark):
    rng = random.Random(3)
    item, other = invented(rng, 30), invented(rng, 400)
    changed = [w if k % 9 else "changed" for k, w in enumerate(item)]
    texts = [(1, " ".join(other[:50] + item + other[50:90])), (2, " ".join(other[90:120] + changed).upper()),
             (3, " ".join(other[120:300])), (4, " ".join(item[:8])), (5, None), (6, "")]
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "short")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 9), (2, 9)}


def test_some_mask_fits_between_any_three_changed_words():
    whole = set(range(decontamination.OVERLAP_WORDS))
    read = [{place + start for place in mask} for mask in decontamination.MASKS
            for start in range(decontamination.OVERLAP_WORDS - decontamination.SPAN + 1)]
    assert all(any(places.isdisjoint(changed) for places in read) for changed in itertools.combinations(whole, 3))


def test_long_runs_of_one_kind_take_linear_time(spark):
    keys = " ".join(f"{k:016x}" for k in range(40_000))
    texts = spark.createDataFrame([(1, keys), (2, "word " * 20_000)], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secret_scan.scan_secrets(texts, F.lit("r"), F.lit("o")).collect()}
    assert [(s.start, s.end) for s in found[1]] == [(17 * k, 17 * k + 16) for k in range(40_000)] and not found[2]
    item = spark.createDataFrame([(7, "word " * 2000)], "item_id long, text string")
    assert [(r.doc_id, r.n_equal) for r in decontamination.benchmark_overlaps(texts, item).collect()] == [(2, 15)]


def test_line_rules_match_brute_force(documents, rows):
    texts = {r[0]: r[1] or "" for r in rows}
    got = line_rules.judge_documents(documents, F.col("source")).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[r.doc_id]
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_shared_lines_deplete_documents(spark):
    rng = random.Random(5)
    shared = " ".join(invented(rng, 80))
    texts = [(k, f"{shared}\n{' '.join(invented(rng, 10))}", "a") for k in range(25)]
    texts += [(100, " ".join(invented(rng, 90)), "a"), (101, shared, "b")]
    judged = line_rules.judge_documents(spark.createDataFrame(texts, "doc_id long, text string, h string"), F.col("h"))
    assert {r.doc_id for r in judged.collect() if r.kept} == {100, 101}


def test_shared_lines_are_removed_from_kept_documents(spark):
    rng = random.Random(6)
    shared = " ".join(invented(rng, 12))
    own = {k: [" ".join(invented(rng, 40)) for _ in range(2)] for k in range(25)}
    texts = [(k, f"{a}\n\n {shared.upper()}\n{b}\n{shared}", "a") for k, (a, b) in own.items()]
    texts += [(None, f"{shared}\nleft", "a"), (200, f"{shared}\nleft", "b"), (201, None, "a"), texts[0]]
    judged = line_rules.judge_documents(spark.createDataFrame(texts, "doc_id long, text string, h string"), F.col("h"))
    got = judged.collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.text, r.n_boilerplate_words) for r in got} == {
        **{k: (f"{a}\n\n{b}", 24) for k, (a, b) in own.items()},
        None: ("left", 12), 200: (f"{shared}\nleft", 0), 201: (None, 0)}
    assert {r.doc_id for r in got if r.kept} == set(own)


def test_secrets_are_placed_and_judged_by_owner(spark):
    # Credentials made up for the test.
    copied, own = "Ab3" * 8, "Zx9" * 8
    texts = [(1, f"é🎉 password = \"{'q1' * 8}\" token:short", "o1"), (2, f"{copied} AKIA{'A1' * 8}", "o1"),
             (3, copied, "o2"), (4, f"{own} {'0f' * 9}", "o3"), (5, None, None)]
    texts += [(10 + k, f"{copied} {k}", f"p{k}") for k in range(8)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, owner string")
    got = {r.doc_id: r for r in secret_scan.secret_report(
        secret_scan.scan_secrets(frame, F.col("owner"), F.col("owner"))).collect()}
    assert got[1].spans == "assign:3:31" and got[2].spans == "access:25:45" and got[3].spans == ""
    assert got[4].spans == "token:0:24,hex:25:43" and got[5].spans == ""
    assert got[5].base_sha256 == hashlib.sha256(b"").hexdigest()
    counts = {k: (r.n_assign, r.n_access, r.n_hex) for k, r in got.items() if k < 10}
    assert counts == {1: (1, 0, 0), 2: (0, 1, 0), 3: (0, 0, 0), 4: (0, 0, 1), 5: (0, 0, 0)}
    blanked = {r.doc_id: r.text for r in secret_scan.blank_secrets(frame, F.col("owner"), F.col("owner")).collect()}
    assert blanked[4] == "[credential] [credential]" and blanked[3] == copied and blanked[5] is None


def test_secrets_in_few_sources_or_in_copies_of_one_text_are_live(spark):
    # Credentials made up for the test.
    twice, spread = "Kq7" * 8, "Vw5" * 8
    texts = [(1, f"one {twice}", "o1"), (2, f"two {twice}", "o2")] + [(10 + k, spread, f"p{k}") for k in range(12)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, owner string")
    blanked = {r.doc_id: r.text for r in secret_scan.blank_secrets(frame, F.col("owner"), F.col("owner")).collect()}
    assert blanked == {1: "one [credential]", 2: "two [credential]", **{10 + k: "[credential]" for k in range(12)}}


def test_secrets_are_blanked_in_rows_without_an_id_of_their_own(spark):
    # Credentials made up for the test.
    first, second = "Kq7" * 8, "Vw5" * 8
    texts = [(None, f"a {first}", "o1"), (1, f"b {first}", "o1"), (1, f"longer {second}", "o1"), (1, "none", "o1")]
    frame = spark.createDataFrame(texts, "doc_id long, text string, owner string")
    blanked = secret_scan.blank_secrets(frame, F.col("owner"), F.col("owner"))
    assert blanked.columns == frame.columns
    assert sorted(r.text for r in blanked.collect()) == ["a [credential]", "b [credential]", "longer [credential]", "none"]


def test_reply_trees_give_ranked_branches(spark):
    # Chat turns made up for the test.
    messages = [("t", 1, None, "user", "hi </s>", 0.0), ("t", 2, 1, "assistant", "a\\<|end|>", 1.0),
                ("t", 3, 1, "assistant", "b", 5.0), ("t", 4, 2, "user", None, 0.0), ("t", 8, 9, "user", "loop", 0.0),
                ("t", 9, 8, "user", "loop", 0.0)]
    frame = spark.createDataFrame(messages, "tree_id string, message_id long, parent_id long, role string, text string, score double")
    got = reply_trees.read_transcripts(reply_trees.format_reply_trees(frame)).orderBy("branch_rank").collect()
    assert [[(t.role, t.text) for t in r.turns] for r in got] == [
        [("user", "hi </s>"), ("assistant", "b")],
        [("user", "hi </s>"), ("assistant", "a\\<|end|>"), ("user", "")]]
    assert [r.loss_text for r in got] == ["b", "a\\<|end|>"]
    assert reply_trees.format_reply_trees(frame, branches=1).count() == 1


def test_turns_without_a_conversation_id_make_one_transcript(spark):
    # Chat turns made up for the test.
    turns = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (5, 0, "user", "c")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = reply_trees.read_transcripts(reply_trees.format_conversations(frame)).collect()
    assert {r.tree_id: [t.text for t in r.turns] for r in got} == {None: ["a", "b"], 5: ["c"]}


def test_url_rules(spark):
    urls = ["http://A.example.net/en/x?q", "http://example.net/de/", "http://x.com/casino-win", "ftp://x.com/casinos",
            "http://example.com/de", None, "casino", "http://b.org/fr/y#z"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = url_rules.judge_urls(pages, url_rules.SITE_RULES + url_rules.WORD_RULES).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["allow", "block", "block", "allow", "allow", "allow", "allow", "allow"]
    assert [r.rule for r in got] == ["example.net/en/", "net/", "casino", None, None, None, None, "org/fr/"]
    assert (got[0].host, got[0].path, got[5].host) == ("a.example.net", "/en/x", "")


def test_url_rules_match_every_rule_tried_on_every_address(spark):
    # Made-up addresses and rules for the test.
    rng = random.Random(5)
    parts = ["De", "de", "пример", "casino", "-", "free", "bets", "x1", "é"]
    hosts = ["Example.com", "a.example.com", "пример.рф", "notexample.com", "рф"]
    urls = [f"https://{rng.choice(hosts)}/" + rng.choice("/-_.").join(rng.choices(parts, k=rng.randint(0, 4)))
            for _ in range(400)]
    sites = [("block", "example.com/De/"), ("block", "пример.рф/"), ("allow", "EXAMPLE.com/de"), ("block", "рф/-")]
    words = [("block", "Free bets"), ("block", "пример"), ("block", "casino")]
    table = spark.createDataFrame([("site", *s) for s in sites] + [("words", *w) for w in words] + [("site", "block", "")],
                                  "kind string, verdict string, text string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.rules_of(table)).collect()}
    rules = [url_rules.site_rule(*s) for s in sites] + [url_rules.word_rule(v, *w.split()) for v, w in words]
    fired = set()
    for k, url in enumerate(urls):
        host, _, path = url.removeprefix("https://").partition("/")
        address = f"{host.lower()}/{path}"
        matching = [r for r in rules if re.search(r.pattern, address if r.priority else address.lower())]
        won = max(matching, key=lambda r: (r.priority, r.rule.encode()), default=None)
        assert got[k] == ((won.rule, won.verdict) if won else (None, "allow"))
        fired.add(got[k][0])
    assert len(fired) == len(rules) + 1


def test_quality_scores_held_out_documents(spark):
    rng = random.Random(11)
    texts = [(k, " ".join(w + ("$$$" if k % 4 == 0 else "") for w in invented(rng, 80))) for k in range(300)]
    frame = spark.createDataFrame(texts + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(300)], "doc_id long, quality int")
    got = quality_classifier.score_quality(frame, labels).collect()
    held = [r for r in got if r.held_out and r.doc_id < 300]
    assert len(got) == 301 and len(held) > 50
    assert np.mean([r.predicted == int(r.doc_id % 4 != 0) for r in held]) > 0.95
    unlearned = quality_classifier.score_quality(frame, labels.limit(0)).select("score").distinct().collect()
    assert [r.score for r in unlearned] == [0.5]


def test_visible_text():
    page = ("<title>no</title><p>One<p>Two<br>three<div hidden>no</div><ol><li>a<li>b<ul><li>c</ul></ol>"
            "<table><tr><th>Name<th>N<tr><td>Long name<td>3</table><script>no</script>&lt;end")
    assert visible_text(page) == "One\n\nTwo\nthree\n\n1. a\n2. b\n   - c\n\nName       N\nLong name  3\n\n<end"
    assert visible_text(None) == visible_text("") == ""
    assert visible_text("<div>" * 3000 + "deep<![x") .startswith("deep")


def test_cells_keep_their_columns_beside_and_below_wide_and_tall_ones():
    assert visible_text("<table><tr><td rowspan=2>A<td>b<td>c<tr><td>d<td>e</table>") == "A  b  c\n   d  e"
    assert visible_text("<table><tr><td colspan=3>wide<td>q<tr><td>1<td>2<td>3<td>4</table>") == (
        "wide        q\n1     2  3  4")
    assert visible_text("<table><tbody><tr><td rowspan=0>A<td>b<tr><td>c<tbody><tr><td>d</table>") == "A  b\n   c\nd"
    assert visible_text("<table><tr><td colspan=1000>a<td>b<tr><td>c</table>") == "a  b\nc"


def test_list_numbers_and_visibility():
    assert visible_text("<ol start=5><li>x<li value=9>y<li>z</ol>") == "5. x\n9. y\n10. z"
    assert visible_text("<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b></div>") == "yes"
    assert visible_text("<dialog>no</dialog><dialog open>yes</dialog><ruby>k<rp>(</rp><rt>r</rt></ruby>") == "yes\nkr"


@pytest.mark.parametrize("markup", ["<a ", "<!-- ", "<![CDATA[", "</", "<b title='"])
def test_broken_pages_take_linear_time(markup):
    began = time.monotonic()
    visible_text(markup * (1_000_000 // len(markup)))
    assert time.monotonic() - began < 10


def test_deep_nesting_keeps_the_text():
    assert visible_text("<blockquote><ul><li>" * 2000 + "deep").endswith("deep")
    assert "deep" in visible_text("<table><tr><td>" * 2000 + "deep")


def test_visible_text_of_pages_that_leave_the_end_of_the_head_out():
    head = "<html><head><meta charset=utf-8><title>no</title><style>no</style>"
    assert visible_text(f"{head}<body><p>One<p>Two") == "One\n\nTwo"
    assert visible_text(f"{head}\n<div>One</div>Two") == "One\nTwo"
    assert visible_text(f"{head}\nOne <b>two</b>") == "One two"


def test_visible_text_of_formulas_drawings_and_form_fields():
    assert visible_text("<p>So <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></semantics>"
                        "</math> holds") == "So x=2 holds"
    assert visible_text("a<svg> <title>no</title><defs><text>no</text></defs><desc>no</desc><path/></svg>b") == "ab"
    assert visible_text("<svg><g><text>One</text><text>Two <tspan>three</tspan></text></g></svg>") == "One\nTwo three"
    assert visible_text("<p>Say<textarea>\na  <b>b</b>\n c<br/></textarea>end") == "Say\na  <b>b</b>\n c<br/>\nend"
    assert visible_text("<select><option>a<option selected>b<optgroup label=More><option>c</select>d") == "a\nb\nMore\nc\nd"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_tokens_match_the_library(documents, rows):
    from tokenizers import Tokenizer
    words, pairs = tokenizer_path("word_bpe_49k.json"), tokenizer_path("byte_bpe_50k.json")
    texts = {r[0]: r[1] or "" for r in rows}
    library = Tokenizer.from_file(words)
    for r in token_counts.count_tokens(documents, words).collect():
        assert r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
    library = Tokenizer.from_file(pairs)
    for r in bpe_tokens.decode_documents(bpe_tokens.encode_documents(documents, pairs), pairs).collect():
        assert np.frombuffer(r.tokens, "<u4").tolist() == library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.text == texts[r.doc_id]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_counts_match_the_library_on_any_characters(spark):
    """Every plainly split character between letters, and random texts rich in marks and rare characters."""
    from tokenizers import Tokenizer
    path = tokenizer_path("word_bpe_49k.json")
    characters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    plain = [c for c in characters if token_counts.PLAIN_TEXT.fullmatch(c)]
    marks = [c for c in characters if unicodedata.combining(c)] + list("aeJjHWΣσςİıẞß\x1c\x85 ' 's")
    rng = random.Random(5)
    texts = [f"a{c}b {c}" for c in plain] + [
        "".join(rng.choices(pool, k=rng.randint(1, 40))) + rng.choice(["", "<|endoftext|>", "'ll 1st"])
        for pool in (characters, marks) for _ in range(5000)]
    library = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    counted = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path)
    assert [r.n_tokens for r in counted.orderBy("doc_id").collect()] == [len(e.ids) for e in library]


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert decontamination.benchmark_overlaps(none, benchmark).count() == 0
    assert line_rules.judge_documents(none, F.col("source")).count() == 0
    assert secret_scan.scan_secrets(none, F.col("lang"), F.col("source")).count() == 0
    assert reply_trees.format_conversations(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
