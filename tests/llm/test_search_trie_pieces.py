"""Ranked search, the conversation trie and SentencePiece columns against plain versions.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
import sentencepiece

from marketlens.llm import piece_merges, piece_tokens, prefix_trie, ranked_search
from marketlens.llm.tokenizer_files import tokenizer_path

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, rank string, score string, shard string"


def term_counts(text):
    return collections.Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def best_documents(documents, items, k):
    """Scores of every document for every item, the plain way."""
    counted = [(i, c, sum(c.values())) for i, c in ((i, term_counts(t)) for i, t in documents) if c]
    n, total = len(counted), sum(size for _, _, size in counted)
    holders = collections.Counter(term for _, c, _ in counted for term in c)
    found = []
    for item, text in items:
        scores = []
        for doc_id, counts, size in counted:
            m = 25 + 75 * size * n // total
            score = sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t, q in term_counts(text).items() if t in counts)
            scores += [(-score, doc_id)] if score else []
        found += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 4))) for _ in range(600)]
    made = [" ".join(words[int(rng.random() ** 3 * 600)] for _ in range(rng.randint(1, 120))) for _ in range(900)]
    return made + made[:40] + [None, "", " .,- ", "Ünïcode ünïcode 日本", words[3] * 2 + " " + "very " * 3000, words[0].upper()]


@pytest.mark.parametrize("shard_bytes", [5_000, 16_000_000])
def test_ranked_search_matches_plain_scores(spark, texts, monkeypatch, shard_bytes):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", 60)
    documents = list(enumerate(texts))
    items = [(k, texts[k * 31]) for k in range(25)] + [(90, None), (91, "..."), (92, "unheard"), (93, "日本 VERY very")]
    index = ranked_search.build_index(spark.createDataFrame([(*d, "x", "y", "z") for d in documents] + [
        (None, "left out", "", "", "")], DOCUMENTS).repartition(3)).cache()
    frame = spark.createDataFrame(items + items[:1], "item_id long, text string")
    for k in (1, 10):
        got = ranked_search.search_index(index, frame, k).collect()
        assert sorted((r.item_id, r.rank, r.doc_id, r.score) for r in got) == best_documents(documents, items, k)


def test_nothing_to_search(spark, texts):
    none, some = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([], [(1, 1, "word")]))
    assert ranked_search.search_index(ranked_search.build_index(none), some).collect() == []
    assert ranked_search.search_index(ranked_search.build_index(some), none).collect() == []


def trie_nodes(conversations):
    """All nodes of a trie over lists of turns, the plain way."""
    members = collections.defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = collections.Counter(p[:-1] for p in members if p)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, ids in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(ids) - 1) * len(path[-1][1].encode()) if path else 0
    return {(min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children[path], leaves[path],
             saved[path], hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
                                         .encode()).hexdigest()) for path, ids in members.items()}


@pytest.mark.parametrize("container_turns", [8, 20_000])
def test_prefix_trie_matches_plain_nodes(spark, monkeypatch, container_turns):
    monkeypatch.setattr(prefix_trie, "CONTAINER_TURNS", container_turns)
    monkeypatch.setattr(prefix_trie, "IDS_TOGETHER", 7)
    rng = random.Random(2)
    roles, texts = ["user", "assistant", ""], ["hi", "привет", "", "x" * 300]
    conversations = {k: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 5))] for k in range(150)}
    conversations |= {k: [("user", "same"), ("assistant", "same")] for k in range(200, 260)}
    rows = [(k, turn or None, role or None, text or None, "clash") for k, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)] + [(None, 1, "user", "nobody's", "")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(3)
    got = prefix_trie.prefix_trie(prefix_trie.turn_sequences(frame)).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == trie_nodes(conversations)


def test_trie_without_conversations_or_turns(spark):
    kind = "conv_id long, turns array<struct<id: string, n_bytes: long>>"
    assert prefix_trie.prefix_trie(spark.createDataFrame([], kind)).collect() == []
    root, = prefix_trie.prefix_trie(spark.createDataFrame([(4, []), (3, [])], kind)).collect()
    assert (root.conv_id, root.depth, root.n_convs, root.n_leaves) == (3, 0, 2, 1)
    assert root.ends_sha256 == hashlib.sha256(b"3,4").hexdigest()


@pytest.fixture(scope="module")
def pieces():
    path = tokenizer_path("piece_bpe_32k.model")
    with open(path, "rb") as file:
        return piece_merges.compile_tables(file.read()), sentencepiece.SentencePieceProcessor(model_file=path)


def test_pieces_match_the_library_on_random_texts(pieces):
    tables, library = pieces
    rng = random.Random(9)
    alphabets = ["etaoin shrdlu", " \t\n ab", "=-_ #/", "0123456789abcdef", "абвгде ж", "日本語かなカナ的", "\0\x7fé€😀ａﬁ\U0010ffff▁"]
    labels = [label.decode("utf-8", "ignore") for label in tables.labels[259:]]
    texts = ["".join(rng.choices("".join(rng.sample(alphabets, 2)), k=rng.randint(0, 60))) for _ in range(4000)]
    texts += ["".join(rng.choices(labels, k=rng.randint(1, 40))).replace(" ", rng.choice([" ", ""])) for _ in range(4000)]
    texts += ["a" * 50_000, " " * 50_001, "=" * 50_000, "morelikely" * 5000, "".join(rng.choices("abcdefghij", k=50_000))]
    found, first = piece_merges.encode_pieces(texts, tables)
    for k, expected in enumerate(library.encode(texts, add_eos=True)):
        assert found[first[k]:first[k + 1]].tolist() == expected, texts[k][:60]
        assert piece_merges.decode_pieces(np.array(expected), tables) == library.decode(expected)


def test_piece_columns_keep_every_row(spark, pieces):
    _, library = pieces
    rows = [(1, "Hello  world", "clash"), (2, None, ""), (3, "", ""), (None, "é\n", ""), (1, "Hello  world", "clash")]
    tables = piece_tokens.read_pieces(spark, tokenizer_path("piece_bpe_32k.model"))
    frame = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    got = piece_tokens.decode_documents(piece_tokens.encode_documents(frame, tables), tables).collect()
    assert sorted(map(repr, got)) == sorted(repr(type(got[0])(doc_id=i, pieces=library.encode(t or "", add_eos=True),
                                                              text=t or "")) for i, t, _ in rows)
    assert piece_tokens.encode_documents(frame.limit(0), tables).count() == 0
