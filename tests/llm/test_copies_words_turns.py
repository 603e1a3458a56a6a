"""Exact copies, spelling variants and the conversation trie against brute force. All texts and chat turns are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from campuslake.llm import copies, spelling, turn_trie


@pytest.mark.parametrize("keep, pick", [("largest", max), ("smallest", min)])
def test_one_copy_of_each_text_stays(spark, keep, pick):
    draw = random.Random(5)
    texts = ["", None, "a", "a ", "hot", "x" * 100_000, *map(str, range(30))]
    rows = [(i, draw.choice([*texts, *["hot"] * 20]), i, "run") for i in range(600)] + [(7, "hot", 0, None), (None, "hot", 1, "n"), (None, "alone", 2, "n")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, digest INT, who STRING")
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    stays = {text: pick((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    got = copies.copy_groups(docs.repartition(7), keep).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == Counter(
        (i, stays[text or ""], len(groups[text or ""])) for i, text, *_ in rows)
    left = copies.without_copies(docs, keep)
    assert left.columns == docs.columns
    assert Counter((r.text or "", r.doc_id) for r in left.collect()) == Counter(stays.items())
    assert copies.copy_report(docs.limit(0)).count() == 0


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[at + (len(a) == len(b)):] == b[at + 1:]


def test_spelling_variants_equal_brute_force(spark):
    draw = random.Random(11)
    # Few letters make repeated bigrams and many near words.
    words = Counter({"".join(draw.choices("abé", k=draw.randrange(4, 9))): draw.choice([1, 3, 5, 12, 40]) for _ in range(500)})
    rows = [(w, 1) for w, n in words.items() for _ in range(n)] + [(None, 1)] * 4 + [("", 1)] * 4
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word STRING, n INT")).collect()}
    kept = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in kept if _near(w, v)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: v if v and kept[v] >= 2 * kept[w] else None for w, v in best.items()}
    assert got.keys() == kept.keys() and sum(map(len, near.values())) > 500
    for word, row in got.items():
        root = word
        while form[root]:
            root = form[root]
        assert tuple(row) == (word, form[word], root, kept[word], len(near[word]), kept.get(form[word]))
    assert spelling.spelling_variants(spark.createDataFrame([], "word STRING")).count() == 0


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "École D'ÉTÉ x2y"), (2, None), (3, "")], "doc_id BIGINT, text STRING")
    assert [r.word for r in spelling.document_words(docs).collect()] == ["École", "d", "ÉtÉ", "x", "y"]


def _trie(conversations):
    members, below = defaultdict(list), Counter()
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {(m[0], len(node), members[node[:-1]][0] if node else None, len(m), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, m in members.items()}


def test_conversation_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(turn_trie, "SLICE", 4)
    draw = random.Random(2)
    turns = [("user", "hi"), ("user", "hi there now"), ("bot", ""), (None, None), ("bot", "one two"), ("botone", " two")]
    conversations = {c: draw.choices(turns, weights=[9, 3, 1, 1, 1, 1], k=draw.choice([1, 2, 3, 4, 15])) for c in range(300)}
    conversations |= {c: conversations[7] for c in range(300, 400)}
    rows = [(c, i or None, role, text, "x") for c, ts in conversations.items() for i, (role, text) in enumerate(ts)] + [(None, 1, "user", "hi", "x")]
    table = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING, key STRING")
    ids = spark.createDataFrame([(1000,)], "conv_id BIGINT")
    plain = {c: [(role or "", text or "") for role, text in ts] for c, ts in conversations.items()}
    assert {tuple(r) for r in turn_trie.conversation_trie(table.repartition(5)).collect()} == _trie(plain)
    assert {tuple(r) for r in turn_trie.conversation_trie(table, ids).collect()} == _trie({**plain, 1000: []})
    assert turn_trie.conversation_trie(table.limit(0)).count() == 0


def test_beginnings_that_only_seem_shared_keep_their_parents(spark, monkeypatch):
    # So few counters stand above one for many beginnings that a single conversation has.
    monkeypatch.setattr(turn_trie, "MOST_COUNTERS", 1 << 14)
    conversations = {c: [("user", "hi"), *[("bot", f"{c} {i}") for i in range(12)]] for c in range(400)}
    rows = [(c, i, role, text) for c, ts in conversations.items() for i, (role, text) in enumerate(ts)]
    table = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    assert {tuple(r) for r in turn_trie.conversation_trie(table).collect()} == _trie(conversations)
