"""Corpus operators on small made-up rows: nulls, blanks, ties, repeated rows, empty tables and clashing columns."""

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from campuslake.llm import decontaminate, editprint, html_text, langid, lines, mix, quality, secrets, shards, simhash
from campuslake.llm.fmindex import FMIndex

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string, key string, size string"
WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha", "ki") for b in ("lor", "men", "nis", "pat", "rus", "tem", "vok")]


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Documents with every kind of gap, a repeated row and columns named like those the operators use."""
    texts = [None, "", "  \n ", "x", "ÄÖ ß 漢字 🙂", prose(1), prose(1), prose(2) + "\n" + prose(3), prose(4, 30_000)]
    rows = [(i, t, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 2}", len(t or ""), "a", "b", "c", "d")
            for i, t in enumerate(texts)]
    rows += [rows[5], (None, prose(5), None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_every_report_gives_a_row_per_document_and_none_for_none(spark, odd):
    labels = spark.createDataFrame([(5, 1, 0), (7, 0, None), (None, 1, 1), (3, None, 0)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, prose(1)), (2, None), (None, "x"), (1, "")], "item_id int, text string")
    reports = [shards.shard_report, secrets.secret_report, lambda d: decontaminate.passage_report(d, items), langid.language_report,
               lambda d: quality.quality_report(d, labels), editprint.edit_report, simhash.near_duplicate_report, lines.line_report,
               mix.mix_report]
    for report in reports:
        assert report(odd).count() == odd.count()
        assert report(odd.limit(0)).count() == 0


def test_pipeline_stages_keep_columns_and_take_empty_tables(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    odd.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(5, 1), (7, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(3, 20))], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for docs in (odd, odd.limit(0)):
            out = stage(spark, docs, folder)
            assert out.columns == odd.columns, name
            assert out.count() <= 2 * docs.count()
    out = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "text", "shard", "slot"} <= set(out.columns) and out.count() > 0


def test_index_counts_and_locates_every_phrase():
    rng = np.random.default_rng(4)
    for _ in range(20):
        text = np.r_[rng.integers(0, 4, 200), [1, 1, 1, 1, 0]]
        index = FMIndex(text)
        phrases = np.array([[0, 0, 1], [0, 2, 3], [1, 1, 1], [3, 2, 1], [0, 0, 9]])
        low, high = index.search(phrases, np.array([1, 2, 3, 3, 1]))
        for phrase, a, b in zip(phrases, low, high):
            p = phrase[phrase > 0]
            want = [i for i in range(len(text) - len(p) + 1) if (text[i:i + len(p)] == p).all()]
            assert sorted(index.locate(np.arange(a, b))) == want


def test_benchmark_passages_are_found_and_cut(spark):
    item = prose(9, 25)
    docs = spark.createDataFrame([(1, f"Before {prose(8)}. {item.upper()}! after"), (2, prose(7)), (3, item), (4, None), (5, "tiny ITEM, here")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(30, item), (4, item + " more"), (5, "item here")], "item_id int, text string")
    got = {r.doc_id: r for r in decontaminate.passage_report(docs, items).collect()}
    digest = hashlib.sha256(b"30,4").hexdigest()
    assert (got[1].n_words, got[1].n_hit, got[1].n_items, got[1].items_sha256) == (87, 25, 2, digest)
    assert (got[5].n_hit, got[5].n_words, got[2].contaminated, got[4].n_words) == (2, 3, False, 0)
    left = {r.doc_id: r.text for r in decontaminate.without_passages(docs, items).collect()}
    assert left == {1: f"Before {prose(8)}. \n! after", 2: prose(7), 4: None, 5: "tiny \n"}


def test_benchmark_in_several_passes_gives_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i) + " " + prose(i + 1)) for i in range(6)], "doc_id long, text string")
    items = spark.createDataFrame([(i, prose(i, 15)) for i in range(9)], "item_id int, text string")
    once = decontaminate.passage_report(docs, items).orderBy("doc_id").collect()
    monkeypatch.setattr(decontaminate, "PASS_CHARS", 300)
    assert decontaminate.passage_report(docs, items).orderBy("doc_id").collect() == once


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", "one two"]
    for seed in range(15):
        base = prose(seed, 300).split()
        texts += [" ".join(base[:i] + ["edit"] + base[i + 1:]) for i in (rng.randrange(300) for _ in range(4))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in simhash.near_duplicate_report(docs).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in got.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= simhash.RADIUS)
    assert {i: r.component_id for i, r in got.items()} == group and prints[0] == prints[1] == 0
    kept = [r.doc_id for r in simhash.without_near_duplicates(docs.unionByName(docs)).collect()]
    assert sorted(kept) == sorted(set(group.values()))


def test_hot_bucket_is_dealt_out_without_losing_links(spark):
    values = [1 << i for i in range(60)] + [0]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    from campuslake.llm.buckets import comparison_groups
    groups = comparison_groups(prints.withColumn("k", F.lit(1)), ["k"], "fingerprint", 10).select("group", "fingerprint").collect()
    together = {}
    for g, v in groups:
        together.setdefault(g, set()).add(v)
    assert max(map(len, together.values())) < 45
    assert all(any({a, b} <= g for g in together.values()) for a in values for b in values)


def test_secrets_equal_plain_patterns_and_random_tokens_are_added(spark):
    rng = random.Random(8)
    # All credentials here are made up for the test.
    token = "".join(rng.choice("ABCDEFGHJKMNPQRSTUVWXYZ0123456789") for _ in range(32))
    key = token[:14]
    texts = ["é🙂 Password = 'abcdef12' secret:token:abcdefg api_key=xy", "AKIA" + "Q7" * 9 + " AKIAX", "0f" * 12 + "g" + "0f" * 11, f"see {token} there",
             "internationalisation_of_everything", "token=" * 50, None, "", prose(1), f"{key} {'0f' * 12} {key}/{'0f' * 12} token=abcdef.{key} {key}",
             "\n".join(f"{rng.getrandbits(256):064x}  {token}" for _ in range(3000))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    sample = spark.createDataFrame([(w, False) for w in WORDS * 100 + ["internationalisation_of_names", "everything_else"] * 20]
                                   + [("0a9b8c7d6e5f4a3b2c1d" * 2, True)], "token string, secret boolean")
    found = {r.doc_id: r for r in secrets.find_secrets(docs, sample).collect()}
    patterns = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
                "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    for i, text in enumerate(texts):
        for kind, (pattern, group, least) in patterns.items():
            want = [m.span() for m in re.finditer(pattern, text or "", re.A) if len(m[group]) >= least]
            assert [(s.start, s.end) for s in found[i][kind]] == want
    assert {i: [s.value for s in r["random"]] for i, r in found.items() if r["random"]} == {3: [token], 9: [key, key], 10: [token] * 3000}


def test_shards_are_gapless_consistent_and_keep_every_record(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}" if i % 9 else None, "x") for i in range(3000)], "doc_id long, text string, slot string")
    report = shards.shard_report(docs).collect()
    assert all(r.grown_shard in (r.shard, shards.SHARDS) for r in report)
    assert all(r.text_crc32 == zlib.crc32(f"text {r.doc_id}".encode() if r.doc_id % 9 else b"") for r in report)
    for s in range(shards.SHARDS):
        ids = [r.doc_id for r in sorted(report, key=lambda r: r.slot) if r.shard == s]
        assert sorted(r.slot for r in report if r.shard == s) == list(range(len(ids))) and ids != sorted(ids)
    shards.write_shards(docs, f"{scratch}/shards", 3, 2000)
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted((r.doc_id, r.text) for r in back.collect()) == [(i, f"text {i}" if i % 9 else None) for i in range(3000)]


def test_jump_hash_moves_keys_only_to_new_shards():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000, np.uint64)
    before = shards.jump_hash(keys, 1)
    for n in range(2, 30):
        now = shards.jump_hash(keys, n)
        assert ((now == before) | (now == n - 1)).all() and abs((now == n - 1).mean() * n - 1) < 0.3
        before = now


def test_shards_are_found_without_python_and_equal_jump_hash(spark):
    keys = np.r_[np.random.default_rng(2).integers(-2**63, 2**63, 2000), -2**63, -1, 0, 2**63 - 1]
    rows = spark.createDataFrame([(int(k),) for k in keys], "key long")
    for n in (1, 8, 9, 40):
        assert [r[0] for r in rows.select(shards.shard_of(F.col("key"), n)).collect()] == shards.jump_hash(keys, n).tolist()
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    # A batch of rows sent to Python for its shards would hold their texts.
    assert "ArrowEvalPython" not in shards.shuffled(docs)._jdf.queryExecution().toString()


def test_mix_fills_capped_sources_and_shares_the_rest(spark):
    sizes = {"a": 3000, "b": 200, "c": 900, None: 50, "empty": 5}
    rows = [(f"{s}{i}".__hash__(), s, "" if s == "empty" else "word " * 4) for s, n in sizes.items() for i in range(n)]
    report = mix.mix_report(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert all(r.taken in (0, r.size, 2 * r.size) for r in report)
    target, taken = {}, {}
    for r in report:
        target[r.source_size] = r.target
        taken[r.source_size] = taken.get(r.source_size, 0) + r.taken
    total = 4 * 4150
    assert target[800] == 1600 and target[200] == 400 and target[0] == 0 and target[3600] == 7200
    assert abs(sum(target.values()) - 1.5 * total) < 1 and all(abs(taken[s] - target[s]) <= 8 for s in target)


def test_quality_and_language_are_learned(spark):
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(400):
        good = i % 4 != 0
        text = prose(i) if i % 2 else " ".join(w[::-1] for w in prose(i).split())
        docs.append((i, text if good else text.upper().replace(" ", "!! "), "xx" if i % 2 else "de"))
        labels.append((i, int(good)))
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    held = [r for r in quality.quality_report(df, spark.createDataFrame(labels, "doc_id long, quality int")).collect() if r.held_out]
    assert len(held) > 50 and all(r.predicted == (r.doc_id % 4 != 0) for r in held)
    held = [r for r in langid.language_report(df).collect() if r.held_out]
    assert np.mean([r.lang_pred == ("xx" if r.doc_id % 2 else "de") for r in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in held)


def test_passages_are_searched_in_pieces_of_bounded_size():
    texts = [None, "", *(f"{i} " + "many words " * 200_000 for i in range(4)), "to be or not"]
    n = len(texts)
    batch = pa.record_batch({"text": pa.array(texts), "n_words": pa.array([0] * n), "items": pa.array([[]] * n, pa.list_(pa.string())),
                             "spans": pa.array([[]] * n, pa.list_(decontaminate.SPAN))})
    found = list(decontaminate._search(decontaminate.Phrases([("a", b"or not")]), False)([batch, batch.slice(0, 0)]))
    assert [t for b in found for t in b["text"].to_pylist()] == texts
    assert [w for b in found for w in b["n_words"].to_pylist()] == [0, 0, *[400_001] * 4, 4]
    assert [i for b in found for i in b["items"].to_pylist()] == [[]] * 6 + [["a"]]
    assert max(b["text"].nbytes for b in found) < 2 * decontaminate.PIECE_BYTES


def test_bands_shared_by_chance_are_dropped_and_near_copies_kept():
    rng = np.random.default_rng(5)
    own = rng.integers(1, 16, (4, editprint.SKETCH_SLOTS), np.uint8)
    near = own[1].copy()
    near[:25] = near[:25] % 15 + 1
    digits = np.stack([own[0], own[1], own[2], near, own[3], own[0]])
    batch = pa.record_batch({"key": pa.array([1, 2, 2, 2, 2, 3]), "node": pa.array(range(6), pa.int64()),
                             "sketch": pa.array([d.tobytes() for d in digits[:, ::2] << 4 | digits[:, 1::2]], pa.binary())})
    assert [n for b in editprint.promising([batch], 25) for n in b["node"].to_pylist()] == [0, 1, 3, 5]


def test_one_bit_of_each_slot_tells_chance_matches_from_near_copies():
    rng = np.random.default_rng(5)
    own = rng.integers(1, 16, (4, editprint.SKETCH_SLOTS), np.uint8)
    near = own[1].copy()
    near[:25] = near[:25] % 15 + 1
    sketches = np.packbits(np.stack([own[0], own[1], own[2], near, own[3], own[0]]) & 1, axis=1)
    assert sketches.shape[1] <= 12
    batch = pa.record_batch({"key": pa.array([1, 2, 2, 2, 2, 3]), "node": pa.array(range(6), pa.int64()),
                             "sketch": pa.array([s.tobytes() for s in sketches], pa.binary())})
    assert [n for b in editprint.promising([batch], 25, 1) for n in b["node"].to_pylist()] == [0, 1, 3, 5]


def test_edit_fingerprints_tell_edited_from_unrelated_texts(spark):
    docs = spark.createDataFrame([(i, prose(i, 200)) for i in range(30)], "doc_id long, text string")
    report = editprint.edit_report(docs).collect()
    assert min(r.near_edited for r in report) > 0.5 > 0.35 > max(r.near_next for r in report)
    text, after = prose(0, 200), prose(29, 200)
    want = text[:len(text) - len(text) // 3] + after[:len(text) // 3]
    assert next(r for r in report if r.doc_id == 0).edited_sha256 == hashlib.sha256(want.encode()).hexdigest()
    copies = [prose(i, 200)[:500] + "x" * (j > 0) + prose(i, 200)[500:] for i in range(8) for j in range(2)]
    prints = [p.tobytes().hex()[1::2] for p in editprint.fingerprints(copies)]
    classes = dict(editprint.near_copies(spark.createDataFrame([(p,) for p in prints], "fingerprint string")).collect())
    # After an edit two walks fall into step soon, but not always before a short text ends.
    assert sum(classes[a] == classes[b] for a, b in zip(prints[::2], prints[1::2])) >= 6
    assert all(classes[a] != classes[b] for i, a in enumerate(prints) for b in prints[:i - i % 2])


def test_edit_report_puts_near_copies_in_one_class(spark):
    texts = [prose(i, 200)[:500] + "x" * j + prose(i, 200)[500:] for i in range(20) for j in range(2)] + ["", None, "a short line", "a short line"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.doc_id: r.near_class for r in editprint.edit_report(docs).collect()}
    assert all(classes[i] == classes[i + 1] for i in range(0, 44, 2)) and len(set(classes.values())) == 22


def test_repeated_lines_equal_all_pairs(spark):
    rng = random.Random(6)
    pool = [prose(i, 8) for i in range(12)] + ["short", "", "All rights reserved", "All rights reserved.", "eight ch", "Read more >>"]

    def typo(line):
        at = rng.randrange(len(line) + 1)
        return rng.choice([line[:at] + "q" + line[at:], line[:at] + line[at + 1:], line])

    docs = [(i, "\n".join(typo(typo(rng.choice(pool))) for _ in range(6))) for i in range(40)]
    got = {r.doc_id: r for r in lines.line_report(spark.createDataFrame(docs, "doc_id long, text string")).collect()}

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [i, *row[1:]] if not b else row
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    def near(a, b):
        return a == b or distance(a, b) <= (0 if min(len(a), len(b)) < 8 else 1 if min(len(a), len(b)) < 20 else 2)

    every = sorted({line for _, t in docs for line in t.split("\n") if line.strip()})
    group = {x: x for x in every}
    for _ in range(6):
        group = {x: min(group[y] for y in every if near(x, y)) for x in every}
    seen = set()
    for i, text in docs:
        kept = []
        for line in text.split("\n"):
            if not line.strip() or group[line] not in seen:
                kept.append(line)
            seen |= {group[line]} if line.strip() else set()
        assert (got[i].text, got[i].n_repeats) == ("\n".join(kept), 6 - len(kept))


def test_article_text_leaves_page_furniture_out(spark):
    page = """<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body><header><a href=/>Home</a></header>
      <div id="cookie-notice">We use cookies to make this site better for you and everyone else.</div><nav><ul><li><a href=x>No</a></ul></nav>
      <div class="post-content"><header><h1>A &amp; B</h1></header><p>First <b>par</b>agraph
      with&nbsp;text.<p>Short.</p><form>Name <input></form></div>
      <section class="comments"><p>I liked this article very much and want to say so in many words.</p></section><footer>&copy; no</footer>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<a 'b"), (4, "w", "<a 'b")], "page_id long, url string, html string")
    got = html_text.page_text_report(pages).collect()
    assert next(r.text for r in got if r.page_id == 1) == "A & B\nFirst paragraph with text.\nShort."
    assert [(r.text, r.n_chars) for r in got if r.page_id != 1] == [("", 0)] * 4
    assert html_text.page_text_report(pages.limit(0)).count() == 0


def test_articles_in_forms_and_furniture_like_containers_are_kept():
    first, second, talk = prose(1, 40), prose(2, 60), prose(3, 45)
    text = f"<h1>Head line</h1><p>{first}</p><p>Short.</p><p>{second}</p>"
    around = f"<div class=comments><p>{talk}</p></div><div id=footer>{talk}</div><nav><a href=x>{talk}</a></nav>"
    want = f"Head line\n{first}\nShort.\n{second}"
    for start, end in [("<form id=aspnetForm><div>", "</div>"), ("<form><div class=content>", "</div>"), ("<article class='post has-sidebar'>", "</article>"),
                       ("<div class='content with-sidebar'>", "</div>"), ("<div class='sidebar-layout'><article>", "</article></div>"),
                       ("<div class='post comments-open'>", "</div>"), ("<div class='ad-layout'>", "</div>"), ("<article>", "</article>")]:
        assert html_text.main_text(f"<body>{start}{text}{end}{around}") == want, start
    widgets = re.sub("(<(?:h1|p)>)", r"<div class='builder-widget'>\1", text).replace("</p>", "</p></div>").replace("</h1>", "</h1></div>")
    assert html_text.main_text(widgets + around) == want


def test_long_comments_notices_and_adverts_never_are_the_article():
    long, short, talk = prose(1, 300), prose(2, 30), prose(3, 450)
    for name in ("comments", "comment-content", "cookie-notice", "ad", "related-posts", "sidebar"):
        for page in (f"<div><p>{long}</p></div><div class='{name}'><p>{talk}</p></div>",
                     f"<div class='{name}'><p>{talk}</p></div><h1>{short}</h1><p>{long}</p>"):
            assert html_text.main_text(page) in (long, f"{short}\n{long}"), name
    assert html_text.main_text(f"<div><p>{short}</p></div><div id=cookie-notice>{prose(4, 60)}</div>") == short
    for name in ("l-header-less", "ad-free", "comments-closed"):
        assert html_text.main_text(f"<div class='{name}'><p>{short}</p></div>") == short


def test_unseen_elements_end_where_they_end():
    one, two = prose(1, 30), prose(2, 30)
    for between in ("<svg-icon></svg-icon>", "<title-bar></title-bar>", "<svg class='a>b' />", "<svg/>", "<svg><path d=''/><text>no</text></svg>",
                    "<script src='a/'>no</script>", "<!-->", "<!--->", "<!-- no --!>", "<object data=x>", "<select><option>no<option selected>no",
                    "<select><option>no</option></select>", "<object><p>no</p></object>"):
        assert html_text.main_text(f"<article><p>{one}</p>{between}<p>{two}</p></article>") == f"{one}\n{two}", between
