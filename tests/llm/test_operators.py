"""Each operator against a plain Python version of what it computes, on rows made up here."""

import collections
import hashlib
import math
import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spokewise.llm import (
    exact_dedup,
    fuse,
    language,
    licenses,
    mixing,
    near_dedup,
    packing,
    repeats,
    secrets,
    tokens,
    url_rules,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
EMPTY = []


def prose(seed, n, letters="etaoinshrdlu"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 7))) for _ in range(n))


def edited(text, every):
    words = text.split(" ")
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(words))


def made_up_documents():
    """Copies, near copies, a shared passage, a long text, nulls, empty texts and repeated rows."""
    base, passage = prose(1, 300), prose(2, 60)
    texts = [base, base.upper(), base, edited(base, 100), edited(base, 2), None, "", " \n ", "...", "a b c", "a  b\tc"]
    texts += [f"{prose(10 + i, 80)} {passage} {prose(40 + i, 80)}" for i in range(4)]
    texts += [prose(99, 6000), "ab " * 200, "é ü\n日本 x"]
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", "own", None) for i, t in enumerate(texts)]
    return rows + [rows[0], (None, base, None, "s1", None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame(EMPTY, SCHEMA)


def test_mix_meets_targets_and_clamps(spark, none):
    pick = random.Random(3)
    rows = [(i, "w " * pick.randint(0, 60), None, [None, "a", "b", "c"][min(i % 7, 3)], None, None) for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = lambda: mixing.mix_sources(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "taken").collect()
    got = mix()
    by = collections.defaultdict(int)
    for r in got:
        by[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    targets = {r.source: (r.target, r.source_size) for r in got}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(s for _, s in targets.values()))
    for source, (target, size) in targets.items():
        assert target <= 2 * size + 1e-6 and by[source] == pytest.approx(target, rel=0.02)
    assert {tuple(r) for r in got} == {tuple(r) for r in mix()}
    assert mixing.mix_sources(none).count() == 0
    assert mixing.repeat_mixed(docs).columns == docs.columns


def test_water_fill_reshares_excess(spark):
    # Made-up sources: the first can give 20 at most, so the others share the remaining 80 by weight.
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 1.0), ("c", 100, 3.0)], "source_key string, source_size long, weight double")
    got = {r.source_key: r.target for r in mixing.water_fill(sources, F.lit(100.0), 2.0).collect()}
    assert got == pytest.approx({"a": 20, "b": 20, "c": 60})


def test_fuse_filter_has_no_false_negatives():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    for n in (0, 1, 2, 3, 50, 10_000):
        made = fuse.build_filter(keys[:n])
        assert made.contains(keys[:n]).all()
        assert made.contains(keys[10_000:]).mean() < 0.02


def test_exact_duplicates(docs, rows, none):
    lower = str.maketrans(exact_dedup.UPPER, exact_dedup.LOWER)
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").translate(lower)].append(doc_id)
    got = exact_dedup.mark_duplicates(docs, exact_dedup.halves()).collect()
    assert len(got) == len(rows)
    assert sum(r.kept for r in got) == len(groups)
    want = {i: (max(x for x in ids if x is not None), len(ids)) for ids in groups.values() for i in ids}
    assert all((r.keep_id, r.group_size) == want[r.doc_id] for r in got if r.doc_id is not None)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.drop_duplicates(none).count() == 0


def test_large_batch_against_an_empty_snapshot_is_spread(docs, none, monkeypatch):
    seen, screen = [], exact_dedup.screen
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_FILTER", 3)
    monkeypatch.setattr(exact_dedup, "screen", lambda new, filters: seen.append(new) or screen(new, filters))
    assert exact_dedup.match_batch(none, docs).count() == seen[0].count()
    assert seen[0].select("bucket").distinct().count() > 1


def test_url_rules(spark):
    cases = {
        "http://a.b.NET/en/1?x": ("a.b.net", "/en/1", "net/", "block"),
        "http://x.example.net/en/": ("x.example.net", "/en/", "example.net/en/", "allow"),
        "https://example.com/de/?q": ("example.com", "/de/", "example.com/de/", "block"),
        "https://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://a.org/fr/x#y": ("a.org", "/fr/x", "org/fr/", "allow"),
        "http://net": ("net", "", None, "allow"),
        "http://b.net?/x": ("b.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    urls = spark.createDataFrame([(u, "own") for u in [*cases, "http://a.org/fr/x#y"]], "url string, host string")
    got = url_rules.apply_rules(urls, rules).select("row.url", "host", "path", "rule", "verdict").collect()
    assert len(got) == len(cases) + 1
    assert {r.url: tuple(r)[1:] for r in got} == cases
    assert url_rules.apply_rules(urls, rules.limit(0)).where("rule IS NOT NULL").count() == 0


def test_language(spark, none):
    alphabets = {"aa": "abcdefgh", "bb": "hgijklmn"}
    rows = [(i, prose(i, 40, letters), name, None, None, None) for i in range(60) for name, letters in alphabets.items()]
    samples = language.learn_languages(spark.createDataFrame(rows, SCHEMA))
    tests = [(i, prose(1000 + i, 30, letters), name) for i in range(40) for name, letters in alphabets.items()]
    tests += [(100, None, "und"), (101, "", "und"), (102, "12 !?", "und"), (103, prose(5, 9000, "abcdefgh"), "aa")]
    got = language.identify(spark.createDataFrame(tests, "i int, text string, want string"), samples).collect()
    assert all(r.language.lang == r.want and 0 <= r.language.score <= 1 for r in got)
    assert language.learn_languages(none) == ()
    assert language.classify(["text"], ())[0] == ["und"]


def test_known_languages_without_labels_or_ids(spark):
    texts = [prose(1, 40), "12 !?", None, "日本"]
    for doc_id, lang in ((1, None), (None, "aa"), (None, None)):
        docs = spark.createDataFrame([(doc_id, t, lang) for t in texts], "doc_id long, text string, lang string")
        assert {r.text for r in language.keep_known_languages(docs).collect()} == {texts[0], texts[3]}


def test_packing_holds_every_id_once(spark, docs, rows, none):
    encode = lambda t: tokens.encoder().encoding.encode_ordinary(t or "") + [packing.END_ID]
    pieces = packing.pack(docs).collect()
    whole = collections.Counter()
    for _, text, *_ in rows:
        whole.update(encode(text))
    assert sum((collections.Counter(np.frombuffer(p.ids, "<u4").tolist()) for p in pieces), collections.Counter()) == whole
    wanted = {i: encode(t) for i, t, *_ in rows}
    sequences = collections.defaultdict(list)
    for p in pieces:
        assert np.frombuffer(p.ids, "<u4").tolist() == wanted[p.doc_id][p.start : p.start + p.length]
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        ends = [a + b for a, b in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] in {1 << b for b in range(11)}
    assert packing.pack(none).count() == 0


def test_encoder_equals_the_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    import os

    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a  b  c\n\n d", "", " ", "\n\n", "x\x1c y", None, "don't  stop\t\tnow ", "日本語 テキスト　 次", "é\xa0 \xa0x", prose(4, 500)]
    ids, begins = tokens.Encoder(os.environ["TOKENIZER_DIR"]).encode(pa.array(texts))
    for text, a, b in zip(texts, begins, begins[1:]):
        assert ids[a:b].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_licences(spark):
    text = "Some prose.\nReleased under the MIT License.\nMore.\nLicensed under the Apache License, Version 9.1.\nA driving licence is needed."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = sorted(licenses.scan_licenses(docs).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.license, text[r.start : r.end].split(" ")[0], r.differences) for r in got][:1] == [(1, "MIT-short", "Released", "")]
    assert len(licenses.judge("A driving licence is needed.", tuple(licenses.TEMPLATES.items())) or ()) == 0
    assert licenses.judge("Licensed under the Apache License, Version 9.1.", tuple(licenses.TEMPLATES.items()))[3] == "2.0. -> 9.1."


def test_licences_across_lines_inside_paragraphs_and_side_by_side():
    known = tuple(licenses.TEMPLATES.items())
    found = lambda text: [(n[2], text[n[0] : n[1]].split()[0], text[n[0] : n[1]].split()[-1]) for n in licenses.notices(text, known)]
    for name, first, last in (("MIT", "Permission", "restriction."), ("BSD", "Redistribution", "met:"), ("GPL", "This", "version.")):
        notice = licenses.TEMPLATES[name]
        assert found(prose(1, 90) + "\n" + textwrap.fill(notice, 75) + "\n" + prose(2, 90)) == [(name, first, last)]
        assert found(textwrap.fill(notice, 60, initial_indent=" * ", subsequent_indent=" * "))[0][::2] == (name, last)
        assert found(f"{prose(3, 200)} {notice} {prose(4, 200)}") == [(name, first, last)]
    two = "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License."
    assert [n[0] for n in found(two)] == ["MIT-short", "Apache-short", "MIT-short"]


def test_common_licences_and_reserved_rights():
    known = tuple(licenses.TEMPLATES.items())
    found = lambda text: [n[2] for n in licenses.notices(text, known)]
    for name, notice in known:
        assert found(f"{prose(1, 50)}\n{notice}\n{prose(2, 50)}") == [name]
    assert found("Copyright 2020 A. Writer. All rights reserved.\n" + licenses.TEMPLATES["BSD"]) == ["Reserved", "BSD"]
    for other in ("All seats reserved.", "All seats are reserved for members.", "A driving licence is needed."):
        assert found(other) == []


def test_repeats(docs, rows, none):
    words = [WORD.findall(t or "") for _, t, *_ in rows]
    for window in (3, repeats.WINDOW):
        seen = collections.Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
        want = set()
        for (_, text, *_), own in zip(rows, words):
            gone = {i + k for i in range(len(own) - window + 1) if seen[tuple(own[i : i + window])] > 1 for k in range(window)}
            kept = " ".join(w for i, w in enumerate(own) if i not in gone)
            want.add((hashlib.sha256((text or "").encode()).digest()[:12], len(own), len(gone), kept.encode()))
        assert {(bytes(r.key), r.n_words, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(docs, window).collect()} == want
    assert repeats.remove_repeats(none).count() == 0


def test_secrets(spark):
    # Made-up credentials: one that a single owner has, and one that three owners copied.
    own, shared = "AKIA" + "Q7" * 10, "0123456789abcdef" * 2
    rows = [(1, f"x {own} y", "a"), *((i, f"é password: {shared}", f"o{i}") for i in (2, 3, 4)), (5, None, None), (6, "token=ab", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.row.doc_id: r for r in secrets.scan_secrets(docs, F.col("source"), F.col("doc_id")).collect()}
    assert [(s.kind, s.start, s.end) for s in got[1].base] == [(1, 2, 26)] and got[1].live == 1
    assert [(s.kind, s.start, s.end) for s in got[2].base] == [(0, 2, 44), (2, 12, 44)] and got[2].examples == 2
    assert not got[5].base and not got[6].base
    assert secrets.find_candidates("token=token: abcdefgh") == []


def test_secret_in_a_copied_document(spark):
    # Made-up values: the first is held by two owners, the second by three.
    copied, example = "Zk3" * 9, "Yq8" * 9
    rows = [(i, f"x {copied} y", f"o{i}") for i in (1, 2)] + [(i, f"x {example} y", f"o{i}") for i in (3, 4, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.row.doc_id: len(r.spans) for r in secrets.scan_secrets(docs, F.col("source"), F.col("doc_id")).collect()}
    assert got == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0}


def test_near_duplicates(docs, rows, none):
    group = collections.defaultdict(set)
    for r in near_dedup.group_documents(docs).collect():
        group[r.group_id].add(r.doc_id)
    assert {0, 2, 3, None} in group.values() and {9, 10} in group.values()
    assert {4} in group.values() and {11} in group.values()
    kept = near_dedup.keep_one_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(group)
    assert near_dedup.group_documents(none).count() == 0


def test_one_of_each_group_without_unique_ids(spark):
    texts = [prose(i, 80) for i in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3])]
    kept = near_dedup.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(texts) and 8 not in {r.doc_id for r in kept}


def test_copies_with_one_word_in_twenty_changed_are_found(spark):
    # Made-up copies, and pages that share half of their words as a template.
    pick, template, rows = random.Random(6), prose(5, 100), []
    for i in range(150):
        words = prose(1000 + i, pick.randint(80, 400)).split(" ")
        copy = list(words)
        for at in pick.sample(range(len(copy)), len(copy) // 20):
            copy[at] = f"new{at}"
        rows += [(3 * i, " ".join(words)), (3 * i + 1, " ".join(copy)), (3 * i + 2, f"{template} {prose(5000 + i, 100)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    group = {r.doc_id: (r.group_id, r.group_size) for r in near_dedup.group_documents(docs).collect()}
    assert sum(group[3 * i] == group[3 * i + 1] for i in range(150)) >= 0.95 * 150
    assert all(size == 1 for i, (_, size) in group.items() if i % 3 == 2)


def test_near_pairs_in_a_crowd_of_similar_texts(spark, monkeypatch):
    # Made-up pages of one template: each is near its own copy, and all others are below the threshold.
    monkeypatch.setattr(near_dedup, "BLOCK", 50)
    pick, words = random.Random(8), prose(7, 300).split(" ")
    rows = []
    for i in range(150):
        page = list(words)
        for copy in (0, 1):
            for at in pick.sample(range(5, 295), 6 if copy else 22):
                page[at] = f"own{i}x{copy}x{at}"
            rows.append((2 * i + copy, " ".join(page)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    hashes = near_dedup.Shingles(pa.array([text for _, text in rows]))
    hashes = [hashes.hashes[a:b] for a, b in zip(hashes.first, hashes.first[1:])]
    every = np.arange(len(rows))
    common = near_dedup._common(hashes, every, every)
    assert common[3, 8] == len(np.intersect1d(hashes[3], hashes[8]))
    root = every.copy()
    for a, b in np.argwhere(np.triu(np.ones_like(common), 1)):
        if near_dedup.aligned_similarity(hashes[a], hashes[b]) >= near_dedup.SIMILARITY:
            root[root == root[b]] = root[a]
    want = {frozenset(np.flatnonzero(root == r).tolist()) for r in root}
    got = collections.defaultdict(set)
    for r in near_dedup.group_documents(docs).collect():
        got[r.group_id].add(r.doc_id)
    assert len(want) > 100 and {frozenset(g) for g in got.values()} == want


def test_blocks_of_a_crowd_all_meet(docs, monkeypatch):
    groups = lambda: sorted(map(str, near_dedup.group_documents(docs).collect()))
    want = groups()
    monkeypatch.setattr(near_dedup, "CROWD", 1)
    assert groups() == want


def test_alignment_is_sensitive_to_order():
    one = np.arange(1, 101, dtype=np.uint64)
    assert near_dedup.aligned_similarity(one, one) == 1
    assert near_dedup.aligned_similarity(one, one[::-1].copy()) < 0.1
    assert near_dedup.aligned_similarity(one, one[10:]) == 94 / 104
    moved = np.concatenate([one[50:], one[:50]])
    assert near_dedup.aligned_similarity(one, moved) < 0.5
