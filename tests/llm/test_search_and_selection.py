"""Hard negatives, resampling and main text against plain Python versions, on rows made up here."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from spokewise.llm import hard_negatives, main_text, resampling
from spokewise.llm.block_labeller import BlockLabeller
from spokewise.llm.cover_tree import CoverTree
from spokewise.llm.page_blocks import page_blocks
from spokewise.llm.stored import every_pair, stored
from tests.llm.test_operators import made_up_documents, prose

VECTORS = "id bigint, label bigint, vector array<double>, source string, score int"


def made_up_vectors():
    """Clusters, copies, ties, repeated rows, and rows that take no part."""
    pick = np.random.default_rng(1)
    middles = pick.standard_normal((6, 8)) * 60
    rows = [(i, i % 3, np.floor(middles[i % 6] + pick.standard_normal(8) * 9).tolist(), "s", 1) for i in range(400)]
    rows += [(400 + i, i % 3, rows[5][2], "copy", None) for i in range(60)]
    huge = (2**60 + 1, 1, rows[7][2], None, 0)
    odd = [(900, None, rows[0][2], "s", 1), (901, 1, None, "s", 1), (902, 1, [1.0] * 7 + [None], "s", 1), (None, 1, rows[0][2], "s", 1)]
    return rows + [rows[10], rows[20], huge] + odd + [(903, 1, [float("nan")] * 8, "s", 1), (904, 1, [float("inf")] * 8, "s", 1)]


def plain_negatives(rows, anchor):
    usable = {r[0]: r for r in rows if None not in r[:3] and None not in r[2] and all(map(math.isfinite, r[2]))}
    score = lambda a, b: int(np.dot(a[2], b[2]))
    found = set()
    for a in filter(lambda r: anchor(r[0]), usable.values()):
        ranked = sorted((-score(a, r), r[0], r[1]) for r in usable.values() if r[0] != a[0])
        for p, positive, _ in [r for r in ranked if r[2] == a[1]][:5]:
            hard = [(n, i) for n, i, label in ranked if label != a[1] and 30 * -p <= 100 * -n <= 90 * -p]
            found |= {(a[0], positive, place, i, -p, -n) for place, (n, i) in enumerate(hard[:10], 1)}
    return found


def test_negatives_match_plain_search_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 16)
    rows = made_up_vectors()
    got = hard_negatives.mine(spark.createDataFrame(rows, VECTORS), F.col("id") % 9 == 2)
    want = plain_negatives(rows, lambda i: i % 9 == 2)
    assert want and sorted(map(tuple, got.collect())) == sorted(want)
    assert hard_negatives.mine(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def test_pairs_are_neither_shuffled_nor_broadcast(spark):
    left, right = (stored(spark.range(n).withColumnRenamed("id", name), name) for n, name in ((30, "a"), (40, "b")))
    pairs = every_pair(left, right)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan
    assert pairs.distinct().count() == 1200


def test_tree_skips_clusters_that_cannot_matter():
    pick = np.random.default_rng(2)
    vectors = np.repeat(pick.standard_normal((40, 16)) * 100, 50, axis=0) + pick.standard_normal((2000, 16))
    tree = CoverTree.from_bytes(CoverTree.build(vectors).to_bytes())
    assert sorted(tree.order) == list(range(2000))
    assert np.array_equal(tree.vectors, vectors[tree.order])
    query = vectors[:1]
    best = np.sort(vectors @ query[0])[-10]
    leaves, upper, lower = tree.reachable(query, np.array([best]), np.array([np.inf]))
    held = upper[0] >= best
    assert (tree.last - tree.first)[leaves[held]].sum() <= 100
    for leaf, high, low in zip(leaves[held], upper[0][held], lower[0][held]):
        products = tree.vectors[tree.first[leaf] : tree.last[leaf]] @ query[0]
        assert low <= products.min() and products.max() <= high


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def plain_draw(docs, target, percent):
    found = [(i, *plain_features(t)) for i, t in docs]
    own = collections.Counter(b for _, _, f in found for b in f)
    aim = collections.Counter(b for t in target for b in plain_features(t)[1])
    ratio = lambda b: (aim[b] + 1) * (own.total() + 10000) / ((own[b] + 1) * (aim.total() + 10000))
    rows = []
    for i, words, features in found:
        weight = sum(math.floor(1000 * math.log(ratio(b))) for b in features)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words))
    order = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    rank = {id(r): n for n, r in enumerate(order[: percent * len(order) // 100], 1)}
    return [(*r[:4], rank.get(id(r))) for r in rows]


def test_draw_matches_plain_counting(spark):
    rows = [r[:2] for r in made_up_documents()] + [(100 + i, prose(i, 30 + i)) for i in range(40)]
    # A word too long for a matrix, words that end with their text, and characters that are no letters.
    rows += [(200, "x" * 70_000 + " yy " + "é" * 400), (201, "A1b"), (202, "c-d_é\x00f"), (203, "{}")]
    target = [prose(3, 50), None, prose(7, 33)]
    docs = spark.createDataFrame([(*r, 1, "s") for r in rows], "doc_id bigint, text string, rank int, weight string")
    frame = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(docs, frame, percent=30).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(plain_draw(rows, target, 30))
    none = docs.limit(0)
    assert resampling.resample(none, none).count() == 0


def test_crcs_by_length_equal_whole_ones():
    texts = pa.array(["Ab ab AB", None, "", "a", "b " + "long" * 300 + " tail"])
    found = resampling.Features(texts)
    want = collections.Counter(b for t in texts.to_pylist() for b in plain_features(t)[1])
    assert {b: n for b, n in enumerate(found.counts()) if n} == want


def test_blocks_of_broken_pages():
    page = """<title>no</title><script>var a = "</p>";</script><!-- no --><p>One &amp;amp; <b>two<br>three
        <p class=ad>four<ul><li>a < b<li><a href="x>y">c</a></ul>&copy;<select><option>no</select><style>p{}"""
    blocks = page_blocks(page)
    assert [b.text for b in blocks] == ["One &amp; two three", "four", "a < b", "c", "©"]
    assert [b.link_share for b in blocks] == [0, 0, 0, 1, 0]
    assert page_blocks("") == [] and page_blocks("plain")[0].text == "plain" and page_blocks("<p") == []


def test_labeller_learns_by_the_right_slopes():
    """Slopes found by going back through the steps equal those measured by small changes."""
    from spokewise.llm import block_labeller as B

    pages, labels = main_text.written_pages(50, 3)
    laid = B.PagesSideBySide(pages, B.text_vectors([b for p in pages for b in p]))
    truth, labeller = np.concatenate(labels).astype(float), BlockLabeller()
    labeller.weights = {k: w.astype(np.float64) for k, w in labeller.weights.items()}

    def loss():
        scores = labeller._scores(laid, labeller._states(laid))[:, 0]
        return np.mean(np.logaddexp(0, scores) - truth * scores)

    slopes = labeller._slopes(laid, truth)
    for name, weight in labeller.weights.items():
        place = np.unravel_index(np.abs(slopes[name]).argmax(), weight.shape)
        step, kept = 0.02, weight[place]
        weight[place] = kept + step
        above = loss()
        weight[place] = kept - step
        measured = (above - loss()) / (2 * step)
        weight[place] = kept
        assert measured == pytest.approx(slopes[name][place], rel=0.05)


def test_main_text_of_unseen_layouts_and_odd_pages(spark):
    labeller = main_text.trained_labeller(spark)
    pages, labels = main_text.written_pages(20_000, 200)
    right = [np.mean(found == np.array(want)) for found, want in zip(labeller.main_blocks(pages), labels)]
    assert np.mean(right) > 0.97
    article = "<h1>Title</h1><p>" + "</p><p>".join(prose(i, 40) for i in range(300)) + "</p>"
    page = f"<body><nav><ul><li><a href=/>Home</a></ul></nav><article>{article}</article><footer>&copy; us</footer>"
    rows = [(1, None, "x"), (2, "", "x"), (3, page, "x"), (3, page, "x"), (4, "<nav><a>Home</a></nav>", None)]
    got = main_text.extract(spark.createDataFrame(rows, "page_id int, html string, text string"), into="main").collect()
    assert [r.main for r in got[:2]] == ["", ""] and got[2].main == got[3].main
    assert got[2].main == "Title\n\n" + "\n\n".join(prose(i, 40) for i in range(300)) and got[2].text == "x"


def test_main_text_of_the_tables_pages_is_their_article(spark):
    """The tables' pages mark their article, which the labeller is not told."""
    tables = tables_dir("sf0.01")
    got = {r.page_id: r.text for r in main_text.extract_pages_job(spark, tables).collect()}
    inside = lambda html: html[html.index("<article>") : html.index("</article>")]
    pages = spark.read.parquet(f"{tables}/pages.parquet").collect()
    want = {p.page_id: "\n\n".join(b.text for b in page_blocks(inside(p.html))) for p in pages}
    assert np.mean([got[i] == text for i, text in want.items()]) > 0.99
