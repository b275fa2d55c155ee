"""Find near-duplicate documents with order-sensitive MinHash and alignment.

A text is its sequence of shingles (runs of five words), where a repeated shingle also
carries how often it occurred before. Each of several random orders picks a text's smallest
shingles; a sketch is those few in the order they have in the text. Texts that share most
shingles in the same order share a sketch with near certainty, and texts that share any
sketch are candidates. A candidate pair counts if aligning the two sequences, within the band
that the threshold allows, matches enough: matched words over all words of both, as in
a Jaccard similarity, at 0.8 or more, and if the two have enough shingles in common at all.
Copies with one word in twenty changed are well above both.

Groups are found without comparing everything with everything:

* equal texts are one candidate, whatever their number;
* within a sketch, the texts are joined by the links of highest estimated similarity, one
  fewer than there are texts, and only those are aligned;
* where texts of different groups still share a sketch, all of them are compared: a matrix
  product counts the shingles that each two have in common, and those with enough are aligned.

So every two texts that share a sketch are in one group or were found not to be near. Only
pairs that would join two groups are aligned. Counting is quick but grows with the square of
a crowd of texts that are alike without being near; a crowd too large for one task is dealt
out in blocks, and each block meets every other.

Defined results: texts without a full shingle, empty and null ones included, match only texts
with the same words; every row gets a group, of itself alone if nothing is near; repeated rows
are in one group; an empty table gives an empty result.
"""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.components import connected
from spokewise.llm.repeats import text_key
from spokewise.llm.stored import limit_batches, releasing, stored
from spokewise.llm.words import Words, in_pieces, mix

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Near texts also have this share of the shorter one's shingles in common, in any order.
LEAST_COMMON = 0.4
SKETCHES = 16
# Shingles that a sketch puts in order.
SAMPLED = 3
# Of the 48 sampled shingles, copies with one word in twenty changed share about 30; fewer than this rules
# a pair out when a sketch's texts are first linked.
LEAST_SHARED = 18
# Texts of one sketch that are linked at once.
BLOCK = 500
# Texts of one sketch, and their characters, that meet another such block as a whole.
CROWD, CROWD_CHARACTERS = 2000, 32_000_000
# Shingles that are counted at once.
COLUMNS = 4096


class Shingles:
    """Labelled shingle hashes of texts; document d has ``hashes[first[d]:first[d + 1]]``."""

    def __init__(self, texts: pa.Array, size: int = SHINGLE_WORDS):
        words = Words(texts)
        counts = np.diff(words.first)
        # A shorter text has one shingle of all its words.
        starts = np.union1d(words.window_starts(size), words.first[:-1][(counts > 0) & (counts < size)])
        document = words.document_of(starts)
        hashes = words.span_hashes(starts, np.minimum(starts + size, words.first[document + 1]))
        own = mix(hashes ^ mix(document.astype(np.uint64)))
        order = np.argsort(own, kind="stable")
        new = np.concatenate([[True], own[order][1:] != own[order][:-1]])[: len(order)]
        place = np.arange(len(order))
        label = np.zeros(len(order), np.uint64)
        label[order] = place - np.maximum.accumulate(np.where(new, place, 0))
        self.hashes = np.where(label > 0, mix(hashes + label), hashes)
        self.document = document
        self.first = np.searchsorted(document, np.arange(len(texts) + 1))

    def sketches(self) -> tuple[np.ndarray, np.ndarray]:
        """Per document, a hash of each sketch and the sampled shingles (as 32 bits each)."""
        counts = np.diff(self.first)
        documents = np.flatnonzero(counts)
        buckets = np.zeros((len(counts), SKETCHES), np.uint64)
        sampled = np.zeros((len(counts), SKETCHES, SAMPLED), np.uint32)
        # Look only at values this small; a document rarely has fewer than it needs.
        limit = np.minimum(24 / np.maximum(counts, 1), 1) * (2**64 - 2048)
        limit = np.repeat(limit.astype(np.uint64), counts)
        for i in range(SKETCHES):
            values = self.hashes * (mix(np.array([i + 1], np.uint64)) | np.uint64(1))
            low = np.flatnonzero(values <= limit)
            found = np.bincount(self.document[low], minlength=len(counts))
            if (found < np.minimum(counts, SAMPLED)).any():
                low = np.arange(len(values))
                found = counts
            low = low[np.lexsort((values[low], self.document[low]))]
            begin = np.cumsum(found) - found
            take = begin[documents, None] + np.minimum(np.arange(SAMPLED), found[documents, None] - 1)
            places = np.sort(low[take], axis=1)
            sketch = np.full(len(documents), i, np.uint64)
            for column in places.T:
                sketch = mix(sketch * np.uint64(3) + self.hashes[column])
            buckets[documents, i] = sketch
            sampled[documents, i] = self.hashes[low[take]] >> np.uint64(32)
        return buckets, sampled.reshape(len(counts), -1)


@releasing
def _sketch_rows(batches):
    for batch in batches:
        for start, texts in in_pieces(batch.column("text")):
            buckets, sampled = Shingles(texts).sketches()
            offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * SKETCHES)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).slice(start, len(texts)) for c in ("key", "row")),
                    pa.ListArray.from_arrays(offsets, pa.array(buckets.ravel().view(np.int64))),
                    pa.array([row.tobytes() for row in sampled], pa.binary()),
                ],
                ["key", "row", "buckets", "sampled"],
            )


def _shared(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """How many of a text's sampled shingles each of many texts also has, order by order."""
    one, many = one.reshape(SKETCHES, SAMPLED), many.reshape(-1, SKETCHES, SAMPLED)
    return sum((many == one[:, [i]]).any(axis=2).sum(axis=1) for i in range(SAMPLED))


def _best_links(sampled: np.ndarray):
    """Links (a, b) that join texts to trees by their highest estimates, and each text's tree."""
    n = len(sampled)
    best, other = np.full(n, -1), np.zeros(n, np.int64)
    tree, links, left = np.full(n, -1), [], np.ones(n, bool)
    for _ in range(n):
        at = int(np.where(left, best, -2).argmax())
        left[at] = False
        if best[at] >= LEAST_SHARED:
            links.append((other[at], at))
            tree[at] = tree[other[at]]
        else:
            tree[at] = at
        shared = _shared(sampled[at], sampled)
        closer = shared > best
        best[closer], other[closer] = shared[closer], at
    return links, tree


@releasing
def _links(batches):
    """Candidate pairs from rows (bucket, part, key, sampled) that come sorted by the first two."""

    def pairs(rows: list[tuple]) -> tuple[list[tuple[bytes, bytes]], list[tuple]]:
        links, tree = _best_links(np.frombuffer(b"".join(r[1] for r in rows), np.uint32).reshape(len(rows), -1))
        if len(rows) == 2:
            # No other step looks at two texts that are alone in a sketch.
            links = [(0, 1)]
        return [(rows[a][0], rows[b][0]) for a, b in links], [rows[i] for i in np.unique(tree)]

    place, held = None, []
    for batch in batches:
        out = []
        columns = [batch.column(c).to_pylist() for c in ("bucket", "part", "key", "sampled")]
        for bucket, part, *row in zip(*columns):
            if (bucket, part) != place or len(held) >= BLOCK:
                heads = []
                if len(held) > 1:
                    found, heads = pairs(held)
                    out += found
                # Very common sketches: what stands for the texts so far goes on to meet the next block.
                held = heads[: BLOCK // 2] if (bucket, part) == place else []
                place = (bucket, part)
            held.append(row)
        yield _pairs_batch(out)
    yield _pairs_batch(pairs(held)[0] if len(held) > 1 else [])


def _pairs_batch(pairs):
    ordered = [(min(p), max(p)) for p in pairs]
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in ordered], pa.binary()) for i in (0, 1)], ["a", "b"])


def aligned_similarity(one: np.ndarray, other: np.ndarray, least: float = SIMILARITY) -> float:
    """Matched over all words of two texts, given as labelled shingles, aligned within the threshold's band.

    Labelled shingles are unique in a text, so the best alignment is the longest increasing
    run of matched places, and the words that it covers are matched. A changed word thus counts once, not
    once for each of its shingles. Places further apart than the band would leave too much unmatched.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    # Texts shorter than a shingle are one shingle, which matches as a whole.
    total = len(one) + len(other) + 2 * (SHINGLE_WORDS - 1)
    _, at, to = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    if len(at) < LEAST_COMMON * min(len(one), len(other)):
        return 0.0
    order = np.argsort(at)
    at, to = at[order], to[order]
    near = np.abs(at - to) <= total * (1 - least) / (1 + least)
    at, to = at[near], to[near]
    if (np.diff(to) < 0).any():
        run = _longest_run(to.tolist())
        at, to = at[run], to[run]
    matched = min(_covered(at), _covered(to))
    return matched / (total - matched)


def _covered(places: np.ndarray) -> int:
    """Words in any of the shingles that begin at these places, which are sorted."""
    return int(np.minimum(np.diff(places), SHINGLE_WORDS).sum()) + SHINGLE_WORDS if len(places) else 0


def _longest_run(values: list[int]) -> list[int]:
    """Positions of a longest increasing run of different values."""
    ends, last, before = [], [], []
    for position, value in enumerate(values):
        spot = bisect_left(ends, value)
        before.append(last[spot - 1] if spot else -1)
        ends[spot : spot + 1], last[spot : spot + 1] = [value], [position]
    run, at = [], last[-1]
    while at >= 0:
        run.append(at)
        at = before[at]
    return run[::-1]


@releasing
def _verify(batches):
    for batch in batches:
        good = []
        for start, texts in in_pieces(batch.column("text_a")):
            one, other = Shingles(texts), Shingles(batch.column("text_b").slice(start, len(texts)))
            for i in range(len(texts)):
                pair = (s.hashes[s.first[i] : s.first[i + 1]] for s in (one, other))
                good.append(aligned_similarity(*pair) >= SIMILARITY)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(good, pa.bool_())], ["a", "b", "near"])


def _aligned(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    side = lambda name: texts.select(F.col("key").alias(name), F.col("text").alias(f"text_{name}"))
    with_texts = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return with_texts.mapInArrow(_verify, "a binary, b binary, near boolean")


class Coverage:
    """How many words of one text could at most match in others: those in any common shingle."""

    def __init__(self, hashes: list[np.ndarray]):
        self.sizes = np.array([len(h) for h in hashes])
        self.first = np.cumsum(self.sizes) - self.sizes
        _, self.column = np.unique(np.concatenate(hashes), return_inverse=True)
        self.place = np.full(int(self.column.max(initial=-1)) + 1, -1)

    def bound(self, a: int, others: np.ndarray) -> np.ndarray:
        """The highest similarity that an alignment of text a with each of the others could give."""
        own = self.column[self.first[a] : self.first[a] + self.sizes[a]]
        self.place[own] = np.arange(len(own))
        sizes = self.sizes[others]
        ends = np.cumsum(sizes)
        at = self.place[self.column[np.repeat(self.first[others] - ends + sizes, sizes) + np.arange(ends[-1])]]
        self.place[own] = -1
        text = np.repeat(np.arange(len(others)), sizes)
        common = np.zeros((len(others), len(own) + SHINGLE_WORDS - 1), bool)
        common[text[at >= 0], at[at >= 0]] = True
        covered = common.copy()
        for shift in range(1, SHINGLE_WORDS):
            covered[:, shift:] |= common[:, :-shift]
        matched = np.minimum(covered.sum(1), sizes + SHINGLE_WORDS - 1)
        return matched / (len(own) + sizes + 2 * (SHINGLE_WORDS - 1) - matched)


def _common(hashes: list[np.ndarray], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many labelled shingles each text of one choice has in common with each of another."""
    _, column, found = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    text = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
    # A shingle of a single text counts for nothing, except with itself.
    several = found > 1
    text, column = text[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    common = np.zeros((len(one), len(other)), np.float32)
    for begin in range(0, int(several.sum()), COLUMNS):
        now = slice(*np.searchsorted(column, [begin, begin + COLUMNS]))
        has = np.zeros((len(hashes), min(COLUMNS, int(several.sum()) - begin)), np.float32)
        has[text[now], column[now] - begin] = 1
        common += has[one] @ has[other].T
    return common


def _joining(rows: list[tuple], one: int, other: int) -> list[tuple[bytes, bytes]]:
    """Near pairs that join the groups of two blocks; rows are (key, root, block, hashes)."""
    names = {root: i for i, root in enumerate({r[1] for r in rows})}
    if len(names) < 2:
        return []
    group = np.array([names[r[1]] for r in rows])
    block, hashes = np.array([r[2] for r in rows]), [r[3] for r in rows]
    sizes = np.array([len(h) for h in hashes])
    these, those = np.flatnonzero(block == one), np.flatnonzero(block == other)
    common, links, coverage = _common(hashes, these, those), [], Coverage(hashes)
    for a, shared in zip(these, common):
        enough = shared >= LEAST_COMMON * np.minimum(sizes[a], sizes[those])
        # Texts of too different lengths cannot be near.
        enough &= np.abs(sizes[a] - sizes[those]) <= (1 - SIMILARITY) * (np.maximum(sizes[a], sizes[those]) + SHINGLE_WORDS)
        near = those[enough & ((those > a) | (one != other)) & (group[those] != group[a])]
        if len(near):
            near = near[coverage.bound(a, near) >= SIMILARITY - 1e-9]
        while len(near := near[group[near] != group[a]]):
            b, near = near[0], near[1:]
            if aligned_similarity(hashes[a], hashes[b]) >= SIMILARITY:
                links.append((rows[a][0], rows[b][0]))
                group[group == group[b]] = group[a]
    return links


@releasing
def _compare(batches):
    """Near pairs between groups, from rows that come sorted by bucket and the two blocks that meet."""
    place, held = None, []
    for batch in batches:
        out = []
        rows = zip(*(batch.column(c).to_pylist() for c in ("bucket", "one", "other", "key", "root", "block")))
        for _, texts in in_pieces(batch.column("text")):
            shingles = Shingles(texts)
            for begin, end, (*at, key, root, block) in zip(shingles.first, shingles.first[1:], rows):
                if at != place:
                    out += _joining(held, *place[1:]) if held else []
                    place, held = at, []
                held.append((key, root, block, shingles.hashes[begin:end]))
        yield _pairs_batch(out)
    yield _pairs_batch(_joining(held, *place[1:]) if held else [])


def _between_groups(members: DataFrame, roots: DataFrame, texts: DataFrame) -> DataFrame:
    """Near pairs (a, b) that join different groups of texts with a common sketch."""
    sizes = texts.select("key", F.length("text").alias("size"))
    rows = members.select("key", "bucket").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    # Two texts alone were aligned already. Sketches with the same texts need one comparison.
    same = [F.bit_xor(F.xxhash64(F.lit(seed), "key")).alias(f"same_{seed}") for seed in (1, 2)]
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / CROWD, F.sum("size") / CROWD_CHARACTERS)).alias("blocks")
    mixed = (F.min("root") != F.max("root")) & (F.count(F.lit(1)) > 2)
    crowds = rows.join(sizes, "key").groupBy("bucket").agg(blocks, mixed.alias("mixed"), *same)
    crowds = stored(crowds.where("mixed").dropDuplicates(["same_1", "same_2"]).select("bucket", "blocks"), "crowds")

    rows = rows.join(crowds, "bucket").withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))
    rows = rows.withColumn("to", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    place = ["bucket", F.least("block", "to").alias("one"), F.greatest("block", "to").alias("other")]
    rows = rows.select(*place, "key", "root", "block").join(texts, "key")
    rows = rows.repartition("bucket", "one", "other").sortWithinPartitions("bucket", "one", "other")
    return rows.mapInArrow(_compare, "a binary, b binary")


def near_groups(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate texts: ``key`` (see ``text_key``) and ``root``, for grouped texts only."""
    limit_batches(docs.sparkSession)
    keyed = docs.select(
        text_key(F.col("text")).alias("key"), F.xxhash64("doc_id").alias("row"), F.coalesce("text", F.lit("")).alias("text")
    )
    schema = "key binary, row bigint, buckets array<bigint>, sampled binary"
    sketched = stored(keyed.mapInArrow(_sketch_rows, schema).dropDuplicates(["key"]), "sketches")

    following = F.element_at("buckets", (F.col("pos") + 1) % SKETCHES + 1)
    members = sketched.where("buckets[0] <> 0").select("key", "buckets", F.posexplode("buckets").alias("pos", "bucket"))
    members = members.select("key", "bucket", following.alias("next"))
    common = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    part = F.pmod(F.xxhash64("next"), F.ceil(F.col("n") / BLOCK))
    members = stored(members.join(common, "bucket").select("key", "bucket", part.alias("part")), "members")

    # The texts of all candidates are fetched once, each from the one row that stands for its
    # copies: joining by row spreads the copies of a common text over all tasks.
    wanted = stored(sketched.join(members, "key", "left_semi").select("key", "row"), "wanted")
    texts = keyed.join(wanted, ["key", "row"], "left_semi").groupBy("key").agg(F.first("text").alias("text"))
    texts = stored(texts, "texts")

    rows = members.join(sketched.select("key", "sampled"), "key").select("bucket", "part", "key", "sampled")
    rows = rows.repartition("bucket", "part").sortWithinPartitions("bucket", "part")
    pairs = stored(rows.mapInArrow(_links, "a binary, b binary").distinct(), "pairs")
    near = stored(_aligned(pairs, texts).where("near").select("a", "b"), "aligned")
    roots = connected(near).withColumnsRenamed({"node": "key"})
    late = stored(_between_groups(members, roots, texts), "late")
    return connected(near.unionByName(late)).withColumnsRenamed({"node": "key"})


def _grouped_texts(docs: DataFrame) -> DataFrame:
    """Every distinct text: ``key``, ``first_id`` (its smallest doc_id), ``copies`` and its group's ``root``."""
    copies = docs.select("doc_id", text_key(F.col("text")).alias("key"))
    texts = copies.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    texts = texts.join(near_groups(docs), "key", "left").withColumn("root", F.coalesce("root", "key"))
    return stored(texts, "groups")


def group_documents(docs: DataFrame) -> DataFrame:
    """The group of every row: doc_id, ``group_id`` (its smallest doc_id) and ``group_size``."""
    copies = docs.select("doc_id", text_key(F.col("text")).alias("key"))
    texts = _grouped_texts(docs)
    groups = texts.groupBy("root").agg(F.min("first_id").alias("group_id"), F.sum("copies").alias("group_size"))
    return copies.join(texts.select("key", "root").join(groups, "root"), "key").select("doc_id", "group_id", "group_size")


def group_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document (doc_id, group_id, group_size)."""
    return group_documents(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with all its columns.

    Groups are told apart by their texts, so ids may be missing or shared.
    """
    order = F.struct(F.col("first_id").isNull(), "first_id", "key")
    first = _grouped_texts(docs).groupBy("root").agg(F.min(order).alias("first"))
    first = first.select(F.col("first.key").alias("first_key"), F.col("first.first_id").alias("first_id"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), text_key(F.col("text")).alias("key"))
    kept = rows.join(first, (F.col("key") == F.col("first_key")) & F.col("id").eqNullSafe(F.col("first_id")), "left_semi")
    return kept.dropDuplicates(["key", "id"]).select("row.*")
