"""Identify a text's language by cross-parsing it against labelled text.

For each language a suffix automaton holds a bounded sample of its labelled text. A text is
parsed against each sample: from where the last phrase ended, the longest piece that occurs
anywhere in the sample is the next phrase. Text in the sample's own language has long
matches and so few phrases. The number of phrases, each at the cost of naming a place in the
sample, is compared between languages, and the cheapest one wins.

The automaton is laid out as a table of (state, letter), so that thousands of text segments
take each step together. Parsing restarts every ``SEGMENT`` characters; the unfinished
phrase at a segment's end costs as much as it is rare in the sample.

Defined results: a text that is null or has no letter is ``und`` with score 0; ties go to
the language that comes first by name; very long texts are read whole; a table without
labelled text gives ``und`` throughout.
"""

import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.running import spread_order
from spokewise.llm.stored import limit_batches

UNKNOWN = "und"
# Bounds of the labelled sample that a language's automaton is built from.
SAMPLE_DOCUMENTS = 200
SAMPLE_CHARACTERS_EACH = 150
SEGMENT = 512
PIECE_CHARACTERS = 2_000_000
# Codes of characters: padding, anything that is no letter, letters of the sample, other letters.
PAD, GAP, FIRST_LETTER = 0, 1, 2
MOST_LETTERS = 90


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([unicodedata.category(chr(i))[0] == "L" for i in range(0x110000)])


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _alphabet(samples: dict[str, str]) -> np.ndarray:
    """A code for every code point; the letters most frequent in the samples have their own."""
    points = _points("".join(samples.values()))
    found, counts = np.unique(points[_letters()[points]], return_counts=True)
    own = found[np.argsort(-counts, kind="stable")][:MOST_LETTERS]
    codes = np.where(_letters(), FIRST_LETTER + len(own), GAP).astype(np.uint8)
    codes[own] = np.arange(FIRST_LETTER, FIRST_LETTER + len(own))
    return codes


class Parser:
    """Counts the phrases of texts against one sample."""

    def __init__(self, codes: np.ndarray, letters: int):
        goes, link, length, ends = [{}], [-1], [0], [0]
        last = 0
        for code in codes.tolist():
            new = len(goes)
            goes.append({}), link.append(0), length.append(length[last] + 1), ends.append(1)
            at = last
            while at >= 0 and code not in goes[at]:
                goes[at][code] = new
                at = link[at]
            if at >= 0:
                to = goes[at][code]
                if length[to] == length[at] + 1:
                    link[new] = to
                else:
                    copy = len(goes)
                    goes.append(dict(goes[to])), link.append(link[to]), length.append(length[at] + 1), ends.append(0)
                    while at >= 0 and goes[at].get(code) == to:
                        goes[at][code] = copy
                        at = link[at]
                    link[to] = link[new] = copy
            last = new
        for state in sorted(range(1, len(goes)), key=length.__getitem__, reverse=True):
            ends[link[state]] += ends[state]
        ends[0] = len(codes)

        # An entry is twice the next state's row, plus one if a phrase ended before this character.
        root = np.zeros(letters, dtype=np.int32)
        for code, to in goes[0].items():
            root[code] = to * letters
        table = np.tile(root * 2 + 1, (len(goes), 1))
        for state, own in enumerate(goes):
            for code, to in own.items():
                table[state, code] = to * letters * 2
        table[0] -= root > 0
        table[:, PAD] = np.arange(len(goes)) * letters * 2
        self.table = table.ravel()
        self.letters = letters
        self.phrase_bits = np.log2(max(len(codes), 2))
        self.rarity = self.phrase_bits - np.log2(np.maximum(ends, 1))

    def bits(self, columns: np.ndarray) -> np.ndarray:
        """The cost of each segment; ``columns`` has the segments' first codes, then the second, ..."""
        state = np.zeros(columns.shape[1], dtype=np.int32)
        phrases = np.zeros(columns.shape[1], dtype=np.int32)
        for codes in columns:
            entry = self.table.take(state + codes)
            phrases += entry & 1
            state = entry >> 1
        return phrases * self.phrase_bits + self.rarity[state // self.letters]


@lru_cache(maxsize=1)
def _model(samples: tuple[tuple[str, str], ...]):
    alphabet = _alphabet(dict(samples))
    letters = int(alphabet.max()) + 1
    return alphabet, [Parser(alphabet[_points(text)], letters) for _, text in samples]


def classify(texts: list[str | None], samples: tuple[tuple[str, str], ...]) -> tuple[list[str], np.ndarray]:
    """Language and score (0 to 1: how much cheaper than the next language) of each text."""
    names = [name for name, _ in samples]
    languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if not names:
        return languages, scores
    alphabet, parsers = _model(samples)
    small = [(t or "").lower() for t in texts]
    start = 0
    while start < len(small):
        stop, held = start, 0
        while stop < len(small) and (stop == start or held + len(small[stop]) <= PIECE_CHARACTERS):
            held += len(small[stop])
            stop += 1
        points = _points("".join(small[start:stop]))
        sizes = np.array([len(t) for t in small[start:stop]])
        begins = np.cumsum(sizes) - sizes
        letters_before = np.concatenate([[0], np.cumsum(_letters()[points])])
        has_letter = letters_before[begins + sizes] > letters_before[begins]

        segments = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(sizes)), segments)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(segments) - segments, segments)
        first = begins[owner] + inner * SEGMENT
        left = np.minimum(sizes[owner] - inner * SEGMENT, SEGMENT)
        codes = np.append(alphabet[points], np.uint8(PAD))
        step = np.arange(SEGMENT)[:, None]
        columns = codes[np.where(step < left, first + step, len(points))]
        bits = np.stack([np.bincount(owner, p.bits(columns), len(sizes)) for p in parsers])
        best = bits.argmin(axis=0)
        for i in np.flatnonzero(has_letter):
            languages[start + i] = names[best[i]]
        ranked = np.sort(bits, axis=0)
        margin = 1 - ranked[0] / np.maximum(ranked[1], 1e-9) if len(names) > 1 else np.ones(len(sizes))
        scores[start:stop] = np.where(has_letter, np.clip(margin, 0, 1), 0)
        start = stop
    return languages, scores


def learn_languages(labelled: DataFrame, seed: int = 5) -> tuple[tuple[str, str], ...]:
    """A bounded sample of each language's text from rows (doc_id, text, lang), by language.

    Takes the first ``SAMPLE_CHARACTERS_EACH`` characters of ``SAMPLE_DOCUMENTS`` random
    documents per language, so what reaches the driver grows only with the number of languages.
    """
    order = Window.partitionBy("lang").orderBy(spread_order(seed, "doc_id"), "doc_id", F.xxhash64("text"))
    usable = labelled.where("lang IS NOT NULL AND length(text) > 0")
    sample = (
        usable.select("lang", F.substring("text", 1, SAMPLE_CHARACTERS_EACH).alias("text"), F.row_number().over(order).alias("place"))
        .where(F.col("place") <= SAMPLE_DOCUMENTS)
        .groupBy("lang")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "text"))), lambda x: x.text), " ").alias("text"))
    )
    return tuple(sorted((row.lang, row.text.lower()) for row in sample.collect()))


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """Add ``language`` (struct of lang and score) to documents, from their text alone."""

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        languages, scores = classify(texts.tolist(), samples)
        return pd.DataFrame({"lang": languages, "score": scores})

    limit_batches(docs.sparkSession)
    return docs.withColumn("language", of(F.col("text")))


def held_out() -> F.Column:
    """A fixed quarter of all ids, from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    samples = learn_languages(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), samples)
    return found.select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score")
    )


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Documents whose text is in one of the labelled languages, with all their columns.

    Without any labelled text, every text with a letter stays.
    """
    samples = learn_languages(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = identify(docs.select(F.struct(*docs.columns).alias("row"), F.col("text")), samples)
    return rows.where(F.col("language.lang") != UNKNOWN).select("row.*")
