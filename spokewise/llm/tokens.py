"""Token ids of whole text columns by a byte-level BPE vocabulary.

The vocabulary splits text into pieces that never reach from a word over into the white
space after it. So a text falls into units, each the white space before a word and the word,
that are encoded independently. Units recur all the time: each distinct one is encoded once
per process, and a column's ids are put together from them with numpy.
"""

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from spokewise.llm.words import Words

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space beyond ASCII could join with a space next to it; texts that have any are encoded whole.
OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0  -     　]")
# Distinct units that a process remembers before it starts afresh.
REMEMBERED = 100_000


class Encoder:
    def __init__(self, folder: str):
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[int, bytes] = {}

    def _ids(self, unit: bytes) -> bytes:
        return np.array(self.encoding.encode_ordinary(unit.decode("utf-8")), dtype="<u4").tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's begin (one more entry than texts)."""
        words = Words(texts)
        ends = words.ends
        odd = np.array([OTHER_SPACE.search(t) is not None for t in texts.fill_null("").to_pylist()], dtype=bool)
        if odd.any():
            ends = ends[~odd[words.document_of(np.arange(len(ends)))]]
        cut = np.zeros(len(words.data) + 1, dtype=bool)
        cut[ends] = cut[words.offsets] = True
        cuts = np.flatnonzero(cut)
        starts, ends = cuts[:-1], cuts[1:]
        distinct, first, each = np.unique(words.byte_hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        data = words.data.tobytes()
        parts = []
        for key, at in zip(distinct.tolist(), first.tolist()):
            ids = self.known.get(key)
            if ids is None:
                ids = self.known[key] = self._ids(data[starts[at] : ends[at]])
            parts.append(ids)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        begins = np.cumsum(sizes) - sizes
        counts = sizes[each]
        before = np.concatenate([[0], np.cumsum(counts)])
        place = np.repeat(begins[each] - before[:-1], counts) + np.arange(before[-1])
        ids = np.frombuffer(b"".join(parts), dtype="<u4")[place]
        return ids, before[np.searchsorted(starts, words.offsets)]


@lru_cache(maxsize=1)
def encoder(folder: str | None = None) -> Encoder:
    """This process's encoder; the folder of vocabularies defaults to the one TOKENIZER_DIR names."""
    return Encoder(folder or os.environ["TOKENIZER_DIR"])
