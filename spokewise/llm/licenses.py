"""Find licence notices by how much a licence's text helps to compress them.

Words such as "license" or "hereby" are cues. Where a text has a cue that a template has too,
the words around it are laid against the template, whatever the line breaks; the span that
matches is compressed alone and with the template as a raw zstandard dictionary. A template is
confirmed if it saves enough of the span's bytes and enough of its words are there, so that the
result also says what differs, such as a version number or a holder's name. Case and
punctuation around words play no part in that.

Defined results: null and empty texts have no notices; each notice is reported at its own place,
neighbours included; where templates compete for a place, the one that saves the most bytes
wins, then the first by name; long texts are read whole; repeated rows each give theirs.
"""

import collections
import re
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.stored import limit_batches

# Notices as their licences ask for them, or as they are commonly written.
TEMPLATES = {
    "AGPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "AGPL-short": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    "Apache-short": "Licensed under the Apache License, Version 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "BSD-short": "Released under the BSD License.",
    "BSL": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the Software) to use, reproduce, display, distribute, execute, and transmit the Software",
    "CC-BY": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC": "Licensed under CC BY-NC 4.0.",
    "CC-BY-NC-ND": "Licensed under CC BY-NC-ND 4.0.",
    "CC-BY-NC-ND-full": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    "CC-BY-NC-SA": "Licensed under CC BY-NC-SA 4.0.",
    "CC-BY-NC-SA-full": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "CC-BY-NC-full": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-ND": "Licensed under CC BY-ND 4.0.",
    "CC-BY-ND-full": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "CC-BY-SA": "Licensed under CC BY-SA 4.0.",
    "CC-BY-SA-full": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-short": "Licensed under CC BY 4.0.",
    "CC0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "EPL": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "GPL-short": "This work is licensed under the GNU General Public License, version 3.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "ISC-short": "Released under the ISC License.",
    "LGPL": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "LGPL-short": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    "MIT-short": "Released under the MIT License.",
    "MPL": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Reserved": "All rights reserved.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
CUES = r"(?i)licen[sc]e|hereby|redistribution|reserved|waived|unencumbered"
# A winner must save this share of the span's compressed bytes, and match this share of the template's words.
LEAST_SAVED = 0.3
LEAST_WORDS = 0.6
PUNCTUATION = "\"'`“”‘’()[]<>,.;:*"
FOUND = "doc_id bigint, start int, end int, license string, saved double, wording double, differences string"


@lru_cache(maxsize=256)
def _compressors(templates: tuple[tuple[str, str], ...]):
    raw = lambda text: zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    make = lambda **options: zstandard.ZstdCompressor(level=19, write_content_size=False, **options)
    return make(), [(name, text, make(dict_data=raw(text))) for name, text in sorted(templates)]


def _plain(words: list[str]) -> list[str]:
    return [w.lower().strip(PUNCTUATION) for w in words]


def _cues(words: list[str]) -> list[tuple[int, str]]:
    """Places of cues among words, each with the cue."""
    return [(i, m[0].lower().replace("licence", "license")) for i, w in enumerate(words) if (m := re.search(CUES, w))]


@lru_cache(maxsize=4)
def _laid_out(templates: tuple[tuple[str, str], ...]):
    return [((name, text), _plain(text.split()), _cues(text.split())) for name, text in sorted(templates)]


def _place(words: list[str], want: list[str], begin: int) -> tuple[int, int] | None:
    """Where a template's words lie among a text's, if they start near ``begin``."""
    slack = max(3, len(want) // 3)
    low = max(begin - slack, 0)
    near = words[low : max(begin + len(want) + slack, 0)]
    known = set(near)
    if sum(w in known for w in want) < LEAST_WORDS * len(want):
        return None
    found = SequenceMatcher(None, want, near, autojunk=False).get_matching_blocks()[:-1]
    if sum(m.size for m in found) < LEAST_WORDS * len(want):
        return None
    # Words that differ at either end belong to the notice too.
    first, last = found[0], found[-1]
    end = last.b + last.size + len(want) - last.a - last.size
    return low + max(first.b - first.a, 0), low + min(end, len(near))


def notices(text: str, templates: tuple[tuple[str, str], ...]):
    """Licence notices of a text as (start, end, name, saved, wording, differences), in order."""
    spans = [m.span() for m in re.finditer(r"\S+", text)]
    raw = [text[a:b] for a, b in spans]
    words, cues = _plain(raw), collections.defaultdict(list)
    for at, cue in _cues(raw):
        cues[cue].append(at)
    found = []
    for template, want, own in _laid_out(templates):
        begins = {at - place for place, cue in own for at in cues[cue]}
        for first, last in {p for begin in begins if (p := _place(words, want, begin))}:
            start, end = spans[first][0], spans[last - 1][1]
            if result := judge(text[start:end], (template,)):
                found.append((start, end, *result))
    taken = []
    for notice in sorted(found, key=lambda n: (-n[3] * (n[1] - n[0]), n[2], n[0])):
        start, end = notice[:2]
        # Notices side by side may share a word or two at their ends.
        if all(2 * (min(end, b) - max(start, a)) <= min(end - start, b - a) for a, b, *_ in taken):
            taken.append(notice)
    return sorted(taken)


def _wording(block: str, template: str) -> tuple[float, str]:
    """The share of the template's words found in order in the block, and the edits between them."""
    have, want = block.split(), template.split()
    matcher = SequenceMatcher(None, _plain(want), _plain(have), autojunk=False)
    edits = [(want[a:b], have[c:d]) for kind, a, b, c, d in matcher.get_opcodes() if kind == "replace" or kind == "delete"]
    matched = sum(m.size for m in matcher.get_matching_blocks())
    return matched / len(want), "; ".join(f"{' '.join(a)} -> {' '.join(b)}" for a, b in edits)


def judge(block: str, templates: tuple[tuple[str, str], ...]):
    """The licence of a block as (name, saved, wording, differences), or None."""
    alone, known = _compressors(templates)
    data = block.encode()
    size = len(alone.compress(data))
    ranked = sorted(known, key=lambda t: len(t[2].compress(data)))
    for name, text, compressor in ranked[:3]:
        saved = 1 - len(compressor.compress(data)) / size
        wording, differences = _wording(block, text)
        if saved >= LEAST_SAVED and wording >= LEAST_WORDS:
            return name, saved, wording, differences
    return None


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Licence notices in documents (doc_id, text): a row for each, with its place in code points."""
    known = tuple(templates.items())
    limit_batches(docs.sparkSession)

    def scan(frames):
        for frame in frames:
            found = [
                (doc_id, *result)
                for doc_id, text in zip(frame["doc_id"], frame["text"])
                for result in notices(text, known)
            ]
            yield pd.DataFrame(found, columns=["doc_id", "start", "end", "license", "saved", "wording", "differences"])

    return docs.select("doc_id", "text").where(F.col("text").rlike(CUES)).mapInPandas(scan, FOUND)


def scan_licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with what differs from the licence's usual wording."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
