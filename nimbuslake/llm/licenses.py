"""Finding licence notices in text.

Templates and texts are reduced to winnowed fingerprints: of every few
consecutive hashes of word triples the smallest is kept, so a shared passage of
``TRIPLE + WINDOW - 1`` words always shares one. An inverted index from
fingerprint to place in a template names the candidates, and a banded alignment
of words around each gives the part of the template that is there, small edits
allowed, and where. The words that tell licences apart, such as name and
version, stand in brackets in a template and must be there unchanged.

Whole licence texts are long and may have passages put in or left out. They are
found by their title, and by the triples that follow it in about their order."""

from __future__ import annotations

import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nimbuslake.llm.arrow import documents, pieces
from nimbuslake.llm.words import NOT_ALNUM, Words, window_names, words_of

TRIPLE, WINDOW, BAND = 3, 2, 6

_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: What notices call a licence.
NAMES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "Apache-1.1": ["Apache License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License, Version 2", "Apache 2.0 License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal"],
} | {
    f"{kind}-{v if '.' in v else v + '.0'}": [f"{name}{w}{x}" for x in {v, v if "." in v else v + ".0"} for w in (", version ", " v", " ")]
    + [f"{kind}{w}{v}" for w in ("v", " v", " ", "-")]
    for kind, v in (("GPL", "2"), ("GPL", "3"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3")) for name in [_GNU[kind]]
} | {
    f"CC-{kind}-{v}": [f"CC {kind} {v}", f"Creative Commons {name} {v} {place} License", f"Creative Commons {name} {v}"]
    for kind, name in _CC.items() for v, place in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
}
FORMS = ["Licensed under [{}]", "Licensed under the [{}]", "Released under the [{}]", "Licensed under the terms of the [{}]",
         "This work is licensed under the [{}]", "This work is licensed under a [{}]"]

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met")
_SOURCE = (": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
           "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
           "disclaimer in the documentation and/or other materials provided with the distribution. ")
_PROGRAM = ("This {what} is free software: you can redistribute it and/or modify it under the terms of the [{name}] as published by the Free "
            "Software Foundation, either [version {v}] of the License, or (at your option) any later version.")

#: Notices and short licences.
TEMPLATES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to [deal in the Software without restriction], including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Apache-2.0": [
        "Licensed under the [Apache License, Version 2.0] (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]."],
    "BSD": [_BSD],
    "BSD-2-Clause": [_BSD + _SOURCE + "[THIS SOFTWARE IS PROVIDED] BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""],
    "BSD-3-Clause": [_BSD + _SOURCE + "3. [Neither the name of] the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."],
} | {
    f"{kind}-{v if '.' in v else v + '.0'}": [_PROGRAM.format(what=what, name=_GNU[kind], v=v)]
    for kind, v, what in (("GPL", "2", "program"), ("GPL", "3", "program"), ("LGPL", "2.1", "library"), ("LGPL", "3", "library"), ("AGPL", "3", "program"))
}

#: Titles of whole licence texts and the files that have them. That of the
#: Affero licence is the general one's but for a few paragraphs.
TEXTS = {
    "GPL-2.0": ("GNU General Public License Version 2", "GPL-2"), "GPL-3.0": ("GNU General Public License Version 3", "GPL-3"),
    "AGPL-3.0": ("GNU Affero General Public License Version 3", "GPL-3"),
    "LGPL-2.1": ("GNU Lesser General Public License Version 2.1", "LGPL-2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License Version 3", "LGPL-3"), "MPL-2.0": ("Mozilla Public License Version 2.0", "MPL-2.0"),
    "Apache-2.0": ("Apache License Version 2.0", "Apache-2.0"), "CC0-1.0": ("CC0 1.0 Universal", "CC0-1.0"),
}


class Template(NamedTuple):
    license: str
    words: list[int]
    exact: list[list[int]]  #: phrases that must be there unchanged


def winnowed(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a sequence of words and the places of their triples. A
    sequence with few triples gives the smallest of them."""
    triples = window_names(names, TRIPLE)
    if not len(triples):
        return triples, np.empty(0, np.int64)
    width = min(WINDOW, len(triples))
    views = np.lib.stride_tricks.sliding_window_view(triples, width)
    at = np.unique(np.arange(len(views)) + views.argmin(axis=1))
    return triples[at], at


def align(words: list[int], template: list[int], shift: int) -> tuple[int, int, int]:
    """(matched words, first, end) of the best alignment of the whole template
    within ``BAND`` words of the diagonal ``shift``. A match scores 1; a word
    left out or put in costs 1/2."""
    empty = (0.0, 0, -1, -1)  # score, matches, first, end
    row = {d: empty for d in range(-BAND, BAND + 1)}
    best = empty
    for i, word in enumerate(template):
        new = {}
        for d in range(-BAND, BAND + 1):
            j = i + shift + d
            score, n, first, end = row[d]  # both one on
            if 0 <= j < len(words) and words[j] == word:
                here = (score + 1, n + 1, j if first < 0 else first, j + 1)
            else:
                here = (score - 0.5, n, first, end)
            for other in (row.get(d + 1), new.get(d - 1)):  # template word left out, text word put in
                if other and other[0] - 0.5 > here[0]:
                    here = (other[0] - 0.5, *other[1:])
            new[d] = max(here, empty)
            best = max(best, here)
        row = new
    return best[1:]


def _names(text: str) -> np.ndarray:
    return words_of(pa.array([text], pa.large_string()), NOT_ALNUM, lower=True).name


def _whole_texts() -> list[tuple[str, str, str]]:
    """(licence, title, text) of each whole licence text."""
    folder = Path(__file__).parent / "license_texts"
    return [(name, title, (folder / f"{file}.txt").read_text("utf-8")) for name, (title, file) in TEXTS.items()]


def _index() -> tuple[list[Template], np.ndarray, list[list[tuple[int, int]]]]:
    rows = [(name, t) for name, texts in TEMPLATES.items() for t in texts]
    rows += [(name, form.format(n)) for name, called in NAMES.items() for n in called for form in FORMS]
    rows += [(name, f"[SPDX-License-Identifier: {name}{end}]") for name in NAMES for end in ("", "-only", "-or-later")[:3 if "GPL" in name else 1]]
    templates, index = [], {}
    for k, (name, text) in enumerate(rows):
        parts = [_names(part) for part in re.split(r"[][]", text)]
        names, edges = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        templates.append(Template(name, names.tolist(), [p.tolist() for p in parts[1::2]]))
        triples = window_names(names, TRIPLE)  # all of them: a text's fingerprint may be any
        for at, f in enumerate(triples.tolist()):
            # what many short notices begin with names none of them
            if len(names) > 20 or any(a < at + TRIPLE and at < b for a, b in zip(edges[1::2], edges[2::2], strict=False)):
                index.setdefault(f, []).append((k, at))
    for title, _ in TEXTS.values():  # leads to whole texts, which are no templates
        for f in window_names(_names(title), TRIPLE).tolist():
            index.setdefault(f, []).append((-1, 0))
    keys = np.array(sorted(index), np.uint64)
    return templates, keys, [index[int(f)] for f in keys]


def _phrase_at(words: Words, a: int, b: int, phrase: list[int]) -> list[int]:
    """Where ``phrase`` stands in words a to b. A version that goes on ("2" in "2.1") is another one."""
    names, n = words.name[a:b], len(phrase)
    if len(names) < n:
        return []
    at = a + np.flatnonzero(np.logical_and.reduce([names[k:len(names) - n + 1 + k] == np.uint64(w) for k, w in enumerate(phrase)]))
    tail = lambda p: words.data[int(words.end[p + n - 1]) - 1:int(words.end[p + n - 1]) + 2].tobytes()
    return [int(p) for p in at if not re.fullmatch(rb"\d\.\d", tail(p))]


def _whole(words: Words, a: int, b: int, texts: list[tuple[str, list[int], np.ndarray]], least: float) -> list[tuple]:
    """Whole licence texts in words a to b, in the form of ``_notices``."""
    found = []
    for name, title, triples in texts:
        n = len(triples) + TRIPLE - 1
        if b - a < least * n:
            continue
        order = np.argsort(triples, kind="stable")
        for start in _phrase_at(words, a, b, title):
            own = window_names(words.name[start:min(b, start + n + n // 4)], TRIPLE)
            slot = order[np.minimum(np.searchsorted(triples[order], own), len(triples) - 1)]
            near = np.flatnonzero((triples[slot] == own) & (abs(slot - np.arange(len(own))) <= n // 4))
            there = np.flatnonzero(np.isin(triples, own))
            matched = len(np.unique(there[:, None] + np.arange(TRIPLE)))
            if len(near) and matched >= least * n:
                found.append((matched, matched / n, start - a, start - a + int(near[np.argmax(slot[near])]) + TRIPLE, name))
    return found


def _notices(words: Words, doc: int, hits: list[tuple[int, int, int]], templates: list[Template], texts, least: float) -> list[tuple]:
    """The notices around a text's hits (template, shift, place); of overlapping ones the longest stays."""
    a, b = int(words.first[doc]), int(words.first[doc + 1])
    names = words.name[a:b].tolist()
    found, done = _whole(words, a, b, texts, least), set()
    for k, shift, _ in hits:
        if k < 0 or (k, (shift - a) // BAND) in done:
            continue
        done.add((k, (shift - a) // BAND))
        template = templates[k]
        matched, first, end = align(names, template.words, shift - a)
        if matched >= least * len(template.words) and all(_phrase_at(words, a + first, a + end, p) for p in template.exact):
            found.append((matched, matched / len(template.words), first, end, template.license))
    kept: list[tuple] = []
    for notice in sorted(found, key=lambda x: (-x[0], -x[1], x[2], x[4])):
        if all(notice[3] <= o[2] or o[3] <= notice[2] for o in kept):
            kept.append(notice)
    return sorted(kept, key=lambda x: x[2])


def license_notices(docs: DataFrame, least_coverage: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each notice: ``doc_id``, ``license``, the ``coverage`` of the
    template, and ``start`` and ``end`` in characters (end excluded). Texts
    without a notice, null and empty ones among them, have no row."""
    kind = docs.schema[doc_id].dataType.simpleString()
    whole = _whole_texts()

    def run(batches):
        templates, keys, places = _index()
        texts = [(name, _names(title).tolist(), window_names(_names(t), TRIPLE)) for name, title, t in whole]
        for rows in pieces(batches, text):
            words = words_of(rows.column(text), NOT_ALNUM, lower=True)
            fingerprints, at = winnowed(words.name)
            slot = np.minimum(np.searchsorted(keys, fingerprints), len(keys) - 1)
            hits: dict[int, list] = {}
            for f, place in zip(slot[keys[slot] == fingerprints], at[keys[slot] == fingerprints], strict=True):
                doc = int(np.searchsorted(words.first, place, "right")) - 1
                hits.setdefault(doc, []).extend((k, int(place) - t, int(place)) for k, t in places[f])
            owner, out = [], []
            for doc, own in hits.items():
                for _, coverage, first, end, name in _notices(words, doc, own, templates, texts, least_coverage):
                    start, stop = (int(words.start[words.first[doc] + first]), int(words.end[words.first[doc] + end - 1]))
                    length = lambda x, y: len(words.data[x:y].tobytes().decode())
                    begin = length(words.begin[doc], start)
                    owner.append(doc)
                    out.append((name, coverage, begin, begin + length(start, stop)))
            columns = list(zip(*out, strict=True)) or [(), (), (), ()]
            types = (pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows.column(doc_id).take(pa.array(owner, pa.int32())), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=["doc_id", "license", "coverage", "start", "end"])

    return docs.select(doc_id, text).mapInArrow(run, f"doc_id {kind}, license string, coverage double, start bigint, end bigint")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All licence notices in the documents."""
    return license_notices(documents(spark, tables_dir))
