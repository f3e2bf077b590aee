"""License scans: find license texts and notices in documents.

Lines, paragraphs and whole texts are compared with license templates by the
Dice coefficient over their distinct word bigrams: twice the shared ones over
the sum of both counts.  A passage can only reach the threshold for templates
of a similar size, so most templates drop out by size before anything is
compared.  Licenses that fill none of these are found in windows as long as a
template, where many of its bigrams stand together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.arrow_text import byte_table, mix, run_hashes, runs, text_blocks

LEAST_DICE = 0.8


def _gnu_notices(license: str, name: str, version: str, mark: str, short: str) -> list[tuple[str, str]]:
    """The notices that the Free Software Foundation proposes for the heads of files, with and without the warranty."""
    found = [(license, f"This work is licensed under the GNU {name}, version {version}."), (license, f"Licensed under the {short}.")]
    for work in ("program", "library"):
        terms = f"This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation"
        warranty = (f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
                    f"See the GNU {name} for more details. You should have received a copy of the GNU {name} along with this {work}. If not, see <https://www.gnu.org/licenses/>.")
        for which in (f", either version {version} of the License, or (at your option) any later version.", f", version {version} of the License."):
            found += [(license, terms + which), (license, f"{terms}{which} {warranty}")]
    return found


# Notices of common licenses (SPDX identifier, text).  What several licenses share word for word isn't one: it can't tell them apart.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    *_gnu_notices("GPL-3.0", "General Public License", "3", ":", "GPL-3.0"),
    *_gnu_notices("GPL-2.0", "General Public License", "2", ";", "GPL-2.0"),
    *_gnu_notices("LGPL-3.0", "Lesser General Public License", "3", ":", "LGPL-3.0"),
    *_gnu_notices("LGPL-2.1", "Lesser General Public License", "2.1", ";", "LGPL-2.1"),
    *_gnu_notices("LGPL-2.0", "Library General Public License", "2", ";", "LGPL-2.0"),
    *_gnu_notices("AGPL-3.0", "Affero General Public License", "3", ":", "AGPL-3.0"),
]
#: Notices, and whole texts from files named after their licenses.
TEMPLATES = NOTICES + [(file.stem, file.read_text(encoding="utf-8")) for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]

_WORD = byte_table([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])


def _bigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of neighbouring words of the same text, and the bytes where each pair begins and ends."""
    starts, ends, bounds = runs(data, offsets, _WORD)
    words = run_hashes(data, starts, ends)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) else words
    inside = np.ones(len(pairs), bool)
    cuts = bounds[1:-1]
    inside[cuts[(cuts > 0) & (cuts <= len(pairs))] - 1] = False
    return pairs[inside], starts[:-1][inside], ends[1:][inside]


def _passages(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Distinct (start, end) of lines, paragraphs and whole texts.  Lines without words, such as a lone comment sign, count as empty."""
    starts, ends, _ = runs(data, offsets, ~byte_table(b"\n\r"))
    words = np.append(0, np.cumsum(_WORD[data]))
    filled = words[ends] > words[starts]
    line = starts[filled], ends[filled], np.searchsorted(starts[filled], offsets)
    blank = line[1][:-1] + 1 < line[0][1:] if len(line[0]) else np.zeros(0, bool)  # more than one line break follows
    first = np.zeros(len(line[0]), bool)
    first[line[2][:-1][line[2][:-1] < len(first)]] = True
    first[1:] |= blank
    head = np.flatnonzero(first)
    tail = np.append(head[1:], len(first))[:len(head)] - 1
    filled = np.diff(offsets) > 0
    parts = [np.column_stack(line[:2]), np.column_stack([line[0][head], line[1][tail]]), np.column_stack([offsets[:-1], offsets[1:]])[filled]]
    return np.unique(np.concatenate(parts), axis=0)


def _windows(places: np.ndarray, stops: np.ndarray, length: int, least: float) -> Iterator[tuple[int, int, int]]:
    """Windows of `length` pairs with at least `least` of `places`: the first and last of these, and the window's end.

    `stops` has the end of each place's document.  Of windows that begin within one another, the one with the most places counts.
    """
    stop = np.minimum(places + length, stops)
    until = np.searchsorted(places, stop)
    count = until - np.arange(len(places))
    starts = np.flatnonzero(count >= least)
    i = 0
    while i < len(starts):
        rivals = starts[i:np.searchsorted(starts, until[starts[i]])]
        best = rivals[count[rivals].argmax()]
        yield int(places[best]), int(places[until[best] - 1]), int(stop[best])
        i = np.searchsorted(starts, until[best])


def scan_licenses(documents: DataFrame, templates: list[tuple[str, str]] | None = None, id_col: str = "doc_id", text_col: str = "text",
                  least_dice: float = LEAST_DICE) -> DataFrame:
    """One row for each passage of a document that matches a license: its best template's license, `dice`, start and end.

    Places are bytes of the lower-case UTF-8 text.  Words are runs of letters
    and digits, in lower case.  Of templates with equal scores the first one
    counts; of lines, paragraphs and texts within one another that match the
    same license, each has a row.  Windows have one for what these leave over.
    NULL and empty texts have none.
    """
    templates = TEMPLATES if templates is None else templates
    sets, lengths = [], []
    for _, text in templates:
        raw = np.frombuffer(text.lower().encode(), np.uint8)
        bigrams = _bigrams(raw, np.array([0, len(raw)]))[0]
        sets.append(np.unique(bigrams))
        lengths.append(len(bigrams))
    sizes = np.array([len(s) for s in sets], float)
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]))
    holds = np.array([np.isin(known, s) for s in sets], bool).reshape(len(sets), len(known))
    names = pa.array([name for name, _ in templates], pa.string())
    ratio = least_dice / (2 - least_dice)  # the smaller set has at least this share of the larger one's size

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.zeros(1 << 16, bool)
        flags[known >> np.uint64(48)] = True
        lowered = (batch.set_column(batch.schema.get_field_index("_text"), "_text", pc.utf8_lower(batch.column("_text"))) for batch in batches)
        for rows, data, offsets in text_blocks(lowered, "_text"):
            pairs, starts, ends = _bigrams(data, offsets)
            hits = np.flatnonzero(flags[pairs >> np.uint64(48)])
            at = np.minimum(np.searchsorted(known, pairs[hits]), max(0, len(known) - 1))
            hits, at = (hits[known[at] == pairs[hits]], at[known[at] == pairs[hits]]) if len(known) else (hits[:0], at[:0])
            passages = _passages(data, offsets)
            first, last = np.searchsorted(starts, passages[:, 0]), np.searchsorted(ends, passages[:, 1], "right")
            low, high = np.searchsorted(hits, first), np.searchsorted(hits, last)
            found = []

            def best(first: int, last: int, low: int, high: int) -> tuple[int, float]:
                """The best template of the pairs from first to last, with the hits from low to high in them, and its score."""
                size = len(np.unique(pairs[first:last])) if last - first <= 4 * sizes.max() else last - first
                near = np.flatnonzero((sizes >= size * ratio) & (sizes * ratio <= size))
                if not len(near):
                    return 0, 0.0
                dice = 2 * holds[np.ix_(near, np.unique(at[low:high]))].sum(1) / (size + sizes[near])
                return int(near[dice.argmax()]), float(dice.max())

            # Fewer hits than any template needs, or more pairs than repetition could explain: nothing to compare.
            enough, taken = np.zeros(len(passages), bool), np.zeros(len(hits), bool)
            for held, size in zip(holds, sizes):
                count = np.append(0, np.cumsum(held[at]))
                enough |= count[high] - count[low] >= max(1, size * ratio)
            for i in np.flatnonzero(enough).tolist():
                template, dice = best(first[i], last[i], low[i], high[i])
                if dice >= least_dice:
                    found.append((*passages[i], template, dice))
                    taken[low[i]:high[i]] |= holds[template, at[low[i]:high[i]]]

            edges = np.searchsorted(starts, offsets)
            stops = edges[np.searchsorted(edges, hits, "right")] if len(hits) else hits
            windows = []
            for held, size, length in zip(holds, sizes, lengths):
                free = held[at] & ~taken
                for begin, end, stop in _windows(hits[free], stops[free], length, max(1, size * ratio)):
                    a, b = np.searchsorted(hits, (begin, stop))
                    template, dice = best(begin, stop, a, b)
                    if dice >= least_dice:
                        windows.append((dice, end - begin, begin, end, template, a, b))
            for dice, _, begin, end, template, a, b in sorted(windows, reverse=True):
                held = holds[template, at[a:b]]
                if (held & ~taken[a:b]).sum() >= sizes[template] * ratio:
                    taken[a:b] |= held
                    found.append((starts[begin], ends[end], template, dice))
            begins, finishes = (np.array([f[k] for f in found], np.int64) for k in (0, 1))
            doc = np.searchsorted(offsets, begins, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [rows.column("_id").take(pa.array(doc)), names.take(pa.array([f[2] for f in found], pa.int64())), pa.array([f[3] for f in found], pa.float64()),
                 pa.array(begins - offsets[doc]), pa.array(finishes - offsets[doc])], [id_col, "license", "dice", "start", "end"])

    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    return texts.mapInArrow(run, f"`{id_col}` {texts.schema['_id'].dataType.simpleString()}, license string, dice double, start bigint, end bigint")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License texts and notices in the `documents` table."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
