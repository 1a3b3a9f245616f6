"""Licence notices in documents, by the Dice coefficient of word pairs with licence templates."""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .batches import keyed_texts, slices, table

LEAST_DICE = 0.8
OPENING = 20
WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")

# (SPDX identifier, wording of a notice or of the licence's grant)
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                   "file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without "
            "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this permission "
            "notice appear in all copies."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are "
                     "permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
                   "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for "
                   "the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                     "License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
]

# The file headers of the GNU licences differ in the name and version alone.
GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the "
              "GNU {name} as published by the Free Software Foundation, {version}. ")
GNU_REST = ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
            "the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more "
            "details. You should have received a copy of the GNU {name} along with this program. If not, see "
            "<https://www.gnu.org/licenses/>.")
for spdx, name, number in (("GPL-2.0", "General Public License", 2), ("GPL-3.0", "General Public License", 3),
                           ("LGPL-3.0", "Lesser General Public License", 3),
                           ("AGPL-3.0", "Affero General Public License", 3)):
    later = f"either version {number} of the License, or (at your option) any later version"
    for which, version in (("only", f"version {number}"), ("or-later", later)):
        TEMPLATES += [(f"{spdx}-{which}", header.format(name=name, version=version))
                      for header in (GNU_HEADER, GNU_HEADER + GNU_REST)]


def full_texts() -> list[tuple[str, str]]:
    """The texts of the licences; of long ones also the opening, of BSD ones also the clauses alone."""
    out = []
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        out.append((path.stem, text))
        if len(words(text)) > 500:
            out.append((path.stem, " ".join(words(text)[:OPENING])))
        if path.stem.startswith("BSD"):
            out.append((path.stem, text[text.index("Redistribution"):text.index("THIS SOFTWARE")]))
    return out


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


class Templates:
    def __init__(self, templates: list[tuple[str, str]], least: float):
        self.least = least
        split = [(name, own) for name, own in ((name, words(text)) for name, text in templates) if len(own) > 1]
        self.ids = {w: k for k, w in enumerate(sorted({w for _, own in split for w in own}))}
        self.size = len(self.ids) + 1
        self.names = [name for name, _ in split]
        pairs = [self.pairs(own) for _, own in split]
        self.lengths = np.array([len(own) for own in pairs])
        # sizes that can reach the least Dice: both ways a share t / (2 - t) of the template's
        self.fewest = np.maximum(1, np.ceil(self.lengths * least / (2 - least) - 1e-9)).astype(int)
        self.longest = self.lengths * (2 - least) / least + 1e-9
        self.known = np.unique(np.concatenate(pairs))
        self.telling = np.zeros(self.size ** 2, bool)
        self.telling[self.known] = True
        self.counts = np.zeros((len(pairs), len(self.known)), np.int32)
        for k, own in enumerate(pairs):
            np.add.at(self.counts[k], np.searchsorted(self.known, own), 1)
        self.there = self.counts > 0

    def pairs(self, own: list[str]) -> np.ndarray:
        """A number for each pair of neighbouring words; unknown words share one."""
        ids = np.array([self.ids.get(w, self.size - 1) for w in own], np.int64)
        return ids[:-1] * self.size + ids[1:]

    def found(self, text: str) -> list[tuple[str, float, int, int]]:
        """(licence, Dice, first word, last word) of the notices of a text, none overlapping."""
        pairs = self.pairs(words(text))
        hits = np.flatnonzero(self.telling[pairs])
        if not len(hits):
            return []
        kinds = np.searchsorted(self.known, pairs[hits])
        there = self.there[:, kinds]
        out = []
        for t in np.flatnonzero(there.sum(axis=1) >= self.fewest).tolist():
            out += self.windows(t, hits[there[t]], kinds[there[t]])
        kept: list[tuple[int, str, float, int, int]] = []
        for new in sorted(out, key=lambda x: (-x[0], -x[2], x[3] - x[4], x[3], x[1])):
            if all(new[4] < k[3] or new[3] > k[4] for k in kept):
                kept.append(new)
        return sorted((k[1:] for k in kept), key=lambda x: x[2])

    def windows(self, t: int, at: np.ndarray, kinds: np.ndarray) -> list[tuple[int, str, float, int, int]]:
        """For each start, the end with the highest Dice with template ``t``, if that is enough.

        ``at`` are the places of the template's pairs in the text.  First comes what a window shares with
        the template less what only one of them has.
        """
        length, fewest = int(self.lengths[t]), int(self.fewest[t])
        stops = np.searchsorted(at, at + self.longest[t])
        starts = np.flatnonzero(stops - np.arange(len(at)) >= fewest)
        if not len(starts):
            return []
        # a pair counts unless the window holds it as often as the template before
        order = np.argsort(kinds, kind="stable")
        often = self.counts[t][kinds[order]]
        same = np.arange(len(at)) - often
        earlier = np.full(len(at), -1)
        full = (same >= 0) & (kinds[order[same]] == kinds[order])
        earlier[order[full]] = order[same[full]]
        out = []
        for k in starts.tolist():
            stop = int(stops[k])
            shared = np.cumsum(earlier[k:stop] < k)
            widths = at[k:stop] - at[k] + 1
            values = 2 * shared / (widths + length)
            last = int(values.argmax())
            if values[last] >= self.least:
                both = int(shared[last])
                out.append((3 * both - int(widths[last]) - length, self.names[t], float(values[last]),
                            int(at[k]), int(at[k + last]) + 1))
        return out


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                    least: float = LEAST_DICE) -> DataFrame:
    """Every licence notice of every document: doc_id, license, dice, start, end (code points).

    A notice is a stretch of text whose word pairs have a Dice coefficient of at least ``least`` with
    a template.  Of overlapping ones that stays which shares most with its template, less what only one
    of them has: a whole licence text wins over its first sentence, and the clauses tell BSD licences
    apart.  A BSD opening without clauses counts as BSD-3-Clause.  NULL and empty texts have none;
    repeated rows are read each.
    """
    known = docs.sparkSession.sparkContext.broadcast(Templates(templates or TEMPLATES + full_texts(), least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                found = known.value.found(text)
                if found:
                    places = offsets(text)
                    rows += [(doc_id, n, d, places[a][0], places[b][1]) for n, d, a, b in found]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.float64(),
                                                                pa.int64(), pa.int64()))],
                    names=["doc_id", "license", "dice", "start", "end"])

    return keyed_texts(docs).mapInArrow(
        run, "doc_id long, license string, dice double, start long, end long")


def offsets(text: str) -> list[tuple[int, int]]:
    """Where each word stands in ``text``, whose lower case may be longer."""
    at = [k for k, c in enumerate(text) for _ in c.lower()]
    return [(at[m.start()], at[m.end() - 1] + 1) for m in WORD.finditer(text.lower())]


def licenses_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices that stand in the documents."""
    return license_notices(table(spark, root, "documents"))
