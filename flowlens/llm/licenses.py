"""Find licence notices in texts: MinHash bands retrieve them, exact containment confirms them.

Each text is covered by overlapping windows, long enough that a notice lies
wholly in at least one. Notice and window are reduced to ``BANDS`` minimum
hashes of their word shingles, one for a band. A window that holds a notice's
shingles, at most as many others and 80 % of the notice, agrees with it in at
least one of 48 bands with a probability above 0.999999. A band can only agree
where the notice's own minimum occurs, so other windows need no hashing.
"""

from __future__ import annotations

import bisect
import string
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.texts import U, hash_spans, map_batches, mix, shingle_hashes, whole_text, word_spans

BANDS = 48
WORDS = 5
#: Wordings of notices that one scan takes at most; they are sent to every task.
MOST_NOTICES = 10_000

#: Short notices by which texts and source files state their licence.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}

#: Names under which texts refer to a licence, by its SPDX identifier. ``GPL``, ``LGPL`` and ``BSD`` are those of any version.
TITLES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSD": ["BSD License", "BSD-style License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "Eclipse Public License v2.0", "Eclipse Public License 2.0"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
    "CC0-1.0": ["CC0 1.0", "CC0", "CC0 1.0 Universal"],
}
for _short, _long, _versions in (
    ("GPL", "General", ("2", "3")),
    ("LGPL", "Lesser General", ("2.1", "3")),
    ("AGPL", "Affero General", ("3",)),
):
    for _v in _versions:
        _full = _v if "." in _v else f"{_v}.0"
        _ends = [f"{sep}{v}" for sep in (" version ", " v", " ") for v in dict.fromkeys((_v, _full))]
        TITLES[f"{_short}-{_full}"] = [
            *(f"{name}{end}" for name in (f"GNU {_long} Public License", f"GNU {_short}", _short) for end in _ends),
            f"{_short}v{_v}",
            f"{_short}-{_full}",
        ]
for _short, _long in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _v in ("2.0", "2.5", "3.0", "4.0"):
        TITLES[f"CC-{_short}-{_v}"] = [f"CC {_short} {_v}", f"CC-{_short} {_v}", f"CC-{_short}-{_v}", f"Creative Commons {_long} {_v}"]

#: Last words of a reference that are compared: of so few, each must agree, also the version.
REFERENCE_WORDS = 8
#: How a sentence or a file header refers to a licence by its name.
REFERENCES = ["under the {}", "under {}", "under a {}", "under the terms of the {}", "under the terms of {}", "subject to the terms of the {}"]

_FSF = "terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License"
#: Headers of source files. Those of the GNU licences are cut to the words that tell kind and version.
HEADERS = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
        "the specific language governing permissions and limitations under the License."
    ],
    "BSD": ["governed by a BSD-style license that can be found in the LICENSE file"],
    "MIT": ["governed by an MIT-style license that can be found in the LICENSE file"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0. See accompanying file LICENSE_1_0.txt"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ],
    "GPL-2.0": [_FSF.format("General", "2"), "under the terms of version 2 of the GNU General Public License"],
    "GPL-3.0": [_FSF.format("General", "3"), "under the terms of version 3 of the GNU General Public License"],
    "LGPL-2.1": [_FSF.format("Lesser General", "2.1")],
    "LGPL-3.0": [_FSF.format("Lesser General", "3")],
    "AGPL-3.0": [
        _FSF.format("Affero General", "3"),
        "your modified version must prominently offer all users interacting with it remotely through a computer network",
    ],
}

_SEEDS = mix(np.arange(1, BANDS + 1, dtype=U))
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(string.punctuation.encode())] = True
SCHEMA = "doc_id long, notice string, low long, high long, containment double"


def known_notices() -> dict[str, list[str]]:
    """All wordings of common licences: sentences, SPDX tags, file headers and the full texts in ``license_texts``."""
    found = {name: [text] for name, text in NOTICES.items()}
    for name, titles in TITLES.items():
        wordings = found.setdefault(name, [])
        references = [reference.format(title).split() for title in titles for reference in REFERENCES]
        wordings += [" ".join(words[-REFERENCE_WORDS:]) for words in references]
        wordings += [f"SPDX-License-Identifier: {name}{end}" for end in ("", "-only", "-or-later")]
    for name, headers in HEADERS.items():
        found[name] += headers
    for file in resources.files("flowlens.llm").joinpath("license_texts").iterdir():
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text("utf-8"))
    return found


def _minima(shingles: np.ndarray) -> np.ndarray:
    """For each band the shingle with the smallest hash."""
    return shingles[mix(shingles[None] ^ _SEEDS[:, None]).argmin(axis=1)]


def _bare_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash without the punctuation around it, first and last-plus-one byte, and each text's first word.

    Words of punctuation only, such as comment marks, are left out.
    """
    joined, starts, ends, firsts = word_spans(texts)
    solid = np.flatnonzero(~_PUNCTUATION[joined])
    low = np.searchsorted(solid, starts)
    high = np.searchsorted(solid, ends)
    keep = high > low
    words = hash_spans(joined, solid[low[keep]], solid[high[keep] - 1] + 1)
    return words, starts[keep], ends[keep], np.append(0, np.cumsum(keep))[firsts]


def scan(docs: DataFrame, notices: dict[str, str | list[str]], containment: float = 0.8) -> DataFrame:
    """Places in whole texts that hold at least ``containment`` of a notice's five-word shingles.

    A notice may have several wordings. Returns one row for each place:
    ``doc_id``, the notice's name, the first and last-plus-one byte of the
    matching words, and the exact containment. Case and the punctuation around
    words do not matter. Places of the same notice that overlap are one: the
    best of a wording, and the longest of several. Notices that share most of
    their words, such as two versions of a licence, may both be found in one
    place; the containment tells which fits. A null, empty or short text has
    none; nor has a notice without words. Repeated rows are scanned like any
    others, and other columns ignored.
    """
    wordings = {(name, w) for name, texts in notices.items() for w in ([texts] if isinstance(texts, str) else texts)}
    if len(wordings) > MOST_NOTICES:
        raise ValueError(f"at most {MOST_NOTICES} notices for one scan")
    by_width: dict[int, list] = {}
    seen = set()
    for name, text in sorted(wordings):
        words = _bare_words([text.encode()])[0]
        if len(words) and (name, words.tobytes()) not in seen:
            seen.add((name, words.tobytes()))
            width = min(WORDS, len(words))
            shingles, place, times = np.unique(shingle_hashes(words, width), return_index=True, return_counts=True)
            order = shingles[times == 1], place[times == 1]
            by_width.setdefault(width, []).append((name, shingles, _minima(shingles), order))
    known = [(width, found, *_index([m for _, _, m, _ in found])) for width, found in by_width.items()]

    def run(batch: pa.RecordBatch) -> pa.Table | None:
        texts, ids = batch["text"].to_pylist(), batch["doc_id"].to_pylist()
        words, starts, ends, firsts = _bare_words(texts)
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        places: dict[tuple[int, str], list] = {}
        for width, found, maybe, minima, owners in known:
            if len(words) < width:
                continue
            rows = shingle_hashes(words, width)
            hits = np.flatnonzero(maybe[rows & U(len(maybe) - 1)])
            first, last = (np.searchsorted(minima, rows[hits], side) for side in ("left", "right"))
            at = np.repeat(hits, last - first)
            which = owners[np.repeat(last - np.cumsum(last - first), last - first) + np.arange(len(at))]
            order = np.argsort(which, kind="stable")
            at, which = at[order], which[order]
            for own in np.unique(which):
                name, shingles, least, own_order = found[own]
                mine = at[np.searchsorted(which, own) : np.searchsorted(which, own, "right")]
                for k, low, high, part in _places(rows, mine, firsts, width, shingles, least, own_order, containment):
                    place = int(starts[low] - begins[k]), int(ends[high + width - 1] - begins[k])
                    places.setdefault((k, name), []).append((*place, part))
        out = [(ids[k], name, *place) for (k, name), found in places.items() for place in _longest(found)]
        if not out:
            return None
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
        names = ["doc_id", "notice", "low", "high", "containment"]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return map_batches(texts, run, SCHEMA)


def _index(minima: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A table of the low bits that any notice's minima have, then all minima in order and the notice of each."""
    minima = [np.unique(m) for m in minima]
    owners, values = np.repeat(np.arange(len(minima)), [len(m) for m in minima]), np.concatenate(minima)
    maybe = np.zeros(1 << (64 * len(values)).bit_length(), bool)
    maybe[values & U(len(maybe) - 1)] = True
    order = np.argsort(values, kind="stable")
    return maybe, values[order], owners[order]


def _longest(places: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """Places (low, high, containment) without those that overlap a longer one."""
    kept: list[tuple[int, int, float]] = []
    for place in sorted(places, key=lambda p: (p[0] - p[1], -p[2], p[0])):
        at = bisect.bisect(kept, place)
        if (not at or kept[at - 1][1] <= place[0]) and (at == len(kept) or place[1] <= kept[at][0]):
            kept.insert(at, place)
    return kept


def _copies(window: np.ndarray, at: np.ndarray, size: int, order: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """The notice's shingles at ``at``, cut where the text goes back by half the notice or more: there a new copy begins.

    ``order`` has the shingles that occur once in the notice, sorted, and their places in it.
    """
    single, place = order
    known = at[np.isin(window[at], single)]
    places = place[np.searchsorted(single, window[known])]
    back = np.flatnonzero(places[1:] - places[:-1] <= -(size - 1) / 2) + 1
    return np.split(at, np.searchsorted(at, known[back]))


def _places(rows, hits, firsts, width, shingles, minima, order, containment):
    """(text, first shingle, last shingle, containment) of each place of one notice; its minima occur at ``hits``."""
    size = len(shingles)
    owner = np.searchsorted(firsts, hits, side="right") - 1
    best: list[tuple[int, int, int, float]] = []
    # Windows of twice the notice, each starting one notice after the last: some window holds any place of it.
    for k, number in {(int(k), int(n)) for k, h in zip(owner, hits) for n in (h // size, h // size - 1)}:
        low = max(int(firsts[k]), number * size)
        high = min(int(firsts[k + 1]) - width + 1, (number + 2) * size)
        window = rows[low:high]
        if len(window) and (_minima(window) == minima).any():
            at = np.flatnonzero(np.isin(window, shingles))
            parts = [(len(np.unique(window[a])) / size, a) for a in _copies(window, at, size, order)]
            found = [(part, a) for part, a in parts if part >= containment]
            # A text in another order is cut too, but is one place as a whole.
            if not found and (part := len(np.unique(window[at])) / size) >= containment:
                found = [(part, at)]
            best += [(k, low + int(a[0]), low + int(a[-1]), part) for part, a in found]
    last = None
    for found in sorted(best):
        if last and found[0] == last[0] and found[1] <= last[2]:
            last = max(last, found, key=lambda f: (f[3], f[1] - f[2]))
            continue
        if last:
            yield last
        last = found
    if last:
        yield last
