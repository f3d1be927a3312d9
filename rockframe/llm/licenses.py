"""Find licence notices in texts by the Dice coefficient over word bigrams."""

from __future__ import annotations

import re
from collections.abc import Sequence
from math import ceil, floor

from pyspark.sql import Column, DataFrame, functions as F

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. ",
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission. ",
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, "
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS "
    "BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
    "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
)


def _gnu(name: str, version: int) -> str:
    """Header that the GNU licences ask for at the start of a file."""
    return (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software "
        f"Foundation, either version {version} of the License, or (at your option) any later version. This program is distributed in the hope that it will be "
        "useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
        f"GNU {name} for more details. You should have received a copy of the GNU {name} along with this program. If not, see <https://www.gnu.org/licenses/>.")


def _gnu_title(name: str, version: str, year: int) -> str:
    return (f"GNU {name} Version {version} Copyright (C) {year} Free Software Foundation, Inc. <https://fsf.org/> Everyone is permitted to copy and "
            "distribute verbatim copies of this license document, but changing it is not allowed.")


#: SPDX identifiers with the notices by which works are put under these licences, the
#: headers of source files, short licences in full, and the openings of long ones.
LICENSE_NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
            "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
            "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
            "Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
            "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
            "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE "
            "OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("BSD-2-Clause", _BSD[0] + _BSD[2]),
    ("BSD-3-Clause", "".join(_BSD)),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may "
                   "obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express "
                   "or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
                "file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, contributes to "
                "the creation of, or owns Covered Software."),
    ("GPL-2.0", _gnu("General Public License", 2)),
    ("GPL-3.0", _gnu("General Public License", 3)),
    ("LGPL-3.0", _gnu("Lesser General Public License", 3)),
    ("AGPL-3.0", _gnu("Affero General Public License", 3)),
    ("GPL-2.0", _gnu_title("General Public License", "2, June 1991", 1991)),
    ("GPL-3.0", _gnu_title("General Public License", "3, 29 June 2007", 2007)),
    ("LGPL-3.0", _gnu_title("Lesser General Public License", "3, 29 June 2007", 2007)),
    ("AGPL-3.0", _gnu_title("Affero General Public License", "3, 19 November 2007", 2007)),
)
#: A text is cut into its lines, and these into sentences where a capital follows an end.
PASSAGE_END = r"\R|(?<=[.!?])[ \t]+(?=\p{Lu})"
_NOT_WORD = r"[^\p{L}\p{N}]+"


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = LICENSE_NOTICES, similarity: float = 0.8) -> DataFrame:
    """Passages that read like a licence notice, with the licence they come closest to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A passage
    is a line or sentence, or several in a row with up to 2 / ``similarity`` - 1
    times the template's words. Texts and templates are lower-cased and reduced to
    letters and digits. A template and a passage match if twice their common
    bigrams make up ``similarity`` of both their distinct bigrams together. Of
    passages that overlap, the one that exceeds this by most bigrams counts.
    Returns a row per match: ``doc_id``, ``passage`` (number of its first line or
    sentence in the text, from 0), ``license``, ``similarity`` and ``notice`` (the
    passage, its lines and sentences joined by line feeds). Equally close templates
    go by identifier. A text that is null or without a notice gives no row;
    repeated rows give theirs each.
    """
    split = [(name, w) for name, text in templates if len(w := re.sub(r"[\W_]+", " ", text.lower()).split()) > 1]
    grams = [(name, sorted({" ".join(g) for g in zip(w, w[1:])}), w) for name, w in split]
    grams.sort(key=lambda t: t[:2])
    if not grams:
        raise ValueError("no template has two words")
    some = _strings(necessary([t[:2] for t in grams], similarity))
    held = (
        # one name for the words, or Spark would derive them anew for every use
        docs.select("doc_id", "text").where(F.exists(F.array(_words("text")), lambda w: F.arrays_overlap(_bigrams(w), some)))
        .withColumn("near", _near(_words("text"), grams, similarity)).where(F.size("near") > 0)
        .withColumn("pieces", F.split("text", PASSAGE_END))
        .withColumn("lines", F.filter(F.transform("pieces", lambda p, k: F.struct(k.alias("k"), _words(p).alias("words"))), lambda x: F.size(x["words"]) > 0))
        .withColumn("found", F.flatten(F.transform("near", lambda t: _matches(t, similarity))))
        .withColumn("match", F.explode(_apart("found"))))
    best = F.array_max(F.transform(
        F.filter("found", lambda m: (m["first"] == F.col("match.first")) & (m["last"] == F.col("match.last"))),
        lambda m: F.struct(m["dice"].alias("dice"), m["order"].alias("order"), m["license"].alias("license"))))
    return held.withColumn("best", best).select(
        "doc_id", F.col("match.first").alias("passage"), "best.license", F.col("best.dice").alias("similarity"),
        F.array_join(F.slice("pieces", F.col("match.first") + 1, F.col("match.last") - F.col("match.first") + 1), "\n").alias("notice"))


def necessary(grams: Sequence[tuple[str, list[str]]], similarity: float) -> list[str]:
    """Bigrams of which every passage that matches some template holds at least one.

    A match lacks at most a certain number of a template's bigrams, so one more
    than that number always includes one it has. Long bigrams are chosen first,
    as other texts seldom hold them, and of these the ones of several templates.
    """
    shared = {g: sum(g in gs for _, gs in grams) for _, gs in grams for g in gs}
    out: set[str] = set()
    for _, gs in grams:
        least = ceil(similarity / (2 - similarity) * len(gs) - 1e-9)
        out.update(sorted(gs, key=lambda g: (g not in out, len(g) < 12, -shared[g], g))[: len(gs) - least + 1])
    return sorted(out)


def _strings(values: Sequence[str]) -> Column:
    return F.split(F.lit("\n".join(values)), "\n")


def _words(text: Column | str) -> Column:
    return F.filter(F.split(F.regexp_replace(F.lower(text), _NOT_WORD, " "), " "), lambda w: w != "")


def _bigrams(words: Column) -> Column:
    return F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))


def _near(words: Column, templates: Sequence[tuple[str, list[str], list[str]]], similarity: float) -> Column:
    """Templates of which the text holds as many bigrams as a match needs."""
    ratio = (2 - similarity) / similarity
    listed = F.array(*(
        F.struct(F.lit(name).alias("license"), F.lit(-k).alias("order"), _strings(gs).alias("grams"), _strings(sorted({*words})).alias("words"),
                 F.lit(ceil(len(gs) / ratio - 1e-9)).alias("least"), F.lit(floor(len(gs) * ratio + 1e-9)).alias("most"),
                 F.lit(floor(len(words) * ratio + 1e-9)).alias("longest"))
        for k, (name, gs, words) in enumerate(templates)))
    known = _strings(sorted({g for _, gs, _ in templates for g in gs}))
    held = F.transform(F.array(words), lambda w: F.array_intersect(_bigrams(w), known))  # few, so each template is compared fast
    return F.flatten(F.transform(held, lambda own: F.filter(listed, lambda t: F.size(F.array_intersect(t["grams"], own)) >= t["least"])))


def _matches(t: Column, similarity: float) -> Column:
    """All runs of lines that match a template. They begin and end with lines that hold a word of it."""
    lines = F.col("lines")
    spots = F.filter(F.transform(lines, lambda x, i: F.when(F.arrays_overlap(x["words"], t["words"]), i)), lambda i: i.isNotNull())

    def run(i: Column, j: Column) -> Column:
        words = F.flatten(F.transform(F.slice(lines, i + 1, j - i + 1), lambda x: x["words"]))
        fits = F.filter(F.array(words), lambda w: (F.size(w) > t["least"]) & ((i == j) | (F.size(w) <= t["longest"])))
        sets = F.transform(fits, lambda w: F.filter(F.array_distinct(_bigrams(w)), lambda g: g.isNotNull()))
        return F.transform(F.filter(sets, lambda g: F.size(g).between(t["least"], t["most"])), lambda g: F.struct(
            F.size(F.array_intersect(g, t["grams"])).alias("common"), (F.size(g) + F.size(t["grams"])).alias("both"),
            lines[i]["k"].alias("first"), lines[j]["k"].alias("last")))

    # every line has a word, so a run has no more lines than it may have words
    runs = F.flatten(F.transform(spots, lambda i, n: F.flatten(F.transform(
        F.filter(F.slice(spots, n + 1, t["longest"]), lambda j: j < i + t["longest"]), lambda j: run(i, j)))))
    scored = F.transform(runs, lambda r: F.struct(
        (2 * r["common"] - similarity * r["both"]).alias("excess"), (2 * r["common"] / r["both"]).alias("dice"), t["order"].alias("order"),
        t["license"].alias("license"), r["first"].alias("first"), r["last"].alias("last")))
    return F.filter(scored, lambda m: m["dice"] >= similarity)


def _apart(found: str) -> Column:
    """The best matches that do not overlap."""
    ends = lambda m: F.struct(m["first"].alias("first"), m["last"].alias("last"))
    return F.aggregate(
        F.sort_array(found, asc=False), F.expr("CAST(array() AS array<struct<first:int,last:int>>)"),
        lambda kept, m: F.when(F.exists(kept, lambda o: (o["first"] <= m["last"]) & (m["first"] <= o["last"])), kept).otherwise(F.concat(kept, F.array(ends(m)))))
