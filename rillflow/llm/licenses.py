"""Find license notices by how well each license helps to compress a block of text.

The words around those typical of notices form blocks. Every block is compressed with each
license as Zstandard's dictionary, which makes a block that repeats the license smaller. The
licenses are then confirmed word by word, those that save most first: this tells licenses apart
whose wording differs in a version or a clause. A notice counts if its license saves a good share
of its own bytes.
"""

from __future__ import annotations

import difflib
import re
from bisect import bisect_right
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.llm.columns import add_columns
from rillflow.sources.tables import read_table

#: What licenses are called in a sentence, by SPDX identifier.
_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD": ("BSD License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "EPL-1.0": ("Eclipse Public License v1.0", "Eclipse Public License 1.0", "Eclipse Public License, version 1.0"),
    "EPL-2.0": ("Eclipse Public License v2.0", "Eclipse Public License 2.0", "Eclipse Public License, version 2.0"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International License",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International License",),
}
_GNU = (
    ("GPL", "General", "2", "2.0"),
    ("GPL", "General", "3", "3.0"),
    ("LGPL", "Lesser General", "2.1", "2.1"),
    ("LGPL", "Lesser General", "3", "3.0"),
    ("AGPL", "Affero General", "3", "3.0"),
)
for _short, _kind, _version, _full in _GNU:
    _called = f"GNU {_kind} Public License"
    _NAMES[f"{_short}-{_full}"] = tuple(
        dict.fromkeys(
            [f"{_called}{v}" for n in (_version, _full) for v in (f", version {n}", f" v{n}", f" {n}")]
            + [f"{_short}v{_version} License", f"{_short}-{_full} License"]
        )
    )


def _short_notices() -> list[tuple[str, str]]:
    """The words that every sentence naming a license has, whatever is licensed and how."""
    found = []
    for spdx, names in _NAMES.items():
        found += [(spdx, f"under {before}{name}") for name in names for before in ("", "the ", "a ", "the terms of the ")]
        bare = {spdx, spdx.replace("GPL-", "GPLv").removesuffix(".0")} if "GPL" in spdx else {spdx}
        found += [(spdx, f"{before} {name}") for name in sorted(bare) for before in ("licensed under", "license", "SPDX-License-Identifier:")]
    return found


#: Notices and paragraphs of licenses by SPDX identifier, where one exists.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("all-rights-reserved", "All rights reserved."),
    *(
        (
            f"{short}-{full}-or-later",
            f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} "
            f"Public License as published by the Free Software Foundation; either version {version} of the License, or "
            "(at your option) any later version.",
        )
        for short, kind, version, full in _GNU
        if (short, version) != ("GPL", "3")
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MIT",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
    ),
    (
        "MIT",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
        "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
        "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE.",
    ),
    (
        "ISC",
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
        "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
        "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
        "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION "
        "WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ),
    (
        "BSD",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    (
        "BSD",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    (
        "BSD",
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
        "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
        "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
        "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
        "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
        "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
        "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    ),
    (
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    (
        "GPL",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        'and accompanying documentation covered by this license (the "Software") to use, reproduce, display, '
        "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit "
        "third-parties to whom the Software is furnished to do so, all subject to the following:",
    ),
    (
        "EPL-1.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution, and is available at",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "Unlicense",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code "
        "form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
    (
        "Unlicense",
        "In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all "
        "copyright interest in the software to the public domain.",
    ),
    *_short_notices(),
)
#: Words that are aligned with the same word of a template.
_CUE = re.compile(
    r"\b(?:[\w-]*licens\w*|under|rights(?=\s+reserved)|hereby(?=\s+granted)|redistribut\w+|merchantability|endorse"
    r"|copyright(?=\s+notice)|public(?=\s+domain)|distribute(?=\s+this\s+software))\b",
    re.IGNORECASE,
)
#: Words that tell one license from another: these have to be the same.
_NAMING = re.compile(r"\d|^(?:general|lesser|affero|public|mozilla|apache|eclipse|boost|mit|isc|bsd|by|by-.*|attribution.*)$")
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
#: A license has to save this share of a notice's bytes, and may differ in this share of its words.
SAVED, DIFFERENT = 0.2, 0.1
_FOUND = "array<struct<license:string,start:int,end:int,saved:double,missing:array<string>,added:array<string>>>"


#: Lower levels miss the repeats of short notices.
_LEVEL = 9


def _compressor(**options: object) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=_LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False, **options)


class License(NamedTuple):
    """A compressor that knows all texts of a license, and by cue word its texts with the cue's place."""

    name: str
    known: zstandard.ZstdCompressor
    notices: dict[str, list[tuple[list[str], frozenset[str], int]]]


@lru_cache(maxsize=4)
def _prepared(templates: tuple) -> tuple[list[License], int]:
    """The licenses, and the number of words of their longest text."""
    texts, longest = {}, 0
    for name, text in templates:
        texts.setdefault(name, []).append(text.lower())
    licenses = []
    for name, parts in texts.items():
        notices = {}
        for text in sorted(parts, key=len, reverse=True):
            spans = list(_WORD.finditer(text))
            words, starts = [m[0] for m in spans], [m.start() for m in spans]
            longest = max(longest, len(words))
            for cue in _CUE.finditer(text):
                at = bisect_right(starts, cue.start()) - 1
                notices.setdefault(words[at], []).append((words, frozenset(words), at))
        dictionary = zstandard.ZstdCompressionDict("\n".join(parts).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=_LEVEL)
        licenses.append(License(name, _compressor(dict_data=dictionary), notices))
    return licenses, longest


def differences(template: list[str], words: list[str]) -> tuple[list[str], list[str]]:
    """Words of the template that a block lacks, and words it has instead or besides."""
    missing, added = [], []
    for kind, a, b, c, d in difflib.SequenceMatcher(None, template, words, autojunk=False).get_opcodes():
        if kind != "equal":
            missing += template[a:b]
            added += words[c:d]
    return missing, added


def _confirmed(words: list[str], cut: list[str], distinct: frozenset[str]) -> tuple[list[str], list[str]] | None:
    """The differences between a notice and a block, if they are few and name no other license."""
    if cut == words:
        return [], []
    allowed = DIFFERENT * len(words)
    if allowed < 1 or len(distinct.difference(cut)) > allowed:  # then at least as many words are missing
        return None
    missing, added = differences(words, cut)
    return None if len(missing) > allowed or any(map(_NAMING.search, missing + added)) else (missing, added)


def find_licenses(text: str, templates: tuple = TEMPLATES) -> list[dict]:
    """Notices of a text in order, each with its license and the exact differences in wording."""
    found, done = [], 0
    cues = [m.start() for m in _CUE.finditer(text)]
    if not cues:
        return found
    plain, (licenses, longest) = _compressor(), _prepared(templates)
    spans = list(_WORD.finditer(text))
    starts = [m.start() for m in spans]
    ranked, ranked_to = licenses, -1
    for cue in cues:
        at = bisect_right(starts, cue) - 1
        if at < done:
            continue
        if at > ranked_to:
            # A block holds all notices around its cues: one longest notice before the first and after the last.
            ranked_to = at + longest
            last = min(ranked_to + longest, len(spans)) - 1
            block = text[starts[max(0, at - longest)] : spans[last].end()].lower().encode()
            ranked = sorted(licenses, key=lambda license: len(license.known.compress(block)))
        found_here = _best_notice(text, spans, at, done, ranked, plain)
        if found_here:
            done, notice = found_here
            found.append(notice)
    return found


def _best_notice(text: str, spans: list, at: int, done: int, licenses: list[License], plain) -> tuple[int, dict] | None:
    """The notice around the cue word ``at``, of the first license that has one, and the word after it."""
    word = spans[at][0].lower()
    for license in licenses:
        for words, distinct, place in license.notices.get(word, ()):
            first = max(at - place, done)
            cut = [m[0].lower() for m in spans[first : at - place + len(words)]]
            differing = _confirmed(words, cut, distinct)
            if differing is None:
                continue
            start, end = spans[first].start(), spans[first + len(cut) - 1].end()
            block = text[start:end].lower().encode()
            size = len(plain.compress(block))
            saved = 1 - len(license.known.compress(block)) / size
            if saved >= SAVED:
                missing, added = differing
                notice = {"license": license.name, "start": start, "end": end, "saved": saved, "missing": missing, "added": added}
                return first + len(cut), notice
    return None


def scan_licenses(docs: DataFrame, templates: tuple = TEMPLATES, *, text: str = "text") -> DataFrame:
    """Add ``licenses``, the notices found in every whole text (none in a null or empty one)."""

    def compute(texts: pa.Array) -> list:
        return [[find_licenses(t or "", templates) for t in texts.to_pylist()]]

    return add_columns(docs, f"licenses {_FOUND}", compute, text)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for every license notice in the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", F.inline("licenses"))
