from rillflow.llm import licenses

GPL = "This work is licensed under the GNU General Public License, version 3."


def names(text):
    return [f["license"] for f in licenses.find_licenses(text)]


def test_each_template_is_found_as_itself():
    for name, text in licenses.TEMPLATES:
        for around in (text, f"Some words.\n{text}\nMore words here.", f"Copyright 2031 Someone. {text.upper()}"):
            assert names(around) == [name], around


def test_differences_decide():
    found = licenses.find_licenses(GPL.replace("work", "essay"))
    assert [(f["license"], f["missing"], f["added"]) for f in found] == [("GPL-3.0", ["work"], ["essay"])]
    assert names(GPL.replace("3", "2")) == ["GPL-2.0"]
    assert names(GPL.replace("3", "7")) == []
    assert names("They hold a driving licence under no such terms, all rights and duties aside.") == []


def test_common_wordings_are_found():
    header = (
        "This {} is free software; you can redistribute it and/or\n# modify it under the terms of the GNU {} Public\n"
        "# License as published by the Free Software Foundation; either\n# version {} of the License, or (at your option) any later version."
    )
    wordings = {
        "Licensed under the MIT License": "MIT",
        "This project is licensed under the MIT License - see the file LICENSE": "MIT",
        "and the code, released under the terms of the MIT license, is free": "MIT",
        "// SPDX-License-Identifier: MIT": "MIT",
        "Copyright 2031 Acme, all rights reserved": "all-rights-reserved",
        "It is distributed under the Apache License 2.0": "Apache-2.0",
        "Our tools are available under the GNU Affero General Public License v3.0": "AGPL-3.0",
        "licensed under GPLv2": "GPL-2.0",
        header.format("program", "General", "2"): "GPL-2.0-or-later",
        header.format("program", "General", "3"): "GPL-3.0-or-later",
        header.format("library", "Lesser General", "2.1"): "LGPL-2.1-or-later",
        header.format("program", "Affero General", "3"): "AGPL-3.0-or-later",
    }
    assert {text: names(text) for text in wordings} == {text: [name] for text, name in wordings.items()}
    assert names("He works under the general, with a license to fish and all his rights.") == []


def test_parts_of_licenses_are_found():
    parts = {
        "the software is provided 'as is', without warranty of any kind, express or implied, including but not limited to "
        "the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the "
        "authors be liable for any claim, damages or other liability, whether in an action of contract, tort or "
        "otherwise, arising from, out of or in connection with the software or the use or other dealings in the software": "MIT",
        " * 3. Neither the name of the copyright holder nor the names of its\n *    contributors may be used to endorse or "
        "promote products derived\n *    from this software without specific prior written permission.": "BSD-3-Clause",
        "// Distributed under the Boost Software License, Version 1.0. (See the file)": "BSL-1.0",
        "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\n"
        "which is available at some place": "EPL-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
    }
    assert {text: names(text) for text in parts} == {text: [name] for text, name in parts.items()}
    # Words that are typical of notices don't make one.
    assert names("These rules are in the public domain, and we endorse them under no circumstances.") == []


def test_positions_and_wrapped_lines():
    text = f"é first\n{licenses.TEMPLATES[1][1].replace('including', 'including' + chr(10))}\n{GPL}"
    found = licenses.find_licenses(text)
    assert [f["license"] for f in found] == ["MIT", "GPL-3.0"]
    assert text[found[1]["start"] : found[1]["end"]] == GPL[:-1]


def test_long_lines_take_linear_time():
    assert names("word " * 400_000 + "\n" + GPL) == ["GPL-3.0"]


def test_tables(documents):
    rows = [(1, GPL), (None, GPL), (2, None), (3, ""), (4, "licence " * 20000), (5, f"{GPL}\n{GPL}")]
    found = licenses.scan_licenses(documents(rows, licenses="clash")).collect()
    assert sorted((str(r.doc_id), len(r.licenses)) for r in found) == [
        ("1", 1), ("2", 0), ("3", 0), ("4", 0), ("5", 2), ("None", 1)
    ]
    assert licenses.scan_licenses(documents([])).count() == 0


def test_notices_over_tables(spark, tables):
    lines = {"Released under the MIT License.": "MIT", GPL: "GPL-3.0", "All rights reserved.": "all-rights-reserved"}
    lines |= {"Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under the Apache License, Version 2.0.": "Apache-2.0"}
    docs = spark.read.parquet(f"{tables}/sf0.1/documents.parquet").collect()
    expected = sorted((d.doc_id, lines[line]) for d in docs for line in d.text.split("\n") if line in lines)
    found = licenses.license_notices(spark, f"{tables}/sf0.1").collect()
    assert sorted((r.doc_id, r.license) for r in found) == expected
