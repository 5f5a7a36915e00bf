"""Licenses given by a tag or by the title of their text, and texts that only mention one."""

from ledgerline.llm import licenses
from tests.llm.rows import documents

FOUND = {
    "SPDX-License-Identifier: MIT": ("MIT", None),
    "// SPDX-License-Identifier: Apache-2.0\n#include <x>": ("Apache", "2.0"),
    "#!/bin/sh\n# SPDX-License-Identifier: GPL-2.0-only\nset -e": ("GPL", "2.0"),
    "/* SPDX-License-Identifier: GPL-3.0-or-later */ int x;": ("GPL-or-later", "3.0"),
    "<!-- SPDX-License-Identifier: BSD-3-Clause -->\n<p>": ("BSD-3-Clause", None),
    "SPDX-License-Identifier: MIT OR Apache-2.0": ("MIT OR Apache", "2.0"),
    "SPDX-License-Identifier: CC-BY-SA-4.0": ("CC-BY-SA", "4.0"),
    "The MIT License (MIT)\n\nCopyright (c) 2024 Example": ("MIT", None),
    "MIT License\n\nCopyright (c) 2024 Example": ("MIT", None),
    "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C)": ("GPL", "3"),
    "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999\n\nCopyright": ("LGPL", "2.1"),
    "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n\nCopyright": ("AGPL", "3"),
    "Apache License\n     Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\nTERMS": ("Apache", "2.0"),
    "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions": ("MPL", "2.0"),
    "BSD 2-Clause License\n\nCopyright": ("BSD-2-Clause", None),
    "Creative Commons Attribution-NonCommercial 4.0 International (CC BY-NC 4.0)\n\nBy": ("CC-BY-NC", "4.0"),
}
MENTIONED = [
    "This file is not under the MIT License (MIT).", "We chose between the MIT License and others.", "The tag SPDX-License-Identifier is missing.",
    "SPDX-License-Identifier: unknown", "Not the GNU General Public License, version 3, but another.", "", None,
]


def test_tags_and_titles(spark):
    got = {r.doc_id: [tuple(x)[:2] for x in r.licenses] for r in licenses.find_licenses(documents(spark, list(enumerate(FOUND)))).collect()}
    assert {text: got[i] for i, text in enumerate(FOUND)} == {text: [found] for text, found in FOUND.items()}


def test_mentions_are_no_licenses(spark):
    got = licenses.find_licenses(documents(spark, list(enumerate(MENTIONED)))).collect()
    assert len(got) == len(MENTIONED) and {r.terms for r in got} == {"none"}
    assert licenses.find_licenses(documents(spark, [])).count() == 0
