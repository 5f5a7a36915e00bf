"""License recognition by sentence rules.

Texts are normalised and the places where a sentence may end are marked. A known license sentence that begins
and ends at such places gets an identifier. Places inside it do not matter, because license notices are wrapped
freely and hold marks such as ``;`` and ``v.``. The identifiers of a text, in order, are matched against license
rules. A rule is an ordered sequence of identifiers, so a license whose full text takes several sentences is only
reported when they follow each other in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OR_LATER = (
    "you can redistribute it and or modify it under the terms of the gnu {}general public license as published by the "
    "free software foundation either version <v> of the license or at your option any later version"
)
_CREATIVE_COMMONS = {
    "cc-by": "attribution",
    "cc-by-sa": "attribution sharealike",
    "cc-by-nd": "attribution noderivatives",
    "cc-by-nc": "attribution noncommercial",
    "cc-by-nc-sa": "attribution noncommercial sharealike",
    "cc-by-nc-nd": "attribution noncommercial noderivatives",
}

_GNU = {"gpl": "", "lgpl": "lesser ", "agpl": "affero "}
#: Dates that follow the version in license titles.
_DATES = ("", " june <v>", " <v> june <v>", " <v> november <v>", " february <v>")

#: License tags as they follow ``SPDX-License-Identifier:``, normalised like the sentences.
_TAGS = {
    "mit": "mit-notice",
    "mit or apache <v>": "mit-or-apache",
    "apache <v> or mit": "mit-or-apache",
    "apache <v>": "apache-notice",
    "isc": "isc-grant",
    "bsd 2 clause": "bsd-2",
    "bsd 3 clause": "bsd-3",
    "mpl <v>": "mpl-notice",
    "cc0 <v>": "cc0",
    "unlicense": "unlicense",
    **{f"{kind} <v>{scope}": f"{kind}-notice" for kind in _GNU for scope in ("", " only")},
    **{f"{kind} <v> or later": f"{kind}-or-later" for kind in _GNU},
    **{f"{short.replace('-', ' ')} <v>": short for short in _CREATIVE_COMMONS},
}

#: Titles of license texts, which stand alone.
_TITLES = {
    "mit license": "mit-notice",
    "the mit license": "mit-notice",
    "the mit license mit": "mit-notice",
    "isc license": "isc-grant",
    "apache license version <v>": "apache-notice",
    "apache license version <v> january <v>": "apache-notice",
    "apache license version <v> january <v> http www apache org licenses": "apache-notice",
    "bsd 2 clause license": "bsd-2",
    "bsd 3 clause license": "bsd-3",
    "mozilla public license version <v>": "mpl-notice",
    "cc0 <v> universal": "cc0",
    **{f"gnu {kind}general public license version <v>{date}": f"{name}-notice" for name, kind in _GNU.items() for date in _DATES},
    **{
        f"{start}{full} <v> international{end}": short
        for short, full in _CREATIVE_COMMONS.items()
        for start in ("", "creative commons ")
        for end in ("", " license", " public license", f" {short.replace('-', ' ')} <v>")
    },
}

#: Known sentences, normalised: lower case, only letters, digits, dots inside numbers, and single spaces. A
#: version number is written as <v> and taken from the text.
SENTENCES = {
    **{f"spdx license identifier {tag}": known for tag, known in _TAGS.items()},
    **_TITLES,
    "this is free and unencumbered software released into the public domain": "unlicense",
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "this project is licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software": "mit-condition",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "licensed under the apache license version <v>": "apache-notice",
    "licensed under the apache license version <v> the license": "apache-notice",
    "you may not use this file except in compliance with the license": "apache-condition",
    "this work is licensed under the gnu general public license version <v>": "gpl-notice",
    "licensed under the mit or apache <v> license": "mit-or-apache",
    "licensed under the gnu general public license version <v>": "gpl-notice",
    "licensed under the gnu lesser general public license version <v>": "lgpl-notice",
    "licensed under the gnu affero general public license version <v>": "agpl-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd-names",
    "this source code form is subject to the terms of the mozilla public license v <v>": "mpl-notice",
    "to the extent possible under law the author has waived all copyright and related or neighboring rights to this "
    "work": "cc0",
    "to the extent possible under law the person who associated cc0 with this work has waived all copyright and related "
    "or neighboring rights to this work": "cc0",
    "all rights reserved": "reserved",
    **{
        start + _OR_LATER.format(kind): f"{name}-or-later"
        for kind, name in (("", "gpl"), ("lesser ", "lgpl"), ("affero ", "agpl"))
        for start in ("", "this program is free software ", "this library is free software ")
    },
    **{
        f"{start}licensed under {name}": short
        for short, full in _CREATIVE_COMMONS.items()
        for start in ("", "this work is ")
        for name in (
            short.replace("-", " ") + " <v>",
            f"a creative commons {full} <v> international license",
            f"the creative commons {full} <v> international license",
        )
    },
}

#: Identifier sequence -> (license, terms). A longer sequence is preferred to a shorter one that it contains.
RULES = {
    ("mit-notice",): ("MIT", "permissive"),
    ("mit-grant", "mit-condition"): ("MIT", "permissive"),
    ("isc-grant",): ("ISC", "permissive"),
    ("apache-notice",): ("Apache", "permissive"),
    ("apache-notice", "apache-condition"): ("Apache", "permissive"),
    ("gpl-notice",): ("GPL", "copyleft"),
    ("gpl-or-later",): ("GPL-or-later", "copyleft"),
    ("lgpl-notice",): ("LGPL", "copyleft"),
    ("lgpl-or-later",): ("LGPL-or-later", "copyleft"),
    ("agpl-notice",): ("AGPL", "copyleft"),
    ("agpl-or-later",): ("AGPL-or-later", "copyleft"),
    ("bsd-grant", "bsd-source", "bsd-binary"): ("BSD-2-Clause", "permissive"),
    ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"): ("BSD-3-Clause", "permissive"),
    ("bsd-2",): ("BSD-2-Clause", "permissive"),
    ("bsd-3",): ("BSD-3-Clause", "permissive"),
    ("mit-or-apache",): ("MIT OR Apache", "permissive"),
    ("unlicense",): ("Unlicense", "permissive"),
    ("mpl-notice",): ("MPL", "copyleft"),
    ("cc-by",): ("CC-BY", "permissive"),
    ("cc-by-sa",): ("CC-BY-SA", "copyleft"),
    ("cc-by-nd",): ("CC-BY-ND", "restricted"),
    ("cc-by-nc",): ("CC-BY-NC", "restricted"),
    ("cc-by-nc-sa",): ("CC-BY-NC-SA", "restricted"),
    ("cc-by-nc-nd",): ("CC-BY-NC-ND", "restricted"),
    ("cc0",): ("CC0", "permissive"),
    ("reserved",): ("all-rights-reserved", "restricted"),
}

_VERSION = r"\d+(?:\.\d+)*+"
#: Marks a place where a sentence may end. In a text of its own accord, the character separates paragraphs.
_END = "\u2029"


def normalised(text: Column) -> Column:
    """Lower-case words and numbers, with ``_END`` around the text and wherever a sentence may end.

    These are closing marks, lines without words, and line breaks before a capital. Comment marks at the start
    of a line do not count. A dot inside a number ends nothing. A license tag is a sentence of its own.
    """
    text = F.regexp_replace(text, r"(SPDX-License-Identifier:[^\n*]*+)", "\n$1.\n")
    ends = r"[.!?;:]++(?![\p{L}\p{N}])|\n[^\p{L}\p{N}\n]*+(?:\n|(?=\p{Lu}))"
    marked = F.concat(F.lit(_END), F.regexp_replace(text, ends, _END), F.lit(_END))
    return F.regexp_replace(F.lower(marked), rf"[^\p{{L}}\p{{N}}.{_END}]++|(?<!\d)\.|\.(?!\d)", " ")


def _identifiers(text: Column) -> Column:
    """The identifier and version of every known sentence in a normalised text, in order."""
    gap = f"[ {_END}]++"
    known = "|".join(s.replace(" ", gap).replace("<v>", _VERSION) for s in SENTENCES)
    found = F.regexp_extract_all(text, F.lit(f"{_END} *+({known})(?= *+{_END})"), F.lit(1))
    ids = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])

    def identified(sentence: Column) -> Column:
        plain = F.regexp_replace(sentence, gap, " ")
        version = F.when(ids[plain].isNull(), F.regexp_extract(plain, f" ({_VERSION})", 1)).otherwise("")
        known = F.coalesce(ids[plain], ids[F.regexp_replace(plain, rf"(?<= ){_VERSION}", "<v>")])
        return F.struct(known.alias("id"), version.alias("version"))

    return F.transform(found, identified)


def _matches(identifiers: Column) -> Column:
    """Rules in an ordered identifier sequence, each at its place, without those inside a longer match."""
    rules = sorted(RULES.items(), key=lambda r: len(r[0]), reverse=True)
    at_each_place = F.transform(
        identifiers,
        lambda _, i: F.coalesce(
            *[
                F.when(
                    F.transform(F.slice(identifiers, i + 1, len(ids)), lambda s: s["id"]) == F.array(*map(F.lit, ids)),
                    F.struct(
                        i.alias("first"),
                        (i + len(ids)).alias("end"),
                        F.lit(name).alias("license"),
                        F.get(identifiers, i)["version"].alias("version"),
                        F.lit(terms).alias("terms"),
                    ),
                )
                for ids, (name, terms) in rules
            ]
        ),
    )
    return F.filter(at_each_place, lambda m: m.isNotNull())


def find_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``licenses`` (array of license, version, terms) and ``terms`` of every document.

    ``terms`` is the strictest found: restricted, copyleft, permissive, or ``none`` where no rule matches,
    as for null and empty texts. Repeated rows are returned as often as they come, with the same finding;
    no rows give no rows; further columns are ignored.
    """
    read = documents.select("doc_id", _identifiers(normalised(F.col("text"))).alias("ids"))
    matched = read.select("doc_id", _matches(F.col("ids")).alias("matches"))
    licenses = F.array_distinct(
        F.transform(
            F.coalesce("matches", F.array()),
            lambda m: F.struct(m["license"].alias("license"), F.nullif(m["version"], F.lit("")).alias("version"), m["terms"].alias("terms")),
        )
    )
    result = matched.select("doc_id", licenses.alias("licenses"))
    terms = F.col("licenses")["terms"]
    strictest = F.coalesce(
        *[F.when(F.array_contains(terms, t), F.lit(t)) for t in ("restricted", "copyleft", "permissive")], F.lit("none")
    )
    return result.withColumn("terms", strictest)
