from ledgerline.llm import decontamination, licenses, quality_model, quality_rules, url_filter
from tests.llm.rows import ODD, documents, sentence

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def _pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS tokens")


def test_stated_rules(spark):
    # Made-up addresses.
    cases = {
        "http://EXAMPLE.com/en/1?a=://b": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://a.www.example.com/EN/#x": ("a.www.example.com", "/EN/", "com/", "allow"),
        "http://notexample.com": ("notexample.com", "", None, "allow"),
        "ftp://x.net/es/": ("x.net", "/es/", "net/es/", "block"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://h.org?q=/en/": ("h.org", "", None, "allow"),
    }
    got = url_filter.judge_urls(_pages(spark, cases), RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == list(cases.values())
    assert url_filter.judge_urls(_pages(spark, []), RULES).count() == 0


def test_mined_rules_judge_other_sites(spark):
    urls = [f"http://ads.s{i}.net/es/{i}" for i in range(30)] + [f"http://s{i}.com/news/{i}" for i in range(30)]
    urls += ["http://ads.other.org/1", "http://s.org/news/2"]
    got = url_filter.judge_urls(_pages(spark, urls), RULES).orderBy("page_id").collect()
    assert [r.verdict for r in got[-2:]] == ["block", "allow"] and got[-2].rule is None


def _repeat_words(words, n=8):
    windows = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(n)})


def test_text_counts_equal_a_plain_count(spark):
    part = sentence(1, 11)
    texts = [part + " x " + part, " ".join(["a"] * 20), "\n".join([part, "", part, " ", part + "#"]), sentence(2), "$ éè <b>\r\n&", ""]
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(documents(spark, list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
        expected = (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), _repeat_words(words),
        )
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == expected


def test_thresholds_adapt_to_the_source(spark):
    plain = [(i, sentence(i), "en", "a") for i in range(60)]
    tagged = [(100 + i, " ".join(w + "#" for w in sentence(i).split()), "xx", "b") for i in range(60)]
    stray = [(200, tagged[0][1], "en", "a")]
    got = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(documents(spark, plain + tagged + stray)).collect()}
    assert [i for i, kept in got.items() if not kept] == [200]


def test_repeated_words_below_the_fixed_limit_stand_out_in_an_even_source(spark):
    part = sentence(900, 10)
    plain = [(i, sentence(i), "en", "a") for i in range(60)]
    quarter = [(200, f"{part} {sentence(901)} {part}", "en", "a")]
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(documents(spark, plain + quarter)).collect()}
    assert (got[200].n_repeat_words, got[200].n_words, got[200].base_failed) == (20, 80, False)
    assert [i for i, r in got.items() if not r.kept] == [200]


def test_rule_model_learns_and_generalises(spark):
    good = [(i, ". ".join(sentence(10 * i + k, 12) for k in range(4))) for i in range(120)]
    bad = [(200 + i, " ".join(w + "###" for w in sentence(i).split())) for i in range(60)]
    everything = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 200)) for i, _ in good + bad if i % 3], "doc_id long, quality int")
    model = quality_model.train_quality_model(everything, labels)
    scored = quality_model.score_documents(everything, model).select("document.doc_id", "score", "predicted").collect()
    assert all(r.predicted == int(r.doc_id < 200) and 0 <= r.score <= 1 for r in scored)
    assert quality_model.accepted_documents(everything, model).columns == everything.columns


def test_rule_model_without_labels(spark):
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    model = quality_model.train_quality_model(documents(spark, ODD), none)
    assert quality_model.accepted_documents(documents(spark, ODD), model).count() == len(ODD)


def test_tree_paths_become_rules():
    printed = "Tree\n  If (feature 0 <= 1.5)\n   Predict: 0.0\n  Else (feature 0 > 1.5)\n   If (feature 1 <= 2.0)\n    Predict: 1.0\n   Else (feature 1 > 2.0)\n    Predict: 0.0\n"
    low, high = ("a", "<=", 1.5), ("a", ">", 1.5)
    assert quality_model.tree_rules(printed, ("a", "b")) == {(low,), (high,), (high, ("b", "<=", 2.0)), (high, ("b", ">", 2.0))}


def test_licenses(spark):
    texts = {
        1: "Some text. Released under the MIT License.\nMore",
        2: "x\nLicensed under the Apache License, Version 2.0.\nYou may not use this file except in compliance with the License.",
        3: "Licensed under CC BY-NC 4.0. This work is licensed under the GNU General Public License, version 3.",
        4: "The license plate was released.",
        5: None,
    }
    got = {r.doc_id: (r.terms, [(x.license, x.version) for x in r.licenses]) for r in licenses.find_licenses(documents(spark, list(texts.items()))).collect()}
    assert got == {
        1: ("permissive", [("MIT", None)]),
        2: ("permissive", [("Apache", "2.0")]),
        3: ("restricted", [("CC-BY-NC", "4.0"), ("GPL", "3")]),
        4: ("none", []),
        5: ("none", []),
    }
    assert licenses.find_licenses(documents(spark, ODD)).count() == len(ODD)


GNU = """{} is free software{} you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
COMMONS = "This work is licensed under {} Creative Commons Attribution{} 4.0 International License. To view a copy, visit the site."
NOTICES = [
    ("""Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""", "MIT", None),
    ("""Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""", "ISC", None),
    ("""Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at""", "Apache", "2.0"),
    ("This work is licensed under the GNU General Public License, version 3.", "GPL", "3"),
    (GNU.format("This program", ";", "", ";", 2), "GPL-or-later", "2"),
    (GNU.format("This program", ":", "", ",", 3), "GPL-or-later", "3"),
    ("Licensed under the GNU Lesser General Public License, version 3.", "LGPL", "3"),
    (GNU.format("This library", ";", "Lesser ", ";", 2.1), "LGPL-or-later", "2.1"),
    ("Licensed under the GNU Affero General Public License, version 3.", "AGPL", "3"),
    (GNU.format("Example", ":", "Affero ", ",", 3), "AGPL-or-later", "3"),
    (BSD, "BSD-2-Clause", None),
    (BSD + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""", "BSD-3-Clause", None),
    ("""This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""", "MPL", "2.0"),
    (COMMONS.format("a", ""), "CC-BY", "4.0"),
    (COMMONS.format("the", "-ShareAlike"), "CC-BY-SA", "4.0"),
    (COMMONS.format("a", "-NoDerivatives"), "CC-BY-ND", "4.0"),
    (COMMONS.format("a", "-NonCommercial"), "CC-BY-NC", "4.0"),
    (COMMONS.format("the", "-NonCommercial-ShareAlike"), "CC-BY-NC-SA", "4.0"),
    ("This work is licensed under CC BY-NC-ND 4.0", "CC-BY-NC-ND", "4.0"),
    ("""To the extent possible under law, the author has waived all copyright
and related or neighboring rights to this work.""", "CC0", None),
    ("All rights reserved.", "all-rights-reserved", None),
    ("Licensed under the MIT or Apache 2.0 License.", "MIT OR Apache", "2.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense", None),
]


def test_standard_notices_in_any_layout(spark):
    assert {name for _, name, _ in NOTICES} == {name for name, _ in licenses.RULES.values()}
    layouts = [
        lambda lines: "\n".join(lines),
        lambda lines: " ".join(lines),
        lambda lines: "\n".join(" ".join(lines).split(" ")),
        # The copyright line is made up and has no full stop.
        lambda lines: "\n".join(f"# {line}".rstrip() for line in ["Copyright 2024 Example Authors", *lines, "", "import x"]),
        lambda lines: "/*\r\n * " + "\r\n * ".join(["Copyright 2024 Example Authors", *lines]) + "\r\n */\r\nint x;",
    ]
    texts = [layout(notice.split("\n")) for notice, *_ in NOTICES for layout in layouts]
    got = {r.doc_id: [(x.license, x.version) for x in r.licenses] for r in licenses.find_licenses(documents(spark, list(enumerate(texts)))).collect()}
    expected = [[(name, version)] for _, name, version in NOTICES for _ in layouts]
    assert [(texts[i], got[i]) for i in got if got[i] != expected[i]] == []


def test_a_license_named_inside_a_sentence_is_not_given(spark):
    texts = ["This file is not licensed under the MIT License.", "It is not\nlicensed under the MIT License.", "Licensed under the MIT License\nor not."]
    assert {r.terms for r in licenses.find_licenses(documents(spark, list(enumerate(texts)))).collect()} == {"none"}


def test_leaks(spark):
    items = {1: sentence(1, 20) + ". " + sentence(2, 3) + ".", 2: sentence(3, 200) + ".", 3: "Été " + sentence(4, 15), 4: None, 5: ""}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    texts = {
        10: sentence(20, 500) + " " + items[1] + " " + sentence(21, 90), 11: sentence(22, 77) + "\n" + items[2],
        12: items[3].upper(), 13: sentence(1, 9), 14: sentence(23, 3000), 15: " ".join(items[1].split()[:12]) + " " + sentence(24, 50),
    }
    rows = list(texts.items())
    found = decontamination.find_leaks(documents(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(10, 1), (11, 2), (12, 3)}
    clean = decontamination.without_leaks(documents(spark, rows + ODD), benchmark)
    assert clean.count() == 3 + len(ODD) and clean.columns == documents(spark, []).columns
    assert decontamination.find_leaks(documents(spark, rows), benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(documents(spark, []), benchmark).count() == 0


def test_a_changed_word_does_not_hide_a_short_question(spark):
    lengths = (4, 8, 10, 15, 23, 24)
    items = {n: (sentence(n, n), sentence(100 + n, 10)) for n in lengths}
    benchmark = spark.createDataFrame([(n, f"{q}. {a}.") for n, (q, a) in items.items()], "item_id long, text string")
    texts = {}
    for n, (question, answer) in items.items():
        words = question.split()
        for k, middle in enumerate((["changed"], [], [words[n // 2], "added"])):
            edited = " ".join(words[: n // 2] + middle + words[n // 2 + 1 :])
            texts[10 * n + k] = f"{sentence(200 + n, 70)} {edited}. {answer}. {sentence(300 + n, 70)}"
        # The same words far apart are another text.
        texts[10 * n + 3] = " ".join(f"{w} {sentence(400 + i, 3)}" for i, w in enumerate(words)) + f" {answer}."
    found = decontamination.find_leaks(documents(spark, list(texts.items())), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(10 * n + k, n) for n in lengths for k in range(3)}


def test_a_large_benchmark_is_searched_slice_by_slice(spark, monkeypatch):
    benchmark = spark.createDataFrame([(i, sentence(50 + i, 40) + ".") for i in range(12)], "item_id long, text string")
    rows = [(i, f"{sentence(100 + i)} {sentence(50 + i, 40)}." if i % 2 else sentence(200 + i)) for i in range(12)]
    # One id for two texts, of which only one leaks.
    docs = documents(spark, rows + [(1, sentence(300))] + ODD)
    found, clean = decontamination.find_leaks(docs, benchmark).collect(), decontamination.without_leaks(docs, benchmark).collect()
    assert len(found) == 6 and len(clean) == 7 + len(ODD)
    monkeypatch.setattr(decontamination, "SLICE_BYTES", 1000)
    leaks, kept = decontamination.find_leaks(docs, benchmark), decontamination.without_leaks(docs, benchmark)
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(r.doc_id, r.item_id) for r in found}
    assert sorted(map(str, kept.collect())) == sorted(map(str, clean)) and kept.schema == docs.schema
    for result in (leaks, kept):
        assert "MapInArrow" not in result._jdf.queryExecution().optimizedPlan().toString()
