import random

import pytest

from cdmspark.llm.license_scan import TEMPLATES, Scanner, scan_licenses, words_of

from .helpers import ODD_TEXTS, documents, random_texts

CHANGED = ("Permission is hereby granted, free of any charge, to every person obtaining a copy of "
           "this software and its documentation files (the “Software”), to deal in the Software "
           "without restriction, including the rights to use, copy, modify, merge, publish, "
           "distribute, sublicense, and sell copies of the Software")


def scan(spark, texts):
    return scan_licenses(documents(spark, texts)).collect()


def test_every_template_is_found_where_it_stands(spark):
    names = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    filler = random_texts(len(names), words=200, vocabulary=500)
    found = scan(spark, [f"{f}\n{text} {f}" for f, (_, text) in zip(filler, names)])
    assert [(x.doc_id, x.license, x.coverage) for x in sorted(found, key=lambda x: x.doc_id)] == [
        (i, name, 1.0) for i, (name, _) in enumerate(names)]
    for x in found:
        assert names[x.doc_id][1].startswith(x.notice)
        assert x.start == len(filler[x.doc_id]) + 1 and x.end == x.start + len(x.notice)


def test_changed_words_lower_the_coverage(spark):
    found, = scan(spark, [f"İ {CHANGED} é"])
    assert found.license == "MIT" and 0.8 <= found.coverage < 1


def test_two_notices_and_none(spark):
    two = "Released under the MIT License. Licensed under CC BY-NC 4.0."
    assert [x.license for x in scan(spark, [two, two])] == ["MIT", "CC-BY-NC-4.0"] * 2
    assert scan(spark, [*ODD_TEXTS, "the license of the driver", "MIT"]) == []
    assert scan(spark, []) == []


@pytest.mark.parametrize("version", ["2", "3"])
def test_best_covered_version_wins(spark, version):
    found, = scan(spark, [f"licensed under the GNU General Public License, version {version}."])
    assert found.license == f"GPL-{version}.0"


def test_short_notices_with_one_word_changed_or_left_out(spark):
    short = [(name, words_of(t)) for name, texts in TEMPLATES.items() for t in texts
             if 5 <= len(words_of(t)) <= 12]
    texts = [(name, " ".join([*words[:i], *new, *words[i + 1:]]))
             for name, words in short for i in range(len(words)) for new in ([], ["other"])]
    texts += [("MIT", "Released under MIT License"), ("MIT", "Released under an MIT License")]
    found = {x.doc_id: x for x in scan(spark, [t for _, t in texts])}
    assert len(short) >= 9 and sorted(found) == list(range(len(texts)))
    assert all(x.coverage >= 0.8 for x in found.values())
    assert [found[len(texts) - i].license for i in (2, 1)] == ["MIT", "MIT"]


@pytest.mark.parametrize("text, want", [
    ("Released under the MIT License.\n" * 3, ["MIT"] * 3),
    ("Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0.", ["CC-BY-4.0", "CC-BY-SA-4.0"]),
    ("Licensed under CC BY-SA 4.0. Licensed under CC BY 4.0.", ["CC-BY-SA-4.0", "CC-BY-4.0"]),
    ("Released under MIT License, and the texts released under MIT License.", ["MIT"] * 2),
    ("Licensed under CC BY 4.0, not CC BY-SA 4.0.", ["CC-BY-4.0"]),
    ("Released under the terms of the MIT License.", ["MIT"]),
])
def test_neighbouring_notices_stay_apart(spark, text, want):
    found = sorted(scan(spark, [text]), key=lambda x: x.start)
    assert [x.license for x in found] == want
    assert all(a.end <= b.start for a, b in zip(found, found[1:]))
    assert all(x.notice.count("icense") + x.notice.count("eleased") <= 2 for x in found)


def test_file_headers_name_their_license(spark):
    header = ("you can redistribute it under the terms of the GNU {}General Public License as published "
              "by the Free Software Foundation, either version {} of the License, or any later version")
    kinds = {"GPL-2.0": ("", 2), "GPL-3.0": ("", 3), "LGPL-3.0": ("Lesser ", 3), "AGPL-3.0": ("Affero ", 3)}
    found = scan(spark, [header.format(*k) for k in kinds.values()])
    assert [x.license for x in sorted(found, key=lambda x: x.doc_id)] == list(kinds)


def test_equals_aligning_every_template_everywhere():
    """Notices with up to a fifth of their words changed or left out, and a phrase put in."""
    r, scanner, everywhere = random.Random(2), Scanner(TEMPLATES, 0.8, 1.0), Scanner(TEMPLATES, 0.8, 1.0)
    everywhere.candidates = lambda words: [(t, 0, len(words)) for t in everywhere.templates]
    filler, found = [f"x{i}" for i in range(50)] + ["the", "under", "of", "license"], 0
    for template in [t for texts in TEMPLATES.values() for t in texts] * 6:
        words = words_of(template)
        for i in r.sample(range(len(words)), len(words) // 5):
            words[i] = r.choice(["", "other"])
        if len(words) > 12:
            words.insert(r.randrange(len(words)), " ".join(r.choices(filler, k=r.randrange(9))))
        text = " ".join([*r.choices(filler, k=30), *words, *r.choices(filler, k=30)])
        assert scanner.scan(text) == everywhere.scan(text)
        found += bool(scanner.scan(text))
    assert found > 100


def test_a_long_insertion(spark):
    words = CHANGED.split()
    text = " ".join([*words[:20], *["inserted"] * 40, *words[20:]])
    assert [x.license for x in scan(spark, [text])] == ["MIT"]
    assert scan_licenses(documents(spark, [text]), added=0.2).isEmpty()
