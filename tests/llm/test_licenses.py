import textwrap
from pathlib import Path

from roadpulse.llm import licenses
from roadpulse.llm.licenses import KNOWN_TEXTS, licensed_texts


def test_copies_that_say_the_same(spark):
    mit = KNOWN_TEXTS[0][1]
    rows = [(1, mit), (2, "Copyright (c) 2020 A. Person\n" + mit.lower().replace("\n\n", "\r\n").replace('"', "'")), (3, mit + " But not on Sundays."),
            (4, "Some text.\nLicenced under the Apache Licence, version 2.0\n\nMore."), (5, "It is licensed under the Apache License, Version 2.0."),
            (6, "ALL RIGHTS RESERVED"), (6, "ALL RIGHTS RESERVED"), (7, None), (8, ""), (9, " \n\n"), (None, "Released under the MIT license"),
            (10, "Copyright 2021 B")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, line int")
    found = sorted(map(tuple, licensed_texts(docs).collect()), key=str)
    reserved = "LicenseRef-all-rights-reserved"
    assert found == sorted([(1, 0, "MIT"), (2, 0, "MIT"), (4, 2, "Apache-2.0"), (6, 0, reserved), (6, 0, reserved), (None, 0, "MIT")], key=str)
    assert licensed_texts(docs.limit(0)).count() == 0


def test_whole_licenses_with_and_without_heading(spark):
    folder = Path(licenses.__file__).parent / "license_texts"
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "Unlicense"]
    rows = [(name, (folder / f"{name}.txt").read_text()) for name in names]
    body = KNOWN_TEXTS[0][1].removeprefix("MIT License")
    rows += [("MIT", body), ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 A. Person" + body)]
    found = licensed_texts(spark.createDataFrame(rows, "doc_id string, text string")).where("line = 0").collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((name, name) for name, _ in rows)


def test_texts_are_found_at_any_line_width(spark):
    texts = dict(reversed([(name, text) for name, text in licenses.KNOWN_TEXTS if len(text) > 500]))
    rows = [(name, "\n\n".join(textwrap.fill(part, width) for part in text.split("\n\n"))) for name, text in texts.items() for width in (60, 72, 100)]
    rows += [("MIT", "Copyright 2020 A. Person\n" + text) for name, text in rows if name == "MIT"]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    found = licensed_texts(docs).where("line = 0").collect()
    assert len(texts) > 10 and sorted(map(tuple, found)) == sorted((name, 0, name) for name, _ in rows)
    changed = [(name, text[:len(text) // 2] + " never " + text[len(text) // 2:]) for name, text in rows]
    assert licensed_texts(spark.createDataFrame(changed, docs.schema)).where("line = 0").count() == 0
