"""Licence texts found in altered form, and notices by their lines."""

from __future__ import annotations

from textwrap import wrap

from aerocast.llm import licenses
from aerocast.llm.queries import document_licenses
from aerocast.session import read_table
from tests.conftest import tables


def test_altered_texts_are_found(spark):
    known = licenses.known_licenses(spark)
    altered = licenses.MIT.upper().replace("<YEAR> <HOLDER>", "2019-2024 A. Person").replace("SUBLICENSE", "sub-licence").replace(",", " ;")
    texts = [altered, licenses.MIT + " And more.", "licensed under the apache licence version 2.0", None, " ", "Copyright 2020 Someone",
             "Some words.\n  Licensed under CC BY-NC 4.0 \nReleased under the MIT License.\nMore words."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: (row.licenses, row.notices) for row in licenses.scan(docs, known).collect()}
    assert found == {
        0: (["MIT"], []), 1: ([], []), 2: ([], ["Apache-2.0"]), 3: ([], []), 4: ([], []), 5: ([], []),
        6: ([], ["CC-BY-NC-4.0", "MIT"]),
    }


def test_each_row_is_judged_alone(spark):
    """Made-up rows without an id or with a shared one, long headings and
    holders, and a licence that is denied."""
    holder = "The Made-Up Company of Many Names " * 12
    bsd = licenses.TEXTS["BSD-3-Clause"]
    assert "COPYRIGHT HOLDERS" in bsd or "COPYRIGHT OWNER" in bsd or "REGENTS" in bsd
    long_holder = bsd.replace("COPYRIGHT HOLDERS AND CONTRIBUTORS", holder.upper()).replace("REGENTS", holder.upper())
    rows = [
        (None, "Released under the MIT License.", [], ["MIT"]), (None, "Nothing to see.", [], []),
        (1, "Licensed under CC BY-NC 4.0", [], ["CC-BY-NC-4.0"]), (1, "Just words.", [], []), (1, licenses.MIT, ["MIT"], []),
        (2, "This is not released under the MIT License", [], []),
        (3, "A title of some length.\n" * 100 + "\n" + licenses.MIT, ["MIT"], []), (4, long_holder, ["BSD-3-Clause"], []),
    ]
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string").repartition(3)
    found = licenses.scan(docs, licenses.known_licenses(spark)).collect()
    assert sorted((repr(row.doc_id), row.licenses, row.notices) for row in found) == sorted((repr(i), a, b) for i, _, a, b in rows)


def test_wrapping_and_headings_do_not_matter(spark):
    headings = ["", "The MIT License (MIT)\n\n", "The ISC License\n\n", "# License\n\n"]
    years = ["Copyright (c) 2020 A. Person\n\n", "© 2019 A. Person\nAll rights reserved.\n\n", "Copyright The Authors\n"]  # made up
    texts = [
        (name, heading + year + "\n".join(wrap(text.partition("<holder>")[2], width)))
        for name, text in (("MIT", licenses.MIT), ("ISC", licenses.ISC))
        for heading in headings for year in years for width in range(40, 100, 7)
    ]
    starts = {line.split()[0].lower() for _, text in texts for line in text.split("\n")[5:] if line}
    assert "copyright" in starts  # also lines of the licence itself
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row.licenses for row in licenses.scan(docs, licenses.known_licenses(spark)).collect()}
    assert found == {k: [name] for k, (name, _) in enumerate(texts)}


def test_common_licences_and_their_notices(spark):
    bsd = licenses.TEXTS["BSD-3-Clause"].replace("the University", "Some Company").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    header = """# Copyright 2020 A. Person
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
import os"""
    gnu = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    whole = [(name, text) for name, text in licenses.TEXTS.items()]
    whole += [("BSD-3-Clause", bsd), ("Apache-2.0", licenses.TEXTS["Apache-2.0"].partition("   APPENDIX")[0])]
    named = [("Apache-2.0", header), ("GPL-3.0", gnu), ("MIT", "// SPDX-License-Identifier: MIT\nint x;"),
             ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy"),
             ("MIT", "/* (c) 2020 A. Person. Released under the MIT license */\nvar x"), ("CC-BY-4.0", "Shared under CC BY 4.0, see there.")]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(whole + named)], "doc_id long, text string")
    found = {row.doc_id: row for row in licenses.scan(docs, licenses.known_licenses(spark)).collect()}
    assert [found[k].licenses for k in range(len(whole))] == [[name] for name, _ in whole]
    assert [found[k + len(whole)].notices for k in range(len(named))] == [[name] for name, _ in named]
    # a licence's own text names no other licence as its terms
    assert all(set(found[k].notices) <= {name} for k, (name, _) in enumerate(whole))


def test_stored_table(spark):
    folder = tables("sf0.01")
    texts = {row.doc_id: row.text for row in read_table(spark, folder, "documents").collect()}
    found = document_licenses(spark, folder).collect()
    assert len(found) == len(texts)
    for row in found:
        lines = {line.strip() for line in texts[row.doc_id].split("\n")}
        assert row.notices == sorted(name for name, notice in licenses.NOTICES.items() if notice in lines)
    assert any(row.notices for row in found)


def test_odd_rows(spark, odd_docs, no_docs):
    known = licenses.known_licenses(spark)
    assert licenses.scan(no_docs, known).count() == 0
    assert licenses.scan(odd_docs, known).count() == odd_docs.count()
    assert licenses.scan(odd_docs, known.limit(0)).count() == odd_docs.count()
