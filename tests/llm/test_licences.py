import os

import pytest

from carelake.llm import licences


@pytest.fixture(scope="module")
def model(spark, sf_dir):
    return licences.fit_licences(spark.read.parquet(os.path.join(sf_dir, "documents.parquet")))


def test_families_pieces_and_ordinary_text(spark, model):
    lines = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC", "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL",
        "Code: redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:": "BSD",
        "The driver showed a licence to the officer under the bridge.": None, "Of the and in to.": None}
    docs = spark.createDataFrame([(i, f"first line\n{t}\n\nlast") for i, t in enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id: (r.paragraph, r.licence) for r in licences.find_licences(docs, model).collect()}
    assert got == {i: (1, f) for i, f in enumerate(lines.values()) if f}


def test_wrapped_headers(spark, model):
    headers = {
        "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
        "GPL": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
        "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
        "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/."""}
    rows = [(f, h) for f, h in headers.items()]
    rows += [(f + " in a comment", "/*\n" + "\n".join(f" * {line}" for line in h.split("\n")) + "\n */\n\nint x;") for f, h in headers.items()]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string"), model).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == sorted((name, name.split(" ")[0]) for name, _ in rows)


def test_licences_outside_the_families(spark, model):
    lines = ["Licensed under the Eclipse Public License 2.0.", "Licensed under the Open Software License 3.0.",
             "This program is licensed under the GNU Lesser General Public License, version 2.1.",
             "Licensed under the Microsoft Public License, version 1.0."]
    got = licences.find_licences(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.licence for r in got} == dict.fromkeys(range(len(lines)), "unknown")


def test_odd_rows(spark, model):
    said = "Released under the MIT License."
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, said), (4, said), (None, said), (5, "word " * 100_000 + said)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as licence", "2 as features")
    got = [(r.doc_id, r.licence) for r in licences.find_licences(docs, model).collect()]
    assert sorted(got, key=str) == [(4, "MIT"), (4, "MIT"), (5, "MIT"), (None, "MIT")]
    assert licences.find_licences(docs.limit(0), model).count() == 0


def test_matches_plain_search_on_the_corpus(spark, sf_dir, model):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    said = {r.doc_id for r in docs.where("text rlike '(?i)licensed under|mit license'").select("doc_id").collect()}
    assert {r.doc_id for r in licences.find_licences(docs, model).collect()} == said
