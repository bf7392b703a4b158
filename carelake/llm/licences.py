"""Licence statements in documents, by a trained paragraph classifier.

A sparse logistic regression over words and word pairs tells licence families from
each other and from ordinary text. It learns from well-known statements, also in
pieces, and from a bounded sample of the corpus's own paragraphs. How sure it must
be is calibrated on ordinary paragraphs that it has not seen. A class of its own,
``unknown``, is learned from licences outside the families. A found family is
confirmed by comparing the paragraph with the family's statements, above all with the
words that no other licence uses; what resembles them only in part is reported as
``unknown`` too, and what doesn't at all is dropped.

Everything runs as DataFrame and MLlib operations, without Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources import workspace

#: Usual wordings per licence family.
STATEMENTS = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0"),
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT"),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "SPDX-License-Identifier: GPL-3.0-or-later"),
    "BSD": (
        "This software is released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause"),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
        "SPDX-License-Identifier: MPL-2.0"),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC0": (
        "Released under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work. CC0 1.0 Universal Public Domain Dedication"),
}
NONE, UNKNOWN = "none", "unknown"
#: Statements of licences that belong to no family above.
OTHER_STATEMENTS = (
    "Licensed under the Eclipse Public License 2.0.",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
    "option) any later version.",
    "This work is licensed under the GNU Lesser General Public License, version 3.",
    "This program is licensed under the GNU Affero General Public License, version 3.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Licensed under the European Union Public Licence, version 1.2.",
    "Released under the ISC License.",
    "This project is licensed under the terms of the zlib license.",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "This is free and unencumbered software released into the public domain.")
SAMPLE_DOCUMENTS = 500
PIECE_WORDS = 8
FEATURES = 1 << 12
PENALTY = 0.0005
STATEMENT_PAIRS = 3
LEAST_AGREEMENT = 0.6
LEAST_LIKENESS = 0.4
LEAST_OWN = 0.5
LEAST_PROBABILITY = 0.5
FALSE_ALARMS = 0.001


# A line of 50 to 100 characters that doesn't end a sentence was wrapped, and goes on in the next one.
_WRAPPED = r"(?m)^([^\n]{49,99}[^\n.:!?\s])[ \t\r]*\n(?=[^\n\p{L}\p{N}]{0,9}[\p{L}\p{N}])"


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}\p{N}-]+")


def _terms(words: Column) -> Column:
    """Words and neighbouring pairs of words."""
    pairs = F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
                       F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, pairs)


def paragraphs(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, paragraph (its number, from 0) and words for every paragraph that isn't empty.

    A paragraph is a line, together with those that it was wrapped into.
    """
    whole = F.regexp_replace(docs[text], _WRAPPED, "$1 ")
    lines = docs.select(docs[doc_id].alias("doc_id"), F.posexplode(F.split(whole, "\n")).alias("paragraph", "line"))
    return lines.where("line <> ''").select("doc_id", "paragraph", _words(F.col("line")).alias("words"))


def statement_table(spark: SparkSession) -> DataFrame:
    """family and words of every known statement; licences outside the families are ``unknown``."""
    rows = [(family, s) for family, statements in {**STATEMENTS, UNKNOWN: OTHER_STATEMENTS}.items() for s in statements]
    return spark.createDataFrame(rows, "family string, statement string").select(
        "family", _words(F.col("statement")).alias("words"))


def _known_terms(spark: SparkSession) -> DataFrame:
    """family and its statements: all terms of each, and those that no other family uses."""
    said = statement_table(spark).select("family", F.array_distinct(_terms(F.col("words"))).alias("terms"))
    shared = [r.term for r in said.select("family", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count_distinct("family").alias("n")).where("n > 1").collect()]
    return said.groupBy("family").agg(F.collect_list(F.struct(
        "terms", F.array_except("terms", F.lit(shared)).alias("own"))).alias("statements"))


def _share(part: Column, terms: Column) -> Column:
    return F.size(F.array_intersect(part, terms)) / F.greatest(F.size(part), F.lit(1))


def _agreement(terms: Column, statements: Column) -> Column:
    """The largest share of a statement's terms that occur in ``terms``, 0 where there is no statement."""
    return F.coalesce(F.array_max(F.transform(statements, lambda s: _share(s["terms"], terms))), F.lit(0.0))


@dataclass(frozen=True)
class LicenceModel:
    hashing: HashingTF
    classifier: LogisticRegressionModel
    families: tuple[str, ...]
    cues: tuple[str, ...]
    least: float

    def probabilities(self, table: DataFrame) -> DataFrame:
        return self.classifier.transform(self.hashing.transform(table)).withColumn(
            "chances", vector_to_array("probability"))


def fit_licences(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                 documents: int = SAMPLE_DOCUMENTS) -> LicenceModel:
    """Learn from the known statements and the paragraphs of at most ``documents`` documents."""
    spark = docs.sparkSession
    workspace.ensure_checkpoint_dir(spark)
    families = (NONE, *STATEMENTS, UNKNOWN)
    known = statement_table(spark)
    pieces = known.select("family", F.explode(F.concat(F.array("words"), F.transform(
        F.sequence(F.lit(1), F.size("words"), F.lit(PIECE_WORDS // 2)),
        lambda i: F.slice("words", i, PIECE_WORDS)))).alias("words")).where(F.size("words") >= PIECE_WORDS // 2)
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    statements = pieces.select(label.alias("label"), _terms(F.col("words")).alias("terms"), F.lit(True).alias("learn"))
    chosen = docs.select(docs[doc_id].alias("chosen")).orderBy(F.xxhash64("chosen"), "chosen").limit(documents)
    sample = paragraphs(docs.join(F.broadcast(chosen), docs[doc_id] == F.col("chosen"), "left_semi"), text, doc_id)
    said = sorted({t for r in known.select(_terms(F.col("words")).alias("terms")).collect() for t in r.terms if t.strip()})
    sample = sample.select("doc_id", "paragraph", _terms(F.col("words")).alias("terms"))
    shared_pairs = F.size(F.array_intersect("terms", F.lit([t for t in said if " " in t])))
    ordinary = sample.where(shared_pairs < STATEMENT_PAIRS)
    rows = statements.unionByName(ordinary.select(
        F.lit(0.0).alias("label"), "terms", (F.pmod(F.xxhash64("doc_id", "paragraph"), F.lit(3)) > 0).alias("learn")))
    rows = rows.unionByName(spark.createDataFrame([(0.0, [], True)], rows.schema)).repartition(4).checkpoint()
    share = {r.label: r["count"] for r in rows.where("learn").groupBy("label").count().collect()}
    weight = F.element_at(F.create_map(*[F.lit(x) for k, n in share.items() for x in (k, 1000.0 / n)]), F.col("label"))
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    classifier = LogisticRegression(family="multinomial", elasticNetParam=1.0, regParam=PENALTY, maxIter=20,
                                    weightCol="weight", standardization=False).fit(
        hashing.transform(rows.where("learn").withColumn("weight", weight)))
    usual = {r.term: r["count"] for r in rows.where("label = 0").select(F.explode(F.array_intersect(
        "terms", F.lit(said))).alias("term")).groupBy("term").count().collect()}
    gain = classifier.coefficientMatrix.toArray()
    gain = (gain[1:] - gain[0]).max(axis=0)
    cues = tuple(sorted({min(t.split(" "), key=lambda w: usual.get(w, 0)) for t in said if gain[hashing.indexOf(t)] > 0}))
    model = LicenceModel(hashing, classifier, families, cues, LEAST_PROBABILITY)
    alarm = model.probabilities(rows.where("not learn")).agg(
        F.percentile_approx(1 - F.col("chances")[0], 1 - FALSE_ALARMS, 10_000)).first()[0]
    return replace(model, least=max(LEAST_PROBABILITY, alarm or 0.0))


def find_licences(docs: DataFrame, model: LicenceModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id, paragraph, licence, probability and agreement of every licence statement.

    Documents without one have no row; null and empty texts never have one, and an
    empty table gives an empty result. Repeated rows repeat the result, and other
    columns are ignored. A paragraph that names two families gets the likelier one.
    """
    known = _known_terms(docs.sparkSession)
    # A paragraph without any word that speaks for a licence can't be one; few go on.
    lines = paragraphs(docs, text, doc_id).where(F.arrays_overlap("words", F.lit(list(model.cues) or [""])))
    found = (model.probabilities(lines.select("doc_id", "paragraph", _terms(F.col("words")).alias("terms"))).where(1 - F.col("chances")[0] >= model.least)
             .withColumn("family", F.element_at(F.array(*map(F.lit, model.families[1:])), F.array_position(
                 F.slice("chances", 2, len(model.families)), F.array_max(F.slice("chances", 2, len(model.families)))).cast("int"))))
    own = F.filter("statements", lambda s: _share(s["own"], F.col("terms")) >= LEAST_OWN)
    sure = (F.col("family") != UNKNOWN) & (_agreement(F.col("terms"), own) >= LEAST_AGREEMENT)
    return (found.join(F.broadcast(known), "family")
            .withColumn("agreement", _agreement(F.col("terms"), F.col("statements")))
            .where(F.col("agreement") >= LEAST_LIKENESS)
            .select("doc_id", "paragraph", F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("licence"),
                    (1 - F.col("chances")[0]).alias("probability"), "agreement"))
