"""Licence notices inside documents: MinHash bands retrieve templates, shingles verify them.

Texts are compared as words in lower case without punctuation, in pairs of neighbours. A
document is covered by windows of six pairs, each overlapping half of the next, and every
window has eight MinHash values, each a band of its own. Templates are cut into windows at
every word. A short notice shares at least a third of its pairs with some window, which
makes a common band 96 % likely; longer notices share whole windows, where it is certain.
Around each hit, the share of the template's pairs that occur there is then counted exactly.
Where licences share most of their notice, the words that tell them apart have to be there too.
The opening that all BSD licences share is reported as BSD.

Odd input: null and empty texts match nothing; repeated rows are reported once per doc_id and
text; columns other than doc_id and text are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import broadcast_if_small, let, plain_words, row_key, same_row, windows
from strata.sources.tables import table_scan

# GNU licences: name, words of the title, version, and what the notice calls the work.
GNU = [("GPL-2.0", "General", "2", "program"), ("GPL-3.0", "General", "3", "program"),
       ("LGPL-2.0", "Library General", "2", "library"), ("LGPL-2.1", "Lesser General", "2.1", "library"),
       ("LGPL-3.0", "Lesser General", "3", "library"), ("AGPL-3.0", "Affero General", "3", "program")]
# Licence names and the notices by which texts refer to them or quote them.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    *[(name, f"This work is licensed under the GNU {title} Public License, version {version}.")
      for name, title, version, _ in GNU],
    *[(name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {title} "
             f"Public License as published by the Free Software Foundation, either version {version} of the License")
      for name, title, version, work in GNU],
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("BSD-2-Clause", "in the documentation and/or other materials provided with the distribution. This software is "
                     "provided by the copyright holders and contributors \"as is\""),
    ("BSD-3-Clause", "provided with the distribution. Neither the name of nor the names of its contributors may be used "
                     "to endorse or promote products derived from this software without specific prior written permission"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("proprietary", "All rights reserved."),
]
# What the plain words near a notice have to match, by licence. A GNU title counts with the first version after it.
TELLING = {
    **{name: rf"\bgnu {title.lower()} public license (?:(?!version )\S+ ){{0,12}}version "
             rf"{version.replace('.', '')}{'' if '.' in version else '0?'}\b" for name, title, version, _ in GNU},
    "BSD-2-Clause": r"\bwith the distribution this software is provided\b",
    "BSD-3-Clause": r"\bwith the distribution (?:\S{1,3} )?neither the names? of\b",
    "MPL-2.0": r"\bmozilla public license (?:v|version) 20?\b",
}
WINDOW = 6
MIN_CONTAINMENT = 0.9
# One MinHash per value: the hash that is smallest after its bits are flipped by it.
FLIPS = [0x0, 0x7A3F19C5D2E48B61, 0x1C9E52B7F0A4D836, 0x63D8A70E4B15F29C,
         0x4F217BD69C83E05A, 0x2AB46FE8137D50C9, 0x5596C3042FEA8B1D, 0x38ED0A9B76C1F452]


def _pairs(tokens: Column) -> Column:
    return F.transform(F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(0))),
                       lambda w, i: F.xxhash64(w, F.get(tokens, i + 1)))


def _bands() -> Column:
    """The bands of a window: its smallest hash under every flip, with the flip's number."""
    hashes = [F.col(f"w{k}") for k in range(WINDOW)]
    return F.array(*[F.xxhash64(F.lit(i), F.least(*[h.bitwiseXOR(F.lit(flip)) for h in hashes]))
                     for i, flip in enumerate(FLIPS)])


def _templates(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    rows = [(i, name, text, TELLING.get(name, "")) for i, (name, text) in enumerate(templates)]
    return (spark.createDataFrame(rows, "template int, license string, notice string, telling string")
            .withColumn("pairs", F.array_distinct(let(plain_words(F.col("notice")), _pairs)))
            .withColumn("length", F.size(plain_words(F.col("notice")))).drop("notice"))


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                    min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row per document and licence: the share of a notice's word pairs found together,
    and the word (from 0) near which it stands."""
    known = _templates(docs.sparkSession, templates or TEMPLATES)
    starts = F.greatest(F.size("pairs") - WINDOW, F.lit(0))
    known_bands = (known.select("template", "length", "pairs", F.inline(windows(F.col("pairs"), WINDOW, 1, starts)))
                   .select("template", "length", "pairs", F.explode(_bands()).alias("band")).distinct())
    keyed = docs.select("doc_id", "text").withColumns(row_key("text"))
    found = (keyed.select("_id", "_print", F.inline(let(
        let(plain_words(F.col("text")), _pairs), lambda pairs: windows(pairs, WINDOW, WINDOW // 2))))
        .select("_id", "_print", "at", F.array(*[f"w{k}" for k in range(WINDOW)]).alias("window"),
                F.explode(_bands()).alias("band")))
    # Any four neighbouring pairs lie in one window, so a notice has a window with most of them.
    # Hits within one template's length of each other are then verified together.
    most = F.ceil(0.75 * F.least(F.size("pairs"), F.lit(WINDOW // 2 + 1)))
    hits = (found.join(F.broadcast(known_bands), "band")
            .where(F.size(F.array_intersect("pairs", "window")) >= most)
            .select("_id", "_print", "template",
                    (F.floor(F.col("at") / F.col("length")) * F.col("length"))
                    .cast("int").alias("place")).distinct())
    hits = broadcast_if_small(hits).withColumnsRenamed({"_id": "_hit_id", "_print": "_hit_print"})
    near = F.slice("tokens", F.greatest(F.col("place") - F.col("length") - WINDOW, F.lit(0)) + 1,
                   3 * F.col("length") + 2 * WINDOW)
    return (keyed.join(hits, same_row("_", "_hit_"))
            .select("doc_id", "_print", "template", "place", plain_words(F.col("text")).alias("tokens"))
            .join(F.broadcast(known), "template")
            .withColumn("containment", F.size(F.array_intersect("pairs", let(near, _pairs))) / F.size("pairs"))
            .where((F.col("containment") >= min_containment)
                   & ((F.col("telling") == "") | F.rlike(F.array_join(near, " "), F.col("telling"))))
            .groupBy("doc_id", "_print", "license")
            .agg(F.max(F.struct("containment", -F.col("place"))).alias("best"))
            .select("doc_id", "license", "best.containment", (-F.col("best.col2")).alias("near_word")))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in every row of ``documents``."""
    return license_notices(table_scan(spark, base_dir, "documents"))
