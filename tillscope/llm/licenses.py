"""Find licence notices in texts: MinHash bands of overlapping windows retrieve notices, exact shingles verify them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.common import saved, word_array

#: Usual short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License",
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "dedicated to the public domain under CC0 1.0",
}

#: Stands in a notice for up to ``GAP_WORDS`` words that differ between texts, such as list numbers and names.
GAP = "[...]"
GAP_WORDS = 16

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: [...] Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. [...] Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_NO_ENDORSEMENT = (
    "Neither the name of [...] may be used to endorse or promote products derived from this software without specific "
    "prior written permission."
)
_NO_ENDORSEMENT_BY_AUTHOR = (
    "The name of [...] may not be used to endorse or promote products derived from this software without specific prior "
    "written permission."
)
_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by"
)


def _gnu(name: str, version: str) -> list[str]:
    """The grants in the headers of files under a GNU licence: with later versions, and for one version only."""
    change = "redistribute it and/or modify it under the terms of the GNU"
    publisher = "as published by the Free Software Foundation"
    return [
        f"{change} {name} {publisher}; either version {version} of the License, or (at your option) any later version",
        f"{change} {name} {publisher}; version {version} of the License",
        f"{change} {name}, version {version}, {publisher}",
        f"{change} {name} version {version} or later {publisher}",
    ]


def _creative_commons(name: str) -> list[str]:
    """The usual notice of a Creative Commons licence, and the sentence by which its own text is accepted."""
    return [
        f"licensed under a Creative Commons {name} 4.0 International License",
        f"licensed under the Creative Commons {name} 4.0 International License",
        f"agree to be bound by the terms and conditions of this Creative Commons {name} 4.0 International Public License",
    ]


#: The terms of standard licences and the headers they ask for.  Short licences are here from the grant to the last
#: condition; their disclaimers are alike and tell none apart.  The texts of the long ones hold their header or the
#: sentence given here.
TERMS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "ISC": [
        f"Permission to use, copy, modify, {also} distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
        for also in ("and/or", "and")
    ],
    "BSD-2-Clause": [f"{_BSD} THIS SOFTWARE IS PROVIDED"],
    "BSD-3-Clause": [f"{_BSD} {number} {last}" for number in ("", "3.") for last in (_NO_ENDORSEMENT, _NO_ENDORSEMENT_BY_AUTHOR)],
    "BSD-4-Clause": [f"{_BSD} [...] {_ADVERTISING} [...] {last}" for last in (_NO_ENDORSEMENT, _NO_ENDORSEMENT_BY_AUTHOR)],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": [
        *_gnu("Lesser General Public License", "3"),
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU "
        "General Public License, supplemented by the additional permissions listed below.",
    ],
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": _creative_commons("Attribution"),
    "CC-BY-SA-4.0": _creative_commons("Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("Attribution-NonCommercial"),
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal"],
}
#: All of these, for scanning without a list of one's own.
STANDARD = {name: [*([NOTICES[name]] if name in NOTICES else []), *TERMS.get(name, [])] for name in {**NOTICES, **TERMS}}
SHINGLE = 5
#: Bands are the ranges of a hash's first 12 bits. A notice in a window has a band whose smallest hash is its
#: own unless other words of the window fall into all its bands and below it: for the shortest notice, one
#: shingle among eight, the chance is 7 in 8,192.
BAND_SHIFT = 64 - 12


def _shingles(text: Column) -> tuple[Column, Column]:
    """Words of letters and digits in lower case; their runs of five as hashes, from a column ``words``."""
    words = word_array(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    last = F.size("words") - SHINGLE
    run = lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(SHINGLE)))
    return words, F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), run))


def _windows(hashes: str, scale: int) -> Column:
    """Windows of twice ``scale`` shingles, one every ``scale``, each sorted: any run of ``scale`` lies within one."""
    starts = F.sequence(F.lit(1), F.size(hashes), F.lit(scale))
    return F.transform(starts, lambda i: F.sort_array(F.slice(hashes, i, 2 * scale)))


def _bands(window: Column) -> Column:
    """The smallest hash in each band of a sorted window."""
    band = lambda x: F.shiftright(x, BAND_SHIFT)
    return F.filter(window, lambda x, i: (i == 0) | (band(x) != band(F.get(window, i - 1))))


def _known(spark: SparkSession, notices: Mapping[str, str | Sequence[str]], min_containment: float) -> DataFrame:
    """One row per notice: its licence, shingles, scale and bands, and what tells it from notices much like it."""
    texts = [(name, text) for name, given in notices.items() for text in ([given] if isinstance(given, str) else given)]
    passages = [(i, name, passage) for i, (name, text) in enumerate(texts) for passage in text.split(GAP)]
    words, hashes = _shingles(F.col("passage"))
    span = F.sum(F.size("words") + GAP_WORDS) - GAP_WORDS - SHINGLE + 1
    known = (
        spark.createDataFrame(passages, "notice int, license string, passage string")
        .withColumn("words", words).withColumn("hashes", hashes)
        .groupBy("notice", "license")
        .agg(F.array_distinct(F.flatten(F.collect_list("hashes"))).alias("notice_hashes"), span.alias("span"))
        .where(F.size("notice_hashes") > 0)
        # A notice belongs to the smallest power of four that is no less than the shingles it spans.
        .withColumn("scale", F.pow(F.lit(4), F.greatest(F.lit(1), F.ceil(F.log(4.0, "span") - 1e-9))).cast("int"))
        .withColumn("bands", _bands(F.sort_array("notice_hashes")))
    )
    known = saved(known, "licence-notices")
    other = known.select(F.col("license").alias("_license"), F.col("notice_hashes").alias("_hashes"))
    own = F.array_except("notice_hashes", "_hashes")
    alike = F.size(own) <= (1 - min_containment) * F.size("notice_hashes") + 1e-9
    telling = (
        known.join(F.broadcast(other), (F.col("license") != F.col("_license")) & alike)
        .groupBy("notice").agg(F.collect_set(own).alias("telling"))
    )
    return saved(known.join(telling, "notice", "left"), "licence-notices-apart")


def find_licenses(
    documents: DataFrame, notices: Mapping[str, str | Sequence[str]] = STANDARD, min_containment: float = 0.9
) -> DataFrame:
    """Documents that contain a notice: ``doc_id``, ``license``, ``containment`` and ``near_word``.

    Texts are compared as runs of five words, without case and punctuation.  Notices are grouped by
    length; for each group, windows twice as long slide over every whole text, and a window that shares a
    MinHash band with a notice is compared exactly.  It matches if it holds at least ``min_containment`` of
    the notice's shingles.  Where another licence's notice holds as many of them, the window must also have
    at least half of those that the other lacks: a version number or the end of a list of conditions
    decides.  ``near_word`` is where the first best window starts, counted in words from 0.

    ``notices`` has one or more wordings per licence, with ``[...]`` where texts differ.  It is a small
    reference list that is sent along with the plan.  Notices under five words have no shingle and never
    match, nor do NULL and short texts.  Rows that repeat a ``doc_id`` are one document.
    """
    spark = documents.sparkSession
    known = _known(spark, notices, min_containment)
    # A text without any of these shingles lacks too many of each notice: one more is taken than may be missing.
    enough = F.floor((1 - min_containment) * F.size("notice_hashes") + 1e-9).cast("int") + 1
    bands_of: dict[int, set[int]] = {}
    some_of: dict[int, set[int]] = {}
    for row in known.select("scale", "bands", F.slice("notice_hashes", 1, enough).alias("some")).collect():
        bands_of.setdefault(row.scale, set()).update(row.bands)
        some_of.setdefault(row.scale, set()).update(row.some)

    words, hashes = _shingles(F.col("text"))
    texts = documents.select("doc_id", words.alias("words")).select("doc_id", hashes.alias("hashes")).where("hashes is not null")
    found = []
    for scale, bands in sorted(bands_of.items()):
        some, wanted = (F.array(*map(F.lit, sorted(values))) for values in (some_of[scale], bands))
        found.append(F.when(
            F.arrays_overlap("hashes", some)
            & F.arrays_overlap(F.flatten(F.transform(_windows("hashes", scale), _bands)), wanted), F.lit(scale)
        ))
    if not found:
        return spark.createDataFrame([], "doc_id long, license string, containment double, near_word long")
    hits = saved(texts.withColumn("scale", F.explode(F.array_compact(F.array(*found)))), "licence-candidates")

    per_scale = [
        hits.where(F.col("scale") == scale).select("doc_id", "scale", F.posexplode(_windows("hashes", scale)).alias("number", "window"))
        for scale in bands_of
    ]
    windows = reduce(DataFrame.unionByName, per_scale)
    shared = F.size(F.array_intersect("window", "notice_hashes")) / F.size("notice_hashes")
    apart = F.forall("telling", lambda own: 2 * F.size(F.array_intersect("window", own)) >= F.size(own))
    return (
        windows.withColumn("band", F.explode(_bands(F.col("window"))))
        .join(F.broadcast(known.select("license", "scale", "notice_hashes", "telling", F.explode("bands").alias("band"))), ["scale", "band"])
        .withColumn("containment", shared).where(F.col("containment") >= min_containment)
        .where(F.col("telling").isNull() | apart)
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"),
             F.min_by(F.col("number").cast("long") * F.col("scale"), F.struct(-F.col("containment"), "number")).alias("near_word"))
    )
