"""Find the licence of every file: by its own header, or by the nearest folder that has one.

Every stretch of a text is compared with the licence templates by the cosine of their TF-IDF
vectors, so a header is found wherever it stands. A licence has several templates: short notices, its
standard header and its full text. A file that is a licence's full text and little else is a licence
file, and so is one with a name like LICENSE. It covers its folder and all folders below, down to the next licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from importlib.resources import files as package_files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from gavel.llm.hot_keys import join_by_key
from gavel.llm.texts import slices, utf8, without
from gavel.sources.storage import output_path, write_table

#: Short notices and standard headers of common licences.
NOTICES = {
    "Apache-2.0": [
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License 2.0",
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License.",
    ],
    "GPL-3.0": [
        "SPDX-License-Identifier: GPL-3.0",
        "SPDX-License-Identifier: GPL-3.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "CC-BY-NC-4.0": [
        "SPDX-License-Identifier: CC-BY-NC-4.0",
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "MIT": [
        "SPDX-License-Identifier: MIT",
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Distributed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "BSD": [
        "SPDX-License-Identifier: BSD-2-Clause",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Use of this source code is governed by a BSD-style license",
    ],
    "proprietary": ["All rights reserved"],
}
#: Words that tell a licence from others of much the same text; a stretch must have those of its template.
TELLING = {
    "Apache-2.0": ["2.0", "apache-2.0"],
    "GPL-3.0": ["3", "affero", "gpl-3.0", "gpl-3.0-only", "gpl-3.0-or-later"],
    "CC-BY-NC-4.0": ["4.0", "cc-by-nc-4.0"],
    "MIT": ["mit"],
    "BSD": ["bsd-2-clause", "bsd-3-clause"],
}
#: What counts only where no other licence is found, and how its notice has to stand: at the end of a sentence.
RESERVED = "proprietary"
_RESERVED_NOTICE = re.compile(rb"(?i)all\s+rights\s+reserved\s*(?:[.,;:!\n]|$)")
#: Licences whose full text is in the folder license_texts.
FULL_TEXTS = ["Apache-2.0", "GPL-3.0", "MIT", "BSD"]
#: Least cosine of a stretch of text and a template.
SIMILAR = 0.85
#: Words from which a template is a full text, share of a text's words in it from which the text is a
#: licence file, and names that are one.
FULL_WORDS = 100
MOSTLY = 0.5
FILE_NAMES = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"

_WORD = re.compile(rb"[0-9a-z]+(?:[.-][0-9a-z]+)*")


def _words(text: bytes) -> list[bytes]:
    return _WORD.findall(text.lower())


def common_templates() -> dict[str, list[str]]:
    """The notices and full texts of common licences."""
    folder = package_files("gavel.llm").joinpath("license_texts")
    full = {name: [folder.joinpath(f"{name}.txt").read_text("utf-8")] for name in FULL_TEXTS}
    return {name: notices + full.get(name, []) for name, notices in NOTICES.items()}


def stretch_norms(words: list[bytes], weights: np.ndarray, n: int) -> np.ndarray:
    """The length of the TF-IDF vector of each stretch of n words."""
    numbers: dict[bytes, int] = {}
    size = len(words)
    key = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64) * (size + 1)
    place = np.arange(size)
    order = np.sort(key + place)
    rank = np.searchsorted(order, key + place)
    # A word that comes in or goes out as the c-th of its kind changes the square by (2c - 1) weights squared.
    earlier = rank - np.searchsorted(order, key + np.maximum(place - n + 1, 0))
    later = np.searchsorted(order, key + np.minimum(place + n, size)) - rank - 1
    come = np.concatenate([[0], np.cumsum((2 * earlier + 1) * weights**2)])
    gone = np.concatenate([[0], np.cumsum((2 * later + 1) * weights**2)])
    return np.sqrt(np.maximum(come[n:] - gone[: size - n + 1], 1e-12))


def document_frequencies(files: DataFrame, text: str, words: list[bytes]) -> tuple[dict[bytes, int], int]:
    """In how many texts each word of the templates occurs, and the number of texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen, rows = set(words), dict.fromkeys(words, 0), 0
        for batch in slices(batches, 0):
            rows += batch.num_rows
            for data in utf8(batch.column(0)):
                for w in wanted.intersection(_words(data)):
                    seen[w] += 1
        yield pa.record_batch({"word": pa.array([*seen, None], pa.binary()), "n": pa.array([*seen.values(), rows], pa.int64())})

    found = files.select(F.col(f"`{text}`")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r.word and bytes(r.word): r.n for r in found}
    return {w: counts.get(w, 0) for w in words}, counts.get(None, 0)


class Templates:
    """TF-IDF vectors of the templates, to compare with every stretch of a text as long as one."""

    def __init__(self, templates: Mapping[str, Sequence[str]], frequencies: dict[bytes, int], texts: int):
        self.weight = {w: math.log((texts + 1) / (n + 1)) + 1 for w, n in frequencies.items()}
        self.other = math.log(texts + 1) + 1  # a word that no template has
        self.vectors = []
        for name, text in ((name, text) for name, forms in templates.items() for text in forms):
            words = _words(text.encode())
            vector = {w: n * self.weight[w] for w, n in Counter(words).items()}
            telling = {w.encode() for w in TELLING.get(name, [])}.intersection(words)
            self.vectors.append((name, len(words), vector, math.sqrt(sum(x * x for x in vector.values())), telling))
        self.vectors.sort(key=lambda v: v[0] == RESERVED)

    def best(self, text: bytes) -> tuple[str | None, float, bool]:
        """The licence of the most similar template, its cosine, and whether the text is that licence and little else."""
        words = _words(text)
        name, most = None, 0.0
        longest: dict[str, int] = {}  # the words of each licence's longest template that is similar
        present = set(words)
        weights = None
        for template, length, vector, norm, telling in self.vectors:
            if template == RESERVED and (most >= SIMILAR or not _RESERVED_NOTICE.search(text)):
                continue
            if not telling <= present or sum(x * x for w, x in vector.items() if w in present) < (SIMILAR * norm) ** 2:
                continue  # no stretch can be similar
            if weights is None:
                weights = np.array([self.weight.get(w, self.other) for w in words])
            dots = np.concatenate([[0], np.cumsum(weights * np.array([vector.get(w, 0.0) for w in words]))])
            n = min(length, len(words))
            cosines = (dots[n:] - dots[:-n]) / (stretch_norms(words, weights, n) * norm)
            for w in telling:
                times = np.concatenate([[0], np.cumsum([x == w for x in words])])
                cosines[times[n:] == times[:-n]] = 0
            cosine = float(cosines.max())
            if cosine >= SIMILAR and length >= FULL_WORDS:
                longest[template] = max(length, longest.get(template, 0))
            if cosine > most + 1e-12:
                name, most = template, min(cosine, 1.0)
        return (name, most, longest.get(name, -1) >= MOSTLY * len(words)) if most >= SIMILAR else (None, most, False)


def scan_licenses(files: DataFrame, templates: Mapping[str, Sequence[str]] | None = None, path: str = "path", text: str = "text") -> DataFrame:
    """Adds own_license, similarity, license and license_folder to every row.

    ``templates`` has the texts by which each licence is known, by default common_templates().
    own_license is the licence whose template a part of the text resembles most, if enough, and
    similarity its cosine; of equal ones the first template counts, and ``proprietary`` only without any other. license is own_license or, without one,
    that of the nearest folder above the file with a licence file; license_folder names that folder. If a
    folder has several licence files, the name that sorts first counts.

    A null or empty text has no licence of its own, and a null path no folder. Repeated rows
    stay; columns of the same names as the new ones are replaced; the text itself is not
    returned. An empty table gives an empty table.
    """
    spark = files.sparkSession
    templates = common_templates() if templates is None else templates
    words = sorted({w for forms in templates.values() for t in forms for w in _words(t.encode())})
    shared = spark.sparkContext.broadcast(Templates(templates, *document_frequencies(files, text, words)))
    rest = without(files, "own_license", "similarity", "license", "license_folder")
    carried = [f for f in rest.schema.fields if f.name != text]
    schema = StructType([*carried, StructField("own_license", StringType()), StructField("similarity", DoubleType()), StructField("_whole", BooleanType())])

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = [shared.value.best(data) for data in utf8(batch.column(text))]
            new = [pa.array(x, kind) for x, kind in zip(zip(*found), (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in carried), *new], names=schema.names)

    scanned = write_table(rest.mapInArrow(find, schema), output_path(spark, "licenses"))
    folder = F.regexp_replace(F.col(f"`{path}`"), r"[^/]*$", "")
    is_file = F.regexp_replace(F.col(f"`{path}`"), r"^.*/", "").rlike(FILE_NAMES) | F.col("_whole")
    covering = scanned.where("own_license is not null").where(is_file).groupBy(folder.alias("_above")).agg(F.min("own_license").alias("_inherited"))

    # The folders above each folder, met with those that have a licence file; the longest is the nearest.
    folders = scanned.groupBy(folder.alias("_folder")).agg(F.count("*").alias("n"))
    depth = F.size(F.split("_folder", "/"))
    above = F.transform(F.sequence(F.lit(1), depth), lambda i: F.array_join(F.concat(F.slice(F.split("_folder", "/"), 1, i - 1), F.array(F.lit(""))), "/"))
    nearest = (
        folders.where("_folder is not null").select("_folder").withColumn("_above", F.explode(F.array_distinct(above)))
        .join(covering, "_above")
        .groupBy("_folder")
        .agg(F.max(F.struct(F.length("_above").alias("n"), F.col("_above").alias("folder"), F.col("_inherited").alias("license"))).alias("_near"))
    )
    own = F.col("own_license").isNotNull()
    return join_by_key(scanned.withColumn("_folder", folder), folders.join(nearest, "_folder", "left"), "_folder").select(
        *[F.col(f"`{f.name}`") for f in carried],
        "own_license",
        "similarity",
        F.coalesce("own_license", "_near.license").alias("license"),
        F.when(~own, F.col("_near.folder")).alias("license_folder"),
    )
