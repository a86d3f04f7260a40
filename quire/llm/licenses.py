"""Licence scan: a trained paragraph classifier whose finds are confirmed by templates.

A softmax regression over hashed word n-grams tells licence families and ordinary prose
apart. It learns from damaged copies of each family's usual notices, alone and in pairs,
and from paragraphs of the corpus itself. How sure it must be is set on paragraphs that
it has not seen. Templates only confirm a family that the classifier proposes; a notice
without a confirmed family is of an unknown licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.wordhash import chunks, mix, word_hashes

#: Notices by which works state their licence, by family.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0",
        "This project is released under the Apache 2.0 license.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD License.",
        "Use of this source code is governed by a BSD-style license.",
    ),
    "CC-BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "CC0": ("Released under CC0 1.0 Universal.", "To the extent possible under law, the author has waived all copyright to this work."),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GPL v3.",
        "Licensed under the GPL, version 2 or later.",
    ),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License.",
        "Licensed under the LGPL, version 2.1 or later.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "Licensed under the MIT license.",
    ),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0."),
    "All-rights-reserved": ("All rights reserved.", "Copyright 2020 by the author. All rights reserved.", "© 2020 The Company, Inc. All Rights Reserved."),
    "unknown": (
        "Licensed under the Eclipse Public License 2.0.",
        "Distributed under the terms of the ISC license.",
        "Released under the Artistic License.",
        "This work is in the public domain.",
        "Some rights reserved.",
        "No part of this work may be reproduced or copied without prior written permission.",
        "Proprietary and confidential. Do not distribute.",
        "Free for personal and non-commercial use only.",
    ),
}
#: Names by which a notice refers to its licence, as patterns over lower-case words.
NAMES = {
    "Apache-2.0": r"apache(?: software)?(?: licenses?)?(?! (?:licenses? )?(?:version |v)?1)",
    "BSD": r"bsd|[0234]bsd",
    "CC-BY": r"(?:cc|creative commons) (?:by|attribution)(?! (?:nc|nd|sa|non|no|share))",
    "CC-BY-NC": r"(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial)(?! (?:nd|sa|no|share))",
    "CC-BY-SA": r"(?:cc|creative commons) (?:by|attribution) (?:sa|share ?alike)",
    "CC0": r"cc0|cc zero",
    "GPL": r"gpl|gplv?[123]|gnu (?:general )?public license|this program is free software you can redistribute it(?!.* (?:lesser|library|affero) )",
    "LGPL": r"lgpl|lgplv?[23]|gnu (?:lesser|library) (?:general )?public license",
    "MIT": r"mit|expat license",
    "MPL": r"mpl|mozilla public license",
}
#: Words that make a name part of a notice: MIT and Apache are more than licences.
LICENSING = r" (?:un|sub|re)?licens\w* | (?:released|distributed|available|published|provided) under | free software "
#: Phrases of any notice; one that names no family above is of an unknown licence.
UNKNOWN = (
    r" licensed (?:under|to|by|for) | (?:released|distributed|available|published|provided|terms) (?:\S+ ){0,4}(?:under|of) (?:\S+ ){0,8}licenses? "
    r"| licenses? (?:identifier|version|v?\d\S*) | rights (?:are )?reserved | public domain | proprietary and confidential "
    r"| (?:without|prior|written|express) (?:\S+ ){0,3}permission | permission (?:is|to) (?:\S+ )?(?:granted|copy|use|reproduce|distribute) "
    r"| (?:not|be) (?:copy|copied|reproduced?|redistributed?|distributed?) | free for (?:\S+ ){1,4}use "
)
FEATURES = 1 << 15
GRAMS = 3
#: Damaged copies of each notice, and corpus paragraphs, that the classifier learns from.
COPIES, PROSE = 60, 4000
#: Share of unseen prose that may pass the classifier, before templates are compared.
FALSE_ALARMS = 1e-3
#: Share of damaged notices that must pass it, however alike the prose is.
PASSED = 0.99
#: Words on either side of a line break that are read together, for notices that wrap.
SEAM_WORDS = 12
#: Part of the shorter one's word pairs that a paragraph and a notice without a name must
#: share, and how many at least.
TEMPLATE_OVERLAP, LEAST_PAIRS = 0.6, 4


def paragraph_grams(paragraphs: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word n-grams of many paragraphs, and the paragraph of each."""
    words, begins = word_hashes(paragraphs)
    owner = np.repeat(np.arange(len(paragraphs)), np.diff(begins))
    grams, owners, rolled = [words], [owner], words
    for n in range(1, GRAMS):
        rolled = mix(rolled[:-1] * np.uint64(3) + words[n:])
        whole = owner[n:] == owner[: len(owner) - n]
        grams.append(rolled[whole])
        owners.append(owner[n:][whole])
    return (np.concatenate(grams) % np.uint64(FEATURES)).astype(np.int64), np.concatenate(owners)


def word_pairs(text: bytes) -> set[int]:
    words, _ = word_hashes([text])
    return set(mix(words[:-1] * np.uint64(3) + words[1:]).tolist()) or set(words.tolist())


def plain_words(text: bytes) -> str:
    """The words in lower case between single spaces, with one spelling of "license"."""
    words = re.findall(r"[0-9a-z\x80-\xff]+", text.decode("latin-1").lower())
    return f" {' '.join(words)} ".replace("licence", "license")


class Templates:
    """What each family's notices look like: the names in them, or the words of those without one."""

    def __init__(self, notices: dict[str, Sequence[str]], names: dict[str, str]):
        self.names = {f: re.compile(f" (?:{names[f]})(?= )") for f in notices if f in names}
        self.notices = {f: [word_pairs(n.encode()) for n in notices[f] if f not in self.named(n.encode())] for f in notices if f != "unknown"}

    def named(self, text: bytes) -> list[str]:
        words = plain_words(text)
        return [f for f, name in self.names.items() if name.search(words)] if re.search(LICENSING, words) else []

    def confirm(self, text: bytes) -> dict[str, float]:
        """Families whose notice ``text`` holds, else ``unknown`` for another notice, with the part of the template found."""
        found = dict.fromkeys(self.named(text), 1.0)
        own = word_pairs(text)
        for family, notices in self.notices.items():
            for notice in notices:
                shared = len(own & notice)
                overlap = shared / max(min(len(own), len(notice)), 1)
                if shared >= min(LEAST_PAIRS, len(notice)) and overlap >= TEMPLATE_OVERLAP:
                    found[family] = max(found.get(family, 0.0), overlap)
        return found or ({"unknown": 1.0} if re.search(UNKNOWN, plain_words(text)) else {})


@dataclass
class LicenseModel:
    """Weights by feature and class (prose last), the limits for a find, and the templates.

    ``limit`` holds for the probability of any licence, ``share`` for a family's part of it.
    """

    weights: np.ndarray
    limit: float
    families: list[str]
    templates: Templates
    share: float = 0.0

    def probabilities(self, paragraphs: Sequence[bytes]) -> np.ndarray:
        grams, owner = paragraph_grams(paragraphs)
        sums = np.stack([np.bincount(owner, w, minlength=len(paragraphs)) for w in self.weights[:, grams]], axis=1).astype(float)
        sums /= np.maximum(np.bincount(owner, minlength=len(paragraphs)), 1)[:, None] ** 0.5
        sums = np.exp(sums - sums.max(axis=1, keepdims=True))
        return sums / sums.sum(axis=1, keepdims=True)

    def find(self, paragraphs: Sequence[bytes]) -> list[tuple[int, str, float, float]]:
        """Paragraph, family, probability and template overlap of each licence.

        A paragraph may state several: each family with a large enough share of the
        probability counts if its template confirms it. Where none does, a notice by its
        wording is of an unknown licence.
        """
        shares = self.probabilities(paragraphs)
        found = []
        for i in np.flatnonzero(1 - shares[:, -1] > self.limit):
            stated = float(1 - shares[i, -1])
            proposed = {f for f, p in zip(self.families, shares[i]) if p >= self.share * stated}
            confirmed = self.templates.confirm(paragraphs[i])
            families = {f: overlap for f, overlap in confirmed.items() if f in proposed and f != "unknown"}
            if confirmed and not families:
                families = {"unknown": max(confirmed.values())}
            found += [(int(i), family, stated, overlap) for family, overlap in families.items()]
        return found

    def find_in_lines(self, lines: Sequence[bytes]) -> list[tuple[int, str, float, float]]:
        """Like ``find`` for the lines of a text; a notice may go on in the next line.

        What two lines state together counts where neither states it alone, and replaces
        an unknown licence in either.
        """
        breaks = [i for i in range(len(lines) - 1) if lines[i].strip() and lines[i + 1].strip()]
        seams = [b" ".join(lines[i].rsplit(None, SEAM_WORDS)[-SEAM_WORDS:] + lines[i + 1].split(None, SEAM_WORDS)[:SEAM_WORDS]) for i in breaks]
        found = self.find([*lines, *seams])
        single = {(i, family): (i, family, *rest) for i, family, *rest in found if i < len(lines)}
        stated = {i for i, _ in single}
        for i, family, *rest in found:
            at = breaks[i - len(lines)] if i >= len(lines) else None
            if at is None or any((j, family) in single for j in (at, at + 1)) or family == "unknown" and stated & {at, at + 1}:
                continue
            single[at, family] = (at, family, *rest)
            for j in (at, at + 1):
                single.pop((j, "unknown"), None) if family != "unknown" else None
        return sorted(single.values())


def damaged(notice: str, rng: np.random.Generator) -> bytes:
    """``notice`` without about a tenth of its words."""
    words = notice.split()
    return " ".join([w for w in words if rng.random() > 0.1] or words).encode()


def pair_of_notices(notices: dict[str, Sequence[str]], families: list[str], rng: np.random.Generator) -> tuple[bytes, list[int]]:
    """Damaged notices of two families in one paragraph, and the families' numbers."""
    both = [int(k) for k in rng.choice(len(families), 2, replace=False)]
    return b" or ".join(damaged(notices[families[k]][rng.integers(len(notices[families[k]]))], rng) for k in both), both


def train_licenses(prose: Sequence[str], notices: dict[str, Sequence[str]] = NOTICES, epochs: int = 8) -> LicenseModel:
    """A classifier from damaged notices and ordinary paragraphs, half of them held back.

    Paragraphs that a template confirms are notices, however they are worded. They are
    neither learned as prose nor counted when the limit is set.
    """
    rng = np.random.default_rng(17)
    families = list(notices)
    templates = Templates(notices, NAMES)
    ordinary = [p for p in (p.encode("utf-8", "replace") for p in prose) if not templates.confirm(p)]
    texts, classes = ordinary[::2], [[len(families)]] * len(ordinary[::2])
    for k, family in enumerate(families):
        for notice in notices[family]:
            texts += [notice.encode()] + [damaged(notice, rng) for _ in range(COPIES - 1)]
            classes += [[k]] * COPIES
    pairs = [pair_of_notices(notices, families, rng) for _ in range(8 * COPIES * len(families))]
    texts += [text for text, _ in pairs[::2]]
    classes += [both for _, both in pairs[::2]]
    grams, owner = paragraph_grams(texts)
    rows = np.split(grams[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1])
    weights = np.zeros((FEATURES, len(families) + 1))
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            if len(rows[i]):
                scale = len(rows[i]) ** -0.5
                sums = weights[rows[i]].sum(axis=0) * scale
                shares = np.exp(sums - sums.max())
                shares /= shares.sum()
                shares[classes[i]] -= 1.0 / len(classes[i])
                np.subtract.at(weights, rows[i], 0.5 * scale * shares)
    model = LicenseModel(np.ascontiguousarray(weights.T), 0.5, families, templates)
    whole = [(t, both) for t, both in pairs[1::2] if {families[k] for k in both} - {"unknown"} <= templates.confirm(t).keys()]
    weaker = [row[both].min() / (1 - row[-1]) for row, (_, both) in zip(model.probabilities([t for t, _ in whole]), whole)]
    model.share = float(np.quantile(weaker, 1 - PASSED))
    unseen = ordinary[1::2]
    if unseen:
        again = [damaged(n, rng) for f in families for n in notices[f] for _ in range(COPIES)]
        least = float(np.quantile(1 - model.probabilities(again)[:, -1], 1 - PASSED))
        alarms = float(np.quantile(1 - model.probabilities(unseen)[:, -1], 1 - FALSE_ALARMS))
        model.limit = max(0.5, min(alarms, least))
    return model


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences stated in the lines of each whole text of ``docs``, also across a line break.

    ``docs`` needs ``doc_id`` and ``text``. Ordinary prose is learned from about
    ``PROSE`` paragraphs of the corpus, one from each of as many documents. Notices of
    other licences count as ``unknown``. Null and empty texts state no licence; repeated
    rows each get a row.

    Returns ``doc_id``, the sorted ``licenses``, and ``matches`` with the line number from 0,
    family, probability that the line states a licence, and template overlap of each.
    """
    total = docs.count()
    place = F.pmod(F.xxhash64(F.lit(17), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    lines = F.split("text", "\n")
    sample = docs.where("text IS NOT NULL").where(place * total < PROSE)
    line = F.get(lines, F.pmod(F.xxhash64("doc_id"), F.size(lines)).cast("int"))
    prose = sorted(r.line for r in sample.select(F.substr(line, F.lit(1), F.lit(4000)).alias("line")).collect())
    model = docs.sparkSession.sparkContext.broadcast(train_licenses(prose))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            for start, texts in chunks(batch["text"]):
                for doc, text in enumerate(texts, start):
                    found[doc] = [
                        {"line": i, "license": family, "probability": share, "overlap": overlap}
                        for i, family, share, overlap in model.value.find_in_lines(text.split(b"\n"))
                    ]
            licenses = [sorted({m["license"] for m in f}) for f in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "licenses": licenses, "matches": found})

    match = "STRUCT<line: INT, license: STRING, probability: DOUBLE, overlap: DOUBLE>"
    return docs.select("doc_id", "text").mapInPandas(find, f"doc_id BIGINT, licenses ARRAY<STRING>, matches ARRAY<{match}>")
