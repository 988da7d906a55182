"""License notices in documents, found by fingerprints and aligned to templates.

Templates are fingerprinted by winnowing: of every few neighbouring runs of
words the one with the smallest hash. An inverted index from fingerprint to
template and place picks candidates in a document; an alignment in a narrow band
round the hits' diagonal then tells which words match and where.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlens.llm.rolling import PUNCTUATION, run_hashes, text_buffer, word_hashes

# Names of common licenses in notices, by SPDX identifier. Words after a * tell a license from
# others with similar wording, so they must all be there.
NAMES = {
    "Apache-2.0": ["*Apache License Version *2 *0", "*Apache *2 *0 License"],
    "MIT": ["*MIT License"],
    "ISC": ["*ISC License"],
    "BSD-2-Clause": ["BSD *2 *Clause License"],
    "BSD-3-Clause": ["BSD *3 *Clause License"],
    "GPL-2.0": ["GNU *General *Public License version *2", "*GPL version *2"],
    "GPL-3.0": ["GNU *General *Public License version *3", "*GPL version *3"],
    "LGPL-2.1": ["GNU *Lesser General Public License version *2 *1"],
    "LGPL-3.0": ["GNU *Lesser General Public License version *3"],
    "AGPL-3.0": ["GNU *Affero General Public License version *3"],
    "MPL-2.0": ["*Mozilla Public License version *2 *0"],
    "EPL-2.0": ["*Eclipse Public License version *2 *0"],
    "BSL-1.0": ["*Boost Software License version *1 *0"],
    "CC0-1.0": ["Creative Commons *Zero version *1 *0", "Creative Commons *CC0 *1 *0 Universal"],
}
# Names of the parts of Creative Commons licenses, each with its short form.
_CC_PARTS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
for _parts in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
    for _version in ("3.0", "4.0"):
        _number = _version.replace(".", " *")
        NAMES[f"CC-{_parts}-{_version}"] = [
            f"*CC *{_parts.replace('-', ' *')} *{_number}",
            f"Creative Commons *{' *'.join(_CC_PARTS[p] for p in _parts.split('-'))} *{_number} International License"]

# Longer notices and conditions.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the *Apache License, Version *2.*0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at"],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files"],
    "ISC": [
        "Permission to use, copy, modify, and/or *distribute this software for any purpose with or without *fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. 3. *Neither the *name of"],
    **{f"{short}-{version}": [
        f"under the terms of the GNU {kind} Public License as published by the Free Software Foundation, "
        f"either version *{version.removesuffix('.0').replace('.', ' *')} of the License"]
       for short, kind, version in (
           ("GPL", "*General", "2.0"), ("GPL", "*General", "3.0"), ("LGPL", "*Lesser General", "2.1"),
           ("LGPL", "*Lesser General", "3.0"), ("AGPL", "*Affero General", "3.0"))},
    "MPL-2.0": ["This Source Code Form is subject to the terms of the *Mozilla Public License, v. *2.*0"],
    "Unlicense": ["This is free and *unencumbered software released into the public domain"],
}
TEMPLATES = {
    license: [f"{verb} under {article}{name}" for name in NAMES.get(license, ()) for verb in ("Licensed", "Released")
              for article in ("", "the ", "a ")[:1 if name.startswith("*CC") else 3]]
    + [f"SPDX License Identifier *{license.replace('-', ' *').replace('.', ' *')}"] + NOTICES.get(license, [])
    for license in {**NAMES, **NOTICES}}
_RUN, _WINDOW, _BAND = 3, 3, 4


def _words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]), PUNCTUATION)[2]


def _telling(text: str) -> np.ndarray:
    """Places of the words after a * in a template."""
    return np.flatnonzero([word.startswith("*") for word in re.findall(r"\*?[0-9A-Za-z]+", text)])


def best_of_overlapping(found: list[tuple[int, int, int, float, str]]) -> list[tuple[int, int, int, float, str]]:
    """Of notices (first word, last word, words matched, coverage, license) that overlap, those that match most words."""
    kept, cluster, reach = [], [], -1
    for notice in [*sorted(found), (2**62, 2**62, 0, 0.0, "")]:
        if notice[0] > reach:
            best: list[tuple[int, int, int, float, str]] = []
            for one in sorted(cluster, key=lambda n: (-n[2], -n[3], n[4])):
                if all(one[0] > other[1] or one[1] < other[0] for other in best):
                    best.append(one)
            kept += sorted(best)
            cluster = []
        cluster.append(notice)
        reach = max(reach, notice[1])
    return kept


def align(template: np.ndarray, words: np.ndarray, diagonal: int) -> list[tuple[int, int]]:
    """(place in template, place in words) of the most words that match in order within the band."""
    width = 2 * _BAND + 1
    best = np.zeros((len(template) + 1, width + 1), np.int32)
    for i in range(len(template) - 1, -1, -1):
        for b in range(width - 1, -1, -1):
            j = i + diagonal - _BAND + b
            same = 0 <= j < len(words) and template[i] == words[j]
            # Skipping a template word moves one place down the band, skipping a text word one up.
            best[i, b] = max(best[i + 1, b] + same, best[i + 1, b - 1] if b else 0, best[i, b + 1])
    pairs, i, b = [], 0, 0
    while i < len(template) and b < width:
        j = i + diagonal - _BAND + b
        if 0 <= j < len(words) and template[i] == words[j] and best[i, b] == best[i + 1, b] + 1:
            pairs.append((i, j))
            i += 1
        elif best[i, b] == best[i, b + 1]:
            b += 1
        elif b and best[i, b] == best[i + 1, b - 1]:
            i, b = i + 1, b - 1
        else:
            i += 1
    return pairs


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, coverage: float = 0.8) -> DataFrame:
    """(doc_id, license, coverage, begin, end): a row for each notice found in a document.

    docs: columns doc_id and text; others are ignored, repeated rows are scanned
    again. coverage: the least share of a template's words that must match, in
    order; the rows carry the measured one. begin, end: code points of the text
    from the first to the last matching word. Case and punctuation don't count.
    NULL and empty texts have no notices. Of overlapping notices, the one that
    matches most words counts. Templates need three words at least; a word after
    a * must match, whatever the coverage. "Or later" isn't told apart.
    """
    listed = [(name, _words(text), _telling(text)) for name, texts in templates.items() for text in texts]
    index: dict[int, list[tuple[int, int]]] = {}
    for t, (_, words, _) in enumerate(listed):
        runs = run_hashes(words, _RUN)
        chosen = {int(np.argmin(runs[i:i + _WINDOW])) + i for i in range(max(1, len(runs) - _WINDOW + 1))}
        for place in chosen:
            index.setdefault(int(runs[place]), []).append((t, place))
    known = np.sort(np.array(list(index), np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for at in range(0, batch.num_rows, 300):
                part = batch.slice(at, 300)
                data, offsets = text_buffer(part.column(1))
                begins, ends, hashes = word_hashes(data, offsets, PUNCTUATION)
                runs = run_hashes(hashes, _RUN)
                spots = np.flatnonzero(known[np.minimum(np.searchsorted(known, runs), len(known) - 1)] == runs)
                firsts = np.searchsorted(begins, offsets)
                done: dict[tuple[int, int], int] = {}
                found: dict[int, list[tuple[int, int, int, float, str]]] = {}
                for spot in spots.tolist():
                    row = int(np.searchsorted(firsts, spot, "right")) - 1
                    low, high = int(firsts[row]), int(firsts[row + 1])
                    for t, place in index[int(runs[spot])]:
                        if spot < done.get((row, t), -1):
                            continue  # inside the notice found last
                        name, template, telling = listed[t]
                        start = max(low, spot - place - _BAND)
                        words = hashes[start:min(high, spot - place + len(template) + _BAND)]
                        if not np.isin(template[telling], words).all():
                            continue
                        pairs = align(template, words, spot - place - start)
                        if len(pairs) >= coverage * len(template) and set(telling.tolist()) <= {i for i, _ in pairs}:
                            first, last = start + pairs[0][1], start + pairs[-1][1]
                            done[row, t] = last + 1
                            found.setdefault(row, []).append((first, last, len(pairs), len(pairs) / len(template), name))
                for row, notices in found.items():
                    text = bytes(data[offsets[row]:offsets[row + 1]])
                    for first, last, _, share, name in best_of_overlapping(notices):
                        begin, end = begins[first] - offsets[row], ends[last] - offsets[row]
                        out.append((part.column(0)[row].as_py(), name, share,
                                    len(text[:begin].decode()), len(text[:end].decode())))
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame(out, columns=["doc_id", "license", "coverage", "begin", "end"]), schema=pa.schema([
                    ("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()),
                    ("begin", pa.int64()), ("end", pa.int64())]), preserve_index=False)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, license string, coverage double, begin long, end long")
