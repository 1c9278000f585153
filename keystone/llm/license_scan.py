"""License scans by conditional compression.

Text that follows a license template costs almost nothing once a compressor
knows the template.  A block of text is a candidate where it shares five-word
sequences with a template, in any case and punctuation, wherever it stands in its
line.  With a few words around it, it is compressed alone and with the template as
a raw dictionary, and must save enough bytes.  An exact comparison confirms it: the
words that the block and the template's closest stretch don't share are listed, and
a match needs few.

Of confirmed blocks that overlap, the one that saves most bytes stays; equal savings
go to the template named first.  Null and empty texts have no matches.
"""

from __future__ import annotations

import difflib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.sources.tables import read_table

#: Notices as license texts ask to put them into files.
TEMPLATES = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
    "License. Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3. This program is free software: "
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
    "Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction. '
    "Released under the MIT License.",
}
WORD = re.compile(r"\w+")
PUNCTUATION = re.compile(r"[^\w\s]*")
#: Share of a block's compressed size that the template must save.
LEAST_SAVING = 0.3
#: Differing words allowed for each word of the template's stretch.
MOST_DIFFERENCES = 0.2
SEQUENCE = 5
#: Words on either side that are compressed with a block, so that a chance sequence in other text saves less.
AROUND = 2
FOUND = "doc_id long, start long, end long, license string, saving double, missing array<string>, added array<string>"


def _sequences(words: list[str]) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + SEQUENCE]) for i in range(len(words) - SEQUENCE + 1)]


class Scanner:
    """Compressors and word lists of all templates."""

    def __init__(self, templates: dict[str, str]):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.words = {name: WORD.findall(text.lower()) for name, text in templates.items()}
        #: Where each five-word sequence stands in each template.
        self.known: dict[tuple[str, ...], dict[str, list[int]]] = {}
        for name, words in self.words.items():
            for place, sequence in enumerate(_sequences(words)):
                self.known.setdefault(sequence, {}).setdefault(name, []).append(place)
        self.primed = {}
        for name, text in templates.items():
            raw = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.primed[name] = zstandard.ZstdCompressor(level=3, dict_data=raw)

    def scan(self, text: str) -> Iterator[tuple[int, int, str, float, list[str], list[str]]]:
        """Confirmed blocks: start, end, license, saving, and the words missing from and added to the template."""
        start = 0
        for line in text.split("\n"):
            if any(x in self.known for x in _sequences(WORD.findall(line.lower()))):
                for a, b, *rest in self._scan_line(line):
                    yield start + a, start + b, *rest
            start += len(line) + 1

    def _scan_line(self, line: str) -> list[tuple]:
        places = [m.span() for m in WORD.finditer(line)]
        words = [line[a:b].lower() for a, b in places]
        found = [x for block in self._candidates(words) if (x := self._confirm(line, places, words, *block))]
        kept: list[tuple] = []
        better: list[tuple] = []
        for _, block in sorted(found, key=lambda x: -x[0]):
            if all(block[1] <= other[0] or other[1] <= block[0] for other in better):
                kept.append(block)
            better.append(block)
        if kept:
            # A block that overlaps a better one can hold a notice beside it.
            edges = [0, *[x for block in sorted(kept) for x in block[:2]], len(line)]
            for start, end in zip(edges[::2], edges[1::2]):
                kept += [(start + a, start + b, *rest) for a, b, *rest in self._scan_line(line[start:end])]
        return sorted(kept)

    def _candidates(self, words: list[str]) -> list[tuple[str, int, int]]:
        """Template, first word and end of each run of sequences that follow each other as in the template."""
        runs: dict[str, list[list[int]]] = {name: [] for name in self.words}
        for i, sequence in enumerate(_sequences(words)):
            for name, places in self.known.get(sequence, {}).items():
                last = runs[name][-1] if runs[name] else None
                # Behind a wider gap, more words differ than a match may have.
                near = last and i + SEQUENCE - last[1] <= 2 * SEQUENCE + MOST_DIFFERENCES * len(self.words[name])
                later = [p for p in places if near and p > last[2]]
                if later:
                    last[1:] = i + SEQUENCE, later[0]
                else:
                    runs[name].append([i, i + SEQUENCE, places[0]])
        return [(name, first, end) for name, found in runs.items() for first, end, _ in found]

    def _confirm(self, line: str, places: list, words: list[str], name: str, first: int, end: int) -> tuple | None:
        """Bytes saved and the block as :meth:`scan` returns it, if it passes."""
        low, high = max(0, first - AROUND), min(len(words), end + AROUND)
        data = line[places[low][0] : places[high - 1][1]].encode()
        alone = len(self.plain.compress(data))
        saved = alone - len(self.primed[name].compress(data))
        if saved < LEAST_SAVING * alone:
            return None
        # Words around the run may belong to an edited notice or to other text.
        for low, high in ((max(0, first - SEQUENCE), end + SEQUENCE), (first, end)):
            matcher = difflib.SequenceMatcher(None, self.words[name], words[low:high], autojunk=False)
            blocks = [b for b in matcher.get_matching_blocks() if b.size >= 2]
            a, b = blocks[0], blocks[-1]
            ours, theirs = self.words[name][a.a : b.a + b.size], words[low + a.b : low + b.b + b.size]
            if len(ours) + len(theirs) - 2 * sum(x.size for x in blocks) <= MOST_DIFFERENCES * len(ours):
                stop = PUNCTUATION.match(line, places[low + b.b + b.size - 1][1]).end()
                missing, added = [w for w in ours if w not in theirs], [w for w in theirs if w not in ours]
                return saved, (places[low + a.b][0], stop, name, saved / alone, missing, added)
        return None


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """License notices in ``doc_id, text``: the block's place, the license, and how its wording differs."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates)
        kinds = [pa.int64()] * 3 + [pa.string(), pa.float64()] + [pa.list_(pa.string())] * 2
        for batch in batches:
            rows = [(i, *x) for i, t in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()) for x in scanner.scan(t or "")]
            if rows:
                names = [x.split()[0] for x in FOUND.split(", ")]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(scan, FOUND)


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
