"""Find license statements by conditional compression.

Sentences that speak of rights are compressed with the wording of each license as a raw dictionary. The
license that shortens a sentence most is its candidate, and the words in which both differ decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.llm import tables

#: usual statements of each license, the header for source files, and the title or clause that tells its full text from others
WORDINGS = {
    "MIT": "Released under the MIT License. Licensed under the MIT License. This project is licensed under the terms of the MIT license."
        " Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the 'Software'),"
        " to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,"
        " and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions."
        " SPDX-License-Identifier: MIT.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0. This work is licensed under the Apache License, Version 2.0."
        " Apache License Version 2.0, January 2004. SPDX-License-Identifier: Apache-2.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2. Released under the GNU GPL version 2."
        " Redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 2."
        " GNU General Public License Version 2, June 1991."
        " SPDX-License-Identifier: GPL-2.0. SPDX-License-Identifier: GPL-2.0-only. SPDX-License-Identifier: GPL-2.0-or-later.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3. Released under the GNU GPL version 3."
        " Redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 3."
        " GNU General Public License Version 3, 29 June 2007."
        " SPDX-License-Identifier: GPL-3.0. SPDX-License-Identifier: GPL-3.0-only. SPDX-License-Identifier: GPL-3.0-or-later.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License. Licensed under the 3-clause BSD license."
        " Neither the name of nor the names of contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission. SPDX-License-Identifier: BSD-3-Clause.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1. Released under the GNU LGPL version 2.1."
        " Redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, version 2.1."
        " GNU Lesser General Public License Version 2.1, February 1999."
        " SPDX-License-Identifier: LGPL-2.1. SPDX-License-Identifier: LGPL-2.1-only. SPDX-License-Identifier: LGPL-2.1-or-later.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3. Released under the GNU LGPL version 3."
        " Redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, version 3."
        " GNU Lesser General Public License Version 3, 29 June 2007."
        " SPDX-License-Identifier: LGPL-3.0. SPDX-License-Identifier: LGPL-3.0-only. SPDX-License-Identifier: LGPL-3.0-or-later.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3. Released under the GNU AGPL version 3."
        " Redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, version 3."
        " GNU Affero General Public License Version 3, 19 November 2007."
        " SPDX-License-Identifier: AGPL-3.0. SPDX-License-Identifier: AGPL-3.0-only. SPDX-License-Identifier: AGPL-3.0-or-later.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. Licensed under the Mozilla Public License, version 2.0."
        " Mozilla Public License Version 2.0. SPDX-License-Identifier: MPL-2.0.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License. Licensed under the 2-clause BSD license. SPDX-License-Identifier: BSD-2-Clause.",
    "ISC": "Released under the ISC License. Licensed under the ISC license. Permission to use, copy, modify, and/or distribute this software for any purpose"
        " with or without fee is hereby granted. SPDX-License-Identifier: ISC.",
    "CC-BY-4.0": "Licensed under CC BY 4.0. This work is licensed under a Creative Commons Attribution 4.0 International License."
        " Creative Commons Attribution 4.0 International Public License. SPDX-License-Identifier: CC-BY-4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0. This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."
        " Creative Commons Attribution-ShareAlike 4.0 International Public License. SPDX-License-Identifier: CC-BY-SA-4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0. This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."
        " Creative Commons Attribution-NonCommercial 4.0 International Public License. SPDX-License-Identifier: CC-BY-NC-4.0.",
    "all-rights-reserved": "All rights reserved.",
}
#: words that turn a statement into one of another license
OTHER_LICENSE = {"GPL-2.0": {"lesser", "library", "affero"}, "GPL-3.0": {"lesser", "library", "affero"}}
#: words that deny a statement when they stand inside it or shortly before
DENIALS = {"not", "never", "neither", "nor", "no", "isn", "aren", "wasn", "cannot"}
_SHORTLY = 3
_SPEAKS_OF_RIGHTS = r"(?i)licen[sc]|copyright|rights reserved|public domain|creative commons|prior written permission|permission to use"
#: the end of a sentence, of a paragraph (a line without words), or of a line with an SPDX tag
_SENTENCE_END = r"(?<=[.!?])\s+|\R[^\w\r\n]*(?:\R[^\w\r\n]*)+|\R(?<=SPDX-License-Identifier:[^\r\n]{1,200}[\r\n]{1,2})|\R(?=[^\w\r\n]*SPDX-License-Identifier:)"
#: the end of a sentence or line
_LINE_END = r"[\r\n]+|(?<=[.!?])\s+"
#: a line break inside a sentence, with the comment marks around it
_WRAP = r"(?<![ \t])[ \t]*+\R[ \t]*(?:(?:#+|//+|\*+|;+|--+|%+)[ \t]+)?"
_WORD = re.compile(r"[\w.\-]*\w")


def _words(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


class Matcher:
    """Ranks licenses by how much their wording shortens a sentence and confirms the best ones."""

    def __init__(self, wordings: dict[str, str]):
        compressor = zstandard.ZstdCompressor
        self.plain = compressor(level=19)
        self.given = {name: compressor(level=19, dict_data=zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
                      for name, text in wordings.items()}
        self.statements = {name: [_words(s) for s in re.split(r"(?<=\.)\s+(?=[A-Z])", text)] for name, text in wordings.items()}

    def match(self, sentence: str) -> list[tuple[str, float, str]]:
        """Every license that the sentence states, with the share of the compressed size that its wording saves and the words around the
        statement. All words of a statement must be there in order, without a denial inside it or shortly before."""
        data = sentence.encode()
        alone = len(self.plain.compress(data))
        saved = sorted(((1 - len(c.compress(data)) / alone, name) for name, c in self.given.items()), reverse=True)
        words, found = _words(sentence), []
        for share, name in saved:
            if share <= 0:
                break
            confirmed = (self._around(name, statement, words) for statement in self.statements[name])
            others = next((o for o in confirmed if o is not None), None)
            if others is not None:
                found.append((name, share, " ".join(others)))
        return found

    @staticmethod
    def _around(name: str, statement: list[str], words: list[str]) -> list[str] | None:
        """The words besides ``statement``, or None when the sentence does not make it."""
        steps = SequenceMatcher(None, statement, words, autojunk=False).get_opcodes()
        if any(kind not in ("equal", "insert") for kind, *_ in steps):
            return None
        equal = [(a, b) for kind, _, _, a, b in steps if kind == "equal"]
        near = words[max(equal[0][0] - _SHORTLY, 0):equal[0][0]] + [w for (_, a), (b, _) in zip(equal[:-1], equal[1:], strict=True) for w in words[a:b]]
        extra = [w for kind, _, _, a, b in steps if kind == "insert" for w in words[a:b]]
        return extra if DENIALS.isdisjoint(near) and OTHER_LICENSE.get(name, set()).isdisjoint(extra) else None


def license_statements(docs: DataFrame, wordings: dict[str, str] = WORDINGS) -> DataFrame:
    """``doc_id, sentence, license, saved, other_words`` for every confirmed statement in ``docs``.

    A sentence that states several licenses gives a row for each. One over several lines is reported unless one line of the text
    states the same license. Each distinct sentence is judged once. A null or empty text has no sentences; a repeated sentence is
    reported once per row that holds it.
    """
    lines = F.split("text", _LINE_END)
    joined = F.transform(F.split("text", _SENTENCE_END), lambda piece: F.regexp_replace(piece, _WRAP, " "))
    pieces = F.concat(F.transform(F.array_distinct(lines), lambda s: F.struct(s.alias("sentence"), F.lit(False).alias("wrapped"))),
                      F.transform(F.array_except(joined, lines), lambda s: F.struct(s.alias("sentence"), F.lit(True).alias("wrapped"))))
    sentences = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").select("row", "doc_id", F.inline(pieces))
                 .where(F.col("sentence").rlike(_SPEAKS_OF_RIGHTS)))
    sentences = tables.stored(sentences, "rights-sentences")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(wordings)
        for batch in batches:
            found = [(s, *statement) for s in batch.column("sentence").to_pylist() for statement in matcher.match(s)]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.string(), pa.float64(), pa.string()))],
                                             ["sentence", "license", "saved", "other_words"])

    judged = (sentences.select("sentence").distinct()
              .mapInArrow(judge, "sentence string, license string, saved double, other_words string"))
    found = tables.stored(sentences.join(judged, "sentence"), "license-statements")
    in_lines = found.where("not wrapped").select(F.col("row").alias("of_row"), F.col("license").alias("of_license"))
    known = F.col("wrapped") & (F.col("row") == F.col("of_row")) & (F.col("license") == F.col("of_license"))
    return found.join(in_lines, known, "left_anti").select("doc_id", "sentence", "license", "saved", "other_words")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license statement in the documents."""
    return license_statements(tables.read(spark, folder, "documents").select("doc_id", "text"))
