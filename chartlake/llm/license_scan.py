"""Licences that texts are under, found by ordered signature rules.

Rules are regular expressions over a text's words.  A rule runs only on texts that hold all of its
keywords.  Where detections overlap, priority decides: one that lies within another of the same or a stronger kind is
dropped, so "gnu general public license version 3" is not also read as a licence without version.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of evidence, strongest first, and how sure each makes the licence.
KINDS = {"tag": 1.0, "grant": 0.9, "text": 0.8, "address": 0.7, "name": 0.5}

#: Phrases of which every place is reported, whatever they overlap with: (words, label).
PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))

#: Label; names; identifiers in tags; addresses.  Alternatives are separated by ";", and all is written as words in
#: lower case.  "license" also stands for "licence", and "V" for an optional
#: "version" or "v".
LICENSES = """
mit | mit license; expat license | mit | opensource org licenses mit
mit-0 | mit no attribution license; mit 0 license | mit 0 | opensource org licenses mit 0
x11 | x11 license; mit x11 license | x11 |
apache-1.1 | apache software licenseV 1 1; apache licenseV 1 1 | apache 1 1 | apache org licenses license 1 1
apache-2 | apache licenseV 2(?: 0)?; apache software licenseV 2(?: 0)?; apache 2 0 license | apache 2 0 | apache org licenses license 2 0
apache | apache license; apache software license | apache | apache org licenses
bsd-0 | zero clause bsd license; bsd 0 clause license | 0bsd |
bsd-2 | bsd 2 clause license; simplified bsd license; freebsd license; 2 clause bsd license | bsd 2 clause | opensource org licenses bsd 2 clause
bsd-3 | bsd 3 clause license; new bsd license; modified bsd license; 3 clause bsd license | bsd 3 clause | opensource org licenses bsd 3 clause
bsd-4 | bsd 4 clause license; original bsd license; 4 clause bsd license | bsd 4 clause |
bsd | bsd license; bsd style license | bsd | opensource org licenses bsd license
gpl-1 | gnu general public licenseV 1(?: 0)?; gnu gplV 1(?: 0)?; gplv1 | gpl 1 0(?: only| or later)? | gnu org licenses old licenses gpl 1 0
gpl-2 | gnu general public licenseV 2(?: 0)?; gnu gplV 2(?: 0)?; gplv2; gplV 2(?: 0)? | gpl 2 0(?: only| or later)? | gnu org licenses old licenses gpl 2 0; gnu org licenses gpl 2 0
gpl-3 | gnu general public licenseV 3(?: 0)?; gnu gplV 3(?: 0)?; gplv3; gplV 3(?: 0)? | gpl 3 0(?: only| or later)? | gnu org licenses gpl 3 0
gpl | gnu general public license; gnu gpl; gpl license | gpl | gnu org licenses gpl; gnu org copyleft gpl
lgpl-2 | gnu library general public licenseV 2(?: 0)?; lgplv2; lgplV 2 0 | lgpl 2 0(?: only| or later)? | gnu org licenses old licenses lgpl 2 0
lgpl-2.1 | gnu lesser general public licenseV 2 1; gnu lgplV 2 1; lgplv2 1; lgplV 2 1 | lgpl 2 1(?: only| or later)? | gnu org licenses old licenses lgpl 2 1; gnu org licenses lgpl 2 1
lgpl-3 | gnu lesser general public licenseV 3(?: 0)?; gnu lgplV 3(?: 0)?; lgplv3; lgplV 3(?: 0)? | lgpl 3 0(?: only| or later)? | gnu org licenses lgpl 3 0
lgpl | gnu lesser general public license; gnu library general public license; gnu lgpl | lgpl | gnu org licenses lgpl
agpl-3 | gnu affero general public licenseV 3(?: 0)?; gnu agplV 3(?: 0)?; agplv3; agplV 3(?: 0)? | agpl 3 0(?: only| or later)? | gnu org licenses agpl 3 0
agpl | gnu affero general public license; affero general public license; gnu agpl | agpl | gnu org licenses agpl
gfdl | gnu free documentation license; gfdl | gfdl 1 [123](?: only| or later)? | gnu org licenses fdl; gnu org copyleft fdl
mpl-1.1 | mozilla public licenseV 1 1; mplV 1 1 | mpl 1 1 | mozilla org mpl 1 1; mozilla org mpl mpl 1 1
mpl-2 | mozilla public licenseV 2(?: 0)?; mplV 2(?: 0)? | mpl 2 0 | mozilla org mpl 2 0
mpl | mozilla public license | mpl | mozilla org mpl
epl-1 | eclipse public licenseV 1(?: 0)?; epl v?1(?: 0)? | epl 1 0 | eclipse org legal epl v10
epl-2 | eclipse public licenseV 2(?: 0)?; epl v?2(?: 0)? | epl 2 0 | eclipse org legal epl 2 0; eclipse org legal epl v20
epl | eclipse public license | epl |
cddl | common development and distribution license | cddl 1 [01] | opensource org licenses cddl
cpl-1 | common public license | cpl 1 0 | opensource org licenses cpl1 0
isc | isc license; internet systems consortium license | isc | opensource org licenses isc
zlib | zlib license; zlib libpng license | zlib | opensource org licenses zlib
libpng | libpng license | libpng(?: 2 0)? |
boost | boost software license | bsl 1 0 | boost org license 1 0
unlicense | the unlicense; unlicense license | unlicense | unlicense org
wtfpl | do what the fuck you want to public license; wtfpl | wtfpl | wtfpl net
artistic-1 | artistic licenseV 1(?: 0)? | artistic 1 0(?: perl)? | opensource org licenses artistic license 1 0
artistic-2 | artistic licenseV 2(?: 0)? | artistic 2 0 | opensource org licenses artistic license 2 0
artistic | artistic license; perl artistic license | artistic |
postgresql | postgresql license | postgresql | opensource org licenses postgresql
python | python software foundation license; psf license | psf 2 0; python 2 0 | python org psf license; docs python org 3 license
ruby | ruby license | ruby |
php | php licenseV 3(?: 01)?; php license | php 3 0; php 3 01 | php net license
openssl | openssl license | openssl | openssl org source license
curl | curl license | curl | curl se docs copyright
ms-pl | microsoft public license | ms pl | opensource org licenses ms pl
ms-rl | microsoft reciprocal license | ms rl | opensource org licenses ms rl
eupl | european union public license | eupl 1 [012] | eupl eu; joinup ec europa eu collection eupl
osl-3 | open software license | osl 3 0 | opensource org licenses osl 3 0
ofl | sil open font license; open font license | ofl 1 [01] | scripts sil org ofl; openfontlicense org
ncsa | university of illinois ncsa open source license; ncsa license | ncsa | opensource org licenses ncsa
odbl | open database license; odc open database license; odbl | odbl 1 0 | opendatacommons org licenses odbl
odc-by | open data commons attribution license; odc by license | odc by 1 0 | opendatacommons org licenses by
pddl | public domain dedication and license; odc pddl | pddl 1 0 | opendatacommons org licenses pddl
ogl-uk | open government license | ogl uk [123] 0 | nationalarchives gov uk doc open government license
sspl | server side public license | sspl 1 0 | mongodb com licensing server side public license
busl | business source license | busl 1 1 | mariadb com bsl11
elastic | elastic license | elastic 2 0 | elastic co licensing elastic license
cc0 | cc0; cc0 1 0; creative commons zero | cc0 1 0 | creativecommons org publicdomain zero
cc-by | cc by; creative commons attribution | cc by [1234] [05] | creativecommons org licenses by
cc-by-sa | cc by sa; creative commons attribution share ?alike | cc by sa [1234] [05] | creativecommons org licenses by sa
cc-by-nd | cc by nd; creative commons attribution no ?deriv(?:ative)?s | cc by nd [1234] [05] | creativecommons org licenses by nd
cc-by-nc | cc by nc; creative commons attribution non ?commercial | cc by nc [1234] [05] | creativecommons org licenses by nc
cc-by-nc-sa | cc by nc sa; creative commons attribution non ?commercial share ?alike | cc by nc sa [1234] [05] | creativecommons org licenses by nc sa
cc-by-nc-nd | cc by nc nd; creative commons attribution non ?commercial no ?deriv(?:ative)?s | cc by nc nd [1234] [05] | creativecommons org licenses by nc nd
"""

#: Sentences that occur in the licences themselves, or that state the terms without a licence's name.
TEXTS = """
mit | permission is hereby granted free of charge to any person obtaining a copy of this software
apache-2 | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
bsd | redistribution and use in source and binary forms with or without modification are permitted
bsd-3 | may be used to endorse or promote products derived from this software without specific prior written permission
isc | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
gpl | this program is free software you can redistribute it and or modify it
lgpl | this library is free software you can redistribute it and or modify it
agpl | if your software can interact with users remotely through a computer network
mpl-2 | this source code form is subject to the terms of the mozilla public license v 2 0
zlib | this software is provided as is without any express or implied warranty in no event will the authors be held liable
boost | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
unlicense | this is free and unencumbered software released into the public domain
gfdl | permission is granted to copy distribute and or modify this document
public-domain | (?:is|are|been) (?:in|placed in|released into|dedicated to) the public domain
all-rights-reserved | all rights reserved
no-redistribution | may not be (?:reproduced|republished|redistributed|copied) (?:or [a-z]+ )?without (?:the )?(?:prior |express |written )*(?:permission|consent)
"""

_GRANT = ("(?:licensed|released|distributed|available|published|provided|offered|covered|governed) (?:under|by) "
          "(?:the terms of |the terms and conditions of )?(?:the |an |a )?")


@dataclass(frozen=True)
class Rule:
    """``pattern`` fits whole words; texts without all ``keywords`` can't match it."""

    label: str
    kind: str
    pattern: str
    keywords: frozenset[bytes]
    listed: bool = False


def rule(label: str, kind: str, words: str, before: str = "", listed: bool = False) -> Rule:
    """A rule for ``words``, whose keywords are the words that every text it fits has."""
    certain = words
    for open_part in (r"V [0-9 ]+", r"\S+ \?\S*", r"\S*(?:\([^()]*\)[?*]?)+[^\s(]*", r"\S*[?\[\]]\S*", r"\blicense\b"):
        certain = re.sub(open_part, " ", certain)
    pattern = re.sub(r"\blicense\b", "licen[cs]e", words.replace("V ", "(?: | v| version )"))
    return Rule(label, kind, before + pattern, frozenset(certain.encode().split()), listed)


def signature_rules() -> list[Rule]:
    """All rules in their order: of detections that are equal in place and kind, that of the first rule stays."""
    rules = [rule(label, "grant", words, listed=True) for words, label in PHRASES]
    for line in LICENSES.strip().splitlines():
        label, *cells = re.split(r" \|(?: |$)", line)
        names, tags, addresses = ([part.strip() for part in cell.split(";") if part.strip()] for cell in cells)
        rules += [rule(label, "tag", "spdx license identifier " + tag) for tag in tags]
        rules += [rule(label, "grant", name, _GRANT) for name in names]
        rules += [rule(label, "address", address) for address in addresses]
        rules += [rule(label, "name", name) for name in names]
    return rules + [rule(label, "text", words) for label, words in (line.split(" | ") for line in TEXTS.strip().splitlines())]


#: ASCII letters in lower case, digits and all bytes of other characters; anything else separates words.
_WORD_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))

Detection = tuple[int, int, str, str, bool]


class Scanner:
    """Detections in one text at a time: first word, end (exclusive), label, kind, and whether it is from a listed phrase."""

    def __init__(self, rules: list[Rule]):
        uses = Counter(word for r in rules for word in r.keywords)
        self.rules: dict[bytes, list[tuple[int, Rule, re.Pattern]]] = defaultdict(list)
        for order, r in enumerate(rules):
            rarest = min(r.keywords, key=lambda word: (uses[word], -len(word), word))
            self.rules[rarest].append((order, r, re.compile(f" {r.pattern}(?= )".encode())))

    def __call__(self, text: bytes) -> tuple[int, list[Detection]]:
        words = text.translate(_WORD_BYTES).split()
        present = set(words)
        due = [entry for word in self.rules.keys() & present for entry in self.rules[word] if entry[1].keywords <= present]
        if not due:
            return len(words), []
        line = b" %b " % b" ".join(words)
        found = [(*match.span(), order, r) for order, r, pattern in due for match in pattern.finditer(line)]
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        places = np.searchsorted(spaces, [f[:2] for f in found]).tolist() if found else []
        return len(words), resolved([(start, end, order, r) for (start, end), (_, _, order, r) in zip(places, found)])


def resolved(found: list[tuple[int, int, int, Rule]]) -> list[Detection]:
    """The detections (first word, end, order of the rule, rule) that stay, by place.

    One goes if it lies within another of the same or a stronger kind; of equal ones the first rule stays.  Those
    of listed phrases always stay.
    """
    kinds = list(KINDS)
    reach = [0] * len(kinds)  # how far the detections so far go, for each kind
    kept = []
    for start, end, _, r in sorted(found, key=lambda f: (f[0], -f[1], kinds.index(f[3].kind), f[2])):
        kind = kinds.index(r.kind)
        if r.listed or max(reach[: kind + 1]) < end:
            kept.append((start, end, r.label, r.kind, r.listed))
        reach[kind] = max(reach[kind], end)
    return kept


def find_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``doc_id, n_words, detections, score`` for every row of ``docs (doc_id, text)``.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII.  ``detections`` has ``start`` and
    ``end`` (in words, from 0, end exclusive), ``label``, ``kind`` and ``listed`` (from ``PHRASES``), by place.  ``score``
    tells how sure the surest is, 0 without any.  NULL and empty texts have no words.  Repeated rows stay, other columns are ignored.
    """
    rules = signature_rules() if rules is None else rules
    fields = [("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("kind", pa.string()), ("listed", pa.bool_())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = Scanner(rules)
        for batch in batches:
            results = [scan(text.as_py() or b"") for text in batch.column("text").cast(pa.binary())]
            detections = [[dict(zip(("start", "end", "label", "kind", "listed"), d)) for d in found] for _, found in results]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in results], pa.int64()), pa.array(detections, pa.list_(pa.struct(fields))),
                 pa.array([max((KINDS[d[3]] for d in found), default=0.0) for _, found in results], pa.float64())],
                ["doc_id", "n_words", "detections", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, detections array<struct<start: long, end: long, label: string, kind: string, listed: boolean>>, "
             "score double")
