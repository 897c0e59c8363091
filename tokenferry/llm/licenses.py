"""License scans with ordered signature rules.

Texts are reduced to lower-case words with one space between them, so a rule is
a plain regular expression over that line.  Rules know passages of the licenses
themselves and the usual ways to grant one by its name, also several joined by
"or" or "and".  A rule runs only if one of its keywords occurs.  Where detections
overlap, one that lies inside another of the same or a better priority is
dropped; the counted base phrases always stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tokenferry.llm.rows import id_and_bytes, read, slices

BASE_PHRASES = {b"under the mit license": "mit", b"apache license version 2": "apache-2", b"cc by nc": "cc-by-nc"}

def versioned(names: bytes, version: bytes, short: bytes = b"") -> bytes:
    """Pattern of a license's long or short name with a version.  The short name
    may also follow the long one, as may who published the license."""
    published = rb"(?: as published by the free software foundation)?(?: either)?"
    also = rb"(?: %b)?" % short if short else b""
    either = rb"(?:%b|%b)" % (names, short) if short else rb"(?:%b)" % names
    return rb"%b(?: licen[cs]e)?%b%b(?: version| v)? ?v?%b(?: only| or later)?" % (either, also, published, version)


def creative_commons(long: bytes, short: bytes) -> bytes:
    return rb"(?:creative commons |cc )(?:%b|%b)(?: [1-4] [05])?(?: international| unported| generic)?" % (long, short)


#: Label, keywords of which every way to name the license holds one, and how it
#: is named: by its SPDX identifier, its long name and usual short forms.
LICENSES = [
    ("0bsd", (b"0bsd", b"zero clause"), b"0bsd|bsd zero clause|zero clause bsd"),
    ("afl-3", (b"academic", b"afl"), versioned(b"academic free", b"3(?: 0)?", b"afl")),
    ("agpl-3", (b"affero", b"agpl"), b"(?:gnu )?" + versioned(b"affero general public", b"3(?: 0)?", b"(?:gnu )?agpl")),
    ("apache-1.1", (b"apache", b"asl"), versioned(b"apache(?: software)?", b"1 1", b"asl")),
    ("apache-2", (b"apache", b"asl"), versioned(b"apache(?: software)?", b"2(?: 0)?", b"asl")),
    ("artistic-2", (b"artistic",), versioned(b"artistic", b"2(?: 0)?")),
    ("blueoak-1", (b"blue oak", b"blueoak"), b"blue ?oak(?: model)?(?: licen[cs]e)?(?: version)?(?: v?1 0 0)?"),
    ("bsd-2-clause", (b"bsd",), b"(?:simplified|2 clause|two clause) bsd|bsd (?:2|two) clause"),
    ("bsd-3-clause", (b"bsd",), b"(?:new|revised|modified|3 clause|three clause) bsd|bsd (?:3|three) clause"),
    ("bsd-4-clause", (b"bsd",), b"(?:original|4 clause|four clause) bsd|bsd (?:4|four) clause"),
    ("bsl-1", (b"boost", b"bsl"), versioned(b"boost(?: software)?", b"1(?: 0)?") + b"|bsl v?1 0"),
    ("busl-1.1", (b"business", b"busl", b"bsl"), versioned(b"business source", b"1 1", b"bu?sl")),
    ("cc-by", (b"attribution", b"cc by", b"commons by"), creative_commons(b"attribution", b"by")),
    ("cc-by-nc", (b"commercial", b"by nc"), creative_commons(b"attribution non ?commercial", b"by nc")),
    ("cc-by-nc-nd", (b"commercial", b"by nc nd"), creative_commons(b"attribution non ?commercial no ?deriv(?:ative)?s", b"by nc nd")),
    ("cc-by-nc-sa", (b"commercial", b"by nc sa"), creative_commons(b"attribution non ?commercial share ?alike", b"by nc sa")),
    ("cc-by-nd", (b"deriv", b"by nd"), creative_commons(b"attribution no ?deriv(?:ative)?s", b"by nd")),
    ("cc-by-sa", (b"share", b"by sa"), creative_commons(b"attribution share ?alike", b"by sa")),
    ("cc0-1", (b"cc0", b"commons zero"), b"(?:(?:creative commons )?cc0|creative commons zero)(?: v?1 0)?(?: universal)?"),
    ("cddl-1", (b"distribution", b"cddl"), versioned(b"common development and distribution", b"1(?: [01])?", b"cddl")),
    ("cecill-2", (b"cecill",), versioned(b"cecill(?: free software)?", b"2(?: [01])?")),
    ("ecl-2", (b"educational", b"ecl"), versioned(b"educational community", b"2(?: 0)?", b"ecl")),
    ("epl-1", (b"eclipse", b"epl"), versioned(b"eclipse public", b"1(?: 0)?", b"epl")),
    ("epl-2", (b"eclipse", b"epl"), versioned(b"eclipse public", b"2(?: 0)?", b"epl")),
    ("eupl-1.2", (b"european", b"eupl"), versioned(b"european union public", b"1 2", b"eupl")),
    ("gfdl-1.3", (b"documentation", b"fdl"), b"(?:gnu )?" + versioned(b"free documentation", b"1 [1-3]", b"(?:gnu )?g?fdl")),
    ("gpl-2", (b"general public", b"gpl"), b"(?:gnu )?" + versioned(b"general public", b"2(?: 0)?", b"(?:gnu )?gpl")),
    ("gpl-3", (b"general public", b"gpl"), b"(?:gnu )?" + versioned(b"general public", b"3(?: 0)?", b"(?:gnu )?gpl")),
    ("isc", (b"isc",), b"isc"),
    ("lgpl-2.1", (b"lesser", b"lgpl"), b"(?:gnu )?" + versioned(b"lesser general public", b"2 1", b"(?:gnu )?lgpl")),
    ("lgpl-3", (b"lesser", b"lgpl"), b"(?:gnu )?" + versioned(b"lesser general public", b"3(?: 0)?", b"(?:gnu )?lgpl")),
    ("mit", (b"mit", b"expat"), b"mit|expat"),
    ("mpl-1.1", (b"mozilla", b"mpl"), versioned(b"mozilla public", b"1 1", b"mpl")),
    ("mpl-2", (b"mozilla", b"mpl"), versioned(b"mozilla public", b"2(?: 0)?", b"mpl")),
    ("ms-pl", (b"microsoft", b"ms pl"), b"microsoft public|ms pl"),
    ("odbl-1", (b"database", b"odbl"), versioned(b"open (?:data commons open )?database", b"1(?: 0)?", b"odbl") + b"|odbl"),
    ("ofl-1.1", (b"font", b"ofl"), b"(?:sil )?" + versioned(b"open font", b"1 1", b"ofl")),
    ("osl-3", (b"open software", b"osl"), versioned(b"open software", b"3(?: 0)?", b"osl")),
    ("postgresql", (b"postgresql",), b"postgresql"),
    ("python-2", (b"python", b"psf"), versioned(b"python(?: software foundation)?", b"2(?: 0)?", b"psf")),
    ("unlicense", (b"unlicense",), b"unlicense"),
    ("upl-1", (b"universal", b"upl"), versioned(b"universal permissive", b"1(?: 0)?", b"upl")),
    ("wtfpl", (b"what the", b"wtfpl"), b"do what the (?:fuck|hell) you want to(?: public)?|wtfpl"),
    ("zlib", (b"zlib",), b"zlib(?: libpng)?"),
    ("zpl-2.1", (b"zope", b"zpl"), versioned(b"zope public", b"2 1", b"zpl")),
]

#: Passages by which a license's own text is known, each with a keyword in it.
PASSAGES = [
    ("0bsd", b"hereby granted", b"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("agpl-3", b"affero", b"gnu affero general public license version 3 19 november 2007"),
    ("apache-2", b"january 2004", b"apache license version 2 0 january 2004"),
    ("artistic-2", b"artistic", b"the artistic license 2 0 copyright c 2000 2006 the perl foundation"),
    ("bsd", b"bsd", b"(?:under|by) (?:the |a )?(?:terms of the )?bsd(?: style| type)? licen[cs]e"),
    ("bsd", b"binary forms", b"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-3-clause", b"endorse", rb"neither the names? of (?:\S+ ){1,20}?may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", b"advertising", b"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsl-1", b"organization", b"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("epl-2", b"eclipse", b"the accompanying program is provided under the terms of this eclipse public license"),
    ("gfdl-1.3", b"november 2008", b"gnu free documentation license version 1 3 3 november 2008"),
    ("gpl-2", b"june 1991", b"gnu general public license version 2 june 1991"),
    ("gpl-3", b"june 2007", b"gnu general public license version 3 29 june 2007"),
    ("isc", b"hereby granted", b"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("lgpl-2.1", b"february 1999", b"gnu lesser general public license version 2 1 february 1999"),
    ("lgpl-3", b"june 2007", b"gnu lesser general public license version 3 29 june 2007"),
    ("mit", b"hereby granted", b"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2", b"mozilla", b"mozilla public license version 2 0 1 definitions"),
    ("ofl-1.1", b"february 2007", b"sil open font license version 1 1 26 february 2007"),
    ("postgresql", b"written agreement", b"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("unlicense", b"unencumbered", b"this is free and unencumbered software released into the public domain"),
    ("wtfpl", b"you just do", b"you just do what the (?:fuck|hell) you want to"),
    ("zlib", b"freely subject", b"permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to"),
]

#: How a text grants a license, from the surest wording to the loosest, and how
#: far each wording is trusted.  ``%s`` stands for the license's name.
WORDINGS = [
    (b"spdx license identifier (?:%s)", 1.0),
    (b"(?:licensed|released|distributed|published|provided|available) under (?:the )?(?:terms of )?(?:the )?(?:%s)(?: licen[cs]e)?", 0.95),
    (b"(?:subject to|governed by|covered by) (?:the )?(?:terms of )?(?:the )?(?:%s)(?: licen[cs]e)?", 0.9),
    (b"under the terms(?: and conditions)? of (?:the )?(?:%s)(?: of the licen[cs]e)?", 0.9),
    (b"under (?:the )?(?:terms of )?(?:the )?(?:%s)(?: licen[cs]e)", 0.85),
    (b"licen[cs]e (?:is )?(?:the )?(?:%s)", 0.7),
    (b"(?:%s) licen[cs]e", 0.6),
]
#: One of these is in every passage and wording above.
_GRANTS = (b"licen", b"under ", b"subject to", b"governed by", b"covered by", b"permission ", b"redistribution ", b"endorse ", b"advertising ", b"unencumbered ", b"you just do ")


@dataclass(frozen=True)
class Rule:
    priority: int
    keywords: tuple[bytes, ...]
    label: str
    pattern: re.Pattern[bytes]
    trust: float


def signature_rules() -> list[Rule]:
    """The passages, then every wording for every license, in order of priority."""
    passages = [Rule(0, (keyword,), label, re.compile(b" (?:" + passage + b")(?= )"), 1.0) for label, keyword, passage in PASSAGES]
    return passages + [
        Rule(priority, keywords, label, re.compile(b" " + wording.replace(b"%s", name) + b"(?= )"), trust)
        for priority, (wording, trust) in enumerate(WORDINGS, 1)
        for label, keywords, name in LICENSES
    ]


RULES = signature_rules()
#: A license named right after another one, by label.
JOINED = [(label, re.compile(rb" (?:and or|or|and)(?: the)? (?:" + name + rb")(?: licen[cs]e)?(?= )")) for label, _, name in LICENSES]
KEYWORDS = sorted({keyword for rule in RULES for keyword in rule.keywords})
#: Letters and digits in lower case, bytes above ASCII as they are, all else a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


@dataclass(frozen=True)
class Detection:
    start: int
    end: int
    priority: int
    label: str
    trust: float


def unsuppressed(found: list[Detection]) -> list[Detection]:
    """Detections that lie in no other one of the same or a better priority;
    of equal spans the first rule's stays.

    In order of their starts, one lies in an earlier one if that ends no sooner,
    so the farthest end of each priority is all that has to be kept.
    """
    kept: list[Detection] = []
    farthest = [-1] * (len(WORDINGS) + 1)
    for d in sorted(found, key=lambda d: (d.start, -d.end, d.priority)):
        if max(farthest[: d.priority + 1]) < d.end:
            kept.append(d)
            farthest[d.priority] = d.end
    return kept


def joined(line: bytes, first: Detection) -> Iterator[Detection]:
    """The licenses that a grant names after its first one: "MIT or Apache-2.0"."""
    end = first.end
    while line.startswith((b" or ", b" and "), end):
        names = [(m.end(), label) for label, pattern in JOINED if (m := pattern.match(line, end))]
        if not names:
            break
        start, (end, label) = end, max(names)
        yield Detection(start, end, first.priority, label, first.trust)


def scan(text: bytes) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Word count, base places, their first and last word, base labels, all
    labels, and the trust in the surest detection."""
    words = text.translate(_WORD_BYTES).split()
    line = b" " + b" ".join(words) + b" "
    starts, base = [], set()
    for phrase, label in BASE_PHRASES.items():
        at = line.find(b" " + phrase + b" ")
        while at >= 0:
            starts.append(at)
            base.add(label)
            at = line.find(b" " + phrase + b" ", at + 1)
    found = []
    if any(grant in line for grant in _GRANTS):
        present = {k for k in KEYWORDS if k in line}
        for rule in RULES if present else ():
            if not present.isdisjoint(rule.keywords):
                found += (Detection(m.start(), m.end(), rule.priority, rule.label, rule.trust) for m in rule.pattern.finditer(line))
    kept = unsuppressed(found)
    kept += [more for d in kept if d.priority for more in joined(line, d)]
    labels = base | {d.label for d in kept}
    first, last = (line.count(b" ", 0, min(starts)), line.count(b" ", 0, max(starts))) if starts else (None, None)
    score = max([0.0, *(d.trust for d in kept), *([1.0] if starts else [])])
    return len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License labels of every row.

    A null, empty or clean text has empty label lists, null positions and score
    0.  Rows are independent: repeated rows and null ids pass through.
    """
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = [column.split()[0] for column in SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = zip(*map(scan, part.column(1).to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, t) for c, t in zip(found, types, strict=True))], names)

    return id_and_bytes(docs, id_col, text_col).mapInArrow(run, SCHEMA)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of all documents."""
    return scan_documents(read(spark, sf_dir, "documents"))
