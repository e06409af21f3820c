"""License statements in texts, found by ordered signature rules.

A rule is a hand-written pattern with a label, a priority and a keyword. Only
texts that hold a rule's keyword are searched with its pattern. Where matches
overlap, one that lies within a match of a higher or equal priority is
dropped, so `GNU Lesser General Public License` is no general public license.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import textbytes
from tillroll.sources.tables import read_source

# Word characters: digits, small letters and everything beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
LETTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases whose places are always counted, whatever other rules find there:
# phrase, label and the word that gates the search.
PHRASES = (
    ("cc by", "cc-by", "cc"),
    ("general public license", "gpl", "general"),
    ("all rights reserved", "reserved", "reserved"),
)

# label | name as written in prose | identifier | address
# A space stands for any white space, ` ?` for any or none. Names without a common word are apart by ` ; `.
LICENSES = r"""
apache-1.1 | apache (?:software )?license,?(?: version)? 1\.1 | apache-1\.1 | apache\.org/licenses/license-1\.1
apache-2.0 | apache license,?(?: version)? 2(?:\.0)? | apache-2\.0 | apache\.org/licenses/license-2\.0
mit | mit license | mit | opensource\.org/licenses?/mit
mit-0 | mit no attribution(?: license)? | mit-0 | opensource\.org/licenses?/mit-0
x11 | x11 license | x11 | xfree86\.org/3\.3\.6/copyright2
isc | isc license | isc | opensource\.org/licenses?/isc
bsd-2-clause | (?:simplified bsd|bsd 2-clause(?: \W{0,3}simplified\W{0,3})?|2-clause bsd) license | bsd-2-clause | opensource\.org/licenses?/bsd-2-clause
bsd-3-clause | (?:new bsd|modified bsd|bsd 3-clause(?: \W{0,3}new\W{0,3} or \W{0,3}revised\W{0,3})?|3-clause bsd) license | bsd-3-clause | opensource\.org/licenses?/bsd-3-clause
bsd-4-clause | (?:original bsd|bsd 4-clause(?: \W{0,3}original\W{0,3} or \W{0,3}old\W{0,3})?|4-clause bsd) license | bsd-4-clause | spdx\.org/licenses/bsd-4-clause
0bsd | (?:zero-clause bsd|bsd zero(?:-| )clause) license | 0bsd | opensource\.org/licenses?/0bsd
gpl-1.0 | gnu general public license,?(?: version|,? v)\.? ?1 | gpl-1\.0(?:-only|-or-later)? | gnu\.org/licenses/(?:old-licenses/)?gpl-1\.0
gpl-2.0 | gnu general public license,?(?: version|,? v)\.? ?2 | gpl-2\.0(?:-only|-or-later)? | gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0
gpl-3.0 | gnu general public license,?(?: version|,? v)\.? ?3 | gpl-3\.0(?:-only|-or-later)? | gnu\.org/licenses/gpl-3\.0
lgpl-2.0 | gnu library general public license | lgpl-2\.0(?:-only|-or-later)? | gnu\.org/licenses/old-licenses/lgpl-2\.0
lgpl-2.1 | gnu lesser general public license,?(?: version|,? v)\.? ?2\.1 | lgpl-2\.1(?:-only|-or-later)? | gnu\.org/licenses/old-licenses/lgpl-2\.1
lgpl-3.0 | gnu lesser general public license,?(?: version|,? v)\.? ?3 | lgpl-3\.0(?:-only|-or-later)? | gnu\.org/licenses/lgpl-3\.0
agpl-3.0 | gnu affero general public license | agpl-3\.0(?:-only|-or-later)? | gnu\.org/licenses/agpl-3\.0
gfdl-1.3 | gnu free documentation license | gfdl-1\.[123](?:-only|-or-later)? | gnu\.org/licenses/fdl-1\.3
mpl-1.1 | mozilla public license,?(?: version)? 1\.1 | mpl-1\.1 | mozilla\.org/mpl/1\.1
mpl-2.0 | mozilla public license,?(?: version|,? v\.?)? ?2\.0 | mpl-2\.0 | mozilla\.org/(?:en-us/)?mpl/2\.0
epl-1.0 | eclipse public license,?(?: -)?(?: version| v)? ?1\.0 | epl-1\.0 | eclipse\.org/legal/epl-v10
epl-2.0 | eclipse public license,?(?: -)?(?: version| v)? ?2\.0 | epl-2\.0 | eclipse\.org/legal/epl-2\.0
cddl-1.0 | common development and distribution license | cddl-1\.[01] | opensource\.org/licenses?/cddl-1\.0
cpl-1.0 | common public license | cpl-1\.0 | opensource\.org/licenses?/cpl1\.0
eupl-1.2 | european union public licen[cs]e | eupl-1\.[12] | joinup\.ec\.europa\.eu/collection/eupl
bsl-1.0 | boost software license | bsl-1\.0 | boost\.org/license_1_0
busl-1.1 | business source license | busl-1\.1 | mariadb\.com/bsl11
sspl-1.0 | server side public license | sspl-1\.0 | mongodb\.com/licensing/server-side-public-license
elastic-2.0 | elastic license(?: 2\.0)? | elastic-2\.0 | elastic\.co/licensing/elastic-license
unlicense | (?:the )?unlicense | unlicense | unlicense\.org
wtfpl | do what the f\S+ you want to public license | wtfpl | wtfpl\.net
zlib | zlib license | zlib | opensource\.org/licenses?/zlib
libpng | libpng license | libpng(?:-2\.0)? | libpng\.org/pub/png/src/libpng-license
openssl | openssl license | openssl | openssl\.org/source/license
python-2.0 | python software foundation license | (?:python-2\.0|psf-2\.0) | docs\.python\.org/3/license
php-3.01 | php license | php-3\.01 | php\.net/license/3_01
ruby | ruby license | ruby | ruby-lang\.org/en/about/license
artistic-1.0 | artistic license 1\.0 | artistic-1\.0(?:-perl)? | opensource\.org/licenses?/artistic-1\.0
artistic-2.0 | artistic license 2\.0 | artistic-2\.0 | opensource\.org/licenses?/artistic-2\.0
afl-3.0 | academic free license | afl-3\.0 | opensource\.org/licenses?/afl-3\.0
osl-3.0 | open software license | osl-3\.0 | opensource\.org/licenses?/osl-3\.0
ms-pl | microsoft public license | ms-pl | opensource\.org/licenses?/ms-pl
ms-rl | microsoft reciprocal license | ms-rl | opensource\.org/licenses?/ms-rl
apsl-2.0 | apple public source license | apsl-2\.0 | opensource\.apple\.com/apsl
ncsa | university of illinois/?ncsa open source license | ncsa | opensource\.org/licenses?/ncsa
postgresql | postgresql licen[cs]e | postgresql | postgresql\.org/about/licen[cs]e
upl-1.0 | universal permissive license | upl-1\.0 | opensource\.org/licenses?/upl
blueoak-1.0.0 | blue oak model license | blueoak-1\.0\.0 | blueoakcouncil\.org/license/1\.0\.0
mulanpsl-2.0 | mulan permissive software license | mulanpsl-2\.0 | license\.coscl\.org\.cn/mulanpsl2
cecill-2.1 | cecill (?:free software )?license | cecill-2\.[01] | cecill\.info/licences
ofl-1.1 | (?:sil )?open font license | ofl-1\.1 | scripts\.sil\.org/ofl
vim | vim license | vim | vimdoc\.sourceforge\.net/htmldoc/uganda
json | json license | json | json\.org/license
beerware | beer-?ware license | beerware | people\.freebsd\.org/~phk
odbl-1.0 | open (?:data commons open )?database license | odbl-1\.0 | opendatacommons\.org/licenses/odbl
odc-by-1.0 | open data commons attribution license | odc-by-1\.0 | opendatacommons\.org/licenses/by
pddl-1.0 | public domain dedication and license | pddl-1\.0 | opendatacommons\.org/licenses/pddl
cdla-permissive-2.0 | community data license agreement ?\W{0,3} ?permissive | cdla-permissive-[12]\.0 | cdla\.dev/permissive-2-0
cc0-1.0 | \bcc0\b(?: 1\.0)?(?: universal)? ; creative commons zero(?: v?1\.0)?(?: universal)? | cc0-1\.0 | creativecommons\.org/publicdomain/zero
cc-by-4.0 | creative commons attribution 4\.0 | cc-by-4\.0 | creativecommons\.org/licenses/by/4\.0
cc-by-3.0 | creative commons attribution 3\.0 | cc-by-3\.0 | creativecommons\.org/licenses/by/3\.0
cc-by-sa-4.0 | creative commons attribution(?:-| )share ?alike 4\.0 | cc-by-sa-4\.0 | creativecommons\.org/licenses/by-sa/4\.0
cc-by-sa-3.0 | creative commons attribution(?:-| )share ?alike 3\.0 | cc-by-sa-3\.0 | creativecommons\.org/licenses/by-sa/3\.0
cc-by-nc-4.0 | creative commons attribution(?:-| )non-? ?commercial 4\.0 | cc-by-nc-4\.0 | creativecommons\.org/licenses/by-nc/4\.0
cc-by-nc-sa-4.0 | creative commons attribution(?:-| )non-? ?commercial(?:-| )share ?alike 4\.0 | cc-by-nc-sa-4\.0 | creativecommons\.org/licenses/by-nc-sa/4\.0
cc-by-nd-4.0 | creative commons attribution(?:-| )no ?deriv\w* 4\.0 | cc-by-nd-4\.0 | creativecommons\.org/licenses/by-nd/4\.0
cc-by-nc-nd-4.0 | creative commons attribution(?:-| )non-? ?commercial(?:-| )no ?deriv\w* 4\.0 | cc-by-nc-nd-4\.0 | creativecommons\.org/licenses/by-nc-nd/4\.0
openrail | (?:bigscience |creativeml )?open ?rail(?:\+\+)?-?m license | openrail(?:\+\+)?-?m? | huggingface\.co/spaces/compvis/stable-diffusion-license
""".strip()

# Statements that name no license: label | priority | keyword, a single word | pattern, with spaces as above.
STATEMENTS = r"""
mit | 70 | hereby | permission is hereby granted,? free of charge,? to any person obtaining a copy
isc | 70 | fee | permission to use,? copy,? modify,? and/or distribute this software for any purpose with or without fee
bsd | 70 | redistribution | redistribution and use in source and binary forms,? with or without modification
no-warranty | 30 | provided | provided \W{0,3}as is\W{0,4}(?: and)? ?without (?:any )?(?:express|warrant)
public-domain | 40 | domain | (?:released|placed|dedicated|is) (?:in|into|to) the public domain
copyright | 20 | copyright | copyright \W{0,2}(?:\(c\))? ?(?:19|20)\d\d
proprietary | 50 | confidential | (?:proprietary and confidential|confidential and proprietary)
proprietary | 50 | permission | (?:may not|must not) be (?:copied|reproduced|distributed)[^.]{0,60} without permission
non-commercial | 40 | commercial | for non-?commercial (?:use|purposes) only
gpl-or-later | 60 | later | version \d(?:\.\d)?[^.]{0,30}or \(?at your option\)? any later version
""".strip()


class Rule(NamedTuple):
    label: str
    priority: int
    keyword: str
    pattern: re.Pattern


def _keyword(pattern: str) -> str:
    """The longest plain stretch that every match of a pattern must hold."""
    plain = re.sub(r"\\([.+])", lambda m: {".": "\x01", "+": "\x02"}[m[1]], pattern)
    while (less := re.sub(r"\([^()]*\)\??", "\n", plain)) != plain:
        plain = less
    plain = re.sub(r"\[[^]]*\](?:\{[^}]*\}|[*+?])?|\\\w(?:[*+?]|\{[^}]*\})?|.(?:[?*]|\{[^}]*\})|[.+|]", "\n", plain)
    return max(plain.replace("\x01", ".").replace("\x02", "+").split("\n"), key=len).strip()


def _spaced(pattern: str) -> str:
    """The pattern with any white space, line breaks too, where it has a space."""
    return pattern.replace(" ?", r"\s*").replace(" ", r"\s+")


@cache
def rules() -> tuple[list[Rule], ahocorasick.Automaton]:
    """All rules, highest priority first, and an automaton that finds their keywords and those of the phrases."""
    found = []
    for line in LICENSES.splitlines():
        label, names, identifier, address = line.split(" | ")
        forms = [
            (90, rf"spdx-license-identifier: *{identifier}(?![\w.-])", "spdx-license-identifier"),
            (85, address, _keyword(address)),
            *((80, _spaced(name), _keyword(name.replace(" ", "[ ]"))) for name in names.split(" ; ")),
            (75, rf"licensed\s+under\s+(?:the\s+)?(?:terms\s+of\s+the\s+)?{identifier}(?![\w-])", "licensed"),
        ]
        found += [Rule(label, priority, keyword, re.compile(pattern, re.A)) for priority, pattern, keyword in forms]
    for line in STATEMENTS.splitlines():
        label, priority, keyword, pattern = line.split(" | ")
        found.append(Rule(label, int(priority), keyword, re.compile(_spaced(pattern), re.A)))
    found.sort(key=lambda r: -r.priority)
    automaton = ahocorasick.Automaton()
    for keyword in {r.keyword for r in found} | {k for _, _, k in PHRASES}:
        automaton.add_word(keyword, keyword)
    automaton.make_automaton()
    return found, automaton


@cache
def phrase_patterns() -> list[tuple[str, str, re.Pattern]]:
    """Label, keyword and pattern of each phrase: its words in a row with anything but word characters between."""
    return [
        (label, keyword, re.compile(rf"(?<!{LETTER})" + GAP.join(phrase.split(" ")) + rf"(?!{LETTER})"))
        for phrase, label, keyword in PHRASES
    ]


class Detection(NamedTuple):
    start: int
    end: int
    label: str
    priority: int


def detect(text: str, keywords: set[str]) -> list[Detection]:
    """Matches of the rules whose keywords a lower-case text holds, without those inside stronger ones."""
    kept: list[Detection] = []
    # Kept matches that lie in no other one; both lists rise.
    starts: list[int] = []
    ends: list[int] = []
    for rule in rules()[0]:
        if rule.keyword in keywords:
            for match in rule.pattern.finditer(text):
                start, end = match.span()
                before = bisect_right(starts, start)
                if before and end <= ends[before - 1]:
                    continue
                kept.append(Detection(start, end, rule.label, rule.priority))
                inner = slice(bisect_left(starts, start), bisect_right(ends, end))
                starts[inner], ends[inner] = [start], [end]
    return sorted(kept)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = rules()[1]
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        for lo, hi in textbytes.slices(texts):
            data, text_starts = textbytes.joined_bytes(texts[lo:hi])
            data = textbytes.LOWER[data]
            word_starts, _ = textbytes.word_bounds(WORD_BYTES[data])
            first_words = np.searchsorted(word_starts, text_starts)
            # One character for each byte, so that places in the text are places in the bytes.
            joined = data.tobytes().decode("latin-1")
            rows = []
            for i, (start, end) in enumerate(zip(text_starts[:-1].tolist(), text_starts[1:].tolist(), strict=True)):
                text = joined[start : end - 1]
                keywords = {k for _, k in automaton.iter(text)}
                places, base = [], set()
                for label, keyword, pattern in phrase_patterns():
                    if keyword in keywords and (found := [m.start() for m in pattern.finditer(text)]):
                        places += found
                        base.add(label)
                detections = detect(text, keywords)
                words = np.searchsorted(word_starts, start + np.array([min(places), max(places)])) - first_words[i] if places else (None, None)
                strongest = max([100 * bool(places), *(d.priority for d in detections)]) / 100
                rows.append(
                    {
                        "n_words": int(first_words[i + 1] - first_words[i]),
                        "n_base": len(places),
                        "first_word": None if words[0] is None else int(words[0]),
                        "last_word": None if words[1] is None else int(words[1]),
                        "base_labels": ",".join(sorted(base)),
                        "labels": ",".join(sorted(base | {d.label for d in detections})),
                        "score": strongest,
                        "detections": [d._asdict() for d in detections],
                    }
                )
            out = pa.Table.from_pylist(rows, SCAN_SCHEMA).combine_chunks().to_batches()[0]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), *out.columns], ["doc_id", *SCAN_SCHEMA.names])


SCAN_SCHEMA = pa.schema(
    [
        ("n_words", pa.int64()),
        ("n_base", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
        ("detections", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("priority", pa.int64())]))),
    ]
)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """License statements of every whole text.

    Takes doc_id and text; other columns are ignored, NULL text is empty, and
    each row gives one row. Returns doc_id, n_words, the places of the base
    phrases (n_base, and first_word and last_word, counted in words from 0 or
    NULL), their labels, all labels, score (1 for a base phrase, else the
    strongest rule's priority as a share) and the detections with their
    places in bytes.
    """
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,"
        " score double, detections array<struct<start:long,end:long,label:string,priority:long>>",
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of all documents."""
    return scan_licenses(read_source(spark, sf_dir, "documents")).drop("detections")
