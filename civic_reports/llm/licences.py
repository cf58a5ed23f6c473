"""Licence mentions in texts, found by ordered signature rules.

Texts are read as lower-case words. A rule is a pattern over words with a label, a priority and a keyword; a
text is matched only against the rules whose keyword it has, which word hashes tell for whole batches at once. Where a
detection lies within one of higher priority, such as the name of a licence within the sentence that grants it, it is
suppressed, so each passage is reported once, by what says most about it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civic_reports.llm.words import BYTE_CODES, find_words, running_sums, separator_table, span_hashes, text_blocks

#: Digits, letters and characters beyond ASCII make words.
SEPARATORS = separator_table(lambda b: b >= 0x80 or chr(b).isalnum())

#: Phrases whose every occurrence is counted, with their labels.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Label, keyword and name of each licence; names are patterns over words parted by single spaces. Every spelling of a
#: name has the keyword as a word of its own, so spellings that run words together stand in lines of their own.
NAMES = """
0bsd | 0bsd | 0bsd
0bsd | bsd | (?:0 bsd|zero clause bsd|bsd zero clause)
afl-3.0 | academic | academic free license(?: (?:version |v ?)?3 0)?
agpl-3.0 | affero | (?:gnu )?affero general public license(?: (?:version |v ?)?3(?: 0)?)?
apache-1.1 | apache | apache(?: software)? license (?:version |v ?)?1 1
apache-2.0 | apache | apache(?: software)? license (?:version |v ?)?2(?: 0)?
apsl-2.0 | apple | apple public source license(?: (?:version |v ?)?2(?: 0)?)?
artistic-1.0 | artistic | artistic license (?:version |v ?)?1(?: 0)?
artistic-2.0 | artistic | artistic license (?:version |v ?)?2(?: 0)?
beerware | beerware | beerware license(?: revision 42)?
bsd-2-clause | bsd | (?:simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd)
bsd-2-clause | freebsd | freebsd
bsd-3-clause | bsd | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)
bsd-4-clause | bsd | (?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd)
bsl-1.0 | boost | boost software license(?: (?:version |v ?)?1(?: 0)?)?
busl-1.1 | business | business source license(?: (?:version |v ?)?1 1)?
cc0-1.0 | cc0 | cc0(?: (?:version |v ?)?1 0)?(?: universal)?
cc-by-3.0 | cc | cc by 3 0
cc-by-4.0 | cc | cc by 4 0
cc-by-nc | cc | cc by nc(?: \\d \\d)?
cc-by-nc-nd | cc | cc by nc nd(?: \\d \\d)?
cc-by-nc-sa | cc | cc by nc sa(?: \\d \\d)?
cc-by-nd | cc | cc by nd(?: \\d \\d)?
cc-by-sa | cc | cc by sa(?: \\d \\d)?
cc-by | creative | creative commons attribution(?: \\d \\d)?(?: international| unported)?
cc-by-nc | creative | creative commons attribution non ?commercial(?: \\d \\d)?(?: international| unported)?
cc-by-nd | creative | creative commons attribution no ?deriv(?:ative)?s(?: \\d \\d)?(?: international| unported)?
cc-by-sa | creative | creative commons attribution share ?alike(?: \\d \\d)?(?: international| unported)?
cddl-1.0 | cddl | cddl(?: (?:version |v ?)?1 0)?
cddl-1.0 | distribution | common development and distribution license(?: (?:version |v ?)?1 0)?
cecill-2.1 | cecill | cecill(?: free software)?(?: license)?(?: agreement)?(?: (?:version |v ?)?2(?: 1)?)?
cpal-1.0 | attribution | common public attribution license(?: (?:version |v ?)?1 0)?
cpl-1.0 | common | common public license(?: (?:version |v ?)?1 0)?
epl-1.0 | eclipse | eclipse public license (?:version |v ?)?1(?: 0)?
epl-2.0 | eclipse | eclipse public license (?:version |v ?)?2(?: 0)?
eupl-1.2 | eupl | eupl(?: (?:version |v ?)?1 2)?
eupl-1.2 | european | european union public licen[cs]e(?: (?:version |v ?)?1 2)?
gfdl-1.3 | documentation | (?:gnu )?free documentation license(?: (?:version |v ?)?1 \\d)?
gpl-2.0 | general | (?:gnu )?general public license (?:version |v ?)?2(?: 0)?
gpl-3.0 | general | (?:gnu )?general public license (?:version |v ?)?3(?: 0)?
gpl-2.0 | gpl | (?:gnu )?gpl (?:version |v ?)?2(?: 0)?
gpl-3.0 | gpl | (?:gnu )?gpl (?:version |v ?)?3(?: 0)?
gpl-2.0 | gpl2 | (?:gnu )?gpl2(?: 0)?
gpl-3.0 | gpl3 | (?:gnu )?gpl3(?: 0)?
gpl-2.0 | gplv2 | (?:gnu )?gplv2(?: 0)?
gpl-3.0 | gplv3 | (?:gnu )?gplv3(?: 0)?
gpl-2.0 | gplv | (?:gnu )?gplv 2(?: 0)?
gpl-3.0 | gplv | (?:gnu )?gplv 3(?: 0)?
gpl-2.0 | gplversion | (?:gnu )?gplversion 2(?: 0)?
gpl-3.0 | gplversion | (?:gnu )?gplversion 3(?: 0)?
hpnd | historical | historical permission notice and disclaimer
isc | isc | isc license
lgpl-2.1 | lesser | (?:gnu )?lesser general public license (?:version |v ?)?2 1
lgpl-3.0 | lesser | (?:gnu )?lesser general public license (?:version |v ?)?3(?: 0)?
lgpl | lesser | (?:gnu )?lesser general public license
lgpl-2.0 | library | (?:gnu )?library general public license(?: (?:version |v ?)?2(?: 0)?)?
lgpl | lgpl | (?:gnu )?lgpl(?: (?:version |v ?)?[23](?: [01])?)?
llama | llama | llama(?: \\d)?(?: \\d)? community license(?: agreement)?
lppl | latex | latex project public license(?: (?:version |v ?)?1 3c?)?
mit | expat | expat license
mit-0 | mit | mit no attribution
mpl-1.1 | mozilla | mozilla public license (?:version |v ?)?1 1
mpl-2.0 | mozilla | mozilla public license(?: (?:version |v ?)?2(?: 0)?)?
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
mulanpsl-2.0 | mulan | mulan permissive software license(?: (?:version |v ?)?2)?
ncsa | illinois | university of illinois(?: ncsa)? open source license
odbl | database | open(?: data commons)?(?: open)? database license(?: (?:version |v ?)?1 0)?
ofl-1.1 | font | (?:sil )?open font license(?: (?:version |v ?)?1 1)?
openrail | openrail | (?:bigscience |creativeml )?openrail(?: m)?(?: license)?
openrail | openrailm | (?:bigscience |creativeml )?openrailm(?: license)?
osl-3.0 | open | open software license(?: (?:version |v ?)?3 0)?
php-3.01 | php | php license(?: (?:version |v ?)?3 01)?
postgresql | postgresql | postgresql license
psf-2.0 | python | python software foundation license(?: (?:version |v ?)?2)?
sspl-1.0 | server | server side public license(?: (?:version |v ?)?1)?
unlicense | unlicense | (?:the )?unlicense
upl-1.0 | universal | universal permissive license(?: (?:version |v ?)?1 0)?
wtfpl | wtfpl | wtfpl(?: (?:version |v ?)?2)?
zlib | zlib | zlib(?: libpng)? license
zpl-2.1 | zope | zope public license(?: (?:version |v ?)?2 1)?
"""

#: What a text may say about a licence: priority (the first wins), certainty, and the words around the name.
FORMS = (
    (1, 1.0, "spdx license identifier {name}"),
    (2, 0.95, "(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?{name}(?: license| licence)?"),
    (4, 0.6, "{name}"),
)

#: Sentences of licence texts and notices, which name no licence.
SENTENCES = """
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software(?: and associated documentation files)?
isc | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
gpl | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license
lgpl | redistribute | you can redistribute it and or modify it under the terms of the gnu lesser general public license
zlib | misrepresented | the origin of this software must not be misrepresented
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | fuck | do what the fuck you want to public license
public-domain | domain | (?:placed in|released into|dedicated to|in) the public domain
proprietary | reserved | all rights reserved
proprietary | confidential | (?:proprietary and confidential|confidential and proprietary)
no-derivatives | reproduced | no part of this (?:publication|work|book|document) may be reproduced
"""


class Rule(NamedTuple):
    label: str
    keyword: str
    priority: int
    certainty: float
    pattern: re.Pattern[str]


def _table(text: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split(" | ")] for line in text.strip().splitlines()]


def signature_rules() -> list[Rule]:
    """All rules. Patterns begin and end at word bounds of texts whose words stand between single spaces."""
    whole = lambda pattern: re.compile(f"(?<= ){pattern}(?= )")
    rules = [Rule(label, phrase.split()[0], 5, 0.5, whole(phrase)) for phrase, label in BASE_PHRASES.items()]
    for label, keyword, name in _table(NAMES):
        rules += [Rule(label, keyword, priority, certainty, whole(form.format(name=f"(?:{name})"))) for priority, certainty, form in FORMS]
    return rules + [Rule(label, keyword, 3, 0.8, whole(pattern)) for label, keyword, pattern in _table(SENTENCES)]


RULES = signature_rules()
KEYWORDS = sorted({rule.keyword for rule in RULES})
BY_KEYWORD = {k: [(i, rule) for i, rule in enumerate(RULES) if rule.keyword == k] for k in KEYWORDS}


def _keyword_hashes() -> np.ndarray:
    data = [np.frombuffer(k.encode(), np.uint8) for k in KEYWORDS]
    return np.array([span_hashes(running_sums(BYTE_CODES[d]), np.array([0]), np.array([len(d)]))[0] for d in data], np.uint64)


class Scan(NamedTuple):
    """What was found in one text; positions count words from 0."""

    n_base: int
    first_word: int | None
    last_word: int | None
    base_labels: str
    labels: str
    score: float


NOTHING = Scan(0, None, None, "", "", 0.0)


def unsuppressed(found: list[tuple[int, int, int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Detections (priority, negative length, start, end, rule) that lie in no other of a stronger or their own priority.

    Of equal intervals with one priority the first rule stays. Going through the text, what ends last among the
    detections of each priority so far tells whether one of them reaches around the next.
    """
    kept, reach = [], {f[0]: 0 for f in found}
    for f in sorted(found, key=lambda f: (f[2], -f[3], f[0], f[4])):
        if not any(priority <= f[0] and end >= f[3] for priority, end in reach.items()):
            kept.append(f)
        reach[f[0]] = max(reach[f[0]], f[3])
    return kept


def scan_words(text: str, keywords: list[str]) -> Scan:
    """Apply the rules of `keywords` to a text of words between single spaces, with one at either end."""
    found = []
    for keyword in keywords:
        for number, rule in BY_KEYWORD[keyword]:
            found += [(rule.priority, -m.end() + m.start(), m.start(), m.end(), number) for m in rule.pattern.finditer(text)]
    base = [f for f in found if f[4] < len(BASE_PHRASES)]
    kept = unsuppressed(found)
    if not kept:
        return NOTHING
    starts = [text.count(" ", 0, place) - 1 for place in (min(f[2] for f in base), max(f[2] for f in base))] if base else [None, None]
    base_labels = {RULES[f[4]].label for f in base}
    return Scan(len(base), *starts, ",".join(sorted(base_labels)), ",".join(sorted(base_labels | {RULES[f[4]].label for f in kept})),
                max(RULES[f[4]].certainty for f in kept))


_SCANNED = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                      ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _keyword_hashes()
    order = np.argsort(hashes)
    hashes = hashes[order]
    for batch in batches:
        for low, high, data, offsets in text_blocks(batch.column(1)):
            words = find_words(data, offsets, SEPARATORS)
            place = np.minimum(np.searchsorted(hashes, words.hash), len(hashes) - 1)
            hit = np.flatnonzero(hashes[place] == words.hash)
            present: dict[int, set[str]] = {}
            for text, k in zip((np.searchsorted(words.bounds, hit, side="right") - 1).tolist(), order[place[hit]].tolist()):
                present.setdefault(text, set()).add(KEYWORDS[k])
            spaced = np.where(SEPARATORS[words.data], 0x20, words.data).astype(np.uint8)
            scans = [NOTHING] * (high - low)
            for text, keywords in present.items():
                own = spaced[offsets[text] : offsets[text + 1]].tobytes().decode("utf-8", "replace")
                scans[text] = scan_words(f" {' '.join(w for w in own.split(' ') if w)} ", sorted(keywords))
            columns = [batch.column(0).slice(low, high - low), pa.array(np.diff(words.bounds)), *(pa.array(c, f.type) for c, f in zip(zip(*scans), list(_SCANNED)[2:]))]
            yield pa.RecordBatch.from_arrays(columns, schema=_SCANNED)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences that each row of `docs` (`doc_id`, `text`) mentions.

    Letters A-Z are lower-cased; words are runs of digits, letters and characters beyond ASCII. Columns: `doc_id`,
    `n_words`; `n_base`, `first_word`, `last_word` and `base_labels` for the places of `BASE_PHRASES`; `labels`, which
    adds those of the detections that aren't suppressed; `score`, the certainty of the surest one. Labels are sorted and
    joined by commas. Null and empty texts have no words and score 0.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
