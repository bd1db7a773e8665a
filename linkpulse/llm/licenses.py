"""Recognizes licences in texts by their sentences.

A text is normalized and searched for known licence sentences in their usual
forms (other subjects and verbs, names of holders, list marks), and the sequence
of their identifiers is matched against ordered rules: a rule names the
sentences that make up a licence text or notice.  The longest rule that fits a
place wins, so a full BSD text is not also reported as its shorter variant.

A sentence may start and end at a line break as well as at a stop, so a heading
or list above a notice does not hide it, and it may run over several lines.

Everything is a column expression on the row that holds the text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.text import whole_text

#: Sentences of licence texts: identifier and normalized text.
TEXTS = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction including "
                 "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                 "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                 "the following conditions",
    "mit-keep": "the above copyright notice and this permission notice shall be included in all copies or "
                "substantial portions of the software",
    "mit-warranty": "the software is provided as is without warranty of any kind express or implied including but "
                    "not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions "
                  "and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions "
                  "and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advertise": "all advertising materials mentioning features or use of this software must display the following "
                     "acknowledgement",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                   "or promote products derived from this software without specific prior written permission",
    "bsd-author": "the name of the author may not be used to endorse or promote products derived from this software "
                  "without specific prior written permission",
    "apache-use": "you may not use this file except in compliance with the license",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee "
                 "is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee "
                  "is hereby granted",
    "zlib-altered": "altered source versions must be plainly marked as such and must not be misrepresented as being the "
                    "original software",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the "
                   "software and accompanying documentation covered by this license",
    "public-domain": "this is free and unencumbered software released into the public domain",
    "cc0-text": "cc0 1.0 universal",
    "gnu-appendix": "how to apply these terms to your new programs",
}
#: Wordings that differ between copies of the same text: as written above, and a pattern of all forms.
VARIANTS = (
    ("license", "licen[cs]e"), ("and or distribute", "and(?: or)? distribute"), ("new programs", "new (?:programs|libraries)"),
    ("this permission notice shall", "this permission notice(?: including the next paragraph)? shall"),
    ("name of the copyright holder nor the names of its contributors",
     r"names? of (?:[^\s|]+[ |]){1,40}?nor (?:the )?names? of (?:(?:its|any|the|other) )*contributors"),
    ("name of the author may", r"names? of (?:[^\s|]+[ |]){1,40}?may"),
    ("fee is hereby granted", "fee is hereby granted(?! provided that (?!the above copyright notice and this permission notice appear))"), ("acknowledgement", "acknowledge?ment"),
    ("above copyright notice this", "above copyright notice(?: unmodified| immediately at the beginning of the file(?: without modification)?)? this"),
)
_WORK = r"(?:it|them|this (?:program|software|library|work|file|package|module))"
#: What a notice says before it names the licence; a second licence follows the first after "and" or "or".
STATES = (
    rf"(?<!\bnot |\bnot be |\bnever |\blonger |\bformerly |\bpreviously |\ba work )"
    rf"(?:(?:(?:licen[cs]ed|released|distributed|published|available|provided|offered|shared"
    rf"|licen[cs]es? {_WORK} to you|(?:redistribute|copy|distribute|use|modify) {_WORK}(?: and(?: or)? (?:modify|redistribute) {_WORK})?)"
    r" under|(?:covered|governed) (?:under|by)|subject to)(?: either| both)?(?: the| an?)?(?: same)?(?: terms(?: and conditions)?| conditions)?(?: of)?(?: either| both)?(?: the| an?)? "
    r"|spdx licen[cs]e identifier |(?<![^|\n])licen[cs]e[ |]"
    r"|\G(?: licen[cs]es?)?(?: and| or| and or)?(?: the)? )"
)
#: A licence's name as a title: a line of its own, perhaps with the month of the licence.
TITLE = r"(?<![^|\n])(?:the )?(?=[^|\n]*\blicen[cs]e)", r"(?=[|\n]|$| (?:\d+ )?[a-z]+ \d{4})"
#: Short names must go on with the word "license" or another licence, or end the notice ("under MIT", but not "under the MIT").
_ENDS = r"(?:(?: style| open source| software)? licen[cs]es?|(?= (?:and|or|apache|[al]?gpl)\b)|(?<!\bthe \w{3,4})(?=[|\n]|$))"
_GPL, _AS = r"general public licen[cs]e(?: a?l?gpl)?", r"(?: as published by the free software foundation(?: inc)?)?(?: either)?"
#: Licences with versions: stem, usual name, pattern of its names, versions.
VERSIONED = (
    ("AGPL", "gnu affero general public license", rf"(?:gnu )?(?:affero {_GPL}|agpl)", ("3.0", "1.0")),
    ("LGPL", "gnu lesser general public license", rf"(?:gnu )?(?:(?:lesser|library)(?: gnu)? {_GPL}|lgpl)", ("2.1", "2.0", "3.0")),
    ("GPL", "gnu general public license", rf"(?:gnu )?(?:{_GPL}|gpl)", ("1.0", "2.0", "3.0")),
    ("GFDL", "gnu free documentation license", r"(?:gnu )?(?:free documentation licen[cs]e|gfdl)", ("1.1", "1.2", "1.3")),
    ("Apache", "apache license", r"apache(?: software)?(?: licen[cs]e)?", ("2.0", "1.1", "1.0")),
    ("MPL", "mozilla public license", r"(?:mozilla public licen[cs]e(?: mpl)?|mpl)", ("2.0", "1.1", "1.0")),
    ("EPL", "eclipse public license", r"(?:eclipse public licen[cs]e(?: epl)?|epl)", ("2.0", "1.0")),
    ("EUPL", "european union public licence", r"(?:european union public licen[cs]e(?: eupl)?|eupl)", ("1.2", "1.1", "1.0")),
    ("CDDL", "common development and distribution license", r"(?:common development and distribution licen[cs]e(?: cddl)?|cddl)", ("1.1", "1.0")),
    ("Artistic", "artistic license", r"artistic(?: licen[cs]e)?", ("2.0", "1.0")),
    ("BSL", "boost software license", r"(?:boost software licen[cs]e|bsl)", ("1.0",)),
    ("OFL", "sil open font license", r"(?:(?:sil )?open font licen[cs]e|ofl)", ("1.1", "1.0")),
    *(("CC-" + short.upper().replace(" ", "-"), "cc " + short, rf"(?:cc {short}|(?:creative commons|cc) {long})", ("4.0", "3.0", "2.5", "2.0", "1.0"))
      for short, long in (
          ("by nc sa", "attribution non ?commercial share ?alike"), ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
          ("by nc", "attribution non ?commercial"), ("by sa", "attribution share ?alike"),
          ("by nd", "attribution no ?deriv(?:ative)?s?(?: works)?"), ("by", "attribution"))),
)
#: Licences without versions: usual name, and a pattern of its names.
UNVERSIONED = {
    "MIT": ("mit license", rf"(?:mit|expat|x11)(?: x11| expat)?{_ENDS}"),
    "0BSD": ("zero clause bsd license", r"(?:(?:zero|0) clause bsd|bsd (?:zero|0) clause|0bsd)"),
    "BSD-2-Clause": ("2 clause bsd license", r"(?:(?:2 clause|two clause|simplified) bsd|bsd (?:2|two) clause)"),
    "BSD-3-Clause": ("3 clause bsd license", r"(?:(?:3 clause|three clause|new|modified|revised) bsd|bsd (?:3|three) clause)"),
    "BSD-4-Clause": ("4 clause bsd license", r"(?:(?:4 clause|four clause|original) bsd|bsd (?:4|four) clause)"),
    "BSD": ("bsd license", rf"bsd{_ENDS}"),
    "ISC": ("isc license", rf"isc{_ENDS}"),
    "Zlib": ("zlib license", rf"zlib(?: libpng)?{_ENDS}"),
    "CC0-1.0": ("cc0 1.0", r"(?:creative commons )?(?:cc0|cc zero|zero)(?: 1.0)?"),
    "Unlicense": ("unlicense", "unlicen[cs]e"),
    "WTFPL": ("wtfpl", "(?:wtfpl|do what the fuck you want to public licen[cs]e)"),
}


def _notices() -> dict[str, tuple[str, str]]:
    """Licence: a usual notice and the pattern of all its forms.  Fuller names come first."""
    found = {}
    for stem, name, names, versions in VERSIONED:
        gnu = stem in ("GPL", "LGPL", "AGPL")
        for version in versions:
            number = re.escape(version.removesuffix(".0")) + (r"(?:\.0)?" if version.endswith(".0") else "") + r"(?![\p{L}\p{N}.])"
            marked = rf"(?:(?: version| ver| v)? |\n(?:version|ver|v) ?| ?v){number}".replace(")? |", r")?\x20|")
            later = r"(?: of the(?: gnu)?(?: lesser| library| affero)?(?: general public)? licen[cs]e)?(?: only)? or (?:at your option )?(?:any )?(?:later|newer|higher|greater)(?: versions?)?"
            after = f"{names}{_AS if gnu else ''}{marked}"
            before = rf"(?:version|v) ?{number}"
            if gnu:
                found[f"{stem}-{version}-or-later"] = (f"{name} version {version} or later", f"(?:{after}{later}|{before}{later} of the {names})")
            found[f"{stem}-{version}" + "-only" * gnu] = (f"{name} version {version}", f"(?:{after}|{before} of the {names})")
        found[stem] = (name, names + r"(?! instead)(?<=licen[cs]e|gpl|mpl|epl|cddl|ofl|eupl|gfdl|bsl)" * (not stem.startswith("CC-")))
    return {k: (f"licensed under the {name}", names) for k, (name, names) in (found | UNVERSIONED).items()}


def _notice_pattern(names: str) -> str:
    return f"(?:{STATES}{names}|{TITLE[0]}{names}{TITLE[1]})"


def _text_pattern(text: str) -> str:
    for usual, forms in VARIANTS:
        text = text.replace(usual, forms)
    return text


NOTICES = _notices()
#: Identifier of each known sentence: its usual normalized text.
SENTENCES = TEXTS | {name: text for name, (text, _) in NOTICES.items()}
#: Identifier of each known sentence: pattern of its forms in normalized text.
PATTERNS = {name: pattern.replace(" ", r"[ \n]") for name, pattern in (
    *((name, _text_pattern(text)) for name, text in TEXTS.items()), *((name, _notice_pattern(names)) for name, (_, names) in NOTICES.items()))}
#: Any known sentence; what notices have in common is tried once for all names.
ANY = "|".join([*(PATTERNS[name] for name in TEXTS), _notice_pattern(
    "(?:" + "|".join(names for _, names in NOTICES.values()) + ")").replace(" ", r"[ \n]")])
#: Licence: its sentences in order.  Sentences in between that belong to no licence are passed over.
RULES = (
    ("MIT", ("mit-grant", "mit-keep", "mit-warranty")), ("MIT", ("mit-grant", "mit-keep")),
    *(("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertise", end)) for end in ("bsd-endorse", "bsd-author")),
    *(("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", end)) for end in ("bsd-endorse", "bsd-author")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")), ("Apache-2.0", ("Apache-2.0", "apache-use")),
    ("ISC", ("isc-grant",)), ("0BSD", ("0bsd-grant",)), ("Zlib", ("zlib-altered",)), ("BSL-1.0", ("boost-grant",)),
    ("Unlicense", ("public-domain",)), ("CC0-1.0", ("cc0-text",)),
    # The notice that a GNU text offers for copying says nothing about the text itself.
    *(("", ("gnu-appendix", name)) for name in NOTICES if name.endswith("-or-later")),
    *((name, (name,)) for name in NOTICES),
)
#: Every known sentence has one of these, so other texts need no search.
HINT = (r"(?i)licen[cs]e|permission|redistribut|copyright|warranty|public domain|contributors|altered source|apply these terms|advertising materials"
        r"|gpl|apache|creative commons|\bcc[ -]?(?:by|0|zero)|(?:under|by|to) (?:an? |the )?[^.\n]{0,40}\b(?:mit|bsd|isc|zlib|expat|x11|[me]u?pl|cddl|ofl|wtfpl|artistic|bsl)\b")
#: What ends a sentence for certain: a blank line, or a stop before white space (but "v. 2" goes on).
STOP = r"""(?<!\bv)[.!?](?=["')\]]?(?:\s|$))|\n[^\p{L}\p{N}]*\n"""
#: Where a sentence may end or go on.
BREAK = r"\n\r\x0B\f\x85\u2028\u2029;:"


def normalized(text: Column) -> Column:
    """Lower-case words with one character between them.

    It is ``|`` where a sentence ends, a line feed where one may end, else a
    space.  Full stops stay inside words and numbers.
    """
    text = F.regexp_replace(F.lower(text), r"(?<=\d)\+", " or later")
    for pattern, mark in (
        (STOP, "|"), (r"\.(?![\p{L}\p{N}])|(?<![\p{L}\p{N}])\.", " "), (rf"[^\p{{L}}\p{{N}}.|{BREAK}]+", " "),
        (rf" ?[{BREAK}][ {BREAK}]*", "\n"), (r"[ \n]?\|[ \n|]*", "|"),
    ):
        text = F.regexp_replace(text, pattern, mark)
    return F.trim(text)


def _identifier(sentence: Column) -> Column:
    """Which known sentence this is."""
    return F.coalesce(*[F.when(sentence.rlike(rf"^(?:{pattern})$"), name) for name, pattern in PATTERNS.items()])


def license_findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with a known licence sentence: ``doc_id, licenses, sentences``.

    ``sentences`` lists the identifiers in the order of the text, ``licenses``
    the distinct licences whose rules match, sorted, with a version where one is given; it is empty if the
    sentences found complete no rule.  Texts without licence sentences, empty
    and null texts have no row; repeated rows each give a row.
    """
    known = r"(?:\G|(?<![\p{L}\p{N}.]))(?:" + ANY + r")(?![\p{L}\p{N}])"
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text")).where(F.col("text").rlike(HINT))
    found = F.regexp_extract_all(normalized(F.col("text")), F.lit(known), F.lit(0))
    rows = rows.select("doc_id", F.transform(found, _identifier).alias("sentences"))
    rows = rows.where(F.size("sentences") > 0)
    # Matched sentences are replaced by their licence, longest rules first.
    left = F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|"))
    for name, rule in sorted(RULES, key=lambda r: -len(r[1])):
        left = F.replace(left, F.lit("".join(f"|{i}|" for i in rule)), F.lit(f"|={name}|"))
    found = F.transform(F.regexp_extract_all(left, F.lit(r"\|=([^|]+)\|"), F.lit(1)), lambda x: x)
    # A name without a version adds nothing to the same name with one.
    found = F.filter(found, lambda x: ~F.exists(found, lambda y: y.rlike("-[0-9]") & (F.regexp_extract(y, "^(.+?)-[0-9]", 1) == x)))
    return rows.select("doc_id", F.array_sort(F.array_distinct(found)).alias("licenses"), "sentences")
