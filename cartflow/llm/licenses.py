"""License detection by ordered signature rules, in DataFrame functions only.

Texts are read as lower-case words, so punctuation and line breaks don't matter. A rule is a
pattern for one wording around a license's name or one sentence of its text, gated by a keyword. Rules run in order of
priority, surer wordings and more specific names first, and a match takes its words out of the
text: a detection that lies inside an earlier one, or overlaps it, is suppressed.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SPACES = str.maketrans("-.", "  ")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that are always reported, wherever they stand, and the label each one gives.
BASE_PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

BY, NC, SA = "(?:by|attribution)", "(?:nc|non ?commercial)", "(?:sa|share ?alike)"
ND = "(?:nd|no ?deriv(?:ative)?s?(?: works)?)"
CREATIVE_COMMONS = (
    ("cc-by-nc-sa", f"{BY} {NC} {SA}"),
    ("cc-by-nc-nd", f"{BY} {NC} {ND}"),
    ("cc-by-nc", f"{BY} {NC}"),
    ("cc-by-nd", f"{BY} {ND}"),
    ("cc-by-sa", f"{BY} {SA}"),
)
VERSION = "(?: ?v(?:ersion)?)? ?"
STARTS = (("cc", "cc"), ("creative", "creative commons"), ("creativecommons", "creativecommons org licenses"))

#: License label, keyword that every match contains, and pattern of a name over lower-case words.
#: Where one name begins or ends like another, the more specific one stands first.
NAMES = (
    *((label, keyword, f"{start} {terms}(?: \\d(?: \\d)?)?") for label, terms in CREATIVE_COMMONS for keyword, start in STARTS),
    ("cc-by", "cc", f"cc {BY}(?: \\d \\d| licen[cs]e)"),
    *(("cc-by", keyword, f"{start} {BY}(?: \\d(?: \\d)?)?") for keyword, start in STARTS[1:]),
    ("0bsd", "0bsd", "0bsd"),
    ("afl-3.0", "academic", "academic free license(?: v(?:ersion)?)?(?: 3(?: 0)?)?"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public license(?: v(?:ersion)? ?3(?: 0)?)?"),
    ("agpl-3.0", "agpl", f"(?:gnu )?agpl(?:{VERSION}3(?: 0)?)?"),
    ("apache-1.1", "apache", "apache (?:software )?license(?: version)? 1 1"),
    ("apache-2.0", "apache", "apache (?:software )?license(?: version)? 2(?: 0)?"),
    ("artistic-2.0", "artistic", "artistic license(?: 2 0)?"),
    ("bsd-2-clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: license)?"),
    ("bsd-3-clause", "bsd", "(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)(?: license)?"),
    ("bsd", "bsd", "bsd (?:style )?licen[cs]ed?"),
    ("bsl-1.0", "boost", "boost software license(?: version)?(?: 1 0)?"),
    ("busl-1.1", "business", "business source license(?: version)?(?: 1 1)?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cddl-1.0", "common", "common development and distribution license(?: 1 0)?"),
    ("cecill-2.1", "cecill", "cecill(?: 2 1)?"),
    ("cpl-1.0", "common", "common public license(?: version)?(?: 1 0)?"),
    ("epl-1.0", "eclipse", "eclipse public license(?: v(?:ersion)?)? ?1 0"),
    ("epl-2.0", "eclipse", "eclipse public license(?: version| v)?(?: 2 0)?"),
    ("eupl-1.2", "european", "european union public licen[cs]e(?: v? ?1 2)?"),
    ("gfdl-1.3", "documentation", "(?:gnu )?free documentation license(?: version)?(?: 1 3)?"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public license v(?:ersion)? ?2(?: 1)?"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public license v(?:ersion)? ?3"),
    ("gpl-2.0", "general", "(?:gnu )?general public license v(?:ersion)? ?2"),
    ("gpl-3.0", "general", "(?:gnu )?general public license v(?:ersion)? ?3"),
    ("lgpl-2.0", "lgpl", f"(?:gnu )?lgpl{VERSION}2 0"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl{VERSION}2(?: 1)?"),
    ("lgpl-3.0", "lgpl", f"(?:gnu )?lgpl{VERSION}3(?: 0)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl{VERSION}2(?: 0)?"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl{VERSION}3(?: 0)?"),
    ("isc", "isc", "isc license"),
    ("llama", "llama", "llama \\d (?:community )?license(?: agreement)?"),
    ("mit", "mit", "mit license"),
    ("mit", "expat", "expat license"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: v(?:ersion)?)? ?1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license(?: version| v)?(?: 2 0)?"),
    ("mpl-1.1", "mpl", f"mpl{VERSION}1 1"),
    ("mpl-2.0", "mpl", f"mpl{VERSION}2 0"),
    ("ms-pl", "microsoft", "microsoft public license"),
    ("ncsa", "illinois", "university of illinois ncsa open source license"),
    ("odbl-1.0", "database", "open (?:data commons open )?database license"),
    ("ofl-1.1", "font", "(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("openrail", "rail", "(?:creativeml open ?rail(?: m)?|openrail(?: m)?|open rail(?: m)?(?= license))(?: license)?"),
    ("osl-3.0", "open", "open software license(?: v(?:ersion)?)?(?: 3 0)?"),
    ("postgresql", "postgresql", "postgresql license"),
    ("proprietary", "reserved", "all rights reserved"),
    ("psf-2.0", "python", "python software foundation license(?: version)?(?: 2)?"),
    ("public-domain", "public", "public domain"),
    ("sspl-1.0", "server", "server side public license(?: version)?(?: 1)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("upl-1.0", "universal", "universal permissive license(?: v(?:ersion)?)?(?: 1 0)?"),
    ("w3c", "w3c", "w3c software (?:notice and )?license"),
    ("wtfpl", "want", "do what the f\\w*(?: \\w+)? you want to public license"),
    ("zlib", "zlib", "zlib license"),
)

#: The same for short names that also mean something else, so they count in a license wording only.
SHORT_NAMES = (
    ("apache-2.0", "apache", f"apache{VERSION}2(?: 0)?"),
    ("apache", "apache", "apache"),
    ("artistic-2.0", "artistic", "artistic 2 0"),
    ("bsd", "bsd", "bsd"),
    ("cc-by", "cc", f"cc {BY}"),
    ("epl-2.0", "epl", f"epl{VERSION}2 0"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("isc", "isc", "isc"),
    ("mit", "mit", "mit"),
    ("zlib", "zlib", "zlib"),
)

GNU = "general public license as published by the free software foundation"
GRANT = "permission is hereby granted free of charge to any person"
BINARY = "redistribution and use in source and binary forms"
GAP = 1200  # letters, fewer than there are from a BSD text to the next license below it

#: License label, keyword and characteristic sentence of a license's own text or usual notice, with
#: "..." for up to GAP letters. Where one sentence contains another, the longer one stands first.
#: Some name another license that the text refers to, so that it isn't reported.
SENTENCES = (
    ("ofl-1.1", "hereby", f"{GRANT} obtaining a copy of the font software"),
    ("ofl-1.1", "font", "the goals of the open font license ofl are to stimulate worldwide development"),
    ("bsl-1.0", "hereby", f"{GRANT} or organization obtaining a copy of the software and accompanying documentation"),
    ("upl-1.0", "hereby", f"{GRANT} obtaining a copy of this software associated documentation and or data"),
    ("ncsa", "hereby", f"{GRANT} obtaining a copy of this software and associated documentation files the software to deal with the software"),
    ("mit", "hereby", f"{GRANT} obtaining a copy of this software and associated documentation files"),
    ("mit", "hereby", "permission is hereby granted free of charge"),
    ("mit", "portions", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("apache-1.1", "redistribution", f"{BINARY} ... products derived from this software may not be called apache"),
    ("bsd-4-clause", "redistribution", f"{BINARY} ... all advertising materials mentioning features or use of this software ... neither the name of"),
    ("bsd-4-clause", "redistribution", f"{BINARY} ... all advertising materials mentioning features or use of this software"),
    ("bsd-3-clause", "redistribution", f"{BINARY} ... neither the name of"),
    ("bsd-3-clause", "redistribution", f"{BINARY} ... may not be used to endorse or promote products derived from this software"),
    ("bsd-2-clause", "redistribution", BINARY),
    ("isc", "granted", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("isc", "granted", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("0bsd", "granted", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "granted", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("w3c", "granted", "permission to copy modify and distribute this work with or without modification for any purpose and without fee or royalty is hereby granted"),
    ("w3c", "granted", "permission to copy modify and distribute this software and its documentation with or without modification for any purpose and without fee or royalty is hereby granted"),
    ("zlib", "arising", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("zlib", "origin", "the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "fuck", "0 you just do what the fuck you want to"),
    ("apache-2.0", "apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("apache-2.0", "contributor", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("apache-2.0", "contributor", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable except as stated in this section patent license"),
    ("agpl-3.0", "affero", f"affero {GNU} either version 3"),
    ("agpl-3.0", "affero", f"affero {GNU} version 3"),
    ("agpl-3.0", "affero", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3.0", "remotely", "your modified version must prominently offer all users interacting with it remotely through a computer network"),
    ("lgpl-3.0", "lesser", f"lesser {GNU} either version 3"),
    ("lgpl-3.0", "lesser", f"lesser {GNU} version 3"),
    ("lgpl-3.0", "incorporates", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    ("lgpl-2.1", "lesser", f"lesser {GNU} either version 2 1"),
    ("lgpl-2.1", "lesser", f"lesser {GNU} version 2 1"),
    ("lgpl-2.1", "lesser", "this license the lesser general public license applies to some specially designated software packages"),
    ("lgpl-2.0", "library", f"library {GNU} either version 2"),
    ("gpl-3.0", "general", f"{GNU} either version 3"),
    ("gpl-3.0", "general", f"{GNU} version 3"),
    ("gpl-3.0", "copyleft", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("gpl-3.0", "affero", "a work licensed under version 3 of the gnu affero general public license into a single combined work"),
    ("gpl-3.0", "affero", "use with the gnu affero general public license"),
    ("gpl-3.0", "affero", "the special requirements of the gnu affero general public license section 13"),
    ("gpl-2.0", "general", f"{GNU} either version 2"),
    ("gpl-2.0", "general", f"{GNU} version 2"),
    ("gpl-2.0", "guarantee", "the gnu general public license is intended to guarantee your freedom to share and change free software"),
    ("gfdl-1.3", "documentation", "under the terms of the gnu free documentation license version 1 3 or any later version published by the free software foundation"),
    ("gfdl-1.3", "manual", "the purpose of this license is to make a manual textbook or other functional and useful document free"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2.0", "secondary", "secondary license means either the gnu general public license version 2 0 the gnu lesser general public license version 2 1 the gnu affero general public license version 3 0"),
    ("mpl-1.1", "mozilla", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl-2.0", "eclipse", "made available under the terms of the eclipse public license 2 0"),
    ("epl-1.0", "eclipse", "made available under the terms of the eclipse public license v1 0"),
    ("cpl-1.0", "common", "the accompanying program is provided under the terms of this common public license"),
    ("cddl-1.0", "common", "the contents of this file are subject to the terms of the common development and distribution license"),
    ("artistic-2.0", "establishes", "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("afl-3.0", "academic", "this academic free license the license applies to any original work of authorship"),
    ("osl-3.0", "open", "this open software license the license applies to any original work of authorship"),
    ("psf-2.0", "python", "this license agreement is between the python software foundation psf and the individual or organization"),
    ("eupl-1.2", "european", "this european union public licence the eupl applies to the work"),
    ("sspl-1.0", "service", "if you make the functionality of the program or a modified version available to third parties as a service"),
    ("busl-1.1", "licensor", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("cc0-1.0", "waives", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders"),
    ("odbl-1.0", "database", "the open database license odbl is a license agreement intended to allow users to freely share modify and use this database"),
    ("llama", "llama", "by clicking i accept below or by using or distributing any portion or element of the llama materials"),
)

#: Wordings around a license name, in order of priority, and how sure a match makes.
WORDINGS = (
    ("(?:is |are )?(?:dual )?(?:licensed|released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the |an? )?{name}", 0.95),
    ("(?:license|licence) (?:is )?(?:the |an? )?{name}", 0.85),
    ("(?:subject to|governed by|covered by|see) (?:the )?(?:terms of )?(?:the |an? )?{name}", 0.8),
    ("{name}", 0.6),
)

#: Wordings around a short name; in the third, the name follows a license already found.
SHORT_WORDINGS = (*WORDINGS[:2], ("\\| (?:and|or) (?:the )?{name}", 0.8), ("{name} licen[cs]ed?", 0.6))

#: Every text that a rule matches contains one of these.
NAME_HINTS = ("licen", "spdx", "creative", "cc", "rights", "public", "bsd", "cecill", "rail", "gpl", "mpl")
HINTS = (*NAME_HINTS, *sorted({keyword for _, keyword, sentence in SENTENCES if not any(h in sentence for h in NAME_HINTS)}))


def identifiers() -> dict[str, str]:
    """License label -> its SPDX identifier as lower-case words."""
    return {label: label.translate(SPACES) for label in dict.fromkeys(n[0] for n in (*NAMES, *SENTENCES, *SHORT_NAMES))}


def split_expressions(text: Column) -> Column:
    """``text`` with each license of an SPDX expression, as in "MIT OR ISC", named by an identifier of its own."""
    known = "|".join(sorted(identifiers().values(), key=len, reverse=True))
    one = f"((?:{known})(?: only| or later)?(?: with (?:\\w+ ){{1,4}}exception(?: \\d \\d)?)?)"
    pattern = f"(?:(?<= spdx license identifier)|(?!^)\\G) {one} (?:and|or)(?= )"
    return F.when(F.contains(text, F.lit("spdx")), F.regexp_replace(text, pattern, " $1 spdx license identifier")).otherwise(text)


def rules() -> list[tuple[str, str, str, float]]:
    """(keyword, pattern, label, score) of every rule, in the order in which they apply."""
    by_length = sorted(identifiers().items(), key=lambda x: -len(x[1]))
    spdx = [("spdx", f"spdx license identifier {words}", label, 1.0) for label, words in by_length]
    names = [(keyword, wording.format(name=name), label, score) for (wording, score), (label, keyword, name) in (*product(WORDINGS, NAMES), *product(SHORT_WORDINGS, SHORT_NAMES))]
    texts = [(keyword, "(?:all rights reserved )?" + sentence.replace(" ...", f"[^|]{{0,{GAP}}}?"), label, 0.95) for label, keyword, sentence in SENTENCES]
    return [(keyword, f" {pattern}(?= )", label, score) for keyword, pattern, label, score in spdx + texts + names]


def detected(text: Column) -> Column:
    """(labels, score) the rules find in a text of lower-case words with a space on each side."""
    table = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(("keyword", "pattern", "label", "score"), rule))) for rule in rules()))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state.text, rule.keyword) & F.regexp_like(state.text, rule.pattern)
        taken = F.struct(
            F.regexp_replace(state.text, rule.pattern, " |").alias("text"),
            F.array_append(state.labels, rule.label).alias("labels"),
            F.greatest(state.score, rule.score).alias("score"),
        )
        return F.when(hit, taken).otherwise(state)

    start = F.struct(split_expressions(text).alias("text"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
    return F.aggregate(table, start, apply)


def phrase_places(text: Column, n_words: Column) -> Column:
    """For each base phrase that occurs: its label, number of places, first and last start."""

    def words(part: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))

    def places(phrase: str, label: str) -> Column:
        def described(parts: Column) -> Column:
            last = n_words - (words(F.element_at(parts, -1)) - 1) - len(phrase.split())
            return F.struct(F.lit(label).alias("label"), (F.size(parts) - 1).alias("n"), words(parts[0]).alias("first"), last.alias("last"))

        return F.transform(F.array(F.split(text, f" {phrase}(?= )", -1)), described)[0]

    return F.filter(F.array(*(places(*p) for p in BASE_PHRASES)), lambda p: p.n > 0)


def license_scan(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) of every row.

    ``n_base`` counts the places of the base phrases; ``first_word`` and ``last_word`` are
    their smallest and largest start, null if there is none. ``labels`` adds what the rules
    find; ``score`` is 0 without any label, else that of the surest wording. A null text is
    empty. Repeated rows and null doc_ids stay as they are; other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lower = F.lower(text)
    hinted = F.lit(False)
    for hint in HINTS:
        hinted = hinted | F.contains(lower, F.lit(hint))
    words = docs.select("doc_id", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), hinted.alias("hinted"))
    joined = F.translate(F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")), UPPER, LOWER)
    spaced = words.select("doc_id", F.size("words").cast("long").alias("n_words"), F.when(F.col("hinted"), joined).alias("read"))
    found = spaced.select(
        "doc_id",
        "n_words",
        F.when(F.col("read").isNotNull(), phrase_places(F.col("read"), F.col("n_words"))).alias("base"),
        F.when(F.col("read").isNotNull(), detected(F.col("read"))).alias("more"),
    )
    none = F.array().cast("array<string>")
    base = F.coalesce(F.array_sort(F.transform("base", lambda p: p.label)), none)
    labels = F.array_sort(F.array_union(base, F.coalesce("more.labels", none)))
    return found.select(
        "doc_id",
        "n_words",
        F.coalesce(F.aggregate("base", F.lit(0).cast("long"), lambda n, p: n + p.n), F.lit(0).cast("long")).alias("n_base"),
        F.array_min(F.transform("base", lambda p: p["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform("base", lambda p: p["last"])).cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.coalesce(F.greatest("more.score", F.when(F.size(base) > 0, 0.6)), F.lit(0.0)).alias("score"),
    )
