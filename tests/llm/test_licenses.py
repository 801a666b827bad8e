"""License scans against a plain word search, and the order of rules."""

import random
import re

from cartflow.llm.licenses import SENTENCES, license_scan, rules

PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


def plain(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for label, p in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_base_phrases_equal_a_word_search(spark):
    rng = random.Random(1)
    parts = ["MIT", "mit", "License", "license", "licensed", "Apache", "General", "Public", "é", "K", "x1", "_", "\x00", "İ"]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(300)]
    texts += [None, "", "mit license", "mit license mit license", "MIT\nLICENSE.", "word " * 50000 + "mit license"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "mit license", "x")]
    got = license_scan(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()
    assert len(got) == len(rows)
    for row, (doc_id, text, _) in zip(got, rows):
        assert (row.doc_id, *row[1:6]) == (doc_id, *plain(text)), repr(text)[:200]
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_longer_and_surer_wordings_win(spark):
    texts = {
        "Licensed under CC BY-NC 4.0.": ("cc-by-nc", 0.95),
        "SPDX-License-Identifier: Apache-2.0": ("apache-2.0", 1.0),
        "This work is licensed under the GNU General Public License, version 3.": ("gpl,gpl-3.0", 0.95),
        "GNU Affero General Public License version 3": ("agpl-3.0,gpl", 0.6),
        "Licensed under the Apache License, Version 2.0.": ("apache,apache-2.0", 0.95),
        "A licence to print money": ("", 0.0),
    }
    got = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {t: (r.labels, r.score) for t, r in zip(texts, got)} == texts
    assert len(rules()) > 200


NAMED = {
    "0bsd": "0BSD",
    "afl-3.0": "Academic Free License v3.0",
    "agpl-3.0": "GNU Affero General Public License v3",
    "apache-1.1": "Apache Software License, Version 1.1",
    "apache-2.0": "Apache License 2.0",
    "artistic-2.0": "Artistic License 2.0",
    "bsd": "BSD-style License",
    "bsd-2-clause": "BSD 2-Clause License",
    "bsd-3-clause": "3-Clause BSD License",
    "bsl-1.0": "Boost Software License 1.0",
    "busl-1.1": "Business Source License 1.1",
    "cc-by": "Creative Commons Attribution 4.0 International License",
    "cc-by-nc": "Creative Commons Attribution-NonCommercial 4.0",
    "cc-by-nc-nd": "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    "cc-by-nc-sa": "CC BY-NC-SA 4.0",
    "cc-by-nd": "CC BY-ND",
    "cc-by-sa": "http://creativecommons.org/licenses/by-sa/4.0",
    "cc0-1.0": "CC0 1.0 Universal",
    "cddl-1.0": "Common Development and Distribution License 1.0",
    "cecill-2.1": "CeCILL 2.1",
    "cpl-1.0": "Common Public License 1.0",
    "epl-1.0": "Eclipse Public License v1.0",
    "epl-2.0": "Eclipse Public License 2.0",
    "eupl-1.2": "European Union Public Licence v1.2",
    "gfdl-1.3": "GNU Free Documentation License 1.3",
    "gpl-2.0": "GNU General Public License v2",
    "gpl-3.0": "GNU General Public License, version 3",
    "isc": "ISC License",
    "lgpl": "GNU LGPL",
    "lgpl-2.1": "GNU Lesser General Public License v2.1",
    "lgpl-3.0": "GNU Lesser General Public License v3",
    "llama": "Llama 2 Community License Agreement",
    "mit": "Expat License",
    "mpl-1.1": "Mozilla Public License 1.1",
    "mpl-2.0": "Mozilla Public License 2.0",
    "ms-pl": "Microsoft Public License",
    "ncsa": "University of Illinois/NCSA Open Source License",
    "odbl-1.0": "Open Data Commons Open Database License",
    "ofl-1.1": "SIL Open Font License 1.1",
    "openrail": "CreativeML OpenRAIL-M",
    "osl-3.0": "Open Software License 3.0",
    "postgresql": "PostgreSQL License",
    "proprietary": "All rights reserved",
    "psf-2.0": "Python Software Foundation License 2",
    "public-domain": "Public Domain",
    "sspl-1.0": "Server Side Public License",
    "unlicense": "The Unlicense",
    "upl-1.0": "Universal Permissive License 1.0",
    "w3c": "W3C Software Notice and License",
    "wtfpl": "Do What The F*ck You Want To Public License",
    "zlib": "zlib License",
}


def more_labels(spark, texts):
    """What the rules find in each text beyond the base phrases."""
    got = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    return [set(r.labels.split(",")) - {"apache", "gpl", ""} for r in got]


def test_every_label_is_found_by_name_and_by_identifier(spark):
    assert set(NAMED) | {label for label, _, _ in SENTENCES} | {"apache", "gpl"} == {label for _, _, label, _ in rules()}
    for form in ("Data in {1}.", "It is available under a {1}.", "SPDX-License-Identifier: {0}"):
        found = more_labels(spark, [form.format(*pair) for pair in NAMED.items()])
        assert dict(zip(NAMED, found)) == {label: {label} for label in NAMED}


def test_license_texts_are_found_without_their_title(spark):
    conditions = "with or without modification, are permitted provided that the following conditions are met:\n"
    bsd = f"Copyright (c) 2020, Ann Lee. All rights reserved.\n\nRedistribution and use in source and binary forms, {conditions}"
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software": "mit",
        bsd: "bsd-2-clause",
        f"{bsd} 3. Neither the name of the holder nor the names of its contributors may be used": "bsd-3-clause",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        " is hereby granted, provided that the above copyright notice appears in all copies.": "isc",
    }
    assert more_labels(spark, texts) == [{label} for label in texts.values()]
    assert all(keyword in sentence for _, keyword, sentence in SENTENCES)
    assert more_labels(spark, [s.replace("...", "and so on") for _, _, s in SENTENCES]) == [{label} for label, _, _ in SENTENCES]


def test_short_names_and_expressions(spark):
    texts = {
        "Released under the BSD License": "bsd",
        "License: MIT": "mit",
        "GPLv3 or later": "gpl-3.0",
        "LGPL-2.1": "lgpl-2.1",
        "Licensed under Apache 2.0": "apache-2.0",
        "MPL 2.0": "mpl-2.0",
        "dual licensed under MIT or Apache-2.0": "apache-2.0,mit",
        "MIT licensed": "mit",
        "Photo by Ann, CC-BY 4.0": "cc-by",
        "License: CC-BY": "cc-by",
        "Distributed under the GNU GPL.": "gpl",
        "SPDX-License-Identifier: Apache-2.0 OR MIT": "apache-2.0,mit",
        "SPDX-License-Identifier: (MIT AND BSD-3-Clause) OR GPL-2.0-or-later WITH Classpath-exception-2.0 AND ISC\nint x;": "bsd-3-clause,gpl-2.0,isc,mit",
        "mit or isc; SPDX-License-Identifier: Zlib": "zlib",
        "please cc by email": "",
        "the open rail crossing was closed": "",
        "MIT and Apache helicopters; BSD runs; une voiture au GPL": "",
    }
    got = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {t: r.labels for t, r in zip(texts, got)} == texts


def test_no_documents(spark):
    assert license_scan(spark.createDataFrame([], "doc_id long, text string")).collect() == []
