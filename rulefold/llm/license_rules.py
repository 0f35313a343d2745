"""Signature rules for licence mentions, most specific families first.

Texts are matched as lower-case words with one space between them, so ``2.0`` reads
``2 0``. A rule is (label, keyword, pattern); a text without the keyword is not searched.

Sentences, short forms and identifiers are written out one by one. The rules for full names
are made from each family's names and versions.
"""

from __future__ import annotations

# licence phrases that are always reported, whatever else is found around them
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# sentences of licence texts and notices
SENTENCES = (
    ("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use copy", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms"),
    ("bsd-3-clause", "endorse or promote", r"may be used to endorse or promote products"),
    ("bsd-4-clause", "all advertising materials", r"all advertising materials mentioning features or use of this software"),
    ("gpl-or-later", "free software", r"free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("zlib", "implied warranty", r"provided as is without any express or implied warranty in no event will the authors"),
    ("unlicense", "public domain", r"free and unencumbered software released into the public domain"),
    ("public-domain", "public domain", r"(?:released|placed|dedicated|is) (?:in|into|to|in to) the public domain"),
    ("public-domain", "public domain", r"public domain"),
    ("reserved", "rights reserved", r"(?:all|some) rights reserved"),
    ("proprietary", "proprietary", r"proprietary (?:and confidential|license|software)"),
    ("notice", "licensed under", r"licensed under(?: the)?(?: terms of)?"),
    ("notice", "license", r"(?:see|read) the (?:file )?(?:license|licence|copying)"),
)

# headings and notices of licences, and names of rarer ones, matched as they stand
NOTICES = tuple(tuple(line.strip().split(": ")) for line in """
gpl-1: gnu general public license version 1 february 1989
gpl-2: gnu general public license version 2 june 1991
gpl-3: gnu general public license version 3 29 june 2007
gpl-2: the licenses for most software are designed to take away your freedom to share and change it
gpl-3: the gnu general public license is a free copyleft license for software and other kinds of works
gpl: you should have received a copy of the gnu general public license along with this program
lgpl-2: gnu library general public license version 2 june 1991
lgpl-2.1: gnu lesser general public license version 2 1 february 1999
lgpl-3: gnu lesser general public license version 3 29 june 2007
lgpl: you should have received a copy of the gnu lesser general public license along with this library
agpl-3: gnu affero general public license version 3 19 november 2007
agpl: you should have received a copy of the gnu affero general public license along with this program
gfdl: copy distribute and or modify this document under the terms of the gnu free documentation license
apache-2.0: apache license version 2 0 january 2004
apache-2.0: licensed under the apache license version 2 0 the license
apache-2.0: software distributed under the license is distributed on an as is basis
apache-2.0: licensed to the apache software foundation asf under one or more contributor license agreements
mpl-1.0: the contents of this file are subject to the mozilla public license version 1 0
mpl-1.1: the contents of this file are subject to the mozilla public license version 1 1
mpl-2.0: this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0: incompatible with secondary licenses as defined by the mozilla public license v 2 0
epl-1.0: made available under the terms of the eclipse public license v1 0
epl-2.0: made available under the terms of the eclipse public license 2 0
epl: the accompanying program is provided under the terms of this eclipse public license
cpl: the accompanying program is provided under the terms of this common public license
cddl: subject to the terms of the common development and distribution license
osl-3.0: licensed under the open software license version 3 0
afl-3.0: licensed under the academic free license version 3 0
boost-1.0: distributed under the boost software license version 1 0
ofl-1.1: this font software is licensed under the sil open font license version 1 1
artistic-2.0: this license establishes the terms under which a given free software package may be copied
psf: this license agreement is between the python software foundation
php-3.0: this source file is subject to version 3 0 of the php license
php-3.01: this source file is subject to version 3 01 of the php license
bsd: governed by a bsd style license that can be found in the license file
mit: governed by an mit style license that can be found in the license file
ms-pl: this license governs use of the accompanying software if you use the software you accept this license
cc-by-3.0: creative commons attribution 3 0 unported license
cc-by-4.0: creative commons attribution 4 0 international license
cc-by-sa-3.0: creative commons attribution sharealike 3 0 unported license
cc-by-sa-4.0: creative commons attribution sharealike 4 0 international license
cc-by-nd-4.0: creative commons attribution noderivatives 4 0 international license
cc-by-nc-3.0: creative commons attribution noncommercial 3 0 unported license
cc-by-nc-4.0: creative commons attribution noncommercial 4 0 international license
cc-by-nc-sa-3.0: creative commons attribution noncommercial sharealike 3 0 unported license
cc-by-nc-sa-4.0: creative commons attribution noncommercial sharealike 4 0 international license
cc-by-nc-nd-4.0: creative commons attribution noncommercial noderivatives 4 0 international license
beerware: beer ware license
sleepycat: sleepycat license
ipl-1.0: ibm public license version 1 0
npl: netscape public license
spl: sun public license
qpl: q public license
apsl: apple public source license
cpal: common public attribution license
rpl: reciprocal public license
sspl: server side public license
elastic: elastic license
busl: business source license
mulanpsl: mulan permissive software license
cecill: cecill free software license agreement
ogl: open government licence
cdla: community data license agreement
openssl: openssl license
postgresql: postgresql license
ruby: ruby license
vim: vim license
json: json license
zend: zend license
w3c: w3c software notice and license
wxwindows: wxwindows library licence
blueoak: blue oak model license
upl: universal permissive license
cern-ohl: cern open hardware licence
commons-clause: commons clause license condition
polyform: polyform noncommercial license
ufl: ubuntu font licence
lal: free art license
opl: open publication license
""".strip().splitlines())

# short forms that mean a licence wherever they stand
SHORT = (
    ("apache-2.0", "apache 2 0"), ("apache-2.0", "apachev2"), ("apache-2.0", "apache v2"), ("apache-2.0", "asl 2 0"),
    ("apache-1.1", "apache 1 1"), ("mpl-1.0", "mpl 1 0"), ("mpl-1.1", "mpl 1 1"), ("mpl-2.0", "mpl 2 0"),
    ("mpl-2.0", "mplv2"), ("mpl-2.0", "mplv2 0"), ("mpl-2.0", "mpl v2"), ("bsd-2-clause", "bsd 2 clause"),
    ("bsd-2-clause", "2 clause bsd"), ("bsd-3-clause", "bsd 3 clause"), ("bsd-3-clause", "3 clause bsd"),
    ("bsd-4-clause", "bsd 4 clause"), ("bsd-4-clause", "4 clause bsd"), ("cddl-1.0", "cddl 1 0"), ("cddl-1.1", "cddl 1 1"),
    ("eupl-1.1", "eupl 1 1"), ("eupl-1.2", "eupl 1 2"), ("eupl-1.2", "eupl v1 2"), ("artistic-2.0", "artistic 2 0"),
    ("odbl-1.0", "odbl 1 0"), ("odc-by-1.0", "odc by 1 0"), ("lppl-1.3", "lppl 1 3c"), ("ms-pl", "ms pl"), ("ms-rl", "ms rl"),
)

# SPDX identifiers and short names that mean a licence only after words that announce one
IDENTIFIERS = (
    ("mit", "mit"), ("mit-0", "mit 0"), ("isc", "isc"), ("zlib", "zlib"), ("0bsd", "0bsd"), ("bsd", "bsd"),
    ("unlicense", "unlicense"), ("wtfpl", "wtfpl"), ("x11", "x11"), ("ncsa", "ncsa"), ("curl", "curl"), ("vim", "vim"),
    ("ruby", "ruby"), ("openssl", "openssl"), ("postgresql", "postgresql"), ("w3c", "w3c"), ("beerware", "beerware"),
    ("apache", "apache"), ("apache-1.0", "apache 1 0"), ("apache-1.1", "apache 1 1"), ("apache-2.0", "apache 2 0"),
    ("mpl-1.0", "mpl 1 0"), ("mpl-1.1", "mpl 1 1"), ("mpl-2.0", "mpl 2 0"), ("mpl", "mpl"),
    ("epl-1.0", "epl 1 0"), ("epl-2.0", "epl 2 0"), ("epl", "epl"), ("cpl-1.0", "cpl 1 0"),
    ("cddl-1.0", "cddl 1 0"), ("cddl-1.1", "cddl 1 1"), ("eupl-1.0", "eupl 1 0"), ("eupl-1.1", "eupl 1 1"),
    ("eupl-1.2", "eupl 1 2"), ("osl-1.0", "osl 1 0"), ("osl-2.0", "osl 2 0"), ("osl-2.1", "osl 2 1"), ("osl-3.0", "osl 3 0"),
    ("afl-1.1", "afl 1 1"), ("afl-1.2", "afl 1 2"), ("afl-2.0", "afl 2 0"), ("afl-2.1", "afl 2 1"), ("afl-3.0", "afl 3 0"),
    ("artistic-1.0", "artistic 1 0"), ("artistic-2.0", "artistic 2 0"), ("ofl-1.0", "ofl 1 0"), ("ofl-1.1", "ofl 1 1"),
    ("odbl-1.0", "odbl 1 0"), ("odc-by-1.0", "odc by 1 0"), ("psf-2", "psf 2 0"), ("psf-2", "python 2 0"),
    ("php-3.0", "php 3 0"), ("php-3.01", "php 3 01"), ("zpl-1.1", "zpl 1 1"), ("zpl-2.0", "zpl 2 0"), ("zpl-2.1", "zpl 2 1"),
    ("boost-1.0", "bsl 1 0"), ("ms-pl", "ms pl"), ("ms-rl", "ms rl"), ("lppl-1.0", "lppl 1 0"), ("lppl-1.1", "lppl 1 1"),
    ("lppl-1.2", "lppl 1 2"), ("lppl-1.3", "lppl 1 3a"), ("lppl-1.3", "lppl 1 3c"), ("ecl-1.0", "ecl 1 0"), ("ecl-2.0", "ecl 2 0"),
    ("bsd-2-clause", "bsd 2 clause"), ("bsd-3-clause", "bsd 3 clause"), ("bsd-4-clause", "bsd 4 clause"), ("cc0-1.0", "cc0 1 0"),
)
# what announces an identifier: a phrase before it, or an SPDX expression that it continues
ANNOUNCED = (r"(?:(?:spdx license identifier|licen[sc]ed under(?: the)?|licen[sc]e) |"
             r"(?<=spdx license identifier .{1,60} (?:or|and) ))")

# label, names, versions; each family has rules for its names alone, with each version, and "or later"
FAMILIES = (
    ("agpl", "gnu affero general public license|affero general public license|agpl", "1 3"),
    ("lgpl", "gnu lesser general public license|gnu library general public license|lgpl", "2 2.1 3"),
    ("gfdl", "gnu free documentation license|gfdl", "1.1 1.2 1.3"),
    ("gpl", "gnu general public license|gnu public license|gpl", "1 2 3"),
    ("apache", "apache software license|apache license|apache licence", "1.0 1.1 2.0"),
    ("mpl", "mozilla public license", "1.0 1.1 2.0"),
    ("epl", "eclipse public license", "1.0 2.0"),
    ("cpl", "common public license", "1.0"),
    ("cddl", "common development and distribution license", "1.0 1.1"),
    ("eupl", "european union public licence|european union public license", "1.0 1.1 1.2"),
    ("osl", "open software license", "1.0 2.0 2.1 3.0"),
    ("afl", "academic free license", "1.1 1.2 2.0 2.1 3.0"),
    ("artistic", "artistic license", "1.0 2.0"),
    ("ofl", "sil open font license|open font license", "1.0 1.1"),
    ("odbl", "open database license", "1.0"),
    ("odc-by", "open data commons attribution license", "1.0"),
    ("psf", "python software foundation license", "2"),
    ("php", "php license", "3.0 3.01"),
    ("zpl", "zope public license", "1.1 2.0 2.1"),
    ("boost", "boost software license", "1.0"),
    ("ms-pl", "microsoft public license", ""),
    ("ms-rl", "microsoft reciprocal license", ""),
    ("lppl", "latex project public license", "1.0 1.1 1.2 1.3"),
    ("bsd-2-clause", "2 clause bsd license|simplified bsd license|bsd 2 clause license", ""),
    ("bsd-3-clause", "3 clause bsd license|new bsd license|modified bsd license|bsd 3 clause license", ""),
    ("bsd", "bsd license|bsd licence|bsd style license", ""),
    ("mit", "mit license|mit licence|expat license|x11 license", ""),
    ("isc", "isc license", ""),
    ("zlib", "zlib license|zlib libpng license", ""),
    ("ecl", "educational community license", "1.0 2.0"),
    ("ncsa", "university of illinois ncsa open source license", ""),
    ("cc0", "cc0|creative commons zero license", "1.0"),
    ("cc-by-nc-sa", "cc by nc sa|creative commons attribution noncommercial sharealike license", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-nd", "cc by nc nd|creative commons attribution noncommercial noderivatives license", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc", "cc by nc|creative commons attribution noncommercial license", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-sa", "cc by sa|creative commons attribution sharealike license", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nd", "cc by nd|creative commons attribution noderivatives license", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by", "cc by|creative commons attribution license", "1.0 2.0 2.5 3.0 4.0"),
)


def rules() -> list[tuple[str, str, str]]:
    """All rules in order of priority."""
    out = list(SENTENCES)
    out += [(label, said, said) for label, said in NOTICES + SHORT]
    out += [(label, f" {said} ", ANNOUNCED + said) for label, said in IDENTIFIERS]
    for label, names, versions in FAMILIES:
        for name in names.split("|"):
            for version in versions.split():
                # "gplv2", "gpl 2 0" and "gpl 2 0 only" mean version 2 like "gpl version 2"
                minor = "" if "." in version else "(?: 0)?(?: only)?"
                said = f"{name}(?: version| v)? ?v?{version.replace('.', ' ')}{minor}"
                out.append((f"{label}-{version}-or-later", name, f"{said} or(?: \\(?at your option\\)?)?(?: any)? later"))
                out.append((f"{label}-{version}", name, said))
            out.append((label, name, name))
    return out


def gate_words() -> list[str]:
    """Every text that a rule matches holds one of these; identifiers are announced by a word with "licen"."""
    return ["licen", *PHRASES] + [keyword for _, keyword, _ in rules() if not keyword.startswith(" ")]
