"""Signature rules for licenses and rights statements, ordered from most to least specific.

Patterns match whole words in normalized text, where punctuation is replaced by single spaces and letters are
lowercased, so "CC BY-NC 4.0" becomes ``cc by nc 4 0``. Each line of a signature table holds a label and a pattern.
The word marked with ``#`` is the rule's keyword, which every match must contain. Labels follow SPDX identifiers.
"""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A Java regex with its license label and confidence, evaluated only on texts that contain ``keyword``."""

    label: str
    keyword: str
    pattern: str
    confidence: float


def rules_to_json(rules: Sequence[LicenseRule]) -> str:
    """Serialize the rules to JSON, adding priorities and anchoring each pattern at word boundaries."""
    return json.dumps(
        [
            asdict(rule)
            | {"priority": priority, "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])"}
            for priority, rule in enumerate(rules)
        ]
    )


def _build_rule(label: str, signature: str, confidence: float) -> LicenseRule:
    return LicenseRule(
        label,
        re.search(r"#(\w+)", signature)[1],
        signature.replace("#", ""),
        confidence,
    )


def _table(signatures: str, confidence: float) -> list[LicenseRule]:
    return [
        _build_rule(*line.split(maxsplit=1), confidence)
        for line in signatures.strip().splitlines()
    ]


# Phrases from the license texts themselves.
_LICENSE_TEXT_SIGNATURES = r"""
mit            permission is #hereby granted free of charge to any person obtaining a copy of this software
mit            the above copyright notice and this #permission notice shall be included in all copies
bsl-1.0        permission is hereby granted free of charge to any person or #organization obtaining a copy
ofl-1.1        permission is hereby granted free of charge to any person obtaining a copy of the #font software
ncsa           to #deal with the software without restriction
x11            except as contained in this notice the name of the x #consortium shall not be used
isc            copy modify and (or )?#distribute this software for any purpose with or without fee is hereby granted
hpnd           this software and its #documentation for any purpose and without fee is hereby granted
postgresql     for any purpose without fee and without a written #agreement is hereby granted
bsd-4-clause   all #advertising materials mentioning features or use of this software must display
bsd-3-clause   may be used to #endorse or promote products derived from this software
bsd-3-clause-clear no express or implied licenses to any party s #patent rights are granted by this license
bsd            #redistribution and use in source and binary forms with or without modification are permitted
bsd            #redistributions of source code must retain the above copyright notice
bsd            #redistributions in binary form must reproduce the above copyright notice
apache-2.0     licen[sc]ed to the #apache software foundation asf under one or more contributor license agreements
apache-2.0     terms and conditions for use #reproduction and distribution
apache-1.1     this product includes software developed by the #apache software foundation
gpl-3.0        the gnu general public license is a free #copyleft license for software
agpl-3.0       the gnu affero general public license is a free #copyleft license for software
gpl-2.0        the gnu general public license is intended to #guarantee your freedom to share and change free software
lgpl-2.1       this license the #lesser general public license applies to some specially designated software
lgpl-3.0       this version of the gnu #lesser general public license incorporates the terms and conditions
gfdl           with no #invariant sections no front cover texts and no back cover texts
mpl-2.0        if a copy of the #mpl was not distributed with this file
mpl-2.0        this source code form is #incompatible with secondary licenses
epl            the accompanying program is provided under the terms of this #eclipse public license
cpl-1.0        the #accompanying program is provided under the terms of this common public license
cddl           #cddl header (start|end)
zlib           the origin of this software must not be #misrepresented
zlib           altered source versions must be #plainly marked as such
unlicense      this is free and #unencumbered software released into the public domain
cc0-1.0        has #waived all copyright and related or neighbou?ring rights to
cc0-1.0        dedicated all copyright and related and #neighboring rights to this software to the public domain
wtfpl          do what the \w+ you want to #public licen[sc]e
beerware       you can buy me a #beer in return
json           the #software shall be used for good not evil
openssl        this product includes software developed by the #openssl project
openssl        this product includes #cryptographic software written by
php            this product includes #php software freely available from
artistic       the copyright holder maintains some #semblance of artistic control
ms-pl          this license #governs use of the accompanying software if you use the software you accept
fsfap          are permitted in any medium without #royalty provided the copyright notice and this notice
fsful          gives #unlimited permission to copy (and or )?distribute( and modify)? it
blessing       in place of a legal notice here is a #blessing
fair           usage of the works is permitted provided that this #instrument is retained with the works
vim            vim is #charityware
lppl           this work has the #lppl maintenance status
commons-clause the license does not grant to you the right to sell the #software
"""

# Versioned license families as (label, versions, name patterns).
_VERSIONED_LICENSES = (
    (
        "agpl",
        "1.0 3.0",
        ("(gnu )?#affero general public licen[sc]e( agpl)?", "(gnu )?#agpl"),
    ),
    (
        "lgpl",
        "2.0 2.1 3.0",
        ("(gnu )?(lesser|library) general #public licen[sc]e( lgpl)?", "(gnu )?#lgpl"),
    ),
    ("gpl", "1.0 2.0 3.0", ("(gnu )?general #public licen[sc]e( gpl)?", "(gnu )?#gpl")),
    ("gfdl", "1.1 1.2 1.3", ("(gnu )?free #documentation licen[sc]e", "#gfdl")),
    (
        "apache",
        "1.0 1.1 2.0",
        ("#apache( software)?( licen[sc]e)?", "#apache org licenses license"),
    ),
    ("mpl", "1.0 1.1 2.0", ("#mozilla public licen[sc]e", "(mozilla org )?#mpl")),
    ("epl", "1.0 2.0", ("#eclipse public licen[sc]e", "#epl")),
    ("eupl", "1.0 1.1 1.2", ("european #union public licen[sc]e", "#eupl")),
    (
        "cddl",
        "1.0 1.1",
        ("common development and #distribution licen[sc]e( cddl)?", "#cddl"),
    ),
    ("artistic", "1.0 2.0", ("#artistic( licen[sc]e)?",)),
    ("afl", "2.0 2.1 3.0", ("#academic free licen[sc]e",)),
    ("osl", "2.0 2.1 3.0", ("open #software licen[sc]e",)),
    ("ofl", "1.0 1.1", ("(sil )?open #font licen[sc]e", "#ofl")),
    ("cecill", "1.1 2.0 2.1", ("#cecill( licen[sc]e)?",)),
    ("apsl", "1.2 2.0", ("#apple public source licen[sc]e",)),
    ("zpl", "2.0 2.1", ("#zope public licen[sc]e( zpl)?",)),
    ("ogl-uk", "1.0 2.0 3.0", ("open #government licen[sc]e",)),
)
_PUBLISHED_BY_PATTERN = "( as published by the free software foundation)?( either)?"


def _build_versioned_rules() -> Iterator[LicenseRule]:
    for family, versions, names in _VERSIONED_LICENSES:
        for version in versions.split():
            major, minor = version.split(".")
            version_pattern = (
                f"{major}( 0|(?! [1-9](?![^ ])))"
                if minor == "0"
                else f"{major} {minor}"
            )
            for name in names:
                yield _build_rule(
                    f"{family}-{version}",
                    f"{name}{_PUBLISHED_BY_PATTERN} (version |v ?)?{version_pattern}",
                    0.95,
                )


# Patterns for the full names of the Creative Commons conditions, keyed by abbreviation.
_CREATIVE_COMMONS_CONDITIONS = {
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(s|atives|ative works)",
}
_CREATIVE_COMMONS_CODES = ("by nc nd", "by nc sa", "by nc", "by nd", "by sa", "by")
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_creative_commons_rules() -> Iterator[LicenseRule]:
    for code in _CREATIVE_COMMONS_CODES:
        label = "cc-" + code.replace(" ", "-")
        full_name = " ".join(
            [
                "attribution",
                *(_CREATIVE_COMMONS_CONDITIONS[part] for part in code.split()[1:]),
            ]
        )
        for name in (
            f"#cc {code}",
            f"creative #commons ({full_name}|{code})",
            f"#creativecommons org licenses {code}",
        ):
            for version in _CREATIVE_COMMONS_VERSIONS:
                yield _build_rule(
                    f"{label}-{version}", f"{name} {version.replace('.', ' ')}", 0.95
                )
            yield _build_rule(label, name, 0.8)


# License names, abbreviations and URLs.
_LICENSE_NAME_SIGNATURES = r"""
agpl-3.0       #agplv3
lgpl-3.0       #lgplv3
lgpl-2.1       #lgplv2 1
lgpl-2.0       #lgplv2
gpl-3.0        #gplv3
gpl-2.0        #gplv2
agpl           (gnu )?#affero (general public licen[sc]e|gpl)
agpl           (gnu|under the) #agpl
lgpl           (gnu )?(lesser|library) general #public licen[sc]e
lgpl           (gnu|under the) #lgpl
gpl            (gnu )?general public #licence
gpl            (gnu|under the) #gpl
gpl            #gnu org (licenses|copyleft) gpl
gfdl           gnu free #documentation licen[sc]e
apache         #apache (software licen[sc]e|licence)
mit-0          #mit no attribution
mit            #mit (licence|licen[sc]ed|style licen[sc]e)
mit            (spdx license identifier|licen[sc]ed under( the)?|opensource org licenses?) #mit
mit            #expat licen[sc]e
x11            #x11 licen[sc]e
0bsd           (zero clause #bsd|bsd zero clause)( licen[sc]e)?
0bsd           #0bsd
bsd-2-clause   (#bsd (2|two) clause|(2|two) clause bsd|simplified bsd)( licen[sc]e)?
bsd-2-clause   #freebsd licen[sc]e
bsd-3-clause   (#bsd (3|three) clause|(3|three) clause bsd)( licen[sc]e)?
bsd-3-clause   (new|modified|revised) #bsd licen[sc]e
bsd-4-clause   (#bsd (4|four) clause|(4|four) clause bsd)( licen[sc]e)?
bsd-4-clause   original #bsd licen[sc]e
bsd            #bsd (style )?licen[sc]ed?
isc            #isc licen[sc]e|spdx license identifier isc
mpl            #mozilla public licen[sc]e
npl            #netscape public licen[sc]e
epl            #eclipse public licen[sc]e
bsd-3-clause   #eclipse distribution licen[sc]e
cpl-1.0        common #public licen[sc]e
ipl-1.0        #ibm public licen[sc]e
eupl           european #union public licen[sc]e
cddl           common development and #distribution licen[sc]e
cpal-1.0       common public #attribution licen[sc]e
artistic       #artistic licen[sc]e(?= [0-9v])|under the (terms of the )?(perl )?artistic licen[sc]e
artistic       under the same terms as #perl itself
afl            #academic free licen[sc]e
ofl            (sil )?open #font licen[sc]e
bsl-1.0        #boost software licen[sc]e
bsl-1.0        #boost org license 1 0
zlib           #zlib (libpng )?licen[sc]e
libpng         #libpng licen[sc]e
curl           #curl licen[sc]e
openssl        #openssl licen[sc]e
postgresql     #postgresql licen[sc]e
psf-2.0        #python software foundation licen[sc]e
php            #php licen[sc]e
ruby           #ruby licen[sc]e
ncsa           (university of illinois )?#ncsa open source licen[sc]e
ms-pl          #microsoft public licen[sc]e
ms-rl          #microsoft reciprocal licen[sc]e
upl-1.0        universal #permissive licen[sc]e
ecl-2.0        #educational community licen[sc]e
lppl           #latex project public licen[sc]e
qpl-1.0        q #public licen[sc]e
rpl            #reciprocal public licen[sc]e
sleepycat      #sleepycat (public )?licen[sc]e
w3c            #w3c (software|document)( and document)?( notice and)? licen[sc]e
unicode        #unicode (inc )?licen[sc]e( agreement)?
nasa-1.3       #nasa open source agreement
mulanpsl       #mulan (psl|permissive software licen[sc]e)
blueoak-1.0.0  blue #oak model licen[sc]e
cecill-b       #cecill b
cecill-c       #cecill c
unlicense      (under the|spdx license identifier) #unlicense|unlicense org
wtfpl          #wtfpl
beerware       #beer ware licen[sc]e
sspl-1.0       #server side public licen[sc]e
busl-1.1       #business source licen[sc]e
elastic-2.0    #elastic licen[sc]e
polyform       #polyform (noncommercial|shield|strict|small business|perimeter) licen[sc]e
hippocratic    #hippocratic licen[sc]e
commons-clause #commons clause( licen[sc]e condition)?
openrail       (creativeml |bigscience )?#openrail( m)?
odbl-1.0       open #database licen[sc]e
odbl-1.0       #odbl
odc-by-1.0     open data #commons attribution licen[sc]e
pddl-1.0       public #domain dedication and licen[sc]e
cdla           #community data licen[sc]e agreement
ogl-uk         open #government licen[sc]e
etalab-2.0     licence #ouverte
dl-de          #datenlizenz deutschland
lal            free #art licen[sc]e|licence art libre
cc0-1.0        #cc0( 1 0)?( universal)?( public domain dedication)?
cc0-1.0        creative #commons (zero|public domain dedication)
cc0-1.0        #creativecommons org publicdomain zero
public-domain  #creativecommons org publicdomain mark
"""

# Unversioned names of the three most common software licenses.
BASE_RULES = tuple(
    _table("mit #mit license\napache #apache license\ngpl general public #license", 0.8)
)

# Rights statements that do not name a specific license.
_LICENSE_STATEMENT_SIGNATURES = r"""
creative-commons creative #commons( licen[sc]e)?
public-domain  (released|placed|dedicated|is|are) (in|into|to) the public #domain
public-domain  no known #copyright restrictions
non-commercial for (personal (and )?)?non #commercial (use|purposes) only
non-commercial not for #commercial (use|distribution)
proprietary    all rights #reserved
proprietary    alle rechte #vorbehalten
proprietary    tous #droits r[eé]serv[eé]s
proprietary    todos los derechos #reservados
proprietary    todos os direitos #reservados
proprietary    tutti i diritti #riservati
proprietary    #proprietary and confidential|confidential and proprietary
proprietary    end user licen[sc]e #agreement
proprietary    unauthori[sz]ed (copying|reproduction|distribution)( \w+){0,8} is (strictly )?#prohibited
proprietary    no part of this (book|publication|work|document) may be #reproduced
copyright      #copyright( c| ©)? (19|20)[0-9]{2}
"""

RULES = (
    *_table(_LICENSE_TEXT_SIGNATURES, 1.0),
    *_build_versioned_rules(),
    *_build_creative_commons_rules(),
    *_table(_LICENSE_NAME_SIGNATURES, 0.85),
    *BASE_RULES,
    *_table(_LICENSE_STATEMENT_SIGNATURES, 0.6),
)
