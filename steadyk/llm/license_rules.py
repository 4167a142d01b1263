"""Signature rules for licence detection, in priority order.

Patterns are matched against normalized text (lower-cased words joined by single spaces), so
"CC BY-SA 4.0" becomes "cc by sa 4 0". Each pattern starts with a keyword or a parenthesized
alternation of keywords. Labels are lower-cased SPDX identifiers where those exist.
"""

import re
from dataclasses import dataclass

# Size of the match window in words. No pattern may require more than this to match.
MAX_RULE_WORDS = 32

_KEYWORDS = re.compile(r"(\w+|\(\w+(?:\|\w+)+\))(?= |\( |$)")


@dataclass(frozen=True)
class Rule:
    """A licence signature. Base rules are reported even when a more specific match overlaps."""

    label: str
    pattern: str
    confidence: float
    is_base: bool = False

    @property
    def keywords(self) -> list[str]:
        """Return the keywords that a match can start with."""
        keyword_match = _KEYWORDS.match(self.pattern)
        if keyword_match is None:
            raise ValueError(
                f"the pattern {self.pattern!r} does not begin with a keyword"
            )
        return keyword_match[1].strip("()").split("|")


def _parse_rules(
    confidence: float, rules_text: str, is_base: bool = False
) -> list[Rule]:
    lines = (line.split(maxsplit=1) for line in rules_text.splitlines() if line.strip())
    return [Rule(label, pattern, confidence, is_base) for label, pattern in lines]


L = "licen[sc]e"
VERSION_PREFIX = "(version |ver |v ?)?"
OR_LATER = "or (at your option )?(any )?(later|newer)( version)?"
FSF = "as published by the free software foundation (either )?version"
NC = "non ?commercial"
ND = "no ?deriv(s|atives|ative works)"
SA = "share ?alike"

# Excerpts from licence texts and their standard file headers.
_LICENSE_TEXT_RULES = f"""
agpl-3.0-or-later affero general public {L} {FSF} 3 of the {L} {OR_LATER}
lgpl-3.0-or-later lesser general public {L} {FSF} 3 of the {L} {OR_LATER}
lgpl-2.1-or-later lesser general public {L} {FSF} 2 1 of the {L} {OR_LATER}
lgpl-2.0-or-later library general public {L} {FSF} 2 of the {L} {OR_LATER}
gpl-3.0-or-later general public {L} {FSF} 3 (of the {L} )?{OR_LATER}
gpl-2.0-or-later general public {L} {FSF} 2 (of the {L} )?{OR_LATER}
gpl-1.0-or-later general public {L} {FSF} 1 (of the {L} )?{OR_LATER}
gpl-3.0 general public {L} {FSF} 3
gpl-2.0 general public {L} {FSF} 2
gpl-2.0 licenses for most software are designed to take away your freedom
gpl-3.0 copyleft {L} for software and other kinds of works
agpl-3.0 cooperation with the community in the case of network server software
gfdl invariant sections (with )?no front cover texts
classpath-exception-2.0 copyright holders of this library give you permission to link this library
apache-2.0 apache {L} version 2 0 the {L} you may not use this file except in compliance
apache-2.0 licensed to the apache software foundation asf under one or more contributor
apache-1.1 includes software developed by the apache software foundation
mit permission is hereby granted free of charge to any person obtaining a copy of this software
bsl-1.0 permission is hereby granted free of charge to any person or organi[sz]ation obtaining
ofl permission is hereby granted free of charge to any person obtaining a copy of the font
unicode permission is hereby granted free of charge to any person obtaining a copy of the unicode
mit permission notice shall be included in all copies or substantial portions
ncsa deal with the software without restriction
isc permission to use copy modify and( or)? distribute this software for any purpose with or without
hpnd permission to use copy modify and distribute this software and its documentation for any
postgresql fee and without a written agreement is hereby granted
bsd redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause endorse or promote products derived from this software without specific prior
bsd-4-clause advertising materials mentioning features or use of this software must display
bsd-3-clause-clear implied licenses to any party s patent rights are granted
zlib altered source versions must be plainly marked as such
zlib origin of this software must not be misrepresented
openssl includes software developed by the openssl project
mpl-2.0 mpl was not distributed with this file
mpl-2.0 incompatible with secondary licenses as defined by the mozilla public {L}
unlicense unencumbered software released into the public domain
cc0-1.0 waived all copyright and related or neighbou?ring rights
cc0-1.0 dedicated all copyright and related and neighbou?ring rights
json shall be used for good not evil
beerware stuff is worth it you can buy me a beer
blessing disclaims copyright to this source code in place of a legal notice
fsfap copying and distribution of this file with or without modification are permitted
fsful unlimited permission to copy (and or )?distribute (and modify )?it
ogl-uk contains public sector information licensed under the open government {L}
"""

# Licence URLs.
_URL_RULES = """
cc-by-nc-nd creativecommons org licenses by nc nd
cc-by-nc-sa creativecommons org licenses by nc sa
cc-by-nc creativecommons org licenses by nc
cc-by-nd creativecommons org licenses by nd
cc-by-sa creativecommons org licenses by sa
cc-by creativecommons org licenses by
cc0-1.0 creativecommons org publicdomain zero
public-domain creativecommons org publicdomain mark
apache-2.0 apache org licenses license 2 0
agpl gnu org licenses agpl
lgpl gnu org (licenses|copyleft) (old licenses )?(lgpl|lesser)
gfdl gnu org (licenses|copyleft) (old licenses )?fdl
gpl gnu org (licenses|copyleft) (old licenses )?gpl
mpl-2.0 mozilla org (en us )?mpl 2 0
epl-2.0 eclipse org legal epl (2 0|v20)
epl-1.0 eclipse org legal epl (1 0|v10)
mit opensource org licenses? mit
isc opensource org licenses? isc
bsd opensource org licenses? bsd
bsl-1.0 boost org license 1 0
unlicense unlicense org
odbl-1.0 opendatacommons org licenses odbl
odc-by-1.0 opendatacommons org licenses by
pddl-1.0 opendatacommons org licenses pddl
ofl sil org ofl
ogl-uk nationalarchives gov uk doc open government licence
"""

# Licence names and abbreviations that specify a version or variant.
_VERSION_RULES = f"""
agpl-3.0 affero (general public {L}|gpl) (agpl )?{VERSION_PREFIX}3( 0)?
agpl-3.0-or-later agpl {VERSION_PREFIX}3( 0)? {OR_LATER}
agpl-3.0 agpl {VERSION_PREFIX}3( 0)?
agpl-3.0 (agplv3|agpl3)
lgpl-3.0 lesser (general public {L}|gpl) (lgpl )?{VERSION_PREFIX}3( 0)?
lgpl-2.1 lesser (general public {L}|gpl) (lgpl )?{VERSION_PREFIX}2 1
lgpl-2.0 (library|lesser) general public {L} (lgpl )?{VERSION_PREFIX}2( 0)?
lgpl-3.0-or-later lgpl {VERSION_PREFIX}3( 0)? {OR_LATER}
lgpl-2.1-or-later lgpl {VERSION_PREFIX}2 1 {OR_LATER}
lgpl-3.0 lgpl {VERSION_PREFIX}3( 0)?
lgpl-2.1 lgpl {VERSION_PREFIX}2 1
lgpl-2.0 lgpl {VERSION_PREFIX}2( 0)?
lgpl-3.0 (lgplv3|lgpl3)
lgpl-2.1 (lgplv2|lgpl2) 1
gpl-3.0-or-later general public {L} (gpl )?{VERSION_PREFIX}3( 0)? {OR_LATER}
gpl-2.0-or-later general public {L} (gpl )?{VERSION_PREFIX}2( 0)? {OR_LATER}
gpl-3.0 general public {L} (gpl )?{VERSION_PREFIX}3( 0)?
gpl-2.0 general public {L} (gpl )?{VERSION_PREFIX}2( 0)?
gpl-1.0 general public {L} (gpl )?{VERSION_PREFIX}1( 0)?
gpl-3.0-or-later gpl {VERSION_PREFIX}3( 0)? {OR_LATER}
gpl-2.0-or-later gpl {VERSION_PREFIX}2( 0)? {OR_LATER}
gpl-3.0 gpl {VERSION_PREFIX}3( 0)?
gpl-2.0 gpl {VERSION_PREFIX}2( 0)?
gpl-3.0-or-later (gplv3|gpl3) {OR_LATER}
gpl-2.0-or-later (gplv2|gpl2) {OR_LATER}
gpl-3.0 (gplv3|gpl3)
gpl-2.0 (gplv2|gpl2)
gfdl-1.3 gnu (free documentation {L}|fdl) {VERSION_PREFIX}1 3
gfdl-1.2 gnu (free documentation {L}|fdl) {VERSION_PREFIX}1 2
gfdl-1.3 gfdl {VERSION_PREFIX}1 3
gfdl-1.2 gfdl {VERSION_PREFIX}1 2
apache-2.0 apache (software |public )?{L} {VERSION_PREFIX}2( 0)?
apache-1.1 apache (software )?({L} )?{VERSION_PREFIX}1 1
apache-2.0 (apache|asl) {VERSION_PREFIX}2 0
llvm-exception llvm exceptions?
gcc-exception-3.1 gcc runtime library exception
classpath-exception-2.0 classpath exception
mit-0 mit (0|no attribution)
bsd-2-clause-patent bsd 2 clause (plus )?patent
bsd-3-clause-clear bsd 3 clause clear
bsd-4-clause bsd (4|four) clause
bsd-3-clause bsd (3|three) clause
bsd-2-clause bsd (2|two) clause
bsd-4-clause (4|four) clause bsd( {L})?
bsd-3-clause (3|three) clause bsd( {L})?
bsd-2-clause (2|two) clause bsd( {L})?
bsd-3-clause (new|modified|revised) bsd {L}
bsd-2-clause simplified bsd {L}
bsd-2-clause freebsd {L}
0bsd bsd zero clause
0bsd 0bsd
mpl-2.0 mozilla public {L} (mpl )?{VERSION_PREFIX}2( 0)?
mpl-1.1 mozilla public {L} (mpl )?{VERSION_PREFIX}1 1
mpl-2.0 mpl {VERSION_PREFIX}2 0
mpl-1.1 mpl {VERSION_PREFIX}1 1
epl-2.0 eclipse public {L} (epl )?{VERSION_PREFIX}2( 0)?
epl-1.0 eclipse public {L} (epl )?{VERSION_PREFIX}1( 0)?
epl-2.0 epl {VERSION_PREFIX}2 0
epl-1.0 epl {VERSION_PREFIX}1 0
cddl-1.1 cddl {VERSION_PREFIX}1 1
cddl-1.0 cddl {VERSION_PREFIX}1 0
eupl-1.2 eupl {VERSION_PREFIX}1 2
eupl-1.1 eupl {VERSION_PREFIX}1 1
artistic-2.0 artistic ({L} )?{VERSION_PREFIX}2 0
artistic-1.0 artistic ({L} )?{VERSION_PREFIX}1 0
afl-3.0 afl {VERSION_PREFIX}3 0
osl-3.0 osl {VERSION_PREFIX}3 0
ofl-1.1 ofl {VERSION_PREFIX}1 1
ofl-1.1 sil open font {L} {VERSION_PREFIX}1 1
lppl-1.3c lppl {VERSION_PREFIX}1 3c
cecill-2.1 cecill {VERSION_PREFIX}2 1
cecill-b cecill b
cecill-c cecill c
bsl-1.0 bsl 1 0
busl-1.1 (busl|bsl) 1 1
elastic-2.0 elastic {L} {VERSION_PREFIX}2( 0)?
php-3.01 php {L} {VERSION_PREFIX}3 01
zpl-2.1 zpl {VERSION_PREFIX}2 1
cdla-permissive cdla permissive
cdla-sharing cdla sharing
cc-by-nc-nd-4.0 cc by nc nd 4 0
cc-by-nc-nd-3.0 cc by nc nd 3 0
cc-by-nc-sa-4.0 cc by nc sa 4 0
cc-by-nc-sa-3.0 cc by nc sa 3 0
cc-by-nc-4.0 cc by nc 4 0
cc-by-nc-3.0 cc by nc 3 0
cc-by-nd-4.0 cc by nd 4 0
cc-by-nd-3.0 cc by nd 3 0
cc-by-sa-4.0 cc by sa 4 0
cc-by-sa-3.0 cc by sa 3 0
cc-by-sa-2.0 cc by sa 2 0
cc-by-4.0 cc by 4 0
cc-by-3.0 cc by 3 0
cc-by-2.0 cc by 2 0
cc-by-nc-nd-4.0 attribution {NC} {ND} 4 0
cc-by-nc-nd-3.0 attribution {NC} {ND} 3 0
cc-by-nc-sa-4.0 attribution {NC} {SA} 4 0
cc-by-nc-sa-3.0 attribution {NC} {SA} 3 0
cc-by-nc-4.0 attribution {NC} 4 0
cc-by-nc-3.0 attribution {NC} 3 0
cc-by-nd-4.0 attribution {ND} 4 0
cc-by-nd-3.0 attribution {ND} 3 0
cc-by-sa-4.0 attribution {SA} 4 0
cc-by-sa-3.0 attribution {SA} 3 0
cc-by-4.0 attribution 4 0
cc-by-3.0 attribution 3 0
"""

# Licence names without a version.
_NAME_RULES = f"""
cc-by-nc-nd cc by nc nd
cc-by-nc-sa cc by nc sa
cc-by-nc cc by nc
cc-by-nd cc by nd
cc-by-sa cc by sa
cc-by-nc-nd attribution {NC} {ND}
cc-by-nc-sa attribution {NC} {SA}
cc-by-nc attribution {NC}
cc-by-nd attribution {ND}
cc-by-sa attribution {SA}
cc-by-nc namensnennung nicht ?kommerziell
cc-by-sa namensnennung weitergabe unter gleichen bedingungen
cc-by-nc attribution pas d[ ’]utilisation commerciale
cc-by-sa attribution partage dans les mêmes conditions
cc-by-nc (atribución|reconocimiento) no ?comercial
cc-by-sa (atribución|reconocimiento) compartir ?igual
cc-by creative commons (attribution|namensnennung|atribución|reconocimiento)
cc0-1.0 creative commons (zero|cc0)
cc0-1.0 cc0( 1 0)?
agpl affero (general public {L}|gpl)
lgpl (lesser|library) (general public {L}|gpl)
gfdl gnu (free documentation {L}|fdl)
gpl gnu (general public {L}|public {L}|gpl)
gpl licence publique générale
gpl licencia pública general
apache apache (software )?{L}
mit (mit|expat) (style )?{L}d?
mit (licensed|released|distributed) under (the )?(terms of the )?mit( {L})?
mit (license|licence|licencia) (identifier )?mit
x11 x11 {L}
isc isc {L}
isc (license|licence) (identifier )?isc
bsd bsd (style |like )?{L}d?
mpl mozilla public {L}
epl eclipse public {L}
bsd-3-clause eclipse distribution {L}
cpl-1.0 common public {L}
cpal-1.0 common public attribution {L}
cddl common development and distribution {L}
eupl european union public {L}
artistic (perl|clarified) artistic {L}
artistic terms as perl( 5)? itself
afl academic free {L}
osl open software {L}
ecl educational community {L}
ofl sil open font {L}
lppl latex project public {L}
cecill cecill (free software )?{L}
bsl-1.0 boost software {L}
busl-1.1 business source {L}
sspl-1.0 server side public {L}
upl-1.0 universal permissive {L}
blueoak-1.0.0 blue oak model {L}
mulanpsl mulan (permissive software {L}|psl)
ms-pl microsoft public {L}
ms-rl microsoft reciprocal {L}
apsl apple public source {L}
ipl-1.0 ibm public {L}
npl netscape public {L}
zpl zope public {L}
ncsa ncsa open source {L}
nasa-1.3 nasa open source agreement
psf-2.0 python software foundation {L}
postgresql postgresql {L}
openssl openssl {L}
oldap openldap public {L}
ruby ruby {L}
vim vim {L}
w3c w3c (software|document) (notice and |and document )?{L}
zlib zlib (libpng )?{L}
sleepycat sleepycat {L}
unlicense unlicense
wtfpl wtfpl
beerware beerware
odbl-1.0 open database {L}
odbl-1.0 odbl
odc-by-1.0 open data commons attribution {L}
pddl-1.0 public domain dedication and {L}
cdla community data {L} agreement
ogl-uk open government {L}
etalab-2.0 licence ouverte
dl-de datenlizenz deutschland
openrail openrail( m)?
polyform-noncommercial polyform {NC}
commons-clause commons clause
"""

# Rights notices that do not name a specific licence.
_NOTICE_RULES = f"""
reserved alle rechte vorbehalten
reserved tous droits r[ée]serv[ée]s
reserved todos los derechos reservados
reserved todos os direitos reservados
reserved tutti i diritti (sono )?riservati
reserved alle rechten voorbehouden
reserved wszelkie prawa zastrzeżone
proprietary (proprietary|confidential) and (confidential|proprietary)
proprietary (unauthorized|unauthorised) (copying|reproduction)( [^ ]+){{0,8}} prohibited
proprietary reproduced( [^ ]+){{0,24}} without (the )?(prior |express )?written (permission|consent)
non-commercial (personal|educational|research) (and |or )?{NC} (use|purposes) only
public-domain (released|placed|dedicated) (in|into|to) the public domain
public-domain public domain mark
public-domain gemeinfrei
creative-commons creative commons( {L})?
agpl agpl
lgpl lgpl
gfdl gfdl
gpl gpl {L}d?
copyright copyright (c |© ?)?(19|20)[0-9][0-9]
"""

_BASE_PHRASE_RULES = """
cc-by cc by
gpl general public license
reserved all rights reserved
"""

RULES = (
    *_parse_rules(1.0, _LICENSE_TEXT_RULES),
    *_parse_rules(0.9, _VERSION_RULES),
    *_parse_rules(0.9, _URL_RULES),
    *_parse_rules(0.8, _NAME_RULES),
    *_parse_rules(0.7, _BASE_PHRASE_RULES, is_base=True),
    *_parse_rules(0.6, _NOTICE_RULES),
)
