"""Signature rules for license detection.

A pattern is a regular expression over normalized text: lowercase, with each run of ASCII punctuation or whitespace
collapsed to one space, so ``GPL-2.0+`` becomes ``gpl 2 0``. It matches whole words only, and ``\\S+`` matches any one
word. Angle brackets mark the keyword, or its alternatives, used as a prefilter: the rule only runs on texts that
contain one. The brackets must therefore be outside any group and delimited by spaces.
"""

import re
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Rule precedence. When two detections overlap, the higher priority suppresses the lower."""

    HINT = 1
    FAMILY = 2
    NAME = 3
    WORDING = 4
    TAG = 5
    DENIAL = 6


# Likelihood that a text is under the license, given a detection of this priority.
CONFIDENCE_BY_PRIORITY = {
    Priority.HINT: 0.3,
    Priority.FAMILY: 0.6,
    Priority.NAME: 0.85,
    Priority.WORDING: 0.95,
    Priority.TAG: 1.0,
    Priority.DENIAL: 0.0,
}


class Rule(NamedTuple):
    """A license detection rule. A rule without a ``label`` only suppresses other detections."""

    label: str | None
    pattern: str
    priority: Priority

    @property
    def keywords(self) -> list[str]:
        match = re.search(r"(?:^| )<([\w|]+)>(?:$| |\( )", self.pattern)
        if not match or self.pattern.count(
            "(", 0, match.start(1)
        ) != self.pattern.count(")", 0, match.start(1)):
            raise ValueError(
                f"No keyword that every match must hold in {self.pattern!r}."
            )
        return match[1].split("|")

    @property
    def regex(self) -> str:
        return re.sub(r"<([\w|]+)>", r"(\1)", self.pattern)


# The three phrases that most notices contain.
COMMON_PHRASES = (
    Rule("cc-by", "<cc> by", Priority.FAMILY),
    Rule("gpl", "general public <license>", Priority.FAMILY),
    Rule("reserved", "all rights <reserved>", Priority.FAMILY),
)

# Negations and other false positives that mention a license without granting it.
_NEGATION_PATTERNS = r"""
(not|never|no longer) <licensed|licenced|released|distributed|covered> (under|by) (the )?(gnu )?(lesser |affero )?\S+
<incompatible|compatible> with (the )?(gnu )?(lesser |affero )?(general public licen[cs]e|[al]?gpl|mit licen[cs]e)
not (in|part of) the public <domain>
<drivers|driver|driving|fishing|liquor|marriage> (s )?licen[cs]e
[0-9]+ <cc> by
"""

# Excerpts from license texts and their standard notices.
_WORDING_PATTERNS = r"""
0bsd           or distribute this software for any purpose with or without fee is <hereby> granted the software
afl-3.0        this <academic> free license the license applies to any original work of authorship
agpl           under the terms of the gnu <affero> general public license as published by the free software foundation
agpl-3.0       specifically designed to ensure <cooperation> with the community in the case of network server software
apache-1.1     this product includes software developed by the <apache> software foundation
apache-2.0     licensed to the <apache> software foundation asf under one or more contributor license agreements
apache-2.0     you may not use this file except in <compliance> with the license you may obtain a copy
apache-2.0     terms and conditions for use <reproduction> and distribution 1 definitions
artistic-1.0   the copyright holder maintains some <semblance> of artistic control over the development of the package
artistic-2.0   this license <establishes> the terms under which a given free software package may be copied
beerware       you think this stuff is worth it you can buy me a <beer> in return
bsd            <redistribution> and use in source and binary forms with or without modification are permitted
bsd-3-clause   may be used to <endorse> or promote products derived from this software without specific prior
bsd-4-clause   all <advertising> materials mentioning features or use of this software must display
bsl-1.0        permission is <hereby> granted free of charge to any person or organization obtaining a copy
busl-1.1       the licensor <hereby> grants you the right to copy modify create derivative works redistribute
cc0-1.0        has <waived> all copyright and related or neighbou?ring rights
cc0-1.0        ha(s|ve) <dedicated> all copyright and related and neighbou?ring rights to this software
cddl           subject to the terms of the common <development> and distribution license
epl            the <accompanying> program is provided under the terms of this eclipse public license
fsfap          copying and distribution of this file with or without <modification> are permitted in any medium
gfdl           with no <invariant> sections no front cover texts and no back cover texts
gpl-2.0        the licenses for most software are designed to take away your <freedom> to share and change it
gpl-2.0-or-later  gnu general public license as published by the free software <foundation> either version 2
gpl-3.0        is a free <copyleft> license for software and other kinds of works the licenses
gpl-3.0-or-later  gnu general public license as published by the free software <foundation> either version 3
hpnd           and that both (that|the) copyright notice and this permission notice appear in <supporting> documentation
isc            distribute this software for any purpose with or without fee is <hereby> granted provided that
json           the software shall be used for good not <evil>
lgpl-2.1-or-later  <lesser> general public license as published by the free software foundation either version 2 1
lgpl-3.0-or-later  <lesser> general public license as published by the free software foundation either version 3
mit            permission is <hereby> granted free of charge to any person obtaining a copy of this software
mit            this permission notice shall be included in all copies or <substantial> portions of the software
mpl-2.0        if a copy of the <mpl> was not distributed with this file you can obtain one
ms-pl          this license <governs> use of the accompanying software if you use the software you accept this license
ofl            to any person obtaining a copy of the <font> software
postgresql     for any purpose without fee and without a written agreement is <hereby> granted
reserved       no part of this (book|publication|work|document|website|material) may be <reproduced>
reserved       may not be published broadcast <rewritten> or redistributed
reserved       <unauthorized|unauthorised> (copying|reproduction|distribution|use)( \S+){0,8}? is (strictly )?prohibited
unlicense      this is free and <unencumbered> software released into the public domain
us-government  (is )?a work of the (united states|u s|us) (federal )?government and is not subject to <copyright>
w3c            by obtaining (using )?and or copying this work you the <licensee> agree that you have read
zlib           the origin of this software must not be <misrepresented> you must not claim that you wrote
"""

# Names and URLs that identify a specific license.
_NAME_PATTERNS = r"""
0bsd           (zero|0) clause <bsd>
0bsd           <bsd> zero clause
afl-2.1        <academic> free licen[cs]e (version |v ?)?2 1
afl-3.0        <academic> free licen[cs]e (version |v ?)?3( 0)?
agpl-3.0       <affero> general public licen[cs]e (agpl )?(version |v ?)?3( 0)?( or (at your option )?(any )?later)?
agpl-3.0       <agpl> (version |v ?)?3( 0)?
agpl-3.0       <agplv3|agpl3>
apache-1.0     <apache> (software )?licen[cs]e (version |v ?)?1 0
apache-1.1     <apache> (software )?licen[cs]e (version |v ?)?1 1
apache-2.0     <apache> (software |public )?licen[cs]e (version |v ?)?2( 0)?
apache-2.0     <apache> v?2( 0)? licen[cs]ed?
apache-2.0     under( the)?( terms of)? <apache> v?2( 0)?
apache-2.0     <apache> org licenses license 2 0
apache-2.0     (licence|licencia) <apache> (version |versión )?2 0
apache-2.0     <apache> lizenz (version )?2 0
apsl-2.0       <apple> public source licen[cs]e (version |v ?)?2( 0)?
artistic-1.0   <artistic> licen[cs]e (version |v ?)?1( 0)?
artistic-2.0   <artistic> licen[cs]e (version |v ?)?2( 0)?
beerware       <beerware> licen[cs]e
beerware       <beer> ware licen[cs]e
blueoak-1.0.0  blue <oak> model licen[cs]e
bsd-2-clause   <bsd> (2|two) clause
bsd-2-clause   (2|two) clause <bsd>
bsd-2-clause   simplified <bsd> licen[cs]e
bsd-2-clause   <freebsd> licen[cs]e
bsd-3-clause   <bsd> (3|three) clause
bsd-3-clause   (3|three) clause <bsd>
bsd-3-clause   (new|modified|revised) <bsd> licen[cs]e
bsd-3-clause-clear  clear <bsd> licen[cs]e
bsd-4-clause   <bsd> (4|four) clause
bsd-4-clause   (original|old|4 clause) <bsd> licen[cs]e
bsl-1.0        <boost> software licen[cs]e( version 1 0)?
bsl-1.0        <boost> org license 1 0
busl-1.1       <business> source licen[cs]e( 1 1)?
c-uda-1.0      <computational> use of data agreement
cc-pdm-1.0     public <domain> mark( 1 0)?
cc-pdm-1.0     <creativecommons> org publicdomain mark
cc0-1.0        <cc0>( 1 0)?( universal)?( public domain dedication)?
cc0-1.0        <cc> zero
cc0-1.0        creative <commons> zero
cc0-1.0        <creativecommons> org publicdomain zero
cddl-1.0       common <development> and distribution licen[cs]e (cddl )?(version |v ?)?1 0
cddl-1.1       common <development> and distribution licen[cs]e (cddl )?(version |v ?)?1 1
cdla-permissive  community data licen[cs]e agreement <permissive>
cdla-permissive  <cdla> permissive
cdla-sharing   community data licen[cs]e <agreement> sharing
cdla-sharing   <cdla> sharing
cecill-2.1     <cecill> (licen[cs]e )?(version |v ?)?2 1
cecill-b       <cecill> b
cecill-c       <cecill> c
cpal-1.0       common public <attribution> licen[cs]e
cpl-1.0        common public <license|licence>( version 1 0)?
cpol-1.02      code project open <license|licence>
dl-de-by-2.0   <datenlizenz> deutschland namensnennung( version 2 0)?
dl-de-zero-2.0 <datenlizenz> deutschland zero( version 2 0)?
ecl-2.0        <educational> community licen[cs]e (version |v ?)?2( 0)?
elastic-2.0    <elastic> licen[cs]e (version |v ?)?2( 0)?
epl-1.0        <eclipse> public licen[cs]e (version |v ?)?1( 0)?
epl-1.0        <eclipse> org legal epl v10
epl-2.0        <eclipse> public licen[cs]e (version |v ?)?2( 0)?
epl-2.0        <epl> v?2 0
etalab-2.0     licence <ouverte> (open licence )?(version |v ?)?2 0
eupl-1.1       <eupl> (version |v ?)?1 1
eupl-1.2       <eupl> (version |v ?)?1 2
eupl-1.2       european union public <license|licence> (version |v ?)?1 2
ftl            <freetype> (project )?licen[cs]e
gfdl-1.2       free <documentation> licen[cs]e (version |v ?)?1 2
gfdl-1.3       free <documentation> licen[cs]e (version |v ?)?1 3
gfdl-1.3       <gfdl|fdl> (version |v ?)?1 3
gpl-1.0        general public <license|licence> (gpl )?(version |v ?)1( 0)?
gpl-2.0        general public <license|licence> (gpl )?(version |v ?)?2( 0)?
gpl-2.0        <gpl> (version |v ?)?2( 0)?
gpl-2.0        <gplv2|gpl2>
gpl-2.0-or-later  general public <license|licence> (version |v ?)?2( 0)? or (at your option )?(any )?later
gpl-2.0-or-later  <gpl> (version |v ?)?2( 0)? or (any )?later
gpl-3.0        general public <license|licence> (gpl )?(version |v ?)?3( 0)?
gpl-3.0        <gpl> (version |v ?)?3( 0)?
gpl-3.0        <gplv3|gpl3>
gpl-3.0-or-later  general public <license|licence> (version |v ?)?3( 0)? or (at your option )?(any )?later
gpl-3.0-or-later  <gpl> (version |v ?)?3( 0)? or (any )?later
hippocratic    <hippocratic> licen[cs]e
hpnd           historical permission notice and <disclaimer>
icu            <icu> licen[cs]e
ijg            independent <jpeg> group licen[cs]e
imagemagick    <imagemagick> licen[cs]e
ipl-1.0        <ibm> public licen[cs]e
isc            <isc> licen[cs]ed?
json           the <json> licen[cs]e
lal            free art <license|licence>
lal            licence art <libre>
lgpl-2.0       library general public <license|licence> (lgpl )?(version |v ?)?2( 0)?
lgpl-2.1       <lesser> general public licen[cs]e (lgpl )?(version |v ?)?2( 1)?( or (at your option )?(any )?later)?
lgpl-2.1       <lgpl> (version |v ?)?2 1
lgpl-2.1       <lgplv2|lgpl2> 1
lgpl-3.0       <lesser> general public licen[cs]e (lgpl )?(version |v ?)?3( 0)?( or (at your option )?(any )?later)?
lgpl-3.0       <lgpl> (version |v ?)?3( 0)?
lgpl-3.0       <lgplv3|lgpl3>
libpng         <libpng> licen[cs]e
lppl           <latex> project public licen[cs]e
miros          <miros> licen[cs]e
mit            <mit> (x11 |expat )?licen[cs]ed?
mit            (licensed|licenced|released|distributed) under( the)?( terms of( the)?)? <mit>
mit            (license|licence|licencia) <mit>
mit            unter der <mit> lizenz
mit            <expat> licen[cs]e
mit            <opensource> org licenses? mit
mit-0          mit no <attribution>
mpl-1.1        <mozilla> public licen[cs]e (mpl )?(version |v ?)?1 1
mpl-1.1        <mpl> (version |v ?)?1 1
mpl-2.0        <mozilla> public licen[cs]e (mpl )?(version |v ?)?2( 0)?
mpl-2.0        <mpl> (version |v ?)?2( 0)?
ms-pl          <microsoft> public licen[cs]e
ms-rl          <microsoft> reciprocal licen[cs]e
mulanpsl-2.0   <mulan> (psl|permissive software licen[cs]e) (version |v ?)?2
nasa-1.3       <nasa> open source agreement
ncsa           <ncsa> open source licen[cs]e
nlod           <norwegian> licen[cs]e for open government data
npl            <netscape> public licen[cs]e
odbl-1.0       open <database> licen[cs]e
odbl-1.0       <odbl>
odc-by-1.0     open data <commons> attribution
odc-by-1.0     <odc> by
ofl-1.1        open <font> licen[cs]e (version |v ?)?1 1
ogl-canada     open government <license|licence> canada
ogl-uk-2.0     open government <license|licence> (version |v ?)?2( 0)?
ogl-uk-3.0     open government <license|licence> (version |v ?)?3( 0)?
oldap          <openldap> public licen[cs]e
open-game      open game <license|licence>
openrail       <openrail>
openrail       responsible ai <license|licence>
openssl        <openssl> licen[cs]e
opl            open <publication> licen[cs]e
osl-3.0        open software <license|licence> (osl )?(version |v ?)?3( 0)?
pddl-1.0       public <domain> dedication and licen[cs]e
php-3.01       version 3 01 of the <php> licen[cs]e
polyform-noncommercial   <polyform> noncommercial
polyform-small-business  <polyform> small business
postgresql     <postgresql> licen[cs]e
psf-2.0        <python> software foundation licen[cs]e
psf-2.0        <psf> licen[cs]e
qpl-1.0        q public <license|licence>
rpl            <reciprocal> public licen[cs]e
ruby           <ruby> (s )?licen[cs]e
sleepycat      <sleepycat> licen[cs]e
spl-1.0        sun public <license|licence>
sspl-1.0       server side public <license|licence>
sspl-1.0       <sspl>
unicode        <unicode> (inc )?licen[cs]e( agreement| v3)?
unlicense      the <unlicense>
unlicense      <unlicense> org
upl-1.0        universal <permissive> licen[cs]e
vim            <vim> licen[cs]e
w3c            <w3c> (software |document |software and document )(notice and )?licen[cs]e
wtfpl          <wtfpl>
x11            <x11> licen[cs]e
zlib           <zlib> (libpng )?licen[cs]e
zpl            <zope> public licen[cs]e
"""

# License names without a version, and rights-reserved notices.
_FAMILY_PATTERNS = r"""
agpl           <affero> (general public licen[cs]e|gpl)
agpl           <agpl>
apache         <apache> (software )?licen[cs]e
artistic       perl <artistic> licen[cs]e
bsd            <bsd> (style |like )?licen[cs]ed?
cddl           <cddl>
cecill         <cecill>
epl            <eclipse> public licen[cs]e
eupl           european union public <license|licence>
gfdl           gnu free <documentation> licen[cs]e
gfdl           <gfdl>
gfdl           gnu lizenz für freie <dokumentation>
gpl            general public <licence>
gpl            (gnu|under the|under) <gpl>
gpl            licence <publique> générale
gpl            licencia <pública> general
lgpl           (lesser|library) general public <license|licence>
lgpl           <lgpl>
mpl            <mozilla> public licen[cs]e
ofl            open <font> licen[cs]e
ogl-uk         open government <license|licence>
php            <php> licen[cs]e
public-domain  (released|placed|dedicated|is|are) (in|into|to) the public <domain>
public-domain  no known <copyright> restrictions
public-domain  <gemeinfrei>
public-domain  dans le <domaine> public
public-domain  (de|en el) <dominio> público
reserved       alle rechte <vorbehalten>
reserved       tous droits <réservés|reserves>
reserved       todos los derechos <reservados>
reserved       todos os direitos <reservados>
reserved       tutti i diritti <riservati>
reserved       alle rechten <voorbehouden>
reserved       wszelkie prawa <zastrzeżone>
proprietary    <proprietary> and confidential
proprietary    confidential and <proprietary>
proprietary    end user licen[cs]e <agreement>
"""

# Weak signals that usage terms apply, without identifying a license.
_HINT_PATTERNS = r"""
cc             creative <commons>
cc             some rights <reserved>
copyright      <copyright> (c |© ?)?(19|20)[0-9][0-9]
copyright      protected by <copyright>
copyright      <urheberrechtlich> geschützt
no-derivatives no <derivative|derivatives> (works )?(allowed|permitted)
no-training    (not|never) be used (for|to) <train|training> (ai|artificial intelligence|machine learning)
no-training    text and data <mining> (rights )?(is |are )?(reserved|prohibited)
non-commercial for (personal (and |or )?)?non <commercial> (use|purposes) only
non-commercial for( personal( and| or)?)? <noncommercial> (use|purposes) only
non-commercial not for <commercial> use
research-only  for <academic|research|educational> (use|purposes) only
"""

# Creative Commons variants: each short name maps to the conditions that follow "Attribution" in the full name.
_NON_COMMERCIAL = " non ?commercial"
_SHARE_ALIKE = " share ?alike"
_NO_DERIVATIVES = " no ?deriv(s|atives|ative works)"
_CREATIVE_COMMONS = {
    "by": "",
    "by sa": _SHARE_ALIKE,
    "by nd": _NO_DERIVATIVES,
    "by nc": _NON_COMMERCIAL,
    "by nc sa": _NON_COMMERCIAL + _SHARE_ALIKE,
    "by nc nd": _NON_COMMERCIAL + _NO_DERIVATIVES,
}
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _parse_rule_table(table: str, priority: Priority) -> list[Rule]:
    return [
        Rule(*line.split(maxsplit=1), priority) for line in table.strip().splitlines()
    ]


def _build_creative_commons_rules() -> Iterator[Rule]:
    for short_name, conditions in _CREATIVE_COMMONS.items():
        label = f"cc-{short_name.replace(' ', '-')}"
        url_pattern = f"<creativecommons> org licenses {short_name}"
        for pattern in (
            f"<cc> {short_name}",
            f"creative <commons> attribution{conditions}",
            url_pattern,
        ):
            yield Rule(label, pattern, Priority.FAMILY)
            for version in _CREATIVE_COMMONS_VERSIONS:
                version_pattern = version.replace(".", " ")
                yield Rule(
                    f"{label}-{version}",
                    f"{pattern} (licen[cs]e )?(version |v ?)?{version_pattern}",
                    Priority.NAME,
                )


def _build_spdx_tag_rules(name_rules: list[Rule]) -> Iterator[Rule]:
    """Yield one SPDX tag rule per distinct label, using the label as the case-insensitive SPDX identifier."""
    for label in dict.fromkeys(rule.label for rule in name_rules):
        yield Rule(
            label,
            f"<spdx> license identifier {re.sub('[.-]', ' ', label)}( only)?",
            Priority.TAG,
        )


def _build_all_rules() -> tuple[Rule, ...]:
    name_rules = [
        *_parse_rule_table(_NAME_PATTERNS, Priority.NAME),
        *_build_creative_commons_rules(),
    ]
    rules = [
        *COMMON_PHRASES,
        *[
            Rule(None, pattern, Priority.DENIAL)
            for pattern in _NEGATION_PATTERNS.strip().splitlines()
        ],
        *_build_spdx_tag_rules(
            [rule for rule in name_rules if rule.priority == Priority.NAME]
        ),
        *_parse_rule_table(_WORDING_PATTERNS, Priority.WORDING),
        *name_rules,
        *_parse_rule_table(_FAMILY_PATTERNS, Priority.FAMILY),
        *_parse_rule_table(_HINT_PATTERNS, Priority.HINT),
    ]
    return tuple(dict.fromkeys(rules))


# Order matters: when two rules of equal priority match the same span, the earlier rule takes precedence.
RULES = _build_all_rules()
