"""Detection rules for common licenses, used by `licenses.scan_licenses`.

Each pattern is a regular expression over whole lowercase words separated by single spaces.
ASCII punctuation is a word delimiter, so "GPL-2.0" is tokenized as `gpl 2 0`. Use `\\S+` to match
any single word, and never put a space in a character class. Every match must contain the rule's
keyword as a whole word.
"""

from __future__ import annotations

from typing import NamedTuple

# Rule priorities. Each is also the confidence, in percent, that a match is a license statement.
MENTION = 30
NAME = 70
LINK = 80
WORDING = 90
TAG = 99


class Signature(NamedTuple):
    """A license detection rule whose pattern is evaluated only on texts containing its keyword."""

    label: str
    keyword: str
    pattern: str
    priority: int = NAME


def _build_signatures(priority: int, *rows: tuple[str, str, str]) -> list[Signature]:
    return [Signature(*row, priority) for row in rows]


_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v )?v?"
_TAG = f"spdx {_LICENSE} identifier"
_GPL = f"general public {_LICENSE}"
_CC = "creative commons attribution"
_CC_LINK = "creativecommons org licenses"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_UNDER = "(?:licen[sc]ed|released|distributed|available|published) under(?: the)?"

_NAMES = _build_signatures(
    NAME,
    # GNU licenses.
    ("gpl", "gnu", f"gnu {_GPL}"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}|{_UNDER} gpl(?! v?\\d| version)"),
    ("gpl-1.0", "gnu", f"gnu {_GPL} {_VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "gnu", f"gnu {_GPL} {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "gnu", f"gnu {_GPL} {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0", "gplv2", "(?:gnu )?gplv2"),
    ("gpl-3.0", "gplv3", "(?:gnu )?gplv3"),
    (
        "gpl-2.0-or-later",
        "gpl",
        f"(?:gnu )?gpl {_VERSION_PREFIX}2(?: 0)? or (?:any )?later",
    ),
    (
        "gpl-3.0-or-later",
        "gpl",
        f"(?:gnu )?gpl {_VERSION_PREFIX}3(?: 0)? or (?:any )?later",
    ),
    (
        "gpl-2.0-or-later",
        "gnu",
        f"gnu {_GPL} {_VERSION_PREFIX}2(?: 0)? or (?:any )?later",
    ),
    (
        "gpl-3.0-or-later",
        "gnu",
        f"gnu {_GPL} {_VERSION_PREFIX}3(?: 0)? or (?:any )?later",
    ),
    ("gpl", "gnu", "licence publique générale gnu"),
    ("gpl", "gnu", "licencia pública general (?:de )?gnu"),
    ("gpl", "gnu", "allgemeinen? [öÖ]ffentlichen? gnu lizenz"),
    ("lgpl", "lesser", f"(?:gnu )?lesser {_GPL}"),
    ("lgpl", "gnu", f"gnu library {_GPL}"),
    ("lgpl", "lgpl", f"gnu lgpl|lgpl {_LICENSE}"),
    ("lgpl-2.0", "gnu", f"gnu library {_GPL} {_VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser {_GPL} {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lesser", f"(?:gnu )?lesser {_GPL} {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lgpl", f"(?:gnu )?lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "lgplv2", "(?:gnu )?lgplv2 1"),
    ("lgpl-3.0", "lgplv3", "(?:gnu )?lgplv3"),
    ("agpl", "affero", f"(?:gnu )?affero (?:{_GPL}|gpl(?: {_LICENSE})?)"),
    ("agpl", "agpl", f"gnu agpl|agpl {_LICENSE}"),
    ("agpl-3.0", "affero", f"(?:gnu )?affero (?:{_GPL}|gpl) {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agpl", f"(?:gnu )?agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "(?:gnu )?agplv3"),
    ("gfdl", "gnu", f"gnu (?:free documentation {_LICENSE}|fdl)"),
    ("gfdl-1.1", "gnu", f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("gfdl-1.2", "gnu", f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 2"),
    ("gfdl-1.3", "gnu", f"gnu free documentation {_LICENSE} {_VERSION_PREFIX}1 3"),
    ("gfdl", "gnu", "gnu lizenz für freie dokumentation"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    # Permissive software licenses.
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}|{_UNDER} apache {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache", "apache", "licen(?:ce|cia) apache|apache lizenz"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("mit", "license", "mit (?:style |open source )?license"),
    ("mit", "licence", "mit licence|licence mit"),
    ("mit", "licensed", "mit licensed|licensed under (?:the )?mit"),
    ("mit", "licencia", "licencia mit"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mit-0", "attribution", "mit no attribution"),
    ("x11", "x11", f"(?:mit )?x11 {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("0bsd", "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "bsd", f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd", f"(?:original|old) bsd {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("curl", "curl", f"curl {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf", "python", f"python software foundation {_LICENSE}"),
    ("psf", "psf", f"psf {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    (
        "perl",
        "perl",
        "same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself",
    ),
    (
        "artistic",
        "artistic",
        f"(?:under|terms of) the (?:perl )?artistic {_LICENSE}(?! {_VERSION_PREFIX}[12] 0)",
    ),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("blue-oak", "oak", f"blue oak model {_LICENSE}"),
    ("mulan-psl", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("icu", "icu", f"icu {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}",
    ),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("freetype", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("hpnd", "disclaimer", "historical permission notice and disclaimer"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    # Other copyleft licenses.
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("mpl-1.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cddl", "license", "common development and distribution license"),
    ("cddl", "cddl", f"cddl (?:{_LICENSE}|{_VERSION_PREFIX}1 [01])"),
    ("cpl", "license", "common public license"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("eupl", "licence", "european union public licence"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    (
        "cecill",
        "cecill",
        f"cecill(?: free software)? {_LICENSE}|licence cecill(?! [bc]\\b)",
    ),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("osl", "license", "open software license"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("qpl", "license", "q public license"),
    ("spl", "license", "sun public license"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("cern-ohl", "cern", f"cern (?:open hardware {_LICENSE}|ohl)"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ubuntu-font", "ubuntu", f"ubuntu font {_LICENSE}"),
    # Source-available and model licenses.
    ("sspl", "license", "server side public license"),
    ("busl", "license", "business source license"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("confluent-community", "confluent", f"confluent community {_LICENSE}"),
    ("rsal", "redis", f"redis source available {_LICENSE}"),
    ("commons-clause", "commons", "commons clause"),
    ("polyform-noncommercial", "polyform", "polyform noncommercial"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail", "openrail(?: m)?"),
    (
        "openrail",
        "rail",
        f"(?:creativeml|bigscience|bigcode) (?:open )?rail|open rail m {_LICENSE}",
    ),
    ("llama-community", "llama", f"llama(?: \\d){{0,2}} community {_LICENSE}"),
    # Creative Commons.
    ("cc-by", "cc", "cc by"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by", "commons", _CC),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        "creative commons namensnennung weitergabe unter gleichen \\S+",
    ),
    ("cc-by-nc", "namensnennung", "creative commons namensnennung nicht ?kommerziell"),
    ("cc-by-sa", "partage", f"{_CC} partage dans les mêmes conditions"),
    ("cc-by-nc", "commerciale", f"{_CC} pas d(?: |’)utilisation commerciale"),
    ("cc-by", "commons", "creative commons (?:atribución|reconocimiento)"),
    (
        "cc-by-sa",
        "commons",
        "creative commons (?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "commons",
        "creative commons (?:atribución|reconocimiento) no ?comercial",
    ),
    ("cc0", "cc0", "cc0(?: 1 0)?"),
    ("cc0", "commons", "creative commons zero"),
    # Data, government and art licenses.
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odbl", "odbl", "odbl"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("odc-by", "odc", "odc by"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("cdla-permissive", "cdla", "cdla permissive"),
    ("cdla-sharing", "cdla", "cdla sharing"),
    ("ogl", "licence", "open government licence"),
    ("open-parliament", "licence", "open parliament licence"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "license", "free art license"),
    ("free-art", "libre", "licence art libre"),
    ("open-publication", "license", "open publication license"),
    ("open-game", "license", "open gam(?:e|ing) license"),
    # Public domain dedications and rights reservations.
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "ware", f"beer ware {_LICENSE}"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:into|in|to) the public domain",
    ),
    ("public-domain", "domain", "public domain mark"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
)

_WORDINGS = _build_signatures(
    WORDING,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "isc",
        "hereby",
        "this software for any purpose with or without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "mentioning",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    ("gpl-2.0-or-later", "gnu", f"gnu {_GPL}(?: \\S+){{1,9}} either version 2"),
    ("gpl-3.0-or-later", "gnu", f"gnu {_GPL}(?: \\S+){{1,9}} either version 3"),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"gnu lesser {_GPL}(?: \\S+){{1,9}} either version 2 1",
    ),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"gnu lesser {_GPL}(?: \\S+){{1,9}} either version 3",
    ),
    (
        "agpl-3.0-or-later",
        "affero",
        f"gnu affero {_GPL}(?: \\S+){{1,9}} either version 3",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "bsl-1.0",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining",
    ),
    ("cc0", "waived", "waived all copyright and related or neighbou?ring rights"),
    (
        "fsf-all-permissive",
        "royalty",
        "are permitted in any medium without royalty provided the",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("all-rights-reserved", "reproduced", "no part of this \\S+ may be reproduced"),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed copying(?: \\S+){0,8} is strictly prohibited",
    ),
    (
        "no-text-mining",
        "mining",
        "(?:including|reserved) (?:those )?for text and data mining",
    ),
)

_LINKS = _build_signatures(
    LINK,
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl(?! [23] 0)"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("agpl", "gnu", "gnu org licenses agpl"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl", "ofl", "scripts sil org ofl"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("cc-by", "creativecommons", f"{_CC_LINK} by \\d"),
    ("cc-by-sa", "creativecommons", f"{_CC_LINK} by sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_LINK} by nd"),
    ("cc-by-nc", "creativecommons", f"{_CC_LINK} by nc"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_LINK} by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_LINK} by nc nd"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
)

# SPDX license identifiers, each matched when it follows an `SPDX-License-Identifier` tag.
_IDENTIFIERS = """
    0bsd agpl-3.0 agpl-3.0-or-later apache-1.1 apache-2.0 artistic-2.0 bsd-2-clause bsd-3-clause
    bsd-4-clause bsl-1.0 cc-by cc-by-nc cc-by-nc-nd cc-by-nc-sa cc-by-nd cc-by-sa cc0 epl-1.0
    epl-2.0 eupl-1.2 gpl-2.0 gpl-2.0-or-later gpl-3.0 gpl-3.0-or-later isc lgpl-2.1
    lgpl-2.1-or-later lgpl-3.0 lgpl-3.0-or-later mit mit-0 mpl-2.0 ms-pl ncsa odbl ofl unlicense
    wtfpl zlib
""".split()

_TAGS = [
    Signature(name, "spdx", f"{_TAG} {name}".replace("-", " ").replace(".", " "), TAG)
    for name in _IDENTIFIERS
]

_MENTIONS = _build_signatures(
    MENTION,
    ("gpl", "gpl", "gpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("eupl", "eupl", "eupl"),
    ("sspl", "sspl", "sspl"),
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain", "public domain"),
    ("proprietary", "eula", "eula"),
    ("non-commercial", "commercial", "non commercial (?:use|purposes) only"),
)

RULES = (*_TAGS, *_WORDINGS, *_LINKS, *_NAMES, *_MENTIONS)
