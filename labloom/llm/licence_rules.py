"""Sentence patterns for licence notices, and rules that map pattern sequences to licences.

Patterns match normalised text: lower case, single spaces, no punctuation except dots in version
numbers, "license" spelled with an s, and no "v" or "version" before a number. The wording comes
from the licences' public texts and standard notices. Licences are named by SPDX identifier.
"""

_GRANT_VERBS = "(?:licensed|released|distributed|available|published|provided|covered)"
_LICENCE_PREFIX = f"(?:{_GRANT_VERBS} under(?: the)?|license(?: identifier)?)"
_GNU_NAME = "general public license(?: [al]?gpl)?"
_FSF = "as published by the free software foundation"
_CC = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv(?:s|atives))"

# Prefilter: every known sentence contains at least one of these substrings.
KEYWORDS = (
    "licens",
    "licenc",
    "right",
    "permission",
    "redistribution",
    "warrant",
    "advertising",
    "domain",
    "commons",
    "gpl",
    "cc",
    "under",
)

# Patterns are applied in order. Each match becomes <identifier>, so later patterns cannot reuse it.
SENTENCE_PATTERNS = {
    "denial": f"(?:not|never|no longer) (?:be )?{_GRANT_VERBS} under(?: (?!but |and )\\S+){{1,12}}",
    "gnu_pointer": f"(?:see|a copy of) the gnu (?:affero |lesser |library )?{_GNU_NAME}",
    "agpl_3": f"(?:affero {_GNU_NAME}|agpl)(?: {_FSF})?(?: either)? 3(?:\\.0)?",
    "lgpl_3": f"(?:lesser {_GNU_NAME}|lgpl)(?: {_FSF})?(?: either)? 3(?:\\.0)?",
    "lgpl_2_1": f"(?:lesser {_GNU_NAME}|lgpl)(?: {_FSF})?(?: either)? 2\\.1",
    "lgpl_any": f"(?:lesser|library) {_GNU_NAME}|{_LICENCE_PREFIX} (?:gnu )?lgpl",
    "gpl_3": f"(?:{_GNU_NAME}|gpl)(?: {_FSF})?(?: either)? 3(?:\\.0)?",
    "gpl_2": f"(?:{_GNU_NAME}|gpl)(?: {_FSF})?(?: either)? 2(?:\\.0)?",
    "gpl_any": f"{_GNU_NAME}|{_LICENCE_PREFIX} (?:gnu )?gpl",
    "or_later": "(?<=> )(?:of the license )?or (?:at your option )?(?:any )?later",
    "apache_2": f"(?:apache (?:software )?license|{_LICENCE_PREFIX} apache) 2(?:\\.0)?",
    "mpl_2": f"(?:mozilla public license|{_LICENCE_PREFIX} mpl) 2(?:\\.0)?",
    "mit_name": f"mit license|{_LICENCE_PREFIX} mit",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "isc_name": f"isc license|{_LICENCE_PREFIX} isc",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "isc_notice": "the above copyright notice and this permission notice appear in all copies",
    "bsd_3_name": f"(?:bsd 3 clause|3 clause bsd|new bsd) license|{_LICENCE_PREFIX} bsd 3 clause",
    "bsd_2_name": f"(?:bsd 2 clause|2 clause bsd) license|{_LICENCE_PREFIX} bsd 2 clause",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features",
    "bsd_endorsement": "derived from this software without specific prior written permission",
    "cc_by_nc_sa": f"{_CC} {_NC} {_SA}",
    "cc_by_nc_nd": f"{_CC} {_NC} {_ND}",
    "cc_by_nc": f"{_CC} {_NC}",
    "cc_by_nd": f"{_CC} {_ND}",
    "cc_by_sa": f"{_CC} {_SA}",
    "cc_by": f"cc by(?= \\d| license)|{_LICENCE_PREFIX} cc by|creative commons attribution",
    "cc_4": "(?<=> )4\\.0",
    "cc_zero": "(?:cc0|creative commons zero)",
    "unlicense": "free and unencumbered software released into the public domain",
    "public_domain": "(?:dedicated to|released into|placed in|work is in) the public domain",
    "reserved": "all rights reserved",
    "no_warranty": "without (?:any )?warrant(?:y|ies)",
}

_BSD = "bsd_grant bsd_source bsd_binary"
_GNU = {"AGPL-3.0": "agpl_3", "LGPL-3.0": "lgpl_3", "LGPL-2.1": "lgpl_2_1"}
_GNU |= {"GPL-3.0": "gpl_3", "GPL-2.0": "gpl_2"}
_COMMONS = {
    "CC-BY-NC-SA": "restricted",
    "CC-BY-NC-ND": "restricted",
    "CC-BY-NC": "restricted",
    "CC-BY-ND": "restricted",
    "CC-BY-SA": "copyleft",
    "CC-BY": "permissive",
}

# Each rule is (licence, terms, ordered sentence ids). Rules consume the sentences they match, so
# the longer form of a notice must come before the shorter one.
RULES = (
    ("BSD-4-Clause", "permissive", f"{_BSD} bsd_advertising bsd_endorsement"),
    ("BSD-3-Clause", "permissive", f"{_BSD} bsd_endorsement"),
    ("BSD-2-Clause", "permissive", _BSD),
    ("BSD-3-Clause", "permissive", "bsd_3_name"),
    ("BSD-2-Clause", "permissive", "bsd_2_name"),
    ("MIT", "permissive", "mit_grant mit_notice"),
    ("MIT", "permissive", "mit_name"),
    ("ISC", "permissive", "isc_grant isc_notice"),
    ("ISC", "permissive", "isc_name"),
    ("Apache-2.0", "permissive", "apache_2"),
    ("MPL-2.0", "copyleft", "mpl_2"),
    *(
        (f"{name}-or-later", "copyleft", f"{sentence} or_later")
        for name, sentence in _GNU.items()
    ),
    *((f"{name}-only", "copyleft", sentence) for name, sentence in _GNU.items()),
    ("LGPL", "copyleft", "lgpl_any"),
    ("GPL", "copyleft", "gpl_any"),
    *(
        (name + version, terms, name.lower().replace("-", "_") + sentence)
        for version, sentence in (("-4.0", " cc_4"), ("", ""))
        for name, terms in _COMMONS.items()
    ),
    ("CC0-1.0", "public_domain", "cc_zero"),
    ("Unlicense", "public_domain", "unlicense"),
    ("Public-Domain", "public_domain", "public_domain"),
    ("All-Rights-Reserved", "reserved", "reserved"),
)

# Priority when a text matches several terms, highest first. Licences override "all rights reserved".
PRECEDENCE = ("restricted", "copyleft", "permissive", "public_domain", "reserved")
