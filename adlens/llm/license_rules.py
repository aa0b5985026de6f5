"""Signature rules for licence statements.

Patterns apply to a text's words in lower case, joined by single spaces.  Each
licence has its usual names; the phrases around a name make rules of different
strength from it.  Rules for fixed notices follow.
"""

from __future__ import annotations

#: Label, a word or phrase that every match holds, and the pattern of the name.
NAMES = [
    ("mit", "mit", "(?:expat |x11 )?mit"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version)? (?:v ?)?2(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache", "apache", "apache(?: software)?"),
    ("gpl-3", "general public", "gnu general public license(?: gpl)? (?:version |v ?)3(?: 0)?"),
    ("gpl-2", "general public", "gnu general public license(?: gpl)? (?:version |v ?)2(?: 0)?"),
    ("gpl", "general public", "gnu general public"),
    ("gpl-3", "gpl", "(?:gnu )?gpl ?v? ?3(?: 0)?"),
    ("gpl-2", "gpl", "(?:gnu )?gpl ?v? ?2(?: 0)?"),
    ("lgpl-3", "lesser general public", "gnu lesser general public license (?:version |v ?)3(?: 0)?"),
    ("lgpl-2.1", "lesser general public", "gnu lesser general public license (?:version |v ?)2 1"),
    ("lgpl", "lesser general public", "gnu lesser general public"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?: ?v? ?[23](?: [01])?)?"),
    ("agpl-3", "affero", "gnu affero general public(?: license (?:version |v ?)3)?"),
    ("agpl-3", "agpl", "(?:gnu )?agpl(?: ?v? ?3)?"),
    ("gfdl", "free documentation", "gnu free documentation"),
    ("bsd-2", "bsd", "(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-3", "bsd", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("bsd", "bsd", "bsd"),
    ("0bsd", "0bsd", "0bsd"),
    ("isc", "isc", "isc"),
    ("mpl-2", "mozilla", "mozilla public license (?:version |v ?)?2(?: 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public license (?:version |v ?)?1 1"),
    ("mpl", "mozilla", "mozilla public"),
    ("mpl-2", "mpl", "mpl ?2(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public license (?:version |v ?)?2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public license (?:version |v ?)?1(?: 0)?"),
    ("epl", "eclipse", "eclipse public"),
    ("cddl", "common development", "common development and distribution"),
    ("cpl", "common public", "common public"),
    ("artistic", "artistic", "(?:perl )?artistic(?: license 2(?: 0)?)?"),
    ("boost", "boost", "boost software"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("eupl", "european union public", "european union public"),
    ("psf", "python software foundation", "python software foundation"),
    ("ofl", "open font", "(?:sil )?open font"),
    ("ms-pl", "microsoft public", "microsoft public"),
    ("odbl", "open database", "open database"),
    ("odc-by", "open data commons attribution", "open data commons attribution"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", "cc by nd(?: [1-4] [05])?"),
    ("cc-by", "cc by", "cc by(?: [1-4] [05])?"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?"),
    ("cc-by", "creative commons", "creative commons attribution(?: [1-4] [05])?"),
    ("cc", "creative commons", "creative commons"),
]

#: Phrases around a name, with their strength.
PHRASES = [
    (4, "spdx license identifier {}"),
    (4, "(?:licensed|released|distributed|published|available|provided|covered|offered) (?:by |to you )?under "
        "(?:the )?(?:terms (?:and conditions )?of )?(?:the )?{}(?: license| licence)?"),
    (3, "subject to (?:the )?(?:terms of )?(?:the )?{}(?: license| licence)?"),
    (3, "under (?:the )?(?:terms of )?(?:the )?{}(?: license| licence)?"),
    (2, "(?:license|licence) {}"),
    (2, "{} (?:license|licence)"),
]

#: Label, strength, needed phrase and pattern of notices that name no licence.
NOTICES = [
    ("mit", 4, "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", 4, "permission to use copy", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", 4, "redistribution and use", "redistribution and use in source and binary forms with or without modification"),
    ("gpl", 3, "this program is free software", "this program is free software you can redistribute it and or modify it"),
    ("lgpl", 3, "this library is free software", "this library is free software you can redistribute it and or modify it"),
    ("apache-2", 3, "except in compliance", "you may not use this file except in compliance with the license"),
    ("unlicense", 4, "free and unencumbered", "free and unencumbered software released into the public domain"),
    ("public-domain", 3, "public domain", "(?:released|dedicated|placed|is) (?:in|into|to) the public domain"),
    ("public-domain", 3, "no rights reserved", "no rights reserved"),
    ("cc", 3, "some rights reserved", "some rights reserved"),
    ("all-rights-reserved", 3, "all rights reserved", "all rights reserved"),
    ("proprietary", 3, "proprietary and confidential", "proprietary and confidential"),
    ("proprietary", 3, "may not be reproduced", "may not be reproduced (?:\\w+ ){0,12}without (?:the )?(?:prior )?(?:written )?permission"),
    ("no-commercial-use", 2, "non commercial use", "(?:for )?non commercial use only"),
    ("no-commercial-use", 2, "personal use only", "(?:for )?personal use only"),
    ("copyright", 1, "copyright", "copyright (?:c )?(?:19|20)[0-9]{2}"),
]

#: Phrases that count wherever they stand, whatever other rules find there.
FIXED = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Every match of every rule holds one of these.
STEMS = ["licen", "under", "subject to", "cc by", "rights reserved", "public domain", "free software", "copyright",
         "permission", "redistribution", "unencumbered", "proprietary", "use only"]


def rules() -> list[dict]:
    """All rules, strongest first; ``fixed`` ones are never suppressed."""
    found = [dict(label=label, strength=5, keyword=phrase, pattern=phrase, fixed=True) for label, phrase in FIXED]
    found += [dict(label=label, strength=strength, keyword=keyword, pattern=phrase.format(name), fixed=False)
              for strength, phrase in PHRASES for label, keyword, name in NAMES]
    found += [dict(label=label, strength=2, keyword=keyword, pattern=name, fixed=False)
              for label, keyword, name in NAMES if "public license " in name]
    found += [dict(label=label, strength=strength, keyword=keyword, pattern=pattern, fixed=False)
              for label, strength, keyword, pattern in NOTICES]
    return sorted(found, key=lambda r: -r["strength"])
