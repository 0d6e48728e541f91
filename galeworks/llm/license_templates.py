"""Templates for the standard texts and notices of common licences.

Markup: ``[optional words]``, ``(one choice|another)`` and ``<name:min-max>`` for a replaceable
region of min to max words. Everything else is mandatory. Case and punctuation are ignored.
"""

# (family label, phrase) pairs for phrases that only mention a licence family.
MENTIONS = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

LICENSED_UNDER = "(licensed|licenced|released|distributed|available|published) under [the terms of] [the|a]"

# GNU licences as (label, name, published versions).
GNU_LICENSES = (
    ("gpl", "General Public License", ("2", "3")),
    ("lgpl", "(Lesser|Library) General Public License", ("2.1", "3")),
    ("agpl", "Affero General Public License", ("3",)),
)

# Creative Commons attribution licences as (abbreviation, name), followed by their versions.
CC_LICENSES = (
    ("by", "Attribution"),
    ("by-sa", "Attribution (ShareAlike|Share Alike)"),
    ("by-nd", "Attribution (NoDerivatives|NoDerivs)"),
    ("by-nc", "Attribution NonCommercial"),
    ("by-nc-sa", "Attribution NonCommercial (ShareAlike|Share Alike)"),
    ("by-nc-nd", "Attribution NonCommercial (NoDerivatives|NoDerivs)"),
)
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    <bullet:0-1> Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer.
    <bullet:0-1> Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
BSD_ENDORSEMENT = """
    <bullet:0-1> Neither the name of <holder:1-12> nor the names of [its] contributors may be used
    to endorse or promote products derived from this software without specific prior written
    permission."""
BSD_DISCLAIMER = ' THIS SOFTWARE IS PROVIDED BY <holder:1-12> "AS IS"'

LICENSE_TEXTS = (
    (
        "mit",
        """[Copyright <holder:1-16>] Permission is hereby granted, free of charge, to any person
        obtaining a copy of this software and associated documentation files [the "Software"], to
        deal in the Software without restriction, including without limitation the rights to use,
        copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice [including the next
        paragraph] shall be included in all copies or substantial portions of the Software.""",
    ),
    (
        "isc",
        """[Copyright <holder:1-16>] Permission to use, copy, modify, and [or] distribute this
        software for any purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies.""",
    ),
    ("bsd-2-clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("bsd-3-clause", BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

NOTICES = (
    ("mit", f"{LICENSED_UNDER} MIT (License|Licence)"),
    ("isc", f"{LICENSED_UNDER} ISC (License|Licence)"),
    (
        "bsd-2-clause",
        f"{LICENSED_UNDER} (BSD 2-Clause|2-Clause BSD|Simplified BSD) (License|Licence)",
    ),
    (
        "bsd-3-clause",
        f"{LICENSED_UNDER} (BSD 3-Clause|3-Clause BSD|New BSD) (License|Licence)",
    ),
    (
        "apache-2.0",
        f"""{LICENSED_UNDER} Apache [Software] [License|Licence] [Version] (2.0|v2.0) [the "License"]
        [you may not use this file except in compliance with the License]""",
    ),
    (
        "mpl-2.0",
        f"""({LICENSED_UNDER}|This Source Code Form is subject to the terms of the) Mozilla Public License,
        [v.|Version] 2.0""",
    ),
    ("cc0-1.0", f"{LICENSED_UNDER} [Creative Commons] (CC0|Zero) [1.0] [Universal]"),
    ("public-domain", "(dedicated to|placed in|released into) the public domain"),
    ("all-rights-reserved", "[Copyright <holder:1-16>] All rights reserved"),
)

GNU_NOTICES = tuple(
    (
        f"{label}-{float(version)}",
        f"""({LICENSED_UNDER}|you can redistribute it and/or modify it under the terms of the) GNU {name}
        [as published by the Free Software Foundation] [either] (version {version}|v{version})
        [of the License] [or, at your option, any later version]""",
    )
    for label, name, versions in GNU_LICENSES
    for version in versions
)

CC_NOTICES = tuple(
    (
        f"cc-{abbreviation}-{version}",
        f"""[{LICENSED_UNDER}] (CC {abbreviation}|Creative Commons {name}) {version}
        [International|Unported|Generic]""",
    )
    for abbreviation, name in CC_LICENSES
    for version in CC_VERSIONS
)

# Source files often contain only an SPDX tag, whose identifier matches the licence's label.
SPDX_TAGS = tuple(
    (label, f"SPDX-License-Identifier: {label}")
    for label in dict(LICENSE_TEXTS + NOTICES + GNU_NOTICES)
    if label not in ("public-domain", "all-rights-reserved")
)

TEMPLATES = LICENSE_TEXTS + NOTICES + GNU_NOTICES + CC_NOTICES + SPDX_TAGS
