"""License notice templates with their SPDX identifiers and license categories."""

from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "reserved",
)

# Every template contains a word starting with one of these prefixes, so text without any is skipped.
LICENSE_KEYWORDS = (
    "licen",
    "reserved",
    "permission",
    "redistribut",
    "unencumbered",
    "cc",
)


class LicenseTemplate(NamedTuple):
    license: str
    terms: str
    text: str


# Maps each SPDX identifier to its category and the titles that follow "under" in a notice.
_LICENSES = {
    "CC0-1.0": ("public-domain", "CC0 1.0"),
    "Unlicense": ("public-domain", "the Unlicense license"),
    "MIT": ("permissive", "the MIT License", "the terms of the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "MPL-2.0": (
        "copyleft",
        "the Mozilla Public License 2.0",
        "the Mozilla Public License, version 2.0",
    ),
    "GPL-2.0": (
        "copyleft",
        "the GNU General Public License, version 2",
        "the GNU General Public License v2.0",
    ),
    "GPL-3.0": (
        "copyleft",
        "the GNU General Public License, version 3",
        "the GNU General Public License v3.0",
    ),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
}

# Creative Commons 4.0 licenses as (code, category, spelled-out conditions).
_CREATIVE_COMMONS = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "no-derivatives", "Attribution-NoDerivatives"),
    ("BY-NC", "non-commercial", "Attribution-NonCommercial"),
    ("BY-NC-SA", "non-commercial", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "non-commercial", "Attribution-NonCommercial-NoDerivatives"),
)
_LICENSES |= {
    f"CC-{code}-4.0": (
        category,
        f"CC {code} 4.0",
        f"a Creative Commons {conditions} 4.0 International License",
    )
    for code, category, conditions in _CREATIVE_COMMONS
}

_BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution.
"""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_GNU_GRANT = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published
    by the Free Software Foundation, either version {} of the License, or (at your option) any later version.
"""

# Grant clauses from the published license texts and standard headers.
_GRANTS = {
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.
    """,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.
    """,
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": _BSD_GRANT + _BSD_ENDORSEMENT,
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at
    """,
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "GPL-2.0": _GNU_GRANT.format("General", 2),
    "GPL-3.0": _GNU_GRANT.format("General", 3),
    "LGPL-2.1": _GNU_GRANT.format("Lesser General", 2.1),
    "LGPL-3.0": _GNU_GRANT.format("Lesser General", 3),
    "AGPL-3.0": _GNU_GRANT.format("Affero General", 3),
}

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, category, f"under {title}")
        for spdx_id, (category, *titles) in _LICENSES.items()
        for title in titles
    ),
    *(
        LicenseTemplate(spdx_id, category, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, (category, *_) in _LICENSES.items()
    ),
    *(
        LicenseTemplate(spdx_id, _LICENSES[spdx_id][0], grant)
        for spdx_id, grant in _GRANTS.items()
    ),
    LicenseTemplate("All-Rights-Reserved", "reserved", "All rights reserved."),
)

# Words that change a license's meaning or identity. A match that adds or omits one is rejected.
SIGNIFICANT_WORDS = frozenset("""
    affero commercial except lesser neither no noderivatives non noncommercial nor not only sell sharealike without
    """.split())
