"""Default reference data for licence scans: texts of short licences, digests of long ones and common notices."""

from __future__ import annotations

from itertools import product

TERMS = ("public domain", "permissive", "copyleft", "non-commercial", "proprietary")
"""Licence categories, ordered from most to least permissive."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Maps each SPDX identifier to its licence category, followed by the aliases used in notices.
_LICENCES = {
    "CC0-1.0": ("public domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public domain",),
    "MIT": ("permissive",),
    "ISC": ("permissive",),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD"),
    "Apache-2.0": ("permissive", "Apache License 2.0", "Apache License, Version 2.0"),
    "Artistic-1.0-Perl": ("permissive", "Perl Artistic"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "MPL-1.1": (
        "copyleft",
        "Mozilla Public License 1.1",
        "Mozilla Public License, Version 1.1",
    ),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ),
    "LGPL-2.0": ("copyleft", "LGPLv2", "GNU Library General Public License, version 2"),
    "LGPL-2.1": (
        "copyleft",
        "LGPLv2.1",
        "GNU Lesser General Public License, version 2.1",
    ),
    "LGPL-3.0": ("copyleft", "LGPLv3", "GNU Lesser General Public License, version 3"),
    "GPL-1.0": ("copyleft", "GPLv1", "GNU General Public License, version 1"),
    "GPL-2.0": (
        "copyleft",
        "GPLv2",
        "GNU General Public License v2.0",
        "GNU General Public License, version 2",
    ),
    "GPL-3.0": (
        "copyleft",
        "GPLv3",
        "GNU General Public License v3.0",
        "GNU General Public License, version 3",
    ),
    "AGPL-3.0": ("copyleft", "AGPLv3", "GNU Affero General Public License, version 3"),
    "GFDL-1.2": ("copyleft", "GNU Free Documentation License, Version 1.2"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, Version 1.3"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC-BY-NC-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    ALL_RIGHTS_RESERVED: ("proprietary",),
}

# Prefixes that precede the licence name in a one-line notice.
_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Text is",
)
_GRANTS = ("licensed under", "released under", "distributed under", "available under")
_TAGS = ("SPDX-License-Identifier:", "License:")
# Current SPDX identifiers for GNU licences have a suffix indicating whether later versions also apply.
_GNU_FAMILIES = ("GPL", "LGPL", "AGPL", "GFDL")
_VERSION_CHOICES = ("only", "or-later")

# Standard texts of the short licences and standard headers of the long ones.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
"""
_MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_FULL_TEXTS = {
    "MIT": _MIT_GRANT + _MIT_CONDITIONS,
    "ISC": _ISC,
    "BSD-2-Clause": _BSD_GRANT + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_GRANT + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
}
_HEADERS = {
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MIT": _MIT_GRANT,
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MOZILLA_HEADER,
    "LGPL-3.0": _GNU_HEADER.format(name="Lesser General", version=3),
    "GPL-2.0": _GNU_HEADER.format(name="General", version=2),
    "GPL-3.0": _GNU_HEADER.format(name="General", version=3),
    "AGPL-3.0": _GNU_HEADER.format(name="Affero General", version=3),
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

# Canonical digests of the long licences' published texts, as shipped by Debian. A licence's second digest excludes the
# closing "how to apply" appendix, which many projects omit.
_DIGESTS = {
    "e38234134db618af0e31400c00066acbd87cd260615ffa5534c66b73b868cab6": "Apache-2.0",
    "20d9585dfc5c56521c182d4180f556c7713c5dd06260b04ca9072f7a4f1bcd8a": "Apache-2.0",
    "849da581ebf5347dadefca7951fa708a621b14ce27f221c390c63a78433e4e9a": "Artistic-1.0-Perl",
    "6237fc9edc3ab4746bfc41190b6c46b697e6ec1efafa666dc935a459bc0a0d81": "CC0-1.0",
    "9052931302c5d70673b1528e04d697d358165dbf8aa89a10b2951d199d6bbf63": "GFDL-1.2",
    "e3ca0c9387d93dd68578c26a62a9454f8afc299d2590251ee0928ec55749cf91": "GFDL-1.3",
    "0c50b050cf8f88a4d178d6e6a4ee819e8eb79650cde301899b7f77408f0ade37": "GPL-1.0",
    "0ab4a3c8c3596a4d951a73b519debb7d4d2714e14812e43f6420c16caf49ced5": "GPL-1.0",
    "c8df7e242250419caaafe792998b999f99a619df23682768e0601f7806117234": "GPL-2.0",
    "d75153ff9bee2fd3aeae83d77a4e7551c0a909294f511aec01060e2c18d86879": "GPL-2.0",
    "cd3b2639468c86f6b5748944d85d8f0662fd76ed3149f6fae473657f5d5d06b7": "GPL-3.0",
    "32fbc72dfd9633bad2cdf4333afcc2a39ebf3ffec62b351c1bcd5d63f6823de3": "GPL-3.0",
    "a34f3e3fc9d635f1fc6b50022d9664348a0cff3e66830b59837e84bbb4606b19": "LGPL-2.0",
    "2c13e391828fae5e9258d8b421860f87a291e3933453774922bcee05fec20844": "LGPL-2.0",
    "3e3f5d31b5f256551c9918118c302c625a33ea2a6d137eb13d4c62e13c1ff6fa": "LGPL-2.1",
    "baa2652ab8c21e4101b89dfd4bd835e37356dcbc87ab1084f95898695d7a32e1": "LGPL-2.1",
    "accac2eda9011d3f3018b6a6b669c6507d103d98c2d5e8ba84daf721525af49f": "LGPL-3.0",
    "2ce877989939d78bf7cdce8e5eb0c4c187042e8931388602c80bc8cb1841e54a": "MPL-1.1",
    "53f6cbf4d0c24ef0d67f0d4192da0c92fa30cefab42b3f0527ad813acc3dc1af": "MPL-2.0",
}


def known_digests() -> list[dict[str, str]]:
    """Return ``licence``, ``terms`` and ``digest`` records for the licences that are too long to embed in full."""
    return [
        {"licence": name, "terms": _LICENCES[name][0], "digest": digest}
        for digest, name in _DIGESTS.items()
    ]


def known_texts() -> list[dict[str, str]]:
    """Return a ``licence``, ``terms`` and ``text`` record for every text variant of each licence."""
    prefixes = [*_TAGS, *map(" ".join, product(_SUBJECTS, _GRANTS, ("", "the", "a")))]
    records = []
    for licence, (category, *aliases) in _LICENCES.items():
        if licence.startswith(_GNU_FAMILIES):
            aliases += (f"{licence}-{suffix}" for suffix in _VERSION_CHOICES)
        texts = [
            " ".join(parts)
            for parts in product(prefixes, (licence, *aliases), ("", "License"))
        ]
        if licence in _HEADERS:
            texts.append(_HEADERS[licence])
        if licence in _FULL_TEXTS:
            titles = (
                "",
                f"{licence} License",
                f"The {licence} License",
                f"The {licence} License ({licence})",
            )
            texts += map(
                "\n".join,
                product(
                    titles, ("", _HEADERS[ALL_RIGHTS_RESERVED]), [_FULL_TEXTS[licence]]
                ),
            )
        records += (
            {"licence": licence, "terms": category, "text": text} for text in texts
        )
    return records
