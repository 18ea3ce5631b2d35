"""Built-in license texts and standard notices for the license scanner, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
PUBLIC_DOMAIN = "public_domain"
RESTRICTED = "restricted"

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
This software is provided by the copyright holders and contributors "as is" and any express or implied warranties,
including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are
disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental,
special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or
services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability,
whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use
of this software, even if advised of the possibility of such damage.
"""
_BSD_2 = _BSD_CONDITIONS + _BSD_DISCLAIMER
_BSD_3 = _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

The Software is provided "as is", without warranty of any kind, express or implied, including but not limited to the
warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or
copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or
otherwise, arising from, out of or in connection with the Software or the use or other dealings in the Software.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

The software is provided "as is" and the author disclaims all warranties with regard to this software including all
implied warranties of merchantability and fitness. In no event shall the author be liable for any special, direct,
indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in
an action of contract, negligence or other tortious action, arising out of or in connection with the use or
performance of this software.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "as is" basis, without warranties or conditions of any kind, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Each entry is (SPDX identifier, category, aliases used in notices and titles, license text or standard header).
_LICENSES = [
    ("MIT", PERMISSIVE, ["MIT", "MIT License (MIT)", "Expat"], _MIT),
    ("ISC", PERMISSIVE, ["ISC"], _ISC),
    ("BSD-2-Clause", PERMISSIVE, ["BSD 2-Clause", "2-Clause BSD"], _BSD_2),
    ("BSD-3-Clause", PERMISSIVE, ["BSD 3-Clause", "3-Clause BSD"], _BSD_3),
    (
        "Apache-2.0",
        PERMISSIVE,
        ["Apache 2.0", "Apache License 2.0", "Apache License, Version 2.0"],
        _APACHE_HEADER,
    ),
    (
        "MPL-2.0",
        COPYLEFT,
        ["MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
        _MOZILLA_HEADER,
    ),
    ("CC0-1.0", PUBLIC_DOMAIN, ["CC0", "CC0 1.0", "CC0 1.0 Universal"], None),
    (
        "Unlicense",
        PUBLIC_DOMAIN,
        [],
        "This is free and unencumbered software released into the public domain.",
    ),
]
_GNU_FAMILIES = [
    ("GPL", "GNU General Public License", ["2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
]
_CREATIVE_COMMONS = [
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
]
NO_GRANT = "LicenseRef-All-Rights-Reserved"
RIGHTS_RESERVED = "All rights reserved."

# One-line notices are subject + verb + article + license name. "a" is omitted: "a GPL" would canonicalize like "AGPL".
_SUBJECTS = ["", "This work is", "This project is", "This software is"]
_VERBS = ["licensed under", "released under", "distributed under"]
_ARTICLES = ["", "the", "the terms of the"]


def iter_known_texts() -> Iterator[tuple[str, str, str]]:
    """Yield ``license, category, text`` for the common variants of every license text, header and one-line notice."""
    yield NO_GRANT, RESTRICTED, RIGHTS_RESERVED
    for spdx_id, category, aliases, text in [
        *_LICENSES,
        *_gnu_licenses(),
        *_creative_commons_licenses(),
    ]:
        titles = [
            name + suffix
            for name in dict.fromkeys([spdx_id, *aliases])
            for suffix in ("", " License")
        ]
        variants = [
            " ".join(parts) for parts in product(_SUBJECTS, _VERBS, _ARTICLES, titles)
        ]
        variants += [
            f"SPDX-License-Identifier: {spdx_id}",
            *(f"License: {title}" for title in titles),
        ]
        if text:
            headings = ["", *titles, *(f"The {title}" for title in titles)]
            variants += [
                "\n".join(parts)
                for parts in product(headings, ["", RIGHTS_RESERVED], [text])
            ]
            # The first paragraph identifies a license within a longer text, except for BSD licenses, which share it.
            if not text.startswith(_BSD_CONDITIONS):
                variants.append(text.split("\n\n")[0])
        yield from ((spdx_id, category, variant) for variant in variants)


def _gnu_licenses() -> Iterator[tuple[str, str, list[str], str | None]]:
    for family, name, versions in _GNU_FAMILIES:
        for version in versions:
            number = version.removesuffix(".0")
            aliases = [
                f"{name}, version {number}",
                f"{name} v{version}",
                f"{family} {version}",
                f"{family}v{number}",
            ]
            header = _GNU_HEADER.format(name=name, version=number)
            yield f"{family}-{version}-only", COPYLEFT, aliases, None
            yield f"{family}-{version}-or-later", COPYLEFT, [
                f"{alias} or later" for alias in aliases
            ], header


def _creative_commons_licenses() -> Iterator[tuple[str, str, list[str], None]]:
    editions = [("3.0", "Unported"), ("4.0", "International")]
    for (code, title, category), (version, jurisdiction) in product(
        _CREATIVE_COMMONS, editions
    ):
        name = f"Creative Commons {title} {version} {jurisdiction}"
        yield f"CC-{code}-{version}", category, [name, f"a {name}"], None
