"""Built-in licenses, keyed by SPDX identifier, and the reference texts used to detect them."""

from collections.abc import Iterator
from itertools import product

# License categories, from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Maps each license identifier to its category, followed by its aliases.
LICENSES = {
    "CC0-1.0": ("public_domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public_domain",),
    "0BSD": ("permissive",),
    "Apache-2.0": ("permissive", "Apache License 2.0", "Apache License, Version 2.0"),
    "Artistic-1.0-Perl": ("permissive",),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD"),
    "CC-BY-3.0": ("permissive", "Creative Commons Attribution 3.0"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "ISC": ("permissive",),
    "MIT": ("permissive",),
    "Zlib": ("permissive",),
    "AGPL-3.0": ("copyleft", "AGPLv3", "GNU Affero General Public License, version 3"),
    "CC-BY-SA-3.0": ("copyleft", "Creative Commons Attribution-ShareAlike 3.0"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "GFDL-1.2": ("copyleft", "GNU Free Documentation License, version 1.2"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, version 1.3"),
    "GPL-1.0": ("copyleft", "GPLv1", "GNU General Public License, version 1"),
    "GPL-2.0": (
        "copyleft",
        "GPLv2",
        "GNU GPL v2",
        "GNU General Public License, version 2",
    ),
    "GPL-3.0": (
        "copyleft",
        "GPLv3",
        "GNU GPL v3",
        "GNU General Public License, version 3",
    ),
    "LGPL-2.0": ("copyleft", "LGPLv2", "GNU Library General Public License, version 2"),
    "LGPL-2.1": (
        "copyleft",
        "LGPLv2.1",
        "GNU Lesser General Public License, version 2.1",
    ),
    "LGPL-3.0": ("copyleft", "LGPLv3", "GNU Lesser General Public License, version 3"),
    "MPL-1.1": (
        "copyleft",
        "Mozilla Public License 1.1",
        "Mozilla Public License, version 1.1",
    ),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License 2.0",
        "Mozilla Public License, version 2.0",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-ND-4.0": ("restricted",),
    "CC-BY-NC-SA-4.0": ("restricted",),
    "CC-BY-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
    ALL_RIGHTS_RESERVED: ("proprietary",),
}

# SHA-256 digests of the canonicalized full texts of the long licenses.
DIGESTS = {
    "Apache-2.0": "0872d5f29249d3e6a555149f4cc2f8040b9bad1f1862746cf930bf8c9637b589",
    "Artistic-1.0-Perl": "0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2",
    "CC0-1.0": "06e7a72726f77ea1bb6cde2266878eb83b45a3cff7fe529cb8d9b9f4a9e52188",
    "GFDL-1.2": "e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de",
    "GFDL-1.3": "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723",
    "GPL-1.0": "652eeefe4542a613bbc824b2d3125883eeb0dba3f1a7500aaf53e3f42c7a7609",
    "GPL-2.0": "a74f1eeb28b124d61f4b41d1dfdae0bbf57f0626948953dde2fcf7105aed65f5",
    "GPL-3.0": "f1c58b3b6ae9cddab1a787a6f5d9a6d65b0f1b47d5d7e0bef0ec522397af3f00",
    "LGPL-2.0": "29707cf9e35d2c823e79cc5767a98cd6b33ca3b39982078cfb16747790f527f6",
    "LGPL-2.1": "9399a25c7bf3d1056abba0b7bd3666aa103743270f45e1eff943cf42f74c2e3f",
    "LGPL-3.0": "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d",
    "MPL-1.1": "bc8c9b3acd20fb0f96ee31abb6bbca1cf1384ddc17f02bf59632d5ce77da42b9",
    "MPL-2.0": "5766bd7420add5715dfdc82f0be976cf7d75a468a2ed566cd62c1dd7c4990200",
}

# Digests of copies that stop at "END OF TERMS AND CONDITIONS".
DIGESTS_WITHOUT_APPENDIX = {
    "Apache-2.0": "dba2767b2e5a764d116e7d98d941ad962204cf737e77796bcb6113a606158fde",
    "GPL-1.0": "0fd74e6f24738ca0c19c7a9868b74d7ce88749df0e6c8637712f9464fa5bf2aa",
    "GPL-2.0": "f9fc899c93bd744c70a0e48c2bc663cb904023ebd364b4db06be4be809ef7119",
    "GPL-3.0": "6cb36c69867724c4fbfe3314d04fae28caef34f601a4ec822ab1aab1637f447d",
    "LGPL-2.0": "4644167a2d957416bb15900d695d3797b4df4f8f93d2849e937cfd165c201f93",
    "LGPL-2.1": "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40",
}

# Digests of the plain-text Creative Commons legal codes. CC-BY-SA-3.0 has two variants in use, one
# with lettered clauses and one with numbered clauses.
LEGAL_CODE_DIGESTS = (
    ("CC-BY-3.0", "0d86d90f2afa63ab23e1c8ea7696d1cbed8328f462b8cfa11576ca7518383f47"),
    (
        "CC-BY-SA-3.0",
        "207bdc3698fc13ddb38e8149101e754ae593f5328d2f0fd4d7d603db9e0f277b",
    ),
    (
        "CC-BY-SA-3.0",
        "5370b7560400bfb3a59125aa43d7e4a507b5c90920d019e8bed2b0f4c35091c2",
    ),
    (
        "CC-BY-SA-4.0",
        "28ec47dbe30aa0a0adb0ec5512914c7120d37fb2205400db3a61437f977d1009",
    ),
)

# Start and end phrases used to find license texts embedded in longer documents.
BOUNDARY_PHRASES = (
    ("Permission is hereby granted", "other dealings in the Software"),
    ("Permission is hereby granted", "subject to the following conditions"),
    ("Permission to use, copy, modify", "performance of this software"),
    ("Redistribution and use in source", "possibility of such damage"),
    ("This software is provided 'as-is'", "from any source distribution"),
    ("Licensed under the Apache License", "a copy of the License at"),
    ("This program is free software", "any later version"),
    ("This library is free software", "any later version"),
    ("This Source Code Form is subject", "mozilla.org/MPL/2.0/"),
    ("Apache License Version 2.0, January 2004", "END OF TERMS AND CONDITIONS"),
    ("GNU General Public License Version 2, June 1991", "END OF TERMS AND CONDITIONS"),
    (
        "GNU General Public License Version 3, 29 June 2007",
        "END OF TERMS AND CONDITIONS",
    ),
    (
        "GNU Lesser General Public License Version 2.1, February",
        "END OF TERMS AND CONDITIONS",
    ),
)

# Components of one-line statements such as "This work is licensed under the MIT License".
_SUBJECTS = ("work", "software", "project", "file", "code", "article")
_VERBS = ("licensed", "released", "distributed", "available")

# Phrases that can start a known text. They terminate a copyright statement on the same line.
OPENING_PHRASES = (
    "all rights reserved",
    "permission",
    "redistribution",
    "spdx-license-identifier",
    "this is free",
    "this source code",
    *(f"this {subject} is" for subject in (*_SUBJECTS, "library", "program")),
    *(f"{verb} under" for verb in _VERBS),
)

# Published texts of the short licenses and of the standard notices for the long ones.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

MIT = f"""{_MIT_GRANT}

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear
in all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

{clauses}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_CLAUSES = (
    """Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.""",
)

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_GNU_NOTICE = """This {what} is free software: you can redistribute it and/or modify it under the
terms of the GNU {family} General Public License as published by the Free Software Foundation,
either version {version} of the License, or (at your option) any later version."""

_GNU_VERSIONS = {
    "AGPL-3.0": ("Affero", "3"),
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.1": ("Lesser", "2.1"),
    "LGPL-3.0": ("Lesser", "3"),
}

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""


def iter_known_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(identifier, text)`` for each known license text, notice and one-line statement."""
    yield "MIT", MIT
    yield "MIT", _MIT_GRANT
    yield "ISC", _ISC.format(condition=_ISC_CONDITION)
    yield "0BSD", _ISC.format(condition="")
    for count, bullet in product((2, 3), ("{}.", "*")):
        clauses = [
            f"{bullet.format(n)} {text}"
            for n, text in enumerate(_BSD_CLAUSES[:count], 1)
        ]
        yield f"BSD-{count}-Clause", _BSD.format(clauses="\n\n".join(clauses))
    yield "Zlib", ZLIB
    yield "Apache-2.0", _APACHE_NOTICE
    yield "MPL-2.0", _MOZILLA_NOTICE
    for (name, (family, version)), subject in product(
        _GNU_VERSIONS.items(), ("program", "library")
    ):
        yield name, _GNU_NOTICE.format(what=subject, family=family, version=version)
    yield "Unlicense", "This is free and unencumbered software released into the public domain."
    yield ALL_RIGHTS_RESERVED, "All rights reserved."

    prefixes = ["", *(f"This {subject} is" for subject in _SUBJECTS)]
    for identifier, (_, *aliases) in LICENSES.items():
        for scope in ("", "-only", "-or-later") if "GPL" in identifier else ("",):
            yield identifier, f"SPDX-License-Identifier: {identifier}{scope}"
        titles = product(("", "the"), (identifier, *aliases), ("", "License"))
        for prefix, verb, title in product(prefixes, _VERBS, titles):
            yield identifier, f"{prefix} {verb} under {' '.join(title)}"
