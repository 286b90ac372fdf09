"""Public licence notices and texts that the licence scan looks for."""

# Words that tell nothing about the licence, in texts and templates alike.
IGNORED = ("the", "a", "an", "of", "and", "or", "terms", "conditions", "license", "licence", "licenses", "licences", "version", "ver",
           "v", "gnu", "either", "both", "same", "permissive", "standard")
# Words that say the same in a notice.
SAME = {
    "licensed": ("licenced", "released", "distributed", "available", "published", "provided", "offered", "shared", "covered"),
    "gpl": ("gplv",), "lgpl": ("lgplv",), "agpl": ("agplv",),
    "by": ("attribution",), "sa": ("sharealike",), "nc": ("noncommercial",), "nd": ("noderivatives", "noderivs"),
    "2": ("two",), "3": ("three",),
}
# Words that may end a licence's name.
ENDINGS = ("license", "licence", "licenses", "licences", "public", "international", "unported", "generic", "universal")

# Names that a notice may give a licence, without the ignored words.
_PLAIN = {
    "MIT": ("MIT", "X11", "MIT X11", "Expat"),
    "ISC": ("ISC",),
    "BSD": ("BSD",),
    "BSD-2-Clause": ("BSD 2 clause", "2 clause BSD", "2 clause simplified BSD", "simplified BSD", "FreeBSD"),
    "BSD-3-Clause": ("BSD 3 clause", "3 clause BSD", "3 clause new BSD", "3 clause modified BSD", "new BSD", "modified BSD",
                     "revised BSD"),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0 1.0 universal", "creative commons CC0", "creative commons zero", "creative commons zero 1.0"),
    "Unlicense": ("Unlicense",),
}
_FAMILIES = {
    "GPL": (("GPL", "general public", "general public GPL"), ("1.0", "2.0", "3.0")),
    "LGPL": (("LGPL", "lesser GPL", "lesser general public", "library general public", "lesser general public LGPL"),
             ("2.0", "2.1", "3.0")),
    "AGPL": (("AGPL", "affero GPL", "affero general public", "affero general public AGPL"), ("1.0", "3.0")),
    "Apache": (("Apache", "Apache software", "Apache public"), ("1.0", "1.1", "2.0")),
    "MPL": (("MPL", "Mozilla public", "Mozilla public MPL"), ("1.0", "1.1", "2.0")),
}
_TERMS = {"BY": ("",), "BY-SA": ("SA", "share alike"), "BY-NC": ("NC", "non commercial"), "BY-ND": ("ND", "no derivatives"),
          "BY-NC-SA": ("NC SA", "non commercial share alike"), "BY-NC-ND": ("NC ND", "non commercial no derivatives")}
# What may follow a licence's name in a phrase that means something else.
_OTHER = ("style", "like", "press", "unix", "linux", "windows", "systems", "http", "server")


def _names() -> list[tuple[str, str]]:
    """(licence, name) in all forms; a phrase that only begins like a name has no licence."""
    found = [(name, form) for name, forms in _PLAIN.items() for form in forms]
    for family, (forms, versions) in _FAMILIES.items():
        found += [(family, form) for form in forms]
        for version in versions:
            for number in {version, version.removesuffix(".0")}:
                found += [(f"{family}-{version}", words) for form in forms for words in (f"{form} {number}", f"{number} {form}")]
    found += [("", f"{form} {word}") for _, form in found[:] if not form[-1].isdigit() for word in _OTHER]
    for terms, forms in _TERMS.items():
        found += [(f"CC-{terms}{version and '-'}{version}", f"{maker} by {form} {version}") for form in forms
                  for maker in ("CC", "creative commons") for version in ("", "1.0", "2.0", "2.5", "3.0", "4.0")]
    return found


OPENING = "Licensed under"
# Notices that name a licence.  Words in brackets must stand in a text as they are, without others between them.
NOTICES = [(name, f"[{opening} {form}]") for name, form in _names()
           for opening in (OPENING, "SPDX license identifier")]

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_GNU_HEADER = """This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU [{1}] as
published by the Free Software Foundation; either [version {2}] of the License, or (at your option) any later version.
This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details."""

# Notices, titles and file headers that stand for a whole licence.
HEADERS = (
    ("All-Rights-Reserved", "[All rights reserved]"),
    ("GPL-2.0", "[GNU General Public License Version 2, June 1991]"),
    ("GPL-3.0", "[GNU General Public License Version 3, 29 June 2007]"),
    ("LGPL-2.1", "[GNU Lesser General Public License Version 2.1, February 1999]"),
    ("LGPL-3.0", "[GNU Lesser General Public License Version 3, 29 June 2007]"),
    ("AGPL-3.0", "[GNU Affero General Public License Version 3, 19 November 2007]"),
    ("Apache-2.0", "[Apache License Version 2.0, January 2004]"),
    ("GPL-2.0", _GNU_HEADER.format("program", "General Public License", "2")),
    ("LGPL-2.1", _GNU_HEADER.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU_HEADER.format("library", "Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU_HEADER.format("program", "Affero General Public License", "3")),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("CC0-1.0", """To the extent possible under law, the author(s) have dedicated all copyright and related and
neighboring rights to this software to the public domain worldwide. This software is distributed without any
warranty."""),
)

TEXTS = {
    "BSD-2-Clause": f"{_BSD_TERMS} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_TERMS} {_BSD_NAMES} {_BSD_DISCLAIMER}",
    "CC0-1.0": """The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related
Rights (defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original work of
authorship and/or a database (each, a "Work").""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the
author or authors of this software dedicate any and all copyright interest in the software to the public domain.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
[General Public License] as published by the Free Software Foundation, either [version 3] of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public
License for more details.""",
}
