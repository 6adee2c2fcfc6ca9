"""Texts of common licences in the forms they are published in, and short notices that name one.

Long licences are whole files in ``licence_files``, named by SPDX identifier.
"""

from __future__ import annotations

from importlib.resources import files

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""

_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies"

_TITLED: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("MIT", _MIT_GRANT, ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)")),
    ("ISC", f"{_ISC_GRANT}{_ISC_NOTICE}.\n{_ISC_WARRANTY}", ("ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)")),
    ("0BSD", f"{_ISC_GRANT}.\n{_ISC_WARRANTY}", ("BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)")),
    (
        "BSD-2-Clause",
        f"{_BSD_OPENING}\n{_BSD_WARRANTY}",
        ("BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License", "BSD License"),
    ),
    (
        "BSD-3-Clause",
        f"{_BSD_OPENING}\n{_BSD_ENDORSEMENT}\n{_BSD_WARRANTY}",
        ("BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License", "BSD License"),
    ),
)
"""(SPDX identifier, text, title lines that may stand before it)."""

_NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
)
_END = "END OF TERMS AND CONDITIONS"


def _short_forms() -> list[tuple[str, str]]:
    """Short licences with and without a title, and with their conditions numbered or in bullets."""
    forms = []
    for name, text, titles in _TITLED:
        bullets = text.replace("\n1. ", "\n* ").replace("\n2. ", "\n* ").replace("\n3. ", "\n* ")
        forms += [(name, f"{title}\n\n{body}") for body in dict.fromkeys((text, bullets)) for title in ("", *titles)]
    return forms


def _long_forms() -> list[tuple[str, str]]:
    """Whole licences with and without the advice after their terms, and with older web addresses."""
    forms = []
    for file in sorted(files(__package__).joinpath("licence_files").iterdir(), key=lambda x: x.name):
        text = file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(_END)
        for form in dict.fromkeys((text, terms + end, terms)):
            forms += [(file.name.removesuffix(".txt"), x) for x in dict.fromkeys((form, form.replace("https://", "http://")))]
    return forms


LICENCES: tuple[tuple[str, str], ...] = (*_short_forms(), *_long_forms(), *_NOTICES)
"""(SPDX identifier, text)."""
