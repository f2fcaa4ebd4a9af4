"""Templates for common public licenses: SPDX tags, one-line notices, standard headers and full texts."""

from importlib.resources import files
from typing import NamedTuple


class Template(NamedTuple):
    """A template for one form of a license.

    A match must contain two phrases verbatim: ``key``, which distinguishes similar licenses, and ``grant``, which
    distinguishes a license notice from a mention of the title and must appear within or just before ``key``.
    """

    license: str
    form: str
    text: str
    key: str = ""
    grant: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_TITLE = "Apache License, Version 2.0"
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {grant} of the
License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
{name} for more details."""

# SPDX identifier, name and version of the GNU licenses.
_GNU_FAMILY = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Creative Commons license elements and their valid combinations.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_FAMILY = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def _gnu_templates(license: str, name: str, version: str) -> list[Template]:
    title = f"{name}, version {version}"
    grant = (
        f"{name} as published by the Free Software Foundation, either version {version}"
    )
    return [
        Template(
            license,
            "notice",
            f"This work is licensed under the {title}.",
            title,
            "under",
        ),
        Template(license, "header", _GNU.format(grant=grant, name=name), grant),
    ]


def _creative_commons_templates(code: str) -> list[Template]:
    short_title = f"CC {code} 4.0"
    element_names = "-".join(_CC_ELEMENTS[element] for element in code.split("-"))
    title = f"Creative Commons {element_names} 4.0"
    return [
        Template(
            f"CC-{code}-4.0",
            "notice",
            f"Licensed under {short_title}.",
            short_title,
            "under",
        ),
        Template(
            f"CC-{code}-4.0",
            "header",
            f"This work is licensed under a {title} International License.",
            title,
        ),
    ]


def _load_full_text_templates() -> list[Template]:
    """Load templates from the bundled official license files, each named after its SPDX identifier."""
    license_files = sorted(
        files(__package__).joinpath("license_texts").iterdir(),
        key=lambda file: file.name,
    )
    texts = {
        file.name.removesuffix(".txt"): file.read_text("utf-8").strip(" \n\t.!>]")
        for file in license_files
    }
    return [Template(license, "text", text) for license, text in texts.items()]


def _spdx_tag_template(license: str) -> Template:
    return Template(
        license, "tag", f"SPDX-License-Identifier: {license}", f"Identifier: {license}"
    )


_ALL_RIGHTS_RESERVED = Template(
    "All-Rights-Reserved", "notice", "All rights reserved.", "All rights reserved"
)

_BASE_TEMPLATES = (
    Template(
        "MIT", "notice", "Released under the MIT License.", "MIT License", "under"
    ),
    Template("MIT", "text", _MIT),
    Template("ISC", "text", _ISC, "copyright notice"),
    Template("BSD-2-Clause", "text", _BSD),
    Template(
        "BSD-3-Clause", "text", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse or promote"
    ),
    Template(
        "Apache-2.0",
        "notice",
        f"Licensed under the {_APACHE_TITLE}.",
        _APACHE_TITLE,
        "under",
    ),
    Template("Apache-2.0", "header", _APACHE, "Apache License"),
    Template("MPL-2.0", "header", _MPL, "Mozilla Public License"),
    Template("Unlicense", "text", _UNLICENSE),
    Template(
        "CC0-1.0", "notice", "This work is marked with CC0 1.0 Universal.", "CC0 1.0"
    ),
    *(
        template
        for gnu_license in _GNU_FAMILY
        for template in _gnu_templates(*gnu_license)
    ),
    *(
        template
        for code in _CC_FAMILY
        for template in _creative_commons_templates(code)
    ),
    *_load_full_text_templates(),
)

TEMPLATES = (
    *_BASE_TEMPLATES,
    *map(
        _spdx_tag_template,
        dict.fromkeys(template.license for template in _BASE_TEMPLATES),
    ),
    _ALL_RIGHTS_RESERVED,
)
