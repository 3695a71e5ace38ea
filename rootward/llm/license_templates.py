"""License templates keyed by SPDX id: full texts, file headers and short notices."""

from __future__ import annotations

from typing import NamedTuple

# Match priority, lowest first. A full license text outranks a notice, and any grant outranks "all rights reserved".
RESERVATION, NOTICE, FULL_TEXT, TAG = range(4)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class LicenseTemplate(NamedTuple):
    license: str
    standing: int
    text: str


# Common names for each license.
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-1.0": ["Apache License, Version 1.0"],
    "Apache-1.1": [
        "Apache License, Version 1.1",
        "Apache Software License, Version 1.1",
    ],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "EPL-1.0": ["Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0"],
    "PSF-2.0": ["Python Software Foundation License Version 2"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}
_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_EDITIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

_NOTICE_FORMATS = (
    "{}",
    "Licensed under {}",
    "Released under the {}",
    "This work is licensed under the {}",
    "This file is distributed under the terms of the {}",
)

# Standard license texts and headers, as officially published.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_MPL_2_0 = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_MPL_1_1 = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you
may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.mozilla.org/MPL/"""
_PSF = """This LICENSE AGREEMENT is between the Python Software Foundation ("PSF"), and the Individual or
Organization ("Licensee") accessing and otherwise using this software ("Python") in source or binary form and its
associated documentation."""
_ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not
be misrepresented; you must not claim that you wrote the original software."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {0} as
published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details."""


def build_standard_templates() -> list[LicenseTemplate]:
    """Build templates for the most common code and content licenses, plus "All rights reserved"."""
    names = _LICENSE_NAMES | {
        spdx: [f"{name}, version {version}", f"{spdx} License"]
        for spdx, (name, version) in _GNU_LICENSES.items()
    }
    for variant in _CC_VARIANTS:
        variant_name = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        for version, edition in _CC_EDITIONS.items():
            full_name = f"Creative Commons {variant_name} {version} {edition} License"
            names[f"CC-{variant}-{version}"] = [f"CC {variant} {version}", full_name]
    texts = {
        "MIT": _MIT,
        "ISC": _ISC,
        "Apache-2.0": _APACHE,
        "BSD-2-Clause": _BSD,
        "BSD-3-Clause": f"{_BSD} {_BSD_THIRD_CLAUSE}",
        "MPL-1.1": _MPL_1_1,
        "MPL-2.0": _MPL_2_0,
        "PSF-2.0": _PSF,
        "Zlib": _ZLIB,
        "Unlicense": _UNLICENSE,
        **{
            spdx: _GNU_HEADER.format(*name_and_version)
            for spdx, name_and_version in _GNU_LICENSES.items()
        },
    }
    return [
        *(LicenseTemplate(spdx, FULL_TEXT, text) for spdx, text in texts.items()),
        *(
            LicenseTemplate(spdx, NOTICE, fmt.format(name))
            for spdx in names
            for name in names[spdx]
            for fmt in _NOTICE_FORMATS
        ),
        *(
            LicenseTemplate(spdx, NOTICE, f"SPDX-License-Identifier: {spdx}")
            for spdx in names
        ),
        LicenseTemplate(ALL_RIGHTS_RESERVED, RESERVATION, "All rights reserved"),
    ]
