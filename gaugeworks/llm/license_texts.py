"""Text templates for common licences and their standard notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a licence. A match must contain all of its `key_words`."""

    license: str
    text: str
    key_words: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_3 = f"""{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License"""

# Name and version of each GNU licence, keyed by SPDX identifier.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Full name of each Creative Commons licence, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# SPDX identifiers paired with the licence names used in one-line notices.
_LICENSE_NAMES = [
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("CC0-1.0", "CC0"),
    *((spdx, f"{name} {version}") for spdx, (name, version) in _GNU_LICENSES.items()),
    *(
        (f"CC-{short_name}-{version}", f"{name} {version}")
        for short_name, full_name in _CREATIVE_COMMONS.items()
        for name in (f"CC {short_name}", f"Creative Commons {full_name}")
        for version in ("3.0", "4.0")
    ),
]

COMMON_LICENSES = (
    LicenseTemplate("MIT", _MIT, "permission granted"),
    LicenseTemplate("ISC", _ISC, "permission fee"),
    LicenseTemplate("BSD-2-Clause", _BSD_2, "redistribution"),
    LicenseTemplate("BSD-3-Clause", _BSD_3, "redistribution endorse"),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache"),
    LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla"),
    LicenseTemplate("Unlicense", _UNLICENSE, "unencumbered"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved", "reserved"
    ),
    *(
        LicenseTemplate(
            spdx, _GNU.format(name=name, version=version), f"{name} {version}"
        )
        for spdx, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(spdx, f"{verb} under {name}", name)
        for spdx, name in _LICENSE_NAMES
        for verb in ("Licensed", "Released", "Distributed", "Available")
    ),
)
