"""License text templates used by the license scan, labeled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text variant. A match must include the `required` words, which distinguish it from similar licenses."""

    license: str
    text: str
    required: str = ""


ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

# License names used in short notices; every word of a name is required for a match.
_LICENSE_NAMES = {
    "AGPL-3.0": [
        "GNU Affero General Public License, version 3",
        "GNU Affero General Public License v3",
        "AGPL-3.0",
    ],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["CC0 1.0"],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2",
        "GPL-2.0",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3",
        "GPL-3.0",
    ],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0"],
    "MIT": ["MIT License", "SPDX-License-Identifier: MIT"],
    "MPL-2.0": [
        "Mozilla Public License, version 2.0",
        "Mozilla Public License 2.0",
        "MPL-2.0",
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved"],
}

# Standard license grants and file headers, as published by the license stewards.
_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice shall be included in all copies or substantial portions of the
    Software."""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
    required by applicable law or agreed to in writing, software distributed under the License is distributed on an
    "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
_GNU = """
    This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public
    License as published by the Free Software Foundation, either version {version} of the License, or (at your
    option) any later version."""
_MOZILLA = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
    use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
    purpose, commercial or non-commercial, and by any means."""

TEMPLATES = (
    LicenseTemplate(
        "AGPL-3.0", _GNU.format(name="Affero General", version="3"), "Affero 3"
    ),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache"),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE, "endorse"),
    LicenseTemplate("GPL-2.0", _GNU.format(name="General", version="2"), "GNU 2"),
    LicenseTemplate("GPL-3.0", _GNU.format(name="General", version="3"), "GNU 3"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate(
        "LGPL-2.1", _GNU.format(name="Lesser General", version="2.1"), "Lesser 2.1"
    ),
    LicenseTemplate(
        "LGPL-3.0", _GNU.format(name="Lesser General", version="3"), "Lesser 3"
    ),
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla"),
    LicenseTemplate("Unlicense", _UNLICENSE),
    *(
        LicenseTemplate(spdx_id, name, name)
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
    ),
)
