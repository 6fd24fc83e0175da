"""Templates for common licenses: one-line notices, standard headers and full texts.

Each is an (SPDX identifier, text) pair. Full texts come from ``full_licenses/<identifier>.txt``.
"""

from importlib import resources

# Many licenses start with "All rights reserved", so this applies only if no other license matches.
PROPRIETARY_LICENSE = "LicenseRef-Proprietary"

# A variant shares nearly all its text with another license; its title and notices distinguish it.
VARIANT_OF = {"AGPL-3.0": "GPL-3.0"}

_GNU_TITLE = "GNU {name} Version {version}, {date}"
_GNU_NOTICE = "This work is licensed under the GNU {name}, version {version}."
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " GNU {name} as published by the Free Software Foundation, either version {version} of the"
    " License, or (at your option) any later version. This program is distributed in the hope that"
    " it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of"
    " MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
)
_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)

_NOTICE_TEXTS = (
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
        " The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to"
        ' in writing, software distributed under the License is distributed on an "AS IS" BASIS,'
        " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License"
        " for the specific language governing permissions and limitations under the License.",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    (
        "BSD-3-Clause",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its"
        " contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission.",
    ),
    ("ISC", "Licensed under the ISC License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
        " https://mozilla.org/MPL/2.0/.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    (PROPRIETARY_LICENSE, "All rights reserved."),
    *(
        (identifier, template.format(name=name, version=version, date=date))
        for identifier, name, version, date in _GNU_LICENSES
        for template in (_GNU_TITLE, _GNU_NOTICE, _GNU_HEADER)
    ),
    *(
        (f"CC-{code}-4.0", notice)
        for code, name in _CREATIVE_COMMONS
        for notice in (
            f"Licensed under CC {code} 4.0.",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        )
    ),
)

NOTICES = (
    *_NOTICE_TEXTS,
    *(
        (identifier, f"SPDX-License-Identifier: {identifier}")
        for identifier in dict(_NOTICE_TEXTS)
    ),
)

_FULL_TEXTS = sorted(
    (file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
    for file in (resources.files(__package__) / "full_licenses").iterdir()
    if file.name.endswith(".txt")
)

TEMPLATES = (*NOTICES, *_FULL_TEXTS)
