"""Standard notice templates for common licenses, labeled with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One wording of a license notice. A match must include the distinguishing keywords in ``telling``."""

    license: str
    text: str
    telling: str = ""


_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission."""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {kind} General Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

_GNU_LICENSES = {
    "GPL-2.0": ("", "2"),
    "GPL-3.0": ("", "3"),
    "LGPL-2.1": ("Lesser", "2.1"),
    "LGPL-3.0": ("Lesser", "3"),
    "AGPL-3.0": ("Affero", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

STANDARD_TEMPLATES = (
    LicenseTemplate(
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions: The above copyright notice and this
        permission notice shall be included in all copies or substantial portions of the Software.""",
    ),
    LicenseTemplate("MIT", "Released under the MIT License.", "MIT"),
    LicenseTemplate(
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear
        in all copies.""",
    ),
    LicenseTemplate("BSD-2-Clause", _BSD_TERMS),
    LicenseTemplate("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_THIRD_CLAUSE}", "endorse"),
    LicenseTemplate(
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
        "Apache 2",
    ),
    LicenseTemplate(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache 2"
    ),
    LicenseTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla 2",
    ),
    *[
        LicenseTemplate(
            spdx_id, notice.format(kind=kind, version=version), f"GNU {kind} {version}"
        )
        for spdx_id, (kind, version) in _GNU_LICENSES.items()
        for notice in (
            _GNU_NOTICE,
            "Licensed under the GNU {kind} General Public License, version {version}.",
        )
    ],
    *[
        LicenseTemplate(
            f"CC-{short_name}-4.0",
            f"Licensed under {license_name} 4.0.",
            f"{license_name} 4",
        )
        for short_name, full_name in _CREATIVE_COMMONS.items()
        for license_name in (f"CC {short_name}", f"Creative Commons {full_name}")
    ],
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication.", "CC0"),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved.", "All rights reserved"
    ),
)
