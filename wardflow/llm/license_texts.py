"""Templates for common public licenses: standard notices and statements that name a license."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """An SPDX license identifier and one text that declares that license."""

    license: str
    text: str


# Standard notices, as published by the license stewards.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at
"""
_GNU = """
is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# Names used to refer to each license, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0",),
    "EPL-2.0": ("the Eclipse Public License, Version 2.0",),
    "CC0-1.0": ("CC0 1.0 Universal",),
}
_GNU_FAMILY = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
_CREATIVE_COMMONS_FAMILY = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}


def _wordings() -> Iterator[tuple[str, str]]:
    yield from [
        ("MIT", _MIT),
        ("ISC", _ISC),
        ("Apache-2.0", _APACHE),
        ("MPL-2.0", _MOZILLA),
    ]
    yield from [("BSD-2-Clause", _BSD), ("BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE)]
    yield from [
        ("Unlicense", _UNLICENSE),
        ("LicenseRef-Reserved", "All rights reserved."),
    ]
    names = dict(_LICENSE_NAMES)
    for family, name, versions in _GNU_FAMILY:
        for version in versions:
            names[f"{family}-{version}"] = (f"the {name}, version {version}",)
            for scope in ("only", "or later"):
                spdx_id = f"{family}-{version}-{scope.replace(' ', '-')}"
                names[spdx_id] = (f"the {name}, version {version} {scope}",)
            yield f"{family}-{version}-or-later", _GNU.format(
                name=name, version=version
            )
    for terms in _CREATIVE_COMMONS_FAMILY:
        full_name = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split("-"))
        for version in ("3.0", "4.0"):
            names[f"CC-{terms}-{version}"] = (f"CC {terms} {version}",)
            yield f"CC-{terms}-{version}", f"Creative Commons {full_name} {version}"
    for spdx_id, aliases in names.items():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        yield from ((spdx_id, f"under {name}") for name in aliases)


TEMPLATES = tuple(
    LicenseTemplate(spdx_id, text.strip()) for spdx_id, text in _wordings()
)
