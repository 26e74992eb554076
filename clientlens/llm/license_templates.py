"""Templates for common licence notices, keyed by SPDX identifier where one exists.

The long templates are the standard notices and grants published with each licence. The one-line
notices are generated from common licence names.
"""

from itertools import product

_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)

_GNU_NAMES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_OTHER_NAMES = {
    "MIT": ("the MIT License",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "ISC": ("the ISC License",),
    "MPL-2.0": ("the Mozilla Public License 2.0",),
    "CC0-1.0": ("CC0 1.0",),
}

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_GRANTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

_GNU_GRANT = """is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as ``(license_id, notice_text)`` pairs."""
    templates = list(_GRANTS.items())
    aliases_by_license = dict(_OTHER_NAMES)
    for code, (name, versions) in _GNU_NAMES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            aliases_by_license[f"{code}-{version}"] = (
                f"the {name}, version {short_version}",
            )
            templates.append(
                (
                    f"{code}-{version}",
                    _GNU_GRANT.format(name=name, version=short_version),
                )
            )
    for code, version in product(_CREATIVE_COMMONS_CODES, ("3.0", "4.0")):
        terms = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in code.split("-"))
        aliases = f"CC {code} {version}", f"Creative Commons {terms} {version}"
        aliases_by_license[f"CC-{code}-{version}"] = aliases
    for license_id, aliases in aliases_by_license.items():
        templates.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        templates.extend(
            (license_id, f"{prefix} {name}")
            for prefix, name in product(_NOTICE_PREFIXES, aliases)
        )
    return templates
