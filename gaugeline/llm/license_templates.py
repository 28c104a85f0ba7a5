"""Reference text of common licenses and their notices, by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """One ``wording`` of a ``license``. A notice that alters the ``cue`` keyword is unconfirmed."""

    license: str
    cue: str
    wording: str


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
file except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    Template("MIT", "permission", _MIT),
    Template("MIT", "license", "under the MIT License"),
    Template("ISC", "permission", _ISC),
    Template("ISC", "license", "under the ISC License"),
    Template("BSD-2-Clause", "redistribution", _BSD_2),
    Template("BSD-2-Clause", "license", "under the BSD 2-Clause License"),
    Template("BSD-3-Clause", "redistribution", _BSD_3),
    Template("BSD-3-Clause", "license", "under the BSD 3-Clause License"),
    Template("Apache-2.0", "license", _APACHE),
    Template("Apache-2.0", "license", "under the Apache License, Version 2.0"),
    Template("MPL-2.0", "license", _MOZILLA),
    Template("Unlicense", "unencumbered", _UNLICENSE),
    *(
        Template(spdx, "license", wording.format(name=name, version=version))
        for spdx, (name, version) in _GNU.items()
        for wording in (_GNU_NOTICE, "under the {name}, version {version}")
    ),
    *(
        Template(f"CC-{code}-4.0", "4.0", wording)
        for code, name in _CREATIVE_COMMONS.items()
        for wording in (
            f"under CC {code} 4.0",
            f"Creative Commons {name} 4.0 International",
        )
    ),
    Template("CC0-1.0", "cc0", "CC0 1.0 Universal"),
    Template("LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved"),
)

# Tokens that negate a notice.
NEGATIONS = frozenset("neither never no non nor not".split())

# Tokens that distinguish licenses or versions.
LICENSE_NAME_TOKENS = frozenset(
    """affero apache attribution bsd cc cc0 gnu isc lesser mit mozilla nc nd noderivatives
    noncommercial sa sharealike 1.0 2 2.0 2.1 3 4.0""".split()
)
