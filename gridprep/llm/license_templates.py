"""Templates for common licenses, keyed by SPDX ID: one-line statements, notices and full texts."""

from importlib import resources
from importlib.resources.abc import Traversable


class FullText(str):
    """A template containing a complete license, matched with a stricter similarity threshold."""


def load_full_texts(directory: Traversable) -> dict[str, FullText]:
    """Load the `<SPDX id>.txt` files in a local directory, keyed by SPDX ID."""
    files = sorted(
        (f for f in directory.iterdir() if f.name.endswith(".txt")),
        key=lambda f: f.name,
    )
    return {
        f.name.removesuffix(".txt"): FullText(f.read_text(encoding="utf-8"))
        for f in files
    }


_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " {name} as published by the Free Software Foundation, either version {version} of the License,"
    " or (at your option) any later version. This program is distributed in the hope that it will"
    " be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or"
    " FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution. {third_clause} This software is provided by the copyright holders and"
    " contributors as is and any express or implied warranties, including, but not limited to, the"
    " implied warranties of merchantability and fitness for a particular purpose are disclaimed."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)


def _build_gnu_notices(name: str, version: str, date: str) -> list[str]:
    notice = _GNU_NOTICE.format(name=name, version=version)
    return [
        f"This work is licensed under the {name}, version {version}.",
        f"{name} Version {version}, {date}",
        notice[: notice.index(" This program is distributed")],
        notice,
    ]


def _build_creative_commons_notices(code: str, name: str) -> list[str]:
    return [
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    ]


# This notice grants no rights, but often precedes a license that does.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file"
        " except in compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        _BSD_TERMS.format(third_clause=""),
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        _BSD_TERMS.format(third_clause=_BSD_THIRD_CLAUSE),
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the"
        " License); you may not use this file except in compliance with the License. You may obtain"
        " a copy of the License at"
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "GPL-1.0": _build_gnu_notices("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": _build_gnu_notices("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": _build_gnu_notices("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": _build_gnu_notices(
        "GNU Library General Public License", "2", "June 1991"
    ),
    "LGPL-2.1": _build_gnu_notices(
        "GNU Lesser General Public License", "2.1", "February 1999"
    ),
    "LGPL-3.0": _build_gnu_notices(
        "GNU Lesser General Public License", "3", "29 June 2007"
    ),
    "AGPL-3.0": _build_gnu_notices(
        "GNU Affero General Public License", "3", "19 November 2007"
    ),
    "CC0-1.0": ["This work is dedicated to the public domain under CC0 1.0 Universal."],
    "CC-BY-4.0": _build_creative_commons_notices("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_notices("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _build_creative_commons_notices(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-4.0": _build_creative_commons_notices(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_notices(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_notices(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    ALL_RIGHTS_RESERVED: [
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ],
}
FULL_TEXTS = load_full_texts(resources.files("gridprep.llm.license_texts"))
TEMPLATES = NOTICES | {
    name: [text, *NOTICES.get(name, [])] for name, text in FULL_TEXTS.items()
}
