"""Text templates for identifying licence families: titles, common notices and standard paragraphs."""

from __future__ import annotations

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# Notice format strings. The placeholder is the licence title.
NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Licenced under {}",
    "Released under {}",
    "Distributed under {}",
    "Published under {}",
    "Available under {}",
    "Provided under {}",
    "Under the terms of {}",
    "Governed by {}",
    "License: {}",
    "Licence: {}",
)

# Official licence titles and common abbreviations, by family.
TITLES = {
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPLv3"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache Software License",
        "Apache 2.0",
    ),
    "BSD": (
        "BSD License",
        "BSD-style license",
        "BSD 2-Clause",
        "BSD 3-Clause",
        "New BSD License",
    ),
    "CC-BY": (
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution 3.0",
        "CC BY 4.0",
        "CC BY 3.0",
    ),
    "CC-BY-NC": (
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
    ),
    "CC-BY-ND": (
        "Creative Commons Attribution-NoDerivatives",
        "CC BY-ND",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA": (
        "Creative Commons Attribution-ShareAlike",
        "CC BY-SA",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
    ),
    "GFDL": ("GNU Free Documentation License", "GNU FDL", "GFDL"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPLv2", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPLv3",
    ),
    "MIT": ("MIT License", "MIT Licence", "MIT-style license", "Expat License"),
    "MPL": ("Mozilla Public License", "MPL 2.0"),
    "public-domain": ("CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"),
}

# SPDX licence identifiers and the tags that precede them.
IDENTIFIER_TAGS = ("SPDX-License-Identifier", "License")
IDENTIFIERS = {
    "AGPL": ("AGPL-3.0",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "GFDL": ("GFDL-1.3",),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "ISC": ("ISC",),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "MIT": ("MIT",),
    "MPL": ("MPL-2.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Distinctive sentences from the official licence texts, plus common proprietary notices.
STANDARD_WORDING = {
    "Apache": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "If a copy of the MPL was not distributed with this file, You can obtain one",
    ),
    PROPRIETARY: (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "Released into the public domain",
        "Dedicated to the public domain",
        "This work is in the public domain",
    ),
}

# Boilerplate that can precede or follow a notice of any family.
NOTICE_PREFIXES = (
    "This work is",
    "This software is",
    "Except where otherwise noted, content on this site is",
    "Copyright (c) the authors. All rights reserved.",
    "This program is free software: you can redistribute it and/or modify it",
    "Use of this source code is",
)
NOTICE_SUFFIXES = (
    "version 2",
    "version 3",
    "International License",
    "as published by the Free Software Foundation, either version 3 of the License, or any later version",
    "you may not use this file except in compliance with the License",
    "that can be found in the LICENSE file",
)

# Examples of the unknown class: unsupported licences, and unrelated text that shares vocabulary with notices.
OTHER_LICENCE_TITLES = (
    "Eclipse Public License",
    "European Union Public Licence",
    "Artistic License 2.0",
    "Boost Software License",
    "Open Government Licence",
    "Open Database License",
    "following conditions",
    "terms of a separate agreement",
)
HARD_NEGATIVES = (
    "She studied physics at MIT and later taught there.",
    "The Apache web server was restarted under heavy load.",
    "He lost his driving license in the flood.",
    "The prisoner was released under the terms of the amnesty.",
    "All seats in the front row are reserved.",
    "The general public has a right to know.",
    "Our GNU and BSD machines run version 2.0 of the software.",
    "The House of Commons praised the creative industries.",
    "The domain is open to the public, free of charge.",
    "Permission to build was granted, provided that all rights of way remain.",
    "You can copy this file to any medium without modification.",
)


def generate_notices(title: str) -> list[str]:
    """Return the common notice variants for a licence title."""
    return [
        template.format(article + title)
        for template in NOTICE_TEMPLATES
        for article in ("", "the ", "a ")
    ]


def templates() -> dict[str, list[str]]:
    """Return all templates used to confirm a licence match, keyed by family."""
    return {
        family: [
            *(
                notice
                for title in TITLES.get(family, ())
                for notice in generate_notices(title)
            ),
            *(
                f"{tag}: {name}"
                for name in IDENTIFIERS.get(family, ())
                for tag in IDENTIFIER_TAGS
            ),
            *STANDARD_WORDING.get(family, ()),
        ]
        for family in sorted({*TITLES, *STANDARD_WORDING})
    }
