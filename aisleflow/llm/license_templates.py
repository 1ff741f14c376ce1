"""Licence names and standard notices used as templates for licence detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A reference text for a ``label``. ``tolerance`` is the maximum word edit distance as a fraction of its length."""

    label: str
    text: str
    tolerance: float = 0.0


# The standard names of the four most common licence families.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Other licence names and rights-reserved statements.
OTHER_NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd", "BSD License"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl", "Mozilla Public License"),
)

NOTICE_TOLERANCE = 0.2
# The opening sentences of each licence's standard notice.
NOTICE_TEXTS = {
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction'
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software"
    ),
}
NOTICES = tuple(
    Template(label, text, NOTICE_TOLERANCE) for label, text in NOTICE_TEXTS.items()
)

TEMPLATES = (*FAMILY_NAMES, *OTHER_NAMES, *NOTICES)
