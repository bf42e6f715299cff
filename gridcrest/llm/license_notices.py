"""Templates for common license notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseNotice:
    """A notice template whose `text` allows fuzzy matching but whose `key_phrases` must match word for word.

    If no key phrases are given, the full text is used as the only key phrase.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The shortest common declarations.
BASE_NOTICES = (
    LicenseNotice("mit", "under the MIT License"),
    LicenseNotice("apache-2", "Apache License, Version 2"),
    LicenseNotice("cc-by-nc", "CC BY-NC"),
)

# The base notices, followed by standard license headers, short names and SPDX tags.
NOTICES = (
    *BASE_NOTICES,
    LicenseNotice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("free of charge, to any person", "without restriction"),
    ),
    LicenseNotice("mit", "SPDX-License-Identifier: MIT"),
    LicenseNotice("apache-2", "Apache License 2.0"),
    LicenseNotice("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseNotice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseNotice("bsd", "SPDX-License-Identifier: BSD"),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseNotice(
        "gpl-2",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    LicenseNotice("gpl-2", "GNU General Public License, version 2"),
    LicenseNotice("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    LicenseNotice(
        "gpl-3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    LicenseNotice("gpl-3", "GNU General Public License, version 3"),
    LicenseNotice("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    LicenseNotice(
        "lgpl",
        "under the GNU Lesser General Public License",
        ("Lesser General Public License",),
    ),
    LicenseNotice(
        "agpl",
        "under the GNU Affero General Public License",
        ("Affero General Public License",),
    ),
    LicenseNotice(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseNotice(
        "mpl-2",
        "Mozilla Public License, version 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseNotice("cc-by", "CC BY 4.0"),
    LicenseNotice(
        "cc-by",
        "Creative Commons Attribution 4.0 International License",
        ("Commons Attribution 4.0",),
    ),
    LicenseNotice("cc-by-sa", "CC BY-SA"),
    LicenseNotice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseNotice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseNotice("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseNotice("cc0", "CC0 1.0 Universal", ("CC0 1.0",)),
    LicenseNotice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    LicenseNotice("all-rights-reserved", "All rights reserved"),
)
