"""Phrases and notice templates used for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice and its label. Notices in a family are similar, so only the best match labels a passage."""

    label: str
    family: str
    text: str


# License names mapped to labels. A name matches wherever its words appear consecutively in a document.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# The standard notices and opening clauses of common public licenses, and their usual one-line forms.
TEMPLATES = (
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
    ),
    LicenseTemplate("mit", "mit", "Released under the MIT License."),
    LicenseTemplate("mit", "mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "apache",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "apache", "apache", "Licensed under the Apache License, Version 2.0."
    ),
    LicenseTemplate("apache", "apache", "SPDX-License-Identifier: Apache-2.0"),
    *(
        LicenseTemplate(
            label,
            "gnu",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{name} Public License as published by the Free Software Foundation, either version of the License, or "
            "(at your option) any later version.",
        )
        for label, name in (
            ("gpl", "General"),
            ("lgpl", "Lesser General"),
            ("agpl", "Affero General"),
        )
    ),
    *(
        LicenseTemplate(label, "gnu", f"SPDX-License-Identifier: {label}")
        for label in ("gpl", "lgpl", "agpl")
    ),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    LicenseTemplate("bsd", "bsd", "SPDX-License-Identifier: BSD Clause"),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "mpl",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        LicenseTemplate(f"cc-{abbreviation.lower()}", "creative-commons", text)
        for abbreviation, name in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for text in (
            f"Licensed under CC {abbreviation}",
            f"Creative Commons {name} License",
        )
    ),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved."),
)
