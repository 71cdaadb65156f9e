"""Licence notice templates used by the licence scanner."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from salesloom.llm.words import ALPHANUMERIC


class Template(NamedTuple):
    """A labelled licence notice. Key phrases are marked with {braces} and must match in full."""

    label: str
    text: str

    def words(self) -> Iterator[tuple[str, bool]]:
        """Yield each word as the scanner tokenizes it, and whether it is in a key phrase."""
        lowered = self.text.encode().lower().decode()
        for index, segment in enumerate(re.split("[{}]", lowered)):
            yield from (
                (word, index % 2 == 1) for word in re.findall(ALPHANUMERIC, segment)
            )


# Unversioned names of the three most common licence families.
FAMILY_NAMES = (
    Template("mit", "{MIT License}"),
    Template("apache", "{Apache License}"),
    Template("gpl", "{General Public License}"),
)

# Standard notices and the opening words of licence texts, in their official wording.
_NOTICES = (
    Template("mit", "Released under the {MIT License}"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "{without restriction}",
    ),
    Template("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    Template("apache-2.0", "http://www.{apache.org/licenses/LICENSE-2.0}"),
    Template("lgpl", "GNU {Lesser General Public License}"),
    Template("agpl", "GNU {Affero General Public License}"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software {for any purpose with or "
        "without fee} is hereby granted",
    ),
    Template("mpl-2.0", "the {Mozilla Public License}, v. {2.0}"),
    Template("epl-2.0", "the {Eclipse Public License} v. {2.0}"),
    Template("gfdl", "GNU {Free Documentation License}"),
    Template(
        "unlicense",
        "This is free and {unencumbered software} released into the public domain",
    ),
    Template("cc0-1.0", "{CC0 1.0} Universal"),
    Template("all-rights-reserved", "{All rights reserved}"),
)

_GPL_NOTICES = tuple(
    Template(
        f"gpl-{version}.0",
        f"GNU {{General Public License}}{separator} {{version {version}}}",
    )
    for version in (1, 2, 3)
    for separator in (",", " as published by the Free Software Foundation, either")
)

# Creative Commons licence terms, mapped from abbreviation to full name.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_NOTICES = tuple(
    Template(f"cc-{short_name}-{version}".lower(), text)
    for short_name, full_name in _CREATIVE_COMMONS_TERMS.items()
    for version in ("3.0", "4.0")
    for text in (
        f"{{CC {short_name} {version}}}",
        f"Creative Commons {{{full_name} {version}}}",
    )
)

_SPDX_TAGS = tuple(
    Template(name.lower(), f"{{SPDX-License-Identifier: {name}}}")
    for name in (
        "MIT",
        "Apache-2.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL",
        "AGPL",
        "BSD",
        "ISC",
        "MPL-2.0",
    )
)

TEMPLATES = (
    FAMILY_NAMES + _NOTICES + _GPL_NOTICES + _CREATIVE_COMMONS_NOTICES + _SPDX_TAGS
)
