"""License notice templates used by the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a license notice and the key phrases a passage must contain to match it.

    A template without key phrases only matches verbatim.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Phrases that identify a license regardless of context.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the mit license"),
    LicenseTemplate("apache-2", "apache license version 2"),
    LicenseTemplate("cc-by-nc", "cc by nc"),
)

# Standard notices and opening clauses of common public licenses.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("apache org licenses license 2 0",),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
        ("for any purpose", "with or without fee"),
    ),
    LicenseTemplate(
        "gpl-2",
        "under the GNU General Public License, version 2",
        ("gnu general public", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3",
        "under the GNU General Public License, version 3",
        ("gnu general public", "version 3"),
    ),
    LicenseTemplate(
        "gpl-2",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either"
        " version 2 of the License",
        ("gnu general public", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either"
        " version 3 of the License",
        ("gnu general public", "version 3"),
    ),
    LicenseTemplate(
        "lgpl", "the GNU Lesser General Public License", ("lesser general public",)
    ),
    LicenseTemplate(
        "agpl", "the GNU Affero General Public License", ("affero general public",)
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public", "2 0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate(
        "cc-by",
        "Creative Commons Attribution 4.0 International License",
        ("commons attribution 4 0",),
    ),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike 4.0",
        ("commons attribution sharealike",),
    ),
    LicenseTemplate(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial 4.0",
        ("commons attribution noncommercial",),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication", ("cc0 1 0",)),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ("all rights reserved",)
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
