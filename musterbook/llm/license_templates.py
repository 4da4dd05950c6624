"""Text templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A labelled license text. ``exact`` templates must match word for word; others allow fuzzy matches."""

    label: str
    text: str
    exact: bool = False


# License names as they commonly appear in documents.
NAMES = (
    Template("gpl", "GNU General Public License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("cc-by", "CC BY", exact=True),
    Template("mit", "MIT License", exact=True),
)

# Opening sentences of standard license notices, plus common short notices.
NOTICES = (
    Template("all-rights-reserved", "All rights reserved."),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template(
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    Template(
        "cc-by-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template(
        "gpl-notice",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = NAMES + NOTICES
