"""Notice templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence notice and the key phrases that must match verbatim. With none, the whole notice must match."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Phrases that are labelled wherever they occur.
BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Standard one-line notices and licence opening lines, labelled with lower-case SPDX identifiers.
NOTICE_TEMPLATES = (
    Template("mit", "Released under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        ("free of charge", "without restriction"),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "gpl-2.0",
        "licensed under the GNU General Public License, version 2",
        ("GNU General", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        ("GNU General", "version 3"),
    ),
    *(
        Template(
            label,
            f"you can redistribute it and/or modify it under the terms of the {name} Public License as published "
            f"by the Free Software Foundation, either version {version} of the License",
            (f"{name} Public License", f"version {version}"),
        )
        for label, name, version in (
            ("gpl-2.0", "GNU General", "2"),
            ("gpl-3.0", "GNU General", "3"),
            ("lgpl-2.1", "GNU Lesser General", "2.1"),
            ("lgpl-3.0", "GNU Lesser General", "3"),
            ("agpl-3.0", "GNU Affero General", "3"),
        )
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0-1.0", "marked with CC0 1.0 Universal", ("CC0 1.0",)),
    *(
        Template(
            f"cc-{terms.lower()}-4.0",
            f"Licensed under CC {terms} 4.0",
            (f"CC {terms} 4.0",),
        )
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    ),
)
