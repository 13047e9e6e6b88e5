"""Notice templates for common public licences."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice template. Its `key_phrases` are excerpts that must match verbatim; the full text by default."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Short licence statements that are counted separately in reports.
BASE_TEMPLATES = (
    Template("mit", "under the MIT License"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Licence names, SPDX tags and standard headers.
NOTICE_TEMPLATES = (
    Template(
        "agpl-3",
        "GNU Affero General Public License, version 3",
        ("GNU Affero General Public License",),
    ),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("apache-2", "www.apache.org/licenses/LICENSE-2.0"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("Redistribution and use in source and binary forms", "are permitted"),
    ),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template(
        "gpl-2",
        "GNU General Public License, version 2",
        ("GNU General Public License", "version 2"),
    ),
    Template(
        "gpl-2",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    Template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template(
        "gpl-3",
        "GNU General Public License, version 3",
        ("GNU General Public License", "version 3"),
    ),
    Template(
        "gpl-3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    Template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("Permission to use", "with or without fee"),
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("Permission is hereby granted", "free of charge", "without restriction"),
    ),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mpl-2", "Mozilla Public License, v. 2.0", ("Mozilla Public License", "2.0")
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered software", "public domain"),
    ),
)
