"""Licence notices as they stand in documents: SPDX identifier and text."""

from __future__ import annotations

_WARRANTY = "This software is provided by"
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met: ")
_BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. ",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution. ",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. ")


def _numbered(clauses: tuple[str, ...]) -> str:
    return "".join(f"{number}. {clause}" for number, clause in enumerate(clauses, 1))


def _gnu(license: str, name: str, short: str, version: str) -> list[tuple[str, str]]:
    """The grant of a GNU licence, its title and its short forms."""
    return [(license, text) for text in (
        f"is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) "
        "any later version",
        f"under the terms of the GNU {name} as published by the Free Software Foundation; version {version}",
        f"GNU {name}, version {version}", f"GNU {name} v{version}", f"GNU {short} version {version}",
        f"under the {short} version {version}", f"under the {short} v{version}", f"under the {short}v{version}",
        f"under the GNU {short} v{version}", f"under the GNU {short}v{version}", f"under the {short}-{version}")]


def _creative_commons(kind: str, name: str, version: str) -> list[tuple[str, str]]:
    license = f"CC-{kind}-{version}"
    return [(license, f"CC {kind} {version}"), (license, f"Creative Commons {name} {version}"),
            (license, f"creativecommons.org/licenses/{kind.lower()}/{version}")]


NOTICES = (
    ("MIT", "under the MIT License"),
    ("MIT", "under the terms of the MIT License"),
    ("MIT", "licensed under MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "under the Apache 2.0"),
    ("Apache-2.0", "licensed under Apache 2.0"),
    *_gnu("GPL-2.0", "General Public License", "GPL", "2"),
    *_gnu("GPL-3.0", "General Public License", "GPL", "3"),
    *_gnu("LGPL-2.1", "Lesser General Public License", "LGPL", "2.1"),
    *_gnu("LGPL-3.0", "Lesser General Public License", "LGPL", "3"),
    *_gnu("AGPL-3.0", "Affero General Public License", "AGPL", "3"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License v. 2.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    # Either number of clauses starts alike: only the last clause tells.
    ("BSD-2-Clause", _BSD),
    ("BSD-2-Clause", _BSD + _numbered(_BSD_CLAUSES[:2]) + _WARRANTY),
    ("BSD-3-Clause", _BSD + _numbered(_BSD_CLAUSES) + _WARRANTY),
    ("BSD-3-Clause", _BSD + "".join(_BSD_CLAUSES) + _WARRANTY),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("ISC", "under the ISC License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "released under the Unlicense"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial "
             "applications, and to alter it and redistribute it freely, subject to the following restrictions"),
    ("Zlib", "under the zlib License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("BSL-1.0", "Boost Software License - Version 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    *(notice for kind, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for version in ("3.0", "4.0") for notice in _creative_commons(kind, name, version)),
)
