"""Supported license families and the notice text used to train the license classifier."""

from __future__ import annotations

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A license family with its usage ``terms``, known ``names`` and ``clauses`` from its standard text."""

    label: str
    terms: str
    names: tuple[str, ...]
    clauses: tuple[str, ...] = ()


# Ordered from least to most restrictive for use as training data.
TERMS = (
    "public-domain",
    "permissive",
    "share-alike",
    "no-derivatives",
    "non-commercial",
    "reserved",
)

FAMILIES = (
    LicenseFamily(
        "MIT",
        "permissive",
        (
            "MIT License",
            "Expat License",
            "License: MIT",
            "SPDX-License-Identifier: MIT",
        ),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ),
    ),
    LicenseFamily(
        "Apache",
        "permissive",
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "Apache Software License",
        ),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    LicenseFamily(
        "BSD",
        "permissive",
        ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ),
    ),
    LicenseFamily(
        "GPL",
        "share-alike",
        (
            "GNU General Public License",
            "GNU GPL",
            "GPL License",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
        ),
    ),
    LicenseFamily(
        "LGPL",
        "share-alike",
        (
            "GNU Lesser General Public License",
            "GNU LGPL",
            "LGPL License",
            "LGPL-2.1",
            "LGPL-3.0",
            "LGPLv3",
        ),
    ),
    LicenseFamily(
        "AGPL",
        "share-alike",
        ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
    ),
    LicenseFamily(
        "MPL", "share-alike", ("Mozilla Public License", "MPL-2.0", "MPL License")
    ),
    LicenseFamily(
        "CC-BY",
        "permissive",
        ("CC BY 4.0", "CC BY 3.0", "CC BY license", "Creative Commons Attribution"),
    ),
    LicenseFamily(
        "CC-BY-SA",
        "share-alike",
        ("CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"),
    ),
    LicenseFamily(
        "CC-BY-ND",
        "no-derivatives",
        ("CC BY-ND", "CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives"),
    ),
    LicenseFamily(
        "CC-BY-NC",
        "non-commercial",
        (
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
        ),
    ),
    LicenseFamily(
        "Public-domain",
        "public-domain",
        ("CC0", "CC0 1.0 Universal", "Unlicense"),
        ("released into the public domain", "dedicated to the public domain"),
    ),
    LicenseFamily(
        "Proprietary",
        "reserved",
        (),
        (
            "All rights reserved",
            "Todos los derechos reservados",
            "Tous droits réservés",
            "Alle Rechte vorbehalten",
            "Proprietary and confidential",
        ),
    ),
)

# Sentence templates with a placeholder for the license name.
NOTICE_TEMPLATES = (
    "{}",
    "Licensed under {}.",
    "Licensed under the {}, version 2 or later.",
    "Released under the {}.",
    "This work is licensed under the {}, version 3.",
    "This project is distributed under the terms of the {}; see the LICENSE file for details.",
    "Text is available under a {}; additional terms may apply.",
    "You can redistribute it and/or modify it under the terms of the {} as published.",
    "Use of this source code is governed by the {}.",
    "Copyright (c) 2020 the authors, {}",
)

# Examples for the unknown class: fictitious names for the templates, and license-like text that grants no license.
UNKNOWN_LICENSE_NAMES = (
    "Example License",
    "Example Public License",
    "Example Software License 2.0",
    "same license",
)
HARD_NEGATIVES = (
    "A driving license is required.",
    "The general public has rights.",
    "All seats are reserved.",
    "All rights have limits.",
    "They studied at MIT.",
    "Er kommt mit dem Zug.",
    "Configure the Apache web server, version 2.0.",
    "GNU tools also run on BSD.",
    "Mozilla makes software.",
    "Add me in cc by Friday.",
    "The domain is public.",
    "Creative work needs attribution.",
    "Alle Rechte und Pflichten.",
    "Todos los derechos humanos.",
)
