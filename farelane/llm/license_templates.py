"""Text templates for license detection: common license names and excerpts from their texts."""

# Common phrasings of a license notice.
LICENSE_PHRASINGS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Available under the terms of {}",
    "This work is licensed under {}",
    "This project is published under {}",
    "Use of this source code is governed by {}",
    "You can redistribute it and/or modify it under the terms of {}",
)

# Common names for each license family.
LICENSE_NAMES = {
    "MIT": ("the MIT License", "the MIT licence", "an MIT-style license"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "Apache-2.0",
    ),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ),
    "MPL": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Lesser General Public License, version 3",
        "the GNU LGPL",
    ),
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU Affero General Public License, version 3",
        "the GNU AGPL",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
}

# SPDX tags and well-known excerpts from the license texts.
LICENSE_PASSAGES = {
    "MIT": (
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    "Apache": (
        "SPDX-License-Identifier: Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS',
    ),
    "BSD": (
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "MPL": (
        "SPDX-License-Identifier: MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "GPL": (
        "SPDX-License-Identifier: GPL",
        "You should have received a copy of the GNU General Public License",
    ),
    "LGPL": (
        "SPDX-License-Identifier: LGPL",
        "You should have received a copy of the GNU Lesser General Public License",
    ),
    "AGPL": (
        "SPDX-License-Identifier: AGPL",
        "You should have received a copy of the GNU Affero General Public License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work has been dedicated to the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
    ),
}


def build_license_templates() -> dict[str, list[str]]:
    """Map each license family to its passages and every combination of phrasing and name."""
    return {
        family: [
            *LICENSE_PASSAGES.get(family, ()),
            *(
                phrasing.format(name)
                for phrasing in LICENSE_PHRASINGS
                for name in LICENSE_NAMES.get(family, ())
            ),
        ]
        for family in LICENSE_NAMES | LICENSE_PASSAGES
    }
