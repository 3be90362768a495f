"""Default notice templates for the license scanner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm.documents import create_literal_table

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Maps each license (by SPDX identifier, if any) to its category and templates of its name or standard notice.
# Templates that differ only by version or suffix are kept short to avoid false matches between them.
NOTICES = {
    "CC0-1.0": ("public_domain", ["CC0 1.0"]),
    "Unlicense": (
        "public_domain",
        ["This is free and unencumbered software released into the public domain."],
    ),
    "MIT": (
        "permissive",
        [
            "under the MIT License",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
        ],
    ),
    "Apache-2.0": (
        "permissive",
        [
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "SPDX-License-Identifier: Apache-2.0",
        ],
    ),
    "BSD": (
        "permissive",
        [
            "BSD 2-Clause",
            "BSD 3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
        ],
    ),
    "ISC": (
        "permissive",
        [
            "under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted",
        ],
    ),
    "CC-BY-4.0": ("permissive", ["CC BY 4.0", "Creative Commons Attribution 4.0"]),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    ),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    ),
    "LGPL": ("copyleft", ["GNU Lesser General Public License"]),
    "GPL": ("copyleft", ["GNU General Public License as published"]),
    "GPL-2.0": (
        "copyleft",
        ["GNU General Public License, version 2", "License-Identifier: GPL-2.0"],
    ),
    "GPL-3.0": (
        "copyleft",
        ["GNU General Public License, version 3", "License-Identifier: GPL-3.0"],
    ),
    "AGPL": ("copyleft", ["GNU Affero General Public License"]),
    "GFDL": ("copyleft", ["GNU Free Documentation License"]),
    "CC-BY-NC-4.0": (
        "restricted",
        ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        ["CC BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike 4.0"],
    ),
    "CC-BY-NC-ND-4.0": (
        "restricted",
        ["CC BY-NC-ND 4.0", "Attribution-NonCommercial-NoDerivatives 4.0"],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    ),
    "All-Rights-Reserved": ("proprietary", ["All rights reserved"]),
}


def load_standard_notices(spark: SparkSession) -> DataFrame:
    """Return :data:`NOTICES` as a DataFrame with ``license``, ``category`` and ``text`` columns."""
    rows = [
        (license_id, category, template)
        for license_id, (category, templates) in NOTICES.items()
        for template in templates
    ]
    return create_literal_table(spark, rows, ["license", "category", "text"])
