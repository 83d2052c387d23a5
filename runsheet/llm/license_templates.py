"""Notice and standard clause templates used to detect common licenses."""

from pyspark.sql import DataFrame, SparkSession

from runsheet.functions.syntax import literal

# Ordered from least to most restrictive.
TERMS = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# The text below is taken from the licenses and the notices that their stewards recommend.
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    'and associated documentation files (the "Software"), to deal in the Software without '
    "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
    "distribute, sublicense, and/or sell copies of the Software"
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted, provided that the above copyright notice and this permission "
    "notice appear in all copies."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
    "except in compliance with the License."
)
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_GNU = (
    "you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation, either version {version} of the License"
)
_UNLICENSE = "This is free and unencumbered software released into the public domain."

_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

# Each entry is (license, family, terms, template texts).
LICENSES = (
    ("CC0-1.0", "CC", "public_domain", ("CC0 1.0 Universal",)),
    ("Unlicense", "Unlicense", "public_domain", (_UNLICENSE,)),
    (
        "MIT",
        "MIT",
        "permissive",
        ("under the MIT License", "terms of the MIT License", _MIT),
    ),
    ("ISC", "ISC", "permissive", ("under the ISC License", _ISC)),
    ("BSD-2-Clause", "BSD", "permissive", ("BSD 2-Clause License", _BSD)),
    (
        "BSD-3-Clause",
        "BSD",
        "permissive",
        ("BSD 3-Clause License", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    ),
    (
        "Apache-2.0",
        "Apache",
        "permissive",
        ("Apache License, Version 2.0", "Apache License 2.0", _APACHE),
    ),
    (
        "MPL-2.0",
        "Mozilla",
        "copyleft",
        ("Mozilla Public License Version 2.0", _MOZILLA),
    ),
    *(
        (
            license_id,
            "GNU",
            "copyleft",
            (f"GNU {name}, version {version}", _GNU.format(name=name, version=version)),
        )
        for license_id, name, version in _GNU_LICENSES
    ),
    *(
        (
            f"CC-{code}-{version}",
            "CC",
            terms,
            (f"CC {code} {version}", f"Creative Commons {name} {version}"),
        )
        for code, name, terms in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
    ),
    ("All-Rights-Reserved", "Reserved", "proprietary", ("All rights reserved",)),
)


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return ``license``, ``family``, ``terms`` and ``text`` for each template in ``LICENSES``."""
    rows = ", ".join(
        f"({', '.join(map(literal, (*metadata, text)))})"
        for *metadata, texts in LICENSES
        for text in texts
    )
    return spark.sql(
        f"SELECT * FROM VALUES {rows} AS templates(license, family, terms, text)"
    )
