"""Text templates for detecting common licenses. Matching ignores case and punctuation."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Excerpts from standard license texts and file headers, keyed by SPDX identifier and template name.
_PASSAGES = {
    ("MIT", "grant"): """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so""",
    ("Apache-2.0", "header"): """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ("BSD-2-Clause", "conditions"): """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met""",
    ("BSD-3-Clause", "endorsement"): """
        nor the names of its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission""",
    (
        "ISC",
        "grant",
    ): """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies""",
    ("MPL-2.0", "header"): """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at""",
    (
        "Unlicense",
        "grant",
    ): "This is free and unencumbered software released into the public domain",
    ("MIT", "notice"): "under the MIT License",
    ("Apache-2.0", "notice"): "under the Apache License, Version 2.0",
    ("BSD-2-Clause", "notice"): "under the BSD 2-Clause License",
    ("BSD-3-Clause", "notice"): "under the BSD 3-Clause License",
    ("CC0-1.0", "notice"): "CC0 1.0 Universal",
    ("LicenseRef-All-Rights-Reserved", "notice"): "All rights reserved",
}

# GNU licenses that share a header, as (short name, full name, version).
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_GNU_HEADER = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as
    published by the Free Software Foundation, either version {} of the License"""

# Creative Commons license codes and the conditions they abbreviate.
_CREATIVE_COMMONS_LICENSES = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
_CREATIVE_COMMONS_CONDITIONS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
}


def load_license_texts() -> dict[str, str]:
    """Load the standard license texts from the `license_texts` folder, keyed by SPDX identifier."""
    folder = resources.files(__package__) / "license_texts"
    names = sorted(file.name for file in folder.iterdir() if file.name.endswith(".txt"))
    return {
        name.removesuffix(".txt"): (folder / name).read_text(encoding="utf-8")
        for name in names
    }


def standard_template_rows() -> list[tuple[str, str, str]]:
    """Return the standard templates as (license, template, text) tuples."""
    rows = [(*key, text) for key, text in _PASSAGES.items()]
    for short_name, full_name, version in _GNU_LICENSES:
        rows.append((short_name, "header", _GNU_HEADER.format(full_name, version)))
        rows.append(
            (short_name, "notice", f"GNU {full_name} Public License, version {version}")
        )
    for code in _CREATIVE_COMMONS_LICENSES:
        conditions = "-".join(
            _CREATIVE_COMMONS_CONDITIONS[part] for part in code.split("-")
        )
        for version in ("3.0", "4.0"):
            rows.append((f"CC-{code}-{version}", "notice", f"CC {code} {version}"))
            rows.append(
                (
                    f"CC-{code}-{version}",
                    "name",
                    f"Creative Commons {conditions} {version}",
                )
            )
    return rows + [(name, "text", text) for name, text in load_license_texts().items()]


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return `standard_template_rows` as a DataFrame."""
    rows = (F.struct(*map(F.lit, row)) for row in standard_template_rows())
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*rows)))
        .toDF("license", "template", "text")
    )
