"""Default templates for license detection: short notices, standard headers and grant clauses."""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class LicenseTemplate(NamedTuple):
    """Reference text that indicates a license. ``license`` holds the SPDX id."""

    name: str
    license: str
    terms: str
    text: str


def _build_templates(
    license_id: str, terms: str, **texts: str
) -> list[LicenseTemplate]:
    return [
        LicenseTemplate(f"{license_id}/{variant}", license_id, terms, text)
        for variant, text in texts.items()
    ]


def _build_gnu_templates(
    license_id: str, terms: str, title: str, version: str
) -> list[LicenseTemplate]:
    return _build_templates(
        license_id,
        terms,
        notice=f"GNU {title}, version {version}",
        header=f"you can redistribute it and/or modify it under the terms of the GNU {title} as published by the "
        f"Free Software Foundation, either version {version} of the License",
    )


def _build_creative_commons_templates(
    code: str, terms: str, title: str
) -> list[LicenseTemplate]:
    return [
        template
        for version in ("3.0", "4.0")
        for template in _build_templates(
            f"CC-{code}-{version}",
            terms,
            notice=f"CC {code} {version}",
            title=f"Creative Commons {title} {version}",
        )
    ]


_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

TEMPLATES = (
    *_build_templates(
        "MIT",
        "permissive",
        notice="under the MIT License",
        tag="SPDX-License-Identifier: MIT",
        grant="Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    *_build_templates(
        "Apache-2.0",
        "permissive",
        notice="Apache License, Version 2.0",
        tag="SPDX-License-Identifier: Apache-2.0",
        header='Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    *_build_templates(
        "BSD-2-Clause", "permissive", notice="BSD 2-Clause", grant=_BSD_CLAUSES
    ),
    *_build_templates(
        "BSD-3-Clause",
        "permissive",
        notice="BSD 3-Clause",
        grant=f"{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission.",
    ),
    *_build_templates(
        "ISC",
        "permissive",
        notice="under the ISC License",
        grant="Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    *_build_templates(
        "MPL-2.0",
        "weak_copyleft",
        notice="Mozilla Public License 2.0",
        header="This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *_build_gnu_templates("GPL-2.0", "copyleft", "General Public License", "2"),
    *_build_gnu_templates("GPL-3.0", "copyleft", "General Public License", "3"),
    *_build_gnu_templates("AGPL-3.0", "copyleft", "Affero General Public License", "3"),
    *_build_gnu_templates(
        "LGPL-2.1", "weak_copyleft", "Lesser General Public License", "2.1"
    ),
    *_build_gnu_templates(
        "LGPL-3.0", "weak_copyleft", "Lesser General Public License", "3"
    ),
    *_build_creative_commons_templates("BY", "permissive", "Attribution"),
    *_build_creative_commons_templates("BY-SA", "copyleft", "Attribution-ShareAlike"),
    *_build_creative_commons_templates(
        "BY-ND", "no_derivatives", "Attribution-NoDerivatives"
    ),
    *_build_creative_commons_templates(
        "BY-NC", "non_commercial", "Attribution-NonCommercial"
    ),
    *_build_creative_commons_templates(
        "BY-NC-SA", "non_commercial", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "non_commercial", "Attribution-NonCommercial-NoDerivatives"
    ),
    *_build_templates("CC0-1.0", "public_domain", notice="CC0 1.0"),
    *_build_templates(
        "Unlicense",
        "public_domain",
        grant="This is free and unencumbered software released into the public domain.",
    ),
    *_build_templates(
        "LicenseRef-All-Rights-Reserved", "proprietary", notice="All rights reserved."
    ),
)
