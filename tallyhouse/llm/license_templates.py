"""Notice and full-text templates for the license scanner. ``license_texts`` contains the full texts as published."""

from dataclasses import dataclass
from importlib.resources import files
from importlib.resources.abc import Traversable


@dataclass(frozen=True)
class Template:
    """A license's SPDX identifier and one variant of its notice. Phrases in ``{{braces}}`` are required for a match."""

    license: str
    text: str


# Matches the tag that introduces an SPDX license expression, rather than a specific license.
SPDX_TAG = Template("SPDX-License-Identifier", "{{SPDX-License-Identifier}}")

# Codes and full names of the six Creative Commons licenses.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# License names as they appear in notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ["{{MIT}} License"],
    "ISC": ["{{ISC}} License"],
    "BSD-2-Clause": ["{{BSD 2}}-Clause License"],
    "BSD-3-Clause": ["{{BSD 3}}-Clause License"],
    "Apache-2.0": ["{{Apache}} License, Version {{2}}.0", "{{Apache 2}}.0 License"],
    "MPL-2.0": ["{{Mozilla}} Public License, Version {{2}}.0"],
    "GPL-2.0": ["{{GNU General}} Public License, version {{2}}"],
    "GPL-3.0": ["{{GNU General}} Public License, version {{3}}"],
    "LGPL-2.0": ["{{GNU Library General}} Public License, version {{2}}"],
    "LGPL-2.1": ["{{GNU Lesser General}} Public License, version {{2.1}}"],
    "LGPL-3.0": ["{{GNU Lesser General}} Public License, version {{3}}"],
    "AGPL-3.0": ["{{GNU Affero General}} Public License, version {{3}}"],
    "CC0-1.0": ["{{CC0}} 1.0"],
} | {
    f"CC-{code}-4.0": [
        "{{CC %s 4}}.0" % code,
        "Creative {{Commons %s 4}}.0 International License" % full_name,
    ]
    for code, full_name in _CREATIVE_COMMONS_VARIANTS.items()
}

# License grants and file headers in their official wording.
_MIT_GRANT = """
Permission is hereby granted, {{free of charge}}, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose {{with or without fee}} is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_BSD_GRANT = """
{{Redistribution and use}} in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to {{endorse or promote}}
products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
Licensed under the {{Apache License, Version 2.0}} (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the {{Mozilla Public License, v. 2.0}}. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU %s}} Public License
as published by the Free Software Foundation, either {{version %s}} of the License, or (at your option) any later
version.
"""
_UNLICENSE_GRANT = """
This is free and {{unencumbered software}} released into the public domain. Anyone is free to copy, modify, publish,
use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""
_CREATIVE_COMMONS_GRANT = """
By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this
Creative {{Commons %s 4.0}} International Public License ("Public License"). To the extent this Public License may be
interpreted as a contract, You are granted the Licensed Rights in consideration of Your acceptance of these terms and
conditions
"""
_ALL_RIGHTS_RESERVED = "{{All rights reserved}}"
# The text after this marker explains how to apply the license, and many copies omit it.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_GPL_3_SELF_REFERENCE = "refers to version 3 of the GNU General"


def read_license_texts(directory: Traversable) -> list[Template]:
    """Load a template from the license terms in each ``<identifier>.txt`` file in a directory."""
    paths = sorted(
        (path for path in directory.iterdir() if path.name.endswith(".txt")),
        key=lambda path: path.name,
    )
    return [
        Template(
            path.name[:-4], path.read_text(encoding="utf-8").partition(_END_OF_TERMS)[0]
        )
        for path in paths
    ]


def _load_full_license_templates() -> list[Template]:
    """Load the full-text templates. GPL and AGPL differ by one section, so each requires its own name to match."""
    texts = {
        template.license: template.text
        for template in read_license_texts(files(__package__) / "license_texts")
    }
    texts["GPL-3.0"] = gpl_text = texts["GPL-3.0"].replace(
        _GPL_3_SELF_REFERENCE, "{{%s}}" % _GPL_3_SELF_REFERENCE
    )
    texts["AGPL-3.0"] = gpl_text[gpl_text.index("TERMS AND CONDITIONS") :].replace(
        "General}}", "Affero General}}"
    )
    return [Template(*item) for item in texts.items()]


def _build_short_notice_templates() -> list[Template]:
    """Build one-line notice templates. The word "under" is required, to distinguish a notice from a mere mention."""
    return [
        Template(
            license_id,
            verb + " {{under}} " + ("" if name.startswith("{{CC") else "the ") + name,
        )
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
        for verb in ("Licensed", "Released", "Distributed", "Available")
    ]


DEFAULT_TEMPLATES = (
    *_build_short_notice_templates(),
    Template("LicenseRef-All-Rights-Reserved", _ALL_RIGHTS_RESERVED),
    Template("MIT", _MIT_GRANT),
    Template("ISC", _ISC_GRANT),
    # BSD licenses usually start with "All rights reserved", which should not be reported as a separate notice.
    *(
        Template("BSD-2-Clause", prefix + _BSD_GRANT)
        for prefix in ("", _ALL_RIGHTS_RESERVED)
    ),
    *(
        Template("BSD-3-Clause", prefix + _BSD_GRANT + _BSD_THIRD_CLAUSE)
        for prefix in ("", _ALL_RIGHTS_RESERVED)
    ),
    Template("Apache-2.0", _APACHE_HEADER),
    Template("MPL-2.0", _MOZILLA_HEADER),
    Template("GPL-2.0", _GNU_HEADER % ("General", "2")),
    Template("GPL-3.0", _GNU_HEADER % ("General", "3")),
    Template("LGPL-2.0", _GNU_HEADER % ("Library General", "2")),
    Template("LGPL-2.1", _GNU_HEADER % ("Lesser General", "2.1")),
    Template("LGPL-3.0", _GNU_HEADER % ("Lesser General", "3")),
    Template("AGPL-3.0", _GNU_HEADER % ("Affero General", "3")),
    Template("Unlicense", _UNLICENSE_GRANT),
    *(
        Template(f"CC-{code}-4.0", _CREATIVE_COMMONS_GRANT % full_name)
        for code, full_name in _CREATIVE_COMMONS_VARIANTS.items()
    ),
    *_load_full_license_templates(),
)
