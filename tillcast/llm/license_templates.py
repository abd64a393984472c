"""Default templates for the license scan.

Each template pairs an SPDX identifier with a short notice or an excerpt of the license's public
standard text. A license may have several templates. Matching ignores case and punctuation.
"""

# GNU license identifiers mapped to the title and version used in their notices.
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-1.0": ("General", "1"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}
_GNU_NOTICES = (
    "GNU {} Public License, version {}",
    "you can redistribute it and/or modify it under the terms of the GNU {} Public License as"
    " published by the Free Software Foundation, either version {} of the License",
)

# Creative Commons license codes mapped to the terms in their titles.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

_BSD_CLAUSE = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted"
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ' and associated documentation files (the "Software"), to deal in the Software without'
    " restriction, including without limitation the rights to use, copy, modify, merge, publish,"
    " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
    " Software is furnished to do so"
)

_LICENSE_TEXTS = (
    ("0BSD", f'{_ISC_GRANT}. THE SOFTWARE IS PROVIDED "AS IS"'),
    ("AGPL-3.0", "GNU Affero General Public License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,'
        " either express or implied. See the License for the specific language governing"
        " permissions and limitations under the License.",
    ),
    ("BSD-2-Clause", f"{_BSD_CLAUSE} THIS SOFTWARE IS PROVIDED"),
    ("BSD-3-Clause", f"{_BSD_CLAUSE} Neither the name"),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission.",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("MIT", "under the MIT License"),
    ("MIT", f"{_MIT_GRANT}, subject to the following conditions"),
    ("MIT-0", "MIT No Attribution"),
    ("MIT-0", f'{_MIT_GRANT}. THE SOFTWARE IS PROVIDED "AS IS"'),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *[
        (spdx_id, notice.format(*title_and_version))
        for spdx_id, title_and_version in _GNU_LICENSES.items()
        for notice in _GNU_NOTICES
    ],
    *[
        (f"CC-{code}-{version}", f"{title} {version}")
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for version in ("3.0", "4.0")
        for title in (f"CC {code}", f"Creative Commons {terms}")
    ],
)

LICENSE_TEMPLATES = (
    *_LICENSE_TEXTS,
    *[
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in dict(_LICENSE_TEXTS)
    ],
)
