"""Notices of common licences, by label.

``BASE`` phrases name a licence by themselves. ``NOTICES`` are the notices and
grants that licences ask to be put into a work. ``TELLING`` has the words that
tell the licences of one family apart.
"""


def _creative_commons(short: str, name: str) -> list[str]:
    return [f"licensed under CC BY{short} 4.0", f"licensed under a Creative Commons Attribution{name} 4.0 International License"]


def _gnu(name: str, version: str) -> list[str]:
    free = "This program is free software: you can redistribute it and/or modify it under the terms of"
    return [
        f"licensed under the GNU {name}, version {version}",
        f"{free} the GNU {name} as published by the Free Software Foundation, either version {version} of the License, "
        "or (at your option) any later version.",
        f"{free} the GNU {name} version {version} as published by the Free Software Foundation.",
        f"{free} version {version} of the GNU {name} as published by the Free Software Foundation.",
    ]


#: One or two words of a text and what they stand for, by a part of the labels they matter to; the first such part counts.
_GNU = {"lesser general": "lesser", "library general": "lesser", "affero general": "affero"}
TELLING = {
    "cc-by": {
        "nc": "nc", "noncommercial": "nc", "non commercial": "nc", "sa": "sa", "sharealike": "sa", "share alike": "sa",
        "nd": "nd", "noderivatives": "nd", "no derivatives": "nd", "noderivs": "nd", "no derivs": "nd",
    },
    "lgpl": {**_GNU, "2 1": "2.1"},
    "gpl": _GNU,
}

BASE = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ],
    "agpl-3.0": _gnu("Affero General Public License", "3"),
    "cc-by-4.0": _creative_commons("", ""),
    "cc-by-nc-4.0": _creative_commons("-NC", "-NonCommercial"),
    "cc-by-nc-nd-4.0": _creative_commons("-NC-ND", "-NonCommercial-NoDerivatives"),
    "cc-by-nc-sa-4.0": _creative_commons("-NC-SA", "-NonCommercial-ShareAlike"),
    "cc-by-nd-4.0": _creative_commons("-ND", "-NoDerivatives"),
    "cc-by-sa-4.0": _creative_commons("-SA", "-ShareAlike"),
    "gpl-2.0": _gnu("General Public License", "2"),
    "gpl-3.0": _gnu("General Public License", "3"),
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "lgpl-2.0": [*_gnu("Library General Public License", "2"), *_gnu("Lesser General Public License", "2")],
    "lgpl-2.1": _gnu("Lesser General Public License", "2.1"),
    "lgpl-3.0": _gnu("Lesser General Public License", "3"),
    "mit": [
        "licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so.",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "public-domain": ["This is free and unencumbered software released into the public domain."],
}
