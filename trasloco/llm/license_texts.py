"""License notices that are looked for in texts."""

#: Words that tell licenses apart, besides numbers: a notice is only found with its own and without any other of them.
TELLING = frozenset("affero apache artistic boost bsd cc cc0 eclipse isc lesser mit mozilla nc nd sa unlicense zlib".split())

GNU = {
    "GPL": ("General Public", ("1", "2", "3")),
    "LGPL": ("Lesser General Public", ("2.1", "3")),
    "AGPL": ("Affero General Public", ("3",)),
}
CREATIVE_COMMONS = [(kind, version) for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for version in ("1.0", "2.0", "2.5", "3.0", "4.0")]



def _gnu(words: str) -> tuple[str, str]:
    """Both usual wordings of a notice that names a GNU license."""
    return f"This work is licensed under the GNU {words}", f"Licensed under the GNU {words}"


#: Name of each notice and its wording, or several of them.
NOTICES = {
    **{f"CC-{kind}-{version}": f"Licensed under CC {kind} {version}" for kind, version in CREATIVE_COMMONS},
    **{
        f"{name}-{version if '.' in version else version + '.0'}": _gnu(f"{kind} License, version {version}")
        for name, (kind, versions) in GNU.items()
        for version in versions
    },
    **{name: _gnu(f"{kind} License") for name, (kind, _) in GNU.items()},
    "CC0-1.0": "Licensed under CC0 1.0",
    "Apache-1.1": "Licensed under the Apache License, Version 1.1",
    "EPL-1.0": "Licensed under the Eclipse Public License, Version 1.0",
    "EPL-2.0": "Licensed under the Eclipse Public License, Version 2.0",
    "MPL-1.1": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "Artistic-2.0": "Licensed under the Artistic License, Version 2.0",
    "BSD": "Released under the BSD License",
    "BSD-2-Clause": "Released under the BSD 2-Clause License",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "ISC": "Released under the ISC License",
    "Zlib": "Released under the zlib License",
    "Unlicense": "Released under the Unlicense",
    "Unlicense text": "This is free and unencumbered software released into the public domain.",
    "AGPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation"
    ),
    "LGPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation"
    ),
    "EPL-2.0 header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in "
        "writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either "
        "express or implied."
    ),
    "BSD conditions": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    ),
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation"
    ),
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        "Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software"
    ),
    "ISC permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies."
    ),
}
