"""Wording of license notices and texts, by SPDX name.

Words in braces must be there for a match: they tell licenses and versions apart that otherwise read alike.
"""

# The wording of the licenses themselves, and of the headers that their authors ask for.
TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
     documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
     to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
     whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
     notice shall be included in all copies or substantial portions of the Software."""),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
     granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
     the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
     conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
     list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
     the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
     conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
     list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
     3. {Neither} the {name} of the copyright holder nor the names of its contributors may be used to {endorse} or promote products
     derived from this software without specific prior written permission."""),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
     with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
     distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
FREE_SOFTWARE = """This {kind} is free software: you can redistribute it and/or modify it under the terms of the GNU {family} Public License
 as published by the Free Software Foundation, either version {{{version}}} of the License, or (at your option) any later version."""
GNU = [("GPL", "General", "2"), ("GPL", "General", "3"), ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")]
CREATIVE_COMMONS = {"": "", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives", "NC-SA": "NonCommercial-ShareAlike", "NC-ND": "NonCommercial-NoDerivatives"}


def notices() -> list[tuple[str, str]]:
    """License names with the wording that announces them."""
    found = [*TEXTS, ("MIT", "Released under the {MIT} License"), ("MIT", "{MIT} License"),
             ("Apache-2.0", "Licensed under the {Apache} License, Version {2}.0"), ("Apache-2.0", "{Apache} License {2}.0"),
             ("CC0-1.0", "{CC0} {1}.0"), ("LGPL-2.1", "GNU {Lesser} General Public License, version {2}.{1}")]
    for short, family, version in GNU:
        needed = " ".join(f"{{{w}}}" for w in family.split())
        found += [(f"{short}-{version}.0", FREE_SOFTWARE.format(kind="program", family=needed, version=version)),
                  (f"{short}-{version}.0", f"This work is licensed under the GNU {needed} Public License, version {{{version}}}"),
                  (f"{short}-{version}.0", f"GNU {needed} Public License, version {{{version}}}"),
                  (f"{short}-{version}.0", f"{{{short}v{version}}} License"), (f"{short}-{version}.0", f"{{{short}}} {{{version}}}.0")]
    for terms, long in CREATIVE_COMMONS.items():
        for version in "34":
            name = "-".join(["CC-BY", *filter(None, [terms]), f"{version}.0"])
            parts = lambda words: "".join(f"-{{{w}}}" for w in words.split("-") if w)
            found += [(name, f"Licensed under CC {{BY}}{parts(terms)} {{{version}}}.0"), (name, f"CC {{BY}}{parts(terms)} {{{version}}}.0"),
                      (name, f"Creative Commons {{Attribution}}{parts(long)} {{{version}}}.0")]
    return found
