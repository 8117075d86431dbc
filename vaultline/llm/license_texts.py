"""What licences are recognised by: phrases, and the texts and notices that projects carry.

Words in braces tell a text from its relatives: without them it isn't that
licence, however much of the rest is there.
"""

#: Phrases that name a licence wherever their words stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_DISCLAIMER = """ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN
IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution."""

_GPL_NOTICE = """This program is free software; you can redistribute it and/or modify it under the terms of the {GNU General}
Public License as published by the Free Software Foundation; either version"""

_LGPL_NOTICE = """This library is free software; you can redistribute it and/or modify it under the terms of the GNU {Lesser}
General Public License as published by the Free Software Foundation; either version"""

_CC = "licensed under a {Creative Commons Attribution"

#: Texts by licence; one licence may have several.
TEMPLATES = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
     documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
     use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
     Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall
     be included in all copies or substantial portions of the Software."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
     granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd-2", f"{_BSD} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS {_DISCLAIMER}"),
    ("bsd-3", f"""{_BSD} {{Neither the name of}} the copyright holder nor the names of its contributors {{may be used to endorse}} or
     promote products derived from this software without specific prior written permission. {_DISCLAIMER}"""),
    ("apache-2", """Licensed under the Apache License, Version {2.0} (the "License"); you may not use this file except in compliance
     with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("gpl-2", "{GNU General Public License version 2}"),
    ("gpl-2", "{GNU General Public License v2}"),
    ("gpl-2", f"{_GPL_NOTICE} {{2 of the License}}"),
    ("gpl-3", "{GNU General Public License version 3}"),
    ("gpl-3", "{GNU General Public License v3}"),
    ("gpl-3", f"{_GPL_NOTICE} {{3 of the License}}"),
    ("lgpl-2.1", "{GNU Lesser General Public License version 2.1}"),
    ("lgpl-2.1", f"{_LGPL_NOTICE} {{2.1 of the License}}"),
    ("lgpl-3", "{GNU Lesser General Public License version 3}"),
    ("lgpl-3", f"{_LGPL_NOTICE} {{3 of the License}}"),
    ("agpl-3", "{GNU Affero General Public License version 3}"),
    ("mpl-1.1", "subject to the {Mozilla Public License Version 1.1}"),
    ("mpl-2", "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}"),
    ("mpl-2", "{Mozilla Public License Version 2.0}"),
    ("cc0", "licensed under {Creative Commons Zero}"),
    ("cc0", "{CC0 1.0 Universal}"),
    ("cc-by", f"{_CC}}}"),
    ("cc-by-sa", f"{_CC} ShareAlike}}"),
    ("cc-by-nd", f"{_CC} NoDerivatives}}"),
    ("cc-by-nc", f"{_CC} NonCommercial}}"),
    ("cc-by-nc-sa", f"{_CC} NonCommercial ShareAlike}}"),
    ("cc-by-nc-nd", f"{_CC} NonCommercial NoDerivatives}}"),
]
