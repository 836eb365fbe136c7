"""Licences are recognised by their published texts and notices, however these are wrapped."""

import textwrap

from citylens.llm.licenses import recognise_licenses

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:"""
BSD = """Copyright (c) The Regents of the University of California. All rights reserved. Redistribution and use in source and
binary forms, with or without modification, are permitted provided that the following conditions are met:"""
NAMES = """3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""
GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
TITLE = "GNU {}GENERAL PUBLIC LICENSE Version {} Everyone is permitted to copy and distribute verbatim copies. "

PUBLISHED = [
    (MIT, "MIT"), (BSD, "BSD-2-Clause"), (f"{BSD} {NAMES}", "BSD-3-Clause"), (f"{BSD} {ADVERTISING} {NAMES}", "BSD-4-Clause"),
    (ISC + ", provided that the above copyright notice and this permission notice appear in all copies.", "ISC"), (ISC + ".", "0BSD"),
    ("Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
     "and redistribute it freely, subject to the following restrictions:", "Zlib"),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
     "accompanying documentation covered by this license (the \"Software\") to use it", "BSL-1.0"),
    ("Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", "Apache-2.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy", "MPL-2.0"),
    ("Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE "
     "(\"AGREEMENT\").", "EPL-2.0"),
    ("Creative Commons Legal Code CC0 1.0 Universal", "CC0-1.0"),
    ("You agree to be bound by the terms and conditions of this Creative Commons Attribution-ShareAlike 4.0 International "
     "Public License", "CC-BY-SA-4.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    (GNU.format("", 3), "GPL-3.0-or-later"), (GNU.format("", 2), "GPL-2.0-or-later"), (GNU.format("Lesser ", 2.1), "LGPL-2.1-or-later"),
    (GNU.format("Lesser ", 3), "LGPL-3.0-or-later"), (GNU.format("Affero ", 3), "AGPL-3.0-or-later"),
    ("This Font Software is licensed under the SIL Open Font License, Version 1.1. This license is copied below: SIL OPEN FONT "
     "LICENSE Version 1.1 - 26 February 2007", "OFL-1.1"),
    ("Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, "
     "Version 1.3 or any later version published by the Free Software Foundation;", "GFDL-1.3-or-later"),
    ("GNU Free Documentation License Version 1.2, November 2002 Copyright (C) 2000,2001,2002", "GFDL-1.2"),
    ("EUROPEAN UNION PUBLIC LICENCE v. 1.2 EUPL © the European Union 2007, 2016", "EUPL-1.2"),
    ("The Artistic License 2.0 Copyright (c) 2000-2006, The Perl Foundation.", "Artistic-2.0"),
    ("Creative Commons Legal Code Attribution-ShareAlike 3.0 Unported", "CC-BY-SA-3.0"),
    (TITLE.format("", "3, 29 June 2007") + GNU.format("", 3), "GPL-3.0"), (TITLE.format("", "2, June 1991"), "GPL-2.0"),
    (TITLE.format("LESSER ", "3, 29 June 2007"), "LGPL-3.0"), (TITLE.format("AFFERO ", "3, 19 November 2007"), "AGPL-3.0"),
]
STATED = [
    ("This software is released under the MIT License.", ["MIT"]), ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"]),
    ("// SPDX-License-Identifier: LGPL-3.0+", ["LGPL-3.0-or-later"]), ("SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
    ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
    ("Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
    ("License: CC BY-SA 3.0", ["CC-BY-SA-3.0"]), ("Released under CC BY 2.5.", ["CC-BY-2.5"]),
    ("The fonts are available under the SIL Open Font License.", ["OFL-1.1"]), ("Released under the GNU Free Documentation License.", ["GFDL"]),
    ("SPDX-License-Identifier: EUPL-1.2", ["EUPL-1.2"]), ("Distributed under the EUPL.", ["EUPL"]),
    ("Released under the Artistic License 2.0.", ["Artistic-2.0"]), ("It is distributed under the Artistic License.", ["Artistic"]),
    ("This package is released under a BSD-style license.", ["BSD"]), ("Distributed under the GNU GPL.", ["GPL"]),
    ("This code is MIT licensed.", ["MIT"]), ("The zlib wrapper is MIT-licensed.", ["MIT"]), ("This code is not MIT licensed.", []),
    ("It is not released under the MIT License.", []), ("It was about code under an MIT license.", []),
]


def test_published_texts_and_short_statements(spark):
    cases = [(text, [name]) for text, name in PUBLISHED] + STATED
    rows, expected = [], {}
    for text, names in cases:
        for width, mark in ((10_000, ""), (72, " * "), (28, "# ")):
            expected[len(rows)] = names
            rows.append((len(rows), "Some words before.\n" + textwrap.indent(textwrap.fill(" ".join(text.split()), width), mark)))
    got = recognise_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licenses for r in got} == expected


def test_odd_tables(spark):
    """Repeated rows, clashing columns, null and very long texts; no rows at all."""
    long = "plain words " * 200_000 + "\nThis code is MIT licensed."
    rows = [(1, long, "x", 0), (1, long, "x", 0), (None, "License: BSD", None, 1), (2, None, "y", 2), (3, "", "y", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses string, sentence_ids int")
    got = sorted((str(r.doc_id), r.licenses) for r in recognise_licenses(docs).collect())
    assert got == [("1", ["MIT"]), ("1", ["MIT"]), ("2", []), ("3", []), ("None", ["BSD"])]
    assert recognise_licenses(docs.limit(0)).collect() == []
