"""Licence families on made-up documents that state them, or nearly."""

from revgraph.llm.licences import NOTICES, SPDX_IDS, fitted_licences, stated_licences, trained_licences

FILLER = "the of and to in that was with for on as by at from this have are not but had".split()
PLAIN = [" ".join(FILLER[(k * i) % 20] for i in range(1, 30)) + "." for k in range(300)]


def test_families(spark):
    plain = [(100 + k, text, None) for k, text in enumerate(PLAIN)]
    stated = [(k, f"Some text here.\n  {notices[0].upper()}\nmore text", None) for k, notices in enumerate(NOTICES.values())]
    odd = [(50, None, None), (51, "", None), (52, "a licence\nunder the\nversion 2", None), (None, "Released under the MIT License.", None),
           (53, "x " * 100_000 + "\nReleased under the MIT License. Licensed under CC BY 4.0", None),
           (54, "Released under the\nMIT License", None)]
    docs = spark.createDataFrame(plain + stated + odd, "doc_id long, text string, licences string")
    got = {r.doc_id: r for r in stated_licences(docs, trained_licences(docs)).collect()}
    for k, family in enumerate(NOTICES):
        assert got[k].licences == [family]
    assert all(not got[k].licences for k, _, _ in plain)
    assert [got[k].n_paragraphs for k in (50, 51, 52)] == [0, 0, 0]
    assert got[None].licences == ["MIT"]
    assert got[53].licences == ["CC-BY", "MIT"]
    assert got[54].licences == ["MIT"]


#: Made up for the test: headers as source files wrap them.
WRAPPED = {
    "GPL": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
    "LGPL": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""",
    "AGPL": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License.""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a
copy of this software and associated documentation files (the "Software")""",
    "Apache": """// Licensed under the Apache License, Version 2.0 (the "License");
// you may not use this file except in compliance with the License.""",
}


def test_wrapped_notices(spark):
    docs = spark.createDataFrame([(k, f"Some code\n\n{t}\n\nmore") for k, t in enumerate(WRAPPED.values())], "doc_id long, text string")
    got = {r.doc_id: r for r in stated_licences(docs, fitted_licences(PLAIN)).collect()}
    assert [got[k].licences for k in range(len(WRAPPED))] == [[family] for family in WRAPPED]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert stated_licences(docs, trained_licences(docs)).count() == 0


def test_several_licences_without_line_breaks(spark):
    texts = [
        "Dual-licensed under the MIT License or the Apache License, Version 2.0",
        "The code is " + "long " * 500 + "Released under the BSD License. " + "word " * 500 + "Text is licensed under CC BY-SA 4.0",
        "Licensed under CC BY-NC 4.0",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licences for r in stated_licences(docs, fitted_licences(PLAIN)).collect()}
    assert got == {0: ["Apache", "MIT"], 1: ["BSD", "CC-BY-SA"], 2: ["CC-BY-NC"]}


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licences for r in stated_licences(docs, fitted_licences(PLAIN)).collect()}
    return [got[k] for k in range(len(texts))]


def test_short_notices_name_their_own_licence(spark):
    texts = {
        "SPDX-License-Identifier: GPL-2.0-only": "GPL",
        "SPDX-License-Identifier: LGPL-3.0-or-later": "LGPL",
        "Licensed under the GNU General Public License": "GPL",
        "License: MIT": "MIT",
        "Licensed under CC BY 3.0": "CC-BY",
    }
    texts |= {f"# SPDX-License-Identifier: {spdx}": family for family, ids in SPDX_IDS.items() for spdx in ids}
    assert found(spark, texts) == [[family] for family in texts.values()]


def test_other_licences_stay_unknown(spark):
    others = ["EPL-2.0", "ISC", "EUPL-1.2", "Artistic-2.0", "CDDL-1.0", "CC-BY-ND-4.0", "CC-BY-NC-SA-4.0", "Unlicense"]
    texts = [f"SPDX-License-Identifier: {spdx}" for spdx in others] + [
        "Licensed under CC BY-ND 4.0",
        "Licensed under the Eclipse Public License, version 2.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Permission is granted to copy this document under the terms of the GNU Free Documentation License",
    ]
    assert found(spark, texts) == [[]] * len(texts)
