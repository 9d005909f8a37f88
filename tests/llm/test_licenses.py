"""Licence notices as they stand in files.  All files are made up for the tests."""

import math
import re
from collections import Counter

import pytest

from ledgerline.llm import license_scan

APACHE = """/*
 * Copyright 2020 Jane Doe
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 */
package doe;"""
BSD = """# Copyright (c) 2019, Jane Doe. All rights reserved.
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
import os"""
MIT = """// Copyright (c) 2021 Jane Doe
//
// Permission is hereby granted, free of charge, to any person obtaining a copy
// of this software and associated documentation files (the "Software"), to deal
// in the Software without restriction, including without limitation the rights
// to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
// copies of the Software, and to permit persons to whom the Software is
// furnished to do so, subject to the following conditions:
int main() { return 0; }"""
GPL = """                    GNU GENERAL PUBLIC LICENSE
                       Version 2, June 1991

 Copyright (C) 1989, 1991 Free Software Foundation, Inc.
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.
"""
CASES = {
    "spdx.py": ("# SPDX-License-Identifier: Apache-2.0\nx = 1", "Apache-2.0"),
    "spdx.c": ("/* SPDX-License-Identifier: (GPL-2.0+ OR MIT) */\n" + BSD, "(GPL-2.0+ OR MIT)"),
    "a.java": (APACHE, "Apache-2.0"),
    "b.py": (BSD, "BSD-3-Clause"),
    "c.c": (MIT, "MIT"),
    "windows.c": (MIT.replace("\n", "\r\n"), "MIT"),
    "gpl/COPYING": (GPL, "GPL-2.0"),
    "gpl/src/main.c": ("int main;", "GPL-2.0"),
    "two/LICENSE": ("Copyright 2018 Jane Doe\n\n" + license_scan.BSD_CONDITIONS, "BSD-2-Clause"),
    "three/LICENSE": ("Copyright 2018 Jane Doe\n\n" + license_scan.BSD_CONDITIONS + license_scan.BSD_NAMES, "BSD-3-Clause"),
    "own.txt": ("A story.\nCopyright. All rights reserved.\nThe end.", "Proprietary"),
    "prose.txt": ("He lost the license to drive a lorry in the spring, and walked home along the river since then.", None),
    "empty.txt": ("", None),
    "null.txt": (None, None),
    "long.txt": ("word " * 50_000 + "\nReleased under the MIT License.\n" + "tail " * 50_000, "MIT"),
}


def test_usual_headers_and_licence_files(spark):
    rows = [(path, text, "x", 1) for path, (text, _) in CASES.items()]
    files = spark.createDataFrame(rows + rows[:3] + [(None, "no notice", "x", 1)], "path string, text string, own string, near int")
    found = license_scan.scan_licenses(files, license_scan.license_templates(spark))
    assert found.columns == ["path", "own", "near", "license_id", "similarity", "license_from"]
    found = found.collect()
    assert len(found) == len(rows) + 4
    assert {row.path: row.license_id for row in found} == {None: None} | {path: name for path, (_, name) in CASES.items()}
    assert {row.license_from for row in found if row.path == "gpl/src/main.c"} == {"/gpl"}


def test_an_empty_table_has_no_licences(spark):
    files = spark.createDataFrame([], "path string, text string")
    assert license_scan.scan_licenses(files, license_scan.license_templates(spark)).count() == 0


def test_every_template_would_be_compared():
    assert all(re.search(license_scan.NOTICE, text) for _, text in license_scan.TEMPLATES)


def test_similarity_equals_a_plain_computation(spark):
    texts = [APACHE, BSD, MIT, GPL, "Released under the MIT License, or so.", "copyright", "Licensed under CC BY-SA 4.0"]
    notices = spark.createDataFrame([(str(n), text) for n, text in enumerate(texts)], "digest string, notice string")
    found = license_scan.match_notices(notices, license_scan.license_templates(spark), 0.3).collect()

    def terms(text):
        return Counter(re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", text.lower()))

    held = [terms(text) for text in texts]
    known = [(name, terms(text)) for name, text in license_scan.TEMPLATES]
    holders = Counter(term for bag in held + [bag for _, bag in known] for term in bag)
    weigh = [{term: n * (1 + math.log((len(held) + len(known)) / holders[term])) for term, n in bag.items()}
             for bag in held + [bag for _, bag in known]]

    def cosine(a, b):
        return sum(a[t] * b.get(t, 0) for t in a) / math.hypot(*a.values()) / math.hypot(*b.values())

    expected = {}
    for n in range(len(texts)):
        similar, name = max((cosine(weigh[n], weigh[len(held) + k]), name) for k, (name, _) in enumerate(known))
        if similar >= 0.3:
            expected[str(n)] = (name, pytest.approx(similar))
    assert {row.digest: (row.license_id, row.similarity) for row in found} == expected
