"""Licences of files: from their own notices, or inherited from the nearest directory with a licence file.

Lines, paragraphs and whole notices are compared with templates by the cosine of sparse TF-IDF vectors.  Equal notices
are compared once, however many files carry them.  Files without a notice look up their ancestor directories by joins
on paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

SIMILAR = 0.6
# What a line or paragraph must hold to be compared.  Every template holds one of these words too.
NOTICE = (r"(?i)licen[sc]e|copyright|spdx|rights reserved|redistribut|public domain|hereby granted"
          r"|prior written permission")
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"
# A declared identifier, or several joined by AND, OR and WITH.
SPDX = (r"(?i)SPDX-License-Identifier:[ \t]*"
        r"(\(*[\w.+-]*\w\+?\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]*\w\+?\)*)*)")
COMMENT = r"[ \t]*(?://+|/\*+|\*+/?|#+|--+|;+|%+|<!--)"
# Reserves all rights and names no licence, so any licence found beside it counts before it.
UNLICENSED = "Proprietary"

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution.")
BSD_NAMES = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")
GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published "
    "by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.")

# Usual notices of common licences: short statements, titles of licence files, and the passages that grant the rights.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
            "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-3.0", GNU_NOTICE.format("General Public License", 3)),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-2.0", GNU_NOTICE.format("General Public License", 2)),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", GNU_NOTICE.format("Lesser General Public License", 3)),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-2.1", GNU_NOTICE.format("Lesser General Public License", 2.1)),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("AGPL-3.0", GNU_NOTICE.format("Affero General Public License", 3)),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_NAMES),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    (UNLICENSED, "Copyright. All rights reserved."),
]


def license_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TEMPLATES, "license_id string, text string")


def _terms(text: Column) -> Column:
    """Lower-case words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def _directory(path: Column) -> Column:
    """What comes before the last slash; the top directory is the empty string."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def notices_of(text: Column) -> Column:
    """The parts of a text that may state its licence: lines, paragraphs, and all such paragraphs together.

    Comment marks are left out.  A paragraph ends at an empty line and where comment lines end.
    """
    apart = F.regexp_replace(text, rf"(?m)^({COMMENT}[^\n]*)\n(?!{COMMENT})", "$1\n\n")
    plain = F.regexp_replace(apart, rf"(?m)^{COMMENT}|(?:\*/|-->)[ \t\r]*$", "")
    lines = F.filter(F.split(plain, "\n"), lambda part: part.rlike(NOTICE))
    paragraphs = F.filter(F.split(plain, r"\n[ \t\r]*\n"), lambda part: part.rlike(NOTICE))
    return F.array_distinct(F.concat(lines, paragraphs, F.array(F.array_join(paragraphs, "\n"))))


def match_notices(notices: DataFrame, templates: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """The best template for each distinct ``notice`` that is similar enough to one.

    Returns the notice's digest, license_id, similarity, and shared: how much of the notice the template covers.  A
    term's weight falls with the number of different notices and templates that hold it.
    """
    def counted(df: DataFrame, *key: str) -> DataFrame:
        return df.select(*key, F.explode(_terms(F.col("text"))).alias("term")).groupBy(*key, "term").agg(
            F.count("*").alias("n"))

    terms = stored(counted(notices.select("digest", F.col("notice").alias("text")).distinct(), "digest"), "notice_terms")
    own = counted(templates.select("license_id", "text", F.md5("text").alias("template")).distinct(), "template", "license_id")
    holders = terms.select("term", F.col("digest").alias("holder")).unionByName(
        own.select("term", F.col("template").alias("holder")))
    total = holders.select("holder").distinct().count()
    rarity = holders.groupBy("term").agg((1 + F.log(total / F.count("*"))).alias("rarity"))
    weighted = terms.join(rarity, "term").select("digest", "term", (F.col("n") * F.col("rarity")).alias("weight"))
    own = own.join(rarity, "term").withColumn("other", F.col("n") * F.col("rarity"))
    size = own.groupBy("template", "license_id").agg(F.sqrt(F.sum(F.col("other") ** 2)).alias("size"))
    length = weighted.groupBy("digest").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    products = (weighted.join(own.select("term", "template", "license_id", "other"), "term")
                .groupBy("digest", "template", "license_id").agg(F.sum(F.col("weight") * F.col("other")).alias("product")))
    return (products.join(size, ["template", "license_id"]).join(length, "digest")
            .withColumn("shared", F.col("product") / F.col("size"))
            .withColumn("similarity", F.col("shared") / F.col("length"))
            .where(F.col("similarity") >= similar)
            .groupBy("digest").agg(F.max(F.struct("similarity", "license_id", "shared")).alias("best"))
            .select("digest", "best.*"))


def scan_licenses(files: DataFrame, templates: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Each file's licence: license_id, similarity, and license_from (``file``, or the directory it comes from).

    ``files`` has path and text; its other columns are kept, and columns named like the results are replaced.
    Notices count wherever they stand; a licence file also counts as a whole.  A declared SPDX identifier decides, as it
    is written.  Next comes the licence whose template covers most of the file's notices, and last a bare reservation of
    all rights.  Without any, the nearest ancestor directory with a recognised licence file decides.
    Otherwise, and for null paths without a notice, the result is null.  Null texts have no notice; rows with equal
    paths are one file.
    """
    is_license = F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False))
    whole = F.when(is_license, F.array("text")).otherwise(F.array().cast("array<string>"))
    parts = (files.where(is_license | F.col("text").rlike(NOTICE)).where(F.col("text").isNotNull())
             .select("path", F.regexp_extract("text", SPDX, 1).alias("declared"),
                     F.explode(F.array_distinct(F.concat(notices_of(F.col("text")), whole))).alias("notice")))
    notices = stored(parts.withColumn("digest", F.md5("notice")), "notices")
    rank = F.when(F.col("license_id") == UNLICENSED, 0).otherwise(1).alias("rank")
    matched = notices.select("path", "digest").join(match_notices(notices, templates, similar), "digest").select(
        "path", F.struct(rank, "shared", "similarity", "license_id").alias("own"))
    declared = notices.where("declared <> ''").select("path", F.struct(
        F.lit(2).alias("rank"), F.lit(0.0).alias("shared"), F.lit(1.0).alias("similarity"),
        F.col("declared").alias("license_id")).alias("own"))
    found = stored(matched.unionByName(declared).groupBy("path").agg(F.max("own").alias("own")), "file_licenses")
    folders = (found.where(F.col("path").rlike(LICENSE_FILE)).groupBy(_directory(F.col("path")).alias("folder"))
               .agg(F.max("own").alias("inherited")))
    # "a/b/c.txt" has the ancestors "a/b", "a" and "".
    steps = F.split(_directory(F.col("path")), "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (files.select("path").distinct().join(found, "path", "left_anti")
               .select("path", F.posexplode(F.array_distinct(ancestors)).alias("depth", "folder"))
               .join(folders, "folder").groupBy("path")
               .agg(F.max_by(F.struct("inherited", "folder"), "depth").alias("near")))
    kept = [F.col(f"`{name}`") for name in files.columns if name not in ("text", "license_id", "similarity", "license_from")]
    rows = files.select("path", F.struct(*kept).alias("file"))
    return (rows.join(found.withColumnRenamed("path", "own_path"), F.col("path").eqNullSafe(F.col("own_path")), "left")
            .join(nearest, "path", "left")
            .select("file.*", F.coalesce("own.license_id", "near.inherited.license_id").alias("license_id"),
                    F.coalesce("own.similarity", "near.inherited.similarity").alias("similarity"),
                    F.when(F.col("own").isNotNull(), "file").otherwise(F.concat(F.lit("/"), "near.folder")).alias("license_from")))
