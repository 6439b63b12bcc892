"""Licences of files: from their own text, or else from the nearest directory above.

Headers and licence files are read as flowing text: comment marks and line breaks are
taken out, so a wrapped statement is whole again.  Every sentence and every single line that
speaks of licences is compared with the statements of known licences by the cosine of
their TF-IDF vectors.  All words count, also those of no known licence, so a
statement about another licence stays apart.  How rare a word is comes from all files.
A file without a licence of its own takes that of the nearest directory above it which
holds a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maltlake.llm.common import settle


def _gnu(name: str, version: str) -> tuple[str, ...]:
    """How a GNU licence asks to be named, and the title of its text."""
    return (f"This work is licensed under the GNU {name} Public License, version {version}",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License "
            f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version",
            f"GNU {name} Public License Version {version}")


def _creative_commons(short: str, long: str) -> tuple[str, ...]:
    return (f"Licensed under CC {short} 4.0", f"Licensed under a Creative Commons {long} 4.0 International License")


_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met",)
#: The statements by which licences are named or begin, by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": _gnu("Affero General", "3"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"),
    "BSD-2-Clause": (*_BSD, "Released under the 2-Clause BSD License"),
    "BSD-3-Clause": (*_BSD, "Released under the 3-Clause BSD License",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                     "derived from this software without specific prior written permission"),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "GPL-2.0": _gnu("General", "2"),
    "GPL-3.0": _gnu("General", "3"),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
            "that the above copyright notice and this permission notice appear in all copies", "Released under the ISC License"),
    "LGPL-2.1": _gnu("Lesser General", "2.1"),
    "LGPL-3.0": _gnu("Lesser General", "3"),
    "MIT": ("Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
            "so, subject to the following conditions"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
}
#: A statement is looked at if it has one of these words.
SPEAKS_OF_LICENCES = "(?i)licen[cs]|copyright|spdx|redistribution|permission"
#: A statement with one of these words, where the known one has none, says the opposite.
NEGATIONS = ("not", "never", "cannot", "isn", "neither", "nor")
LICENCE_FILE = "(?i)(^|/)(licen[cs]e|copying|notice)([-._][a-z0-9._-]+)?$"
LEAST_COSINE = 0.7
_COMMENT = "(?m)^[ \\t]*(?:<!--|--+|//+|/?\\*+/?|[#;%]+)?[ \\t]*"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9.]+|\\.(?![0-9])"), lambda w: F.length(w) > 0)


def scan(files: DataFrame, path: str = "path", text: str = "text", templates: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """The licence that each file's own text names: ``path``, ``licence`` and ``cosine``.

    The licence of whose statements the text holds most decides, then the best
    cosine; of equal ones, the first licence by name.  Files that name none are left out, as
    are NULL and empty texts.
    """
    spark = files.sparkSession
    forms = spark.createDataFrame([(k, x) for k, v in sorted((templates or TEMPLATES).items()) for x in v], "licence string, form string")
    flowing = F.regexp_replace(F.regexp_replace(text, _COMMENT, ""), "\\s+", " ")
    statements = F.concat(F.split(flowing, "[.!?:;] (?=[^a-z])"), F.split(F.regexp_replace(text, _COMMENT, ""), "\\R"))
    said = files.where(F.rlike(text, F.lit(SPEAKS_OF_LICENCES))).select(
        F.col(path).alias("path"), F.explode(F.array_distinct(statements)).alias("line")).where(F.rlike("line", F.lit(SPEAKS_OF_LICENCES)))
    lines = settle(said.select("path", F.array_join(_terms(F.col("line")), " ").alias("line")), "licence_lines")  # texts are read once
    counted = lines.groupBy("line").agg(F.count(F.lit(1)).alias("files"))
    total = counted.agg(F.sum("files").alias("lines"))
    known = forms.select(F.array_join(_terms(F.col("form")), " ").alias("line"), F.lit(1).alias("files")).distinct()
    holds = counted.unionByName(known).select("files", F.explode(F.array_distinct(F.split("line", " "))).alias("word")).groupBy("word").agg(
        F.sum("files").alias("holds"))
    rarity = holds.join(total).select("word", F.log(1 + (1 + F.coalesce("lines", F.lit(0))) / F.col("holds")).alias("idf"))

    def vectors(rows: DataFrame, key: str) -> DataFrame:
        each = rows.select(key, F.explode(F.split(key, " ")).alias("word")).groupBy(key, "word").count().join(rarity, "word")
        each = each.select(key, "word", (F.col("count") * F.col("idf")).alias("w"))
        norm = each.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
        return each.join(norm, key).select(key, "word", (F.col("w") / F.col("norm")).alias("w"))

    named = forms.select("licence", F.array_join(_terms(F.col("form")), " ").alias("form"))
    form = vectors(named.select("form").distinct(), "form").withColumnRenamed("w", "v")
    cosine = vectors(counted, "line").join(form, "word").groupBy("line", "form").agg(F.sum(F.col("w") * F.col("v")).alias("cosine"))
    against = F.arrays_overlap(F.array_except(F.split("line", " "), F.split("form", " ")), F.array(*map(F.lit, NEGATIONS)))
    alike = cosine.where((F.col("cosine") >= LEAST_COSINE) & ~against)
    # A statement is that of its nearest forms only: those of neighbouring licences are alike, too.
    nearest = alike.withColumn("most", F.max("cosine").over(Window.partitionBy("line"))).where(F.col("cosine") > F.col("most") - 1e-9)
    found = lines.join(nearest.join(named, "form"), "line").groupBy("path", "licence").agg(
        F.count_distinct("form").alias("forms"), F.round(F.max("cosine"), 9).alias("cosine"))
    best = found.groupBy("path").agg(F.min(F.struct(-F.col("forms"), -F.col("cosine"), "licence", "cosine")).alias("b"))
    return best.select("path", "b.licence", "b.cosine")


def _directories(path: Column) -> Column:
    """The directories above a path, nearest last; the root is the empty string."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def file_licences(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """Every file's licence: ``path``, ``licence``, ``cosine`` and ``origin``.

    ``origin`` is ``own`` where the text names the licence, ``inherited`` where a
    licence file in the nearest directory above does, or NULL like the
    licence if there is none.  Repeated rows give repeated rows; a NULL path
    has no licence.
    """
    own = scan(files, path, text)
    directory = F.array_join(F.slice(F.split("path", "/"), 1, F.size(F.split("path", "/")) - 1), "/")
    of_directory = own.where(F.rlike("path", F.lit(LICENCE_FILE))).groupBy(directory.alias("directory")).agg(
        F.min(F.struct((-F.col("cosine")).alias("less"), "licence")).alias("found"))
    names = files.select(F.col(path).alias("path"))
    # Files share directories, so directories are resolved once and not for each file.
    homes = names.where("path is not null").select(directory.alias("home")).distinct()
    above = homes.select("home", F.posexplode(_directories(F.concat("home", F.lit("/")))).alias("depth", "directory"))
    nearest = above.join(of_directory, "directory").groupBy("home").agg(F.max_by("found", "depth").alias("found"))
    out = (names.withColumn("home", directory).join(own, "path", "left").join(nearest, "home", "left"))
    return out.select(
        F.col("path").alias(path), F.coalesce("licence", "found.licence").alias("licence"),
        F.coalesce("cosine", -F.col("found.less")).alias("cosine"),
        F.when(F.col("licence").isNotNull(), "own").when(F.col("found").isNotNull(), "inherited").alias("origin"))
