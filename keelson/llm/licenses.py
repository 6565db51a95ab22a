"""Finding licence notices and licence texts in documents."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from keelson.session import fresh_path
from keelson.sources.tables import load_table

GNU = {"GPL": ("General", "1 2 3"), "LGPL": ("Lesser General", "2.1 3"), "AGPL": ("Affero General", "3")}
CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
      "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# Licence and a name that notices give it.
NAMES = (
    ("MIT", "the MIT License"), ("Apache-2.0", "the Apache License, Version 2.0"), ("Apache-2.0", "the Apache License 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"), ("BSD-3-Clause", "the BSD 3-Clause License"), ("ISC", "the ISC License"),
    ("MPL-1.1", "the Mozilla Public License, version 1.1"), ("MPL-2.0", "the Mozilla Public License, version 2.0"),
    ("EPL-1.0", "the Eclipse Public License 1.0"), ("EPL-2.0", "the Eclipse Public License 2.0"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"), ("Zlib", "the zlib License"), ("Unlicense", "the Unlicense"),
    ("GFDL-1.2", "the GNU Free Documentation License, Version 1.2"), ("GFDL-1.3", "the GNU Free Documentation License, Version 1.3"),
    *((short, f"the GNU {kind} Public License") for short, (kind, _) in GNU.items()),
    *((f"{short}-{float(v)}", f"the GNU {kind} Public License{form}") for short, (kind, versions) in GNU.items()
      for v in versions.split() for form in (f", version {v}", f" v{float(v)}")),
    *((f"CC-{short}-{v}", name) for short, kind in CC.items() for v, where in (("3.0", "Unported"), ("4.0", "International"))
      for name in (f"CC {short} {v}", f"a Creative Commons {kind} {v} {where} License")),
)
FORMS = ("under {}", "Released under {}.", "Licensed under {}.", "This work is licensed under {}.")
GNU_HEADER = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
              "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
# Licence and the wording of a notice for it.
NOTICES = (
    *((license, form.format(name)) for license, name in NAMES for form in FORMS),
    *((f"{short}-{float(v)}", GNU_HEADER.format(thing, kind, v)) for short, (kind, versions) in GNU.items()
      for v in versions.split() for thing in ("program", "library")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
)
LEAST = 0.8
# Words of notices that are also frequent elsewhere.
COMMON = frozenset("a an and any are as at be by for from in is it not of on or that the this to under with work you your".split())


def full_texts() -> list[tuple[str, str]]:
    """Licence and its whole text."""
    return [(p.stem, p.read_text()) for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]


def bigrams(text: str) -> list[str]:
    words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def marks(grams: list[str], least: float) -> tuple[set[str], set[str]]:
    """Words and bigrams of which every passage that reaches the least score holds one.

    Such a passage shares at least least / (2 - least) of the bigrams, so
    it cannot lack all of any larger rest.
    """
    spare = len(grams) - len(grams) * least / (2 - least) + 1e-9
    rare = lambda part: (sum(w in COMMON for w in part.split()), -len(part), part)
    words, touched = set(), set()
    for word in sorted({w for g in grams for w in g.split()}, key=rare):
        if len(touched) > spare:
            break
        words.add(word)
        touched |= {g for g in grams if word in g.split()}
    return words, set(sorted(grams, key=rare)[:int(spare) + 1])


def words_of(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), " ")


def pairs(words: Column, after: Column) -> Column:
    """Each word with the next; the last one with `after`."""
    return F.zip_with(words, F.concat(F.slice(words, 2, F.size(words)), F.array(after)), lambda a, b: F.concat_ws(" ", a, b))


def word_pairs(texts: DataFrame) -> DataFrame:
    """Every bigram of a text with its position, its line, and the line, paragraph and text it lies in as spans of bigrams."""
    lines = texts.select("id", F.posexplode(F.split("text", "\n")).alias("line", "words")).withColumn("words", words_of(F.col("words")))
    order, whole = Window.partitionBy("id").orderBy("line"), Window.partitionBy("id")
    lines = (lines.withColumn("n", F.when(F.col("words")[0] == "", 0).otherwise(F.size("words")))
             .withColumn("block", F.sum(F.when(F.col("n") == 0, 1).otherwise(0)).over(order)).where("n > 0")
             .withColumn("at", F.sum("n").over(order) - F.col("n")).withColumn("after", F.lead(F.col("words")[0]).over(order))
             .withColumn("total", F.sum("n").over(whole)))
    block = Window.partitionBy("id", "block")
    span = lambda at, n: F.struct(at.cast("long").alias("at"), (n - 1).cast("long").alias("length"))
    spans = F.array_distinct(F.array(span(F.col("at"), F.col("n")), span(F.min("at").over(block), F.sum("n").over(block)),
                                     span(F.lit(0), F.col("total"))))
    return (lines.withColumn("spans", spans)
            .select("id", "line", "at", "spans", F.posexplode(pairs(F.col("words"), F.col("after"))).alias("k", "gram"))
            .select("id", "line", (F.col("at") + F.col("k")).alias("pos"), "spans", "gram"))


def likenesses(grams: DataFrame, hits: DataFrame, least: float) -> DataFrame:
    """Passages like a template: lines, paragraphs, whole texts, and windows of the template's length.

    `size` counts different bigrams, `length` all; a window counts as of its template's size.
    """
    key, few = ["id", "template", "license", "size", "length"], F.col("size") * (least / (2 - least)) - 1e-9
    inside = F.col("pos") < F.col("span.at") + F.col("span.length")
    sizes = (grams.select("id", "pos", "gram", F.explode("spans").alias("span")).where(inside)
             .select("id", "span", "gram").distinct().groupBy("id", "span").agg(F.count("*").alias("own")))
    units = (hits.withColumn("span", F.explode("spans")).where(inside & (F.col("span.length") >= few))
             .groupBy(*key, "span", "gram").agg(F.min("line").alias("line"))
             .groupBy(*key, "span").agg(F.count("*").alias("shared"), F.min("line").alias("line"))
             .where(F.col("shared") >= few).join(sizes, ["id", "span"])
             .select("id", "license", "span.at", "span.length", "line", "shared",
                     (2 * F.col("shared") / (F.col("own") + F.col("size"))).alias("score")))
    # A bigram counts once for each window that holds it: for those that start after its last
    # occurrence and reach this one. Summing where this begins and ends gives every window's count.
    before = F.lag("pos").over(Window.partitionBy("id", "template", "gram").orderBy("pos"))
    first = F.greatest(F.lit(0), before + 1, F.col("pos") - F.col("length") + 1)
    change = lambda at, by, line: F.struct(at.cast("long").alias("at"), F.lit(by).alias("by"), line.cast("int").alias("line"))
    steps = F.array(change(F.col("first"), 1, F.lit(None)), change(F.col("pos"), 0, F.col("line")), change(F.col("pos") + 1, -1, F.lit(None)))
    order = Window.partitionBy("id", "template").orderBy("at")
    windows = (hits.withColumn("first", first).select(*key, F.inline(steps))
               .groupBy(*key, "at").agg(F.sum("by").alias("by"), F.max("line").alias("line"))
               .withColumn("shared", F.sum("by").over(order)).where("line is not null")
               .withColumn("left", F.lag("shared", 1, 0).over(order)).withColumn("right", F.lead("shared", 1, 0).over(order))
               .where("shared > left and shared >= right")
               .select("id", "license", "at", F.col("length").cast("long").alias("length"), "line", "shared",
                       (F.col("shared") / F.col("size")).alias("score")))
    return units.union(windows).where(F.col("score") >= least)


def without_overlaps(found: DataFrame) -> DataFrame:
    """Of overlapping passages the one with the most shared bigrams times score stays: long texts win over notices in them."""
    order = Window.partitionBy("id").orderBy("at", "length", "license", "score")
    reach = F.max(F.col("at") + F.col("length")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    groups = found.withColumn("new", F.when(F.col("at") < reach, 0).otherwise(1)).withColumn(
        "group", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = groups.groupBy("id", "group").agg(
        F.sort_array(F.collect_list(F.struct((F.col("shared") * F.col("score")).alias("weight"), "score", "license", "at", "length", "line")), asc=False).alias("all"))
    apart = lambda a, b: (a["at"] + a["length"] <= b["at"]) | (b["at"] + b["length"] <= a["at"])
    keep = F.aggregate("all", F.slice("all", 1, 0), lambda kept, x: F.when(
        F.forall(kept, lambda k: apart(k, x)), F.concat(kept, F.array(x))).otherwise(kept))
    return ranked.select("id", F.inline(keep))


def scan(docs: DataFrame, notices=None, least: float = LEAST) -> DataFrame:
    """doc_id, license, score and lines: every licence that the text states or holds, and on how many lines that begins.

    Lines, paragraphs, whole texts and word windows are compared with notices
    and full licence texts by the Dice coefficient of their word bigrams. Null
    and empty texts give no rows.
    """
    spark = docs.sparkSession
    known = [(name, len(re.findall("[a-z0-9]+", text.lower())) - 1, grams)
             for name, text in notices or [*NOTICES, *full_texts()] if (grams := bigrams(text))]
    some = [marks(grams, least) for _, _, grams in known]
    listed = lambda parts: F.split(F.lit(",".join(sorted(set().union(*parts)))), ",")
    words = words_of(F.col("text"))
    likely = docs.where(F.arrays_overlap(words, listed(w for w, _ in some))).where(
        F.arrays_overlap(pairs(words, F.lit("")), listed(g for _, g in some)))
    path = fresh_path(spark, "license-texts")
    likely.select(F.monotonically_increasing_id().alias("id"), "doc_id", "text").write.parquet(path)
    texts = spark.read.parquet(path)
    templates = spark.createDataFrame([(i, name, length, len(grams), grams) for i, (name, length, grams) in enumerate(known)],
                                      "template int, license string, length int, size int, grams array<string>")
    grams = word_pairs(texts)
    hits = grams.join(F.broadcast(templates.withColumn("gram", F.explode("grams")).drop("grams")), "gram")
    enough = F.count("*").over(Window.partitionBy("id", "template")) >= F.col("size") * (least / (2 - least)) - 1e-9
    hits = hits.withColumn("enough", enough).where("enough")
    best = without_overlaps(likenesses(grams, hits, least)).join(texts.select("id", "doc_id"), "id")
    return (best.groupBy("doc_id", "license", "id", "line").agg(F.max("score").alias("score"))
            .groupBy("doc_id", "license").agg(F.max("score").alias("score"), F.count("*").alias("lines")))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    return scan(load_table(spark, folder, "documents"))
