"""Finding license notices by diagonal voting.

Every run of five words of a text is looked up among those of the templates. A text that holds a notice meets the
template's positions in step: place in the text less place in the template, the diagonal, stays the same. Matches are
gathered by diagonal; words added or left out shift it a little, so neighbouring diagonals are merged. A span counts
if its words make up enough of the template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 5
#: Share of a template's words that a span must hold.
LEAST_SHARE = 0.8
#: Diagonals at most this far apart belong to one span.
SHIFT = 3

#: Common license notices by label.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Licensed under the MIT License."),
    ("mit", "This project is licensed under the terms of the MIT license."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    (
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at",
    ),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:",
    ),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]
#: Phrases that name a license by themselves, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def words(text: Column) -> Column:
    """Lower-case runs of letters, digits and non-ASCII characters; none for null."""
    found = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(found, lambda w: w != "")


def _gram(words: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + i) for i in range(GRAM)])


def template_grams(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """Every run of five words of the templates: ``gram, template, label, size, place, run``.

    Templates of fewer than five words are an error, as they could never be found.
    """
    table = spark.createDataFrame([(i, label, text) for i, (label, text) in enumerate(templates)], "template int, label string, text string")
    table = table.select("template", "label", words(F.col("text")).alias("words")).withColumn("size", F.size("words"))
    table = table.withColumn("size", F.when(F.col("size") >= GRAM, F.col("size")).otherwise(F.raise_error(F.lit(f"a template has fewer than {GRAM} words"))))
    places = table.select("*", F.explode(F.sequence(F.lit(0), F.col("size") - GRAM)).alias("place"))
    return places.select(_gram(F.col("words"), F.col("place")).alias("gram"), "template", "label", "size", "place", F.slice("words", F.col("place") + 1, GRAM).alias("run"))


def scan(documents: DataFrame, folder: str, templates: list[tuple[str, str]] = TEMPLATES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key, n_words, places, phrases, spans``.

    ``places`` are the starts of all ``PHRASES`` in the text and ``phrases`` their labels. ``spans`` are the verified
    notices as structs ``label, start, share``, where ``start`` is the place of the first word found. Null and
    empty texts have none. Rows are told apart by a number of their own, so null and repeated keys are fine. The
    templates' runs of words are broadcast; they come from the driver's memory. Matches are written under ``folder``,
    shared by all executors.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), words(F.col(text)).alias("words"))
    at = F.sequence(F.lit(0), F.size("words") - 1)
    found = [F.struct(_starts(at, phrase).alias("places"), F.lit(label).alias("label")) for phrase, label in PHRASES.items()]
    rows = rows.select("*", F.when(F.arrays_overlap("words", F.array(*[F.lit(p.split()[-1]) for p in PHRASES])), F.array(*found)).alias("found"))
    # Place -1 stands for the document itself, so that one without matches stays.
    rows = rows.select("*", F.explode(F.sequence(F.lit(-1), F.greatest(F.size("words") - GRAM, F.lit(-1)))).alias("at"))
    rows = rows.withColumn("gram", F.when(F.col("at") >= 0, _gram(F.col("words"), F.col("at"))))
    matches = rows.join(F.broadcast(template_grams(spark, templates)), "gram", "left").where((F.col("at") == -1) | (F.slice("words", F.col("at") + 1, GRAM) == F.col("run")))
    of_document = F.when(F.col("at") == -1, F.struct(F.size("words").cast("long").alias("n_words"), "found")).alias("document")
    matches.select("row", "key", of_document, "template", "label", "size", "place", (F.col("at") - F.col("place")).alias("diagonal")).write.parquet(f"{folder}/matches")
    matches = spark.read.parquet(f"{folder}/matches")

    votes = matches.where("document is null").groupBy("row", "template", "label", "size", "diagonal").agg(F.collect_set("place").alias("places"))
    spans = _merged(votes).where(F.col("share") >= LEAST_SHARE)
    spans = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("label", "start", "share"))).alias("spans"))
    result = matches.where("document is not null").select("row", "key", "document.*").join(spans, "row", "left")
    places = F.sort_array(F.flatten(F.transform("found", lambda f: f["places"])))
    labels = F.transform(F.filter("found", lambda f: F.size(f["places"]) > 0), lambda f: f["label"])
    none = F.array().cast("array<struct<label: string, start: int, share: double>>")
    return result.select(
        F.col("key").alias(key),
        "n_words",
        F.coalesce(places, F.array().cast("array<int>")).alias("places"),
        F.coalesce(labels, F.array().cast("array<string>")).alias("phrases"),
        F.coalesce("spans", none).alias("spans"),
    )


def _starts(at: Column, phrase: str) -> Column:
    """Where the words of a phrase stand one after the other."""

    def here(i: Column) -> Column:
        same = F.lit(True)
        for n, word in enumerate(phrase.split()):
            same = same & F.coalesce(F.get("words", i + n) == word, F.lit(False))
        return same

    return F.filter(at, here)


def _merged(votes: DataFrame) -> DataFrame:
    """Neighbouring diagonals of one template in one text as spans, with the share of the template's words they hold."""
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT, F.lit(True))
    votes = votes.withColumn("span", apart.cast("int")).withColumn("span", F.sum("span").over(along))
    spans = votes.groupBy("row", "template", "label", "size", "span").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"), F.min(F.col("diagonal") + F.array_min("places")).alias("start")
    )
    # A run covers the words up to the next one, five at most.
    covered = F.aggregate(
        F.transform("places", lambda p, i: F.least(F.coalesce(F.get("places", i + 1) - p, F.lit(GRAM)), F.lit(GRAM))), F.lit(0), lambda total, n: total + n
    )
    return spans.select("row", "label", "start", (covered / F.col("size")).alias("share"))
