"""Finding licence texts: exact phrases, and passages that contain most of a known notice.

A passage is a window of consecutive words, whatever line breaks stand between them. It is as long
as the notice and a little longer, for words that comment signs or edits put in between. It matches
when it holds at least ``THRESHOLD`` of the notice's distinct words. Notice words are ordered by how
many texts of the corpus hold them, rarest first. A window that misses all of a notice's first
words, as many as it may miss plus one, cannot match, so only the surroundings of these few rare
words are joined and compared.

Splitting texts into words is most of the work. It is done once: what is found on the way is stored,
with all words of only those texts that hold enough of some notice.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import load_table, run_folder, write_and_read

#: What stands between words: all of ASCII but digits and letters.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())

#: Phrases that name a licence, as consecutive words, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Opening sentences of common licence notices, by label.
NOTICES = {
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "apache": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
THRESHOLD = 0.8


def words(text: Column) -> Column:
    """Runs of digits, ASCII letters in lower case, and non-ASCII characters."""
    spaced = F.translate(text, string.ascii_uppercase + SEPARATORS, string.ascii_lowercase + " " * len(SEPARATORS))
    return F.array_remove(F.split(spaced, " "), "")  # several times faster than extracting words by a pattern


def phrase_places(tokens: Column, phrases: dict[str, str]) -> Column:
    """(place, label) for every word index where a phrase's words stand in a row."""

    def label_at(i: Column) -> Column:
        hit = F.lit(None).cast("string")
        for phrase, label in phrases.items():
            parts = phrase.split()
            same = F.get(tokens, i) == parts[0]
            for k, part in enumerate(parts[1:], 1):
                same &= F.coalesce(F.get(tokens, i + k) == part, F.lit(False))
            hit = F.when(same, label).otherwise(hit)
        return hit

    places = F.transform(F.sequence(F.lit(0), F.size(tokens) - 1), lambda i: F.struct(i.cast("long").alias("place"), label_at(i).alias("label")))
    return F.filter(places, lambda p: p.label.isNotNull())


def notice_words(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """(label, notice, length): each notice's distinct words, and how many it has with repeated ones."""
    listed = spark.createDataFrame(list(notices.items()), "label string, text string").select("label", words(F.col("text")).alias("notice"))
    return listed.select("label", F.array_distinct("notice").alias("notice"), F.size("notice").alias("length"))


def word_array(chosen: Iterable[str]) -> Column:
    return F.array(*(F.lit(w) for w in sorted(set(chosen))))


def keep_words_that_count(texts: DataFrame, notices: dict[str, str], threshold: float) -> DataFrame:
    """``texts`` with fewer ``tokens``: of a text that no notice can match, only the words of notices, each once.

    No passage holds more of a notice than its whole text does. The words that are left still tell how
    many texts hold each word.
    """
    listed = notice_words(texts.sparkSession, notices).collect()
    texts = texts.withColumn("held", F.array_intersect("tokens", word_array(w for r in listed for w in r.notice)))
    enough = (F.size(F.array_intersect("held", word_array(r.notice))) >= len(r.notice) * threshold - 1e-9 for r in listed)
    return texts.withColumn("tokens", F.when(reduce(or_, enough, F.lit(False)), F.col("tokens")).otherwise(F.col("held"))).drop("held")


def notice_table(texts: DataFrame, notices: dict[str, str]) -> DataFrame:
    """(label, notice, length, size, place, word): each notice's words in the order of the whole corpus.

    ``texts`` has ``tokens``. Only words of notices are counted, over all texts. ``length`` counts
    repeated words of the notice too, ``size`` does not.
    """
    listed = notice_words(texts.sparkSession, notices)
    vocabulary = word_array(w for r in listed.collect() for w in r.notice)
    seen = texts.select(F.explode(F.array_intersect("tokens", vocabulary)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    placed = listed.select("label", "notice", "length", F.explode("notice").alias("word")).join(seen, "word", "left")
    ordered = placed.groupBy("label", "notice", "length").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "word"))).alias("ordered"))
    return ordered.select("label", "notice", "length", F.size("notice").alias("size"), F.posexplode(F.col("ordered.word")).alias("place", "word"))


def matching_passages(texts: DataFrame, notices: dict[str, str] = NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, label, containment) for every text with a passage that holds enough of a notice's words.

    ``texts`` has doc_id and ``tokens``, the text's words.
    """
    allowed = F.floor(F.col("size") - F.ceil(F.col("size") * threshold - 1e-9))  # words a match may lack
    first = notice_table(texts, notices).where(F.col("place") <= allowed).withColumn("length", F.ceil(F.col("length") / threshold).cast("int"))
    rows = first.collect()  # a few words a notice
    first = F.broadcast(texts.sparkSession.createDataFrame(rows, first.schema))
    longest = max((r.length for r in rows), default=1)
    rare = texts.sparkSession.createDataFrame([(sorted({r.word for r in rows}),)], "rare array<string>")
    near = texts.crossJoin(F.broadcast(rare)).where(F.arrays_overlap("tokens", "rare"))  # one row of words

    def around(word: Column, i: Column) -> Column:
        start = F.greatest(i - longest + 2, F.lit(1))
        return F.when(F.array_contains("rare", word), F.struct(word.alias("word"), F.slice("tokens", start, i + longest + 1 - start).alias("around")))

    places = near.select("doc_id", F.explode(F.filter(F.transform("tokens", around), lambda p: p.isNotNull())).alias("p"))
    pairs = places.select("doc_id", "p.word", "p.around").join(first, "word")
    pairs = pairs.where(F.size(F.array_intersect("around", "notice")) >= F.col("size") * threshold - 1e-9)
    starts = F.sequence(F.lit(1), F.greatest(F.size("around") - F.col("length") + 1, F.lit(1)))
    held = F.array_max(F.transform(starts, lambda s: F.size(F.array_intersect(F.slice("around", s, F.col("length")), "notice"))))
    found = pairs.groupBy("doc_id", "label").agg(F.max(held / F.col("size")).alias("containment"))
    return found.where(F.col("containment") >= threshold - 1e-9)


def license_labels(spark: SparkSession, base_dir: str, notices: dict[str, str] = NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """Licence phrases and notices of every document.

    ``score`` is the largest share of a notice or phrase that a passage holds, 0 without a match. A
    null text has no words. Rows that share a doc_id share the labels found in any of them.
    """
    texts = load_table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("tokens", words(F.col("text")))
    heads = F.array(*(F.lit(p.split()[0]) for p in PHRASES))
    places = F.when(F.arrays_overlap("tokens", heads), phrase_places(F.col("tokens"), PHRASES))
    base = texts.select("doc_id", F.size("tokens").cast("long").alias("n_words"), places.alias("places"), "tokens")
    base = write_and_read(keep_words_that_count(base, notices, threshold), run_folder(spark, "licenses"))
    notes = matching_passages(base.select("doc_id", "tokens"), notices, threshold).groupBy("doc_id").agg(F.collect_set("label").alias("found"), F.max("containment").alias("containment"))
    own = F.coalesce("places.label", F.array().cast("array<string>"))
    return base.join(notes, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("places.place").alias("first_word"),
        F.array_max("places.place").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(own)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(own, F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size(own) > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
