"""Licence notices in texts: fixed phrases, and an exact set-similarity join with notice templates.

Notices are wrapped in many ways, so line breaks don't count. A text matches a
template when at least `threshold` of the template's distinct words stand
within a window of `ROOM` times its length, wherever that begins. Windows are
looked for in overlapping passages, long enough for each to lie in one. Words
are ordered by how many passages have them, rarest first. A passage that
reaches the threshold must then share a word with the template's prefix, its
first |T| - need + 1 words, so only passages with such a word are compared;
those with too few template words drop out by length, and a pair drops out if
the words before and after the shared one can't make up the need. The windows
of what is left are compared one by one.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import ascii_lower, written

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]++"
#: A notice may have as many other words in it as the template is long.
ROOM = 2
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening sentences of common public licences and the notices that name them.
TEMPLATES = (
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("agpl", "under the terms of the gnu affero general public license as published by the free software foundation"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("apache", "licensed under the apache license version 2 0"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "released under the mit license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("public-domain", "this is free and unencumbered software released into the public domain"),
)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SEPARATORS), lambda word: word != "")


def _phrase_places() -> Column:
    """(start, label) of each place in `words` where a phrase's words follow one another."""
    at = lambda label, words: F.filter(
        F.transform("words", lambda word, i: F.when(
            reduce(and_, (F.get("words", i + k) == w for k, w in enumerate(words[1:], 1)), word == words[0]),
            F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))),
        lambda place: place.isNotNull())
    return F.concat(*(at(label, phrase.split()) for phrase, label in PHRASES.items()))


def matching_passages(passages: DataFrame, step: int, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                      threshold: float = 0.9) -> DataFrame:
    """(row, label, containment, word) for every row and licence with a window that reaches the threshold.

    `passages(row, passage, words)` holds 2 * `step` words from every `step`-th
    word of a row on; those that occur in no template may be empty, as they
    can't change the containment. `word` is the number of the word where the
    first of the best windows begins.
    """
    spark = passages.sparkSession
    vocabulary = {word for _, text in templates for word in text.split()}
    counted = (passages.select(F.explode(F.array_distinct("words")).alias("word")).where(F.col("word").isin(*vocabulary))
               .groupBy("word").count().collect())  # a row for each template word at most
    frequency = {row["word"]: row["count"] for row in counted}
    by_rarity = sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))
    rank = {word: i for i, word in enumerate(by_rarity)}
    prefixes = []
    for label, text in templates:
        words = sorted(set(text.split()), key=rank.__getitem__)
        need = ceil(threshold * len(words) - 1e-9)
        prefixes += [(word, i, words, need, label, ROOM * len(text.split())) for i, word in enumerate(words[:len(words) - need + 1])]
    index = spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(word).alias("word"), F.lit(place).alias("place"), F.array(*map(F.lit, words)).alias("template"),
                 F.lit(need).alias("need"), F.lit(label).alias("label"), F.lit(room).alias("room"))
        for word, place, words, need, label, room in prefixes))))
    ranks = F.create_map(*(F.lit(x) for pair in rank.items() for x in pair))
    ordered = F.transform(F.array_sort(F.transform(F.array_remove(F.array_distinct("words"), ""), lambda word: F.struct(
        F.try_element_at(ranks, word).alias("rank"), word.alias("word")))), lambda pair: pair["word"])
    prefix_words = sorted({word for word, *_ in prefixes})
    candidates = (passages.where(F.arrays_overlap("words", F.array(*map(F.lit, prefix_words))))
                  .withColumn("distinct", ordered)
                  .select("row", "passage", "words", "distinct", F.posexplode("distinct").alias("position", "word")))
    reachable = (1 + F.least("place", "position")
                 + F.least(F.size("template") - F.col("place"), F.size("distinct") - F.col("position")) - 1)
    in_window = lambda start: F.size(F.array_intersect(F.slice("words", start, F.col("room")), F.col("template")))
    return (candidates.join(F.broadcast(index), "word")
            .where((F.size("distinct") >= F.col("need")) & (reachable >= F.col("need")))
            .where(F.size(F.array_intersect("distinct", "template")) >= F.col("need"))
            .withColumn("common", F.transform(F.sequence(F.lit(1), F.least(F.lit(step), F.size("words"))), in_window))
            .withColumn("most", F.array_max("common")).where("most >= need")
            .select("row", "label", (F.col("most") / F.size("template")).alias("containment"),
                    (F.col("passage") * step + F.array_position("common", F.col("most")) - 1).alias("word"))
            .groupBy("row", "label")
            .agg(F.max("containment").alias("containment"), F.max_by("word", F.struct("containment", -F.col("word"))).alias("word")))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = 0.9) -> DataFrame:
    """Licence phrases and notices of every row.

    Returns the id; n_words; n_base, first_word and last_word: the number of
    places where a phrase of `PHRASES` stands, and the word numbers of the
    first and last (null without one); base_labels and labels: the licences
    named by phrases, and by phrases or notices, in order and joined by commas
    (empty without one); score: the best containment, 1 for a phrase; notices:
    where each licence's best notice begins. Null texts count as empty. Repeated rows each get
    their own result.
    """
    vocabulary = sorted({word for _, text in templates for word in text.split()})
    text = ascii_lower(F.coalesce(F.col(text_column), F.lit("")))
    phrase = "|".join(p.replace(" ", SEPARATORS) for p in PHRASES)
    no_places = F.array().cast("array<struct<start:bigint,label:string>>")
    step = ROOM * max(len(text.split()) for _, text in templates)
    blocks = F.regexp_extract_all("text", F.lit(f"(?:{WORD}(?:{SEPARATORS}+)?+){{1,{step}}}+"), F.lit(0))
    template_words = lambda block: F.transform(_words(block), lambda word: F.when(word.isin(vocabulary), word).otherwise(""))
    scanned = written(
        docs.select(F.col(id_column).alias("id"), text.alias("text"))
        .withColumn("words", _words(F.col("text")))
        .select(F.monotonically_increasing_id().alias("row"), "id", F.size("words").cast("long").alias("n_words"),
                F.when(F.col("text").rlike(phrase), _phrase_places()).otherwise(no_places).alias("places"),
                F.transform(blocks, template_words).alias("blocks")), "licenses")
    after = F.slice("blocks", F.lit(2), F.size("blocks"))
    both = F.zip_with("blocks", after, lambda block, following: F.concat(block, F.coalesce(following, F.array().cast("array<string>"))))
    passages = scanned.select("row", F.posexplode(both).alias("passage", "words"))
    notices = (matching_passages(passages, step, templates, threshold).groupBy("row")
               .agg(F.sort_array(F.collect_list(F.struct("word", "label", "containment"))).alias("notices"),
                    F.max("containment").alias("containment"), F.collect_set("label").alias("found")))
    base = F.array_distinct(F.transform("places", lambda place: place["label"]))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return (scanned.drop("blocks").join(notices, "row", "left").withColumn("base", base)
            .select(F.col("id").alias(id_column), "n_words", F.size("places").cast("long").alias("n_base"),
                    F.array_min("places")["start"].alias("first_word"), F.array_max("places")["start"].alias("last_word"),
                    joined(F.col("base")).alias("base_labels"),
                    joined(F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
                    F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
                    "notices"))
