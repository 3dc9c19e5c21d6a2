"""Licences named or quoted in texts, found by the places of the rarest words of known notices.

Everything here is a column expression or an aggregation, so it runs inside Spark's own engine.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Everything in ASCII but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence wherever they stand.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, a phrase that must be in the text, and characteristic words of a notice.
NOTICES = [
    ("apache", "except in compliance with the license", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc", "cc by", "licensed under cc by"),
    ("cc", "creative commons", "licensed under a creative commons attribution"),
    ("cc", "creative commons", "licensed under the creative commons attribution"),
    ("cc0", "cc0 1 0 universal", "dedicated to the public domain under cc0 1 0 universal"),
    ("gpl", "free software", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("isc", "with or without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
]

#: So many of a notice's words, the rarest in the corpus, are in the index.
INDEXED_WORDS = 8
#: The share of these that must stand at their distances from each other.
MIN_SHARE = 0.75


def with_words(docs: DataFrame) -> DataFrame:
    """`(doc_id, words)`: runs of letters and digits, ASCII letters in lower case. Null texts have none."""
    text = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.array_remove(F.split(text, BETWEEN_WORDS), "").alias("words"))


def rare_words(docs: DataFrame) -> list[list[tuple[str, int]]]:
    """For each notice, the `(word, place)` that fewest documents have, over every whole text."""
    vocabulary = sorted({w for _, _, notice in NOTICES for w in notice.split()})
    known = F.array_intersect("words", F.lit(vocabulary))
    # One row a word of the notices, however many documents there are.
    frequency = {r["word"]: r["count"] for r in with_words(docs).select(F.explode(known).alias("word")).groupBy("word").count().collect()}
    return [sorted(((w, i) for i, w in enumerate(notice.split())), key=lambda x: (frequency.get(x[0], 0), x))[:INDEXED_WORDS] for _, _, notice in NOTICES]


def scanned(docs: DataFrame) -> DataFrame:
    """One row a document: `(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)`.

    `n_base` counts the places where a licence's name stands, between the words `first_word` and `last_word` (from 0; null
    without any). `base_labels` are the licences named so. `labels` adds those whose notice is quoted: enough of its rarest
    words stand at the right distances, and its key phrase is in the text. `score` is 1 for a name, else the greatest share of
    a notice's rare words that stand in place, and 0 without a label.
    """
    index = rare_words(docs)
    return _labelled(_with_quotes(_with_names(with_words(docs), sorted({w for words in index for w, _ in words})), index))


def _with_names(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Adds `places`, where a word of the index or the end of a name stands, and `names(at, label)`."""
    ends = {name.split()[-1] for name in NAMES}
    places = F.filter(F.sequence(F.lit(0), F.size("words")), lambda i: F.get("words", i).isin(sorted(ends.union(vocabulary))))

    def named(end: Column, name: str, label: str) -> Column:
        words = name.split()
        fits = reduce(and_, [F.get("words", end - back) == word for back, word in enumerate(reversed(words))])
        return F.when(fits, F.struct((end - (len(words) - 1)).cast("long").alias("at"), F.lit(label).alias("label")))

    found = F.flatten(F.transform("places", lambda i: F.array(*[named(i, *name) for name in NAMES.items()])))
    return docs.withColumn("places", places).withColumn("names", F.filter(found, lambda name: name.isNotNull()))


def _with_quotes(docs: DataFrame, index: list[list[tuple[str, int]]]) -> DataFrame:
    """Adds `quotes(notice, share)`: notices of which enough words stand at the right distances.

    Every word of the index votes for the place at which its notice would start. Sorted, equal votes stand in a row.
    """
    postings: dict[str, list[Column]] = {}
    for notice, words in enumerate(index):
        for word, place in words:
            postings.setdefault(word, []).append(F.struct(F.lit(notice).alias("notice"), F.lit(place).alias("place")))
    by_word = F.create_map(*[x for word, found in postings.items() for x in (F.lit(word), F.array(*found))])
    starts = F.transform("places", lambda i: F.transform(
        F.coalesce(F.try_element_at(by_word, F.get("words", i)), F.array().cast("array<struct<notice:int,place:int>>")),
        lambda p: F.struct(p["notice"].alias("notice"), (i - p["place"]).alias("start"))))
    sizes = F.lit([len(words) for words in index])

    def share(vote: Column, i: Column) -> Column:
        equal = sum(F.coalesce(F.get("votes", i + ahead) == vote, F.lit(False)).cast("int") for ahead in range(INDEXED_WORDS))
        return F.struct(vote["notice"].alias("notice"), (equal / F.get(sizes, vote["notice"])).alias("share"))

    voted = docs.withColumn("votes", F.sort_array(F.flatten(starts))).drop("places")
    return voted.withColumn("quotes", F.filter(F.transform("votes", share), lambda q: q["share"] >= MIN_SHARE)).drop("votes")


def _labelled(docs: DataFrame) -> DataFrame:
    text = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    labels, keys = (F.lit([notice[i] for notice in NOTICES]) for i in (0, 1))
    verified = F.filter(F.array_distinct("quotes"), lambda q: F.contains(text, F.concat(F.lit(" "), F.get(keys, q["notice"]), F.lit(" "))))
    named = F.size("names") > 0

    def listed(*found: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*found))), ",")

    return docs.withColumn("quotes", verified).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size("names").cast("long").alias("n_base"),
        F.array_min("names.at").alias("first_word"), F.array_max("names.at").alias("last_word"),
        listed("names.label").alias("base_labels"),
        listed("names.label", F.transform("quotes", lambda q: F.get(labels, q["notice"]))).alias("labels"),
        F.when(named, 1.0).otherwise(F.coalesce(F.array_max("quotes.share"), F.lit(0.0))).alias("score"))
