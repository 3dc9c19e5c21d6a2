"""Phrases, spelling variants and licences in small invented texts, against plain computations of the same result."""

import collections
import random
import re

import pytest

from freightmart.llm import license_scan, phrases, spelling

SCHEMA = "doc_id long, text string, lang string, word string, n long, words string"


def table(spark, texts, lang="en"):
    """Documents whose last columns have names that the operators use for their own."""
    return spark.createDataFrame([(i, t, lang(i) if callable(lang) else lang, "own", 1, "own") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def mined(texts, min_count, top):
    """What `phrases.phrases` should return, counted word by word."""
    found, total = collections.Counter(), collections.Counter()
    for lang, text in texts:
        for piece in re.split("[.,;:!?\n-\r]", small(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            found.update((lang, tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    rows = collections.defaultdict(list)
    for (lang, words), a in found.items():
        if len(words) < 2 or a < min_count:
            continue
        longer = [n for (other, more), n in found.items() if other == lang and n >= min_count and len(words) < len(more)
                  and any(more[i:i + len(words)] == words for i in range(len(more)))]
        if any(100 * n >= 80 * a for n in longer):
            continue
        cuts = [(2_000_000 * a // (found[lang, words[:k]] + found[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        rows[lang].append((-score, -a, " ".join(words).encode(), found[lang, words[:k]], found[lang, words[k:]]))
    return {(lang, i, p.decode(), -a, left, right, total[lang], -s) for lang in rows for i, (s, a, p, left, right) in enumerate(sorted(rows[lang])[:top], 1)}


@pytest.mark.parametrize("bits", [27, 4])
def test_phrases(spark, monkeypatch, bits):
    """With a bitmap of few bits nearly every n-gram passes it, which must not change the result."""
    monkeypatch.setattr(phrases, "MAX_BITMAP_BITS", max(bits, 7))
    chance = random.Random(1)
    parts = ["New York", "new  york city", "the", "of", "Ünal", "a\tb", "on the other hand", "re,al", "x."]
    texts = [None, "", " \n ", *[" ".join(chance.choices(parts, weights=[5, 3, 9, 9, 2, 2, 4, 1, 3], k=chance.randrange(120))) for _ in range(80)], "na " * 3000]
    langs = [("en", None, "de")[i % 3] for i in range(len(texts))]
    got = phrases.phrases(table(spark, texts, lambda i: langs[i]), min_count=8, top=12).collect()
    assert {tuple(r) for r in got} == mined([(lang or "und", t) for lang, t in zip(langs, texts)], 8, 12)


def test_counts_beyond_64_bits(spark):
    counts = [("en", 1, "a", 4 * 10**17), ("en", 1, "b", 4 * 10**17), ("en", 2, "a b", 3 * 10**17)]
    row = phrases._scored(spark.createDataFrame(counts, "lang string, size int, phrase string, count long")).first()
    assert row.score == 750_000


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants(spark):
    chance = random.Random(2)
    words = {"".join(chance.choices("abé", k=chance.randrange(3, 7))): chance.choice([5, 6, 25, 30, 150, 800]) for _ in range(300)}
    words["x" * 40_000] = 30
    words["x" * 39_999] = 6
    got = {r.word: r for r in spelling.variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert len(got) == len(words)
    forms = {}
    for word, n in words.items():
        near = [w for w in words if abs(len(w) - len(word)) < 2 and (len(w) < 100 or word[0] == w[0] == "x" and w != word) and one_edit(word, w)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 5 * n else None
        assert (got[word].n, got[word].n_near, got[word].form, got[word].form_n) == (n, len(near), forms[word], words.get(forms[word]))
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word].root == root


def test_spelling_pairs_are_never_broadcast(spark):
    """There are many pairs a word, however small the table of words is."""
    words = spark.range(9).selectExpr("id", "concat('letters', id) as word", "id as n")
    plan = spelling.neighbours(words)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [before" in plan


def test_words_are_counted_over_whole_texts(spark):
    docs = table(spark, [None, "", "Straße straße, STRAßE", "Straße-straße9straßen ÉCOLES", "écoles " * 20_000])
    got = {r.word: r.n for r in spelling.word_counts(docs, min_count=2).collect()}
    assert got == {"straße": 5, "écoles": 20_000}


def test_licenses(spark):
    """The licence lines stand in made-up texts."""
    quoted = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    texts = {
        0: (None, 0, [], "", ""), 1: ("", 0, [], "", ""), 2: ("The MIT-License; mit license", 5, [1, 3], "mit", "mit"),
        3: ("Apache License. GNU General Public License", 6, [0, 3], "apache,gpl", "apache,gpl"),
        4: (f"word {quoted}.", 21, [], "", "mit"), 5: ("Licensed under CC BY-NC 4.0.", 7, [], "", "cc"),
        6: ("permission of any person to copy software, granted free", 9, [], "", ""), 7: ("é9 mitlicense licensé MIT", 4, [], "", ""),
        8: ("a " * 50_000 + "apache license " * 3, 50_006, [50_000, 50_002, 50_004], "apache", "apache"),
        9: (f"{quoted} under the Apache License", 24, [22], "apache", "apache,mit"), 10: ("license", 1, [], "", "")}
    got = {r.doc_id: r for r in license_scan.scanned(table(spark, [t[0] for t in texts.values()])).collect()}
    for i, (_, n_words, starts, base, labels) in texts.items():
        row = got[i]
        assert (row.n_words, [row.first_word, row.last_word], row.base_labels, row.labels) == (n_words, [min(starts, default=None), max(starts, default=None)], base, labels), i
        assert row.n_base == len(starts) and 0 <= row.score <= 1 and (row.score > 0) == (labels != "")


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert phrases.phrases(none).count() == spelling.variants(spelling.word_counts(none)).count() == license_scan.scanned(none).count() == 0
