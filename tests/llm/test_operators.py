"""Every operator on small rows that the tests make up, against plain computations of the same result."""

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freightmart.llm import (
    bottom_k, byte_bpe, components, jobs, language_id, packing, pretokens, quality_rules, repeated_passages, secret_scan, simhash,
    url_filter, weak_quality)
from freightmart.llm.text_arrays import text_chunks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, row string"
WORDS = [a + b for a in ("ba", "co", "di", "fu", "ge", "ho") for b in ("lan", "ter", "min", "sol", "ver", "nap", "rik", "dus")]


def prose(seed: int, words: int) -> str:
    """Invented text."""
    chosen = random.Random(seed).choices(WORDS, k=words)
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(chosen))


def odd_texts() -> list[str | None]:
    passage = prose(99, 60)
    return [
        None, "", " \n\t ", "a", "two words", prose(1, 200), prose(1, 200), prose(1, 200) + " End", f"{prose(2, 30)}\n{passage} {prose(3, 40)}",
        f"{prose(4, 25)} {passage}\n\n{prose(5, 5)}", prose(6, 50), prose(6, 50), "na " * 300, "x" * 5000, "é中\U0001F600 don't 's", prose(7, 20_000)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(odd_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last two columns have names that the operators use for their own.
    return spark.createDataFrame([(i, t, "en", None, None, "own", "own") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(docs, texts):
    for row in quality_rules.judged(docs, docs.where("doc_id in (5, 10)")).collect():
        words = words_of(texts[row.doc_id])
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = collections.Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in (texts[row.doc_id] or "").split("\n") if words_of(x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_quality_ratio_is_lower_for_text_unlike_the_trusted(spark):
    good = [(i, prose(i, 100)) for i in range(40)]
    bad = [(100 + i, prose(i, 100).upper().replace(" ", "!! ")) for i in range(10)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    ratios = {r.doc_id: r.ratio for r in quality_rules.judged(docs, docs.where("doc_id < 20")).collect()}
    assert min(ratios[i] for i, _ in good) > max(ratios[i] for i, _ in bad)


def test_every_trusted_document_counts(spark):
    docs = spark.range(20_500).selectExpr("id as doc_id", "concat('word', id) as text")
    assert max(map(abs, quality_rules.log_ratios(docs, docs))) < 1e-9


def test_simhash_groups(docs, texts):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    expected = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            group[a] = min(group[b] for b in texts if (expected[a] ^ expected[b]).bit_count() <= 3)
    rows = simhash.near_groups(simhash.fingerprints(docs)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (expected[i], group[i]) for i in texts}


def test_crowded_fingerprints_lose_no_link(spark):
    """Hundreds of fingerprints that share most bits, so that every first bucket is too large."""
    chance = random.Random(3)
    prints = sorted({sum(1 << b for b in chance.sample(range(0, 64, 5), 5)) for _ in range(500)})
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    found = {(min(r), max(r)) for r in simhash._links(nodes, 3).collect()}
    assert found == {(a, b) for a in range(len(prints)) for b in range(a + 1, len(prints)) if (prints[a] ^ prints[b]).bit_count() <= 3}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (1, 0)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def repeated_places(words):
    """The places in every text that lie in a window of 51 words found earlier."""
    seen, places = set(), {i: set() for i in words}
    for i in sorted(words):
        for j in range(len(words[i]) - 50):
            window = tuple(words[i][j:j + 51])
            places[i] |= set(range(j, j + 51)) if window in seen else set()
            seen.add(window)
    return places


def listed_places(passages, words):
    """The places in every text that `passages` covers; each passage must equal its source."""
    got = {i: set() for i in words}
    for r in passages.collect():
        assert words[r.doc_id][r.first_word:r.first_word + r.n_words] == words[r.source_id][r.source_word:r.source_word + r.n_words]
        got[r.doc_id] |= set(range(r.first_word, r.first_word + r.n_words))
    return got


def test_repeated_passages_are_every_repeated_window(docs, texts):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    passages = repeated_passages.repeated_passages(docs)
    got = listed_places(passages, words)
    assert got == repeated_places(words)
    left = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs, passages).collect()}
    for i in words:
        rest = [w for j, w in enumerate(words[i]) if j not in got[i]]
        assert (left[i] or "").encode().split() == rest if rest or not words[i] else i not in left


def filled_forms(n, kinds=2):
    """Copies of invented forms that share their middle, each copy with two words of its own."""
    middle, forms = prose(50, 40).split(), []
    for i in range(n):
        words = prose(100 + i % kinds, 30).split() + middle + prose(200 + i % kinds, 30).split()
        for at in random.Random(i).sample(range(len(words)), 2):
            words[at] = f"field{i}"
        forms.append((i, " ".join(words)))
    return forms


def test_repeats_split_between_several_texts_are_found(spark):
    forms = filled_forms(200)
    words = {i: t.split() for i, t in forms}
    passages = repeated_passages.repeated_passages(spark.createDataFrame(forms, "doc_id long, text string"))
    assert listed_places(passages, words) == repeated_places(words)


def test_repeats_are_found_across_sorted_partitions(spark):
    forms = filled_forms(600)
    words = {i: t.split() for i, t in forms}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        passages = repeated_passages.repeated_passages(spark.createDataFrame(forms, "doc_id long, text string"))
        assert listed_places(passages, words) == repeated_places(words)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_pieces_and_ids_equal_the_libraries():
    folder = os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = Tokenizer.from_str(jobs.read_tokenizer())
    tokenizer.encode_special_tokens = True
    chance = random.Random(1)
    parts = [*"'''  \n\t\r 　stmdrevlLZ19½²!?.,é中\U0001F600\x1c\x85_-", "'re", "'ll", "'s", "<|endoftext|>"]
    made = ["".join(chance.choices(parts, k=chance.randrange(40))) for _ in range(3000)] + odd_texts()
    own, theirs = byte_bpe.PieceIds(ranks), packing.PieceIds(tokenizer)
    for first, end, data, starts in text_chunks(pa.array(made)):
        pieces, rows = pretokens.split(data, starts)
        for text, a, b in zip(made[first:end], rows[:-1], rows[1:]):
            ids = encoding.encode_ordinary(text or "")
            assert np.frombuffer(b"".join(own[p] for p in pieces[a:b]), "<u4").tolist() == ids
            assert np.frombuffer(b"".join(theirs[p] for p in pieces[a:b]), "<u4").tolist() == ids


def test_encoding_round_trip(docs, texts):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for row in byte_bpe.encoded(docs, ranks).collect():
        raw = (texts[row.doc_id] or "").encode()
        assert row.decoded == raw and len(row.ends) == len(row.ids) and (row.ends or [0])[-1] == len(raw)


def test_packing_is_whole_and_gapless(docs, texts):
    tokenizer = Tokenizer.from_str(jobs.read_tokenizer())
    pieces = packing.packed(docs, jobs.read_tokenizer()).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in texts.items():
        own = sorted(by_doc[i], key=lambda p: p.piece)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(p.length == 1024 for p in own[1:])
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_open_sequences_stay_bounded():
    bins = packing.OpenSequences(0, size=10, most=3)
    assert [bins.place(n) for n in (6, 7, 8, 9, 2, 4)] == [(0, 0), (1, 0), (2, 0), (3, 0), (1, 7), (0, 6)]


def test_sketches(docs, texts):
    rows = {r.doc_id: r for r in bottom_k.with_sketch(docs, "text", "sketch").withColumn("n", bottom_k.distinct_shingles("sketch")).collect()}
    assert rows[0].sketch == rows[1].sketch == rows[2].sketch == [] and rows[5].sketch == rows[6].sketch
    words = words_of(texts[15])
    assert rows[10].n == 46 and rows[15].n == pytest.approx(len({tuple(words[i:i + 5]) for i in range(len(words) - 4)}), rel=0.3)


def test_sketches_of_parts_merge(spark):
    pair = bottom_k.with_sketch(bottom_k.with_sketch(spark.createDataFrame([(prose(1, 900), prose(1, 600))], "a string, b string"), "a", "x"), "b", "y")
    row = pair.select(bottom_k.resemblance("x", "y"), bottom_k.containment("y", "x"), (bottom_k.merged("x", "y") == F.col("x"))).first()
    assert row[0] == pytest.approx(2 / 3, abs=0.15) and row[1] > 0.8 and row[2]


def test_language_of_held_out_texts(spark):
    kinds = {"xa": "the with and of there", "xb": "der nicht und einung über", "xc": "les que étion dans eaux"}
    rows = [(i, " ".join(random.Random(i).choices(kinds[k].split(), k=30)), k) for i, k in enumerate(list(kinds) * 40)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learned(labelled.where("doc_id < 90"))
    odd = spark.createDataFrame([(500, None, None), (501, "12 !", None), (502, "", None)], labelled.schema)
    got = {r.doc_id: r for r in language_id.identified(labelled.where("doc_id >= 90").union(odd), model).collect()}
    assert all(got[i].lang_pred == k for i, _, k in rows[90:]) and all(0 <= r.score <= 1 for r in got.values())
    assert {got[i].lang_pred for i in (500, 501, 502)} == {"und"}


def test_urls(spark):
    rules = spark.createDataFrame(jobs.URL_RULES, "host string, path string, verdict string")
    urls = [None, "no scheme", "http://", "http://A.example.COM/en/1?x", "https://www.example.com/en/", "http://m.www.example.com/en/#a", "http://notexample.com/en/",
            "http://x.net/es/1", "http://x.net/de/", "http://com?/en/", "http://com/"] * 30
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judged(pages, rules).collect()
    assert len(rows) == len(urls)
    for row in rows:
        m = re.search(r"://([^/?#]*)([^?#]*)", urls[row.page_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in jobs.URL_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_label_model_trusts_single_objections():
    patterns = np.array([[2, 2, 1], [0, 2, 1], [2, 0, 1], [0, 0, 0]])
    good = weak_quality.label_model(patterns, np.array([850, 60, 60, 30]))
    assert good[0] > 0.8 and (good[1:] < 0.5).all()


def test_quality_scores(spark):
    rows = [(i, prose(i, 120)) for i in range(170)] + [(1000 + i, " ".join(w + "###" for w in prose(i, 120).split())) for i in range(30)] + [(5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id for r in weak_quality.scored(docs, weak_quality.learned(docs)).where("kept").collect()}
    assert kept == set(range(170))


def test_secrets_are_found_and_redacted(spark):
    """The credentials and card numbers here are made up for the test."""
    chance = random.Random(5)
    rows = []
    for i in range(60):
        secret = "".join(chance.choices("0123456789abcdef", k=40))
        card = "".join(chance.choices("0123456789", k=16))
        rows.append((i, f'{prose(i, 20)} api_key = "{secret}" {prose(i + 1, 9)}' if i % 2 else f"{prose(i, 20)} {card} {prose(i + 1, 9)}"))
    docs = spark.createDataFrame([*rows, (90, None), (91, "")], "doc_id long, text string")
    found = secret_scan.scanned(docs)
    assert {r.doc_id for r in found.collect()} == set(range(1, 60, 2))
    clean = {r.doc_id: r.text for r in secret_scan.redacted(docs, found).collect()}
    assert all(clean[i] == (re.sub('"[0-9a-f]{40}"', '"[secret]"', t)) for i, t in rows) and clean[90] is None and clean[91] == ""


def test_rare_secrets_are_learned_among_many_numbers(spark, monkeypatch):
    """The credentials and card numbers here are made up for the test."""
    monkeypatch.setattr(secret_scan, "TRAINING_FINDINGS", 20)
    chance = random.Random(6)
    rows = [(i, f'{prose(i, 9)} {"".join(chance.choices("0123456789", k=16))} {prose(i + 1, 9)}') for i in range(2000)]
    rows += [(5000 + i, f'{prose(i, 9)} api_key = "{"".join(chance.choices("0123456789abcdef", k=40))}" {prose(i + 1, 9)}') for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_scan.candidates(docs, secret_scan.dictionary(docs))
    forest = secret_scan.learned(secret_scan.with_labels(found))
    assert forest is not None
    assert {r.doc_id for r in secret_scan.secrets(found, forest).collect()} == {5000, 5001, 5002}


def test_empty_tables(none, spark):
    ranks = {bytes([b]): b for b in range(256)}
    model = language_id.learned(none)
    for result in (
        quality_rules.judged(none, none), simhash.near_groups(simhash.fingerprints(none)), repeated_passages.repeated_passages(none),
        byte_bpe.encoded(none, ranks), packing.packed(none, jobs.read_tokenizer()), bottom_k.with_sketch(none, "text", "sketch"),
        language_id.identified(none, model), weak_quality.scored(none, weak_quality.learned(none)), secret_scan.scanned(none),
        url_filter.judged(spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "host string, path string, verdict string")),
    ):
        assert result.count() == 0
