"""Text operators against brute force on small rows made up for the tests."""

import math
import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.llm.benchmark_overlap import MASKS, benchmark_overlaps, without_benchmark
from fraudlens.llm.jaccard_join import one_per_group, similar_texts
from fraudlens.llm.language_id import identify_languages
from fraudlens.llm.license_scan import NOTICES, REFERENCES, phrase, scan_licenses
from fraudlens.llm.quality_classifier import quality_scores
from fraudlens.llm.source_mixing import mix_sources
from fraudlens.llm.suffix_tree import _Tables, _bitmap, _contexts, _has_bit, _parents, fit_spelling, spelled_chances, text_likelihoods
from fraudlens.llm.token_counts import token_counts
from fraudlens.llm.toxicity import toxicity_scores
from fraudlens.llm.vector_search import nearest_vectors
from fraudlens.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, n bigint"
_RANDOM = np.random.default_rng(1)
_SYLLABLES = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu"]


def _prose(words: int) -> str:
    return " ".join("".join(_RANDOM.choice(_SYLLABLES, 3)) for _ in range(words))


BASE = _prose(200)
NEAR = BASE.replace(BASE.split()[100], "changed", 1)
TEXTS = [None, "", "  \n", "?!", "One", "one two", BASE, BASE, NEAR, BASE.upper(), _prose(30), _prose(5000),
         "Released UNDER the MIT License. CC BY-NC, cc by nc", "é" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx", None if i % 3 == 0 else f"s{i % 2}", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [(None, "no id", None, "s1", 0), (4, "One", "xx", "s0", 4)], SCHEMA)


def _operators(spark, docs, scratch):
    none = docs.limit(0)
    labels = none.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return {
        "tokens": lambda d: token_counts(d, tokenizer, os.path.join(scratch, "cache")), "mix": mix_sources,
        "licenses": scan_licenses, "quality": lambda d: quality_scores(d, labels), "toxicity": lambda d: toxicity_scores(d, labels),
        "likelihood": lambda d: text_likelihoods(d, "doc_id = 6"), "similar": similar_texts,
        "languages": lambda d: identify_languages(d, d.select("doc_id", "lang")),
    }


@pytest.mark.parametrize("name", ["tokens", "mix", "licenses", "quality", "toxicity", "likelihood", "similar", "languages"])
def test_one_row_per_document_and_none_for_an_empty_table(spark, docs, scratch, name):
    operator = _operators(spark, docs, scratch)[name]
    assert sorted(str(r.doc_id) for r in operator(docs).collect()) == sorted(str(r.doc_id) for r in docs.collect())
    assert operator(docs.limit(0)).count() == 0


def test_token_counts_equal_the_library_and_are_stored(spark, docs, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    special = spark.createDataFrame([(50, " a  b \n c's<|endoftext|> x"), (51, "\t\tif x:\r\n  y ")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").unionByName(special)
    for _ in range(2):  # the second run only reads stored counts
        counted = token_counts(rows, path, scratch).collect()
        texts = {r.doc_id: r.text or "" for r in rows.collect()}
        for row in counted:
            assert row.n_tokens == len(tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids)
            assert row.n_bytes == len(texts[row.doc_id].encode())


def test_mix_takes_the_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), f"s{i % 4}") for i in range(2000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert mixed.where("taken > 3 * size").count() == 0
    per_source = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect()
    assert math.isclose(sum(r.target for r in per_source), sum(1 + i % 7 for i in range(2000)))
    assert all(abs(r.taken - r.target) <= 7 for r in per_source)


def test_small_sources_come_near_their_target_beside_long_documents(spark):
    rows = [(i, " ".join(["w"] * (3000 if i % 30 == 0 else 1 + i % 50)), f"s{i % 21:02}") for i in range(1200)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    per_source = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"))
    assert per_source.where("abs(taken - target) > 0.02 * target").isEmpty() and mixed.where("taken > 3 * size").isEmpty()


def test_license_places(spark, docs):
    row = scan_licenses(docs).where("doc_id = 12").first()
    assert (row.n_base, row.first_word, row.last_word, row.base_labels, row.score) == (3, 1, 8, "cc-by-nc,mit", 1.0)


def test_standard_headers_and_titles_of_gnu_licenses(spark):
    header = """# This program is free software{} you can redistribute it and/or modify it under the terms of the
        # GNU {}General Public License as published by the Free Software Foundation{} version {} of the License, or
        # (at your option) any later version."""
    texts = {
        "gpl-3": [header.format(":", "", ", either", 3), "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007"],
        "gpl-2": [header.format(";", "", "; either", 2), header.format(";", "", ";", 2), "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991"],
        "lgpl": [header.format(":", "Lesser ", ", either", 3), "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999"],
        "agpl-3": [header.format(":", "Affero ", ", either", 3)], "mpl-2": ["Mozilla Public License Version 2.0"],
        "": ["the general public may read this license"],
    }
    rows = [(label, text) for label, own in texts.items() for text in own]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [r.labels for r in found] == [label for label, _ in rows]


def test_tags_and_names_of_further_licenses(spark):
    texts = {
        "cc-by-sa": "Text: CC BY-SA 4.0", "epl-2": "Eclipse Public License - v 2.0", "bsl-1": "Boost Software License - Version 1.0",
        "mit": "// SPDX-License-Identifier: MIT", "gpl-3": "/* SPDX-License-Identifier: GPL-3.0-or-later */", "": "SPDX license list",
    }
    found = scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == {label: label for label in texts}


def test_license_places_equal_brute_force_beside_a_thousand_notices(spark):
    # Made-up texts of few words, so that whole and broken phrases, overlaps and repeats are frequent.
    random = np.random.default_rng(7)
    words = "under the mit license apache version 2 cc by nc".split()
    texts = [" ".join(random.choice(words, random.integers(0, 40))) for _ in range(300)]
    texts += ["cc by nc cc by nc " * 400, "under the mit license", "the mit license", *[f"x {r.text} {r.text}" for r in REFERENCES]]
    more = tuple(phrase(f"own-{k}", f"terms of licence number {k} apply") for k in range(1000))
    rows = spark.createDataFrame(list(enumerate([*texts, "Terms of licence number 612 apply."])), "doc_id long, text string")
    plain, scanned = scan_licenses(rows), scan_licenses(rows, notices=NOTICES + more)
    assert scanned._jdf.queryExecution().optimizedPlan().treeString().count("\n") == plain._jdf.queryExecution().optimizedPlan().treeString().count("\n")
    found = {r.doc_id: r for r in scanned.collect()}
    for k, text in enumerate(texts):
        own = text.split()
        places = [(i, r.label) for r in REFERENCES for i in range(len(own)) if own[i : i + len(r.words)] == r.words]
        starts = [i for i, _ in places]
        expected = (len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({n for _, n in places})))
        assert tuple(found[k])[1:6] == expected
    assert found[len(texts)].labels == "own-612"


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = {1: "What is seven times six?", 2: "name the largest planet of all seven", 3: "Who am I?", 4: "--"}
    texts = {10: "Quiz: what is SEVEN times six", 11: "what is seven plus six", 12: "so name the largest planet of all seven now", 13: "who am i",
             14: "he asked who am i", 15: "name the biggest planet of all seven", 16: "", 17: None}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = benchmark_overlaps(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(10, 1), (12, 2), (13, 3)]


def test_masks_hit_every_overlap_that_counts():
    from itertools import combinations

    for words, changed in ((8, 1), (9, 1), (10, 2), (11, 2), (12, 2), (13, 2)):
        places = [{s + k for k in mask} for mask in MASKS for s in range(words - max(mask))]
        assert all(any(not place & set(c) for place in places) for c in combinations(range(words), changed))


def test_benchmark_items_are_found_with_changed_words(spark, docs):
    item = _prose(20)
    changed = item.split()
    changed[6] = changed[13] = "other"
    held = spark.createDataFrame([(60, f"{_prose(9)} {' '.join(changed)}, {_prose(4)}"), (61, _prose(40))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    rows = docs.select("doc_id", "text").unionByName(held)
    for limit in (10**6, 0):  # joined by broadcast and by shuffling
        found = benchmark_overlaps(rows, benchmark, limit).collect()
        assert [tuple(r) for r in found] == [(60, 1, 9, 20, 18)]
    assert without_benchmark(rows, benchmark).count() == rows.count() - 1


@pytest.mark.parametrize("block", [200, 3])
def test_similar_texts_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("fraudlens.llm.jaccard_join.BLOCK_CLASSES", block)
    texts = {}
    for group in range(6):
        words = _prose(60).split()
        for k in range(12):
            own = list(words)
            for at in _RANDOM.integers(0, 60, k % 4):
                own[at] = f"edit{at % 5}"
            texts[len(texts)] = " ".join(own)
    texts[len(texts)] = None
    sets = {i: {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if (w := (t or "").split()) else set() for i, t in texts.items()}
    component = {i: i for i in texts}
    links = {a: sum(a != b and bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) for b in texts) for a in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similar_texts(rows, 4, 85).collect()}
    assert found == {i: (len(sets[i]), component[i], links[i]) for i in texts}


def test_one_text_of_each_group_stays(spark, docs):
    kept = [r.doc_id for r in one_per_group(docs).collect()]
    assert 6 in kept and not {7, 8, 9} & set(kept) and {0, 1, 2, None} <= set(kept)
    assert len(kept) == len(set(kept))


def test_likelihood_knows_which_words_follow_each_other(spark):
    # Made-up sentences: every word has one of two followers.
    words = _prose(40).split()
    rows = []
    for i in range(400):
        at, text = int(_RANDOM.integers(40)), []
        for _ in range(30):
            text.append(words[at])
            at = (at * 2 + int(_RANDOM.integers(2))) % 40
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(_RANDOM.permutation(text)))] if i < 20 else [(2 * i, " ".join(text))]
    out = text_likelihoods(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id < 40").where("held_out").collect()
    out = {r.doc_id: r for r in out}
    for i in range(20):
        ordered, mixed = out[2 * i], out[2 * i + 1]
        assert math.isclose(ordered.base_score, mixed.base_score)
        # One of two followers costs log10(2) a word; one of 40 words costs log10(40).
        assert 30 * math.log10(2) * 0.9 < -ordered.score < 30 * math.log10(2) * 1.4 + 2 * math.log10(40)
        assert ordered.score > ordered.base_score > mixed.score


def test_likelihood_knows_what_follows_two_and_three_words(spark):
    # Made-up texts: after "y" and after "y z", what follows depends on the word before them alone.
    texts = ["a y c", "b y d", "e y z g", "f y z h"]
    rows = [(i, texts[i % 4]) for i in range(400)]
    asked = ["a y c", "a y d", "b y d", "b y c", "e y z g", "e y z h", "f y z h", "f y z g"]
    rows = spark.createDataFrame(rows + [(1000 + i, text) for i, text in enumerate(asked)], "doc_id long, text string")
    for held_states in (1000, 0):
        out = {r.doc_id: r.score for r in text_likelihoods(rows, "doc_id >= 1000", held_states).where("held_out").collect()}
        assert all(out[1000 + i] > out[1001 + i] + 1.5 for i in range(0, 8, 2))
        # One of four texts costs log10(4).
        assert all(-0.8 < out[1000 + i] < -0.5 for i in range(0, 8, 2))


def test_longer_contexts_are_found_from_their_last_words():
    words = np.random.default_rng(5).integers(-(2**63), 2**63, 50)
    for depth in (2, 3, 4):
        contexts, pairs = _contexts(words[:-1], words[1:], depth)
        whole = np.arange(depth, len(pairs))
        last = (words[1:].view(np.uint64) >> np.uint64(32)).astype(np.uint32)[whole[:, None] + np.arange(2 - depth, 1)]
        found = _parents(pairs[whole, -1], last)
        assert np.array_equal(found[0], contexts[whole, -1]) and np.array_equal(found[1], pairs[whole, -2])


def test_likelihoods_delete_the_tables_they_have_used(spark):
    folder = Path(shared_dir(spark)) / "tables" / "likelihoods"
    before = set(folder.glob("run-*"))
    out = text_likelihoods(spark.createDataFrame([(i, "a y c" if i % 2 else "b y d") for i in range(100)], "doc_id long, text string"), "doc_id < 10")
    # What stays is the words, the contexts of each length, the scored texts and the followers that tasks do not hold.
    assert len(set(folder.glob("run-*")) - before) <= 6
    assert out.count() == 100


def test_only_scores_stay_on_disk_when_tasks_hold_no_states(spark):
    folder = Path(shared_dir(spark)) / "tables" / "likelihoods"
    before = set(folder.glob("run-*"))
    rows = spark.createDataFrame([(i, f"a y c own{i}" if i % 2 else f"b y d own{i}") for i in range(100)], "doc_id long, text string")
    out = text_likelihoods(rows, "doc_id < 10", 0)
    left = [spark.read.parquet(str(path)) for path in set(folder.glob("run-*")) - before]
    assert all(table.columns == out.columns for table in left)
    # Texts are scored in parts, of which none has all of them.
    assert sum(table.count() for table in left) == 100 > max(table.count() for table in left)


def test_likelihood_tasks_get_few_texts_at_once(spark):
    import pyarrow as pa

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": pa.array([batch.nbytes])})

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    texts = spark.range(0, 8000, 1, 1).select(F.repeat(F.lit("some words "), 200).alias("text"))
    got = [r.bytes for r in _Tables(spark).store(texts.mapInArrow(sizes, "bytes long")).collect()]
    assert sum(got) > 8000 * 2200 and max(got) < 3_000_000
    assert spark.conf.get(setting) == before


def test_few_keys_are_taken_for_states(spark):
    keys = np.random.default_rng(7).integers(-(2**63), 2**63, 200_000)
    bitmap = _bitmap(spark.range(2_000_000).select(F.xxhash64("id").alias("key")))
    assert _has_bit(bitmap, np.array([r.key for r in spark.range(1000).select(F.xxhash64("id").alias("key")).collect()])).all()
    assert _has_bit(bitmap, keys).mean() < 0.005


def test_repeated_neighbours_count_however_large_the_corpus_is(spark):
    # Made-up words: each pair stands three times among six million other words.
    filler = " ".join(["some", "of", "these", "words"] * 25_000)
    pairs = [(i, f"left{i % 5} right{i % 5}") for i in range(15)]
    rows = spark.createDataFrame([*pairs, (1000, "left1 right1"), (1001, "left1 right2")], "doc_id long, text string")
    rows = rows.unionByName(spark.range(2000, 2065).select(F.col("id").alias("doc_id"), F.lit(filler).alias("text")))
    out = {r.doc_id: r.score for r in text_likelihoods(rows, "doc_id in (1000, 1001)").where("held_out").collect()}
    assert out[1000] > out[1001] + 4


def test_likelihoods_do_not_depend_on_what_tasks_hold(spark, monkeypatch):
    words = _prose(60).split()
    rows = [(i, " ".join(words[(i * k + k // 3) % 60] for k in range(40)) + f" own{i // 2}") for i in range(300)]
    rows = spark.createDataFrame([*rows, (300, None), (301, "unseen words")], "doc_id long, text string")
    held = {r.doc_id: r for r in text_likelihoods(rows, "doc_id % 10 = 0").collect()}
    monkeypatch.setattr("fraudlens.llm.suffix_tree.FREQUENT_WORDS", 20)
    for limit in (0, 30):
        for r in text_likelihoods(rows, "doc_id % 10 = 0", limit).collect():
            assert math.isclose(r.score, held[r.doc_id].score, rel_tol=1e-5) and r.n_known == held[r.doc_id].n_known
            assert math.isclose(r.base_score, held[r.doc_id].base_score)


def test_new_words_are_spelled_in_every_script(spark):
    # Made-up words of a few letters each; the held-out ones are new, with usual and with unusual spelling.
    scripts = ["абвгд", "天地人水火", "سلامك", "abcde"]
    rows = [(4 * i + k, " ".join("".join(_RANDOM.permutation(list(letters[:3])).tolist() * 2) + letters[3] * (i % 9) for _ in range(5)))
            for i in range(150) for k, letters in enumerate(scripts)]
    new = [(10_000 + 10 * k + odd, "".join(letters[j] for j in ([0, 1, 2, 1, 0, 2] if not odd else [4, 4, 4, 4, 4, 4]))) for k, letters in enumerate(scripts) for odd in (0, 1)]
    out = {r.doc_id: r.score for r in text_likelihoods(spark.createDataFrame(rows + new, "doc_id long, text string"), "doc_id >= 10000").collect()}
    assert all(out[10_000 + 10 * k] > out[10_001 + 10 * k] + 3 for k in range(len(scripts)))


def test_spelling_chances_add_up(spark):
    spelling = fit_spelling(spark.createDataFrame([(w,) for w in set(_prose(500).split())] + [("я",)], "word string"))
    import pyarrow as pa

    words = [a + b for a in map(chr, range(1, 128)) for b in ["", "a"] if a != " "]
    # Of all one-byte words, and what else could follow that byte, nothing is counted twice.
    assert 0 < (10 ** spelled_chances(pa.array(words), spelling)).sum() < 1
    assert spelled_chances(pa.array(["bake", "zzxq"]), spelling)[0] > spelled_chances(pa.array(["bake", "zzxq"]), spelling)[1] + 2


def test_control_characters_belong_to_words(spark):
    rows = [(i, text) for i, text in enumerate(["a\x1bb \x01", "\x00", "\x1b \x1b\x1b c", "plain"] * 3)]
    out = text_likelihoods(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id < 4").collect()
    assert [r.n_tokens for r in sorted(out)] == [3, 2, 4, 2] * 3 and all(math.isfinite(r.score) for r in out)


def test_baseline_likelihood(spark):
    rows = [(1, "a b a"), (2, "A c"), (3, None)]
    out = {r.doc_id: r for r in text_likelihoods(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id = 2").collect()}
    def log(count):
        return math.log10((count + 0.1) / (5 + 0.1 * 4))

    assert math.isclose(out[2].base_score, log(2) + log(0) + log(2)) and out[2].n_known == 2
    assert all(r.score < 0 and math.isfinite(r.score) and r.train_tokens == 5 for r in out.values())


def test_classifiers_on_held_out_rows(spark):
    # Made-up insults in every second text, and junk after every word of every third one.
    rows = [(i, _prose(40).replace(" ", " " if i % 3 else "%%% ") + (" zonk blarg" if i % 2 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 2).alias("toxic"), (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    toxic = toxicity_scores(docs, labels).where("doc_id >= 300").where("predicted != doc_id % 2").count()
    bad = quality_scores(docs, labels).where("doc_id >= 300").where("predicted != cast(doc_id % 3 != 0 as int)").count()
    assert toxic <= 2 and bad <= 5


def test_languages_of_other_scripts(spark):
    # Made-up words; the two languages of each script differ in their letters only.
    letters = {"uk": "їєґіщ", "bg": "ъжюяш", "zh": "天地人水火", "ja": "のはをがに", "fa": "پچژگک", "ar": "ةىضظذ"}
    rows = [(i * 10 + k, " ".join("".join(_RANDOM.choice(list(own), 4)) for _ in range(30)), lang) for i in range(40) for k, (lang, own) in enumerate(letters.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs, docs.where("doc_id < 300").select("doc_id", "lang")).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("doc_id >= 300 and lang != lang_pred").count() == 0


def test_languages_without_letters_are_undetermined(spark, docs):
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, docs.select("doc_id", "lang")).collect()}
    assert all(found[i] == "und" for i in (0, 1, 2, 3)) and found[6] == "xx"


def test_vector_search_against_brute_force(spark):
    vectors = _RANDOM.normal(size=(1500, 16))
    vectors[10:40] = vectors[9]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [1.0, 2.0])]
    found = nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id % 50 = 0 or vec_id = 20")
    answers = {}
    for r in found.orderBy("query_id", "rank").collect():
        answers.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = total = 0
    for query, ids in answers.items():
        scores = unit @ unit[query]
        scores[query] = -2
        hits += len(set(np.lexsort((np.arange(1500), -scores.round(12)))[:5]) & set(ids))
        total += 5
    assert len(answers) == 31 and hits >= 0.9 * total
    assert answers[20] == [9, 10, 11, 12, 13]


def test_few_vectors_are_all_found(spark):
    rows = spark.createDataFrame([(i, [float(i), 1.0, -1.0]) for i in range(4)], "vec_id long, embedding array<double>")
    assert nearest_vectors(rows, "vec_id = 0").count() == 3


def test_trained_models_meet_odd_and_very_long_texts(spark):
    # Made-up insults and junk. Texts beyond a megabyte, missing ones, repeated rows and labels, and columns named like results.
    clean, insults, junk = _prose(40), _prose(20) + " zonk blarg zonk", _prose(40).replace(" ", "%%% ")
    rows = [(i, _prose(40).replace(" ", " " if i % 3 else "%%% ") + (" zonk blarg" if i % 2 else "")) for i in range(300)]
    rows += [(1, rows[1][1]), (3, None), (None, clean), (None, None), (900, None), (901, ""), (902, " \n"), (903, "?!"), (904, clean), (904, clean)]
    rows += [(905, _prose(160_000)), (906, f"{insults} " * 9000), (907, f"{junk} " * 4000)]
    assert min(len(text) for _, text in rows[-3:]) > 1 << 20
    docs = spark.createDataFrame([(*r, 0.5, "x", 7) for r in rows], "doc_id long, text string, score double, label string, predicted int")
    labels = [(i, i % 2, int(i % 3 != 0)) for i in range(300)] + [(1, 1, 1), (2, None, None), (None, 1, 0), (5000, 1, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    for scorer, long_texts in ((toxicity_scores, {904: 0, 905: 0, 906: 1}), (quality_scores, {904: 1, 905: 1, 907: 0})):
        scored = scorer(docs, labels).collect()
        assert sorted(str(r.doc_id) for r in scored) == sorted(str(i) for i, _ in rows)
        assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in scored)
        found = {r.doc_id: r.predicted for r in scored}
        assert {i: found[i] for i in long_texts} == long_texts
        assert scorer(docs.limit(0), labels).count() == 0


def test_searches_of_empty_tables_find_nothing(spark, docs):
    vectors = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0])], "vec_id long, embedding array<double>")
    assert nearest_vectors(vectors.limit(0), "vec_id = 0").count() == 0
    assert nearest_vectors(vectors, "vec_id = 7").count() == 0
    benchmark = spark.createDataFrame([(1, _prose(20))], "item_id long, text string")
    assert benchmark_overlaps(docs.limit(0), benchmark).count() == 0
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == 0
