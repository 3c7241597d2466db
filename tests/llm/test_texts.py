"""Text operators on small made-up documents, against plain Python versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import (exact_dedup, id_files, language_model, licenses, mixing, near_dedup, packing, quality, text_scores,
                          toxicity)
from shoplens.llm.components import components
from shoplens.llm.encoding import WordEncoder, tokenizer_file
from shoplens.llm.license_wordings import license_wordings
from shoplens.llm.storage import work_folder

COLUMNS = "doc_id bigint, text string, lang string, source string, size bigint, digest string, word string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("ka lo mi ne ru ta".split()) + rng.choice("ba de fi go".split()) + rng.choice(["", ".", ","])
                    for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Odd rows first: missing, empty and blank texts, signs only, a very long text, copies and near copies."""
    rng = random.Random(5)
    long = sentence(rng, 9000)
    near = sentence(rng, 200)
    rows = [None, "", " \n\t ", "!!! ...", long, near, near, near.replace(" ", "\n", 3), near.rsplit(" ", 2)[0], "Ünï ça İ <|endoftext|>"]
    return dict(enumerate(rows + [sentence(rng, rng.randint(1, 80)) for _ in range(60)], start=3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names the operators use themselves, and missing values."""
    return spark.createDataFrame([(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", 1, "x", None) for i, t in texts.items()], COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def whole_ids(text: str | None) -> list[int]:
    return Tokenizer.from_str(tokenizer_file()).encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer():
    rng, tokenizer = random.Random(1), Tokenizer.from_str(tokenizer_file())
    parts = ["a", "B", "é", "É", "é", "<|endoftext|>", "<|ENDoftext|>", ".", ",", "'s", "|", " ", "\n", "\x1c", "\xa0", "1", "²", "ß",
             "İ", "Σ", "漢", ")", "!!", "the", "́", "😀", "\x00"]
    samples = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(3000)] + [None]
    ids, bounds = WordEncoder(tokenizer_file()).encode(pa.array(samples), end_id=7)
    for text, a, b in zip(samples, bounds[:-1], bounds[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [7], text


def test_exact_copies_against_plain_grouping(spark, docs, texts, nothing):
    index = exact_dedup.DigestIndex(spark, work_folder(spark, "test-index"), buckets=4)
    rows = {r.doc_id: r for r in exact_dedup.deduplicate(docs, index).collect()}
    same = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    for i, text in same.items():
        group = [j for j, other in same.items() if other == text]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (min(group), len(group), i == min(group))
        assert rows[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    # A second batch meets the same index: known texts go, only new ones are added.
    before = index.rows().count()
    more = spark.createDataFrame([(1, texts[7]), (900, "a text never seen before")], "doc_id bigint, text string")
    again = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.deduplicate(more, index).collect()}
    assert again == {1: (7, False), 900: (900, True)} and index.rows().count() == before + 1
    assert exact_dedup.deduplicate(nothing, index).count() == 0


def test_id_files_round_trip(spark, docs, texts, nothing):
    folder = work_folder(spark, "test-ids")
    id_files.write_ids(docs, folder, tokenizer_file(), end_id=2)
    wanted = {i: whole_ids(t) + [2] for i, t in texts.items()}
    assert {r.doc_id: r.ids for r in id_files.read_ids(spark, folder).collect()} == wanted
    start = 0
    spans = {r.doc_id: r for r in id_files.document_spans(spark, folder).collect()}
    for i in sorted(wanted):
        assert (spans[i].start, spans[i].n_tokens) == (start, len(wanted[i]))
        assert spans[i].ids_crc32 == zlib.crc32(np.array(wanted[i], "<u4").tobytes())
        start += len(wanted[i])
    empty = work_folder(spark, "test-ids")
    id_files.write_ids(nothing, empty, tokenizer_file(), end_id=2)
    assert id_files.document_spans(spark, empty).count() == 0


def test_packing_keeps_every_token_once(docs, texts, nothing):
    rows = packing.pack(docs, tokenizer_file(), end_id=0, capacity=64).collect()
    whole = {i: whole_ids(t) + [0] for i, t in texts.items()}
    places = {}
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == whole[r.doc_id][r.start:r.start + r.length] and r.start == 64 * r.piece
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, whole.values()))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(nothing, tokenizer_file()).count() == 0


@pytest.mark.parametrize("capacity,pieces", [(2048, 5000), (100, 400), (10, 1)])
def test_packing_plan_wastes_little(capacity, pieces):
    lengths = np.minimum(capacity, np.random.default_rng(3).lognormal(np.log(capacity / 5), 1, pieces).astype(int) + 1)
    plan = packing.plan_packing(dict(Counter(lengths.tolist())), capacity)
    assert plan["sequence"].max() < math.ceil(lengths.sum() / capacity) * 1.02 + 2


def brute_groups(texts, least=0.8):
    counts = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        counts[i] = Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4)))
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and (counts[a] & counts[b]).total() >= least * (counts[a] | counts[b]).total() and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_copies_against_all_pairs(docs, texts, nothing):
    found = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == brute_groups(texts)
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_one_row_of_repeated_rows_is_kept(spark):
    """Made-up texts of a shard that was loaded twice."""
    rng = random.Random(6)
    texts = [sentence(rng, 60) for _ in range(20)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] * 2 + [(50, texts[3])] * 2, "doc_id bigint, text string")
    index = exact_dedup.DigestIndex(spark, work_folder(spark, "test-index"), buckets=4)
    for found in (exact_dedup.deduplicate(docs, index), near_dedup.near_duplicates(docs)):
        rows = found.collect()
        assert len(rows) == 42 and sorted(r.doc_id for r in rows if r.kept) == list(range(20))


def test_copies_of_rows_without_an_id(spark):
    """Made-up texts: two whose only row has no id, one with a copy without one."""
    rng = random.Random(9)
    alone, other, shared = (sentence(rng, 60) for _ in range(3))
    docs = spark.createDataFrame([(None, alone), (None, other), (None, other), (4, shared), (None, shared)], "doc_id bigint, text string")
    index = exact_dedup.DigestIndex(spark, work_folder(spark, "test-index"), buckets=4)
    wanted = sorted([(None, None, 1, True), (None, None, 2, True), (None, None, 2, False), (4, 4, 2, True), (None, 4, 2, False)], key=str)
    for found in (exact_dedup.deduplicate(docs, index), near_dedup.near_duplicates(docs)):
        assert sorted((tuple(row)[:4] for row in found.collect()), key=str) == wanted


def test_copies_that_only_their_source_ties_together(spark):
    """Made-up texts: each copy changes another word of one source, so copies differ more from each other than from it."""
    rng = random.Random(8)
    source = [f"w{i}" for i in range(100)]
    texts = {0: " ".join(source)}
    for i in range(1, 90):
        places = rng.sample(range(0, 100, 6), 2)
        texts[i] = " ".join(f"x{i}" if k in places else word for k, word in enumerate(source))
    docs = spark.createDataFrame([((i * 37) % 90, t) for i, t in texts.items()], "doc_id bigint, text string")
    found = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == brute_groups({(i * 37) % 90: t for i, t in texts.items()}) and set(found.values()) == {0}


def test_similarities_of_blocks_equal_those_of_pairs(texts):
    some = pa.array(list(texts.values())[:12])
    table = near_dedup.similarities(some, some[3:])
    for i in range(12):
        for j in range(9):
            assert table[i, j] == pytest.approx(near_dedup.similarity(some[i:i + 1], some[j + 3:j + 4])[0])


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(2)
    text, shingle = np.repeat([0, 1], 300), np.tile(rng.integers(1, 1 << 60, 300).astype("u8"), 2)
    count = rng.integers(1, 9, 600)
    true = np.minimum(count[:300], count[300:]).sum() / np.maximum(count[:300], count[300:]).sum()
    signs = near_dedup.signatures(text, shingle, count, 2, parts=4096)
    assert abs((signs[0] == signs[1]).mean() - true) < 0.04


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)], "a bigint, b bigint")
    assert {r.id: r.component for r in components(links).collect()} == {**{i: 0 for i in range(41)}, **{i: 100 for i in (100, 101, 102)}}


def test_mixture_follows_targets(spark, nothing):
    rows = [(i, "w " * (i % 5 + 1), ("en", "de", None)[i % 10 // 7 + (i % 10 == 9)], f"s{i % 2}", "general") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, topic string")
    found = mixing.sample_mixture(docs, share=0.4, evenness=0.5).toPandas()
    assert len(found) == 6000 and found["probability"].between(0, 1).all()
    tokens = found.groupby("lang", dropna=False)["tokens"].sum()
    target = tokens ** 0.5 / (tokens ** 0.5).sum() * 0.4 * tokens.sum()
    expected = (found["tokens"] * found["probability"]).groupby(found["lang"], dropna=False).sum()
    got = found[found["sampled"]].groupby("lang", dropna=False)["tokens"].sum()
    assert np.allclose(expected, np.minimum(target, tokens), rtol=0.05) and np.allclose(got, expected, rtol=0.15)
    assert mixing.sample_mixture(mixing.with_topic(nothing)).count() == 0


def plainly_raked(cells: dict[tuple, float], targets: list[dict], rounds: int = 400) -> dict[tuple, float]:
    """The chance of each cell, by bisection value for value; ``targets`` are tokens per value of each property."""
    factor = dict.fromkeys(cells, 1.0)
    for _ in range(rounds):
        for k, wanted in enumerate(targets):
            for value, tokens in wanted.items():
                low, high = 0.0, 1e6
                for _ in range(100):
                    middle = (low + high) / 2
                    given = sum(n * min(1, factor[c] * middle) for c, n in cells.items() if c[k] == value)
                    low, high = (middle, high) if given < tokens else (low, middle)
                factor.update({c: f * high for c, f in factor.items() if c[k] == value})
    return {c: min(1.0, f) for c, f in factor.items()}


def test_mixture_reaches_stated_shares(spark):
    """Sources a, b and c hold 10, 4 and 1 parts; c runs out, and what it lacks goes to the others."""
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(1, 9), rng.choice(["en", "en", "en", None]), rng.choice("aaaaaaaaaabbbbc"), rng.choice("xxxxyyz"))
            for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, topic string")
    shares = {"source": {"a": 0.4, "c": 0.3}, "lang": {None: 0.4, "en": 0.6}, "topic": {"x": 0.5, "y": 0.3}}
    found = mixing.sample_mixture(docs, share=0.5, targets=shares).toPandas()
    cells: dict[tuple, float] = {}
    for _, text, lang, source, topic in rows:
        cells[source, lang, topic] = cells.get((source, lang, topic), 0) + len(text) / 2
    total = sum(cells.values())
    left = total * 0.5 - sum(n for c, n in cells.items() if c[0] == "c")
    assert left > total * 0.35  # c has less than its share
    wanted = [{"a": left * 4 / 7, "b": left * 3 / 7, "c": total * 0.5 - left}, {None: total * 0.2, "en": total * 0.3},
              {"x": total * 0.25, "y": total * 0.15, "z": total * 0.1}]
    chances = plainly_raked(cells, wanted)
    for row in found.itertuples():
        assert abs(row.probability - chances[row.source, row.lang, row.topic]) < 0.01
    assert abs((found.tokens * found.probability).sum() / total - 0.5) < 0.001
    assert abs(found.tokens[found.sampled].sum() / total - 0.5) < 0.02

    only = mixing.sample_mixture(docs, share=0.5, targets={"source": {"b": 1.0}}).toPandas()
    assert (only.probability[only.source != "b"] == 0).all() and (only.probability[only.source == "b"] > 0.999).all()
    with pytest.raises(ValueError):
        mixing.sample_mixture(docs, targets={"source": {"a": 0.7, "b": 0.7}})


def test_license_notices_are_found_where_they_stand(spark, nothing):
    rows = [(1, "some words first. RELEASED under the MIT\nLicense!"), (2, "under the MIT license"), (3, None), (4, ""),
            (5, "x y " * 50 + "Permission is hereby granted, free of charge, to any person getting a copy of this software and associated "
                "documentation files" + " z" * 50)]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id bigint, text string"), least=0.6).collect()
    assert [(r.doc_id, r.notice, r.first_word, r.last_word) for r in found] == [(1, "MIT", 3, 7), (5, "MIT-text", 100, 119)]
    assert licenses.license_notices(nothing).count() == 0


def test_licenses_are_named_by_wording_version_and_text():
    finder = licenses.NoticeFinder(license_wordings(), 0.8)
    texts = {name: wordings[0] for name, wordings in license_wordings().items() if name.endswith("-text")}
    assert {f"{name}-text" for name in ("AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC",
                                        "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0")} <= set(texts)
    notices = {
        "Licensed under the MIT License": "MIT",
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0-only",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "This work is licensed under the GNU General Public License, version 4": None,
        "under the terms of the GNU Lesser General Public License, version 2.1": "LGPL-2.1-only",
        "distributed under the GNU Affero General Public License v3 or later": "AGPL-3.0-or-later",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Licensed under the Apache License, Version 1.1": None,
        "Released under the BSD 2-Clause License": "BSD-2-Clause",
        "released under the ISC license": "ISC",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "published under CC0 1.0 Universal": "CC0-1.0",
    }
    found = finder.find(pa.array([f"some words, {text} and more" for text in [*notices, *texts.values()]]))
    assert [[name for i, name, *_ in found if i == k] for k in range(len(notices) + len(texts))] == [
        [name] if name else [] for name in [*notices.values(), *texts]]


def test_classifiers_learn_and_take_odd_rows(spark, docs, nothing):
    """Made-up insults and made-up junk, with a misspelling that training never sees."""
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(400):
        insult, junk = i % 4 == 0, i % 4 == 1
        rows.append((i, sentence(rng, 40) + " blockhead" * 3 * insult + " ### zz" * 12 * junk))
        labels.append((i, int(not junk), int(insult)))
    rows += [(1000, sentence(rng, 30) + " blokhead" * 3), (1001, sentence(rng, 30)), (1002, None), (1003, "")]
    made = spark.createDataFrame(rows, "doc_id bigint, text string")
    known = spark.createDataFrame(labels + [(2000, None, None)], "doc_id bigint, quality int, toxic int").where("doc_id % 5 != 0")
    toxic = {r.doc_id: r.score for r in toxicity.score_toxicity(made, known).collect()}
    good = {r.doc_id: r.score for r in quality.score_quality(made, known).collect()}
    held_out = range(0, 400, 5)
    assert sum((toxic[i] >= 0.5) == (i % 4 == 0) for i in held_out) >= 78
    assert sum((good[i] >= 0.5) == (i % 4 != 1) for i in held_out) >= 78
    assert toxic[1000] > 10 * toxic[1001] and toxic[1002] == toxic[1003] and good[1002] == good[1003]
    assert {r.score for r in quality.score_quality(docs, known.limit(0)).collect()} == {0.5}
    assert toxicity.score_toxicity(nothing, known).count() == 0


def test_text_scores_against_plain_counts(docs, texts, nothing):
    rows = {r.doc_id: r for r in text_scores.score_texts(docs, F.col("doc_id") % 3 != 0, tokenizer_file()).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), "end"] for i, t in texts.items()}
    counts = Counter(w for i, words in tokens.items() if i % 3 for w in words)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))) for w in words)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(words), sum(w in counts for w in words), counts.total())
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9) and rows[i].score < 0
    unseen = [i for i in texts if i % 3 == 0]
    assert sum(rows[i].score for i in unseen) > 2 * sum(rows[i].base_score for i in unseen)
    assert text_scores.score_texts(nothing, F.lit(True), tokenizer_file()).count() == 0


class CountingModel(language_model.AttentionModel):
    """Counts the subwords that the attention learns from."""

    def gradient(self, windows, missing, real):
        self.seen.add(int(real.sum()))
        return super().gradient(windows, missing, real)


def test_attention_learns_from_every_training_subword(spark, docs, monkeypatch):
    seen, counted = spark.sparkContext.accumulator(0), []

    def model(words, cells):
        made = CountingModel(words, cells)
        made.seen = seen
        counted.append(int(made.totals[1].sum()))
        return made

    monkeypatch.setattr(text_scores, "AttentionModel", model)
    text_scores.score_texts(docs, F.col("doc_id") % 3 != 0, tokenizer_file())
    assert counted == [seen.value] and seen.value > 1000


def test_chances_of_all_subwords_sum_to_one():
    ids, end = np.random.default_rng(4).integers(0, 300, 4000), 400
    bounds = np.array([0, 1500, 1500, 4000])
    words = language_model.Vocabulary.of(np.bincount(ids, minlength=end + 1).astype(float))
    model = language_model.AttentionModel(words, language_model.count_cells(ids, bounds, end, words))
    windows, missing, at = language_model.windows_of(ids, bounds, end)
    assert sorted(at[at >= 0]) == list(range(4000))
    before = model.gradient(windows, missing, at >= 0)
    assert before[-1] == 4000
    model.learned = model.learned - language_model.Adam(len(before) - 1).change(before[:-1] / before[-1])
    model.settle()
    tried = np.repeat(windows[3:4], end + 1, axis=0)
    tried[:, -1] = np.arange(end + 1)
    assert math.isclose((10.0 ** model.log_chances(tried, np.repeat(missing[3:4], end + 1, axis=0))[:, -1]).sum(), 1, rel_tol=1e-4)


def test_batched_attention_equals_a_loop_over_single_subwords():
    """Every subword's chance again, one at a time and from plain counts."""
    rng, end = np.random.default_rng(6), 60
    ids, bounds = rng.integers(0, 60, 300), np.array([0, 7, 8, 140, 300])
    words = language_model.Vocabulary.of(np.bincount(ids, minlength=end + 1).astype(float))
    model = language_model.AttentionModel(words, language_model.count_cells(ids, bounds, end, words))
    counts, rest = model.counts, model.rest
    windows, missing, at = language_model.windows_of(ids, bounds, end)
    model.settle()
    found = np.full(300, np.nan)
    found[at[at >= 0]] = model.log_chances(windows, missing)[at >= 0]

    def chance(table: int, context: int, new: int) -> float:
        row = counts[table][context]
        return (row[new] + language_model.SMOOTHING * rest[table][new]) / (row.sum() + language_model.SMOOTHING)

    for first, last in zip(bounds[:-1], bounds[1:]):
        for i in range(first, last):
            new, before = ids[i], {back: ids[i - back] if i - back >= first else end for back in range(1, 17)}
            # A window holds eight places before its first new subword; places before the text count only as the latest.
            reach = language_model.HEADWAY + 1 + (i - first) % language_model.HEADWAY
            query = model.queries[words.fine[before[1]]]
            odds = {0: model.pair[words.fine[before[1]]]}
            odds |= {back: query @ model.keys[words.fine[before[back]]] + model.distance[back - 1] for back in range(1, reach + 1)
                     if back <= i - first + 1}
            values = {0: chance(0, words.pair[before[2]] * language_model.PAIR + words.pair[before[1]], words.pair[new]) * words.pair_share[new],
                      1: chance(1, words.fine[before[1]], words.fine[new]) * words.fine_share[new]}
            values |= {back: chance(2, (min(back - 1, language_model.NEAR) - 1) * language_model.FAR + words.far[before[back]], words.far[new])
                       * words.far_share[new] for back in odds if back > 1}
            total = sum(math.exp(x) for x in odds.values())
            wanted = sum(math.exp(odds[back]) / total * values[back] for back in odds)
            assert math.isclose(found[i], math.log10(wanted), rel_tol=1e-3), (i, first)


def test_quality_training_turns_texts_into_ngrams_piece_by_piece(monkeypatch):
    """The arrays of all training texts together would take most of the memory, and where texts are cut doesn't matter."""
    rng = random.Random(11)
    made = pa.array([sentence(rng, 60) for _ in range(50)])
    marks = [i % 2 for i in range(50)]
    sizes = []
    ngrams = quality.ngrams
    monkeypatch.setattr(quality, "ngrams", lambda texts, bits: sizes.append(len(texts)) or ngrams(texts, bits))
    whole, constant = quality.train(made, marks)
    monkeypatch.setattr(quality, "TRAINING_BYTES", 2_000)
    weights, other = quality.train(made, marks)
    assert sizes[0] == 50 and len(sizes) > 10 and max(sizes[1:]) < 10
    assert np.array_equal(weights, whole) and other == constant and np.any(whole)
