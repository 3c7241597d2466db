"""The chained text stages on made-up rows with repeated and missing ids."""

from __future__ import annotations

import random

import corpus_pipeline
from shoplens.llm.storage import stored, work_folder


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("ka lo mi ne ru ta".split()) + rng.choice("ba de fi go".split()) for _ in range(words))


def test_stages_choose_rows_not_ids(spark):
    """Made-up junk is "### zz"; a shard is loaded twice, ids are missing, and one id has a good and a bad text."""
    rng = random.Random(4)
    junk = " ### zz" * 12
    known = [(i, sentence(rng, 40) + junk * (i % 2)) for i in range(300)]
    missing = [(None, sentence(rng, 40)) for _ in range(40)]
    near = sentence(rng, 100)
    rows = known + known[:100] + missing + [(None, missing[0][1]), (900, sentence(rng, 40)), (900, sentence(rng, 40) + junk),
                                            (902, missing[1][1]), (None, near), (901, near + " end"), (901, near + " end")]
    folder = work_folder(spark, "test-tables")
    spark.createDataFrame([(i, 1 - i % 2) for i in range(300)], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame([(i, t, "en", "s", "x") for i, t in rows],  # score is a column of the table
                                 "doc_id bigint, text string, lang string, source string, score string")

    good = stored(corpus_pipeline.keep_good_texts(spark, docs, folder), "good")
    wanted = [(i, t) for i, t in rows if junk not in t]
    order = lambda pairs: sorted(pairs, key=lambda x: (x[1], x[0] is None, x[0] or 0))
    assert order((r.doc_id, r.text) for r in good.collect()) == order(wanted)

    single = stored(corpus_pipeline.drop_exact_copies(spark, good, folder), "single")
    once = {}
    for i, text in order(wanted):
        once.setdefault(text, i)
    found = single.collect()
    assert len(found) == len(once) and {r.text: r.doc_id for r in found} == once

    apart = stored(corpus_pipeline.drop_near_copies(spark, single, folder), "apart")
    del once[near]
    found = apart.collect()
    assert len(found) == len(once) and {r.text: r.doc_id for r in found} == once

    drawn = [r.doc_id for r in corpus_pipeline.mix_sources(spark, apart, folder).collect()]
    assert 0 < drawn.count(None) < sum(i is None for i in once.values())
