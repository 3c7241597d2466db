"""Operators that rewrite texts and conversations, against plain Python versions of the same rules."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import pytest

from shoplens.llm import conversation_repair, fill_middle, repeated_passages

COLUMNS = "doc_id bigint, text string, n bigint, form string, node string, slice string"


def table(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, 1, None, "x", "y") for i, text in texts], COLUMNS)


def plainly_moved(doc_id: int | None, text: str, percent: int) -> tuple:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 40])
def test_fill_in_middle_against_cutting_by_hand(spark, percent):
    rng = random.Random(3)
    parts = ["é", "a", "\n", "\n\n", "<", "P>", "<S", ">", "<M", "\r", "漢字", " word"]
    texts = [None, "", "\n", "no end", "<P>", "x\n<S>\n", ">", "a<P", ">b", "long line\n" * 20_000]
    texts += ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(400)]
    rows = [*enumerate(texts, start=-2), (None, "a\nb\nc"), (5, texts[7])]  # one missing and one repeated doc_id
    found = fill_middle.restore_texts(fill_middle.fill_in_middle(table(spark, rows), percent=percent)).collect()
    wanted = Counter((i, *plainly_moved(i, text or "", percent), text or "") for i, text in rows)
    assert Counter(map(tuple, found)) == wanted
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    assert fill_middle.restore_texts(fill_middle.fill_in_middle(table(spark, []))).count() == 0


def plainly_removed(texts: list[str | None], least: int) -> list[tuple[int, int, str]]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    seen = Counter(tuple(w[i:i + least]) for w in words for i in range(len(w) - least + 1))
    result = []
    for w in words:
        gone = {j for i in range(len(w) - least + 1) if seen[tuple(w[i:i + least])] > 1 for j in range(i, i + least)}
        result.append((len(w), len(gone), " ".join(word for j, word in enumerate(w) if j not in gone)))
    return result


@pytest.mark.parametrize("least,slice_bytes", [(35, 4_000_000), (35, 3_000), (8, 2_000), (5, 500)])
def test_repeated_passages_against_all_windows(spark, monkeypatch, least, slice_bytes):
    """Passages of many lengths, with changes, at the ends of texts, next to each other and within one text."""
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", slice_bytes)
    rng = random.Random(least)

    def prose(n: int) -> str:
        return " ".join(rng.choice("ka lo mi ne ru ta so".split()) + rng.choice("ba de fi go li".split()) for _ in range(n))

    passages = [prose(n) for n in (least - 1, least, least + 1, least + 9, 3 * least, 10 * least)]
    texts = [None, "", " \n", "one", "la " * 200, "la " * least, "da du " * 90, prose(4000)]
    for _ in range(120):
        pieces = [rng.choice([prose(rng.randint(0, 60)), rng.choice(passages)]) for _ in range(rng.randint(1, 5))]
        words = " ".join(pieces).split()
        if words and rng.random() < 0.4:
            words[rng.randrange(len(words))] = "changed"
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts += [texts[20], texts[20], texts[7]]
    rows = [(None if i == 30 else i, text) for i, text in enumerate(texts)]
    found = repeated_passages.remove_repeats(table(spark, rows), least).collect()
    wanted = Counter((i, *result) for (i, _), result in zip(rows, plainly_removed(texts, least)))
    assert Counter(map(tuple, found)) == wanted
    assert repeated_passages.remove_repeats(table(spark, []), least).count() == 0


def plainly_repaired(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Try every sequence of edits with up to three insertions."""
    faults = conversation_repair.faults(turns)
    options = []
    for size in range(len(turns), len(turns) + 4):
        for audit in itertools.product("DIKR", repeat=size):
            if len(turns) != size - audit.count("I"):
                continue
            for new in itertools.product(("user", "assistant"), repeat=audit.count("I") + audit.count("R")):
                rest, roles, cost, result = iter(zip(turns, faults)), iter(new), 0, []
                for edit in audit:
                    turn, fault = ((None, ""), None) if edit == "I" else next(rest)
                    if edit == "D":
                        cost += 4
                        continue
                    cost += (edit != "K") * 3 + (fault == "truncated") * 3 + (fault in ("blank", "duplicate")) * 1000
                    result.append((turn[0] if edit == "K" else next(roles), turn[1]))
                if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in result)):
                    options.append((cost, "".join(audit), result))
    return min(options)


def test_repairs_against_all_edits():
    """Made-up turns: every kind of role and fault, in conversations of up to four turns."""
    rng = random.Random(4)
    turns = [(role, text) for role in ("system", "user", "assistant", "tool", "") for text in ("Yes.", "No!", "cut off", " ")]
    for size in (0, 1, 1, 2, 2, 2, *[3] * 30, *[4] * 12):
        talk = rng.choices(turns, k=size)
        assert conversation_repair.repair(talk) == plainly_repaired(talk), talk


def test_long_conversations_cost_as_much_as_their_parts():
    sound = [("user", "Why?"), ("assistant", "So.")]
    talk = [(role, f"{i} {text}") for i in range(3000) for role, text in sound]
    assert conversation_repair.repair(talk) == (0, "K" * 6000, talk)
    del talk[2999]
    assert conversation_repair.repair(talk)[:2] == (3, "K" * 2999 + "I" + "K" * 3000)


def test_conversation_table_with_odd_rows(spark):
    """Made-up turns with missing values, repeated rows, gaps and a conversation without turns."""
    rows = [(1, 0, "user", "Hi?"), (1, 4, "assistant", "Yes."), (1, 4, "assistant", "Yes."), (2, None, None, None),
            (3, 7, "user", "A?"), (3, None, "system", "Rules."), (3, 8, "assistant", "cut"), (None, 1, "user", "B?")]
    data = spark.createDataFrame([(*row, "x", 0) for row in rows], "conv_id bigint, turn bigint, role string, text string, row string, cost int")
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id bigint")
    found = {row.conv_id: tuple(row)[1:] for row in conversation_repair.repair_conversations(data, ids).collect()}
    assert found == {
        1: (3, 0, 1, 0, 1, 4, "KKD", [("user", "Hi?"), ("assistant", "Yes.")]),
        2: (0, 1, 0, 0, 0, 4, "D", []),
        3: (0, 0, 0, 1, 0, 3, "KKK", [("system", "Rules."), ("user", "A?"), ("assistant", "cut")]),
        None: (0, 0, 0, 0, 0, 3, "KI", [("user", "B?"), ("assistant", "")]),
        9: (0, 0, 0, 0, 0, 0, "", []),
    }
    assert conversation_repair.repair_conversations(data.limit(0)).count() == 0
