"""Find license notices in texts.

Every text is covered by overlapping windows of several lengths.  A window whose MinHash agrees
with that of a notice in any of its bands retrieves the notice; how many of the notice's shingles
the text then holds there decides, and its version must be the very one that the notice names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoplens.llm.encoding import split_words, text_slices
from shoplens.llm.hashing import mixed, word_hashes
from shoplens.llm.license_wordings import license_wordings

SHINGLE = 5
# One number per band.  A window is at most four times as long as its notices, so a notice that is
# 80 per cent there has a similarity of 0.17 or more and is missed with a chance under 0.83 ** 48.
BANDS = 48
_FACTORS = mixed(np.arange(BANDS, dtype="u8")) | np.uint64(1)


# Longer notices are told apart by their text, also where the line with the version is missing.
VERSIONED = 60
_NUMBER = re.compile(r"v?\d+|[al]?gplv\d+")


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of SHINGLE words, and where each text's begin; the same of single words.

    Signs do not count.
    """
    codes, bounds, words = split_words(pc.replace_substring_regex(pc.fill_null(texts, ""), r"[^\pL\pN\s]+", " "))
    hashes = np.append(word_hashes(words)[codes], np.zeros(SHINGLE, "u8"))
    rolled = np.zeros(len(codes), "u8")
    for i in range(SHINGLE):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(codes)]
    last = np.repeat(bounds[1:], np.diff(bounds))
    inside = np.arange(len(codes)) + SHINGLE <= last
    return mixed(rolled[inside]), np.concatenate([[0], np.cumsum(inside)])[bounds], hashes[:len(codes)], bounds


def _version(notice: str) -> list[str]:
    """The numbers in a short notice with the word before them; none if it names no version."""
    words = re.sub(r"[\W_]+", " ", notice).lower().split()
    at = [i for i, word in enumerate(words) if _NUMBER.fullmatch(word)]
    return words[max(0, at[0] - 1):at[-1] + 1] if at and len(words) < VERSIONED else []


def _most_held(codes: list[int], at: list[int], length: int) -> list[tuple[int, int]]:
    """For each place: how many distinct codes lie within ``length`` places from it, and the end of these."""
    held, seen, end = [], {}, 0
    for start, place in enumerate(at):
        while end < len(at) and at[end] < place + length:
            seen[codes[end]] = seen.get(codes[end], 0) + 1
            end += 1
        held.append((len(seen), end))
        seen[codes[start]] -= 1
        if not seen[codes[start]]:
            del seen[codes[start]]
    return held


class NoticeFinder:
    """Retrieves and verifies notices; each wording has at least SHINGLE words."""

    def __init__(self, notices: Mapping[str, str | Sequence[str]], least: float):
        named = [(name, text) for name, texts in notices.items() for text in ([texts] if isinstance(texts, str) else texts)]
        hashes, bounds, _, _ = _shingles(pa.array([text for _, text in named], pa.string()))
        self.least = least
        self.names = [name for name, _ in named]
        self.places = np.diff(bounds).tolist()
        self.notices = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        if any(not len(notice) for notice in self.notices):
            raise ValueError(f"a notice needs {SHINGLE} words or more")
        self.versions = [word_hashes([word.encode() for word in _version(text)]) if _version(text) else None for _, text in named]
        self.digits = set(word_hashes([str(i).encode() for i in range(1, 10)]).tolist())
        # Windows of 2, 4, 8 ... shingles, each at least twice as long as its notices.
        self.levels = np.array([int(np.ceil(np.log2(len(notice)))) + 1 for notice in self.notices])
        # By band and level: the sorted MinHashes and their notices.
        self.wanted = []
        for factor in _FACTORS:
            least_hash = np.array([(notice * factor).min() for notice in self.notices])
            self.wanted.append({})
            for level in np.unique(self.levels).tolist():
                chosen = np.flatnonzero(self.levels == level)
                chosen = chosen[np.argsort(least_hash[chosen], kind="stable")]
                self.wanted[-1][level] = least_hash[chosen], chosen
        self.known = np.unique(np.concatenate(self.notices)) if self.notices else np.zeros(0, "u8")

    def _retrieved(self, hashes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int, int]]:
        """Text, notice and first shingle of the windows that agree with a notice in a band."""
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        place = np.arange(len(hashes)) - bounds[text]
        # A window can only agree through a shingle of a notice, so texts without any are done.
        some = np.zeros(len(bounds) - 1, bool)
        some[text[np.isin(hashes, self.known)]] = True
        hashes, text, place = (x[some[text]] for x in (hashes, text, place))
        found = set()
        for factor, wanted in zip(_FACTORS, self.wanted):
            least, owner, start = hashes * factor, text, place
            for level in range(1, int(self.levels.max(initial=0)) + 1):
                # The next longer windows: two neighbours of one text, at every other place of the last ones.
                joined = least.copy()
                pairs = np.flatnonzero(owner[1:] == owner[:-1])
                joined[pairs] = np.minimum(least[pairs], least[pairs + 1])
                if level in wanted:
                    values, notices = wanted[level]
                    first, last = (np.searchsorted(values, joined, side) for side in ("left", "right"))
                    for i in np.flatnonzero(last > first):
                        found.update((int(owner[i]), int(notice), int(start[i])) for notice in notices[first[i]:last[i]])
                even = np.flatnonzero((start >> (level - 1)) % 2 == 0)
                least, owner, start = joined[even], owner[even], start[even]
        return found

    def _names_version(self, version: np.ndarray | None, words: np.ndarray, first: int, last: int) -> bool:
        """Whether the words from ``first`` to ``last`` hold the version, with no further number after it."""
        if version is None:
            return True
        for at in range(first, last + 2 - len(version)):
            end = at + len(version)
            if np.array_equal(words[at:end], version) and (end == len(words) or int(words[end]) not in self.digits):
                return True
        return False

    def find(self, texts: pa.Array) -> list[tuple[int, str, float, int, int]]:
        """Text, notice, contained part, first and last word of every notice found, in order.

        Of notices that overlap, the one with the most shingles there is meant.
        """
        hashes, bounds, words, word_bounds = _shingles(texts)
        matches = set()
        for text, i, start in self._retrieved(hashes, bounds):
            notice, places, width = self.notices[i], self.places[i], 1 << int(self.levels[i])
            first = max(bounds[text], bounds[text] + start - places)
            here = hashes[first:min(bounds[text + 1], bounds[text] + start + width + places)]
            codes = np.minimum(np.searchsorted(notice, here), len(notice) - 1)
            at = np.flatnonzero(notice[codes] == here)
            if len(at) < self.least * len(notice):
                continue
            # The notice where it is most complete: as many places as it has shingles.
            held = _most_held(codes[at].tolist(), at.tolist(), places)
            free = -1
            for a in sorted(range(len(held)), key=lambda a: (-held[a][0], a)):
                n, end = held[a]
                if n < self.least * len(notice):
                    break
                if free >= 0 and abs(int(at[a]) - free) < places + SHINGLE:
                    continue
                free = int(at[a])
                begin, last = int(first - bounds[text]) + free, int(first - bounds[text] + at[end - 1]) + SHINGLE - 1
                if self._names_version(self.versions[i], words[word_bounds[text]:word_bounds[text + 1]], begin, last):
                    matches.add((text, -n, -n / len(notice), begin, last, self.names[i]))
        chosen: list[tuple[int, str, float, int, int]] = []
        taken: dict[int, list[tuple[int, int]]] = {}
        for text, _, part, begin, last, name in sorted(matches):
            spans = taken.setdefault(text, [])
            if all(last < a or begin > b for a, b in spans):
                spans.append((begin, last))
                chosen.append((text, name, -part, begin, last))
        return sorted(chosen, key=lambda match: (match[0], match[3]))


def license_notices(docs: DataFrame, notices: Mapping[str, str | Sequence[str]] | None = None, least: float = 0.8) -> DataFrame:
    """All license notices in all texts, one row per occurrence.

    ``docs`` needs doc_id and text; other columns are ignored.  Case and signs do not count.  A
    notice is found where at least ``least`` of its five-word shingles stand together and the version
    it names is there.  ``notices`` has one or more wordings by name.  Returns
    doc_id, notice, contained (the part of its shingles found), first_word and last_word (from 0).
    Missing, empty and very short texts hold no notice.
    """
    finder = NoticeFinder(license_wordings() if notices is None else notices, least)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                ids = batch.column(0)[part].to_pylist()
                rows = [(ids[text], *rest) for text, *rest in finder.find(batch.column(1)[part])]
                types = (pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32())
                columns = zip(*rows) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["doc_id", "notice", "contained", "first_word", "last_word"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id bigint, notice string, contained double, first_word int, last_word int")
