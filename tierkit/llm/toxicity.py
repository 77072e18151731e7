"""Toxicity scores from a learned lexicon, misspellings and context included.

A lexicon of whole words and word stems is mined from labelled texts. It is
held as a trie, and Levenshtein automata run over all its branches at once:
each reachable set of (trie node, edits so far) becomes one state of a
deterministic automaton, built when a word first needs it. Most words leave
the automaton after a few letters. Around every match a window of words tells
quotation and talk about a word from abuse. A logistic regression turns the
evidence of a text into a score.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierkit.llm.learning import fit_logistic, labelled_sample, sigmoid
from tierkit.llm.words import split_words, windows

EDGE = b".,;:!?*#$%&|<>()[]{}\"'-_~/\\`"
QUOTES = tuple('"“”«»„‘’')
# Around a marked word, these may stand outside the quotation mark.
BESIDE_QUOTES = ".,;:!?()[]{}"
# Words that report or discuss speech, and words that address a person (en, de, fr, es).
REPORTING = frozenset(w.encode() for w in (
    "said says wrote quoted called word words term insult slur sagte schrieb wort nannte "
    "dit écrit mot terme dijo escribió palabra término").split())
ADDRESSING = frozenset(w.encode() for w in "you your you're du dich ihr tu toi vous tú usted vosotros".split())

MIN_SUPPORT = 5
MIN_PRECISION = 0.75
# Smallest log-likelihood ratio against the overall share of toxic texts. The
# test is made for about a million words and stems, so chance alone passes few.
MIN_SURPRISE = 30.0
STEM_LENGTHS = range(3, 9)
LEXICON_SIZE = 2_000
SAMPLE_ROWS = 20_000
WINDOW = 6
_SEEN_LIMIT = 400_000


@dataclass(frozen=True)
class Entry:
    """A lexicon word, or a stem that any ending may follow, and its log-odds of toxicity."""

    text: str
    stem: bool
    weight: float

    @property
    def edits(self) -> int:
        """Misspellings allowed: none in short entries, two in long ones."""
        return 0 if len(self.text) < 5 else 1 if len(self.text) < 9 else 2


class LexiconAutomaton:
    """Finds the lexicon entry nearest to a word, within the entry's allowed edits."""

    def __init__(self, entries: list[Entry]):
        self.entries = entries
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[int]] = [[]]
        self.allowed = [0]
        for i, e in enumerate(entries):
            node = 0
            self.allowed[0] = max(self.allowed[0], e.edits)
            for ch in e.text:
                node = self.children[node].setdefault(ch, len(self.children))
                if node == len(self.ends):
                    self.children.append({})
                    self.ends.append([])
                    self.allowed.append(0)
                self.allowed[node] = max(self.allowed[node], e.edits)
            self.ends[node].append(i)
        self.letters = {ch for c in self.children for ch in c}
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.word_match: list[tuple[int, int] | None] = []
        self.stem_match: list[tuple[int, int] | None] = []
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """The number of the state for nodes at their fewest edits, skipped letters added; -1 if none."""
        queue = list(reached.items())
        while queue:
            node, edits = queue.pop()
            if edits > reached.get(node, edits):
                continue
            for child in self.children[node].values():
                if edits < self.allowed[child] and edits + 1 < reached.get(child, 99):
                    reached[child] = edits + 1
                    queue.append((child, edits + 1))
        if not reached:
            return -1
        key = frozenset(reached.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
            best: dict[bool, tuple[int, int] | None] = {False: None, True: None}
            for node, edits in key:
                for i in self.ends[node]:
                    e = self.entries[i]
                    if edits <= e.edits and (best[e.stem] is None or (edits, i) < best[e.stem]):
                        best[e.stem] = (edits, i)
            self.word_match.append(best[False])
            self.stem_match.append(best[True])
        return self.states[key]

    def _step(self, state: int, ch: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.sets[state]:
            options = [(node, edits + 1)]
            options += [(child, edits + (ch != letter)) for letter, child in self.children[node].items()]
            for to, cost in options:
                if cost <= self.allowed[to] and cost < reached.get(to, 99):
                    reached[to] = cost
        return self._state(reached)

    def match(self, word: str) -> tuple[int, int] | None:
        """(edits, entry) of the nearest entry, or None."""
        state, best = self.start, None
        for ch in word:
            key = ch if ch in self.letters else ""
            to = self.moves[state].get(key)
            if to is None:
                to = self.moves[state][key] = self._step(state, key)
            if to < 0:
                return best
            state = to
            stem = self.stem_match[state]
            if stem is not None and (best is None or stem < best):
                best = stem
        end = self.word_match[state]
        return end if end is not None and (best is None or end <= best) else best


def _mark(word: bytes) -> tuple[bool, bool]:
    """Whether a quotation opens before this word, and whether one closes after it; marks inside a word are apostrophes."""
    bare = word.decode("utf-8", "replace").strip(BESIDE_QUOTES)
    if bare in QUOTES:
        return bare in "\"“«„‘", bare in "\"”»’"
    return bare.startswith(QUOTES), bare.endswith(QUOTES)


def quoted(words: list[bytes], at: int) -> bool:
    """Whether ``words[at]`` stands between an opening and a closing mark of one quotation, each at most ``WINDOW`` words off."""
    def inside(way: range, own: int, other: int) -> bool:
        for i in way:
            marks = _mark(words[i])
            # Seen from the match, the far side of another word comes second.
            if i != at and marks[other]:
                return False
            if marks[own]:
                return True
        return False

    return (inside(range(at, max(-1, at - WINDOW - 1), -1), 0, 1)
            and inside(range(at, min(len(words), at + WINDOW + 1)), 1, 0))


def context_score(words: list[bytes], at: int) -> float:
    """How much a match at ``words[at]`` counts: less when quoted or discussed, more when addressed."""
    around = words[max(0, at - WINDOW):at + WINDOW + 1]
    bare = {w.strip(EDGE) for w in around}
    return max(0.1, 1 - 0.7 * quoted(words, at) - 0.2 * bool(bare & REPORTING) + 0.2 * bool(bare & ADDRESSING))


@dataclass
class Matcher:
    """Matches in a text by entry and spelling; remembers words it has looked up."""

    automaton: LexiconAutomaton
    clean: set[bytes] = field(default_factory=set)
    known: dict[bytes, tuple[int, int]] = field(default_factory=dict)

    def find(self, text: bytes) -> tuple[int, dict[tuple[int, bool], list[float]]]:
        """The number of words, and the context scores of each (entry, misspelt)."""
        words = text.lower().split()
        fresh = set(words) - self.clean
        found = set()
        for w in fresh:
            if w not in self.known:
                hit = self.automaton.match(w.strip(EDGE).decode("utf-8", "replace"))
                if hit is None:
                    self.clean.add(w)
                    continue
                self.known[w] = hit
            found.add(w)
        matches: dict[tuple[int, bool], list[float]] = defaultdict(list)
        if found:
            for i, w in enumerate(words):
                if w in found:
                    edits, entry = self.known[w]
                    matches[entry, edits > 0].append(context_score(words, i))
        if len(self.clean) + len(self.known) > _SEEN_LIMIT:
            self.clean.clear()
            self.known.clear()
        return len(words), matches


def _evidence(n_words: int, matches: dict[tuple[int, bool], list[float]],
              weights: dict[tuple[int, bool], float]) -> list[float]:
    """Constant, summed weights of the entries found, and the matches' share of the words."""
    each = sum(max(0.0, weights[k]) * max(c) for k, c in matches.items())
    hits = sum(sum(c) for k, c in matches.items() if weights[k] > 0)
    return [1.0, np.log1p(each), np.log1p(100 * hits / max(n_words, 1))]


@dataclass
class ToxicityModel:
    """A lexicon, the weight of each entry spelt right or wrong, and the regression on top."""

    entries: list[Entry]
    weights: dict[tuple[int, bool], float]
    coefficients: np.ndarray

    def score_texts(self, texts: list[bytes | None], matcher: Matcher) -> np.ndarray:
        rows = [_evidence(*matcher.find(t or b""), self.weights) for t in texts]
        return sigmoid(np.array(rows).reshape(-1, 3) @ self.coefficients)

    def score(self, text: Column) -> Column:
        """Score column, 0 to 1, of a text column; null and empty texts get the score of no evidence."""
        model = self

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            matcher = Matcher(LexiconAutomaton(model.entries))
            for texts in batches:
                yield pd.Series(model.score_texts(list(texts), matcher), dtype="float64")

        return scored(text.cast("binary"))


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of each class that hold a word or stem, counted per batch."""
    for b in batches:
        counts = (Counter(), Counter())
        for text, label in zip(b["text"], b["label"]):
            words = {w.strip(EDGE).decode("utf-8", "replace") for w in text.lower().split()}
            units = {"=" + w for w in words if w}
            units.update("^" + w[:n] for w in words for n in STEM_LENGTHS if len(w) > n)
            counts[int(label > 0)].update(units)
        units = list(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"unit": units, "clean": [counts[0][u] for u in units],
                            "toxic": [counts[1][u] for u in units]})


def _log_odds(toxic: float, clean: float, n_toxic: int, n_clean: int) -> float:
    return float(np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1)))


def _surprise(toxic: int, clean: int, base: float) -> float:
    """Twice the log-likelihood ratio of the observed share of toxic texts against ``base``."""
    share = toxic / (toxic + clean)
    clean_part = clean * np.log((1 - share) / (1 - base)) if clean else 0.0
    return float(2 * (toxic * np.log(share / base) + clean_part))


def _with_opening(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds the smallest hash of a text's five-word windows, which near copies mostly share."""
    for b in batches:
        low = []
        for text in b["text"]:
            words = split_words([text.lower()])
            hashes, _ = windows(words.hashes, words.bounds, 5)
            low.append(int(min(hashes if len(hashes) else words.hashes, default=0)) >> 1)
        yield b.assign(low=low)


def mine_lexicon(sample: DataFrame) -> list[Entry]:
    """Words and stems that mark toxic texts of ``sample`` (text, label), best first.

    An entry needs ``MIN_SUPPORT`` toxic texts, ``MIN_PRECISION`` and
    ``MIN_SURPRISE``; near copies of a text count once. A stem is kept at its
    longest form that still covers the same texts.
    """
    sample = (sample.select("text", "label")
              .mapInPandas(_with_opening, "text binary, label int, low long")
              .dropDuplicates(["low", "label"]))
    sizes = {bool(r[0]): r[1] for r in sample.groupBy(F.col("label") > 0).count().collect()}
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    found = (sample.select("text", "label")
             .mapInPandas(_candidates, "unit string, clean long, toxic long")
             .groupBy("unit").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .filter((F.col("toxic") >= MIN_SUPPORT)
                     & (F.col("toxic") >= MIN_PRECISION * (F.col("toxic") + F.col("clean"))))
             .orderBy(F.desc(F.col("toxic") - F.col("clean")), F.desc(F.length("unit")), "unit")
             .limit(10 * LEXICON_SIZE).collect())
    base = n_toxic / max(n_toxic + n_clean, 1)
    found = [r for r in found if _surprise(r.toxic, r.clean, base) >= MIN_SURPRISE]
    ranked = sorted(found, key=lambda r: (-_log_odds(r.toxic, r.clean, n_toxic, n_clean) * r.toxic ** 0.5,
                                          r.unit[0] != "=", -len(r.unit), r.unit))
    kept: list[Entry] = []
    support: dict[str, int] = {}
    for r in ranked:
        word, stem = r.unit[1:], r.unit[0] == "^"
        covered = any(k.stem and word.startswith(k.text) for k in kept)
        implied = stem and any(k.text.startswith(word) and support[k.text] >= 0.8 * r.toxic for k in kept)
        if not covered and not implied and len(kept) < LEXICON_SIZE:
            kept.append(Entry(word, stem, _log_odds(r.toxic, r.clean, n_toxic, n_clean)))
            support[word] = r.toxic
    return kept


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", max_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model learned from up to ``max_rows`` labelled texts.

    Two thirds of them give the lexicon, the rest the weights of misspelt
    matches and the regression. Without labelled texts of both classes every
    score is the smoothed share of toxic labels.
    """
    sample = labelled_sample(docs, labels, label, max_rows, key, text)
    fold = F.pmod(F.xxhash64("text"), F.lit(3))
    entries = mine_lexicon(sample.filter(fold != 0))

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(LexiconAutomaton(entries))
        for b in batches:
            found = [matcher.find(t) for t in b["text"]]
            yield pd.DataFrame({
                "label": (b["label"] > 0).astype("int32"), "n_words": [n for n, _ in found],
                "entry": [[k[0] for k in m] for _, m in found],
                "misspelt": [[int(k[1]) for k in m] for _, m in found],
                "total": [[float(sum(c)) for c in m.values()] for _, m in found],
                "most": [[float(max(c)) for c in m.values()] for _, m in found]})

    rows = (sample.filter(fold == 0).select("text", "label")
            .mapInPandas(match, "label int, n_words long, entry array<int>, misspelt array<int>, "
                                "total array<double>, most array<double>").collect())
    n_toxic = sum(r.label for r in rows)
    n_clean = len(rows) - n_toxic
    seen = Counter((e, bool(m), r.label) for r in rows for e, m in zip(r.entry, r.misspelt))
    weights = {(i, False): e.weight for i, e in enumerate(entries)}
    for i in range(len(entries)):
        # Two toxic texts of prior belief that a near miss is the entry itself.
        weights[i, True] = _log_odds(seen[i, True, 1] + 2 * n_toxic / max(len(rows), 1),
                                     seen[i, True, 0], n_toxic, n_clean)
    # A match's contexts enter as their largest and their sum.
    x = [_evidence(r.n_words, {(e, bool(m)): [top, total - top] for e, m, top, total
                               in zip(r.entry, r.misspelt, r.most, r.total)}, weights) for r in rows]
    y = np.array([r.label for r in rows], float)
    if not 0 < n_toxic < len(rows):
        share = (n_toxic + 0.5) / (len(rows) + 2)
        return ToxicityModel(entries, weights, np.array([np.log(share / (1 - share)), 0, 0]))
    return ToxicityModel(entries, weights, fit_logistic(np.array(x), y))
