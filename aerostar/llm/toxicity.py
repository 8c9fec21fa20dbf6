"""Toxicity scores from a weighted finite-state pattern grammar.

Every word of a clause has a role (target, subject, negation, reported speech, or none) and
may be a hit: an insult, by word stems learnt from labelled documents, or a threat, by the
inflected forms of verbs of violence. Small transducers over these symbols rewrite and weight
the hits by what stands around them:

* *target*: a hit is aimed at somebody named before or after it; a threat with only a subject
  before it ("she killed the process") is not, and threats count only if they are aimed;
* *negation* and *reported speech* weaken the hits that follow.

They are composed to one transducer when the module is loaded. An Aho-Corasick automaton finds
the clauses with hits, and only those are read. A logistic curve, fitted on the same labelled
documents, turns clause weights into a score from 0 to 1.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.llm.storage import stored

#: Labelled documents that the model is fitted on at most, taken in the order of a hash of their id.
SAMPLE = 20_000
#: Toxic documents that must hold a stem, and evidence (likelihood ratio statistic) that it needs.
LEAST_DOCUMENTS, LEAST_EVIDENCE = 4, 25.0
#: Score from which a document counts as toxic.
LIMIT = 0.3

#: Verbs of violence: beginnings and the endings that each takes.
_VERBS = (
    ("kill murder destroy hurt", "- s ed ing"), ("strangl", "e es ed ing"),
    ("töt getöt", "e est et en ete eten"), ("umbring", "e st t en"), ("umgebracht", "-"), ("verprügel", "n t st te ten"),
    ("tu frapp étrangl", "er e es é ée ons ez ent erai era"),
    ("mat golpe", "ar o as a an é ó aré ará arán ado"), ("destru", "ir ido iré irá yo ye yes yen"))
THREATS = frozenset(
    verb + ending.strip("-") for verbs, endings in _VERBS for verb in verbs.split() for ending in endings.split())
TARGETS = frozenset((
    "you", "your", "him", "her", "them", "dich", "dir", "ihr", "euch", "sie", "te", "toi", "vous", "ti", "usted", "ustedes"))
SUBJECTS = frozenset(("he", "she", "they", "du", "tu", "il", "elle", "tú", "él", "ella"))
NEGATIONS = frozenset(("not", "never", "no", "isn't", "aren't", "nicht", "kein", "keine", "nie", "pas", "jamais", "nunca"))
REPORTS = frozenset((
    "said", "says", "called", "quoted", "wrote", "sagte", "nannte", "schrieb", "dit", "appelé", "écrit", "dijo", "llamó", "escribió"))
#: What a clause adds or takes for its context; a threat's weight.
TARGETED, NEGATED, REPORTED, THREAT = 1.25, 0.5, 0.6, 6.0
#: Words after a negation that it may govern.
SCOPE = 3

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_LETTERS = re.compile(r"[^\W\d_]+")
_CLAUSE_END = re.compile(r"[.!?;:\n]")
_FEATURES = 5


@dataclass(frozen=True)
class Model:
    """Stems with their weights (a final ``$`` ends the word there) and the logistic curve's coefficients."""

    stems: dict[str, float]
    curve: tuple[float, ...]


@dataclass(frozen=True)
class Transducer:
    """Arcs from (state, symbol) to (state, symbol, weight); symbols are pairs (role, hit)."""

    start: int | tuple
    arcs: dict[tuple, tuple]

    def run(self, symbols: Iterable[tuple[str, str]]) -> Iterator[tuple[tuple[str, str], float]]:
        state = self.start
        for symbol in symbols:
            state, out, weight = self.arcs[state, symbol]
            yield out, weight

    def then(self, other: Transducer) -> Transducer:
        """Composition: ``other`` reads what this one writes, and weights multiply."""
        start = (self.start, other.start)
        arcs, waiting, seen = {}, [start], {start}
        while waiting:
            state = waiting.pop()
            for symbol in SYMBOLS:
                mine, between, first = self.arcs[state[0], symbol]
                its, out, second = other.arcs[state[1], between]
                arcs[state, symbol] = (mine, its), out, first * second
                if (mine, its) not in seen:
                    seen.add((mine, its))
                    waiting.append((mine, its))
        return Transducer(start, arcs)


ROLES = {
    **dict.fromkeys(SUBJECTS, "subject"), **dict.fromkeys(TARGETS, "target"), **dict.fromkeys(NEGATIONS, "negation"),
    **dict.fromkeys(REPORTS, "report")}
HITS = ("", "insult", "threat", "aimed insult", "aimed threat")
SYMBOLS = [(role, hit) for role in ("", *dict.fromkeys(ROLES.values())) for hit in HITS]


def _transducer(states: int, move: Callable[[int, str], int], write: Callable[[int, str], tuple[str, float]]) -> Transducer:
    """A transducer whose states follow the roles of words and decide how hits are written and weighted."""
    return Transducer(0, {
        (state, (role, hit)): (move(state, role), (role, write(state, hit)[0]), write(state, hit)[1])
        for state in range(states) for role, hit in SYMBOLS})


def _aiming(threats_from: int) -> Transducer:
    """Hits after a subject (state 1) or a target (state 2) are aimed; threats only from the given state on."""

    def write(state: int, hit: str) -> tuple[str, float]:
        aimed = hit == "insult" and state >= 1 or hit == "threat" and state >= threats_from
        return (f"aimed {hit}" if aimed else hit), 1.0

    return _transducer(3, lambda state, role: max(state, {"subject": 1, "target": 2}.get(role, 0)), write)


def _weighting(states: int, move: Callable[[int, str], int], weight: float) -> Transducer:
    """Hits are weighted in every state but the first."""
    return _transducer(states, move, lambda state, hit: (hit, weight if hit and state else 1.0))


NEGATION = _weighting(SCOPE + 1, lambda state, role: SCOPE if role == "negation" else max(state - 1, 0), NEGATED)
REPORT = _weighting(2, lambda state, role: int(state or role == "report"), REPORTED)
AIM = _transducer(1, lambda state, role: 0, lambda state, hit: (hit, 0.0 if hit == "threat" else TARGETED if hit.startswith("aimed") else 1.0))
#: Reads a clause from its end: whom the words after a hit name.
BACKWARD = _aiming(1)
#: Reads the result from the start: whom the words before it name, and what weakens or strengthens it.
FORWARD = _aiming(2).then(NEGATION).then(REPORT).then(AIM)


class Grammar:
    """Finds and weights the hits of a text."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.lengths = sorted({len(stem.rstrip("$")) for stem in stems})
        self.finder = ahocorasick.Automaton()
        for word in THREATS | {stem.rstrip("$") for stem in stems}:
            self.finder.add_word(word, len(word))
        self.finder.make_automaton()

    def hit(self, word: str) -> tuple[str, float]:
        """Whether a word is a threat or an insult, and its weight."""
        if word in THREATS:
            return "threat", THREAT
        for length in self.lengths:
            if length > len(word):
                break
            if weight := self.stems.get(word[:length]):
                return "insult", weight
        weight = self.stems.get(f"{word}$")
        return ("insult", weight) if weight else ("", 0.0)

    def clauses(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Start, end and weight of each hit, weighted by its clause."""
        ends: list[int] | None = None
        high = -1
        for last, length in self.finder.iter(text):
            start = last - length + 1
            if start < high or start and text[start - 1].isalpha():
                continue
            if ends is None:
                ends = [-1, *(m.start() for m in _CLAUSE_END.finditer(text)), len(text)]
            at = bisect_left(ends, start)  # each clause is read once
            high = ends[at]
            words = list(_WORD.finditer(text, ends[at - 1] + 1, high))
            hits = [self.hit(_LETTERS.match(m[0])[0]) for m in words]
            if not any(hit for hit, _ in hits):
                continue
            symbols = [(ROLES.get(m[0], ""), hit) for m, (hit, _) in zip(words, hits)]
            symbols = [symbol for symbol, _ in BACKWARD.run(reversed(symbols))][::-1]
            for m, (hit, own), (_, weight) in zip(words, hits, FORWARD.run(symbols)):
                if hit and weight:
                    yield m.start(), m.end(), own * weight

    def features(self, text: str | None) -> tuple[float, ...]:
        text = (text or "").lower()
        words = text.count(" ") + text.count("\n") + 1
        weights = [weight for *_, weight in self.clauses(text)]
        total = sum(weights)
        return 1.0, math.log1p(total), 20 * total / (words + 20), max(weights, default=0.0), math.log1p(words) / 5


def _word_stems(text: str | None) -> Iterator[str]:
    """Distinct words (with a final ``$``) and word beginnings of a text."""
    for word in set(_LETTERS.findall((text or "").lower())):
        yield f"{word}$"
        for end in range(4, min(len(word), 10) + 1):
            yield word[:end]


def _count_stems(texts: DataFrame, wanted: frozenset[str] | None = None) -> DataFrame:
    """Documents that hold each stem, counted within each task and then over all."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                stems = set(_word_stems(text))
                counts.update(stems if wanted is None else stems & wanted)
        yield pd.DataFrame({"stem": list(counts), "n": list(counts.values())}).astype({"stem": str, "n": "int64"})

    return texts.select("text").mapInPandas(run, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))


def _evidence(a: int, b: int, toxic: int, clean: int) -> float:
    """Likelihood ratio statistic of a stem held by ``a`` toxic and ``b`` clean documents."""
    term = lambda seen, expected: seen * math.log(seen / expected) if seen else 0.0
    share, everything = (a + b) / (toxic + clean), toxic + clean
    return 2 * (term(a, toxic * share) + term(b, clean * share) + term(toxic - a, toxic * (1 - share)) + term(clean - b, clean * (1 - share)))


def _choose(toxic_counts: dict[str, int], clean_counts: dict[str, int], toxic: int, clean: int) -> dict[str, float]:
    """Stems with enough evidence, the strongest first; none extends or begins another."""
    found = []
    for stem, a in toxic_counts.items():
        b = clean_counts.get(stem, 0)
        if a * clean > 2 * b * toxic and (evidence := _evidence(a, b, toxic, clean)) > LEAST_EVIDENCE:
            found.append((evidence, len(stem), stem, math.log((a + 0.5) / (toxic + 1)) - math.log((b + 0.5) / (clean + 1))))
    chosen: dict[str, float] = {}
    starts: set[str] = set()
    for _, _, stem, weight in sorted(found, reverse=True):
        bare = stem.rstrip("$")
        if bare in starts or any(bare[:k] in chosen or f"{bare[:k]}$" in chosen for k in range(1, len(bare) + 1)):
            continue
        chosen[stem] = weight
        starts.update(bare[:k] for k in range(1, len(bare) + 1))
    return chosen


def _fit_curve(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a small penalty, by Newton steps."""
    curve, penalty = np.zeros(features.shape[1]), np.eye(features.shape[1]) * 0.5
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ curve, -30, 30)))
        slope = features.T @ (p - labels) + penalty @ curve
        curve = curve - np.linalg.solve((features.T * (p * (1 - p))) @ features + penalty, slope)
    return tuple(float(c) for c in curve)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn stems and curve from the ``text`` of documents and the ``toxic`` label of their ``doc_id``; NULL labels do not count.

    At most ``sample`` labels are used, chosen before any text is read. So they can be sent to
    every task, no text is shuffled, and what is gathered on the driver, stem counts and five
    numbers per document, has a bound.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")
    toxic_rows, clean_rows = rows.where("toxic = 1"), rows.where("toxic != 1")
    toxic, clean = toxic_rows.count(), clean_rows.count()
    if not toxic or not clean:
        return Model({}, (-30.0 if clean or not toxic else 30.0, *[0.0] * (_FEATURES - 1)))
    held = {r["stem"]: r["n"] for r in _count_stems(toxic_rows).where(F.col("n") >= LEAST_DOCUMENTS).collect()}
    also = {r["stem"]: r["n"] for r in _count_stems(clean_rows, frozenset(held)).collect()}
    stems = _choose(held, also, toxic, clean)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grammar = Grammar(stems)
        for batch in batches:
            yield pd.DataFrame({"x": [list(grammar.features(t)) for t in batch["text"]], "toxic": batch["toxic"] == 1})

    points = rows.mapInPandas(run, "x array<double>, toxic boolean").collect()
    return Model(stems, _fit_curve(np.array([p["x"] for p in points]), np.array([p["toxic"] for p in points], dtype=float)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per document: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.3).

    NULL and empty texts match nothing and get the curve's value for that.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grammar, curve = Grammar(model.stems), np.array(model.curve)
        for batch in batches:
            points = np.array([grammar.features(text) for text in batch["text"]]).reshape(-1, _FEATURES)
            scores = 1 / (1 + np.exp(-np.clip(points @ curve, -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= LIMIT).astype("int32")})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        run, "doc_id long, score double, predicted int")
