"""Toxicity scores from a learned lexicon, matched with misspellings and weighed by context.

The lexicon holds word stems that labelled toxic documents have and clean ones lack. It is kept as a trie, and the
Levenshtein automata of all stems run over it together: a state is the set of trie nodes that the letters read so
far can lead to, with the edits spent. States are worked out when first met, so a known word takes one table look-up
per letter. A hit counts less if the words around it quote or report it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The model is fitted on about this many labelled documents, chosen by hash; all if there are fewer.
SAMPLE_DOCUMENTS = 20_000
STEM_LETTERS = (4, 14)
#: Stems shorter than this must match exactly.
FUZZY_LETTERS = 5
#: A stem must explain this share of the toxic documents (and two at least), where a document counts REPEAT as much
#: after each stem chosen for it; or it must be in COMMON_SUPPORT of them (and in five).
LEAST_GAIN, REPEAT = 0.005, 0.25
COMMON_SUPPORT = 0.05
#: Clean documents that a stem may be in, as a share of its toxic ones.
MOST_CLEAN = 0.02
THRESHOLD = 0.7
#: Most that one misspelt stem can add to a score if fewer than ENOUGH labelled documents hold it without any exact stem.
MISSPELT, ENOUGH = 0.6, 5

WORD = re.compile(r"\w+")
WINDOW_CHARS = 60
KNOWN_WORDS = 100_000
#: Verbs of reporting in English, German, French and Spanish.
REPORTING = re.compile(r"\b(?:said|says|called|calls|wrote|writes|quoted?|reported|sagte|nannte|schrieb|zitierte|dit|appelé|écrit|cité|dijo|llamó|escribió|citó)\b", re.I)
QUOTES = re.compile("[\"“”„«»‹›]")


class Automaton:
    """Finds the stem that a word begins with, allowing one edit in longer stems."""

    def __init__(self, stems: list[str]):
        self._children: list[dict[str, int]] = [{}]
        self._ends: dict[int, str] = {}
        self._fuzzy = [False]  # whether a stem below the node allows an edit
        for stem in stems:
            node = 0
            for letter in stem:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._fuzzy.append(False)
                self._fuzzy[node] |= len(stem) >= FUZZY_LETTERS
                node = self._children[node][letter]
            self._ends[node] = stem
            self._fuzzy[node] |= len(stem) >= FUZZY_LETTERS
        start = self._with_skips({(0, 0)})
        self._numbers, self._states = {start: 0}, [start]
        self._next: list[dict[str, int]] = [{}]
        self._best = [self._accepted(start)]
        self._known: dict[str, tuple[int, str] | None] = {}

    def _with_skips(self, state: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Also the nodes reached by leaving out one letter of a stem."""
        skipped = {(child, 1) for node, edits in state if not edits for child in self._children[node].values() if self._fuzzy[child]}
        return frozenset(state | {s for s in skipped if (s[0], 0) not in state})

    def _accepted(self, state: frozenset[tuple[int, int]]) -> tuple[int, str] | None:
        return min(((edits, self._ends[n]) for n, edits in state if n in self._ends and (not edits or len(self._ends[n]) >= FUZZY_LETTERS)), default=None)

    def _step(self, number: int, letter: str) -> int:
        reached = set()
        for node, edits in self._states[number]:
            child = self._children[node].get(letter)
            if child is not None:
                reached.add((child, edits))
            if not edits and self._fuzzy[node]:
                reached.add((node, 1))  # a letter too many
                reached.update((c, 1) for c in self._children[node].values() if c != child and self._fuzzy[c])
        state = self._with_skips(reached)
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._next.append({})
            self._best.append(self._accepted(state))
        self._next[number][letter] = self._numbers[state]
        return self._numbers[state]

    def find_all(self, words: set[str]) -> dict[str, tuple[int, str]]:
        """The closest match of each word that has one. Words are remembered, up to a bound."""
        known = self._known
        if len(known) > KNOWN_WORDS:
            known.clear()
        known.update([(word, self.find(word)) for word in words if word not in known])
        return {word: found for word in words if (found := known[word])}

    def find(self, word: str) -> tuple[int, str] | None:
        """Edits and stem of the closest match at the start of ``word``."""
        state, best = 0, None
        for letter in word:
            after = self._next[state].get(letter)
            state = self._step(state, letter) if after is None else after
            found = self._best[state]
            if found and (best is None or found < best):
                best = found
            if not self._states[state]:
                break
        return best


@dataclass
class Model:
    """Chance that a hit marks a toxic document, by stem and edits; ``quoted`` scales hits in quotations."""

    chances: dict[tuple[int, str], float]
    quoted: float = 1.0
    _automaton: Automaton | None = field(default=None, repr=False, compare=False)

    def hits(self, text: str) -> list[tuple[int, str, bool]]:
        """Each matched word as edits, stem, and whether it is quoted or reported."""
        if self._automaton is None:
            self._automaton = Automaton(sorted({stem for _, stem in self.chances}))
        lower = text.lower()
        matches = self._automaton.find_all(set(WORD.findall(lower)))
        if not matches:
            return []
        out = []
        for word in WORD.finditer(lower):
            if word[0] in matches:
                before, after = lower[max(0, word.start() - WINDOW_CHARS) : word.start()], lower[word.end() : word.end() + WINDOW_CHARS]
                inside = len(QUOTES.findall(before)) % 2 == 1 and bool(QUOTES.search(after))
                out.append((*matches[word[0]], inside or bool(REPORTING.search(before))))
        return out

    def score(self, text: str | None) -> float:
        """From 0 to 1; 0 for null and empty texts and those without a hit."""
        best: dict[tuple[int, str], float] = {}
        for edits, stem, quoted in self.hits(text or ""):
            chance = self.chances.get((edits, stem), 0.0) * (self.quoted if quoted else 1.0)
            best[edits, stem] = max(chance, best.get((edits, stem), 0.0))
        return 1.0 - float(np.prod([1.0 - c for c in best.values()]))

    def __getstate__(self) -> dict:
        return {"chances": self.chances, "quoted": self.quoted, "_automaton": None}


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> Model:
    """Learn the lexicon and its weights from ``labels`` (``key`` and a 0/1 ``label``; nulls are left out).

    Equal texts count once. Without toxic or without clean documents, the model finds nothing.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("toxic"))
    n = known.count()
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, n))
    sample = known.where(F.pmod(F.xxhash64(key, F.lit(3)), F.lit(1_000_000)) < 1_000_000 * share)
    texts = documents.select(key, text).join(F.broadcast(sample), key).groupBy(F.lower(text).alias("text")).agg(F.max("toxic").alias("toxic"))
    texts = texts.where("text is not null").withColumn("id", F.xxhash64("text"))
    totals = dict(texts.groupBy("toxic").count().collect())
    if not totals.get(1) or not totals.get(0):
        return Model({})

    words = texts.select("id", "toxic", F.explode(F.array_distinct(F.split("text", r"[^\p{L}]+"))).alias("word"))
    least, most = STEM_LETTERS
    clean = F.count(F.when(F.col("toxic") == 0, 1)).alias("clean")
    words = words.where(F.char_length("word") >= least).groupBy("word").agg(clean, F.collect_set(F.when(F.col("toxic") == 1, F.col("id"))).alias("ids"))
    # A word of many clean documents rules out every stem that it begins with, whatever its toxic ones.
    bound = MOST_CLEAN * totals[1]
    words = words.withColumn("ids", F.when(F.col("clean") <= bound, F.col("ids")).otherwise(F.array().cast("array<long>")))
    stems = words.select("clean", "ids", F.explode(F.transform(F.sequence(F.lit(least), F.least(F.char_length("word"), F.lit(most))), lambda n: F.substr("word", F.lit(1), n))).alias("stem"))
    found = stems.groupBy("stem").agg(F.sum("clean").alias("clean"), F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids"))
    found = found.where((F.size("ids") >= max(LEAST_GAIN * totals[1], 2)) & (F.col("clean") <= MOST_CLEAN * F.size("ids")))
    chosen = _cover([(r["stem"], r["ids"]) for r in found.select("stem", "ids").collect()], totals[1])
    if not chosen:
        return Model({})

    draft = Model({(0, stem): 1.0 for stem in chosen})

    @F.arrow_udf("array<struct<edits int, stem string, quoted boolean, alone boolean>>")
    def hits(rows: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("edits", pa.int32()), ("stem", pa.string()), ("quoted", pa.bool_()), ("alone", pa.bool_())]))
        found = [set(draft.hits(t.as_py())) for t in rows]
        return pa.array([[dict(zip(("edits", "stem", "quoted", "alone"), (*h, all(edits for edits, *_ in one)), strict=True)) for h in one] for one in found], kind)

    seen = texts.select("toxic", F.explode(hits("text")).alias("hit")).groupBy("hit.edits", "hit.stem", "hit.quoted", "hit.alone").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("documents")).collect()
    counts: dict[object, np.ndarray] = defaultdict(lambda: np.zeros(2))
    for r in seen:
        counts[r["edits"], r["stem"]] += (r["toxic"], r["documents"])
        if r["alone"]:
            counts["alone", r["stem"]] += (r["toxic"], r["documents"])
        if r["quoted"]:
            counts["quoted"] += (r["toxic"], r["documents"])
    chances = {(0, stem): 0.5 for stem in chosen} | {(1, stem): 0.5 for stem in chosen if len(stem) >= FUZZY_LETTERS}
    for at in chances:
        # A stem was chosen for being a sign of toxicity. One misspelling alone is none, unless documents without exact stems show it.
        toxic, documents_ = counts[at]
        chances[at] = float((toxic + 0.5) / (documents_ + 1))
        if at[0] == 1:
            toxic, documents_ = counts["alone", at[1]]
            learned = float((toxic + 0.5) / (documents_ + 1)) if documents_ >= ENOUGH else 0.0
            chances[at] = max(min(MISSPELT, chances[at]), learned)
    toxic, documents_ = counts["quoted"]
    return Model(chances, float((toxic + 0.5) / (documents_ + 2.0)))


def _cover(candidates: list[tuple[str, list[int]]], toxic: int) -> list[str]:
    """Stems that explain the toxic documents, strongest first, and all others that a good part of them holds."""
    candidates.sort()
    numbers = {one: i for i, one in enumerate({i for _, ids in candidates for i in ids})}
    rows = np.repeat(np.arange(len(candidates)), [len(ids) for _, ids in candidates])
    documents = np.array([numbers[i] for _, ids in candidates for i in ids], np.int64)
    support = np.bincount(rows, minlength=len(candidates))
    common = support >= max(COMMON_SUPPORT * toxic, 5)
    weights, chosen = np.ones(len(numbers)), []
    open_ = np.ones(len(candidates), bool)
    while open_.any():
        gains = np.round(np.where(open_, np.bincount(rows, weights[documents], len(candidates)), 0), 9)
        gains[(gains < max(LEAST_GAIN * toxic, 2)) & ~common] = 0
        best = int(np.argmax(gains))
        if not gains[best]:
            break
        # The longest stem that does about as well says more exactly what the words have in common.
        same = _longer(candidates, best)
        best = max((i for i in same if gains[i] >= 0.95 * gains[best]), key=lambda i: len(candidates[i][0]))
        stem = candidates[best][0]
        chosen.append(stem)
        weights[documents[rows == best]] *= REPEAT
        open_[_longer(candidates, best)] = False
        open_[[i for i in np.flatnonzero(open_).tolist() if stem.startswith(candidates[i][0])]] = False
    return chosen


def _longer(candidates: list[tuple[str, list[int]]], at: int) -> list[int]:
    """The candidate and those that it begins; they follow it in alphabetical order."""
    end = at
    while end < len(candidates) and candidates[end][0].startswith(candidates[at][0]):
        end += 1
    return list(range(at, end))


def score(model: Model, text: Column | str) -> Column:
    """The score of each text by ``model``."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return scores(text)
