"""Toxicity by a weighted finite-state grammar over clauses.

Small transducers follow one matter each as they read a clause word by word: insults, threats, who
is addressed, negation and reported speech. Their composition is one deterministic machine whose
transitions emit how an insult or a threat was meant, so a clause is scored and not a lone word. The
insult vocabulary and the weight of each finding are learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import product
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.staging import staged

# Function words of the grammar, in English, German, French and Spanish.
THREATS = "kill hurt destroy beat töten verletzen vernichten tuer blesser détruire matar herir destruir".split()
TARGETS = "you your he she they du ihr sie dein euch tu vous ton votre eres usted ustedes vosotros".split()
NEGATIONS = "not never no nobody nicht kein keine nie pas jamais aucun nunca ningún jamás".split()
REPORTS = "said says called wrote quoted sagte schrieb nannte dit appelé écrit dijo llamó escribió".split()

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
FINDINGS = ("insult", "insult_at_target", "negated", "reported", "threat", "threat_at_target")
PRIOR = np.array([3.0, 4.0, 0.5, 1.0, 0.5, 3.0])
NEGATION_REACH = 3
TOXIC_ROWS, CLEAN_ROWS = 4_000, 12_000
# A stem needs this many different left neighbours in toxic texts to be looked at.
LEAST_CONTEXTS = 4
THRESHOLD = 0.7
WORD = re.compile(r"[^\W\d_]+")
CLAUSE_ENDS = ".!?;:\n"
CLAUSE_END = re.compile(f"[{CLAUSE_ENDS}]")


def composed() -> dict[tuple[tuple[int, int, int], int], tuple[tuple[int, int, int], int | None]]:
    """(state, word class) -> (next state, finding) of the composition of the five transducers.

    A state holds one part for each transducer that remembers: the words a negation still reaches,
    whether speech is reported, and whether somebody was addressed.
    """
    machine = {}
    for state in product(range(NEGATION_REACH + 1), (0, 1), (0, 1)):
        for word in range(6):
            reach, reported, addressed = state
            found = None
            if word in (INSULT, THREAT):
                plain = FINDINGS.index("insult" if word == INSULT else "threat") + addressed
                found = FINDINGS.index("negated") if reach else FINDINGS.index("reported") if reported else plain
            after = NEGATION_REACH if word == NEGATION else max(0, reach - 1)
            machine[state, word] = (after, int(reported or word == REPORT), int(addressed or word == TARGET)), found
    return machine


class Grammar:
    """The composed machine with an insult vocabulary: whole words and stems."""

    def __init__(self, stems: list[str]):
        import ahocorasick

        self.machine = composed()
        self.classes = {w: c for c, ws in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in ws}
        self.stems = tuple(stems)
        self.trigger = ahocorasick.Automaton()
        for term in {*stems, *THREATS}:
            self.trigger.add_word(term, len(term))
        if len(self.trigger):
            self.trigger.make_automaton()

    def _class(self, word: str) -> int:
        return INSULT if word.startswith(self.stems) else self.classes.get(word, OTHER)

    def findings(self, text: str | None) -> np.ndarray:
        """Number of each finding in a whole text. Clauses without a trigger word are passed over."""
        out = np.zeros(len(FINDINGS))
        if not text or not len(self.trigger):
            return out
        text, done = text.lower(), 0
        for end, size in self.trigger.iter(text):
            start = end - size + 1
            if start < done or start and text[start - 1].isalpha():
                continue
            begin = max(done, *(text.rfind(mark, done, start) + 1 for mark in CLAUSE_ENDS))
            stop = CLAUSE_END.search(text, start)
            done = stop.end() if stop else len(text)
            state = (0, 0, 0)
            for word in WORD.findall(text, begin, done):
                state, found = self.machine[state, self._class(word)]
                if found is not None:
                    out[found] += 1
        return out


def beginnings(words: DataFrame) -> DataFrame:
    """Beginnings of 3 to 12 letters of (word, toxic, clean) rows, with their summed counts."""
    starts = F.expr("explode(transform(sequence(3, least(12, length(word))), n -> left(word, n)))")
    return (
        words.filter(F.length("word") >= 3).select(starts.alias("word"), "toxic", "clean")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter("toxic > 0")
    )


def insult_stems(words: DataFrame, purity: float = 0.97) -> list[str]:
    """Words and stems that mark toxic documents, from (word, toxic, clean) counts.

    A beginning of three letters or more is taken when chance does not explain, by the binomial
    bound and for as many beginnings as there are, how much oftener it stands in toxic documents; it
    is then made as long as it can be without losing the words it stands for.

    Only beginnings that can be taken reach the driver. Making one longer costs it a fiftieth of its
    toxic count at most each time, less than a fifth in all, which the bound on clean counts allows for.
    """
    words = staged(words, "toxic-words")
    toxic_sum, clean_sum = words.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("toxic", "clean"))).first()
    share = toxic_sum / max(1, toxic_sum + clean_sum)
    starts = staged(beginnings(words), "toxic-beginnings")
    least_evidence = log(max(1, starts.count())) + 2
    able = starts.filter((F.col("toxic") >= LEAST_CONTEXTS) & (F.col("clean") * (0.8 * purity) <= F.col("toxic") * (1 - purity)))
    counts = {r["word"]: (r["toxic"], r["clean"]) for r in able.collect()}
    toxic = {p: t for p, (t, _) in counts.items()}
    longer = defaultdict(list)
    for p in toxic:
        longer[p[:-1]].append(p)
    taken: list[str] = []
    for p in sorted(toxic, key=lambda p: (len(p), p)):
        t, n = toxic[p], sum(counts[p])
        if t < purity * n or p.startswith(tuple(taken)):
            continue
        x = t / n
        if n * (x * log(x / share) + ((1 - x) * log((1 - x) / (1 - share)) if x < 1 else 0)) < least_evidence:
            continue
        while (best := max(sorted(longer[p]), key=toxic.get, default=None)) and toxic[best] >= 0.98 * toxic[p]:
            p = best
        if p not in taken:
            taken.append(p)
    return taken


def fit_weights(found: np.ndarray, toxic: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Bias and a weight for each finding by logistic regression, drawn to PRIOR where labels are silent."""
    x = np.hstack((np.ones((len(found), 1)), np.log1p(found)))
    start = np.concatenate(([-3.0], PRIOR))
    pull = np.full(len(start), 0.3)
    w = start.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + pull * (w - start)
        w -= np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(pull), slope)
    return w


def _word_evidence(batches):
    """Per task: words of clean texts by number of texts, words of toxic ones by their left neighbours.

    Copies of a toxic text repeat the neighbours too, so they add no evidence.
    """
    clean, toxic = Counter(), set()
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = WORD.findall((text or "").lower())
            if label:
                toxic.update(zip(words, ["", *words]))
            else:
                clean.update(set(words))
    rows = [(w, left, 0) for w, left in toxic] + [(w, None, n) for w, n in clean.items()]
    for a in range(0, len(rows), 50_000):
        word, left, n = zip(*rows[a : a + 50_000])
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(left, pa.string()), pa.array(n, pa.int64())], ["word", "left", "clean"])


def learn(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """(insult stems, weights) from labelled documents.

    Reads a bounded sample of them, in hashed order: TOXIC_ROWS toxic and CLEAN_ROWS clean ones. Rows
    without a label are passed over; a document labelled both ways counts as toxic.
    """
    known = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    order = F.xxhash64("doc_id")
    sample = [r for label, n in ((1, TOXIC_ROWS), (0, CLEAN_ROWS)) for r in known.filter(F.col("_toxic") == label).orderBy(order).limit(n).collect()]
    chosen = docs.sparkSession.createDataFrame(sample, "_doc long, _toxic int")
    text = docs.select(F.col("doc_id").alias("_doc"), "text").join(F.broadcast(chosen), "_doc").select("text", "_toxic")
    counts = (
        text.mapInArrow(_word_evidence, "word string, left string, clean long")
        .groupBy("word", "left").agg(F.sum("clean").alias("clean"))
        .groupBy("word").agg(F.count("left").alias("toxic"), F.sum("clean").alias("clean"))
    )
    stems = insult_stems(counts)
    found = text.select(findings(F.col("text"), stems).alias("f"), "_toxic").toPandas()
    if found.empty:
        return stems, np.concatenate(([-3.0], PRIOR))
    return stems, fit_weights(np.array(found["f"].tolist()), found["_toxic"].to_numpy(float))


_grammars: dict[tuple[str, ...], Grammar] = {}


def _grammar(stems: list[str]) -> Grammar:
    key = tuple(stems)
    if key not in _grammars:
        _grammars.clear()
        _grammars[key] = Grammar(stems)
    return _grammars[key]


def findings(text: Column, stems: list[str]) -> Column:
    """The number of each of FINDINGS in a text."""

    @F.arrow_udf("array<double>")
    def find(texts: pa.Array) -> pa.Array:
        read = _grammar(stems).findings
        return pa.array([read(t.as_py()).tolist() for t in texts], pa.list_(pa.float64()))

    return find(text)


def toxicity(text: Column, model: tuple[list[str], np.ndarray]) -> Column:
    """Probability, 0 to 1, that a text is toxic; null and empty texts get that of a text without findings."""
    stems, weights = model

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        read = _grammar(stems).findings
        found = np.array([read(t.as_py()) for t in texts]).reshape(-1, len(FINDINGS))
        return pa.array(1 / (1 + np.exp(-np.clip(weights[0] + np.log1p(found) @ weights[1:], -30, 30))))

    return score(text)
