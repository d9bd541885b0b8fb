"""Find secrets in documents: credentials of known form, and others that a sequence model tags.

Credentials written in a known form are found by patterns. Further ones are found by a linear-chain conditional
random field. A chain is a run of characters without blanks, quotes or brackets, and its tokens are the runs of letters
and digits in it. Each token is tagged as the beginning of a secret, as inside it or as outside, judged by its
shape, the marks and words beside it and measures of the whole file. The Viterbi path gives the tags. Runs without a
digit, or shorter than MIN_RUN, hold no secret.

No document says where its secrets are. The model learns from runs of the corpus, tagged by the patterns,
and from made-up credentials and harmless numbers between words of the same corpus.
"""

from __future__ import annotations

import random
import re
import string
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanfold.llm.texts import documents, map_texts

#: Patterns of known forms by kind, and the group and least length that a match must have.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: The kind of a span that the model found.
TAGGED = "tagged"
#: Characters of a run that may hold a secret, at the least.
MIN_RUN = 8
#: Documents that the model learns from, and runs of each, at most about so many.
MAX_DOCUMENTS, MAX_RUNS = 2000, 8
#: Made-up lines that it learns from, at the least.
MADE_UP_LINES = 6000
#: Tokens of a run that the model learns from.
LEARNED_TOKENS = 12

OUTSIDE, BEGIN, INSIDE = range(3)
_RUN = re.compile(rf"""[^\s"'`<>()\[\]{{}},;|]{{{MIN_RUN},}}""")
_TOKEN, _WORD, _DIGIT = re.compile("[A-Za-z0-9]+"), re.compile("[A-Za-z]+"), re.compile("[0-9]")
_MARKS = string.punctuation.encode()


class Chain(NamedTuple):
    """The tokens of a run: their places in the text and their features."""

    places: list[tuple[int, int]]
    features: list[list[str]]


def known_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every credential of known form, in that order of kinds at equal starts."""
    found = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _form(token: str) -> str:
    """Kinds of characters in a token, and how its length and variety compare with those of words."""
    kinds = "".join(k for k, chars in (("a", string.ascii_lowercase), ("A", string.ascii_uppercase), ("9", string.digits))
                    if not set(chars).isdisjoint(token))
    return f"{kinds} {min(len(token), 40) // 4} {min(len(set(token)), 20) // 4}"


def _switches(token: str) -> int:
    """Changes between letters and digits."""
    return min(len(re.findall("[0-9]+", token)), 6)


def chains(text: str) -> list[Chain]:
    """Every run of text that may hold a secret."""
    runs = [m.span() for m in _RUN.finditer(text) if _DIGIT.search(m[0])]
    if not runs:
        return []
    data = text.encode()
    file = [f"{name} {min(9, int(20 * (1 - len(data.translate(None, chars)) / len(data))))}"
            for name, chars in (("digits", string.digits.encode()), ("marks", _MARKS))]
    found = []
    for start, end in runs:
        places = [m.span() for m in _TOKEN.finditer(text, start, end)]
        features, before = [], _WORD.findall(text, max(0, start - 48), start)[-2:]
        last = max(0, start - 3)
        for i, (a, b) in enumerate(places):
            token, kind = text[a:b], _form(text[a:b])
            gap = re.sub(r"\s+", " ", text[max(last, a - 3):a])
            following = text[b:b + 2]
            one, two = ([""] * 2 + [w.lower()[:16] for w in before])[:-3:-1]
            features.append([
                f"form {kind}", f"switches {_switches(token)} {kind[:3]}", f"gap {gap}", f"gap {gap} {kind}", f"next {following[:1]}",
                f"word {one}", f"word before {two}", f"word {one} {kind[:3]} {min(len(token), 24) // 8}",
                f"token {token.lower()[:16] if token.isalpha() else ''}", f"place {min(i, 2)} {kind[:3]}", *file])
            before, last = [*before[-1:], token], b
        found.append(Chain(places, features))
    return found


def tags_of(chain: Chain, secrets: list[tuple[int, int]]) -> list[int]:
    """The tags that mark these secrets (start, end)."""
    tags, current = [], None
    for a, b in chain.places:
        held = next((s for s in secrets if s[0] <= a and b <= s[1]), None)
        tags.append(OUTSIDE if held is None else INSIDE if held == current else BEGIN)
        current = held
    return tags


class SecretModel:
    """Weights of a linear-chain conditional random field over the three tags."""

    def __init__(self, known: dict[str, int], weights: np.ndarray, steps: np.ndarray) -> None:
        self.known, self.weights, self.steps = known, weights, steps

    def scores(self, chain: Chain) -> np.ndarray:
        """What each token adds for each tag."""
        return np.array([self.weights[[self.known[f] for f in row if f in self.known]].sum(axis=0) for row in chain.features])

    def tags(self, chain: Chain) -> list[int]:
        """The most likely tags of a chain, by Viterbi. A secret cannot go on before it begins."""
        best, back = self.steps[OUTSIDE], []
        for i, score in enumerate(self.scores(chain)):
            if i:
                paths = best[:, None] + self.steps
                back.append(paths.argmax(axis=0))
                best = paths.max(axis=0)
            best = best + score
        tags = [int(best.argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def secrets(self, text: str) -> list[tuple[int, int]]:
        """Start and end of every secret that the model tags in text."""
        found: list[list[int]] = []
        for chain in chains(text):
            for (a, b), tag in zip(chain.places, self.tags(chain), strict=True):
                if tag == BEGIN:
                    found.append([a, b])
                elif tag == INSIDE:
                    found[-1][1] = b
        return [(a, b) for a, b in found]


def _expected(scores: np.ndarray, steps: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How likely each tag is at each token, and the expected number of each step, by the forward-backward sums.

    Chains are in order of length, longest first.
    """
    factor, step = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(steps)
    held = [int((length > t).sum()) for t in range(scores.shape[1])]  # chains that have a token t
    ahead, behind, moves = np.zeros_like(factor), np.ones_like(factor), np.zeros_like(step)
    ahead[:, 0] = factor[:, 0] * step[OUTSIDE]
    for t, n in enumerate(held):
        if t:
            ahead[:n, t] = ahead[:n, t - 1] @ step * factor[:n, t]
        ahead[:n, t] /= ahead[:n, t].sum(axis=1, keepdims=True)
    for t, n in reversed(list(enumerate(held[1:], 1))):
        coming = factor[:n, t] * behind[:n, t]
        both = ahead[:n, t - 1, :, None] * step * coming[:, None, :]
        moves += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        behind[:n, t - 1] = coming @ step.T
        behind[:n, t - 1] /= behind[:n, t - 1].sum(axis=1, keepdims=True)
    likely = ahead * behind
    likely /= np.maximum(likely.sum(axis=2, keepdims=True), 1e-300)
    moves[OUTSIDE] += likely[:, 0].sum(axis=0)
    return likely, moves


def learned(examples: list[tuple[list[list[str]], list[int]]], rounds: int = 100, rate: float = 0.2,
            shrink: float = 0.02) -> SecretModel:
    """The model that makes the tags of the examples most likely, with small weights."""
    examples = sorted(((f[:LEARNED_TOKENS], t[:LEARNED_TOKENS]) for f, t in examples), key=lambda e: -len(e[1]))
    names = sorted({name for rows, _ in examples for row in rows for name in row})
    known, width = {name: i for i, name in enumerate(names)}, len(examples[0][0][0])
    length = np.array([len(t) for _, t in examples])
    rows = np.full((len(examples), LEARNED_TOKENS, width), len(names))
    tags = np.full((len(examples), LEARNED_TOKENS), -1)
    for i, (features, tag) in enumerate(examples):
        rows[i, :len(tag)] = [[known[f] for f in row] for row in features]
        tags[i, :len(tag)] = tag
    real = tags >= 0
    rows, truth = rows[real], (tags[real][:, None] == np.arange(3)).astype(float)
    taken = np.zeros((3, 3))
    before = np.c_[np.full(len(tags), OUTSIDE), tags[:, :-1]]
    np.add.at(taken, (before[real], tags[real]), 1)
    weights, steps = np.zeros((len(names) + 1, 3)), np.zeros((3, 3))
    steps[OUTSIDE, INSIDE] = -1e3
    squares, step_squares = np.full_like(weights, 1e-8), np.full_like(steps, 1e-8)
    for _ in range(rounds):
        scores = np.zeros((*tags.shape, 3))
        scores[real] = weights[rows].sum(axis=1)
        likely, moves = _expected(scores, steps, length)
        missing = np.repeat(truth - likely[real], width, axis=0)
        gain = np.column_stack([np.bincount(rows.ravel(), missing[:, k], len(weights)) for k in range(3)]) - shrink * weights
        gain[-1] = 0
        step_gain = taken - moves - shrink * steps
        step_gain[OUTSIDE, INSIDE] = 0
        squares += gain ** 2
        step_squares += step_gain ** 2
        weights += rate * gain / np.sqrt(squares)
        steps += rate * step_gain / np.sqrt(step_squares)
    return SecretModel(known, weights, steps)


def made_up_line(rng: random.Random, words: list[str]) -> tuple[str, list[tuple[int, int]]]:
    """Words around a made-up credential or a harmless number, and where the credential stands."""
    def drawn(chars: str, least: int, most: int) -> str:
        return "".join(rng.choices(chars, k=rng.randint(least, most)))

    mixed = string.ascii_letters + string.digits
    name = rng.choice("password passwd secret token api_key apikey client_secret auth_key pwd passphrase access_key "
                      "private_key credential".split())
    before, after = (" ".join(rng.choices(words, k=rng.randint(1, 6))) for _ in "ab")
    if rng.random() < 0.5:
        secret = rng.choice([
            lambda: drawn(mixed, 12, 44), lambda: drawn("0123456789abcdef", 16, 64), lambda: "ghp_" + drawn(mixed, 36, 36),
            lambda: "sk-" + drawn(mixed, 32, 48), lambda: f"xoxb-{drawn(string.digits, 10, 12)}-{drawn(mixed, 24, 24)}",
            lambda: ".".join(["eyJ" + drawn(mixed, 12, 30), drawn(mixed, 20, 40), drawn(mixed, 20, 40)]),
            lambda: drawn(string.ascii_letters, 5, 9) + drawn(string.digits, 2, 4)])()
        secret += "" if _DIGIT.search(secret) else rng.choice(string.digits)
        opening, closing = rng.choice([(f'{name} = "', '"'), (f"{name}: ", ""), (f"{name}=", ""), (f'"{name}": "', '",'),
                                       (f"--{name} ", ""), ("Authorization: Bearer ", ""),
                                       (f"https://{rng.choice(words)}:", f"@{rng.choice(words)}.example/")])
    else:
        secret, opening = "", rng.choice(["", "", f"{rng.choice(words)}: ", f"{rng.choice(words)} = "])
        closing = rng.choice([
            lambda: f"20{drawn(string.digits, 2, 2)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}", lambda: drawn(string.digits, 8, 19),
            lambda: f"{rng.choice(words)}{rng.randint(1, 99)}@{rng.choice(words)}.example",
            lambda: f"https://www.{rng.choice(words)}.example/{rng.choice(words)}/{rng.randint(1, 9999)}",
            lambda: f"{rng.choice(words)}-{rng.choice(words)}-{rng.randint(1, 99)}", lambda: f"+{drawn(string.digits, 2, 2)}-555-{drawn(string.digits, 4, 7)}",
            lambda: f"{rng.choice(words)}{rng.choice(words)}{rng.randint(0, 9)}", lambda: f"INV-{drawn(string.digits, 4, 4)}-{drawn(string.digits, 4, 6)}",
            lambda: f"{rng.randint(0, 255)}.{rng.randint(0, 255)}.{rng.randint(10, 255)}.{rng.randint(0, 255)}"])()
    start = len(before) + 1 + len(opening)
    return f"{before} {opening}{secret}{closing} {after}", [(start, start + len(secret))] if secret else []


def fit(docs: DataFrame, text: Column, max_documents: int = MAX_DOCUMENTS, seed: int = 7) -> SecretModel:
    """A model learned from a sample of docs: their own runs, and made-up lines of their words."""
    count = docs.count()
    share, lines = min(1.0, max_documents / max(count, 1)), 1 + MADE_UP_LINES // max(1, min(count, max_documents))
    drawn = F.pmod(F.xxhash64(text), F.lit(1_000_000)) < int(1_000_000 * share)

    def open_task():
        def examples(data):
            text = (data or b"").decode(errors="replace")
            rng = random.Random(len(text))
            words = [w for w in _WORD.findall(text, 0, 4000) if len(w) > 1][:200] or ["the"]
            known = [(a, b) for a, b, _ in known_secrets(text)]
            found = chains(text)
            picked = [(c.features, tags_of(c, known)) for c in rng.sample(found, min(len(found), MAX_RUNS)) if c.places]
            for _ in range(lines):
                line, secrets = made_up_line(rng, words)
                picked += [(c.features, tags_of(c, secrets)) for c in chains(line) if c.places]
            return [{"features": f[:LEARNED_TOKENS], "tags": t[:LEARNED_TOKENS]} for f, t in picked]
        return lambda texts: [[examples(t) for t in texts]]

    kind = T.StructType([T.StructField("features", T.ArrayType(T.ArrayType(T.StringType()))),
                         T.StructField("tags", T.ArrayType(T.IntegerType()))])
    rows = map_texts(docs.where(drawn), F.lit(0), text, [T.StructField("examples", T.ArrayType(kind))], open_task)
    examples = sorted((r["features"], r["tags"]) for r in rows.selectExpr("inline(examples)").collect())
    rng, words = random.Random(seed), "the of and to in is it for on was".split()
    plain = [made_up_line(rng, words) for _ in range(300)]  # so that an empty corpus, too, gives a model
    return learned([*examples, *((c.features, tags_of(c, secrets)) for line, secrets in plain for c in chains(line) if c.places)])


def find_secrets(docs: DataFrame, model: SecretModel, key: Column, text: Column) -> DataFrame:
    """For each row of docs: ``key`` and ``secrets``, the spans (start, end, kind) of its text in order.

    Places count characters from 0, ends excluded. Spans that the model tags are added where no pattern has found
    anything. Null and empty texts have none.
    """
    order = [*PATTERNS, TAGGED]

    def open_task():
        def spans(data):
            if not data:
                return []
            text = data.decode(errors="replace")
            known = known_secrets(text)
            taken = np.array([(a, b) for a, b, _ in known], dtype=np.int64).reshape(-1, 2)
            more = [(a, b, TAGGED) for a, b in model.secrets(text) if not ((taken[:, 0] < b) & (a < taken[:, 1])).any()]
            return [dict(zip(("start", "end", "kind"), s, strict=True))
                    for s in sorted([*known, *more], key=lambda s: (s[0], order.index(s[2]), s[1]))]
        return lambda texts: [[spans(t) for t in texts]]

    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
                         T.StructField("kind", T.StringType())])
    return map_texts(docs, key, text, [T.StructField("secrets", T.ArrayType(span))], open_task)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known form, a digest of those, and all spans."""
    docs = documents(spark, tables_dir)
    found = find_secrets(docs, fit(docs, docs["text"]), docs["doc_id"], docs["text"])
    known = F.filter("secrets", lambda s: s["kind"] != TAGGED)

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return found.select(
        F.col("key").alias("doc_id"),
        *(number(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
