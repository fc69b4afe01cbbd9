"""Find credentials in texts: fixed patterns, and a conditional random field that finds more.

The patterns are certain but narrow.  The field tags the pieces of every run of characters that might hold
a secret as its begin or inside, or as outside, from their shape, the words
around them and what kind of file the text looks like; the best tags come from Viterbi's
algorithm.  Such runs hold a digit, stand after an assignment sign or a quote, or mix upper and lower case.  All
else, which is ordinary words, is outside, so each run is decoded alone.

The field learns from the patterns' own findings in a bounded sample of the corpus, partly with
the neighbouring words hidden, and from made-up values in public key formats.
"""

from __future__ import annotations

import json
import random
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.spans import Span, in_order, touching
from marketlens.llm.texts import sample_about
from marketlens.session import checkpoint_dir

KINDS = ("assign", "access", "hex", "learned")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

_RUN = re.compile(r"[A-Za-z0-9+/_=.:~-]{8,}")
_TELLING = re.compile(r"[0-9]|[=:][^=:]|[a-z][A-Z]")
_ASSIGNED = re.compile(r"""[=:"'][\x20"']*$""")
_PIECE = re.compile(r"[A-Za-z0-9]+")
_BEFORE = re.compile(r"([^\W\d_]*)([^\w\n]*)$")
_AFTER = re.compile(r"[^\w\n]*([^\W\d_]*)")
_SHORTEST = 8

OUTSIDE, BEGIN, INSIDE = range(3)


def _pattern_matches(text: str) -> list[tuple[Span, int]]:
    """Spans of the fixed patterns, each with the position where the secret itself starts."""
    found = [(("assign", m.start(), m.end()), m.start(2)) for m in _ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= 8]
    found += [(("access", m.start(), m.end()), m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return found + [(("hex", m.start(), m.end()), m.start()) for m in _HEX.finditer(text)]


def pattern_spans(text: str | None) -> list[Span]:
    """What the fixed patterns find, in order."""
    return in_order([span for span, _ in _pattern_matches(text or "")], KINDS)


def _shape(piece: str) -> str:
    if piece.isdigit():
        return "9"
    kind = "x" if not piece.strip("0123456789abcdef") else "a" * any(c.islower() for c in piece) + "A" * any(
        c.isupper() for c in piece)
    return kind + "9" * any(c.isdigit() for c in piece)


def _file_kind(text: str) -> str:
    lines = text.count("\n") + 1
    return "settings" if text.count("=") > lines / 2 else "code" if text.count("{") + text.count(";") > lines / 2 else "prose"


def sequences(text: str) -> list[tuple[list[tuple[int, int]], list[list[str]]]]:
    """Per run that might hold a secret: the positions of its pieces, and each piece's features."""
    found, file_kind = [], None
    for run in _RUN.finditer(text):
        start, end = run.span()
        if not _TELLING.search(text, start, end) and not _ASSIGNED.search(text, max(0, start - 4), start):
            continue
        file_kind = file_kind or _file_kind(text)
        word, signs = _BEFORE.search(text, max(0, start - 40), start).groups()
        after = _AFTER.match(text, end, end + 40)[1]
        around = [f"file={file_kind}", f"signs={signs.strip()[-2:]}", f"before={word.lower()}", f"after={after.lower()}"]
        pieces, features, last, name = [], [], start, word.lower()
        for m in _PIECE.finditer(text, start, end):
            piece = m[0]
            shape, length = _shape(piece), min(len(piece) // 6, 8)
            variety = len(set(piece)) * 4 // len(piece) if len(piece) > 7 else "short"
            features.append(["any", f"shape={shape}", f"length={length}", f"shape={shape}{length}", f"variety={variety}",
                             f"start={piece[:4]}", f"joint={text[last:m.start()][-2:]}", f"run={min((end - start) // 8, 8)}",
                             f"name={name}", *around])
            name = piece.lower()[:20]
            pieces.append((m.start(), m.end()))
            last = m.end()
        found.append((pieces, features))
    return found


def _labels(pieces: list[tuple[int, int]], secrets: list[tuple[int, int]]) -> list[int]:
    labels = []
    for start, end in pieces:
        of = next((k for k, (a, b) in enumerate(secrets) if a <= start and end <= b), None)
        labels.append((OUTSIDE, None) if of is None else (INSIDE if labels and labels[-1][1] == of else BEGIN, of))
    return [label for label, _ in labels]


def _made_up_examples(seed: int) -> list[tuple[list[list[str]], list[int]]]:
    """Made-up values in public formats: keys, which are secret, and ordinary numbers, which are not."""
    rng = random.Random(seed)
    mixed, upper, hexes = string.ascii_letters + string.digits, string.ascii_uppercase + string.digits, "0123456789abcdef"
    some = lambda letters, n: "".join(rng.choices(letters, k=n))
    digits = lambda n: some(string.digits, n)
    secret = [
        lambda: "AKIA" + some(upper, 16), lambda: "ghp_" + some(mixed, 36), lambda: "glpat-" + some(mixed, 20),
        lambda: "sk_live_" + some(mixed, 24), lambda: f"xoxb-{digits(11)}-{digits(11)}-{some(mixed, 24)}",
        lambda: "AIza" + some(mixed, 35), lambda: f"eyJ{some(mixed, 30)}.eyJ{some(mixed, 60)}.{some(mixed, 43)}",
        lambda: some(mixed, rng.randint(24, 44)), lambda: some(hexes, 40),
    ]
    word = lambda: some("bcdfghklmnprstw", 1) + some("aeiou", 1) + some("bcdfghklmnprstw", rng.randint(1, 3)) + some("aeiou", 1)
    phrase = lambda: rng.choice(["-", "_", "."]).join(word() for _ in range(3)) if rng.random() < 0.5 else "".join(word().title() for _ in range(3))
    plain = [
        lambda: digits(16), lambda: digits(rng.randint(8, 13)), lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)),
        lambda: f"20{digits(2)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}T10:{rng.randint(10, 59)}:00",
        lambda: f"{some(hexes, 8)}-{some(hexes, 4)}-{some(hexes, 4)}-{some(hexes, 12)}", lambda: "version-" + digits(1) + "." + digits(2),
        lambda: f"{some(string.ascii_lowercase, 6)}.{digits(2)}", lambda: f"{digits(3)}-{digits(4)}", lambda: some(hexes, 7) + digits(1),
    ]
    examples = []
    for make, is_secret in [(f, True) for f in secret * 30] + [(f, False) for f in plain * 30]:
        value = make()
        text = f"{some(string.ascii_lowercase, 4)} {rng.choice(['', '', '= ', ': ', chr(34)])}{value} {some(string.ascii_lowercase, 5)}"
        start = text.index(value)
        for pieces, features in sequences(text):
            examples.append((features, _labels(pieces, [(start, start + len(value))] if is_secret else [])))
    # what is assigned to such names is secret without any digit; the same words under other names are not
    names = {True: ["pwd", "pass", "passphrase", "passcode", "credentials", "auth", "key"], False: ["name", "title", "path", "status", "city", "see", "class", "type"]}
    for _ in range(200):
        for is_secret, chosen in names.items():
            value, sign = phrase(), rng.choice(["=", ": ", " = ", ':"', '="'])
            text = f"{word()} {rng.choice(chosen)}{sign}{value} {word()}"
            start = text.index(value)
            for pieces, features in sequences(text):
                examples.append((features, _labels(pieces, [(start, start + len(value))] if is_secret else [])))
        examples += [(features, [OUTSIDE] * len(pieces)) for pieces, features in sequences(f"{word()} {phrase()} {word()}")]
    return examples


class Field:
    """A linear-chain conditional random field over the three tags."""

    def __init__(self):
        self.weights: dict[str, np.ndarray] = {}
        self.steps = np.zeros((3, 3))
        # a secret's inside follows only its begin or inside
        self.allowed = np.array([[0.0, 0.0, -1e6], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]])

    def _scores(self, features: list[list[str]]) -> np.ndarray:
        none = np.zeros(3)
        scores = np.array([sum((self.weights.get(f, none) for f in piece), none) for piece in features])
        scores[0, INSIDE] = -1e6
        return scores

    def decode(self, features: list[list[str]]) -> list[int]:
        """The most probable tags, by Viterbi's algorithm."""
        scores, steps = self._scores(features), self.steps + self.allowed
        best, back = scores[0], []
        for row in scores[1:]:
            ways = best[:, None] + steps
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + row
        tags = [int(best.argmax())]
        for pointers in reversed(back):
            tags.append(int(pointers[tags[-1]]))
        return tags[::-1]

    def fit(self, examples: list[tuple[list[list[str]], list[int]]], rounds: int = 6, rate: float = 0.3, seed: int = 0) -> Field:
        """Raise the likelihood of the examples' tags by adaptive gradient steps."""
        rng, squares, step_squares = random.Random(seed), {}, np.full((3, 3), 1e-3)
        examples = [x for x in examples if len(x[1]) <= 200]  # longer runs are data, not keys; they are still decoded
        for _ in range(rounds):
            rng.shuffle(examples)
            for features, labels in examples:
                scores, steps = self._scores(features), self.steps + self.allowed
                n = len(labels)
                ahead, behind = np.empty((n, 3)), np.zeros((n, 3))
                ahead[0] = scores[0]
                for t in range(1, n):
                    ahead[t] = np.logaddexp.reduce(ahead[t - 1][:, None] + steps, axis=0) + scores[t]
                for t in range(n - 2, -1, -1):
                    behind[t] = np.logaddexp.reduce(steps + scores[t + 1] + behind[t + 1], axis=1)
                total = np.logaddexp.reduce(ahead[-1])
                pull = -np.exp(ahead + behind - total)
                pull[np.arange(n), labels] += 1
                pulls = np.zeros((3, 3))
                for t in range(1, n):
                    pulls -= np.exp(ahead[t - 1][:, None] + steps + scores[t] + behind[t] - total)
                    pulls[labels[t - 1], labels[t]] += 1
                step_squares += pulls**2
                self.steps += rate * pulls / np.sqrt(step_squares)
                for t, piece in enumerate(features):
                    for f in piece:
                        squares[f] = squares.get(f, 1e-3) + pull[t] ** 2
                        self.weights[f] = self.weights.get(f, 0.0) + rate * pull[t] / np.sqrt(squares[f])
        return self


def learn(docs: DataFrame, training_rows: int = 20_000, examples: int = 3_000, seed: int = 0) -> Field:
    """Fit the field on about ``training_rows`` documents and at most ``examples`` runs of each sort.

    Runs that hold a secret by the fixed patterns are one sort, all others the other.  Null and
    empty texts teach nothing; made-up examples are always added.
    """
    checkpoint_dir(docs.sparkSession)
    def collect(batches):
        for batch in batches:
            rows = []
            for text in batch.column(0):
                text = text.as_py() or ""
                secrets = [(at, span[2]) for span, at in _pattern_matches(text)]
                for pieces, features in sequences(text):
                    labels = _labels(pieces, secrets)
                    if len(labels) <= 200:
                        rows.append((any(labels), json.dumps([features, labels])))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.bool_()), pa.array([r[1] for r in rows], pa.string())], names=["secret", "run"])

    runs = sample_about(docs, training_rows).select("text").mapInArrow(collect, "secret boolean, run string").distinct().checkpoint()
    known = _made_up_examples(seed)
    for secret in (True, False):
        chosen = runs.filter(F.col("secret") == secret).orderBy(F.xxhash64("run"), "run").limit(examples)
        for row in chosen.collect():
            features, labels = json.loads(row["run"])
            known.append((features, labels))
            if secret:  # once more without the words around it, so that shape alone can do
                known.append(([[f for f in piece if not f.startswith(("before=", "after=", "signs=", "name="))] for piece in features], labels))
    return Field().fit(known, seed=seed)


def find(text: str | None, field: Field) -> tuple[list[Span], list[Span]]:
    """The fixed patterns' spans, and all spans including those that only the field finds."""
    text = text or ""
    base = pattern_spans(text)
    more, touches = [], touching(base)
    for pieces, features in sequences(text):
        tags = field.decode(features)
        for k, tag in enumerate(tags):
            if tag == BEGIN:
                end = k + 1
                while end < len(tags) and tags[end] == INSIDE:
                    end += 1
                start, stop = pieces[k][0], pieces[end - 1][1]
                if stop - start >= _SHORTEST and not touches(start, stop):
                    more.append(("learned", start, stop))
    return base, in_order(base + more, KINDS)
