"""Encode texts to subword ids, and back, with a weighted finite-state transducer.

The transducer is compiled from a SentencePiece model: white space becomes a visible mark, every
piece is an arc that costs its negative score, and a character without a piece of its own is
spelt in bytes.  A text's ids lie on the path with the lowest total cost.

A merge-based (BPE) model allows fewer paths.  Merging keeps two neighbouring pieces apart exactly
if it also keeps them apart when they stand alone, so a second automaton, whose states are the
last piece, lets only such neighbours through; what remains is the model's own segmentation.
Pieces start a word or lie inside one, so the path is found word by word, and words are remembered.
"""

from __future__ import annotations

import functools
import os
import re

from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from marketlens.llm.texts import map_texts

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_REMEMBERED = 60_000
_UNREACHED = float("inf")
_SPELT = 1e6  # cost of a character without a piece; more than any path around it


class Transducer:
    """Normaliser, pieces and byte fallback of one model."""

    def __init__(self, model: bytes):
        spec = model_format.ModelProto.FromString(model)
        rules, kinds = spec.normalizer_spec, model_format.ModelProto.SentencePiece
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that leave characters and white space as they are can be compiled")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.pieces = [p.piece for p in spec.pieces]
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self.costs = {p.piece: -p.score for p in spec.pieces if p.type == kinds.NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self.values = {i: bytes([b]) for b, i in self.bytes.items()} | {i: p.encode() for p, i in self.ids.items()}
        if len(self.bytes) != 256 or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the model needs byte pieces, and none that goes on after a word's end")
        self.merges = spec.trainer_spec.model_type == spec.trainer_spec.BPE
        # from each state, by character: the next state, and the piece that ends there, if one does
        self.start: dict[str, tuple[dict, str | None]] = {}
        for piece in sorted(self.ids, key=len, reverse=True):
            state = self.start
            for k, character in enumerate(piece, 1):
                following, known = state.get(character, ({}, None))
                state[character] = following, piece if k == len(piece) else known
                state = following
        self.words: dict[str, list[int]] = {}
        self.older_words: dict[str, list[int]] = {}
        self.neighbours: dict[str, dict[str, bool]] = {}

    def _merged(self, text: str) -> list[str]:
        """The pieces that merging leaves of a short string: best score first, then leftmost."""
        parts = list(text)
        while True:
            ways = [(self.costs[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.costs]
            if not ways:
                return parts
            k = min(ways)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _may_follow(self, last: str, piece: str) -> bool:
        return self._merged(last + piece) == [last, piece]

    def _arcs(self, word: str, start: int) -> list[str]:
        """The pieces that begin at a place in a word, the longest last; a character without one stands for itself."""
        state, found = self.start, []
        for end in range(start, len(word)):
            arc = state.get(word[end])
            if arc is None:
                break
            state = arc[0]
            if arc[1] is not None:
                found.append(arc[1])
        if not found or len(found[0]) > 1:
            found.insert(0, word[start])
        return found

    def merged_path(self, word: str) -> list[str]:
        """The pieces on the one path that a merge-based model leaves through a word, which is thus the cheapest.

        Long pieces are tried first.  Each beginning of a word has one path too, so a place that
        leads nowhere once is never tried again."""
        size, at, pieces, nowhere = len(word), 0, [], set()
        open_arcs = [self._arcs(word, 0)]
        while at < size:
            last, arcs = pieces[-1] if pieces else "", open_arcs[-1]
            allowed = self.neighbours.setdefault(last, {})
            while arcs:
                piece = arcs.pop()
                if at + len(piece) in nowhere:
                    continue
                may = allowed.get(piece)
                if may is None:
                    may = allowed[piece] = not last or self._may_follow(last, piece)
                if may:
                    pieces.append(piece)
                    at += len(piece)
                    if at < size:
                        open_arcs.append(self._arcs(word, at))
                    break
            else:
                nowhere.add(at)
                open_arcs.pop()
                at -= len(pieces.pop())
        return pieces

    def cheapest_path(self, word: str) -> list[str]:
        """The pieces on the cheapest path through a word where every piece may follow every other."""
        size = len(word)
        costs, lasts = [0.0] + [_UNREACHED] * size, [""] * (size + 1)
        for start in range(size):
            for piece in self._arcs(word, start):
                end, cost = start + len(piece), costs[start] + self.costs.get(piece, _SPELT)
                if cost < costs[end]:
                    costs[end], lasts[end] = cost, piece
        pieces, at = [], size
        while at:
            pieces.append(lasts[at])
            at -= len(lasts[at])
        return pieces[::-1]

    def path(self, word: str) -> list[str]:
        """The pieces on the cheapest path that the model allows through a word."""
        return self.merged_path(word) if self.merges else self.cheapest_path(word)

    def _word(self, word: str) -> list[int]:
        """Ids of one word; words seen lately are remembered, so rare ones are forgotten before common ones."""
        ids = self.older_words.get(word)
        if ids is None:
            ids = []
            for piece in self.path(word):
                known = self.ids.get(piece)
                if known is None:
                    ids += [self.bytes[b] for b in piece.encode("utf-8", "replace")]
                else:
                    ids.append(known)
        if len(word) < 100:
            if len(self.words) >= _REMEMBERED:
                self.older_words, self.words = self.words, {}
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; none for an empty one."""
        if not text:
            return []
        if len(self.neighbours) > _REMEMBERED:  # unknown characters add to it
            self.neighbours.clear()
        found: list[int] = []
        remembered = self.words
        for word in _WORD.findall(self.prefix + text.replace(" ", SPACE)):
            ids = remembered.get(word)
            if ids is None:
                ids = self._word(word)
                remembered = self.words
            found += ids
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; control ids have none, and broken byte sequences show as U+FFFD."""
        text = b"".join([self.values.get(i, b"") for i in ids]).decode("utf-8", "replace")
        return text.removeprefix(self.prefix).replace(SPACE, " ")


@functools.lru_cache(maxsize=2)
def compiled(model: bytes) -> Transducer:
    """One transducer per model and process, so that a worker's tasks share what it remembers."""
    return Transducer(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``token_ids`` (null for a null text, empty for an empty one) and ``n_tokens``."""
    def make():
        transducer = compiled(model)

        def run(text):
            ids = None if text is None else transducer.encode(text)
            return ids, len(ids or ())

        return run

    return map_texts(docs, make, {"token_ids": "array<int>", "n_tokens": "bigint"})


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens``, the text ``decoded`` from the ids, and whether it is ``restored``.

    A null text has no ids, no decoded text and a null ``restored``.
    """
    def make():
        transducer = compiled(model)

        def run(text):
            if text is None:
                return None, 0, None, None
            ids = transducer.encode(text)
            decoded = transducer.decode(ids)
            return ids, len(ids), decoded, decoded == text

        return run

    return map_texts(docs, make, {"token_ids": "array<int>", "n_tokens": "bigint", "decoded": "string", "restored": "boolean"})


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the text of ``token_ids``; null for null.

    It equals the text that was encoded, except that the mark U+2581 comes back as a space.
    """
    def make():
        transducer = compiled(model)
        return lambda ids: (None if ids is None else transducer.decode(ids),)

    return map_texts(encoded, make, {"decoded": "string"}, inputs=("token_ids",))
