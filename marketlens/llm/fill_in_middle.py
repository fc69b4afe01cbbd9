"""Fill-in-the-middle training texts, cut from documents that are kept as seekable compressed frames.

A text is stored as frames of a fixed number of code points, each compressed on its own with
zstandard and labelled with how many units and code points come before it.  A unit is a word with
the blanks before it, or the blanks at the text's end.  To cut a text at a unit only the frame that
holds the unit's start is decompressed; all other frames go into the output as they are, and
digests are taken frame by frame.

Half of the texts, chosen by the document's id, are rearranged: ``psm`` puts the middle after prefix
and suffix, ``spm`` starts with the suffix.  The marks before the three parts tell them apart, so a
text that holds a mark itself stays plain, as does an empty one.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import zstandard
from pyspark.sql import DataFrame

from marketlens.llm.texts import map_texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FRAME_CHARS = 1 << 16
_MARK = re.compile(f"{PREFIX}|{SUFFIX}|{MIDDLE}")
# the text's first code point, and every blank after one that isn't blank
_UNIT_START = re.compile(r"\A(?s:.)|(?<=[^ \t-\r])[ \t-\r]")


def _packed(text: str) -> bytes:
    return zstandard.compress(text.encode("utf-8"), 1)


def _unpacked(frame: bytes) -> str:
    return zstandard.decompress(frame).decode("utf-8")


class Frames:
    """One text as compressed frames, with the units and code points before each."""

    def __init__(self, text: str, frame_chars: int = FRAME_CHARS):
        self.data: list[bytes] = []
        self.units_before: list[int] = []
        self.chars_before = list(range(0, len(text), frame_chars))
        self.last_chars: list[str] = []  # of the frame before: a blank after a blank starts no unit
        self.units, self.chars, last = 0, len(text), ""
        for at in self.chars_before:
            part = text[at:at + frame_chars]
            self.data.append(_packed(part))
            self.units_before.append(self.units)
            self.last_chars.append(last)
            self.units += len(_UNIT_START.findall(last + part, len(last)))
            last = part[-1]

    def start_of(self, unit: int) -> int:
        """The code point at which a unit starts, counted from 0; the text's end for the one after the last."""
        if unit >= self.units:
            return self.chars
        k = bisect_right(self.units_before, unit) - 1
        last = self.last_chars[k]
        for number, found in enumerate(_UNIT_START.finditer(last + _unpacked(self.data[k]), len(last)), self.units_before[k]):
            if number == unit:
                return self.chars_before[k] + found.start() - len(last)
        raise ValueError("the frames and their unit counts disagree")

    def between(self, start: int, end: int) -> Iterator[bytes]:
        """Frames of the text from one code point to another; those that lie inside are passed on unopened."""
        for at, after, frame in zip(self.chars_before, [*self.chars_before[1:], self.chars], self.data):
            if start <= at and after <= end:
                yield frame
            elif at < end and start < after:
                yield _packed(_unpacked(frame)[max(start - at, 0):end - at])


def draws(key: object, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the key and the seed alone."""
    digits = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]


def rearrange(key: object, text: str | None, seed: int, percent: int, suffix_first: int, frame_chars: int) -> tuple:
    """A text's number of units, form, code points of prefix and middle, and the frames of its output."""
    text = text or ""
    frames = Frames(text, frame_chars)
    one, other, chosen, order = draws(key, seed)
    if not text or chosen % 100 >= percent or _MARK.search(text):
        return frames.units, "plain", None, None, frames.data
    first, second = (frames.start_of(u) for u in sorted((one % (frames.units + 1), other % (frames.units + 1))))
    prefix, middle, suffix = (
        [_packed(mark), *frames.between(*ends)]
        for mark, ends in ((PREFIX, (0, first)), (MIDDLE, (first, second)), (SUFFIX, (second, frames.chars))))
    form, parts = ("spm", suffix + prefix + middle) if order % 100 < suffix_first else ("psm", prefix + suffix + middle)
    return frames.units, form, first, second - first, parts


def fill_in_middle(
    docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80, frame_chars: int = FRAME_CHARS,
) -> DataFrame:
    """``docs`` without ``text``, with ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the output's ``frames``.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of these with the suffix first.
    Null counts as empty.  Rows with equal ``doc_id`` are cut by the same draws, and a null id draws like
    any other.  Columns of ``docs`` named like a result are replaced.  An empty table gives an empty one.
    """
    outputs = {"n": "bigint", "form": "string", "prefix_chars": "bigint", "middle_chars": "bigint", "frames": "array<binary>"}
    return map_texts(docs, lambda: lambda key, text: rearrange(key, text, seed, percent, suffix_first, frame_chars),
                     outputs, inputs=("doc_id", "text"), drop=("text",))


def read(frames: Iterable[bytes]) -> str:
    """The whole text of a list of frames."""
    return "".join(map(_unpacked, frames))


def _parts(frames: Iterable[bytes]) -> Iterator[tuple[str, str]]:
    """An output's text piece by piece, each with the mark it stands behind."""
    mark, rest = "", ""
    for frame in frames:
        rest += _unpacked(frame)
        while found := _MARK.search(rest):
            yield mark, rest[:found.start()]
            mark, rest = found[0], rest[found.end():]
        yield mark, rest[:-2]  # what is left may begin a mark that the next frame ends
        rest = rest[-2:]
    yield mark, rest


def original(frames: list[bytes], form: str) -> Iterator[str]:
    """The text that an output was made from, piece by piece, from the output and its form alone."""
    if form == "plain":
        yield from map(_unpacked, frames)
    else:
        for wanted in (PREFIX, MIDDLE, SUFFIX):
            yield from (piece for mark, piece in _parts(frames) if mark == wanted)


def sha256(pieces: Iterable[str]) -> str:
    """Hex digest of a text that comes in pieces."""
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece.encode("utf-8"))
    return digest.hexdigest()


def with_digests(cut: DataFrame) -> DataFrame:
    """``cut`` with digests of the output and of the text restored from it, in place of its ``frames``."""
    return map_texts(cut, lambda: lambda frames, form: (sha256(map(_unpacked, frames)), sha256(original(frames, form))),
                     {"output_sha256": "string", "restored_sha256": "string"}, inputs=("frames", "form"), drop=("frames",))
