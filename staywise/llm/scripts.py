"""Unicode script detection by code point range, and tokenization into single-script runs of letters."""

from __future__ import annotations

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from staywise.llm.batches import sizes_to_offsets

# Inclusive code point ranges of the widely used scripts. All other letters fall under OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": (
        (0x41, 0x36F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x400, 0x52F), (0xA640, 0xA69F)),
    "Armenian": ((0x530, 0x58F),),
    "Hebrew": ((0x590, 0x5FF), (0xFB1D, 0xFB4F)),
    "Arabic": (
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ),
    "Devanagari": ((0x900, 0x97F),),
    "Bengali": ((0x980, 0x9FF),),
    "Gurmukhi": ((0xA00, 0xA7F),),
    "Gujarati": ((0xA80, 0xAFF),),
    "Oriya": ((0xB00, 0xB7F),),
    "Tamil": ((0xB80, 0xBFF),),
    "Telugu": ((0xC00, 0xC7F),),
    "Kannada": ((0xC80, 0xCFF),),
    "Malayalam": ((0xD00, 0xD7F),),
    "Sinhala": ((0xD80, 0xDFF),),
    "Thai": ((0xE00, 0xE7F),),
    "Lao": ((0xE80, 0xEFF),),
    "Tibetan": ((0xF00, 0xFFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF), (0x1C90, 0x1CBF)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFD)),
}
# Script ids start at 1 and follow the order above; 0 marks non-word characters.
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
NUM_SCRIPTS = OTHER_SCRIPT + 1

# Higher Unicode planes contain no letters.
_CODE_POINTS = 0x40000


class Words(NamedTuple):
    """Tokenized texts: each word's text index, offset, length and script, plus the concatenated lowercase letters."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    script: np.ndarray
    letters: np.ndarray


class Alphabet(NamedTuple):
    """Lookup tables from each code point to its script id and lowercase form."""

    script: np.ndarray
    lower: np.ndarray

    def words(self, texts: pa.Array) -> Words:
        """Split texts into words at script boundaries. Null texts and texts without letters produce no words."""
        decoded = (
            (raw or b"").decode(errors="replace")
            for raw in texts.cast(pa.binary()).to_pylist()
        )
        lines = [
            f"{text}\n" if any(map(str.isalpha, text)) else "\n" for text in decoded
        ]
        text_starts = sizes_to_offsets(np.array([len(line) for line in lines]))
        code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
        scripts = self.script.take(code_points, mode="clip")
        boundaries = np.flatnonzero(scripts != np.roll(scripts, 1))
        is_word = scripts[boundaries[:-1]] != 0
        starts = boundaries[:-1][is_word]
        lengths = np.diff(boundaries)[is_word]
        text_ids = np.repeat(
            np.arange(len(lines)), np.diff(np.searchsorted(starts, text_starts))
        )
        return Words(
            text_ids,
            starts - text_starts[text_ids],
            lengths,
            scripts[starts],
            self.lower[code_points[scripts != 0]],
        )


@cache
def alphabet() -> Alphabet:
    """Build the lookup tables for Python's Unicode version. Combining marks count as letters of their script."""
    characters = list(map(chr, range(_CODE_POINTS)))
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    script = np.zeros(_CODE_POINTS, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            script[first : last + 1] = script_id
    script[(categories == "L") & (script == 0)] = OTHER_SCRIPT
    script[(categories != "L") & (categories != "M")] = 0
    return Alphabet(
        script,
        np.array([ord(character.lower()[0]) for character in characters], np.uint32),
    )
