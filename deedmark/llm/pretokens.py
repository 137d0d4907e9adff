r"""Pre-tokenisation: split texts into the words within which byte-level BPE applies merges.

Word boundaries match those of the standard regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are found by comparing arrays of character classes, which is several times faster than regex matching.
"""

import sys

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from deedmark.llm.arrays import change_mask

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
UNSEEN, LETTER, NUMBER, OTHER, SPACE = range(5)

_char_class_cache = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)


def _classify_chars(code_points: np.ndarray) -> np.ndarray:
    """Return the character class of each code point.

    The set of letters varies between Unicode versions, so each character is probed once with the
    tokenizers library and cached. It takes the class of the sample character it forms a single word with.
    """
    char_classes = _char_class_cache.take(code_points)
    if char_classes.all():
        return char_classes
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in np.unique(code_points[char_classes == UNSEEN]).tolist():
        samples = ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!"))
        matches = (
            char_class
            for char_class, sample in samples
            if len(pre_tokenize(sample + chr(code_point))) == 1
        )
        _char_class_cache[code_point] = next(matches, SPACE)
    return _char_class_cache.take(code_points)


def word_starts(utf8_bytes: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return the byte offset at which each word starts. Words never span any of the given `boundaries`."""
    code_points = np.frombuffer(
        utf8_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    byte_offsets = np.flatnonzero((utf8_bytes & 0xC0) != 0x80)
    n_chars = len(code_points)
    char_classes = _classify_chars(code_points)
    is_boundary = np.zeros(n_chars + 1, bool)
    is_boundary[np.searchsorted(byte_offsets, boundaries)] = is_boundary[n_chars] = True

    is_start = is_boundary.copy()
    is_start[:n_chars] |= change_mask(char_classes)
    # Split off the last whitespace character before a word: a space prefixes that word, any other is its own word.
    before_word = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_boundary[1:n_chars]
    )
    is_start[: len(before_word)] |= before_word
    is_start[1:n_chars] &= ~(before_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:n_chars])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return byte_offsets[is_start[:n_chars]]
