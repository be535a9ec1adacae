"""Vectorized pre-tokenization: split texts into the words within which byte-level BPE merges.

Word boundaries are computed from character classes and match the standard split pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from balancete.llm.arrays import to_binary_array, to_strings

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# The characters with Unicode's White_Space property.
_WHITESPACE_PATTERN = (
    r"[\t-\r \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def mark_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of word-start bytes in concatenated UTF-8 texts, plus the end position."""
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    classes = _classify_bytes(data)
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    last_whitespace = np.flatnonzero(
        (classes == _SPACE) & is_start[1:] & ~is_text_boundary[1:]
    )
    is_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    while (is_continuation := (data[last_whitespace] & 0xC0) == 0x80).any():
        last_whitespace -= is_continuation
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the character it belongs to."""
    ascii_classes = (
        _classify_characters([chr(byte) for byte in range(128)])
        .tobytes()
        .ljust(256, b"\0")
    )
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data > 127)
    if len(non_ascii):
        is_char_start = np.append(data[non_ascii] >= 0xC0, True)
        is_char_start[0] = True
        offsets = np.flatnonzero(is_char_start)
        characters = to_binary_array(data[non_ascii], offsets).dictionary_encode()
        non_ascii_classes = _classify_characters(to_strings(characters.dictionary))[
            characters.indices.to_numpy()
        ]
        classes[non_ascii] = np.repeat(non_ascii_classes, np.diff(offsets))
    return classes


def _classify_characters(characters: list[str]) -> np.ndarray:
    values = pa.array(characters, pa.string())
    class_masks = {
        _LETTER: pc.utf8_is_alpha(values),
        _NUMBER: pc.utf8_is_numeric(values),
        _SPACE: pc.match_substring_regex(values, f"^{_WHITESPACE_PATTERN}$"),
    }
    return np.select(
        list(map(np.asarray, class_masks.values())), list(class_masks), _OTHER
    ).astype(np.uint8)
