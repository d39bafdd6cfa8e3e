"""Vectorized pre-tokenization: split a batch of texts into the words that byte-level BPE merges within.

A word is an added token, an English contraction, or a run of letters, numbers, whitespace or other
characters. The last whitespace character before other text is split off, and is prepended to that text
if it is a space. No token spans two words, and splitting a single word again leaves it unchanged.

For other tokenizer types, text can often be split on spaces instead.
"""

import re
import sys

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from closeline.llm.arrays import concat_ranges
from closeline.llm.texts import Texts

OTHER, LETTER, NUMBER, SPACE = range(4)
_NEGATED_CLASS_PATTERNS = {LETTER: r"\P{L}+", NUMBER: r"\P{N}+", SPACE: r"\S+"}

# Code points are classified in blocks. Surrogates are not valid characters and fill exactly one block.
_BLOCK, _SURROGATES = 0x800, 0xD800

# Suffixes that form a separate word together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def is_plain_byte_level(config: dict) -> bool:
    """Return whether a tokenizer config splits unmodified text by these rules and has only simple added tokens."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


class WordSplitter:
    """Pre-tokenizer for tokenizer configs that satisfy `is_plain_byte_level`."""

    def __init__(self, config: dict):
        self.classes = _character_classes()
        self.added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

    def cut(
        self, texts: Texts, mergeable: np.ndarray | None = None
    ) -> tuple[Texts, np.ndarray]:
        """Return the words and the index of each text's first word. Also splits byte pairs that are not `mergeable`."""
        starts, ends = self._find_added(texts)
        is_boundary = _word_boundary_mask(
            Texts(texts.data, np.sort(np.concatenate([texts.offsets, starts, ends]))),
            self.classes,
        )
        if mergeable is not None:
            is_boundary[1:-1] |= ~mergeable[texts.data[:-1], texts.data[1:]]
        is_boundary[concat_ranges(starts + 1, ends - starts - 1)] = False
        boundaries = np.flatnonzero(is_boundary)
        return Texts(texts.data, boundaries), np.searchsorted(boundaries, texts.offsets)

    def _find_added(self, texts: Texts) -> np.ndarray:
        """Return the start and end offsets of added tokens, using leftmost-longest matching."""
        data, spans = texts.data.tobytes(), []
        if present_tokens := sorted(
            (content for content in self.added if content in data),
            key=len,
            reverse=True,
        ):
            pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
            for start, end in zip(texts.offsets, texts.offsets[1:]):
                spans += [match.span() for match in pattern.finditer(data, start, end)]
        return np.array(spans, np.int64).reshape(-1, 2).T


class WhitespaceSplitter:
    """Pre-tokenizer for tokenizers that treat a single space between alphanumerics like the start of a new text."""

    def __init__(self):
        self.is_alphanumeric = np.isin(_character_classes(), (LETTER, NUMBER))

    def cut(self, texts: Texts) -> tuple[Texts, np.ndarray]:
        """Split on single spaces between alphanumerics. Return the segments and each text's first segment index."""
        is_alnum = self.is_alphanumeric[_code_points(texts.data.tobytes().decode())]
        inner_offsets = np.flatnonzero(texts.data & 0xC0 != 0x80)[1:-1]
        spaces = inner_offsets[
            (texts.data[inner_offsets] == ord(" ")) & is_alnum[:-2] & is_alnum[2:]
        ]
        spaces = spaces[~np.isin(spaces, [texts.offsets, texts.offsets - 1])]
        text_starts = texts.offsets - np.searchsorted(spaces, texts.offsets)
        boundaries = np.union1d(text_starts, spaces - np.arange(len(spaces)))
        return Texts(np.delete(texts.data, spaces), boundaries), np.searchsorted(
            boundaries, text_starts
        )


def _character_classes() -> np.ndarray:
    """Classify every code point. Uses the tokenizers library because the set of letters varies by Unicode version."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    filters = {
        char_class: Replace(Regex(pattern), "")
        for char_class, pattern in _NEGATED_CLASS_PATTERNS.items()
    }
    for block_start in range(0, len(classes), _BLOCK):
        if block_start != _SURROGATES:
            characters = "".join(map(chr, range(block_start, block_start + _BLOCK)))
            for char_class, class_filter in filters.items():
                classes[_code_points(class_filter.normalize_str(characters))] = (
                    char_class
                )
    return classes


def _word_boundary_mask(texts: Texts, classes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word boundaries over all byte offsets, including the end offset."""
    is_boundary = np.append(texts.data & 0xC0 != 0x80, True)
    char_offsets = np.flatnonzero(is_boundary)
    # Padding lets every rule look two characters ahead.
    code_points = np.pad(_code_points(texts.data.tobytes().decode()), (0, 3))
    char_classes = classes[code_points]
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[np.searchsorted(char_offsets, texts.offsets)] = True

    is_word_start = is_text_start.copy()
    is_word_start[1:] |= char_classes[1:] != char_classes[:-1]
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE) & (char_classes[1:] != SPACE) & ~is_text_start[1:]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start)
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True

    is_boundary[char_offsets] = is_word_start[: len(char_offsets)]
    return is_boundary


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
