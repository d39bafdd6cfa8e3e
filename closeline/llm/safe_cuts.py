"""Select a text splitter that preserves tokenization, when the tokenizer file shows that splitting is safe."""

import json
import re

from sentencepiece import SentencePieceProcessor

from closeline.llm.pretokenize import (
    WhitespaceSplitter,
    WordSplitter,
    is_plain_byte_level,
)

Splitter = WordSplitter | WhitespaceSplitter

# Normalizers in a `tokenizers` file that preserve a single space and use no context across it.
LOCAL_NORMALIZERS = (
    *(
        {"type": name}
        for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Pre-tokenizers that split on every space and discard it.
WHITESPACE_PRETOKENIZERS = (
    *({"type": name} for name in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

# SentencePiece encodes a space as U+2581.
_SPACE_AFTER_TEXT = re.compile("[^\u2581]\u2581")


def for_tokenizers(content: bytes) -> Splitter | None:
    """Return the splitter for a `.json` tokenizer, or None if a step or an added token may span whitespace."""
    spec = json.loads(content)
    if is_plain_byte_level(spec):
        return WordSplitter(spec)
    is_safe = (
        all(
            step in LOCAL_NORMALIZERS
            for step in _get_stage_steps(spec.get("normalizer"), "normalizers")
        )
        and any(
            step in WHITESPACE_PRETOKENIZERS
            for step in _get_stage_steps(spec.get("pre_tokenizer"), "pretokenizers")[:1]
        )
        and not any(
            re.search(r"\s", token["content"]) for token in spec["added_tokens"]
        )
    )
    return WhitespaceSplitter() if is_safe else None


def for_sentencepiece(content: bytes) -> Splitter | None:
    """Return a splitter if the `.model` tokenizer adds a prefix space and never merges across spaces, else None.

    Only BPE models qualify, as their scores are ranks. A unigram model sums rounded scores over the whole text.
    """
    processor = SentencePieceProcessor(model_proto=content)
    token_ids = list(range(len(processor)))
    is_safe = (
        processor.encode("a a") == 2 * processor.encode("a")
        and all(score.is_integer() for score in processor.get_score(token_ids))
        and not any(map(_SPACE_AFTER_TEXT.search, processor.id_to_piece(token_ids)))
    )
    return WhitespaceSplitter() if is_safe else None


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []
