"""What the entries of public tokenizer files stand for."""

from __future__ import annotations

import json

import pyarrow as pa

#: Bytes that byte-level vocabularies write as the character of the same number; the others follow from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}


def byte_characters() -> dict[int, str]:
    """The character by which byte-level vocabularies write each byte."""
    hidden = [b for b in range(256) if b not in VISIBLE]
    return {b: chr(b) for b in VISIBLE} | {b: chr(256 + k) for k, b in enumerate(hidden)}


def byte_level_tokens(definition: str) -> dict[bytes, int]:
    """Id by bytes of each entry of a byte-level tokenizer file, without its added tokens."""
    spec = json.loads(definition)
    added = {t["content"] for t in spec.get("added_tokens") or []}
    as_byte = {c: b for b, c in byte_characters().items()}
    return {bytes(as_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}


def by_id(tokens: dict[bytes, int]) -> pa.Array:
    """The bytes of every id from 0 on; ids without an entry have none."""
    found = [b""] * (max(tokens.values(), default=-1) + 1)
    for token, i in tokens.items():
        found[i] = token
    return pa.array(found, pa.large_binary())


def piece_bytes(processor) -> pa.Array:
    """The bytes of every piece of a ``sentencepiece`` model; control pieces have none."""
    found = []
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            found.append(bytes([int(piece[3:-1], 16)]))
        else:
            found.append(b"" if processor.is_control(i) else piece.replace("▁", " ").encode())
    return pa.array(found, pa.large_binary())
