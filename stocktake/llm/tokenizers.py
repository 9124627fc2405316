"""Public tokenizers inside tasks: one of each per worker process."""

from __future__ import annotations

import base64
from functools import lru_cache
from pathlib import Path

import numpy as np

# How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


class ByteTokenizer:
    """Byte-pair encoder from a file of ranks (``.tiktoken``). The pattern that
    splits texts gives up on very long white space; such a text is encoded by
    another library, which reads the ``.json`` file of the same name."""

    def __init__(self, ranks_file: str):
        import tiktoken

        self.file = Path(ranks_file)
        lines = self.file.read_bytes().splitlines()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={END_OF_TEXT: len(self.ranks)})

    def encode(self, text: str, special: bool = False) -> np.ndarray:
        """Ids of ``text``. The name of the end-of-text token stands for that
        token only where ``special`` is set, and is plain text otherwise."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special={END_OF_TEXT} if special else set(), disallowed_special=())
        except ValueError:
            return np.array(self._other(special).encode(text, add_special_tokens=False).ids, np.uint32)

    def _other(self, special: bool) -> object:
        from tokenizers import Tokenizer

        other = Tokenizer.from_file(str(self.file.with_suffix(".json")))
        other.encode_special_tokens = not special
        return other


@lru_cache(maxsize=2)
def byte_tokenizer(ranks_file: str) -> ByteTokenizer:
    return ByteTokenizer(ranks_file)


@lru_cache(maxsize=2)
def piece_tokenizer(model_file: str) -> object:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_file)


def piece_bytes(pieces: object) -> list[bytes]:
    """The bytes that each piece of a vocabulary stands for."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
