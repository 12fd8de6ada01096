"""Token counting with a public tokenizer's vocabulary file."""

import base64
import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenizer pattern for byte-level BPE vocabularies in the .tiktoken format. Long whitespace runs are consumed
# in chunks of 256, which gives the same matches without overflowing the regex engine's stack.
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary in the ``.tiktoken``, ``.json`` (tokenizers) or ``.model`` (SentencePiece) format.

    The file's content is stored on the instance, so executors need the format's library but not the file.
    """

    name: str
    content: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load the vocabulary at ``path``, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        if file.suffix not in _ENCODER_LOADERS:
            raise ValueError(
                f"{file.name} is in none of the formats {', '.join(_ENCODER_LOADERS)}."
            )
        return cls(file.name, file.read_bytes())

    @property
    def version(self) -> str:
        """The name plus a content hash, which keeps counts from different vocabularies separate."""
        return f"{self.name}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def encoder(self) -> Callable[[str], list[int]]:
        """Return a function that encodes text as token ids.

        No special tokens are added, and any that appear in the input are encoded as plain text.
        """
        return _ENCODER_LOADERS[Path(self.name).suffix](self.content)


def _load_tiktoken_encoder(content: bytes) -> Callable[[str], list[int]]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    return tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def _load_huggingface_encoder(content: bytes) -> Callable[[str], list[int]]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _load_sentencepiece_encoder(content: bytes) -> Callable[[str], list[int]]:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=content).encode


_ENCODER_LOADERS = {
    ".tiktoken": _load_tiktoken_encoder,
    ".json": _load_huggingface_encoder,
    ".model": _load_sentencepiece_encoder,
}
