"""Public tokenizer vocabularies, read from files that the caller names."""

from __future__ import annotations

import base64
import os
import re
from functools import cache

import numpy as np

#: How byte-level BPE cuts a text before merging.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary's path in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _encoding(path: str):
    import tiktoken

    return tiktoken.Encoding(os.path.basename(path), pat_str=PIECE_PATTERN, mergeable_ranks=ranks(path), special_tokens={})


def byte_bpe_encoder(path: str, end: int | None = None):
    """A function from a text to its token ids (unsigned 32-bit), followed by the id `end`."""
    encode = _encoding(path).encode_ordinary
    tail = [] if end is None else [end]
    return lambda text: np.array(encode(text) + tail, np.uint32)


@cache
def _library(path: str):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True  # the strings of special tokens are ordinary text
    return found


#: Places where a letter or digit meets a mark, which lower-case vocabularies with word ends never join.
_BEFORE_MARK = re.compile(rb"(?<=[a-z0-9])(?=[*#$%&,.;:!?|<>()])")


@cache
def word_encoder(path: str, end: int | None = None, remembered: int = 224 << 20):
    """A function from texts in UTF-8 to their token ids (little-endian unsigned 32-bit), each followed by the id `end`.

    For vocabularies with word ends that drop white space and case, so that no token reaches over a
    word: each distinct word is encoded by the tokenizers library once, as long as the words held take
    up to `remembered` bytes. A process that runs several tasks keeps them from one to the next.
    """
    library, known, held = _library(path), {}, 0
    tail = b"" if end is None else int(end).to_bytes(4, "little")
    closing = np.zeros(library.get_vocab_size(), bool)
    closing[[i for token, i in library.get_vocab().items() if token.endswith("</w>")]] = True

    def learn(words: list[bytes]) -> None:
        # Words of letters alone end with their only token that closes a word, so many can be encoded at once.
        plain = [w for w in words if w.decode().isalpha()]
        ids = np.array(library.encode_batch_fast([b" ".join(plain).decode()], add_special_tokens=False)[0].ids, "<u4")
        raw, start = ids.tobytes(), 0
        for word, at in zip(plain, (4 * np.flatnonzero(closing[ids]) + 4).tolist(), strict=True):
            known[word] = raw[start:at]
            start = at
        for word in words:
            if word not in known:
                known[word] = np.array(library.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def encode(texts: list[bytes]) -> list[bytes]:
        nonlocal held
        found = [_BEFORE_MARK.sub(b" ", text.lower()).split() for text in texts]
        if held > remembered:
            known.clear()
            held = 0
        new = [*set().union(*found).difference(known)]
        if new:
            learn(new)
            held += sum(map(len, new)) * 2 + 170 * len(new)  # about what the objects and their entries take
        return [b"".join(map(known.__getitem__, words)) + tail for words in found]

    return encode
