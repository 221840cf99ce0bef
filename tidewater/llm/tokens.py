"""Token ids of texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64

import numpy as np

#: Where the vocabulary may part a text: English endings, words, numbers and
#: other signs with the space before them, and remaining white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> bytes:
    """The vocabulary file at ``path``: one base64 token and its id a line.  It
    is read once, where the job is started, and sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


#: Marks the end of a text wherever it stands; its id follows the last rank.
END_OF_TEXT = "<|endoftext|>"


class Encoder:
    """Encodes whole texts; ``END_OF_TEXT`` inside one becomes its own single id."""

    def __init__(self, ranks: bytes):
        import tiktoken
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=table,
                                           special_tokens={END_OF_TEXT: len(table)})

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all")
