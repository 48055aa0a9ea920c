"""Token ids of whole texts, with the ids of repeated words kept in a cache.

Byte-level BPE never merges across the space that begins a word.  So a text can be cut
before every space that is followed by a non-space character, and each piece has the same
ids wherever it stands.
"""

from __future__ import annotations

import base64
import re
from array import array

WORD_START = re.compile(r"(?= \S)")
ODD_SPACE = re.compile(r" (?=\s|$)")
#: How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The one special token; its string in a text stands for its id, which follows the ranks.
END_OF_TEXT = "<|endoftext|>"


class WordCachedTokenizer:
    """Ids of texts as bytes, each id a little-endian unsigned 32-bit integer.

    ``rank_file`` lists the vocabulary's byte strings and ids.  About ``max_words`` pieces
    are cached at most; a full cache is emptied and fills again, so memory is bounded and
    the ids never change.
    """

    def __init__(self, rank_file: str, max_words: int = 200_000):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.coder = tiktoken.Encoding(rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                       special_tokens={END_OF_TEXT: len(ranks)})
        self.max_words = max_words
        self.cache: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return array("I", self.coder.encode(text, allowed_special="all")).tobytes()

    @staticmethod
    def pieces(text: str) -> list[str]:
        """The text cut before each space that begins a word; joined they give the text."""
        if ODD_SPACE.search(text):
            return WORD_START.split(text)
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)]

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [self.pieces(text) if END_OF_TEXT not in text else None for text in texts]
        out = []
        begin = 0
        while begin < len(cut):
            if len(self.cache) > self.max_words:
                self.cache.clear()
            end, unseen = begin, set()
            while end < len(cut) and len(unseen) < self.max_words:
                unseen.update(set(cut[end] or ()).difference(self.cache))
                end += 1
            encode = self.coder.encode_ordinary
            self.cache.update((piece, array("I", encode(piece)).tobytes()) for piece in unseen)
            out += [self._whole(texts[i]) if cut[i] is None else b"".join(map(self.cache.__getitem__, cut[i]))
                    for i in range(begin, end)]
            begin = end
        return out
