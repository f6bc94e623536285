"""Whole texts to token ids with a public tokenizer's vocabulary file."""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tidewatch.llm.tables import worker_cache
from tidewatch.llm.text import utf8

MAX_CACHED_WORDS = 800_000
# Latin letters and the punctuation after them; an apostrophe may begin a token of its own.
PLAIN_WORD = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([!-&(-/:-@\[-`{-~]*)")


class WordEncoder:
    """Words to token ids as bytes, each encoded once while it is remembered.

    Most words are letters and maybe punctuation after them. Their letters
    are one unit to the tokenizer, so its merges are applied to them
    directly, once for all spellings in upper and lower case and for all
    punctuation that follows. Other words take the tokenizer's full way.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(model)
        self.merges = self.tokenizer.model
        in_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: in_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def whole(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def letters(self, word: str) -> bytes:
        ids = self.parts.get(word)
        if ids is None:
            tokens = self.merges.tokenize(word if word.isascii() else word.translate(self.spelling))
            ids = self.parts[word] = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        return ids

    def marks(self, text: str) -> bytes:
        if text not in self.parts:
            (self.parts[text],) = self.whole([text])
        return self.parts[text]

    def learn(self, words: list[bytes]) -> None:
        rest = []
        for word in words:
            plain = PLAIN_WORD.fullmatch(text := word.decode())
            if plain:
                self.known[word] = self.letters(plain[1].lower()) + self.marks(plain[2])
            else:
                rest.append((word, text))
        for some in itertools.batched(rest, 10_000):
            self.known.update(zip((word for word, _ in some), self.whole([text for _, text in some])))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        words = [text.split() for text in texts]
        if len(self.known) > MAX_CACHED_WORDS:
            self.known, self.parts = {}, {"": b""}
        self.learn(list(set(itertools.chain.from_iterable(words)).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, ws)) for ws in words]


def token_encoder(spark: SparkSession, tokenizer_file: str) -> Callable[[pa.Array], list[bytes]]:
    """A function for Python workers: an Arrow array of texts to ids as little-endian unsigned 32-bit integers.

    The file must describe a byte-level BPE tokenizer that lower-cases, drops
    white space and never looks across it, and keeps letters apart from
    punctuation. A text's ids are then its words' ids in a row. Each worker
    keeps the ids of up to ``MAX_CACHED_WORDS`` words. The file is read here
    and sent to the workers, which need no copy.
    """
    model = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def encode(texts: pa.Array) -> list[bytes]:
        encoders = worker_cache("word encoders")
        if tokenizer_file not in encoders:
            encoders[tokenizer_file] = WordEncoder(model.value)
        return encoders[tokenizer_file].encode(utf8(texts))

    return encode
