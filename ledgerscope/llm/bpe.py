"""BPE encoding with forced boundaries, and decoding.

A pair of bytes that occurs inside no vocabulary token can never be merged over,
so every word may be cut there. The fragments are encoded on their own and their
ids joined. Words repeat far more often than texts do, so each text looks up the
ids of its words, and those not met before are cut and encoded together.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.models import BPE

#: Characters of words that a worker keeps the ids of, with ``EACH`` more for every word; it starts anew beyond that.
KEPT, EACH = 30_000_000, 20
#: Characters, of whole texts, that are encoded together.
AT_ONCE = 1 << 19
#: What the encoder does by itself; a definition that asks for something else is refused.
NORMALIZER = {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]}
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in kept else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=2)
def _token_names(definition: str) -> np.ndarray:
    """Each id's own string; decoding needs nothing else of the definition."""
    spec = json.loads(definition)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    names = np.full(1 + max(ids.values()), "", object)
    names[list(ids.values())] = list(ids)
    return names


def decoded(definition: str, ids: bytes) -> str:
    """The tokens' own strings, one space between them, as the library gives them without a decoder."""
    return " ".join(_token_names(definition)[np.frombuffer(ids, "<u4")])


class ForcedBoundaryEncoder:
    """Encodes as the ``tokenizers`` library does with the same definition, for word-ending byte-level BPE."""

    def __init__(self, definition: str):
        self.definition, spec = definition, json.loads(definition)
        splits = [p["pattern"].get("Regex") for p in spec["pre_tokenizer"].get("pretokenizers", []) if p["type"] == "Split"]
        if spec["normalizer"] != NORMALIZER or splits != [SPLIT]:
            raise ValueError("the tokenizer normalizes or splits text in a way that this encoder doesn't know")
        suffix = spec["model"]["end_of_word_suffix"]
        vocab = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        # Words don't come twice, so the models need not remember them.
        self.inner, self.final = BPE(vocab, merges, cache_capacity=0), BPE(vocab, merges, end_of_word_suffix=suffix, cache_capacity=0)
        self.special_at = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        letters = byte_letters()
        #: Code point of the letter of each byte. Spaces, which no word has, stay.
        self.letters = np.array([ord(c) for c in letters], "<u4")
        self.letters[ord(" ")] = ord(" ")
        #: Whether a boundary is forced between two bytes.
        self.forced = np.ones((256, 256), bool)
        byte = {c: b for b, c in enumerate(letters)}
        for token in {t.removesuffix(suffix) for t in vocab}:
            for a, b in zip(token, token[1:]):
                if a in byte and b in byte:
                    self.forced[byte[a], byte[b]] = False
        self.forced[ord(" ")] = self.forced[:, ord(" ")] = False
        # No other key has a line feed.
        self.special = {"\n" + t["content"]: struct.pack("<I", t["id"]) for t in spec["added_tokens"]}
        self.known, self.size = dict(self.special), 0

    def words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word."""
        data = np.frombuffer(" ".join(words).encode(), np.uint8)
        cuts = np.flatnonzero(self.forced[data[:-1], data[1:]]) + 1
        letters = np.insert(self.letters[data], cuts, ord("\n")).tobytes().decode("utf-32-le")
        inner, final = self.inner.tokenize, self.final.tokenize
        fragments = {}
        for word in letters.split(" "):
            *begun, last = word.split("\n")
            for f in begun:
                if f not in fragments:
                    fragments[f] = [t.id for t in inner(f)]
            yield array("I", [*chain.from_iterable(map(fragments.__getitem__, begun)), *[t.id for t in final(last)]]).tobytes()

    def learn(self, stretches: set[str]) -> None:
        """Keep the ids of stretches between spaces, and of the words in them."""
        alone = {s for s in stretches if s.isascii() and s.isalpha()}
        found = {s: PRETOKEN.findall(s) for s in stretches - alone}
        # A word by itself is split into that word alone, so words and stretches share the table.
        words = list(alone.union(*found.values()).difference(self.known))
        before = len(self.known)
        self.known.update(zip(words, self.words(words) if words else ()))
        self.known.update([(s, b"".join(map(self.known.__getitem__, parts))) for s, parts in found.items()])
        self.size += sum(map(len, words)) + sum(map(len, found)) + EACH * (len(self.known) - before)

    def plain(self, text: str) -> list[str]:
        """The stretches between spaces and line feeds, which no word reaches across."""
        # Lower-casing one character at a time never yields the final sigma.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().replace("\n", " ").split(" ")

    def stretches(self, text: str) -> list[str]:
        """Keys of ``known`` whose ids, joined, are those of the text."""
        out, at = [], 0
        for special in self.special_at.finditer(text):
            out += [*self.plain(text[at:special.start()]), "\n" + special[0]]
            at = special.end()
        return out + self.plain(text[at:]) if at else self.plain(text)

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        held, size = [], 0
        for text in chain(texts, [...]):
            if text is not ...:
                held.append(self.stretches(text or ""))
                size += len(text or "")
            if held and (size >= AT_ONCE or text is ...):
                if self.size > KEPT:
                    self.known, self.size = dict(self.special), 0
                self.learn(set().union(*held).difference(self.known))
                for stretches in held:
                    yield b"".join(map(self.known.__getitem__, stretches))
                held, size = [], 0

    def encode(self, text: str | None) -> bytes:
        return next(self.encode_all([text]))

    def decode(self, ids: bytes) -> str:
        return decoded(self.definition, ids)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> ForcedBoundaryEncoder:
    return ForcedBoundaryEncoder(definition)


class BpeCodec:
    """Column functions for one tokenizer definition; its JSON text reaches each executor once."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            text = f.read()
        definition, spec = spark.sparkContext.broadcast(text), json.loads(text)
        #: One more than the largest id.
        self.size = 1 + max(*spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"]))

        @F.pandas_udf("binary")
        def encode(texts: pd.Series) -> pd.Series:
            return pd.Series([*_encoder(definition.value).encode_all(texts)], dtype=object)

        @F.pandas_udf("binary")
        def encode_short(texts: pd.Series) -> pd.Series:
            return pd.Series([np.frombuffer(ids, "<u4").astype("<u2").tobytes() for ids in _encoder(definition.value).encode_all(texts)], dtype=object)

        @F.pandas_udf("string")
        def decode(ids: pd.Series) -> pd.Series:
            return pd.Series([decoded(definition.value, i) for i in ids], dtype=object)

        @F.pandas_udf("ids binary, decoded string")
        def encode_and_decode(texts: pd.Series) -> pd.DataFrame:
            ids = [*_encoder(definition.value).encode_all(texts)]
            return pd.DataFrame({"ids": ids, "decoded": [decoded(definition.value, i) for i in ids]}, dtype=object)

        self._encode_and_decode = encode_and_decode.asNondeterministic()
        # Spark repeats a deterministic function wherever its result is used.
        self._encode, self._encode_short, self._decode = encode.asNondeterministic(), encode_short.asNondeterministic(), decode

    def encode(self, text: Column) -> Column:
        """Ids of a text as binary, four bytes each, little-endian; NULL and empty texts have none."""
        return self._encode(text)

    def encode_short(self, text: Column) -> Column:
        """As ``encode``, with two bytes for each id."""
        if self.size > 1 << 16:
            raise ValueError(f"{self.size} ids do not fit in two bytes")
        return self._encode_short(text)

    def encode_and_decode(self, text: Column) -> Column:
        """A struct of ``ids`` and the text ``decoded`` from them, both made by one Python worker."""
        return self._encode_and_decode(text)

    def decode(self, ids: Column) -> Column:
        return self._decode(ids)
