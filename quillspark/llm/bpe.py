"""Byte-pair encoding of whole texts, and decoding back, with a public vocabulary file.

The vocabulary is one of lower-case words with end marks: texts are lower-cased, white space
is dropped, and every piece (letters, one digit, or other signs) is merged on its own.  The
pieces of many texts are merged together: their symbols lie in one flat array, and each
round joins the lowest-ranked pair of every piece wherever it occurs there.  New neighbours are
looked up by binary search in the sorted pair keys.  Pieces already seen by a worker are looked
up, so the rounds run over new pieces only.

Joining all occurrences of a pair at once gives the same ids as one at a time if no merge that needs
a joined token ranks before the merge that makes it, which loading a vocabulary checks.

Null texts count as empty and encode to no ids.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from quillspark.llm.words import slices, utf8
from quillspark.session import read_table

END = "</w>"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# Lower case by the library's own tables, for characters that Python doesn't know.
_NEWEST = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
# Rank of a pair that the vocabulary doesn't merge.
_NEVER = np.int64(1 << 40)
# Pieces that one worker remembers before it starts anew, and bytes of text handled at once.
REMEMBERED = 400_000
TEXT_BYTES = 1 << 21


def vocabulary_path(folder: str | None = None) -> str:
    """The word vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=1)
def characters() -> tuple[regex.Pattern, re.Pattern]:
    """How a text with characters is parted that Python's tables don't know yet, and these characters.

    The regex module knows some letters and numbers that are too new for the vocabulary's library, which
    takes them for signs; the library itself tells which.
    """
    new = "".join(c for c in regex.findall(r"[\p{L}\p{M}\p{N}]", "".join(map(chr, range(0x80, 0x110000))))
                  if unicodedata.category(c) == "Cn")

    def signs(kind: str) -> str:
        known = pre_tokenizers.Split(Regex(rf"\p{{{kind}}}+"), "removed", invert=True).pre_tokenize_str(new)
        return _ranges(set(regex.findall(rf"\p{{{kind}}}", new)) - set("".join(part for part, _ in known)))

    letter, number = (rf"[\p{{{kind}}}--[\0{signs(kind)}]]" for kind in "LN")
    return (regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|{letter}+|{number}|[^\p{{White_Space}}{letter}{number}]+", regex.V1),
            re.compile(f"[{_ranges(set(new))}]" if new else r"(?!)"))


def _ranges(letters: set[str]) -> str:
    """Characters as the inside of a character class."""
    own = "".join("x" if chr(k) in letters else " " for k in range(0x110000))
    return "".join(f"\\U{m.start():08x}-\\U{m.end() - 1:08x}" for m in re.finditer("x+", own))


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary's tokens: itself
    where it is printable, else the next free one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(free)) for b in range(256)]


class Vocabulary:
    """Merge ranks and token strings of one vocabulary file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        ids, letters = spec["model"]["vocab"], byte_letters()
        self.first = np.array([ids[c] for c in letters], np.int64)
        self.final = np.array([ids[c + END] for c in letters], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.controls = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order.astype(np.int64)
        self.joined = np.array([ids[a + b] for a, b in merges], np.int64)
        made = {a + b: rank for rank, (a, b) in enumerate(merges)}
        if len(made) < len(merges) or any(max(made.get(a, -1), made.get(b, -1)) > made[a + b] for a, b in merges):
            raise ValueError("merges don't come in the order in which they were learned")
        names = {i: t for t, i in {**ids, **self.special}.items()}
        tokens = pa.array([names.get(i, "") + " " for i in range(max(names) + 1)])
        self.letters, self.letter_limits = utf8(tokens)
        self._forget()

    def _forget(self) -> None:
        """Start with the control strings alone, each of which is one token."""
        self.known = _Numbers((control, k) for k, control in enumerate(self.special))
        self.flat = np.array(list(self.special.values()), np.uint32)
        self.begins = np.arange(len(self.special) + 1)

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in one array, and where each piece's ids begin."""
        raw, limits = utf8(pa.array(pieces, pa.string()))
        symbols = self.first[raw]
        symbols[limits[1:] - 1] = self.final[raw[limits[1:] - 1]]
        owner = np.repeat(np.arange(len(pieces)), np.diff(limits))
        rank = self._ranks(symbols, owner, np.arange(len(symbols)))
        done_symbols, done_owner = [], []
        while len(symbols):
            begins = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(np.append(begins, len(symbols)))
            lowest = np.minimum.reduceat(rank, begins)
            over = np.repeat(lowest == _NEVER, sizes)
            at = np.flatnonzero((rank == np.repeat(lowest, sizes)) & ~over)
            # Where occurrences overlap, as in "aaa", every other one counts, from the left.
            chain = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(chain, np.diff(np.append(chain, len(at))))) % 2 == 0]
            symbols[at] = self.joined[rank[at]]
            done_symbols.append(symbols[over])
            done_owner.append(owner[over])
            keep = ~over
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = self._ranks(symbols, owner, changed)
        if not done_owner:
            return np.zeros(0, np.uint32), np.zeros(len(pieces) + 1, np.int64)
        owner = np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        sizes = np.bincount(owner, minlength=len(pieces))
        return (np.concatenate(done_symbols)[order].astype(np.uint32),
                np.concatenate([[0], np.cumsum(sizes)]))

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each of the places ``at``."""
        if not len(symbols):
            return np.zeros(0, np.int64)
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] << 32 | symbols[after]
        place = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[place] == keys) & (owner[at] == owner[after]) & (after > at), self.ranks[place], _NEVER)

    def _learn(self, before: int) -> None:
        flat, begins = self.merge(list(self.known)[before:])
        self.begins = np.concatenate([self.begins, begins[1:] + len(self.flat)])
        self.flat = np.concatenate([self.flat, flat])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Little-endian unsigned 32-bit ids of each text, as binary values."""
        out = []
        for _, part in slices(texts, TEXT_BYTES):
            if len(self.known) > REMEMBERED:
                self._forget()
            before, numbers, ends = len(self.known), [], []
            for text in part.to_pylist():
                numbers.extend(map(self.known.__getitem__, self.split(text or "")))
                ends.append(len(numbers))
            self._learn(before)
            number = np.array(numbers, np.int64)
            sizes = np.diff(self.begins)[number]
            stops = np.concatenate([[0], np.cumsum(sizes)])
            at = np.arange(stops[-1]) + np.repeat(self.begins[number] - stops[:-1], sizes)
            out.append(_binary(self.flat[at].view(np.uint8),
                               4 * stops[np.array([0, *ends], np.int64)]))
        return pa.concat_arrays(out) if out else pa.array([], pa.binary())

    def split(self, text: str) -> list[str]:
        """The pieces of a text; control strings stand as they are, all else in lower case."""
        found, at = [], 0
        for control in self.controls.finditer(text):
            found += _parted(text[at:control.start()])
            found.append(control.group())
            at = control.end()
        return found + _parted(text[at:] if at else text)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Token strings joined by one space, as the vocabulary's file (it names no decoder)
        asks for; end marks stay."""
        out = []
        size = np.diff(self.letter_limits)
        for _, part in slices(ids.cast(pa.binary()), TEXT_BYTES):
            raw, limits = utf8(part)
            number = raw.view("<u4").astype(np.int64)
            stops = np.concatenate([[0], np.cumsum(size[number])])
            at = np.arange(stops[-1]) + np.repeat(self.letter_limits[number] - stops[:-1], size[number])
            ends = stops[limits // 4]
            letters = self.letters[at]
            keep = np.ones(len(letters), bool)
            keep[ends[1:][np.diff(ends) > 0] - 1] = False  # no space after the last token
            out.append(_binary(letters[keep], np.concatenate([[0], np.cumsum(keep)])[ends]))
        return (pa.concat_arrays(out) if out else pa.array([], pa.binary())).cast(pa.string())


class _Numbers(dict):
    """Gives each new key the next number."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


def _parted(text: str) -> list[str]:
    """The pieces of a text of composed characters in lower case, each on its own (so no final form of
    sigma)."""
    if text.isascii():
        return PIECES.findall(text.lower())
    newest, new = characters()
    if not text.replace("\n", " ").isprintable() and new.search(text):  # the first test is far faster
        return newest.findall(_NEWEST.normalize_str(text))
    return PIECES.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


def _binary(data: np.ndarray, limits: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(limits) - 1, [
        None, pa.py_buffer(limits.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary at a path that every worker has (one load for each worker)."""
    with open(path, encoding="utf-8") as file:
        return Vocabulary(file.read())


def encode(text: Column, path: str) -> Column:
    """Token ids of each whole text as little-endian unsigned 32-bit integers (binary)."""
    @F.arrow_udf("binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return load_vocabulary(path).encode(texts)

    return encode_texts(text)


def decode(ids: Column, path: str) -> Column:
    """The text that binary token ids stand for."""
    @F.arrow_udf("string")
    def decode_ids(values: pa.Array) -> pa.Array:
        return load_vocabulary(path).decode(values)

    return decode_ids(ids)


def with_tokens(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (binary) and ``decoded`` (string) to every row; repeated rows stay.

    Columns of these names that the input has already are replaced.
    """
    return docs.withColumn("token_ids", encode(F.col(text), path)).withColumn(
        "decoded", decode(F.col("token_ids"), path))


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Number of tokens and digests of ids and decoded text for every document."""
    return with_tokens(docs.select("doc_id", "text"), path).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the word vocabulary; one row per document."""
    return token_digests(read_table(spark, data_dir, "documents"), vocabulary_path())
