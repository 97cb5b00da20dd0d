"""Byte-pair encoding and decoding by dynamic programming over prefixes.

Applying merges in order of rank splits a word in just one way, and so does it
split each of the word's prefixes. The last token of a prefix is the one whose
pair with the last token of the shorter prefix before it is compatible: merging
the two spellings together gives these two tokens back. An automaton over the
vocabulary lists the tokens that end at each position, the table keeps the one
that passes the test, and the tokens are read off backwards from the end.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED_WORDS = 150_000
# Outside Latin, Greek, Cyrillic, common punctuation, kana, Chinese characters and Korean syllables.
RARE_LETTERS = regex.compile(r"[^\x00-\u0527\u2000-\u2064\u20A0-\u20B5\u3000-\u3096\u309B-\u30FF\u4E00-\u9FCC\uAC00-\uD7A3]")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class _Remembered(dict):
    """What `find` gives for each key, kept for the last keys up to a number."""

    def __init__(self, find: Callable[[str], str], most: int = CACHED_WORDS):
        super().__init__()
        self.find, self.most = find, most

    def __missing__(self, key: str) -> str:
        if len(self) >= self.most:
            self.clear()
        found = self[key] = self.find(key)
        return found


class WordBpe:
    """Encoder and decoder for a vocabulary of word pieces with a mark at word ends.

    Built from the JSON definition of a tokenizer with this layout: texts are
    composed (NFC) and lower-cased, cut into pieces by a pattern, and each piece
    is split by merges over the letters of its bytes.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.tokens = {i: t for t, i in self.vocab.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.letters = dict(enumerate(_byte_letters()))
        self.byte_of = {letter: b for b, letter in self.letters.items()}
        self.rules = Tokenizer.from_str(definition)
        self.ranks = {tuple(m): r for r, m in enumerate(model["merges"])}
        self.made_by = {"".join(m): (r, m) for m, r in self.ranks.items()}
        # A word's last letter carries the end mark; as one symbol each, tokens are plain strings.
        self.automaton = ahocorasick.Automaton()
        for token, number in self.vocab.items():
            symbols = self._symbols(token)
            self.automaton.add_word(symbols, (len(symbols), number))
        self.automaton.make_automaton()
        self._compatible: dict[tuple[int, int], bool] = {}
        number = {i: str(i) for i in self.tokens}
        self.ids_of = _Remembered(lambda piece: " ".join([number[i] for i in self.encode_piece(piece)]))
        self.tokens_of = _Remembered(lambda piece: " ".join([self.tokens[int(i)] for i in self.ids_of[piece].split()]))

    def _symbols(self, token: str) -> str:
        if token.endswith(self.end) and token != self.end:
            body = token[: -len(self.end)]
            return body[:-1] + chr(ord(body[-1]) + 0x1000)
        return token

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The symbols that form one edge of a token as its merges run, each with the rank that ends it.

        `side` 0 is the left edge and 1 the right one.
        """
        steps, until = [(token, len(self.made_by))], token
        while until in self.made_by:
            rank, pair = self.made_by[until]
            until = pair[side]
            steps.append((until, rank))
        return steps[::-1]

    def compatible(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when they stand side by side (`left` -1: nothing before).

        Follows the two symbols that meet at the boundary while each side's own
        merges run. The pair is not compatible if those two would merge first;
        of equal merges, the one further left comes first.
        """
        if left < 0:
            return True
        known = self._compatible.get((left, right))
        if known is None:
            ours, theirs = self._edge(self.tokens[left], 1), self._edge(self.tokens[right], 0)
            i = j = 0
            known = True
            while known and i < len(ours) and j < len(theirs):
                (a, a_ends), (b, b_ends) = ours[i], theirs[j]
                rank = self.ranks.get((a, b))
                known = rank is None or rank >= a_ends or rank > b_ends
                if a_ends <= b_ends:
                    i += 1
                else:
                    j += 1
            if len(self._compatible) > 4 * CACHED_WORDS:
                self._compatible.clear()
            self._compatible[left, right] = known
        return known

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of one piece of text."""
        word = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.letters)
        size = len(word)
        # For each prefix its last token, and where that token begins; None: no tokens make up this prefix yet.
        last: list[int | None] = [None] * size + [-1]
        begins = [0] * size
        known = self._compatible
        for end, (length, token) in self.automaton.iter(word[:-1] + chr(ord(word[-1]) + 0x1000)):
            if last[end] is None:
                # The empty prefix is stored at position -1, the end of the list.
                before = last[end - length]
                if before is not None:
                    fits = known.get((before, token))
                    if fits or fits is None and self.compatible(before, token):
                        last[end] = token
                        begins[end] = end - length
        ids = []
        at = size - 1
        while at >= 0:
            ids.append(last[at])
            at = begins[at]
        return ids[::-1]

    def _cut(self, text: str) -> list[str]:
        """The pieces of a text without special tokens.

        Scripts whose letters depend on the version of Unicode are cut by the
        tokenizer's own rules; the pattern alone is much faster for the others.
        """
        if not text.isascii() and RARE_LETTERS.search(text):
            normal = self.rules.normalizer.normalize_str(text)
            return [bytes(map(self.byte_of.__getitem__, piece)).decode() for piece, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal)]
        text = unicodedata.normalize("NFC", text)
        # Letter by letter where the lower case of a letter would depend on its neighbours.
        return self.pieces.findall("".join(map(str.lower, text)) if "Σ" in text else text.lower())

    def written(self, text: str, with_tokens: bool = True) -> tuple[str, str]:
        """The ids and the tokens of a text, each joined by single spaces; no tokens unless asked for."""
        ids, tokens = [], []
        for k, part in enumerate(self.special_pattern.split(text) if self.special_pattern else [text]):
            if k % 2:
                ids.append(str(self.special[part]))
                if with_tokens:
                    tokens.append(part)
            elif part:
                pieces = self._cut(part)
                ids.extend(map(self.ids_of.__getitem__, pieces))
                if with_tokens:
                    tokens.extend(map(self.tokens_of.__getitem__, pieces))
        return " ".join(ids), " ".join(tokens)

    def encode(self, text: str) -> list[int]:
        return [int(i) for i in self.written(text, with_tokens=False)[0].split()]

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by single spaces, word-end marks included: the vocabulary names no decoder."""
        return " ".join([self.tokens[i] for i in ids if i in self.tokens])


@lru_cache(maxsize=2)
def _built(definition: str) -> WordBpe:
    return WordBpe(definition)


def read_definition(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`ids`, the token ids, of every document; a null text counts as empty and has none.

    `definition` is the content of the tokenizer's JSON file (about 2 MB, fixed);
    it travels to the workers with the task, so they need no file of their own.
    """
    numbers = lambda ids, _: (pa.array([[int(i) for i in x.split()] for x in ids], pa.list_(pa.int32())),)
    return _over_texts(docs, definition, id_column, text_column, "ids array<int>", numbers, with_tokens=False)


def decode_documents(encoded: DataFrame, definition: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """`text` of every row of ids; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _built(definition)
        for batch in batches:
            texts = [bpe.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("id"), pa.array(texts, pa.string())], names=[id_column, "text"])

    rows = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, text string")


def token_digests(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Number of tokens of every document, and SHA-256 digests of its ids and of the text they decode to.

    Ids are hashed as decimals joined by single spaces. The digests stand for
    the full lists when two encodings of a corpus are compared. Null and empty
    texts have no tokens; repeated rows are each returned; other columns of
    `docs` are ignored.
    """

    def summed(ids: list[str], tokens: list[str]) -> tuple[pa.Array, ...]:
        digest = lambda texts: pa.array([hashlib.sha256(x.encode()).hexdigest() for x in texts], pa.string())
        return pa.array([x.count(" ") + 1 if x else 0 for x in ids], pa.int64()), digest(ids), digest(tokens)

    return _over_texts(docs, definition, id_column, text_column, "n_tokens long, ids_sha256 string, decoded_sha256 string", summed)


def _over_texts(docs: DataFrame, definition: str, id_column: str, text_column: str, columns: str, result, with_tokens: bool = True) -> DataFrame:
    """Encode every text and return the id with what `result` makes of the written ids and tokens."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    names = [id_column, *(c.split()[0] for c in columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _built(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                written = [bpe.written(t.as_py() or "", with_tokens) for t in part.column("text")]
                yield pa.record_batch([part.column("id"), *result([w[0] for w in written], [w[1] for w in written])], names=names)

    return rows.mapInArrow(run, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, {columns}")


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the encoding of every document of `documents` with the lower-case word vocabulary."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), word_vocabulary(tokenizer_dir))


def word_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The lower-case word vocabulary's definition, from `tokenizer_dir` or the folder that TOKENIZER_DIR names."""
    return read_definition(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
