"""Byte-level BPE encoding by backtracking over longest matches, and decoding.

Merging pairs step by step is slow in Python, so a piece of text is encoded
the other way round: an Aho-Corasick automaton over the vocabulary finds every
token that matches anywhere in the piece, and the encoder takes the longest one
that is compatible with the token before it, going back where it gets stuck.
Two adjacent tokens are compatible if the merges of their joint bytes end in
just these two; a sequence of compatible neighbours is exactly what the merges
would give. Each position fails at most once, so the work is linear.

The vocabulary is read where the job is started and broadcast; it has some ten
thousand entries.
"""

from __future__ import annotations

import base64
import os
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickyard.llm.common import prepare, values_of

#: How texts split into pieces that are encoded on their own.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A space next to other white space. Elsewhere a piece starts at every space.
LOOSE_SPACE = re.compile(r" \s|\s ")

#: Entries that each memo of a Python worker holds at most. Frequent words come early.
MEMO = 1 << 18
#: Characters up to which a word's tokens are remembered.
MEMO_LENGTH = 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def remember(memo: dict, key: object, value: object) -> None:
    if len(memo) < MEMO:
        memo[key] = value


class BytePairCoder:
    """Encodes texts by one vocabulary. Sent to the executors
    without its automaton and memos, which each Python worker builds."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        #: The two tokens whose merge makes a token. Tokens that no merges lead to are left out.
        self.parts = {rank: pair for t, rank in ranks.items()
                      if len(t) > 1 and len(pair := self.merge(t, 2)) == 2}
        self.automaton = None

    def merge(self, data: bytes, least: int = 1) -> list[int]:
        """Plain BPE: merge the adjacent pair of lowest rank until none or
        only ``least`` parts are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > least:
            found = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            best = min(found)
            if best == len(self.ranks):
                break
            at = found.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def build(self) -> None:
        self.tokens = dict(zip(self.ranks.values(), self.ranks))
        self.lengths = {rank: len(token) for token, rank in self.ranks.items()}
        matched = {t for t, rank in self.ranks.items() if len(t) == 1 or rank in self.parts}
        #: For each token the longest other one that it starts with.
        self.shorter = {self.ranks[t]: next((self.ranks[t[:n]] for n in range(len(t) - 1, 0, -1)
                                             if t[:n] in matched), None) for t in matched}
        self.automaton = ahocorasick.Automaton()
        for token in matched:
            self.automaton.add_word(token.decode("latin-1"), (self.ranks[token], len(token) - 1))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        #: Tokens of words and of their pieces; a piece by itself splits into nothing else.
        self.words: dict[str, tuple[int, ...]] = {}

    def fit(self, left: int, right: int) -> bool:
        """Whether merges leave both tokens as they are. Going back from the
        last merge, the parts that met at the border must not have merged
        with each other before one of them merged within its token."""
        a, b, limit = left, right, len(self.ranks)
        while True:
            across = self.ranks.get(self.tokens[a] + self.tokens[b], limit)
            made_a, made_b = a if a in self.parts else -1, b if b in self.parts else -1
            if across < limit or made_a == made_b == -1:
                break
            if made_a > made_b:
                limit, a = a, self.parts[a][1]
            else:  # of equal merges the left one comes first
                limit, b = b + 1, self.parts[b][0]
        remember(self.compatible, (left, right), across >= limit)
        return across >= limit

    def encode_piece(self, piece: str) -> list[int]:
        data = piece.encode("utf-8", "surrogatepass")
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        size, lengths, compatible = len(data), self.lengths, self.compatible
        longest = [0] * size
        for end, (token, back) in self.automaton.iter(data.decode("latin-1")):
            longest[end - back] = token  # matches come in order of their ends
        tokens: list[int] = []
        failed = set()
        start, token = 0, longest[0]
        while True:
            stop = start + lengths[token]
            if stop not in failed:
                fits = not tokens or compatible.get((tokens[-1], token))
                if fits is None:
                    fits = self.fit(tokens[-1], token)
                if fits:
                    tokens.append(token)
                    if stop == size:
                        return tokens
                    start, token = stop, longest[stop]
                    continue
            token = self.shorter[token]
            while token is None:  # nothing fits here: shorten the token before
                failed.add(start)
                last = tokens.pop()
                start -= lengths[last]
                token = self.shorter[last]

    def split_word(self, word: str) -> list[str]:
        """PIECES of one word, quickly for letters that end in one stop or comma."""
        if word[0] == " ":
            if word[1:].isalpha():
                return [word]
            if word[-1] in ".," and word[1:-1].isalpha():
                return [word[:-1], word[-1]]
        return PIECES.findall(word)

    def encode_word(self, word: str) -> list[int]:
        ids: list[int] = []
        if not word:
            return ids
        for piece in self.split_word(word):
            found = self.words.get(piece)
            if found is None:
                found = self.encode_piece(piece)
                if len(piece) <= MEMO_LENGTH and piece != word:
                    remember(self.words, piece, tuple(found))
            ids += found
        if len(word) <= MEMO_LENGTH:
            remember(self.words, word, tuple(ids))
        return ids

    def encode(self, text: str) -> list[int]:
        if self.automaton is None:
            self.build()
        if LOOSE_SPACE.search(text):
            parts = PIECES.findall(text)
        else:
            first, *rest = text.split(" ")
            parts = [first, *[" " + word for word in rest]]
        known, out = self.words.get, []
        for part in parts:
            ids = known(part)
            out.extend(self.encode_word(part) if ids is None else ids)
        return out


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text",
                 ids_col: str = "ids") -> DataFrame:
    """Add the token ids of each text, by the ranks in the file ``vocabulary``
    and without special tokens. Null texts count as empty and have no ids. A
    column named ``ids_col`` is replaced."""
    prepare(docs.sparkSession)
    coder = docs.sparkSession.sparkContext.broadcast(BytePairCoder(read_ranks(vocabulary)))

    def kernel(texts: pa.Array) -> pa.Array:
        flat, ends = array("i"), [0]
        for text in values_of(texts):
            if text:
                flat.fromlist(coder.value.encode(text))
            ends.append(len(flat))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.array(np.frombuffer(flat, np.int32)))
    ids = F.arrow_udf(kernel, "array<int>").asNondeterministic()
    return docs.withColumn(ids_col, ids(F.col(text_col)))


def decode_ids(encoded: DataFrame, vocabulary: str, ids_col: str = "ids",
               bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that each list of token ids stands for; null lists give
    no bytes. A column named ``bytes_col`` is replaced."""
    prepare(encoded.sparkSession)
    tokens = encoded.sparkSession.sparkContext.broadcast(
        {rank: token for token, rank in read_ranks(vocabulary).items()})

    def kernel(lists: pa.Array) -> pa.Array:
        token = tokens.value.__getitem__
        return pa.array([b"".join(map(token, ids or [])) for ids in values_of(lists)], pa.binary())
    decoded = F.arrow_udf(kernel, "binary").asNondeterministic()
    return encoded.withColumn(bytes_col, decoded(F.col(ids_col)))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256)
                         .alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
