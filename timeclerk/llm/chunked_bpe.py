"""Byte-pair encoding that encodes what documents share only once.

A rolling hash of the last bytes cuts texts into chunks where the content says so, hence
the same passage gives the same chunks wherever it stands. Documents are dealt to tasks
by their least line hash, which brings copies and near copies together, and each Python
worker encodes a chunk the first time that it meets it.

A chunk may start or end within a word. So the last words before and the first after each
cut are encoded again as one piece. If its outer words then have the tokens that they had
in their chunks, the piece replaces them; otherwise both chunks are encoded as one.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from timeclerk.llm.tables import read
from timeclerk.llm.words import split_words, text_or_empty

#: A cut has this many hash bits at zero, so chunks are of about a thousand bytes.
CUT_BITS = 10
MIN_CHUNK_BYTES = 256
#: What a worker keeps encoded: words, and characters of chunks (each takes about 200 and 3
#: bytes with its tokens). When there are so many words, those not met since the last time go.
#: Chunks go when there are too many, and with the task, since copies come to one task.
MOST_WORDS, MOST_CHARACTERS = 120_000, 4_000_000
CHARACTERS_AT_ONCE = 1 << 18
GEAR = np.random.default_rng(99).integers(0, 1 << 63, 256, dtype=np.uint64)
#: The first two words of a chunk, or its last two, with the white space around them.
FIRST = re.compile(r"[ \t\n\r\f\v]*[^ \t\n\r\f\v]+[ \t\n\r\f\v]+[^ \t\n\r\f\v]+(?=[ \t\n\r\f\v])")
LAST = re.compile(r"[ \t\n\r\f\v][^ \t\n\r\f\v]+[ \t\n\r\f\v]+[^ \t\n\r\f\v]+[ \t\n\r\f\v]*\Z")


def cut(text: str) -> list[str]:
    """Content-defined chunks; together they are the text."""
    data = text.encode("utf-8", "surrogatepass")
    if len(data) < 2 * MIN_CHUNK_BYTES:
        return [text]
    codes = np.frombuffer(data, np.uint8)
    rolling = GEAR[codes]
    for reach in (1, 2, 4, 8, 16):
        rolling[reach:] += rolling[:-reach] << np.uint64(reach)
    starts_character = np.append(codes[1:] & 0xC0 != 0x80, True)
    places = np.flatnonzero((rolling >> np.uint64(64 - CUT_BITS) == 0) & starts_character) + 1
    chunks, begin = [], 0
    for place in places.tolist():
        if place - begin >= MIN_CHUNK_BYTES and len(data) - place >= MIN_CHUNK_BYTES:
            chunks.append(data[begin:place].decode("utf-8", "surrogatepass"))
            begin = place
    return [*chunks, data[begin:].decode("utf-8", "surrogatepass")]


class ChunkEncoder:
    """Encodes texts by way of their chunks, exactly as ``tokenizer`` encodes them whole.

    Encoded pieces are kept as bytes, four for each token, which join quickly.
    """

    def __init__(self, tokenizer) -> None:
        self.tokenizer = tokenizer
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memo: dict[str, bytes] = {}
        self.words: dict[bytes, bytes] = {}
        self.earlier_words: dict[bytes, bytes] = {}
        self.kept_characters = 0
        one, both = self.plain(["a1", "a1 \n a1"])
        #: Whether white space only parts words, so that words can be encoded one by one.
        self.words_apart = both == one + one
        vocabulary = sorted((number, token) for token, number in tokenizer.get_vocab().items())
        self.tokens = [token for _, token in vocabulary] if len(vocabulary) == vocabulary[-1][0] + 1 else []

    def plain(self, pieces: list[str]) -> list[bytes]:
        return [array("i", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def encode_new(self, pieces: Iterator[str]) -> None:
        new = [piece for piece in dict.fromkeys(pieces) if piece not in self.memo]
        self.kept_characters += sum(map(len, new))
        if not self.words_apart:
            self.memo.update(zip(new, self.plain(new)))
            return
        split = [split_words(piece) for piece in new]
        unknown = [word for word in set(chain(*split)) if word not in self.words]
        again = [word for word in unknown if word in self.earlier_words]
        self.words.update((word, self.earlier_words.pop(word)) for word in again)
        unknown = [word for word in unknown if word not in self.words]
        self.words.update(zip(unknown, self.plain([word.decode("utf-8", "surrogatepass") for word in unknown])))
        known = self.words.__getitem__
        self.memo.update((piece, b"".join(map(known, words))) for piece, words in zip(new, split))

    def ids(self, piece: str) -> bytes:
        if piece not in self.memo:
            self.encode_new(iter([piece]))
        return self.memo[piece]

    def repaired(self, left: str, right: str) -> tuple[str, str, str] | None:
        """The last words of ``left`` and the first of ``right``: outer ones, and all together."""
        last, first = LAST.search(left), FIRST.match(right)
        if not last or not first:
            return None
        return last[0], first[0], last[0] + first[0]

    def join(self, chunks: list[str]) -> bytes:
        """The tokens of the chunks' whole text."""
        done, current, skip = [], chunks[0], 0
        for following in chunks[1:]:
            joint = self.repaired(current[-200:], following[:200])
            if joint:
                last, first, both = map(self.ids, joint)
                before, after = (self.ids(word) for word in (joint[0].split()[0], joint[1].split()[-1]))
                own, others = self.ids(current), self.ids(following)
                if (
                    own[len(own) - len(last) :] == last
                    and len(own) - len(last) >= skip
                    and others[: len(first)] == first
                    and both[: len(before)] == before
                    and both[len(both) - len(after) :] == after
                ):
                    done += [own[skip : len(own) - len(last)], both]
                    current, skip = following, len(first)
                    continue
            if skip:
                return self.ids("".join(chunks))
            current += following
        return b"".join([*done, self.ids(current)[skip:]])

    def encode(self, texts: list[str]) -> list[list[int]]:
        if self.kept_characters > MOST_CHARACTERS:
            self.forget_chunks()
        if len(self.words) > MOST_WORDS:
            self.words, self.earlier_words = {}, self.words
        parts = [cut(text) for text in texts]
        self.encode_new(chain(*parts))
        joints = (self.repaired(a[-200:], b[:200]) for part in parts for a, b in zip(part, part[1:]))
        self.encode_new(
            piece for joint in joints if joint for piece in (*joint, joint[0].split()[0], joint[1].split()[-1])
        )
        return [np.frombuffer(self.join(part), np.int32).tolist() for part in parts]

    def forget_chunks(self) -> None:
        self.memo, self.kept_characters = {}, 0

    def decode(self, texts: list[list[int]]) -> list[str]:
        """What the tokenizer decodes; one without a decoder puts spaces between its tokens."""
        if self.tokenizer.decoder is None and self.tokens:
            return [" ".join(map(self.tokens.__getitem__, ids)) for ids in texts]
        return self.tokenizer.decode_batch(texts, skip_special_tokens=False)


@cache
def encoder_of(tokenizer_json: str) -> ChunkEncoder:
    """One encoder for all tasks of a Python worker, with what they have encoded."""
    return ChunkEncoder(Tokenizer.from_str(tokenizer_json))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def encode_texts(text: Column | str, tokenizer_json: str) -> Column:
    """Token ids of each text, and the text that they decode to, as a struct."""

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for ids, decoded in _encoded(batches, tokenizer_json):
            yield pd.DataFrame({"ids": ids, "decoded": decoded})

    return F.pandas_udf(encode, "ids array<int>, decoded string").asNondeterministic()(text)


def token_digests(text: Column | str, tokenizer_json: str, with_ids: bool = True) -> Column:
    """Number and hash of each text's tokens, the hash of the decoded text, and the tokens, as a struct.

    Without the tokens, which take about as much room as the text, less leaves the task.
    """

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        decimal = [str(i) for i in range(encoder_of(tokenizer_json).tokenizer.get_vocab_size())]
        for ids, decoded in _encoded(batches, tokenizer_json):
            found = pd.DataFrame(
                {
                    "n_tokens": [len(one) for one in ids],
                    "ids_sha256": [sha256(" ".join(map(decimal.__getitem__, one))) for one in ids],
                    "decoded_sha256": [sha256(text) for text in decoded],
                }
            )
            yield found.assign(ids=ids) if with_ids else found

    form = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return F.pandas_udf(encode, form + ", ids array<int>" * with_ids).asNondeterministic()(text)


def _encoded(batches: Iterator[pd.Series], tokenizer_json: str) -> Iterator[tuple[list[list[int]], list[str]]]:
    """Ids and decoded texts of consecutive texts, about ``CHARACTERS_AT_ONCE`` at a time."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = encoder_of(tokenizer_json)
    try:
        for batch in batches:
            texts = [text or "" for text in batch]
            places = np.cumsum([len(text) for text in texts], dtype=np.int64) // CHARACTERS_AT_ONCE
            edges = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(texts)]
            for begin, end in zip(edges, edges[1:]):
                ids = encoder.encode(texts[begin:end])
                yield ids, encoder.decode(ids)
    finally:
        encoder.forget_chunks()


def near_copies_together(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` dealt out by the least hash of their lines.

    Copies meet in one task, as near copies mostly do. Adaptive execution splits what
    would be too much for one.
    """
    lines = F.transform(F.split(text_or_empty(F.col(text)), "\n"), lambda line: F.xxhash64(line))
    return docs.select(F.struct("*").alias("row"), F.array_min(lines).alias("near")).hint("rebalance", "near").select("row.*")


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file of ``folder``, by default that in the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_json: str, with_ids: bool = True) -> DataFrame:
    """``doc_id`` of each row with its tokens (``ids``, unless left out), their number and digests.

    Null and empty texts have no tokens. Equal rows give equal results, further columns
    don't matter, and an empty table gives an empty result.
    """
    dealt = near_copies_together(docs.select("doc_id", "text"))
    return dealt.select("doc_id", token_digests("text", tokenizer_json, with_ids).alias("found")).select("doc_id", "found.*")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded, as number of tokens and digests."""
    return encode_documents(read(spark, data_dir, "documents"), read_tokenizer(), with_ids=False)
