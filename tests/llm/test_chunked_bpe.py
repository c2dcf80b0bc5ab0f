import hashlib
import random

import pytest
from tokenizers import Tokenizer

from timeclerk.llm import chunked_bpe

PIECES = ["word", "it's", "naïve", "<|endoftext|>", "12", "¿qué?", "́x", " ", "İ", "日本語", "...", "à", "x" * 300]


def odd_texts(seed):
    """Made-up texts of odd pieces, some of which are repeated in others."""
    rng = random.Random(seed)
    space = [" ", "\n", "  \t", "\x0b", "", "\x85"]
    body = lambda n: "".join(rng.choice(PIECES + ["".join(rng.choices("aeirstn", k=5))] * 20) + rng.choice(space[:1] * 9 + space) for _ in range(n))
    shared = [body(400) for _ in range(3)]
    return ["", " ", "one"] + [body(rng.randint(1, 900)) + rng.choice(shared) + body(30) for _ in range(60)] + ["y" * 5000]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_those_of_whole_texts(name):
    model = chunked_bpe.read_tokenizer(name=name)
    plain = Tokenizer.from_str(model)
    texts = odd_texts(3)
    expected = [plain.encode(text, add_special_tokens=False).ids for text in texts]
    assert chunked_bpe.ChunkEncoder(Tokenizer.from_str(model)).encode(texts) == expected


def test_shared_passages_give_the_same_chunks():
    rng = random.Random(1)
    shared = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(2000))
    first, second = chunked_bpe.cut("start " + shared), chunked_bpe.cut("another beginning " + shared + " end")
    assert "".join(first) == "start " + shared
    assert len(set(first) & set(second)) >= len(first) - 2 > 3


def test_documents_with_nulls_copies_and_clashing_names(spark):
    model = chunked_bpe.read_tokenizer()
    plain = Tokenizer.from_str(model)
    rows = list(enumerate(odd_texts(5))) + [(1, None), (None, "same"), (None, "same")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, found string")
    result = chunked_bpe.encode_documents(docs, model).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc_id, text in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(plain.decode(ids, skip_special_tokens=False)), ids))
    assert sorted(map(str, map(tuple, result))) == sorted(map(str, expected))
    assert chunked_bpe.encode_documents(docs.limit(0), model).count() == 0
    both = docs.select(chunked_bpe.encode_texts("text", model).alias("x")).first().x
    assert both.ids == [] and both.decoded == ""
