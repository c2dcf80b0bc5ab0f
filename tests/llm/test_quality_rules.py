import gettext
import random
from pathlib import Path

import pytest
import zstandard
from pyspark.sql import functions as F

from timeclerk.llm import quality_rules as rules


def prose(n_words, seed=0):
    """Invented prose for the tests: random words of random syllables."""
    rng = random.Random(seed)
    parts = "an the or sti en wha ble ing ou re tion es hea ly nd at sh is to con per ma qui fo".split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(n_words))


def brute_repeats(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(inside)


def test_repeated_window_words_match_a_plain_count():
    rng = random.Random(3)
    for n in [0, 1, 2, 3, 4, 7, 30, 60]:
        for _ in range(20):
            words = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(n)]
            assert rules.repeated_window_words(words) == brute_repeats(words)


def test_verdicts_and_columns_on_odd_rows(spark):
    noise = "".join(random.Random(1).choices([chr(c) for c in range(0x4E00, 0x9000)], k=2000))
    texts = {
        1: prose(400),
        2: None,
        3: "",
        4: "same words again " * 200,
        5: " ".join(noise[i : i + 4] for i in range(0, 2000, 4)),  # made-up noise that hardly compresses
        6: prose(30_000, 5),
        7: "a b\x0bc\x85d  e\n\na b\x0bc\x85d  e\n#&|",
    }
    rows = [(k, v, "clash") for k, v in texts.items()] + [(1, texts[1], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    kept = rules.keep_passing(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 1, 6]
    found = {r.doc_id: r.m for r in docs.select("doc_id", rules.measures("text").alias("m")).collect()}
    assert (found[2].n_words, found[3].n_words, found[2].word_chars) == (0, 0, 0)
    odd = found[7]
    assert (odd.n_words, odd.n_symbols, odd.n_dup_lines, odd.word_chars) == (9, 3, 1, 17)
    assert found[6].n_chunks > 5 and found[6].n_bad_chunks == 0
    assert rules.keep_passing(docs.filter(F.lit(False))).count() == 0


def test_junk_inside_a_long_text_shows_in_its_chunks(spark):
    mixed = prose(4_000) + " " + "on and on and " * 3_000
    docs = spark.createDataFrame([(1, mixed)], "doc_id long, text string")
    measured = docs.select(rules.measures("text").alias("m")).first().m
    assert measured.n_bad_chunks > rules.MAX_BAD_CHUNKS * measured.n_chunks


def clean(text):
    """Whether a text compresses like prose, as a whole and in its chunks."""
    *_, prose_like, n_chunks, n_bad = rules.measure_text(text, zstandard.ZstdCompressor(level=rules.LEVEL))
    return prose_like and n_bad <= rules.MAX_BAD_CHUNKS * n_chunks


def test_license_texts_are_prose():
    texts = [path.read_text() for path in Path("/usr/share/common-licenses").glob("*") if path.is_file()]
    if not texts:
        pytest.skip("no license texts on this machine")
    assert all(map(clean, texts))


@pytest.mark.parametrize("lang", ["vi", "ru", "uk", "el", "hi", "he", "th", "ja"])
def test_real_texts_of_other_scripts_are_prose(lang):
    messages = []
    for path in sorted(Path(f"/usr/share/locale/{lang}/LC_MESSAGES").glob("*.mo")):
        with path.open("rb") as file:
            catalog = gettext.GNUTranslations(file)._catalog
        messages += [text for key, text in catalog.items() if key and len(text) > 40]
    if not messages:
        pytest.skip("no translated messages on this machine")
    random.Random(1).shuffle(messages)
    text = "\n".join(messages)[:400_000]
    pieces = [text[i : i + 4_000] for i in range(0, len(text) - 4_000, 4_000)]
    assert sum(map(clean, pieces)) >= 0.98 * len(pieces)
