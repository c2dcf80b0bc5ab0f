import time

from timeclerk.llm import language

WORDS = {"en": "the cat and the house with this", "de": "die katze und das haus mit dieser", "fr": "le chat et la maison avec cette"}


def test_evidence_is_weighed_on_made_up_pages(spark):
    texts = spark.createDataFrame([(k, f"{v} " * 30) for k, v in WORDS.items()] + [(None, "x"), ("en", None)], "lang string, text string")
    languages, frequencies = language.learn_languages(texts)
    assert languages == ["de", "en", "fr"]
    page = lambda words, lang: f'<html lang="{lang}"><p>{words}</p>'
    rows = [(i, f"http://w{i % 3}.beispiel.de/{i}", page(WORDS["de"], "de")) for i in range(12)]
    rows += [(20 + i, "http://example.com/", page(WORDS["en"], "en")) for i in range(12)]
    rows += [(40, "http://w1.beispiel.de/x", ""), (41, None, None), (42, "http://example.com/", page(WORDS["fr"], "en"))]
    rows += [(43, "http://neu.beispiel.de/", "<p>404</p>"), (44, "http://[bad", page(WORDS["fr"], "fr"))]
    pages = spark.createDataFrame([(*row, "clash") for row in rows], "page_id long, url string, html string, scores string")
    found = {r.page_id: r.lang for r in language.identify_languages(pages, languages, frequencies).select("row.page_id", "lang").collect()}
    assert all(found[i] == "de" for i in range(12)) and all(found[i] == "en" for i in range(20, 32))
    assert (found[40], found[42], found[43], found[44]) == ("de", "fr", "de", "fr") and found[41] in languages
    assert len(found) == len(rows)
    assert language.identify_languages(pages.limit(0), languages, frequencies).count() == 0
    assert language.identify_languages(pages, *language.learn_languages(texts.limit(0))).filter("lang IS NULL").count() == len(rows)


def test_the_declared_language_is_found_anywhere():
    late = "<!-- <html lang=fr> " + "x" * 9_000 + " -->" + " " * 9_000
    assert language.declared_language(f'{late}<HTML class="a>b" lang="de-AT"><p>') == "de"
    assert language.declared_language("<html data-lang=fr><script>'<html lang=es>'</script>") == ""
    assert language.declared_language(None) == ""


def test_hosts_of_different_owners_have_different_domains():
    assert language.address("http://www.example.co.uk/a") == ("www.example.co.uk", "example.co.uk", "uk")
    assert language.address("http://a.b.example.com") == ("a.b.example.com", "example.com", "com")
    assert language.address("http://co.uk") == ("co.uk", "co.uk", "uk") and language.address(None) == ("", "", "")


def test_unfinished_html_tags_take_no_longer():
    begin = time.process_time()
    assert language.declared_language("<html " * 150_000) == ""
    assert time.process_time() - begin < 5
