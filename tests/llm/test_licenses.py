import re

from texts import ODD, documents, made_up

from corpusmill.llm import licenses
from corpusmill.llm.license_templates import MIT, TEMPLATES

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def stated(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_phrase_places_equal_a_search_of_every_word(spark):
    lines = ["MIT License, mit license MIT-license", "see the GNU  General\nPublic License v3", "CC BY-NC 4.0; cc by", "summit license", "Apache Licenses", "émit license", "apache"]
    texts = ODD + lines + [f"{a} {b} {a}" for a, b in zip(made_up(30), lines * 5)]
    for r in licenses.with_licenses(documents(spark, texts)).collect():
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == stated(texts[r.doc_id]), texts[r.doc_id]
    assert licenses.with_licenses(documents(spark, texts).limit(0)).count() == 0


def wording(holder, optional=""):
    text = re.sub(r"<<optional>>.*?<<end>>", optional, MIT, flags=re.S)
    return re.sub(r"<<var.*?>>", holder, text)


def test_mandatory_wording_has_to_match(spark):
    texts = [
        wording("THE AUTHORS"), "intro " + wording("A B C", "(including the next paragraph)").upper(), wording(" ".join("x" * 21)),
        wording("THE AUTHORS").replace("sublicense", "sell"), wording("THE AUTHORS").rsplit(" ", 1)[0], "released under the terms of the MIT License."]
    got = {r.doc_id: (r.labels, r.score) for r in licenses.with_licenses(documents(spark, texts)).collect()}
    assert got == {0: ("mit-text", 1.0), 1: ("mit-text", 1.0), 2: ("", 0.0), 3: ("", 0.0), 4: ("", 0.0), 5: ("mit,mit-notice", 1.0)}


def test_nested_and_adjacent_regions():
    a = licenses.Automaton("go <<optional>>very <<optional>>very<<end>> <<var 0-2>><<end>> far")
    accepted = lambda text: a.accepts(iter(text.encode().split()))
    assert all(map(accepted, ["go far", "go very far", "go very very far", "go very very a b far", "go very a b far away"]))
    assert not any(map(accepted, ["go", "go a far", "go very a b c far", "very far"]))


GPL_3 = """This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details."""


def test_usual_headers_are_accepted(spark):
    lesser = GPL_3.replace("GNU General", "GNU Lesser General").replace("This program is d", "This library is d").replace(", or\n# (at your option) any later version", "")
    texts = [GPL_3, lesser, "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", GPL_3.replace("more details", "all details")]
    got = [r.labels for r in licenses.with_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == ["gpl,gpl-header", "gpl-header", "cc-by-header", "gpl"]


def test_every_word_of_every_wording_counts():
    for label, template in TEMPLATES.items():
        automaton = licenses.Automaton(template)
        plain = re.sub(r"<<var.*?>>", "anyone", re.sub(r"<<optional>>(?:(?!<<optional>>).)*?<<end>>", "", re.sub(r"<<optional>>(?:(?!<<optional>>).)*?<<end>>", "", template, flags=re.S), flags=re.S))
        words = licenses.words_of(plain).split()
        assert automaton.accepts(iter(words)), label
        for k, word in enumerate(words):
            assert word == b"anyone" or not automaton.accepts(iter([*words[:k], b"changed", *words[k + 1:]])), (label, k, word)
        assert not automaton.accepts(iter(words[:-1])), label
