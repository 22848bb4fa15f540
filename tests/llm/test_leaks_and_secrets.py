from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from made_texts import prose
from pyspark.sql import functions as F

from quiver.llm import decontaminate, secrets
from quiver.llm.text import find_words


def test_leaks_are_found_with_edits(spark, make_docs):
    items = [prose(i, n).split() for i, n in ((1, 50), (2, 15), (3, 6), (4, 30))]
    changed = items[0].copy()
    changed[5], changed[20] = "new", "other"
    del changed[33]
    half = [w if i % 3 else "gap" for i, w in enumerate(items[3])]
    around = lambda i, words: f"{prose(50 + i, 80)} {' '.join(words)} {prose(90 + i, 80)}"
    docs = make_docs([around(0, changed), around(1, items[1]).upper(), around(2, items[2]), around(3, half), prose(7, 500)])
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(8, None), (9, " "), (0, " ".join(items[0]))], "item_id int, text string")
    got = {(r["doc_id"], r["item_id"], r["edits"]) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert got == {(0, 0, 3), (1, 1, 0), (2, 2, 0)}
    kept = decontaminate.drop_leaks(docs.withColumn("edits", F.lit(1)), benchmark)
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 3, 4, 900, 901, 902]
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == decontaminate.find_leaks(docs.limit(0), benchmark).count() == 0


# The credentials below are made up for the tests.
def test_fixed_patterns_match_the_plain_expressions():
    text = ('é PassWord = "abcdefgh12" token: short api-key=x apikey:\'Zz12345678\' AKIAABCDEFGHIJKL AKIASHORT '
            + "0123456789abcdef" * 2 + " " + "0" * 31 + " secret=token:abcdefghij")
    plain = [("assign", m.span()) for m in re.finditer(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I) if len(m[2]) >= 8]
    plain += [("access", m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    plain += [("hex", m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    assert {(k, (a, b)) for k, a, b in secrets.find_secrets(text) if k != "literal"} == set(plain)


def test_constants_are_followed_to_sensitive_names():
    text = 'base = "Qz81kfTT02mvX"\nname = "Visible words"\ndb_pwd := base\nsize: 12345678'
    assert [text[a:b] for _, a, b in secrets.find_secrets(text)] == ["Qz81kfTT02mvX"]
    assert secrets.redact(text).startswith('base = "[SECRET]"\nname')


def test_literals_of_common_syntax():
    for text, secret in (  # made up for the test
            ('password = """Zx91kfTT02mvX"""', "Zx91kfTT02mvX"), ('password = "p\'4ssWord!xyz123"', "p'4ssWord!xyz123"),
            (r"db.secret = 'Zx91\'kfTT02mvX'; a = 1", r"Zx91\'kfTT02mvX"), ('DB_PASS = "Zx91kf,TT02mvX"', "Zx91kf,TT02mvX"),
            ('<add key="db_pwd" value="Zx91kf!TT02mvX"/>', "Zx91kf!TT02mvX"), ("<dbPassword>Zx91kf!TT02mvX</dbPassword>", "Zx91kf!TT02mvX"),
            ("base = '''Zx91kfTT02mvX'''\nuserPass = base", "Zx91kfTT02mvX")):
        assert secrets.redact(text) == text.replace(secret, "[SECRET]"), text
    for text in ('compass = "Zx91kfTT02mvX"', '<add key="title" value="Zx91kfTT02mvX"/>', 'a = """', "x = '" * 2000, "<b>Zx91kfTT02mvX</b>"):
        assert secrets.redact(text) == text


def test_redaction_keeps_rows_and_columns(make_docs):
    docs = make_docs(["plain text: nothing = here", "token = abcdef123456 tail"]).withColumn("secrets", F.lit(1))
    got = secrets.redact_secrets(docs)
    assert got.columns == docs.columns and got.count() == docs.count()
    rows = {r["doc_id"]: r for r in got.collect()}
    assert rows[0]["text"] == "plain text: nothing = here" and rows[900]["text"] is None
    assert rows[1]["text"] == "[SECRET] tail" and rows[1]["n_chars"] == 13
    assert secrets.redact_secrets(docs.limit(0)).count() == 0


def test_secrets_of_several_words_and_of_any_length():
    body = "MIIEvq0b" * 700  # this and all secrets below are made up for the test
    for text, secret in (
            (f'{{"private_key": "-----BEGIN PRIVATE KEY-----\\n{body}"}}', f"-----BEGIN PRIVATE KEY-----\\n{body}"),
            ('passphrase = "four plain words here"', "four plain words here"),
            (f'client_credential = "{body}"', body),
            (f"client_credential = {body} end", body)):
        assert secrets.redact(text) == text.replace(secret, "[SECRET]")
    for text in ('password: "Your password is too short"', 'title = "four plain words here"', '"public_key": "-----BEGIN PUBLIC KEY----- abc"'):
        assert secrets.redact(text) == text


@pytest.mark.parametrize("length", [15, 40, 60, 120])
@pytest.mark.parametrize("edit", ["drop", "change", "add"])
def test_leaks_are_found_at_the_full_edit_allowance(length, edit):
    """Items with a fifth of their words edited, each in a text of its own; exact edit distance allows all of them."""
    rng, items, texts = random.Random(length), [prose(1000 + i, length).split() for i in range(60)], []
    for i, item in enumerate(items):
        words = list(item)
        for at in sorted(rng.sample(range(length), length // 5), reverse=True):
            words[at: at + (edit != "add")] = [] if edit == "drop" else [f"zz{at}"]
        texts.append(f"{prose(5000 + i, 60)} {' '.join(words)}" + (f" {prose(9000 + i, 150)}" if i % 3 else ""))
    words = find_words(pa.array([" ".join(item) for item in items]))
    hashes = decontaminate.folded_hashes(words)
    index = decontaminate.Items(list(range(60)), [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])])
    found = {(text, item) for text, item, _, edits in index.find(find_words(pa.array(texts))) if edits <= length // 5}
    assert len(found) >= 0.95 * 60 and all(text == item for text, item in found)
