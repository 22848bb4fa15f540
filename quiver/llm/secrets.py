"""Find secrets in texts: fixed patterns, and literals assigned to sensitive names."""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "literal")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: name = literal, name: literal, name := literal, name => literal. The literal is in triple quotes, quoted (a backslash
#: escapes the next character) or one bare word.
_PAIR = re.compile(
    r"""(?P<name>[A-Za-z_$][\w$.\-\[\]]{0,80})["'\]]{0,2}[ \t]{0,20}(?::=|=>|[:=](?![:=/]))[ \t]{0,20}"""
    r"""(?:[rbufRBUF]{0,2}(?:(?P<triple>"{3}|'{3})(?P<long>.*?)(?P=triple)|(?P<quote>["'`])(?P<text>(?:\\.|(?!(?P=quote))[^\\\n])++)(?P=quote))"""
    r"""|(?P<bare>[^\s"'`,;(){}<>]++))""", re.A | re.S)
#: The same in markup: key="name" value="literal", and <name>literal</name>.
_ATTRIBUTES = re.compile(
    r"""\b(?:key|name|id)\s?=\s?(["'])(?P<name>[\w$.:\-]{1,80})\1\s{1,9}value\s?=\s?(?P<quote>["'])(?P<text>(?:(?!(?P=quote))[^<>\n])++)(?P=quote)""", re.A)
_ELEMENT = re.compile(r"<(?P<name>[A-Za-z_][\w.:\-]{0,80})>(?P<text>[^<>\n]++)</(?P=name)>", re.A)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
#: Parts of names that hold secrets, with their weights.
SENSITIVE = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "token": 2, "apikey": 3, "credential": 3,
             "privatekey": 3, "accesskey": 3, "authkey": 3, "signingkey": 3, "encryptionkey": 3, "bearer": 2, "auth": 1, "key": 1}
#: Ends of names that may hold a secret of several words.
PHRASES = ("passphrase", "password", "passwd", "pwd", "secret")
_KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY")
_PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|changeme|example|placeholder|none|null|true|false|todo|your[_-].*|<.*>|\$\{.*\}|%\(.*)$")


def entropy(text: str) -> float:
    """Bits per character of a text's own character frequencies."""
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()) if text else 0.0


def literal_score(name: str, literal: str) -> float:
    """How likely a literal assigned to ``name`` is a secret; 4 or more counts as one.

    A private key block is one under any name. Other literals with spaces are
    passphrases if the name says so, unless they speak of passwords
    themselves, as labels and messages do.
    """
    if _KEY_BLOCK.search(literal):
        return 4.0
    plain = re.sub(r"[^a-z]", "", name.lower())
    weight = max((w for part, w in SENSITIVE.items() if part in plain), default=0)
    if {"pass", "pw"} & {w.lower() for w in _NAME_WORD.findall(name)}:  # as a word of its own, not in "compass"
        weight = 3
    if not weight or len(literal) < 8 or _PLACEHOLDER.match(literal):
        return 0.0
    if " " in literal:
        return 4.0 if plain.endswith(PHRASES) and not any(p in literal.lower() for p in PHRASES) else 0.0
    kinds = sum(any(f(c) for c in literal) for f in (str.islower, str.isupper, str.isdigit))
    return weight + (entropy(literal) >= 3) + (kinds >= 2) - (kinds < 2 and literal.isalpha())


def assigned_literals(text: str) -> list[tuple[str, int, int]]:
    """Spans of literals that reach a sensitive name, directly or through a constant assigned before."""
    known: dict[str, tuple[int, int]] = {}
    found = []
    for m in _PAIR.finditer(text):
        group = "bare" if m["bare"] else "long" if m["triple"] else "text"
        start, end = m.span(group)
        if group == "bare" and m["bare"] in known:
            start, end = known[m["bare"]]
        known[m["name"]] = start, end
        if literal_score(m["name"], text[start:end]) >= 4:
            found.append(("literal", start, end))
    for pattern, needed in ((_ATTRIBUTES, "value"), (_ELEMENT, "</")):
        if needed in text:
            found += [("literal", *m.span("text")) for m in pattern.finditer(text) if literal_score(m["name"], m["text"]) >= 4]
    return found


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All ``(kind, start, end)`` in code points, by start, then kind; none in NULL or empty text.

    Matches of the fixed patterns always stay. Assigned literals are added
    where no fixed match covers them.
    """
    if not text:
        return []
    found = []
    if "=" in text or ":" in text:
        found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text or "</" in text:
        base = list(found)
        found += {x for x in assigned_literals(text) if not any(a <= x[1] and x[2] <= b for _, a, b in base)}
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``kind, start, end``; other columns are kept, one named so is replaced."""
    keep = [c for c in docs.columns if c != "secrets"]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for b in batches:
            rows = [[dict(zip(("kind", "start", "end"), x)) for x in find_secrets(t.as_py())] for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column(c) for c in keep] + [pa.array(rows, kind)], keep + ["secrets"])

    schema = T.StructType([docs.schema[c] for c in keep] + T.StructType.fromDDL("secrets array<struct<kind:string,start:bigint,end:bigint>>").fields)
    return docs.select(*keep).mapInArrow(run, schema)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per fixed pattern, a digest of those spans, and all spans."""
    found = scan(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))

    def joined(spans: str) -> str:
        return f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"

    counts = [F.expr(f"cast(size(filter(secrets, x -> x.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS[:3]]
    return found.select("doc_id", *counts, F.expr(f"sha2({joined('filter(secrets, x -> x.kind <> \"literal\")')}, 256)").alias("base_sha256"),
                        F.expr(joined("secrets")).alias("spans"))


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """``text`` with every secret replaced by ``mark``; overlapping spans make one mark."""
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by a mark, and ``n_chars`` (if there) following the new text.

    NULL and empty texts stay as they are.
    """
    at = docs.columns.index("text")

    def run(batches):
        for b in batches:
            yield b.set_column(at, b.schema.field(at), pa.array([redact(t.as_py()) for t in b.column(at)], b.schema.field(at).type))

    clean = docs.mapInArrow(run, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean
