"""URL rules and secret scans against plain Python answers."""

import base64
import gzip
import random
import re
import zlib
from urllib.parse import quote

from coverwise.llm import secrets
from coverwise.llm.secrets import KINDS, document_secrets, mask_text, scan_secrets, scan_text
from coverwise.llm.url_rules import PAGE_RULES, judge_urls

# Made up for these tests.
URLS = [None, "", "no scheme", "http://", "http://Example.ORG", "http://example.org/", "https://a.b.example.org/es/1?x#y",
        "https://example.org/es", "https://example.org/en/12", "https://badexample.org/en/12", "http://x.com/fr/a", "http://x.com/de/",
        "http://com/de/?q", "http://.org/", "http://example.org:80/es/", "u://h://x.org/", "\nhttp://É.org/é", "http://a.org?/es/", "http://org/x"]
KEY = "AKIA" + "Q7" * 9


def expected_verdict(url):
    head, found, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0] if found else ""
    path = re.match(r"[^?#]*", rest[len(host):])[0] if found else ""
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in PAGE_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_verdicts(spark):
    rows = [(i, url, "mine") for i, url in enumerate([*URLS, *URLS[5:7]])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    rules = spark.createDataFrame(PAGE_RULES + PAGE_RULES[:2], "host string, path string, verdict string")
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: expected_verdict(url) for i, url, _ in rows}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def spans_of(text):
    return [(list(KINDS)[rank], start, end) for start, rank, end in scan_text(text)[1]]


def test_secrets_in_layers():
    wrapped = {
        "plain": KEY,
        "url": quote(f"a {KEY}").replace("A", "%41"),
        "unicode": "".join(f"\\u{ord(c):04x}" for c in KEY),
        "base64": base64.b64encode(f"key {KEY} x".encode()).decode(),
        "gzip": base64.b64encode(gzip.compress(f"key {KEY} x".encode())).decode(),
        "twice": quote(base64.b64encode(base64.b64encode(f"{KEY} é".encode())).decode()).replace("=", "%3D"),
    }
    for name, code in wrapped.items():
        text = f"é before {code} after"
        hits = [(a, b) for kind, a, b in spans_of(text) if kind == "access"]
        at = text.index(code)
        assert hits, name
        assert all(at <= a < b <= at + len(code) for a, b in hits), name
    assert spans_of("%41" + KEY[1:]) == [("access", 0, len(KEY) + 2)]
    assert spans_of("secret: token: abcdefgh") == []
    assert spans_of("PASSWORD = 'abc123' paſſword=abcdefg") == [("assign", 0, 18)]
    assert spans_of("%25" * 2000)[:1] == []


def test_escapes_within_escapes():
    """Every letter keeps its own span, and signs escaped thousands of times end soon."""
    rest = KEY[1:]
    for code in ("%C3%A9%41", "%FF%41", "%2525C3%A9%252541", "\\ud83d\\ude00\\u0041", "\\u005cu00e9\\u005cu005cu0041", "\\x20\\x5cx41",
                 "\\U0001f600\\U00000041", "\\U0000005cU00000041"):
        at = max(i for i in range(len(code)) if code[i] in "%\\")
        assert spans_of(f"a {code}{rest} b") == [("access", at + 2, len(code + rest) + 2)], code
    for code in ("%" + "25" * 50_000 + "41", "\\u005c" + "u005c" * 30_000 + "u0041"):
        assert ("access", 0, len(code + rest)) in spans_of(code + rest)


def test_base64_in_any_position():
    """Made-up keys in wrapped base64, after letters that look like base64, and among other bytes."""
    noise = bytes(random.Random(1).randbytes(300))
    inner = noise + f" {KEY} ".encode() + noise
    packed = gzip.compress(inner)
    for data in (inner, packed, b"x" * 40 + f" {KEY} ".encode() + b"y" * 50):
        code = base64.b64encode(data).decode()
        for width in (len(code), 76, 64, 10):
            for wrap in ("\n", "\r\n    ", "\\n"):
                lines = wrap.join(code[i:i + width] for i in range(0, len(code), width))
                for before in ("", "/x/", "id_", "a-", "/abc"):
                    text = f"see {before}{lines}\nafter"
                    at = text.index(lines)
                    hits = [(a, b) for kind, a, b in spans_of(text) if kind == "access"]
                    assert len(hits) == 1 and at <= hits[0][0] < hits[0][1] <= at + len(lines), (width, wrap, before)
                    assert data is packed or hits[0][1] - hits[0][0] < 80
                    assert not [hit for hit in spans_of(mask_text(text)) if hit[0] == "access"]


def test_large_and_joined_compressed_data(monkeypatch):
    """Made-up keys past the first piece, across a border, in later members and before damage."""
    monkeypatch.setattr(secrets, "LAYER_BYTES", 200_000)
    fill, key = b"- " * 100_000, f" {KEY} ".encode()
    damaged = bytearray(gzip.compress(key + random.Random(2).randbytes(50_000)))
    damaged[30_000:] = b"\xff" * 20_000
    for data in (gzip.compress(fill * 5 + key), gzip.compress(fill[:-9] + key + fill), gzip.compress(fill) + gzip.compress(b"-") + gzip.compress(key),
                 zlib.compress(gzip.compress(key)), bytes(damaged)):
        code = base64.b64encode(data).decode()
        assert "access" in {kind for kind, _, _ in spans_of(code)} and scan_text(code)[2] == 0
        assert "[access]" in mask_text(code)
    noise = random.Random(3).randbytes(700_000)
    for inner in (gzip.compress(noise + key), gzip.compress(gzip.compress(noise + key) + noise), gzip.compress(noise[:150_000]) + gzip.compress(noise + key)):
        code = base64.b64encode(gzip.compress(inner)).decode()
        assert "access" in {kind for kind, _, _ in spans_of(code)} and scan_text(code)[2] == 0
    inner = base64.b64encode(gzip.compress(noise))
    assert scan_text(base64.b64encode(gzip.compress(inner)).decode())[2] > 0


def test_secret_table(spark, tmp_path):
    texts = ["", None, f"token=abcdef {KEY} {'0af' * 9}", "x" * 200_000, f"{KEY} {KEY}"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate([*texts, texts[2]])], "doc_id long, text string, spans string")
    got = {r.id: r for r in scan_secrets(docs).collect()}
    assert got[2].spans == got[5].spans == "assign:0:12,access:13:35,hex:36:63"
    assert got[0].spans == got[1].spans == got[3].spans == ""
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    counts = {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in document_secrets(spark, str(tmp_path)).collect()}
    assert counts == {0: (0, 0, 0), 1: (0, 0, 0), 2: (1, 1, 1), 3: (0, 0, 0), 4: (0, 2, 0), 5: (1, 1, 1)}
