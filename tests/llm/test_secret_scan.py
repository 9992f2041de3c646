"""All credentials here are made up for the tests."""
import base64
import json

from surveyspark.llm.secret_scan import find_secrets, is_key, secrets_of


def der(tag, content):
    size = len(content)
    length = bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")
    return bytes([tag]) + length + content


KEY = der(0x30, der(2, b"\0") + b"".join(der(2, bytes(range(1, 60))) for _ in range(4)))


def part(value):
    return base64.urlsafe_b64encode(json.dumps(value).encode()).rstrip(b"=").decode()


def test_plain_kinds_are_leftmost_and_do_not_overlap():
    assert find_secrets("x PassWord = 'abc123' secret: token: abcdefgh") == [(2, 20, "assign")]
    assert find_secrets("ſecret=abcdefgh pwd=abcdefgh") == []
    text = "é AKIA" + "A1" * 8 + " " + "0a" * 12 + " " + "0a" * 11 + "g api_key=" + "1f" * 13
    assert find_secrets(text) == [(2, 22, "access"), (23, 47, "hex"), (72, 106, "assign"), (80, 106, "hex")]


def test_signed_tokens_need_a_header_that_names_an_algorithm():
    good = f"{part({'alg': 'HS256'})}.{part({'sub': '1'})}.c2lnbmF0dXJl"
    assert find_secrets(f"use {good}, please") == [(4, 4 + len(good), "signed_token")]
    assert find_secrets(f"{part({'typ': 'x'})}.{part({})}.abc") == []
    assert find_secrets("eyJhbGciOi.broken.abc") == []


def test_keys_need_nested_lengths_that_add_up():
    text = base64.b64encode(KEY).decode()
    lines = "\n".join(text[i : i + 64] for i in range(0, len(text), 64))
    assert find_secrets(f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----") == [(28, 28 + len(lines), "key")]
    assert [x[2] for x in find_secrets(KEY.hex())] == ["hex", "key"]
    assert not is_key(KEY[:-1]) and not is_key(KEY + b"\0") and not is_key(b"0")
    blob = b"".join(len(x).to_bytes(4, "big") + x for x in (b"ssh-ed25519", bytes(32)))
    assert [x[2] for x in find_secrets("ssh-ed25519 " + base64.b64encode(blob).decode())] == ["key"]


def ssh(*fields):
    return b"".join(len(x).to_bytes(4, "big") + x for x in fields)


def test_keys_are_found_however_they_are_stored():
    def keys(text):
        return [text[a:b] for a, b, kind in find_secrets(text) if kind == "key"]

    public = ssh(b"ssh-ed25519", bytes(range(32)))
    for cipher, tag in ((b"none", b""), (b"aes256-gcm@openssh.com", bytes(16))):
        private = (b"openssh-key-v1\0" + ssh(cipher, b"none", b"") + b"\0\0\0\1"
                   + ssh(public, bytes(range(136))) + tag)
        text = base64.b64encode(private).decode()
        lines = "\n".join(text[i : i + 70] for i in range(0, len(text), 70))
        assert keys(f"-----BEGIN OPENSSH PRIVATE KEY-----\n{lines}\n-----END") == [lines]

    text = base64.b64encode(KEY).decode()
    escaped = "\\n".join(text[i : i + 64] for i in range(0, len(text), 64))
    assert keys(f'"private_key": "-----BEGIN PRIVATE KEY-----\\n{escaped}\\n-----END') == [escaped]

    for more in range(3):
        one = base64.b64encode(der(0x30, der(2, b"\0") + der(4, bytes(60 + more)))).decode().rstrip("=")
        assert keys(f"KEY={one}\nDEBUG=1") == [one]
        assert keys(f"MAIN\n{one}\n{one}\nend") == [one, one]
    line = base64.b64encode(public).decode()
    assert keys(f"ssh-ed25519 {line}\nssh-ed25519 {line}\n") == [line, line]


def test_column_over_odd_rows(spark, odd_texts):
    rows = spark.createDataFrame([*odd_texts, (20, "𝒳 password=letmein1")], "doc_id long, start string")
    got = {r.doc_id: [tuple(s) for s in r.found]
           for r in rows.select("doc_id", secrets_of("start").alias("found")).collect()}
    assert len(got) == len(odd_texts) + 1
    assert got[20] == [(2, 19, "assign")] and got[4] == got[5] == got[11] == []
