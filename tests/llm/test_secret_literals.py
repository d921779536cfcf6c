"""Long literals and names, key blocks and phrases. All credentials here are made up."""

from __future__ import annotations

import base64
import random
import time

import pytest

from tracksmith.llm import secrets

STORE = base64.b64encode(random.Random(1).randbytes(4500)).decode()
KEY = "-----BEGIN PRIVATE KEY-----{0}MIIEvQIBADANBg{0}-----END PRIVATE KEY-----"


@pytest.mark.parametrize(("text", "secret"), [
    (f'keystore_credential = "{STORE}"', STORE),
    (f"keystore_credential: {STORE}\nnext: 1", STORE),
    (f"{'long_' * 12}db_pwd = 'Zx9kQ2mVt7Lp4'", "Zx9kQ2mVt7Lp4"),
    ('{"private_key": "%s"}' % KEY.format("\\n"), KEY.format("\\n")),
    ("see\n" + KEY.format("\n") + "\nabove", KEY.format("\n")),
    ('db_passphrase = "correct horse battery staple"', "correct horse battery staple"),
    ("passphrase: correct horse battery staple\nuser: me", "correct horse battery staple"),
])
def test_whole_literals_are_redacted(text, secret):
    assert secrets.redact(text) == text.replace(secret, "[SECRET]")


def test_sentences_under_other_names_stay():
    text = 'token_help = "Enter the code that we sent you"\ntitle: The key to a long life'
    assert secrets.redact(text) == text


def test_long_texts_are_read_in_one_pass():
    start = time.monotonic()
    for piece in ("a", "a=", "a='", 'a="b', "password: a ", "-----BEGIN PRIVATE KEY-----", "<a>", "a \t"):
        secrets.literal_spans(piece * (200_000 // len(piece)))
    assert time.monotonic() - start < 20


def test_time_grows_with_the_findings():
    text = "".join(f'password = "Zx9kQ2mVt7Lp{i}"\n' for i in range(100_000))
    start = time.monotonic()
    base, every = secrets.find(text)
    assert len(base) == 100_000 and time.monotonic() - start < 30
    assert all(any(b.start <= s.start and s.end <= b.end for b in base[i : i + 1]) for i, s in enumerate(every[:50]))
