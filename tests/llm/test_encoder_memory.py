"""What an encoder remembers between texts."""

from __future__ import annotations

from gridcast.llm.bpe import TextEncoder, Vocabulary


def test_an_encoder_forgets_before_it_holds_much():
    coder = TextEncoder(Vocabulary({bytes([i]): i for i in range(256)}))
    coder.encode([" ".join(map(str, range(1000, 251_000)))])
    assert coder.decode(coder.encode(["one two"])[0]) == b"one two"
    assert len(coder.raw) + len(coder.spaced) + len(coder.matches) < 10
