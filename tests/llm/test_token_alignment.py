"""Token alignment against both libraries run over whole texts."""

from __future__ import annotations

import collections
import hashlib
import os

import pytest
import sentencepiece
import tokenizers

from claimlens.llm.token_alignment import align_tokens, alignment_summary, byte_ends


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(text, a, b):
    """Ids of both sides in groups, from each token's own bytes."""
    data = f" {text}".encode()
    codes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {chr(c): c for c in codes} | {chr(256 + k): c for k, c in enumerate(c for c in range(256) if c not in codes)}
    a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(letter[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in b_ids for p in [b.id_to_piece(i)]]
    if not text or b"".join(a_bytes) != data or b"".join(b_bytes) != data:
        return []
    groups, i, j, left, right = [], 0, 0, 0, 0
    own, other = [], []
    while i < len(a_ids) or j < len(b_ids):
        if left <= right and i < len(a_ids):
            own.append(a_ids[i])
            left += len(a_bytes[i])
            i += 1
        else:
            other.append(b_ids[j])
            right += len(b_bytes[j])
            j += 1
        if left == right:
            groups.append((own, other))
            own, other = [], []
    return groups


def test_alignment_equals_whole_texts(table, words, files):
    a, b = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    texts = [
        None, "", " ", "\n", "a ", " a", "a  b", "a \n b\n  c\t d ", "Don't stop, it's 12,345.67!", "Été 𝒳𝒴 日本語 😀😀 é ｆｕｌｌ", "x<|endoftext|>y <s> </s> <0x41>",
        "under ▁ score", "a\r\n b;\r\n", "nul \x00 \x1c x y   z", "z" * 3000, " " * 40 + "x", words(3000), *(words(60) for _ in range(20)), "a  b",
    ]
    rows = [*enumerate(texts), (3, texts[8])]
    expected = [(k, plain(text or "", a, b)) for k, text in rows]
    count = collections.Counter((own[-1], other[-1]) for _, groups in expected for own, other in groups)
    best = collections.defaultdict(int)
    for (_, piece), n in count.items():
        best[piece] = max(best[piece], n)

    def summary(k, groups):
        text = ";".join(f"{','.join(map(str, own))}|{','.join(map(str, other))}" for own, other in groups)
        links = [(own[-1], other[-1]) for own, other in groups]
        return (
            k, sum(len(own) for own, _ in groups), sum(len(other) for _, other in groups), len(groups), len(links),
            hashlib.sha256(text.encode()).hexdigest() if text else "", sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links),
        )

    found = [tuple(row) for row in alignment_summary(table(rows), *files).collect()]
    assert sorted(found) == sorted(summary(*row) for row in expected)
    assert sum(row[1] == 0 for row in found) == 3


def test_tokens_within_a_character_end_by_their_own_bytes():
    assert byte_ends([(0, 1), (1, 5), (1, 5), (5, 7)], [b" ", b"\xf0\x9d", b"\x92\xb3", b"ab"]) == [1, 3, 5, 7]
    assert byte_ends([(1, 1), (1, 1), (1, 3), (3, 4)], [b" ", b"\xc3", b"\xa9", b"x"]) == [1, 2, 3, 4]


def test_an_empty_table_has_no_tokens(table, files):
    assert align_tokens(table([]), *files).count() == 0
    assert alignment_summary(table([]), *files).count() == 0
