"""Encoding, decoding and aligning tokens, against the tokenizers themselves."""

from __future__ import annotations

import json
import os
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import sentencepiece
from tokenizers import Tokenizer

from minileague.llm import token_alignment, word_trie_bpe
from minileague.llm.packing import default_tokenizer

# Made up for the tests: text with control strings, odd blanks, marks and half-known words.
ODD = [
    None, "", " ", "a", "<|endoftext|>", "x<|endoftext|>y <|startoftext|>", "<|endoftext|", "it's they'LL 'S", "don''t", "ΣΑΣ ΟΔΟΣ İstanbul ẞ",
    "é ́  x y\u0085z \x1c \x00 \x7f", "日本語テキスト 한국어 हिन्दी", "😀👩‍👩‍👧 ½ 12345 ٣", "a_b-c...!!?", "� ​﻿", "aaaaaaaaaaaaa ababababab", "ſ ﬁ Å",
]


def odd_texts(rng: random.Random, n: int) -> list[str]:
    chars = "aabbeehstxyzABE  \n\t'.,!-_09éßñÀ÷×漢字😀́ "
    return ["".join(rng.choice(chars) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def test_trie_encoding_equals_the_tokenizer(spark):
    path = default_tokenizer()
    plain = Tokenizer.from_file(path)
    texts = [*ODD, *odd_texts(random.Random(3), 3000), "long " * 50_000, "x" * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[5]])], "doc_id bigint, text string, ids string")
    encoded = word_trie_bpe.encode_documents(docs)
    got = encoded.select("doc_id", "ids", word_trie_bpe.decoded("ids").alias("decoded")).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        ids = plain.encode((texts + [texts[5]])[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == plain.decode(ids, skip_special_tokens=False)
    assert word_trie_bpe.encode_documents(docs.limit(0)).count() == 0


def test_forgotten_words_are_encoded_again():
    definition = Path(default_tokenizer()).read_text(encoding="utf-8")
    small, large = word_trie_bpe.TrieEncoder(definition, memory=20), word_trie_bpe.TrieEncoder(definition)
    texts = odd_texts(random.Random(4), 200)
    assert [x for t in texts * 2 for x in small.encode([t])] == large.encode(texts) * 2


def test_merges_apply_in_their_order():
    # A small invented tokenizer whose merges compete for the same characters.
    vocab = {t: i for i, t in enumerate(["a", "b", "c", "ab", "bc", "aa", "aab", "abab", "cc", "bcc"])}
    merges = [["a", "b"], ["b", "c"], ["a", "a"], ["a", "ab"], ["ab", "ab"], ["c", "c"], ["b", "cc"]]
    model = {"model": {"type": "BPE", "vocab": vocab, "merges": merges}}
    plain = Tokenizer.from_str(json.dumps({"version": "1.0", "added_tokens": [], **model}))
    rng = random.Random(5)
    words = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 14))) for _ in range(3000)}
    got = word_trie_bpe.encode_words(words, word_trie_bpe.Merges(model))
    assert all(got[w] == plain.encode(w).ids for w in words) and set(got) == words


def plain_alignment(text, a, b, a_bytes, b_bytes):
    """Ids, groups and links from whole texts, by adding up the bytes of all tokens."""
    whole = (" " + (text or "")).encode()
    left, right = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
    if not text or b"".join(map(a_bytes.get, left)) != whole or b"".join(map(b_bytes.get, right)) != whole:
        return [], [], "", []
    a_ends, b_ends = ([*accumulate(len(spelled[i]) for i in ids)] for ids, spelled in ((left, a_bytes), (right, b_bytes)))
    groups, links, start = [], [], (0, 0)
    for end in sorted(set(a_ends) & set(b_ends)):
        i, j = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append(",".join(map(str, left[start[0] : i])) + "|" + ",".join(map(str, right[start[1] : j])))
        links.append((left[i - 1], right[j - 1]))
        start = i, j
    return left, right, ";".join(groups), links


def test_alignment_equals_that_of_whole_texts(spark):
    folder = Path(os.environ["TOKENIZER_DIR"])
    a = Tokenizer.from_file(str(folder / token_alignment.BYTE_TOKENIZER))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=str(folder / token_alignment.PIECE_TOKENIZER))
    # Latin-1 bytes that print stand for themselves; the rest follows from U+0100 on.
    plain = [c for c in range(256) if chr(c).isprintable() and c != 32]
    alphabet = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}
    a_bytes = {i: bytes(alphabet[c] for c in t) for t, i in a.get_vocab().items()}
    b_bytes = {i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("\u2581", " ").encode() for i in range(b.get_piece_size())}

    odd = [*ODD, "a \u2581b", "<s>x</s> <0x41>", "a\r\nb;\r\n  c ", "\n", " \n ", "tab\t \n x\u3000 y", "same words", "same words"]
    texts = [*odd, *odd_texts(random.Random(6), 1500), "long " * 30_000]
    expected = [plain_alignment(t, a, b, a_bytes, b_bytes) for t in texts[:-1]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, links string")
    aligned = token_alignment.align_documents(docs)
    counts = Counter(link for *_, links in expected for link in links)
    best = {j: max(n for (_, other), n in counts.items() if other == j) for _, j in counts}
    short = aligned.where(f"doc_id < {len(texts) - 1}")
    got = token_alignment.weigh_links(short, token_alignment.count_links(short)).collect()
    assert len(got) == len(expected)
    for row in got:
        left, right, groups, links = expected[row.doc_id]
        assert (row.n_a, row.n_b, row.groups) == (len(left), len(right), groups), texts[row.doc_id]
        assert (row.n_groups, row.n_links) == (len(links), len(links))
        assert row.count_sum == sum(counts[x] for x in links)
        assert row.n_best == sum(counts[x] == best[x[1]] for x in links)
    assert aligned.where(f"doc_id = {len(texts) - 1}").first().n_a > 30_000
    empty = token_alignment.align_documents(docs.limit(0))
    assert token_alignment.weigh_links(empty, token_alignment.count_links(empty)).count() == 0
