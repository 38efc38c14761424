"""Parts of the corpus operators that need no cluster, against plain versions of the same rule."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import Tokenizer

from mistgrid.llm import html_text, language_id, packing, personal_data, simhash_dedup


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("", "  \n", "One", "one TWO", "a b c d e f a b c É ß", "x " * 500):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        runs = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash_dedup.text_fingerprint(text.encode(), 3) == expected


def test_word_ids_equal_the_tokenizer():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as f:
        ours, plain = packing.WordTokenizer(f.read()), Tokenizer.from_file(file)
    for text in ("", "Hello, World.  it's\tx\ny", "É́ ΑΣ. İx ǅ 12.5, a<|endoftext|>b ...", "don't, stop.'  z 日本語。", "a.,. b,,",
                 " ".join(f"Stra{chr(c)}E, {chr(c)}" for c in range(0xA1, 0x100))):
        for _ in range(2):
            assert np.frombuffer(ours.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_holds_every_token_once_with_little_padding():
    rng = random.Random(3)
    docs = [(k, np.arange(rng.choice((1, 5, 60, 300, 1000)), dtype="<u4").tobytes()) for k in range(400)]
    sequences = list(packing.pack_partition(iter(docs), 128, 8))
    found: dict[int, list[tuple[int, bytes]]] = {}
    for pieces in sequences:
        assert sum(len(p[3]) for p in pieces) <= 128 * 4
        for doc_id, start, total, ids in pieces:
            found.setdefault(doc_id, []).append((start, ids))
            assert total * 4 == len(docs[doc_id][1])
    assert all(b"".join(ids for _, ids in sorted(found[k])) == ids for k, ids in docs)
    assert sum(len(ids) for _, ids in docs) / 4 / 128 / len(sequences) > 0.97


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    codes, labels = rng.integers(1, 255, (12, 4)), np.array([0, 1, 1, 0])
    weights = {"out": rng.normal(size=(16, 2)), "bias": np.zeros(2)}
    for way in ("on", "back"):
        weights |= {f"table_{way}": rng.normal(size=(256, 16)), f"recur_{way}": rng.normal(size=(8, 16))}

    def loss():
        chances, _ = language_id.label_positions(codes, weights)
        return -np.log(chances[:, np.arange(4), labels]).mean()

    grads = language_id.network_gradients(codes, labels, weights)
    for name in ("out", "recur_on", "recur_back"):
        weights[name][0, 1] += 1e-2
        up = loss()
        weights[name][0, 1] -= 2e-2
        slope = (up - loss()) / 2e-2
        weights[name][0, 1] += 1e-2
        assert abs(slope - grads[name][0, 1]) < 2e-3


def test_windows_cover_whole_texts():
    texts = pa.array(["", None, "a" * 128, "b" * 300])
    windows, owner, sizes = language_id.cut_windows(texts)
    assert sizes.tolist() == [0, 0, 128, 300] and owner.tolist() == [2, 3, 3, 3]
    assert (windows > 0).sum() == 428


def test_patterns_match_their_plain_form():
    # Made-up addresses and numbers.
    for text in ("a@b@c.de x@y.z.", "1.2.3.4.5.6.7.8 999.1.1.1", "+1 (632) 555-4827+1 222 333 4444", "@@a@b.c", "4111 1111 1111 1111-"):
        expected = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [s for s in personal_data.find_patterns(text) if s[2] == "email"] == expected
    assert [s[2] for s in personal_data.find_patterns("4111 1111 1111 1111, 4111 1111 1111 1112")] == ["card"]
    assert [s[:2] for s in personal_data.find_patterns("999.1.1.1 1.2.3.4.5.6.7.8")] == [(10, 17), (18, 25)]


def test_segment_model_adds_secrets_and_leaves_plain_text():
    # Made-up passwords and keys.
    rng = random.Random(5)
    secret = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(18))
    texts = [f"some words here password={secret()} and version {k % 9}.0 of it" for k in range(60)]
    model = personal_data.train_segment_model(texts)
    hidden = f"then password={secret()}, done"
    base, every = personal_data.find_personal_data(hidden, model)
    assert not base and [hidden[a:b] for a, b, _ in every] == [hidden.split()[1].rstrip(",")]
    assert personal_data.find_personal_data("version 4.0 of it, nothing else", model) == ([], [])


def test_main_text_of_a_page():
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='x'>Home</a></li></ul></nav>"
            "<article><h1>A &amp; B</h1><p>One  two<br>three <b>fo</b>ur five six.<p>Seven</p><aside>Buy this now</aside></article>"
            "<footer>All rights reserved by someone or other</footer></body></html>")
    weights = html_text.learn_tag_weights([page] * 3)
    pieces = html_text.page_pieces(page)
    start, end = html_text.best_stretch(html_text.piece_scores(pieces, weights))
    assert html_text.stretch_text(pieces[start:end]) == "A & B\nOne two three four five six.\nSeven"
    assert html_text.best_stretch([]) == (0, 0) and html_text.page_pieces("<p") == [(None, "", False, False)][:0]
