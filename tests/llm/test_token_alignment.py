"""Token links and groups against a comparison of every pair of tokens."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from brute import ODD_TEXTS, documents, prose
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkpulse.llm import token_alignment as A
from linkpulse.llm.queries import PIECE_TOKENIZER, tokenizer_path

PATHS = tokenizer_path(), tokenizer_path(PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def spans():
    """Function from a text to the (start, end, id) of its tokens in both tokenizers, by their plain interfaces."""
    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in shown)}

    def of(text):
        tokens = ([(i, bytes(names[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
                  [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                   for i in b.encode(text)])
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in tokens):
            return [], []
        out = []
        for side in tokens:
            ends = np.cumsum([len(x) for _, x in side]).tolist()
            out.append([(e - len(x), e, i) for e, (i, x) in zip(ends, side)])
        return tuple(out)

    return of


def expected(texts, spans):
    sides = [spans(t or "") for t in texts]
    links = [[(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]] for a, b in sides]
    count = Counter(p for each in links for p in each)
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    for (a, b), linked in zip(sides, links):
        cuts = sorted({x[1] for x in a} & {y[1] for y in b})
        groups = [[[str(i) for s, e, i in side if low <= s < high] for side in (a, b)] for low, high in zip([0, *cuts], cuts)]
        shown = ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups)
        yield (len(a), len(b), len(cuts), len(linked), sum(count[p] == best[p[1]] for p in linked), sum(count[p] for p in linked),
               sum(len(x) * len(y) for x, y in groups), hashlib.sha256(shown.encode()).hexdigest() if a else "")


TEXTS = ODD_TEXTS + ["a\n  b \n c", "▁ literal", "tail  ", "  two  heads", "<|endoftext|> <s> <0x41>", "no\xa0break 　 wide", "x \x1c y", "É é à la carte",
                     "1234567 + 89%%% !!&&&", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaab" * 9, "🙂 🙂🙂\n\n\n\n x"]


def test_report_matches_brute_force(spark, spans):
    rng = random.Random(3)
    texts = TEXTS + [prose(rng, n) for n in (3, 50, 400)] + ["a  b"] * 3
    got = {r.doc_id: tuple(r)[1:] for r in A.alignment_report(spark, documents(spark, texts), *PATHS).collect()}
    assert got == dict(enumerate(expected(texts, spans)))
    assert A.alignment_report(spark, documents(spark, texts).where(F.lit(False)), *PATHS).count() == 0


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet="ab'sÉß.,1_<|>\n\t\r \xa0\x1c\x85　▁語 ", max_size=30))
def test_pieces_align_like_the_whole_text(text, spans):
    found = A.AlignedTexts([text], A.tokenizer_pair(*PATHS))
    a, b = spans(text)
    p = found.pieces
    assert [(found.total(np.diff(x)) * found.known).tolist() for x in (p.at_a, p.at_b)] == [[len(a)], [len(b)]]


def test_links_of_a_document(spark, spans):
    texts = TEXTS[:12]
    for r in A.token_links(documents(spark, texts), *PATHS).collect():
        a, b = spans(texts[r.doc_id] or "")
        assert (r.a_ids, r.b_ids) == ([x[2] for x in a], [y[2] for y in b])
        assert [tuple(x) for x in r.links] == [(i, j, min(x[1], y[1]) - max(x[0], y[0])) for i, x in enumerate(a)
                                               for j, y in enumerate(b) if x[0] < y[1] and y[0] < x[1]]


def test_product_equals_dense_product():
    rng = np.random.default_rng(1)
    for _ in range(30):
        n, k, m = rng.integers(1, 8, 3)
        dense = [rng.integers(0, 3, shape) * (rng.random(shape) < .5) for shape in ((n, k), (k, m))]
        sparse = [A.SparseRows(np.concatenate(([0], np.cumsum((d != 0).sum(axis=1)))), np.nonzero(d)[1], d[d != 0]) for d in dense]
        got = A.product(*sparse)
        out = np.zeros((n, m), int)
        out[got.rows, got.columns] = got.values
        assert (out == dense[0] @ dense[1]).all()
