"""Token alignment against plain sets of token ends, with the libraries that the vocabulary files belong to."""

import hashlib
import os
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hierloom.llm import alignment
from hierloom.llm.alignment import BytePairs, SentencePieces, align_tokens, common_ends

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
# Texts made up for the test, template signs included.
TEXTS = ["The river was cold, and the garden was cold.", "the river  ran\n\n\tfast", "naïve café — 東京 🙂​", "<s>[INST] <|endoftext|></s>",
         "", None, " ", "a", "the river", "the river", "one▁two", "Tōkyō \r\n x=1;;  ", "ﬁne ﬁsh", "\x00 zero", "word " * 3000,
         "x" * 5000, "don't we'll 'sup 12345 ١٢ ½ ²", "éclair Ⅷ ℌ"]


@given(st.lists(st.integers(1, 4), max_size=60), st.lists(st.integers(1, 4), max_size=60))
def test_common_ends_are_all_found(a, b):
    ends = np.cumsum(a, dtype=np.int64), np.cumsum(b, dtype=np.int64)
    found = common_ends(*ends)
    assert ends[0][found[0]].tolist() == ends[1][found[1]].tolist() == sorted(set(ends[0].tolist()) & set(ends[1].tolist()))


def expected(texts):
    tokenizer, pieces = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    tokenizer.encode_special_tokens = True
    signs = alignment.byte_of_sign()
    rows, counts = [], Counter()
    for text in texts:
        groups, links = [], []
        if text:
            found = tokenizer.encode(f" {text}", add_special_tokens=False)
            a = [(i, bytes(signs[c] for c in name)) for i, name in zip(found.ids, found.tokens)]
            b = [(i, bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode())
                 for i in pieces.encode(text) for n in [pieces.id_to_piece(i)]]
            if b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode():
                ends = [dict(zip(np.cumsum([len(x) for _, x in side]).tolist(), range(len(side)))) for side in (a, b)]
                i = j = 0
                for end in sorted(ends[0].keys() & ends[1].keys()):
                    k, m = ends[0][end] + 1, ends[1][end] + 1
                    groups.append("|".join(",".join(str(x) for x, _ in part) for part in (a[i:k], b[j:m])))
                    links.append((a[k - 1][0], b[m - 1][0]))
                    i, j = k, m
                rows.append((len(a), len(b), groups, links))
                counts.update(links)
                continue
        rows.append((0, 0, [], []))
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    return [(k, n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for k, (n_a, n_b, groups, links) in enumerate(rows)]


def test_equals_plain_alignment(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BATCH_CHARS", 50)
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(TEXTS)], "doc_id long, text string, pair string")
    found = align_tokens(docs, BytePairs(A), SentencePieces(B)).orderBy("doc_id").collect()
    assert list(map(tuple, found)) == expected(TEXTS)
    assert found[0]["n_a"] and found[0]["n_groups"] and not found[10]["n_a"]


def test_repeated_and_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "one two"), (1 << 60, "one"), (1 << 60, "one")], "doc_id long, text string")
    tokens = BytePairs(A), SentencePieces(B)
    assert sorted((r["doc_id"] or 0, r["n_a"]) for r in align_tokens(docs, *tokens).collect()) == [(0, 2), (1 << 60, 1), (1 << 60, 1)]
    assert align_tokens(docs.limit(0), *tokens).collect() == []


def test_few_batches_share_a_file(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BATCH_CHARS", 1)
    written, stored = {}, alignment.stored
    monkeypatch.setattr(alignment, "stored", lambda df, name, *limit: written.setdefault(name, stored(df, name, *limit)))
    docs = spark.createDataFrame([(k, "one two") for k in range(40)], "doc_id long, text string").coalesce(1)
    assert align_tokens(docs, BytePairs(A), SentencePieces(B)).count() == 40
    assert len(written["aligned-tokens"].inputFiles()) == 3
