"""Alignment of two tokenizers against plain Python. All texts are made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stagehand.llm import token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, row int, pairs int, times int, n_a int, share int"
TEXTS = [
    None,
    "",
    " ",
    "a  b \n c\td",
    "▁ stands for a space",
    "<|endoftext|> and <s> are plain text</s>",
    "naïve 漢字 かな 🙂 12.5%",
    "unbelievable tokenizers' outputs",
    "unbelievable tokenizers' outputs",
    "x" * 300,
    "the quick word " * 2000,
]


def spans(tokens):
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def plain(texts):
    """The result for each text, from every pair of tokens compared with every other."""
    first, second = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    rows = []
    for text in texts:
        a, b = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        raw_a = [bytes(letters[c] for c in first.id_to_token(k)) for k in a]
        raw_b = [bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode() for k in b]
        if not text or not b"".join(raw_a) == b"".join(raw_b) == f" {text}".encode():
            rows.append(([], [], [], ""))
            continue
        at_a, at_b = spans(raw_a), spans(raw_b)
        cuts = sorted({e for _, e in at_a} & {e for _, e in at_b})
        inside = lambda ids, at, low, high: ",".join(str(k) for k, (s, e) in zip(ids, at, strict=True) if low <= s and e <= high)
        groups = [f"{inside(a, at_a, low, high)}|{inside(b, at_b, low, high)}" for low, high in zip([0, *cuts], cuts)] if len(a) < 500 else None
        links, k = [], 0
        for i, (start, end) in zip(a, at_a, strict=True):
            while at_b[k][1] <= start:
                k += 1
            links += [(i, b[j]) for j in range(k, min(k + 400, len(b))) if at_b[j][0] < end]
        rows.append((a, b, links, ";".join(groups) if groups else None))
    counts = Counter(pair for row in rows for pair in set(row[2]))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    return [
        (len(a), len(b), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links), groups)
        for a, b, links, groups in rows
    ]


@pytest.mark.parametrize("share", [4_000_000, 40])
def test_alignment_equals_plain_python(spark, monkeypatch, share):
    monkeypatch.setattr(token_alignment, "SHARE_PAIRS", share)
    rows = spark.createDataFrame([(k, t, 1, 1, 1, 1, 1) for k, t in enumerate(TEXTS)], SCHEMA)
    found = token_alignment.align_tokens(rows, BYTES, PIECES).orderBy("doc_id").collect()
    assert len(found) == len(TEXTS)
    for row, want in zip(found, plain(TEXTS), strict=True):
        assert (row["n_a"], row["n_b"], row["n_links"], row["n_best"], row["count_sum"]) == want[:5]
        assert row["n_groups"] == (row["groups"].count("|"))
        assert want[5] is None or row["groups"] == want[5]


def test_nothing_to_align(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert token_alignment.align_tokens(empty, BYTES, PIECES).collect() == []
    blank = spark.createDataFrame([(None, None, 1, 1, 1, 1, 1)], SCHEMA)
    row = token_alignment.align_tokens(blank, BYTES, PIECES, keep=F.upper).first()
    assert row.asDict() == {"doc_id": None, "groups": "", **dict.fromkeys(["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"], 0)}


def test_pairs_are_numbered_without_gaps():
    pairs = np.array(random.Random(1).sample(range(1 << 40), 20_000))
    numbers = token_alignment.PairNumbers(pairs)
    assert sorted(numbers.of(pairs).tolist()) == list(range(len(pairs)))
    assert (numbers.of(pairs + (1 << 41)) == -1).all()
