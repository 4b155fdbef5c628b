import os
import random
from collections import defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from comptide.llm.packing import WindowPacker, byte_encoding, pack, token_ids
from comptide.llm.pieces import PrefixTableCodec
from tests.llm.rows import odd_rows, table

FOLDER = os.environ["TOKENIZER_DIR"]


def _odd_texts():
    rng = random.Random(7)
    signs = list("ab c  \n\t1.,é▁ñ中😀́<s>$!_-'²½\x85\xa0") + ["<|endoftext|>", "</s>", "the ", "ing"]
    return ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(1500)] + [t or "" for _, t in odd_rows()]


def test_pieces_equal_the_library(spark):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    ours, library = PrefixTableCodec(path), SentencePieceProcessor(model_file=path)
    for text in _odd_texts():
        ids, decoded = ours.encode(text)
        wanted = library.encode(text, add_eos=True)
        assert np.frombuffer(ids, "i4").tolist() == wanted
        assert decoded == library.decode(wanted)


def test_packed_windows_hold_every_id_once(spark):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = list(enumerate(_odd_texts()))
    pieces = pack(table(spark, rows), os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).collect()
    docs, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4
        docs[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        windows[p.sequence_id].append((p.offset, p.length))
    for i, text in rows:
        assert sum((ids for _, ids in sorted(docs[i])), []) == tokenizer.encode(text, add_special_tokens=False).ids + [0]
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024 and at & (at - 1) == 0


def test_very_long_white_space_equals_the_library():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for white in (" ", "\n", "\xa0", "\n \t"):
        run = white * (1_000_000 // len(white))
        for text in (run, f"one{run}two"):
            ids = token_ids(text, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
            assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_few_documents_are_cut():
    rng = random.Random(3)
    packer, pieces = WindowPacker(1024), []
    for doc in range(5000):
        pieces += packer.add(doc, np.zeros(rng.randint(1, 900), np.uint32))
    pieces += packer.finish()
    assert len(pieces) < 5000 * 1.2


def test_special_strings_are_ordinary_text():
    encoding = byte_encoding(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    assert len(encoding.encode_to_numpy("<|endoftext|>")) > 1
