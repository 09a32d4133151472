"""Packing of documents while they are read."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from pedalwise.llm.online_packing import SequencePacker, pack_online, token_ids
from pedalwise.llm.packing import tokenizer_file
from tests.llm.texts import documents, sentence


def test_ids_equal_those_of_the_tokenizer():
    path = tokenizer_file("byte_bpe_50k.json")
    encode = Tokenizer.from_file(path).encode
    long = " ".join(sentence(3, 200_000)) + "\n\n  end"
    for text in ("", " ", "It's  two\n\n words, 12 \t", "é   x\x1c!", "a<|endoftext|> b", long):
        assert token_ids(text, path).tolist() == encode(text, add_special_tokens=False).ids


def test_pieces_cover_every_document_without_padding(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    table, rows = documents(spark)
    encode = Tokenizer.from_file(path).encode
    for partitions, length in ((1, 256), (3, 2048)):
        pieces = pack_online(table.repartition(partitions), path, length=length).collect()
        sequences, by_document = defaultdict(list), defaultdict(list)
        for p in pieces:
            sequences[p.sequence_id].append((p.offset, p.length))
            by_document[p.id].append(p)
        for parts in sequences.values():
            at = 0
            for offset, size in sorted(parts):
                assert offset == at and size > 0
                at += size
            assert at <= length and at & (at - 1) == 0
        assert len(by_document) == len(rows)
        for doc, text in rows:
            ids = np.array(encode(text or "", add_special_tokens=False).ids + [1], "<u4")
            at = 0
            for p in sorted(by_document[doc], key=lambda p: p.start):
                assert (p.start, p.doc_tokens) == (at, len(ids))
                assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
                at += p.length
            assert at == len(ids)
    assert pack_online(table.limit(0), path).count() == 0


def test_most_documents_stay_whole():
    sizes = np.random.default_rng(5).integers(1, 225, 40_000)
    packer = SequencePacker(256)
    for document, size in enumerate(sizes):
        packer.add(document, np.zeros(size, "<u4"))
    assert packer.many < 2 * 256
    packer.finish()
    pieces = [piece for sequence in packer.closed for piece in sequence]
    assert sum(len(p[2]) for p in pieces) == sizes.sum()
    assert len(pieces) < 1.01 * len(sizes)
