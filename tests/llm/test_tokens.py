"""Token counts and packing against encoding whole texts with the tokenizers library."""

import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from quotewatch.llm.encoding import TextEncoder
from quotewatch.llm.harmonic_packing import pack
from quotewatch.llm.token_counts import token_counts


def whole(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_encoder_joins_words_as_whole_texts(tokenizers, name):
    path = f"{tokenizers}/{name}"
    encoder = TextEncoder(path)
    texts = ["", " ", "a  b", " a\n b ", "\n\n x\t", "it's 'll don't", "a b ́c é İ", "\x1c a \x85 b",
             "x <|endoftext|> y<|endoftext|>", "<|startoftext|> A", "a" * 300 + " b", "12 345\r\n6 ,,, \U0001f600 中文"]
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        expected = [model.encode(t) for t in texts]
    else:
        expected = [whole(path, t) for t in texts]
    for _ in range(2):
        assert [list(struct.unpack(f"<{len(b) // 4}I", b)) for b in map(encoder.encode, texts)] == expected


@pytest.mark.parametrize("docs", ["odd_docs", "small_docs", "no_docs"])
def test_counts_and_cache(request, spark, tmp_path, tokenizers, docs):
    docs = request.getfixturevalue(docs)
    path, cache = f"{tokenizers}/byte_bpe_50k.json", str(tmp_path / "cache")
    model = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        n = len(model.encode(text or "", add_special_tokens=False).ids)
        expected.append((doc_id, len((text or "").encode()), n, n > 1024))
    for _ in range(2):
        found = token_counts(docs, path, cache)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    stored = spark.read.parquet(cache)
    assert stored.count() == docs.selectExpr("coalesce(text, '')").distinct().count()


@pytest.mark.parametrize("docs", ["odd_docs", "small_docs", "no_docs"])
@pytest.mark.parametrize("tasks", [1, 3])
def test_packing_round_trip(request, tokenizers, docs, tasks):
    docs = request.getfixturevalue(docs).repartition(tasks)
    path = f"{tokenizers}/word_bpe_49k.json"
    model = Tokenizer.from_file(path)
    texts = defaultdict(list)
    for doc_id, text in docs.select("doc_id", "text").collect():
        texts[doc_id].append(model.encode(text or "", add_special_tokens=False).ids + [1])
    pieces = pack(docs, path).collect()

    sequences, covered = defaultdict(list), defaultdict(int)
    for p in pieces:
        assert p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        crcs = {zlib.crc32(struct.pack(f"<{p.length}I", *ids[p.start : p.start + p.length]))
                for ids in texts[p.doc_id] if len(ids) == p.doc_tokens}
        assert p.ids_crc32 in crcs
        covered[p.doc_id] += p.length
    assert covered == {k: sum(map(len, v)) for k, v in texts.items()}
    for doc_id, ids in texts.items():
        if len(ids) == 1:
            own = sorted((p.start, p.length) for p in pieces if p.doc_id == doc_id)
            assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and own[0][0] == 0

    filled, stored = 0, 0
    for places in sequences.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
        fill = sum(n for _, n in places)
        assert fill <= 2048
        filled += fill
        stored += fill if fill & (fill - 1) == 0 else 2048
    assert stored <= 1.01 * filled
