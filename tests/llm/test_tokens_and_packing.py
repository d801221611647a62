"""Token ids equal those of the tokenizer libraries, files read back exactly, packing places all."""

import os
import random

import numpy as np

from tillwise.llm.chunk_table import ByteEncoder, encode_byte_bpe, piece_encoder
from tillwise.llm.packing import best_fit, empty_underfull, least_sequences, pack_sequences, token_pieces
from tillwise.llm.pieces import encode_pieces
from tillwise.llm.repair import compress, expand
from tillwise.llm.token_files import document_ids, read_token_files, write_token_files

PARTS = [" ", " ", "  ", "\n", "\t", "a", "b's", "'ll", "é", "　", "\xa0", "\x1c", "<|endoftext|>", "▁", "\0", "12", "!?", ".",
         "日", "</s>", "\x85", "word", "Word,", "_", "x_.", "²."]


def odd_texts(n=800):
    """Made up for the test: joins of characters on which tokenizers split differently."""
    rng = random.Random(1)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(n)] + ["", "long " * 3000]


def ids_of(tokenizer_dir, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_chunk_tables_equal_the_libraries(tokenizer_dir):
    texts = odd_texts()
    unpack = lambda packed: [np.frombuffer(p, "<u4").tolist() for p in packed]
    assert unpack(encode_byte_bpe(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), texts)) == ids_of(tokenizer_dir, texts)
    encoder = piece_encoder(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    assert encoder.separable
    assert unpack(encoder.encode(texts)) == encoder.model.encode(texts)


def test_a_word_is_encoded_once_whatever_follows_it(tokenizer_dir):
    encoder = ByteEncoder(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    texts = ["The sun, a sun.\nOne sun; no sun", "Any sun\nor sun!!"]
    assert [np.frombuffer(p, "<u4").tolist() for p in encoder.encode(texts)] == ids_of(tokenizer_dir, texts)
    assert [chunk for chunk in encoder.table.known if "sun" in chunk] == [" sun"]


def test_pieces_decode_to_the_text(documents, tokenizer_dir):
    texts = odd_texts(60) + [None]
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model = piece_encoder(path).model
    for row in encode_pieces(documents(texts), path, end_id=2, decode=True).collect():
        ids = model.encode(texts[row["doc_id"]] or "") + [2]
        assert (row["ids"], row["decoded"]) == (ids, model.decode(ids))


def test_grammar_round_trip():
    rng = np.random.default_rng(2)
    lengths = rng.integers(0, 60, 400)
    ids = np.tile(rng.integers(0, 9, 50), 1000)[:lengths.sum()].astype(np.uint32)
    grammar, symbols, counts = compress(ids, lengths)
    assert (expand(grammar, symbols) == ids).all() and len(symbols) < len(ids) / 2
    assert counts.sum() == len(symbols) and (expand(grammar, symbols[:counts[:7].sum()]) == ids[:lengths[:7].sum()]).all()


def test_token_files_read_back(spark, documents, tokenizer_dir, tmp_path):
    texts = odd_texts(80) + [None]
    path = str(tmp_path / "tokens")
    write_token_files(documents(texts).orderBy("text"), path, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), end_id=2)
    expected = [ids + [2] for ids in ids_of(tokenizer_dir, [t or "" for t in texts])]
    start = 0
    for row, ids in zip(read_token_files(spark, path).orderBy("doc_id").collect(), expected, strict=True):
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    shard = spark.read.parquet(path).first().asDict()
    assert document_ids(shard, 3).tolist() == expected[shard["doc_ids"][3]]


def test_every_piece_has_one_place(documents, tokenizer_dir):
    texts = odd_texts(300) + [None, "more " * 5000]
    pieces = token_pieces(documents(texts), os.path.join(tokenizer_dir, "byte_bpe_50k.json"), end_id=0, capacity=64)
    rows = pack_sequences(pieces, capacity=64, group_pieces=100).collect()
    ids = {i: ids + [0] for i, ids in enumerate(ids_of(tokenizer_dir, [t or "" for t in texts]))}
    for i, whole in ids.items():
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [x for r in own for x in np.frombuffer(r["ids"], "<u4").tolist()] == whole
        assert all(r["length"] == 64 for r in own[1:]) and [r["start"] for r in own] == [
            sum(q["length"] for q in own[:k]) for k in range(len(own))]
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 64
    assert len(sequences) <= sum(map(len, ids.values())) / 64 * 1.03 + 5


def test_local_search_empties_sequences():
    rng = random.Random(0)
    lengths = [rng.randint(1, 40) for _ in range(400)]
    loose = [[i, i + 1] for i in range(0, 400, 2)]
    packed = empty_underfull(loose, lengths, 100)
    assert sorted(i for b in packed for i in b) == list(range(400))
    assert len(packed) <= 1.02 * sum(lengths) / 100 + 1
    assert best_fit([], 100) == []


def test_local_search_goes_on_after_a_stuck_sequence():
    rng = random.Random(600)
    lengths = [rng.randint(300, 700) for _ in range(300)]
    start = best_fit(lengths, 2048)
    packed = empty_underfull([list(b) for b in start], lengths, 2048)
    assert sorted(i for b in packed for i in b) == list(range(300))
    assert all(sum(lengths[i] for i in b) <= 2048 for b in packed)
    assert least_sequences(lengths, 2048) <= len(packed) < len(start)
    assert least_sequences([700] * 10 + [1100] * 3, 2048) == 7  # three pairs of 1100 and 700, then two of 700 each
