import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kernelwise.llm import tokens
from kernelwise.llm.packing import Limits, Packer, pack_texts
from kernelwise.llm.token_files import SequenceFile, read_token_files, write_token_files
from kernelwise.llm.tokens import WordEncoder, tokenizer_json


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json())


def expected_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_word_encoder_equals_whole_texts(tokenizer):
    texts = [
        "", " ", "  ", "   a", "a  b   c", "a \n b", "a\n \nb", " lead", "trail ", "trail  ", "it's we'll", "x\u00a0 y", "<|endoftext|> z",
        "tab\t tab", "1 22  333", "a  <|endoftext|>  b <|endoftext|>", "a\u001c b", "a \u001c b", "é 漢 字 😀 ", "\r\n \r\n", "word, word. word", "a \u2003 b",
    ]
    ids, at = WordEncoder(tokenizer_json()).encode(texts)
    for i, text in enumerate(texts):
        assert ids[at[i] : at[i + 1]].tolist() == expected_ids(tokenizer, text)[:-1], repr(text)


def test_word_encoder_keeps_repeated_words_when_full(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_CHARS", 400)
    encoder, learnt = WordEncoder(tokenizer_json()), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: learnt.extend(words) or learn(words))
    for i in range(40):  # made-up words that come up once, and one that is in every text
        text = f"a{i} again " + " ".join(f"w{i}x{j}" for j in range(20))
        ids, _ = encoder.encode([text])
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert learnt.count("again") == 1
    assert len(encoder.codes) < 200


def test_packing_places_every_id_once(odd_documents, no_documents, tokenizer):
    rows = pack_texts(odd_documents, tokenizer_json(), limits=Limits(256, 5, 256)).collect()
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert documents.keys() == texts.keys()
    for key, pieces in documents.items():
        pieces.sort(key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == expected_ids(tokenizer, texts[key])
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert {r.example_tokens for r in pieces} == {len(ids)}
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert sum(r.length for r in pieces) <= 256 and len(pieces) <= 5
    assert pack_texts(no_documents, tokenizer_json()).collect() == []


def test_packer_keeps_all_limits_and_wastes_little():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 900, 400)
    free = (sizes * rng.random(400)).astype(int)
    packer = Packer(Limits(1024, 6, 700))
    packer.add(np.stack([np.arange(400), np.zeros(400, int), sizes, free], 1))
    packer.fill()
    used = defaultdict(lambda: [0, 0, 0])
    placed = defaultdict(int)
    for example, start, length, sequence, offset in packer.pieces:
        assert offset == used[sequence][0] and start == placed[example]
        placed[example] += length
        used[sequence][0] += length
        used[sequence][1] += 1
        used[sequence][2] += sum(t >= free[example] for t in range(start, start + length))
    assert [placed[i] for i in range(400)] == sizes.tolist()
    assert all(t <= 1024 and s <= 6 and loss <= 700 for t, s, loss in used.values())
    assert len(used) <= 1.1 * max(sizes.sum() / 1024, (sizes - free).sum() / 700) + 2


def test_short_texts_leave_little_padding(spark):
    docs = spark.createDataFrame([(i, "a b c"[: 1 + i % 5]) for i in range(20_000)], "doc_id long, text string").coalesce(1)
    packed = pack_texts(docs, tokenizer_json(), limits=Limits(segments=1024))
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.count("*").alias("sequences"), F.sum("n").alias("tokens")).first()
    assert used.sequences <= used.tokens / 1024 + 1


def test_prompts_bear_no_loss(spark):
    # Made-up questions and answers for the test.
    rows = [(i, "what is this " * 20, "an answer " * 5) for i in range(30)]
    examples = spark.createDataFrame(rows, "id long, question string, answer string").coalesce(1)
    limits = Limits(1024, 50, 30)
    packed = pack_texts(examples, tokenizer_json(), "id", "answer", "question", limits=limits).collect()
    loss = defaultdict(int)
    for r in packed:
        answer_from = r.example_tokens - 12
        loss[r.sequence_id] += max(0, r.start + r.length - max(r.start, answer_from))
    assert max(loss.values()) <= 30


def test_token_files_round_trip(odd_documents, no_documents, tokenizer, tmp_path):
    folder = f"file:{tmp_path}/tokens"
    files = write_token_files(odd_documents.repartition(3), tokenizer_json(), folder, length=64)
    rows = sorted(read_token_files(files).collect(), key=lambda r: r.doc_id)
    at = 0
    for r, d in zip(rows, odd_documents.orderBy("doc_id").collect(), strict=True):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.doc_id, r.start, ids) == (d.doc_id, at, expected_ids(tokenizer, d.text))
        at += len(ids)
    first = files.orderBy("part").first()
    sequences = SequenceFile(first["file"])
    flat = np.concatenate([i[m.to_numpy(zero_copy_only=False)] for i, m in map(sequences.__getitem__, range(len(sequences)))])
    assert len(flat) == first["tokens"] and len(sequences[0][0]) == 64
    ids, mask = sequences[1]
    within = lambda values, buffer: buffer.address <= values < buffer.address + buffer.size
    batch = sequences.batches[0]
    assert within(ids.ctypes.data, batch.column(0).values.buffers()[1]) and mask.buffers()[1].address == batch.column(1).values.buffers()[1].address
    assert not [n for n in os.listdir(f"{tmp_path}/tokens") if not n.endswith(".arrow")]
    assert read_token_files(write_token_files(no_documents, tokenizer_json(), folder + "0")).collect() == []
