import numpy as np
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from aerostar.llm import token_files
from aerostar.llm.tokens import rank_file

#: Made-up texts: odd white space, combining marks, capital sigmas, and what looks like a special token.
TEXTS = ["Hello, WORLD's end!  \n\n x", None, "", " \t", "né né ́a ΣΑΣ Σ 漢字 \U0001f600", "a<|endoftext|>b <|endoftext|>",
         "word's we'll x\x1cy\x85z 12 3", "many words " * 30_000, "z", "z"]
SCHEMA = "doc_id long, text string, ids string, file long, start string"


@pytest.fixture(scope="module")
def tokenizer():
    return rank_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def files(spark, tokenizer):
    rows = [(3 * k, text, "x", 1, "y") for k, text in enumerate(TEXTS)] + [(None, "no id", "x", 1, "y")]
    return token_files.write_token_files(spark.createDataFrame(rows, SCHEMA), tokenizer, end_id=2)


def _expected(tokenizer):
    whole = Tokenizer.from_buffer(tokenizer)
    whole.encode_special_tokens = True
    found, start = {}, 0
    for doc_id, text in [(None, "no id"), *((3 * k, text) for k, text in enumerate(TEXTS))]:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        found[doc_id], start = (start, ids), start + len(ids)
    return found


def test_documents_are_read_back_in_order(files, tokenizer):
    places = token_files.list_documents(files)
    got = {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in token_files.read_documents(places, 3).collect()}
    assert got == _expected(tokenizer)
    assert {r["doc_id"]: r["n_tokens"] for r in places.collect()} == {d: len(ids) for d, (_, ids) in got.items()}


def test_every_character_is_encoded_like_the_tokenizer_does(tokenizer):
    whole, own = Tokenizer.from_buffer(tokenizer), token_files.PieceIds(tokenizer)
    texts = [f"a{c}b {c}. {c}\u0301 1{c}'s" for c in map(chr, [*range(0xD800), *range(0xE000, 0x30000, 7)])]
    for text, expected in zip(texts, whole.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(b"".join(map(own.__getitem__, text.encode().split())), "<u2").tolist() == expected.ids, text


def test_selected_documents(files, tokenizer):
    wanted = token_files.list_documents(files).where("doc_id in (0, 21)")
    got = {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in token_files.read_documents(wanted, 1).collect()}
    assert got == {d: _expected(tokenizer)[d] for d in (0, 21)}


def test_only_needed_frames_are_read_and_damage_is_found(tmp_path):
    """Frames of made-up ids; then one byte of the second frame is corrupted on purpose."""
    path = str(tmp_path / "ids")
    with fs.LocalFileSystem().open_output_stream(path) as out:
        writer = token_files.FrameWriter(out, 2)
        for k in range(9):
            writer.add(k, np.arange(10_000, dtype="<u2").tobytes())
        writer.close()
    data = bytearray(open(path, "rb").read())
    reader = token_files.FrameReader(fs.LocalFileSystem().open_input_file(path))
    assert len(reader.frames) == 4 and reader.documents == list(range(9)) and reader.starts[-1] < len(data)
    data[int(reader.starts[1]) + 40] ^= 255
    open(path, "wb").write(data)
    reader = token_files.FrameReader(fs.LocalFileSystem().open_input_file(path))
    assert np.frombuffer(reader.ids(20_000, 10_000), "<u4").tolist() == list(range(10_000))
    with pytest.raises(Exception):
        reader.ids(token_files.FRAME, 1)


def test_empty_table(spark, tokenizer):
    files = token_files.write_token_files(spark.createDataFrame([], SCHEMA), tokenizer, end_id=2)
    assert token_files.read_documents(token_files.list_documents(files), token_files.reading_tasks(files)).collect() == []
