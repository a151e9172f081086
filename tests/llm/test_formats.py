"""Exact round trips of archives, chats and pieces, and the laws of shards and fingerprints, on made-up rows."""

import base64
import hashlib
import itertools
import os

import pytest

from hierloom.llm import chat_tree, pieces, shards, warc
from hierloom.llm.order_minhash import likeness, with_fingerprint

# Made up for the tests, with signs and control characters that real texts may hold.
ODD_TEXTS = [None, "", " ", "  two  spaces ", "a▁b ▁", "日本語 😀\r\n\t\0", "</s>[INST] ok [/INST]", "<\\/s> <\\\\s>", "x" * 5000, "same", "same"]


@pytest.fixture(scope="module")
def tokens():
    return chat_tree.ChatTokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_pages_come_back_from_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 600)
    rows = [(k, None if k == 1 else f"http://x.example/{k}\r\nX: y", text) for k, text in enumerate(ODD_TEXTS)]
    pages = spark.createDataFrame([*rows, (None, "u", "no id")], "page_id long, url string, html string")
    index = warc.write_archives(pages, f"file://{tmp_path}")
    found = {r["page_id"]: r for r in warc.read_records(index).collect()}
    for k, text in enumerate(text or "" for text in ODD_TEXTS):
        last = max(i for i, other in enumerate(ODD_TEXTS) if (other or "") == text)
        row = found.pop(k)
        assert row["payload_bytes"] == len(text.encode())
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if k == last else ("revisit", last))
        assert row["payload"] == (text if k == last else None)
    assert not found
    assert [r["page_id"] for r in warc.read_records(index.where("page_id = 5")).collect()] == [5]
    large = warc.read_records(warc.write_archives(pages, f"file://{tmp_path}/large", min_revisit_bytes=5)).collect()
    assert {r["record_type"] for r in large} == {"response"}
    assert warc.archive_and_read(pages.limit(0)).count() == 0


def test_chats_come_back_from_packs(spark, tokens):
    chats = {k: [("user", "common beginning"), ("assistant", text), ("user", "go on"), (None, "x")][:2 + k % 3]
             for k, text in enumerate(ODD_TEXTS)}
    chats[50] = chats[9]
    rows = [(k, turn, role, text, "extra") for k, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, digest string")
    found = {r["conv_id"]: r for r in chat_tree.format_chats(df, tokens, pack_tokens=200).collect()}
    assert found.keys() == chats.keys()
    for k, turns in chats.items():
        said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        loss = "".join(text or "" for role, text in turns if role == "assistant")
        row = found[k]
        assert row["n_turns"] == len(turns) and row["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert row["loss_chars"] == len(loss) and row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
        assert row["formatted_chars"] > len(said)
    assert chat_tree.format_chats(df.limit(0), tokens).count() == 0


def test_shared_turns_are_stored_once(tokens):
    turn = lambda text: {"role": "user", "text": text}
    chats = [(str(k), ["a", *rest], [turn("first"), *map(turn, rest)]) for k, rest in enumerate((["b"], ["b", "c"], ["d"]))]
    pack, = chat_tree.pack_chats(iter(chats), tokens, 10_000)
    assert len(pack["nodes"]) == 4 and tokens.encoding.decode(pack["tokens"]).count("first") == 1
    first, *_, last = pack["nodes"]
    assert last["ancestors"] == [{"start": first["start"], "end": first["end"]}]
    assert pack["position_ids"][last["start"]] == first["end"]


def test_a_long_chat_lists_its_turns_once(spark, tokens):
    rows = spark.range(300).selectExpr("7L as conv_id", "id as turn", "'assistant' as role", "concat('made up ', id) as text")
    (pack,) = chat_tree.pack_trees(chat_tree.gather_chats(rows), tokens, 100_000).collect()
    assert len(pack["nodes"]) == 300 and max(len(node["ancestors"]) for node in pack["nodes"]) == 1
    assert chat_tree.format_chats(rows, tokens).first()["n_turns"] == 300


@pytest.mark.parametrize("text", [t for t in ODD_TEXTS if t] + ["<|im_end|>", "<\\|im_end|>", "[[INST]"])
def test_escaped_signs_come_back(text):
    escaped = chat_tree.escape(text)
    assert not any(sign in escaped for sign in chat_tree.SIGNS) and chat_tree.unescape(escaped) == text


def test_pieces_give_every_text_back(spark):
    vocabulary = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    df = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in pieces.decode(pieces.encode(df, vocabulary), vocabulary).collect()}
    assert [found[k]["text"] for k in range(len(ODD_TEXTS))] == [t or "" for t in ODD_TEXTS]
    assert found[0]["piece_ids"] == []
    assert {r["doc_id"]: r for r in pieces.encode_and_decode(df, vocabulary).collect()} == found


def test_pieces_have_the_best_score():
    names = ["a", "b", "c", "ab", "bc", "abc", "ca", "▁", "▁a", "▁ab"]
    scores = [-2.0, -2.5, -3.0, -3.1, -2.2, -6.0, -2.1, -1.0, -2.9, -4.5]
    vocabulary = pieces.Pieces([*names, *[None] * 256], [*scores, *[0.0] * 256], len(names))
    score = dict(zip(names, scores, strict=True))

    def best(text):
        return 0 if not text else max(score[text[:n]] + best(text[n:]) for n in range(1, 4) if text[:n] in score and n <= len(text))

    for word in map("".join, itertools.product("abc", repeat=5)):
        ids = vocabulary.encode(word)
        assert vocabulary.decode(ids) == word
        assert sum(scores[i] for i in ids) == pytest.approx(best(f"▁{word}"))


def test_shards_are_even_and_keep_equal_texts_together(spark, monkeypatch):
    monkeypatch.setattr(shards, "PIECE_ROWS", 50)
    rows = [(k, "x" * (k * 37 % 400), k) for k in range(600)] + [(700 + k, "copied text", 0) for k in range(40)] + [(999, None, 0), (None, "no id", 0), (5, "x" * 185, 5)]
    found = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, text string, shard int"), 7).toPandas()
    assert len(found) == len(rows)
    assert found[found.doc_id.between(700, 739)].shard.nunique() == 1
    loads = found.groupby("shard")["size"].sum()
    assert len(loads) == 7 and loads.max() - loads.min() <= 0.02 * loads.mean()
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert shards.assign_shards(spark.createDataFrame([], "doc_id long, text string"), 7).count() == 0


def test_largest_items_go_to_the_least_loaded_shard():
    assert dict(shards.schedule([("a", 5), ("b", 4), ("c", 3), ("d", 3), ("e", 3)], 2)) == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 1}


def test_fingerprints_tell_order(spark):
    words = [f"w{k}" for k in range(2000)]
    moved = words[1000:] + words[:1000]
    rows = [(" ".join(words), " ".join(words)), (" ".join(words), " ".join(moved)), (" ".join(words), " ".join(words[:1900] + moved[:100])),
            (" ".join(words), "something else altogether in this text"), (None, ""), ("one two", "one  TWO"), ("a b c", "a b d")]
    df = spark.createDataFrame(rows, "a string, b string")
    found = [r[0] for r in with_fingerprint(with_fingerprint(df, "a", "fa"), "b", "fb").select(likeness("fa", "fb")).collect()]
    same, turned, edited, apart, none, short, differ = found
    assert same == none == short == 1 and apart == differ == 0
    assert 0.2 < turned < 0.8 < edited < 1


def test_fingerprints_tell_how_often_and_in_which_order_passages_repeat(spark):
    passages = [" ".join(f"w{p}x{k}" for k in range(100)) for p in range(4)]
    text, twice = " ".join(passages[:3]), [p for p in passages for _ in range(2)]
    rows = [(" ".join([text] * 2), " ".join([text] * 10)), (" ".join(twice), " ".join(twice[::-1]))]
    df = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "fa"), "b", "fb")
    often, turned = (r[0] for r in df.select(likeness("fa", "fb")).collect())
    assert often < 0.3 and turned < 0.75
