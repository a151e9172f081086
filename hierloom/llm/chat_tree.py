"""Pack chats for training so that turns which chats share are stored once.

Chats are sorted by their turns, so those that begin alike stand together. A
pack is a prefix tree over consecutive chats, written depth first: each node is
one turn, with the position ids it has in its chats and the token intervals of
its ancestors, which together with the node itself are all that its tokens may
attend to. Intervals that touch are one, so a long chat takes no more than its turns. A loss mask marks what assistants say.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import cached_property
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hierloom.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>"
# Strings that chat templates use as signs. Inside a text a backslash after the first character breaks them.
SIGNS = [START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
PLAIN_SIGN = re.compile("|".join(rf"(?<={re.escape(s[0])})(?=\\*{re.escape(s[1:])})" for s in SIGNS))
BROKEN_SIGN = re.compile("|".join(rf"(?<={re.escape(s[0])})\\(?=\\*{re.escape(s[1:])})" for s in SIGNS))
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PACK_TOKENS = 16_384
FILE_PACKS = 200
SLICE_CHATS, SLICE_PACKS = 200, 20  # chats and packs that a worker holds as Python objects at a time
PACK = ("tokens array<int>, position_ids array<int>, loss_mask array<boolean>, "
        "nodes array<struct<start:int,end:int,ancestors:array<struct<start:int,end:int>>>>, "
        "chats array<struct<digest:string,node:int>>")
READ = ("digest string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def escape(text: str) -> str:
    """Break every template sign in ``text``; signs that are broken already get one more backslash."""
    return PLAIN_SIGN.sub(r"\\", text)


def unescape(text: str) -> str:
    return BROKEN_SIGN.sub("", text)


class ChatTokens:
    """Byte-pair tokens of a rank file, and one more token each for the start and the end of a turn."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        first = max(self.ranks.values()) + 1
        return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=self.ranks,
                                 special_tokens={START: first, END: first + 1})

    def turn(self, role: str, text: str) -> tuple[list[int], list[bool]]:
        """Tokens of one turn, and which of them are trained on."""
        plain, special = self.encoding.encode_ordinary, self.encoding.encode_single_token
        head, body, tail = [special(START), *plain(f"{quote(role)}\n")], plain(escape(text)), [special(END), *plain("\n")]
        return head + body + tail, [False] * len(head) + [role == "assistant"] * len(body) + [False] * len(tail)


def spans(node: dict) -> list[tuple[int, int]]:
    """Token intervals of a node and its ancestors, with no two that touch."""
    found = [(s["start"], s["end"]) for s in node["ancestors"]]
    if found and found[-1][1] == node["start"]:
        return [*found[:-1], (found[-1][0], node["end"])]
    return [*found, (node["start"], node["end"])]


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[dict]:
    """The rows of all batches as dictionaries, of which only ``rows`` are made at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield from batch.slice(start, rows).to_pylist()


def pack_chats(chats: Iterator[tuple[str, list[str], list]], tokens: ChatTokens, pack_tokens: int) -> Iterator[dict]:
    """Prefix trees of consecutive chats (digest, turn digests, turns); a pack ends before it outgrows ``pack_tokens``."""
    def empty() -> dict:
        return {"tokens": [], "position_ids": [], "loss_mask": [], "nodes": [], "chats": []}

    pack, path = empty(), []  # path: digest and node of each turn of the latest chat
    for digest, marks, turns in chats:
        shared = 0
        while shared < min(len(path), len(marks)) and path[shared][0] == marks[shared]:
            shared += 1
        made = [tokens.turn(t["role"], t["text"]) for t in turns[shared:]]
        if pack["tokens"] and len(pack["tokens"]) + sum(len(ids) for ids, _ in made) > pack_tokens:
            yield pack
            made = [tokens.turn(t["role"], t["text"]) for t in turns[:shared]] + made
            pack, path, shared = empty(), [], 0
        path = path[:shared]
        for mark, (ids, mask) in zip(marks[shared:], made, strict=True):
            above = spans(pack["nodes"][path[-1][1]]) if path else []
            position, start = sum(end - start for start, end in above), len(pack["tokens"])
            pack["tokens"] += ids
            pack["position_ids"] += range(position, position + len(ids))
            pack["loss_mask"] += mask
            path.append((mark, len(pack["nodes"])))
            pack["nodes"].append({"start": start, "end": start + len(ids),
                                  "ancestors": [{"start": first, "end": end} for first, end in above]})
        pack["chats"].append({"digest": digest, "node": path[-1][1]})
    if pack["chats"]:
        yield pack


def gather_chats(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its ``turns`` by turn number, a digest of each (``marks``) and of all (``digest``).

    Null roles and texts count as empty; turns with the same number are
    ordered by role and text; repeated rows are turns of their own.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).withColumn(
        "marks", F.transform("turns", lambda t: F.md5(F.concat_ws("\n", t["role"], t["text"])))).withColumn(
        "digest", F.sha2(F.array_join("marks", ""), 256))


def pack_trees(chats: DataFrame, tokens: ChatTokens, pack_tokens: int = PACK_TOKENS) -> DataFrame:
    """Packs of all distinct chats (``digest``, ``marks``, ``turns``), each chat in one pack.

    Sorting by range splits chats with a very common beginning over many
    tasks; the common turns are then stored once in each pack.
    """
    schema = to_arrow_schema(StructType.fromDDL(PACK))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((row["digest"], row["marks"], row["turns"]) for row in slices(batches, SLICE_CHATS))
        for found in pack_chats(rows, tokens, pack_tokens):
            yield pa.RecordBatch.from_pylist([found], schema)

    distinct = chats.groupBy("digest").agg(F.first("marks").alias("marks"), F.first("turns").alias("turns"))
    return distinct.repartitionByRange("marks").sortWithinPartitions("marks").mapInArrow(pack, PACK)


def read_packs(packs: DataFrame, tokens: ChatTokens) -> DataFrame:
    """What each chat says, read from the tokens it may attend to and from the loss mask."""
    schema = to_arrow_schema(StructType.fromDDL(READ))

    def read_pack(ids: np.ndarray, mask: np.ndarray, nodes: list, chats: list) -> Iterator[dict]:
        decode, opening = tokens.encoding.decode, tokens.encoding.encode_single_token(START)
        for chat in chats:
            seen = np.concatenate([np.arange(start, end) for start, end in spans(nodes[chat["node"]])])
            starts = np.flatnonzero(ids[seen] == opening)  # texts never hold this token
            size, loss, loss_chars, turns = 0, hashlib.sha256(), 0, hashlib.sha256()
            for at in np.split(seen, starts[1:]):
                turn = decode(ids[at].tolist())
                role, _, said = turn[len(START):-len(END) - 1].partition("\n")
                turns.update(f"{unquote(role)}\n{unescape(said)}\n".encode())
                trained = unescape(decode(ids[at][mask[at]].tolist()))
                loss.update(trained.encode())
                size, loss_chars = size + len(turn), loss_chars + len(trained)
            yield {"digest": chat["digest"], "n_turns": len(starts), "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                   "loss_sha256": loss.hexdigest(), "formatted_chars": size}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_PACKS):
                part = batch.slice(start, SLICE_PACKS)
                ids, masks = (part.column(name) for name in ("tokens", "loss_mask"))
                for k, (nodes, chats) in enumerate(zip(part.column("nodes").to_pylist(), part.column("chats").to_pylist())):
                    found = read_pack(ids[k].values.to_numpy(), masks[k].values.to_numpy(zero_copy_only=False), nodes, chats)
                    yield pa.RecordBatch.from_pylist(list(found), schema)

    return packs.drop("position_ids").mapInArrow(read, READ)


def format_chats(rows: DataFrame, tokens: ChatTokens, pack_tokens: int = PACK_TOKENS) -> DataFrame:
    """Pack all chats of ``conv_id``, ``turn``, ``role`` and ``text``, and read each back: see ``read_packs``."""
    chats = stored(gather_chats(rows), "chats")
    packs = stored(pack_trees(chats, tokens, pack_tokens), "chat-packs", FILE_PACKS)
    return chats.select("conv_id", "digest").join(read_packs(packs, tokens), "digest").drop("digest")
