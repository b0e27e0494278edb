"""Format conversations for training, with turns that conversations share held once.

Each turn becomes ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Conversations that begin
with the same turns form a tree.  It is written depth-first as one run of tokens for each
shard: a shared turn stands there once, and each turn comes with the position that its first
token has in its conversation and with the intervals of tokens it may attend to, which are
those of the turns before it.  Only the texts of one role bear a loss.  A shard holds whole
conversations, so the turns that are open where one shard ends stand in the next one too.

Strings that models take for control tokens are escaped in roles and texts by a backslash
after their first character (one more where there are some), which reading takes back.

Rows of a conversation go by turn, null last, then by role and text; repeated rows are turns
of their own.  Null roles and texts count as empty ones.  An empty table gives empty results.
Texts may be very long, but one conversation has to fit the memory of a task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm.frames import saved

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: What follows the first character, < or [, of control strings of common chat templates.
_CONTROL = r"(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|<?/?SYS>>)"

SEGMENTS = (
    "shard int, start long, position long, tokens array<int>, loss_start int, loss_end int, "
    "attends array<struct<start: long, end: long>>, conversation string"
)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


@cache
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def write_conversations(conversations: DataFrame, out: str, tokenizer: str, learnt: str = "assistant") -> None:
    """Writes ``conversations`` (conv_id, turn, role, text) to the folder ``out``.

    ``segments`` has a row for each turn of the trees, as ``SEGMENTS`` lists.  Those of a
    shard, by start, are its run of tokens.  ``attends`` leaves out the turn itself;
    ``conversation`` names the one that ends there.  ``members`` tells which one each
    conv_id is: conversations with the same turns are one.  Tokens are those of the
    tokenizer file, which has to keep every character.  The role ``learnt`` bears the loss.
    """
    turn = F.struct(
        F.isnull("turn"), "turn",
        escaped(F.coalesce("role", F.lit(""))).alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text"),
    )
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(BETWEEN), t["text"])), START)
    named = saved(turns.withColumn("conversation", F.sha2(whole, 256)), "conversations")
    named.select("conv_id", "conversation").write.parquet(f"{out}/members")

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, end = _tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        tail = encoder.encode(END, add_special_tokens=False).ids
        heads: dict[str, list[int]] = {}
        path: list[tuple[dict, int, int]] = []  # the open turns, each with its start and end
        for batch in batches:
            for name, turns in zip(batch["conversation"].to_pylist(), batch["turns"].to_pylist()):
                shared = 0
                while shared < min(len(path), len(turns) - 1) and path[shared][0] == turns[shared]:
                    shared += 1
                del path[shared:]
                position = sum(b - a for _, a, b in path)
                attends: list[dict] = []
                for _, a, b in path:
                    _attend(attends, a, b)
                rows = []
                for turn, text in zip(turns[shared:], encoder.encode_batch([t["text"] for t in turns[shared:]], add_special_tokens=False)):
                    if turn["role"] not in heads:
                        heads[turn["role"]] = encoder.encode(START + turn["role"] + BETWEEN, add_special_tokens=False).ids
                    head = heads[turn["role"]]
                    tokens = head + text.ids + tail
                    loss = (len(head), len(head) + len(text.ids)) if turn["role"] == learnt else (0, 0)
                    rows.append({
                        "shard": shard, "start": end, "position": position, "tokens": tokens, "loss_start": loss[0], "loss_end": loss[1],
                        "attends": [dict(a) for a in attends], "conversation": None,
                    })
                    path.append((turn, end, end + len(tokens)))
                    _attend(attends, end, end + len(tokens))
                    position, end = position + len(tokens), end + len(tokens)
                rows[-1]["conversation"] = name
                yield pa.RecordBatch.from_pylist(rows, schema)

    interval = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([
        ("shard", pa.int32()), ("start", pa.int64()), ("position", pa.int64()), ("tokens", pa.list_(pa.int32())),
        ("loss_start", pa.int32()), ("loss_end", pa.int32()), ("attends", pa.list_(interval)), ("conversation", pa.string()),
    ])
    # Sorted by the hashes of their turns, conversations that share turns stand together, the shorter first.
    order = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    distinct = named.select("conversation", "turns").dropDuplicates(["conversation"]).withColumn("path", order)
    trees = distinct.repartitionByRange("path").sortWithinPartitions("path").select("conversation", "turns")
    trees.mapInArrow(grown, SEGMENTS).write.parquet(f"{out}/segments")


def _attend(intervals: list[dict], start: int, end: int) -> None:
    if intervals and intervals[-1]["end"] == start:
        intervals[-1]["end"] = end
    else:
        intervals.append({"start": start, "end": end})


def read_conversations(spark: SparkSession, out: str, tokenizer: str) -> DataFrame:
    """(conversation, formatted, turns, learnt) of each distinct conversation in ``out``.

    ``formatted`` is what its tokens say, ``turns`` the roles and texts in it, and
    ``learnt`` the text that bears the loss, turn after turn; the last two are unescaped.
    """

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _tokenizer(tokenizer)
        shard, path = None, []  # the turns that the current one attends to: start, text, learnt text
        for batch in batches:
            rows = batch.to_pylist()
            texts = decoder.decode_batch([r["tokens"] for r in rows], skip_special_tokens=False)
            learnt = decoder.decode_batch([r["tokens"][r["loss_start"] : r["loss_end"]] for r in rows], skip_special_tokens=False)
            found = []
            for row, text, part in zip(rows, texts, learnt):
                if row["shard"] != shard:
                    shard, path = row["shard"], []
                last = row["attends"][-1] if row["attends"] else {"start": 0, "end": 0}
                while path and not last["start"] <= path[-1][0] < last["end"]:
                    path.pop()
                path.append((row["start"], text, part))
                if row["conversation"]:
                    found.append({"conversation": row["conversation"], "formatted": "".join(p[1] for p in path), "learnt": [p[2] for p in path if p[2]]})
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema([("conversation", pa.string()), ("formatted", pa.string()), ("learnt", pa.list_(pa.string()))])
    segments = spark.read.schema(SEGMENTS).parquet(f"{out}/segments").repartition("shard").sortWithinPartitions("shard", "start")
    said = segments.mapInArrow(told, "conversation string, formatted string, learnt array<string>")
    turn = F.transform(F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 1 << 30), lambda t: F.split(t, r"<\|im_(?:sep|end)\|>"))
    return said.select(
        "conversation", "formatted",
        F.transform(turn, lambda t: F.struct(unescaped(t[0]).alias("role"), unescaped(t[1]).alias("text"))).alias("turns"),
        F.array_join(F.transform("learnt", unescaped), "").alias("learnt"),
    )


def conversation_digests(spark: SparkSession, out: str, tokenizer: str) -> DataFrame:
    """What each conv_id in ``out`` holds: counts and digests of its turns and of what bears the loss."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    held = read_conversations(spark, out, tokenizer).select(
        "conversation", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return spark.read.parquet(f"{out}/members").join(held, "conversation").drop("conversation")
