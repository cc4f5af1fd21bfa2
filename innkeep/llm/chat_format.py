"""Turn chat records of different layouts into one marked-up text each.

A record's layout is told by a fingerprint: the hash of its nested field
names.  It selects a declared mapping to canonical turns of ``role`` and
``text``.  All work is done by SQL functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"
START, END = "<|im_start|>", "<|im_end|>"
#: Role names of other layouts.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _messages(path: str, role: str, text: str) -> str:
    names = " ".join(f"when '{a}' then '{b}'" for a, b in ROLES.items())
    return (f"transform(variant_get(record, '$.{path}', 'array<struct<{role}: string, {text}: string>>'), "
            f"x -> named_struct('role', case x.{role} {names} else coalesce(x.{role}, '') end, 'text', coalesce(x.{text}, '')))")


def _pair(question: str, answer: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {question}), named_struct('role', 'assistant', 'text', {answer}))"


def _field(name: str) -> str:
    return f"coalesce(variant_get(record, '$.{name}', 'string'), '')"


#: Field names of each layout (as in ``layout_of``) and the SQL that gives its turns.
LAYOUTS = {
    "{turns[{role,text}]}": _messages("turns", "role", "text"),
    "{messages[{content,role}]}": _messages("messages", "role", "content"),
    "{conversations[{from,value}]}": _messages("conversations", "from", "value"),
    "{completion,prompt}": _pair(_field("prompt"), _field("completion")),
    "{prompt,response}": _pair(_field("prompt"), _field("response")),
    "{instruction,output}": _pair(_field("instruction"), _field("output")),
    "{input,instruction,output}": _pair(
        f"concat({_field('instruction')}, if({_field('input')} = '', '', concat('\\n\\n', {_field('input')})))", _field("output")),
}


def layout_of(record: Column) -> Column:
    """Nested field names of a variant, such as ``{messages[{content,role}]}``; value types don't count."""
    kinds = F.schema_of_variant(record)
    for pattern, plain in ((r"OBJECT<([^<>]*)>", "{$1}"), (r"ARRAY<([^<>]*)>", "[$1]")) * 3:
        kinds = F.regexp_replace(kinds, pattern, plain)
    return F.regexp_replace(F.regexp_replace(kinds, r": [A-Z][A-Z0-9(), ]*?(?=[,}\]]|$)", ""), "[: ]", "")


def canonical_turns(records: DataFrame) -> DataFrame:
    """``records`` with ``turns`` in place of ``record``, a variant or a JSON text.

    The layout's fingerprint selects the mapping.  A record that is null,
    broken or of an unknown layout has null turns.  Other columns stay.
    """
    kind = dict(records.dtypes)["record"]
    records = records if kind == "variant" else records.withColumn("record", F.try_parse_json("record"))
    chosen = F.lit(None).cast(TURNS)
    fingerprint = F.xxhash64(layout_of(F.col("record")))
    for layout, turns in LAYOUTS.items():
        chosen = F.when(F.col("fingerprint") == F.xxhash64(F.lit(layout)), F.expr(turns)).otherwise(chosen)
    return records.withColumn("fingerprint", fingerprint).withColumn("turns", chosen).drop("record", "fingerprint")


def escaped(text: Column) -> Column:
    """``text`` without control strings: each ``<|`` gets a backslash, and ``<\\|`` one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_turns(chats: DataFrame) -> DataFrame:
    """``chats`` with ``formatted``, the marked-up text of ``turns``, and its ``loss`` mask.

    The mask is an array of ``start`` and ``length`` in code points and covers
    the texts of assistant turns, without their marks.  Null turns give an
    empty text.  A role may hold any characters: line ends and percent signs
    in it are written as in URLs.
    """
    role = lambda x: escaped(F.replace(F.replace(x["role"], F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))
    parts = F.transform("turns", lambda x: F.struct(
        F.concat(F.lit(START), role(x), F.lit("\n")).alias("head"), escaped(x["text"]).alias("text"), (x["role"] == "assistant").alias("learned")))
    none = F.expr("struct(0 as at, cast(array() as array<struct<start: int, length: int>>) as loss)")

    def step(done: Column, x: Column) -> Column:
        start, size = done["at"] + F.length(x["head"]), F.length(x["text"])
        own = F.when(x["learned"], F.array(F.struct(start.alias("start"), size.alias("length")))).otherwise(
            F.expr("cast(array() as array<struct<start: int, length: int>>)"))
        return F.struct((start + size + len(END) + 1).alias("at"), F.concat(done["loss"], own).alias("loss"))

    return (chats.withColumn("parts", F.coalesce(parts, F.expr("cast(array() as array<struct<head: string, text: string, learned: boolean>>)")))
            .withColumn("formatted", F.array_join(F.transform("parts", lambda x: F.concat(x["head"], x["text"], F.lit(END + "\n"))), ""))
            .withColumn("loss", F.aggregate("parts", none, step, lambda done: done["loss"])).drop("parts"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text."""
    marked = F.filter(F.split(formatted, re.escape(START)), lambda x: x != "")
    role = lambda x: F.replace(F.replace(unescaped(F.substring_index(x, "\n", 1)), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
    text = lambda x: F.substr(x, F.instr(x, "\n") + 1, F.length(x) - F.instr(x, "\n") - len(END) - 1)
    return F.transform(marked, lambda x: F.struct(role(x).alias("role"), unescaped(text(x)).alias("text")))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One formatted text per conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns go by number, those without one first; equal numbers by role and
    text, repeated rows included.  Null roles and texts count as empty.  Rows
    without a ``conv_id`` are one conversation.  Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    record = F.to_variant_object(F.struct(F.transform("turns", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns")))
    return format_turns(canonical_turns(turns.select("conv_id", record.alias("record"))))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Digests of all conversations and of what a model learns from them, read back from the formatted texts."""
    chats = format_conversations(rows).select("conv_id", "formatted", "loss", read_turns(F.col("formatted")).alias("turns"))
    learned = F.array_join(F.transform("loss", lambda x: unescaped(F.substr("formatted", x["start"] + 1, x["length"]))), "")
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
