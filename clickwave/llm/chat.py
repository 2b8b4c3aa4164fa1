"""Format conversations as training text with a loss mask.

Records come in many layouts. A layout is known by its fingerprint, a hash of
its nested field paths, which selects a declarative mapping to turns; other
fields may stand beside them. Each turn becomes a stretch of marked-up text; control strings inside a turn's own
text are escaped, so the marked-up text can be read back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwave.llm.rows import saved

#: Field paths of each known layout, and its turns as SQL. A record has the layout whose columns hold data.
LAYOUTS = {
    ("messages[].content", "messages[].role"): "transform(messages, m -> struct(m.role AS role, m.content AS text))",
    ("conversations[].from", "conversations[].value"):
        "transform(conversations, m -> struct(CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))",
    ("instruction", "input", "output"):
        "array(struct('user' AS role, concat_ws('\n', instruction, nullif(input, '')) AS text), struct('assistant' AS role, output AS text))",
    ("prompt", "completion"): "array(struct('user' AS role, prompt AS text), struct('assistant' AS role, completion AS text))",
    ("role", "text"): "array(struct(role, text))",
}

#: Strings that mark turns: <s>, </s>, [INST], [/INST], [ROLE], [/ROLE].
CONTROLS = r"(?:</?s>|\[/?(?:INST|ROLE)\])"


def field_paths(schema: T.DataType, path: str = "") -> set[str]:
    """Paths of all fields that hold no others; ``[]`` stands for the elements of an array."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{path}[]")
    if isinstance(schema, T.StructType):
        return {p for field in schema for p in field_paths(field.dataType, f"{path}.{field.name}" if path else field.name)}
    return {path}


def fingerprint(paths) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _mappings(schema: T.StructType) -> list[tuple[list[str], str]]:
    """Columns and turns of each layout whose fingerprint the schema has among its fields."""
    known = {fingerprint(paths): turns for paths, turns in LAYOUTS.items()}
    found = []
    for paths in LAYOUTS:
        own = fingerprint(field_paths(schema).intersection(paths))
        if own in known:
            found.append((list(dict.fromkeys(p.split(".")[0] for p in paths)), known[own]))
    return found


def canonical_turns(records: DataFrame) -> DataFrame:
    """``conv_id, turn, part, role, text`` from records of any known layout, also mixed in one table.

    ``turn`` is the record's own number, if it has one, and ``part`` counts
    the turns within a record. Missing roles and texts become empty ones.
    Fields outside the layout are left out. A record that has data in such
    fields alone makes the job fail, as its layout isn't known.
    """
    mappings = _mappings(records.schema)
    if not mappings:
        raise ValueError(f"no known conversation layout among the fields {sorted(field_paths(records.schema))}")

    def any_of(conditions: list[F.Column]) -> F.Column:
        return reduce(or_, conditions, F.lit(False))

    def present(columns: list[str]) -> F.Column:
        return any_of([F.col(f"`{c.removesuffix('[]')}`").isNotNull() for c in columns])

    def filled(columns: list[str]) -> F.Column:
        return any_of([F.size(c.removesuffix("[]")) > 0 if c.endswith("[]") else F.col(c).isNotNull() for c in columns])

    used = {"conv_id", "turn", *(c.removesuffix("[]") for columns, _ in mappings for c in columns)}
    others = [c for c in records.columns if c not in used]
    turns = F.coalesce(
        *[F.when(holds(columns), F.expr(sql)) for holds in (filled, present) for columns, sql in mappings],
        F.when(present(others), F.raise_error(F.lit(f"a record has no known conversation layout, but data in some of the fields {others}"))),
        F.expr(mappings[-1][1]),
    )
    number = F.col("turn").cast("long") if "turn" in records.columns else F.lit(0).cast("long")
    exploded = records.select(F.col("conv_id"), number.alias("turn"), F.posexplode(turns).alias("part", "own"))
    return exploded.select("conv_id", "turn", "part", *[F.coalesce(f"own.{c}", F.lit("")).alias(c) for c in ("role", "text")])


def escaped(text: F.Column) -> F.Column:
    """Put a backslash before every control string and the backslashes before it."""
    return F.regexp_replace(text, rf"(?<!\\)(\\*+{CONTROLS})", r"\\$1")


def unescaped(text: F.Column) -> F.Column:
    return F.regexp_replace(text, rf"(?<!\\)\\(\\*+{CONTROLS})", "$1")


def format_turns(turns: DataFrame) -> DataFrame:
    """Marked-up text of every turn; a conversation is the texts of its turns, joined in order.

    A user turn reads ``<s>[INST] text [/INST]``, an assistant turn `` text
    </s>`` and any other ``[ROLE] role [/ROLE] text </s>``. ``loss_start`` and
    ``loss_chars`` mark the text to learn, that of assistants.
    """
    role, text = F.col("role"), escaped(F.col("text"))
    learned = role == "assistant"
    return turns.withColumn("own", text).select(
        "conv_id", "turn", "part",
        F.when(role == "user", F.concat(F.lit("<s>[INST] "), "own", F.lit(" [/INST]")))
        .when(learned, F.concat(F.lit(" "), "own", F.lit(" </s>")))
        .otherwise(F.concat(F.lit("[ROLE] "), escaped(role), F.lit(" [/ROLE] "), "own", F.lit(" </s>"))).alias("formatted"),
        F.when(learned, 1).alias("loss_start"), F.when(learned, F.length("own")).otherwise(0).alias("loss_chars"),
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """Roles, texts and learned texts back from marked-up text."""
    whole = F.col("formatted")
    other = r"(?s)^\[ROLE\] (.*?) \[/ROLE\] (.*) </s>$"
    user, assistant = whole.startswith("<s>"), whole.startswith(" ")
    role = F.when(user, "user").when(assistant, "assistant").otherwise(unescaped(F.regexp_extract(whole, other, 1)))
    text = (
        F.when(user, F.substring(whole, F.lit(11), F.length(whole) - 18))
        .when(assistant, F.substring(whole, F.lit(2), F.length(whole) - 6))
        .otherwise(F.regexp_extract(whole, other, 2))
    )
    learned = F.when(F.col("loss_start").isNotNull(), F.substring(whole, F.col("loss_start") + 1, F.col("loss_chars")))
    return formatted.select(
        "conv_id", "turn", "part", role.alias("role"), unescaped(text).alias("text"), unescaped(learned).alias("learned"), F.length(whole).alias("chars")
    )


def conversation_report(records: DataFrame) -> DataFrame:
    """Format conversations, and describe each as read back from the formatted text.

    Turns are ordered by ``turn``, equal ones by role and text; rows without a
    ``conv_id`` form one conversation. Conversations are read in order, turn
    by turn, so their length doesn't matter. An empty table gives an empty
    result.
    """
    kind = records.schema["conv_id"].dataType.simpleString()
    result = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    formatted = saved(format_turns(canonical_turns(records)), "formatted-turns")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), None

        def finished(schema: pa.Schema) -> pa.RecordBatch:
            turns, turns_hash, loss, loss_hash, chars = state
            values = [current, turns, turns_hash.hexdigest(), loss, loss_hash.hexdigest(), chars]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        done, schema = [], None
        for batch in batches:
            schema = batch.schema
            for conv, role, text, learned, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "learned", "chars"))):
                if state is None or conv != current:
                    if state:
                        done.append(finished(schema))
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned or "")
                state[3].update((learned or "").encode())
                state[4] += chars
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                done = []
        if state:
            yield finished(schema)

    order = ["conv_id", "turn", "part", "role", "text"]
    return read_turns(formatted).repartition("conv_id").sortWithinPartitions(*order).mapInArrow(describe, result)
