"""Conversations of any known layout, written in one chat template with a loss mask.

Records arrive in the layouts of many data sets: a list of messages, a prompt with its answer, an instruction with its
input. They are columns of a table or JSON. The field paths of a record, nested ones included, are hashed. This
fingerprint selects a declarative mapping that turns the record into canonical turns of a role and a text.

The template puts each turn between `<|im_start|>` and `<|im_end|>`. All control strings begin with `<|`, so texts get a
backslash in front of the bar of every `<|`, and one more where backslashes already stand there. That can be undone
exactly, and no text can close its turn or open another. The loss mask lists the characters to learn from, which are the
texts of the assistant.

Everything runs on built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from croplog.llm.words import running_totals, with_value

START, END = "<|im_start|>", "<|im_end|>\n"


@dataclass(frozen=True)
class Layout:
    """Which fields make turns: of each entry of `each`, or of the record itself. Several fields make paragraphs.

    `names` maps the layout's own names of roles to the canonical ones; other roles stay as they are.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    each: str | None = None
    role: str | None = None
    text: str | None = None
    names: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        if self.each:
            return sorted([f"{self.each}[].{self.role}", f"{self.each}[].{self.text}"])
        return sorted(field for _, fields in self.turns for field in fields)


def _answer(name: str, *asked: str, answer: str, system: str | None = None) -> Layout:
    first = (("system", (system,)),) if system else ()
    return Layout(name, (*first, ("user", asked), ("assistant", (answer,))))


LAYOUTS = (
    Layout("messages", each="messages", role="role", text="content"),
    Layout("conversations", each="conversations", role="from", text="value",
           names=(("human", "user"), ("gpt", "assistant"))),
    Layout("dialogue", each="turns", role="speaker", text="text", names=(("human", "user"), ("bot", "assistant"))),
    _answer("completion", "prompt", answer="completion"),
    _answer("response", "prompt", answer="response"),
    _answer("response with system", "prompt", answer="response", system="system"),
    _answer("question", "question", answer="answer"),
    _answer("instruction", "instruction", answer="output"),
    _answer("instruction with input", "instruction", "input", answer="output"),
)

# The JSON reader's own limit is 20 million characters.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}

# To reach a character, all before it are counted; blocks of this many characters keep that short in a long conversation.
BLOCK = 1024

_LISTS = {layout.each: (layout.role, layout.text) for layout in LAYOUTS if layout.each}
_FIELDS = sorted({field for layout in LAYOUTS for _, fields in layout.turns for field in fields})
_SCHEMA = ", ".join([f"`{name}` array<struct<`{role}`: string, `{text}`: string>>" for name, (role, text) in _LISTS.items()]
                    + [f"`{field}` string" for field in _FIELDS])


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def _known_paths(paths: Column) -> Column:
    known = F.array(*(F.lit(path) for path in sorted({path for layout in LAYOUTS for path in layout.paths()})))
    return F.array_intersect(paths, known)


def json_paths(record: Column) -> Column:
    """The field paths of a JSON record that some layout uses; the fields of list entries are those of the first entry."""
    def keys(text: Column, schema: str, entries: Column | None = None) -> Column:
        fields = F.from_json(text, schema, ANY_LENGTH)
        return F.coalesce(F.map_keys(fields if entries is None else F.try_element_at(fields, entries)),
                          F.array().cast("array<string>"))

    def of(fields: Column) -> Column:
        nested = [F.transform(keys(fields[name], "array<map<string, string>>", F.lit(1)), _below(name)) for name in _LISTS]
        return _known_paths(F.concat(F.coalesce(F.map_keys(fields), F.array().cast("array<string>")), *nested))

    return with_value(F.from_json(record, "map<string, string>", ANY_LENGTH), of)


def column_paths(record: T.StructType) -> Column:
    """The same for a record held in columns, from their names alone."""
    nested = [f"{field.name}[].{inner}" for field in record if isinstance(field.dataType, T.ArrayType)
              and isinstance(field.dataType.elementType, T.StructType) for inner in field.dataType.elementType.names]
    return _known_paths(F.array(*map(F.lit, record.names + nested)))


def _below(name: str):
    return lambda key: F.concat(F.lit(f"{name}[]."), key)


def _fields(record: Column, kind: T.StructType) -> Column:
    """A record held in columns, with null for each field of the layouts that it lacks."""
    def entries(name: str, role: str, text: str) -> Column:
        held = kind[name].dataType.simpleString() if name in kind.names else ""
        own = kind[name].dataType.elementType.names if held.startswith("array<struct<") else []
        if not {role, text} <= set(own):
            return F.lit(None).cast(f"array<struct<`{role}`: string, `{text}`: string>>")
        return F.transform(record[name], lambda entry: F.struct(entry[role].cast("string").alias(role),
                                                                entry[text].cast("string").alias(text)))

    lists = [entries(name, *fields).alias(name) for name, fields in _LISTS.items()]
    single = [(record[name] if name in kind.names else F.lit(None)).cast("string").alias(name) for name in _FIELDS]
    return F.struct(*lists, *single)


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _turns(fields: Column, layout: Layout) -> Column:
    if layout.each:
        def canonical(role: Column) -> Column:
            named = role
            for own, name in layout.names:
                named = F.when(role == own, name).otherwise(named)
            return named
        return F.transform(fields[layout.each], lambda entry: _turn(canonical(entry[layout.role]), entry[layout.text]))
    return F.array(*(_turn(F.lit(role), F.concat_ws("\n\n", *(F.when(fields[name] != "", fields[name]) for name in names)))
                     for role, names in layout.turns))


def canonical_turns(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Adds `layout` (its name) and `turns` to records; both are null if no mapping has the fingerprint.

    A record is a struct or a string of JSON, of any length. Fields that no layout uses are ignored. A missing role or text
    is empty.
    """
    record, kind = F.col(record_col), records.schema[record_col].dataType
    if isinstance(kind, T.StructType):
        paths, fields = column_paths(kind), _fields(record, kind)
    else:
        paths, fields = json_paths(record), F.from_json(record, _SCHEMA, ANY_LENGTH)
    found = records.withColumns({"fingerprint": fingerprint(paths), "fields": fields})
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role: string, text: string>>")
    for known in LAYOUTS:
        same = F.col("fingerprint") == fingerprint(F.array(*map(F.lit, known.paths())))
        layout = F.when(same, known.name).otherwise(layout)
        turns = F.when(same, _turns(F.col("fields"), known)).otherwise(turns)
    return found.withColumns({"layout": layout, "turns": turns}).drop("fields", "fingerprint")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role stands on one line: its line feeds and percent signs are written as in a URL."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_turns(turns: Column) -> tuple[Column, Column]:
    """The formatted conversation, and its loss mask: (begin, end) in characters for each text of the assistant."""
    heads = F.transform(turns, lambda t: F.struct(F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")).alias("head"),
                                                  escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("learn")))
    formatted = F.array_join(F.transform(heads, lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")

    def mask(heads: Column) -> Column:
        ends = running_totals(F.transform(heads, lambda t: F.length(t["head"]) + F.length(t["text"]) + len(END)))
        spans = F.transform(F.arrays_zip(heads.alias("turn"), ends.alias("end")), lambda t: F.struct(
            (t["end"] - len(END) - F.length(t["turn"]["text"])).cast("int").alias("begin"),
            (t["end"] - len(END)).cast("int").alias("end"), t["turn"]["learn"].alias("learn")))
        return F.transform(F.filter(spans, lambda s: s["learn"]), lambda s: F.struct(s["begin"], s["end"]))

    return formatted, with_value(heads, mask)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, exactly as they went in."""
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        _unescape_role(F.substring_index(F.substr(part, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(part, F.locate("\n", part) + 1)).alias("text")))


def read_learned(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, in order."""
    def spans(blocks: Column) -> Column:
        def read_span(span: Column) -> Column:
            first, last = F.floor(span["begin"] / BLOCK).cast("int"), F.floor(span["end"] / BLOCK).cast("int")
            around = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
            return unescape(F.substr(around, span["begin"] - first * BLOCK + 1, span["end"] - span["begin"]))
        return F.array_join(F.transform(loss_mask, read_span), "")

    return with_value(F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{BLOCK}}}"), 0), spans)


def records_from_rows(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text") -> DataFrame:
    """One record of messages for each conversation stored as a row per turn: id and record.

    Rows of the same turn number are turns of their own, ordered by role, then text; a missing number comes first.
    """
    entry = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                     F.coalesce(text_col, F.lit("")).alias("content"))
    messages = F.transform(F.array_sort(F.collect_list(entry)), lambda t: F.struct(t["role"], t["content"]))
    return rows.groupBy(F.col(id_col).alias("id")).agg(F.struct(messages.alias("messages")).alias("record"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Formats conversations stored as a row per turn and reads them back: sizes and digests of what was read."""
    formatted, mask = format_turns(F.col("turns"))
    written = canonical_turns(records_from_rows(rows)).select("id", formatted.alias("formatted"), mask.alias("loss_mask"))
    back = written.withColumns({"turns": read_turns(F.col("formatted")),
                                "learned": read_learned(F.col("formatted"), F.col("loss_mask"))})
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(F.col("id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(turns, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
