"""Format conversations for training, and find each turn in the result.

The template is a black box: any function from a list of (role, text) to a string.
Rendering ever longer prefixes of a conversation and comparing consecutive results
shows where each turn lies.  A template that changes what it wrote before for an
earlier turn has no such place, and is reported as rewriting history.
"""

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.packed import to_batches

Turns = list[tuple[str, str]]
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
_ESCAPED = re.compile("|".join(map(re.escape, CONTROLS)) + r"|\\")
#: A character of the private use area that stands for a turn's text while its place is sought.
_PROBE = "\ue000"
_RESULT = "conv_id long, formatted string, turns array<struct<role:string,start:int,end:int,learn:boolean>>, rewrites boolean"


def escape(text: str) -> str:
    """Break control strings with a backslash after their first character, and double backslashes."""
    return _ESCAPED.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def plain_template(turns: Turns) -> str:
    """Each turn as <s>role, a line end, the text, </s>."""
    return "".join(f"<s>{escape(role).replace('\n', '\\\n')}\n{escape(text)}</s>\n" for role, text in turns)


def locate_turns(turns: Turns, render: Callable[[Turns], str]) -> tuple[str, list[tuple[int, int]], bool]:
    """The rendered conversation, where each turn's text lies in it, and whether history was rewritten.

    The place of a turn is that of a probe rendered in its stead.  In a rewritten history
    places are those at the time the turn was rendered last; an absent text has an empty one.
    """
    spans, before, rewrites = [], "", False
    for i, (role, text) in enumerate(turns):
        now = render(turns[:i + 1])
        rewrites |= not now.startswith(before)
        probed = render([*turns[:i], (role, _PROBE)])
        start = probed.find(_PROBE, len(before) if now.startswith(before) else 0)
        spans.append((start, len(now) - (len(probed) - start - 1)) if start >= 0 else (len(now), len(now)))
        before = now
    return before, spans, rewrites


def format_conversations(rows: DataFrame, render: Callable[[Turns], str] = plain_template,
                         learned: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``turns`` (role, start, end, learn) and ``rewrites``.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn.  Turns stand by
    number, null first; ties by role and text, so repeated rows are repeated turns.  Null
    roles and texts are empty.  Rows with a null conv_id form one conversation.  Start and
    end count characters; ``learn`` marks the texts that training should predict.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("turns", pa.list_(pa.struct([
        ("role", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("learn", pa.bool_())]))), ("rewrites", pa.bool_())])

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> Iterator[tuple]:
            for batch in batches:
                for conv_id, said in zip(batch.column("conv_id"), batch.column("said")):
                    turns = [(t["role"], t["text"]) for t in said.as_py()]
                    text, spans, rewrites = locate_turns(turns, render)
                    yield conv_id.as_py(), text, [{"role": r, "start": s, "end": e, "learn": r == learned}
                                                  for (r, _), (s, e) in zip(turns, spans)], rewrites
        return to_batches(out(), schema, 500)

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("said")).mapInArrow(formatted, _RESULT)


def read_back(formatted: DataFrame) -> DataFrame:
    """What plain_template's output says: the turns, the text to learn, and their sizes and digests."""
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> Iterator[tuple]:
            for batch in batches:
                for conv_id, text, turns in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "turns"))):
                    said = [re.fullmatch(r"\n?<s>((?:[^\\\n]|\\.)*)\n(.*)", part, re.S) for part in text.split("</s>")[:-1]]
                    turns_text = "".join(f"{unescape(m[1])}\n{unescape(m[2])}\n" for m in said)
                    learned = "".join(unescape(text[t["start"]:t["end"]]) for t in turns if t["learn"])
                    yield (conv_id, len(said), hashlib.sha256(turns_text.encode()).hexdigest(), len(learned),
                           hashlib.sha256(learned.encode()).hexdigest(), len(text))
        return to_batches(out(), schema, 2000)

    return formatted.mapInArrow(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                         "loss_sha256 string, formatted_chars long")
