"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or one ``system`` turn at most and then pairs of ``user`` and
``assistant``.  The roles and faults of a conversation make a short word.  An automaton reads
such words from the end: its nodes hold the cost to go from each state of the grammar, and words
with endings that cost the same share their nodes.  So the best edits are worked out once per
node for all conversations, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: States of the grammar: nothing yet, after a system, a user and an assistant turn.
_AFTER = {"s": 1, "u": 2, "a": 3}
_ALLOWED = ("su", "u", "a", "u")
_NAMES = {"u": "user", "a": "assistant"}
#: Turns missing at the end of the rows in each state.
_CLOSING = ("", "II", "I", "")
_DELETE, _REROLE, _INSERT, _TRUNCATED = 2, 1, 5, 5
_BLANKS = " \t\n\x0b\x0c\r"
#: Turn numbers whose rows are put in order together.
_TURNS_AT_ONCE = 4096


class RepairAutomaton:
    """Cheapest edits for words of two letters a row: role (``s u a`` or ``?``) and fault (``b``
    blank, ``d`` duplicate, ``t`` truncated or ``-``).

    Edits are ``K`` keep, ``R`` give the role that the grammar wants, ``D`` delete, and ``I`` insert
    an empty turn.  Of equally cheap edits, the first in alphabetical order win.
    """

    def __init__(self):
        self._costs = [tuple(len(edits) * _INSERT for edits in _CLOSING)]
        self._nodes = {self._costs[0]: 0}
        self._moves: dict[tuple[int, str], tuple[int, int, list[tuple[str, int]]]] = {}

    def _move(self, after: int, row: str) -> tuple[int, int, list[tuple[str, int]]]:
        """Node before a row, what it costs more than ``after``, and the edits from each state."""
        if (after, row) not in self._moves:
            togo, best = self._costs[after], []
            for state, roles in enumerate(_ALLOWED):
                ways = [(_DELETE + togo[state], "D", state)]
                if row[1] in "-t":
                    extra = _TRUNCATED * (row[1] == "t")
                    given = _AFTER[roles[-1]]
                    ways.append((_REROLE + extra + togo[given], "R", given))
                    if row[0] in roles:
                        ways.append((extra + togo[_AFTER[row[0]]], "K", _AFTER[row[0]]))
                best.append(min(ways))
            for _ in range(2):  # a third insertion would lead back to the same state
                best = [min(own, (best[_AFTER[roles[-1]]][0] + _INSERT, "I" + best[_AFTER[roles[-1]]][1], best[_AFTER[roles[-1]]][2]))
                        for own, roles in zip(best, _ALLOWED)]
            least = min(way[0] for way in best)
            costs = tuple(way[0] - least for way in best)
            if costs not in self._nodes:
                self._nodes[costs] = len(self._costs)
                self._costs.append(costs)
            self._moves[after, row] = self._nodes[costs], least, [way[1:] for way in best]
        return self._moves[after, row]

    def edits(self, word: str) -> tuple[int, str]:
        """Least cost of making the rows of ``word`` a sound conversation, and the edits."""
        node, cost, path = 0, 0, []
        for at in range(len(word) - 2, -1, -2):
            node, more, ways = self._move(node, word[at:at + 2])
            cost += more
            path.append(ways)
        state, out = 0, []
        for ways in reversed(path):
            edits, state = ways[state]
            out.append(edits)
        return cost + self._costs[node][0], "".join(out) + _CLOSING[state]


def _ordered(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Rows with what puts them in order: the turn, NULL first, then role and a hash of the text."""
    return turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).isNotNull().alias("numbered"), F.coalesce(F.col(turn), F.lit(0)).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.unhex(F.md5(F.coalesce(F.col(text), F.lit(" ")).cast("binary"))).alias("content"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"))


_PLACE = ["conv_id", "numbered", "turn", "role", "content"]


def _words(rows: DataFrame) -> DataFrame:
    """``conv_id, gaps, word``: the rows of each conversation as a word for the automaton.

    Equal rows are counted and the first row of a text is found by partial aggregates.  Rows are
    put in order for some turns at a time, so no task gets a long conversation with its texts.
    """
    end = F.rtrim("text", F.lit(_BLANKS))
    fault = F.when(end == "", "b").when(end.substr(-1, 1).isin(".", "!", "?"), "-").otherwise("t")
    counted = rows.withColumn("fault", fault).groupBy(*_PLACE).agg(F.count("*").alias("copies"), F.first("fault").alias("fault"))
    counted = materialize(counted, "turn-faults")
    first = (counted.groupBy("conv_id", "role", "content").agg(F.min(F.struct("numbered", "turn")).alias("at"))
             .select("conv_id", "at.numbered", "at.turn", "role", "content", F.lit(0).alias("copies"), F.lit(None).cast("string").alias("fault"), F.lit(1).alias("first")))
    marked = (counted.withColumn("first", F.lit(0)).union(first).groupBy(*_PLACE)
              .agg(F.max("copies").cast("int").alias("copies"), F.max("fault").alias("fault"), F.max("first").alias("first")))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("?")
    again = F.concat(initial, F.lit("d"))
    letters = (F.when(F.col("fault") == "b", F.repeat(F.concat(initial, F.lit("b")), F.col("copies")))
               .when(F.col("first") == 1, F.concat(initial, "fault", F.repeat(again, F.col("copies") - 1)))
               .otherwise(F.repeat(again, F.col("copies"))))

    def joined(order: list[str]) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*order, "word"))), lambda x: x["word"]), "")

    number = F.when(F.col("numbered"), F.col("turn"))
    parts = (marked.select("*", letters.alias("word"), F.floor(F.col("turn") / _TURNS_AT_ONCE).alias("part"))
             .groupBy("conv_id", "numbered", "part")
             .agg(joined(["turn", "role", "content"]).alias("word"), F.min(number).alias("low"), F.max(number).alias("high"),
                  F.size(F.collect_set(number)).alias("numbers")))
    return parts.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"), joined(["numbered", "part"]).alias("word"))


def _planned(words: Column) -> Column:

    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    def plan(batch: pd.Series) -> pd.DataFrame:
        automaton, out = RepairAutomaton(), []
        for word in batch:
            roles, faults = word[::2], word[1::2]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            out.append((*map(faults.count, "bdt"), illegal, *automaton.edits(word)))
        return pd.DataFrame(out, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    return plan(words)


def plan_repairs(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` for each conversation.

    ``gaps`` counts the numbers missing between the first and last turn.  A row counts for its first
    fault: blank, a duplicate of an earlier role and text, or without a mark that ends a sentence.
    ``illegal`` counts neighbours that the grammar forbids, and ``audit`` lists the cheapest edits.
    NULL is a turn before all others, an unknown role, or a blank text; rows without a conversation
    are one.  Rows of one turn go by role and text hash.  An empty table gives no rows.
    """
    words = _words(_ordered(turns, conv_id, turn, role, text))
    return words.select("conv_id", "gaps", _planned(F.col("word")).alias("plan")).select("conv_id", "gaps", "plan.*")


def _edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply each conversation's audit, which comes before its rows, while the rows go by."""
    conv, audit, at, state, place = None, "", 0, 0, 0

    def rows(edits: str, role: str | None = None, text: str = "") -> Iterator[tuple]:
        nonlocal state, place
        for edit in edits:
            if edit != "D":
                name = role if edit == "K" else _NAMES[_ALLOWED[state][-1]]
                yield conv, place, name, "" if edit == "I" else text
                state, place = _AFTER[name[0]], place + 1

    for batch in batches:
        out = []
        for key, is_row, role, text in zip(batch["conv_id"], batch["is_row"], batch["role"], batch["text"]):
            if not is_row:
                out += rows(audit[at:])
                conv, audit, at, state, place = key, text, 0, 0, 0
            else:
                end = at
                while audit[end] == "I":
                    end += 1
                out += rows(audit[at:end + 1], role, text)
                at = end + 1
        yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text"])
    yield pd.DataFrame(list(rows(audit[at:])), columns=["conv_id", "place", "role", "text"])


def repaired(turns: DataFrame, plans: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv_id, place, role, text``: the conversations after the edits of :func:`plan_repairs`.

    Each conversation is in one partition, in order.  Its rows pass one by one, so memory doesn't
    grow with its length.
    """
    rows = _ordered(turns, conv_id, turn, role, text).withColumn("is_row", F.lit(True))
    heads = plans.select("conv_id", F.lit(False).alias("numbered"), F.lit(0).cast("long").alias("turn"), F.lit("").alias("role"),
                         F.lit(b"").alias("content"), F.col("audit").alias("text"), F.lit(False).alias("is_row"))
    ordered = rows.union(heads).repartition("conv_id").sortWithinPartitions("conv_id", "is_row", *_PLACE[1:])
    kind = dict(turns.dtypes)[conv_id]
    return ordered.select("conv_id", "is_row", "role", "text").mapInPandas(_edit, f"conv_id {kind}, place long, role string, text string")


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conv, sha = None, None
    for batch in batches:
        out = []
        for key, place, role, text in zip(batch["conv_id"], batch["place"], batch["role"], batch["text"]):
            if place == 0:
                if sha:
                    out.append((conv, sha.hexdigest()))
                conv, sha = key, hashlib.sha256()
            sha.update(f"{chr(10) * (place > 0)}{role}:{text}".encode("utf-8", "surrogatepass"))
        yield pd.DataFrame(out, columns=["conv_id", "sha256"])
    if sha:
        yield pd.DataFrame([(conv, sha.hexdigest())], columns=["conv_id", "sha256"])


def conversation_hashes(rows: DataFrame) -> DataFrame:
    """``conv_id, sha256`` over the lines ``role:text`` of what :func:`repaired` gives."""
    return rows.mapInPandas(_digest, f"conv_id {dict(rows.dtypes)['conv_id']}, sha256 string")
